"""Byte-pair encoding (BPE) and decoding of a corpus with a pretrained vocabulary.

Each task first deduplicates the words in its texts. A short word is stored as two contiguous arrays: its tokens
and the merge ranks of adjacent token pairs. Each step scans for the lowest rank, merges that pair and updates
the two neighboring ranks. Words with the same token count are vectorized as the rows of a matrix.
Scanning is quadratic, so long words, which are rare, use a heap instead. No shuffle is required.
"""

import heapq
import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, make_valid_utf8
from pyspark.sql.types import StructType

from streetgauge.llm.arrays import (
    Ragged,
    find,
    ragged_ranges,
    split_batches,
    split_words,
)

MAX_SHORT_WORD_BYTES = 48
_NO_MERGE = 2**31 - 1
_NUM_BYTE_VALUES = 256
# For a Latin-1 word, this normalizer sequence is equivalent to lowercasing.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# A pre-tokenizer pattern whose matches never include or depend on whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Vocabulary:
    """A byte-level BPE model loaded from a ``tokenizers`` JSON file, with or without an end-of-word suffix.

    The ``tokenizers`` library is used only for normalization and pre-tokenization, which need its Unicode tables.
    """

    def __init__(self, path: str | os.PathLike):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE model")

        model = spec["model"]
        self._decoder = spec["decoder"]
        token_to_id = model["vocab"]
        alphabet = _byte_level_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self.byte_ids = np.array(
            [[token_to_id[char + end] for char in alphabet] for end in ("", suffix)],
            np.int32,
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        self._pairs = np.sort(pairs)
        self._ranks = np.argsort(pairs)
        self.merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )

        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: self._spelling(token) if self._decoder else token.encode()
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self._tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

        special = (
            "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_special = regex.compile(f"({special})")
        self._unusual = regex.compile(rf"[^!-~¡-ÿ]|{special}")
        self._word_pattern = regex.compile(_WORD_PATTERN)
        self.by_word = (spec["normalizer"] or {}).get(
            "normalizers"
        ) == _LOWERCASE_NORMALIZERS and _get_pre_tokenizer_steps(spec) == [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                **_get_pre_tokenizer_steps(spec)[-1],
                "add_prefix_space": False,
                "use_regex": False,
            },
        ]
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    @classmethod
    def named(
        cls, name: str = "word_bpe_49k.json", directory: str | None = None
    ) -> "Vocabulary":
        """Load a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"], name))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE`` if it has no merge rule."""
        found, indices = find(self._pairs, left.astype(np.int64) << 32 | right)
        ranks = np.full(left.shape, _NO_MERGE, np.int32)
        ranks[found] = self._ranks[indices]
        return ranks

    @cached_property
    def rank_of(self) -> dict[tuple[int, int], int]:
        """A mapping from token pair to merge rank, for single-pair lookups."""
        pairs = (divmod(pair, 2**32) for pair in self._pairs.tolist())
        return dict(zip(pairs, self._ranks.tolist(), strict=True))

    def words(self, text: str) -> list[bytes]:
        """Pre-tokenize text into independently merged words. Special tokens get a 0xFF prefix, invalid in UTF-8."""
        if self.by_word and not self._unusual.search(text):
            return [word.encode() for word in self._word_pattern.findall(text.lower())]
        words = []
        for index, segment in enumerate(self._around_special.split(text)):
            if index % 2:
                words.append(b"\xff" + segment.encode())
            else:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                words += [
                    self._spelling(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def texts(self, ids: Ragged) -> pa.Array:
        """Decode lists of token ids. If the model has no decoder, tokens are joined with spaces."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self._tokens)))
        tokens = Ragged(self._tokens.take(valid_ids.values), valid_ids.sizes).to_arrow()
        if not self._decoder:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _spelling(self, token: str) -> bytes:
        return token.translate(self._to_bytes).encode("latin-1")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each text's token ``ids``, without added special tokens, truncation or padding.

    Null text produces no tokens, invalid UTF-8 is replaced with U+FFFD, and special tokens in the text map to
    their ids. Rows are encoded independently, including duplicates. Other columns are ignored, and empty input
    produces empty output.
    """
    return _map_batches(
        _with_valid_utf8(docs),
        keep,
        "text",
        "ids array<int>",
        lambda texts: [_encode_texts(vocabulary, texts).to_arrow()],
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from each row's ``ids``, skipping null and unknown ids."""
    compacted = encoded.withColumn("ids", array_compact("ids"))
    return _map_batches(
        compacted,
        keep,
        "ids",
        "text string",
        lambda ids: [vocabulary.texts(Ragged.of(ids))],
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single pass.

    Returns ``n_tokens``, the ids ``packed`` as little-endian unsigned 32-bit integers, and the ``decoded`` text.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _encode_texts(vocabulary, texts)
        packed = [
            row_ids.tobytes()
            for row_ids in np.split(ids.values.astype("<u4"), ids.offsets[1:-1])
        ]
        return [
            pa.array(ids.sizes, pa.int64()),
            pa.array(packed, pa.binary()),
            vocabulary.texts(ids),
        ]

    return _map_batches(
        _with_valid_utf8(docs),
        keep,
        "text",
        "n_tokens long, packed binary, decoded string",
        encode_and_decode,
    )


def _with_valid_utf8(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _map_batches(
    df: DataFrame,
    keep: Sequence[str],
    input_col: str,
    output_ddl: str,
    compute: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Compute the columns declared in ``output_ddl`` from ``input_col``, in Arrow batches of bounded size."""
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.select(*keep).drop(*output_schema.names).schema

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, input_col):
            columns = batch.select(passthrough_schema.names).columns + compute(
                batch[input_col]
            )
            yield pa.record_batch(
                columns, passthrough_schema.names + output_schema.names
            )

    return df.select(*dict.fromkeys([*passthrough_schema.names, input_col])).mapInArrow(
        process_batches, StructType([*passthrough_schema, *output_schema])
    )


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> Ragged:
    """Pre-tokenize the texts, merge each distinct word once, and gather the token ids for each text."""
    if vocabulary.by_word:
        chunks, chunk_ids_by_text = split_words(texts)
    else:
        chunks, chunk_ids_by_text = texts.fill_null(""), Ragged(
            np.arange(len(texts)), np.ones(len(texts), int)
        )
    chunk_words = [
        vocabulary.words(chunk) for chunk in chunks.to_numpy(zero_copy_only=False)
    ]
    words = pa.array(
        list(chain.from_iterable(chunk_words)), pa.binary()
    ).dictionary_encode()
    word_ids_by_chunk = Ragged(
        np.asarray(words.indices),
        np.fromiter(map(len, chunk_words), int, len(chunk_words)),
    )
    return _gather_lists(
        _gather_lists(_merge_words(vocabulary, words.dictionary), word_ids_by_chunk),
        chunk_ids_by_text,
    )


def _gather_lists(lists: Ragged, indices: Ragged) -> Ragged:
    """For each row of ``indices``, concatenate the entries of ``lists`` that it references."""
    positions = ragged_ranges(
        lists.offsets[indices.values], lists.sizes[indices.values]
    )
    return Ragged(
        lists.values[positions.values], Ragged(positions.sizes, indices.sizes).sums()
    )


def _merge_words(vocabulary: Vocabulary, words: pa.Array) -> Ragged:
    """Return each word's token ids. Merged tokens overwrite its byte tokens in place, and the rest is truncated."""
    word_bytes = Ragged(
        np.frombuffer(b"".join(words.to_numpy(False)), np.uint8),
        np.asarray(pc.binary_length(words)),
    )
    tokens = vocabulary.byte_ids[0, word_bytes.values]
    starts = word_bytes.offsets[:-1]
    sizes = word_bytes.sizes.copy()
    tokens[starts + sizes - 1] = vocabulary.byte_ids[
        1, word_bytes.values[starts + sizes - 1]
    ]
    for word_id in np.flatnonzero(word_bytes.values[starts] == 0xFF):
        tokens[starts[word_id]], sizes[word_id] = (
            vocabulary.special[words[word_id].as_py()[1:].decode()],
            1,
        )

    short_sizes = np.where(sizes > MAX_SHORT_WORD_BYTES, 0, sizes)
    for word_id in np.flatnonzero(sizes > MAX_SHORT_WORD_BYTES):
        merged = _merge_long(vocabulary, tokens[starts[word_id] :][: sizes[word_id]])
        tokens[starts[word_id] :][: len(merged)], sizes[word_id] = merged, len(merged)
    for word_ids, parts in _merge_short(vocabulary, tokens, starts, short_sizes):
        tokens[starts[word_ids, None] + np.arange(parts.shape[1])], sizes[word_ids] = (
            parts,
            parts.shape[1],
        )
    return Ragged(tokens[ragged_ranges(starts, sizes).values], sizes)


def _merge_short(
    vocabulary: Vocabulary, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and tokens of fully merged words. Each merge step shrinks the matrices by one column."""
    max_width = max(sizes.max(initial=0), 1)
    word_ids = np.empty(0, int)
    parts = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width - 1), np.int32)
    for width in range(max_width, 1, -1):
        new_word_ids = np.flatnonzero(sizes == width)
        new_parts = tokens[starts[new_word_ids, None] + np.arange(width)]
        word_ids = np.concatenate([word_ids, new_word_ids])
        parts = np.concatenate([parts, new_parts])
        ranks = np.concatenate(
            [ranks, vocabulary.ranks(new_parts[:, :-1], new_parts[:, 1:])]
        )

        merge_pos = ranks.argmin(axis=1)
        can_merge = ranks[np.arange(len(merge_pos)), merge_pos] != _NO_MERGE
        yield word_ids[~can_merge], parts[~can_merge]
        word_ids = word_ids[can_merge]
        parts = parts[can_merge]
        ranks = ranks[can_merge]
        merge_pos = merge_pos[can_merge]

        rows = np.arange(len(merge_pos))
        parts[rows, merge_pos] = vocabulary.merged[ranks[rows, merge_pos]]
        parts = np.where(
            np.arange(width - 1) <= merge_pos[:, None], parts[:, :-1], parts[:, 1:]
        )
        ranks = np.where(
            np.arange(width - 2) < merge_pos[:, None], ranks[:, :-1], ranks[:, 1:]
        )
        for boundary in (merge_pos - 1, merge_pos):
            row = rows[(boundary >= 0) & (boundary < width - 2)]
            ranks[row, boundary[row]] = vocabulary.ranks(
                parts[row, boundary[row]], parts[row, boundary[row] + 1]
            )
    yield word_ids, parts


def _merge_long(vocabulary: Vocabulary, tokens: np.ndarray) -> list[int]:
    """Merge a long word in the same order as :func:`_merge_short`, using a linked list and a min-heap of pairs."""
    parts = [*tokens.tolist(), None]
    pair_ranks = vocabulary.rank_of
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(parts) + 1))
    heap = sorted(
        (pair_ranks[pair], pos)
        for pos, pair in enumerate(pairwise(parts))
        if pair in pair_ranks
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if pair_ranks.get((parts[pos], parts[next_pos[pos]])) != rank:
            continue
        parts[pos], parts[next_pos[pos]] = int(vocabulary.merged[rank]), None
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if (pair := (parts[left], parts[right])) in pair_ranks:
                heapq.heappush(heap, (pair_ranks[pair], left))
    return [part for part in parts if part is not None]


def _get_pre_tokenizer_steps(spec: dict) -> list[dict]:
    """Return the pre-tokenizer steps of a tokenizer spec."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    """Return whether a tokenizer spec is byte-level BPE with no unsupported options that would change its tokens."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        token["normalized"] and spec["normalizer"] for token in added_tokens
    ]
    step_types = [
        step.get("type")
        for step in (_get_pre_tokenizer_steps(spec)[-1], spec["decoder"])
        if step is not None
    ]
    return (
        "merges" in model
        and set(step_types) == {"ByteLevel"}
        and not any(unsupported_options)
    )


def _byte_level_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: printable non-space bytes map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(_NUM_BYTE_VALUES, 2 * _NUM_BYTE_VALUES))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(_NUM_BYTE_VALUES))
    ]
