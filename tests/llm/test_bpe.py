import hashlib
import json
import os
import random
import struct
import sys
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from streetgauge.llm import bpe, queries
from streetgauge.llm.inputs import load
from tests.llm.support import collect_by_doc_id, documents, with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan, collect_rows, table

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def edge_case_texts():
    rng = random.Random(0)
    fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'S",
        "'re",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
    ]
    fragments += [
        "漢字",
        "\U0001f600",
        "the",
        "ing",
        " ",
        " ",
        "\u2003",
        "\u200b",
        "12",
        "\ufeff",
        *map(chr, range(256)),
    ]
    unicode_sample = [
        chr(code)
        for code in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code < 0xE000
    ]
    return [
        *(
            None,
            "",
            " \n ",
            "<|endoftext|>",
            "a",
            "a",
            " ".join(map(chr, range(600))),
            "a".join(unicode_sample),
        ),
        *(
            "".join(
                rng.choices(fragments[: rng.choice([18, 274])], k=rng.randrange(40))
            )
            for _ in range(600)
        ),
        *(
            char * count
            for char in "a!é"
            for count in range(1, 2 * bpe.MAX_SHORT_WORD_BYTES)
        ),
        "".join(rng.choices("etaoinshr", k=200_000)),
        "word " * 600_000,
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_and_decode_match_tokenizers_library(name):
    texts = edge_case_texts()
    vocabulary = bpe.Vocabulary.named(name)
    tokenizer = library(name)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded = bpe.encode(
        with_conflicting_columns(documents(texts)), vocabulary, keep=["doc_id", "ids"]
    )
    assert collect_by_doc_id(encoded, "ids") == expected_ids
    decoded = collect_by_doc_id(bpe.decode(encoded, vocabulary), "text")
    assert decoded == [
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert name != BYTES or decoded == [text or "" for text in texts]


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT 0 AS doc_id, string(x'61FF62') AS text")
    assert collect_by_doc_id(
        bpe.round_trip(invalid_df, bpe.Vocabulary.named(BYTES)), "decoded"
    ) == ["a\ufffdb"]


def test_decode_skips_null_and_out_of_range_ids():
    encoded = table(
        "doc_id long, ids array<long>",
        enumerate([None, [], [320, None, -1, 10**12, 321]]),
    )
    assert collect_by_doc_id(bpe.decode(encoded, bpe.Vocabulary.named()), "text") == [
        "",
        "",
        "a</w> b</w>",
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_round_trip_handles_empty_null_and_blank_input(texts):
    encoded = bpe.round_trip(documents(texts), bpe.Vocabulary.named())
    assert_same_rows(encoded, [(i, 0, b"", "") for i in range(len(texts))])


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], WORDS).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / WORDS).write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        bpe.Vocabulary(tmp_path / WORDS)


def test_query_matches_tokenizers_library(spark, tables):
    tokenizer, expected = library(WORDS), []
    for doc_id, text in collect_rows(
        load(spark, tables, "documents"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    encoded = queries.encoded_documents(spark, tables)
    assert "Exchange" not in get_query_plan(encoded)
    assert_same_rows(encoded, expected)
