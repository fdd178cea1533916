"""Exact substring deduplication: remove repeated passages using seed-and-extend matching.

1. **Seed.** Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each
   window as its *anchor*, so identical windows select the same one. The windows that select one occurrence of
   an anchor form its *stretch*. Documents are joined on anchors, and anchors that occur only once are dropped.
2. **Extend.** Occurrences with identical stretches match in full. The others (*followers*) are extended word by
   word in both directions against one reference occurrence of their anchor (the *leader*), which takes one
   comparison each instead of an all-pairs comparison.
3. **Compare followers.** Two followers may still match beyond the point where both diverge from the leader, so
   the windows that extend past that point are compared with each other.
4. **Merge into maximal repeats.** Matches at least one window long are merged where they overlap or are adjacent.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    inline,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from streetgauge.llm.arrays import HashedWords, ragged_ranges, find_runs, split_batches
from streetgauge.llm.inputs import deduplicate_by_id
from streetgauge.llm.text import between, total, extract_words
from streetgauge.sources.scratch import Writer, scratch_tables, written

_SPAN_COLUMNS = ("doc_id", "start", "end")
_ANCHOR_SCHEMA = (
    "doc_id long, anchor long, stretch long, start int, position int, end int"
)


def remove_repeats(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 8
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document, and all are detected on the original
    input. The result has one row per document: ``doc_id``, the remaining words joined by spaces as ``text``,
    ``n_words``, ``n_removed``, and the removed ``spans`` as returned by :func:`find_repeated_spans`.

    Null text becomes an empty string. Rows are deduplicated by id, keeping the lexicographically greatest text;
    rows with a null id are excluded from matching and keep their words. Other columns are ignored, and empty
    input yields empty output.
    """
    texts = _prepare_texts(docs)
    spans = _find_spans(texts, min_words, anchor_words)
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    joined = texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        extract_words(col("text")).alias("words"),
        coalesce("spans", array()).alias("spans"),
    )
    return joined.select(
        "doc_id",
        concat_ws(" ", flatten(between(col("words"), col("spans")))).alias("text"),
        size("words").cast("long").alias("n_words"),
        total(transform("spans", lambda span: span["end"] - span["start"])).alias(
            "n_removed"
        ),
        "spans",
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 8
) -> DataFrame:
    """Return the maximal repeated passages as ``doc_id``, ``start`` and ``end``.

    Offsets are zero-based word positions with an exclusive end. ``anchor_words`` affects only performance.
    Identical stretches and windows are detected by comparing two 64-bit hashes. Nulls and duplicate ids are
    handled as in :func:`remove_repeats`.
    """
    return _find_spans(_prepare_texts(docs), min_words, anchor_words)


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def _find_spans(texts: DataFrame, window_size: int, anchor_words: int) -> DataFrame:
    if min(window_size, anchor_words) < 1:
        raise ValueError("a repeat and an anchor need at least one word")
    texts, anchor_words = texts.dropna(), min(anchor_words, window_size)
    with scratch_tables(texts.sparkSession) as materialize:
        anchors = materialize(
            texts.mapInArrow(
                lambda batches: _winnow(batches, window_size, anchor_words),
                _ANCHOR_SCHEMA,
            )
        )
        # Materialize each step: Spark only splits a skewed join key if no aggregate depends on the same shuffle.
        repeated_anchors = materialize(
            anchors.groupBy("anchor").count().where("count > 1")
        )
        seeds = materialize(
            anchors.join(repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        )
        first_occurrence = F.min(struct("doc_id", "start", "position", "end")).alias(
            "first"
        )
        variants = seeds.groupBy("anchor", "stretch").agg(
            count("*").alias("copies"), first_occurrence
        )
        variants = materialize(
            variants.select("anchor", "stretch", "copies", "first.*")
        )

        full_match_spans = seeds.join(
            variants.where("copies > 1"), ["anchor", "stretch"], "left_semi"
        ).select(*_SPAN_COLUMNS)
        matches = materialize(
            _extend_matches(
                materialize(_with_anchor_context(variants, texts, materialize)),
                window_size,
            )
        )
        extended_spans = matches.where(col("length") >= window_size).select(
            inline("sides")
        )
        return written(
            _merge_spans(
                full_match_spans.union(extended_spans).union(
                    _match_among_followers(matches, window_size, materialize)
                )
            )
        )


def _winnow(
    batches: Iterator[pa.RecordBatch], window_size: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor with its ``position`` and the bounds and fingerprint of its stretch."""
    for batch in split_batches(batches):
        words = HashedWords(batch["text"])
        windows = ragged_ranges(
            words.starts, np.maximum(words.sizes - window_size + 1, 0)
        )
        if not len(windows.values):
            continue
        ngram_starts = np.arange(words.count - anchor_words + 1)
        ngram_hashes = words.fingerprints(ngram_starts, ngram_starts + anchor_words)
        # Pack the position into the low 32 bits of each hash, so the minimum gives the argmin (leftmost on ties).
        min_positions = (
            _sliding_minimum(
                ngram_hashes >> 32 << 32 | ngram_starts, window_size - anchor_words + 1
            )[windows.values]
            & 2**32 - 1
        )
        run_starts, run_lengths = find_runs(min_positions)
        doc_indices, positions, starts = (
            windows.owners[run_starts],
            min_positions[run_starts],
            windows.values[run_starts],
        )
        ends = starts + run_lengths - 1 + window_size
        bounds = {"start": starts, "position": positions, "end": ends}
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "anchor": ngram_hashes[positions],
                "stretch": words.fingerprints(starts, ends),
                **{
                    name: (bound - words.starts[doc_indices]).astype(np.int32)
                    for name, bound in bounds.items()
                },
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _with_anchor_context(
    variants: DataFrame, texts: DataFrame, materialize: Writer
) -> DataFrame:
    """For anchors with several distinct stretches, fetch the ``passage`` of each and mark one as the leader."""
    anchor_stats = variants.groupBy("anchor").agg(
        F.min("stretch").alias("leader"), count("*").alias("variants")
    )
    candidates = variants.join(
        materialize(anchor_stats.where("variants > 1")), "anchor"
    )
    request = struct(
        "anchor",
        "start",
        "position",
        "end",
        (col("stretch") == col("leader")).alias("leads"),
    )
    requests_by_doc = candidates.groupBy("doc_id").agg(
        collect_list(request).alias("requests")
    )
    tokenized_docs = texts.join(
        requests_by_doc.hint("shuffle_hash"), "doc_id"
    ).withColumn("words", extract_words(col("text")))
    return tokenized_docs.select("doc_id", "words", inline("requests")).selectExpr(
        "anchor",
        "leads",
        "doc_id",
        "position",
        "position - start AS before",
        "concat_ws(' ', slice(words, start + 1, end - start)) AS passage",
    )


def _extend_matches(anchor_contexts: DataFrame, window_size: int) -> DataFrame:
    """Match each follower against its leader, returning the match ``length`` and its span on both ``sides``.

    ``rest`` holds the start and fingerprint of each follower window that the match does not cover.
    """
    leader = struct("doc_id", "position", "before", "passage").alias("leader")
    pairs = (
        anchor_contexts.where(~col("leads"))
        .join(anchor_contexts.where("leads").select("anchor", leader), "anchor")
        .withColumns(
            {"words": split("passage", " "), "leading": split("leader.passage", " ")}
        )
    )
    (follower_left, follower_right), (leader_left, leader_right) = _split_context(
        "words", "before"
    ), _split_context("leading", "leader.before")
    pairs = pairs.withColumns(
        {
            "left": _common_prefix_length(follower_left, leader_left),
            "right": _common_prefix_length(follower_right, leader_right),
        }
    )
    left_length = col("left")
    right_length = col("right")
    anchor_offset = col("before")

    def build_span(doc_id_col: str, position_col: str) -> Column:
        start = col(position_col) - left_length
        end = col(position_col) + right_length
        return struct(
            col(doc_id_col).alias("doc_id"), start.alias("start"), end.alias("end")
        )

    def fingerprint_window(offset: Column) -> Column:
        fingerprint = xxhash64(F.slice("words", offset + 1, window_size))
        return struct(
            (col("position") - anchor_offset + offset).alias("start"),
            fingerprint.alias("fingerprint"),
        )

    offsets = sequence(lit(0), size("words") - window_size)
    unmatched_offsets = F.filter(
        offsets,
        lambda offset: (offset < anchor_offset - left_length)
        | (offset + window_size > anchor_offset + right_length),
    )
    return pairs.select(
        "anchor",
        "doc_id",
        (left_length + right_length).alias("length"),
        array(
            build_span("doc_id", "position"),
            build_span("leader.doc_id", "leader.position"),
        ).alias("sides"),
        transform(unmatched_offsets, fingerprint_window).alias("rest"),
    )


def _split_context(words_col: str, anchor_offset_col: str) -> tuple[Column, Column]:
    """Return the words before the anchor in reverse order, and the words from its start onwards."""
    return reverse(F.slice(words_col, 1, col(anchor_offset_col))), F.slice(
        words_col, col(anchor_offset_col) + 1, size(words_col)
    )


def _common_prefix_length(words: Column, other_words: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(
        words, other_words, lambda word, other_word: word.eqNullSafe(other_word)
    )
    return (array_position(concat(is_equal, array(lit(False))), False) - 1).cast("int")


def _match_among_followers(
    matches: DataFrame, window_size: int, materialize: Writer
) -> DataFrame:
    """Return the spans of windows that followers share with each other but not with their leader."""
    unmatched_windows = matches.select("anchor", "doc_id", inline("rest"))
    repeated_fingerprints = materialize(
        unmatched_windows.groupBy("anchor", "fingerprint").count().where("count > 1")
    )
    repeated_windows = unmatched_windows.join(
        repeated_fingerprints.hint("shuffle_hash"),
        ["anchor", "fingerprint"],
        "left_semi",
    )
    return repeated_windows.select(
        "doc_id", "start", (col("start") + window_size).alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. After deduplication, document length bounds each window partition."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_spans = spans.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    flagged_spans = longest_spans.withColumn(
        "opens", coalesce(col("start") > previous_max_end, lit(True))
    )
    numbered_spans = flagged_spans.withColumn(
        "repeat", count_if("opens").over(doc_window)
    )
    merged_spans = numbered_spans.groupBy("doc_id", "repeat").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_spans.select(*_SPAN_COLUMNS)
