"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

All sets are sorted in one global order, rarest shingle first. At threshold ``t``, a set of ``n`` shingles shares at
least ``ceil(t * n)`` with any similar set, so the first ``n - ceil(t * n) + m`` shingles of two similar sets have
at least ``m`` in common (Wang, Li and Feng, 2012). Each document uses the ``m`` with the lowest estimated cost: a
longer prefix needs more lookups but leaves fewer candidates to verify. The smaller set of a similar pair shares at
least ``ceil(2 * t * n / (1 + t))`` shingles, so it can be indexed by a shorter prefix. This prunes pairs of pages
that share a template but fall below the threshold.

Texts are scanned twice and never shuffled. Shingles unique to one document are dropped after counting, as are
documents whose prefix contains only such shingles, which eliminates most documents.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, pmod, when

from streetgauge.llm.arrays import (
    HashedWords,
    Ragged,
    find,
    next_prime,
    ragged_ranges,
    find_runs,
    splitmix64,
    split_batches,
)
from streetgauge.llm.inputs import deduplicate_by_id
from streetgauge.llm.linking import (
    BLOCK_ITEMS,
    SEARCH_COLUMNS,
    assign_similarity_components,
    intersection_sizes,
)
from streetgauge.session import get_shuffle_partitions
from streetgauge.sources.scratch import scratch_tables

MAX_MATCHES = 8
MAX_HOT_SHINGLES = 500_000
_SHINGLES_PER_BUCKET = 1_500_000
_MIN_BUCKETS = 31
_PROBE_INTERVAL = 1024
_MIN_HOT_PROBES = 4
# Cost of comparing one shingle in a tile, relative to shuffling one inverted index entry.
_COMPARISON_COST = 0.02
_PREFIX_SCHEMA = (
    f"item long, copies long, size long, content array<long>, {SEARCH_COLUMNS}"
)


def group_similar_documents(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id``.

    Each document is represented by its set of distinct shingles after ASCII lowercasing; a text with fewer than
    ``shingle_words`` words is a single shingle. Documents are linked if their Jaccard similarity is at least
    ``threshold``. ``n_links`` counts a document's direct links, and ``component_id`` is the minimum id in its
    connected component. Shingles are compared by their 64-bit hashes.

    Null or blank text has no shingles and no links. Rows are deduplicated by id, keeping the greatest text. A row
    with a null id has no links and a null component. Other columns are ignored, and empty input produces empty
    output. Identical sets are processed once; distinct near-duplicates are compared pairwise, in tiles.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    with scratch_tables(docs.sparkSession) as materialize:
        schema = "id long, n_shingles long, fingerprint binary, probes array<long>"
        set_summaries = materialize(
            texts.mapInArrow(
                lambda batches: _summarize_shingle_sets(batches, shingle_words), schema
            )
        )
        is_valid = col("id").isNotNull() & (col("n_shingles") > 0)
        distinct_sets = materialize(
            set_summaries.where(is_valid)
            .groupBy("fingerprint")
            .agg(
                F.min("id").alias("item"),
                count("*").alias("copies"),
                F.max("n_shingles").alias("size"),
            )
        )
        total_shingles = set_summaries.agg(F.sum("n_shingles")).first()[0] or 0
        # A prime bucket count distributes ids evenly even if they have a fixed stride.
        num_buckets = next_prime(
            max(
                math.ceil(total_shingles / _SHINGLES_PER_BUCKET),
                get_shuffle_partitions(docs),
                _MIN_BUCKETS,
            )
        )
        shared_shingles = _find_shared_shingles(
            texts.dropna(),
            shingle_words,
            num_buckets,
            _find_hot_shingles(set_summaries),
        )
        sets_by_bucket = _group_buckets_round_robin(
            distinct_sets.withColumn(
                "bucket", pmod("item", lit(num_buckets)).cast("int")
            )
        )
        items = sets_by_bucket.cogroup(
            _group_buckets_round_robin(shared_shingles)
        ).applyInArrow(
            lambda bucket_sets, postings: _build_prefixes(
                bucket_sets, postings, min_similarity
            ),
            _PREFIX_SCHEMA,
        )
        members = set_summaries.select(
            "id", "n_shingles", when(is_valid, col("fingerprint")).alias("fingerprint")
        )
        members = members.join(distinct_sets, "fingerprint", "left").drop(
            "fingerprint", "size"
        )
        components = assign_similarity_components(
            members,
            materialize(items),
            lambda left, right: _verify_jaccard_similarity(left, right, min_similarity),
            block_items,
        )
    return components.select(
        col("id").alias("doc_id"), "n_shingles", "n_links", "component_id"
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words = HashedWords(pc.ascii_lower(texts))
    widths = np.minimum(words.sizes, shingle_words)
    starts = ragged_ranges(
        words.starts, np.where(widths > 0, words.sizes - widths + 1, 0)
    )
    hashes = words.fingerprints(
        starts.values, starts.values + np.repeat(widths, starts.sizes)
    )
    for start, end in pairwise(starts.offsets.tolist()):
        hashes[start:end].sort()
    return Ragged(hashes, starts.sizes).where(
        (starts.positions == 0) | (hashes != np.roll(hashes, 1))
    )


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, 128-bit fingerprint and a hash-based sample of its shingles (``probes``)."""
    for batch in split_batches(batches):
        shingle_sets = _hash_shingles(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.values[start:end])
            for start, end in pairwise(shingle_sets.offsets.tolist())
        ]
        sampling_hashes = splitmix64(
            shingle_sets.values
            ^ np.repeat(np.asarray(batch["doc_id"].fill_null(0)), shingle_sets.sizes)
        )
        sampled_shingles = shingle_sets.where(
            sampling_hashes % _PROBE_INTERVAL == 0
        ).to_arrow()
        columns = [
            batch["doc_id"],
            shingle_sets.sizes,
            pa.array(digests, pa.binary()),
            sampled_shingles,
        ]
        yield pa.record_batch(
            columns, names=["id", "n_shingles", "fingerprint", "probes"]
        )


def _find_hot_shingles(set_summaries: DataFrame) -> pa.Table:
    """Collect the shingles that would skew a bucket, sorted by hash, with estimated frequencies (at most 8 MB).

    The list only affects load balancing. The join result is the same for any list, because prefix filtering is
    correct under any global shingle order.
    """
    sample_counts = (
        set_summaries.select(explode("probes").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = (
        sample_counts.where(col("count") >= _MIN_HOT_PROBES)
        .orderBy(desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    return (
        hot_shingles.select(
            "shingle", (col("count") * _PROBE_INTERVAL).alias("frequency")
        )
        .toArrow()
        .sort_by("shingle")
    )


def _find_shared_shingles(
    texts: DataFrame, shingle_words: int, num_buckets: int, hot_shingles: pa.Table
) -> DataFrame:
    """Return postings for shingles that occur in multiple documents, with their frequency, bucketed by document id."""
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        (hot_shingles["shingle"].to_numpy(), hot_shingles["frequency"].to_numpy())
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = _hash_shingles(batch["text"], shingle_words)
            doc_ids = np.repeat(np.asarray(batch["doc_id"]), sizes)
            is_hot, _ = find(hot_broadcast.value[0], shingles)
            salted = shingles.copy()
            salted[is_hot] ^= splitmix64(doc_ids[is_hot])
            yield _pack_by_bucket(salted % num_buckets, item=doc_ids, shingle=shingles)

    def count_shingles(bucket: pa.Table) -> pa.Table:
        doc_ids, shingles = (
            Ragged.of(bucket["item"]).values,
            Ragged.of(bucket["shingle"]).values,
        )
        distinct_shingles, inverse, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_hot, hot_indices = find(hot_broadcast.value[0], distinct_shingles)
        frequencies[is_hot] = hot_broadcast.value[1][hot_indices]
        frequency = np.minimum(frequencies, 2**31 - 1).astype(np.int32)[inverse]
        doc_ids, shingles, frequency = (
            column[frequency > 1] for column in (doc_ids, shingles, frequency)
        )
        return pa.table(
            _pack_by_bucket(
                doc_ids % num_buckets,
                item=doc_ids,
                shingle=shingles,
                frequency=frequency,
            )
        )

    schema = "bucket int, item array<long>, shingle array<long>"
    return _group_buckets_round_robin(
        texts.mapInArrow(emit_postings, schema)
    ).applyInArrow(count_shingles, f"{schema}, frequency array<int>")


def _group_buckets_round_robin(df: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to partitions round-robin. Hash partitioning would cause heavy skew."""
    return df.repartitionById(get_shuffle_partitions(df), "bucket").groupBy("bucket")


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of arrays per bucket, which is far cheaper to shuffle than one row per shingle."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, sizes = find_runs(buckets[order])
    list_columns = {
        name: Ragged(values[order], sizes).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **list_columns}
    )


def _build_prefixes(
    distinct_sets: pa.Table, postings: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the shared shingles and prefix of each set in a bucket that shares enough to reach the threshold."""
    distinct_sets = distinct_sets.select(["item", "copies", "size"]).sort_by("item")
    doc_ids, shingles, frequency = (
        Ragged.of(postings[name]).values for name in ("item", "shingle", "frequency")
    )
    is_representative, set_indices = find(distinct_sets["item"].to_numpy(), doc_ids)
    min_overlap = _ceil_fraction(distinct_sets["size"].to_numpy(), threshold)
    shared_counts = np.bincount(set_indices, minlength=len(distinct_sets))
    is_candidate = shared_counts >= min_overlap

    posting_indices = np.flatnonzero(is_representative)[is_candidate[set_indices]]
    posting_indices = posting_indices[
        np.lexsort(
            (
                shingles[posting_indices],
                frequency[posting_indices],
                set_indices[is_candidate[set_indices]],
            )
        )
    ]
    content = Ragged(shingles[posting_indices], shared_counts[is_candidate])
    frequencies = Ragged(frequency[posting_indices], shared_counts[is_candidate])
    required_matches = choose_prefix_matches(frequencies, min_overlap[is_candidate])
    prefixes = content.where(
        content.positions
        < np.repeat(
            content.sizes - min_overlap[is_candidate] + required_matches, content.sizes
        )
    )
    index_slack = content.sizes - _ceil_fraction(
        distinct_sets["size"].to_numpy()[is_candidate], 2 * threshold / (1 + threshold)
    )

    # Near-duplicates usually share their minimum shingle hash of near-median frequency, which excludes both rare
    # edits and common boilerplate.
    median_frequency = np.repeat(
        frequencies.values[content.offsets[:-1] + content.sizes // 2], content.sizes
    )
    is_typical = (frequencies.values // 2 <= median_frequency) & (
        median_frequency // 2 <= frequencies.values
    )
    typical_shingles = content.where(is_typical)
    new_columns = {
        "content": content.to_arrow(),
        "family": np.minimum.reduceat(
            typical_shingles.values, typical_shingles.offsets[:-1]
        ),
        "keys": prefixes.to_arrow(),
        "indexed": np.where(index_slack >= 0, index_slack + required_matches, 0),
        "needed": required_matches,
    }
    return pa.table(
        [*distinct_sets.filter(is_candidate).columns, *new_columns.values()],
        names=[*distinct_sets.column_names, *new_columns],
    )


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Compute ``ceil(sizes * fraction)`` exactly, using integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def choose_prefix_matches(frequencies: Ragged, min_overlap: np.ndarray) -> np.ndarray:
    """Choose the cheapest number of required prefix matches for each set.

    ``frequencies`` holds the frequencies of each set's shared shingles in ascending order. A prefix that hits ``e``
    index entries from other sets yields at most ``e / m`` candidates with ``m`` matches.
    """
    match_options = np.minimum(np.arange(1, MAX_MATCHES + 1), min_overlap[:, None])
    cumulative_entries = np.concatenate([[0], np.cumsum(frequencies.values - 1)])
    starts = frequencies.offsets[:-1, None]
    ends = frequencies.offsets[1:, None]
    entries = (
        cumulative_entries[ends - min_overlap[:, None] + match_options]
        - cumulative_entries[starts]
    )
    cost = (
        entries
        + entries / match_options * frequencies.sizes[:, None] * _COMPARISON_COST
    )
    return cost.argmin(axis=1) + 1


def _verify_jaccard_similarity(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> np.ndarray:
    intersection = intersection_sizes(
        Ragged.of(left["content"]), Ragged.of(right["content"])
    ).astype(np.int64)
    union = (
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - intersection
    )
    return intersection * threshold.denominator >= union * threshold.numerator
