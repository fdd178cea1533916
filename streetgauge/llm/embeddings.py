"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002) and exact verification.

A vector's bucket in each hash table is given by the signs of its projections onto that table's hyperplanes.
Vectors that share a bucket in any table are candidates, which are verified by exact cosine similarity. The bucket
join shuffles only ids; a vector is shuffled only to the tiles where it may have a candidate.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from streetgauge.llm.arrays import Ragged, splitmix64
from streetgauge.llm.inputs import deduplicate_by_id
from streetgauge.llm.linking import (
    BLOCK_ITEMS,
    SEARCH_COLUMNS,
    assign_similarity_components,
)
from streetgauge.sources.scratch import scratch_tables

_EXTRA_HASH_BITS = 5
_CHUNK_ROWS = 1024
_ITEM_SCHEMA = (
    f"item long, copies long, label string, content array<double>, {SEARCH_COLUMNS}"
)


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_probability: float = 1e-5,
    seed: int = 0,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Vectors with the same ``label`` are linked if the cosine similarity of their ``embedding``, in double precision,
    is at least ``threshold``. There are no false positives. A pair exactly at the threshold is missed with
    probability ``miss_probability``, and more similar pairs far less often. The minimum id in a component is its
    ``component_id`` and is marked as ``kept``.

    A vector has no links if it or its label is null, or if it is empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    greatest vector. A row with a null id is kept and has a null component. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold and the chance of a miss must be between 0 and 1"
        )
    embeddings = vectors.selectExpr(
        "cast(vec_id AS long) AS id",
        "cast(embedding AS array<double>) AS content",
        "cast(label AS string) AS label",
    )
    is_finite = forall("content", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & is_finite
        & exists("content", lambda x: x != 0)
    )
    fingerprint = struct(
        *(
            xxhash64(lit(half), "label", "content").alias(half)
            for half in ("high", "low")
        )
    )
    embeddings = deduplicate_by_id(embeddings, "id", "content").withColumn(
        "fingerprint", when(is_valid, fingerprint)
    )

    with scratch_tables(vectors.sparkSession) as materialize:
        distinct_vectors = materialize(
            embeddings.where(is_valid)
            .groupBy("fingerprint", "label", "content")
            .agg(F.min("id").alias("item"), count("*").alias("copies"))
        )
        max_vectors_per_label = (
            distinct_vectors.groupBy("label").count().agg(F.max("count")).first()[0]
            or 1
        )
        num_bits, num_tables = choose_lsh_params(
            max_vectors_per_label, threshold, miss_probability
        )
        family_bits = min(
            (8 * max_vectors_per_label // block_items).bit_length(), num_bits
        )
        scoped_vectors = distinct_vectors.drop("fingerprint").withColumn(
            "scope", xxhash64("label", size("content"))
        )
        items = scoped_vectors.mapInArrow(
            lambda batches: _compute_lsh_keys(
                batches, num_bits, num_tables, family_bits, seed
            ),
            _ITEM_SCHEMA,
        )
        members = (
            embeddings.select("id", "fingerprint")
            .join(distinct_vectors, "fingerprint", "left")
            .select("id", "item", "copies")
        )
        components = assign_similarity_components(
            members,
            materialize(items),
            lambda left, right: _verify_cosine_similarity(left, right, threshold),
            block_items,
        )
    is_representative = col("id").eqNullSafe(col("component_id"))
    return components.select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_probability: float
) -> tuple[int, int]:
    """Return enough bits per table to separate unrelated vectors, and enough tables to meet the recall target."""
    num_bits = num_vectors.bit_length() + _EXTRA_HASH_BITS
    collision_probability = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, math.ceil(
        math.log(miss_probability) / math.log1p(-collision_probability)
    )


def _compute_lsh_keys(
    batches: Iterator[pa.RecordBatch],
    num_bits: int,
    num_tables: int,
    family_bits: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Add ``keys`` (the vector's bucket in each table) and ``family`` (a hash of a few bits from the first table)."""
    for batch in batches:
        dimensions = np.asarray(pc.list_value_length(batch["content"]))
        for dim in np.unique(dimensions):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (dim, num_tables * num_bits)
            )
            for chunk in pa.table(batch.filter(dimensions == dim)).to_batches(
                _CHUNK_ROWS
            ):
                signs = (
                    _to_scaled_matrix(Ragged.of(chunk["content"]), dim) @ hyperplanes
                    > 0
                ).reshape(-1, num_tables, num_bits)
                hash_codes = signs @ (1 << np.arange(num_bits))
                scope = np.asarray(chunk["scope"])
                keys = splitmix64(
                    splitmix64(scope[:, None] + np.arange(num_tables)) + hash_codes
                )
                search_columns = {
                    "family": splitmix64(scope + hash_codes[:, 0] % 2**family_bits),
                    "keys": Ragged(
                        keys.ravel(), np.full(len(chunk), num_tables)
                    ).to_arrow(),
                    "indexed": np.full(len(chunk), num_tables),
                    "needed": np.full(len(chunk), 1),
                }
                yield pa.record_batch(
                    {
                        name: chunk[name]
                        for name in ("item", "copies", "label", "content")
                    }
                    | search_columns
                )


def _to_scaled_matrix(vectors: Ragged, width: int) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Scaling each row by a power of two is exact and prevents overflow."""
    matrix = np.zeros((len(vectors.sizes), width))
    matrix[vectors.owners, vectors.positions] = vectors.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify_cosine_similarity(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    left_vectors = Ragged.of(left["content"])
    right_vectors = Ragged.of(right["content"])
    a, b = (
        _to_scaled_matrix(
            side, max(left_vectors.sizes.max(), right_vectors.sizes.max())
        )
        for side in (left_vectors, right_vectors)
    )
    similarities = (
        a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    )
    label_codes = [
        np.asarray(pc.index_in(side["label"], left["label"].unique()).fill_null(-1))
        for side in (left, right)
    ]
    return (
        (similarities >= threshold)
        & np.equal.outer(*label_codes)
        & np.equal.outer(left_vectors.sizes, right_vectors.sizes)
    )
