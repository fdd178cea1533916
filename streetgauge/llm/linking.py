"""Cluster items that share search keys into connected components without materializing pairs as rows.

Items are partitioned into *blocks* of bounded size, with likely matches colocated. An item is shuffled only to the
blocks that contain enough of its keys. Each pair of blocks forms a *tile*, whose candidates are verified as a matrix.
A tile outputs only each item's link count and a spanning forest. Every pair belongs to exactly one tile, so the
counts are exact, and a large cluster of near-duplicates is spread over many tiles instead of one skewed task.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from streetgauge.llm.arrays import Ragged, find
from streetgauge.operators.graph import connected_components
from streetgauge.session import get_shuffle_partitions
from streetgauge.sources.scratch import scratch_tables, written

BLOCK_ITEMS = 1024
SEARCH_COLUMNS = "family long, keys array<long>, indexed long, needed long"
_NUMBERS_PER_ITEM = 512
_SHORT_LIST = 32
_DENSE_COLUMNS = 2048
_FOUND = "item long, links long, root long"

# Takes two tables of items and returns a boolean matrix marking which pairs of rows are linked.
Verifier = Callable[[pa.Table, pa.Table], np.ndarray]


def assign_similarity_components(
    members: DataFrame,
    items: DataFrame,
    verify: Verifier,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members``, whose exact duplicates are collapsed into ``items``.

    Each member has an ``id``, an ``item`` (the minimum id in its duplicate group) and ``copies`` (the size of that
    group); the last two are null if the member cannot be linked. Each item has ``item``, ``copies``, a ``family``
    (a blocking key shared by likely matches), the ``content`` array, any other columns that ``verify`` reads, and
    distinct ``keys``, of which the first ``indexed`` are searchable by other items. A pair is a candidate if a
    lookup from one item matches the other on at least as many keys as the smaller of their ``needed`` values.
    """
    with scratch_tables(items.sparkSession) as materialize:
        weight = greatest(size("content") / _NUMBERS_PER_ITEM, lit(1.0)) / block_items
        family_sizes = materialize(
            items.groupBy("family").agg(F.sum(weight).alias("blocks"))
        )
        tile_items = _visits(_assign_blocks(items, family_sizes)).join(
            items.drop("family", "indexed"), "item"
        )
        tiles = tile_items.repartition(get_shuffle_partitions(items), "low", "high")
        tile_results = materialize(
            tiles.groupBy("low", "high").applyInArrow(
                lambda tile: _compare_tile(tile, verify), _FOUND
            )
        )
        components = connected_components(
            tile_results.select(col("item").alias("node"), col("root").alias("other"))
        )
        link_counts = tile_results.groupBy("item").agg(F.sum("links").alias("links"))
        linked_items = materialize(
            link_counts.join(components.withColumnRenamed("node", "item"), "item")
        )
        output_columns = {
            "n_links": coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0)),
            "component_id": coalesce("component", "item", "id"),
        }
        clustered_members = members.join(linked_items, "item", "left").withColumns(
            output_columns
        )
        return written(clustered_members.drop("item", "copies", "links", "component"))


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in ``left`` and each set in ``right``.

    Rare values are counted with an inverted index, and frequent values with a dense matrix product.
    """
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int32)
    left_order = np.argsort(left.values)
    right_order = np.argsort(right.values)
    left_values = left.values[left_order]
    rows = left.owners[left_order]
    right_values = right.values[right_order]
    columns = right.owners[right_order]
    cursor = np.searchsorted(right_values, left_values, "left")
    end = np.searchsorted(right_values, left_values, "right")
    is_frequent = end - cursor > _SHORT_LIST

    active = np.flatnonzero(~is_frequent)
    while len(active := active[cursor[active] < end[active]]):
        np.add.at(
            counts.reshape(-1),
            rows[active] * counts.shape[1] + columns[cursor[active]],
            np.int32(1),
        )
        cursor[active] += 1

    frequent_values = np.unique(left_values[is_frequent])
    for start in range(0, len(frequent_values), _DENSE_COLUMNS):
        chunk = frequent_values[start : start + _DENSE_COLUMNS]
        product = (
            _build_incidence_matrix(left_values, rows, len(left.sizes), chunk)
            @ _build_incidence_matrix(right_values, columns, len(right.sizes), chunk).T
        )
        counts += product.astype(np.int32)
    return counts


def _build_incidence_matrix(
    values: np.ndarray,
    row_indices: np.ndarray,
    num_rows: int,
    column_values: np.ndarray,
) -> np.ndarray:
    matrix = np.zeros((num_rows, len(column_values)), np.float32)
    is_present, column_indices = find(column_values, values)
    matrix[row_indices[is_present], column_indices] = 1
    return matrix


def _assign_blocks(items: DataFrame, family_sizes: DataFrame) -> DataFrame:
    """Add ``block``, hashing small families into shared blocks and salting large ones across dedicated blocks."""
    num_shared_blocks = math.ceil(
        2 * (family_sizes.agg(F.sum("blocks")).first()[0] or 1)
    )
    large_families = family_sizes.where(col("blocks") > 0.25)
    dedicated_block = xxhash64("family", pmod(xxhash64("item"), ceil("blocks")))
    block = when(col("blocks").isNotNull(), dedicated_block).otherwise(
        pmod(xxhash64("family"), lit(num_shared_blocks))
    )
    return items.join(large_families, "family", "left").withColumn("block", block)


def _visits(placed: DataFrame) -> DataFrame:
    """Return one row per item and tile ``(low, high)`` in which the item may have a candidate match."""
    postings = placed.select(
        "item", "block", "needed", "indexed", posexplode("keys").alias("place", "key")
    )
    postings = postings.selectExpr(
        "item", "block", "needed", "key", "place < indexed AS is_indexed"
    )
    inverted_index = postings.groupBy("key", col("block").alias("other")).agg(
        F.min("needed").alias("needed_there"),
        count("*").alias("holders"),
        F.max("is_indexed").alias("is_found"),
    )
    # A key only produces candidates if at least one side indexes it, no matter how many items contain it.
    unindexed_hits = postings.where("NOT is_indexed").join(
        inverted_index.where("is_found"), "key"
    )
    hits = (
        postings.where("is_indexed")
        .join(inverted_index, "key")
        .union(unindexed_hits)
        .where("other <> block OR holders > 1")
    )
    has_enough_hits = count("*") >= F.min(least("needed", "needed_there"))
    candidate_blocks = (
        hits.groupBy("item", "block", "other")
        .agg(has_enough_hits.alias("enough"))
        .where("enough")
    )
    return candidate_blocks.selectExpr(
        "item", "block", "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _compare_tile(tile: pa.Table, verify: Verifier) -> pa.Table:
    """Return each linked item with its link count and component root (minimum item id) within the tile."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    left = tile.filter(blocks == low)
    right = tile.filter(blocks == high)
    required_matches = np.minimum.outer(
        left["needed"].to_numpy(), right["needed"].to_numpy()
    )
    links = (
        intersection_sizes(Ragged.of(left["keys"]), Ragged.of(right["keys"]))
        >= required_matches
    )
    if low == high:
        links = np.triu(links, 1)
    row_mask = links.any(axis=1)
    column_mask = links.any(axis=0)
    left = left.filter(row_mask)
    right = right.filter(column_mask)
    links = links[np.ix_(row_mask, column_mask)]
    if links.size:
        links &= verify(left, right)

    items, node_indices = np.unique(
        np.concatenate([left["item"], right["item"]]), return_inverse=True
    )
    link_counts = np.zeros(len(items), np.int64)
    np.add.at(
        link_counts,
        node_indices,
        np.concatenate(
            [links @ right["copies"].to_numpy(), left["copies"].to_numpy() @ links]
        ),
    )
    left_indices, right_indices = np.nonzero(links)
    roots = _union_find_roots(
        len(items), node_indices[left_indices], node_indices[len(left) + right_indices]
    )
    return pa.table({"item": items, "links": link_counts, "root": items[roots]}).filter(
        link_counts > 0
    )


def _union_find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root using vectorized union-find.

    Attaches roots to smaller roots and compresses paths until no edge connects two different trees.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
