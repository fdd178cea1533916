"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    min_by,
    when,
    xxhash64,
)

from streetgauge.sources.scratch import scratch_tables, written

_ORDERED_STEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``(node, other)`` edge list with its ``component``, the smallest reachable node ID.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    smallest hash. The graph shrinks by a constant fraction per iteration, so even long chains converge quickly.
    The first iterations compare node IDs instead of hashes, which resolves stars and cliques immediately.
    Self-loops are ignored.
    """
    node = col("node")
    other = col("other")
    component = col("component")
    with scratch_tables(edges.sparkSession) as materialize:
        mappings = []
        graph = materialize(_symmetrize_edges(edges))
        while not graph.isEmpty():
            candidate = when(
                _node_priority(other, len(mappings))
                < _node_priority(node, len(mappings)),
                other,
            ).otherwise(node)
            mapping = materialize(
                graph.groupBy("node").agg(
                    min_by(candidate, _node_priority(candidate, len(mappings))).alias(
                        "component"
                    )
                )
            )
            mappings.append(mapping)
            # Each join relabels one endpoint and swaps the columns, so two joins relabel both.
            for _ in range(2):
                graph = graph.join(mapping, "node").select(
                    other.alias("node"), component.alias("other")
                )
            graph = materialize(_symmetrize_edges(graph))

        labels = graph.select("node", other.alias("component")).limit(0)
        for mapping in reversed(mappings):
            joined = mapping.join(
                labels.select(node.alias("component"), component.alias("final")),
                "component",
                "left",
            )
            labels = joined.select(
                "node", coalesce("final", component).alias("component")
            )
        if len(mappings) > _ORDERED_STEPS:
            labels = materialize(labels)
            min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
            labels = labels.join(min_nodes, "component").select(
                "node", col("least").alias("component")
            )
        return written(labels)


def _node_priority(node: Column, iteration: int) -> Column:
    return node if iteration < _ORDERED_STEPS else xxhash64(lit(iteration), node)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    both_directions = expr(
        "array(struct(node, other), struct(other AS node, node AS other))"
    )
    return edges.where("node <> other").select(inline(both_directions)).distinct()
