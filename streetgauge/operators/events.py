"""Detect events as connected components of outliers that are close in space and in the same or adjacent buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    struct,
    when,
)

from streetgauge.functions.times import BUCKET_SECONDS, epoch_seconds
from streetgauge.operators.spatial import filter_valid_locations
from streetgauge.operators.statistics import is_inlier, filter_usable_stats, join_stats
from streetgauge.operators.zones import (
    find_linked_nodes,
    grid_node_id,
    with_component_id,
)
from streetgauge.sources.scratch import written


def detect_outlier_events(
    readings: DataFrame, stats: DataFrame, radius: float = 500.0
) -> DataFrame:
    """Return one row per event of a measure and ``side``, with its time range, reading count, ``sensors`` and ``peak``.

    Each bucket belongs to two overlapping windows of two buckets (``span``). All readings in a window are close
    enough in time, so only distance is checked there, and each outlier adds an edge between its two windows.
    """
    value = col("value")
    is_high = col("side") == "high"

    def build_node_id(span_offset: int) -> Column:
        bucket = floor(epoch_seconds(col("ts")) / BUCKET_SECONDS)
        return grid_node_id(
            struct("measure", "side", (bucket + span_offset).alias("span")), radius
        )

    outliers = written(
        filter_valid_locations(
            join_stats(readings, filter_usable_stats(stats)).where(~is_inlier())
        )
        .withColumn("side", when(value > col("mean"), "high").otherwise("low"))
        .select(
            "reading_id",
            "title",
            "ts",
            "value",
            "point",
            build_node_id(0).alias("node"),
            build_node_id(1).alias("other"),
        )
    )
    node_points = written(
        outliers.select(
            explode(array("node", "other")).alias("node"), "point"
        ).distinct()
    )
    labelled = with_component_id(
        outliers,
        find_linked_nodes(node_points, radius).union(outliers.select("node", "other")),
    )
    return (
        labelled.groupBy("component", "node.group.measure", "node.group.side")
        .agg(
            F.min("reading_id").alias("event_id"),
            F.min("ts").alias("event_start"),
            F.max("ts").alias("event_end"),
            count("*").alias("n"),
            count_distinct("title").alias("sensors"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .withColumn("peak", when(is_high, col("greatest")).otherwise(col("least")))
        .select(
            "event_id",
            "measure",
            "side",
            "event_start",
            "event_end",
            "n",
            "sensors",
            "peak",
        )
    )
