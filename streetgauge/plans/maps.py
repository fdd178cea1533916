"""Exporting bucket means as map layers."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from streetgauge import schemas
from streetgauge.functions.times import time_literal
from streetgauge.operators.maps import (
    PAGE_POINTS,
    build_layer_pages,
    filter_plausible_points,
)
from streetgauge.session import cached
from streetgauge.sources.store import Store


def export_map_layers(
    spark: SparkSession,
    means: str,
    stats: str,
    units: str,
    store: str,
    *,
    page_points: int = PAGE_POINTS,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Write a paginated, colour-coded GeoJSON layer per measure and time bucket to the ``map_layers`` table.

    If ``start`` (inclusive) or ``end`` (exclusive) is given, only the layers in that range are rebuilt and replaced.
    """
    tables = Store(spark, store)
    bucket_time = col("bucket_time")
    range_start = start or datetime.min
    range_end = end or datetime.max
    in_range = (bucket_time >= time_literal(range_start)) & (
        bucket_time < time_literal(range_end)
    )
    means_df = tables.input("bucket_means", means).where(in_range)
    points = filter_plausible_points(
        means_df, spark.read.schema(schemas.UNITS).parquet(units)
    )
    layers = tables["map_layers"]
    with cached(
        build_layer_pages(points, tables.input("measure_stats", stats), page_points)
    ) as pages:
        if start or end:
            layers.upsert(
                pages,
                replacing=layers.read_between(
                    range_start.date(), range_end.date()
                ).where(in_range),
            )
        else:
            layers.replace_all(pages)
