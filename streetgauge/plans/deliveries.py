"""Incremental jobs that merge one delivery (a batch of readings) into a table without rereading earlier ones.

The delivery name is an idempotency key: each table applies it only once, so an interrupted job is safe to rerun.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import to_date

from streetgauge import schemas
from streetgauge.operators.means import bucket_means, merge_means
from streetgauge.operators.statistics import (
    compute_cumulative_stats,
    merge_moments,
    compute_moments,
)
from streetgauge.session import cached
from streetgauge.sources.store import Store


def merge_readings(
    spark: SparkSession, readings: str, store: str, delivery: str
) -> None:
    """Merge new and late-arriving readings into the stored means, reading only the affected days.

    The changed keys are then copied from the current ``bucket_means`` to ``place_series`` to keep them consistent.
    """
    means_table, series_table = (
        Store(spark, store)[name] for name in ("bucket_means", "place_series")
    )
    if not means_table.has(delivery):
        with cached(
            bucket_means(spark.read.schema(schemas.READINGS).parquet(readings))
        ) as new_means:
            means_table.upsert(
                merge_means(
                    new_means, means_table.read_around(new_means, schemas.MEAN_KEY)
                ),
                delivery,
            )
    if not series_table.has(delivery):
        series_table.upsert(
            means_table.read_around(
                means_table.read_delivery(delivery), schemas.MEAN_KEY
            ),
            delivery,
        )


def add_daily_statistics(
    spark: SparkSession, readings: str, store: str, delivery: str
) -> None:
    """Merge readings into the daily moments, then recompute the cumulative statistics from them."""
    tables = Store(spark, store)
    moments_table = tables["daily_moments"]
    key_cols = ["measure", "day"]
    readings_df = (
        spark.read.schema(schemas.READINGS)
        .parquet(readings)
        .withColumn("day", to_date("ts"))
    )
    moments_table.upsert(
        merge_moments(
            compute_moments(readings_df, key_cols), moments_table.read(), key_cols
        ),
        delivery,
    )
    tables["daily_stats"].replace_all(compute_cumulative_stats(moments_table.read()))
