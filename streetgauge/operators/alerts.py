"""Alerts for sensors that report several consecutive outliers, in arrival order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from streetgauge.operators.ordered import with_preceding_aggregate
from streetgauge.operators.sensors import filter_has_title
from streetgauge.operators.statistics import is_inlier, filter_usable_stats, join_stats

RUN_LENGTH = 3

_SENSOR_KEY = ["title", "measure"]


def flag_outliers(readings: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the readings that have a title and usable statistics, with an ``is_outlier`` flag."""
    readings_with_stats = join_stats(
        filter_has_title(readings), filter_usable_stats(stats)
    )
    return readings_with_stats.select(
        *_SENSOR_KEY, "reading_id", "ts", "value", (~is_inlier()).alias("is_outlier")
    )


def outlier_alerts(
    flagged: DataFrame, previous_verdicts: DataFrame, run_length: int = RUN_LENGTH
) -> DataFrame:
    """Return the readings at which a run of outliers reaches exactly ``run_length``, with the run's first id.

    ``previous_verdicts`` is the state from :func:`get_latest_verdicts`, which carries runs over from earlier batches.
    """
    combined = flagged.withColumn("is_new", lit(True)).unionByName(
        _explode_verdicts(previous_verdicts), allowMissingColumns=True
    )
    inlier_id = when(~col("is_outlier"), col("reading_id"))
    outliers = with_preceding_aggregate(
        combined, _SENSOR_KEY, ["reading_id"], "last_inlier", F.max, inlier_id
    ).where("is_outlier")
    # Spark also applies a row_number limit before the shuffle, so a long run is not shuffled in full.
    run_window = Window.partitionBy(*_SENSOR_KEY, "last_inlier").orderBy("reading_id")
    return (
        outliers.withColumn("place", row_number().over(run_window))
        .where(col("place") <= run_length)
        .withColumn("first_reading_id", F.min("reading_id").over(run_window))
        .where((col("place") == run_length) & col("is_new"))
        .select("reading_id", *_SENSOR_KEY, "ts", "value", "first_reading_id")
    )


def get_latest_verdicts(
    flagged: DataFrame, previous_verdicts: DataFrame, run_length: int = RUN_LENGTH
) -> DataFrame:
    """Return the latest ``run_length`` outlier flags per sensor and measure as ``verdicts``.

    This is enough state to determine whether a run has already triggered an alert.
    """
    recency_rank = row_number().over(
        Window.partitionBy(*_SENSOR_KEY).orderBy(desc("reading_id"))
    )
    combined = flagged.drop("ts", "value").unionByName(
        _explode_verdicts(previous_verdicts)
    )
    latest = combined.withColumn("age", recency_rank).where(col("age") <= run_length)
    return latest.groupBy(*_SENSOR_KEY).agg(
        collect_list(struct("reading_id", "is_outlier")).alias("verdicts")
    )


def _explode_verdicts(previous_verdicts: DataFrame) -> DataFrame:
    return previous_verdicts.select(*_SENSOR_KEY, inline("verdicts"))
