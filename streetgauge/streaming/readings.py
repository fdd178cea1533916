"""Streaming jobs that consume a folder of Parquet readings, whose files arrive in ``reading_id`` order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from streetgauge import schemas
from streetgauge.functions.times import (
    BUCKET_MINUTES,
    epoch_seconds,
    from_epoch_seconds,
    time_literal,
)
from streetgauge.operators import alerts, sensors
from streetgauge.operators.clusters import assign_days
from streetgauge.operators.joins import null_safe_anti_join
from streetgauge.operators.means import compute_filtered_means, merge_means
from streetgauge.operators.profiles import build_city_series, build_partial_profiles
from streetgauge.plans.results import MAIN_MEASURES
from streetgauge.schemas import MEAN_KEY, PLACE
from streetgauge.session import cached
from streetgauge.sources.store import LAYOUTS, Store
from streetgauge.sources.tables import Layout
from streetgauge.sources.topics import stream_folder
from streetgauge.streaming import runner

_RECENT_OUTLIER_FLAGS_LAYOUT = Layout(
    "title string, measure string, verdicts array<struct<reading_id: bigint, is_outlier: boolean>>",
    ("title", "measure"),
)
_CITY_SLOTS_LAYOUT = Layout(
    "measure string, bucket_time timestamp_ntz, day date, slot int, value double",
    ("measure", "bucket_time"),
    time="bucket_time",
)


def running_means(
    spark: SparkSession,
    readings: str,
    store: str,
    progress: str,
    *,
    wait_minutes: int = 30,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Upsert updated means into ``bucket_means``, evicting a bucket's state ``wait_minutes`` after it ends."""
    output_table = Store(spark, store)["bucket_means"]
    # Watermarks need a timezone-aware timestamp, so local time is treated as UTC here and converted back below.
    means_df = (
        stream_folder(spark, readings, schemas.READINGS, batch_size)
        .dropna(subset=list(PLACE))
        .withColumn("instant", timestamp_seconds(epoch_seconds(col("ts"))))
        .withWatermark("instant", f"{wait_minutes} minutes")
        .groupBy("measure", *PLACE, window("instant", f"{BUCKET_MINUTES} minutes"))
        .agg(avg("value").alias("value"), count("*").alias("n"))
        .withColumn("bucket_time", from_epoch_seconds(unix_seconds("window.start")))
        .drop("window")
    )

    def process_batch(updates_df: DataFrame, delivery: str) -> None:
        with cached(updates_df):
            # count() evaluates the whole batch, which Spark needs to commit its state, even on a retry.
            if updates_df.count():
                output_table.upsert(updates_df, delivery, writer="live")

    return runner.start(means_df, progress, process_batch, every, "update")


def latest_values(
    spark: SparkSession,
    readings: str,
    store: str,
    progress: str,
    *,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Maintain the latest reading per sensor and measure in ``latest_values``."""
    output_table = Store(spark, store)["latest_values"]
    latest_df = sensors.latest_values(
        stream_folder(spark, readings, schemas.READINGS, batch_size)
    )

    def process_batch(updates_df: DataFrame, delivery: str) -> None:
        # No delivery name: a retried batch must run for Spark to commit its state, and the upsert is idempotent.
        runner.upsert_batch(output_table, updates_df, None)

    return runner.start(latest_df, progress, process_batch, every, "update")


def distinct_readings(
    spark: SparkSession,
    readings: str,
    store: str,
    progress: str,
    *,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Deduplicate readings into ``distinct_readings``, keeping the first arrival however late its duplicates are.

    Duplicates have the same ``ts``, so the output partitions for the batch's days serve as the deduplication state.
    """
    output_table = Store(spark, store)["distinct_readings"]

    def process_batch(batch_df: DataFrame, delivery: str) -> None:
        dedup_keys = [name for name in batch_df.columns if name != "reading_id"]
        with cached(
            batch_df.groupBy(*dedup_keys).agg(F.min("reading_id").alias("reading_id"))
        ) as deduped_df:
            runner.upsert_batch(
                output_table,
                null_safe_anti_join(
                    deduped_df,
                    output_table.read_around(deduped_df, dedup_keys),
                    dedup_keys,
                ),
                delivery,
            )

    return runner.start(
        stream_folder(spark, readings, schemas.READINGS, batch_size),
        progress,
        process_batch,
        every,
    )


def outlier_alerts(
    spark: SparkSession,
    readings: str,
    stats: str,
    store: str,
    progress: str,
    *,
    run_length: int = alerts.RUN_LENGTH,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append to ``outlier_alerts`` when a sensor reports ``run_length`` consecutive outliers, once per run."""
    tables = Store(spark, store)
    output_table = tables["outlier_alerts"]
    flags_state = runner.open_state_table(
        spark, progress, "verdicts", _RECENT_OUTLIER_FLAGS_LAYOUT
    )

    def process_batch(batch_df: DataFrame, delivery: str) -> None:
        if flags_state.has(delivery):
            return
        stats_df = tables.input("measure_stats", stats)
        with cached(alerts.flag_outliers(batch_df, stats_df)) as flagged_df, cached(
            flags_state.read_keys(flagged_df)
        ) as recent_df:
            runner.upsert_batch(
                output_table,
                alerts.outlier_alerts(flagged_df, recent_df, run_length),
                delivery,
            )
            runner.update_state(
                flags_state,
                alerts.get_latest_verdicts(flagged_df, recent_df, run_length),
                delivery,
            )

    return runner.start(
        stream_folder(spark, readings, schemas.READINGS, batch_size),
        progress,
        process_batch,
        every,
    )


def sensor_sessions(
    spark: SparkSession,
    readings: str,
    store: str,
    progress: str,
    *,
    gap_seconds: int = sensors.SESSION_GAP_SECONDS,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Sessionize readings into ``sensor_sessions``, the intervals during which each sensor is online.

    A late reading may open, extend or merge sessions; superseded rows are deleted in the same commit.
    """
    output_table = Store(spark, store)["sensor_sessions"]

    def process_batch(batch_df: DataFrame, delivery: str) -> None:
        with cached(
            sensors.compute_activity_spans(
                sensors.filter_has_title(batch_df), gap_seconds
            )
        ) as spans_df:
            earliest_start = spans_df.select(F.min("session_start")).first()[0]
            if earliest_start is None:
                return
            # Files are ordered by time, so this filter lets the scan skip old files.
            cutoff = time_literal(earliest_start) - lit(gap_seconds).cast(
                "interval second"
            )
            recent_df = output_table.read().where(col("session_end") >= cutoff)
            mergeable_df = sensors.filter_mergeable_sessions(
                recent_df, spans_df, gap_seconds
            )
            merged_df = sensors.merge_sessions(
                spans_df.unionByName(mergeable_df), gap_seconds
            )
            runner.upsert_batch(
                output_table, merged_df, delivery, replacing=mergeable_df
            )

    return runner.start(
        stream_folder(spark, readings, schemas.READINGS, batch_size),
        progress,
        process_batch,
        every,
    )


def day_assignment(
    spark: SparkSession,
    readings: str,
    stats: str,
    centers: str,
    store: str,
    progress: str,
    *,
    measures: Sequence[str] = MAIN_MEASURES,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Maintain each day's nearest cluster center in ``running_days``, based on the time slots observed so far.

    Each batch recomputes the means of only the affected slots.
    """
    tables = Store(spark, store)
    output_table = tables["running_days"]
    means_state = runner.open_state_table(
        spark, progress, "means", LAYOUTS["bucket_means"]
    )
    slots_state = runner.open_state_table(spark, progress, "slots", _CITY_SLOTS_LAYOUT)

    def process_batch(batch_df: DataFrame, delivery: str) -> None:
        stats_df = tables.input("measure_stats", stats)
        with cached(
            compute_filtered_means(
                batch_df.where(col("measure").isin(*measures)), stats_df
            )
        ) as means_df:
            runner.update_state(
                means_state,
                merge_means(means_df, means_state.read_around(means_df, MEAN_KEY)),
                delivery,
            )
            runner.update_state(
                slots_state,
                build_city_series(
                    means_state.read_around(means_df, _CITY_SLOTS_LAYOUT.key)
                ),
                delivery,
            )
            profiles_df = build_partial_profiles(slots_state.read_around(means_df))
        assignments_df = assign_days(
            profiles_df, tables.input("cluster_centers", centers), "left"
        )
        runner.upsert_batch(output_table, assignments_df, delivery)

    return runner.start(
        stream_folder(spark, readings, schemas.READINGS, batch_size),
        progress,
        process_batch,
        every,
    )
