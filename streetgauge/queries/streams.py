"""Queries that replay a full input table through a streaming job, stopping and restarting the job midway."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, split
from pyspark.sql.streaming import StreamingQuery

from streetgauge import schemas
from streetgauge.functions.times import parse_time
from streetgauge.operators.means import with_bucket
from streetgauge.operators.records import with_year_and_month
from streetgauge.plans import lookups
from streetgauge.plans.maintenance import import_table
from streetgauge.session import new_workspace_path
from streetgauge.sources.archive import Archive
from streetgauge.sources.files import temporary_workspace
from streetgauge.sources.inputs import load, get_input_path
from streetgauge.sources.store import Store
from streetgauge.sources.topics import open_topic
from streetgauge.streaming import archive, feed, readings
from streetgauge.streaming.replay import replay
from streetgauge.streaming.runner import Streams

_ARRIVAL = {"feed_snapshots": "msg_id", "readings": "reading_id"}


def ingest_feed_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots, archive the records of changed sensors, and return the archived lines."""
    work_dir = new_workspace_path(spark)
    output_paths = {
        "archive": f"{work_dir}/archive",
        "records_topic": f"{work_dir}/records",
    }
    _replay_through_job(
        spark,
        data_dir,
        "feed_snapshots",
        feed.ingest_feed,
        work_dir,
        rules=data_dir,
        **output_paths,
    )
    return with_year_and_month(Archive(spark, output_paths["archive"]).read()).select(
        "year", "month", "line"
    )


def live_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots, upsert running means into a copy of the stored means, and return that table."""
    work_dir = new_workspace_path(spark)
    import_table(
        spark, get_input_path(data_dir, "stored_means"), work_dir, "bucket_means"
    )
    store = _replay_through_job(
        spark, data_dir, "feed_snapshots", feed.live_means, work_dir, rules=data_dir
    )
    return store["bucket_means"].read()


def stream_changed_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markers whose payload differs from the sensor's previous one, compared in arrival order."""
    return _cast_msg_id(
        _replay_through_job(spark, data_dir, "feed_snapshots", feed.pass_changes)[
            "changed_markers"
        ].read()
    )


def publish_changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each snapshot's changed records as one message, archive them, and return the published messages."""
    work_dir = new_workspace_path(spark)
    output_paths = {
        "archive": f"{work_dir}/archive",
        "records_topic": f"{work_dir}/records",
    }
    # The input table's files are not ordered by ID, so a delivery cannot be split into smaller micro-batches.
    _replay_through_job(
        spark,
        data_dir,
        "feed_snapshots",
        feed.publish_records,
        work_dir,
        rules=data_dir,
        batch_size=None,
        **output_paths,
    )
    return _cast_msg_id(open_topic(spark, output_paths["records_topic"]).read()).select(
        "msg_id",
        parse_time(col("msg_key")).alias("requesttime"),
        size(split("msg_value", "\n")).cast("bigint").alias("records"),
        col("msg_value").alias("body"),
    )


def stream_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots, publish the numeric readings of changed sensors, and return those readings."""
    work_dir = new_workspace_path(spark)
    readings_dir = f"{work_dir}/readings"
    _replay_through_job(
        spark,
        data_dir,
        "feed_snapshots",
        feed.publish_readings,
        work_dir,
        rules=data_dir,
        readings=readings_dir,
    )
    published_df = with_bucket(
        spark.read.schema(schemas.FEED_READINGS).parquet(
            readings_dir, recursiveFileLookup=True
        )
    )
    return _cast_msg_id(published_df).select(
        "reading_id",
        "msg_id",
        "pos",
        "title",
        "tags",
        "measure",
        *schemas.PLACE,
        "ts",
        "bucket_time",
        "value",
    )


def monitor_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track alerts, latest values and sessions from the snapshots, and return each sensor's current state."""
    stats_path = get_input_path(data_dir, "stored_stats")
    store = _replay_through_job(
        spark,
        data_dir,
        "feed_snapshots",
        feed.monitor_feed,
        rules=data_dir,
        stats=stats_path,
    )
    return lookups.sensor_states(spark, store.path)


def stream_running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running 15-minute means, allowing 30 minutes of lateness to keep state bounded."""
    return _replay_through_job(spark, data_dir, "readings", readings.running_means)[
        "bucket_means"
    ].read()


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered readings, which would otherwise bias the means."""
    return _replay_through_job(spark, data_dir, "readings", readings.distinct_readings)[
        "distinct_readings"
    ].read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest value and location for the live map."""
    return _replay_through_job(spark, data_dir, "readings", readings.latest_values)[
        "latest_values"
    ].read()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a sensor reports three consecutive two-sigma outliers."""
    stats_path = get_input_path(data_dir, "stored_stats")
    return _replay_through_job(
        spark, data_dir, "readings", readings.outlier_alerts, stats=stats_path
    )["outlier_alerts"].read()


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the readings into the periods during which each sensor is online."""
    return _replay_through_job(spark, data_dir, "readings", readings.sensor_sessions)[
        "sensor_sessions"
    ].read()


def stream_day_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's temperature profile to the nearest stored centroid, using the time slots seen so far."""
    stats_path = get_input_path(data_dir, "stored_stats")
    centers_path = get_input_path(data_dir, "stored_centers")
    store = _replay_through_job(
        spark,
        data_dir,
        "readings",
        readings.day_assignment,
        stats=stats_path,
        centers=centers_path,
    )
    return store["running_days"].read().drop("measure")


def stream_archive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-measure statistics incrementally as archive files arrive."""
    work_dir = new_workspace_path(spark)
    with temporary_workspace(spark) as archive_dir:
        replay(
            load(spark, data_dir, "archive_lines"),
            # Lines are unordered, so any numeric key can be used to split them across deliveries.
            F.hash("line"),
            send=Archive(spark, archive_dir).append,
            start=lambda: archive.follow_statistics(
                spark,
                archive_dir,
                work_dir,
                f"{work_dir}/progress",
                rules=data_dir,
                every=None,
            ),
        )
    store = Store(spark, work_dir)
    counts_df = store["measure_moments"].read().select("measure", "n")
    return counts_df.join(store["measure_stats"].read(), "measure")


def _cast_msg_id(df: DataFrame) -> DataFrame:
    """Cast ``msg_id`` to ``bigint`` to match the input table's schema."""
    return df.withColumn("msg_id", col("msg_id").cast("bigint"))


def _replay_through_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[..., StreamingQuery | Streams],
    work: str | None = None,
    **settings: str | None,
) -> Store:
    """Replay an input table through a job via a temporary source directory, and return the job's output store."""
    work = work or new_workspace_path(spark)
    with temporary_workspace(spark) as source_dir:
        replay(
            load(spark, data_dir, table),
            col(_ARRIVAL[table]),
            send=lambda df: df.write.parquet(source_dir, mode="append"),
            start=lambda: job(
                spark,
                source_dir,
                store=work,
                progress=f"{work}/progress",
                every=None,
                **settings,
            ),
        )
    return Store(spark, work)
