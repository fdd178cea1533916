"""Streaming jobs that consume the raw topic. Each quarantines invalid input and processes only changed markers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from streetgauge import schemas
from streetgauge.operators import snapshots
from streetgauge.operators.extraction import extract_readings, to_records
from streetgauge.operators.means import bucket_means, merge_means
from streetgauge.operators.ordered import with_row_number
from streetgauge.operators.records import (
    bundle_lines,
    format_lines,
    repartition_for_archive,
    unbundle_lines,
)
from streetgauge.operators.snapshots import ARRIVAL_ORDER
from streetgauge.rules import RuleBook
from streetgauge.schemas import MEAN_KEY
from streetgauge.session import (
    cached,
    estimate_partition_count,
    spread,
    run_concurrently,
)
from streetgauge.sources.archive import Archive
from streetgauge.sources.files import Folder
from streetgauge.sources.inputs import load_rules
from streetgauge.sources.store import LAYOUTS, Store
from streetgauge.sources.tables import Layout
from streetgauge.sources.topics import open_topic, publish_to_folder
from streetgauge.streaming import readings as reading_streams
from streetgauge.streaming import runner

ARCHIVE_INTERVAL_SECONDS = 900.0
PUBLISH_INTERVAL_SECONDS = 1.0
PUBLISH_BATCH_SIZE = 200

_READINGS_PER_BATCH = 2**36
_LAST_SEEN_LAYOUT = Layout(
    "title string, requesttime timestamp_ntz, payload string", ("title",)
)


def ingest_feed(
    spark: SparkSession,
    topic: str,
    archive: str,
    records_topic: str,
    store: str,
    progress: str,
    *,
    rules: str | None = None,
    every: float | None = ARCHIVE_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Archive each changed marker's record as a JSON line and publish it to ``records_topic``."""
    rule_book = load_rules(spark, rules)
    archive_sink = Archive(spark, archive)
    topic_sink = open_topic(spark, records_topic)

    def process_batch(changed_df: DataFrame, delivery: str) -> None:
        with cached(format_lines(to_records(changed_df, rule_book))) as lines_df:
            archive_df = repartition_for_archive(lines_df)
            messages_df = lines_df.withColumnsRenamed(
                {"title": "msg_key", "line": "msg_value"}
            )
            run_concurrently(
                spark,
                lambda: archive_sink.append(archive_df, delivery),
                lambda: topic_sink.publish(messages_df, delivery),
            )

    return _start_change_stream(
        spark, topic, store, progress, rule_book, process_batch, every, batch_size
    )


def publish_records(
    spark: SparkSession,
    topic: str,
    archive: str,
    records_topic: str,
    store: str,
    progress: str,
    *,
    rules: str | None = None,
    every: float | None = PUBLISH_INTERVAL_SECONDS,
    archive_every: float = ARCHIVE_INTERVAL_SECONDS,
    batch_size: int | None = PUBLISH_BATCH_SIZE,
) -> runner.Streams:
    """Publish each snapshot's changed records as one message at low latency, and archive them on a slower trigger.

    Each message reuses its snapshot's id, with the request time as its key and the JSON lines as its value.
    """
    rule_book = load_rules(spark, rules)
    archive_sink = Archive(spark, archive)
    output_topic = open_topic(spark, records_topic)

    def publish_batch(changed_df: DataFrame, delivery: str) -> None:
        output_topic.publish(
            bundle_lines(format_lines(to_records(changed_df, rule_book))), delivery
        )

    def archive_batch(messages_df: DataFrame, delivery: str) -> None:
        archive_sink.append(
            repartition_for_archive(unbundle_lines(messages_df)), delivery
        )

    output_topic.create()
    return runner.Streams(
        _start_change_stream(
            spark,
            topic,
            store,
            f"{progress}/publish",
            rule_book,
            publish_batch,
            every,
            batch_size,
        ),
        lambda: runner.start(
            output_topic.stream(),
            f"{progress}/archive",
            archive_batch,
            None if every is None else archive_every,
        ),
        drain=every is None,
    )


def publish_readings(
    spark: SparkSession,
    topic: str,
    readings: str,
    store: str,
    progress: str,
    *,
    rules: str | None = None,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Publish each changed marker's readings to the ``readings`` folder for downstream streaming jobs.

    ``reading_id`` combines the batch id with the row number within the batch, so it increases in arrival order.
    """
    rule_book = load_rules(spark, rules)

    def process_batch(changed_df: DataFrame, delivery: str) -> None:
        with cached(
            extract_readings(changed_df, rule_book, also=["tags"])
        ) as readings_df:
            numbered_df = with_row_number(
                readings_df, [], [*ARRIVAL_ORDER, "measure"], "place"
            )
            reading_id = runner.parse_batch_number(
                delivery
            ) * _READINGS_PER_BATCH + col("place")
            publish_to_folder(
                numbered_df.withColumn("reading_id", reading_id),
                readings,
                schemas.FEED_READINGS,
                delivery,
            )

    Folder(spark, readings).create()
    return _start_change_stream(
        spark, topic, store, progress, rule_book, process_batch, every, batch_size
    )


def monitor_feed(
    spark: SparkSession,
    topic: str,
    stats: str,
    store: str,
    progress: str,
    *,
    rules: str | None = None,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> runner.Streams:
    """Maintain ``outlier_alerts``, ``latest_values`` and ``sensor_sessions`` from the raw topic.

    The feed is parsed once into a readings folder under ``progress``, which all three jobs consume.
    """
    readings = f"{progress}/readings"
    return runner.Streams(
        publish_readings(
            spark,
            topic,
            readings,
            store,
            f"{progress}/publish",
            rules=rules,
            every=every,
            batch_size=batch_size,
        ),
        lambda: reading_streams.outlier_alerts(
            spark, readings, stats, store, f"{progress}/alerts", every=every
        ),
        lambda: reading_streams.latest_values(
            spark, readings, store, f"{progress}/latest", every=every
        ),
        lambda: reading_streams.sensor_sessions(
            spark, readings, store, f"{progress}/sessions", every=every
        ),
        drain=every is None,
    )


def live_means(
    spark: SparkSession,
    topic: str,
    store: str,
    progress: str,
    *,
    rules: str | None = None,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Maintain the store's ``bucket_means`` for all measures, including arbitrarily late readings.

    Running aggregates are kept in a date-partitioned state table, and each batch reads only the affected days.
    """
    rule_book = load_rules(spark, rules)
    output_table = Store(spark, store)["bucket_means"]
    means_state = runner.open_state_table(
        spark, progress, "means", LAYOUTS["bucket_means"]
    )

    def process_batch(changed_df: DataFrame, delivery: str) -> None:
        with cached(bucket_means(extract_readings(changed_df, rule_book))) as means_df:
            runner.update_state(
                means_state,
                merge_means(means_df, means_state.read_around(means_df, MEAN_KEY)),
                delivery,
            )
        runner.upsert_batch(output_table, means_state.read_delivery(delivery), delivery)

    return _start_change_stream(
        spark, topic, store, progress, rule_book, process_batch, every, batch_size
    )


def pass_changes(
    spark: SparkSession,
    topic: str,
    store: str,
    progress: str,
    *,
    rules: str | None = None,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append every changed marker, regardless of type, to the store's ``changed_markers``."""
    output_table = Store(spark, store)["changed_markers"]

    def process_batch(changed_df: DataFrame, delivery: str) -> None:
        runner.upsert_batch(output_table, changed_df, delivery)

    return _start_change_stream(
        spark,
        topic,
        store,
        progress,
        load_rules(spark, rules),
        process_batch,
        every,
        batch_size,
    )


def _start_change_stream(
    spark: SparkSession,
    topic: str,
    store: str,
    progress: str,
    rules: RuleBook,
    process_changes: runner.BatchHandler,
    every: float | None,
    batch_size: int | None,
) -> StreamingQuery:
    quarantine_table = Store(spark, store)["rejected_messages"]
    last_seen_state = runner.open_state_table(
        spark, progress, "last_seen", _LAST_SEEN_LAYOUT
    )

    def process_batch(messages_df: DataFrame, delivery: str) -> None:
        # State is committed last, so a batch retried before that commit detects the same changes.
        if last_seen_state.has(delivery):
            return
        num_partitions = estimate_partition_count(messages_df, "msg_value")
        with cached(
            snapshots.parse_messages(spread(messages_df, num_partitions))
        ) as parsed_df:
            markers_df = snapshots.explode_markers(parsed_df)
            with cached(last_seen_state.read_keys(markers_df)) as previous_df:
                run_concurrently(
                    spark,
                    lambda: runner.upsert_batch(
                        quarantine_table,
                        snapshots.rejected_messages(parsed_df, rules),
                        delivery,
                    ),
                    lambda: process_changes(
                        snapshots.changed_markers(
                            markers_df, ARRIVAL_ORDER, previous_df, num_partitions
                        ),
                        delivery,
                    ),
                )
                runner.update_state(
                    last_seen_state,
                    snapshots.get_latest_markers(markers_df, previous_df),
                    delivery,
                )

    return runner.start(
        open_topic(spark, topic).stream(batch_size), progress, process_batch, every
    )
