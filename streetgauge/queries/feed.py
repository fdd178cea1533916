"""Queries on fetched pages and stored snapshots."""

from pyspark.sql import DataFrame, SparkSession

from streetgauge.operators import extraction, feed_quality, snapshots
from streetgauge.operators.records import with_year_and_month
from streetgauge.plans import feed
from streetgauge.session import (
    checkpoint,
    new_workspace_path,
    estimate_partition_count,
    spread,
)
from streetgauge.sources.archive import Archive
from streetgauge.sources.inputs import load, load_rules, load_tags, get_input_path
from streetgauge.sources.store import Store
from streetgauge.sources.topics import open_topic


def publish_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched pages as timestamped messages and read them back from the topic."""
    work_dir = new_workspace_path(spark)
    feed.publish_pages(
        spark, get_input_path(data_dir, "fetched_pages"), f"{work_dir}/topic", work_dir
    )
    return open_topic(spark, f"{work_dir}/topic").read().select("msg_key", "msg_value")


def snapshot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed messages into one row per sensor marker."""
    columns = (
        "msg_id",
        "pos",
        "requesttime",
        "title",
        "tags",
        "latitude",
        "longitude",
        "payload",
    )
    return _load_markers(spark, data_dir).select(*columns)


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages and markers of unknown type, and return them with their rejection reasons."""
    quarantine = Store(spark, new_workspace_path(spark))["rejected_messages"]
    quarantine.upsert(
        snapshots.rejected_messages(
            _load_parsed_messages(spark, data_dir), load_tags(spark, data_dir)
        )
    )
    return quarantine.read().selectExpr(
        "bigint(msg_id) AS msg_id", "pos", "reason", "tags"
    )


def changed_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markers whose payload differs from the same sensor's previous payload in event-time order."""
    return snapshots.changed_markers(_load_marker_payloads(spark, data_dir))


def sensor_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's change rate with its polling rate, to help tune the poll interval."""
    return feed_quality.change_rates(_load_marker_payloads(spark, data_dir))


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the extraction rules to each marker and return the raw text of each matched field."""
    return extraction.extract_fields(
        _load_markers(spark, data_dir), load_rules(spark, data_dir)
    )


def extract_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each marker's numeric readings in long format."""
    return extraction.extract_readings(
        _load_markers(spark, data_dir), load_rules(spark, data_dir)
    )


def legacy_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that would change if historical data were reprocessed with the current rules."""
    rules = load_rules(spark, data_dir)
    differences = extraction.diff_readings(
        _load_markers(spark, data_dir), rules, rules.legacy()
    )
    return differences.withColumnRenamed("other_value", "legacy_value")


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and successful numeric parses per rule, to identify stale rules."""
    return feed_quality.rule_coverage(
        _load_markers(spark, data_dir), load_rules(spark, data_dir)
    )


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed labels that match no extraction rule, as candidates for new measures and sensor types."""
    return feed_quality.find_unmatched_labels(
        _load_markers(spark, data_dir), load(spark, data_dir, "extraction_rules")
    )


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polling regularity and malformed, duplicate and late message counts per feed and day."""
    return feed_quality.poll_health(spread(load(spark, data_dir, "feed_snapshots")))


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an archive from the stored snapshots and read its lines back."""
    work_dir = new_workspace_path(spark)
    feed.backfill_archive(
        spark,
        get_input_path(data_dir, "feed_snapshots"),
        f"{work_dir}/archive",
        work_dir,
        rules=data_dir,
    )
    return with_year_and_month(Archive(spark, f"{work_dir}/archive").read()).select(
        "year", "month", "line"
    )


def pages_to_clean_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from fetched pages to outlier-filtered means for all measures, and return the output table."""
    work_dir = new_workspace_path(spark)
    feed.pages_to_means(
        spark,
        get_input_path(data_dir, "fetched_pages"),
        f"{work_dir}/archive",
        work_dir,
        rules=data_dir,
    )
    return Store(spark, work_dir)["bucket_means"].read()


def _load_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.parse_messages(spread(load(spark, data_dir, "feed_snapshots")))


def _load_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.explode_markers(_load_parsed_messages(spark, data_dir))


def _load_marker_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marker columns needed for change detection, checkpointed to avoid reparsing on each pass."""
    messages = load(spark, data_dir, "feed_snapshots")
    parsed = snapshots.parse_messages(
        spread(messages, estimate_partition_count(messages, "msg_value"))
    )
    return checkpoint(
        snapshots.explode_markers(parsed).select(
            "msg_id", "pos", "title", "requesttime", "payload"
        )
    )
