"""Batch jobs for feed ingestion: publishing pages, backfilling the archive, and computing means from pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streetgauge import schemas
from streetgauge.operators import snapshots
from streetgauge.operators.extraction import extract_readings, to_records
from streetgauge.operators.means import compute_filtered_means
from streetgauge.operators.records import format_lines, repartition_for_archive
from streetgauge.operators.statistics import measure_stats
from streetgauge.plans.results import save_means, save_statistics
from streetgauge.session import cached, estimate_partition_count, spread
from streetgauge.sources.archive import Archive
from streetgauge.sources.inputs import load_rules
from streetgauge.sources.store import Store
from streetgauge.sources.topics import open_topic

_FAILED_FETCH = "failed_fetch"


def publish_pages(
    spark: SparkSession,
    pages: str,
    topic: str,
    store: str,
    *,
    delivery: str | None = None
) -> None:
    """Timestamp the fetched pages of all feeds and publish them to a single topic.

    Failed fetches go to the store's ``rejected_messages`` table. Pass ``delivery`` to make reruns idempotent.
    """
    pages_df = spark.read.schema(schemas.PAGES).parquet(pages)
    is_failed = col("body").isNull()
    Store(spark, store)["rejected_messages"].upsert(
        _get_failed_fetches(pages_df.where(is_failed)), delivery
    )
    open_topic(spark, topic).publish(
        snapshots.pages_to_messages(pages_df.where(~is_failed)), delivery
    )


def backfill_archive(
    spark: SparkSession,
    topic: str,
    archive: str,
    store: str,
    *,
    rules: str | None = None,
    legacy: bool = False
) -> None:
    """Backfill the archive from a topic's stored messages, reordering late arrivals by event time.

    Each affected month partition is fully overwritten, so the topic must contain all messages for that month.
    """
    rule_book = load_rules(spark, rules, legacy)
    messages = open_topic(spark, topic).read()
    num_partitions = estimate_partition_count(messages, "msg_value")
    with cached(snapshots.parse_messages(spread(messages, num_partitions))) as parsed:
        Store(spark, store)["rejected_messages"].upsert(
            snapshots.rejected_messages(parsed, rule_book)
        )
        changed = snapshots.changed_markers(
            snapshots.explode_markers(parsed), partitions=num_partitions
        )
        Archive(spark, archive).replace_months(
            repartition_for_archive(format_lines(to_records(changed, rule_book)))
        )


def pages_to_means(
    spark: SparkSession,
    pages: str,
    archive: str,
    store: str,
    *,
    rules: str | None = None
) -> None:
    """Archive fetched pages and compute statistics and outlier-filtered means for all measures in one run.

    The affected month partitions of the archive are overwritten, so the job is idempotent.
    """
    rule_book = load_rules(spark, rules)
    tables = Store(spark, store)
    pages_df = spark.read.schema(schemas.PAGES).parquet(pages)
    is_failed = col("body").isNull()
    messages = snapshots.deduplicate_messages(
        snapshots.pages_to_messages(pages_df.where(~is_failed))
    )
    with cached(snapshots.parse_messages(messages)) as parsed:
        rejects = snapshots.rejected_messages(parsed, rule_book).unionByName(
            _get_failed_fetches(pages_df.where(is_failed))
        )
        tables["rejected_messages"].upsert(rejects)
        markers = snapshots.explode_markers(parsed)
        with cached(
            snapshots.changed_markers(markers, snapshots.PAGE_ORDER)
        ) as changed:
            Archive(spark, archive).replace_months(
                repartition_for_archive(format_lines(to_records(changed, rule_book)))
            )
            readings = extract_readings(changed, rule_book)
            save_statistics(tables, measure_stats(readings))
            with cached(
                compute_filtered_means(readings, tables["measure_stats"].read())
            ) as means:
                save_means(tables, means)


def _get_failed_fetches(pages: DataFrame) -> DataFrame:
    reject_fields = {
        "pos": snapshots.WHOLE_MESSAGE,
        "reason": _FAILED_FETCH,
        "tags": None,
        "raw_text": None,
    }
    message_keys = (
        snapshots.pages_to_messages(pages).select("msg_id", "msg_key").distinct()
    )
    return message_keys.withColumns(
        {name: lit(value) for name, value in reject_fields.items()}
    )
