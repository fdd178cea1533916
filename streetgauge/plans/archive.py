"""Scanning, validating and compacting the archive."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from streetgauge.functions.times import date_literal
from streetgauge.operators import records
from streetgauge.rules import RuleBook
from streetgauge.session import cached, checkpoint
from streetgauge.sources.archive import Archive
from streetgauge.sources.inputs import load_tags
from streetgauge.sources.store import Store


def scan_archive(
    archive: Archive,
    rules: RuleBook,
    fraction: float | None = None,
    seed: int = 0,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Parse the archive into readings and rejected lines, optionally sampled or filtered to a date range.

    Month partitions before ``since`` are pruned. Those after ``until`` are still scanned, because late lines are
    partitioned by arrival time.
    """
    lines = archive.read(since or date.min)
    if fraction is not None:
        lines = records.sample_lines(lines, fraction, seed)
    parsed = records.parse_readings_and_rejects(lines, rules).drop("title", "tags")
    in_range = to_date("ts").between(
        date_literal(since or date.min), date_literal(until or date.max)
    )
    return (
        parsed.where(in_range | col("reason").isNotNull()) if since or until else parsed
    )


@contextmanager
def rejects_set_aside(
    summary: DataFrame, store: Store, is_sample: bool
) -> Iterator[DataFrame]:
    """Quarantine the rejected lines of an aggregate also grouped by ``REJECT_KEY``, and yield the valid rows.

    Only the aggregate is cached, so the archive is parsed once for both outputs without caching the readings.
    """
    with cached(summary):
        rejects = summary.where(col("reason").isNotNull()).withColumnRenamed(
            "n", "copies"
        )
        store["rejected_sample_lines" if is_sample else "rejected_lines"].upsert(
            rejects
        )
        yield records.drop_rejects(summary)


def validate_archive(
    spark: SparkSession, archive: str, store: str, *, rules: str | None = None
) -> None:
    """Overwrite the store's ``rejected_lines`` table with all archive lines that fail validation."""
    parsed = records.parse_lines(
        Archive(spark, archive).read(), load_tags(spark, rules)
    )
    Store(spark, store)["rejected_lines"].replace_all(records.rejected_lines(parsed))


def compact_archive(
    spark: SparkSession,
    archive: str,
    target: str,
    store: str,
    *,
    rules: str | None = None
) -> DataFrame:
    """Write the valid lines to a new, compacted archive, deduplicated and partitioned by month of request time.

    The source archive is never modified, so an interrupted run loses no data. Returns the written lines with
    their occurrence count (``copies``) and the number of occurrences in the wrong partition (``misfiled``).
    """
    source_archive = Archive(spark, archive)
    target_archive = Archive(spark, target)
    if source_archive.folder.uri == target_archive.folder.uri:
        raise ValueError("the compacted archive needs a location of its own")
    lines = checkpoint(
        records.deduplicate_lines(source_archive.read(), load_tags(spark, rules))
    )
    is_valid = col("reason").isNull()
    Store(spark, store)["rejected_lines"].upsert(lines.where(~is_valid))
    target_archive.replace_months(
        records.repartition_for_archive(lines.where(is_valid))
    )
    return lines.where(is_valid).drop("reason")
