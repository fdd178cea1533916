"""Streaming job that reads the archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from streetgauge.operators import records
from streetgauge.operators.statistics import (
    merge_moments,
    compute_moments,
    stddev_from_squared_deviations,
)
from streetgauge.session import cached
from streetgauge.sources.archive import Archive
from streetgauge.sources.inputs import load_rules
from streetgauge.sources.store import Store
from streetgauge.streaming import runner


def follow_statistics(
    spark: SparkSession,
    archive: str,
    store: str,
    progress: str,
    *,
    rules: str | None = None,
    every: float | None = runner.POLL_INTERVAL_SECONDS,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Incrementally update ``measure_stats`` as files arrive, merging each batch into ``measure_moments``.

    Every new file is counted, so after rebuilding a month, restart from scratch with an empty store.
    """
    rule_book = load_rules(spark, rules)
    tables = Store(spark, store)
    stats_table = tables["measure_stats"]
    moments_table = tables["measure_moments"]
    quarantine_table = tables["rejected_line_arrivals"]

    def process_batch(lines_df: DataFrame, delivery: str) -> None:
        with cached(
            records.parse_readings_and_rejects(lines_df, rule_book)
        ) as parsed_df:
            runner.upsert_batch(
                quarantine_table, records.rejected_lines(parsed_df), delivery
            )
            moments_df = compute_moments(records.drop_rejects(parsed_df), ["measure"])
            runner.upsert_batch(
                moments_table,
                merge_moments(moments_df, moments_table.read(), ["measure"]),
                delivery,
            )
        stddev = stddev_from_squared_deviations(col("squares"), col("n"))
        runner.upsert_batch(
            stats_table, moments_table.read().withColumn("stddev", stddev), delivery
        )

    return runner.start(
        Archive(spark, archive).stream(batch_size), progress, process_batch, every
    )
