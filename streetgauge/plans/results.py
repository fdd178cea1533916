"""The three batch jobs over the archive, in run order: statistics, outlier-filtered means and day clusters.

Each job scans the full archive unless given a ``fraction`` to sample (with replacement, using ``seed``)
or an inclusive date range from ``since`` to ``until``.
``rules`` is a folder containing ``sensor_types`` and ``extraction_rules``; if omitted, the standard rules
apply. ``legacy`` reproduces legacy results, including their bugs. All writes are upserts by key, so an
interrupted job is safe to rerun.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, size

from streetgauge.functions.times import BUCKET_MINUTES, slots_per_day, time_literal
from streetgauge.models import kmeans
from streetgauge.operators.means import with_bucket
from streetgauge.operators.profiles import build_city_series, build_day_curves
from streetgauge.operators.records import REJECT_KEY, drop_rejects
from streetgauge.operators.statistics import is_inlier, measure_stats, join_stats
from streetgauge.plans.archive import rejects_set_aside, scan_archive
from streetgauge.plans.clusters import save_clusters
from streetgauge.schemas import MEAN_KEY
from streetgauge.session import cached, checkpoint, run_concurrently
from streetgauge.sources.archive import Archive
from streetgauge.sources.inputs import load_rules
from streetgauge.sources.store import Store

MAIN_MEASURES = ("temperature",)


def update_statistics(
    spark: SparkSession,
    archive: str,
    store: str,
    *,
    rules: str | None = None,
    fraction: float | None = None,
    seed: int = 0,
    since: date | None = None,
    until: date | None = None,
    legacy: bool = False,
) -> None:
    """Upsert the mean and standard deviation of every measure in the archive."""
    tables = Store(spark, store)
    rule_book = load_rules(spark, rules, legacy)
    parsed = scan_archive(
        Archive(spark, archive), rule_book, fraction, seed, since, until
    )
    with rejects_set_aside(
        measure_stats(parsed, also_by=REJECT_KEY), tables, fraction is not None
    ) as stats:
        save_statistics(tables, stats, legacy)


def update_means(
    spark: SparkSession,
    archive: str,
    store: str,
    *,
    measures: Sequence[str] = MAIN_MEASURES,
    stats: str | None = None,
    rules: str | None = None,
    fraction: float | None = None,
    seed: int = 0,
    since: date | None = None,
    until: date | None = None,
    legacy: bool = False,
) -> None:
    """Upsert outlier-filtered bucket means into the ``bucket_means`` and ``place_series`` tables.

    Outlier detection uses the table at ``stats`` if given, and the store's statistics otherwise.
    """
    tables = Store(spark, store)
    rule_book = load_rules(spark, rules, legacy).numeric(measures)
    parsed = scan_archive(
        Archive(spark, archive), rule_book, fraction, seed, since, until
    )
    summary = _aggregate_means_and_rejects(parsed, tables.input("measure_stats", stats))
    with rejects_set_aside(summary, tables, fraction is not None) as means:
        save_means(tables, means)


def update_clusters(
    spark: SparkSession,
    archive: str,
    store: str,
    *,
    measures: Sequence[str] = MAIN_MEASURES,
    k: int = kmeans.CLUSTERS,
    iterations: int = kmeans.ITERATIONS,
    minutes: int = BUCKET_MINUTES,
    stats: str | None = None,
    rules: str | None = None,
    fraction: float | None = None,
    seed: int = 0,
    since: date | None = None,
    until: date | None = None,
    legacy: bool = False,
) -> None:
    """Build the curve of each complete day, cluster the days, and save the curves, centres and assignments.

    Given a date range, only the curves in that range are built, then clustered together with the stored curves.
    """
    tables = Store(spark, store)
    rule_book = load_rules(spark, rules, legacy).numeric(measures)
    parsed = scan_archive(
        Archive(spark, archive), rule_book, fraction, seed, since, until
    )
    summary = _aggregate_means_and_rejects(
        parsed, tables.input("measure_stats", stats), minutes
    )
    with rejects_set_aside(summary, tables, fraction is not None) as means:
        curves = _save_day_curves(tables, means, minutes, legacy)
    if since or until:
        is_compatible = col("measure").isin(*measures) & (
            size("curve") == slots_per_day(minutes)
        )
        curves = checkpoint(tables["day_profiles"].read().where(is_compatible))
    save_clusters(tables, curves, measures, k, iterations, seed)


def refresh_results(
    spark: SparkSession,
    archive: str,
    store: str,
    *,
    measures: Sequence[str] = MAIN_MEASURES,
    rules: str | None = None,
    fraction: float | None = None,
    seed: int = 0,
    legacy: bool = False,
) -> None:
    """Run all three jobs in order on a single scan of the archive.

    The readings are cached because the outlier filter needs the statistics first. To reparse the archive
    instead of caching it, run the jobs separately.
    """
    tables = Store(spark, store)
    rule_book = load_rules(spark, rules, legacy)
    with cached(
        scan_archive(Archive(spark, archive), rule_book, fraction, seed)
    ) as parsed:
        with cached(measure_stats(drop_rejects(parsed))) as stats:
            save_statistics(tables, stats, legacy)
            tables["measure_counts"].upsert(stats)
        stored_stats = (
            tables["measure_stats"].read().where(col("measure").isin(*measures))
        )
        with rejects_set_aside(
            _aggregate_means_and_rejects(parsed, stored_stats),
            tables,
            fraction is not None,
        ) as means:
            save_means(tables, means)
            curves = _save_day_curves(tables, means, BUCKET_MINUTES, legacy)
    save_clusters(tables, curves, measures, kmeans.CLUSTERS, kmeans.ITERATIONS, seed)


def save_statistics(store: Store, stats: DataFrame, legacy: bool = False) -> None:
    """Upsert statistics, using ``legacy_stddev`` as the standard deviation if ``legacy`` is set."""
    store["measure_stats"].upsert(
        stats.withColumn("stddev", col("legacy_stddev")) if legacy else stats
    )


def save_means(store: Store, means: DataFrame) -> None:
    """Upsert into ``bucket_means`` and ``place_series``. Both read ``means``, so it should be cheap to recompute."""
    run_concurrently(
        store.spark,
        lambda: store["bucket_means"].upsert(means),
        lambda: store["place_series"].upsert(means),
    )


def _aggregate_means_and_rejects(
    parsed: DataFrame, stats: DataFrame, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Compute outlier-filtered bucket means and the count ``n`` of each rejected line in a single aggregation."""
    is_valid = is_inlier() & col("latitude").isNotNull() & col("longitude").isNotNull()
    filtered = join_stats(parsed, stats, "left").where(
        is_valid | col("reason").isNotNull()
    )
    # Fill null timestamps with a sentinel; otherwise those rows would not be assigned to a bucket.
    bucketed = with_bucket(
        filtered.withColumn("ts", coalesce("ts", time_literal(date.min))), minutes
    )
    return bucketed.groupBy(*MEAN_KEY, *REJECT_KEY).agg(
        avg("value").alias("value"), count("*").alias("n")
    )


def _save_day_curves(
    store: Store, means: DataFrame, minutes: int, legacy: bool
) -> DataFrame:
    series = build_city_series(means, minutes)
    if legacy:
        series = series.withColumn("value", col("last_place_value"))
    curves = checkpoint(build_day_curves(series, minutes=minutes))
    store["day_profiles"].upsert(curves)
    return curves
