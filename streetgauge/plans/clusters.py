"""Jobs that build day curves, fit and refine cluster centres, and assign days to clusters.

The optional ``centers`` argument is the path to a table of initial centres. It defaults to the store's centres.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from streetgauge import schemas
from streetgauge.functions.times import BUCKET_MINUTES, slots_per_day
from streetgauge.models import kmeans
from streetgauge.operators import clusters
from streetgauge.operators.means import compute_filtered_means
from streetgauge.operators.profiles import day_profiles
from streetgauge.session import run_concurrently
from streetgauge.sources.store import Store


def build_profiles(
    spark: SparkSession,
    readings: str,
    store: str,
    *,
    measures: Sequence[str] = (),
    stats: str | None = None,
) -> None:
    """Upsert the outlier-filtered curve of each complete day of readings for ``measures`` (default: all)."""
    tables = Store(spark, store)
    readings_df = (
        spark.read.schema(schemas.READINGS)
        .parquet(readings)
        .where(_build_measure_filter(measures))
    )
    tables["day_profiles"].upsert(
        day_profiles(
            compute_filtered_means(readings_df, tables.input("measure_stats", stats))
        )
    )


def fit_clusters(
    spark: SparkSession,
    store: str,
    *,
    measures: Sequence[str] = (),
    k: int = kmeans.CLUSTERS,
    seed: int = 0,
) -> None:
    """Run k-means on the stored curves of ``measures`` (default: all) until the assignments converge."""
    tables = Store(spark, store)
    save_clusters(
        tables,
        tables.input("day_profiles").where(_build_measure_filter(measures)),
        measures,
        k,
        None,
        seed,
    )


def refine_centers(
    spark: SparkSession,
    store: str,
    *,
    centers: str | None = None,
    iterations: int = kmeans.ITERATIONS,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Refine the valid centres on the stored curves, preserving cluster IDs. Returns them with their members."""
    tables = Store(spark, store)
    initial_centers = clusters.usable_centers(
        tables.input("cluster_centers", centers), minutes
    )
    curves = tables.input("day_profiles").where(size("curve") == slots_per_day(minutes))
    refined_centers = kmeans.refine(curves, initial_centers, ["measure"], iterations)
    tables["cluster_centers"].upsert(refined_centers)
    return refined_centers


def assign_days(spark: SparkSession, store: str, *, centers: str | None = None) -> None:
    """Assign each stored curve to its nearest centre and upsert the assignments, without refitting."""
    tables = Store(spark, store)
    assignments = clusters.assign_days(
        tables.input("day_profiles"), tables.input("cluster_centers", centers)
    )
    tables["day_clusters"].upsert(assignments)


def save_clusters(
    store: Store,
    profiles: DataFrame,
    measures: Sequence[str],
    k: int,
    iterations: int | None,
    seed: int,
) -> None:
    """Fit k-means to ``profiles`` and save the centres and each day's cluster assignment.

    ``profiles`` is read repeatedly, so it should be cheap to recompute. Cluster IDs are not stable across fits,
    so all existing centres and assignments for ``measures`` are replaced.
    """

    def overwrite_measures(table_name: str, df: DataFrame) -> None:
        table = store[table_name]
        table.upsert(df, replacing=table.read().where(_build_measure_filter(measures)))

    centers, assignments = kmeans.fit(profiles, ["measure"], k, iterations, seed)
    run_concurrently(
        store.spark,
        lambda: overwrite_measures("cluster_centers", centers),
        lambda: overwrite_measures("day_clusters", assignments),
    )


def _build_measure_filter(measures: Sequence[str]) -> Column:
    return col("measure").isin(*measures) if measures else lit(True)
