"""Queries for city-wide daily profiles and their clusters. All filter outliers using the stored statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streetgauge.models import kmeans
from streetgauge.operators import clusters, profiles
from streetgauge.operators.means import bucket_means
from streetgauge.operators.statistics import drop_outliers
from streetgauge.plans import clusters as cluster_jobs
from streetgauge.plans import lookups
from streetgauge.schemas import PLACE
from streetgauge.session import checkpoint, new_workspace_path
from streetgauge.sources.inputs import load, get_input_path


def city_slot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one city-wide value per measure, day and 15-minute slot."""
    return _load_city_series(spark, data_dir).select(
        "measure", "day", "slot", "places", "value", "last_place_value"
    )


def day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 96-slot curve for each measure and complete day, and return the resulting table."""
    return lookups.list_table(
        spark, _create_profile_store(spark, data_dir), "day_profiles"
    )


def day_curve(
    spark: SparkSession,
    data_dir: str,
    measure: str = "temperature",
    day: date = date(2014, 7, 18),
) -> DataFrame:
    """Write the day curves and return the requested one, with one row per slot."""
    return lookups.day_curve(
        spark, _create_profile_store(spark, data_dir, measure), measure, day
    )


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days excluded from clustering, along with their missing slots."""
    return profiles.find_incomplete_days(_load_inliers(spark, data_dir))


def filled_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day curves, interpolating gaps of up to an hour to recover nearly complete days."""
    return profiles.interpolate_profiles(_load_city_series(spark, data_dir))


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly seasonality: the typical city-wide curve per measure and day of the week."""
    return profiles.compute_weekly_seasonality(_load_city_series(spark, data_dir))


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest neighbours of each complete day by curve distance."""
    return profiles.find_similar_days(_load_day_curves(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the measures' city-wide series, e.g. traffic and noise."""
    return profiles.measure_correlations(_load_city_series(spark, data_dir))


def assign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete day to the nearest stored centroid without refitting, and return the output table."""
    store_path = _create_profile_store(spark, data_dir)
    cluster_jobs.assign_days(
        spark, store_path, centers=get_input_path(data_dir, "stored_centers")
    )
    return lookups.list_table(spark, store_path, "day_clusters")


def refine_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored centroids with three k-means iterations on the current days, preserving cluster IDs."""
    store_path = _create_profile_store(spark, data_dir)
    refined = cluster_jobs.refine_centers(
        spark, store_path, centers=get_input_path(data_dir, "stored_centers")
    )
    return refined.withColumnsRenamed({"curve": "center", "members": "days"})


def fit_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=6) to convergence on each measure's complete days, and return the written results."""
    store_path = _create_profile_store(spark, data_dir)
    cluster_jobs.fit_clusters(spark, store_path)
    return lookups.clustered_days(spark, store_path).drop("curve")


def fitted_center_curve(
    spark: SparkSession, data_dir: str, measure: str = "temperature", clusterid: int = 1
) -> DataFrame:
    """Cluster a measure's complete days and return the requested centroid, with one row per slot."""
    store_path = _create_profile_store(spark, data_dir, measure)
    cluster_jobs.fit_clusters(spark, store_path)
    return lookups.center_curve(spark, store_path, measure, clusterid)


def choose_cluster_count(
    spark: SparkSession, data_dir: str, measure: str = "temperature"
) -> DataFrame:
    """Return the k-means cost for each k from 2 to 10, to validate the choice of k=6."""
    return clusters.cluster_count_costs(
        checkpoint(_load_day_curves(spark, data_dir, measure))
    ).drop("measure")


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's silhouette score to evaluate how well the stored centroids separate the days."""
    return clusters.silhouettes(_assign_day_clusters(spark, data_dir))


def cluster_place_days(
    spark: SparkSession, data_dir: str, measure: str = "temperature"
) -> DataFrame:
    """Cluster per-location day curves to find local patterns that the city-wide curve hides."""
    series = profiles.with_day_slot(
        bucket_means(_load_inliers(spark, data_dir, measure))
    )
    curves = checkpoint(profiles.build_day_curves(series, ["measure", *PLACE]))
    return kmeans.fit(curves, ["measure"]).assigned.select(
        *PLACE, "day", "curve", "clusterid", "center"
    )


def days_against_centers(
    spark: SparkSession, data_dir: str, measure: str = "temperature"
) -> DataFrame:
    """Pair every complete day with every stored centroid, one row per slot, for the comparison chart."""
    centers = load(spark, data_dir, "stored_centers")
    return clusters.days_against_centers(
        _load_day_curves(spark, data_dir, measure), centers
    ).drop("measure")


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count day-to-day cluster transitions to distinguish persistent patterns from one-off days."""
    return clusters.transitions(_assign_day_clusters(spark, data_dir))


def cluster_calendar(
    spark: SparkSession,
    data_dir: str,
    measure: str = "temperature",
    start: date = date(2014, 7, 1),
) -> DataFrame:
    """Return the cluster assignment for each day of a ten-month calendar."""
    return clusters.cluster_calendar(
        _assign_day_clusters(spark, data_dir, measure), start
    )


def _load_inliers(
    spark: SparkSession, data_dir: str, measure: str | None = None
) -> DataFrame:
    inliers = drop_outliers(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stored_stats")
    )
    return inliers if measure is None else inliers.where(col("measure") == measure)


def _load_city_series(
    spark: SparkSession, data_dir: str, measure: str | None = None
) -> DataFrame:
    return profiles.build_city_series(
        bucket_means(_load_inliers(spark, data_dir, measure))
    )


def _load_day_curves(
    spark: SparkSession, data_dir: str, measure: str | None = None
) -> DataFrame:
    return profiles.build_day_curves(_load_city_series(spark, data_dir, measure))


def _assign_day_clusters(
    spark: SparkSession, data_dir: str, measure: str | None = None
) -> DataFrame:
    return clusters.assign_days(
        _load_day_curves(spark, data_dir, measure),
        load(spark, data_dir, "stored_centers"),
    )


def _create_profile_store(spark: SparkSession, data_dir: str, *measures: str) -> str:
    """Create a store with the day curves of the given measures (all by default) and return its path."""
    store_path = new_workspace_path(spark)
    readings_path = get_input_path(data_dir, "readings")
    stats_path = get_input_path(data_dir, "stored_stats")
    cluster_jobs.build_profiles(
        spark, readings_path, store_path, measures=measures, stats=stats_path
    )
    return store_path
