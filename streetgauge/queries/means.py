"""Queries for statistics, outlier filtering and bucket means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streetgauge.operators import means, statistics
from streetgauge.plans import deliveries
from streetgauge.plans.maintenance import import_table
from streetgauge.schemas import PLACE
from streetgauge.session import new_workspace_path
from streetgauge.sources.inputs import load, get_input_path
from streetgauge.sources.store import Store


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean and standard deviation per measure, plus the legacy deviation around a fixed mean of 19."""
    return statistics.measure_stats(load(spark, data_dir, "readings"))


def upsert_stats_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the ``mean`` column into a copy of the statistics table, and return the result."""
    table = _create_seeded_store(spark, data_dir, "stored_stats", "measure_stats")[
        "measure_stats"
    ]
    table.upsert_columns(measure_stats(spark, data_dir).select("measure", "mean"))
    return table.read()


def cumulative_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative statistics per measure as of the end of each day, to track outlier threshold drift."""
    store_path = new_workspace_path(spark)
    deliveries.add_daily_statistics(
        spark, get_input_path(data_dir, "readings"), store_path, "readings"
    )
    return Store(spark, store_path)["daily_stats"].read()


def clipped_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-resistant statistics using up to five iterations of sigma clipping."""
    return statistics.compute_sigma_clipped_stats(load(spark, data_dir, "readings"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's daily median and tail quantiles, which give thresholds that are robust to outliers."""
    return statistics.estimate_daily_quantiles(load(spark, data_dir, "readings"))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct location counts per measure, for sizing streaming state and tables."""
    return statistics.estimate_distinct_places(load(spark, data_dir, "readings"))


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within two standard deviations of their measure's stored mean."""
    inliers = statistics.drop_outliers(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stored_stats")
    )
    return inliers.select("reading_id", "measure", *PLACE, "ts", "value")


def bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all readings per measure, 15-minute bucket and location."""
    return means.bucket_means(load(spark, data_dir, "readings"))


def clean_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute means after filtering outliers using statistics from the same readings."""
    readings = load(spark, data_dir, "readings")
    return means.compute_filtered_means(
        readings, statistics.compute_broadcast_stats(readings)
    )


def merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readings as a single batch into a copy of the stored means, and return the result."""
    store = _create_seeded_store(spark, data_dir, "stored_means", "bucket_means")
    deliveries.merge_readings(
        spark, get_input_path(data_dir, "readings"), store.path, "readings"
    )
    return store["bucket_means"].read()


def live_then_batch_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live means, then outlier-filtered temperature means, into a copy of the stored means.

    Return the resulting table, including the writer of each row.
    """
    table = _create_seeded_store(spark, data_dir, "stored_means", "bucket_means")[
        "bucket_means"
    ]
    readings = load(spark, data_dir, "readings")
    table.upsert(means.bucket_means(readings), writer="live")
    temperatures = readings.where(col("measure") == "temperature")
    table.upsert(
        means.compute_filtered_means(
            temperatures, load(spark, data_dir, "stored_stats")
        ),
        writer="batch",
    )
    return table.read(with_writer=True)


def reconcile_stored_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored means against recomputed ones to identify days that need reprocessing."""
    return means.reconcile(
        load(spark, data_dir, "stored_means"), bucket_means(spark, data_dir)
    )


def running_mean_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean a single-bucket streaming aggregator emits after each reading, in arrival order."""
    return means.running_mean_trace(load(spark, data_dir, "readings"))


def rollup_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each location's stored means by hour, day and month, for long-range charts."""
    return means.rollup(load(spark, data_dir, "stored_means"))


def _create_seeded_store(
    spark: SparkSession, data_dir: str, source: str, table: str
) -> Store:
    """Create a store seeded with a copy of one input table."""
    store_path = new_workspace_path(spark)
    import_table(spark, get_input_path(data_dir, source), store_path, table)
    return Store(spark, store_path)
