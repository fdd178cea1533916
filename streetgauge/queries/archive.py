"""Queries on archive lines and the batch jobs that read them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from streetgauge.functions.times import BUCKET_SECONDS
from streetgauge.operators import records, sensors
from streetgauge.operators.means import with_bucket
from streetgauge.operators.profiles import summarize_days
from streetgauge.operators.statistics import measure_stats
from streetgauge.plans import archive, lookups, results
from streetgauge.plans.maintenance import import_archive, import_table
from streetgauge.schemas import MEAN_KEY, PLACE
from streetgauge.session import new_workspace_path, spread
from streetgauge.sources.archive import Archive
from streetgauge.sources.files import temporary_workspace
from streetgauge.sources.inputs import load, load_rules, load_tags, get_input_path
from streetgauge.sources.store import Store


def archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive as text files and parse its lines into typed readings with their time bucket."""
    archive_path = new_workspace_path(spark)
    import_archive(spark, get_input_path(data_dir, "archive_lines"), archive_path)
    parsed = records.parse_readings_and_rejects(
        Archive(spark, archive_path).read(), load_rules(spark, data_dir)
    )
    columns = ("title", "tags", "measure", *PLACE, "ts", "bucket_time", "value")
    return with_bucket(records.drop_rejects(parsed)).select(*columns)


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that fail validation and return them with their rejection reasons."""
    quarantine = Store(spark, new_workspace_path(spark))["rejected_lines"]
    parsed = records.parse_lines(
        spread(load(spark, data_dir, "archive_lines")), load_tags(spark, data_dir)
    )
    quarantine.upsert(records.rejected_lines(parsed))
    return quarantine.read()


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, move lines to their correct month partition, and return the compacted lines."""
    store_path = new_workspace_path(spark)
    with _temp_text_archive(spark, data_dir) as archive_path:
        lines = archive.compact_archive(
            spark, archive_path, f"{store_path}/compacted", store_path, rules=data_dir
        )
    return records.with_year_and_month(lines).select(
        "line", "year", "month", "copies", "misfiled"
    )


def sample_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the archive lines with replacement. The sample is deterministic for the same input files."""
    row_id = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    return records.sample_lines(load(spark, data_dir, "archive_lines"), row_id=row_id)


def sampled_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's mean and standard deviation from the 10% sample."""
    parsed = records.parse_readings_and_rejects(
        sample_archive_lines(spark, data_dir), load_rules(spark, data_dir)
    )
    return measure_stats(records.drop_rejects(parsed)).select(
        "measure", "n", "mean", "stddev"
    )


def latest_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's type, location, battery level and last update time from its latest record."""
    return sensors.build_sensor_registry(_load_valid_records(spark, data_dir))


def sensor_clock_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each sensor's timestamp and the poll time, to detect stale sensors and clock skew."""
    return sensors.compute_clock_lag(_load_valid_records(spark, data_dir))


def battery_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's battery level, drain rate and estimated days remaining, for maintenance planning."""
    return sensors.forecast_battery_life(_load_valid_records(spark, data_dir))


def archive_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job on a copy of the stored statistics and return the resulting table."""
    store_path = new_workspace_path(spark)
    import_table(
        spark, get_input_path(data_dir, "stored_stats"), store_path, "measure_stats"
    )
    with _temp_text_archive(spark, data_dir) as archive_path:
        results.update_statistics(spark, archive_path, store_path, rules=data_dir)
    return lookups.list_statistics(spark, store_path)


def archive_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the means job on copies of the stored means and return the resulting ``bucket_means`` table."""
    store_path = new_workspace_path(spark)
    for table in ("bucket_means", "place_series"):
        import_table(spark, get_input_path(data_dir, "stored_means"), store_path, table)
    with _temp_text_archive(spark, data_dir) as archive_path:
        results.update_means(
            spark,
            archive_path,
            store_path,
            stats=get_input_path(data_dir, "stored_stats"),
            rules=data_dir,
        )
    return Store(spark, store_path)["bucket_means"].read()


def archive_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job and return each complete day with its curve, cluster ID and centre."""
    store_path = new_workspace_path(spark)
    with _temp_text_archive(spark, data_dir) as archive_path:
        results.update_clusters(
            spark,
            archive_path,
            store_path,
            stats=get_input_path(data_dir, "stored_stats"),
            rules=data_dir,
        )
    return lookups.clustered_days(spark, store_path).select(
        "day", "curve", "clusterid", "center"
    )


def refresh_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three batch jobs on empty tables and summarise their output by day."""
    store_path = new_workspace_path(spark)
    with _temp_text_archive(spark, data_dir) as archive_path:
        results.refresh_results(spark, archive_path, store_path, rules=data_dir)
    tables = Store(spark, store_path)
    days = summarize_days(tables["bucket_means"].read()).join(
        tables["day_clusters"].read(), ["measure", "day"], "left"
    )
    return days.select(
        "day", col("readings").alias("kept"), "means", "slots", "day_mean", "clusterid"
    )


def legacy_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three batch jobs in legacy mode and return the union of the stored statistics, means and curves."""
    store_path = new_workspace_path(spark)
    with _temp_text_archive(spark, data_dir) as archive_path:
        results.refresh_results(
            spark, archive_path, store_path, rules=data_dir, legacy=True
        )
    tables = Store(spark, store_path)
    slots = (
        tables["day_profiles"]
        .read()
        .select("measure", "day", posexplode("curve").alias("slot", "value"))
    )
    bucket_time = col("day").cast("timestamp_ntz") + (
        col("slot") * BUCKET_SECONDS
    ).cast("interval second")
    combined = tables["bucket_means"].read().withColumn("kind", lit("mean"))
    stats = (
        tables["measure_stats"].read().join(tables["measure_counts"].read(), "measure")
    )
    for kind, df in (
        ("stats", stats.withColumnRenamed("mean", "value")),
        ("curve", slots.withColumn("bucket_time", bucket_time)),
    ):
        combined = combined.unionByName(
            df.withColumn("kind", lit(kind)), allowMissingColumns=True
        )
    return combined.select("kind", *MEAN_KEY, "value", "stddev", "n")


def _load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_valid_records(
        spread(load(spark, data_dir, "archive_lines")), load_tags(spark, data_dir)
    )


@contextmanager
def _temp_text_archive(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Write the ``archive_lines`` table to a temporary archive of text files and yield its path."""
    with temporary_workspace(spark) as archive_path:
        import_archive(spark, get_input_path(data_dir, "archive_lines"), archive_path)
        yield archive_path
