"""Result store lookups for the map and charts. An unknown key returns no rows; a missing store raises an error."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from streetgauge.functions.times import time_literal
from streetgauge.operators import clusters
from streetgauge.operators.maps import (
    PAGE_POINTS,
    build_map_features,
    filter_plausible_points,
    merge_layer_pages,
)
from streetgauge.operators.ordered import with_row_number
from streetgauge.operators.profiles import explode_curves
from streetgauge.schemas import PLACE, UNITS
from streetgauge.session import checkpoint
from streetgauge.sources.files import Folder
from streetgauge.sources.store import Store


def measure_map(
    spark: SparkSession, store: str, measure: str, time: datetime
) -> DataFrame:
    """Return each location's mean for one measure and time bucket, numbered in coordinate string order."""
    means = _read_measure_at_time(spark, store, "bucket_means", measure, time).select(
        *PLACE, "value"
    )
    # Checkpoint first: row numbering scans its input three times, and each scan would repeat the merge-on-read.
    return with_row_number(checkpoint(means), [], PLACE, "position")


def map_layer(
    spark: SparkSession, store: str, measure: str, time: datetime, paged: bool = False
) -> DataFrame:
    """Return the exported GeoJSON layer for one measure and time bucket, either merged or paginated."""
    pages = _read_measure_at_time(spark, store, "map_layers", measure, time)
    return (pages if paged else merge_layer_pages(pages)).drop("measure", "bucket_time")


def map_page(
    spark: SparkSession, store: str, measure: str, time: datetime, page: int
) -> DataFrame:
    """Return one page of an exported layer. Page numbers start at 1."""
    return (
        map_layer(spark, store, measure, time, paged=True)
        .where(col("page") == page)
        .drop("page")
    )


def current_layer(
    spark: SparkSession,
    store: str,
    units: str,
    measure: str,
    time: datetime,
    stats: str | None = None,
    page_points: int = PAGE_POINTS,
) -> DataFrame:
    """Build one layer's GeoJSON features and page numbers from the current means, without requiring an export."""
    means = _read_measure_at_time(spark, store, "bucket_means", measure, time)
    points = checkpoint(
        filter_plausible_points(means, spark.read.schema(UNITS).parquet(units))
    )
    features = build_map_features(
        points, Store(spark, store).input("measure_stats", stats), page_points
    )
    return features.select(*PLACE, "value", "position", "page", "feature")


def sensor_states(spark: SparkSession, store: str) -> DataFrame:
    """Return the latest value, alert count, session count and latest session start per sensor and measure."""
    tables = _open_store(spark, store)
    alert_counts = (
        tables["outlier_alerts"]
        .read()
        .groupBy("title", "measure")
        .agg(count("*").alias("alerts"))
    )
    sessions = tables["sensor_sessions"].read().groupBy("title")
    sessions = sessions.agg(
        count("*").alias("sessions"), F.max("session_start").alias("session_start")
    )
    latest = tables["latest_values"].read().select("title", "measure", "ts", "value")
    return (
        latest.join(alert_counts, ["title", "measure"], "left")
        .fillna(0, ["alerts"])
        .join(sessions, "title", "left")
    )


def place_series(
    spark: SparkSession,
    store: str,
    measure: str,
    latitude: str,
    longitude: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return one location's means from ``start`` (inclusive) to ``end`` (exclusive), numbered in time order."""
    bucket_time = col("bucket_time")
    series = (
        _open_store(spark, store)["place_series"]
        .read_between(start.date(), end.date())
        .where(
            (col("measure") == measure)
            & (col("latitude") == latitude)
            & (col("longitude") == longitude)
        )
        .where((bucket_time >= time_literal(start)) & (bucket_time < time_literal(end)))
    )
    return with_row_number(
        series.select("bucket_time", "value"),
        [],
        ["bucket_time"],
        "position",
        to_date(bucket_time),
    )


def list_statistics(spark: SparkSession, store: str) -> DataFrame:
    """Return the mean and standard deviation of each measure."""
    return _open_store(spark, store)["measure_stats"].read()


def day_clusters(spark: SparkSession, store: str, measure: str) -> DataFrame:
    """Return the cluster assignment of each clustered day for one measure."""
    return _read_measure(spark, store, "day_clusters", measure).select(
        "day", "clusterid"
    )


def clustered_days(spark: SparkSession, store: str) -> DataFrame:
    """Return each clustered day with its ``curve``, cluster ID and cluster ``center``."""
    tables = _open_store(spark, store)
    centers = tables["cluster_centers"].read().withColumnRenamed("curve", "center")
    days = (
        tables["day_profiles"]
        .read()
        .join(tables["day_clusters"].read(), ["measure", "day"])
    )
    return days.join(centers, ["measure", "clusterid"]).select(
        "measure", "day", "curve", "clusterid", "center"
    )


def cluster_calendar(
    spark: SparkSession, store: str, measure: str, start: date, months: int = 10
) -> DataFrame:
    """Return the daily cluster assignments on a calendar of full months."""
    return clusters.cluster_calendar(day_clusters(spark, store, measure), start, months)


def center_curve(
    spark: SparkSession, store: str, measure: str, clusterid: int
) -> DataFrame:
    """Return one cluster centre, with one row per time slot."""
    return explode_curves(
        _read_measure(spark, store, "cluster_centers", measure).where(
            col("clusterid") == clusterid
        )
    )


def day_curve(spark: SparkSession, store: str, measure: str, day: date) -> DataFrame:
    """Return the city-wide curve of one complete day, with one row per time slot."""
    return explode_curves(
        _read_measure(spark, store, "day_profiles", measure).where(col("day") == day)
    )


def day_against_center(
    spark: SparkSession, store: str, measure: str, day: date, clusterid: int
) -> DataFrame:
    """Compare one day's curve with any given cluster centre, with one row per time slot."""
    profile = _read_measure(spark, store, "day_profiles", measure).where(
        col("day") == day
    )
    center = _read_measure(spark, store, "cluster_centers", measure).where(
        col("clusterid") == clusterid
    )
    return clusters.days_against_centers(profile, center).select(
        "slot", "label", "day_value", "center_value"
    )


def list_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Return the current rows of the given store table."""
    return _open_store(spark, store)[table].read()


def _open_store(spark: SparkSession, store: str) -> Store:
    if not Folder(spark, store).exists():
        raise FileNotFoundError(f"no store at {store}")
    return Store(spark, store)


def _read_measure(
    spark: SparkSession, store: str, table: str, measure: str
) -> DataFrame:
    return _open_store(spark, store)[table].read().where(col("measure") == measure)


def _read_measure_at_time(
    spark: SparkSession, store: str, table: str, measure: str, time: datetime
) -> DataFrame:
    df = _open_store(spark, store)[table].read_between(time.date(), time.date())
    return df.where(
        (col("measure") == measure) & (col("bucket_time") == time_literal(time))
    )
