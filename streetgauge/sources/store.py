"""The result store: a root directory with one subdirectory for each table that the jobs maintain."""

from pyspark.sql import DataFrame, SparkSession

from streetgauge import schemas
from streetgauge.schemas import MEAN_KEY, PLACE, DECIMAL_MSG_ID
from streetgauge.sources.tables import Layout, Table, read_table

_DAY_KEY = ("measure", "day")
_REJECTED_LINES_SCHEMA = f"{schemas.ARCHIVE_LINES}, reason string, copies bigint"

LAYOUTS = {
    # The means are stored in two sort orders: by time for rendering maps, and by location for plotting time series.
    "bucket_means": Layout(schemas.MEANS, MEAN_KEY, time="bucket_time"),
    "place_series": Layout(
        schemas.MEANS,
        ("measure", *PLACE, "bucket_time"),
        time="bucket_time",
        period="month",
    ),
    "measure_stats": Layout(schemas.STATS, ("measure",)),
    "measure_counts": Layout("measure string, n bigint", ("measure",)),
    "measure_moments": Layout(f"measure string, {schemas.MOMENTS}", ("measure",)),
    "daily_moments": Layout(f"measure string, day date, {schemas.MOMENTS}", _DAY_KEY),
    "daily_stats": Layout(
        "measure string, day date, day_n bigint, n bigint, mean double, stddev double",
        _DAY_KEY,
    ),
    "day_profiles": Layout("measure string, day date, curve array<double>", _DAY_KEY),
    "cluster_centers": Layout(schemas.CENTERS, ("measure", "clusterid")),
    "day_clusters": Layout(
        "measure string, day date, clusterid int, distance double", _DAY_KEY
    ),
    "running_days": Layout(
        "measure string, day date, slots int, clusterid int, distance double", _DAY_KEY
    ),
    "map_layers": Layout(
        "measure string, bucket_time timestamp_ntz, page int, points bigint, geojson string",
        ("measure", "bucket_time", "page"),
        time="bucket_time",
    ),
    "changed_markers": Layout(
        f"{DECIMAL_MSG_ID}, pos int, title string, requesttime timestamp_ntz, payload string"
    ),
    "distinct_readings": Layout(schemas.READINGS, time="ts"),
    "latest_values": Layout(
        "title string, measure string, reading_id bigint, ts timestamp_ntz, "
        "latitude string, longitude string, value double",
        ("title", "measure"),
    ),
    "outlier_alerts": Layout(
        "reading_id bigint, title string, measure string, ts timestamp_ntz, value double, "
        "first_reading_id bigint"
    ),
    "sensor_sessions": Layout(
        "title string, session_start timestamp_ntz, session_end timestamp_ntz, n bigint",
        ("session_start", "title"),
    ),
    "rejected_messages": Layout(
        f"{DECIMAL_MSG_ID}, pos int, reason string, tags string, msg_key string, raw_text string",
        ("msg_id", "pos"),
    ),
    "rejected_lines": Layout(_REJECTED_LINES_SCHEMA, ("folder", "line")),
    # Stored separately because duplicate counts in a sample differ from those in the full archive.
    "rejected_sample_lines": Layout(_REJECTED_LINES_SCHEMA, ("folder", "line")),
    # A stream sees a line's duplicates across micro-batches, so counts are appended rather than upserted.
    "rejected_line_arrivals": Layout(_REJECTED_LINES_SCHEMA),
}


class Store:
    """Provides access by name to the tables under a root path: ``Store(spark, path)["bucket_means"]``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __getitem__(self, name: str) -> Table:
        if name not in LAYOUTS:
            raise KeyError(f"a store has no table {name!r}, only {', '.join(LAYOUTS)}")
        return Table(self.spark, f"{self.path}/{name}", LAYOUTS[name])

    def input(self, name: str, path: str | None = None) -> DataFrame:
        """Read a required input table from this store, or a table with the same layout from ``path`` if given."""
        return read_table(self.spark, path or f"{self.path}/{name}", LAYOUTS[name])
