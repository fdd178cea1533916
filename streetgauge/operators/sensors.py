"""Per-sensor analytics: registry, clock lag, battery life, outages, stuck values, location history and trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    regr_slope,
    sequence,
    struct,
    to_date,
    when,
)

from streetgauge.functions.fields import leading_number
from streetgauge.functions.geo import metres_between
from streetgauge.functions.times import (
    BUCKET_SECONDS,
    DAY_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    parse_time,
    period_start,
    seconds_between,
)
from streetgauge.functions.values import evaluate_once, zero_if_tiny
from streetgauge.operators.means import with_bucket
from streetgauge.operators.ordered import (
    find_runs,
    with_preceding_aggregate,
    with_row_number,
)
from streetgauge.operators.spatial import filter_valid_locations, filter_by_mobility
from streetgauge.schemas import MEAN_KEY, PLACE
from streetgauge.session import checkpoint

SESSION_GAP_SECONDS = 1800


def filter_has_title(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null sensor ``title``."""
    return df.where(col("title").isNotNull())


def build_sensor_registry(records: DataFrame) -> DataFrame:
    """Return each sensor's latest attributes, record count and first and last seen times from parsed lines."""
    fields_by_column = {
        "tags": "tags",
        "latitude": "latitude",
        "longitude": "longitude",
        "last_update": "last-update",
        "battery_level": "battery-level",
    }
    flattened = records.withColumns(
        {
            name: col("record")[key]
            for name, key in {"title": "title", **fields_by_column}.items()
        }
    )
    registry = (
        filter_has_title(flattened)
        .groupBy("title")
        .agg(
            F.max(struct("requesttime", "line", *fields_by_column)).alias("newest"),
            count("*").alias("records"),
            F.min("requesttime").alias("first_seen"),
            F.max("requesttime").alias("last_seen"),
        )
    )
    return registry.select(
        "title",
        *(f"newest.{name}" for name in fields_by_column),
        "records",
        "first_seen",
        "last_seen",
    )


def compute_clock_lag(records: DataFrame) -> DataFrame:
    """Compute each sensor's min, median and max lag in seconds from its own timestamp to the request time."""
    last_update = col("record")["last-update"]
    lag = col("lag")
    copies = col("copies")
    lags = records.where(last_update.isNotNull()).select(
        col("record")["title"].alias("title"),
        seconds_between(parse_time(last_update), col("requesttime")).alias("lag"),
    )
    lag_counts = checkpoint(
        filter_has_title(lags).groupBy("title", "lag").agg(count("*").alias("copies"))
    )
    summary = lag_counts.groupBy("title").agg(
        F.sum(when(lag.isNotNull(), copies).otherwise(0)).alias("stamped"),
        F.sum(when(lag.isNull(), copies).otherwise(0)).alias("unreadable"),
        F.min(lag).alias("min_lag"),
        F.max(lag).alias("max_lag"),
    )
    medians = exact_median(lag_counts.where(lag.isNotNull()), ["title"], "lag")
    return summary.join(medians, "title", "left").select(
        "title",
        "stamped",
        "unreadable",
        "min_lag",
        col("median").alias("median_lag"),
        "max_lag",
    )


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key from value counts (``copies``) without collecting them in one task."""
    totals = value_counts.groupBy(*keys).agg((F.sum("copies") / 2).alias("half"))
    ranked = with_preceding_aggregate(
        value_counts, keys, [value_col], "below", F.sum, col("copies")
    ).fillna(0, ["below"])
    is_middle = col("half").between(col("below"), col("below") + col("copies"))
    return (
        ranked.join(totals, list(keys))
        .where(is_middle)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def forecast_battery_life(records: DataFrame, trend_days: int = 14) -> DataFrame:
    """Return each sensor's mean battery ``level`` on its last day and the ``days_left`` at its recent drain rate.

    The drain rate is the least-squares slope of the daily levels over the sensor's last ``trend_days`` days.
    ``days_left`` is null if the battery is not draining.
    """
    level = col("level")
    age = col("age")
    drain_rate = col("drain_per_day")
    levels = records.select(
        col("record")["title"].alias("title"),
        to_date("requesttime").alias("day"),
        evaluate_once(leading_number(col("record")["battery-level"])).alias("level"),
    )
    return (
        filter_has_title(levels.where(level.between(0, 100)))
        .groupBy("title", "day")
        .agg(avg(level).alias("level"))
        .withColumn(
            "age", date_diff(F.max("day").over(Window.partitionBy("title")), "day")
        )
        .where(age < trend_days)
        .groupBy("title")
        .agg(
            F.max("day").alias("last_day"),
            min_by(level, age).alias("level"),
            zero_if_tiny(regr_slope(level, age)).alias("drain_per_day"),
        )
        .withColumn("days_left", when(drain_rate > 0, level / drain_rate))
    )


def compute_activity_spans(readings: DataFrame, period_seconds: int) -> DataFrame:
    """Aggregate readings into ``session_start``, ``session_end`` and ``n`` per sensor and period.

    A period cannot contain a gap longer than ``period_seconds``. The number of periods per sensor is bounded
    by the time range, so a regular window function over them is safe regardless of the sensor's data volume.
    """
    by_period = readings.groupBy(
        "title", period_start(col("ts"), period_seconds).alias("period")
    )
    spans = by_period.agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        count("*").alias("n"),
    )
    return spans.drop("period")


def find_outages(readings: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Find each sensor's gaps over the threshold. ``silent_until`` is null if a gap lasts to the end of the data."""
    next_start = lead("session_start").over(
        Window.partitionBy("title").orderBy("session_start")
    )
    max_ts = readings.select(F.max("ts")).scalar()
    gap_seconds = seconds_between(col("silent_from"), coalesce("silent_until", max_ts))
    return (
        compute_activity_spans(filter_has_title(readings), threshold_seconds)
        .select(
            "title",
            col("session_end").alias("silent_from"),
            next_start.alias("silent_until"),
        )
        .withColumn("seconds", gap_seconds)
        .where(col("seconds") > threshold_seconds)
    )


def filter_mergeable_sessions(
    sessions: DataFrame, spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Keep sessions that end no more than ``gap_seconds`` before their sensor's earliest new span."""
    earliest_starts = spans.groupBy("title").agg(
        F.min("session_start").alias("earliest")
    )
    is_mergeable = seconds_between(col("session_end"), col("earliest")) <= gap_seconds
    return sessions.join(earliest_starts, "title").where(is_mergeable).drop("earliest")


def merge_sessions(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each sensor's spans that are at most ``gap_seconds`` apart into sessions.

    Spans may come from :func:`compute_activity_spans` or from existing sessions.
    """
    sensor_window = Window.partitionBy("title").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "pause", seconds_between(max_previous_end, col("session_start"))
        )
        .withColumn("session", count_if(col("pause") > gap_seconds).over(sensor_window))
        .groupBy("title", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n").alias("n"),
        )
        .drop("session")
    )


def find_stuck_runs(
    readings: DataFrame, min_timestamps: int = 10, min_seconds: int = 3600
) -> DataFrame:
    """Find runs of a constant value that span at least ``min_timestamps`` distinct times and ``min_seconds``."""
    sensor_values = filter_has_title(readings).select(
        "title", "measure", "ts", "reading_id", "value"
    )
    start, end = col("first.ts"), col("last.ts")
    stuck_runs = find_runs(
        sensor_values,
        ["title", "measure"],
        ["ts", "reading_id"],
        continues=lambda prev, curr: prev["value"] == curr["value"],
        step=lambda prev, curr: (prev["ts"] != curr["ts"]).cast("int"),
        keep=(col("steps") + 1 >= min_timestamps)
        & (seconds_between(start, end) >= min_seconds),
    )
    return stuck_runs.select(
        "title",
        "measure",
        start.alias("run_start"),
        end.alias("run_end"),
        "first.value",
        "n",
    )


def build_location_history(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of fixed sensor locations. Each ``version`` is valid until the next begins."""

    def is_same_location(prev: Column, curr: Column) -> Column:
        return (prev["latitude"] == curr["latitude"]) & (
            prev["longitude"] == curr["longitude"]
        )

    order_cols = ["ts", "reading_id"]
    locations = filter_valid_locations(
        filter_has_title(filter_by_mobility(readings, sensor_types, mobile=False))
    ).select("title", *order_cols, *PLACE)
    location_runs = find_runs(locations, ["title"], order_cols, is_same_location)
    location_runs = checkpoint(
        location_runs.select(
            "title", "first.*", col("following.ts").alias("valid_to"), "n"
        )
    )
    return with_row_number(location_runs, ["title"], order_cols, "version").select(
        "title", "version", *PLACE, col("ts").alias("valid_from"), "valid_to", "n"
    )


def build_vehicle_trips(
    readings: DataFrame, sensor_types: DataFrame, max_gap_seconds: int = 900
) -> DataFrame:
    """Group each vehicle's GPS fixes, one per timestamp, into trips split at gaps over ``max_gap_seconds``."""
    mobile_readings = filter_valid_locations(
        filter_has_title(filter_by_mobility(readings, sensor_types, mobile=True))
    )
    gps_fixes = mobile_readings.groupBy("title", "ts").agg(
        *(max_by(f"point.{name}", "reading_id").alias(name) for name in ("lat", "lon"))
    )
    trips = find_runs(
        gps_fixes,
        ["title"],
        ["ts"],
        continues=lambda prev, curr: seconds_between(prev["ts"], curr["ts"])
        <= max_gap_seconds,
        step=metres_between,
        # There is at most one fix per second, so daily partitions are small enough.
        slices=to_date("ts"),
    )
    return trips.select(
        "title",
        col("first.ts").alias("trip_start"),
        col("last.ts").alias("trip_end"),
        col("n").alias("fixes"),
        col("steps").alias("metres"),
    )


def find_shared_locations(readings: DataFrame) -> DataFrame:
    """Find locations whose means combine several sensors, with bucket and sensor counts and the maximum spread."""
    bucketed = with_bucket(readings.dropna(subset=["title", *PLACE]))
    sensor_means = checkpoint(
        bucketed.groupBy(*MEAN_KEY, "title").agg(avg("value").alias("value"))
    )
    shared_buckets = (
        sensor_means.groupBy(*MEAN_KEY)
        .agg(
            count("*").alias("titles"),
            (F.max("value") - F.min("value")).alias("spread"),
        )
        .where(col("titles") > 1)
    )
    return (
        sensor_means.join(shared_buckets, list(MEAN_KEY))
        .groupBy("measure", *PLACE)
        .agg(
            count_distinct("bucket_time").alias("mixed_buckets"),
            count_distinct("title").alias("sensors"),
            zero_if_tiny(F.max("spread")).alias("max_spread"),
        )
    )


def time_weighted_means(readings: DataFrame) -> DataFrame:
    """Compute the time-weighted mean per sensor, measure and bucket.

    Each value is carried forward until the next reading, for at most one bucket length. The window is
    partitioned by day, so a value that may carry past midnight is replicated to both days.
    """
    series_key = ["title", "measure"]
    second = col("second")
    day = col("day")

    def explode_periods(start: Column, end: Column, period_seconds: int) -> Column:
        return explode(
            sequence(
                start - pmod(start, lit(period_seconds)), end - 1, lit(period_seconds)
            )
        )

    per_second = (
        filter_has_title(readings)
        .groupBy(*series_key, "ts")
        .agg(max_by("value", "reading_id").alias("value"))
    )
    next_reading_second = lead(second).over(
        Window.partitionBy(*series_key, "day").orderBy(second)
    )
    intervals = (
        per_second.withColumn("second", epoch_seconds(col("ts")))
        .withColumn(
            "day", explode_periods(second, second + BUCKET_SECONDS, DAY_SECONDS)
        )
        .withColumns(
            {
                "start": greatest(second, day),
                "end": least(
                    next_reading_second, second + BUCKET_SECONDS, day + DAY_SECONDS
                ),
            }
        )
        .where(col("start") < col("end"))
    )
    bucket = col("bucket")
    overlap_seconds = least("end", bucket + BUCKET_SECONDS) - greatest("start", bucket)
    return (
        intervals.withColumn(
            "bucket", explode_periods(col("start"), col("end"), BUCKET_SECONDS)
        )
        .groupBy(*series_key, "day", "bucket")
        .agg(
            F.sum(overlap_seconds).alias("seconds"),
            (F.sum(overlap_seconds * col("value")) / F.sum(overlap_seconds)).alias(
                "value"
            ),
        )
        .select(
            *series_key,
            from_epoch_seconds(bucket).alias("bucket_time"),
            "seconds",
            "value",
        )
    )


def latest_values(readings: DataFrame) -> DataFrame:
    """Return the latest reading per sensor and measure, breaking ties by latest arrival. Supports streaming."""
    latest = F.max(struct("ts", "reading_id", *PLACE, "value")).alias("newest")
    return (
        filter_has_title(readings)
        .groupBy("title", "measure")
        .agg(latest)
        .select("title", "measure", "newest.*")
    )
