"""Rank sensors by anomaly score relative to their peer group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    max_by,
    percentile_approx,
    stddev_pop,
    struct,
    when,
)

from streetgauge.functions.geo import cube_of, is_mappable, point
from streetgauge.functions.times import period_start, seconds_between
from streetgauge.operators.joins import broadcast_if_small
from streetgauge.operators.ordered import with_row_number
from streetgauge.operators.sensors import filter_has_title
from streetgauge.operators.statistics import compute_robust_ranges
from streetgauge.schemas import PLACE
from streetgauge.session import checkpoint

INSPECTION_SCORE_THRESHOLD = 4.0

# Minimum spread per symptom, so that negligible deviations do not score highly when peers are nearly identical.
_SYMPTOMS = {
    "level": 0.1,
    "shape": 0.1,
    "neighbours": 0.1,
    "frozen": 0.05,
    "spikes": 0.01,
    "silence": 0.5,
}
_PEER_GROUP_KEY = ["measure", "mobile"]
_NEIGHBOURHOOD_METRES = 1_000.0
_MIN_PEERS = 3
_HOURS_FOR_HALF_WEIGHT = 6
_IQR_TO_SIGMA_RATIO = 1.349


def rank_sensors(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Return one row per sensor of a known type, ranked by descending fault score.

    For each measure, a sensor is checked for a biased ``level``, a daily ``shape`` that differs from the
    network's, an offset from its ``neighbours``, ``frozen`` values, ``spikes`` and long ``silence``. The baseline
    for each symptom comes from the median and quartiles of the peer group (fixed or mobile). ``score`` is the
    robust z-score of the sensor's worst ``symptom``, down-weighted when there are few ``hours`` of data.
    """
    symptoms = checkpoint(
        _score_symptoms(checkpoint(_aggregate_hourly(readings, sensor_types)))
    )
    quartiles = percentile_approx("severity", [0.25, 0.5, 0.75]).alias("quartiles")
    baselines = symptoms.groupBy(*_PEER_GROUP_KEY, "symptom").agg(quartiles)

    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    min_spread = create_map(
        *(lit(item) for entry in _SYMPTOMS.items() for item in entry)
    )
    spread = greatest((q3 - q1) / _IQR_TO_SIGMA_RATIO, min_spread[col("symptom")])
    confidence_weight = col("hours") / (col("hours") + _HOURS_FOR_HALF_WEIGHT)
    worst_symptoms = checkpoint(
        symptoms.join(broadcast_if_small(baselines), [*_PEER_GROUP_KEY, "symptom"])
        .withColumn(
            "score",
            greatest((col("severity") - median) / spread * confidence_weight, lit(0.0)),
        )
        .groupBy("title")
        .agg(F.max(struct("score", "symptom", "measure", "hours")).alias("worst"))
        .select("title", "worst.*", (-col("worst.score")).alias("descending"))
    )
    needs_visit = (col("score") >= INSPECTION_SCORE_THRESHOLD).alias("needs_visit")
    ranked = with_row_number(worst_symptoms, [], ["descending", "title"], "rank")
    return ranked.select(
        "rank", "title", "score", needs_visit, "symptom", "measure", "hours"
    )


def _aggregate_hourly(readings: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Aggregate to one row per sensor, measure and hour, so the time range bounds each sensor's row count."""
    value = col("value")
    latitude, longitude = (col(name) for name in PLACE)
    inlier_value = when(value.between(col("low"), col("high")), value)
    position = when(
        ~col("mobile") & is_mappable(latitude, longitude), point(latitude, longitude)
    )
    hourly = (
        filter_has_title(readings)
        .join(sensor_types.withColumnRenamed("tag", "tags"), "tags")
        .join(broadcast_if_small(compute_robust_ranges(readings)), "measure")
        .withColumn("point", position)
        .groupBy("title", *_PEER_GROUP_KEY, period_start(col("ts"), 3600).alias("hour"))
        .agg(
            avg(inlier_value).alias("value"),
            (1 - count(inlier_value) / count("*")).alias("wild"),
            when(F.min(value) == F.max(value), F.min(value)).alias("only_value"),
            *(
                max_by(f"point.{name}", "reading_id").alias(name)
                for name in ("lat", "lon")
            ),
        )
    )
    grid_cell = when(
        col("lat").isNotNull(), cube_of(struct("lat", "lon"), _NEIGHBOURHOOD_METRES)
    )
    return hourly.withColumn("cube", grid_cell).drop("lat", "lon")


def _with_median(
    hourly: DataFrame, peers: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    medians = peers.groupBy(*group_cols).agg(
        percentile_approx("value", 0.5).alias(output_col), count("value").alias("n")
    )
    return hourly.join(
        medians.where(col("n") >= _MIN_PEERS).drop("n"), list(group_cols), "left"
    )


def _score_symptoms(hourly: DataFrame) -> DataFrame:
    """Compute the ``severity`` of each ``symptom`` per sensor and measure."""
    enriched = _with_median(hourly, hourly, [*_PEER_GROUP_KEY, "hour"], "network")
    enriched = _with_median(
        enriched, hourly, [*_PEER_GROUP_KEY, "hour", "cube"], "nearby"
    )
    enriched = enriched.join(
        broadcast_if_small(compute_robust_ranges(hourly)), "measure"
    )

    hour = col("hour")
    value = col("value")
    scale = col("scale")
    sensor_window = Window.partitionBy("title", *_PEER_GROUP_KEY).orderBy("hour")
    next_hour = coalesce(
        lead(hour).over(sensor_window), hourly.select(F.max("hour")).scalar()
    )
    is_unchanged = coalesce(
        col("only_value") == lag("only_value").over(sensor_window), lit(False)
    )
    residual = (value - col("network")) / scale
    return (
        enriched.withColumns(
            {"pause": seconds_between(hour, next_hour) / 3600, "repeats": is_unchanged}
        )
        .groupBy("title", *_PEER_GROUP_KEY)
        .agg(
            count("*").alias("hours"),
            F.abs(avg(residual)).alias("level"),
            stddev_pop(residual).alias("shape"),
            F.abs(avg((value - col("nearby")) / scale)).alias("neighbours"),
            avg(col("repeats").cast("int")).alias("frozen"),
            avg("wild").alias("spikes"),
            log1p(F.max("pause")).alias("silence"),
        )
        .unpivot(
            ["title", *_PEER_GROUP_KEY, "hours"], list(_SYMPTOMS), "symptom", "severity"
        )
        .where(col("severity").isNotNull())
    )
