"""Per-measure statistics and outlier filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    percentile_approx,
    sqrt,
    to_date,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from streetgauge.functions.values import is_finite
from streetgauge.operators.joins import broadcast_if_small, fits_broadcast
from streetgauge.operators.ordered import so_far
from streetgauge.schemas import PLACE
from streetgauge.session import checkpoint

OUTLIER_SIGMAS = 2.0

# Legacy statistics computed every measure's deviations from this constant instead of from its mean.
LEGACY_CENTER = 19.0


def measure_stats(
    readings: DataFrame,
    legacy_center: float = LEGACY_CENTER,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev`` and ``legacy_stddev`` (around ``legacy_center``) per measure."""
    n, sum_squares = col("n"), col("squares")
    legacy_sum_squares = sum_squares + n * F.pow(col("mean") - legacy_center, 2)
    return compute_moments(readings, ["measure", *also_by]).select(
        "measure",
        *also_by,
        "n",
        "mean",
        stddev_from_squared_deviations(sum_squares, n).alias("stddev"),
        stddev_from_squared_deviations(legacy_sum_squares, n).alias("legacy_stddev"),
    )


def stddev_from_squared_deviations(sum_squares: Column, n: Column) -> Column:
    """Return the sample standard deviation from a sum of squared deviations, or null for a single value."""
    return sqrt(try_divide(sum_squares, n - 1))


def compute_moments(readings: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Compute mergeable moments: ``n``, ``mean``, ``squares`` (sum of squared deviations), ``low`` and ``high``."""
    moments = readings.groupBy(*keys).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        (var_pop("value") * count("*")).alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return _correct_constant_moments(moments)


def merge_moments(
    new_moments: DataFrame, stored_moments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the moments of each key in ``new_moments`` with its stored moments, if any."""
    combined = stored_moments.withColumn("is_new", lit(False)).unionByName(
        new_moments.withColumn("is_new", lit(True))
    )
    return (
        _compute_cumulative_moments(combined, keys, "is_new")
        .where("is_new")
        .drop("is_new")
    )


def compute_cumulative_stats(daily_moments: DataFrame) -> DataFrame:
    """Compute each measure's cumulative statistics through the end of each day from its daily moments."""
    cumulative = _compute_cumulative_moments(
        daily_moments.withColumn("day_n", col("n")), ["measure"], "day"
    )
    stddev = stddev_from_squared_deviations(col("squares"), col("n"))
    return cumulative.select(
        "measure", "day", "day_n", "n", "mean", stddev.alias("stddev")
    )


def is_inlier(sigmas: float = OUTLIER_SIGMAS) -> Column:
    """Return whether ``value`` is strictly within ``sigmas`` standard deviations of ``mean``."""
    # Spark orders NaN above every number, so a NaN stddev would otherwise keep every row.
    return (F.abs(col("value") - col("mean")) < sigmas * col("stddev")) & ~isnan(
        "stddev"
    )


def filter_usable_stats(stats: DataFrame) -> DataFrame:
    """Keep statistics usable for outlier detection: a finite mean and a finite, positive stddev."""
    return stats.where(
        is_finite(col("mean")) & is_finite(col("stddev")) & (col("stddev") > 0)
    )


def join_stats(df: DataFrame, stats: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``mean`` and ``stddev`` of each row's measure."""
    return df.join(stats.select("measure", "mean", "stddev"), "measure", how)


def compute_broadcast_stats(readings: DataFrame) -> DataFrame:
    """Eagerly compute per-measure statistics and broadcast them if small, to avoid shuffling the readings."""
    return broadcast_if_small(measure_stats(readings))


def drop_outliers(
    readings: DataFrame, stats: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Drop outliers, and all readings of any measure whose stddev is missing, null, NaN or zero."""
    return (
        join_stats(readings, stats).where(is_inlier(sigmas)).select(*readings.columns)
    )


def compute_outlier_rates(
    readings: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Compute the low and high outlier counts and the outlier share per sensor and measure."""
    value = col("value")
    mean = col("mean")
    threshold = sigmas * col("stddev")
    with_stats = join_stats(
        readings.where(col("title").isNotNull()), compute_broadcast_stats(readings)
    )
    counts = (
        with_stats.where(col("stddev") > 0)
        .groupBy("title", "measure")
        .agg(
            count("*").alias("n"),
            count_if(value <= mean - threshold).alias("too_low"),
            count_if(value >= mean + threshold).alias("too_high"),
        )
    )
    return counts.withColumn(
        "outlier_share", (col("too_low") + col("too_high")) / col("n")
    )


def compute_sigma_clipped_stats(
    readings: DataFrame, max_iterations: int = 5, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Compute per-measure statistics after up to ``max_iterations`` iterations of sigma clipping.

    The readings are scanned once and aggregated into value counts. A measure's retained values always form
    a contiguous range, so each iteration needs only one row per measure from the previous one. ``rounds``
    counts the iterations that dropped at least one value.
    """
    value = col("value")
    copies = col("copies")
    pivot = col("pivot")
    value_counts = checkpoint(
        readings.groupBy("measure", "value").agg(count("*").alias("copies"))
    )
    # Center the sums on an approximate median, so that extreme values cause no precision loss once clipped.
    summary = checkpoint(
        value_counts.groupBy("measure").agg(
            percentile_approx(value, 0.5, 100).alias("pivot"),
            F.sum(copies).alias("total"),
            F.sum(copies).alias("n"),
            lit(0).alias("rounds"),
        )
    )
    can_broadcast = fits_broadcast(summary)

    def recompute_stats(previous_stats: DataFrame, condition: Column) -> DataFrame:
        retained = value_counts.join(
            broadcast(previous_stats) if can_broadcast else previous_stats, "measure"
        ).where(condition)
        n = F.sum(copies)
        centered_sum = F.sum(copies * (value - pivot))
        sum_squares = (
            F.sum(copies * F.pow(value - pivot, 2)) - centered_sum * centered_sum / n
        )
        return _correct_constant_moments(
            retained.groupBy("measure", "pivot", "total").agg(
                (F.max("rounds") + (n < F.max("n")).cast("int")).alias("rounds"),
                n.alias("n"),
                (pivot + centered_sum / n).alias("mean"),
                greatest(sum_squares, lit(0.0)).alias("squares"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        ).withColumn("stddev", stddev_from_squared_deviations(col("squares"), col("n")))

    low, high = col("low"), col("high")
    is_retained = value.between(low, high) & ((col("squares") == 0) | is_inlier(sigmas))
    summary = recompute_stats(summary, lit(True))
    for _ in range(max_iterations):
        summary = recompute_stats(summary, is_retained)
    dropped_count = col("total") - col("n")
    return summary.select(
        "measure",
        "rounds",
        col("n").alias("kept"),
        dropped_count.alias("dropped"),
        "mean",
        "stddev",
    )


def compute_robust_ranges(df: DataFrame) -> DataFrame:
    """Compute a robust ``scale`` and the ``low`` and ``high`` outlier bounds per measure.

    They are derived from the 5th and 95th percentiles, so extreme values do not widen them.
    """
    percentiles = df.groupBy("measure").agg(
        percentile_approx("value", [0.05, 0.95], 1000).alias("middle")
    )
    p05, p95 = col("middle")[0], col("middle")[1]
    width = when(p95 > p05, p95 - p05).otherwise(1.0)
    return percentiles.select(
        "measure",
        (width / 4).alias("scale"),
        (p05 - width).alias("low"),
        (p95 + width).alias("high"),
    )


def estimate_daily_quantiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute the exact ``n`` and approximate 5th, 50th and 95th percentiles per measure and day."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    daily_quantiles = readings.groupBy("measure", to_date("ts").alias("day")).agg(
        count("*").alias("n"),
        percentile_approx(
            "value", list(probabilities.values()), round(1 / rank_error)
        ).alias("quantiles"),
    )
    quantile_cols = (
        col("quantiles")[index].alias(name) for index, name in enumerate(probabilities)
    )
    return daily_quantiles.select("measure", "day", "n", *quantile_cols)


def estimate_distinct_places(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily (``places``) and cumulative (``places_so_far``) distinct locations per measure with HyperLogLog."""
    daily_sketches = (
        readings.dropna(subset=list(PLACE))
        .groupBy("measure", to_date("ts").alias("day"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64(*PLACE), precision).alias("sketch"),
        )
    )
    running_window = so_far(Window.partitionBy("measure").orderBy("day"))
    return daily_sketches.select(
        "measure",
        "day",
        "n",
        hll_sketch_estimate("sketch").alias("places"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "places_so_far"
        ),
    )


def _compute_cumulative_moments(
    moments: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each row's moments with all preceding ones (Chan, Golub and LeVeque, 1979). No term is negative."""
    running_window = so_far(Window.partitionBy(*keys).orderBy(order_col))
    n = col("n")
    mean = col("mean")
    cumulative_n = col("all_n")
    cumulative_mean = col("all_mean")
    totals = moments.withColumn("all_n", F.sum(n).over(running_window)).withColumn(
        "all_mean", F.sum(n * mean).over(running_window) / cumulative_n
    )
    between_group_squares = coalesce(
        F.pow(mean - cumulative_mean, 2)
        * n
        * try_divide(cumulative_n, cumulative_n - n),
        lit(0.0),
    )
    pooled = totals.withColumns(
        {
            "squares": F.sum(col("squares") + between_group_squares).over(
                running_window
            ),
            "low": F.min("low").over(running_window),
            "high": F.max("high").over(running_window),
        }
    )
    return _correct_constant_moments(
        pooled.withColumns({"n": cumulative_n, "mean": cumulative_mean}).drop(
            "all_n", "all_mean"
        )
    )


def _correct_constant_moments(moments: DataFrame) -> DataFrame:
    """Set an exact mean and zero variance for constant groups, so rounding error cannot make them inliers."""
    is_constant = col("low") == col("high")
    return moments.withColumns(
        {
            "mean": when(is_constant, col("low")).otherwise(col("mean")),
            "squares": when(is_constant, 0.0).otherwise(col("squares")),
        }
    )
