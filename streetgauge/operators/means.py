"""Compute, merge, reconcile and roll up 15-minute means per measure and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    lag,
    lit,
    max_by,
    min_by,
    to_date,
    trunc,
    when,
)

from streetgauge.functions.times import BUCKET_MINUTES, period_start
from streetgauge.functions.values import is_finite
from streetgauge.operators.ordered import so_far, with_slice
from streetgauge.operators.statistics import drop_outliers
from streetgauge.schemas import MEAN_KEY, PLACE


def with_bucket(readings: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add ``bucket_time``, the start of the time bucket containing ``ts``."""
    return readings.withColumn("bucket_time", period_start(col("ts"), minutes * 60))


def bucket_means(readings: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute the mean ``value`` and count ``n`` per measure, bucket and location.

    Readings without a location are dropped. Sums and counts are partially aggregated before the shuffle, so
    high-volume sensors do not skew it.
    """
    bucketed = with_bucket(readings.dropna(subset=list(PLACE)), minutes)
    return bucketed.groupBy(*MEAN_KEY).agg(
        avg("value").alias("value"), count("*").alias("n")
    )


def compute_filtered_means(
    readings: DataFrame, stats: DataFrame, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Compute bucket means after dropping outliers."""
    return bucket_means(drop_outliers(readings, stats), minutes)


def merge_means(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Combine each row of ``new`` with the stored mean for its key, weighting by count.

    Stored rows without a finite value and a positive count are ignored.
    """
    valid_stored = stored.where(is_finite(col("value")) & (col("n") >= 1))
    stored_totals = valid_stored.select(
        *MEAN_KEY, (col("value") * col("n")).alias("old_sum"), col("n").alias("old_n")
    )
    n = col("n") + col("old_n")
    weighted_mean = (col("old_sum") + col("value") * col("n")) / n
    return new.join(stored_totals, list(MEAN_KEY), "left").select(
        *MEAN_KEY,
        coalesce(weighted_mean, "value").alias("value"),
        coalesce(n, "n").alias("n"),
    )


def reconcile(
    stored: DataFrame, computed: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Count the stored-only, computed-only, matching and mismatched keys per measure and day."""
    stored_values = stored.select(
        *MEAN_KEY, col("value").alias("stored"), lit(True).alias("is_stored")
    )
    computed_values = computed.select(*MEAN_KEY, col("value").alias("computed"))
    within_tolerance = F.abs(col("stored") - col("computed")) <= tolerance
    outcome = (
        when(col("computed").isNull(), "stored_only")
        .when(col("is_stored").isNull(), "computed_only")
        .when(within_tolerance, "agreeing")
        .otherwise("differing")
    )
    outcomes = ("stored_only", "computed_only", "agreeing", "differing")
    return (
        stored_values.join(computed_values, list(MEAN_KEY), "full")
        .groupBy("measure", to_date("bucket_time").alias("day"))
        .agg(*(count_if(outcome == name).alias(name) for name in outcomes))
    )


def rollup(means: DataFrame) -> DataFrame:
    """Aggregate each location's finite means to hourly, daily and monthly grains in a single shuffle."""
    day = to_date("bucket_time")
    period_starts = {
        "hour": period_start(col("bucket_time"), 3600),
        "day": day.cast("timestamp_ntz"),
        "month": trunc(day, "month").cast("timestamp_ntz"),
    }
    return (
        means.where(is_finite(col("value")))
        .withColumns(period_starts)
        .unpivot(
            ["measure", *PLACE, "value"], list(period_starts), "grain", "period_start"
        )
        .groupBy("grain", "measure", *PLACE, "period_start")
        .agg(
            count("*").alias("buckets"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def running_mean_trace(readings: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute the running mean after each reading, keeping one open bucket per measure and location.

    Readings are processed in arrival order, and the mean resets whenever the bucket changes. Each key's rows
    are split into slices; a run that crosses a slice boundary carries its count and sum into the next slice.
    """
    keys = ["measure", *PLACE]
    bucket = col("bucket_time")
    bucketed = with_bucket(readings.dropna(subset=list(PLACE)), minutes)
    sliced = with_slice(
        bucketed.select(*keys, "reading_id", "bucket_time", "value"),
        keys,
        ["reading_id"],
    )

    arrival_window = Window.partitionBy(*keys, "slice").orderBy("reading_id")
    run_window = so_far(Window.partitionBy(*keys, "slice", "run").orderBy("reading_id"))
    running_totals = (
        sliced.withColumn(
            "restarts", ~bucket.eqNullSafe(lag(bucket).over(arrival_window))
        )
        .withColumn("run", count_if("restarts").over(so_far(arrival_window)))
        .withColumns(
            {"n": count("*").over(run_window), "total": F.sum("value").over(run_window)}
        )
        .join(
            _compute_carryover_sums(sliced.where("is_cut"), keys),
            [*keys, "slice"],
            "left",
        )
    )
    n, total = (
        col(name) + coalesce(when(col("run") == 1, col(f"inherited_{name}")), lit(0))
        for name in ("n", "total")
    )
    return running_totals.select(
        "reading_id",
        *keys,
        "bucket_time",
        n.alias("n"),
        (total / n).alias("running_mean"),
    )


def _compute_carryover_sums(sliced: DataFrame, keys: list[str]) -> DataFrame:
    """For each slice that continues a run, return that run's count and sum over the preceding slices."""
    bucket = col("bucket_time")
    in_last_run = col("in_last_run")
    reverse_window = so_far(
        Window.partitionBy(*keys, "slice").orderBy(desc("reading_id"))
    )
    last_runs = (
        sliced.withColumn(
            "in_last_run",
            F.min(bucket).over(reverse_window) == F.max(bucket).over(reverse_window),
        )
        .groupBy(*keys, "slice")
        .agg(
            min_by(bucket, "reading_id").alias("first_bucket"),
            max_by(bucket, "reading_id").alias("last_bucket"),
            every(in_last_run).alias("fills_slice"),
            count_if(in_last_run).alias("n"),
            F.sum(when(in_last_run, col("value"))).alias("total"),
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy("slice")
    chain_window = so_far(Window.partitionBy(*keys, "chain").orderBy("slice"))
    chain_totals = (
        last_runs.withColumn(
            "continues",
            col("first_bucket").eqNullSafe(lag("last_bucket").over(slice_window)),
        )
        .withColumn(
            "chain",
            count_if(~(col("continues") & col("fills_slice"))).over(
                so_far(slice_window)
            ),
        )
        .withColumns({name: F.sum(name).over(chain_window) for name in ("n", "total")})
    )
    carryover_cols = {
        f"inherited_{name}": lag(name).over(slice_window) for name in ("n", "total")
    }
    return (
        chain_totals.withColumns(carryover_cols)
        .where("continues")
        .select(*keys, "slice", *carryover_cols)
    )
