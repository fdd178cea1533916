"""Estimate each sensor's gain and offset relative to the rest of the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from streetgauge.functions.values import zero_if_tiny
from streetgauge.operators.joins import broadcast_if_small
from streetgauge.operators.means import with_bucket
from streetgauge.operators.sensors import filter_has_title
from streetgauge.session import checkpoint


def calibrate(readings: DataFrame, min_buckets: int = 10) -> DataFrame:
    """Fit ``y = gain * x + intercept`` per measure and sensor, and report the ``rmse``.

    ``y`` is the sensor's mean in a bucket and ``x`` is the leave-one-out mean of the other sensors' means.
    ``x`` is derived from the bucket total minus ``y``, which avoids a pairwise self-join of sensors.
    """
    bucket_key = ["measure", "bucket_time"]
    sensor_means = checkpoint(
        with_bucket(filter_has_title(readings))
        .groupBy(*bucket_key, "title")
        .agg(avg("value").alias("y"))
    )
    bucket_totals = sensor_means.groupBy(*bucket_key).agg(
        F.sum("y").alias("total"), (count("*") - 1).alias("others")
    )
    samples = sensor_means.join(
        broadcast_if_small(bucket_totals.where(col("others") > 0)), bucket_key
    ).withColumn("x", (col("total") - col("y")) / col("others"))
    gain = try_divide(covar_pop("x", "y"), var_pop("x"))
    residual_variance = greatest(var_pop("y") - gain * covar_pop("x", "y"), lit(0.0))
    fits = samples.groupBy("measure", "title").agg(
        count("*").alias("buckets"),
        zero_if_tiny(gain).alias("gain"),
        zero_if_tiny(avg("y") - gain * avg("x")).alias("intercept"),
        zero_if_tiny(sqrt(residual_variance)).alias("rmse"),
        (F.max("x") - F.min("x")).alias("span"),
    )
    return fits.where((col("buckets") >= min_buckets) & (col("span") > 1e-6)).drop(
        "span"
    )
