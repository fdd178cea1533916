"""Forecast the next 15-minute mean for each location."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    date_sub,
    greatest,
    least,
    lit,
    pmod,
    sin,
    to_date,
    try_divide,
    when,
)

from streetgauge.functions.times import BUCKET_SECONDS, DAY_SECONDS, epoch_seconds
from streetgauge.functions.values import is_finite
from streetgauge.models import ridge
from streetgauge.operators.joins import broadcast_if_small
from streetgauge.schemas import MEAN_KEY, PLACE
from streetgauge.session import checkpoint

_RIDGE_PENALTY = 25.0
_TRIAL_BUCKETS = 12
_TOLERANCE_FACTOR = 1.25


def backtest(means: DataFrame, test_days: int = 7) -> DataFrame:
    """Forecast the last ``test_days`` days one bucket ahead, with one model per measure trained on earlier data.

    The model predicts the change from the ``previous`` mean, so without training data it falls back to a
    persistence forecast. Its features are the time of day and the differences between the location's rolling
    means and the previous mean. The predicted change is shrunk towards zero when recent predictions were
    inaccurate, for example after a change in the weather.
    """
    bucket_epoch = col("second")
    previous = col("previous")
    # There is one row per bucket, so the time range bounds the size of each window partition.
    series_window = Window.partitionBy("measure", *PLACE).orderBy("second")

    def rolling_mean(num_buckets: int) -> Column:
        return avg("value").over(
            series_window.rangeBetween(-num_buckets * BUCKET_SECONDS, -1)
        )

    daily_phase = pmod(bucket_epoch, lit(DAY_SECONDS)) * (2 * math.pi / DAY_SECONDS)
    features = {
        **{
            f"level_{num_buckets}": rolling_mean(num_buckets) - previous
            for num_buckets in (2, 4, 12)
        },
        **{f"sine_{harmonic}": sin(harmonic * daily_phase) for harmonic in (1, 2)},
        **{f"cosine_{harmonic}": cos(harmonic * daily_phase) for harmonic in (1, 2)},
    }
    examples = checkpoint(
        means.withColumn("second", epoch_seconds(col("bucket_time")))
        .withColumn("previous", rolling_mean(1))
        .withColumns({**features, "change": col("value") - previous})
    )
    day = to_date("bucket_time")
    is_test = day > examples.select(date_sub(F.max(day), test_days)).scalar()
    valid_examples = examples.where(previous.isNotNull())
    models = ridge.fit(
        valid_examples.where(~is_test),
        ["measure"],
        list(features),
        "change",
        _RIDGE_PENALTY,
    )

    predicted = col("predicted")
    trailing_window = series_window.rowsBetween(-_TRIAL_BUCKETS, -1)
    calibration_slope = try_divide(
        F.sum(predicted * col("change")).over(trailing_window),
        F.sum(predicted**2).over(trailing_window),
    )
    shrinkage_factor = least(
        greatest(_TOLERANCE_FACTOR * calibration_slope, lit(0.0)), lit(1.0)
    )
    test_predictions = (
        valid_examples.join(broadcast_if_small(models), "measure", "left")
        .withColumn("predicted", ridge.predict(list(features)))
        .withColumn("forecast", previous + shrinkage_factor * predicted)
        .where(is_test)
    )
    forecast = when(is_finite(col("forecast")), col("forecast")).otherwise(previous)
    return test_predictions.select(
        *MEAN_KEY, "value", "previous", forecast.alias("forecast")
    )
