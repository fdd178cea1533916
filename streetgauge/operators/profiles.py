"""City-wide time series and daily profiles.

:func:`build_city_series` aggregates all locations to one row per measure and bucket. Downstream group sizes
are therefore bounded at 35,040 rows per measure per year, regardless of the number of sensors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_max,
    array_prepend,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_sub,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    median,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    transform,
    try_divide,
    weekday,
    when,
    width_bucket,
    zip_with,
)

from streetgauge.functions.curves import collect_curve, distance, level
from streetgauge.functions.times import (
    BUCKET_MINUTES,
    seconds_between,
    slot_of,
    slots_per_day,
)
from streetgauge.operators.joins import tiled_join
from streetgauge.schemas import PLACE
from streetgauge.session import checkpoint


def with_day_slot(
    df: DataFrame, minutes: int = BUCKET_MINUTES, time: str = "bucket_time"
) -> DataFrame:
    """Add the wall-clock ``day`` and the time ``slot`` within that day."""
    return df.withColumns({"day": to_date(time), "slot": slot_of(col(time), minutes)})


def build_city_series(means: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute the unweighted mean ``value`` across locations per measure and bucket.

    ``places`` is the number of locations. ``last_place_value`` is the mean of the location that sorts last,
    for comparison with curves that were built from one location per slot.
    """
    city_means = means.groupBy("measure", "bucket_time").agg(
        count("*").alias("places"),
        avg("value").alias("value"),
        max_by("value", struct(*PLACE)).alias("last_place_value"),
    )
    return with_day_slot(city_means, minutes)


def build_day_curves(
    series: DataFrame, keys: Sequence[str] = ("measure",), minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Build a ``curve`` for each complete day from a series with one row per key, day and slot."""
    curves = series.groupBy(*keys, "day").agg(collect_curve().alias("curve"))
    return curves.where(size("curve") == slots_per_day(minutes))


def day_profiles(means: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Build the city-wide ``curve`` for each measure and complete day."""
    return build_day_curves(build_city_series(means, minutes), minutes=minutes)


def summarize_days(means: DataFrame) -> DataFrame:
    """Compute ``day_mean`` and the counts of ``readings``, location ``means`` and ``slots`` per measure and day."""
    slots = means.groupBy("measure", "bucket_time").agg(
        F.sum("n").alias("readings"),
        count("*").alias("means"),
        avg("value").alias("value"),
    )
    return slots.groupBy("measure", to_date("bucket_time").alias("day")).agg(
        F.sum("readings").alias("readings"),
        F.sum("means").alias("means"),
        count("*").cast("int").alias("slots"),
        avg("value").alias("day_mean"),
    )


def build_partial_profiles(
    series: DataFrame, keys: Sequence[str] = ("measure", "day")
) -> DataFrame:
    """Build a ``curve`` for each day with data, using null for missing slots. ``slots`` counts the populated ones."""
    days = series.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("slot", "value"))).alias("filled")
    )
    curve = transform(_all_slots(), lambda slot: col("filled")[slot])
    return days.select(*keys, size("filled").alias("slots"), curve.alias("curve"))


def find_incomplete_days(readings: DataFrame) -> DataFrame:
    """Return the incomplete days between each measure's first and last reading, with their missing slots.

    Readings without a location are ignored.
    """
    located_readings = with_day_slot(readings.dropna(subset=list(PLACE)), time="ts")
    observed_slots = located_readings.select("measure", "day", "slot").distinct()
    days = observed_slots.groupBy("measure", "day").agg(
        sort_array(collect_list("slot")).alias("filled")
    )

    next_day = lead("day").over(Window.partitionBy("measure").orderBy("day"))
    calendar = days.withColumn("until", coalesce(date_sub(next_day, 1), "day")).select(
        "measure",
        "filled",
        posexplode(sequence("day", "until")).alias("days_later", "day"),
    )
    filled_slots = when(col("days_later") == 0, col("filled")).otherwise(array())
    gaps = zip_with(
        array_prepend(filled_slots, -1),
        array_append(filled_slots, slots_per_day()),
        lambda prev_slot, next_slot: next_slot - prev_slot - 1,
    )
    return calendar.where(size(filled_slots) < slots_per_day()).select(
        "measure",
        "day",
        size(filled_slots).alias("slots"),
        array_except(_all_slots(), filled_slots).alias("missing_slots"),
        array_max(gaps).alias("longest_gap"),
    )


def interpolate_profiles(series: DataFrame, max_gap: int = 4) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap`` buckets and return the curves of all complete days."""
    time_window = Window.partitionBy("measure").orderBy("bucket_time")
    time = col("bucket_time")
    value = col("value")
    step = col("step")
    steps = col("steps")
    with_deltas = series.withColumns(
        {
            "steps": floor(
                seconds_between(time, lead(time).over(time_window))
                / (60 * BUCKET_MINUTES)
            ),
            "rise": lead(value).over(time_window) - value,
        }
    )
    last_step = when(steps - 1 <= max_gap, steps - 1).otherwise(0)
    interpolated = with_deltas.withColumn(
        "step", explode(sequence(lit(0), last_step))
    ).withColumns(
        {
            "bucket_time": time + (step * BUCKET_MINUTES).cast("interval minute"),
            "value": when(step == 0, value).otherwise(
                value + col("rise") * step / steps
            ),
        }
    )
    days = with_day_slot(interpolated).groupBy("measure", "day")
    curves = days.agg(
        collect_curve().alias("curve"), count_if(step > 0).cast("int").alias("filled")
    )
    return curves.where(size("curve") == slots_per_day())


def compute_weekly_seasonality(series: DataFrame) -> DataFrame:
    """Compute the mean and median city-wide value per measure, weekday (1 is Monday) and slot."""
    return series.groupBy("measure", (weekday("day") + 1).alias("weekday"), "slot").agg(
        count("*").alias("days"),
        avg("value").alias("mean_value"),
        median("value").alias("median_value"),
    )


def measure_correlations(series: DataFrame, min_buckets: int = 3) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over shared buckets, or null if either is constant."""

    def select_side(alias: str) -> DataFrame:
        return series.select(
            "bucket_time",
            col("measure").alias(f"measure_{alias}"),
            col("value").alias(alias),
        )

    has_variance = least(F.max("a") - F.min("a"), F.max("b") - F.min("b")) >= 1e-9
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        select_side("a")
        .join(select_side("b"), "bucket_time")
        .where(col("measure_a") < col("measure_b"))
        .groupBy("measure_a", "measure_b")
        .agg(
            count("*").alias("buckets"),
            when(has_variance, greatest(least(pearson, lit(1.0)), lit(-1.0))).alias(
                "correlation"
            ),
        )
        .where(col("buckets") >= min_buckets)
    )


def find_similar_days(profiles: DataFrame, k: int = 3) -> DataFrame:
    """Find each day's exact ``k`` nearest neighbours within its measure by curve distance, ties to the earlier day.

    The distance between two curves is at least sqrt(slots) times the difference of their levels. The days
    adjacent in level give an upper bound on the k-th nearest distance, so only the level bands within that
    bound are searched.
    """
    curve = col("curve")
    curve_level = col("level")
    search_radius = col("reach")
    measure_window = Window.partitionBy("measure")
    nearby_curves = collect_list("curve").over(
        measure_window.orderBy("level", "day").rowsBetween(-2 * k, 2 * k)
    )
    # The nearby curves include the day itself, at distance 0.
    distances = sort_array(transform("nearby", lambda other: distance(curve, other)))
    max_distance = array_max(F.slice(distances, 1, k + 1))
    days = checkpoint(
        profiles.withColumn("level", level(curve))
        .withColumns(
            {
                "nearby": nearby_curves,
                "lowest": F.min(curve_level).over(measure_window),
                "highest": F.max(curve_level).over(measure_window),
                "bands": ceil(sqrt(count("*").over(measure_window))),
            }
        )
        .withColumn(
            "reach",
            max_distance / sqrt(size(curve))
            + 1e-9 * (max_distance + F.abs(curve_level)),
        )
        .drop("nearby")
    )

    def band_index(level_value: Column) -> Column:
        return coalesce(width_bucket(level_value, "lowest", "highest", "bands"), lit(0))

    search_bands = explode(
        sequence(
            band_index(curve_level - search_radius),
            band_index(curve_level + search_radius),
        )
    )
    queries = days.select(
        "measure", "day", "curve", "level", "reach", search_bands.alias("band")
    )
    candidates = days.select(
        "measure",
        band_index(curve_level).alias("band"),
        *(col(name).alias(f"other_{name}") for name in ("day", "curve", "level")),
    )
    rank_window = Window.partitionBy("measure", "day").orderBy("distance", "other_day")
    return (
        tiled_join(queries, candidates, ["measure", "band"])
        .where(
            (col("day") != col("other_day"))
            & (F.abs(curve_level - col("other_level")) <= search_radius)
        )
        .select(
            "measure",
            "day",
            "other_day",
            distance(curve, col("other_curve")).alias("distance"),
        )
        .select(
            "measure",
            "day",
            row_number().over(rank_window).alias("rank"),
            "other_day",
            "distance",
        )
        .where(col("rank") <= k)
    )


def explode_curves(curves: DataFrame) -> DataFrame:
    """Explode each ``curve`` into one row per slot."""
    return curves.select(posexplode("curve").alias("slot", "value"))


def _all_slots() -> Column:
    return sequence(lit(0), lit(slots_per_day() - 1))
