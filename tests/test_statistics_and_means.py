import math
import random
from statistics import fmean, stdev

from pyspark.sql.functions import to_date

from streetgauge import schemas
from streetgauge.operators import feed_quality, means, statistics
from tests.support import (
    assert_same_rows,
    at,
    reading,
    readings_table,
    collect_rows,
    table,
)

PLACE = ("41.23", "-5.555")


def make_readings_by_measure(values_by_measure: dict[str, list[float]]):
    rows = [
        reading(at("08:00"), value, measure=measure)
        for measure, values in values_by_measure.items()
        for value in values
    ]
    return readings_table(rows)


def test_measure_stats_include_legacy_stddev():
    stats = statistics.measure_stats(
        make_readings_by_measure({"a": [10, 20, 30], "one": [5], "zeros": [0] * 781})
    )
    expected = [
        ("a", 3, 20.0, 10.0, math.sqrt(101.5)),
        ("one", 1, 5.0, None, None),
        ("zeros", 781, 0.0, 0.0, 19 * math.sqrt(781 / 780)),
    ]
    assert_same_rows(stats, expected)


def test_outlier_filter_uses_exclusive_bounds_and_drops_measures_with_invalid_stats():
    invalid_stats = [
        (None, 5),
        (math.nan, 5),
        (20, None),
        (20, math.nan),
        (20, 0),
        (20, -5),
        (math.inf, math.inf),
    ]
    stats = [("good", 20, 5), ("wide", 20, math.inf)] + [
        (f"bad{n}", *row) for n, row in enumerate(invalid_stats)
    ]
    values = [10.0, 10.1, 20.0, 29.9, 30.0]
    readings = make_readings_by_measure(
        {name: values for name in ["unlisted", *(row[0] for row in stats)]}
    )
    filtered_df = statistics.drop_outliers(
        readings, table(schemas.STATS, stats)
    ).select("measure", "value")
    assert_same_rows(
        filtered_df,
        [("good", value) for value in values[1:4]]
        + [("wide", value) for value in values],
    )


def test_single_or_constant_values_yield_no_filtered_means_or_outlier_rates():
    readings = make_readings_by_measure(
        {"one": [3], "constant": [0.1] * 1_001}
    ).repartition(7)
    assert means.compute_filtered_means(
        readings, statistics.compute_broadcast_stats(readings)
    ).isEmpty()
    assert statistics.compute_outlier_rates(readings).isEmpty()


def test_sigma_clipping_matches_reference_implementation():
    rng = random.Random(2)
    values_by_measure = {
        "wild": [round(rng.gauss(20, 5), 1) for _ in range(500)]
        + [-999, 655_350, 655_350, 1e12],
        "becomes constant": [0.1] * 50 + [90],
        "nothing to drop": [1, 2, 3],
        "one": [4],
    }
    expected = []
    for measure, values in values_by_measure.items():
        remaining, iterations = values, 0
        while iterations < 5 and len(set(remaining)) > 1:
            mean, stddev = fmean(remaining), stdev(remaining)
            inliers = [value for value in remaining if abs(value - mean) < 2 * stddev]
            if inliers == remaining:
                break
            remaining, iterations = inliers, iterations + 1
        stddev = stdev(remaining) if len(remaining) > 1 else None
        expected.append(
            (
                measure,
                iterations,
                len(remaining),
                len(values) - len(remaining),
                fmean(remaining),
                stddev,
            )
        )
    assert_same_rows(
        statistics.compute_sigma_clipped_stats(
            make_readings_by_measure(values_by_measure)
        ),
        expected,
    )


def test_cumulative_stats_are_numerically_stable_for_large_mean():
    daily_values = [[1e7 + 1], [1e7 + 2, 1e7 + 6], [1e7 - 3, 1e7, 1e7 + 6]]
    readings = readings_table(
        reading(at("12:00", n), value)
        for n, values in enumerate(daily_values)
        for value in values
    )
    daily_moments = statistics.compute_moments(
        readings.withColumn("day", to_date("ts")), ["measure", "day"]
    )
    cumulative_values = [sum(daily_values[: n + 1], []) for n in range(3)]
    expected = [
        (len(values), fmean(values), stdev(values) if len(values) > 1 else None)
        for values in cumulative_values
    ]
    assert_same_rows(
        statistics.compute_cumulative_stats(daily_moments).select(
            "n", "mean", "stddev"
        ),
        expected,
    )


def test_sketches_are_exact_on_small_inputs():
    places = [("1", "23"), ("12", "3"), ("", ""), ("1", "23"), (None, "3")]
    rows = [reading(at("08:00"), n, place=place) for n, place in enumerate(places)]
    readings = readings_table([*rows, reading(at("08:00", 2), 9, place=("1.0", "23"))])
    assert_same_rows(
        statistics.estimate_distinct_places(readings).drop("measure", "day"),
        [(4, 3, 3), (1, 1, 4)],
    )
    quantiles = statistics.estimate_daily_quantiles(readings).drop("measure", "day")
    assert_same_rows(quantiles, [(5, 0.0, 2.0, 4.0), (1, 9.0, 9.0, 9.0)])


def test_bucket_means_group_by_exact_coordinate_strings():
    places = [PLACE, PLACE, ("41.230", "-5.555"), ("", ""), (None, "1")]
    readings = readings_table(
        reading(at("08:50"), n, title=str(n), place=place)
        for n, place in enumerate(places)
    )
    result = means.bucket_means(readings).select("latitude", "value", "n")
    assert_same_rows(result, [("41.23", 0.5, 2), ("41.230", 2.0, 1), ("", 3.0, 1)])


def test_merge_means_ignores_invalid_stored_means():
    stored = {
        "good": (10.0, 3),
        "nan": (math.nan, 3),
        "null": (None, 3),
        "uncounted": (10.0, None),
        "zero": (10.0, 0),
    }
    stored_df = table(
        schemas.MEANS,
        [(name, at("08:00"), *PLACE, *row) for name, row in stored.items()],
    )
    new_df = table(
        schemas.MEANS,
        [(name, at("08:00"), *PLACE, 30.0, 1) for name in [*stored, "new"]],
    )
    expected = [("good", 15.0, 4)] + [(name, 30.0, 1) for name in [*stored, "new"][1:]]
    assert_same_rows(
        means.merge_means(new_df, stored_df).select("measure", "value", "n"), expected
    )


def test_late_reading_resets_running_mean():
    arrivals = [("08:46", 10), ("08:50", 20), ("09:01", 7), ("08:55", 60)]
    trace = means.running_mean_trace(
        readings_table(reading(at(clock), value) for clock, value in arrivals)
    )
    assert sorted(collect_rows(trace, "reading_id", "running_mean")) == [
        (1, 10),
        (2, 15),
        (3, 7),
        (4, 60),
    ]


def test_running_mean_carries_across_slice_boundaries():
    rng = random.Random(3)
    clocks = [
        clock
        for _ in range(40)
        for clock in [rng.choice(["08:00", "08:20"])] * rng.choice([1, 2, 150])
    ]
    values = [rng.random() for _ in clocks]
    expected, run_values = [], []
    for index, (clock, value) in enumerate(zip(clocks, values, strict=True)):
        run_values = (
            [*run_values, value] if index and clocks[index - 1] == clock else [value]
        )
        expected.append((index + 1, len(run_values), fmean(run_values)))
    trace = means.running_mean_trace(
        readings_table(map(reading, map(at, clocks), values))
    )
    assert_same_rows(trace.select("reading_id", "n", "running_mean"), expected)


def test_lateness_is_relative_to_max_event_time_across_measures():
    rows = [reading(at("09:00"), 0, measure="other")]
    rows += [
        reading(at(clock), 0)
        for clock in ("08:59:00", "08:58:59", "08:45:00", "08:29:59", "10:00:00")
    ]
    result = feed_quality.count_late_readings(readings_table(rows)).drop("day")
    assert_same_rows(
        result, [("other", 1, 0, 0, 0, 0), ("temperature", 5, 3, 1, 1, 1801)]
    )
