import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from streetgauge import schemas
from streetgauge.operators import profiles
from streetgauge.operators.means import bucket_means
from streetgauge.session import checkpoint
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    reading,
    readings_table,
    collect_rows,
    table,
)


def day(offset: int) -> date:
    return MIDNIGHT.date() + timedelta(days=offset)


def bucket(index: int):
    return MIDNIGHT + timedelta(minutes=15 * index)


def make_means_df(values: dict[int, float], measure="m"):
    return table(
        schemas.MEANS,
        [
            (measure, bucket(n), "1", "1", float(value), 1)
            for n, value in values.items()
        ],
    )


def make_profiles_df(curves_by_measure: dict[str, list]):
    rows = [
        (measure, day(n), [*map(float, curve)])
        for measure, curves in curves_by_measure.items()
        for n, curve in enumerate(curves)
    ]
    return table("measure string, day date, curve array<double>", rows)


def test_city_series_weights_places_equally():
    means_df = table(
        schemas.MEANS,
        [("m", bucket(35), "9", "1", 10.0, 99), ("m", bucket(35), "10", "1", 30.0, 1)],
    )
    assert collect_rows(
        profiles.build_city_series(means_df),
        "slot",
        "places",
        "value",
        "last_place_value",
    ) == [(35, 2, 20, 10)]


def test_day_profiles_exclude_incomplete_days():
    shuffled = random.Random(4).sample(range(191), 191)
    result = profiles.day_profiles(make_means_df({n: n for n in shuffled}))
    assert collect_rows(result) == [("m", day(0), list(range(96)))]


def test_short_gaps_are_interpolated_across_midnight():
    missing = {94, 95, 96, 97, *range(200, 205), 383}
    series = profiles.build_city_series(
        make_means_df({n: n for n in range(384) if n not in missing})
    )
    expected = [
        ("m", day(n), [float(v) for v in range(96 * n, 96 * n + 96)], 2) for n in (0, 1)
    ]
    assert_same_rows(profiles.interpolate_profiles(series), expected)


def test_incomplete_days_include_days_without_readings():
    filled_buckets = [n for n in range(96) if n not in (0, 10, 11, 95)] + list(
        range(192, 288)
    )
    rows = [reading(bucket(n), 1) for n in filled_buckets] + [
        reading(bucket(0), 1, place=(None, "1"))
    ]
    expected = [(day(0), 92, [0, 10, 11, 95], 2), (day(1), 0, list(range(96)), 96)]
    assert_same_rows(
        profiles.find_incomplete_days(readings_table(rows)).drop("measure"), expected
    )


def test_constant_series_has_null_correlation():
    series = {"a": [1, 2, 4], "b": [-2, -4, -8], "c": [5, 5, 5], "d": [1, 2]}
    rows = [
        (name, bucket(n), "1", "1", float(v), 1)
        for name, values in series.items()
        for n, v in enumerate(values)
    ]
    result = profiles.measure_correlations(
        profiles.build_city_series(table(schemas.MEANS, rows))
    )
    assert_same_rows(
        result, [("a", "b", 3, -1.0), ("a", "c", 3, None), ("b", "c", 3, None)]
    )


def test_similar_days_match_brute_force_search():
    rng = np.random.default_rng(5)
    curves_by_measure = {
        "seasonal": [
            *(rng.integers(0, 40) + rng.integers(0, 4, 6) for _ in range(120)),
            np.full(6, 10**6),
        ],
        "one level": [rng.permutation(6) for _ in range(20)],
        "all equal": [np.zeros(6)] * 9,
        "two": [np.zeros(6), np.ones(6)],
        "one": [np.zeros(6)],
    }
    expected = []
    for measure, curves in curves_by_measure.items():
        for i, curve in enumerate(curves):
            nearest = sorted(
                (math.sqrt(((curve - c) ** 2).sum()), day(j))
                for j, c in enumerate(curves)
                if j != i
            )
            expected += [
                (measure, day(i), rank, other_day, distance)
                for rank, (distance, other_day) in enumerate(nearest[:3], 1)
            ]
    assert_same_rows(
        profiles.find_similar_days(make_profiles_df(curves_by_measure)), expected
    )
