"""Tests that models recover known parameters and faults from synthetic sensor data and generalise to unseen data."""

import math
from datetime import timedelta

import numpy as np
import pytest

from streetgauge import schemas
from streetgauge.models import calibration, faults, forecast
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    reading,
    readings_table,
    rmse,
    collect_rows,
    table,
)


def bucket(index: int):
    return MIDNIGHT + timedelta(minutes=15 * int(index))


def make_daily_sine_wave(count: int, per_day: int = 96):
    return 20 + 5 * np.sin(2 * np.pi * np.arange(count) / per_day)


def test_calibration_recovers_gain_and_offset():
    rows = [reading(bucket(n), n, "true") for n in range(12)]
    rows += [reading(bucket(n), 2 * n + 3, "off") for n in range(13)]
    rows += [reading(bucket(n), 99, None) for n in range(12)]
    rows += [
        reading(bucket(n), 5, title, "constant")
        for n in range(12)
        for title in ("a", "b")
    ]
    result = calibration.calibrate(readings_table(rows)).drop("measure")
    assert_same_rows(result, [("off", 12, 2.0, 3.0, 0.0), ("true", 12, 0.5, -1.5, 0.0)])


@pytest.fixture(scope="module")
def noisy_means():
    rng = np.random.default_rng(2)
    return [
        ("m", bucket(n), str(place), "", float(value), 1)
        for place in range(3)
        for n, value in enumerate(
            make_daily_sine_wave(960) + place + rng.normal(0, 0.4, 960)
        )
        if rng.random() < 0.9
    ]


def test_forecast_beats_naive_baseline_without_data_leakage(noisy_means):
    def run_backtest(rows):
        return {
            row[:4]: row[4:]
            for row in collect_rows(forecast.backtest(table(schemas.MEANS, rows)))
        }

    result = run_backtest(noisy_means)
    actuals, baseline, forecasts = zip(*result.values(), strict=True)
    assert min(time for _, time, *_ in result).date() == bucket(3 * 96).date()
    assert rmse(forecasts, actuals) < 0.9 * rmse(baseline, actuals)

    cutoff = bucket(700)
    perturbed = run_backtest(
        [(*row[:4], row[4] + 50 * (row[1] >= cutoff), 1) for row in noisy_means]
    )
    assert all(
        perturbed[key][2] == pytest.approx(result[key][2])
        for key in result
        if key[1] <= cutoff
    )


@pytest.mark.parametrize("test_week_swing", [0, -1])
def test_forecast_is_robust_to_seasonality_change(test_week_swing):
    seasonality = (make_daily_sine_wave(21 * 96) - 20) * np.repeat(
        [1, 1, test_week_swing], 7 * 96
    )
    series = seasonality + np.random.default_rng(6).normal(
        20, 0.1, (3, len(seasonality))
    )
    rows = [
        ("m", bucket(n), str(place), "", float(value), 1)
        for (place, n), value in np.ndenumerate(series)
    ]
    *_, actuals, baseline, forecasts = zip(
        *collect_rows(forecast.backtest(table(schemas.MEANS, rows))), strict=True
    )
    assert len(actuals) == 2016 and rmse(forecasts, actuals) <= 1.1 * rmse(
        baseline, actuals
    )


def test_forecast_falls_back_to_previous_value_without_training_data(noisy_means):
    first_day_df = table(
        schemas.MEANS, [row for row in noisy_means if row[1] < bucket(96)]
    )
    result = collect_rows(forecast.backtest(first_day_df), "previous", "forecast")
    assert result and all(previous == predicted for previous, predicted in result)


def test_injected_faults_rank_first_with_expected_symptoms():
    rng, hours = np.random.default_rng(5), 120
    wave = make_daily_sine_wave(hours, per_day=24)

    def make_healthy_series():
        return wave + rng.normal(0, 0.2, hours) + rng.normal(0, 0.2)

    series = {f"healthy-{n}": make_healthy_series() for n in range(20)} | {
        "offset": make_healthy_series() + 6,
        "inverted": 40 - make_healthy_series(),
        "frozen": np.repeat(make_healthy_series()[1::3], 3),
        "spiky": np.where(np.arange(hours) % 5, make_healthy_series(), 655_350),
        "silent": make_healthy_series()[:40],
    }
    rows = [
        reading(
            MIDNIGHT + timedelta(hours=hour),
            value,
            title,
            place=(f"41.23{n:02d}", "-5.555") if n else (None, ""),
        )
        for n, (title, values) in enumerate(series.items())
        for hour, value in enumerate(values)
    ]
    rows += [
        reading(MIDNIGHT, 20, None),
        reading(MIDNIGHT, 20, "unknown type", tags="x"),
    ]
    ranked_df = faults.rank_sensors(
        readings_table(rows), table(schemas.SENSOR_TYPES, [("air", False)])
    )
    result = sorted(collect_rows(ranked_df, "rank", "title", "needs_visit", "symptom"))
    flagged = {
        title: symptom for _, title, needs_visit, symptom in result if needs_visit
    }
    assert len(result) == len(series) and [row[1] for row in result[:5]] == list(
        flagged
    )
    assert flagged.pop("offset") in ("level", "neighbours")
    assert flagged == {
        "inverted": "shape",
        "frozen": "frozen",
        "spiky": "spikes",
        "silent": "silence",
    }
