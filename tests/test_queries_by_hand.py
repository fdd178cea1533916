"""Test queries on small synthetic inputs against hand-computed results. Each test supplies only the tables it needs."""

import json
import math

import pyarrow.parquet as pq
import pytest

from streetgauge.plans.feed import publish_pages
from streetgauge.queries import archive, days, feed, maps, means
from streetgauge.sources.inputs import SCHEMAS, get_input_path
from streetgauge.sources.store import Store
from tests.support import (
    MIDNIGHT,
    arrow_table,
    assert_same_rows,
    at,
    marker,
    reading,
    collect_rows,
    make_snapshot,
)

PLACE = ("41.23", "-5.555")
T = "temperature"
STATS = [(T, 20.0, 5.0)]
AIR_SENSOR_TYPES = [("air", False)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Readings and messages get sequential IDs."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            if name == "feed_snapshots":
                rows = [(None, value) for value in rows]
            if name in ("feed_snapshots", "readings"):
                rows = [(row_id, *row) for row_id, row in enumerate(rows, 1)]
            pq.write_table(
                arrow_table(SCHEMAS[name], rows), get_input_path(str(tmp_path), name)
            )
        return query(spark, str(tmp_path))

    return run_query


def line(time=MIDNIGHT, **members) -> tuple[str, str]:
    return "2014/07", json.dumps(
        {"title": "s", "tags": "air", "requesttime": str(time), **members}
    )


def test_change_rates(run):
    polls = {"08:00": "a", "08:01": "a", "08:02": "b", "08:05": "a", "08:09": "a"}
    snapshots = [
        make_snapshot(at(clock), marker(content), marker("same", "still"))
        for clock, content in polls.items()
    ]
    assert_same_rows(
        run(feed.sensor_change_rates, feed_snapshots=snapshots),
        [("s", 5, 2, 150.0), ("still", 5, 0, None)],
    )


def test_unmatched_labels(run):
    content = "Temperature: 1<br>Ozone: 2<br>Ozone: 3<br>temperature: 4 not Label: 5<br>9 lives: 6"
    first = make_snapshot(
        at("08:00"),
        marker(content),
        marker("Ozone: 1", None),
        marker("Ozone: 1", tags=None),
    )
    second = make_snapshot(
        at("09:00"), marker("Ozone: 1"), marker("Temperature: 1", tags="new")
    )
    rules = [("air", T, ">Temperature: ", "number")]
    expected = [
        ("air", "Ozone", 3, 1, at("08:00"), at("09:00")),
        ("air", "temperature", 1, 1, at("08:00"), at("08:00")),
        ("new", "Temperature", 1, 1, at("09:00"), at("09:00")),
    ]
    assert_same_rows(
        run(
            feed.unmatched_labels,
            feed_snapshots=[first, second],
            extraction_rules=rules,
        ),
        expected,
    )


def test_battery_life_forecast(run):
    levels = [
        ("s", -30, "5%"),
        ("s", 0, "90%"),
        ("s", 1, "87%"),
        ("s", 1, "89%"),
        ("s", 2, "86%"),
        ("s", 2, "250%"),
    ]
    levels += [
        ("solar", 0, "40%"),
        ("solar", 1, "50%"),
        ("new", 0, "99%"),
        ("mains", 0, "N/A"),
    ]
    lines = [
        line(at("08:00", day), title=title, **{"battery-level": level})
        for title, day, level in levels
    ]
    expected = [
        ("s", at("00:00", 2).date(), 86.0, 2.0, 43.0),
        ("solar", at("00:00", 1).date(), 50.0, -10.0, None),
        ("new", MIDNIGHT.date(), 99.0, None, None),
    ]
    assert_same_rows(
        run(
            archive.battery_outlook, archive_lines=lines, sensor_types=AIR_SENSOR_TYPES
        ),
        expected,
    )


def test_cluster_transitions(run):
    value_by_day = {0: 15, 1: 15, 2: 15, 3: 25, 4: 15, 6: 25}
    clocks = [f"{slot // 4:02d}:{slot % 4 * 15:02d}" for slot in range(96)]
    rows = [
        reading(at(clock, day), value)
        for day, value in value_by_day.items()
        for clock in clocks
    ]
    centers = [(T, 1, [14.0] * 96), (T, 2, [26.0] * 96)]
    result = run(
        days.cluster_transitions,
        readings=rows,
        stored_stats=STATS,
        stored_centers=centers,
    )
    assert_same_rows(
        result, [(T, 1, 1, 2, 2 / 3), (T, 1, 2, 1, 1 / 3), (T, 2, 1, 1, 1.0)]
    )


def test_weekly_seasonality(run):
    first_friday = [
        reading(at("00:15"), 11),
        reading(at("00:29"), 13),
        reading(at("00:20"), 18, place=("1", "1")),
    ]
    later_days = [
        reading(at("00:15", day), value)
        for day, value in [(7, 17), (14, 28), (21, 30), (3, 20)]
    ]
    result = run(
        days.weekly_rhythm, readings=first_friday + later_days, stored_stats=STATS
    )
    assert_same_rows(result, [(T, 5, 1, 3, 20.0, 17.0), (T, 1, 1, 1, 20.0, 20.0)])


def test_rollup(run):
    values = {
        at("08:00"): 1.0,
        at("08:45"): 3.0,
        at("09:00"): 8.0,
        at("09:15"): math.nan,
        at("00:00", 1): 4.0,
    }
    stored = [(T, time, *PLACE, value, time.hour) for time, value in values.items()]
    result = run(means.rollup_means, stored_means=stored)
    expected = [
        ("hour", at("08:00"), 2, 2.0, 1.0, 3.0),
        ("hour", at("09:00"), 1, 8.0, 8.0, 8.0),
        ("hour", at("00:00", 1), 1, 4.0, 4.0, 4.0),
        ("day", MIDNIGHT, 3, 4.0, 1.0, 8.0),
        ("day", at("00:00", 1), 1, 4.0, 4.0, 4.0),
        ("month", at("00:00", -17), 4, 4.0, 1.0, 8.0),
    ]
    assert_same_rows(result.drop("measure", "latitude", "longitude"), expected)


def test_reconciliation(run):
    stored_values = {
        "08:00": 15.0000001,
        "08:15": 15.1,
        "08:30": None,
        "08:45": math.nan,
        "09:00": 1.0,
        "09:15": None,
    }
    rows = [
        reading(at(clock), value)
        for clock in list(stored_values)[:4]
        for value in (10, 20)
    ]
    rows.append(reading(at("08:00", 1), 1))
    stored = [
        (T, at(clock), *PLACE, value, 1) for clock, value in stored_values.items()
    ]
    result = run(means.reconcile_stored_means, readings=rows, stored_means=stored)
    assert_same_rows(
        result,
        [(T, MIDNIGHT.date(), 2, 0, 1, 3), (T, at("00:00", 1).date(), 0, 1, 0, 0)],
    )


def test_heat_map(run):
    points = [
        ("08:00", "41.230", 10.0),
        ("08:45", "41.2319", 20.0),
        ("08:15", "41.232", 7.0),
        ("08:30", "41.23", 45.0),
    ]
    stored = [
        (T, at(clock), latitude, "-5.555", value, 9)
        for clock, latitude, value in points
    ]
    result = run(
        maps.grid_heat_map, stored_means=stored, measure_units=[(T, "", -10.0, 45.0)]
    )
    hour = at("08:00")
    assert_same_rows(
        result,
        [
            (T, hour, 20_615, -2_778, 2, 15.0, 20.0),
            (T, hour, 20_616, -2_778, 1, 7.0, 7.0),
        ],
    )


def test_live_then_batch(run):
    stored = [(T, at(clock), *PLACE, 1.0, 7) for clock in ("07:45", "08:00", "08:15")]
    rows = [
        reading(at("08:00"), 22),
        reading(at("08:01"), 90),
        reading(at("08:15"), 30),
        reading(at("08:16"), 50),
    ]
    result = run(
        means.live_then_batch_means,
        readings=rows,
        stored_means=stored,
        stored_stats=STATS,
    )
    expected = [
        (at("07:45"), 1.0, 7, "stored"),
        (at("08:00"), 22.0, 1, "batch"),
        (at("08:15"), 40.0, 2, "live"),
    ]
    assert_same_rows(result.select("bucket_time", "value", "n", "writer"), expected)


def test_outlier_events(run):
    def offset_north(metres: int) -> tuple[str, str]:
        return f"{41 + math.degrees(metres / 6_371_000):.7f}", "-5.555"

    linked = [
        ("23:30", 0, 0, 31, "a"),
        ("23:59", 0, 499, 40, "b"),
        ("00:14", 1, 998, 30, None),
    ]
    unlinked = [
        ("00:14", 1, 1500, 33, "c"),
        ("00:30", 1, 998, 34, "c"),
        ("23:30", 0, 0, 3, "a"),
        ("23:45", 0, 0, 29, "a"),
    ]
    rows = [
        reading(at(clock, day), value, title, place=offset_north(m))
        for clock, day, m, value, title in linked + unlinked
    ]
    expected = [
        (1, T, "high", at("23:30"), at("00:14", 1), 3, 2, 40.0),
        (4, T, "high", at("00:14", 1), at("00:14", 1), 1, 1, 33.0),
        (5, T, "high", at("00:30", 1), at("00:30", 1), 1, 1, 34.0),
        (6, T, "low", at("23:30"), at("23:30"), 1, 1, 3.0),
    ]
    assert_same_rows(
        run(maps.outlier_events, readings=rows, stored_stats=STATS), expected
    )


@pytest.mark.parametrize(
    "query",
    [archive.compact_archive, archive.latest_sensor_status, archive.sensor_clock_lag],
)
def test_record_validation_does_not_require_extraction_rules(run, query):
    assert (
        len(
            collect_rows(
                run(
                    query,
                    archive_lines=[line(**{"last-update": str(MIDNIGHT)})],
                    sensor_types=AIR_SENSOR_TYPES,
                )
            )
        )
        == 1
    )


def test_rejects_valid_json_with_surrounding_text(run):
    # Injection payloads crafted to close or reopen the wrapper that the parser puts around its input.
    payloads = [
        '%s,null],"closed":true} junk',
        '%s,null],"more":[null',
        '%s,null]},"more":{"items":[null',
        '%s,null],"seal":null}} junk',
        'null],"items":[%s',
        "%s,null",
    ]
    lines = [("2014/07", payload % line()[1]) for payload in ["%s", *payloads]]
    messages = [
        f"{MIDNIGHT}~{payload % json.dumps({'markers': []})}"
        for payload in ["%s", *payloads]
    ]
    for query in (archive.archive_rejects, feed.snapshot_rejects):
        rejects = run(
            query,
            archive_lines=lines,
            feed_snapshots=messages,
            sensor_types=AIR_SENSOR_TYPES,
        )
        assert collect_rows(rejects, "reason") == [("bad_json",)] * len(payloads)


def test_failed_fetches_with_same_timestamp_are_all_stored_as_rejects(spark, run, work):
    def publish(session, input_dir):
        publish_pages(
            session, get_input_path(input_dir, "fetched_pages"), f"{work}/topic", work
        )

    run(publish, fetched_pages=[(f"feed-{i}", MIDNIGHT, None) for i in range(5000)])
    assert (
        Store(spark, work)["rejected_messages"]
        .read()
        .select("msg_id")
        .distinct()
        .count()
        == 5000
    )
