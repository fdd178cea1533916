"""Tests for batch jobs and lookups, using a synthetic archive of three complete days plus one extra reading."""

import json
from datetime import date, timedelta

import pytest

from streetgauge import cli, schemas
from streetgauge.plans import (
    archive,
    deliveries,
    feed,
    lookups,
    maintenance,
    maps,
    results,
)
from streetgauge.session import cached, new_workspace_path
from streetgauge.sources.archive import Archive
from streetgauge.sources.store import Store
from streetgauge.sources.topics import open_topic
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    at,
    marker,
    messages_table,
    get_query_plan,
    reading,
    readings_table,
    collect_rows,
    make_snapshot,
    table,
)

PLACE = ("41.23", "-5.555")
LEVELS = [22.0, 18.0, 20.0]
RESULT_TABLES = (
    "measure_stats",
    "bucket_means",
    "place_series",
    "day_profiles",
    "cluster_centers",
    "day_clusters",
)


def line(time, value, tags="air") -> str:
    fields = {
        "tags": tags,
        "latitude": PLACE[0],
        "longitude": PLACE[1],
        "temperature": f"{value} C",
    }
    return json.dumps({**fields, "requesttime": str(time)})


def write_archive(spark, lines: list[str]) -> str:
    path = new_workspace_path(spark)
    Archive(spark, path).append(
        table(schemas.ARCHIVE_LINES, [("2014/07", text) for text in lines])
    )
    return path


@pytest.fixture(scope="module")
def files(spark) -> str:
    lines = [
        line(MIDNIGHT + timedelta(minutes=15 * n), LEVELS[n // 96])
        for n in range(3 * 96)
    ]
    return write_archive(spark, [*lines, line(at("08:00", 3), 40, "temp"), "cut off {"])


@pytest.fixture(scope="module")
def store(spark, files) -> str:
    path = new_workspace_path(spark)
    results.refresh_results(spark, files, path)
    return path


def test_lookups_return_expected_rows_after_refresh(spark, store):
    day, measure = MIDNIGHT.date(), "temperature"
    clusters = [
        (day + timedelta(days=n), clusterid) for n, clusterid in enumerate([3, 1, 2])
    ]
    assert_same_rows(lookups.day_clusters(spark, store, measure), clusters)
    assert_same_rows(
        lookups.cluster_calendar(spark, store, measure, day)
        .select("day", "clusterid")
        .dropna(),
        clusters,
    )
    assert_same_rows(
        lookups.center_curve(spark, store, measure, 1), enumerate([18.0] * 96)
    )
    assert_same_rows(
        lookups.day_curve(spark, store, measure, day), enumerate([22.0] * 96)
    )
    assert max(
        collect_rows(lookups.day_against_center(spark, store, measure, day, 1))
    ) == (95, "23:45", 22, 18)
    assert collect_rows(lookups.measure_map(spark, store, measure, at("08:45"))) == [
        (*PLACE, 22, 1)
    ]
    series = lookups.place_series(
        spark, store, measure, *PLACE, at("23:45"), at("00:15", 1)
    )
    assert_same_rows(series, [(at("23:45"), 22.0, 1), (at("00:00", 1), 18.0, 2)])
    assert collect_rows(lookups.list_table(spark, store, "rejected_lines")) == [
        ("2014/07", "cut off {", "bad_json", 1)
    ]


def test_unknown_key_returns_no_rows(spark, store):
    sql_injection = "x' OR '1'='1"
    assert lookups.measure_map(spark, store, sql_injection, at("08:45")).isEmpty()
    assert lookups.measure_map(spark, store, "temperature", at("08:00", 3)).isEmpty()
    assert lookups.place_series(
        spark, store, "temperature", "41.230", sql_injection, MIDNIGHT, at("12:00")
    ).isEmpty()
    assert lookups.center_curve(spark, store, "temperature", 99).isEmpty()
    assert lookups.day_curve(spark, store, "temperature", date(2000, 1, 1)).isEmpty()
    with pytest.raises(FileNotFoundError):
        lookups.list_statistics(spark, f"{store}-mistyped")


def test_imported_centers_are_returned_unchanged(spark, work):
    centers = [("m", 1, [1.0, None, float("nan")]), ("m", 2, None), ("m", 3, [])]
    table(schemas.CENTERS, centers).write.parquet(f"{work}/old")
    maintenance.import_table(spark, f"{work}/old", work, "cluster_centers")
    for _, clusterid, curve in centers:
        assert_same_rows(
            lookups.center_curve(spark, work, "m", clusterid), enumerate(curve or [])
        )


def test_retry_after_failed_refresh_produces_same_tables(
    spark, files, store, work, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(results, "save_clusters", lambda *_, **__: 1 / 0)
        results.refresh_results(spark, files, work)
    results.refresh_results(spark, files, work)
    for name in RESULT_TABLES:
        assert_same_rows(
            Store(spark, work)[name].read(),
            collect_rows(Store(spark, store)[name].read()),
        )


def test_refit_overwrites_only_target_measure(spark, store, work):
    tables = Store(spark, work)
    tables["cluster_centers"].upsert(
        table(schemas.CENTERS, [("temperature", 6, [1.0]), ("noise", 1, [1.0])])
    )
    maintenance.import_table(spark, f"{store}/day_clusters", work, "day_clusters")
    archive_path = write_archive(
        spark, [line(at("01:00", 9), 19), line(at("13:00", 9), 21)]
    )
    results.update_clusters(
        spark, archive_path, work, minutes=720, stats=f"{store}/measure_stats"
    )
    assert_same_rows(
        tables["cluster_centers"].read(),
        [("temperature", 1, [19.0, 21.0]), ("noise", 1, [1.0])],
    )
    assert collect_rows(lookups.day_clusters(spark, work, "temperature")) == [
        (at("00:00", 9).date(), 1)
    ]
    comparison_df = lookups.day_against_center(
        spark, work, "temperature", at("00:00", 9).date(), 1
    )
    assert_same_rows(
        comparison_df, [(0, "00:00", 19.0, 19.0), (1, "12:00", 21.0, 21.0)]
    )

    results.update_clusters(spark, archive_path, work, stats=f"{store}/measure_stats")
    assert collect_rows(tables["cluster_centers"].read(), "measure") == [("noise",)]
    assert tables["day_clusters"].read().isEmpty()


def test_legacy_statistics_skip_temp_sensors_and_center_stddev_on_19(
    spark, files, work
):
    results.update_statistics(spark, files, work, legacy=True)
    stddev = (96 * sum((level - 19) ** 2 for level in LEVELS) / 287) ** 0.5
    assert_same_rows(
        lookups.list_statistics(spark, work), [("temperature", 20.0, stddev)]
    )


def test_legacy_curve_uses_one_place_per_slot(spark, store, work):
    archive_path = write_archive(
        spark, [line(MIDNIGHT, 19), line(MIDNIGHT, 21).replace(PLACE[0], "41.24")]
    )
    for legacy, value in ((False, 20), (True, 21)):
        results.update_clusters(
            spark,
            archive_path,
            work,
            minutes=1440,
            stats=f"{store}/measure_stats",
            legacy=legacy,
        )
        assert collect_rows(
            lookups.day_curve(spark, work, "temperature", MIDNIGHT.date())
        ) == [(0, value)]


def test_sampled_job_reads_fraction_of_lines(spark, files, store, work):
    results.update_means(
        spark, files, work, stats=f"{store}/measure_stats", fraction=0.3, seed=1
    )
    means = collect_rows(Store(spark, work)["bucket_means"].read())
    assert 50 < sum(row[-1] for row in means) < 125
    assert_same_rows(Store(spark, work)["place_series"].read(), means)
    assert not Store(spark, work)["rejected_lines"].exists()


@pytest.mark.parametrize(
    "job", [results.update_statistics, results.update_means, results.update_clusters]
)
def test_job_parses_once_and_caches_only_aggregated_rows(
    spark, store, work, monkeypatch, job
):
    def cached_spy(df):
        cache_calls.append((get_query_plan(df).count("from_json"), df.count()))
        return cached(df)

    cache_calls = []
    archive_path = write_archive(spark, [line(MIDNIGHT, 20), "cut off {"] * 500)
    for module in (archive, results):
        monkeypatch.setattr(module, "cached", cached_spy)
    maintenance.import_table(spark, f"{store}/measure_stats", work, "measure_stats")
    job(spark, archive_path, work)
    assert cache_calls == [(1, 2)]
    assert collect_rows(Store(spark, work)["rejected_lines"].read()) == [
        ("2014/07", "cut off {", "bad_json", 500)
    ]


def test_date_range_prunes_earlier_months_and_includes_late_arrivals(
    spark, store, work
):
    day = at("00:00", 20)
    stats_path = f"{store}/measure_stats"
    rows = [
        ("2014/07", "never read"),
        ("2014/08", line(day, 19)),
        ("2014/09", line(day, 21)),
    ]
    Archive(spark, work).append(
        table(schemas.ARCHIVE_LINES, [*rows, ("2014/08", line(at("00:00", 21), 22))])
    )
    results.update_means(
        spark, work, work, stats=stats_path, since=day.date(), until=day.date()
    )
    assert collect_rows(
        Store(spark, work)["bucket_means"].read(), "bucket_time", "value", "n"
    ) == [(day, 20, 2)]
    assert Store(spark, work)["rejected_lines"].read().isEmpty()

    for run_date in (day.date(), at("00:00", 21).date()):
        results.update_clusters(
            spark,
            work,
            work,
            stats=stats_path,
            minutes=1440,
            since=run_date,
            until=run_date,
        )
    assert sorted(
        collect_rows(lookups.day_clusters(spark, work, "temperature"), "clusterid")
    ) == [(1,), (2,)]


def test_update_means_requires_statistics(spark, files, work):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        results.update_means(spark, files, work)


def test_archive_compaction_is_idempotent(spark, work):
    july = line(MIDNIGHT, 1)
    august = line(at("00:00", 20), 1)
    source = write_archive(spark, [july, july, august, ""])
    first_run = archive.compact_archive(spark, source, f"{work}/first", work)
    assert_same_rows(first_run, [("2014/07", july, 2, 0), ("2014/08", august, 1, 1)])
    second_run = archive.compact_archive(spark, f"{work}/first", f"{work}/second", work)
    assert_same_rows(second_run, [("2014/07", july, 1, 0), ("2014/08", august, 1, 0)])
    assert Archive(spark, source).read().count() == 4
    assert collect_rows(Store(spark, work)["rejected_lines"].read()) == [
        ("2014/07", "", "blank", 1)
    ]

    archive.validate_archive(spark, f"{work}/second", work)
    assert Store(spark, work)["rejected_lines"].read().isEmpty()
    with pytest.raises(ValueError):
        archive.compact_archive(spark, source, f"{source}/", work)


def test_publish_and_backfill_are_idempotent(spark, work):
    body = json.dumps(
        {"markers": [marker("Temperature: 7"), marker("", "other", "unknown")]},
        indent=1,
    )
    table(
        schemas.PAGES,
        [("u", at("08:00"), body), ("u", at("08:01"), body), ("u", at("08:02"), None)],
    ).write.parquet(f"{work}/pages")
    target_archive = Archive(spark, f"{work}/archive")
    target_archive.append(
        table(schemas.ARCHIVE_LINES, [("2014/06", "kept"), ("2014/07", "stale")])
    )
    open_topic(spark, f"{work}/topic").publish(
        messages_table([make_snapshot(at("08:03"), marker("Temperature: 7"))])
    )
    for _ in range(2):
        feed.publish_pages(
            spark, f"{work}/pages", f"{work}/topic", work, delivery="morning"
        )
        feed.backfill_archive(spark, f"{work}/topic", f"{work}/archive", work)
    unchanged_row, (_, backfilled_line) = sorted(collect_rows(target_archive.read()))
    assert unchanged_row == ("2014/06", "kept") and json.loads(backfilled_line)[
        "requesttime"
    ] == str(at("08:00"))
    reasons = Store(spark, work)["rejected_messages"].read().select("reason")
    assert_same_rows(reasons, [("failed_fetch",), ("unknown_tag",), ("unknown_tag",)])


def test_deliveries_merge_incrementally_and_idempotently(spark, work):
    batches = {
        "first": [("08:00", 0, 10), ("08:00", 1, 40)],
        "late": [("08:05", 0, 20), ("08:10", 0, 30)],
    }
    for name, rows in batches.items():
        readings_table(
            reading(at(clock, days), value) for clock, days, value in rows
        ).write.parquet(f"{work}/{name}")
    for name in ("first", "late", "first"):
        deliveries.merge_readings(spark, f"{work}/{name}", work, name)
        deliveries.add_daily_statistics(spark, f"{work}/{name}", work, name)
    tables = Store(spark, work)
    assert_same_rows(
        tables["bucket_means"].read().select("value", "n"), [(20.0, 3), (40.0, 1)]
    )
    assert_same_rows(
        tables["place_series"].read(), collect_rows(tables["bucket_means"].read())
    )
    daily_stats_df = tables["daily_stats"].read().drop("measure", "day")
    assert_same_rows(
        daily_stats_df, [(3, 3, 20.0, 10.0), (1, 4, 25.0, (500 / 3) ** 0.5)]
    )
    assert len(maintenance.compact_table(spark, work, "bucket_means")) == 2


def test_exported_layer_is_fetched_by_measure_and_time(spark, store, work):
    table(schemas.UNITS, [("temperature", " ºC", -10.0, 21.0)]).write.parquet(
        f"{work}/units"
    )
    maps.export_map_layers(
        spark, f"{store}/bucket_means", f"{store}/measure_stats", f"{work}/units", work
    )
    ((points, geojson),) = collect_rows(
        lookups.map_layer(spark, work, "temperature", at("08:45", 1))
    )
    assert points == 1 and "18.0 ºC" in geojson
    assert lookups.map_layer(spark, work, "temperature", at("08:45")).isEmpty()


def test_range_export_removes_stale_pages_and_current_layer_needs_no_export(
    spark, store, work
):
    def export(**time_range):
        maps.export_map_layers(
            spark,
            f"{work}/bucket_means",
            stats_path,
            f"{work}/units",
            work,
            page_points=2,
            **time_range,
        )

    def make_means_df(values):
        return table(
            schemas.MEANS,
            [
                ("m", time, str(n), "1", v, 1)
                for time in times
                for n, v in enumerate(values)
            ],
        )

    times = [at("08:00"), at("08:15")]
    tables = Store(spark, work)
    stats_path = f"{store}/measure_stats"
    table(schemas.UNITS, []).write.parquet(f"{work}/units")
    tables["bucket_means"].upsert(make_means_df([1.0] * 5))
    export()
    tables["bucket_means"].upsert(make_means_df([None, None, 7.0]))
    current_df = lookups.current_layer(
        spark, work, f"{work}/units", "m", times[0], stats_path, 2
    )
    assert sorted(collect_rows(current_df, "position", "page", "value")) == [
        (1, 1, 7),
        (2, 1, 1),
        (3, 2, 1),
    ]
    export(start=times[1])
    expected = [
        (times[0], 1, 2),
        (times[0], 2, 2),
        (times[0], 3, 1),
        (times[1], 1, 2),
        (times[1], 2, 1),
    ]
    assert_same_rows(
        tables["map_layers"].read().select("bucket_time", "page", "points"), expected
    )
    assert '"7.0"' in lookups.map_page(spark, work, "m", times[1], 1).first().geojson


def test_cli_runs_jobs_and_prints_or_writes_lookups(spark, files, store, work, capsys):
    cli.main(
        f"batch update_means {files} {work} --stats {store}/measure_stats --measures temperature noise".split()
    )
    cli.main(["lookup", "measure_map", work, "temperature", "2014-07-19 08:45"])
    assert "18.0" in capsys.readouterr().out
    cli.main(
        f"lookup place_series {work} temperature 41.23 -5.555 2014-07-18 2014-07-19 --output {work}/out".split()
    )
    assert spark.read.parquet(f"{work}/out").count() == 96


def test_stream_uses_default_trigger_interval_unless_drain_is_set():
    command = [
        "stream",
        "ingest_feed",
        "topic",
        "archive",
        "records",
        "store",
        "progress",
    ]
    assert cli.build_parser().parse_args(command).every == 900
    assert cli.build_parser().parse_args([*command, "--drain"]).every is None
