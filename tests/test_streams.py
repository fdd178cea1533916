"""Test that streaming results are independent of micro-batch boundaries and retries of partially failed batches."""

import json
import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from streetgauge import schemas
from streetgauge.plans import lookups
from streetgauge.sources.archive import Archive
from streetgauge.sources.files import Folder
from streetgauge.sources.store import Store
from streetgauge.sources.tables import Table
from streetgauge.sources.topics import open_topic
from streetgauge.streaming import archive, feed, readings
from tests.support import (
    assert_same_rows,
    at,
    marker,
    messages_table,
    reading,
    readings_table,
    collect_rows,
    make_snapshot,
    table,
)

PLACE = ("41.23", "-5.555")


class StreamHarness:
    """Write batches to a streaming job's input directory and restart the job for each batch."""

    def __init__(self, spark, work_dir, job, **job_kwargs):
        self.inbox = f"{work_dir}/inbox"
        self.store = Store(spark, work_dir)
        self.sent = 0
        self.run = lambda: job(
            spark,
            self.inbox,
            store=work_dir,
            progress=f"{work_dir}/progress",
            every=None,
            **job_kwargs,
        ).awaitTermination()

    def send(self, build_df, rows, crash_after: str | None = None):
        """Append and process a batch. With ``crash_after``, the first attempt fails right after writing that target."""
        build_df(rows, self.sent + 1).coalesce(1).write.parquet(
            self.inbox, mode="append"
        )
        self.sent += len(rows)
        self.work_off(crash_after)

    def work_off(self, crash_after: str | None = None):
        if crash_after:
            with crash_after_writing(crash_after):
                self.run()
        self.run()


@contextmanager
def crash_after_writing(name: str):
    def inject_failure(write_fn):
        def wrapper(target, *args):
            write_fn(target, *args)
            if getattr(target, "folder", target).path.endswith(f"/{name}"):
                raise RuntimeError("crash staged by the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash staged"
    ):
        patch.setattr(Table, "_save", inject_failure(Table._save))
        patch.setattr(Folder, "rename", inject_failure(Folder.rename))
        yield


def make_poll_message(
    time_of_day: str, value: int, days: int = 0, tags: str = "air"
) -> str:
    return make_snapshot(
        at(time_of_day, days), marker(f"Temperature: {value}", tags=tags)
    )


def written(work_dir: str, name: str, schema: str, rows) -> str:
    table(schema, rows).write.parquet(f"{work_dir}/{name}")
    return f"{work_dir}/{name}"


def test_ingest_archives_and_publishes_each_change_once(spark, work):
    harness = StreamHarness(
        spark,
        work,
        feed.ingest_feed,
        archive=f"{work}/archive",
        records_topic=f"{work}/records",
    )
    two_month_batch = [
        make_poll_message("08:00", 1),
        make_poll_message("08:01", 1),
        make_poll_message("08:00", 2, 20),
        "broken",
    ]
    harness.send(messages_table, two_month_batch, crash_after="archive")
    next_batch = [
        make_poll_message("08:01", 2, 20),
        make_poll_message("07:00", 9, 20),
        make_poll_message("08:02", 3, 20, "unknown"),
        make_poll_message("08:03", 3, 20),
    ]
    harness.send(
        messages_table,
        [*next_batch, make_poll_message("08:04", 1, 20)],
        crash_after="last_seen",
    )

    lines = collect_rows(Archive(spark, f"{work}/archive").read())
    archived = [(folder, json.loads(line)["temperature"]) for folder, line in lines]
    assert_same_rows(archived, [("2014/07", "1"), ("2014/08", "2"), ("2014/08", "1")])
    published_df = (
        open_topic(spark, f"{work}/records").read().select("msg_key", "msg_value")
    )
    assert_same_rows(published_df, [("s", line) for _, line in lines])
    assert_same_rows(
        harness.store["rejected_messages"].read().select("reason"),
        [("no_separator",), ("unknown_tag",)],
    )


def test_records_are_published_before_archive_is_triggered(spark, work):
    archive_sink = Archive(spark, f"{work}/archive")
    topic = open_topic(spark, f"{work}/records")
    harness = StreamHarness(
        spark,
        work,
        feed.publish_records,
        archive=archive_sink.folder.path,
        records_topic=topic.folder.path,
    )
    two_marker_snapshot = make_snapshot(
        at("08:00"), marker("Temperature: 1"), marker("", "other")
    )
    harness.send(
        messages_table,
        [two_marker_snapshot, make_poll_message("08:01", 1)],
        crash_after="records",
    )
    harness.send(messages_table, [make_poll_message("08:02", 2)], crash_after="archive")

    streams = feed.publish_records(
        spark,
        harness.inbox,
        archive_sink.folder.path,
        topic.folder.path,
        work,
        f"{work}/progress",
    )
    try:
        for query in streams.queries:
            query.processAllAvailable()
        open_topic(spark, harness.inbox).publish(
            messages_table([make_poll_message("08:03", 3)], 4)
        )
        streams.queries[0].processAllAvailable()
        assert (topic.read().count(), archive_sink.read().count()) == (3, 3)
    finally:
        streams.stop()
    harness.work_off()
    payloads = dict(collect_rows(topic.read(), "msg_id", "msg_value"))
    assert [json.loads(line)["title"] for line in payloads[1].split("\n")] == [
        "s",
        "other",
    ] and set(payloads) == {1, 3, 4}
    assert_same_rows(
        archive_sink.read(),
        [
            ("2014/07", line)
            for payload in payloads.values()
            for line in payload.split("\n")
        ],
    )


def test_raw_snapshots_update_alerts_latest_values_and_sessions(spark, work):
    harness = StreamHarness(
        spark,
        work,
        feed.monitor_feed,
        stats=written(work, "stats", schemas.STATS, [("temperature", 20.0, 5.0)]),
    )
    harness.send(
        messages_table,
        [
            make_poll_message("08:00", 20),
            make_poll_message("08:01", 40),
            make_poll_message("08:02", 40),
        ],
        crash_after="readings",
    )
    harness.send(
        messages_table,
        [
            make_poll_message("09:00", 41),
            make_poll_message("09:01", 42),
            make_poll_message("09:02", 43),
        ],
        crash_after="outlier_alerts",
    )
    assert collect_rows(harness.store["outlier_alerts"].read(), "ts", "value") == [
        (at("09:01"), 42)
    ]
    assert collect_rows(lookups.sensor_states(spark, work)) == [
        ("s", "temperature", at("09:02"), 43, 1, 2, at("09:00"))
    ]


def test_small_batch_writes_state_incrementally(spark, work):
    harness = StreamHarness(spark, work, feed.pass_changes)
    harness.send(
        messages_table,
        [
            make_snapshot(at("08:00"), *({"title": f"{m}.{n}"} for n in range(1000)))
            for m in range(100)
        ],
    )
    harness.send(
        messages_table,
        [
            make_snapshot(
                at("08:01"), *(marker("x" * (n % 2), f"7.{n}") for n in range(10))
            )
        ],
    )
    state_df = spark.read.parquet(f"{work}/progress/state/last_seen")
    assert sorted(collect_rows(state_df.groupBy("write").count(), "count")) == [
        (10,),
        (100_000,),
    ]
    assert harness.store["changed_markers"].read().count() == 100_005


def test_unchanged_marker_advances_last_seen_timestamp(spark, work):
    harness = StreamHarness(spark, work, feed.pass_changes)
    harness.send(
        messages_table, [make_poll_message("08:00", 1), make_poll_message("08:10", 1)]
    )
    null_title_snapshot = make_snapshot(at("09:00"), marker("x", title=None))
    harness.send(messages_table, [null_title_snapshot], crash_after="changed_markers")
    harness.send(
        messages_table,
        [
            make_poll_message("08:05", 2),
            make_poll_message("08:10", 1),
            make_poll_message("08:10", 3),
            null_title_snapshot,
        ],
    )
    assert_same_rows(
        harness.store["changed_markers"].read().select("msg_id"), [(1,), (3,), (6,)]
    )


def test_live_means_upsert_rows_and_count_late_readings_once(spark, work):
    harness = StreamHarness(spark, work, feed.live_means)
    existing_rows = [
        ("temperature", at(time_of_day), *PLACE, 99.0, 9)
        for time_of_day in ("07:00", "08:00")
    ]
    harness.store["bucket_means"].upsert(table(schemas.MEANS, existing_rows))
    harness.send(
        messages_table,
        [make_poll_message("08:00", 10), make_poll_message("08:00", 7, 3)],
        crash_after="bucket_means",
    )
    harness.send(
        messages_table,
        [make_snapshot(at("08:05"), marker("Temperature: 20", "late"))],
        crash_after="means",
    )
    expected = [
        (at("07:00"), 99.0, 9),
        (at("08:00"), 15.0, 2),
        (at("08:00", 3), 7.0, 1),
    ]
    assert_same_rows(
        harness.store["bucket_means"].read().select("bucket_time", "value", "n"),
        expected,
    )


def test_running_means_drop_readings_behind_30_minute_watermark(spark, work):
    harness = StreamHarness(spark, work, readings.running_means)
    harness.send(
        readings_table,
        [reading(at("08:00"), 1), reading(at("08:46"), 10), reading(at("09:16"), 7)],
    )
    harness.send(
        readings_table,
        [reading(at("08:46"), 20), reading(at("08:01"), 99)],
        crash_after="bucket_means",
    )
    harness.send(
        readings_table,
        [reading(at("08:55"), 60), reading(at("08:55"), 0, place=(None, "1"))],
    )
    expected = [(at("08:00"), 1.0, 1), (at("08:45"), 30.0, 3), (at("09:15"), 7.0, 1)]
    assert_same_rows(
        harness.store["bucket_means"].read().select("bucket_time", "value", "n"),
        expected,
    )


def test_late_reading_does_not_overwrite_newer_value(spark, work):
    harness = StreamHarness(spark, work, readings.latest_values)
    harness.send(
        readings_table,
        [reading(at("09:00"), 1, title) for title in ("late", "tied", "silent", None)],
    )
    next_batch = [
        reading(at("08:00"), 2, "late"),
        reading(at("09:00"), 2, "tied", place=(None, None)),
    ]
    harness.send(readings_table, next_batch, crash_after="latest_values")
    result_df = (
        harness.store["latest_values"].read().select("title", "latitude", "value")
    )
    assert_same_rows(
        result_df,
        [("late", PLACE[0], 1.0), ("tied", None, 2.0), ("silent", PLACE[0], 1.0)],
    )


def test_active_query_updates_table_for_each_input_file(spark, work):
    input_path = Folder(spark, work).claim("inbox")
    latest_table = Store(spark, work)["latest_values"]
    query = readings.latest_values(
        spark, input_path, work, f"{work}/progress", every=0.1, batch_size=1
    )
    try:
        for value in (1, 2):
            readings_table([reading(at("08:00"), value)], value).coalesce(
                1
            ).write.parquet(input_path, mode="append")
            deadline = time.monotonic() + 120
            while collect_rows(latest_table.read(), "value") != [(value,)]:
                assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()


def test_duplicates_are_dropped_regardless_of_lateness(spark, work):
    first_reading = reading(at("08:00"), 1)
    null_title_reading = reading(at("08:00"), 1, None, place=(None, None))
    harness = StreamHarness(spark, work, readings.distinct_readings)
    harness.send(
        readings_table,
        [
            first_reading,
            null_title_reading,
            first_reading,
            reading(at("08:00", 400), 1),
        ],
    )
    harness.send(
        readings_table,
        [null_title_reading, first_reading, reading(at("08:00"), 2)],
        crash_after="distinct_readings",
    )
    assert_same_rows(
        harness.store["distinct_readings"].read().select("reading_id"),
        [(1,), (2,), (4,), (7,)],
    )


def test_consecutive_outliers_alert_once_across_batches(spark, work):
    stats_path = written(
        work, "stats", schemas.STATS, [("temperature", 20.0, 5.0), ("flat", 0.0, 0.0)]
    )
    harness = StreamHarness(spark, work, readings.outlier_alerts, stats=stats_path)
    batches = {
        "outlier_alerts": [30, 20, 30, 10],
        "verdicts": [99],
        None: [99] * 200 + [29.9, 0, 0, 0],
    }
    for crash_after, values in batches.items():
        harness.send(
            readings_table,
            [reading(at("08:00"), value) for value in values],
            crash_after,
        )
    harness.send(
        readings_table,
        [
            reading(at("08:00"), 99, *sensor_key)
            for sensor_key in [(None,), ("s", "flat"), ("s",)] * 3
        ],
    )
    assert_same_rows(
        harness.store["outlier_alerts"].read().select("first_reading_id", "reading_id"),
        [(3, 5), (207, 209)],
    )


def test_late_readings_open_extend_and_merge_sessions(spark, work):
    def make_readings(*times_of_day, title="s"):
        return [reading(at(time_of_day), 0, title) for time_of_day in times_of_day]

    harness = StreamHarness(spark, work, readings.sensor_sessions)
    harness.send(
        readings_table,
        make_readings("08:00", "09:00", "12:00", "12:30:01")
        + make_readings("09:00", title="other"),
    )
    harness.send(
        readings_table,
        make_readings("08:30", "11:45", "11:45"),
        crash_after="sensor_sessions",
    )
    harness.send(readings_table, make_readings("10:00", title=None))
    expected = [
        ("s", at("08:00"), at("09:00"), 3),
        ("s", at("11:45"), at("12:00"), 3),
        ("s", at("12:30:01"), at("12:30:01"), 1),
        ("other", at("09:00"), at("09:00"), 1),
    ]
    assert_same_rows(harness.store["sensor_sessions"].read(), expected)


def test_partial_day_cluster_is_reassigned_as_slots_fill(spark, work):
    stats_path = written(
        work,
        "stats",
        schemas.STATS,
        [("temperature", 20.0, 50.0), ("noise", 20.0, 50.0)],
    )
    centers = [("temperature", 1, [10.0] * 96), ("temperature", 2, [30.0] * 96)]
    job_kwargs = {
        "stats": stats_path,
        "centers": written(work, "centers", schemas.CENTERS, centers),
    }
    harness = StreamHarness(
        spark,
        work,
        readings.day_assignment,
        measures=["temperature", "noise"],
        **job_kwargs,
    )
    days_table = harness.store["running_days"]
    harness.send(readings_table, [reading(at("00:00"), 12)])
    assert collect_rows(days_table.read(), "slots", "clusterid", "distance") == [
        (1, 1, 2)
    ]
    next_batch = [
        reading(at("00:05"), 42),
        reading(at("00:15"), 34),
        reading(at("00:00"), 1, measure="noise"),
    ]
    harness.send(readings_table, next_batch, crash_after="means")
    assert_same_rows(
        days_table.read().drop("day"),
        [("temperature", 2, 2, 5.0), ("noise", 1, None, None)],
    )


def test_statistics_update_incrementally_from_archive(spark, work):
    def append_to_archive(*values):
        records = [
            {"tags": "air", "requesttime": str(at("08:00")), "temperature": str(value)}
            for value in values
        ]
        lines = [("2014/07", json.dumps(record)) for record in records] + [
            ("2014/08", "")
        ]
        Archive(spark, harness.inbox).append(table(schemas.ARCHIVE_LINES, lines))

    harness = StreamHarness(spark, work, archive.follow_statistics)
    append_to_archive(10)
    harness.work_off()
    assert collect_rows(harness.store["measure_stats"].read()) == [
        ("temperature", 10, None)
    ]
    append_to_archive(20, 30)
    harness.work_off(crash_after="measure_moments")
    assert_same_rows(
        harness.store["measure_stats"].read(), [("temperature", 20.0, 10.0)]
    )
    assert (
        collect_rows(harness.store["rejected_line_arrivals"].read())
        == [("2014/08", "", "blank", 1)] * 2
    )
