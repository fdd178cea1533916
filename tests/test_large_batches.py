"""Tests that raw feed jobs split large batches into more partitions than cores without changing their results."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from streetgauge import session
from streetgauge.operators import snapshots
from streetgauge.queries import feed, streams
from streetgauge.sources.inputs import SCHEMAS, get_input_path
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    marker,
    messages_table,
    collect_rows,
    make_snapshot,
    table,
)

POLLS_PER_CORE = 400
POLLS_PER_PARTITION = 25


@pytest.fixture(scope="module")
def polls(spark) -> list[tuple]:
    """Return synthetic ``(time, value)`` pairs for a sensor that is polled every 5 minutes and changes every 15."""
    count = POLLS_PER_CORE * spark.sparkContext.defaultParallelism
    return [(MIDNIGHT + timedelta(minutes=5 * n), n // 3) for n in range(count)]


@pytest.fixture(scope="module")
def changes(polls) -> list[tuple]:
    return polls[::3]


@pytest.fixture(scope="module")
def messages(polls) -> list[str]:
    return [
        make_snapshot(time, marker(f"Temperature: {value}")) for time, value in polls
    ]


@pytest.fixture(scope="module")
def inputs(spark, messages) -> str:
    input_dir = session.new_workspace_path(spark)
    messages_table(messages).coalesce(1).write.parquet(
        get_input_path(input_dir, "feed_snapshots")
    )
    rows_by_table = {
        "sensor_types": [("air", False)],
        "extraction_rules": [("air", "temperature", "Temperature: ", "number")],
        "stored_means": [],
        "stored_stats": [("temperature", 0.0, 5.0)],
    }
    for name, rows in rows_by_table.items():
        table(SCHEMAS[name], rows).write.parquet(get_input_path(input_dir, name))
    return input_dir


@pytest.fixture
def in_small_partitions(spark, inputs, messages, monkeypatch):
    """Return a query runner that uses a small target partition size and asserts that no parse task far exceeds it."""
    original_parse = snapshots.parse_messages
    partition_sizes = []

    def parse_spy(batch_df):
        partition_sizes.extend(
            count
            for (count,) in collect_rows(
                batch_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        return original_parse(batch_df)

    def run_query(query):
        result = query(spark, inputs)
        assert (
            sum(partition_sizes) == len(messages)
            and max(partition_sizes) <= 3 * POLLS_PER_PARTITION
        )
        return result

    monkeypatch.setattr(
        session, "TEXT_BYTES_PER_PARTITION", POLLS_PER_PARTITION * len(messages[-1])
    )
    monkeypatch.setattr(snapshots, "parse_messages", parse_spy)
    return run_query


def archived(lines) -> list[tuple]:
    records = [json.loads(line) for (line,) in lines]
    return sorted(
        (record["requesttime"], int(record["temperature"])) for record in records
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], 1), ([None], 1), (["x" * 10], 1), (["é" * 10, None, "x"], 3)],
)
def test_partition_count_scales_with_text_bytes(monkeypatch, values, expected):
    monkeypatch.setattr(session, "TEXT_BYTES_PER_PARTITION", 10)
    assert (
        session.estimate_partition_count(messages_table(values), "msg_value")
        == expected
    )


def test_change_detection_spreads_single_sensor_across_requested_partitions(
    messages, changes
):
    markers_df = snapshots.explode_markers(
        snapshots.parse_messages(messages_table(messages))
    )
    num_partitions = 4 * session.get_shuffle_partitions(markers_df)
    changed_df = snapshots.changed_markers(markers_df, partitions=num_partitions)
    times, partition_ids = zip(
        *collect_rows(changed_df.select("requesttime", spark_partition_id())),
        strict=True,
    )
    assert (
        sorted(times) == [time for time, _ in changes]
        and len(set(partition_ids)) > 0.75 * num_partitions
    )


def test_ingests_large_batch(in_small_partitions, changes):
    result = in_small_partitions(streams.ingest_feed_to_archive)
    assert archived(collect_rows(result, "line")) == [
        (str(time), value) for time, value in changes
    ]


def test_computes_bucket_means_for_large_batch(in_small_partitions, changes):
    result = in_small_partitions(streams.live_bucket_means)
    assert_same_rows(
        result.select("bucket_time", "value", "n"),
        [(time, float(value), 1) for time, value in changes],
    )


def test_monitors_large_batch(in_small_partitions, changes):
    result = in_small_partitions(streams.monitor_live_feed)
    assert collect_rows(result) == [("s", "temperature", *changes[-1], 1, 1, MIDNIGHT)]


def test_streams_changed_markers_from_large_batch(in_small_partitions, changes):
    result = in_small_partitions(streams.stream_changed_markers).select(
        "requesttime", "payload"
    )
    assert_same_rows(
        result, [(time, f"Temperature: {value}") for time, value in changes]
    )


def test_publishes_large_batch_as_records(in_small_partitions, changes):
    result = in_small_partitions(streams.publish_changed_records)
    assert archived(collect_rows(result, "body")) == [
        (str(time), value) for time, value in changes
    ]


def test_publishes_large_batch_as_ordered_readings(in_small_partitions, changes):
    result = sorted(
        collect_rows(
            in_small_partitions(streams.stream_feed_readings),
            "reading_id",
            "ts",
            "value",
        )
    )
    assert [row[1:] for row in result] == changes and len(
        {row[0] for row in result}
    ) == len(changes)


def test_backfills_large_topic(in_small_partitions, changes):
    result = in_small_partitions(feed.backfill_archive)
    assert archived(collect_rows(result, "line")) == [
        (str(time), value) for time, value in changes
    ]


def test_detects_changed_markers_in_large_topic(in_small_partitions, changes):
    result = in_small_partitions(feed.changed_markers).select("requesttime", "payload")
    assert_same_rows(
        result, [(time, f"Temperature: {value}") for time, value in changes]
    )
