import math
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from streetgauge import schemas
from streetgauge.session import get_shared_dir
from streetgauge.sources import tables as table_module
from streetgauge.sources.archive import Archive
from streetgauge.sources.files import Folder
from streetgauge.sources.store import LAYOUTS, Store
from streetgauge.sources.tables import Layout, Table, read_table
from streetgauge.sources.topics import KafkaTopic, parse_kafka_records, open_topic
from tests.support import (
    assert_same_rows,
    at,
    messages_table,
    get_query_plan,
    collect_rows,
    table,
)

KEY_VALUE_LAYOUT = Layout("key string, value int", ("key",))


def make_key_value_df(*rows):
    return table(KEY_VALUE_LAYOUT.schema, rows).coalesce(1)


def make_archive_lines_df(*rows):
    return table(schemas.ARCHIVE_LINES, rows)


def test_upsert_keeps_latest_row_per_key(spark, work):
    target = Table(spark, work, KEY_VALUE_LAYOUT)
    assert target.read().isEmpty()
    target.upsert(
        make_key_value_df(("a", 1), ("b", 1), ("c", 1), (None, 1)), writer="stored"
    )
    snapshot_df = target.read()
    target.upsert(make_key_value_df(("b", 2), ("c", 2), (None, 2)), writer="live")
    target.upsert(make_key_value_df(("c", None), ("d", 3)))
    target.upsert(make_key_value_df())
    expected = [
        ("a", 1, "stored"),
        ("b", 2, "live"),
        (None, 2, "live"),
        ("c", None, "batch"),
        ("d", 3, "batch"),
    ]
    assert_same_rows(target.read(with_writer=True), expected)
    assert {value for _, value in collect_rows(snapshot_df)} == {1}

    target.compact()
    assert_same_rows(target.read(with_writer=True), expected)
    assert len(target.superseded()) == 3 and "Exchange" not in get_query_plan(
        target.read()
    )


def test_upsert_with_batch_id_is_idempotent_even_after_compaction(spark, work):
    log = Table(spark, work, Layout(KEY_VALUE_LAYOUT.schema))
    for batch_id in ("2014-07-18", "2014-07-18", "2014-07-19"):
        log.upsert(make_key_value_df(("a", 1)), batch_id)
    log.compact()
    log.upsert(make_key_value_df(("a", 1)), "2014-07-18")
    assert collect_rows(log.read()) == [("a", 1)] * 2
    with pytest.raises(ValueError):
        log.upsert(make_key_value_df(), "../elsewhere")


def test_failed_write_leaves_rows_unchanged_and_can_be_retried(spark, work):
    target = Table(spark, work, KEY_VALUE_LAYOUT)
    target.upsert(make_key_value_df(("a", 1)))
    with pytest.raises(Exception, match="lost"):
        target.upsert(
            spark.range(1).select(
                lit("a").alias("key"), raise_error("lost").alias("value")
            ),
            "retry",
        )
    assert collect_rows(target.read()) == [("a", 1)]
    target.upsert(make_key_value_df(("a", 2)), "retry")
    assert collect_rows(target.read()) == [("a", 2)]


def inject_before_commit(target: Table, monkeypatch, callback) -> Table:
    """Patch the table to run `callback` after a write's data files are created but before they are committed."""

    def delayed_commit(*args):
        callback()
        return Table._commit(target, *args)

    monkeypatch.setattr(target, "_commit", delayed_commit)
    return target


@pytest.mark.parametrize("merge", [Table.compact, Table.merge_recent])
def test_write_committed_after_concurrent_merge_is_visible(
    spark, tmp_path, monkeypatch, merge
):
    monkeypatch.setattr(table_module, "_WRITES_PER_MERGE", 3)
    slow_writer, other_writer = (
        Table(spark, str(tmp_path), KEY_VALUE_LAYOUT) for _ in range(2)
    )
    other_writer.upsert(make_key_value_df(("a", 1)))
    other_writer.upsert(make_key_value_df(("b", 2)))

    def backdate_files_and_merge():
        for path in tmp_path.rglob("*"):
            os.utime(path, (0, 0))
        other_writer.upsert(make_key_value_df(("c", 4)))
        merge(other_writer)
        assert len(other_writer.superseded()) == 3

    inject_before_commit(slow_writer, monkeypatch, backdate_files_and_merge).upsert(
        make_key_value_df(("a", 3)), "slow"
    )
    assert other_writer.has("slow")
    assert_same_rows(other_writer.read(), [("a", 3), ("b", 2), ("c", 4)])


@pytest.mark.parametrize("rival_merges", [False, True])
def test_slow_compaction_does_not_lose_or_duplicate_rows(
    spark, work, monkeypatch, rival_merges
):
    slow_writer, other_writer = (
        Table(spark, work, Layout(KEY_VALUE_LAYOUT.schema)) for _ in range(2)
    )
    other_writer.upsert(make_key_value_df(("a", 1)))
    other_writer.upsert(make_key_value_df(("a", 2)))

    def write_and_maybe_compact():
        other_writer.upsert(make_key_value_df(("a", 3)))
        if rival_merges:
            other_writer.compact()

    inject_before_commit(slow_writer, monkeypatch, write_and_maybe_compact).compact()
    assert_same_rows(other_writer.read(), [("a", 1), ("a", 2), ("a", 3)])


def test_concurrent_writes_and_merges_do_not_lose_rows(spark, work):
    def write_batch(batch_id: int):
        log = Table(spark, work, Layout(KEY_VALUE_LAYOUT.schema))
        log.upsert(spark.sql(f"SELECT 'k' AS key, {batch_id} AS value"), str(batch_id))
        log.merge_recent()

    with ThreadPoolExecutor(6) as executor:
        list(executor.map(write_batch, sorted([*range(24)] * 2)))
    assert_same_rows(
        Table(spark, work, Layout(KEY_VALUE_LAYOUT.schema)).read(),
        [("k", i) for i in range(24)],
    )


def test_merge_recent_bounds_file_count_without_rewriting_history_or_listing_folders(
    spark, work, monkeypatch
):
    target = Table(spark, work, KEY_VALUE_LAYOUT)
    target.upsert(spark.range(100_000).selectExpr("id AS key", "-1 AS value"))
    base_files = set(target.read().inputFiles())
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "glob")
        for i in range(30):
            target.upsert(make_key_value_df((str(i % 20), i)), str(i))
            target.merge_recent()
            files = set(target.read().inputFiles())
            assert base_files < files and len(
                files - base_files
            ) < table_module._WRITES_PER_MERGE + math.log2(20)
    folders = target.folder.glob("*/*")
    target.upsert(make_key_value_df(), "empty")
    assert target.folder.glob("*/*") == folders and all(
        Table(spark, work, KEY_VALUE_LAYOUT).has(str(n)) for n in range(30)
    )
    assert_same_rows(
        target.read().where("value >= 0"), [(str(i % 20), i) for i in range(10, 30)]
    )


@pytest.mark.parametrize("name", ["bucket_means", "place_series"])
def test_data_files_are_sorted_by_key(spark, tmp_path, name):
    rows = [
        (m, at(clock), lat, "1", 1.0, 1)
        for lat in "312"
        for clock in ("09:00", "08:00")
        for m in "ba"
    ]
    Store(spark, str(tmp_path))[name].upsert(table(schemas.MEANS, rows))
    (path,) = tmp_path.glob("**/*.parquet")
    keys = [
        tuple(row[column] for column in LAYOUTS[name].key)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert keys == sorted(keys) and len(keys) == len(rows)


def test_merge_recent_does_not_restore_deleted_rows(spark, work, monkeypatch):
    monkeypatch.setattr(table_module, "_WRITES_PER_MERGE", 2)
    target, expected = Table(spark, work, KEY_VALUE_LAYOUT), {}
    for i in range(7):
        deleted_key = str(i - 3)
        stale_df = target.read().where(col("key") == deleted_key)
        target.upsert(make_key_value_df((str(i), i), ("all", i)), replacing=stale_df)
        target.merge_recent()
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | {str(i): i, "all": i}
    target.discard_superseded()
    assert_same_rows(target.read(), expected.items())
    assert len(target.folder.glob("write=*")) <= 3


def test_cleanup_deletes_only_folders_from_current_run(spark, tmp_path):
    Table(spark, str(tmp_path), KEY_VALUE_LAYOUT).replace_all(
        make_key_value_df(("earlier run", 1))
    )
    target = Table(spark, str(tmp_path), KEY_VALUE_LAYOUT)
    target.replace_all(make_key_value_df(("a", 2)))
    target.replace_all(make_key_value_df(("b", 3)))
    target.discard_superseded()
    assert collect_rows(target.read()) == [("b", 3)] and len(target.superseded()) == 1
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path.parent)).claim(tmp_path.name)


def test_upsert_columns_preserves_other_columns(spark, work):
    stats = Store(spark, work)["measure_stats"]
    stats.upsert_columns(
        table("measure string, mean double", [("a", 20.0), ("b", 1.0)])
    )
    stats.upsert_columns(
        table("measure string, stddev double", [("a", 5.0), ("c", 2.0)])
    )
    assert_same_rows(
        stats.read(), [("a", 20.0, 5.0), ("b", 1.0, None), ("c", None, 2.0)]
    )


@pytest.mark.parametrize("name", ["bucket_means", "place_series"])
def test_reading_by_date_prunes_partitions(spark, tmp_path, name):
    target = Store(spark, str(tmp_path))[name]
    target.upsert(
        table(
            schemas.MEANS,
            [("m", at("08:00", days), "1", "1", 1.0, days) for days in (0, 1, 2, 40)],
        )
    )
    target.upsert(table(schemas.MEANS, [("m", at("09:00", 40), "1", "1", 1.0, 40)]))
    # Corrupt the August files so that the reads fail unless those partitions are pruned.
    for path in tmp_path.glob("*/*/period=2014-08-*/*.parquet"):
        path.write_bytes(b"not parquet")
    assert_same_rows(
        target.read_days([date(2014, 7, 18), date(2014, 7, 20)]).select("n"),
        [(0,), (2,)],
    )
    assert_same_rows(
        target.read_between(date(2014, 7, 19), date(2014, 7, 20)).select("n"),
        [(1,), (2,)],
    )
    assert target.read_days([]).isEmpty()


def test_unversioned_table_raises_instead_of_reading_as_empty(spark, work):
    make_key_value_df(("a", 1)).write.parquet(
        f"{work}/write=0000000001-0000000001-monday"
    )
    with pytest.raises(ValueError, match="version 0.1"):
        Table(spark, work, KEY_VALUE_LAYOUT).read()


def test_missing_input_raises(spark, work):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, work, LAYOUTS["measure_stats"])
    with pytest.raises(FileNotFoundError):
        Archive(spark, work).read()


def test_archive_reads_plain_files_and_appended_batches(spark, tmp_path):
    root = tmp_path / "1999" / "01" / "the archive"
    (root / "2014" / "06").mkdir(parents=True)
    (root / "2014" / "06" / "old.1404000000").write_text("first\n\n")
    archive = Archive(spark, f"{root}/")
    new_lines = [("2014/07", " é\u2028\t"), ("2014/08", "")]
    for _ in range(2):
        archive.append(make_archive_lines_df(*new_lines), "monday")
    assert_same_rows(
        archive.read(), [("2014/06", "first"), ("2014/06", ""), *new_lines]
    )
    assert [path.name for path in root.iterdir()] == ["2014"]


def test_replace_months_preserves_other_months_and_backs_up_old_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.append(make_archive_lines_df())
    assert archive.read().isEmpty()
    archive.append(make_archive_lines_df(("2014/07", "old"), ("2014/08", "kept")))
    archive.replace_months(
        make_archive_lines_df(("2014/07", "new"), ("2015/01", "added"))
    )
    assert_same_rows(
        archive.read(), [("2014/07", "new"), ("2014/08", "kept"), ("2015/01", "added")]
    )
    assert [Path(path).read_text() for path in tmp_path.glob("_replaced/**/*.txt")] == [
        "old\n"
    ]


def test_folder_topic_publish_is_idempotent(spark, work):
    topic = open_topic(spark, work)
    for batch_id in ("a", "a", "b"):
        topic.publish(messages_table([batch_id]), batch_id)
    assert_same_rows(topic.read(), [(1, None, "a"), (1, None, "b")])


def test_kafka_message_ids_preserve_record_order(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/feed")
    assert isinstance(topic, KafkaTopic) and topic.name == "feed"
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one.example:9092")
    positions = [
        (1, 0, 32_767),
        (1, 0, 32_768),
        (1, 0, 2**63 - 1),
        (1, 1, 0),
        (1, 1, 32_767),
        (1, 32_767, 9),
        (2, 0, 0),
    ]
    records = [
        (
            b"k",
            f"é{number}".encode(),
            partition,
            offset,
            datetime.fromtimestamp(epoch_seconds, UTC),
        )
        for number, (epoch_seconds, partition, offset) in enumerate(
            [*positions, (253_402_214_400, 0, 0)]
        )
    ]
    messages = parse_kafka_records(
        table(
            "key binary, value binary, partition int, offset bigint, timestamp timestamp",
            records,
        )
    )
    by_id = dict(collect_rows(messages, "msg_id", "msg_value"))
    assert [by_id[msg_id] for msg_id in sorted(by_id)] == [
        f"é{number}" for number in range(8)
    ]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
