"""Parquet tables with last-write-wins upserts, implemented as merge-on-read.

Overwriting partitions in place would make every micro-batch rewrite all the days it touches, and a failure
midway could lose them. Instead, each write creates a new folder, and reads take each key from the latest folder
that contains it. A write is committed once a new version lists its folder::

    <table>/write=<delivery>-<attempt>/period=2014-07-18/part-*.parquet
    <table>/_versions/<number>        the folders that make up the table, oldest first
    <table>/_deliveries/<delivery>    the folder of a committed delivery

A slow write is appended to the list when it commits, and compaction replaces exactly the folders that it read.
Resolving a version needs no directory listing, so a long history does not slow the table down.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    find_in_set,
    lit,
    row_number,
    to_date,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from streetgauge.functions.times import date_literal
from streetgauge.operators.joins import null_safe_anti_join
from streetgauge.sources.files import Folder, resolve_delivery_name
from streetgauge.sources.inputs import create_empty_df

_BOOKKEEPING = "writer string, removed boolean"
_UNVERSIONED_WRITE = f"write={'[0-9]' * 10}-{'[0-9]' * 10}-*"
_WRITES_PER_MERGE = 8
# Upper bound on the size of an empty (schema-only) Parquet file.
_BARE_FILE_BYTES = 4096
_MAX_BROADCAST_HASHES = 2_000_000


@dataclass(frozen=True)
class Layout:
    """A table's schema and primary key, which is also its sort order. A table without a key is append-only.

    ``time`` names the column to partition by, and ``period`` sets the granularity: ``day`` or ``month``.
    """

    schema: str
    key: tuple[str, ...] = ()
    time: str | None = None
    period: str = "day"

    def period_of(self, day: Column) -> Column:
        """Return the partition value for a date."""
        return day if self.period == "day" else trunc(day, self.period)


class _Write(NamedTuple):
    """A write folder and its size in bytes, which is 0 if it has no rows."""

    name: str
    size: int


class _Version(NamedTuple):
    """The table's active folders after the folder ``added`` was committed."""

    number: int = 0
    added: str = ""
    writes: tuple[_Write, ...] = ()


# Computes the next version's writes from the active writes and the new write (omitted if it has no rows).
_VersionUpdate = Callable[[tuple[_Write, ...], tuple[_Write, ...]], tuple[_Write, ...]]


def _parse_delivery_name(folder: str) -> str:
    return folder.removeprefix("write=").rpartition("-")[0]


class Table:
    """A versioned Parquet table at a path. A table that has never been written reads as empty.

    Writes accept a ``delivery`` name as an idempotency key and are skipped if it is already committed, which makes
    jobs safe to retry. Keys must be unique within a write, and an empty write adds no data folder.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self._seen = _Version()

    def read(self, with_writer: bool = False) -> DataFrame:
        """Read the current snapshot, optionally with the ``writer`` column. Later writes are not visible."""
        return self._current(lit(True)).select(
            *self.schema.names, *(["writer"] if with_writer else [])
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days, using partition pruning."""
        df = self._current(
            col("period").isin(*(self.layout.period_of(lit(day)) for day in days))
        )
        return df.where(to_date(self.layout.time).isin(*days)).select(
            *self.schema.names
        )

    def read_between(self, first: date, last: date) -> DataFrame:
        """Read the rows in an inclusive date range, using partition pruning."""
        start_date = date_literal(first)
        end_date = date_literal(last)
        df = self._current(
            col("period").between(self.layout.period_of(start_date), end_date)
        )
        return df.where(to_date(self.layout.time).between(start_date, end_date)).select(
            *self.schema.names
        )

    def read_around(self, df: DataFrame, join_keys: Sequence[str] = ()) -> DataFrame:
        """Read the stored rows for the dates in ``df``. Distinct dates are few enough to collect to the driver.

        If ``df`` is small, stored rows with no match on ``join_keys`` are filtered out (barring hash collisions),
        so that joining a small batch does not shuffle whole days.
        """
        if not self._live():
            return self.read()
        counts_by_day = dict(df.groupBy(to_date(self.layout.time)).count().collect())
        stored_df = self.read_days(counts_by_day)
        if not join_keys or sum(counts_by_day.values()) > _MAX_BROADCAST_HASHES:
            return stored_df
        return _filter_by_key_hashes(
            stored_df, broadcast(_hash_keys(df, join_keys)), join_keys
        )

    def read_keys(self, df: DataFrame) -> DataFrame:
        """Read the stored rows whose keys appear in ``df``, plus rare false positives from hash collisions.

        A small key set is broadcast to avoid shuffling the table.
        """
        if not self._live():
            return self.read()
        hashes_df = _hash_keys(df, self.layout.key).distinct()
        is_small = hashes_df.count() <= _MAX_BROADCAST_HASHES
        return _filter_by_key_hashes(
            self.read(),
            broadcast(hashes_df) if is_small else hashes_df,
            self.layout.key,
        )

    def read_delivery(self, delivery: str) -> DataFrame:
        """Read the rows written by one delivery."""
        folder = self._folder_of(delivery)
        return (
            self._scan([folder] if folder else [], lit(True))
            .where(~col("removed"))
            .select(*self.schema.names)
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest().number > 0

    def has(self, delivery: str | None) -> bool:
        """Return whether the delivery has been committed."""
        return delivery is not None and self._folder_of(delivery) is not None

    def upsert(
        self,
        df: DataFrame,
        delivery: str | None = None,
        *,
        writer: str = "batch",
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert rows by key. Keys in ``replacing`` that are absent from ``df`` are deleted in the same commit."""
        if self.has(delivery):
            return
        changes_df = self._stamped(df, writer, removed=False)
        if replacing is not None:
            deleted_df = null_safe_anti_join(replacing, df, self.layout.key)
            changes_df = changes_df.unionByName(
                self._stamped(deleted_df, writer, removed=True)
            )
        self._save(changes_df, delivery, lambda active, new: active + new)

    def upsert_columns(self, df: DataFrame, delivery: str | None = None) -> None:
        """Upsert only the columns in ``df``. Other columns keep their values, or are null in inserted rows."""
        preserved_columns = [
            name for name in self.schema.names if name not in df.columns
        ]
        stored_df = self.read().select(*self.layout.key, *preserved_columns)
        self.upsert(df.join(stored_df, list(self.layout.key), "left"), delivery)

    def replace_all(
        self, df: DataFrame, delivery: str | None = None, *, writer: str = "batch"
    ) -> None:
        """Overwrite the table with ``df``."""
        if not self.has(delivery):
            self._save(
                self._stamped(df, writer, removed=False),
                delivery,
                lambda active, new: new,
            )

    def compact(self) -> None:
        """Compact all folders into one, so that reads are a plain scan. Safe to run with concurrent writers."""
        if len(active_writes := self._live()) > 1:
            self._merge(active_writes, 0)

    def merge_recent(self) -> None:
        """Compact the latest folders once enough accumulate, to keep reads fast under streaming writes.

        Compaction starts at a folder only if the newer ones combined are at least as large. Both the folder count
        and the write amplification therefore grow logarithmically with table size.
        """
        active_writes = self._live()
        for first in range(len(active_writes) - _WRITES_PER_MERGE + 1):
            if active_writes[first].size <= sum(
                write.size for write in active_writes[first + 1 :]
            ):
                self._merge(active_writes, first)
                return

    def superseded(self) -> list[str]:
        """List the committed folders that are no longer active, for a retention policy to expire."""
        committed = {
            name
            for name in self.folder.glob("write=*")
            if self._folder_of(_parse_delivery_name(name)) == name
        }
        return sorted(committed - {write.name for write in self._live()})

    def discard_superseded(self) -> None:
        """Delete the superseded folders written by this instance. Only safe if the table has no other readers."""
        for name in self.folder.claimed - {write.name for write in self._live()}:
            self.folder.discard(name)

    def _latest(self) -> _Version:
        """Find the latest version by exponential search, which relies on consecutive version numbers."""

        def is_missing(offset: int) -> bool:
            return not self.folder.exists(f"_versions/{self._seen.number + offset}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if num_new_versions := bisect.bisect_left(
            range(1, upper_bound), True, key=is_missing
        ):
            number = self._seen.number + num_new_versions
            added, writes = json.loads(self.folder.read_note(f"_versions/{number}"))
            self._seen = _Version(
                number, added, tuple(_Write(*write) for write in writes)
            )
        elif not self._seen.number and self.folder.glob(_UNVERSIONED_WRITE):
            raise ValueError(
                f"{self.folder.path} was written by version 0.1; export it with that and import it again"
            )
        return self._seen

    def _live(self) -> tuple[_Write, ...]:
        return self._latest().writes

    def _folder_of(self, delivery: str) -> str | None:
        latest_folder = self._latest().added
        marker_path = f"_deliveries/{resolve_delivery_name(delivery)}"
        if _parse_delivery_name(latest_folder) == delivery:
            return latest_folder
        return (
            self.folder.read_note(marker_path)
            if self.folder.exists(marker_path)
            else None
        )

    def _merge(self, active_writes: tuple[_Write, ...], first: int) -> None:
        """Compact the folders from index ``first`` on, unless a concurrent job replaces any before the commit."""
        to_compact = active_writes[first:]

        def replace_compacted(
            current: tuple[_Write, ...], new: tuple[_Write, ...]
        ) -> tuple[_Write, ...]:
            if not set(to_compact) <= set(current):
                return current
            return (
                current[: current.index(to_compact[0])]
                + new
                + current[current.index(to_compact[-1]) + 1 :]
            )

        df = self._newest(to_compact, lit(True))
        self._save(df if first else df.where(~col("removed")), None, replace_compacted)

    def _current(self, partitions: Column) -> DataFrame:
        return self._newest(self._live(), partitions).where(~col("removed"))

    def _newest(self, writes: Sequence[_Write], partitions: Column) -> DataFrame:
        names = [write.name for write in writes]
        if len(names) <= 1 or not self.layout.key:
            return self._scan(names, partitions).drop("write")
        # The oldest folder is usually by far the largest, so use an anti join to avoid shuffling it.
        base_df = self._scan(names[:1], partitions)
        updates_df = self._scan(names[1:], partitions)
        unchanged_df = null_safe_anti_join(base_df, updates_df, self.layout.key)
        if len(names) > 2:
            write_order = find_in_set(
                concat(lit("write="), "write"), lit(",".join(names))
            )
            recency_rank = row_number().over(
                Window.partitionBy(*self.layout.key).orderBy(write_order.desc())
            )
            updates_df = (
                updates_df.withColumn("age", recency_rank)
                .where(col("age") == 1)
                .drop("age")
            )
        return unchanged_df.unionByName(updates_df).drop("write")

    def _scan(self, names: Sequence[str], partitions: Column) -> DataFrame:
        schema = f"{self.layout.schema}, {_BOOKKEEPING}, write string, period date"
        if not names:
            return create_empty_df(self.spark, schema).drop("period")
        paths = [self.folder / name for name in names]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.where(partitions).drop("period")

    def _stamped(self, df: DataFrame, writer: str, removed: bool) -> DataFrame:
        typed_columns = [
            col(field.name).cast(field.dataType.simpleString()) for field in self.schema
        ]
        return df.select(
            *typed_columns, lit(writer).alias("writer"), lit(removed).alias("removed")
        )

    def _save(
        self, df: DataFrame, delivery: str | None, change: _VersionUpdate
    ) -> None:
        name = f"write={resolve_delivery_name(delivery)}-{uuid.uuid4().hex[:12]}"
        partition_columns = ["period"] if self.layout.time else []
        if self.layout.time:
            # Range partitioning spreads a skewed day over many tasks and enables statistics-based file skipping.
            sort_columns = ["period", *(self.layout.key or self.schema.names[:1])]
            df = df.withColumn(
                "period", self.layout.period_of(to_date(self.layout.time))
            )
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        elif self.layout.key:
            df = df.sortWithinPartitions(*self.layout.key)
        df.write.parquet(
            self.folder.claim(name), mode="append", partitionBy=partition_columns
        )
        size = self.folder.size(name)
        if 0 < size <= _BARE_FILE_BYTES and self._scan([name], lit(True)).isEmpty():
            size = 0
        if not self._commit(_Write(name, size), change):
            self.folder.discard(name)

    def _commit(self, write: _Write, change: _VersionUpdate) -> bool:
        """Commit the next version, retrying on conflict. Return False for a no-op or a duplicate delivery."""
        while True:
            version = self._latest()
            writes = change(version.writes, (write,) if write.size else ())
            if version.number and (
                writes == version.writes or self.has(_parse_delivery_name(write.name))
            ):
                return False
            if version.added:
                self.folder.write_note(
                    f"_deliveries/{_parse_delivery_name(version.added)}", version.added
                )
            if self.folder.write_note(
                f"_versions/{version.number + 1}", json.dumps([write.name, writes])
            ):
                return True


def read_table(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read an input that is either a :class:`Table` or plain Parquet with the same schema."""
    table = Table(spark, path, layout)
    is_table = table.exists() or table.folder.glob("write=*")
    return table.read() if is_table else spark.read.schema(layout.schema).parquet(path)


def _hash_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*columns).alias("wanted"))


def _filter_by_key_hashes(
    stored_df: DataFrame, hashes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return stored_df.join(hashes_df, xxhash64(*columns) == col("wanted"), "left_semi")
