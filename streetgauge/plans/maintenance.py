"""Maintenance jobs: importing existing data into a store or archive, and compacting tables for faster reads."""

from pyspark.sql import SparkSession

from streetgauge import schemas
from streetgauge.sources.archive import Archive
from streetgauge.sources.store import Store


def import_table(spark: SparkSession, source: str, store: str, table: str) -> None:
    """Upsert a Parquet table, or another store's table, into the given store table."""
    tables = Store(spark, store)
    tables[table].upsert(tables.input(table, source), writer="stored")


def import_archive(
    spark: SparkSession, source: str, archive: str, *, delivery: str | None = None
) -> None:
    """Append a Parquet table of ``(folder, line)`` rows to an archive as text files."""
    Archive(spark, archive).append(
        spark.read.schema(schemas.ARCHIVE_LINES).parquet(source), delivery
    )


def compact_table(spark: SparkSession, store: str, table: str) -> list[str]:
    """Compact a table's writes into one. Returns the superseded folders without deleting them."""
    target_table = Store(spark, store)[table]
    target_table.compact()
    return [target_table.folder / name for name in target_table.superseded()]
