"""The archive: JSON lines stored as plain text files in ``yyyy/MM`` partition directories."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index

from streetgauge import schemas
from streetgauge.sources.files import Folder, resolve_delivery_name
from streetgauge.sources.inputs import create_empty_df

_MONTH_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]"


class Archive:
    """Reads and writes ``(folder, line)`` rows.

    Files may be stored directly in a month's directory or nested under it. Each append adds one subdirectory
    per month with an atomic rename, so readers never see a partially written delivery within a month.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self, since: date = date.min) -> DataFrame:
        """Read lines from the month of ``since`` onward. Raise ``FileNotFoundError`` if the archive is missing."""
        if not self.folder.exists():
            raise FileNotFoundError(f"no archive at {self.folder.path}")
        start_month = f"{since.year:04d}/{since.month:02d}"
        month_paths = [
            self.folder / month
            for month in self.folder.glob(_MONTH_GLOB)
            if month >= start_month
        ]
        if not month_paths:
            return create_empty_df(self.spark, schemas.ARCHIVE_LINES)
        return self._with_folder(
            self.spark.read.text(month_paths, recursiveFileLookup=True)
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the lines of all existing and new files, processing each file once."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._with_folder(
            reader.text(self.folder / _MONTH_GLOB, recursiveFileLookup=True)
        )

    def append(self, lines_df: DataFrame, delivery: str | None = None) -> None:
        """Append lines. Retrying a named delivery is idempotent: months it has already committed are skipped."""
        delivery_dir = f"delivery-{resolve_delivery_name(delivery)}"
        with self._staged(lines_df) as staged_paths:
            for month, staged_path in staged_paths.items():
                if not self.folder.exists(f"{month}/{delivery_dir}"):
                    self.folder.rename(staged_path, f"{month}/{delivery_dir}")

    def replace_months(self, lines_df: DataFrame) -> None:
        """Overwrite the month partitions present in ``lines_df``, leaving other months unchanged.

        Nothing is deleted: a month's previous contents are moved under ``_replaced``, which readers skip. A failure
        between the two renames leaves that month invisible to readers until the job is rerun.
        """
        backup_dir = f"_replaced/{resolve_delivery_name(None)}"
        with self._staged(lines_df) as staged_paths:
            for month, staged_path in staged_paths.items():
                if self.folder.exists(month):
                    self.folder.rename(month, f"{backup_dir}/{month}")
                self.folder.rename(staged_path, month)

    @contextmanager
    def _staged(self, lines_df: DataFrame) -> Iterator[dict[str, str]]:
        """Write the lines to a hidden staging directory and yield a mapping from month to staged path."""
        with self.folder.staging() as staging_dir:
            monthly_df = lines_df.select(
                replace("folder", lit("/"), lit("-")).alias("month"), "line"
            )
            monthly_df.write.mode("append").partitionBy("month").text(
                self.folder / staging_dir
            )
            partition_paths = self.folder.glob(f"{staging_dir}/month=*")
            yield {
                path.rpartition("=")[2].replace("-", "/"): path
                for path in partition_paths
            }

    def _with_folder(self, text_df: DataFrame) -> DataFrame:
        month_path = substring_index(
            "_metadata.file_path", "/", self.folder.uri.rstrip("/").count("/") + 3
        )
        return text_df.select(
            substring_index(month_path, "/", -2).alias("folder"),
            col("value").alias("line"),
        )
