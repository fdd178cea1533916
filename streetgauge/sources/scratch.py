"""Intermediate tables materialised in the shared directory, where they survive executor loss.

Unlike checkpoints, these tables are compressed and columnar. Spark also knows their actual size, so it
only broadcasts the small ones.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streetgauge.session import new_workspace_path
from streetgauge.sources.files import temporary_workspace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Writer = Callable[[DataFrame], DataFrame]


def written(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as a new Parquet table and read it back. Its shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    path = path or new_workspace_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Writer]:
    """Yield a function like :func:`written` whose tables are deleted on exit."""
    table_ids = itertools.count()
    with temporary_workspace(spark) as work_dir:
        yield lambda df: written(df, f"{work_dir}/{next(table_ids)}")
