"""Spark session setup and execution helpers, including the shared directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

TEXT_BYTES_PER_PARTITION = 32 * 2**20

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch generates more classes than the default cache size of 100, forcing them all to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Optimise skewed joins even if that adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Otherwise a small cached batch keeps all its shuffle partitions and writes one file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming state grows with the number of sensors, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    name: str = "streetgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. None of them affect query results."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="streetgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/streetgauge-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for a ``with`` block that writes multiple outputs. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent writes concurrently to use cores that would otherwise be idle.

    Wait for all steps to finish, then raise the first exception, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame, text: str) -> int:
    """Estimate a partition count from the total bytes in column ``text``; compressed file size is a poor proxy."""
    total_bytes = df.select(F.sum(octet_length(text))).first()[0]
    return math.ceil((total_bytes or 1) / TEXT_BYTES_PER_PARTITION)


def spread(df: DataFrame, partitions: int = 1) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits or needs multiple ``partitions``.

    Feed text compresses about 30x, so even one small file can hold a lot of JSON to parse, and a full split expands
    to gigabytes. Jobs that retain the parsed rows should therefore pass the result of :func:`estimate_partition_count`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if partitions > 1:
        # Use hash partitioning, because round-robin partitioning would sort each split first.
        return df.repartition(max(num_cores, partitions), *df.columns)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
