"""Shared utilities for streaming jobs.

A job stores its Spark checkpoint and any state tables under its ``progress`` location. ``every`` is the trigger
interval in seconds; with ``every=None`` the job processes all available data and stops. ``batch_size`` limits
the files or Kafka messages per micro-batch; when it is set, ids must increase from each file to the next.

Spark retries the last batch after a failure. Each batch therefore has a delivery name, which every table,
archive and folder topic uses as an idempotency key.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streetgauge.sources.tables import Layout, Table

POLL_INTERVAL_SECONDS = 15.0

BatchHandler = Callable[[DataFrame, str], None]


def start(
    stream_df: DataFrame,
    progress: str,
    process_batch: BatchHandler,
    every: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its delivery name to ``process_batch``."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so batches from a new checkpoint are never mistaken for retries.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}.{batch_id}")

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{progress}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )


def parse_batch_number(delivery: str) -> int:
    """Extract the zero-based batch id from a delivery name."""
    return int(delivery.rpartition(".")[2])


class Streams:
    """A multi-query job: one producer query, and consumer queries that read its output independently."""

    def __init__(
        self,
        producer: StreamingQuery,
        *consumer_factories: Callable[[], StreamingQuery],
        drain: bool,
    ):
        """Start the consumers. With ``drain``, first wait for the producer to finish publishing."""
        self.queries = [producer]
        with ExitStack() as on_failure:
            on_failure.callback(self.stop)
            if drain:
                producer.awaitTermination()
            for start_consumer in consumer_factories:
                self.queries.append(start_consumer())
            on_failure.pop_all()

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop every query."""
        for query in self.queries:
            query.stop()


def open_state_table(
    spark: SparkSession, progress: str, name: str, layout: Layout
) -> Table:
    """Open a state table that is private to this job.

    Jobs whose state depends on the order of a sensor's rows use this instead of a per-key stateful function,
    which would cause skew by sending all rows of a high-volume sensor through one task.
    """
    return Table(spark, f"{progress}/state/{name}", layout)


def upsert_batch(
    table: Table,
    df: DataFrame,
    delivery: str | None,
    replacing: DataFrame | None = None,
) -> None:
    """Upsert a micro-batch, then compact recent folders as needed to limit merge-on-read overhead."""
    table.upsert(df, delivery, writer="live", replacing=replacing)
    table.merge_recent()


def update_state(table: Table, df: DataFrame, delivery: str) -> None:
    """Upsert rows into a state table. Superseded folders are deleted one batch later, when no retry can need them."""
    table.discard_superseded()
    upsert_batch(table, df, delivery)
