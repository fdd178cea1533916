"""Replay a stored table through a streaming job, to backfill history or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from streetgauge.streaming.runner import Streams


def replay(
    df: DataFrame,
    arrival_order: Column,
    send: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery | Streams],
    num_batches: int = 2,
) -> None:
    """``send`` the rows in batches of increasing ``arrival_order``, and ``start`` the job to process each one.

    The job is stopped and resumed between batches. ``arrival_order`` must be numeric and non-null.
    """
    boundaries = []
    if num_batches > 1:
        quantiles = [index / num_batches for index in range(1, num_batches)]
        boundaries = (
            df.select(percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
        )
    for lower_bound, upper_bound in zip(
        [None, *boundaries], [*boundaries, None], strict=True
    ):
        remaining_df = (
            df if lower_bound is None else df.where(arrival_order > lower_bound)
        )
        send(
            remaining_df
            if upper_bound is None
            else remaining_df.where(arrival_order <= upper_bound)
        )
        start().awaitTermination()
