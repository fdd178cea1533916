"""Skew-tolerant window operations for keys that may have too many rows for one task.

A window partitioned by sensor sends all of a sensor's rows to one task, and one sensor may account for a
third of the table. These operators range-partition each key's rows into consecutive *slices*. The window
runs within each slice, and state from preceding slices is computed from one summary row per slice.

``order_by`` must break ties between any two rows of a key whose relative order matters.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lag,
    last,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from streetgauge.functions.values import evaluate_once
from streetgauge.session import get_shuffle_partitions

MAX_SLICES = 2**15
_SLICES_PER_PARTITION = 8

# Builds an expression from two adjacent rows.
PairFunction = Callable[[Column, Column], Column]


def so_far(window: WindowSpec) -> WindowSpec:
    """Apply a cumulative frame (unbounded preceding to current row) to an ordered window."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Column | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Add a ``slice`` ID and an ``is_cut`` flag, which is false only if all of a key's rows are in one slice.

    ``slices`` may be any expression that is non-decreasing over each key's ordered rows. If omitted, a bounded
    number of rows are sampled by hash as slice boundaries, so keys are split in proportion to their row count
    and small keys stay whole. The boundaries are embedded as literals, so task retries produce the same slices.
    Their number scales with the session's shuffle partition count or ``partitions``, whichever is larger.
    """
    if slices is not None:
        return df.withColumns({"slice": slices, "is_cut": lit(True)})
    sort_cols = ["history", *order_by]
    df = df.withColumn("history", xxhash64(lit(0), *keys))
    target_slices = max(get_shuffle_partitions(df), partitions) * _SLICES_PER_PARTITION
    boundaries = _sample_slice_boundaries(
        df, sort_cols, min(target_slices, MAX_SLICES) - 1
    )
    split_key_hashes = ", ".join(
        map(str, sorted({boundary.history for boundary in boundaries}))
    )
    is_cut = expr(f"history IN ({split_key_hashes or 'NULL'})")

    # Binary search unrolled into one projection per level: a loop in a lambda would be interpreted, not compiled.
    df = df.withColumns(
        {"sort_key": struct(*sort_cols), "slice": lit(0), "is_cut": is_cut}
    )
    level_type = ArrayType(df.schema["sort_key"].dataType)
    child_index = expr("2 * slice + if(get(cuts, slice) <= sort_key, 1, 0)")
    for height in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(
            boundary.json for boundary in boundaries[2**height - 1 :: 2 ** (height + 1)]
        )
        df = df.withColumn(
            "cuts", from_json(lit(f"[{level_json}]"), level_type)
        ).withColumn("slice", child_index)
    return df.drop("history", "cuts", "sort_key").withColumn(
        "slice", evaluate_once(col("slice"))
    )


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    slices: Column | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Add ``output_col`` as ``agg_func(value)`` over the key's preceding rows, or null for its first row.

    ``agg_func`` must give the same result when applied to partial aggregates, as ``F.max``, ``F.min`` and
    ``F.sum`` do. ``df`` is shuffled once but read up to three times, so cache it if it is expensive to compute.
    The shuffle uses the session's shuffle partition count or ``partitions``, whichever is larger.
    """
    data_rows = with_slice(df, keys, order_by, slices, partitions).withColumns(
        {"is_own": lit(True), output_col: value}
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(output_col).over(window)

    # Prepend a carryover row to each slice, holding the aggregate of all preceding slices. This window
    # processes one row per slice, so it stays small even without partition keys.
    summaries = (
        data_rows.where("is_cut")
        .groupBy(*keys, "slice")
        .agg(agg_func(output_col).alias(output_col))
    )
    carryover_rows = summaries.withColumns(
        {output_col: aggregate_preceding(keys, ["slice"]), "is_own": lit(False)}
    )
    combined = data_rows.unionByName(
        carryover_rows.where(col(output_col).isNotNull()), allowMissingColumns=True
    )
    if partitions > get_shuffle_partitions(df):
        combined = combined.repartition(partitions, *keys, "slice")
    aggregated = combined.withColumn(
        output_col, aggregate_preceding([*keys, "slice"], ["is_own", *order_by])
    )
    return aggregated.where("is_own").drop("slice", "is_cut", "is_own")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    slices: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    counted = with_preceding_aggregate(
        df, keys, order_by, output_col, F.sum, lit(1).cast("bigint"), slices
    )
    return counted.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues: PairFunction,
    step: PairFunction | None = None,
    keep: Column | None = None,
    slices: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's rows where ``continues(prev, curr)`` holds (gaps and islands).

    The result has the keys, ``first`` and ``last`` (the run's boundary rows, as structs of the non-key columns),
    ``n`` (its row count), ``steps`` (the sum of ``step`` over its adjacent rows) and ``following`` (the row after
    the run). ``keep`` filters the result, and drops most unwanted runs before the second shuffle.
    """
    step = step or (lambda prev, curr: lit(0))
    keep = lit(True) if keep is None else keep
    row = struct(*(name for name in df.columns if name not in keys))
    run_cols = {
        "first": row,
        "last": row,
        "n": lit(1),
        "steps": lit(0),
        "following": lit(None),
    }
    single_row_runs = with_slice(df, keys, order_by, slices).withColumns(run_cols)
    partial_runs = _merge_adjacent_runs(
        single_row_runs, [*keys, "slice"], order_by, continues, step
    )

    # Only a slice's first and last runs can cross a slice boundary, so only those are grouped across slices.
    is_inner = ~col("opens") & col("following").isNotNull()
    partial_runs = partial_runs.where(~is_inner | keep).withColumn(
        "inner_slice", when(is_inner, col("slice"))
    )
    merged_runs = _merge_adjacent_runs(
        partial_runs,
        [*keys, "inner_slice"],
        order_by,
        lambda prev, curr: col("opens") & continues(prev, curr),
        step,
    )
    return merged_runs.where(keep).select(*keys, *run_cols)


def _sample_slice_boundaries(
    df: DataFrame, sort_cols: Sequence[str], count: int
) -> list[Row]:
    """Sample up to ``count`` sorted rows in one pass, taking the row with the smallest hash in each hash bucket."""
    row_hash = xxhash64(*sort_cols)
    sampled = df.groupBy(pmod(row_hash, lit(count))).agg(
        *(min_by(name, row_hash).alias(name) for name in sort_cols)
    )
    return (
        sampled.orderBy(*sort_cols)
        .limit(count)
        .select("history", to_json(struct(*sort_cols)).alias("json"))
        .collect()
    )


def _merge_adjacent_runs(
    runs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    can_merge: PairFunction,
    step: PairFunction,
) -> DataFrame:
    """Merge each key's adjacent runs where ``can_merge`` holds. ``opens`` flags the key's first merged run."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    prev_last = col("before")
    first = col("first")
    is_continuation = col("joined")
    # Keep the cumulative totals at the end of each merged run; their differences give the per-run totals.
    cumulative_totals = {
        "n": F.sum("n").over(so_far(window)),
        "steps": F.sum(
            col("steps") + when(is_continuation, step(prev_last, first)).otherwise(0)
        ).over(so_far(window)),
    }
    run_ends = (
        runs.withColumn("before", lag("last").over(window))
        .withColumn("joined", prev_last.isNotNull() & can_merge(prev_last, first))
        .select(
            *keys,
            *order_by,
            last(when(~is_continuation, first), ignorenulls=True)
            .over(so_far(window))
            .alias("first"),
            "last",
            *(total.alias(name) for name, total in cumulative_totals.items()),
            coalesce("following", lead(first).over(window)).alias("following"),
            lead(is_continuation, default=False).over(window).alias("goes_on"),
        )
        .where(~col("goes_on"))
    )
    run_totals = {
        name: col(name) - lag(name, default=0).over(window)
        for name in cumulative_totals
    }
    return run_ends.withColumns(
        {**run_totals, "opens": row_number().over(window) == 1}
    ).drop("goes_on")
