"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from streetgauge.session import checkpoint, get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
TILE_ROWS = 1_000
TILE_PART_COLUMNS = ("left_part", "right_part")


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Check whether ``df`` is small enough to broadcast by measuring its total size as JSON."""
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if it is small enough; otherwise it is shuffled.

    Spark does this check automatically for file-based tables. However, it overestimates the size of an
    aggregate over a large table, and would shuffle the other side before the actual size is known.
    """
    checkpointed = checkpoint(df)
    return (
        broadcast(checkpointed) if fits_broadcast(checkpointed, limit) else checkpointed
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose join key is not in ``right``, treating nulls as equal."""
    right_keys = right.select(*(col(name).alias(f"other_{name}") for name in on))
    return left.join(
        right_keys,
        [col(name).eqNullSafe(col(f"other_{name}")) for name in on],
        "left_anti",
    )


def find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile: int = TILE_ROWS
) -> DataFrame:
    """Return the join keys with more than ``tile ** 2`` matches, and the number of salt buckets for each side."""
    all_keys = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    counts = all_keys.groupBy(*on).agg(
        (count_if("is_left") / tile).alias("left"),
        (count_if(~col("is_left")) / tile).alias("right"),
    )
    skewed_keys = counts.where(col("left") * col("right") > 1)
    return skewed_keys.select(
        *on, ceil("left").alias("left_parts"), ceil("right").alias("right_parts")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting each skewed key into tiles of about ``tile`` rows per side.

    Adaptive query execution detects skew by input bytes, so it misses keys where few input rows produce
    millions of matches. Both inputs are read twice and must be deterministic.
    """
    return _salted_join(left, right, on, find_skewed_keys(left, right, on, tile)).drop(
        *TILE_PART_COLUMNS
    )


def striped_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile: int = TILE_ROWS
) -> DataFrame:
    """Join like :func:`tiled_join`, but salt only the right side and replicate the left to each salt bucket.

    All matches for a right row are produced in one task, so grouping them by ``on``, the added
    ``TILE_PART_COLUMNS`` and that row needs no shuffle.
    """
    skewed_keys = find_skewed_keys(left, right, on, tile).withColumn(
        "left_parts", lit(1).cast("bigint")
    )
    return _salted_join(left, right, on, skewed_keys)


def _salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    skewed_keys = checkpoint(skewed_keys)
    if skewed_keys.isEmpty():
        return (
            left.repartition(*on)
            .join(right.repartition(*on), list(on))
            .withColumns(dict.fromkeys(TILE_PART_COLUMNS, lit(0)))
        )
    if fits_broadcast(skewed_keys):
        skewed_keys = broadcast(skewed_keys)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_salt_counts = df.join(skewed_keys, list(on), "left").fillna(
            1, ["left_parts", "right_parts"]
        )
        salted = with_salt_counts.select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{side}_parts")).alias(f"{side}_part"),
            explode(sequence(lit(0), col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
        )
        # An explicit partition count stops Spark from coalescing tiles that are small in bytes.
        return salted.repartition(get_shuffle_partitions(df), *on, *TILE_PART_COLUMNS)

    return add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), [*on, *TILE_PART_COLUMNS]
    )
