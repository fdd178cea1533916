"""Vector operations on daily curves, stored as arrays with one double per time slot."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)


def total(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def level(curve: Column) -> Column:
    """Return the mean of a curve."""
    return total(curve) / size(curve)


def squared_distance(curve: Column, other: Column) -> Column:
    """Return the squared Euclidean distance, ignoring slots where either curve is null."""
    return total(
        zip_with(curve, other, lambda a, b: coalesce((a - b) * (a - b), lit(0.0)))
    )


def distance(curve: Column, other: Column) -> Column:
    """Return the Euclidean distance, ignoring slots where either curve is null."""
    return sqrt(squared_distance(curve, other))


def collect_curve(slot_col: str = "slot", value_col: str = "value") -> Column:
    """Aggregate a group with one row per slot into an array of values ordered by slot."""
    return sort_array(collect_list(struct(slot_col, value_col)))[value_col]
