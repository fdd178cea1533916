"""Column expressions for text processing. All are subquadratic in the length of the text."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    log2,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from streetgauge.functions.values import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Spark does not recompute it per element in lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row. Unlike :func:`let`, it uses codegen rather than interpretation."""
    return df.withColumn(name, value).withColumn(name, evaluate_once(col(name)))


def constant(value: object, schema: str) -> Column:
    """Convert a nested Python value to a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), schema)


def hash_bucket(num_buckets: Column | int, *keys: Column) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom integer in ``[0, num_buckets)``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    # Splitting on a single literal character avoids a regex match per word.
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def total(numbers: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Uses stride doubling (a Hillis-Steele scan), because appending would copy the array for every element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), ceil(log2(size(values) + 1)))
        return aggregate(
            transform(levels, lambda level: F.pow(2, level).cast("int")),
            values,
            scan_step,
        )

    return let(numbers.cast("array<int>"), scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each is a struct of ``match``, ``start`` and ``end``. Offsets are zero-based code points with an exclusive end.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches,
            prefix_scan(segment_lengths, lambda x, y: x + y),
            lambda match, end: struct(
                match.alias("match"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def between(items: Column, spans: Column) -> Column:
    """Return the slices of an array before, between and after sorted, disjoint ``spans`` (``start``, ``end``)."""

    def slice_gaps(array: Column) -> Column:
        starts = concat(F.array(lit(0)), spans["end"])
        ends = concat(spans["start"], F.array(size(array)))
        return zip_with(
            starts, ends, lambda start, end: F.slice(array, start + 1, end - start)
        )

    return let(items, slice_gaps)
