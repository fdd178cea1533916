"""General-purpose column expressions."""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, pmod, size, when, xxhash64


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def zero_if_tiny(value: Column, tolerance: float = 1e-6) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to suppress floating-point error."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def uniform(*key_cols: Column) -> Column:
    """Hash ``key_cols`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (pmod(xxhash64(*key_cols), lit(2**48)) + 0.5) / 2**48


def poisson(uniform_sample: Column, mean: float) -> Column:
    """Convert a :func:`uniform` sample to a Poisson-distributed count by inverse transform sampling."""
    pmf = [
        math.exp(-mean) * mean**count / math.factorial(count)
        for count in range(math.ceil(20 + 3 * mean))
    ]
    cdf = lit(list(itertools.accumulate(pmf)))
    return size(F.filter(cdf, lambda threshold: threshold < uniform_sample))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row, however often it is referenced later.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would parse the same
    JSON once per predicate. Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return explode(array(expr))
