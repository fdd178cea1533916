"""Wall-clock time arithmetic.

All timestamps are ``timestamp_ntz``. ``date_format``, ``date_trunc`` and ``unix_timestamp`` are avoided because
they convert through the session time zone, which shifts timestamps that fall in a DST transition.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    format_string,
    hour,
    lit,
    minute,
    substring_index,
    when,
    window,
)

BUCKET_MINUTES = 15
BUCKET_SECONDS = BUCKET_MINUTES * 60
DAY_SECONDS = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def slots_per_day(minutes: int = BUCKET_MINUTES) -> int:
    """Return the number of buckets of the given length in a day."""
    if minutes <= 0 or DAY_SECONDS % (minutes * 60):
        raise ValueError(f"a day does not divide into buckets of {minutes} minutes")
    return DAY_SECONDS // (minutes * 60)


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format. Malformed or invalid values become null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(time.cast("string"), ".", 1)


def time_literal(time: datetime | date) -> Column:
    """Convert a Python datetime or date to a ``timestamp_ntz`` literal."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Convert a Python date of any year to a date literal."""
    return lit(day.isoformat()).cast("date")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch, without time zone conversion."""
    return (time - expr(_EPOCH)).cast("bigint")


def epoch_millis(time: Column) -> Column:
    """Return whole milliseconds since the Unix epoch, without time zone conversion."""
    return ((time - expr(_EPOCH)).cast("decimal(20, 6)") * 1000).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. The inverse of :func:`epoch_seconds`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds."""
    return (end - start).cast("bigint")


def period_start(time: Column, seconds: int = BUCKET_SECONDS) -> Column:
    """Floor a timestamp to a multiple of ``seconds``. Spark allows only one time window per projection."""
    return window(time, f"{seconds} seconds")["start"]


def slot_of(time: Column, minutes: int = BUCKET_MINUTES) -> Column:
    """Return the zero-based index of a timestamp's bucket within its day."""
    return floor((hour(time) * 60 + minute(time)) / minutes).cast("int")


def slot_label(slot: Column, minutes: int | Column = BUCKET_MINUTES) -> Column:
    """Format a slot's start time as ``HH:mm``."""
    return format_string("%02d:%02d", floor(slot * minutes / 60), slot * minutes % 60)
