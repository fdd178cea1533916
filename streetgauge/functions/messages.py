"""The wire format of the feed: ``url;time`` keys, ``time~JSON`` values and strict JSON parsing."""

import secrets
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    map_keys,
    raise_error,
    size,
    when,
)

KEY_SEPARATOR = ";"
VALUE_SEPARATOR = "~"
LINE_BREAK = "[\r\n\u0085\u2028\u2029]"

_IDS_PER_MILLISECOND = 2**78
# A random JSON key, so that the input cannot forge it.
_ENVELOPE_SENTINEL = f"seal{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def message_id(millis: Column, partition: Column, offset: Column) -> Column:
    """Build a 38-digit id that sorts by time, then ``partition`` (below 2**15), then ``offset`` (non-negative)."""
    is_valid = partition.between(0, _IDS_PER_MILLISECOND // 2**63 - 1)
    validated_partition = when(is_valid, partition).otherwise(
        raise_error("a topic may have at most 32,768 partitions")
    )
    return (
        millis * lit(Decimal(_IDS_PER_MILLISECOND))
        + validated_partition * lit(Decimal(2**63))
        + offset
    )


def parse_in_envelope(text: Column, data_type: str) -> Column:
    """Strictly parse a single JSON object of the given type. Use :func:`unwrap_envelope` to extract the result.

    ``from_json`` ignores anything after the first value, so two concatenated records would parse as one. Wrapping
    the input in an envelope forces the parser to consume all of it to reach the sentinel key. Input that closes
    the envelope early cannot forge the sentinel, and injected keys are detected because it is parsed as a map.
    """
    envelope = concat(
        lit(f'{{"{_ENVELOPE_SENTINEL}":{{"items":['),
        text,
        lit(f',null],"{_ENVELOPE_SENTINEL}":null}}}}'),
    )
    return from_json(
        envelope,
        f"{_ENVELOPE_SENTINEL} map<string, array<{data_type}>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_envelope(envelope: Column) -> Column:
    """Return the object in a parsed envelope, or null unless the input was exactly one object of the expected type."""
    entries = envelope[_ENVELOPE_SENTINEL]
    is_well_formed = envelope["damaged"].isNull() & (
        map_keys(entries) == lit(["items", _ENVELOPE_SENTINEL])
    )
    return when(is_well_formed & (size(entries["items"]) == 2), entries["items"][0])
