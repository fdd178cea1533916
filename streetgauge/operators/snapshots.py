"""Convert fetched pages to topic messages, parse messages into markers, and detect marker changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    instr,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    struct,
    substr,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from streetgauge.functions.messages import (
    KEY_SEPARATOR,
    LINE_BREAK,
    VALUE_SEPARATOR,
    unwrap_envelope,
    message_id,
    parse_in_envelope,
)
from streetgauge.functions.times import epoch_millis, format_time, parse_time
from streetgauge.functions.values import evaluate_once
from streetgauge.operators.ordered import with_preceding_aggregate
from streetgauge.rules import RuleBook

ARRIVAL_ORDER = ("msg_id", "pos")
TIME_ORDER = ("requesttime", "msg_id", "pos")
PAGE_ORDER = ("requesttime", "url", "text_rank", "pos")

WHOLE_MESSAGE = -1

_BODY = "struct<markers: array<map<string, string>>>"


def pages_to_messages(pages: DataFrame) -> DataFrame:
    """Build one message per page: key ``url;time`` and single-line value ``time~body`` (null if the fetch failed)."""
    fetch_time = format_time(col("fetched_at"))
    feed_hash = shiftrightunsigned(xxhash64("url"), 49)
    content_hash = shiftrightunsigned(xxhash64("url", "body"), 1)
    return pages.select(
        "url",
        message_id(epoch_millis(col("fetched_at")), feed_hash, content_hash).alias(
            "msg_id"
        ),
        concat("url", lit(KEY_SEPARATOR), fetch_time).alias("msg_key"),
        concat(
            fetch_time, lit(VALUE_SEPARATOR), regexp_replace("body", LINE_BREAK, "")
        ).alias("msg_value"),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate pages, and rank responses from the same feed and second by their text.

    :data:`PAGE_ORDER` sorts by this rank instead of the text, so markers need not carry a copy of their page.
    """
    deduplicated = messages.groupBy("url", "msg_key", "msg_value").agg(
        F.min("msg_id").alias("msg_id")
    )
    key_window = Window.partitionBy("msg_key").orderBy("msg_value")
    return deduplicated.withColumn("text_rank", row_number().over(key_window))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into ``requesttime`` and ``markers``, with a rejection ``reason`` if malformed.

    ``msg_value`` is kept only for malformed messages, so the result is no larger than the input.
    """
    msg_value = col("msg_value")
    separator_pos = instr(msg_value, VALUE_SEPARATOR)
    parsed = (
        messages.withColumn(
            "requesttime", parse_time(substring_index(msg_value, VALUE_SEPARATOR, 1))
        )
        .withColumn(
            "markers",
            evaluate_once(
                parse_in_envelope(substr(msg_value, separator_pos + 1), _BODY)
            ),
        )
        .withColumn("markers", unwrap_envelope(col("markers"))["markers"])
    )
    reason = (
        when(msg_value.isNull() | (separator_pos == 0), "no_separator")
        .when(col("requesttime").isNull(), "bad_time")
        .when(
            col("markers").isNull() | exists("markers", lambda marker: marker.isNull()),
            "bad_json",
        )
    )
    is_valid = col("reason").isNull()
    return parsed.withColumn("reason", reason).withColumns(
        {
            "markers": when(is_valid, col("markers")),
            "msg_value": when(~is_valid, msg_value),
        }
    )


def explode_markers(parsed: DataFrame) -> DataFrame:
    """Explode valid messages into one row per marker, with its ``pos``, main fields and ``payload``.

    ``marker`` holds the full field map. Message metadata columns are passed through.
    """
    marker = col("marker")
    payload = concat_ws("", marker["content"], marker["image"])
    exploded = parsed.select("*", posexplode("markers").alias("pos", "marker"))
    return exploded.drop("markers", "msg_value", "reason").withColumns(
        {
            **{
                name: marker[name]
                for name in ("title", "tags", "latitude", "longitude")
            },
            "payload": payload,
        }
    )


def rejected_messages(parsed: DataFrame, rules: RuleBook) -> DataFrame:
    """Return malformed messages and markers of unknown sensor types, with their rejection reason and raw text."""
    tags = col("marker")["tags"]
    is_malformed = col("reason").isNotNull()
    exploded = parsed.select("*", posexplode_outer("markers").alias("pos", "marker"))
    return exploded.where(
        is_malformed | (col("pos").isNotNull() & ~rules.knows(tags))
    ).select(
        "msg_id",
        coalesce("pos", lit(WHOLE_MESSAGE)).alias("pos"),
        coalesce("reason", lit("unknown_tag")).alias("reason"),
        tags.alias("tags"),
        "msg_key",
        when(is_malformed, col("msg_value"))
        .otherwise(to_json("marker"))
        .alias("raw_text"),
    )


def changed_markers(
    markers: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    last_seen: DataFrame | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Keep each title's first marker and every marker whose payload differs from the previous one.

    For example, A, A, B, A yields A, B, A. Late markers (older than one that precedes them in ``order``) are
    ignored; time order has none. ``last_seen`` is an earlier batch's state from :func:`get_latest_markers`.
    ``partitions`` sets the minimum parallelism of the comparison, in case the session would use fewer tasks.
    """
    if last_seen is not None:
        # State rows have a null position, so they sort first.
        markers = markers.unionByName(last_seen, allowMissingColumns=True)
    with_previous = with_preceding_aggregate(
        markers,
        ["title"],
        order,
        "newest",
        F.max,
        _recency_key(order),
        partitions=partitions,
    )
    previous = col("newest")
    is_changed = (col("requesttime") >= previous["requesttime"]) & (
        col("payload") != previous["payload"]
    )
    return with_previous.where(
        col("pos").isNotNull() & (previous.isNull() | is_changed)
    ).drop("newest")


def get_latest_markers(markers: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return the change detection state after a batch: each title's latest ``requesttime`` and ``payload``."""
    combined = markers.unionByName(last_seen, allowMissingColumns=True)
    latest = combined.groupBy("title").agg(
        F.max(_recency_key(ARRIVAL_ORDER)).alias("newest")
    )
    return latest.select("title", "newest.requesttime", "newest.payload")


def _recency_key(order: Sequence[str]) -> Column:
    """Build a struct sort key whose maximum is the last marker that was not ignored as late."""
    return struct(
        "requesttime", *(name for name in order if name != "requesttime"), "payload"
    )
