"""Data quality reports on feed polling and extraction rule coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    left,
    length,
    lit,
    substring_index,
    to_date,
    try_divide,
    when,
)

from streetgauge.functions.fields import TEXT, parse_field_value, extract_labels
from streetgauge.functions.messages import KEY_SEPARATOR
from streetgauge.functions.times import parse_time, seconds_between
from streetgauge.functions.values import is_finite
from streetgauge.operators.extraction import apply_rules
from streetgauge.operators.ordered import with_preceding_aggregate
from streetgauge.operators.snapshots import changed_markers, parse_messages
from streetgauge.rules import RuleBook
from streetgauge.session import checkpoint


def rule_coverage(markers: DataFrame, rules: RuleBook) -> DataFrame:
    """Count, per rule, the ``markers`` of its sensor type and how many were ``matched`` and ``parsed``."""
    raw_text = col("raw_text")
    kind = col("rule.kind")
    rule_results = apply_rules(markers, rules).select(
        col("tags").alias("tag"), "rule", "raw_text", "pos"
    )
    # Add a placeholder row per rule so that unused rules still appear in the report.
    rules_by_tag = markers.sparkSession.range(1).select(
        explode(rules.by_tag()).alias("tag", "rules")
    )
    all_rules = rules_by_tag.select("tag", explode("rules").alias("rule"))
    counts = (
        rule_results.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("tag", "rule.field", "rule.kind")
        .agg(
            count("pos").alias("markers"),
            count(raw_text).alias("matched"),
            count_if(is_finite(parse_field_value(raw_text, kind))).alias("parsed"),
        )
    )
    return counts.withColumn("parsed", when(col("kind") != TEXT, col("parsed"))).drop(
        "kind"
    )


def find_unmatched_labels(markers: DataFrame, extraction_rules: DataFrame) -> DataFrame:
    """Return the labels that have no rule for their sensor type, with counts and first and last seen times."""
    observed_labels = markers.where(col("tags").isNotNull()).select(
        "tags",
        "title",
        "requesttime",
        explode(extract_labels(col("marker")["content"])).alias("label"),
    )
    rule_labels = extraction_rules.select(
        col("tag").alias("tags"), btrim("label", lit(">: ")).alias("label")
    )
    return (
        observed_labels.join(rule_labels, ["tags", "label"], "left_anti")
        .groupBy("tags", "label")
        .agg(
            count("*").alias("markers"),
            count_distinct("title").alias("sensors"),
            F.min("requesttime").alias("first_seen"),
            F.max("requesttime").alias("last_seen"),
        )
    )


def poll_health(messages: DataFrame) -> DataFrame:
    """Report total, malformed and late messages, distinct polls and the longest polling gap per feed and day."""
    key = col("msg_key")
    timestamp_text = substring_index(key, KEY_SEPARATOR, -1)
    keyed_messages = messages.where(key.contains(KEY_SEPARATOR)).withColumns(
        {
            "url": left(key, length(key) - length(timestamp_text) - 1),
            "polled": parse_time(timestamp_text),
        }
    )
    parsed = parse_messages(keyed_messages.where(col("polled").isNotNull()))
    arrivals = checkpoint(parsed.select("msg_id", "url", "polled", "reason"))

    polls = (
        with_preceding_aggregate(
            arrivals, ["url"], ["msg_id"], "newest", F.max, col("polled")
        )
        .groupBy("url", to_date("polled").alias("day"), "polled")
        .agg(
            count("*").alias("messages"),
            count("reason").alias("malformed"),
            count_if(col("polled") < col("newest")).alias("late"),
        )
    )
    # Window partitions are bounded: a day has at most 86,400 distinct poll times.
    previous_poll = lag("polled").over(
        Window.partitionBy("url", "day").orderBy("polled")
    )
    return (
        polls.withColumn("gap", seconds_between(previous_poll, col("polled")))
        .groupBy("url", "day")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("polls"),
            F.sum("malformed").alias("malformed"),
            F.sum("late").alias("late"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )


def change_rates(markers: DataFrame) -> DataFrame:
    """Report each sensor's poll count, change count and mean seconds between changes.

    A feed whose sensors change far less often than it is polled can use a longer polling interval.
    """
    change_events = changed_markers(markers).select(
        "title", col("requesttime").alias("changed_at")
    )
    change_count = count("changed_at") - 1
    return (
        markers.select("title", "pos")
        .unionByName(change_events, allowMissingColumns=True)
        .groupBy("title")
        .agg(
            count("pos").alias("polled"),
            change_count.alias("changes"),
            try_divide(
                seconds_between(F.min("changed_at"), F.max("changed_at")), change_count
            ).alias("mean_seconds"),
        )
    )


def count_late_readings(readings: DataFrame) -> DataFrame:
    """Count the readings that arrived more than 1, 15 and 30 minutes late, per measure and day.

    Lateness is measured against the maximum event time of all previously received readings.
    """
    arrivals = readings.select("reading_id", "measure", "ts")
    with_max_ts = with_preceding_aggregate(
        arrivals, [], ["reading_id"], "newest", F.max, col("ts")
    )
    lateness = col("late")
    return (
        with_max_ts.withColumn(
            "late", greatest(seconds_between(col("ts"), col("newest")), lit(0))
        )
        .groupBy("measure", to_date("ts").alias("day"))
        .agg(
            count("*").alias("n"),
            count_if(lateness > 60).alias("over_1_minute"),
            count_if(lateness > 900).alias("over_15_minutes"),
            count_if(lateness > 1800).alias("over_30_minutes"),
            F.max(lateness).alias("max_lateness"),
        )
    )
