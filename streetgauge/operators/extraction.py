"""Apply extraction rules to markers of all sensor types in a single pass, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_union,
    coalesce,
    col,
    create_map,
    explode,
    get,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    sort_array,
    transform,
    when,
)

from streetgauge.functions.fields import extract_text, parse_field_value
from streetgauge.functions.messages import LINE_BREAK
from streetgauge.functions.times import format_time
from streetgauge.functions.values import is_finite, evaluate_once
from streetgauge.rules import RuleBook

_PAYLOAD_FIELDS = ["content", "image"]


def apply_rules(markers: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per marker and ``rule`` for its sensor type, with the matched ``raw_text`` or null."""
    marker_rules = _with_multiline_flag(markers).withColumn(
        "rule", explode(rules.of(col("tags")))
    )
    return marker_rules.withColumn(
        "raw_text", evaluate_once(_extract_rule_text(col("rule")))
    )


def extract_fields(markers: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per marker and ``field`` found in its payload, with the untrimmed ``raw_text``."""
    matched = apply_rules(markers, rules).where(col("raw_text").isNotNull())
    return matched.select("msg_id", "pos", "rule.field", "tags", "raw_text")


def extract_readings(
    markers: DataFrame, rules: RuleBook, also: Sequence[str] = ()
) -> DataFrame:
    """Return one row per marker and measure with a numeric value, timestamped with the request time.

    ``also`` lists additional marker columns to include in the output.
    """
    marker_rules = apply_rules(markers, rules.numeric())
    readings = _with_value(marker_rules, col("rule"), col("raw_text"), "value").where(
        col("value").isNotNull()
    )
    return readings.select(
        "msg_id",
        "pos",
        col("rule.field").alias("measure"),
        "title",
        *also,
        "latitude",
        "longitude",
        col("requesttime").alias("ts"),
        "value",
    )


def diff_readings(
    markers: DataFrame, rules: RuleBook, other_rules: RuleBook
) -> DataFrame:
    """Compare two rule sets, returning one row per marker and measure where ``value`` and ``other_value`` differ.

    A null value means that the rule set produced no reading.
    """
    tags, measure = col("tags"), col("measure")
    tag_rules, other_tag_rules = (
        coalesce(rule_book.numeric().of(tags), array())
        for rule_book in (rules, other_rules)
    )

    def find_rule(rule_array: Column) -> Column:
        return get(
            rule_array, array_position(rule_array["field"], measure).cast("int") - 1
        )

    rule = col("rule")
    other_rule = col("other_rule")
    raw_text = col("raw_text")
    compared = (
        _with_multiline_flag(markers)
        .withColumn(
            "measure",
            explode(array_union(tag_rules["field"], other_tag_rules["field"])),
        )
        .withColumn("rule", evaluate_once(find_rule(tag_rules)))
        .withColumn("other_rule", evaluate_once(find_rule(other_tag_rules)))
    )
    for output_col, rule_col in (("value", rule), ("other_value", other_rule)):
        compared = _with_value(
            compared.withColumn(
                "raw_text", evaluate_once(_extract_rule_text(rule_col))
            ),
            rule_col,
            raw_text,
            output_col,
        )
    mismatches = compared.where(~col("value").eqNullSafe(col("other_value")))
    return mismatches.select("msg_id", "pos", "measure", "tags", "value", "other_value")


def to_records(markers: DataFrame, rules: RuleBook) -> DataFrame:
    """Build a ``record`` map with sorted keys for each marker of a known sensor type.

    The record holds the marker's non-payload fields, overlaid with the extracted fields and the request time.
    """
    marker = col("marker")
    overlay = col("overlay")
    tag_rules = rules.of(col("tags"))
    extracted = map_from_arrays(
        tag_rules["field"], transform(tag_rules, _extract_rule_text)
    )
    matched_fields = map_filter(
        extracted, lambda field, text: text.isNotNull() & (field != "requesttime")
    )
    request_time_map = create_map(lit("requesttime"), format_time(col("requesttime")))
    non_payload_keys = array_except(map_keys(marker), lit(_PAYLOAD_FIELDS))
    values = transform("names", lambda name: coalesce(overlay[name], marker[name]))
    return (
        _with_multiline_flag(markers.where(rules.knows(col("tags"))))
        .withColumn(
            "overlay", evaluate_once(map_concat(matched_fields, request_time_map))
        )
        .withColumn(
            "names", sort_array(array_union(non_payload_keys, map_keys(overlay)))
        )
        .select(
            "msg_id",
            "pos",
            "title",
            "tags",
            "requesttime",
            map_from_arrays("names", values).alias("record"),
        )
    )


def _with_multiline_flag(markers: DataFrame) -> DataFrame:
    return markers.withColumn("is_multiline", col("payload").rlike(LINE_BREAK))


def _extract_rule_text(rule: Column) -> Column:
    return extract_text(col("payload"), rule, col("is_multiline"))


def _with_value(
    markers: DataFrame, rule: Column, raw_text: Column, output_col: str
) -> DataFrame:
    """Parse the rule's record field into ``output_col`` (a finite number or null) without building the record."""
    fallback_text = when(
        ~rule["field"].isin(_PAYLOAD_FIELDS), col("marker")[rule["field"]]
    )
    return (
        markers.withColumn("member", evaluate_once(coalesce(raw_text, fallback_text)))
        .withColumn(
            output_col, evaluate_once(parse_field_value(col("member"), rule["kind"]))
        )
        .withColumn(output_col, when(is_finite(col(output_col)), col(output_col)))
    )
