"""Format, parse and validate archived sensor records (JSON Lines), and extract their readings."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    left,
    lit,
    replace,
    sort_array,
    split,
    struct,
    to_date,
    to_json,
    when,
)

from streetgauge.functions.fields import parse_field_value
from streetgauge.functions.messages import unwrap_envelope, parse_in_envelope
from streetgauge.functions.times import format_time, parse_time
from streetgauge.functions.values import is_finite, evaluate_once, poisson, uniform
from streetgauge.rules import RuleBook
from streetgauge.schemas import PLACE

SAMPLE_FRACTION = 0.1
REJECT_KEY = ("folder", "line", "reason")


def month_folder(timestamp: Column) -> Column:
    """Return the ``yyyy/MM`` archive folder for a timestamp."""
    return replace(left(to_date(timestamp).cast("string"), lit(7)), lit("-"), lit("/"))


def with_year_and_month(lines: DataFrame) -> DataFrame:
    """Add integer ``year`` and ``month`` columns parsed from ``folder``."""
    parts = split("folder", "/")
    return lines.withColumns(
        {"year": parts[0].cast("int"), "month": parts[1].cast("int")}
    )


def format_lines(records: DataFrame) -> DataFrame:
    """Serialize each ``record`` to a JSON ``line`` and derive its ``folder`` from the request time."""
    archive_cols = {
        "folder": month_folder(col("requesttime")),
        "line": to_json("record"),
    }
    return records.withColumns(archive_cols).drop("record")


def bundle_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each snapshot's lines, in order, into one message. Its size is bounded by the snapshot's."""
    sorted_lines = sort_array(collect_list(struct("pos", "line")))["line"]
    msg_key = format_time(col("requesttime")).alias("msg_key")
    return lines.groupBy("msg_id", msg_key).agg(
        concat_ws("\n", sorted_lines).alias("msg_value")
    )


def unbundle_lines(messages: DataFrame) -> DataFrame:
    """Split messages produced by :func:`bundle_lines` into one row per ``line``, with its ``folder``."""
    folder = month_folder(parse_time(col("msg_key"))).alias("folder")
    return messages.select(folder, explode(split("msg_value", "\n")).alias("line"))


def repartition_for_archive(lines: DataFrame) -> DataFrame:
    """Rebalance partitions so that each month is written as evenly sized files, regardless of its volume."""
    return lines.select("folder", "line").hint("rebalance", "folder")


def sample_lines(
    lines: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Sample lines with replacement. Sampling before parsing avoids nearly all the cost of unsampled lines.

    Spark's built-in sampling depends on how files are split. Pass ``row_id`` columns for a deterministic sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample's fraction lies between 0 and 1, not at {fraction}")
    if not row_id:
        return lines.sample(True, float(fraction), seed)
    draw = col("draw")
    sampled = lines.withColumn("draw", uniform(lit(seed), *map(col, row_id))).where(
        draw > math.exp(-fraction)
    )
    return sampled.select(
        "folder", explode(array_repeat("line", poisson(draw, fraction))).alias("line")
    )


def parse_lines(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse each line into ``record``, ``requesttime`` and ``tags``, with a rejection ``reason`` if invalid."""
    line, record = col("line"), col("record")
    reason = (
        when(
            record.isNull(),
            when(line.rlike(r"\A[ \t]*\z"), "blank").otherwise("bad_json"),
        )
        .when(col("requesttime").isNull(), "bad_time")
        .when(~rules.knows(col("tags")), "unknown_tag")
    )
    return (
        lines.withColumn(
            "record", evaluate_once(parse_in_envelope(line, "map<string, string>"))
        )
        .withColumn("record", unwrap_envelope(record))
        .withColumn("requesttime", evaluate_once(parse_time(record["requesttime"])))
        .withColumn("tags", record["tags"])
        .withColumn("reason", reason)
    )


def parse_valid_records(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse lines and keep those that are a single JSON object with a valid request time and known sensor type."""
    return parse_lines(lines, rules).where(col("reason").isNull()).drop("reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the distinct invalid lines per folder, with their ``reason`` and occurrence count (``copies``)."""
    invalid = parsed.where(col("reason").isNotNull())
    return invalid.groupBy(*REJECT_KEY).agg(count("*").alias("copies"))


def parse_readings_and_rejects(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per reading of each valid line, and one row with a ``reason`` per invalid line.

    Only invalid lines retain their text, so adding ``REJECT_KEY`` to a grouping key counts them in the same pass.
    """
    record = col("record")
    rule = col("rule")
    is_invalid = col("reason").isNotNull()
    return (
        parse_lines(lines, rules)
        .withColumns({name: record[name] for name in ("title", *PLACE)})
        .withColumn(
            "rule", explode_outer(when(~is_invalid, rules.numeric().of(col("tags"))))
        )
        .withColumn("member", evaluate_once(record[rule["field"]]))
        .withColumn(
            "value", evaluate_once(parse_field_value(col("member"), rule["kind"]))
        )
        .where(is_invalid | is_finite(col("value")))
        .select(
            "title",
            "tags",
            rule["field"].alias("measure"),
            *PLACE,
            col("requesttime").alias("ts"),
            "value",
            "reason",
            when(is_invalid, col("folder")).alias("folder"),
            when(is_invalid, col("line")).alias("line"),
        )
    )


def drop_rejects(readings_and_rejects: DataFrame) -> DataFrame:
    """Keep only the readings from the output of :func:`parse_readings_and_rejects`."""
    return readings_and_rejects.where(col("reason").isNull()).drop(*REJECT_KEY)


def deduplicate_lines(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Deduplicate lines and assign each to its correct folder, with ``copies`` and ``misfiled`` counts.

    Invalid lines stay in their original folder and keep their ``reason``.
    """
    target_folder = when(
        col("reason").isNull(), month_folder(col("requesttime"))
    ).otherwise(col("folder"))
    parsed = parse_lines(lines, rules).withColumn("home", target_folder)
    line_counts = parsed.groupBy("home", "line", "reason").agg(
        count("*").alias("copies"),
        count_if(col("folder") != col("home")).alias("misfiled"),
    )
    return line_counts.withColumnRenamed("home", "folder")
