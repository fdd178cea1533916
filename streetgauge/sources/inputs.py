"""Loaders for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from streetgauge import schemas
from streetgauge.rules import STANDARD_RULES, RuleBook

SCHEMAS = {
    "fetched_pages": schemas.PAGES,
    "feed_snapshots": schemas.MESSAGES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "readings": schemas.READINGS,
    "stored_means": schemas.MEANS,
    "stored_stats": schemas.STATS,
    "stored_centers": schemas.CENTERS,
    "sensor_types": schemas.SENSOR_TYPES,
    "extraction_rules": schemas.EXTRACTION_RULES,
    "measure_units": schemas.UNITS,
}


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_path(data_dir, name))


def load_rules(
    spark: SparkSession, data_dir: str | None, legacy: bool = False
) -> RuleBook:
    """Load rules from ``sensor_types`` and ``extraction_rules``, or use the standard rules if ``data_dir`` is None."""
    rule_book = STANDARD_RULES
    if data_dir is not None:
        rule_book = RuleBook.from_tables(
            load(spark, data_dir, "sensor_types"),
            load(spark, data_dir, "extraction_rules"),
        )
    return rule_book.legacy() if legacy else rule_book


def load_tags(spark: SparkSession, data_dir: str | None) -> RuleBook:
    """Load only the known sensor types, for jobs that validate records without extracting fields."""
    return (
        STANDARD_RULES
        if data_dir is None
        else RuleBook.from_tables(load(spark, data_dir, "sensor_types"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty, so joins against it are optimised away."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
