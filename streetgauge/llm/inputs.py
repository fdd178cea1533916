"""Load corpus tables and deduplicate their rows by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, to_json

from streetgauge.sources.inputs import get_input_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(get_input_path(data_dir, name))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` value for each id. Rows with a null id are all kept.

    Ids are usually unique, so this checks the id column first and avoids shuffling full rows if it has no duplicates.
    """
    non_null_df = df.where(col(id_col).isNotNull())
    if (
        non_null_df.groupBy(id_col)
        .agg(count("*").alias("rows"))
        .where("rows > 1")
        .count()
        == 0
    ):
        return df
    # Break ties on the row's JSON, which works even if the other columns have non-orderable types.
    max_row = max_by(struct("*"), struct(content_col, to_json(struct("*")))).alias(
        "row"
    )
    return (
        non_null_df.groupBy(id_col)
        .agg(max_row)
        .select("row.*")
        .union(df.where(col(id_col).isNull()))
    )
