"""Training data pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns. Empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, struct

from streetgauge.llm import bpe, jaccard, mixing, quality, secret_scan
from streetgauge.llm.inputs import load, deduplicate_by_id
from streetgauge.llm.queries import TRAINING_MIX
from streetgauge.sources.scratch import scratch_tables, written

# Limit the mix to one epoch so that it does not introduce duplicate ids.
MIX = replace(TRAINING_MIX, share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, atypical for their language or have null text."""
    return quality.filter_by_quality(docs, quality.fit_references(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per group of near-duplicates. Rows with no words or a null id are retained."""
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = written(
        jaccard.group_similar_documents(unique_docs)
        .where("doc_id <> component_id")
        .select("doc_id")
    )
    return unique_docs.join(
        duplicate_ids.hint("shuffle_hash"),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped; null text stays null."""
    model = secret_scan.fit_model(secret_scan.build_training_samples(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words, as close to the target weights as the sources allow. Rows with no words are dropped."""
    nested_docs = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("document")
    )
    return mixing.build_training_mix(nested_docs, MIX).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed 32-bit token ids, with SHA-256 digests of the ids and the decoded text.

    Null text produces no tokens.
    """
    encoded = bpe.round_trip(
        docs, bpe.Vocabulary.named(), keep=("doc_id", "lang", "source")
    )
    digests = {
        "ids_sha256": sha2("packed", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return written(STAGES[-1][1](spark, docs, sf_dir))
