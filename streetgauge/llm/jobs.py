"""Command-line jobs that run the operators on Parquet tables."""

import json
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from streetgauge.llm import (
    bpe,
    chat,
    embeddings,
    jaccard,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    substrings,
)


def score_quality(
    spark: SparkSession, documents: str, reference: str | None = None
) -> DataFrame:
    """Add quality metrics and a verdict, using per-language baselines from a reference corpus or the documents."""
    references = quality.fit_references(spark.read.parquet(reference or documents))
    return quality.score_quality(spark.read.parquet(documents), references)


def group_documents(
    spark: SparkSession, documents: str, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their shingles."""
    return jaccard.group_similar_documents(
        spark.read.parquet(documents), threshold, shingle_words
    )


def group_embeddings(
    spark: SparkSession, vectors: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate vectors within each label by cosine similarity."""
    return embeddings.group_similar_embeddings(spark.read.parquet(vectors), threshold)


def remove_repeats(
    spark: SparkSession, documents: str, min_words: int = 35
) -> DataFrame:
    """Remove every passage that occurs more than once."""
    return substrings.remove_repeats(spark.read.parquet(documents), min_words)


def redact_secrets(
    spark: SparkSession, documents: str, labelled: str | None = None
) -> DataFrame:
    """Redact credentials using a model trained on a labelled table (token, is_secret) or, by default, the documents."""
    docs = spark.read.parquet(documents)
    samples = (
        spark.read.parquet(labelled)
        if labelled
        else secret_scan.build_training_samples(docs)
    )
    return secret_scan.redact_secrets(docs, secret_scan.fit_model(samples))


def replace_personal_data(
    spark: SparkSession, documents: str, key_variable: str = "SURROGATE_KEY"
) -> DataFrame:
    """Replace PII with surrogate values, using a key read from an environment variable."""
    return pii.replace_personal_data(
        spark.read.parquet(documents), os.environ.get(key_variable, "")
    )


def mix_sources(spark: SparkSession, documents: str, recipe: Path) -> DataFrame:
    """Build a training mix from a JSON file of MixConfig fields."""
    return mixing.build_training_mix(
        spark.read.parquet(documents),
        mixing.MixConfig(**json.loads(recipe.read_bytes())),
    )


def format_chats(spark: SparkSession, conversations: str, tools: Path) -> DataFrame:
    """Format conversations, validating tool calls against a JSON file that maps each tool to its schema."""
    return chat.format_conversations(
        spark.read.parquet(conversations), json.loads(tools.read_bytes())
    )


def encode(spark: SparkSession, documents: str, vocabulary: Path) -> DataFrame:
    """Encode text as token ids."""
    return bpe.encode(spark.read.parquet(documents), bpe.Vocabulary(vocabulary))


def decode(spark: SparkSession, encoded: str, vocabulary: Path) -> DataFrame:
    """Decode token ids into text."""
    return bpe.decode(spark.read.parquet(encoded), bpe.Vocabulary(vocabulary))


def write_shards(
    spark: SparkSession,
    documents: str,
    target: str,
    count: int = 64,
    key: str = "doc_id",
) -> None:
    """Write numbered shards to a new directory. Most documents stay in the same shard if the count changes."""
    sharding.write_shards(
        spark.read.parquet(documents), target, sharding.make_shard_names(count), key
    )


JOBS = (
    score_quality,
    group_documents,
    group_embeddings,
    remove_repeats,
    redact_secrets,
    replace_personal_data,
    mix_sources,
    format_chats,
    encode,
    decode,
    write_shards,
)
