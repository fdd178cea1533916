"""Named corpus queries. Each takes a Spark session and a data directory, and runs one operator on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, concat_ws, sha2, size, transform

from streetgauge.llm import (
    bpe,
    embeddings,
    jaccard,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    substrings,
)
from streetgauge.llm.inputs import load
from streetgauge.llm.text import extract_words
from streetgauge.session import new_workspace_path

TRAINING_MIX = mixing.MixConfig(
    domains={
        f"src{index}": "web" if index < 12 else "books" if index < 18 else "papers"
        for index in range(20)
    },
    weights={
        "domain": {"web": 0.45, "books": 0.3, "papers": 0.25},
        "lang": {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16},
    },
    default_weight=0.1,
    max_epochs=2,
)
SHARDS = sharding.make_shard_names(64)
SURROGATE_KEY_SETTING = "spark.streetgauge.surrogate.secret"


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix the size of the corpus, using up to two epochs, with one row per use of a document."""
    mixed = mixing.build_training_mix(load(spark, data_dir, "documents"), TRAINING_MIX)
    n_tokens = size(extract_words(col("text"))).cast("long").alias("n_tokens")
    return mixed.select("doc_id", *mixing.LEVELS, "epoch", n_tokens)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's removal counts and a hash of the remaining text."""
    cleaned = substrings.remove_repeats(load(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        digest,
        size("spans").cast("long").alias("n_spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, at 0.75 Jaccard similarity on 5-word shingles."""
    clusters = jaccard.group_similar_documents(load(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to 64 shards, read it back, and return each document's slot, shard and text hash."""
    sharded = sharding.write_shards(
        load(spark, data_dir, "documents"), new_workspace_path(spark), SHARDS
    )
    return sharded.select(
        "doc_id", "slot", "shard", sha2("text", 256).alias("text_sha256")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and hashes of the regex matches.

    For assignments, ``base_sha256`` uses the span starting at the keyword, and ``values_sha256`` at the value.
    """
    docs = load(spark, data_dir, "documents")
    scanned = secret_scan.find_secrets(
        docs, secret_scan.fit_model(secret_scan.build_training_samples(docs))
    )

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        formatted = transform(
            spans,
            lambda span: concat_ws(":", span["kind"], span[start_field], span["end"]),
        )
        return concat_ws(",", formatted)

    regex_spans = F.filter("secrets", lambda span: span["kind"] != "random")
    return scanned.select(
        "doc_id",
        *(_count_kind(kind, "secrets.kind") for kind in ("assign", "access", "hex")),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        _count_kind("random", "secrets.kind"),
        sha2(format_spans(regex_spans, "value_start"), 256).alias("values_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    encoded = bpe.round_trip(load(spark, data_dir, "documents"), bpe.Vocabulary.named())
    digests = [
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, and the number of replaced mentions per kind.

    The key is read from the session config ``SURROGATE_KEY_SETTING``. The default is public, so use it only for testing.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "trial")
    pseudonymised = pii.replace_personal_data(load(spark, data_dir, "documents"), key)
    counts = [_count_kind(kind, "entities") for kind in pii.KINDS]
    return pseudonymised.select(
        "doc_id", "text", size("entities").cast("long").alias("n_entities"), *counts
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and match count within its label, at 0.98 cosine similarity."""
    return embeddings.group_similar_embeddings(load(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances and ``kept`` flag, using language references fitted on the corpus."""
    docs = load(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = quality.score_quality(docs, quality.fit_references(docs))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "class_distance", "word_distance"
    )


def _count_kind(kind: str, kinds_col: str) -> Column:
    return (
        (size(kinds_col) - size(array_remove(kinds_col, kind)))
        .cast("long")
        .alias(f"n_{kind}")
    )
