"""Detect and redact credentials using regex patterns and a token randomness score.

Two first-order character Markov models, one for random strings and one for ordinary identifiers, are trained
on labelled tokens. A long token is classified as a secret if it is far more likely under the first model.
Scanning takes a single pass with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from streetgauge.functions.values import uniform
from streetgauge.llm.text import (
    between,
    constant,
    let,
    hash_bucket,
    find_matches,
    null_to_empty,
    prefix_scan,
    total,
)

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"
TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_CLASS_SMOOTHING_WEIGHT = 0.3

# Alphabets commonly used for generated keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Common source code vocabulary, so the model learns identifiers even if the corpus contains only prose.
_CODE_WORDS = """
    abstract account adapter add address application array async attribute backup block buffer build button by cache
    callback channel check child class client column command commit config connection context controller convert copy
    count create current customer data debug default delete display document download element empty enable error event
    example exception export factory field file filter find first format from function get global group handler header
    helper http image import index input instance invalid item job json key last layout length library limit list load
    local lookup manager map max message method model module name network next node number object of offset option
    output package parse path plugin pool process project property proxy public query queue read remove request
    response result row schema search select server service session set size source start status stream string system
    table target test thread time to type update user utils value vector version view width window with worker write
"""


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios per character bigram (``evidence``) and the detection threshold, both in bits."""

    evidence: tuple[float, ...]
    min_bits: float = 12.0

    def bits(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token, skipping characters outside the model's alphabet."""
        log_ratios = constant(self.evidence, "array<double>")
        return total(
            transform(_pairs(token), lambda bigram: log_ratios[bigram]), "double"
        )


def fit_model(samples: DataFrame, min_bits: float = 12.0) -> SecretModel:
    """Train a model on the ``token`` and ``is_secret`` columns. Only bigram counts are collected to the driver.

    Rows with a null in either column are ignored. Empty input yields a neutral model that detects nothing.
    """
    bigrams = samples.dropna(subset="is_secret").select(
        "is_secret", explode(_pairs(col("token"))).alias("pair")
    )
    bigram_counts = bigrams.groupBy("is_secret", "pair").count().collect()
    secret_probs, non_secret_probs = (
        _transition_probabilities(
            {
                bigram: count
                for is_secret, bigram, count in bigram_counts
                if is_secret == label
            }
        )
        for label in (1, 0)
    )
    return SecretModel(
        tuple(
            round(math.log2(p / q), 2)
            for p, q in zip(secret_probs, non_secret_probs, strict=True)
        ),
        min_bits,
    )


def build_training_samples(
    docs: DataFrame, sample_documents: int = 500, max_tokens: int = 20_000
) -> DataFrame:
    """Build training data for an unlabelled corpus, with at most ``max_tokens`` from each of four sources.

    Positive examples are regex matches from a hash-based sample of about ``sample_documents`` documents, and
    generated keys. Negative examples are words from those documents, and source code vocabulary, combined into
    identifiers in common naming styles.
    """
    spark = docs.sparkSession
    sample_fraction = sample_documents / max(docs.count(), 1)
    sampled_docs = docs.where(uniform(col("doc_id")) < sample_fraction).select(
        null_to_empty(col("text")).alias("text")
    )
    vocabulary = constant(_CODE_WORDS.split(), "array<string>")
    code_words = transform(
        sequence(lit(0), lit(2)),
        lambda i: vocabulary[hash_bucket(size(vocabulary), col("id"), i)],
    )
    prose_words = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Za-z][a-z]{0,40}(?![\w+/-])"), 0
    )

    def sample_and_label(tokens: DataFrame, is_secret: bool) -> DataFrame:
        sampled_tokens = (
            tokens.toDF("token").distinct().orderBy(xxhash64("token")).limit(max_tokens)
        )
        return sampled_tokens.withColumn("is_secret", lit(is_secret))

    return (
        sample_and_label(
            sampled_docs.select(explode(_find_pattern_spans(col("text"))["value"])),
            True,
        )
        .union(sample_and_label(_generate_random_keys(spark, max_tokens), True))
        .union(
            sample_and_label(
                sampled_docs.select(explode(let(prose_words, _generate_identifiers))),
                False,
            )
        )
        .union(
            sample_and_label(
                spark.range(max_tokens).select(
                    explode(let(code_words, _generate_identifiers))
                ),
                False,
            )
        )
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace ``secrets``, an array with the ``kind``, ``start`` and ``end`` of each match.

    Matches are sorted by start, then in ``KINDS`` order. Offsets are zero-based code points with an exclusive
    end. An assignment spans its whole match, and ``value_start`` is the offset of the secret itself. Matches of
    different kinds may overlap, but the model adds a ``random`` match only where no pattern match covers it.
    Null text has no matches. Rows are scanned independently, including duplicates, and empty input yields
    empty output.
    """
    spans = _find_all_spans(null_to_empty(col("text")), model)
    return docs.withColumn(
        "secrets", transform(spans, lambda span: span.dropFields("rank", "value"))
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlaps. Nulls and all rows are preserved."""
    text = col("text")

    def redact(spans: Column) -> Column:
        segments = let(
            _merge_spans(spans), lambda merged: between(split(text, ""), merged)
        )
        return when(
            size(spans) > 0,
            concat_ws(
                marker, transform(segments, lambda segment: concat_ws("", segment))
            ),
        )

    return docs.withColumn(
        "text", coalesce(let(_find_all_spans(null_to_empty(text), model), redact), text)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge the ranges of the matched secret values into disjoint spans."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span["start"] > get(max_ends, i - 1)),
        )["start"]
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(sorted_spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    value_spans = transform(
        spans,
        lambda span: struct(
            span["value_start"].alias("start"), span["end"].alias("end")
        ),
    )
    return let(
        sort_array(value_spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def _match_spans(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    def to_span(match: Column) -> Column:
        value = (
            regexp_extract(match["match"], pattern, group) if group else match["match"]
        )
        return struct(
            match["start"].alias("start"),
            lit(KINDS.index(kind)).alias("rank"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
            (match["end"] - length(value)).alias("value_start"),
            value.alias("value"),
        )

    return transform(find_matches(text, pattern), to_span)


def _find_pattern_spans(text: Column) -> Column:
    assignment_spans = F.filter(
        _match_spans(text, "assign", ASSIGNMENT_PATTERN, 2),
        lambda span: length(span["value"]) >= MIN_ASSIGNED_LENGTH,
    )
    return concat(
        assignment_spans,
        _match_spans(text, "access", ACCESS_KEY_PATTERN),
        _match_spans(text, "hex", HEX_PATTERN),
    )


def _find_all_spans(text: Column, model: SecretModel) -> Column:
    def drop_covered_random_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span.kind != "random")
            | (i == 0)
            | (span.end > get(max_ends, i - 1)),
        )

    random_spans = F.filter(
        _match_spans(text, "random", TOKEN_PATTERN),
        lambda span: model.bits(span["value"]) >= model.min_bits,
    )
    sorted_spans = sort_array(concat(_find_pattern_spans(text), random_spans))
    return let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: drop_covered_random_spans(spans, max_ends),
        ),
    )


def _pairs(token: Column) -> Column:
    """Encode each character bigram of a token as an integer index."""

    def encode_bigrams(char_indices: Column) -> Column:
        return array_compact(
            transform(
                char_indices,
                lambda char_index, i: get(char_indices, i - 1) * len(_ALPHABET)
                + char_index,
            )
        )

    index_by_ascii = [
        _ALPHABET.index(character) if character in _ALPHABET else None
        for character in map(chr, range(128))
    ]
    index_lookup = constant(index_by_ascii, "array<int>")
    return let(
        transform(
            split(token, ""), lambda character: get(index_lookup, F.ascii(character))
        ),
        encode_bigrams,
    )


def _transition_probabilities(bigram_counts: Mapping[int, int]) -> list[float]:
    """Return character transition probabilities, smoothed with class-level probabilities so that none is zero."""
    char_classes = [char_class for char_class in _CHARACTER_CLASSES for _ in char_class]
    char_counts = Counter()
    class_counts = Counter()
    class_bigram_counts = Counter()
    for bigram, count in bigram_counts.items():
        first, second = divmod(bigram, len(_ALPHABET))
        char_counts[first] += count
        class_counts[char_classes[first]] += count
        class_bigram_counts[char_classes[first], char_classes[second]] += count

    def smoothed_probability(bigram: int) -> float:
        first, second = divmod(bigram, len(_ALPHABET))
        from_class = char_classes[first]
        to_class = char_classes[second]
        class_prob = (
            (class_bigram_counts[from_class, to_class] + 1)
            / (class_counts[from_class] + len(_CHARACTER_CLASSES))
            / len(to_class)
        )
        char_prob = (bigram_counts.get(bigram, 0) + class_prob) / (
            char_counts[first] + 1
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * class_prob
            + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
        )

    return [smoothed_probability(bigram) for bigram in range(len(_ALPHABET) ** 2)]


def _generate_random_keys(spark: SparkSession, count: int) -> DataFrame:
    row_id = col("id")
    alphabet = constant(_KEY_ALPHABETS, "array<string>")[
        hash_bucket(len(_KEY_ALPHABETS), row_id)
    ]
    positions = sequence(lit(1), lit(32))
    characters = transform(
        positions,
        lambda i: substring(alphabet, hash_bucket(length(alphabet), row_id, i) + 1, 1),
    )
    return spark.range(count).select(concat_ws("", characters))


def _generate_identifiers(words: Column) -> Column:
    """Combine each group of three words into an identifier, choosing the naming style by hash."""

    def build_identifier(i: Column) -> Column:
        a, b, c = (lower(get(words, i + offset)) for offset in range(3))
        styles = [
            concat(words[i], b, c),
            concat_ws("_", a, b, c),
            concat_ws("-", a, b, c),
            concat_ws("/", a, b, c),
            concat(a, initcap(b), initcap(c)),
            concat(initcap(a), initcap(b), initcap(c)),
            upper(concat_ws("_", a, b, c)),
            concat_ws("_", a, b, hash_bucket(2100, c).cast("string")),
        ]
        style_index = hash_bucket(len(styles), a, b, c)
        return coalesce(
            *(
                when(style_index == index, identifier)
                for index, identifier in enumerate(styles)
            )
        )

    return when(
        size(words) >= 3,
        transform(sequence(lit(0), size(words) - 3, lit(3)), build_identifier),
    )
