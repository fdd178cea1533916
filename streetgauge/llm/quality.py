"""Document quality filters based on simple counts and on distance from per-language reference distributions.

Two histograms, of character classes and of the language's most common words, are compared with the reference by
Jensen-Shannon distance, which ranges from 0 to 1. Every language gets a reference. References for the largest are
embedded in the query plan as literals, so their documents are scored in one scan without a shuffle; the rest are joined.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    map_values,
    percentile,
    posexplode,
    regexp_replace,
    rint,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from streetgauge.functions.values import evaluate_once
from streetgauge.llm.text import (
    WORD_PATTERN,
    constant,
    let,
    null_to_empty,
    with_column_once,
    total,
    extract_words,
)
from streetgauge.sources.scratch import scratch_tables, written

# Lowercase and caseless letters, uppercase letters, digits and prose punctuation. Other symbols and word
# separators form two additional classes.
CHARACTER_CLASSES = (
    r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    ".,;:'\"()\\p{Pd}\\p{Pi}\\p{Pf}。、，",
)
NUM_COMMON_WORDS = 16
MAX_MAJOR_LANGUAGES = 512
_N_CLASSES = len(CHARACTER_CLASSES) + 2
_MAX_COMMON_WORD_LENGTH = 5
# Below this share of a language's words, common words carry no signal, as in scripts written without spaces.
_MIN_COMMON_SHARE = 0.05
_REPEAT_WINDOW = 5
_SCORE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "class_distance",
    "word_distance",
    "base_failed",
    "kept",
)
_REFERENCE_SCHEMA = (
    "struct<classes: array<double>, words: array<string>, shares: array<double>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Distance thresholds apply only to texts long enough for a stable histogram."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_characters_compared: int = 200
    min_words_compared: int = 50
    max_class_distance: float = 0.35
    max_word_distance: float = 0.45
    # Numeric tables raise only the class distance, and foreign quotations only the word distance. Junk raises both.
    max_both_distances: float = 0.17
    # The distance of a text with no common words depends on their frequency in the language: only 0.33 at a 20% share.
    # The word distance is therefore also capped at a fraction of that value when enough common words are expected.
    max_relative_word_distance: float = 0.85
    min_common_words_expected: int = 9


def fit_references(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    min_documents: int = 5,
) -> DataFrame:
    """Fit a reference distribution for each ``lang`` from all its documents that are long enough to compare.

    The result has ``lang``, ``n_documents`` and ``reference``: the shares of the character ``classes``, the common
    ``words``, and their ``shares`` followed by the share of all other words. It can be saved to score other corpora.

    Class shares are medians over documents and common words contain only letters, so both are robust to a minority
    of junk documents. A null language is treated as ``""``. Languages with fewer than ``min_documents`` are omitted,
    but their documents are still scored; see :func:`score_quality`.
    """
    eligible = docs.where(F.length("text") >= thresholds.min_characters_compared)
    texts = eligible.select(null_to_empty(col("lang")).alias("lang"), "text")

    # Count shares and words in one scan: ``place`` is the character class index, and all words use the last index.
    # Rounding limits the exact median to at most 1,001 distinct values.
    shares = transform(
        _normalize_counts(col("classes")),
        lambda share: rint(share * 1000).cast("int").cast("string"),
    )
    with_shares = with_column_once(_with_character_counts(texts), "shares", shares)
    values = with_shares.select(
        "lang", posexplode(concat("shares", "words")).alias("place", "value")
    )
    index = least("place", lit(_N_CLASSES))
    short_value = when(_is_short(col("value")), col("value"))
    with scratch_tables(docs.sparkSession) as write:
        value_counts = write(
            values.groupBy(
                "lang", index.alias("place"), short_value.alias("value")
            ).count()
        )
        return written(_build_references(value_counts, min_documents))


def score_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the counts, the distances and the ``kept`` flag to every row, overwriting columns with the same names.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate
    an earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram). ``base_failed`` flags too few words
    or too many repeats. ``class_distance`` and ``word_distance`` are null for texts too short to compare.

    Language labels can be wrong, so a text that is far from its labelled language but close to one of the
    ``MAX_MAJOR_LANGUAGES`` largest is scored against that language, provided it contains its common words. If a
    language has no reference, only the class distance to the nearest major language is used. A text fails if its word
    distance is close to that of a text with no common words, unless the language has hardly any.

    A null text has no words and fails. Rows are scored independently, including duplicates; empty input gives
    empty output.
    """
    inputs = docs.drop(*_SCORE_COLUMNS)
    return (
        _compute_scores(inputs, references, thresholds)
        .select(*_column_aliases(inputs), *_SCORE_COLUMNS)
        .toDF(*inputs.columns, *_SCORE_COLUMNS)
    )


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with their original columns."""
    return (
        _compute_scores(docs, references, thresholds)
        .where("kept")
        .select(*_column_aliases(docs))
        .toDF(*docs.columns)
    )


def jensen_shannon_divergence(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon divergence, in bits, of two probability arrays. Its square root is the distance."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    return total(
        zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2),
        "double",
    )


def _build_references(value_counts: DataFrame, min_documents: int) -> DataFrame:
    shares = [
        when(col("place") == index, col("value").try_cast("int"))
        for index in range(_N_CLASSES)
    ]
    medians = [percentile(share, 0.5, col("count")) for share in shares]
    n_documents = F.sum(when(shares[0].isNotNull(), col("count"))).alias("n_documents")
    class_counts = value_counts.where(col("place") < _N_CLASSES)
    class_medians = class_counts.groupBy("lang").agg(
        n_documents, array(*medians).alias("medians")
    )
    class_medians = class_medians.where(
        (col("n_documents") >= min_documents) & (array_max("medians") > 0)
    )

    # Lowercase after counting, so it runs once per spelling. The null word holds the total count and so ranks first.
    word = lower("value")
    word_counts = value_counts.where(col("place") == _N_CLASSES)
    candidates = array_compact(
        array(when(_is_short(word) & word.rlike(r"^[\p{L}\p{M}]+$"), word))
    )
    word_counts = word_counts.withColumn(
        "word", explode(array_append(candidates, lit(None).cast("string")))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    ranked = (
        word_counts.groupBy("lang", "word")
        .agg(F.sum("count").alias("n"))
        .withColumn("rank", rank)
    )
    sorted_words = sort_array(collect_list(struct("rank", "word", "n"))).alias("top")
    top_words = (
        ranked.where(col("rank") <= NUM_COMMON_WORDS + 1)
        .groupBy("lang")
        .agg(sorted_words)
    )

    total_words = col("top")[0]["n"]
    common_words = F.slice("top", 2, NUM_COMMON_WORDS)
    reference = struct(
        _normalize_counts(col("medians"), "double").alias("classes"),
        common_words["word"].alias("words"),
        _normalize_counts(
            array_append(common_words["n"], total_words - total(common_words["n"]))
        ).alias("shares"),
    )
    return class_medians.join(top_words, "lang").select(
        "lang", "n_documents", reference.alias("reference")
    )


def _column_aliases(docs: DataFrame) -> list[str]:
    """Return aliases for the input columns that do not collide with this module's internal columns."""
    return [f"own_{index}" for index in range(len(docs.columns))]


def _compute_scores(
    docs: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the score columns alongside the input columns, which are renamed to their :func:`_column_aliases`."""
    texts = docs.select(
        "*", null_to_empty(col("lang")), null_to_empty(col("text"))
    ).toDF(*_column_aliases(docs), "lang", "text")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = let(lines, lambda arr: size(arr) - size(array_distinct(arr)))
    with_counts = _with_repeated_word_count(
        _with_character_counts(
            texts.withColumn("n_dup_lines", n_dup_lines.cast("long"))
        )
    )

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    class_distance, word_distance = (
        coalesce(name, lit(0.0)) for name in ("class_distance", "word_distance")
    )
    is_outlier = (class_distance > thresholds.max_class_distance) | col("words_too_far")
    is_outlier |= least(class_distance, word_distance) > thresholds.max_both_distances
    flags = {"base_failed": base_failed, "kept": ~base_failed & ~is_outlier}
    return _with_distances(with_counts, references, thresholds).withColumns(flags)


def _with_distances(
    docs: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Add ``class_distance``, ``word_distance`` and ``words_too_far``. Major languages are scored without a join."""
    top_refs = (
        references.orderBy(desc("n_documents"), "lang")
        .limit(MAX_MAJOR_LANGUAGES + 1)
        .collect()
    )
    major_refs = {
        row.lang: row.reference.asDict() for row in top_refs[:MAX_MAJOR_LANGUAGES]
    }

    def add_distances(df: DataFrame, joined_ref: Column | None = None) -> DataFrame:
        return df.select(
            *docs.columns,
            inline(array(_compute_distances(major_refs, joined_ref, thresholds))),
        )

    if len(top_refs) <= MAX_MAJOR_LANGUAGES:
        return add_distances(docs)
    is_major = col("lang").isin(list(major_refs))
    minor_docs = docs.where(~is_major).join(
        references.select("lang", "reference"), "lang", "left"
    )
    return add_distances(docs.where(is_major)).union(
        add_distances(minor_docs, col("reference"))
    )


def _compute_distances(
    major_refs: Mapping[str, dict],
    joined_ref: Column | None,
    thresholds: QualityThresholds,
) -> Column:
    ref_map = constant(major_refs, f"map<string, {_REFERENCE_SCHEMA}>")
    classes = col("classes")
    n_words = col("n_words")
    label_ref = ref_map[col("lang")] if joined_ref is None else joined_ref
    vocabulary = sorted(
        {word for reference in major_refs.values() for word in reference["words"]}
    )

    def is_common(word: Column) -> Column:
        return word.isin(vocabulary) | (
            False if joined_ref is None else array_contains(joined_ref["words"], word)
        )

    def get_fallback_refs(common_words: Column) -> Column:
        return F.filter(
            map_values(ref_map),
            lambda reference: _has_common_words(common_words, n_words, reference),
        )

    def compute_class_distance(common_words: Column, shares: Column) -> Column:
        def distance_to(reference: Column) -> Column:
            return _safe_sqrt(jensen_shannon_divergence(shares, reference["classes"]))

        def min_distance(references: Column) -> Column:
            return array_min(transform(references, distance_to))

        def choose_distance(label_distance: Column) -> Column:
            fallback = let(
                min_distance(get_fallback_refs(common_words)),
                lambda d: when(d <= thresholds.max_both_distances, d).otherwise(
                    label_distance
                ),
            )
            return when(
                label_distance <= thresholds.max_both_distances, label_distance
            ).otherwise(fallback)

        return when(label_ref.isNull(), min_distance(map_values(ref_map))).otherwise(
            let(let(label_ref, distance_to), choose_distance)
        )

    def compute_word_fit(common_words: Column) -> Column:
        def fit_to(reference: Column) -> Column:
            return _word_fit(common_words, n_words, reference, thresholds)

        def choose_fit(label_fit: Column) -> Column:
            fallback_fits = F.filter(
                transform(get_fallback_refs(common_words), fit_to),
                lambda fit: ~fit["too_far"],
            )
            is_near = ~label_fit["too_far"] & (
                label_fit["distance"] <= thresholds.max_both_distances
            )
            return when(is_near, label_fit).otherwise(
                array_min(array_append(fallback_fits, label_fit))
            )

        return let(let(label_ref, fit_to), choose_fit)

    def build_result(common_words: Column) -> Column:
        has_enough_chars = total(classes) >= thresholds.min_characters_compared
        can_compare_words = (
            n_words >= max(thresholds.min_words_compared, 1)
        ) & label_ref.isNotNull()
        class_distance = when(
            has_enough_chars,
            let(
                _normalize_counts(classes),
                lambda shares: compute_class_distance(common_words, shares),
            ),
        )
        return let(
            when(can_compare_words, compute_word_fit(common_words)),
            lambda fit: struct(
                class_distance.alias("class_distance"),
                fit["distance"].alias("word_distance"),
                fit["too_far"].eqNullSafe(True).alias("words_too_far"),
            ),
        )

    short_words = transform(
        F.filter("words", lambda word: _is_short(word)), lambda word: lower(word)
    )
    return let(F.filter(short_words, is_common), build_result)


def _common_word_share(reference: Column) -> Column:
    """Return the fraction of a language's word occurrences that are common words."""
    return 1 - element_at(reference["shares"], -1)


def _has_common_words(
    common_words: Column, n_words: Column, reference: Column
) -> Column:
    """Check that a text contains several of a language's common words, at half their expected total frequency or more.

    A small distance is not sufficient: every text is close to a reference that has hardly any common words.
    """
    ref_words = reference["words"]
    expected_share = _common_word_share(reference)
    has_several = (
        size(array_intersect(common_words, ref_words)) >= NUM_COMMON_WORDS // 4
    )
    n_matches = size(
        F.filter(common_words, lambda word: array_contains(ref_words, word))
    )
    return (
        (expected_share >= _MIN_COMMON_SHARE)
        & has_several
        & (2 * n_matches >= expected_share * n_words)
    )


def _with_character_counts(texts: DataFrame) -> DataFrame:
    """Add ``words``, ``n_words``, ``word_chars``, ``n_symbols`` and the per-class character counts ``classes``.

    Classes are stripped from the text one at a time, so only the first pass scans the full text.
    """

    def count_classes(
        remainder: Column, length: Column, classes: Sequence[str]
    ) -> Column:
        if not classes:
            return array(length, size("words"))
        return let(
            regexp_replace(remainder, f"[{classes[0]}]+", ""),
            lambda stripped: array_prepend(
                count_classes(stripped, F.length(stripped), classes[1:]),
                length - F.length(stripped),
            ),
        )

    df = with_column_once(texts, "words", extract_words(col("text")))
    chars = concat_ws("", "words")
    # Explicitly listed letters are matched by a table lookup, several times faster than ranges and categories.
    other_chars = regexp_replace(chars, f"[{ascii_lowercase}]+", "")
    df = with_column_once(
        df.withColumn("word_chars", F.length(chars).cast("long")), "rest", other_chars
    )
    remainder = col("rest")
    counts = {
        "n_words": size("words").cast("long"),
        "n_symbols": (
            F.length(remainder) - F.length(regexp_replace(remainder, "[#*$%&|<>]+", ""))
        ).cast("long"),
        "classes": count_classes(remainder, col("word_chars"), CHARACTER_CLASSES),
    }
    return df.withColumns(counts)


def _is_short(word: Column) -> Column:
    return F.length(word) <= _MAX_COMMON_WORD_LENGTH


def _normalize_counts(counts: Column, kind: str = "bigint") -> Column:
    return let(
        total(counts, kind),
        lambda total_count: transform(
            counts, lambda count: try_divide(count, total_count)
        ),
    )


def _safe_sqrt(divergence: Column) -> Column:
    return sqrt(greatest(divergence, lit(0.0)))


def _word_fit(
    common_words: Column,
    n_words: Column,
    reference: Column,
    thresholds: QualityThresholds,
) -> Column:
    """Return a struct of the ``too_far`` flag and the word ``distance`` to a reference. Better fits sort first."""
    ref_words = reference["words"]
    expected_share = _common_word_share(reference)
    counts = transform(
        ref_words,
        lambda word: size(common_words) - size(array_remove(common_words, word)),
    )
    no_match_distance = _word_distance(
        array_repeat(lit(0), size(ref_words)), n_words, reference
    )
    expects_matches = (expected_share >= _MIN_COMMON_SHARE) & (
        expected_share * n_words >= thresholds.min_common_words_expected
    )
    relative_threshold = when(
        expects_matches, thresholds.max_relative_word_distance * no_match_distance
    )
    max_distance = least(lit(thresholds.max_word_distance), relative_threshold)
    distance = _word_distance(counts, n_words, reference)
    return let(
        distance,
        lambda d: struct((d > max_distance).alias("too_far"), d.alias("distance")),
    )


def _word_distance(counts: Column, n_words: Column, reference: Column) -> Column:
    """Compute the Jensen-Shannon distance of the word histogram from a reference, corrected for small-sample bias."""
    histogram = let(
        counts.cast("array<long>"), lambda arr: array_append(arr, n_words - total(arr))
    )
    sampling_bias = size(reference["words"]) / (8 * math.log(2) * n_words)
    return _safe_sqrt(
        jensen_shannon_divergence(
            let(histogram, _normalize_counts), reference["shares"]
        )
        - sampling_bias
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by sorting n-grams by their 64-bit hash and counting the words that duplicates cover.

    Sorting structs is slow, so the low 32 bits of each hash are first packed with the n-gram's start offset into one
    long. Only the n-grams that collide on those bits are sorted again by the full hash.
    """
    words, hashes = col("words"), col("hashes")

    def find_duplicates(
        sorted_items: Column, key: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    def hash_ngram(first_word: Column, start: Column) -> Column:
        return xxhash64(
            first_word,
            *(get(words, start + offset) for offset in range(1, _REPEAT_WINDOW)),
        )

    def unpack(value: Column) -> Column:
        start = value.bitwiseAND(2**32 - 1).cast("int")
        return struct(hashes[start].alias("hash"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
            )
        )

    first_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    df = with_column_once(df, "hashes", transform(first_words, hash_ngram))
    packed = sort_array(
        transform(
            hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 32).bitwiseOR(start)
        )
    )
    df = with_column_once(
        df, "packed", when(size(array_distinct(hashes)) < size(hashes), packed)
    )
    candidates = sort_array(
        transform(
            find_duplicates(col("packed"), lambda value: shiftright(value, 32)), unpack
        )
    )
    starts = sort_array(
        let(
            candidates,
            lambda ngrams: find_duplicates(ngrams, lambda ngram: ngram["hash"])[
                "start"
            ],
        )
    )
    return with_column_once(
        df, "n_repeat_words", coalesce(let(starts, count_covered_words), lit(0))
    )
