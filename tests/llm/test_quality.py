import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import lit

from streetgauge.llm import quality, queries
from streetgauge.llm.inputs import load
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows, table

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def random_cjk_text(rng, n_lines, *extra_lines):
    """Generate random CJK ideographs to simulate a language written without spaces."""
    lines = [
        "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(30)) + "。"
        for _ in range(n_lines)
    ]
    return "\n".join([*lines, *extra_lines])


@pytest.fixture(scope="module")
def references(spark, tables):
    return quality.fit_references(load(spark, tables, "documents"))


@pytest.fixture(scope="module")
def prose(spark, tables):
    good_docs = load(spark, tables, "documents").join(
        load(spark, tables, "labels").where("quality = 1"), "doc_id"
    )
    return (
        good_docs.where("lang = 'de' AND n_chars > 3000").orderBy("doc_id").first().text
    )


def test_metrics_match_brute_force_for_edge_cases_and_long_texts(references):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\t",
        "a\n\na\n \n \na\r\na",
        "x x x x x",
        "x x x x x x",
        "\U0001f600 é <#>\x0b|",
    ]
    texts += ["z" * 300_000]
    texts += [" ".join(random_words(rng, count, 3)) for count in range(40)]
    texts += [
        " ".join(random_words(rng, 200_000, 14)),
        "\n".join(random_words(rng, 100_000, 60_000)),
    ]
    texts += [
        " ".join([*"abcde", *random_words(rng, count), *"abcde"]) for count in (39, 40)
    ]
    docs = with_conflicting_columns(documents(texts))
    scored = quality.score_quality(docs.union(docs.where("doc_id = 3")), references)
    expected = [(i, *brute_force(text)) for i, text in enumerate(texts)]
    assert_same_rows(scored.select("doc_id", *METRIC_COLUMNS), [*expected, expected[3]])
    assert len(scored.columns) == len(set(scored.columns))


def test_partial_hash_collisions_are_not_counted_as_repeats(references):
    # With this many distinct n-grams, about 20 pairs collide on 32 bits of their hash.
    text = " ".join([*"abcde", *map(str, range(400_000)), *"abcde"])
    assert collect_by_doc_id(
        quality.score_quality(documents([text]), references), "n_repeat_words"
    ) == [10]


def test_reference_uses_median_frequencies_and_case_insensitive_word_counts():
    texts = ["The cat THE 1234 " * 20] * 3 + ["the elephant " * 20] * 2
    [(lang, n_documents, reference)] = quality.fit_references(
        documents(texts)
    ).collect()
    assert (lang, n_documents, reference.words) == ("en", 5, ["the", "cat"])
    assert reference.shares == pytest.approx([160 / 320, 60 / 320, 100 / 320])
    assert reference.classes == pytest.approx(
        np.divide([5, 4, 4, 0, 0, 4], 17), abs=0.001
    )


def test_other_columns_pass_through_when_text_is_dropped(references):
    scored = quality.score_quality(documents(["a b"], None), references).drop("text")
    assert collect_rows(scored) == [
        (0, None, "web", 3, 2, 2, 0, 0, 0, None, None, True, False)
    ]


def test_divergence_filters_junk_that_passes_base_checks(references, prose):
    # Synthetic test data: deliberately corrupted texts.
    words = split_words(prose)
    stopword_stuffed = " ".join(f"der {word} der" for word in dict.fromkeys(words))
    junk = [
        prose.upper(),
        "$$$ ".join(words),
        " | ".join(word for word in words if len(word) > 5),
        stopword_stuffed,
    ]
    docs = with_conflicting_columns(documents([prose, *junk], "de"))
    assert not any(
        collect_by_doc_id(quality.score_quality(docs, references), "base_failed")
    )
    assert collect_rows(quality.filter_by_quality(docs, references)) == collect_rows(
        docs.where("doc_id = 0")
    )


def test_rejects_texts_lacking_common_words_in_every_corpus_language(
    spark, tables, references
):
    # Synthetic test data: gibberish, keyword lists and deliberately corrupted prose.
    good_docs = load(spark, tables, "documents").join(
        load(spark, tables, "labels").where("quality = 1"), "doc_id"
    )
    sample_by_lang = dict(
        sorted(collect_rows(good_docs.where("n_chars > 3000"), "lang", "text"))
    )
    rng, junk = random.Random(0), []
    for lang, _, reference in references.orderBy("lang").collect():
        content_words = [
            word
            for word in split_words(sample_by_lang[lang])
            if word.lower() not in reference.words
        ]
        keywords = sorted({word.lower() for word in content_words if word.isalpha()})
        junk.append((rng.sample(content_words, len(content_words)), lang))
        for count in (50, 200, 1000):
            junk.append(
                (
                    [
                        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
                        for _ in range(count)
                    ],
                    lang,
                )
            )
            junk.append((rng.choices(keywords, k=count), lang))
        junk.append((rng.choices(keywords, k=1000) + reference.words[:5], lang))
    docs = table(
        DOCUMENTS_SCHEMA,
        [
            (i, " ".join(words), lang, "web", None)
            for i, (words, lang) in enumerate(junk)
        ],
    )
    assert (
        collect_rows(quality.score_quality(docs, references), "base_failed", "kept")
        == [(False, False)] * 32
    )


@pytest.mark.parametrize("lang", ["es", "unheard-of", None])
def test_keeps_good_prose_with_wrong_or_missing_language(references, prose, lang):
    assert collect_by_doc_id(
        quality.score_quality(documents([prose], lang), references), "kept"
    ) == [True]


def test_adding_languages_without_spaces_does_not_affect_other_documents(spark, tables):
    rng, cjk_rows = random.Random(0), []
    for lang, n_lines, extra_lines in [
        ("zh", 60, []),
        ("ja", 500, ["the", "of", "and", "to"]),
        ("yue", 10, ["the"]),
    ]:
        cjk_rows += [
            (
                -2 - len(cjk_rows) - i,
                random_cjk_text(rng, n_lines, *extra_lines),
                lang,
                "web",
                None,
            )
            for i in range(5)
        ]
    # Synthetic junk with words so long that its character class distribution resembles text without spaces.
    long_word_junk = " ".join(
        "".join(rng.choices(ascii_lowercase, k=60)) + "." for _ in range(60)
    )
    docs = load(spark, tables, "documents").union(
        table(DOCUMENTS_SCHEMA, [(-1, long_word_junk, "en", "web", None)])
    )
    before, after = (
        collect_rows(
            quality.score_quality(corpus, quality.fit_references(corpus)),
            "doc_id",
            "kept",
        )
        for corpus in (docs, docs.union(table(DOCUMENTS_SCHEMA, cjk_rows)))
    )
    assert (-1, False) in before
    assert_same_rows(after, [*before, *((doc_id, True) for doc_id, *_ in cjk_rows)])


def test_short_text_skips_divergence_checks(references):
    scored = quality.score_quality(documents(["CALL 1 2 3 4 5 6 7 8 NOW!"]), references)
    assert collect_rows(scored, "class_distance", "word_distance", "kept") == [
        (None, None, True)
    ]


def test_jensen_shannon_divergence_matches_entropy_definition(spark):
    def entropy(probs):
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    p = [0.5, 0.0, 0.2, 0.3, 0.0]
    q = [0.1, 0.6, 0.0, 0.3, 0.0]
    divergence = (
        spark.range(1)
        .select(quality.jensen_shannon_divergence(lit(p), lit(q)))
        .first()[0]
    )
    assert divergence == pytest.approx(
        entropy(np.add(p, q) / 2) - (entropy(p) + entropy(q)) / 2
    )


def test_only_base_checks_apply_without_references(prose):
    empty_references = quality.fit_references(documents([]))
    assert (
        collect_rows(empty_references)
        == collect_rows(quality.fit_references(documents([None, *[" " * 300] * 9])))
        == []
    )
    assert collect_by_doc_id(
        quality.score_quality(documents([prose.upper(), "short"]), empty_references),
        "kept",
    ) == [True, False]
    assert collect_rows(quality.score_quality(documents([]), empty_references)) == []


def test_each_language_uses_its_own_reference_beyond_major_language_limit():
    # Synthetic languages. Each has eight common words, which are missing from its last document.
    rng, rows = random.Random(0), []
    for lang_index in range(quality.MAX_MAJOR_LANGUAGES + 20):
        common_words = ["".join(rng.choices(ascii_lowercase, k=5)) for _ in range(8)]
        for is_good in [True] * 5 + [False]:
            rare_words = [
                "".join(rng.choices(ascii_lowercase, k=6)) for _ in range(120)
            ]
            words = [
                common_words[i // 2 % 8] if is_good and i % 2 else word
                for i, word in enumerate(rare_words)
            ]
            rows.append((len(rows), " ".join(words), f"l{lang_index}", "web", None))
    docs = with_conflicting_columns(table(DOCUMENTS_SCHEMA, rows)).withColumns(
        {"reference": lit(1), "language": lit(2)}
    )
    references = quality.fit_references(docs)
    assert references.count() == quality.MAX_MAJOR_LANGUAGES + 20
    assert collect_by_doc_id(quality.score_quality(docs, references), "kept") == [
        i % 6 < 5 for i in range(len(rows))
    ]
    assert_same_rows(
        quality.filter_by_quality(docs, references),
        collect_rows(docs.where("doc_id % 6 < 5")),
    )


def test_query_matches_brute_force_and_agrees_with_held_out_labels(spark, tables):
    scored = queries.document_quality(spark, tables)
    assert not re.search("Exchange|Python", get_query_plan(scored))
    texts = dict(collect_rows(load(spark, tables, "documents"), "doc_id", "text"))
    labels = dict(collect_rows(load(spark, tables, "labels"), "doc_id", "quality"))
    rows = collect_rows(scored, "doc_id", *METRIC_COLUMNS, "kept")
    assert_same_rows(
        [row[:-1] for row in rows],
        [(doc_id, *brute_force(text)) for doc_id, text in texts.items()],
    )
    labelled_predictions = [
        (labels[doc_id], kept)
        for doc_id, *_, base_failed, kept in rows
        if doc_id in labels and not base_failed
    ]
    assert np.mean([kept for is_good, kept in labelled_predictions if is_good]) >= 0.99
    assert (
        np.mean([kept for is_good, kept in labelled_predictions if not is_good]) <= 0.1
    )
