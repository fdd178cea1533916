import hashlib
import random
from collections import Counter

import pytest

from streetgauge.llm import queries
from streetgauge.llm.inputs import load
from streetgauge.llm.substrings import remove_repeats, find_repeated_spans
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, table


def brute_force(texts, window):
    """Yield the deduplicated text, word count and removed word count of each text by counting every n-gram."""
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for words, doc_ngrams in zip(tokenized, ngrams, strict=True):
        removed = {
            i
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for i in range(start, start + window)
        }
        yield " ".join(word for i, word in enumerate(words) if i not in removed), len(
            words
        ), len(removed)


@pytest.mark.parametrize(("window", "anchor", "vocabulary"), [(35, 8, 5000), (9, 2, 3)])
def test_remove_repeats_matches_brute_force(window, anchor, vocabulary):
    rng = random.Random(window)
    random_docs = [random_words(rng, rng.randrange(90), vocabulary) for _ in range(90)]
    base = random_words(rng, 300, vocabulary)
    passage = random_words(rng, 60, vocabulary)
    word_lists = [
        *(apply_random_edits(rng, base, 12) for _ in range(8)),
        *(
            random_docs.pop()
            + passage[rng.randrange(20) : rng.randrange(40, 61)]
            + random_docs.pop()
            for _ in range(25)
        ),
        *random_docs,
        *random_docs[:5],
        ["ha"] * window,
        ["ho"] * (window + 1),
        ["tick", "tock"] * window,
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t\x0b\x0c\r"]) for word in words)
        for words in word_lists
    ]
    texts += [None, "", " \n ", "é\u00a0é \x1c \U0001f600\x00"]
    result = remove_repeats(
        with_conflicting_columns(documents(texts)).repartition(5), window, anchor
    )
    expected = [(i, *row) for i, row in enumerate(brute_force(texts, window))]
    assert_same_rows(result.drop("spans"), expected)


def test_repeated_spans_are_maximal_and_meet_min_length():
    rng = random.Random(1)
    long_span, min_span, short_span = (
        random_words(rng, count) for count in (30_000, 35, 34)
    )
    word_lists = [
        ["a", *long_span, "b", *short_span],
        ["c", "d", *long_span, "e", *min_span],
        [*min_span, "f", *short_span],
    ]
    spans = find_repeated_spans(documents(map(" ".join, word_lists)))
    assert_same_rows(
        spans, [(0, 1, 30_001), (1, 2, 30_002), (1, 30_003, 30_038), (2, 0, 35)]
    )


def test_duplicate_rows_and_null_ids_do_not_count_as_repeats():
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x y z"),
        (2, "p q r"),
        (-3, "x y z !"),
    ]
    result = remove_repeats(table("doc_id long, text string", rows), min_words=3)
    assert_same_rows(
        result.select("doc_id", "text"),
        [(1, "a b c"), (None, "a b c"), (2, ""), (-3, "!")],
    )


def test_empty_input_returns_no_rows():
    assert collect_rows(remove_repeats(documents([]))) == []


def test_repeated_passages_query_matches_brute_force(spark, tables):
    ids, texts = zip(
        *collect_rows(load(spark, tables, "documents"), "doc_id", "text"), strict=True
    )
    expected = [
        (
            doc_id,
            word_count,
            removed_count,
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, (deduped_text, word_count, removed_count) in zip(
            ids, brute_force(texts, 35), strict=True
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, tables).drop("n_spans"), expected)
