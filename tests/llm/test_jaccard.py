import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from streetgauge.llm import jaccard, linking, queries
from streetgauge.llm.arrays import Ragged
from streetgauge.llm.inputs import load
from streetgauge.sources.scratch import written
from tests.llm.support import (
    documents,
    apply_random_edits,
    compute_components,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, table


def brute_force(texts, threshold="0.75", width=5):
    """Compute ``(doc_id, n_shingles, n_links, component_id)`` for each text by comparing all pairs."""
    tokenized = [split_words(text and text.encode().lower().decode()) for text in texts]
    shingle_sets = [
        {" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {""}
        for words in tokenized
    ]
    min_similarity = Fraction(threshold)
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]
    return [
        (i, len(shingle_sets[i]), *group)
        for i, group in enumerate(compute_components(len(shingle_sets), links))
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "block_items"), [("0.75", 5, 16), ("0.4", 1, 1024)]
)
def test_groups_match_brute_force(threshold, width, block_items):
    rng = random.Random(width)
    base = random_words(rng, 120)
    boilerplate = random_words(rng, 50)
    edit_chain = [random_words(rng, 90)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    word_lists = [
        *(apply_random_edits(rng, base, rng.randrange(6)) for _ in range(120)),
        *(boilerplate + random_words(rng, rng.randrange(40)) for _ in range(60)),
        *(random_words(rng, rng.randrange(1, 12), 2) for _ in range(80)),
        *edit_chain,
    ]
    texts = [
        *map(" ".join, word_lists),
        None,
        None,
        "",
        "",
        " \n",
        "One  Two",
        "one\ttwo ",
        "É a",
        "é a",
        "one\u00a0two",
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(documents(texts)).repartition(5)
    groups = jaccard.group_similar_documents(docs, float(threshold), width, block_items)
    assert_same_rows(groups, brute_force(texts, threshold, width))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated():
    rng = random.Random(2)
    long_doc = random_words(rng, 60_000)
    word_lists = [
        list("abcdefg"),
        list("abcdefgh"),
        list("abcdef"),
        long_doc,
        long_doc[:30_000],
        apply_random_edits(rng, long_doc, 50),
    ]
    result = jaccard.group_similar_documents(documents(map(" ".join, word_lists)))
    assert_same_rows(
        result.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 3])
    )


def test_salting_large_duplicate_group_preserves_all_links():
    words = random_words(random.Random(3), 40)
    texts = [" ".join(words)] * 12_000 + [" ".join(words[1:]), " ".join(words[:20])]
    expected = [(i, 12_000, 0) for i in range(12_001)] + [(12_001, 0, 12_001)]
    assert_same_rows(
        jaccard.group_similar_documents(documents(texts)).drop("n_shingles"), expected
    )


def test_templated_pages_are_compared_only_with_base_template(monkeypatch):
    def record_visits(df):
        visits.append(written(original_visits(df)))
        return visits[0]

    rng = random.Random(4)
    visits = []
    original_visits = linking._visits
    monkeypatch.setattr(linking, "_visits", record_visits)
    template = random_words(rng, 84)
    texts = [
        " ".join(template + random_words(rng, 20 * (page > 0), 10**9))
        for page in range(1000)
    ]
    groups = jaccard.group_similar_documents(documents(texts), block_items=16)
    assert_same_rows(
        groups.drop("n_shingles"),
        [(0, 999, 0), *((page, 1, 0) for page in range(1, 1000))],
    )
    assert visits[0].count() < 2 * len(texts)


def test_duplicate_and_null_ids():
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (2**62, "x y"),
        (2**62, "p q"),
        (-3, "X Y"),
    ]
    result = jaccard.group_similar_documents(table("doc_id long, text string", rows))
    assert_same_rows(
        result, [(1, 1, 0, 1), (None, 1, 0, None), (2**62, 1, 1, -3), (-3, 1, 1, -3)]
    )


def test_empty_input():
    assert collect_rows(jaccard.group_similar_documents(documents([]))) == []


def test_prefix_grows_while_shingles_are_rare_and_verification_is_expensive():
    all_rare = [2] * 1000
    rare_then_common = [2] * 253 + [10**6] * 747
    short = [2] * 8
    frequencies = Ragged(
        np.array(all_rare + rare_then_common + short), np.array([1000, 1000, 8])
    )
    assert jaccard.choose_prefix_matches(
        frequencies, np.array([750, 750, 6])
    ).tolist() == [jaccard.MAX_MATCHES, 3, 1]


def test_query_matches_brute_force(spark, tables):
    ids, texts = zip(
        *sorted(collect_rows(load(spark, tables, "documents"), "doc_id", "text")),
        strict=True,
    )
    expected = [
        (ids[i], n_shingles, ids[min_index], n_links)
        for i, n_shingles, n_links, min_index in brute_force(texts)
    ]
    assert_same_rows(queries.similar_documents(spark, tables), expected)
