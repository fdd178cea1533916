import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from streetgauge.llm import queries
from streetgauge.llm.arrays import Ragged
from streetgauge.llm.embeddings import group_similar_embeddings, choose_lsh_params
from streetgauge.llm.inputs import load
from streetgauge.llm.linking import intersection_sizes
from tests.llm.support import compute_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.argwhere(
        np.triu((normalized @ normalized.T >= 0.98) & np.equal.outer(labels, labels), 1)
    ).tolist()
    return [
        (i, n_links, min_id, i == min_id)
        for i, (n_links, min_id) in enumerate(compute_components(len(labels), links))
    ]


def rotate_vector(rng, vector, cosine):
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector / (vector @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal * np.linalg.norm(
        vector
    ) / np.linalg.norm(orthogonal)


def test_links_match_brute_force():
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((600, 64)))
    vectors += [
        3 * rotate_vector(rng, vectors[i], 0.9801 if i % 2 else 0.9799)
        for i in range(400)
    ]
    vectors += [rotate_vector(rng, vectors[500], 0.99) for _ in range(300)] + [
        vectors[501]
    ] * 400
    for _ in range(40):
        vectors.append(rotate_vector(rng, vectors[-1], 0.985))
    vectors = rng.permutation(np.array(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = table(
        VECTORS_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
    )
    assert_same_rows(
        group_similar_embeddings(with_conflicting_columns(df), block_items=64),
        brute_force(vectors, labels),
    )


def test_invalid_and_incomparable_vectors_are_not_linked():
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    singletons = (
        [(vector, 1) for vector in invalid * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 2)]
    )
    rows = [(i, *row) for i, row in enumerate(singletons)]
    rows += [
        (-1, [1e300, 1e300], 3),
        (-1, [1e300, 1e300], 3),
        (-2, [1e-300, 1e-300], 3),
        (None, [1.0, 1.0], 3),
    ]
    expected = [(i, 0, i, True) for i in range(len(singletons))] + [
        (-1, 1, -2, False),
        (-2, 1, -2, True),
    ]
    assert_same_rows(
        group_similar_embeddings(table(VECTORS_SCHEMA, rows)),
        [*expected, (None, 0, None, True)],
    )


def test_empty_input():
    assert collect_rows(group_similar_embeddings(table(VECTORS_SCHEMA, []))) == []


def test_lsh_params_meet_recall_target_at_any_scale():
    for n_vectors in (1, 10**4, 10**11):
        n_bits, n_tables = choose_lsh_params(n_vectors, 0.98, 1e-5)
        assert 2**n_bits > n_vectors and n_bits < 63
        assert (1 - (1 - math.acos(0.98) / math.pi) ** n_bits) ** n_tables <= 1e-5


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 2**32),
    st.integers(1, 90),
    st.integers(1, 90),
    st.sampled_from([3, 40, 5000]),
)
def test_intersection_sizes_match_matrix_product(seed, n_left, n_right, universe_size):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.random((n_sets, universe_size)) < rng.random(universe_size)
        for n_sets in (n_left, n_right)
    )
    ragged_sets = [
        Ragged(np.nonzero(mask)[1], mask.sum(axis=1)) for mask in (left, right)
    ]
    assert np.array_equal(intersection_sizes(*ragged_sets), left.astype(int) @ right.T)


def test_query_matches_brute_force(spark, tables):
    ids, vectors, labels = zip(
        *sorted(collect_rows(load(spark, tables, "embeddings"))), strict=True
    )
    expected = [
        (ids[i], n_links, ids[min_index], kept)
        for i, n_links, min_index, kept in brute_force(np.array(vectors), labels)
    ]
    assert_same_rows(queries.similar_embeddings(spark, tables), expected)
