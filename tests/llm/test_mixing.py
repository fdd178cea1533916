import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from streetgauge.llm import queries
from streetgauge.llm.inputs import load
from streetgauge.llm.mixing import (
    LEVELS,
    MixConfig,
    allocate_quotas,
    build_training_mix,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows, table

SUPPLY_SCHEMA = "domain string, lang string, source string, tokens long"


def brute_force_quotas(supply, config, budget, depth=0):
    """Allocate the budget by weight, repeatedly redistributing any shortfall to siblings with spare capacity."""
    if depth == len(LEVELS):
        return {leaf: int(round(budget, 6)) for leaf in supply}
    children = defaultdict(dict)
    for leaf, tokens in supply.items():
        children[leaf[depth]][leaf] = tokens
    weights = {
        name: config.weights.get(LEVELS[depth], {}).get(name, config.default_weight)
        for name in children
    }
    capacity = {
        name: config.max_epochs * sum(leaves.values())
        for name, leaves in children.items()
    }
    allocated = {}
    while weights:
        shares = {
            name: (budget - sum(allocated.values())) * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        allocated |= {
            name: capacity[name] for name in weights if capacity[name] < shares[name]
        } or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in allocated
        }
    child_quotas = [
        brute_force_quotas(children[name], config, allocated[name], depth + 1)
        for name in children
    ]
    return {leaf: quota for quotas in child_quotas for leaf, quota in quotas.items()}


def brute_force_mix(docs, config):
    """Yield ``(doc_id, domain, epoch)``, filling each leaf's quota epoch by epoch with documents in hash order."""
    hashes_col = array(
        *(
            xxhash64(lit(config.seed), lit(epoch), "doc_id")
            for epoch in range(config.max_epochs)
        )
    )
    docs_by_leaf = defaultdict(list)
    for doc_id, text, lang, source, hashes in collect_rows(
        docs.select("doc_id", "text", "lang", "source", hashes_col)
    ):
        if split_words(text):
            docs_by_leaf[config.domains.get(source, "other"), lang, source].append(
                (doc_id, len(split_words(text)), hashes)
            )
    supply = {
        leaf: sum(n_tokens for _, n_tokens, _ in leaf_docs)
        for leaf, leaf_docs in docs_by_leaf.items()
    }
    for leaf, quota in brute_force_quotas(
        supply, config, config.share * sum(supply.values())
    ).items():
        for epoch in range(config.max_epochs):
            for _, doc_id, n_tokens in sorted(
                (hashes[epoch], doc_id, n_tokens)
                for doc_id, n_tokens, hashes in docs_by_leaf[leaf]
            ):
                if quota > 0:
                    quota -= n_tokens
                    yield doc_id, leaf[0], epoch


def test_shortfall_is_redistributed_to_siblings_before_parent_level():
    supply = [("a", "en", "s", 10), ("a", "en", "t", 500), ("a", "de", "s", 500)]
    supply += [("b", "en", "u", 5000), ("z", "en", "v", 9)]
    config = MixConfig(weights={"domain": {"z": 0}}, tokens=400)
    quotas_by_budget = {
        400: [10, 90, 100, 200, 0],
        3000: [10, 500, 500, 1990, 0],
        10**15: [10, 500, 500, 5000, 0],
    }
    for budget, quotas in quotas_by_budget.items():
        expected = [(*leaf, quota) for leaf, quota in zip(supply, quotas, strict=True)]
        allocated = allocate_quotas(
            table(SUPPLY_SCHEMA, supply), replace(config, tokens=budget)
        )
        assert_same_rows(allocated, expected)
        assert "NestedLoop" not in get_query_plan(allocated)


def test_training_mix_matches_brute_force():
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["a", "b", "c", None]
    texts = [None, "", " ", *("w " * count for count in range(1, 60))]
    rows = [
        (
            i,
            rng.choice(texts),
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
            0,
        )
        for i in range(3000)
    ]
    docs = with_conflicting_columns(
        table(DOCUMENTS_SCHEMA, [*rows, (-1, "w " * 50_000, "en", "hot", 0)])
    )
    weights = {"domain": {"books": 2.0}, "lang": {"de": 3.0}, "source": {"a": 5.0}}
    config = MixConfig(
        {"a": "books", "b": "books"}, weights, share=1.1, max_epochs=3, seed=7
    )
    mixed = build_training_mix(docs.repartition(7), config)
    assert sorted(mixed.columns) == sorted([*docs.columns, "domain"])
    assert_same_rows(
        mixed.select("doc_id", "domain", "epoch"), brute_force_mix(docs, config)
    )


def test_rows_with_same_id_are_sampled_together():
    docs = table(
        DOCUMENTS_SCHEMA,
        [(doc_id, None, "en", "web", 1) for doc_id in [None, *range(19)] * 2],
    )
    mixed = build_training_mix(docs, MixConfig(tokens=21), tokens=col("n_chars"))
    assert list(Counter(collect_rows(mixed, "doc_id")).values()) == [2] * 11


def test_empty_input():
    assert collect_rows(build_training_mix(documents([]), MixConfig())) == []


@pytest.mark.parametrize(
    "fault",
    [{"weights": {"lang": {"en": -1}}}, {"weights": {"host": {}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(fault):
    with pytest.raises(ValueError):
        MixConfig(**fault)


def test_query_matches_brute_force(spark, tables):
    mixed = queries.mixed_sources(spark, tables)
    assert "hashpartitioning" not in get_query_plan(mixed)
    expected = brute_force_mix(load(spark, tables, "documents"), queries.TRAINING_MIX)
    assert_same_rows(mixed.select("doc_id", "domain", "epoch"), expected)
