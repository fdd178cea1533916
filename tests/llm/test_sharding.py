import hashlib
from collections import Counter

import pytest
import xxhash

from streetgauge.llm import queries
from streetgauge.llm.inputs import load
from streetgauge.llm.sharding import (
    DEFAULT_NUM_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan, collect_rows, table

NAMES = [f"{number:02d}" for number in range(50)]


def hash_to_slot(key):
    digest = (
        42
        if key is None
        else int.from_bytes(
            xxhash.xxh64_digest(str(key).encode(), seed=42), signed=True
        )
    )
    return digest % DEFAULT_NUM_SLOTS


def test_lookup_table_is_balanced_order_independent_and_respects_weights():
    slot_counts = Counter(build_lookup_table(NAMES))
    assert (
        set(slot_counts) == set(NAMES)
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )
    assert build_lookup_table(NAMES[::-1]) == build_lookup_table(NAMES)
    assert Counter(build_lookup_table({"large": 3, "small": 1}, 101)) == {
        "large": 76,
        "small": 25,
    }


def test_removing_shard_reassigns_few_slots_of_other_shards():
    assignments = zip(
        build_lookup_table(NAMES), build_lookup_table(NAMES[1:]), strict=True
    )
    assert (
        sum(before not in (after, NAMES[0]) for before, after in assignments)
        < 0.01 * DEFAULT_NUM_SLOTS
    )


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), ([""], 7), ({"a": 0}, 7), (NAMES, 100), (NAMES, 47), (NAMES, 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_writes_edge_case_rows_to_assigned_shards(work):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id in (None, -1, 7, 7, 2**62)
        for text in (None, "", "é" * 10**6)
    ]
    docs = with_conflicting_columns(table(DOCUMENTS_SCHEMA, rows))
    shard_by_slot = build_lookup_table(NAMES)
    sharded_df = write_shards(docs, work, NAMES)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert_same_rows(
        sharded_df.select("doc_id", "text", "shard"),
        [(*row[:2], shard_by_slot[hash_to_slot(row[0])]) for row in rows],
    )
    assert "hashpartitioning" not in get_query_plan(assign_shards(docs, NAMES))


def test_empty_input(work):
    assert collect_rows(write_shards(documents([]), work, NAMES)) == []


def test_query_round_trips_all_documents(spark, tables):
    shard_by_slot = build_lookup_table(queries.SHARDS)
    expected = [
        (
            doc_id,
            hash_to_slot(doc_id),
            shard_by_slot[hash_to_slot(doc_id)],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in collect_rows(
            load(spark, tables, "documents"), "doc_id", "text"
        )
    ]
    assert_same_rows(queries.sharded_documents(spark, tables), expected)
