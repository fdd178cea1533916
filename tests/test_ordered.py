"""Tests that operators on range-partitioned slices match a sequential pass over each key's full history."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streetgauge.operators import ordered
from tests.support import assert_same_rows, collect_rows, table

SCHEMA = "key string, time int, id bigint, value int"
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with a hot key, one time shared by about a third of them, and two distant ID ranges."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, "", "quiet"], [60, 30, 9, 1], k=2_000)
    return [
        (
            key,
            rng.choice([5, rng.randrange(50), rng.randrange(50)]),
            n + n % 2 * 2**62,
            int(rng.random() < 0.1),
        )
        for n, key in enumerate(keys)
    ] + [("flat", 1, -n, 7) for n in range(1, 500)]


def group_histories_by_key(rows) -> dict:
    by_key = defaultdict(list)
    for key, *row in rows:
        by_key[key].append(tuple(row))
    return {key: sorted(history) for key, history in by_key.items()}


def test_slices_are_monotonic_per_key_and_split_hot_keys(rows):
    sliced = collect_rows(
        ordered.with_slice(table(SCHEMA, rows), ["key"], ORDER_COLUMNS).drop("is_cut")
    )
    for history in group_histories_by_key(sliced).values():
        assert [row[-1] for row in history] == sorted(row[-1] for row in history)
    assert max(Counter(row[-1] for row in sliced).values()) < len(rows) / 8


def test_preceding_rows_are_aggregated_across_slices(rows):
    time_if_flagged = when(col("value") == 1, col("time"))
    result = ordered.with_preceding_aggregate(
        table(SCHEMA, rows), ["key"], ORDER_COLUMNS, "seen", F.max, time_if_flagged
    )
    expected = [
        (
            row_id,
            max(
                (time for time, _, value in history[:index] if value == 1), default=None
            ),
        )
        for history in group_histories_by_key(rows).values()
        for index, (_, row_id, _) in enumerate(history)
    ]
    assert_same_rows(result.select("id", "seen"), expected)


def test_row_number_orders_strings_by_code_point():
    texts = ["", " ", '"', "\\", "10", "9", "B", "a", "é", "\uffff", "😀"] + [
        f"41.{n}" for n in range(200)
    ]
    numbered_df = ordered.with_row_number(
        table("text string", [(text,) for text in texts]), [], ["text"], "position"
    )
    assert_same_rows(
        numbered_df, [(text, n) for n, text in enumerate(sorted(texts), 1)]
    )


@pytest.mark.parametrize("shortest", [1, 12])
def test_runs_are_merged_across_slices(rows, shortest):
    result = ordered.find_runs(
        table(SCHEMA, rows),
        ["key"],
        ORDER_COLUMNS,
        continues=lambda prev, curr: prev["value"] == curr["value"],
        step=lambda prev, curr: curr["time"] - prev["time"],
        keep=col("n") >= shortest,
    )
    expected = []
    for key, history in group_histories_by_key(rows).items():
        runs = [
            list(run) for _, run in itertools.groupby(history, key=lambda row: row[2])
        ]
        for run, next_id in zip(
            runs, [run[0][1] for run in runs[1:]] + [None], strict=True
        ):
            if len(run) >= shortest:
                expected.append(
                    (
                        key,
                        run[0][1],
                        run[-1][1],
                        len(run),
                        run[-1][0] - run[0][0],
                        next_id,
                    )
                )
    columns = (col(f"{name}.id").alias(name) for name in ("first", "last"))
    assert_same_rows(
        result.select("key", *columns, "n", "steps", "following.id"), expected
    )


def test_row_number_handles_empty_input():
    assert ordered.with_row_number(
        table(SCHEMA, []), ["key"], ORDER_COLUMNS, "position"
    ).isEmpty()
