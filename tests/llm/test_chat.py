"""Tests for conversation formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from streetgauge.llm.chat import format_conversations
from streetgauge.llm.inputs import load
from streetgauge.llm.json_schema import matches_schema
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan, collect_rows, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    },
    "now": True,
}


def call(call_id, *dependencies, name="now", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": dependencies,
        "arguments": arguments or {},
    }
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id, content="done"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def formatted(*conversations):
    rows = [
        (i, turn, *message)
        for i, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    return (
        format_conversations(
            with_conflicting_columns(table(TURNS_SCHEMA, rows * 2)), TOOLS
        )
        .orderBy("conv_id")
        .collect()
    )


def test_formats_calls_and_results_in_dependency_order_as_canonical_json():
    calls = call(
        "b", "a", name="add", arguments='{"z": {"y": null, "é": [1]}, "a": 2.50}'
    ) + call("a")
    early_result = result("b", {"sum": 3})
    late_result = result("a")
    (row,) = formatted(
        [
            ("user", 'Hi "you"\n'),
            early_result,
            ("assistant", f"Wait.\n{calls}"),
            ("user", "?"),
            late_result,
        ]
    )
    add_call = {
        "id": "b",
        "name": "add",
        "arguments": {"a": 2.5, "z": {"y": None, "é": [1]}},
    }
    assert row.messages == to_canonical_json(
        [
            {"role": "user", "content": 'Hi "you"\n'},
            {
                "role": "assistant",
                "content": "Wait.",
                "tool_calls": [{"id": "a", "name": "now", "arguments": {}}],
            },
            {"role": "tool", "tool_call_id": "a", "name": "now", "content": "done"},
            {"role": "assistant", "content": "", "tool_calls": [add_call]},
            {
                "role": "tool",
                "tool_call_id": "b",
                "name": "add",
                "content": '{"sum":3}',
            },
            {"role": "user", "content": "?"},
        ]
    )
    assert (row.n_messages, row.n_calls, row.n_linked, row.errors) == (6, 2, 2, [])


def test_calls_follow_results_of_their_dependencies():
    rng, graphs = random.Random(0), [
        {str(i): [str(i - 1)] * (i > 0) for i in range(150)}
    ]
    graphs += [
        {str(i): [str(j) for j in range(i) if rng.random() < 0.2] for i in range(15)}
        for _ in range(30)
    ]
    shuffled = [rng.sample(sorted(graph.items()), len(graph)) for graph in graphs]
    conversations = [
        [
            ("assistant", "".join(call(i, *deps) for i, deps in nodes)),
            *(result(i) for i, _ in nodes),
        ]
        for nodes in shuffled
    ]
    for graph, row in zip(graphs, formatted(*conversations), strict=True):
        called, answered = set(), set()
        for message in json.loads(row.messages):
            for tool_call in message.get("tool_calls", []):
                assert set(graph[tool_call["id"]]) <= answered
                called.add(tool_call["id"])
            answered |= {message.get("tool_call_id")} & called
        assert answered == set(graph) and not row.errors


def test_reports_each_error_without_dropping_messages():
    cases = {
        "unknown_role": [(None, None)],
        "malformed_call": [("assistant", '<tool_call>{"id": ')],
        "unknown_tool": [("assistant", call("a", name="fly")), result("a")],
        "invalid_arguments": [
            ("assistant", call("a", name="add", arguments={"a": "1"})),
            result("a"),
        ],
        "cycle": [
            ("assistant", call("a", "b") + call("b", "a")),
            result("a"),
            result("b"),
        ],
        "unknown_dependency": [
            ("assistant", call("a", "b")),
            result("a"),
            ("assistant", call("b", "a")),
            result("b"),
        ],
        "duplicate_call": [
            ("assistant", call("a")),
            result("a"),
            ("assistant", call("a")),
        ],
        "unanswered_call": [("assistant", call("a")), ("user", call("b"))],
        "duplicate_result": [("assistant", call("a")), result("a"), result("a")],
        "orphan_result": [result("a"), ("tool", "not JSON"), ("tool", None)],
    }
    rows = formatted(*cases.values())
    assert [(row.errors, len(json.loads(row.messages))) for row in rows] == [
        ([e], len(t)) for e, t in cases.items()
    ]


def test_splits_long_and_skewed_conversations_into_bounded_rows():
    rows = [(1, turn, "user", str(turn)) for turn in range(-3, 95)] + [
        (None, None, "user", str(i)) for i in range(500)
    ]
    rows += [
        (2, 0, "assistant", "x" * 10**6),
        (2, 0, "user", "tie"),
        (2, None, "user", "first"),
    ]
    rows += [(None, None, "assistant", call("a")), (None, 10**12, *result("a"))]
    parts = (
        format_conversations(table(TURNS_SCHEMA, rows), TOOLS, part_turns=10)
        .orderBy("first_turn", "piece")
        .collect()
    )

    def get_contents(conv_id):
        return [
            message["content"]
            for part in parts
            if part.conv_id == conv_id
            for message in json.loads(part.messages)
        ]

    assert get_contents(1) == list(map(str, range(-3, 95)))
    assert get_contents(2) == ["first", "tie", "x" * 10**6]
    assert sorted(get_contents(None)) == sorted(["", "done", *map(str, range(500))])
    assert max(part.n_messages for part in parts) <= 40 and not any(
        part.errors for part in parts
    )


def test_duplicate_rows_do_not_split_conversation():
    rows = [(1, turn, "user", str(turn)) for turn in range(8)]
    parts = format_conversations(table(TURNS_SCHEMA, rows + [rows[3]] * 3000), TOOLS)
    assert collect_rows(parts, "messages") == [
        (to_canonical_json([{"role": "user", "content": text} for *_, text in rows]),)
    ]


def test_only_oversized_turns_are_split():
    rows = [
        (1, turn, "user", f"{turn} {i}")
        for turn in range(8)
        for i in range(100 if turn == 3 else 1)
    ]
    rows += [(2, turn, "user", f"{turn} {i}") for turn in range(10) for i in range(9)]
    parts = format_conversations(table(TURNS_SCHEMA, rows), TOOLS, part_turns=10)
    parts = parts.orderBy("conv_id", "first_turn", "piece").collect()
    unsplit_parts = [
        (part.conv_id, part.first_turn, part.n_messages)
        for part in parts
        if part.first_turn != 3
    ]
    assert unsplit_parts == [(1, 0, 3), (1, 4, 4), (2, 0, 36), (2, 4, 27), (2, 7, 27)]
    assert max(part.n_messages for part in parts) <= 40
    contents = [
        message["content"] for part in parts for message in json.loads(part.messages)
    ]
    assert sorted(contents) == sorted(text for *_, text in rows)
    assert [int(text.split()[0]) for text in contents] == [turn for _, turn, *_ in rows]


def test_empty_input_without_tools():
    assert collect_rows(format_conversations(table(TURNS_SCHEMA, []), {})) == []


def test_json_schema_keywords():
    schema = {
        "type": "object",
        "required": ["a.b"],
        "additionalProperties": {"type": "boolean"},
        "properties": {
            "a.b": {"type": ["integer", "null"], "minimum": 1, "maximum": 3},
            "s": {"minLength": 1, "maxLength": 2, "pattern": "^x"},
            "list": {
                "type": "array",
                "maxItems": 2,
                "items": {"anyOf": [{"enum": ["u", 1]}, {"type": "object"}]},
            },
        },
    }
    valid = [{}, {"a.b": None}, {"a.b": 3.0}, {"s": "xé"}, {"s": 12345}]
    valid += [{"list": [1, {}]}, {"list": []}, {"more": True}]
    invalid = [{"a.b": value} for value in (0, 4, 1.5, "1", True, [1])] + [
        {"s": value} for value in ("", "xxx", "y")
    ]
    invalid += [{"list": value} for value in (["1"], [None], [1, 1, 1], "u", None)] + [
        {"more": 1}
    ]
    cases = [
        ({"a.b": 1} | fields, group is valid)
        for group in (valid, invalid)
        for fields in group
    ]
    cases += [(value, False) for value in ({}, [], 1, None)]
    df = table("value string", [(json.dumps(value),) for value, _ in cases])
    validated_df = df.select("value", matches_schema(parse_json("value"), schema))
    assert_same_rows(
        validated_df, [(json.dumps(value), is_valid) for value, is_valid in cases]
    )
    with pytest.raises(ValueError):
        matches_schema(col("value"), {"oneOf": []})


def test_preserves_conversations_without_tool_calls(spark, tables):
    turns = load(spark, tables, "conversations")
    expected = {}
    for conv_id, _, role, text in sorted(collect_rows(turns)):
        expected.setdefault(conv_id, []).append({"role": role, "content": text})
    parts = format_conversations(turns, TOOLS)
    assert "Python" not in get_query_plan(parts)
    assert_same_rows(
        parts.select("conv_id", "messages"),
        [(i, to_canonical_json(messages)) for i, messages in expected.items()],
    )
