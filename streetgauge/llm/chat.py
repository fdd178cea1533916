"""Format tool-use conversations as canonical JSON.

An assistant turn may contain tool calls, and a turn with the ``tool`` role contains the result of one call::

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"page": 2}, "depends_on": ["a"]}</tool_call>
    {"tool_call_id": "b", "content": "..."}

Logs store these in arrival order. This module hash-joins results to their calls by id and sorts them
topologically: a message's independent calls, their results, then the calls that depend on them, and so on.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    first,
    floor,
    forall,
    lag,
    lit,
    parse_json,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_subtract,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)

from streetgauge.llm.json_schema import Schema, matches_schema, has_type
from streetgauge.llm.text import let, hash_bucket, null_to_empty, total
from streetgauge.sources.scratch import written

ROLES = ("system", "user", "assistant", "tool")
_OPEN, _CLOSE = "<tool_call>", "</tool_call>"
_TOOL_CALL_PATTERN = rf"(?s){_OPEN}(.*?)(?:{_CLOSE}|\z)"
_ROWS_PER_TURN = 4


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Schema], part_turns: int = 512
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    ``tools`` maps each tool to the JSON Schema of its arguments. The output has ``messages`` (a compact JSON array
    with sorted keys), ``n_messages``, ``n_calls``, ``n_linked`` (calls with a result) and the distinct
    ``errors``: ``unknown_role``, ``malformed_call``, ``unknown_tool``, ``invalid_arguments``, ``cycle``,
    ``unknown_dependency`` (no such call in this or an earlier message), ``duplicate_call``, ``unanswered_call``,
    ``duplicate_result`` and ``orphan_result``. Invalid turns are reported, never dropped. For each call id, the
    first call is linked to the first result.

    To bound row size, a conversation is split into a new row, with its own ``first_turn``, every ``part_turns``
    turn numbers. A range with far more distinct rows than turn numbers is split earlier, and within it a single turn
    with more than ``part_turns`` rows is split by ``piece``. The turns on either side of it stay together.

    Identical rows are deduplicated. Rows with the same turn are ordered by ``ROLES`` and then by a hash of their
    text. A null turn sorts first, null text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    messages = _assign_turn_positions(turns, part_turns)
    is_result = col("role").eqNullSafe("tool")
    has_calls = col("role").eqNullSafe("assistant") & col("text").contains(_OPEN)
    parsed_calls = transform(
        regexp_extract_all("text", lit(_TOOL_CALL_PATTERN)),
        lambda call: _parse_tool_call(call, tools),
    )
    text_without_calls = btrim(
        regexp_replace("text", _TOOL_CALL_PATTERN, ""), lit(" \n")
    ).alias("text")
    call_turns = written(
        messages.where(has_calls).select(
            "place",
            text_without_calls,
            let(parsed_calls, _with_dependency_levels).alias("calls"),
        )
    )

    calls = call_turns.select(
        "place", posexplode("calls").alias("number", "call")
    ).select("place", "number", "call.*")
    calls = calls.withColumn("link", _call_join_key(col("id")))
    results = _parse_tool_results(messages.where(is_result))
    first_calls = calls.groupBy("link").agg(
        F.min(struct("place", "number", "level", "name")).alias("call")
    )
    first_results = results.groupBy("link").agg(F.min("place").alias("answer"))
    links = first_calls.where(col("link.id").isNotNull()).join(
        first_results.hint("shuffle_hash"), "link", "left"
    )
    links = written(links).hint("shuffle_hash")

    plain_messages = messages.where(~has_calls & ~is_result).select(
        "place",
        to_json(struct(col("text").alias("content"), "role")).alias("json"),
        when(col("place.rank") == 0, "unknown_role").alias("error"),
    )
    entry_dfs = [
        plain_messages,
        _build_call_messages(call_turns),
        _attach_results_to_calls(results, links),
        _find_call_errors(calls, links),
    ]
    return _assemble_conversations(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entry_dfs)
    )


def _assign_turn_positions(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``place``, a struct of each turn's output row key followed by its sort key within that row."""
    turn = col("turn").cast("long")
    first_turn = coalesce(try_subtract(turn, pmod(turn, lit(part_turns))), lit(0))
    turn_range = struct("conv_id", first_turn.alias("first_turn")).alias("stretch")
    keyed_turns = turns.select(
        turn_range,
        turn,
        col("role").cast("string"),
        null_to_empty(col("text")).alias("text"),
    )
    keyed_turns = keyed_turns.withColumn(
        "tie", xxhash64(col("role").isNull(), "role", "text")
    )
    # Wrap the join key in a struct so that the join is null-safe on turn.
    keyed_turns = keyed_turns.withColumn("spot", struct("stretch", "turn"))

    position = struct(
        col("stretch.conv_id"),
        when(col("pieces").isNull(), col("stretch.first_turn"))
        .otherwise(col("start"))
        .alias("first_turn"),
        coalesce(hash_bucket(col("pieces"), col("tie")), lit(0)).alias("piece"),
        "turn",
        array_position(lit(list(ROLES)), null_to_empty(col("role"))).alias("rank"),
        "tie",
    )
    return keyed_turns.join(
        _compute_split_points(keyed_turns, part_turns), "spot", "left"
    ).select(position.alias("place"), "role", "text")


def _compute_split_points(keyed_turns: DataFrame, part_turns: int) -> DataFrame:
    """For each turn in an oversized range, return its output row's ``start`` turn and its number of ``pieces``."""
    max_rows = _ROWS_PER_TURN * part_turns
    size = col("size")
    # Prefilter with a cheap row count so that few ranges need a distinct count.
    large_ranges = written(
        keyed_turns.groupBy("stretch").count().where(col("count") > max_rows)
    )
    turn_sizes = (
        keyed_turns.join(large_ranges, "stretch", "left_semi")
        .groupBy("spot")
        .agg(count_distinct("tie").alias("size"))
    )
    range_window = Window.partitionBy("spot.stretch")
    oversized_ranges = turn_sizes.withColumn(
        "in_stretch", F.sum(size).over(range_window)
    ).where(col("in_stretch") > max_rows)

    # An oversized turn gets its own section. Other turns roll over to a new output row before exceeding the limit.
    ordered_window = range_window.orderBy("spot.turn")
    is_oversized = size > part_turns
    with_boundaries = oversized_ranges.withColumn(
        "opens", is_oversized | lag(is_oversized, 1, False).over(ordered_window)
    )
    sections = with_boundaries.withColumn(
        "section", count_if("opens").over(ordered_window)
    )
    preceding_rows = (
        F.sum(size).over(
            Window.partitionBy("spot.stretch", "section").orderBy("spot.turn")
        )
        - size
    )
    parts = sections.withColumn("part", floor(preceding_rows / (max_rows - part_turns)))
    start = first("spot.turn").over(
        Window.partitionBy("spot.stretch", "section", "part").orderBy("spot.turn")
    )
    return written(
        parts.select(
            "spot", start.alias("start"), ceil(size / part_turns).alias("pieces")
        )
    )


def _call_join_key(call_id: Column) -> Column:
    return struct("place.conv_id", call_id.alias("id"))


def _parse_tool_call(raw_call: Column, tools: Mapping[str, Schema]) -> Column:
    """Parse a call into ``id``, ``name``, ``depends_on``, canonical ``json`` and ``fault`` (its validation error)."""

    def build_call_struct(call: Column, arguments: Column) -> Column:
        call_id, name = (
            try_variant_get(call, f"$.{field}", "string").alias(field)
            for field in ("id", "name")
        )
        schema_checks = [
            when(name == tool, matches_schema(arguments, schema))
            for tool, schema in tools.items()
        ]
        is_malformed = call_id.isNull() | name.isNull()
        error = (
            when(is_malformed, "malformed_call")
            .when(~name.isin(list(tools)), "unknown_tool")
            .when(~coalesce(*schema_checks, lit(True)), "invalid_arguments")
        )
        dependencies = array_compact(
            coalesce(try_variant_get(call, "$.depends_on", "array<string>"), array())
        )
        payload = struct(
            arguments.alias("arguments"),
            call_id,
            name,
            when(is_malformed, raw_call).alias("raw"),
        )
        return struct(
            call_id,
            name,
            dependencies.alias("depends_on"),
            to_json(payload).alias("json"),
            error.alias("fault"),
        )

    def extract_arguments(call: Column) -> Column:
        # Many logs store the arguments as a JSON-encoded string.
        raw_arguments = try_variant_get(call, "$.arguments", "variant")
        decoded = when(
            has_type(raw_arguments, "string"),
            try_parse_json(raw_arguments.try_cast("string")),
        )
        return coalesce(decoded, raw_arguments, parse_json(lit("{}")))

    return let(
        try_parse_json(raw_call),
        lambda call: let(
            extract_arguments(call),
            lambda arguments: build_call_struct(call, arguments),
        ),
    )


def _with_dependency_levels(calls: Column) -> Column:
    """Add a topological ``level`` to each call in a message, using Kahn's algorithm.

    The level is the iteration in which all of the call's dependencies are resolved. Calls in or downstream of a
    cycle sort last and have ``in_cycle`` set.
    """

    def compute_levels(dependencies: Column) -> Column:
        def assign_next_level(levels: Column, level: Column) -> Column:
            def resolve_level(
                current_level: Column, call_dependencies: Column
            ) -> Column:
                return coalesce(
                    current_level,
                    when(
                        forall(
                            call_dependencies,
                            lambda position: levels[position - 1].isNotNull(),
                        ),
                        level,
                    ),
                )

            made_progress = coalesce(array_max(levels), lit(-1)) == level - 1
            return when(
                made_progress, zip_with(levels, dependencies, resolve_level)
            ).otherwise(levels)

        initial_levels = array_repeat(lit(None).cast("int"), F.size(calls))
        return aggregate(
            sequence(lit(0), F.size(calls) - 1), initial_levels, assign_next_level
        )

    def resolve_dependencies(ids: Column) -> Column:
        def find_dependency_positions(call: Column) -> Column:
            positions = transform(
                call["depends_on"],
                lambda dependency_id: array_position(ids, dependency_id).cast("int"),
            )
            return array_remove(positions, 0)

        return transform(calls, find_dependency_positions)

    def with_level(call: Column, level: Column) -> Column:
        return call.withField("level", coalesce(level, F.size(calls))).withField(
            "in_cycle", level.isNull()
        )

    return zip_with(
        calls, let(let(calls["id"], resolve_dependencies), compute_levels), with_level
    )


def _build_call_messages(call_turns: DataFrame) -> DataFrame:
    """Build one assistant message per dependency level. Only the first includes the turn's text."""
    levels = posexplode(sort_array(array_distinct("calls.level"))).alias(
        "step", "level"
    )
    level_calls = F.filter("calls", lambda call: call["level"] == col("level"))["json"]
    message = struct(
        when(col("step") == 0, col("text")).otherwise("").alias("content"),
        lit("assistant").alias("role"),
        transform(
            level_calls,
            lambda call: coalesce(try_parse_json(call), call.cast("variant")),
        ).alias("tool_calls"),
    )
    steps = call_turns.select("*", levels)
    return steps.select(
        "place",
        "level",
        to_json(message).alias("json"),
        F.size(level_calls).alias("calls"),
    )


def _parse_tool_results(messages: DataFrame) -> DataFrame:
    """Extract each result's join key (``link``) and ``content``, falling back to the raw text if it is malformed."""
    result = try_parse_json("text")
    content = coalesce(try_variant_get(result, "$.content", "string"), "text").alias(
        "content"
    )
    return messages.select(
        "place",
        _call_join_key(try_variant_get(result, "$.tool_call_id", "string")).alias(
            "link"
        ),
        content,
    )


def _attach_results_to_calls(results: DataFrame, links: DataFrame) -> DataFrame:
    """Position each linked result after its call. Orphan and duplicate results keep their original position."""
    is_linked = col("place").eqNullSafe(col("answer"))
    message = struct(
        "content",
        "call.name",
        lit("tool").alias("role"),
        col("link.id").alias("tool_call_id"),
    )
    return results.join(links, "link", "left").select(
        when(is_linked, col("call.place")).otherwise(col("place")).alias("place"),
        when(is_linked, col("call.level")).alias("level"),
        when(is_linked, col("call.number")).alias("answers"),
        to_json(message).alias("json"),
        when(col("call").isNull(), "orphan_result")
        .when(~is_linked, "duplicate_result")
        .alias("error"),
    )


def _find_call_errors(calls: DataFrame, links: DataFrame) -> DataFrame:
    is_first = (col("place") == col("call.place")) & (
        col("number") == col("call.number")
    )
    errors = array(
        "fault",
        when(col("in_cycle"), "cycle"),
        when(~is_first, "duplicate_call").when(
            is_first & col("answer").isNull(), "unanswered_call"
        ),
    )
    call_errors = calls.join(links, "link", "left").select(
        "place", explode(array_compact(errors)).alias("error")
    )
    dependencies = calls.select("place", explode("depends_on").alias("id")).withColumn(
        "link", _call_join_key(col("id"))
    )
    unresolved = dependencies.join(links, "link", "left").where(
        col("call").isNull() | (col("call.place") > col("place"))
    )
    return call_errors.union(unresolved.select("place", lit("unknown_dependency")))


def _assemble_conversations(entries: DataFrame) -> DataFrame:
    entry = struct(
        "place.turn", "place.rank", "place.tie", "level", "answers", "json", "calls"
    )
    parts = entries.groupBy("place.conv_id", "place.first_turn", "place.piece").agg(
        sort_array(collect_set(when(col("json").isNotNull(), entry))).alias("entries"),
        sort_array(collect_set("error")).alias("errors"),
    )
    return parts.select(
        "conv_id",
        "first_turn",
        "piece",
        concat(lit("["), concat_ws(",", "entries.json"), lit("]")).alias("messages"),
        F.size("entries").cast("long").alias("n_messages"),
        total(array_compact("entries.calls")).alias("n_calls"),
        F.size(array_compact("entries.answers")).cast("long").alias("n_linked"),
        "errors",
    )
