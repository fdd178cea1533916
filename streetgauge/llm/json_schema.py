"""Validate variant columns against a JSON Schema using Spark expressions."""

import json
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    forall,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    regexp_extract,
    schema_of_variant,
    to_json,
    when,
)

from streetgauge.llm.text import constant

_ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}

Schema = Mapping[str, object] | bool


def has_type(value: Column, json_type: str) -> Column:
    """Check whether a variant has the given JSON type. A missing value has type ``null``."""
    variant_type = coalesce(
        regexp_extract(schema_of_variant(value), "^[A-Z]+", 0), lit("VOID")
    )
    if json_type == "integer":
        return has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    if json_type == "number":
        return variant_type.isin("BIGINT", "DECIMAL", "DOUBLE")
    if json_type not in ("array", "boolean", "null", "object", "string"):
        raise ValueError(f"JSON has no type {json_type!r}")
    return variant_type == ("VOID" if json_type == "null" else json_type.upper())


def matches_schema(value: Column, schema: Schema) -> Column:
    """Check whether a variant conforms to ``schema``. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return lit(schema)
    checks = [
        _check_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATION_KEYWORDS
    ]
    # A check is null when its keyword does not apply to the value's type, which counts as passing.
    return _all_of([coalesce(check, lit(True)) for check in checks])


def _all_of(checks: list[Column]) -> Column:
    return reduce(operator.and_, checks, lit(True))


def _any_of(checks: list[Column]) -> Column:
    return reduce(operator.or_, checks, lit(False))


def _check_keyword(value: Column, keyword: str, schema: Mapping) -> Column:
    def cast_if_type(json_type: str, spark_type: str) -> Column:
        return when(has_type(value, json_type), value.try_cast(spark_type))

    constraint = schema[keyword]
    within_bound = operator.ge if keyword.startswith("min") else operator.le
    match keyword:
        case "type":
            return _any_of(
                [
                    has_type(value, json_type)
                    for json_type in (
                        [constraint] if isinstance(constraint, str) else constraint
                    )
                ]
            )
        case "anyOf":
            return _any_of(
                [matches_schema(value, subschema) for subschema in constraint]
            )
        case "enum":
            return _any_of(
                [
                    to_json(value) == to_json(parse_json(lit(json.dumps(option))))
                    for option in constraint
                ]
            )
        case "minimum" | "maximum":
            return within_bound(cast_if_type("number", "double"), constraint)
        case "minLength" | "maxLength":
            return within_bound(length(cast_if_type("string", "string")), constraint)
        case "pattern":
            return cast_if_type("string", "string").rlike(constraint)
        case "minItems" | "maxItems":
            return within_bound(
                array_size(cast_if_type("array", "array<variant>")), constraint
            )
        case "items":
            return forall(
                cast_if_type("array", "array<variant>"),
                lambda item: matches_schema(item, constraint),
            )

    properties = cast_if_type("object", "map<string, variant>")
    match keyword:
        case "required":
            return _all_of([map_contains_key(properties, name) for name in constraint])
        case "properties":
            checks = {
                name: matches_schema(properties[name], subschema)
                for name, subschema in constraint.items()
            }
            return _all_of(
                [
                    ~map_contains_key(properties, name) | check
                    for name, check in checks.items()
                ]
            )
        case "additionalProperties":
            additional_keys = array_except(
                map_keys(properties),
                constant(list(schema.get("properties", {})), "array<string>"),
            )
            return forall(
                additional_keys,
                lambda name: matches_schema(properties[name], constraint),
            )
    raise ValueError(f"the schema keyword {keyword!r} is not supported")
