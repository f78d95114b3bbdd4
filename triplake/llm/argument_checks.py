"""JSON Schema validation implemented as a column expression."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from triplake.llm.expressions import let, named_struct

Schema = Mapping[str, Any]

_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of ``path: keyword``, empty if it is valid.

    Unsupported schema keywords raise ``ValueError`` so that no constraint is silently skipped.
    """
    unsupported = schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATIONS
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"the schema at {path} needs checks that are not supported: {schema}"
        )

    def collect_violations(decoded: Column) -> Column:
        members = decoded["members"]
        checks = _keyword_checks(decoded, schema)
        messages = (
            when(is_violated, f"{path}: {keyword}") for keyword, is_violated in checks
        )
        violations = [array_compact(array(*messages)).cast("array<string>")]
        for name, subschema in schema.get("properties", {}).items():
            property_violations = find_violations(
                try_element_at(members, lit(name)), subschema, f"{path}.{name}"
            )
            violations.append(
                when(map_contains_key(members, name), property_violations)
            )
        if "items" in schema:
            items = try_variant_get(value, "$", "array<variant>")
            item_violations = transform(
                items, lambda item: find_violations(item, schema["items"], f"{path}[]")
            )
            violations.append(array_distinct(flatten(item_violations)))
        return flatten(array_compact(array(*violations)))

    return let(_decode_value(value), collect_violations)


def _decode_value(value: Column) -> Column:
    """Decode a variant once into a struct of the fields needed by the keyword checks."""

    def build_struct(json_text: Column) -> Column:
        type_cases = (
            when(json_text.startswith(char), name)
            for char, name in _TYPE_BY_FIRST_CHAR.items()
        )
        json_type = coalesce(*type_cases, lit("number"))
        return named_struct(
            written=json_text,
            kind=json_type,
            number=when(json_type == "number", json_text.try_cast("double")),
            text=when(json_type == "string", try_variant_get(value, "$", "string")),
            members=when(
                json_type == "object",
                try_variant_get(value, "$", "map<string, variant>"),
            ),
        )

    return let(coalesce(to_json(value), lit("null")), build_struct)


def _keyword_checks(decoded: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield each non-recursive keyword with its violation condition (null if not applicable)."""
    json_text, json_type, number, text = (
        decoded[field] for field in ("written", "kind", "number", "text")
    )
    keys = map_keys(decoded["members"])

    for keyword, rule in schema.items():
        match keyword:
            case "type":
                allowed_types = [rule] if isinstance(rule, str) else list(rule)
                is_allowed_integer = lit("integer" in allowed_types) & (
                    number % 1
                ).eqNullSafe(0)
                yield keyword, ~(json_type.isin(allowed_types) | is_allowed_integer)
            case "enum":
                options = [
                    to_json(parse_json(lit(json.dumps(option)))) for option in rule
                ]
                yield keyword, ~json_text.isin(options)
            case "minimum":
                yield keyword, number < rule
            case "maximum":
                yield keyword, number > rule
            case "minLength":
                yield keyword, length(text) < rule
            case "maxLength":
                yield keyword, length(text) > rule
            case "pattern":
                yield keyword, ~text.rlike(rule)
            case "required":
                yield from (
                    (f"required {name}", ~array_contains(keys, name)) for name in rule
                )
            case "additionalProperties" if not rule:
                allowed_keys = lit(list(schema.get("properties", {}))).cast(
                    "array<string>"
                )
                yield keyword, array_size(array_except(keys, allowed_keys)) > 0
