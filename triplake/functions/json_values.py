"""Lossless parsing of saved JSON responses.

Parsing into a struct conflates missing keys with nulls. Parsing into a map of strings conflates
``"7"`` with ``7`` and normalizes ``1.50`` to ``1.5``; a variant also normalizes numbers and sorts
keys. To avoid this, one regex replacement *tags* each string and number with a colon before
Spark parses the body::

    "card"  ->  ":card"            1.50  ->  "1.50:"

A tagged value passes through ``from_json`` unchanged, and its first character identifies its JSON
type. These functions take and return tagged values; :func:`as_text`, :func:`as_json` and
:func:`as_number` convert them back to regular columns. JSON null maps to SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    regexp_replace,
    rtrim,
    substr,
    to_json,
    trim,
    when,
    xxhash64,
)

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SCALAR = rf'"({_STRING_CONTENT})(?:"|\\?\z)|({_NUMBER})(?!\s*+:)'
_TAGGED_SCALAR = rf'"(?:([^":]++):"|:({_STRING_CONTENT})("))'

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_SCHEMA = "map<string,string>"


def parse_object(body: Column) -> Column:
    """Parse a body into a map, or return null unless it is exactly one complete JSON object.

    Spark's parser ignores content after the first value. To detect it, the body's hash is
    appended as a sentinel, and the body is valid only if that sentinel is the next value parsed.
    """
    sentinel = xxhash64(body).cast("string")
    tagged = regexp_replace(body, _SCALAR, '"$2:$1"')
    with_sentinel = concat(lit("["), tagged, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(with_sentinel, f"array<{_OBJECT_SCHEMA}>", _STANDARD_JSON)
    validated = F.filter(
        array(parsed), lambda values: get(values, 1)["seal"] == sentinel
    )
    return get(get(validated, 0), 0)


def object_members(value: Column) -> Column:
    """Parse a JSON object into a map keyed by tagged member name."""
    return from_json(value, _OBJECT_SCHEMA)


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return from_json(value, "array<string>")


def get_member(members: Column, key: str, default: str | None = None) -> Column:
    """Return a top-level member. The ``default`` string applies to missing keys, not nulls."""
    value = members[f":{key}"]
    if default is None:
        return value
    return when(~map_contains_key(members, f":{key}"), f":{default}").otherwise(value)


def json_type(value: Column) -> Column:
    """Return the type: ``null``, ``string``, ``object``, ``array``, ``number`` or ``boolean``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.endswith(":"), "number")
        .otherwise("boolean")
    )


def as_text(value: Column) -> Column:
    """Return strings unescaped, numbers verbatim, and other values as compact JSON."""
    return when(value.startswith(":"), substr(value, lit(2))).otherwise(
        _strip_tags(value)
    )


def as_json(value: Column) -> Column:
    """Serialize any value, including ``null``, as compact JSON."""
    json_array = to_json(array(substr(value, lit(2))))
    return (
        when(value.isNull(), "null")
        .when(value.startswith(":"), trim(json_array, lit("[]")))
        .otherwise(_strip_tags(value))
    )


def as_number(value: Column, sql_type: str) -> Column:
    """Cast a JSON number to ``sql_type``, returning null for failed casts and numeric strings."""
    return when(json_type(value) == "number", rtrim(value, lit(":")).try_cast(sql_type))


def _strip_tags(value: Column) -> Column:
    """Return the untagged JSON text of a non-string value."""
    return when(value.endswith(":"), rtrim(value, lit(":"))).otherwise(
        _unescape_surrogates(regexp_replace(value, _TAGGED_SCALAR, "$1$3$2$3"))
    )


def _unescape_surrogates(text: Column) -> Column:
    """Decode the surrogate escapes that Spark adds to nested JSON, preserving other escapes.

    The text is encoded as a JSON string, one level of escaping is removed from the surrogates
    only, and the result is parsed again.
    """
    unescaped = regexp_replace(to_json(array(text)), r"(\\{4})|\\(\\uD[89A-F])", "$1$2")
    return array_elements(unescaped)[0]
