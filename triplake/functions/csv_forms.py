"""Regex-based field validation and line classification for trip CSV files.

Every comma is a delimiter, with no quoting or trimming. A field is valid if it is empty or
matches the pattern for its kind. Spark's CSV reader cannot validate this because it silently
pads short lines, drops extra fields and accepts formats such as ``1e3``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, split, when

from triplake.feeds import Field, FieldKind

HEADER_PREFIX = "VendorID"

# Line classifications. GOOD, LONG and BAD apply to data lines.
NO_DATA = "no_data"
GOOD = "good"
LONG = "long"
BAD = "bad"

INTEGER = r"-?\d{1,9}+"
NUMBER_PATTERN = r"-?(?:\d{1,9}+(?:\.\d\d?+)?+|\.\d\d?+)"

# The pattern encodes month lengths and leap years, so a single match validates a whole line.
_UP_TO_28TH = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
_MONTH_END = r"(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_DATE_PATTERN = rf"(?:(?!0000)\d{{4}}-(?:{_UP_TO_28TH}|{_MONTH_END})|{_LEAP_DAY})"
TIME = rf"{_DATE_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_PATTERNS_BY_KIND = {
    FieldKind.ID: INTEGER,
    FieldKind.CODE: INTEGER,
    FieldKind.COUNT: INTEGER,
    FieldKind.AMOUNT: NUMBER_PATTERN,
    FieldKind.TIME: TIME,
    FieldKind.TEXT: r"[^,]++",
}


def matches_pattern(value: Column, pattern: str) -> Column:
    """Return whether the entire value matches a pattern, such as :data:`INTEGER`."""
    return value.rlike(rf"\A(?:{pattern})\z")


def is_data_line(line: Column) -> Column:
    """Return whether a line is neither empty nor a header."""
    return (line != "") & ~line.startswith(HEADER_PREFIX)


def split_fields(line: Column, fields: Sequence[Field]) -> Column:
    """Split a line into values, leaving any extra fields unsplit in one final element."""
    return split(line, ",", len(fields) + 1)


def build_line_pattern(fields: Sequence[Field]) -> str:
    """Build the regex that matches a valid line."""
    return ",".join(f"(?:{_PATTERNS_BY_KIND[field.kind]})?+" for field in fields)


def classify_line(line: Column, fields: Sequence[Field]) -> Column:
    """Classify a line as ``no_data``, ``good``, ``long`` or ``bad``.

    A data line is ``bad`` if a field is missing or invalid, and ``long`` if it is otherwise
    valid but has extra fields.
    """
    line_pattern = build_line_pattern(fields)
    return (
        when(~is_data_line(line), NO_DATA)
        .when(line.rlike(rf"\A{line_pattern}\z"), GOOD)
        .when(line.rlike(rf"\A{line_pattern},"), LONG)
        .otherwise(BAD)
    )


def first_invalid_field(values: Column, fields: Sequence[Field]) -> Column:
    """Return the name of the first field with an invalid value, or null if there is none."""
    return coalesce(
        *(
            when(
                ~matches_pattern(
                    get(values, index), f"{_PATTERNS_BY_KIND[field.kind]}|"
                ),
                field.name,
            )
            for index, field in enumerate(fields)
        )
    )
