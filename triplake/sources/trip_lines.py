"""Parse raw CSV lines into typed trip records, in batch or streaming queries.

The DataFrame transformations expect a ``line`` column. All but :func:`parse_trips_lenient`
preserve the input columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, size, when

from triplake.feeds import Feed, Field, FieldKind, TypeMapping
from triplake.functions import csv_forms
from triplake.functions.csv_forms import GOOD, LONG


def classify_lines(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``kind``: ``good``, ``long``, ``bad``, or ``no_data`` for headers and empty lines."""
    return lines_df.withColumn("kind", csv_forms.classify_line(col("line"), fields))


def parse(
    lines_df: DataFrame, fields: Sequence[Field], types: TypeMapping
) -> DataFrame:
    """Add ``kind`` and a typed column for each field, parsed by position. No lines are dropped.

    Empty fields become null, as do all fields of a line that is neither ``good`` nor ``long``.
    """
    is_parseable = col("kind").isin(GOOD, LONG)
    values = when(is_parseable, csv_forms.split_fields(col("line"), fields))

    def cast_field(index: int, field: Field) -> Column:
        raw_value = col("_values")[index]
        return when(raw_value != "", raw_value.cast(types[field.kind])).alias(
            field.name
        )

    return (
        classify_lines(lines_df, fields)
        .withColumn("_values", values)
        .select(
            *lines_df.columns,
            "kind",
            *(cast_field(*indexed_field) for indexed_field in enumerate(fields)),
        )
    )


def parse_trips_lenient(
    lines_df: DataFrame, feed: Feed, types: TypeMapping
) -> DataFrame:
    """Parse ``good`` and ``long`` lines into the feed's columns, ignoring extra fields."""
    parsed_df = parse(lines_df, feed.fields, types)
    return parsed_df.filter(col("kind").isin(GOOD, LONG)).select(*feed.columns)


def parse_trips_lenient_sql(relation: str, feed: Feed, types: TypeMapping) -> str:
    """Build the SQL form of :func:`parse_trips_lenient` over a relation, for persistent views."""
    select_list = ", ".join(
        f"CAST(nullif(fields[{index}], '') AS {types[field.kind].simpleString()}) AS {field.name}"
        for index, field in enumerate(feed.fields)
    )
    is_parseable = (
        rf"line RLIKE r'\A{csv_forms.build_line_pattern(feed.fields)}(?:,|\z)'"
    )
    split_expr = f"split(line, ',', {len(feed.fields) + 1}) AS fields"
    return f"SELECT {select_list} FROM (SELECT {split_expr} FROM {relation} WHERE {is_parseable})"


def with_rejection_reason(rejected_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a ``reason`` to each ``long`` or ``bad`` line, and ``bad_field`` for invalid values."""
    values = col("_values")
    has_too_few_fields = size(values) < len(fields)
    reason = (
        when(has_too_few_fields, "too_few_fields")
        .when(isnotnull("bad_field"), "bad_value")
        .otherwise("surplus_fields")
    )
    return (
        rejected_df.withColumn("_values", csv_forms.split_fields(col("line"), fields))
        .withColumn(
            "bad_field",
            when(~has_too_few_fields, csv_forms.first_invalid_field(values, fields)),
        )
        .select(*rejected_df.columns, reason.alias("reason"), "bad_field")
    )


def resolve_header_fields(header: str, feed: Feed) -> list[Field] | None:
    """Return the feed's fields in header order, or None if any are missing from the header.

    Matching is case-insensitive. Undeclared columns before the last declared one are read as text
    under placeholder names; those after it are treated as extra fields, as in any other file.
    """
    header_names = header.lower().split(",")
    if not set(feed.columns) <= set(header_names):
        return None
    fields_by_index = {header_names.index(field.name): field for field in feed.fields}
    return [
        fields_by_index.get(index, Field(f"_undeclared_{index}", FieldKind.TEXT, ""))
        for index in range(max(fields_by_index) + 1)
    ]
