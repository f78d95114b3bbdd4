"""Surrogate keys for trips, which have no ID in the source data.

Both keys are an MD5 hash of fields cast to strings and concatenated without a separator, with
nulls treated as empty strings. This format must not change because tables loaded by other tools
use it, even though zone pairs such as (1, 23) and (12, 3) collide. Jobs that don't need a stored
key compare the columns directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    lower,
    md5,
    rtrim,
    unhex,
    when,
    xxhash64,
)

from triplake.feeds import Feed, FieldKind


def hex_row_key(feed: Feed, separator: str = "") -> Column:
    """Build the strict table key: a hex MD5 of vendor, timestamps, zones, fare and distance."""
    return md5(
        _concat_key_columns(feed, feed.priced_identity, separator, time_suffix="")
    )


def binary_row_key(feed: Feed, separator: str = "") -> Column:
    """Build the warehouse key: a 16-byte MD5 of vendor, timestamps (formatted as UTC) and zones."""
    return unhex(
        md5(_concat_key_columns(feed, feed.identity, separator, time_suffix="+00"))
    )


def key_prefilter_hash(feed: Feed, columns: Sequence[str]) -> Column:
    """Compute a cheap 64-bit hash that matches whenever the row key over ``columns`` matches.

    Timestamps have unambiguous boundaries when concatenated, so they need no cast to string.
    """
    timestamp_cols = (feed.pickup, feed.dropoff)
    other_cols = [column for column in columns if column not in timestamp_cols]
    return xxhash64(
        *timestamp_cols,
        _concat_key_columns(feed, other_cols, separator="", time_suffix=""),
    )


def key_as_hex(key: str) -> Column:
    """Format a binary key as lowercase hex for display."""
    return lower(F.hex(key))


def format_plain_number(number: Column) -> Column:
    """Format a number without an exponent or trailing zeros: ``8``, ``0.5``, ``12000000.25``."""
    value = number.cast("double")
    # Doubles use scientific notation outside this range, so fall back to the slower decimal cast.
    in_plain_range = (F.abs(value) >= 1e-3) & (F.abs(value) < 1e7)
    formatted = (
        when(value == 0, "0.0")
        .when(in_plain_range, value.cast("string"))
        .otherwise(value.try_cast("decimal(38,6)").cast("string"))
    )
    return rtrim(rtrim(formatted, lit("0")), lit("."))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return xxhash64(*columns, *(isnull(column) for column in columns))


def checksum(columns: Sequence[str]) -> Column:
    """Compute an order-independent checksum that detects changed values and duplicate rows."""
    return F.sum(fingerprint(columns).cast("decimal(38,0)"))


def _concat_key_columns(
    feed: Feed, columns: Sequence[str], separator: str, time_suffix: str
) -> Column:
    field_kinds = {field.name: field.kind for field in feed.fields}

    def format_column(column: str) -> Column:
        if field_kinds[column] is FieldKind.AMOUNT:
            return format_plain_number(col(column))
        text = col(column).cast("string")
        return (
            concat(text, lit(time_suffix))
            if field_kinds[column] is FieldKind.TIME
            else text
        )

    return concat_ws(
        separator, *(coalesce(format_column(column), lit("")) for column in columns)
    )
