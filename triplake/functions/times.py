"""Date and time expressions for wall-clock (``timestamp_ntz``) columns.

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, substring_index, to_date, year


def in_date_range(time_col: str, first: date, last: date) -> Column:
    """Return whether a timestamp's date is between ``first`` and ``last``, inclusive.

    Uses a half-open range on the raw column so the predicate is pushed down to the file scan.
    """
    return (col(time_col) >= midnight(first)) & (
        col(time_col) < midnight(last + timedelta(days=1))
    )


def midnight(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def month_label(time_col: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(to_date(time_col).cast("string"), "-", 2)


def month_index(time_col: Column | str) -> Column:
    """Return the months since year zero, for computing differences in calendar months."""
    return year(time_col) * 12 + month(time_col)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds between two timestamps, negative if the end precedes the start."""
    return (col(end_col) - col(start_col)).cast("bigint")
