"""Exact arithmetic on monetary amounts that have cent precision but are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint


def to_cents(amount_col: str) -> Column:
    """Convert an amount to a whole number of cents.

    The result remains a double. Integer-valued doubles sum exactly in any order up to 2**53,
    do not overflow on outliers, and are several times faster to sum than decimals.
    """
    return rint(col(amount_col).cast("double") * 100)


def money_sum(amount_col: str) -> Column:
    """Sum amounts exactly to the cent in any row order, returning null if there are no values."""
    return F.sum(to_cents(amount_col)) / 100
