"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64
from pyspark.sql.types import AtomicType, VariantType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def tie_breaker(df: DataFrame) -> Column:
    """Hash the atomic, non-variant columns into a ``tie`` column for deterministic ordering."""
    atomic_cols = (
        col(f"`{field.name.replace('`', '``')}`")
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    )
    return xxhash64(*atomic_cols).alias("tie")
