"""Column expressions for parsing and building monthly file and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_string,
    left,
    length,
    lpad,
    substring,
    substring_index,
    when,
)


def lineage_name(file_name_col: str) -> Column:
    """Return the source file name recorded on loaded rows, without any trailing ``.gz``."""
    name = col(file_name_col)
    return when(name.endswith(".gz"), left(name, length(name) - 3)).otherwise(name)


def file_month(file_name_col: str) -> Column:
    """Parse the month start date from a file name such as ``green_tripdata_2025-11.parquet``."""
    month = substring(substring_index(file_name_col, "_", -1), 1, 7)
    return month.try_cast("date")


def requested_file(extension: str) -> Column:
    """Build the file name for a manifest row (``taxi``, ``year``, ``month``)."""
    return format_string(
        f"%s_tripdata_%s-%s.{extension}", "taxi", "year", _padded_month()
    )


def requested_table() -> Column:
    """Build the monthly table name for a manifest row."""
    return format_string("%s_tripdata_%s_%s", "taxi", "year", _padded_month())


def _padded_month() -> Column:
    return lpad(col("month").cast("string"), 2, "0")
