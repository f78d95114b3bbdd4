"""Read the zone lookup, a standard CSV file with a header and quoted strings."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, isnull, when
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from triplake.functions.csv_forms import INTEGER, matches_pattern

log = logging.getLogger(__name__)

ZONE_COLUMNS = ("locationid", "borough", "zone")
NOT_AVAILABLE = "N/A"


def read_inferred_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files with a header, inferring the schema. Empty fields and ``N/A`` become null."""
    return spark.read.csv(
        path, header=True, inferSchema=True, escape='"', nullValue=NOT_AVAILABLE
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup file as ``locationid``, ``borough`` and ``zone``.

    The header determines the columns and their order, and the inferred types show whether all
    IDs are integers. Rows are then parsed line by line, because the CSV reader pads short lines
    with nulls and would infer every ID as a string if a single one were malformed.
    """
    schema = read_inferred_csv(spark, path).schema
    inferred_types = {field.name.lower(): field.dataType for field in schema}
    if not isinstance(inferred_types.get("locationid"), IntegralType):
        log.warning("%s has lines without an integer id; they are left out", path)
    column_order = (
        list(inferred_types)
        if inferred_types.keys() >= set(ZONE_COLUMNS)
        else ZONE_COLUMNS
    )
    lines_df = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_zone_lines(lines_df, column_order).select(*ZONE_COLUMNS)


def parse_zone_lines(
    lines_df: DataFrame, column_order: Sequence[str] = ZONE_COLUMNS
) -> DataFrame:
    """Add zone columns parsed from ``line``, keeping only well-formed rows with an integer ID."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*column_order, "malformed")]
    ).toDDL()
    options = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
    return (
        lines_df.withColumn("_fields", from_csv("line", schema, options))
        .filter(
            isnull("_fields.malformed")
            & matches_pattern(col("_fields.locationid"), INTEGER)
        )
        .select(
            *lines_df.columns,
            col("_fields.locationid").try_cast("bigint").alias("locationid"),
            blank_as_null("_fields.borough").alias("borough"),
            blank_as_null("_fields.zone").alias("zone"),
        )
    )


def blank_as_null(column_name: str) -> Column:
    """Replace empty strings and exact ``N/A`` values with null."""
    return when(~col(column_name).isin("", NOT_AVAILABLE), col(column_name))
