"""Table profiling: row and column counts, DDL, and summary statistics for numeric columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField


def table_ddl(df: DataFrame, table_name: str) -> str:
    """Return a ``CREATE TABLE`` statement for the schema of ``df``."""
    return f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet"


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its ordinal and type, plus the table's dimensions and DDL."""
    columns = [
        struct(
            lit(column).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
        )
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(count("*").alias("row_count")).select(
        lit(table_name).alias("table_name"),
        inline(array(*columns)),
        "row_count",
        lit(len(columns)).alias("column_count"),
        lit(table_ddl(df, table_name)).alias("table_ddl"),
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Return one row per numeric column: null count, exact distinct count, min, max and mean.

    A single scan computes the value frequencies of each column, and all statistics derive from
    those. Integers are not cast to double for counting, as precision loss would merge large ones.
    """
    numeric_fields = [
        field for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    structs = array(
        *(
            _build_value_struct(index, field)
            for index, field in enumerate(numeric_fields)
        )
    )
    value_counts = (
        df.select(inline(structs)).groupBy("place", "whole", "fraction").count()
    )
    # Add a zero count for every column so that an empty table's columns are still reported.
    zero_counts = df.sparkSession.range(len(numeric_fields), numPartitions=1).select(
        col("id").cast("int").alias("place"), lit(0).cast("bigint").alias("count")
    )
    value = coalesce(col("whole").cast("double"), "fraction")
    non_null_count = when(value.isNotNull(), col("count"))
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(
            get(lit([field.name for field in numeric_fields]), "place").alias(
                "column_name"
            )
        )
        .agg(
            F.sum(when(value.isNull(), col("count")).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * non_null_count) / F.sum(non_null_count)).alias("mean_value"),
        )
    )


def _build_value_struct(index: int, field: StructField) -> Column:
    value, null = col(field.name), lit(None)
    is_integral = isinstance(field.dataType, IntegralType)
    return struct(
        lit(index).alias("place"),
        (value if is_integral else null).cast("bigint").alias("whole"),
        (null if is_integral else value).cast("double").alias("fraction"),
    )
