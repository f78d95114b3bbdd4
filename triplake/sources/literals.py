"""Create small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as a lookup table or a report.

    Passing the rows through Arrow embeds them in the query plan, so the optimizer knows their
    size and reading them does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
