"""Streaming file sources that read each file once, on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of age.

    By default, Spark ignores files modified more than a week before the newest one it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, inferring the schema by default.

    A backlog is split into micro-batches, so an interruption loses at most one batch of work.
    """
    reader = create_stream_reader(spark).schema(
        schema or spark.read.parquet(path).schema
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File sources require a directory or a glob. Use a glob so that single files work too.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
