"""Compact the small files that repeated loads leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    rint,
    struct,
    xxhash64,
)

from triplake.operators.joins import lookup_join
from triplake.operators.merge import recover_interrupted_swaps
from triplake.session import get_shuffle_partitions
from triplake.storage.layouts import ColumnPartitioning
from triplake.storage.lease import sole_writer
from triplake.storage.scratch import ScratchDirectory, materialize
from triplake.storage.tables import Table

DEFAULT_FILE_BYTES = 128 * 2**20


def compact(
    table: Table, file_bytes: int = DEFAULT_FILE_BYTES, cluster_by: str = "vendorid"
) -> DataFrame:
    """Rewrite a table into files of about ``file_bytes``, sorted by ``cluster_by``.

    Returns ``files_before``, ``files_after`` and ``bytes_after`` per partition. Until a rewrite
    completes, readers see the old files and loads are blocked.

    The compacted size is only known after writing. If a partition's files end up below half the
    target size, the table is rewritten again using the new sizes.
    """
    partition_col = table.layout.column
    with sole_writer(table), ScratchDirectory(table.spark) as scratch:
        table.recover()
        recover_interrupted_swaps(table)
        initial_sizes = sizes = _get_partition_sizes(table)
        while (
            sizes is initial_sizes
            or not sizes.filter(f"files > 1 + 2 * bytes / {file_bytes}").isEmpty()
        ):
            compacted = _repartition_into_files(
                table, sizes, file_bytes, cluster_by, scratch
            )
            Table(table.spark, table.name, ColumnPartitioning(partition_col)).replace(
                compacted
            )
            sizes = _get_partition_sizes(table)
    return sizes.join(
        initial_sizes.selectExpr("part", "files AS files_before"), "part"
    ).selectExpr(
        f"part.{partition_col}",
        "files_before",
        "files AS files_after",
        "bytes AS bytes_after",
    )


def _get_partition_sizes(table: Table) -> DataFrame:
    """Return ``files`` and ``bytes`` per partition. ``part`` is a struct for null-safe joins."""
    partition_key = struct(table.layout.column).alias("part")
    files = (
        table.scan()
        .select(partition_key, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    metrics = count("*").alias("files"), F.sum("file_size").alias("bytes")
    return materialize(files.groupBy("part").agg(*metrics))


def _repartition_into_files(
    table: Table,
    sizes: DataFrame,
    file_bytes: int,
    cluster_by: str,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Repartition so each file holds an equal-sized range of its partition, in cluster key order."""
    partition_col = table.layout.column
    df = table.scan()
    cluster_key = struct(partition_col, cluster_by).alias("_cluster")
    partition_key = struct(partition_col).alias("part")
    target_files = sizes.select(
        "part", greatest(rint(col("bytes") / file_bytes), lit(1))
    )
    target_files = target_files.toDF("part", "files")

    # Each cluster starts at offset ``_first`` and spans ``_width``, both measured in files.
    partition_window = Window.partitionBy("part")
    files_per_row = col("files") / F.sum("count").over(partition_window)
    preceding_rows = F.sum("count").over(partition_window.orderBy("_cluster")) - col(
        "count"
    )
    cluster_counts = (
        df.groupBy(partition_key, cluster_key).count().join(target_files, "part")
    )
    spans = cluster_counts.select(
        "_cluster", preceding_rows * files_per_row, col("count") * files_per_row
    )
    spans = scratch.keep(spans.toDF("_cluster", "_first", "_width"))

    # Salt by source file and row index so that duplicate rows also spread evenly within a cluster.
    salt = (
        pmod(xxhash64("_metadata.file_name", "_metadata.row_index"), lit(2**30)) / 2**30
    )
    salted = lookup_join(
        df.select("*", cluster_key, salt.alias("_share")), spans, "_cluster", "inner"
    )
    with_file_index = salted.select(
        *df.columns, expr("floor(_first + _share * _width) AS _file")
    )
    num_extra_files = target_files.agg(F.sum(col("files") - 1)).first()[0] or 0
    # Overprovision tasks so that two files of a partition rarely hash to the same task and merge.
    num_tasks = get_shuffle_partitions(table.spark) + 4 * int(num_extra_files)
    repartitioned = with_file_index.repartition(num_tasks, partition_col, "_file").drop(
        "_file"
    )
    return repartitioned.sortWithinPartitions(partition_col, cluster_by)
