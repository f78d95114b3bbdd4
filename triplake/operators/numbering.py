"""Distributed row numbering that avoids shuffling a whole group into a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, struct, when

# A block spans 2**14 consecutive ids and a range 2**38, so no window partition below exceeds
# 2**26 rows, regardless of group size or id distribution.
_BLOCK_BITS = 14
_RANGE_BITS = 24


def number_selected_rows(
    df: DataFrame, group_col: str, order_col: str, condition: Column, output_col: str
) -> DataFrame:
    """Return rows matching ``condition``, numbered from 1 among *all* rows in their group.

    ``order_col`` is an integer id, unique within a group; gaps are allowed. Ids are bucketed into
    blocks, and a row's number is the row count of all preceding blocks plus its position in its
    own block. For unselected rows, only the group and id are shuffled.
    """
    projected = df.select(
        group_col,
        order_col,
        shiftright(order_col, _BLOCK_BITS).alias("_block"),
        when(condition, struct(*df.columns)).alias("_row"),
    )
    block_position = row_number().over(
        Window.partitionBy(group_col, "_block").orderBy(order_col)
    )
    numbered = projected.withColumn("_place", block_position).filter(
        col("_row").isNotNull()
    )
    offsets = _compute_block_offsets(
        projected.groupBy(group_col, "_block").count(), group_col
    )
    return numbered.join(offsets, [group_col, "_block"]).select(
        "_row.*", (col("_before") + col("_place")).alias(output_col)
    )


def _compute_block_offsets(blocks: DataFrame, group_col: str) -> DataFrame:
    """Count the rows preceding each block in its group, using a two-level prefix sum."""

    def sum_preceding(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(partition_cols).orderBy(order_col)
        ) - col("count")

    blocks = blocks.withColumn("_range", shiftright("_block", _RANGE_BITS))
    ranges = blocks.groupBy(group_col, "_range").agg(F.sum("count").alias("count"))
    range_offsets = ranges.select(
        group_col, "_range", sum_preceding([group_col], "_range").alias("_start")
    )
    return (
        blocks.withColumn("_within", sum_preceding([group_col, "_range"], "_block"))
        .join(range_offsets, [group_col, "_range"])
        .select(group_col, "_block", (col("_start") + col("_within")).alias("_before"))
    )
