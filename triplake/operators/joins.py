"""Lookup joins that handle lookup tables of any size and skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from triplake.operators.spreading import estimate_size_bytes
from triplake.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.triplake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 2**20

# Hot keys are detected by sampling. This only affects how rows are routed, never the join result.
_HOT_KEY_SAMPLE_FRACTION = 0.01
# A key is hot if its row count exceeds the average shuffle partition size divided by this value.
_TASK_SIZE_DIVISOR = 4

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is known to fit within ``spark.triplake.broadcastLimitBytes``."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return estimate_size_bytes(df) <= int(limit)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: JoinType = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, on the shared column ``key``.

    A lookup table within the size limit is broadcast to avoid shuffling ``df``. A larger one uses
    :func:`skewed_join`, unless ``df`` is streaming. For a null-safe join on multiple columns,
    use a struct as the join key.
    """
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), key, how)
    if df.isStreaming:
        return _join(df, lookup_df, key, how)
    return skewed_join(df, lookup_df, key, how)


def skewed_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: JoinType = "left"
) -> DataFrame:
    """Shuffle-join ``df`` to a large lookup table with few rows per key, handling key skew.

    Rows with hot keys skip the shuffle and use a broadcast of the matching lookup rows instead.
    There are fewer than four hot keys per shuffle partition, which bounds the broadcast size.
    Both inputs are scanned more than once, so they should be cheap to read.
    """
    spark = df.sparkSession
    key_counts = (
        df.select(key).sample(_HOT_KEY_SAMPLE_FRACTION, seed=1).groupBy(key).count()
    )
    share = col("count") / key_counts.agg(F.sum("count")).scalar()
    is_hot = (col("count") > 1) & (
        share * _TASK_SIZE_DIVISOR * get_shuffle_partitions(spark) > 1
    )
    hot_keys_df = key_counts.filter(is_hot).select(key)
    hot_keys = hot_keys_df.toArrow()
    if not hot_keys.num_rows:
        return _join(df, lookup_df, key, how)

    broadcast_keys = broadcast(
        spark.createDataFrame(hot_keys, hot_keys_df.schema).toDF("_hot")
    )
    condition = col(key).eqNullSafe(col("_hot"))
    hot_df, hot_lookup_df = (
        side.join(broadcast_keys, condition, "left_semi") for side in (df, lookup_df)
    )
    hot_joined = _join(hot_df, broadcast(hot_lookup_df), key, how)
    return hot_joined.unionByName(
        _join(df.join(broadcast_keys, condition, "left_anti"), lookup_df, key, how)
    )


def flag_known_keys(
    df: DataFrame, column: str, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking whether ``column`` is a lookup key (false for nulls)."""
    keys = (
        lookup_df.select(col(key).alias(column))
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return lookup_join(df, keys, column).fillna({flag_col: False})


def filter_not_in(
    df: DataFrame, columns: Sequence[str], lookup_df: DataFrame, key: str
) -> DataFrame:
    """Keep rows where ``column NOT IN (SELECT key FROM lookup_df)`` holds for any of ``columns``.

    SQL null semantics apply: a null value does not qualify, a null lookup key excludes every
    row, and an empty lookup table keeps every row. Spark plans these predicates as nested-loop
    joins when combined with ``OR``; this implementation uses hash joins.
    """
    row_count, non_null_count = lookup_df.agg(count("*"), count(key)).first()
    if row_count == 0:
        return df
    if non_null_count < row_count:
        return df.limit(0)
    flagged_df, not_in_conditions = df, []
    for column in columns:
        flagged_df = flag_known_keys(
            flagged_df, column, lookup_df, key, f"_{column}_known"
        )
        not_in_conditions.append(col(column).isNotNull() & ~col(f"_{column}_known"))
    return flagged_df.filter(reduce(operator.or_, not_in_conditions)).select(df.columns)


def _join(df: DataFrame, lookup_df: DataFrame, key: str, how: JoinType) -> DataFrame:
    lookup_cols = [
        name for name in lookup_df.columns if name != key and how in ("inner", "left")
    ]
    return df.join(lookup_df, key, how).select(*df.columns, *lookup_cols)
