"""Test that broadcast and shuffle lookup joins return the same rows as a plain join."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.comparing import assert_rows
from tests.made_up import get_physical_plan
from triplake.operators.joins import lookup_join, filter_not_in
from triplake.session import scoped_settings
from triplake.sources.literals import create_literal_df


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(num_rows, numPartitions=16).withColumn("key", key)


def make_even_keys_df(spark, upper_bound):
    return spark.range(0, upper_bound, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, nothing_fits_a_broadcast, how):
    skewed_df = make_skewed_df(spark, 3000)
    lookup_df = make_even_keys_df(spark, 3000)
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert "_hot" in get_physical_plan(joined_df)
    assert_rows(
        joined_df,
        skewed_df.join(lookup_df, "key", how).select(joined_df.columns).collect(),
    )


def test_spreads_hot_keys_across_partitions(spark, nothing_fits_a_broadcast):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with scoped_settings(spark, shuffle_conf):
        joined_df = lookup_join(
            make_skewed_df(spark, 60_000), make_even_keys_df(spark, 60_000), "key"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 6


def test_small_lookup_uses_broadcast_join(spark):
    plan = get_physical_plan(
        lookup_join(make_skewed_df(spark, 10**9), make_even_keys_df(spark, 100), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_uses_sort_merge_join(spark):
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(make_skewed_df(spark, 300), make_even_keys_df(spark, 10**10), "key")
    )


@pytest.mark.parametrize("known", [[1], [1, 1], [1, None], []])
def test_filter_not_in_matches_sql_semantics(spark, known):
    values = [1, 2, None]
    df = create_literal_df(
        spark, [(a, b) for a in values for b in values] * 2, "a int, b int"
    )
    lookup_df = create_literal_df(spark, [(key,) for key in known], "k int")
    sql = "SELECT * FROM {r} WHERE a NOT IN (SELECT k FROM {t}) OR b NOT IN (SELECT k FROM {t})"
    assert_rows(
        filter_not_in(df, ["a", "b"], lookup_df, "k"),
        spark.sql(sql, r=df, t=lookup_df).collect(),
    )
