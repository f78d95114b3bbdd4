"""Tests that compare ranking, row numbering, medians and profiling with plain Python results."""

import random
from collections import Counter
from statistics import median_low

import pytest
from pyspark.sql.functions import col, desc, when

from tests.comparing import assert_rows
from tests.made_up import get_physical_plan
from triplake.operators import profiling
from triplake.operators.medians import lower_median
from triplake.operators.numbering import number_selected_rows
from triplake.operators.ranking import top_n_per_group
from triplake.sources.literals import create_literal_df


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group(spark, limit):
    df = spark.range(5000, numPartitions=4).withColumn("g", when(col("id") > 1, 1))
    top_df = top_n_per_group(df, ["g"], [desc("id")], limit)
    expected = [
        (1, None, 1),
        (0, None, 2),
        *((5000 - n, 1, n) for n in range(1, limit + 1)),
    ]
    assert_rows(top_df, expected)


def test_top_n_per_group_prunes_before_shuffle(spark):
    df = spark.range(5000, numPartitions=4).withColumn("g", col("id") % 2)
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(df, ["g"], ["id"], 3)
    )


def test_row_numbering_handles_any_id_distribution(spark):
    rng = random.Random(3)
    ids = {-(2**63), 2**63 - 1, *range(16_380, 16_390)}
    ids |= {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (4, 16, 40, 62)
        for _ in range(80)
    }
    rows = [(rng.choice("ab"), id_, rng.random() < 0.3) for id_ in sorted(ids)]
    group_counts, expected = Counter(), []
    for row in rows:
        group_counts[row[0]] += 1
        expected += [(*row, group_counts[row[0]])] * row[2]
    shuffled_df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "g string, id bigint, pick boolean"
    )
    assert_rows(
        number_selected_rows(shuffled_df, "g", "id", col("pick"), "place"), expected
    )


def test_lower_median(spark):
    rng = random.Random(4)
    groups = {size: [rng.randrange(6) for _ in range(size)] for size in range(1, 12)}
    df = create_literal_df(
        spark, [(g, v) for g, values in groups.items() for v in values], "g int, v int"
    )
    medians_df = lower_median(df.groupBy("g", "v").count(), ["g"], "v")
    assert_rows(
        medians_df,
        [(g, len(values), median_low(values)) for g, values in groups.items()],
    )


def test_profile_distinguishes_large_integers_but_not_signed_zeros(spark):
    rows = [
        (2**60, 0.0, None, "x"),
        (2**60 + 1, -0.0, None, "y"),
        (None, 3.0, None, "z"),
    ]
    df = create_literal_df(
        spark, rows, "big bigint, zero double, blank int, text string"
    )
    assert_rows(
        profiling.profile_numeric_columns(df),
        [
            ("big", 1, 2, 2.0**60, 2.0**60, 2.0**60),
            ("zero", 0, 2, 0.0, 3.0, 1.0),
            ("blank", 3, 0, None, None, None),
        ],
    )


def test_shape_and_profile_handle_empty_table(spark, namespace):
    empty_df = create_literal_df(spark, [], "n bigint, seen timestamp_ntz")
    assert_rows(
        profiling.profile_numeric_columns(empty_df), [("n", 0, 0, None, None, None)]
    )
    first, second = profiling.shape(empty_df, f"{namespace}.copy").collect()
    assert first[1:6] == ("n", 1, "bigint", 0, 2)
    assert second[1:6] == ("seen", 2, "timestamp_ntz", 0, 2)
    spark.sql(first.table_ddl)
    assert spark.table(f"{namespace}.copy").schema == empty_df.schema
