"""Tests for insert-only merges and upserts, including recovery from interrupted writes."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import assert_rows
from tests.made_up import Stopped
from triplake.operators.merge import (
    make_replace_resolver,
    except_all,
    find_rows_to_insert,
    upsert,
)
from triplake.sources.literals import create_literal_df
from triplake.storage.layouts import ColumnPartitioning
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import Table


def test_single_pass_merge_matches_sequential_merges(spark):
    rng = random.Random(5)
    target_rows = [(rng.randrange(40),) for _ in range(15)]
    batch = [(rng.randrange(40), rng.randint(1, 4), row_id) for row_id in range(120)]
    existing_keys, expected = {key for (key,) in target_rows}, []
    for merge_order in range(1, 5):
        new_rows = [
            row
            for row in batch
            if row[1] == merge_order and row[0] not in existing_keys
        ]
        expected += new_rows
        existing_keys |= {row[0] for row in new_rows}
    inserted_df = find_rows_to_insert(
        create_literal_df(spark, batch, "k int, turn int, n int"),
        create_literal_df(spark, target_rows, "k int"),
        "k",
        col("turn"),
        ScratchDirectory(spark),
    )
    assert_rows(inserted_df, expected)


def test_except_all_spreads_skewed_duplicates_across_partitions(spark):
    skewed_df = spark.range(30_003).selectExpr("if(id < 3, id, NULL) AS k")
    missing_df = except_all(
        skewed_df, create_literal_df(spark, [(None,), (1,), (1,), (7,)], "k long")
    )
    assert_rows(missing_df.groupBy("k").count(), [(None, 29_999), (0, 1), (2, 1)])
    assert (
        max(n for _, n in missing_df.groupBy(spark_partition_id()).count().collect())
        < 10_000
    )


@pytest.fixture
def table(spark, namespace):
    table = Table(spark, f"{namespace}.versions", ColumnPartitioning("part"))
    upsert_rows(
        table, (1, "old", "a"), (None, "old", "a"), (2, "old", "a"), (3, "old", "b")
    )
    return table


def upsert_rows(table, *rows):
    upsert(
        table,
        create_literal_df(table.spark, rows, "k int, v string, part string"),
        make_replace_resolver(["k"]),
    )


def test_upsert_rewrites_only_affected_partitions(table):
    unaffected_files = {path for path in table.scan().inputFiles() if "part=b" in path}
    upsert_rows(table, (1, "new", "a"), (None, "new", "a"), (4, "new", "c"))
    expected = [(1, "new"), (None, "new"), (2, "old"), (3, "old"), (4, "new")]
    assert_rows(table.read().select("k", "v"), expected)
    assert unaffected_files and unaffected_files < set(table.scan().inputFiles())


def test_interrupted_partition_swap_is_recovered_exactly_once(table, monkeypatch):
    def clear_partition_and_crash(self, rows):
        self.clear_partition("a")
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "replace_partitions", clear_partition_and_crash)
        upsert_rows(table, (1, "new", "a"))
    assert_rows(table.read().select("k"), [(3,)])

    upsert_rows(table, (2, "newer", "a"))
    upsert_rows(table, (3, "newest", "b"))
    expected = [(1, "new"), (None, "old"), (2, "newer"), (3, "newest")]
    assert_rows(table.read().select("k", "v"), expected)
