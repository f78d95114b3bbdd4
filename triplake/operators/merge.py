"""Insert-only merges and upserts for Parquet tables, which do not support SQL ``MERGE``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, lit, sequence

from triplake.operators.joins import lookup_join
from triplake.operators.ranking import first_per_group
from triplake.session import get_shuffle_partitions
from triplake.storage import files
from triplake.storage.scratch import ScratchDirectory, materialize
from triplake.storage.tables import Table

MergeResolver = Callable[[DataFrame, DataFrame], DataFrame]

_MAX_COPIES_PER_CHUNK = 1000


def find_rows_to_insert(
    batch: DataFrame,
    existing: DataFrame,
    key: str,
    merge_order: Column,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find, in a single pass, the rows that a sequence of insert-only merges would add.

    ``merge_order`` is the 1-based number of the merge that each batch row belongs to. A row is
    inserted unless its key is in ``existing`` or an earlier merge. Rows that share a new key
    within the same merge are all inserted.

    Only keys are shuffled, after partial aggregation. Conflicting keys are written to
    ``scratch``, so the result no longer depends on ``existing`` and can be appended to it.
    """
    all_keys = batch.select(key, merge_order.cast("int").alias("turn")).unionByName(
        existing.select(key, lit(0).alias("turn"))
    )
    conflicting_keys = (
        all_keys.groupBy(key)
        .agg(F.min("turn").alias("_winner"), F.max("turn").alias("last"))
        .filter(col("_winner") < col("last"))
        .drop("last")
    )
    return (
        lookup_join(batch, scratch.keep(conflicting_keys), key)
        .filter(isnull("_winner") | (col("_winner") == merge_order))
        .drop("_winner")
    )


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """The distinct rows that two sets hold unequally often, with the first one's ``surplus``."""
    positive = left.withColumn("surplus", lit(1))
    negative = right.withColumn("surplus", lit(-1))
    signed = positive.unionByName(negative)
    return (
        signed.groupBy(left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute ``left.exceptAll(right)`` without generating all copies of a row in a single task."""
    offsets = sequence(lit(0), col("surplus") - 1, lit(_MAX_COPIES_PER_CHUNK))
    chunks = (
        diff_row_counts(left, right)
        .filter("surplus > 0")
        .withColumn("first", explode(offsets))
    )
    copies = expr(f"sequence(1, least(surplus - first, {_MAX_COPIES_PER_CHUNK}))")
    repartitioned = chunks.repartition(
        get_shuffle_partitions(left.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn("copy", explode(copies)).select(left.columns)


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once, shuffling only the keys."""
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    return lookup_join(df, materialize(duplicate_keys), key, "left_semi")


def make_replace_resolver(key: Sequence[str]) -> MergeResolver:
    """Build an :func:`upsert` resolver that replaces existing rows with changed rows by key."""

    def resolve(existing: DataFrame, changes: DataFrame) -> DataFrame:
        old = existing.withColumn("_age", lit(1))
        new = changes.withColumn("_age", lit(0))
        return first_per_group(old.unionByName(new), key, ["_age"]).drop("_age")

    return resolve


def upsert(table: Table, changes: DataFrame, resolve: MergeResolver) -> None:
    """Overwrite the partitions affected by ``changes`` with ``resolve(existing, changes)``.

    The key must determine the partition, ``resolve`` must be idempotent when the same changes
    are replayed, and the caller must be the only writer. ``changes`` is read twice.
    """
    table.create_if_absent(changes.schema)
    recover_interrupted_swaps(table)
    if table.partitions():
        swap_partitions(table, resolve(table.read_partitions_of(changes), changes))
    else:
        table.replace_partitions(resolve(changes.limit(0), changes))


def swap_partitions(table: Table, df: DataFrame) -> None:
    """Replace the partitions present in ``df`` without risking data loss on a crash.

    A swap deletes the old partition before moving the new one in. The rows are therefore written
    to a journal first, so :func:`recover_interrupted_swaps` can complete an interrupted swap.
    """
    spark = table.spark
    journal = table.side_folder("journal")
    entry = files.TempPath(spark, journal, "rows")
    df.to(table.schema).write.parquet(entry.path)
    marker = files.TempPath(spark, journal, f"{entry.name}.ready")
    files.touch(spark, marker.path)
    _apply_swap(table, entry.path)
    marker.discard()
    entry.discard()


def recover_interrupted_swaps(table: Table) -> None:
    """Replay interrupted partition swaps from the journal. Every writer must call this first."""
    journal = table.side_folder("journal")
    for marker in files.entries(table.spark, journal, "*.ready-*"):
        entry_path = f"{journal}/{marker.name.partition('.')[0]}"
        if not files.exists(table.spark, f"{entry_path}.applied"):
            _apply_swap(table, entry_path)
            files.touch(table.spark, f"{entry_path}.applied")


def _apply_swap(table: Table, entry_path: str) -> None:
    table.replace_partitions(table.spark.read.schema(table.schema).parquet(entry_path))
