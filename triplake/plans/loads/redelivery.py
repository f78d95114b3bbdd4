"""Upsert a redelivered, corrected monthly file into the keyed warehouse table.

An insert-only merge would skip every corrected row. Here a file may replace the rows for keys it
originally loaded. Keys loaded by another file, or absent from the redelivery, are left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from triplake.feeds import Feed
from triplake.functions.file_names import lineage_name
from triplake.functions.money import to_cents, money_sum
from triplake.months import Month
from triplake.operators.joins import lookup_join
from triplake.operators.merge import diff_row_counts, swap_partitions
from triplake.plans.loads.keyed import KEY, KeyedLoad
from triplake.plans.loads.staging import StagedFile, staged_trips
from triplake.sources.landing import Landing
from triplake.sources.literals import create_literal_df
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import Table


@dataclass(frozen=True)
class RedeliveryResult:
    """Line counts by load outcome for one redelivered file."""

    filename: str
    added: int
    skipped: int
    replaced: int
    bad_lines: int


def reload_month(
    landing: Landing, feed: Feed, year: int, month: int, target: str
) -> RedeliveryResult:
    """Upsert one month's landing file into the existing table ``target``."""
    filename = landing.csv_file(feed, Month(year, month))
    results = reload_files(KeyedLoad(landing.spark, feed, target), landing, [filename])
    return (
        results[0]
        if results
        else RedeliveryResult(filename.removesuffix(".gz"), 0, 0, 0, 0)
    )


def reload_files(
    loader: KeyedLoad, landing: Landing, filenames: Sequence[str]
) -> list[RedeliveryResult]:
    """Upsert landing files in one pass, as if loaded sequentially in filename order.

    A file's rows for a key are inserted if the key is new. They are skipped if another file loaded
    the key or the existing rows are identical. Otherwise they replace all rows for that key. Only
    changed day partitions are rewritten. The rewrite is journaled, so rerun it if interrupted.
    """
    file_stats: dict[str, Row] = {}

    def upsert_staged(
        staged: Table, files: Sequence[StagedFile], _: set[str]
    ) -> dict[str, dict]:
        file_stats.update(
            _apply_batch(
                loader, staged_trips(staged, files).select(loader.schema.names)
            )
        )
        return {
            filename: {
                "rows_inserted": stats.added + stats.replaced,
                "total_inserted": stats.total,
            }
            for filename, stats in file_stats.items()
        }

    results = []
    for outcome in loader.merge(
        loader.parse(landing.lines(filenames)), store=upsert_staged
    ):
        added, replaced, _ = file_stats.get(outcome.filename, (0, 0, 0))
        skipped = outcome.rows_read - added - replaced
        results.append(
            RedeliveryResult(
                outcome.filename, added, skipped, replaced, outcome.rejected_lines
            )
        )
    return results


def build_redelivery_report(
    deliveries: DataFrame, results: Sequence[RedeliveryResult], target: Table
) -> DataFrame:
    """Report each delivered ``filename``'s load result, and its rows and revenue in the target."""
    schema = (
        "file string, added bigint, skipped bigint, replaced bigint, bad_lines bigint"
    )
    target_totals = (
        target.read()
        .groupBy(col("filename").alias("file"))
        .agg(
            count("*").alias("row_count"),
            money_sum("total_amount").alias("total_amount"),
        )
    )
    return (
        deliveries.withColumn("file", lineage_name("filename"))
        .join(
            create_literal_df(target.spark, map(astuple, results), schema),
            "file",
            "left",
        )
        .join(target_totals, "file", "left")
        .drop("file")
        .fillna(0)
    )


def _apply_batch(loader: KeyedLoad, batch: DataFrame) -> dict[str, Row]:
    """Upsert the batch; return each file's ``added`` and ``replaced`` counts and total amount."""
    target = loader.target
    candidates = loader.possible_matches(batch)
    with ScratchDirectory(loader.spark) as scratch:
        batch_keys = scratch.keep(batch.select(KEY).distinct())
        existing = scratch.keep(lookup_join(candidates, batch_keys, KEY, "left_semi"))
        changed_keys = scratch.keep(_find_changed_keys(batch, existing))
        stats = struct(
            F.sum(when(col("is_new"), col("rows")).otherwise(0)).alias("added"),
            F.sum(when(col("is_new"), 0).otherwise(col("rows"))).alias("replaced"),
            (coalesce(F.sum("cents"), lit(0.0)) / 100).alias("total"),
        )
        file_stats = dict(changed_keys.groupBy("filename").agg(stats).collect())
        if not file_stats:
            return {}

        with_owner = lookup_join(
            batch,
            changed_keys.select(KEY, col("filename").alias("owner")),
            KEY,
            "inner",
        )
        incoming = scratch.keep(with_owner.filter("filename = owner").drop("owner"))
        _replace_keys(target, changed_keys.select(KEY), existing, incoming)
    return file_stats


def _find_changed_keys(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the keys to write, with the owning ``filename``, its ``rows`` count and ``is_new``.

    ``existing`` holds the target rows for the batch's keys. A file's row count for a key is its
    existing count plus the signed difference between the batch and the target.
    """
    baseline = existing.withColumns({"surplus": lit(1), "is_held": lit(True)})
    deltas = diff_row_counts(batch, existing).withColumn("is_held", lit(False))
    candidates = (
        baseline.unionByName(deltas)
        .groupBy(KEY, "filename")
        .agg(
            bool_and(~col("is_held")).alias("is_new"),
            bool_or(~col("is_held")).alias("differs"),
            F.sum("surplus").alias("rows"),
            F.sum(col("surplus") * to_cents("total_amount")).alias("cents"),
        )
    )
    first_candidate = F.min(struct("is_new", "filename", "differs", "rows", "cents"))
    owners = (
        candidates.groupBy(KEY)
        .agg(first_candidate.alias("owner"))
        .select(KEY, "owner.*")
    )
    return owners.filter(col("differs") & (col("rows") > 0)).drop("differs")


def _replace_keys(
    target: Table, keys: DataFrame, existing: DataFrame, incoming: DataFrame
) -> None:
    """Replace the target rows for ``keys``, which must all be in ``existing``, with ``incoming``."""

    def read_unchanged_rows(days: Iterable[date | None]) -> DataFrame:
        return lookup_join(target.read_partitions(days), keys, KEY, "left_anti")

    day = target.layout.value().alias("day")
    superseded = lookup_join(existing, keys, KEY, "left_semi")
    changes = incoming.select(day, lit(True).alias("gains")).union(
        superseded.select(day, lit(False))
    )
    # Collects only one row per affected day partition.
    affected_days = (
        changes.groupBy("day").agg(bool_or("gains").alias("gains")).collect()
    )

    # A key can move between a day partition and the null partition, leaving the old one empty.
    empty_days = {row.day for row in affected_days if not row.gains}
    if empty_days:
        empty_days -= {
            row.day
            for row in read_unchanged_rows(empty_days).select(day).distinct().collect()
        }
    swap_partitions(
        target,
        read_unchanged_rows(row.day for row in affected_days).unionByName(incoming),
    )
    for partition_value in empty_days:
        target.clear_partition(partition_value)
