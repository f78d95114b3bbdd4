"""Deduplicating loads that keep exactly one row per trip: its first or its latest version.

The keyed loads keep duplicates within a file and drop later corrections. These two loads use
null-safe equality on the natural key columns, so distinct trips never collide. They take archived
lines (``line_id``, ``filename``, ``line``), where ``line_id`` orders versions within a file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from triplake.feeds import ANALYSIS_TYPES, Feed
from triplake.functions.csv_forms import BAD
from triplake.operators.merge import upsert
from triplake.operators.ranking import first_per_group
from triplake.plans.loads import staging
from triplake.sources import trip_lines
from triplake.storage.layouts import ByPeriod
from triplake.storage.lease import sole_writer
from triplake.storage.tables import Table


def load_first_versions(lines: DataFrame, feed: Feed, target_name: str) -> Table:
    """Insert trips missing from the target, keeping the version from the earliest file and line.

    Records with a different fare or distance are treated as different trips.
    """
    target = _get_target_table(lines, feed, target_name)
    with _stage_trips(lines, feed, target) as batch:
        target.create_if_absent(batch.schema)
        deduplicated = first_per_group(
            batch, feed.priced_identity, ["filename", "line_id"]
        )
        existing = target.read_partitions_of(batch)
        # Both sides have one row per trip, so the join key cannot be skewed.
        same_trip = [
            deduplicated[name].eqNullSafe(existing[name])
            for name in feed.priced_identity
        ]
        target.append(deduplicated.join(existing, same_trip, "left_anti"))
    return target


def load_latest_versions(lines: DataFrame, feed: Feed, target_name: str) -> Table:
    """Upsert trips, keeping the version from the latest file and line.

    ``first_file`` records the file in which a trip first appeared. The load is idempotent and
    independent of the order in which files are merged.
    """

    def resolve(existing: DataFrame, changes: DataFrame) -> DataFrame:
        non_key_cols = [name for name in feed.columns if name not in feed.identity]
        return (
            existing.unionByName(changes)
            .groupBy(*feed.identity)
            .agg(
                F.max(struct("filename", "line_id", *non_key_cols)).alias("latest"),
                F.min("first_file").alias("first_file"),
            )
            .select(*feed.identity, "first_file", "latest.*")
            .select(changes.columns)
        )

    target = _get_target_table(lines, feed, target_name)
    with _stage_trips(lines, feed, target) as batch:
        first_file = col("filename").alias("first_file")
        upsert(
            target,
            batch.select("line_id", "filename", first_file, *feed.columns),
            resolve,
        )
    return target


def _get_target_table(lines: DataFrame, feed: Feed, name: str) -> Table:
    """Return the target, partitioned by pickup month so all versions of a trip share a partition."""
    return Table(
        lines.sparkSession, name, ByPeriod("pickup_month", feed.pickup, "month")
    )


@contextmanager
def _stage_trips(lines: DataFrame, feed: Feed, target: Table) -> Iterator[DataFrame]:
    """Quarantine bad lines and yield the parsed trips while holding the target's write lease."""
    table = staging.staging_table(target)
    with sole_writer(target):
        files = staging.stage(
            trip_lines.parse(lines, feed.fields, ANALYSIS_TYPES), table
        )
        bad_lines = table.read().filter(col("kind") == BAD)
        bad_counts = {file.source: file.bad for file in files}
        staging.set_aside(
            bad_lines, feed.fields, staging.rejects_table(target), bad_counts
        )
        yield staging.staged_trips(table, files).select(
            "line_id", "filename", *feed.columns
        )
        table.truncate()
