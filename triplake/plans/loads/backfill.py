"""Backfill historical months and audit their load status.

A manifest has one row per requested load: ``entry_id`` (the execution order), ``taxi`` (the
feed), ``year`` and ``month``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, isnotnull, lit, when

from triplake.feeds import FEEDS, Feed
from triplake.functions.file_names import lineage_name, requested_file, requested_table
from triplake.months import Month
from triplake.operators.joins import lookup_join
from triplake.plans.loads.keyed import WAREHOUSE, KeyedLoad, Profile
from triplake.plans.loads.load_log import LOADED, FileOutcome, outcome_rows
from triplake.session import run_concurrently
from triplake.sources.dataset import union_feed_reports
from triplake.sources.landing import Landing
from triplake.sources.literals import create_literal_df

MISSING = "missing"
WAITING = "waiting"


def build_manifest(
    spark: SparkSession, feeds: Sequence[Feed], months: Sequence[Month]
) -> DataFrame:
    """Build a manifest with one entry per feed and month, ordered feed by feed."""
    requests = [
        (feed.name, *str(month).split("-")) for feed in feeds for month in months
    ]
    entries = [(entry_id, *entry) for entry_id, entry in enumerate(requests, start=1)]
    return create_literal_df(
        spark, entries, "entry_id bigint, taxi string, year string, month string"
    )


def backfill(
    manifest: DataFrame, landing: Landing, namespace: str, profile: Profile = WAREHOUSE
) -> DataFrame:
    """Load a manifest's months into ``<namespace>.<feed>_tripdata`` and report on each entry.

    Each feed's months are merged in a single pass. A month that has not landed is reported as
    ``missing``, and duplicate entries for a month insert no additional rows.
    """
    spark = manifest.sparkSession
    entries = manifest.select(
        "entry_id",
        requested_file("csv").alias("filename"),
        requested_table().alias("month_table"),
    )
    # Safe to collect: one row per feed and month, regardless of manifest size.
    first_entries = entries.groupBy("filename").agg(
        F.min("entry_id").alias("first_entry")
    )
    first_entry_ids = dict(first_entries.collect())

    def load_feed(feed: Feed) -> list[FileOutcome]:
        landed_files = {
            name.removesuffix(".gz"): name for name in landing.csv_files(feed)
        }
        files_to_load = sorted(
            landed_files.keys() & first_entry_ids.keys(), key=first_entry_ids.get
        )
        loader = KeyedLoad(spark, feed, f"{namespace}.{feed.stem}", profile)
        return loader.load_files(
            landing, [landed_files[filename] for filename in files_to_load]
        )

    outcomes = [
        outcome
        for results in run_concurrently(spark, load_feed, FEEDS.values())
        for outcome in results
    ]
    report = lookup_join(entries, outcome_rows(spark, outcomes), "filename")
    report = lookup_join(
        report,
        create_literal_df(spark, first_entry_ids.items(), first_entries.schema),
        "filename",
    )
    is_first = col("entry_id") == col("first_entry")
    return report.select(
        *entries.columns,
        coalesce("status", lit(MISSING)).alias("status"),
        "rows_read",
        col("rejected_lines").alias("bad_lines"),
        when(is_first, col("rows_inserted")).alias("rows_inserted"),
        when(is_first, col("total_inserted")).alias("total_inserted"),
    ).fillna(0)


def read_loaded_filenames(
    spark: SparkSession, namespace: str, profile: Profile = WAREHOUSE
) -> DataFrame:
    """Return the ``filename`` of every row in both feeds' target tables in ``namespace``."""

    def read_filenames(feed: Feed) -> DataFrame:
        loader = KeyedLoad(spark, feed, f"{namespace}.{feed.stem}", profile)
        return loader.open_target().read().select("filename")

    return union_feed_reports(read_filenames)


def audit_manifest(
    manifest: DataFrame, landing: Landing, loaded_df: DataFrame
) -> DataFrame:
    """Report each expected file as ``loaded``, ``waiting`` in the landing zone, or ``missing``.

    ``loaded_df`` holds the target's rows with their ``filename``. Matching ignores a ``.gz`` suffix.
    """
    name = lineage_name("filename").alias("name")
    expected_files = manifest.groupBy(requested_file("csv").alias("name")).agg(
        count("*").alias("requests")
    )
    loaded_counts = (
        loaded_df.groupBy("filename")
        .count()
        .groupBy(name)
        .agg(F.sum("count").alias("rows"))
    )
    landed_sizes = (
        landing.sizes().groupBy(name).agg(F.sum("size_bytes").alias("size_bytes"))
    )
    status = (
        when(isnotnull("rows"), LOADED)
        .when(isnotnull("size_bytes"), WAITING)
        .otherwise(MISSING)
    )
    return (
        expected_files.join(loaded_counts, "name", "left")
        .join(landed_sizes, "name", "left")
        .select(
            concat("name", lit(".gz")).alias("filename"),
            "requests",
            status.alias("status"),
            coalesce("rows", lit(0)).alias("loaded_rows"),
            "size_bytes",
        )
    )
