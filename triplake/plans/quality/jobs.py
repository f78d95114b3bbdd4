"""Data quality and table profiling jobs over a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from triplake.feeds import YELLOW, Feed
from triplake.functions.file_names import requested_file
from triplake.months import Month
from triplake.operators import profiling
from triplake.plans.quality import csv_checks, key_audits, trip_checks
from triplake.sources.dataset import (
    union_feed_reports,
    read_archived_lines,
    read_table,
    read_trips,
    read_zones,
)
from triplake.storage.tables import Table, create_temp_namespace


def dq_null_locations(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Find trips with a null pickup or dropoff location."""
    return trip_checks.find_null_locations(read_trips(spark, data_dir, feed), feed)


def dq_unknown_locations(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Find trips whose pickup or dropoff location is not in the zone table."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return trip_checks.find_unknown_locations(trips, zones, feed)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each quality issue in every monthly Parquet file of both feeds."""
    zones = read_zones(spark, data_dir)
    return union_feed_reports(
        lambda feed: trip_checks.count_quality_issues(
            read_trips(spark, data_dir, feed), zones, feed
        )
    )


def fare_total_check(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Check whether trip totals equal the sum of their charges, per file and vendor."""
    return trip_checks.summarize_total_mismatches(
        read_trips(spark, data_dir, feed), feed
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far pickups fall from each file's month, to show the older days a load affects."""
    return union_feed_reports(
        lambda feed: trip_checks.summarize_late_rows(
            read_trips(spark, data_dir, feed), feed
        )
    )


def reversed_trips(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Find trips reversed by a negative row, and check whether their charges net to zero."""
    return trip_checks.compute_reversal_balances(
        read_trips(spark, data_dir, feed), feed
    )


def duplicate_trip_keys(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Find duplicate trips by the seven-field key, within a file or across files."""
    return key_audits.find_duplicate_keys(read_trips(spark, data_dir, feed), feed)


def key_collision_audit(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Find five-field keys shared by different trips or different fares."""
    return key_audits.find_key_collisions(read_trips(spark, data_dir, feed), feed)


def lost_corrections(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Find changed rows an insert-only merge would drop because an earlier file has their key."""
    return key_audits.find_lost_corrections(read_trips(spark, data_dir, feed), feed)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV file's header, count lines by kind, and report if a strict load accepts it."""
    return _check_lines(spark, data_dir, csv_checks.file_validation)


def csv_delivery_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    first: Month | None = None,
    last: Month | None = None,
) -> DataFrame:
    """List each feed's months, flagging missing, empty or suspiciously small CSV files.

    The range covers the files and the backfill manifest unless ``first`` or ``last`` overrides it.
    """
    manifest = read_table(spark, data_dir, "backfill_manifest")
    expected = manifest.select(requested_file("csv.gz").alias("filename"))
    build_calendar = partial(
        csv_checks.delivery_calendar, expected=expected, first=first, last=last
    )
    return _check_lines(spark, data_dir, build_calendar)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the lines that a strict load rejects, and return it."""
    rejected = _check_lines(spark, data_dir, csv_checks.rejected_lines)
    quarantine = Table(
        spark, f"{namespace or create_temp_namespace(spark)}.csv_quarantine"
    )
    quarantine.replace(rejected)
    return quarantine.read()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from its values to detect schema drift."""
    return _check_lines(spark, data_dir, csv_checks.inferred_types)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV lines that the warehouse loads should reject, skip or insert."""
    return _check_lines(spark, data_dir, csv_checks.load_accounts)


def table_shape(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("yellow_trips", "green_trips", "zones"),
) -> DataFrame:
    """Report the size, columns, types and table definition of each listed input table."""
    shapes = (
        profiling.shape(read_table(spark, data_dir, name), name) for name in tables
    )
    return reduce(DataFrame.unionByName, shapes)


def column_profile(
    spark: SparkSession, data_dir: str, *, table: str = "yellow_trips"
) -> DataFrame:
    """Profile a table's numeric columns: null count, exact distinct count, range and mean."""
    return profiling.profile_numeric_columns(read_table(spark, data_dir, table))


def _check_lines(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_feed_reports(
        lambda feed: check(read_archived_lines(spark, data_dir, feed), feed)
    )
