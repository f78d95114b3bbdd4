"""Materialize trip tables in different storage layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from triplake.feeds import Feed
from triplake.session import run_concurrently
from triplake.sources.dataset import union_feeds
from triplake.storage.layouts import ByPeriod
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import Table

PARTITIONED = "partitioned"
CLUSTERED = "clustered"

PartitionDay = Literal["pickup", "dropoff"]


def get_layout_tables(
    spark: SparkSession,
    feed: Feed,
    namespace: str,
    day: PartitionDay,
    layouts: Sequence[str],
) -> dict[str, Table]:
    """Map each layout to its ``<namespace>.<feed>_tripdata_<layout>`` table, which may not exist.

    ``partitioned`` is partitioned by pickup or dropoff day, ``clustered`` is also clustered
    by vendor, and any other layout is unpartitioned. When ``day`` is ``dropoff``, table names
    end in ``_by_dropoff`` so that pickup and dropoff tables can share a namespace.
    """
    daily_partitioning = ByPeriod(f"{day}_day", getattr(feed, day))
    layout_specs = {
        PARTITIONED: daily_partitioning,
        CLUSTERED: replace(daily_partitioning, cluster_by=("vendorid",)),
    }
    suffix = "_by_dropoff" if day == "dropoff" else ""
    return {
        name: Table(
            spark, f"{namespace}.{feed.stem}_{name}{suffix}", layout_specs.get(name)
        )
        for name in layouts
    }


def build_layout_tables(
    trips: DataFrame,
    feed: Feed,
    namespace: str,
    day: PartitionDay,
    layouts: Sequence[str],
) -> dict[str, Table]:
    """Create or replace the tables returned by :func:`get_layout_tables`.

    The source may be expensive to parse, so it is read once and materialized as Parquet.
    The remaining tables are built from that copy.
    """
    spark = trips.sparkSession
    tables = get_layout_tables(spark, feed, namespace, day, layouts)
    first_table, *remaining_tables = sorted(
        tables.values(), key=lambda table: table.layout is not None
    )
    with ScratchDirectory(spark) as scratch:
        if first_table.layout is None:
            first_table.replace(trips)
            source_df = first_table.read()
        else:
            source_df, remaining_tables = scratch.keep(trips, wide=True), [
                first_table,
                *remaining_tables,
            ]
        run_concurrently(
            spark, lambda table: table.replace(source_df), remaining_tables
        )
    return tables


def build_unified_table(trips: Mapping[Feed, DataFrame], name: str) -> Table:
    """Create or replace one table for all feeds, partitioned by pickup day."""
    unified_df = union_feeds(trips)
    table = Table(
        unified_df.sparkSession, name, ByPeriod("pickup_day", "pickup_datetime")
    )
    table.replace(unified_df)
    return table
