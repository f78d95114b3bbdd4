"""Run the same query against several table layouts, labeling results with a ``layout`` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    replace,
    size,
    struct,
    to_date,
)

from triplake.feeds import Feed
from triplake.functions.money import to_cents, money_sum
from triplake.functions.times import month_label, in_date_range
from triplake.sources.literals import create_literal_df
from triplake.storage.tables import Table

TablesByLayout = Mapping[str, Table]


class CopiesDisagree(RuntimeError):
    """Raised when tables that should hold the same rows have different counts."""


def find_vendors_in_period(
    tables: TablesByLayout, time_col: str, first: date, last: date
) -> DataFrame:
    """Return the distinct vendors with trips in the date range, sorted with nulls first."""
    vendors = _query_each_table(
        tables,
        lambda table: table.read_days(time_col, first, last)
        .select("vendorid")
        .distinct(),
    )
    return vendors.orderBy(asc_nulls_first("vendorid"), "layout")


def count_vendor_trips(
    tables: TablesByLayout, vendor_id: int, time_col: str, first: date, last: date
) -> DataFrame:
    """Count a vendor's trips in the date range."""

    def count_trips(table: Table) -> DataFrame:
        vendor_trips = table.read_days(time_col, first, last).filter(
            col("vendorid") == vendor_id
        )
        return vendor_trips.agg(count("*").alias("trips"))

    return _query_each_table(tables, count_trips)


def compute_monthly_metrics(tables: TablesByLayout, feed: Feed) -> DataFrame:
    """Compute the row count, distinct pickup days and revenue per pickup month."""

    def compute_metrics(table: Table) -> DataFrame:
        daily_totals = (
            table.read()
            .groupBy(to_date(feed.pickup).alias("day"))
            .agg(
                count("*").alias("rows"), F.sum(to_cents("total_amount")).alias("cents")
            )
        )
        return daily_totals.groupBy(month_label("day").alias("pickup_month")).agg(
            F.sum("rows").alias("row_count"),
            count("day").alias("pickup_days"),
            (F.sum("cents") / 100).alias("total_amount"),
        )

    return _query_each_table(tables, compute_metrics)


def summarize_tables(tables: Mapping[Table, Feed]) -> DataFrame:
    """Return the row count, earliest and latest pickup, and revenue for each trip table."""

    def read_with_table_name(table: Table, feed: Feed) -> DataFrame:
        name = lit(table.short_name).alias("table_name")
        pickup = col(feed.pickup)
        return table.read().select(name, pickup.alias("pickup"), "total_amount")

    trips = reduce(
        DataFrame.union, (read_with_table_name(*item) for item in tables.items())
    )
    metrics = trips.groupBy("table_name").agg(
        count("*").alias("row_count"),
        F.min("pickup").alias("min_pickup"),
        F.max("pickup").alias("max_pickup"),
        money_sum("total_amount").alias("total_amount"),
    )
    names = [(table.short_name,) for table in tables]
    names_df = create_literal_df(trips.sparkSession, names, "table_name string")
    return names_df.join(metrics, "table_name", "left").fillna({"row_count": 0})


def observe_metrics(
    trips: DataFrame, feed: Feed, observation: Observation
) -> DataFrame:
    """Attach ``observation`` to collect the :func:`reconcile` metrics in one scan of ``trips``.

    Its state holds one value per distinct location and day, regardless of the number of trips.
    """
    return trips.observe(
        observation,
        count("*").alias("record_count"),
        size(collect_set("pulocationid")).alias("distinct_pulocationids"),
        size(collect_set(to_date(feed.dropoff))).alias("dropoff_days"),
    )


def reconcile(
    tables: TablesByLayout,
    feed: Feed,
    observed: Mapping[str, Observation] | None = None,
) -> DataFrame:
    """Return and compare each table's counts of rows, distinct pickup locations and dropoff days.

    Raises :class:`CopiesDisagree` if they differ. ``observed`` adds layouts whose metrics
    were already collected by :func:`observe_metrics`, avoiding another scan.
    """

    def compute_metrics(table: Table) -> DataFrame:
        day = to_date(feed.dropoff).alias("day")
        counts = table.read().groupBy("pulocationid", day).count()
        return counts.agg(
            coalesce(F.sum("count"), lit(0)).alias("record_count"),
            count_distinct("pulocationid").alias("distinct_pulocationids"),
            count_distinct("day").alias("dropoff_days"),
        )

    report = _query_each_table(tables, compute_metrics)
    metric_rows = [
        Row(layout=layout, **observation.get)
        for layout, observation in (observed or {}).items()
    ]
    metric_rows += report.collect()
    if len({row[1:] for row in metric_rows}) > 1:
        raise CopiesDisagree(f"the copies differ: {metric_rows}")
    return create_literal_df(report.sparkSession, metric_rows, report.schema)


def estimate_scan_cost(
    tables: TablesByLayout, time_col: str, first: date, last: date, predicate: Column
) -> DataFrame:
    """Estimate how much of each table is scanned after partition pruning on a date range.

    This is an upper bound, since Parquet also skips columns and pages within files.
    ``rows_matched`` counts the rows that are in the date range and satisfy ``predicate``.
    """

    def compute_cost(table: Table) -> DataFrame:
        partition = col(table.layout.column) if table.layout else lit("whole")
        file_stats = (
            table.scan_days(time_col, first, last)
            .groupBy(
                partition.alias("partition"),
                "_metadata.file_path",
                "_metadata.file_size",
            )
            .agg(
                count("*").alias("rows"),
                count_if(in_date_range(time_col, first, last) & predicate).alias(
                    "matched"
                ),
            )
        )
        num_partitions = count_distinct(struct("partition")) if table.layout else lit(1)
        return file_stats.agg(
            num_partitions.cast("bigint").alias("partitions_kept"),
            F.sum("rows").alias("rows_kept"),
            F.sum("matched").alias("rows_matched"),
            count("*").alias("files_kept"),
            F.sum("file_size").alias("bytes_kept"),
        ).fillna(0)

    return _query_each_table(tables, compute_cost)


def count_partition_rows(table: Table) -> DataFrame:
    """Count rows per daily partition, largest first. Reads only Parquet footers."""
    day = replace(col(table.layout.column).cast("string"), lit("-"), lit(""))
    return (
        table.scan()
        .groupBy(table.layout.column)
        .count()
        .select(
            lit(table.short_name).alias("table_name"),
            coalesce(day, lit("__NULL__")).alias("partition_id"),
            col("count").alias("total_rows"),
        )
        .orderBy(desc("total_rows"), "partition_id")
    )


def _query_each_table(
    tables: TablesByLayout, query: Callable[[Table], DataFrame]
) -> DataFrame:
    results = (
        query(table).select(lit(layout).alias("layout"), "*")
        for layout, table in tables.items()
    )
    return reduce(DataFrame.unionByName, results)
