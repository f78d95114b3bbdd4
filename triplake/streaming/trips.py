"""Streaming queries over typed trips: running revenue, location validation and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, to_date

from triplake.feeds import Feed
from triplake.functions.money import money_sum
from triplake.operators.joins import lookup_join
from triplake.plans.quality.trip_checks import ACCEPTED, with_location_verdict
from triplake.plans.reports.routes import with_zone
from triplake.sources.literals import create_literal_df
from triplake.storage.layouts import ColumnPartitioning, ByPeriod
from triplake.storage.lease import sole_writer
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import Table
from triplake.streaming.batch_log import BatchLog, add_batch_id
from triplake.streaming.running import (
    RunningStream,
    start_upsert_stream,
    bind_to_batch_session,
    start,
)

_SUM_TRIP_COUNTS_SQL = (
    "SELECT day, vendorid, sum(trip_count) AS trip_count FROM {entries} GROUP BY ALL"
)


def stream_daily_zone_revenue(
    trips: DataFrame,
    zones: DataFrame,
    feed: Feed,
    table_name: str,
    every: str | None = None,
) -> RunningStream:
    """Maintain trip counts and revenue per pickup day and known pickup zone in ``table_name``.

    The state holds one row per day and zone. A late row rewrites only its own month's partition.
    """
    dated_df = trips.filter(isnotnull(feed.pickup))
    totals_df = dated_df.groupBy(
        to_date(feed.pickup).alias("pickup_day"), "pulocationid"
    ).agg(count("*").alias("trips"), money_sum("total_amount").alias("total_revenue"))
    # Join zones after the stateful aggregation, so that individual trips are not shuffled and
    # renaming a zone does not split a day's totals into two groups.
    enriched_df = with_zone(totals_df, zones, "pickup").select(
        "pickup_day", "pulocationid", "pickup_zone", "trips", "total_revenue"
    )
    table = Table(
        trips.sparkSession, table_name, ByPeriod("pickup_month", "pickup_day", "month")
    )
    return start_upsert_stream(
        enriched_df, table, ["pickup_day", "pulocationid"], every
    )


def route_by_location(
    trips: DataFrame,
    zones: DataFrame,
    accepted: str,
    quarantine: str,
    every: str | None = None,
) -> RunningStream:
    """Append each trip to the ``accepted`` table or, with its ``verdict``, to ``quarantine``.

    Both tables are partitioned by ``batch_id``, so a replayed batch overwrites its own partition.
    """
    layout = ColumnPartitioning("batch_id")
    tables = [
        Table(trips.sparkSession, name, layout) for name in (accepted, quarantine)
    ]

    def split_by_verdict(df: DataFrame, batch_id: int) -> list[DataFrame]:
        checked_df = add_batch_id(with_location_verdict(df, zones), batch_id)
        is_accepted = col("verdict") == ACCEPTED
        return [
            checked_df.filter(is_accepted).drop("verdict"),
            checked_df.filter(~is_accepted),
        ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, df in zip(tables, split_by_verdict(batch_df, batch_id), strict=True):
            bind_to_batch_session(batch_df, table).replace_partitions(df)

    for table, df in zip(tables, split_by_verdict(trips, 0), strict=True):
        table.create_if_absent(df.schema)
    return start(trips, tables, write_batch, every=every)


def summarize_routing(accepted_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return the trip count and total amount per file and verdict across both routing outputs."""
    routed_df = accepted_df.withColumn("verdict", lit(ACCEPTED)).unionByName(
        quarantine_df
    )
    return routed_df.groupBy("filename", "verdict").agg(
        count("*").alias("trips"), money_sum("total_amount").alias("total_amount")
    )


def stream_distinct_daily_trips(
    trips: DataFrame, feed: Feed, view_name: str, every: str | None = None
) -> RunningStream:
    """Maintain distinct trip counts per dropoff day and vendor in ``view_name``.

    Deduplication needs every trip key indefinitely, which would make a state store as large as
    the feed. The keys are stored in the table ``<view_name>_seen`` instead, where each batch reads
    only the affected day partitions. A batch then logs counts for its new trips only, so earlier
    trips are never recounted.
    """
    spark = trips.sparkSession
    keys_df = trips.select(*feed.identity)
    trip_key = struct(*feed.identity).alias("trip")

    def count_daily_trips(distinct_df: DataFrame) -> DataFrame:
        grouped = distinct_df.groupBy(to_date(feed.dropoff).alias("day"), "vendorid")
        return grouped.agg(count("*").alias("trip_count"))

    log = BatchLog(Table(spark, view_name), _SUM_TRIP_COUNTS_SQL)
    log.create(count_daily_trips(create_literal_df(spark, [], keys_df.schema)).schema)
    seen_table = log.result.companion("seen", ByPeriod("dropoff_day", feed.dropoff))
    seen_table.create_if_absent(add_batch_id(keys_df, 0).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = bind_to_batch_session(batch_df, seen_table)
        with sole_writer(target), ScratchDirectory(target.spark) as scratch:
            target.recover()
            incoming_df = scratch.keep(batch_df.distinct())
            existing_df = target.read_partitions_of(incoming_df).select(
                trip_key, "batch_id"
            )
            matched_df = scratch.keep(
                lookup_join(
                    existing_df, incoming_df.select(trip_key), "trip", "left_semi"
                )
            )
            first_seen_df = lookup_join(
                incoming_df.select(trip_key), matched_df, "trip"
            ).select("trip.*", "batch_id")
            target.append(
                add_batch_id(first_seen_df.filter("batch_id IS NULL"), batch_id)
            )
            # On replay, this batch's trips are already in the seen table but must still be counted.
            is_new_in_batch = coalesce("batch_id", lit(batch_id)) == batch_id
            log.add(count_daily_trips(first_seen_df.filter(is_new_in_batch)), batch_id)

    return start(
        keys_df, [log.result, log.entries, seen_table], write_batch, every=every
    )
