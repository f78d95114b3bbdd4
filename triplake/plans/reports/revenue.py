"""Revenue by zone, borough and payment type.

Trips are pre-aggregated by location ID before joining the zone table, so the joins process one
row per group instead of one per trip. Amounts are summed in cents to keep them exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
)

from triplake.feeds import IMPLAUSIBLE_MILES, LOCATIONS, PAYMENT_TYPES, Feed
from triplake.functions.money import to_cents, money_sum
from triplake.functions.times import month_label, in_date_range
from triplake.operators.joins import lookup_join
from triplake.operators.ranking import top_n_per_group
from triplake.plans.reports.routes import with_zone, with_zones
from triplake.sources.literals import create_literal_df


def by_location(trips: DataFrame, zones: DataFrame, feed: Feed, day: date) -> DataFrame:
    """Return revenue per known pickup location on ``day``, in descending order."""
    totals = _aggregate_by_location(
        trips.filter(in_date_range(feed.pickup, day, day)), zones
    )
    revenue = (col("cents") / 100).alias("total_revenue")
    return totals.select("pulocationid", revenue, "pickup_zone").orderBy(
        desc_nulls_last("total_revenue"), "pulocationid"
    )


def top_zones(
    trips: DataFrame, zones: DataFrame, feed: Feed, day: date, limit: int
) -> DataFrame:
    """Return the top pickup zones by revenue on ``day``, combining IDs that share a zone name."""
    totals = _aggregate_by_zone(
        trips.filter(in_date_range(feed.pickup, day, day)), zones
    )
    return totals.orderBy(*_revenue_sort_order()).limit(limit)


def daily_top_zones(
    trips: DataFrame, zones: DataFrame, feed: Feed, limit: int
) -> DataFrame:
    """Return each day's top pickup zones by revenue, grouped by zone name and ranked from 1."""
    valid_trips = trips.filter(isnotnull(feed.pickup) & isnotnull("total_amount"))
    valid_trips = valid_trips.withColumn("pickup_day", to_date(feed.pickup))
    totals = _aggregate_by_zone(valid_trips, zones, "pickup_day")
    ranked = top_n_per_group(totals, ["pickup_day"], _revenue_sort_order(), limit)
    return ranked.select("pickup_day", "rank", "pickup_zone", "total_revenue")


def monthly_by_zone(trips: DataFrame, zones: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate trip count, fares, tips and revenue per pickup month and known pickup location."""
    totals = (
        trips.filter(isnotnull(feed.pickup))
        .groupBy(
            trunc(to_date(feed.pickup), "month").alias("month"),
            col("pulocationid").cast("bigint").alias("pulocationid"),
        )
        .agg(
            count("*").alias("trips"),
            money_sum("fare_amount").alias("fares"),
            money_sum("tip_amount").alias("tips"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    return with_zone(totals, zones, "pickup").select(
        lit(feed.name).alias("feed"),
        month_label("month").alias("pickup_month"),
        "pulocationid",
        col("pickup_borough").alias("borough"),
        col("pickup_zone").alias("zone"),
        "trips",
        "fares",
        "tips",
        "revenue",
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and mean plausible distance per ``feed`` and borough pair.

    All trips are included: unknown pickup or dropoff boroughs are grouped under null.
    """
    valid_miles = when(col("trip_distance") < IMPLAUSIBLE_MILES, col("trip_distance"))
    route_totals = trips.groupBy("feed", *LOCATIONS).agg(
        count("*").alias("trips"),
        F.sum(to_cents("total_amount")).alias("cents"),
        F.sum(valid_miles).alias("miles"),
        count(valid_miles).alias("measured"),
    )
    return (
        with_zones(route_totals, zones, "left")
        .groupBy("feed", "pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("cents") / 100).alias("revenue"),
            try_divide(F.sum("miles"), F.sum("measured")).alias("avg_distance"),
        )
    )


def revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, trip share, revenue and mean tip per ``feed`` and payment type."""
    payment_labels = create_literal_df(
        trips.sparkSession, PAYMENT_TYPES.items(), "payment_type bigint, label string"
    )
    totals_by_code = trips.groupBy("feed", "payment_type").agg(
        count("*").alias("trips"),
        F.sum(to_cents("total_amount")).alias("cents"),
        F.sum(to_cents("tip_amount")).alias("tip_cents"),
        count("tip_amount").alias("tips"),
    )
    fallback_label = when(isnull("payment_type"), "missing").otherwise("undocumented")
    totals_by_label = (
        lookup_join(totals_by_code, payment_labels, "payment_type")
        .groupBy("feed", coalesce("label", fallback_label).alias("payment"))
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("cents") / 100).alias("revenue"),
            try_divide(F.sum("tip_cents") / 100, F.sum("tips")).alias("avg_tip"),
        )
    )
    # Window partitions are small: one row per payment label, eight at most.
    trip_share = col("trips") / F.sum("trips").over(Window.partitionBy("feed"))
    return totals_by_label.select(
        "feed", "payment", "trips", trip_share.alias("trip_share"), "revenue", "avg_tip"
    )


def _aggregate_by_location(trips: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    totals = trips.groupBy(*keys, "pulocationid").agg(
        F.sum(to_cents("total_amount")).alias("cents")
    )
    return with_zone(totals, zones, "pickup")


def _aggregate_by_zone(trips: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    grouped_by_zone = _aggregate_by_location(trips, zones, *keys).groupBy(
        *keys, "pickup_zone"
    )
    return grouped_by_zone.agg((F.sum("cents") / 100).alias("total_revenue"))


def _revenue_sort_order() -> list[Column]:
    return [desc_nulls_last("total_revenue"), asc_nulls_last("pickup_zone")]
