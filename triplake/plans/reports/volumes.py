"""Trip volume reports by day and zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, to_date

from triplake.feeds import Feed


def daily_counts(trips: DataFrame, feed: Feed) -> DataFrame:
    """Count trips per dropoff day, sorted by date with nulls last."""
    return (
        trips.groupBy(to_date(feed.dropoff).alias("day"))
        .agg(count("*").alias("trip_count"))
        .orderBy(asc_nulls_last("day"))
    )


def busiest_days(trips: DataFrame, feed: Feed, limit: int) -> DataFrame:
    """Return the top dropoff days by trip count, with maximum total amount and passenger count."""
    return (
        _aggregate_daily_peaks(trips, feed)
        .orderBy(desc("count"), asc_nulls_last("day"))
        .limit(limit)
    )


def daily_zone_peaks(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return trip count, max total amount and max passenger count per dropoff day and location."""
    sort_order = asc_nulls_last("day"), asc_nulls_last("dolocationid")
    return _aggregate_daily_peaks(trips, feed, "dolocationid").orderBy(*sort_order)


def _aggregate_daily_peaks(trips: DataFrame, feed: Feed, *keys: str) -> DataFrame:
    return trips.groupBy(to_date(feed.dropoff).alias("day"), *keys).agg(
        count("*").alias("count"),
        F.max("total_amount").alias("total_amount"),
        F.max("passenger_count").alias("passenger_count"),
    )
