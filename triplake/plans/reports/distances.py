"""Trip distance reports: monthly short-trip counts and longest trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, to_date

from triplake.feeds import IMPLAUSIBLE_MILES, Feed
from triplake.functions.times import in_date_range
from triplake.months import Month

SHORT_TRIP_MILES = 1


def count_short_trips(
    trips: DataFrame, feed: Feed, month: Month, max_miles: float = SHORT_TRIP_MILES
) -> DataFrame:
    """Count trips picked up in ``month`` with a distance of at most ``max_miles``."""
    is_short_trip = in_date_range(feed.pickup, *month.days) & (
        col("trip_distance") <= max_miles
    )
    return trips.filter(is_short_trip).agg(count("*").alias("short_trips"))


def profile_distances(
    trips: DataFrame, feed: Feed, max_miles: float = SHORT_TRIP_MILES
) -> DataFrame:
    """Return the pickup time range and counts of rows, null distances and short trips.

    No date filter is applied. Compare with :func:`count_short_trips` to see what its date filter
    excludes.
    """
    return trips.agg(
        F.min(feed.pickup).alias("min_pickup"),
        F.max(feed.pickup).alias("max_pickup"),
        count("*").alias("total_rows"),
        count_if(isnull("trip_distance")).alias("null_trip_distance"),
        count_if(col("trip_distance") <= max_miles).alias("short_trips_raw"),
    )


def longest_trips(trips: DataFrame, feed: Feed, month: Month, limit: int) -> DataFrame:
    """Return the longest plausible trips in ``month``, breaking ties by earliest pickup."""
    return (
        _filter_plausible_trips(trips, feed, month)
        .orderBy(desc("trip_distance"), feed.pickup)
        .limit(limit)
        .select(to_date(feed.pickup).alias("pickup_day"), "trip_distance")
    )


def longest_trip_days(
    trips: DataFrame, feed: Feed, month: Month, limit: int
) -> DataFrame:
    """Return the top pickup days in ``month`` by maximum plausible trip distance."""
    return (
        _filter_plausible_trips(trips, feed, month)
        .groupBy(to_date(feed.pickup).alias("pickup_day"))
        .agg(F.max("trip_distance").alias("max_trip_distance"))
        .orderBy(desc("max_trip_distance"), "pickup_day")
        .limit(limit)
    )


def _filter_plausible_trips(trips: DataFrame, feed: Feed, month: Month) -> DataFrame:
    in_month = in_date_range(feed.pickup, *month.days)
    return trips.filter(in_month & (col("trip_distance") < IMPLAUSIBLE_MILES))
