"""Trip report jobs. Each reads a data directory and takes its feed, dates and limits as options."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from triplake.feeds import GREEN, LOCATIONS, YELLOW, Feed
from triplake.months import Month
from triplake.plans.reports import (
    distances,
    estimates,
    headlines,
    revenue,
    routes,
    tips,
    volumes,
)
from triplake.sources.dataset import (
    read_trips_by_feed,
    read_trips,
    read_zones,
    union_feeds,
)

REPORT_MONTH = Month(2025, 11)
REPORT_DAY = date(2025, 11, 18)
REPORT_ZONE = "East Larkmoor North"


def trips_with_zones(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Return trips between known zones, enriched with pickup and dropoff borough and zone names."""
    return routes.with_zones(
        read_trips(spark, data_dir, feed), read_zones(spark, data_dir)
    )


def trip_routes(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Return trips between known zones with readable pickup and dropoff labels."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return routes.label_routes(trips, zones, feed)


def trip_routes_left(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Return all trips with route labels, including those with a null or unknown location."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return routes.label_routes(trips, zones, feed, "left")


def trip_routes_right(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Return labeled trips between known zones, plus each zone with no matching dropoff."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return routes.routes_and_unreached_zones(trips, zones, feed)


def location_columns(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Read only the pickup and dropoff location columns, keeping duplicates."""
    return read_trips(spark, data_dir, feed).select(*LOCATIONS)


def record_count(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Count trip records from Parquet metadata, without reading any columns."""
    return read_trips(spark, data_dir, feed).agg(count("*").alias("record_count"))


def distinct_pickup_locations(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Return the exact count of distinct pickup locations, including unknown IDs."""
    distinct_count = count_distinct("pulocationid").alias("distinct_pulocationids")
    return read_trips(spark, data_dir, feed).agg(distinct_count)


def zero_fare_trips(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Count trips whose fare is exactly zero."""
    zero_fare_rows = read_trips(spark, data_dir, feed).filter(col("fare_amount") == 0)
    return zero_fare_rows.agg(count("*").alias("zero_fare_trips"))


def daily_trip_counts(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Count trips per dropoff day."""
    return volumes.daily_counts(read_trips(spark, data_dir, feed), feed)


def busiest_days(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW, limit: int = 100
) -> DataFrame:
    """Return the top dropoff days by trip count, with maximum total amount and passenger count."""
    return volumes.busiest_days(read_trips(spark, data_dir, feed), feed, limit)


def daily_zone_stats(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Return trip count, max total amount and max passenger count per dropoff day and location."""
    return volumes.daily_zone_peaks(read_trips(spark, data_dir, feed), feed)


def short_trip_count(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = GREEN,
    month: Month = REPORT_MONTH,
) -> DataFrame:
    """Count trips of at most one mile picked up in the given month."""
    return distances.count_short_trips(read_trips(spark, data_dir, feed), feed, month)


def trip_profile(
    spark: SparkSession, data_dir: str, *, feed: Feed = GREEN
) -> DataFrame:
    """Return a feed's pickup time range and counts of rows, null distances and short trips."""
    return distances.profile_distances(read_trips(spark, data_dir, feed), feed)


def longest_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = GREEN,
    month: Month = REPORT_MONTH,
    limit: int = 10,
) -> DataFrame:
    """Return the longest trips under 100 miles in the given month."""
    return distances.longest_trips(
        read_trips(spark, data_dir, feed), feed, month, limit
    )


def longest_trip_days(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = GREEN,
    month: Month = REPORT_MONTH,
    limit: int = 10,
) -> DataFrame:
    """Rank pickup days in the given month by their longest trip under 100 miles."""
    return distances.longest_trip_days(
        read_trips(spark, data_dir, feed), feed, month, limit
    )


def top_zones_by_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = GREEN,
    day: date = REPORT_DAY,
    limit: int = 5,
) -> DataFrame:
    """Return the top pickup zones by revenue on the given day, grouped by zone name."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return revenue.top_zones(trips, zones, feed, day, limit)


def revenue_by_location(
    spark: SparkSession, data_dir: str, *, feed: Feed = GREEN, day: date = REPORT_DAY
) -> DataFrame:
    """Return revenue per pickup location on the given day, with zone names."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return revenue.by_location(trips, zones, feed, day)


def daily_top_zones(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW, limit: int = 5
) -> DataFrame:
    """Return the top pickup zones by revenue for each day."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return revenue.daily_top_zones(trips, zones, feed, limit)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and mean distance per feed and borough pair."""
    trips = union_feeds(read_trips_by_feed(spark, data_dir))
    zones = read_zones(spark, data_dir)
    return revenue.borough_flows(trips, zones)


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, revenue and tips per feed and payment type."""
    return revenue.revenue_by_payment_type(
        union_feeds(read_trips_by_feed(spark, data_dir))
    )


def top_tips_from_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = GREEN,
    month: Month = REPORT_MONTH,
    zone: str = REPORT_ZONE,
    limit: int = 10,
) -> DataFrame:
    """Return the largest individual tips for a month and pickup zone, with their dropoff zones."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return tips.top_from_zone(trips, zones, feed, month, zone, limit)


def top_tips_per_zone(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW, limit: int = 10
) -> DataFrame:
    """Return the largest individual tips per pickup zone, with their dropoff zones."""
    return tips.top_tips_by_zone(
        read_trips(spark, data_dir, feed), read_zones(spark, data_dir), limit
    )


def green_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary metrics per monthly file in the green feed."""
    trips = read_trips(spark, data_dir, GREEN)
    zones = read_zones(spark, data_dir)
    return headlines.build_monthly_summary(trips, zones, GREEN)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Estimate distinct locations, routes and trips per file and overall, to reconcile cheaply."""
    return estimates.estimate_distinct_counts(read_trips(spark, data_dir, feed), feed)


def approx_total_quantiles(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Estimate the median and upper percentiles of total amount per pickup location."""
    return estimates.estimate_total_quantiles(read_trips(spark, data_dir, feed))


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW, share: float = 0.001
) -> DataFrame:
    """Return routes that account for at least the given share of trips, with their counts."""
    return estimates.find_frequent_routes(read_trips(spark, data_dir, feed), share)
