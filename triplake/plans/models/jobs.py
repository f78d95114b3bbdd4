"""Model jobs over a data directory. Predictive models train only on data before ``month``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from triplake.feeds import LOCATIONS, YELLOW, Feed
from triplake.functions.times import midnight
from triplake.months import Month
from triplake.plans.models import demand, fares, network
from triplake.plans.models.durations import DurationModel, select_timed_trips
from triplake.plans.models.tips import TipModel, select_tip_eligible_trips
from triplake.sources.dataset import union_feed_reports, read_trips, read_zones

PREDICTED_MONTH = Month(2024, 6)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's base fare and rates per mile and minute, and count outlier fares."""
    return fares.fit_tariffs(
        union_feed_reports(
            lambda feed: fares.select_metered_trips(
                read_trips(spark, data_dir, feed), feed
            )
        )
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = YELLOW,
    month: Month = PREDICTED_MONTH,
) -> DataFrame:
    """Return actual and predicted minutes for every plausible trip from ``month`` onwards."""
    trips = select_timed_trips(read_trips(spark, data_dir, feed), feed)
    is_train = _before(feed, month)
    model = DurationModel.fit(trips.filter(is_train), feed)
    holdout = trips.filter(~is_train).select(
        feed.pickup, *LOCATIONS, "trip_distance", "minutes"
    )
    return model.predict(holdout)


def tip_model(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = YELLOW,
    month: Month = PREDICTED_MONTH,
    zone_trips: int = 100,
) -> DataFrame:
    """Return recorded and predicted tips for every card or cash trip from ``month`` onwards.

    A pickup zone with fewer than ``zone_trips`` earlier card payments uses the overall rate.
    """
    trips = select_tip_eligible_trips(read_trips(spark, data_dir, feed), feed)
    is_train = _before(feed, month)
    predictions = TipModel.fit(trips.filter(is_train), feed, zone_trips).predict(
        trips.filter(~is_train)
    )
    return predictions.select(
        feed.pickup,
        *LOCATIONS,
        "payment_type",
        "fare_amount",
        "tip_amount",
        "predicted_tip",
    )


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by their hourly demand profiles."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    profiles = demand.build_hourly_profiles(trips, zones, feed)
    return demand.cluster_profiles(profiles, clusters).drop("profile")


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = YELLOW,
    month: Month = PREDICTED_MONTH,
) -> DataFrame:
    """Return a month's forecast and actual daily pickups per zone, as a baseline for new data."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return demand.forecast_demand(trips, zones, feed, month)


def zone_flow_rank(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Score zones by direct and indirect inbound traffic using PageRank."""
    return network.compute_zone_pagerank(
        read_trips(spark, data_dir, feed), read_zones(spark, data_dir)
    )


def zone_travel_times(
    spark: SparkSession, data_dir: str, *, feed: Feed = YELLOW
) -> DataFrame:
    """Compute travel times between all connected zones, including pairs with no direct trips."""
    trips = read_trips(spark, data_dir, feed)
    zones = read_zones(spark, data_dir)
    return network.compute_travel_times(trips, zones, feed)


def _before(feed: Feed, month: Month) -> Column:
    return col(feed.pickup) < midnight(month.days[0])
