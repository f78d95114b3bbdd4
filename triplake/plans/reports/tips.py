"""Reports on the largest individual tips and their dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, isnotnull

from triplake.feeds import LOCATIONS, Feed
from triplake.functions.times import in_date_range
from triplake.months import Month
from triplake.operators.ranking import top_n_per_group
from triplake.plans.reports.routes import with_zone, with_zones


def top_from_zone(
    trips: DataFrame,
    zones: DataFrame,
    feed: Feed,
    month: Month,
    zone_name: str,
    limit: int,
) -> DataFrame:
    """Return the largest tips in ``month`` for pickup zones that exactly match ``zone_name``.

    Only trips with a known dropoff zone are included.
    """
    month_trips = trips.filter(in_date_range(feed.pickup, *month.days))
    zone_trips = with_zone(
        month_trips, zones.filter(col("zone") == zone_name), "pickup"
    )
    return (
        with_zone(zone_trips, zones, "dropoff")
        .select("pickup_zone", "dropoff_zone", col("tip_amount").alias("tip"))
        .orderBy(desc_nulls_last("tip"), asc_nulls_last("dropoff_zone"))
        .limit(limit)
    )


def top_tips_by_zone(trips: DataFrame, zones: DataFrame, limit: int) -> DataFrame:
    """Return the largest tips per pickup location, joining zone names only to the top N rows."""
    tips = trips.select(*LOCATIONS, col("tip_amount").alias("tip")).filter(
        isnotnull("tip")
    )
    matched_tips = with_zones(tips, zones, "left_semi")
    top_tips = top_n_per_group(
        matched_tips, ["pulocationid"], [desc("tip"), "dolocationid"], limit
    )
    return with_zones(top_tips, zones).select(
        "pulocationid", "rank", "pickup_zone", "dolocationid", "dropoff_zone", "tip"
    )
