"""Join trips to the role-playing zone dimension on pickup and dropoff location."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from triplake.feeds import Feed
from triplake.operators.joins import JoinType, lookup_join

LocationRole = Literal["pickup", "dropoff"]

_LOCATION_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}
LABEL_SEPARATOR = " | "


def with_zone(
    df: DataFrame, zones: DataFrame, role: LocationRole, how: JoinType = "inner"
) -> DataFrame:
    """Add ``<role>_borough`` and ``<role>_zone`` by joining on the pickup or dropoff location."""
    zone_lookup = zones.select(
        col("locationid").alias(_LOCATION_COLUMNS[role]),
        col("borough").alias(f"{role}_borough"),
        col("zone").alias(f"{role}_zone"),
    )
    return lookup_join(df, zone_lookup, _LOCATION_COLUMNS[role], how)


def with_zones(df: DataFrame, zones: DataFrame, how: JoinType = "inner") -> DataFrame:
    """Add pickup and dropoff boroughs and zones. An inner join drops null and unknown IDs."""
    return with_zone(with_zone(df, zones, "pickup", how), zones, "dropoff", how)


def label_routes(
    trips: DataFrame,
    zones: DataFrame,
    feed: Feed,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Return trip timestamps and total amounts with ``borough | zone`` pickup and dropoff labels.

    A left join keeps every trip and labels unmatched locations with just the separator.
    """
    for role, join_key in _LOCATION_COLUMNS.items():
        labels = zones.select(
            col("locationid").alias(join_key), _zone_label().alias(f"{role}_loc")
        )
        trips = lookup_join(trips, labels, join_key, how)
    routes = trips.select(
        feed.pickup, feed.dropoff, "total_amount", "pickup_loc", "dropoff_loc"
    )
    return routes.fillna(LABEL_SEPARATOR, ["pickup_loc", "dropoff_loc"])


def routes_and_unreached_zones(
    trips: DataFrame, zones: DataFrame, feed: Feed
) -> DataFrame:
    """Return trips between known zones, plus a placeholder row per zone with no matching dropoff.

    This is equivalent to two chained right joins. The preserved side of an outer join cannot be
    broadcast, so those joins would shuffle every trip on a few hundred skewed keys.
    """
    dropoff_ids = (
        with_zone(trips, zones, "pickup", "left_semi")
        .select(col("dolocationid").alias("locationid"))
        .distinct()
    )
    unmatched_zones = zones.join(dropoff_ids, "locationid", "left_anti").select(
        lit(LABEL_SEPARATOR).alias("pickup_loc"), _zone_label().alias("dropoff_loc")
    )
    return label_routes(trips, zones, feed).unionByName(
        unmatched_zones, allowMissingColumns=True
    )


def _zone_label() -> Column:
    """Build the ``borough | zone`` label, skipping null values but keeping the separator."""
    return concat_ws("", "borough", lit(LABEL_SEPARATOR), "zone")
