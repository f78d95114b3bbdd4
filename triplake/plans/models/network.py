"""Graph analysis with zones as nodes and the trips between them as edges.

Trips are aggregated to one row per zone pair first, so the cost of each iteration is
independent of the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from triplake.feeds import LOCATIONS, Feed
from triplake.functions.times import seconds_between
from triplake.operators import graphs
from triplake.operators.medians import lower_median
from triplake.plans.models.durations import LONGEST_MINUTES, SHORTEST_MINUTES
from triplake.plans.reports.routes import with_zones

# Minimum number of trips for a zone pair's median duration to be considered reliable.
MIN_TRIPS_PER_EDGE = 3


def compute_zone_pagerank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's PageRank ``score``, with edges weighted by trip count."""
    edges = with_zones(trips.groupBy(*LOCATIONS).count(), zones, "left_semi")
    scores = graphs.pagerank(
        zones.select(col("locationid").alias("node")),
        edges.toDF("source", "target", "weight"),
    )
    ranked = zones.join(scores.withColumnRenamed("node", "locationid"), "locationid")
    return ranked.select("locationid", "zone", "score")


def compute_travel_times(trips: DataFrame, zones: DataFrame, feed: Feed) -> DataFrame:
    """Compute shortest paths between all connected zones, weighted by median trip duration."""
    seconds = seconds_between(feed.pickup, feed.dropoff).alias("seconds")
    durations = (
        trips.select(*LOCATIONS, seconds)
        .filter(col("pulocationid") != col("dolocationid"))
        .filter(col("seconds").between(60 * SHORTEST_MINUTES, 60 * LONGEST_MINUTES))
        .groupBy(*LOCATIONS, "seconds")
        .count()
    )
    medians = lower_median(durations, LOCATIONS, "seconds").filter(
        col("count") >= MIN_TRIPS_PER_EDGE
    )
    edges = with_zones(medians, zones, "left_semi").select(*LOCATIONS, "median")
    paths = graphs.shortest_paths(edges.toDF("source", "target", "weight"))
    return paths.toDF("from_locationid", "to_locationid", "seconds", "legs")
