"""Single-scan aggregates whose shuffle size does not grow with the number of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from triplake.feeds import LOCATIONS, Feed
from triplake.functions.keys import fingerprint

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(trips: DataFrame, feed: Feed) -> DataFrame:
    """Count rows and estimate distinct pickup locations, routes and trips, per file and overall.

    The overall row, ``all``, merges the per-file HyperLogLog sketches to avoid a second scan.
    """
    has_route = isnotnull("pulocationid") & isnotnull("dolocationid")
    key_exprs = {
        "pickup_locations": col("pulocationid"),
        "routes": when(has_route, xxhash64(*LOCATIONS)),
        "trips": fingerprint(feed.identity),
    }
    sketch_input = trips.select(
        "filename", *(expr.alias(name) for name, expr in key_exprs.items())
    )
    per_file = sketch_input.groupBy("filename").agg(
        count("*").alias("row_count"),
        *(hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in key_exprs),
    )
    overall = per_file.agg(
        lit("all").alias("filename"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in key_exprs),
    )
    return per_file.unionByName(overall).select(
        col("filename").alias("scope"),
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in key_exprs),
    )


def estimate_total_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ``total_amount`` per pickup location."""
    quantiles = percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        trips.filter(isnotnull("total_amount"))
        .groupBy("pulocationid")
        .agg(
            count("*").alias("trips"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float) -> DataFrame:
    """Return routes that account for at least ``min_share`` of trips with both locations set.

    Route cardinality is bounded by the number of location pairs, so exact counts with partial
    aggregation cost no more than a sketch and have no approximation error.
    """
    route_counts = (
        trips.filter(isnotnull("pulocationid") & isnotnull("dolocationid"))
        .groupBy(*LOCATIONS)
        .agg(count("*").alias("trips"))
    )
    return route_counts.filter(
        col("trips") / route_counts.agg(F.sum("trips")).scalar() >= min_share
    )
