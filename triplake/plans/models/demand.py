"""Pickup demand per zone: hourly profiles and a daily forecast for the coming month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    exp,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    to_date,
    transform,
    try_divide,
    when,
)

from triplake.feeds import Feed
from triplake.months import Month
from triplake.operators.joins import lookup_join
from triplake.plans.reports.routes import with_zone
from triplake.storage.scratch import truncate_lineage, materialize

_HOURS = range(24)
_WEEKDAYS = range(7)

# k-means samples its initial centres per partition, so these are fixed for reproducibility.
_PROFILE_PARTITIONS = 4
_SEEDS = range(20)
_MAX_ITERATIONS = 500

# Exponential decay: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.9
# A day gets half weight at this multiple of the zone's typical day, and a week at this fraction of
# the city's typical week. This keeps spikes of redelivered rows, and rows dated before the feed
# began, from skewing the baseline, while every day retains a nonzero weight.
_PEAK_OUTLIER_THRESHOLD = 5
_WEEK_OUTLIER_THRESHOLD = 0.25
# Weighted trip count at which a zone's weekly pattern and the citywide prior have equal weight.
_PATTERN_PRIOR_WEIGHT = 2000.0


def build_hourly_profiles(trips: DataFrame, zones: DataFrame, feed: Feed) -> DataFrame:
    """Return each known pickup zone's ``trips`` count and ``profile`` of shares by hour of day."""
    hourly_counts = (
        trips.filter(isnotnull(feed.pickup))
        .groupBy("pulocationid", F.hour(feed.pickup).alias("hour"))
        .count()
    )
    per_zone = hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trips"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    profile = transform(
        lit(list(_HOURS)),
        lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("trips"),
    )
    known_zones = with_zone(per_zone, zones, "pickup", "left_semi")
    return known_zones.select("pulocationid", "trips", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a reproducible ``cluster`` label by running k-means on the profiles to convergence.

    Retries with the next seed if an initialization leaves a cluster empty.
    """
    partitioned = profiles.repartition(_PROFILE_PARTITIONS, "pulocationid")
    partitioned = truncate_lineage(partitioned.sortWithinPartitions("pulocationid"))
    k = partitioned.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return partitioned.withColumn("cluster", lit(0))
    features = partitioned.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(predictionCol="cluster", k=k, tol=1e-9, maxIter=_MAX_ITERATIONS)
    for seed in _SEEDS:
        clustered = (
            kmeans.setSeed(seed)
            .setInitSteps(2 + seed)
            .fit(features)
            .transform(features)
        )
        if clustered.select("cluster").distinct().count() == k:
            return clustered.drop("features")
    raise RuntimeError(f"k-means did not find {k} clusters from {len(_SEEDS)} starts")


def forecast_demand(
    trips: DataFrame, zones: DataFrame, feed: Feed, month: Month
) -> DataFrame:
    """Return ``actual_trips`` and ``forecast_trips`` per zone and day of ``month``.

    The forecast uses only data before the month: the zone's recent weekly volume times the
    weekday's share. Low-volume zones rely on the citywide share, high-volume zones on their own.
    """
    first, last = month.days
    trip_counts = (
        trips.filter(to_date(feed.pickup) <= lit(last))
        .groupBy(
            col("pulocationid").alias("locationid"), to_date(feed.pickup).alias("day")
        )
        .agg(F.count("*").alias("actual_trips"))
    )
    daily_counts = materialize(trip_counts)
    history = _dampen_outliers(daily_counts.filter(col("day") < lit(first)), first)
    calendar = zones.select(
        "locationid", explode(sequence(lit(first), lit(last))).alias("day")
    )
    forecast = get("by_weekday", F.weekday("day")).alias("forecast_trips")
    return (
        calendar.join(daily_counts, ["locationid", "day"], "left")
        .join(_estimate_weekday_trips(history), "locationid", "left")
        .select("locationid", "day", "actual_trips", forecast)
        .fillna(0)
    )


def _dampen_outliers(daily_counts: DataFrame, first: date) -> DataFrame:
    """Shrink daily ``trips`` towards the zone's weighted geometric mean, large spikes the most."""
    weeks_ago = floor((datediff(lit(first), "day") - 1) / 7)
    decay = F.pow(_WEEKLY_DECAY, weeks_ago)
    zone_window = Window.partitionBy("locationid")
    log_sum = F.sum(decay * log("actual_trips")).over(zone_window)
    weight_sum = F.sum(decay).over(zone_window)
    baseline = exp(try_divide(log_sum, weight_sum))
    count = col("actual_trips")
    dampened = baseline + (count - baseline) * _confidence_weight(
        count / (_PEAK_OUTLIER_THRESHOLD * baseline)
    )
    return daily_counts.select(
        "locationid",
        weeks_ago.alias("weeks_ago"),
        F.weekday("day").alias("weekday"),
        coalesce(dampened, count).alias("trips"),
    )


def _confidence_weight(outlier_score: Column) -> Column:
    """Return a weight that falls smoothly from 1 towards 0, and is 0.5 at a score of 1."""
    return 1 / (1 + F.pow(outlier_score, 4))


def _estimate_weekday_trips(history: DataFrame) -> DataFrame:
    """Estimate each zone's expected trips ``by_weekday`` from its daily ``trips`` history."""

    def sum_for_weekday(weekday: int, amount: Column) -> Column:
        return F.sum(when(col("weekday") == weekday, amount).otherwise(0.0))

    by_weekday = array(
        *(sum_for_weekday(weekday, col("trips")) for weekday in _WEEKDAYS)
    ).alias("days")
    city_totals = history.groupBy("weeks_ago").agg(
        F.sum("trips").alias("volume"), by_weekday
    )
    weeks = materialize(city_totals)
    decay = F.pow(_WEEKLY_DECAY, "weeks_ago")
    volume = col("volume")
    # Mean weekly volume, weighted by recency and by volume so that sparse weeks barely affect it.
    baseline = weeks.agg(
        try_divide(F.sum(decay * volume**2), F.sum(decay * volume))
    ).first()[0]
    weight = decay * _confidence_weight(
        _WEEK_OUTLIER_THRESHOLD * (baseline or 0) / volume
    )
    weighted_sums = (F.sum(weight * col("days")[weekday]) for weekday in _WEEKDAYS)
    weight_sum, *weekday_totals = weeks.agg(F.sum(weight), *weighted_sums).first()
    city_pattern = [(trips or 0) + 1 for trips in weekday_totals]

    weighted_trips = col("trips") * col("weight")
    total = F.sum(weighted_trips)

    def estimate_trips(weekday: int) -> Column:
        prior = _PATTERN_PRIOR_WEIGHT * city_pattern[weekday] / sum(city_pattern)
        share = (sum_for_weekday(weekday, weighted_trips) + prior) / (
            total + _PATTERN_PRIOR_WEIGHT
        )
        return total / (weight_sum or 1) * share

    with_weights = lookup_join(
        history, weeks.select("weeks_ago", weight.alias("weight")), "weeks_ago"
    )
    return with_weights.groupBy("locationid").agg(
        array(*map(estimate_trips, _WEEKDAYS)).alias("by_weekday")
    )
