"""Estimate the metered tariff from fares by least-squares regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    var_pop,
    when,
)

from triplake.feeds import STANDARD_RATE, Feed
from triplake.operators.joins import lookup_join
from triplake.plans.models.durations import select_timed_trips
from triplake.storage.scratch import materialize

OUTLIER_RMSE_MULTIPLIER = 4

# Below this share of independent variance, miles and minutes are collinear at double precision.
_COLLINEARITY_TOLERANCE = 1e-12
# Residuals this small are floating-point noise, even when a perfect fit puts the RMSE near zero.
_NOISE_TOLERANCE = 1e-9


def select_metered_trips(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return plausible standard-rate trips as ``feed``, ``miles``, ``minutes`` and ``fare``."""
    is_metered = (col("ratecodeid") == STANDARD_RATE) & (col("fare_amount") > 0)
    return select_timed_trips(trips.filter(is_metered), feed).select(
        lit(feed.name).alias("feed"),
        col("trip_distance").alias("miles"),
        "minutes",
        col("fare_amount").alias("fare"),
    )


def fit_tariffs(metered_trips: DataFrame) -> DataFrame:
    """Fit each feed's base fare and per-mile and per-minute rates, with RMSE and outlier count.

    One pass computes the covariances that determine the fit; a second measures the residuals.
    All five values are null when miles and minutes do not determine a unique solution.
    """
    fitted = lookup_join(
        metered_trips, materialize(_fit_least_squares(metered_trips)), "feed"
    )
    residual = expr("fare - (base_fare + per_mile * miles + per_minute * minutes)")
    threshold = greatest(
        OUTLIER_RMSE_MULTIPLIER * col("expected_rmse"), lit(_NOISE_TOLERANCE)
    )
    return fitted.groupBy("feed").agg(
        count("*").alias("trips"),
        *(F.max(name).alias(name) for name in ("base_fare", "per_mile", "per_minute")),
        sqrt(avg(residual * residual)).alias("rmse"),
        F.sum((F.abs(residual) > threshold).cast("bigint")).alias("outliers"),
    )


def _fit_least_squares(metered_trips: DataFrame) -> DataFrame:
    """Solve the normal equations on centred moments using Cramer's rule."""
    var_miles = var_pop("miles")
    var_minutes = var_pop("minutes")
    cov_miles_minutes = covar_pop("miles", "minutes")
    cov_miles_fare = covar_pop("miles", "fare")
    cov_minutes_fare = covar_pop("minutes", "fare")
    det = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    safe_det = when(det > _COLLINEARITY_TOLERANCE * var_miles * var_minutes, det)
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / safe_det
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / safe_det
    base_fare = avg("fare") - per_mile * avg("miles") - per_minute * avg("minutes")
    var_residual = (
        var_pop("fare") - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    return metered_trips.groupBy("feed").agg(
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(F.abs(var_residual)).alias("expected_rmse"),
    )
