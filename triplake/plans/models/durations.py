"""Predict trip duration from distance, pickup time and pickup location."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, weekday

from triplake.feeds import IMPLAUSIBLE_MILES, Feed
from triplake.functions.times import seconds_between
from triplake.operators.joins import lookup_join
from triplake.storage.scratch import ScratchDirectory, materialize

SHORTEST_MINUTES, LONGEST_MINUTES = 1, 180

# Categorical features in fitting order, each with its smoothing strength: the total trip minutes
# at which its factor is halfway between 1 and the observed ratio.
_FEATURE_SMOOTHING = {"hour": 30.0, "hour_of_week": 1000.0, "pulocationid": 1000.0}
# Fallback pace when there is no training data.
_DEFAULT_MINUTES_PER_MILE = 5.0


def select_timed_trips(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return trips with a plausible distance and duration, adding the duration as ``minutes``."""
    miles = col("trip_distance")
    return (
        trips.withColumn("minutes", seconds_between(feed.pickup, feed.dropoff) / 60)
        .filter((miles > 0) & (miles < IMPLAUSIBLE_MILES))
        .filter(col("minutes").between(SHORTEST_MINUTES, LONGEST_MINUTES))
    )


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of minutes on distance, scaled by one factor per categorical feature."""

    feed: Feed
    intercept: float
    per_mile: float
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, timed_trips: DataFrame, feed: Feed) -> DurationModel:
        """Fit on :func:`select_timed_trips` output, summed per feature combination in one scan."""
        miles = col("trip_distance").cast("double")
        minutes = col("minutes")
        terms = {
            "n": lit(1),
            "x": miles,
            "y": minutes,
            "xx": miles * miles,
            "xy": miles * minutes,
        }
        with ScratchDirectory(timed_trips.sparkSession) as scratch:
            groups = scratch.keep(
                _with_time_features(timed_trips, feed)
                .groupBy(*_FEATURE_SMOOTHING)
                .agg(*(F.sum(value).alias(name) for name, value in terms.items()))
            )
            intercept, per_mile = _fit_line(*groups.agg(*map(F.sum, terms)).first())

            expected, factors = intercept * col("n") + per_mile * col("x"), {}
            for feature, smoothing in _FEATURE_SMOOTHING.items():
                factor = (F.sum("y") + smoothing) / (F.sum(expected) + smoothing)
                factor_col = f"{feature}_factor"
                factors[feature] = materialize(
                    groups.groupBy(feature).agg(factor.alias(factor_col))
                )
                groups = lookup_join(groups, factors[feature], feature)
                expected *= coalesce(factor_col, lit(1.0))
        return cls(feed, intercept, per_mile, factors)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Null or unseen feature values get a factor of 1."""
        enriched = _with_time_features(trips, self.feed)
        minutes = self.intercept + self.per_mile * col("trip_distance")
        for feature, factors in self.factors.items():
            enriched = lookup_join(enriched, factors, feature)
            minutes *= coalesce(f"{feature}_factor", lit(1.0))
        clamped = least(greatest(minutes, lit(SHORTEST_MINUTES)), lit(LONGEST_MINUTES))
        return enriched.select(*trips.columns, clamped.alias("predicted_minutes"))


def _with_time_features(trips: DataFrame, feed: Feed) -> DataFrame:
    hour = F.hour(feed.pickup)
    return trips.withColumns(
        {"hour": hour, "hour_of_week": weekday(feed.pickup) * 24 + hour}
    )


def _fit_line(
    n: int | None, x: float, y: float, xx: float, xy: float
) -> tuple[float, float]:
    """Fit a least-squares line from sums; use the mean pace if it could predict below zero."""
    if not n:
        return 0.0, _DEFAULT_MINUTES_PER_MILE
    sum_sq_dev = xx - x * x / n
    slope = (xy - x * y / n) / sum_sq_dev if sum_sq_dev > 1e-9 * xx else -1.0
    intercept = (y - slope * x) / n
    return (intercept, slope) if min(intercept, slope) >= 0 else (0.0, y / x)
