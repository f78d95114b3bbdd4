"""Predict tips, training only on card payments because cash tips are not recorded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    grouping,
    isnotnull,
    lit,
    rint,
)

from triplake.feeds import CARD, CASH, Feed
from triplake.operators.joins import lookup_join
from triplake.operators.medians import lower_median
from triplake.storage.scratch import materialize

# Tip rates are rounded to the nearest 0.001 before counting.
_STEPS = 1000


def select_tip_eligible_trips(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return card and cash trips with a pickup time and a positive fare, excluding reversals."""
    return trips.filter(
        isnotnull(feed.pickup)
        & (col("fare_amount") > 0)
        & (col("tip_amount") >= 0)
        & col("payment_type").isin(CARD, CASH)
    )


@dataclass(frozen=True)
class TipModel:
    """Predicts tips from the median tip rate per pickup zone, falling back to the overall median.

    Payment terminals offer percentages of the bill, so tips cluster on a few rates. The median
    captures the typical rate, whereas the mean would be skewed by zero and very large tips.
    """

    feed: Feed
    usual_rate: float
    zone_rates: DataFrame

    @classmethod
    def fit(
        cls, eligible_trips: DataFrame, feed: Feed, min_zone_trips: int = 100
    ) -> TipModel:
        """Fit in one scan on the card payments from :func:`select_tip_eligible_trips`.

        A pickup zone needs at least ``min_zone_trips`` card payments to get its own rate.
        """
        rate = col("tip_amount") / _pre_tip_amount(feed)
        rate_counts = (
            eligible_trips.filter(col("payment_type") == CARD)
            .select("pulocationid", (rint(rate * _STEPS) / _STEPS).alias("rate"))
            .groupingSets([["pulocationid", "rate"], ["rate"]], "pulocationid", "rate")
            .agg(
                (grouping("pulocationid") == 1).alias("overall"),
                count("*").alias("count"),
            )
        )
        medians = materialize(
            lower_median(rate_counts, ["overall", "pulocationid"], "rate")
        )
        overall = medians.filter("overall").first()
        zone_medians = medians.filter(
            ~col("overall") & (col("count") >= min_zone_trips)
        )
        zone_rates = zone_medians.select(
            "pulocationid", col("median").alias("zone_rate")
        )
        return cls(feed, overall.median if overall else 0.0, zone_rates)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_tip`` without using the recorded tip, total amount or payment type."""
        tip = coalesce("zone_rate", lit(self.usual_rate)) * _pre_tip_amount(self.feed)
        with_rates = lookup_join(trips, self.zone_rates, "pulocationid")
        return with_rates.select(
            *trips.columns, (rint(tip * 100) / 100).alias("predicted_tip")
        )


def _pre_tip_amount(feed: Feed) -> Column:
    """Sum all charges except the tip, treating null and negative charges as zero."""
    charges = (name for name in feed.charges if name != "tip_amount")
    return sum(greatest(col(name).cast("double"), lit(0.0)) for name in charges)
