"""Data quality checks for typed trip records."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    sum_distinct,
    to_date,
    when,
)

from triplake.feeds import (
    IMPLAUSIBLE_MILES,
    LOCATIONS,
    PAYMENT_TYPES,
    RATE_CODES,
    VENDORS,
    Feed,
)
from triplake.functions.file_names import file_month
from triplake.functions.money import to_cents, money_sum
from triplake.functions.times import month_index
from triplake.operators.joins import flag_known_keys, lookup_join, filter_not_in
from triplake.storage.scratch import materialize

ACCEPTED = "accepted"


def find_null_locations(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return trips with a null pickup or dropoff location."""
    return _select_inspection_columns(trips, feed).filter(_has_null_location())


def find_unknown_locations(trips: DataFrame, zones: DataFrame, feed: Feed) -> DataFrame:
    """Return trips with a non-null location ID that is missing from the zone table."""
    return filter_not_in(
        _select_inspection_columns(trips, feed), LOCATIONS, zones, "locationid"
    )


def with_location_verdict(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the result of location validation.

    Values, in order of precedence, are ``null_location``, ``unknown_location`` and ``accepted``.
    """
    verdict = (
        when(_has_null_location(), "null_location")
        .when(col("unknown_location"), "unknown_location")
        .otherwise(ACCEPTED)
    )
    return _flag_unknown_location(trips, zones).select(
        *trips.columns, verdict.alias("verdict")
    )


def count_quality_issues(trips: DataFrame, zones: DataFrame, feed: Feed) -> DataFrame:
    """Count clean rows and failures of each check per file. A row can fail several checks."""
    pickup = col(feed.pickup)
    dropoff = col(feed.dropoff)
    miles = col("trip_distance")
    issue_conditions = {
        "null_location": _has_null_location(),
        "unknown_location": col("unknown_location"),
        "bad_time": pickup.isNull() | dropoff.isNull() | (dropoff < pickup),
        "bad_distance": miles.isNull() | (miles < 0) | (miles >= IMPLAUSIBLE_MILES),
        "zero_fare": col("fare_amount") == 0,
        "negative_total": col("total_amount") < 0,
        "undocumented_code": (
            ~col("vendorid").isin(*VENDORS)
            | ~col("ratecodeid").isin(*RATE_CODES)
            | ~col("payment_type").isin(*PAYMENT_TYPES)
        ),
    }
    invalid_row_count = count_if(reduce(operator.or_, issue_conditions.values()))
    return (
        _flag_unknown_location(trips, zones)
        .groupBy("filename")
        .agg(
            count("*").alias("total_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
            (count("*") - invalid_row_count).alias("clean_rows"),
        )
    )


def summarize_total_mismatches(trips: DataFrame, feed: Feed) -> DataFrame:
    """Reconcile ``total_amount`` against the sum of itemized charges, per file and vendor."""
    itemized_cents = sum(coalesce(to_cents(charge), lit(0)) for charge in feed.charges)
    return (
        trips.filter(isnotnull("total_amount"))
        .withColumn("gap", (to_cents("total_amount") - itemized_cents).cast("bigint"))
        .groupBy("filename", "vendorid")
        .agg(
            count("*").alias("trips"),
            count_if(col("gap") != 0).alias("mismatches"),
            F.sum("gap").alias("net_gap_cents"),
            F.max(F.abs("gap")).alias("max_gap_cents"),
        )
    )


def summarize_late_rows(trips: DataFrame, feed: Feed) -> DataFrame:
    """Count trips and pickup days per file, by calendar months between pickup and file month.

    Late-arriving rows indicate which older partitions loading the file will affect.
    """
    daily_counts = trips.groupBy("filename", to_date(feed.pickup).alias("day")).agg(
        count("*").alias("trips"),
        count_if(col("store_and_fwd_flag") == "Y").alias("held_back"),
    )
    months_late = month_index(file_month("filename")) - month_index("day")
    return daily_counts.groupBy("filename", months_late.alias("months_late")).agg(
        F.sum("trips").alias("trips"),
        count("day").alias("pickup_days"),
        F.sum("held_back").alias("held_back"),
    )


def compute_reversal_balances(trips: DataFrame, feed: Feed) -> DataFrame:
    """Compute the net balance of each trip that has a reversal (a row with a negative total).

    ``status`` is ``no_charge`` if there was nothing to reverse, ``settled`` if charges and
    reversals net to zero, and otherwise ``partly_refunded`` or ``overrefunded``. It is based on
    deduplicated amounts. ``resent`` counts the duplicates, and ``net_amount`` includes them to
    match the revenue reports. Reversals are rare, so only the affected trips are aggregated.
    """
    total = col("total_amount")
    transactions = trips.select(struct(*feed.identity).alias("trip"), total).filter(
        total != 0
    )
    reversed_trip_keys = materialize(
        transactions.filter(total < 0).select("trip").distinct()
    )
    balance = col("balance")
    status = (
        when(col("charges") == 0, "no_charge")
        .when(balance == 0, "settled")
        .when(balance > 0, "partly_refunded")
        .otherwise("overrefunded")
    )
    return (
        lookup_join(transactions, reversed_trip_keys, "trip", "left_semi")
        .select("trip.*", total)
        .groupBy(*feed.identity)
        .agg(
            count_if(total > 0).alias("charges"),
            count_if(total < 0).alias("reversals"),
            (count("*") - count_distinct(to_cents("total_amount"))).alias("resent"),
            money_sum("total_amount").alias("net_amount"),
            sum_distinct(to_cents("total_amount")).alias("balance"),
        )
        .withColumn("status", status)
        .drop("balance")
    )


def _select_inspection_columns(trips: DataFrame, feed: Feed) -> DataFrame:
    return trips.select(feed.pickup, feed.dropoff, "total_amount", *LOCATIONS)


def _has_null_location() -> Column:
    return isnull("pulocationid") | isnull("dolocationid")


def _flag_unknown_location(trips: DataFrame, zones: DataFrame) -> DataFrame:
    flagged, is_unknown = trips, lit(False)
    for location_col in LOCATIONS:
        flagged = flag_known_keys(
            flagged, location_col, zones, "locationid", f"{location_col}_known"
        )
        is_unknown |= isnotnull(location_col) & ~col(f"{location_col}_known")
    return flagged.select(*trips.columns, is_unknown.alias("unknown_location"))
