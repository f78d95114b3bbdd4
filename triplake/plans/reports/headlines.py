"""Summary metrics for each monthly file, computed with parameterized SQL over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, trunc

from triplake.feeds import IMPLAUSIBLE_MILES, Feed
from triplake.functions.file_names import file_month
from triplake.functions.money import to_cents
from triplake.plans.reports.distances import SHORT_TRIP_MILES

# Scan once, then roll up from location to zone name to file. min(struct(-metric, tiebreaker))
# acts as an argmax: it selects the highest metric, then the lowest tiebreaker.
_MONTHLY_SUMMARY_SQL = """
WITH per_location AS (
    SELECT filename, pulocationid,
           count(*) AS total_rows,
           count_if(in_month AND trip_distance <= :short_miles) AS short_trips,
           max(trip_distance) FILTER (WHERE in_month AND trip_distance < :far_miles) AS miles,
           sum(cents) FILTER (WHERE in_month) AS cents,
           pickup_day
    FROM {trips}
    GROUP BY filename, pulocationid, pickup_day
), per_zone AS (
    SELECT filename, zone,
           sum(total_rows) AS total_rows,
           sum(short_trips) AS short_trips,
           min(struct(-miles AS lead, pickup_day)) FILTER (WHERE miles IS NOT NULL) AS longest,
           sum(cents) AS cents
    FROM per_location LEFT JOIN {zones} ON pulocationid = locationid
    GROUP BY filename, zone
), per_file AS (
    SELECT filename,
           sum(total_rows) AS total_rows,
           sum(short_trips) AS short_trips,
           min(longest) AS longest,
           min(struct(-cents AS lead, zone, cents))
               FILTER (WHERE zone IS NOT NULL AND cents IS NOT NULL) AS best
    FROM per_zone
    GROUP BY filename
)
SELECT filename, total_rows, short_trips,
       longest.pickup_day AS longest_trip_day,
       best.zone AS top_pickup_zone,
       best.cents / 100 AS top_zone_revenue
FROM per_file
"""


def build_monthly_summary(trips: DataFrame, zones: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's row count, short-trip count, longest-trip day and top pickup zone.

    Zones are ranked by revenue. All metrics except the row count include only trips picked up in
    the month given by the file name.
    """
    pickup_day = to_date(feed.pickup)
    enriched = trips.withColumns(
        {
            "pickup_day": pickup_day,
            "in_month": trunc(pickup_day, "month") == file_month("filename"),
            "cents": to_cents("total_amount"),
        }
    )
    sql_params = {"short_miles": SHORT_TRIP_MILES, "far_miles": IMPLAUSIBLE_MILES}
    return trips.sparkSession.sql(
        _MONTHLY_SUMMARY_SQL, sql_params, trips=enriched, zones=zones
    )
