"""Run SQL queries on a namespace's tables and save the results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplake.session import create_isolated_session
from triplake.sources.dataset import ANSI_SQL_SETTINGS
from triplake.storage.tables import Table, validate_identifier

# Pre-aggregate trips by location pair so that only the aggregated rows are joined to zones.
ROUTE_REVENUE_SQL = """
WITH labels AS (
    SELECT locationid, concat_ws('', borough, ' | ', zone) AS label FROM zones
), pairs AS (
    SELECT pulocationid, dolocationid, count(*) AS trips, sum(rint(total_amount * 100)) AS cents
    FROM yellow_trips
    GROUP BY pulocationid, dolocationid
)
SELECT origin.label AS pickup_loc, destination.label AS dropoff_loc,
       sum(trips) AS trips, sum(cents) / 100 AS revenue
FROM pairs, labels origin, labels destination
WHERE pulocationid = origin.locationid AND dolocationid = destination.locationid
GROUP BY origin.label, destination.label
"""


def store_query_result(namespace: str, query: str, target: Table) -> DataFrame:
    """Overwrite ``target`` with the result of a query and return the stored rows.

    The query refers to the namespace's tables by unqualified name and may use double-quoted
    identifiers. It runs as a subquery, so a statement that modifies a table is a syntax error.
    If the query fails, the previous result is preserved.
    """
    session = create_isolated_session(target.spark, ANSI_SQL_SETTINGS)
    session.sql(f"USE {validate_identifier(namespace)}")
    result_df = session.sql(f"SELECT * FROM (\n{query.strip().removesuffix(';')}\n)")
    Table(session, f"{target.namespace}.{target.short_name}", target.layout).replace(
        result_df
    )
    target.recover()
    return target.read()
