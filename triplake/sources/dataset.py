"""Read input tables from the data directory, each a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from triplake.feeds import FEEDS, GREEN, Feed
from triplake.session import scoped_settings
from triplake.storage import files

ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's typed trips, each with the ``filename`` of its monthly source file."""
    return read_table(spark, data_dir, f"{feed.name}_trips")


def read_trips_by_feed(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the typed trips of every feed, keyed by feed."""
    return {feed: read_trips(spark, data_dir, feed) for feed in FEEDS.values()}


def union_feeds(trips_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the trips of all feeds into a common schema, adding a ``feed`` column.

    Columns are matched by name. Feed-specific prefixes are removed from the timestamp columns,
    and columns missing from a feed are filled with nulls.
    """

    def get_timestamp_renames(feed: Feed) -> dict[str, str]:
        return {feed.pickup: "pickup_datetime", feed.dropoff: "dropoff_datetime"}

    tagged_dfs = (
        df.withColumnsRenamed(get_timestamp_renames(feed)).withColumn(
            "feed", lit(feed.name)
        )
        for feed, df in trips_by_feed.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    # The green feed's columns are a superset of the yellow feed's.
    columns = [
        get_timestamp_renames(GREEN).get(column, column) for column in GREEN.columns
    ]
    return combined_df.select("feed", "filename", *columns)


def read_archived_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw CSV lines as ``line_id``, ``filename`` and ``line``."""
    return read_table(spark, data_dir, f"{feed.name}_csv_lines")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone dimension table: ``locationid``, ``borough`` and ``zone``."""
    return read_table(spark, data_dir, "zones")


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run SQL that refers to input tables by name. Identifiers may be double-quoted."""
    for entry in files.entries(spark, str(data_dir), "*.parquet"):
        name = entry.name.removesuffix(".parquet")
        if name.isidentifier() and name.lower() in statement.lower():
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    with scoped_settings(spark, ANSI_SQL_SETTINGS):
        return spark.sql(statement)


def union_feed_reports(build_report: Callable[[Feed], DataFrame]) -> DataFrame:
    """Build a report for each feed and union the results."""
    return reduce(DataFrame.unionByName, map(build_report, FEEDS.values()))
