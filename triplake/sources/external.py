"""External tables and views that query files in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from triplake.feeds import ANALYSIS_TYPES, FEEDS, Feed, TypeMapping
from triplake.sources.landing import LINE_EXPR, Landing
from triplake.sources.trip_lines import parse_trips_lenient_sql
from triplake.storage import files
from triplake.storage.tables import Table, create_namespace, quote_sql_string

_NO_FILES_PLACEHOLDER = "_no-files"


def create_external_table(
    spark: SparkSession, name: str, path: str, source: str = "parquet"
) -> Table:
    """Create or replace an external table over a path, which may contain wildcards."""
    table = Table(spark, name)
    create_namespace(spark, table.namespace)
    if table.exists() and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; replacing it would delete its rows"
        )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} USING {source} OPTIONS (path {quote_sql_string(path)})"
    )
    return table


def create_external_parquet_table(
    landing: Landing, name: str, filenames: Sequence[str]
) -> Table:
    """Create or replace an external table over the given Parquet files in the landing zone."""
    return create_external_table(
        landing.spark, name, landing.path(_combine_globs(filenames))
    )


def create_external_csv_view(
    landing: Landing,
    name: str,
    patterns: Sequence[str],
    feed: Feed,
    types: TypeMapping = ANALYSIS_TYPES,
) -> Table:
    """Create or replace a typed view over the landed CSV files that match any glob pattern.

    The view is stored in the catalog and resolves the patterns on every read, so all sessions
    see new files immediately, whereas a table would reuse its cached file listing.
    Headers and malformed lines are skipped, and extra fields are ignored.
    """
    spark = landing.spark
    view = Table(landing.spark, name)
    create_namespace(spark, view.namespace)
    if not landing.names(_combine_globs(patterns)):
        # Spark fails on a glob with no matches, so add an empty placeholder directory.
        files.create_directory(spark, landing.path(_NO_FILES_PLACEHOLDER))
        patterns = [*patterns, _NO_FILES_PLACEHOLDER]
    path = files.qualify_path(spark, landing.path(_combine_globs(patterns))).replace(
        "`", "``"
    )
    lines_subquery = (
        rf"(SELECT {LINE_EXPR} AS line FROM text.`{path}` WITH (lineSep = '\n'))"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS {parse_trips_lenient_sql(lines_subquery, feed, types)}"
    )
    return view


def create_monthly_external_tables(landing: Landing, namespace: str) -> list[Table]:
    """Create or replace ``<feed>_tripdata_<yyyy>_<MM>_ext`` for each landed CSV file."""

    def create_view_for_file(filename: str, feed: Feed) -> Table:
        stem = filename.partition(".")[0].replace("-", "_")
        return create_external_csv_view(
            landing, f"{namespace}.{stem}_ext", [filename], feed
        )

    return [
        create_view_for_file(filename, feed)
        for feed in FEEDS.values()
        for filename in landing.csv_files(feed)
    ]


def create_external_table_for_years(
    landing: Landing, namespace: str, feed: Feed, years: Sequence[int]
) -> Table:
    """Create or replace ``external_<feed>_tripdata`` over the CSV files for the given years.

    Files for those years that arrive later are included automatically.
    """
    patterns = [
        feed.file_name(f"{year}-*", extension)
        for year in years
        for extension in ("csv", "csv.gz")
    ]
    return create_external_csv_view(
        landing, f"{namespace}.external_{feed.stem}", patterns, feed
    )


def _combine_globs(patterns: Sequence[str]) -> str:
    return "{" + ",".join(patterns) + "}"
