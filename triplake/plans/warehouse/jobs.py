"""Jobs that build and compare table layouts from a data directory.

The two warehouse build jobs always replace their tables. The query jobs reuse existing tables
in their ``namespace`` and build only the missing ones.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from triplake.feeds import ANALYSIS_TYPES, YELLOW
from triplake.months import Month
from triplake.plans.loads.parquet_landing import MISSING, land_months
from triplake.plans.warehouse import comparisons
from triplake.plans.warehouse.copies import (
    CLUSTERED,
    PARTITIONED,
    PartitionDay,
    build_layout_tables,
    build_unified_table,
    get_layout_tables,
)
from triplake.plans.warehouse.stored_sql import ROUTE_REVENUE_SQL, store_query_result
from triplake.sources.dataset import (
    read_archived_lines,
    read_trips_by_feed,
    read_table,
    read_trips,
    table_path,
)
from triplake.sources.external import (
    create_external_parquet_table,
    create_external_table,
    create_external_table_for_years,
)
from triplake.sources.landing import Landing
from triplake.sources.trip_lines import parse_trips_lenient
from triplake.storage.tables import Table, create_namespace, create_temp_namespace

CSV_YEARS = (2019, 2020)
PARQUET_MONTHS = tuple(Month(2024, 1).through(Month(2024, 6)))


def csv_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = CSV_YEARS,
    namespace: str | None = None,
) -> DataFrame:
    """Build warehouse tables from yellow trip CSV files and compare their monthly metrics.

    Creates an external table for ``years``, plus plain, partitioned and clustered copies.
    """
    namespace = namespace or create_temp_namespace(spark)
    landing_zone = Landing.of_namespace(spark, namespace)
    landing_zone.unpack(
        _read_archived_years(spark, data_dir, years),
        gzip=True,
        ordered=False,
        refresh=True,
    )
    external_table = create_external_table_for_years(
        landing_zone, namespace, YELLOW, years
    )
    layouts = ["plain", PARTITIONED, CLUSTERED]
    layout_tables = build_layout_tables(
        external_table.read(), YELLOW, namespace, "pickup", layouts
    )
    return comparisons.compute_monthly_metrics(
        {"external": external_table, **layout_tables}, YELLOW
    )


def parquet_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[Month] = PARQUET_MONTHS,
    require_all: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Build warehouse tables from monthly yellow trip Parquet files and reconcile them.

    Writes the files to the landing zone, then creates an external table over them, plus regular
    and clustered copies. A month is rewritten if its rows have changed. A month with no file is
    logged as an error and skipped; with ``require_all``, it fails the build before any table
    is replaced.
    """
    namespace = (
        create_namespace(spark, namespace)
        if namespace
        else create_temp_namespace(spark)
    )
    landing_zone = Landing.of_namespace(spark, namespace)
    landing_report = land_months(
        read_trips(spark, data_dir, YELLOW), YELLOW, months, landing_zone, refresh=True
    )
    if require_all and not landing_report.succeeded:
        raise FileNotFoundError(
            [
                month.filename
                for month in landing_report.months
                if month.status == MISSING
            ]
        )
    filenames = [month.filename for month in landing_report.months]
    external_table = create_external_parquet_table(
        landing_zone, f"{namespace}.{YELLOW.stem}_external", filenames
    )
    observation = Observation()
    trips = comparisons.observe_metrics(external_table.read(), YELLOW, observation)
    layout_tables = build_layout_tables(
        trips, YELLOW, namespace, "dropoff", ["regular", CLUSTERED]
    )
    return comparisons.reconcile(
        layout_tables, YELLOW, observed={"external": observation}
    )


def unified_trips(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Write both feeds to one table, partitioned by pickup day, and return its rows."""
    trips = read_trips_by_feed(spark, data_dir)
    return build_unified_table(
        trips, f"{namespace or create_temp_namespace(spark)}.trips"
    ).read()


def vendors_in_pickup_period(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2019, 6, 1),
    last: date = date(2019, 6, 30),
    namespace: str | None = None,
) -> DataFrame:
    """Return vendors active in a pickup date range, from the plain and partitioned tables."""
    tables = _prepare_csv_layouts(spark, data_dir, namespace, ["plain", PARTITIONED])
    return comparisons.find_vendors_in_period(tables, YELLOW.pickup, first, last)


def vendors_in_dropoff_period(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2024, 3, 1),
    last: date = date(2024, 3, 15),
    namespace: str | None = None,
) -> DataFrame:
    """Return vendors active in a dropoff date range, from the regular and clustered tables."""
    tables = _prepare_parquet_layouts(
        spark, data_dir, namespace, ["regular", CLUSTERED]
    )
    return comparisons.find_vendors_in_period(tables, YELLOW.dropoff, first, last)


def vendor_trip_count(
    spark: SparkSession,
    data_dir: str,
    *,
    vendor: int = 1,
    first: date = date(2019, 6, 1),
    last: date = date(2020, 12, 31),
    namespace: str | None = None,
) -> DataFrame:
    """Count a vendor's trips for a pickup date range in the partitioned and clustered tables."""
    tables = _prepare_csv_layouts(spark, data_dir, namespace, [PARTITIONED, CLUSTERED])
    return comparisons.count_vendor_trips(tables, vendor, YELLOW.pickup, first, last)


def partition_stats(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Return the row count of each partition in the day-partitioned table, largest first."""
    tables = _prepare_csv_layouts(spark, data_dir, namespace, [PARTITIONED])
    return comparisons.count_partition_rows(tables[PARTITIONED])


def scan_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    vendor: int = 1,
    first: date = date(2024, 3, 1),
    last: date = date(2024, 3, 15),
    namespace: str | None = None,
) -> DataFrame:
    """Estimate the partitions, rows, files and bytes scanned for the same filter in each layout."""
    tables = _prepare_parquet_layouts(
        spark, data_dir, namespace, ["regular", PARTITIONED, CLUSTERED]
    )
    return comparisons.estimate_scan_cost(
        tables, YELLOW.dropoff, first, last, col("vendorid") == vendor
    )


def table_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "yellow_trips",
    limit: int = 10,
    namespace: str | None = None,
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows from ``<namespace>.<table>``.

    If the table is not in the catalog, the matching input is first registered as an external table.
    """
    qualified_name = f"{namespace or create_temp_namespace(spark)}.{table}"
    if not spark.catalog.tableExists(qualified_name):
        create_external_table(spark, qualified_name, table_path(data_dir, table))
    return spark.table(qualified_name).limit(limit)


def sql_on_stored_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = ROUTE_REVENUE_SQL,
    inputs: Sequence[str] = ("yellow_trips", "zones"),
    answer: str = "route_revenue",
    namespace: str | None = None,
) -> DataFrame:
    """Run ``query`` against a namespace's tables and write the result to the ``answer`` table.

    The default query computes revenue per route. Any ``inputs`` missing from the namespace are
    first loaded from the data directory.
    """
    namespace = namespace or create_temp_namespace(spark)
    for name in inputs:
        if not (table := Table(spark, f"{namespace}.{name}")).exists():
            table.replace(read_table(spark, data_dir, name))
    return store_query_result(namespace, query, Table(spark, f"{namespace}.{answer}"))


def _read_archived_years(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    year_filters = (
        col("filename").startswith(f"{YELLOW.stem}_{year}-") for year in years
    )
    return read_archived_lines(spark, data_dir, YELLOW).filter(
        reduce(operator.or_, year_filters)
    )


def _prepare_csv_layouts(
    spark: SparkSession, data_dir: str, namespace: str | None, layouts: Sequence[str]
) -> dict[str, Table]:
    def load_trips() -> DataFrame:
        return parse_trips_lenient(
            _read_archived_years(spark, data_dir, CSV_YEARS), YELLOW, ANALYSIS_TYPES
        )

    return _prepare_layouts(
        spark, load_trips, namespace or create_temp_namespace(spark), "pickup", layouts
    )


def _prepare_parquet_layouts(
    spark: SparkSession, data_dir: str, namespace: str | None, layouts: Sequence[str]
) -> dict[str, Table]:
    load_trips = partial(read_trips, spark, data_dir, YELLOW)
    return _prepare_layouts(
        spark, load_trips, namespace or create_temp_namespace(spark), "dropoff", layouts
    )


def _prepare_layouts(
    spark: SparkSession,
    trips: Callable[[], DataFrame],
    namespace: str,
    day: PartitionDay,
    layouts: Sequence[str],
) -> dict[str, Table]:
    tables = get_layout_tables(spark, YELLOW, namespace, day, layouts)
    missing_layouts = [layout for layout, table in tables.items() if not table.exists()]
    if missing_layouts:
        build_layout_tables(trips(), YELLOW, namespace, day, missing_layouts)
    return tables
