"""Tests for warehouse table layouts and the queries that compare them."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation

from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import Stopped, line, get_physical_plan, make_trip, write_trips
from tests.measuring import measured
from triplake.feeds import YELLOW
from triplake.plans.warehouse import comparisons, jobs
from triplake.plans.warehouse.compaction import compact
from triplake.plans.warehouse.copies import build_layout_tables
from triplake.sources.dataset import read_trips
from triplake.sql_specs import load_sql_spec
from triplake.storage.layouts import ByPeriod
from triplake.storage.tables import Table, get_namespace_location

LAYOUTS = ["plain", "partitioned", "clustered"]


def get_file_mtimes(spark, namespace):
    folder = Path(get_namespace_location(spark, namespace).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_rebuilt_layout_tables_contain_all_rows_and_prune_by_day(
    spark, awkward, namespace
):
    trips = read_trips(spark, awkward, YELLOW)
    build_layout_tables(trips.limit(50), YELLOW, namespace, "pickup", LAYOUTS)
    tables = build_layout_tables(trips, YELLOW, namespace, "dropoff", LAYOUTS)
    for table in tables.values():
        assert_rows(table.read(), trips.collect())

    date_range = date(2024, 3, 1), date(2024, 3, 15)
    plan = get_physical_plan(
        comparisons.count_vendor_trips(tables, 1, YELLOW.dropoff, *date_range)
    )
    assert plan.count("PartitionFilters: [isnotnull(dropoff_day") == 2
    assert plan.count("EqualTo(vendorid,1)") == 3

    tables["clustered"].append(trips.limit(1))
    with pytest.raises(comparisons.CopiesDisagree):
        comparisons.reconcile(tables, YELLOW)


@pytest.fixture
def untidy_month(tmp_path):
    base_trip = make_trip(filename=YELLOW.file_name("2024-01", "parquet"))
    overrides = [
        {},
        {"pulocationid": None},
        {YELLOW.dropoff: None},
        {"pulocationid": -1, YELLOW.dropoff: datetime(2098, 1, 1)},
    ]
    write_trips(
        tmp_path / "yellow_trips.parquet",
        [base_trip | override for override in overrides] * 25,
    )
    return str(tmp_path)


def test_reconcile_does_not_rescan_external_table(spark, untidy_month, monkeypatch):
    original_reconcile = comparisons.reconcile

    def reconcile_and_check_rows_read(*args, **kwargs):
        with measured(spark) as metrics:
            report = original_reconcile(*args, **kwargs)
        assert metrics.rows_read == 2 * 100
        return report

    monkeypatch.setattr(comparisons, "reconcile", reconcile_and_check_rows_read)
    expected = [(layout, 100, 2, 2) for layout in ("external", "regular", "clustered")]
    assert_rows(
        jobs.parquet_warehouse_build(spark, untidy_month), expected, ordered=True
    )


def test_build_fails_when_both_layout_tables_lack_same_rows(
    spark, untidy_month, monkeypatch
):
    original_replace = Table.replace
    predicate = "pulocationid > 0"
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: original_replace(table, df.filter(predicate)),
    )
    with pytest.raises(comparisons.CopiesDisagree, match="record_count=100"):
        jobs.parquet_warehouse_build(spark, untidy_month)


def test_empty_source_reconciles_with_layout_tables(spark, tmp_path, namespace):
    write_trips(tmp_path / "yellow_trips.parquet", [])
    observation = Observation()
    trips = comparisons.observe_metrics(
        read_trips(spark, tmp_path, YELLOW), YELLOW, observation
    )
    tables = build_layout_tables(trips, YELLOW, namespace, "dropoff", LAYOUTS)
    report = comparisons.reconcile(tables, YELLOW, observed={"source": observation})
    assert_rows(report, [(layout, 0, 0, 0) for layout in ("source", *LAYOUTS)])


def test_partitioning_reduces_bytes_scanned(spark, medium_data):
    costs_df = jobs.scan_cost(spark, medium_data)
    row_counts_df = costs_df.drop("files_kept", "bytes_kept")
    assert_matches_sql(row_counts_df, load_sql_spec("rows_kept_by_layout"), medium_data)
    cost_by_layout = {row.layout: row for row in costs_df.collect()}
    assert cost_by_layout["partitioned"].files_kept == 15
    for layout in ("partitioned", "clustered"):
        assert (
            0
            < cost_by_layout[layout].bytes_kept
            < cost_by_layout["regular"].bytes_kept / 2
        )


def test_preview_returns_subset_of_table_rows(spark, small_data):
    preview_rows = Counter(jobs.table_preview(spark, small_data).collect())
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(read_trips(spark, small_data, YELLOW).collect())


def test_rebuild_picks_up_new_csv_lines(spark, tmp_path, namespace):
    file_name = YELLOW.file_name("2019-01", "csv.gz")
    for line_count in (1, 3):
        lines = [
            {"line_id": i, "filename": file_name, "line": line()}
            for i in range(line_count)
        ]
        pq.write_table(
            pa.Table.from_pylist(lines), tmp_path / "yellow_csv_lines.parquet"
        )
        report = jobs.csv_warehouse_build(spark, str(tmp_path), namespace=namespace)
        assert_rows(report.select("row_count"), [(line_count,)] * 4)


def test_rebuild_picks_up_changed_parquet_rows(spark, tmp_path, namespace):
    for tips in ([1.0], [1.0, 2.0, 2.0], [1.0, 3.0, 3.0]):
        file_name = YELLOW.file_name("2024-01", "parquet")
        trips = [make_trip(filename=file_name, tip_amount=tip) for tip in tips]
        write_trips(tmp_path / "yellow_trips.parquet", trips)
        jobs.parquet_warehouse_build(spark, str(tmp_path), namespace=namespace)
        stored_df = spark.table(f"{namespace}.yellow_tripdata_clustered_by_dropoff")
        assert_rows(stored_df.select("tip_amount"), [(tip,) for tip in tips])
    with pytest.raises(FileNotFoundError, match="2024-02"):
        jobs.parquet_warehouse_build(
            spark, str(tmp_path), require_all=True, namespace=namespace
        )


def test_queries_on_built_namespace_do_not_read_source_or_write(
    spark, awkward, namespace
):
    jobs.csv_warehouse_build(spark, awkward, namespace=namespace)
    jobs.parquet_warehouse_build(spark, awkward, namespace=namespace)
    original_mtimes = get_file_mtimes(spark, namespace)
    for job in (
        jobs.partition_stats,
        jobs.vendor_trip_count,
        jobs.vendors_in_pickup_period,
        jobs.vendors_in_dropoff_period,
    ):
        result_df = job(spark, "no such folder", namespace=namespace)
        assert_matches_sql(result_df, load_sql_spec(job.__name__), awkward)
    assert get_file_mtimes(spark, namespace) == original_mtimes


def test_failed_query_or_dml_leaves_tables_and_result_unchanged(
    spark, awkward, namespace
):
    def run_query(query):
        return jobs.sql_on_stored_tables(
            spark, awkward, query=query, namespace=namespace
        )

    assert_rows(run_query('SELECT max("LocationID") AS id FROM zones;'), [(41,)])
    original_mtimes = get_file_mtimes(spark, namespace)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_query("SELECT 1 / (locationid - 41) AS id FROM zones")
    with pytest.raises(AnalysisException):
        run_query("INSERT INTO zones VALUES (1, 'a', 'b')")
    assert get_file_mtimes(spark, namespace) == original_mtimes
    assert_rows(spark.table(f"{namespace}.route_revenue"), [(41,)])
    assert_rows(run_query("SELECT id + 1 AS id FROM route_revenue"), [(42,)])


def test_compaction_preserves_all_rows_even_on_failure(spark, namespace, monkeypatch):
    pickup = "if(id < 9, NULL, timestamp_ntz '2021-01-01 08:00:00') AS pickup"
    df = spark.range(20_000).selectExpr(
        "nullif(id % 3, 0) AS vendorid", "md5(hex(id)) t", pickup
    )
    table = Table(spark, f"{namespace}.trips", ByPeriod("day", "pickup"))
    table.create_if_absent(df.schema)
    for _ in range(3):
        table.append(df)

    original_save = Table._save

    def save_then_crash(*args):
        original_save(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_save", save_then_crash)
        compact(table)
    assert table.read().count() == 60_000

    stats_by_day = {
        row.day: row for row in compact(table, file_bytes=300_000).collect()
    }
    large_partition = stats_by_day[date(2021, 1, 1)]
    assert (
        stats_by_day[None][1:3] == (3, 1)
        and 3 < large_partition.files_after <= 1 + large_partition.bytes_after / 150_000
    )
    assert Counter(table.read().collect()) == Counter(df.collect() * 3)
    for path in table.read().inputFiles():
        vendors = (
            pq.ParquetFile(path.removeprefix("file:")).read()["vendorid"].drop_null()
        )
        assert vendors == vendors.sort()
