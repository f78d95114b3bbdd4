"""Tests that reports use physical plans that scale to large tables."""

import re

import pytest

from tests.made_up import get_physical_plan
from triplake.job_list import all_jobs
from triplake.plans.quality import jobs as quality
from triplake.plans.reports import jobs as reports
from triplake.session import scoped_settings

REPORTS = [job for job in all_jobs().values() if job.__module__ == reports.__name__]
CHECKS = [
    quality.dq_unknown_locations,
    quality.csv_type_inference,
    quality.load_reconciliation,
]


@pytest.mark.parametrize("job", REPORTS + CHECKS)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_data, job
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_physical_plan(job(spark, small_data))
    )


@pytest.mark.parametrize(
    "job", [reports.trips_with_zones, reports.trip_routes, reports.trip_routes_left]
)
def test_zone_joins_do_not_shuffle_trips(spark, small_data, job):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in get_physical_plan(job(spark, small_data))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.record_count, []),
        (reports.location_columns, ["pulocationid", "dolocationid"]),
        (reports.daily_trip_counts, ["tpep_dropoff_datetime"]),
        (
            reports.top_zones_by_revenue,
            ["lpep_pickup_datetime", "pulocationid", "total_amount"],
        ),
    ],
)
def test_unused_columns_are_pruned(spark, small_data, job, columns):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", get_physical_plan(job(spark, small_data))
    )[1]
    assert re.findall(r"(\w+):", read_schema) == columns


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (reports.zero_fare_trips, "EqualTo(fare_amount,0.0)"),
        (reports.short_trip_count, "LessThan(lpep_pickup_datetime,2025-12-01T00:00)"),
        (
            reports.top_zones_by_revenue,
            "LessThan(lpep_pickup_datetime,2025-11-19T00:00)",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data, job, pushed):
    assert pushed in get_physical_plan(job(spark, small_data))


@pytest.mark.parametrize("job", [reports.longest_trips, reports.top_tips_from_zone])
def test_top_n_reports_avoid_global_sort(spark, small_data, job):
    plan = get_physical_plan(job(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
