"""Check that each job with a SQL spec returns the same columns, types and rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from triplake.job_list import all_jobs
from triplake.sql_specs import list_spec_names, load_sql_spec

JOBS = all_jobs()
JOBS_WITH_SPECS = sorted(JOBS.keys() & list_spec_names())
ORDERED_JOBS = {
    "avg_price_by_brand",
    "busiest_days",
    "daily_trip_counts",
    "daily_zone_stats",
    "longest_trip_days",
    "longest_trips",
    "partition_stats",
    "revenue_by_location",
    "top_tips_from_zone",
    "top_zones_by_revenue",
    "vendors_in_dropoff_period",
}


def stores_trips(name):
    """Return whether the job writes trips to storage.

    These jobs are slow on the sample data, where they write one file per day for a thousand days.
    """
    return JOBS[name].__module__.split(".")[-2] in ("loads", "warehouse", "streaming")


CASES = [(name, "awkward") for name in JOBS_WITH_SPECS]
CASES += [(name, "sample") for name in JOBS_WITH_SPECS if not stores_trips(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, small_data):
    """Run the selected cases and return their futures, keyed by job name and dataset.

    Four cases run concurrently because each job uses only one core on such small inputs.
    """
    data_dirs = {"awkward": awkward, "sample": small_data}

    def assert_job_matches_spec(job_name, dataset):
        result_df = JOBS[job_name](spark, data_dirs[dataset])
        assert_matches_sql(
            result_df,
            load_sql_spec(job_name),
            data_dirs[dataset],
            job_name in ORDERED_JOBS,
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_the_rows_are_those_of_the_statement
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(assert_job_matches_spec, *case) for case in selected_cases
        }


@pytest.mark.parametrize(("name", "data"), CASES)
def test_the_rows_are_those_of_the_statement(comparisons, name, data):
    comparisons[name, data].result()
