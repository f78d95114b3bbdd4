"""Test that approximate aggregates are within tolerance of the exact results."""

import pytest

from tests.comparing import connect_duckdb
from triplake.plans.reports import jobs


@pytest.fixture(params=["medium_data", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    with connect_duckdb(data_dir) as db:
        exact = db.sql(
            """SELECT coalesce(filename, 'all'), count(*), count(DISTINCT pulocationid),
                      count(DISTINCT pulocationid || '>' || dolocationid),
                      count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                                      pulocationid, dolocationid))
               FROM yellow_trips GROUP BY ROLLUP (filename) ORDER BY 1"""
        ).fetchall()
    estimated = sorted(jobs.approx_distinct_counts(spark, data_dir).collect())
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    with connect_duckdb(data_dir) as db:
        totals = db.sql("""SELECT pulocationid, list(total_amount) FROM yellow_trips
               WHERE total_amount IS NOT NULL GROUP BY 1""").fetchall()
    estimated = {
        row[0]: row[1:]
        for row in jobs.approx_total_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(totals)
    for location_id, values in totals:
        row_count, *quantiles = estimated[location_id]
        assert row_count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.002) * row_count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.002) * row_count - 1
            )
