"""Tests for full refreshes, deduplicating merges, landing and exports. Invalid input is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.comparing import assert_rows
from tests.made_up import line, make_trip, make_trips_df, write_trips
from triplake.feeds import YELLOW
from triplake.months import Month
from triplake.plans.loads import one_per_trip, parquet_landing
from triplake.sources.literals import create_literal_df
from triplake.storage.tables import Table

MONTHS = Month(2024, 1).through(Month(2024, 4))


def make_archive_df(spark, *lines):
    rows = [
        (id_, YELLOW.file_name(f"2021-0{month}", "csv.gz"), text)
        for id_, month, text in lines
    ]
    return create_literal_df(
        spark, rows, "line_id bigint, filename string, line string"
    )


@pytest.fixture(params=["file:", "file://"])
def shared_folder_as_uri(request, tmp_path, monkeypatch):
    folder_uri = f"{request.param}{tmp_path}/shared"
    monkeypatch.setattr("triplake.storage.scratch.shared_folder", lambda _: folder_uri)


def test_load_first_versions_keeps_earliest_record_per_trip(spark, namespace):
    def load(*lines):
        target = one_per_trip.load_first_versions(
            make_archive_df(spark, *lines), YELLOW, f"{namespace}.t"
        )
        return target.read().select("line_id")

    null_pickup = line(pickup=None, fare_amount="8")
    route = line(pulocationid=1, dolocationid=23)
    january = [
        (2, 1, null_pickup),
        (1, 1, line(pickup=None, fare_amount="8.00")),
        (3, 1, route),
    ]
    february = [
        (4, 2, null_pickup),
        (5, 2, line(pulocationid=12, dolocationid=3)),
        (6, 2, "bad"),
    ]
    assert_rows(load(*january), [(1,), (3,)])
    assert_rows(load(*february, *january), [(1,), (3,), (5,)])
    assert_rows(spark.table(f"{namespace}.t_rejects").select("line_id"), [(6,)])


def test_load_latest_versions_is_independent_of_load_order(spark, namespace):
    january_df = make_archive_df(
        spark, (8, 1, line(fare_amount=1)), (9, 1, line(vendorid=None))
    )
    february_df = make_archive_df(
        spark, (1, 2, line(fare_amount=2)), (2, 2, line(fare_amount=None))
    )
    for batch_df in (february_df, january_df, february_df):
        target = one_per_trip.load_latest_versions(batch_df, YELLOW, f"{namespace}.t")
    january_file, february_file = (
        YELLOW.file_name(month, "csv") for month in ("2021-01", "2021-02")
    )
    assert_rows(
        target.read().select("line_id", "filename", "first_file", "fare_amount"),
        [(2, february_file, january_file, None), (9, january_file, january_file, 8.0)],
    )


def make_monthly_trips(spark, months, passengers=1):
    trips = [
        make_trip(
            filename=YELLOW.file_name(month, "parquet"),
            pickup=pickup,
            passenger_count=passengers,
        )
        for month in months
        for pickup in (datetime(2024, month.month, 5), datetime(2003, 1, 1), None, None)
    ]
    return make_trips_df(spark, trips)


def test_landing_skips_complete_months_and_rewrites_incomplete_months(spark, landing):
    trips_df = make_monthly_trips(spark, MONTHS[:3])
    paths = [Path(landing.path(YELLOW.file_name(month, "parquet"))) for month in MONTHS]
    assert parquet_landing.land_months(trips_df, YELLOW, MONTHS[:1], landing).succeeded
    initial_files = sorted(paths[0].iterdir())
    trips_df.limit(1).write.parquet(str(paths[1]))
    write_trips(paths[2], [make_trip()])

    report = parquet_landing.land_months(trips_df, YELLOW, MONTHS, landing)
    expected = [
        ("skipped", 4, 40.0),
        ("landed", 4, 40.0),
        ("skipped", 1, 10.0),
        ("missing", 0, 0.0),
    ]
    assert_rows(report.rows(spark).drop("filename"), expected, ordered=True)
    assert not report.succeeded
    assert sorted(paths[0].iterdir()) == initial_files
    assert_rows(
        spark.read.parquet(str(paths[1])),
        make_monthly_trips(spark, MONTHS[1:2]).collect(),
    )


def test_month_failing_read_back_validation_is_not_marked_landed(
    spark, landing, monkeypatch
):
    original_write = parquet_landing._write
    trips_df = make_monthly_trips(spark, MONTHS[:1])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="does not hold"):
        patch.setattr(
            parquet_landing,
            "_write",
            lambda df, *args: original_write(df.limit(3), *args),
        )
        parquet_landing.land_months(trips_df, YELLOW, MONTHS[:1], landing)
    (month_result,) = parquet_landing.land_months(
        trips_df, YELLOW, MONTHS[:1], landing
    ).months
    assert (month_result.status, month_result.row_count) == ("landed", 4)
