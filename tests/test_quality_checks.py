"""Tests that compare reversal balances and the delivery calendar with hand-computed results."""

from tests.comparing import assert_rows
from tests.made_up import csv_header, line, make_trip, make_trips_df
from triplake.feeds import YELLOW
from triplake.months import Month
from triplake.plans.quality.csv_checks import delivery_calendar
from triplake.plans.quality.trip_checks import compute_reversal_balances
from triplake.sources.literals import create_literal_df


def test_reversal_status_ignores_duplicate_charges(spark):
    totals = {
        1: [10.0, 10.0, -10.0],
        2: [10.0, -4.0],
        3: [10.0, -10.0, -10.0],
        4: [-5.0],
        5: [9.0],
    }
    trips = [
        make_trip(vendorid=vendor, total_amount=n)
        for vendor, amounts in totals.items()
        for n in amounts
    ]
    balances_df = compute_reversal_balances(make_trips_df(spark, trips), YELLOW)
    assert_rows(
        balances_df.select("vendorid", "resent", "net_amount", "status"),
        [
            (1, 1, 10.0, "settled"),
            (2, 0, 6.0, "partly_refunded"),
            (3, 1, -10.0, "settled"),
            (4, 0, -5.0, "no_charge"),
        ],
    )


def test_delivery_calendar_reports_missing_latest_month(spark):
    def build_calendar(**bounds):
        return delivery_calendar(lines_df, YELLOW, expected_files_df, **bounds).select(
            "month", "status"
        )

    delivered = [("2021-01", line())] * 5 + [
        ("2021-02", csv_header()),
        ("2021-04", line()),
    ]
    rows = [(YELLOW.file_name(month, "csv.gz"), text) for month, text in delivered]
    lines_df = create_literal_df(spark, rows, "filename string, line string")
    expected_files = [
        ("yellow_tripdata_2021-05.csv.gz",),
        ("green_tripdata_2021-09.csv.gz",),
    ]
    expected_files_df = create_literal_df(spark, expected_files, "filename string")
    statuses = ["ok", "empty", "missing", "small", "missing", "missing"]
    expected_rows = [
        (f"2021-0{month}", status) for month, status in enumerate(statuses, 1)
    ]
    assert_rows(build_calendar(), expected_rows[:5])
    assert_rows(
        build_calendar(first=Month(2021, 4), last=Month(2021, 6)), expected_rows[3:]
    )
