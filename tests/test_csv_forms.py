"""Test CSV field validation and line classification. The malformed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.made_up import csv_header, line
from triplake.feeds import ANALYSIS_TYPES, GREEN, STRICT_TYPES, WAREHOUSE_TYPES, YELLOW
from triplake.functions import csv_forms
from triplake.sources import trip_lines
from triplake.sources.literals import create_literal_df


def make_lines_df(spark, texts):
    return create_literal_df(spark, [(text,) for text in texts], "line string")


def get_matching_lines(spark, pattern, texts):
    matched_df = make_lines_df(spark, texts).filter(
        csv_forms.matches_pattern(col("line"), pattern)
    )
    return {row.line for row in matched_df.collect()}


def test_timestamp_pattern_matches_only_valid_dates(spark):
    def is_valid_date(*ymd):
        try:
            return bool(date(*ymd))
        except ValueError:
            return False

    dates = [
        (y, m, d) for y in (0, 1, 2019, 2020) for m in range(14) for d in range(33)
    ]
    dates += [(year, 2, 29) for year in range(10_000)]
    texts = {"{:04d}-{:02d}-{:02d} 23:59:59".format(*ymd): ymd for ymd in dates}
    expected = {text for text, ymd in texts.items() if is_valid_date(*ymd)}
    assert get_matching_lines(spark, csv_forms.TIME, texts) == expected


def test_timestamp_pattern_matches_only_valid_times(spark):
    times = [
        "00:00:00",
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "1:00:00",
        "12:00:00.5",
        "12:00",
    ]
    texts = [f"2021-01-01 {time}" for time in times]
    assert get_matching_lines(spark, csv_forms.TIME, texts) == {texts[0]}


def test_integer_and_number_patterns(spark):
    integers = {"0", "-7", "007", "999999999"}
    decimals = {"8.0", "8.00", ".5", "-.50"}
    invalid = {
        "",
        "-",
        ".",
        "8.",
        "8.125",
        "+1",
        "1e3",
        " 1",
        "1\n",
        "1000000000",
        "٢",
        "NaN",
    }
    texts = integers | decimals | invalid
    assert get_matching_lines(spark, csv_forms.INTEGER, texts) == integers
    assert (
        get_matching_lines(spark, csv_forms.NUMBER_PATTERN, texts)
        == integers | decimals
    )


def test_classifies_lines(spark):
    expected = {
        "": "no_data",
        csv_header(): "no_data",
        line(): "good",
        "," * 17: "good",
        line(store_and_fwd_flag='"any text'): "good",
        line() + ",": "long",
        line() + ",a,b": "long",
        "," * 16: "bad",
        " ": "bad",
        csv_header().lower(): "bad",
        line(fare_amount="x") + ",": "bad",
    }
    assert (
        dict(
            trip_lines.classify_lines(
                make_lines_df(spark, expected), YELLOW.fields
            ).collect()
        )
        == expected
    )


def test_reports_first_applicable_rejection_reason(spark):
    expected = {
        "x,y": ("too_few_fields", None),
        line(passenger_count="two", tip_amount="$1")
        + ",": ("bad_value", "passenger_count"),
        line() + ",junk": ("surplus_fields", None),
    }
    rejected_df = trip_lines.with_rejection_reason(
        make_lines_df(spark, expected), YELLOW.fields
    )
    assert {
        row.line: (row.reason, row.bad_field) for row in rejected_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("types", "expected"),
    [
        (ANALYSIS_TYPES, (7, 2, 0.5)),
        (STRICT_TYPES, ("007", 2, 0.5)),
        (WAREHOUSE_TYPES, ("007", "2", Decimal("0.5"))),
    ],
)
def test_parses_trips_with_each_type_mapping(spark, types, expected):
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    text = line(
        GREEN, pulocationid="007", trip_type=2, extra=".50", pickup=dst_gap_time
    )
    trips_df = trip_lines.parse_trips_lenient(
        make_lines_df(spark, [text]), GREEN, types
    )
    row = trips_df.first()
    assert (row.pulocationid, row.trip_type, row.extra) == expected
    assert (row.lpep_pickup_datetime, row.ehail_fee) == (dst_gap_time, None)
    assert trips_df.schema.simpleString() == GREEN.schema(types).simpleString()
