"""Test the row key, money, time and filename helpers."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.made_up import make_trip, make_trips_df
from triplake.feeds import YELLOW
from triplake.functions import file_names, keys, times
from triplake.functions.money import money_sum
from triplake.months import Month
from triplake.sources.literals import create_literal_df

NOON = datetime(2021, 1, 1, 12)


def evaluate_column(spark, column, *trips):
    return [row[0] for row in make_trips_df(spark, trips).select(column).collect()]


def test_row_keys_match_md5_of_documented_input(spark):
    hex_key_input = b"12021-01-01 00:30:102021-01-01 00:36:121424382.1"
    binary_key_input = b"12021-01-01 00:30:10+002021-01-01 00:36:12+0014243"
    assert evaluate_column(spark, keys.hex_row_key(YELLOW), make_trip()) == [
        hashlib.md5(hex_key_input).hexdigest()
    ]
    assert evaluate_column(spark, keys.binary_row_key(YELLOW), make_trip()) == [
        hashlib.md5(binary_key_input).digest()
    ]


def test_fare_correction_changes_only_hex_key(spark):
    versions = make_trip(), make_trip(fare_amount=9.0)
    assert len(set(evaluate_column(spark, keys.hex_row_key(YELLOW), *versions))) == 2
    assert len(set(evaluate_column(spark, keys.binary_row_key(YELLOW), *versions))) == 1


@pytest.mark.parametrize(
    "pair",
    [
        (
            make_trip(pulocationid=1, dolocationid=23),
            make_trip(pulocationid=12, dolocationid=3),
        ),
        (
            make_trip(dolocationid=1, fare_amount=23.0),
            make_trip(dolocationid=12, fare_amount=3.0),
        ),
        (make_trip(pickup=NOON, dropoff=None), make_trip(pickup=None, dropoff=NOON)),
        (
            make_trip(pickup=None, dropoff=None, vendorid=1, pulocationid=2),
            make_trip(pickup=None, dropoff=None, vendorid=None, pulocationid=12),
        ),
    ],
)
def test_colliding_keys_share_prefilter_hash_and_differ_with_separator(spark, pair):
    def count_distinct(column):
        return len(set(evaluate_column(spark, column, *pair)))

    assert count_distinct(keys.hex_row_key(YELLOW)) == 1
    assert count_distinct(keys.key_prefilter_hash(YELLOW, YELLOW.priced_identity)) == 1
    assert count_distinct(keys.hex_row_key(YELLOW, separator="|")) == 2
    assert count_distinct(keys.fingerprint(YELLOW.priced_identity)) == 2


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.integers(-(10**11) + 1, 10**11 - 1), min_size=20, max_size=200))
def test_formats_numbers_in_shortest_plain_notation(spark, cents):
    decimals = [Decimal(amount) / 100 for amount in [*cents, 0, 1, 50, 1000, 10**9]]
    numbers_df = create_literal_df(
        spark, [(float(number),) for number in decimals] + [(-0.0,)], "x double"
    )
    formatted = [
        row[0]
        for row in numbers_df.select(keys.format_plain_number(col("x"))).collect()
    ]
    assert formatted == [f"{number.normalize():f}" for number in decimals] + ["0"]


def test_money_sum_is_exact_to_the_cent(spark):
    amounts_df = spark.range(100_000).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(money_sum("amount")).first()[0] == 10_000.0
    assert amounts_df.limit(0).agg(money_sum("amount")).first()[0] is None


def test_durations_ignore_daylight_saving(spark):
    trip_across_gap = make_trip(
        pickup=datetime(2024, 3, 10, 1, 50), dropoff=datetime(2024, 3, 10, 3, 10)
    )
    trip_starting_in_gap = make_trip(
        pickup=datetime(2024, 3, 10, 2, 50), dropoff=datetime(2024, 3, 10, 3, 10)
    )
    seconds = times.seconds_between(YELLOW.pickup, YELLOW.dropoff)
    assert evaluate_column(spark, seconds, trip_across_gap, trip_starting_in_gap) == [
        4800,
        1200,
    ]


def test_builds_and_parses_file_names(spark):
    request_df = create_literal_df(
        spark, [("green", 2021, 7)], "taxi string, year int, month int"
    )
    names_df = request_df.select(
        file_names.requested_file("csv.gz").alias("name"), file_names.requested_table()
    ).select("*", file_names.lineage_name("name"), file_names.file_month("name"))
    assert names_df.first() == (
        "green_tripdata_2021-07.csv.gz",
        "green_tripdata_2021_07",
        "green_tripdata_2021-07.csv",
        date(2021, 7, 1),
    )


def test_month_ranges_and_validation():
    months = Month.parse("2023-12").through(Month(2024, 2))
    assert list(map(str, months)) == ["2023-12", "2024-01", "2024-02"]
    assert months[-1].days == (date(2024, 2, 1), date(2024, 2, 29))
    with pytest.raises(ValueError, match="from 1 to 12"):
        Month(2024, 13)
