"""Test helpers for synthetic trips, CSV files and simulated failures."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from triplake.feeds import YELLOW, Feed
from triplake.sources.landing import Landing
from triplake.sources.literals import create_literal_df

_DEFAULT_TRIP = {
    "vendorid": 1,
    "pickup": datetime(2021, 1, 1, 0, 30, 10),
    "dropoff": datetime(2021, 1, 1, 0, 36, 12),
    "passenger_count": 1,
    "trip_distance": 2.1,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 142,
    "dolocationid": 43,
    "payment_type": 1,
    "fare_amount": 8.0,
    "tip_amount": 2.0,
    "total_amount": 10.0,
}


class Stopped(Exception):
    """Raised to simulate a process crashing mid-operation."""


def make_trip(feed: Feed = YELLOW, **overrides: object) -> dict[str, object]:
    """Build a default trip with overrides; ``pickup`` and ``dropoff`` set the feed's timestamps."""
    values = {**_DEFAULT_TRIP, **overrides}
    values |= {feed.pickup: values["pickup"], feed.dropoff: values["dropoff"]}
    filename = values.get("filename", feed.file_name("2021-01", "parquet"))
    return {"filename": filename, **{name: values.get(name) for name in feed.columns}}


def trip_schema(feed: Feed) -> StructType:
    fields = (StructField(field.name, field.dataType) for field in feed.schema())
    return StructType([StructField("filename", StringType()), *fields])


def make_trips_df(
    spark: SparkSession, trips: Iterable[dict], feed: Feed = YELLOW
) -> DataFrame:
    return create_literal_df(
        spark, [list(trip.values()) for trip in trips], trip_schema(feed)
    )


def write_trips(path: Path, trips: Sequence[dict], feed: Feed = YELLOW) -> None:
    pq.write_table(
        pa.Table.from_pylist(trips, to_arrow_schema(trip_schema(feed))), path
    )


def csv_header(feed: Feed = YELLOW) -> str:
    return ",".join(feed.columns).replace("vendorid", "VendorID")


def line(feed: Feed = YELLOW, **overrides: object) -> str:
    trip = make_trip(feed, **overrides)
    return ",".join(
        "" if trip[name] is None else str(trip[name]) for name in feed.columns
    )


def write_landing_csv(
    landing: Landing, month: str, *lines: str, feed: Feed = YELLOW, zipped: bool = True
) -> str:
    """Write a monthly CSV file with a header to the landing zone and return its filename."""
    filename = feed.file_name(month, "csv.gz" if zipped else "csv")
    content = "".join(f"{text}\n" for text in (csv_header(feed), *lines)).encode()
    Path(landing.path(filename)).write_bytes(
        gzip.compress(content) if zipped else content
    )
    return filename


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
