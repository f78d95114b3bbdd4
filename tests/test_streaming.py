"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows
from tests.made_up import line, make_trip, write_trips
from triplake.feeds import YELLOW
from triplake.sources.arrivals import read_parquet_stream
from triplake.storage.tables import Table
from triplake.streaming import trips


def test_running_stream_deduplicates_across_micro_batches(spark, landing, namespace):
    write_trips(Path(landing.path("a.parquet")), [make_trip(), make_trip()])
    stream_df = read_parquet_stream(spark, landing.folder, files_per_batch=1)
    stream = trips.stream_distinct_daily_trips(
        stream_df, YELLOW, f"{namespace}.n", every="1 second"
    )
    try:
        stream.query.processAllAvailable()
        assert_rows(spark.table(f"{namespace}.n").select("trip_count"), [(1,)])
        write_trips(
            Path(landing.path("_b.parquet")),
            [make_trip(), make_trip(dolocationid=None)],
        )
        Path(landing.path("_b.parquet")).rename(landing.path("b.parquet"))
        stream.query.processAllAvailable()
        assert_rows(spark.table(f"{namespace}.n").select("trip_count"), [(2,)])
    finally:
        stream.query.stop()
