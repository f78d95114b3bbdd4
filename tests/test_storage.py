"""Tests for tables, layouts, writer leases, scratch directories and database tables."""

import os
import threading
import time
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, dayofyear, isnull, lit

from tests.comparing import assert_rows
from tests.made_up import get_physical_plan, make_trip, make_trips_df
from triplake.feeds import YELLOW
from triplake.session import scoped_settings, run_concurrently
from triplake.storage import files, lease
from triplake.storage.database import DatabaseTable, default_connection
from triplake.storage.layouts import ByPeriod
from triplake.storage.scratch import ScratchDirectory, shared_folder
from triplake.storage.tables import Table, create_namespace

BY_DAY = ByPeriod("pickup_day", YELLOW.pickup)
TIMES = [
    datetime(2021, 1, 1),
    datetime(2021, 1, 2, 23, 59, 59),
    datetime(2021, 1, 3),
    None,
]


def local(path):
    return Path(path.removeprefix("file:"))


@pytest.fixture
def trips(spark):
    return make_trips_df(spark, [make_trip(pickup=pickup) for pickup in TIMES])


@pytest.fixture
def table(spark, namespace, trips):
    table = Table(spark, f"{namespace}.trips", BY_DAY)
    table.replace(trips)
    return table


def test_partitioned_table_round_trip(table, trips):
    assert table.read().columns == trips.columns
    assert_rows(table.read(), trips.collect())


def test_read_days_prunes_partitions(table):
    df = table.read_days(YELLOW.pickup, date(2021, 1, 1), date(2021, 1, 2))
    assert_rows(df.select(YELLOW.pickup), [(TIMES[0],), (TIMES[1],)])
    assert "PartitionFilters: [isnotnull(pickup_day" in get_physical_plan(df)


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(spark, table, trips):
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(trips.limit(1))
    assert table.read().count() == 1


def test_failed_replace_preserves_existing_table(spark, table, trips):
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('made up'), id) AS id"
    )
    with pytest.raises(Exception, match="made up"):
        Table(spark, table.name).replace(failing_df)
    assert_rows(table.read(), trips.collect())
    assert not files.entries(spark, table.side_folder("versions"))


def test_self_overwritten_table_is_recovered_after_drop(spark, table, trips):
    table.replace(table.read().filter(isnull(YELLOW.pickup)))
    spark.sql(f"DROP TABLE {table.name}")
    table.create_if_absent(trips.schema)
    assert_rows(table.read().select(YELLOW.pickup), [(None,)])
    assert [local(folder).name for folder in table.superseded_folders()] == ["trips"]


def test_append_matches_columns_by_name(table, trips):
    table.append(trips.select(trips.columns[::-1]))
    assert_rows(table.read(), trips.collect() * 2)


def test_append_ignores_task_output_from_killed_job(table, trips):
    part_file = local(table.scan().inputFiles()[0])
    orphan_dir = (
        part_file.parents[1]
        / "_temporary/0/task_202101010000_0001_m_000000"
        / part_file.parent.name
    )
    orphan_dir.mkdir(parents=True)
    (orphan_dir / "part-abandoned.parquet").write_bytes(part_file.read_bytes())
    table.append(trips)
    assert_rows(table.read(), trips.collect() * 2)


def test_truncate_preserves_schema(table, trips):
    table.truncate()
    assert table.read().dtypes == trips.dtypes and table.read().isEmpty()


def test_create_if_absent_preserves_rows_without_catalog_entry(spark, table, trips):
    table.create_if_absent(trips.schema)
    spark.sql(f"DROP TABLE {table.name}")
    table.create_if_absent(trips.schema)
    assert_rows(table.read(), trips.collect())


def test_namespace_location_supports_special_characters(spark, tmp_path, trips):
    folder = tmp_path / "the team's data"
    table = Table(
        spark, f"{create_namespace(spark, 'odd_folder', str(folder))}.trips", BY_DAY
    )
    table.create_if_absent(trips.schema)
    table.replace_partitions(trips)
    assert_rows(table.read(), trips.collect())
    assert [path.name for path in tmp_path.iterdir()] == [folder.name]


def test_table_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="dotted name"):
        Table(spark, "trips; SELECT 1")


def make_skewed_day_df(spark):
    pickup = lit("2021-01-01 08:00:00").cast("timestamp_ntz").alias(YELLOW.pickup)
    return spark.range(90_000, numPartitions=16).select(
        "id", (col("id") % 3).alias("v"), pickup
    )


@pytest.mark.parametrize(
    "columns", [YELLOW.pickup, "*"], ids=["identical rows", "distinct rows"]
)
def test_skewed_partition_is_written_by_multiple_tasks(spark, namespace, columns):
    table = Table(spark, f"{namespace}.hot", BY_DAY)
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}
    ):
        table.replace(make_skewed_day_df(spark).select(columns))
    assert len(table.scan().inputFiles()) >= 4 and table.read().count() == 90_000


def test_clustering_enables_file_skipping(spark, namespace):
    layout = ByPeriod("pickup_day", YELLOW.pickup, cluster_by=("v",))
    table = Table(spark, f"{namespace}.clustered", layout)
    table.replace(make_skewed_day_df(spark))
    paths = map(local, table.scan().inputFiles())
    values_per_file = [pq.ParquetFile(path).read()["v"].to_pylist() for path in paths]
    assert all(
        values == sorted(values) and len(values) < 30_000 for values in values_per_file
    )
    assert (
        sum(len(values) for values in values_per_file if values[0] <= 1 <= values[-1])
        < 60_000
    )


def test_lease_serializes_concurrent_writers(table):
    active_writers, active_counts = [], []

    def write():
        with lease.sole_writer(table):
            active_writers.append(1)
            time.sleep(0.2)
            active_counts.append(len(active_writers))
            active_writers.pop()

    writers = [threading.Thread(target=write) for _ in range(3)]
    for writer in writers:
        writer.start()
    for writer in writers:
        writer.join()
    assert active_counts == [1, 1, 1]


def test_stale_lease_expires_without_being_deleted(spark, table):
    lease_path = f"{table.side_folder('writers')}/claim-of-another-run"
    files.touch(spark, lease_path)
    with pytest.raises(TimeoutError), lease.sole_writer(table, wait_seconds=0):
        pass
    expired_mtime = time.time() - 2 * lease.LEASE_SECONDS
    os.utime(local(lease_path), (expired_mtime, expired_mtime))
    with lease.sole_writer(table, wait_seconds=0):
        pass
    assert local(lease_path).exists()


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, trips):
    other_df = ScratchDirectory(spark).keep(trips)
    with ScratchDirectory(spark) as scratch:
        assert scratch.keep(trips).count() == 4
    assert local(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not local(scratch.path).exists() and other_df.count() == 4


@pytest.mark.parametrize("needing", [shared_folder, default_connection])
def test_cluster_does_not_fall_back_to_local_storage(needing):
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="every executor can reach"):
        needing(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_jobs_leave_session_config_unchanged(spark, namespace, trips):
    original_conf = spark.conf.getAll
    tables = [Table(spark, f"{namespace}.copy{i}", BY_DAY) for i in range(3)]
    run_concurrently(spark, lambda table: table.replace(trips), tables)
    assert spark.conf.getAll == original_conf


def test_database_table_round_trip(spark, trips):
    dst_gap_trip = make_trip(
        pickup=datetime(2021, 3, 14, 2, 30), store_and_fwd_flag=None, total_amount=None
    )
    df = trips.union(make_trips_df(spark, [dst_gap_trip, dst_gap_trip]))
    df = df.withColumn("serial", dayofyear(YELLOW.pickup))
    table = DatabaseTable(spark, default_connection(spark), "trips", batch_size=2)
    table.replace(spark.range(3))
    table.create_empty(df)
    assert table.read().dtypes == df.dtypes and table.count() == 0
    assert table.replace(df) == 6
    partitioned_df = table.read_in_ranges("serial")
    assert partitioned_df.rdd.getNumPartitions() > 2
    assert_rows(partitioned_df, df.collect())


def test_database_replace_recovers_from_task_retry_duplicates(
    spark, trips, monkeypatch
):
    append_counts = iter([2, 1])
    original_append = DatabaseTable.append

    def append_with_duplicates(self, df):
        for _ in range(next(append_counts)):
            original_append(self, df)

    monkeypatch.setattr(DatabaseTable, "append", append_with_duplicates)
    table = DatabaseTable(spark, default_connection(spark), "trips")
    assert table.replace(trips) == 4
    assert_rows(table.read(), trips.collect())
