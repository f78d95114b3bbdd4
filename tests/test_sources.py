"""Tests for the landing directory, external tables, JSON files and SQL over the data directory."""

import gzip
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows
from tests.made_up import write_landing_csv, line, make_trip, write_trips
from triplake.feeds import GREEN, YELLOW
from triplake.months import Month
from triplake.plans.reports import jobs as reports
from triplake.sources import external, json_files, zone_lookup
from triplake.sources.dataset import run_sql
from triplake.sources.literals import create_literal_df

ARCHIVE_SCHEMA = "line_id bigint, filename string, line string"


def test_unpack_preserves_line_order_across_part_files(spark, landing):
    filenames = [YELLOW.file_name(month, "csv.gz") for month in ("2021-01", "2021-02")]
    rows = [
        (3 * number, filenames[number % 5 == 0], f'"é{number}, ')
        for number in range(20_000)
    ]
    shuffled_rows = random.Random(1).sample(rows, len(rows))
    assert (
        landing.unpack(
            create_literal_df(spark, shuffled_rows, ARCHIVE_SCHEMA), gzip=True
        )
        == filenames
    )
    for filename in filenames:
        parts = sorted(Path(landing.path(filename)).glob("part-*"))
        text = b"".join(gzip.decompress(part.read_bytes()) for part in parts).decode()
        assert len(parts) > 1
        assert text.splitlines() == [row[2] for row in rows if row[1] == filename]
    assert landing.first_line(filenames[0]) == rows[1][2]
    assert_rows(landing.lines(filenames), [row[1:] for row in rows])
    assert landing.names("*") == filenames


def test_unpack_skips_existing_files(spark, landing):
    filename = write_landing_csv(landing, "2021-01", line())
    assert (
        landing.unpack(
            create_literal_df(spark, [(1, filename, "other")], ARCHIVE_SCHEMA),
            gzip=True,
        )
        == []
    )
    assert landing.lines([filename]).count() == 2


def test_landing_file_discovery(landing):
    write_landing_csv(landing, "2021-01")
    write_landing_csv(landing, "2021-01", feed=GREEN)
    filenames = [
        write_landing_csv(landing, "2021-01", zipped=False),
        write_landing_csv(landing, "2021-02"),
    ]
    Path(landing.path("yellow_tripdata_2021-03.csv.partial")).write_text("x")
    assert landing.csv_files(YELLOW) == filenames
    assert (
        dict(landing.sizes().collect())[filenames[1]]
        == Path(landing.path(filenames[1])).stat().st_size
    )
    with pytest.raises(FileNotFoundError):
        landing.csv_file(YELLOW, Month(2021, 3))


def test_large_gzip_file_is_repartitioned_for_parsing(landing, monkeypatch):
    filename = write_landing_csv(
        landing, "2021-01", *(line(vendorid=vendor_id) for vendor_id in range(999))
    )
    assert landing.lines([filename]).rdd.getNumPartitions() == 1
    monkeypatch.setattr("triplake.sources.landing._GZIP_BYTES_PER_TASK", 1000)
    lines_df = landing.lines([filename])
    assert (lines_df.rdd.getNumPartitions(), lines_df.count()) == (8, 1000)


def test_external_csv_view_tolerates_malformed_lines(landing):
    # The malformed lines are synthetic.
    write_landing_csv(
        landing, "2019-12", line(vendorid=1) + ",surplus", line(fare_amount="x"), "1,2"
    )
    write_landing_csv(landing, "2020-01", line(vendorid=2), "", zipped=False)
    write_landing_csv(landing, "2021-01", line(vendorid=3))
    patterns = ["yellow_tripdata_2019-*", "yellow_tripdata_2020-*"]
    external.create_external_csv_view(landing, "two_years", patterns, YELLOW)
    assert_rows(landing.spark.sql("SELECT vendorid FROM two_years"), [(1,), (2,)])


def test_external_csv_table_persists_across_sessions_and_reads_new_files(
    spark, landing, namespace
):
    table = external.create_external_table_for_years(landing, namespace, YELLOW, [2019])
    sessions = spark, spark.newSession()
    assert all(session.table(table.name).isEmpty() for session in sessions)
    write_landing_csv(
        landing, "2019-02", line(store_and_fwd_flag="N\rY"), f"{line()}\r"
    )
    for session in sessions:
        assert_rows(
            session.table(table.name).select("store_and_fwd_flag"), [("N\rY",), ("N",)]
        )


def test_replacing_external_table_preserves_data_files(landing, namespace):
    filenames = [YELLOW.file_name(f"2024-0{month}", "parquet") for month in (1, 2, 3)]
    for vendor_id, filename in enumerate(filenames):
        write_trips(Path(landing.path(filename)), [make_trip(vendorid=vendor_id)])
    external.create_external_parquet_table(
        landing, f"{namespace}.listed", filenames[:1]
    )
    table = external.create_external_parquet_table(
        landing, f"{namespace}.listed", filenames[1:]
    )
    assert_rows(table.read().select("vendorid"), [(1,), (2,)])
    assert landing.names("*") == filenames


def test_external_table_cannot_replace_managed_table(spark, landing, namespace):
    spark.range(3).write.saveAsTable(f"{namespace}.managed")
    with pytest.raises(ValueError, match="would delete its rows"):
        external.create_external_table(spark, f"{namespace}.managed", landing.folder)
    assert spark.table(f"{namespace}.managed").count() == 3


def test_reading_source_parquet_normalizes_column_names_and_adds_filename(landing):
    filename = GREEN.file_name("2025-11", "parquet")
    pq.write_table(
        pa.table({"VendorID": [2], "PULocationID": [74]}), landing.path(filename)
    )
    assert landing.trips([filename]).first().asDict() == {
        "filename": filename,
        "vendorid": 2,
        "pulocationid": 74,
    }


def test_zone_lookup_handles_extra_column(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,tariff 2\n1,N,Quay,x\n2,N,Mill"
    )
    assert_rows(zone_lookup.read_zone_lookup(spark, str(tmp_path)), [(1, "N", "Quay")])


def test_csv_schema_inference(spark, tmp_path):
    (tmp_path / "zones.csv").write_text('Id,Name,Area\n1,"A ""b"", c",1.5\n2,N/A,\n')
    df = zone_lookup.read_inferred_csv(spark, str(tmp_path / "zones.csv"))
    assert df.dtypes == [("Id", "int"), ("Name", "string"), ("Area", "double")]
    assert_rows(df, [(1, 'A "b", c', 1.5), (2, None, None)])


def test_reads_json_files_as_records_and_documents(spark, tmp_path):
    body = json.dumps(
        [{"brand": "A", "price": 1}, {"brand": None, "price": 2.5}], indent=4
    )
    (tmp_path / "products.json").write_text(body)
    assert_rows(
        json_files.read_record_arrays(spark, str(tmp_path)), [("A", 1.0), (None, 2.5)]
    )
    assert_rows(
        json_files.read_documents(spark, str(tmp_path)).select("body"), [(body,)]
    )


def test_json_schema_is_inferred_from_all_records_and_files(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[{"id": 1, "size": {"w": 2}, "mixed": 7, "no": null}]'
    )
    (tmp_path / "b.json").write_text(
        '[{"ID": "x", "tags": ["t"], "mixed": "7", "a b": {}}]'
    )
    df = json_files.read_record_arrays(spark, str(tmp_path))
    assert dict(df.dtypes) == {
        "id": "bigint",
        "ID_": "string",
        "size": "struct<w:bigint>",
        "tags": "array<string>",
        "mixed": "variant",
        "no": "string",
        "a b": "variant",
    }
    assert_rows(df.selectExpr("id", "to_json(mixed)"), [(1, "7"), (None, '"7"')])


def test_implicit_sql_join_matches_trip_routes_report(spark, awkward):
    statement = """
        SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount,
               concat_ws('', a."Borough", ' | ', a."Zone"),
               concat_ws('', b."Borough", ' | ', b."Zone")
        FROM yellow_trips, zones a, zones b
        WHERE "PULocationID" = a."LocationID" AND "DOLocationID" = b."LocationID"
    """
    assert_rows(
        run_sql(spark, awkward, statement),
        reports.trip_routes(spark, awkward).collect(),
    )
