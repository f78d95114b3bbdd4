"""Test insert-only loads and backfills: monthly runs, reruns, rejections and interruptions.

The malformed lines are synthetic.
"""

import pyarrow as pa
import pytest

from tests.comparing import assert_rows
from tests.made_up import write_landing_csv, line
from triplake.feeds import GREEN, YELLOW
from triplake.months import Month
from triplake.plans.loads import backfill
from triplake.storage.tables import Table

JANUARY = "yellow_tripdata_2021-01.csv"
FEBRUARY = "yellow_tripdata_2021-02.csv"
A, B, C = (line(vendorid=vendor) for vendor in (1, 2, 3))


@pytest.fixture
def target(namespace):
    return f"{namespace}.yellow_tripdata"


def read_target(spark, target):
    return spark.table(target).select("filename", "vendorid")


def test_backfill_and_audit(spark, landing, namespace):
    def get_statuses(report_df):
        return [row.status for row in report_df.orderBy("filename").collect()]

    write_landing_csv(landing, "2021-01", A, "bad")
    write_landing_csv(landing, "2021-01", feed=GREEN)
    write_landing_csv(landing, "2021-03", C)
    manifest_df = backfill.build_manifest(
        spark, [GREEN, YELLOW], [Month(2021, 1), Month(2021, 2)]
    )
    first_run_df = backfill.backfill(manifest_df, landing, namespace)
    assert get_statuses(first_run_df) == ["loaded", "missing", "loaded", "missing"]

    write_landing_csv(landing, "2021-02", A, B)
    audit_df = backfill.audit_manifest(
        manifest_df, landing, backfill.read_loaded_filenames(spark, namespace)
    )
    assert get_statuses(audit_df) == ["waiting", "missing", "loaded", "waiting"]
    assert all(
        (row.size_bytes is None) == (row.status == "missing")
        for row in audit_df.collect()
    )

    rerun_df = backfill.backfill(manifest_df, landing, namespace).orderBy("entry_id")
    counts_df = rerun_df.select("rows_read", "bad_lines", "rows_inserted")
    assert_rows(counts_df, [(0, 0, 0), (0, 0, 0), (1, 1, 0), (2, 0, 1)], ordered=True)
    assert_rows(
        read_target(spark, f"{namespace}.yellow_tripdata"),
        [(JANUARY, "1"), (FEBRUARY, "2")],
    )
