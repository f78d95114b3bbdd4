"""Idempotently copy monthly Parquet files into the landing zone and verify them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, struct

from triplake.feeds import Feed
from triplake.functions.keys import checksum
from triplake.functions.money import money_sum
from triplake.months import Month
from triplake.sources.landing import Landing
from triplake.sources.literals import create_literal_df
from triplake.storage import files

log = logging.getLogger(__name__)

LANDED = "landed"
SKIPPED = "skipped"
MISSING = "missing"

# Marker file written to a month's directory once its rows have been read back and verified.
_VERIFIED = "_VERIFIED"


@dataclass(frozen=True)
class LandedMonth:
    """A month's landing status, with the row count and total amount of its landed file."""

    filename: str
    status: str
    row_count: int = 0
    total_amount: float = 0.0


@dataclass(frozen=True)
class LandingReport:
    """Per-month results of a landing run."""

    months: list[LandedMonth]

    @property
    def succeeded(self) -> bool:
        """Whether every requested month is now in the landing zone."""
        return all(month.status != MISSING for month in self.months)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame."""
        schema = "filename string, status string, row_count bigint, total_amount double"
        return create_literal_df(spark, map(astuple, self.months), schema)


def land_months(
    trips: DataFrame,
    feed: Feed,
    months: Sequence[Month],
    landing: Landing,
    refresh: bool = False,
) -> LandingReport:
    """Write each month's trips as Parquet under its file name, unless it has already landed.

    All pending months are written in one scan. A month counts as landed only after its row count
    and checksum are verified, so partial output from an interrupted run is rewritten. With
    ``refresh``, landed months that no longer match the source are also rewritten.
    """
    names = list(dict.fromkeys(feed.file_name(month, "parquet") for month in months))
    skipped = [name for name in names if _is_landed(landing, name)]
    if refresh and skipped:
        source_stats = _compute_file_stats(
            trips.filter(col("filename").isin(skipped)), feed
        )
        landed_stats = _compute_file_stats(landing.trips(skipped, trips.schema), feed)
        skipped = [
            name
            for name in skipped
            if source_stats.get(name) in (None, landed_stats.get(name))
        ]
    pending = trips.filter(
        col("filename").isin([name for name in names if name not in skipped])
    )
    expected = _compute_file_stats(pending, feed)
    if expected:
        _write(pending, list(expected), landing)

    present = [*skipped, *expected]
    actual = (
        _compute_file_stats(landing.trips(present, trips.schema), feed)
        if present
        else {}
    )
    for name, stats in expected.items():
        if actual.get(name) != stats:
            raise OSError(
                f"{landing.path(name)} does not hold the rows that were written to it"
            )
        files.touch(landing.spark, landing.path(f"{name}/{_VERIFIED}"))

    def build_result(name: str) -> LandedMonth:
        if name not in actual:
            log.error("%s could not be landed: the source has no such file", name)
            return LandedMonth(name, MISSING)
        status = SKIPPED if name in skipped else LANDED
        return LandedMonth(
            name, status, actual[name].row_count, actual[name].total_amount or 0.0
        )

    return LandingReport([build_result(name) for name in names])


def _is_landed(landing: Landing, name: str) -> bool:
    """Return whether ``name`` is a verified directory or a readable file written by another tool."""
    spark = landing.spark
    if any(not entry.is_folder for entry in files.entries(spark, landing.folder, name)):
        reader = spark.read.schema("total_amount double").option(
            "ignoreCorruptFiles", True
        )
        return not reader.parquet(landing.path(name)).isEmpty()
    return files.exists(spark, landing.path(f"{name}/{_VERIFIED}"))


def _write(pending: DataFrame, names: Sequence[str], landing: Landing) -> None:
    spark = landing.spark
    with files.TempPath(spark, landing.folder, "_incoming") as staging_dir:
        output_df = pending.withColumn("name", col("filename"))
        output_df.write.partitionBy("name").parquet(staging_dir.path)
        for name in names:
            if files.exists(spark, landing.path(name)):
                staged_df = spark.read.parquet(f"{staging_dir.path}/name={name}")
                staged_df.write.mode("overwrite").parquet(landing.path(name))
            else:
                staging_dir.publish(f"name={name}", landing.path(name))


def _compute_file_stats(rows: DataFrame, feed: Feed) -> dict[str, Row]:
    """Compute each file's row count, total amount and order-independent checksum."""
    stats = struct(
        count("*").alias("row_count"),
        money_sum("total_amount").alias("total_amount"),
        checksum(feed.columns).alias("checksum"),
    )
    return dict(rows.groupBy("filename").agg(stats).collect())
