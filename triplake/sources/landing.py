"""The landing zone, where monthly files are staged before loading."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, substring_index, when
from pyspark.sql.types import StructType

from triplake.feeds import Feed
from triplake.functions.file_names import lineage_name
from triplake.functions.keys import checksum
from triplake.months import Month
from triplake.operators.spreading import range_partition
from triplake.session import many_file_settings
from triplake.sources.arrivals import create_stream_reader
from triplake.sources.literals import create_literal_df
from triplake.storage import files
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import get_namespace_location

_MONTH_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"
_CSV_EXTENSION_GLOB = "{csv,csv.gz}"
# About half a million lines.
_GZIP_BYTES_PER_TASK = 10 * 2**20

# Only LF terminates a line. A CR is treated as field data unless it is part of a CRLF ending.
LINE_EXPR = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"


@dataclass(frozen=True)
class Landing:
    """A folder of monthly files, such as ``yellow_tripdata_2021-01.csv.gz``.

    A month that is too large for one task to write, or to unzip, may instead be a folder of that
    name holding ``part-*`` files in line order. Either way it must appear whole: written under a
    name that starts with an underscore, then renamed.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of_namespace(cls, spark: SparkSession, namespace: str) -> Landing:
        """Return the landing zone that shares a namespace's storage location and lifecycle."""
        return cls(spark, f"{get_namespace_location(spark, namespace)}/landed-files")

    def path(self, name: str) -> str:
        """Return the full path for a filename or glob pattern."""
        return f"{self.folder.rstrip('/')}/{name}"

    def names(self, pattern: str) -> list[str]:
        """List the filenames that match a glob pattern, in sorted order."""
        return [entry.name for entry in files.entries(self.spark, self.folder, pattern)]

    def csv_files(self, feed: Feed) -> list[str]:
        """List a feed's CSV files in name order, preferring ``.csv`` to ``.csv.gz`` per month."""
        filenames = self.names(feed.file_name(_MONTH_GLOB, _CSV_EXTENSION_GLOB))
        return [
            name
            for name in filenames
            if name.endswith(".csv") or name[:-3] not in filenames
        ]

    def csv_file(self, feed: Feed, month: Month) -> str:
        """Return a month's CSV filename, or raise ``FileNotFoundError`` if it has not landed."""
        filenames = self.names(feed.file_name(month, _CSV_EXTENSION_GLOB))
        if not filenames:
            raise FileNotFoundError(self.path(feed.file_name(month, "csv[.gz]")))
        return filenames[0]

    def lines(self, filenames: Sequence[str]) -> DataFrame:
        """Read the lines of the given files, each with its source ``filename``."""
        if not filenames:
            return create_literal_df(self.spark, [], "filename string, line string")
        text_df = self.spark.read.text(
            [self.path(name) for name in filenames], lineSep="\n"
        )
        return self.dealt_out(_select_lines_with_filename(text_df), filenames)

    def arriving_lines(self, feed: Feed) -> DataFrame:
        """Read the lines of a feed's CSV files as a stream.

        There is no limit on files per trigger, so an atomically published month is processed in
        a single micro-batch.
        """
        text_df = create_stream_reader(self.spark).text(
            self.path(feed.file_name(_MONTH_GLOB, _CSV_EXTENSION_GLOB)), lineSep="\n"
        )
        return self.dealt_out(
            _select_lines_with_filename(text_df), self.csv_files(feed)
        )

    def dealt_out(self, lines_df: DataFrame, filenames: Sequence[str]) -> DataFrame:
        """Repartition the lines if any of the given files is a large gzip file.

        Gzip is not splittable, so one task must decompress each file. Parsing takes many times
        longer than decompression, so it is worth parallelizing.
        """
        gzip_entries = files.entries(self.spark, self.folder, "*.gz")
        sizes = [
            entry.size
            for entry in gzip_entries
            if entry.name in filenames and not entry.is_folder
        ]
        if max(sizes, default=0) <= _GZIP_BYTES_PER_TASK:
            return lines_df
        parallelism = self.spark.sparkContext.defaultParallelism
        return lines_df.repartition(
            max(parallelism, sum(sizes) // _GZIP_BYTES_PER_TASK)
        )

    def trips(
        self, filenames: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given Parquet files, lowercasing column names and adding ``filename``."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(*map(self.path, filenames))
        columns = [
            df[name].alias(name.lower()) for name in df.columns if name != "filename"
        ]
        return df.select(
            extract_landed_filename(col("_metadata.file_path")).alias("filename"),
            *columns,
        )

    def first_line(self, filename: str) -> str:
        """Return the first line of a file, which is expected to be its header."""
        part_files = [
            entry.name
            for entry in files.entries(self.spark, self.path(filename), "part-*")
        ]
        first_file = f"{filename}/{part_files[0]}" if part_files else filename
        first_row = (
            self.spark.read.text(self.path(first_file), lineSep="\n")
            .selectExpr(LINE_EXPR)
            .first()
        )
        return first_row[0] if first_row else ""

    def sizes(self) -> DataFrame:
        """Return ``filename`` and ``size_bytes`` for each non-empty file, using only metadata."""
        if not files.exists(self.spark, self.folder):
            return create_literal_df(
                self.spark, [], "filename string, size_bytes bigint"
            )
        listing_df = self.spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        return listing_df.groupBy(
            extract_landed_filename(col("path")).alias("filename")
        ).agg(F.sum("length").alias("size_bytes"))

    def unpack(
        self,
        archived: DataFrame,
        *,
        gzip: bool = False,
        ordered: bool = True,
        refresh: bool = False,
    ) -> list[str]:
        """Restore archived lines (``filename``, ``line_id``, ``line``) to landing zone files.

        Files are plain text unless ``gzip`` is set, and are named accordingly. If line order does
        not matter, disable ``ordered`` to avoid a shuffle. Existing files are skipped unless
        ``refresh`` is set and their checksums differ from the archive's. Returns the names of
        the files written.
        """
        filename_col = concat(lineage_name("filename"), lit(".gz" if gzip else ""))
        lines_df = archived.select(filename_col.alias("filename"), "line_id", "line")
        files_to_skip = self.names("*")
        if refresh and files_to_skip:
            expected_checksums = _compute_checksums(
                lines_df.filter(col("filename").isin(files_to_skip))
            )
            actual_checksums = _compute_checksums(self.lines(list(expected_checksums)))
            files_to_skip = [
                filename
                for filename in expected_checksums
                if actual_checksums.get(filename) == expected_checksums[filename]
            ]
        pending_df = lines_df.filter(~col("filename").isin(files_to_skip))
        if ordered:
            pending_df = range_partition(pending_df, "filename", "line_id")

        compression = "gzip" if gzip else "none"
        staging = files.TempPath(self.spark, self.folder, "_incoming")
        with staging, many_file_settings(self.spark):
            pending_df.drop("line_id").write.partitionBy("filename").text(
                staging.path, compression
            )
            staged_entries = files.entries(self.spark, staging.path, "filename=*")
            partition_dirs = {
                unquote(entry.name.partition("=")[2]): entry.name
                for entry in staged_entries
            }
            for filename, partition_dir in partition_dirs.items():
                if files.exists(self.spark, self.path(filename)):
                    file_df = pending_df.filter(col("filename") == filename).select(
                        "line"
                    )
                    file_df.write.mode("overwrite").text(
                        self.path(filename), compression
                    )
                else:
                    staging.publish(partition_dir, self.path(filename))
        return list(partition_dirs)


@contextmanager
def extracted(
    archived: DataFrame, *, gzip: bool = False, ordered: bool = False
) -> Iterator[Landing]:
    """Yield a temporary landing zone containing the archived files, and delete it on exit."""
    with ScratchDirectory(archived.sparkSession) as scratch:
        landing = Landing(archived.sparkSession, scratch.path)
        landing.unpack(archived, gzip=gzip, ordered=ordered)
        yield landing


def extract_landed_filename(path: Column) -> Column:
    """Extract the monthly filename from a path, using the parent directory for part files."""
    basename = substring_index(path, "/", -1)
    parent_name = substring_index(substring_index(path, "/", -2), "/", 1)
    return when(basename.startswith("part-"), parent_name).otherwise(basename)


def _select_lines_with_filename(text_df: DataFrame) -> DataFrame:
    filename_col = extract_landed_filename(col("_metadata.file_path"))
    return text_df.select(filename_col.alias("filename"), expr(LINE_EXPR).alias("line"))


def _compute_checksums(lines_df: DataFrame) -> dict[str, Decimal]:
    """Compute a checksum of the lines in each monthly file."""
    return dict(lines_df.groupBy("filename").agg(checksum(["line"])).collect())
