"""Namespaces and Parquet tables in the session catalog."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from triplake.functions.times import in_date_range
from triplake.session import many_file_settings, wide_row_settings
from triplake.sources.literals import create_literal_df
from triplake.storage import files
from triplake.storage.layouts import ByPeriod, Layout
from triplake.storage.scratch import ScratchDirectory

# Names are interpolated into SQL and paths, so only simple identifiers are allowed.
_IDENTIFIER_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)
# Marks a version directory as complete, for sessions whose catalog does not contain the table.
_PUBLISHED_MARKER = ".published"


def validate_identifier(name: str) -> str:
    """Check that ``name`` is safe to use as an SQL identifier and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a dotted name of letters, digits and underscores"
        )
    return name


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as an SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> str:
    """Create a namespace if it does not exist, storing its tables under ``location`` if given."""
    location_clause = f" LOCATION {quote_sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_identifier(name)}{location_clause}"
    )
    return name


def get_namespace_location(spark: SparkSession, name: str) -> str:
    """Return the location of a namespace, creating the namespace if it does not exist."""
    return unquote(
        spark.catalog.getDatabase(create_namespace(spark, name)).locationUri
    ).rstrip("/")


def create_temp_namespace(spark: SparkSession) -> str:
    """Create an empty namespace on shared storage, for jobs with no configured output location."""
    scratch = ScratchDirectory(spark)
    return create_namespace(spark, scratch.name.replace("-", "_"), scratch.path)


def get_unique_attempt_conf() -> dict[str, str]:
    """Return a config that prevents an append from committing a killed job's leftover output.

    Hadoop's output committer commits every completed task it finds under its attempt ID,
    so each append needs a unique ID.
    """
    return {
        "mapreduce.job.application.attempt.id": str(
            random.SystemRandom().randrange(1, 2**31)
        )
    }


@dataclass(frozen=True)
class Table:
    """A Parquet table named ``[[catalog.]namespace.]table``, with an optional partition layout."""

    spark: SparkSession
    name: str
    layout: Layout | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    @property
    def namespace(self) -> str:
        """The table's namespace, defaulting to the session's current database."""
        return self.name.rpartition(".")[0] or self.spark.catalog.currentDatabase()

    @property
    def short_name(self) -> str:
        """The unqualified table name, in lowercase."""
        return self.name.rpartition(".")[2].lower()

    @property
    def schema(self) -> StructType:
        """The table's schema, excluding any derived partition column."""
        return self._visible(self._stored()).schema

    def companion(self, suffix: str, layout: Layout | None = None) -> Table:
        """Return the table ``<name>_<suffix>`` in the same namespace."""
        return Table(self.spark, f"{self.name}_{suffix}", layout)

    def side_folder(self, subdir: str) -> str:
        """Return a metadata directory outside the table location, where writes cannot delete it."""
        return f"{get_namespace_location(self.spark, self.namespace)}/_{self.short_name}/{subdir}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create_if_absent(self, schema: StructType) -> None:
        """Create the table with its column comments if needed, preserving any existing data.

        This also recovers files missing from the catalog, such as those from a writer that stopped
        before registering its partitions or from a session with a non-persistent catalog. Raises
        ``ValueError`` if the table exists with a different schema or partition layout.
        """
        if not self.exists():
            self._create(schema)
        elif _get_column_types(self.schema) != _get_column_types(schema):
            raise ValueError(
                f"{self.name} exists with other columns: {self.schema.simpleString()}"
            )
        self.recover()

    def replace(self, df: DataFrame) -> None:
        """Create the table from ``df``, replacing any existing data and definition.

        The data is staged in a new directory and then swapped in by renaming the table, so a
        failure leaves the old table intact and ``df`` can safely read from it. The old files are
        retained for in-flight queries; see :meth:`superseded_folders`.
        """
        initial_dir = self._first_folder()
        if not (
            self.exists() or self._versions() or files.exists(self.spark, initial_dir)
        ):
            self._save(df, self.name, initial_dir)
            return

        version_num = 1 + max(
            (int(name.partition("-")[0]) for name in self._versions()), default=0
        )
        version = files.TempPath(
            self.spark, self.side_folder("versions"), f"{version_num:09d}"
        )
        staging, backup = (
            f"{self.name}_{role}_{version.name[-8:]}" for role in ("new", "old")
        )
        try:
            self._save(df, staging, version.path)
            if self.exists():
                self._rename(self.name, backup)
            self._rename(staging, self.name)
        except Exception:
            if self.spark.catalog.tableExists(backup):
                self._rename(backup, self.name)
            self.spark.sql(f"DROP TABLE IF EXISTS {staging}")
            version.discard()
            raise
        files.touch(self.spark, f"{version.path}{_PUBLISHED_MARKER}")
        self.spark.sql(f"DROP TABLE IF EXISTS {backup}")

    def superseded_folders(self) -> list[str]:
        """Return the directories of previous table versions, for a retention job to delete."""
        return [path for path in self._folders()[:-1] if files.exists(self.spark, path)]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all rows in place. Use only when losing the existing data is acceptable."""
        self._write(df, "overwrite", {"partitionOverwriteMode": "static"})

    def append(self, df: DataFrame, *metrics: Column) -> dict[str, Any]:
        """Append ``df`` to the table, matching columns by name.

        Returns the named aggregates in ``metrics``, which are observed during the write so that
        ``df`` is computed only once. The result may be empty if ``df`` has no rows.
        """
        return self._write(df, "append", get_unique_attempt_conf(), *metrics)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def clear_partition(self, value: object) -> None:
        """Delete all rows in one partition. ``None`` selects the null partition."""
        schema = self._stored().drop(self.layout.column).schema
        partition = f"{self.layout.column} = {'NULL' if value is None else quote_sql_string(str(value))}"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition}) SELECT * FROM {{empty}}",
            empty=create_literal_df(self.spark, [], schema),
        )

    def truncate(self) -> None:
        """Delete all rows and keep the schema. ``TRUNCATE`` does not support external tables."""
        self.overwrite(create_literal_df(self.spark, [], self.schema))

    def recover(self) -> None:
        """Sync the catalog's partitions with the files and refresh the session's metadata cache."""
        if self.layout:
            with many_file_settings(self.spark):
                self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def partitions(self) -> list[str]:
        """Return the partition values registered in the catalog, as strings."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [unquote(row[0].partition("=")[2]) for row in partition_rows]

    def scan(self) -> DataFrame:
        """Read all rows as stored, including the partition column."""
        return self._listed(self._stored())

    def read(self) -> DataFrame:
        """Read all rows, excluding any derived partition column."""
        return self._visible(self.scan())

    def scan_days(self, time_col: str, first: date, last: date) -> DataFrame:
        """Read all rows of the partitions that may contain ``time_col`` values in a date range."""
        layout = self.layout
        if not isinstance(layout, ByPeriod) or layout.time != time_col:
            return self.scan()
        bounds = (layout.period_of(lit(day.isoformat())) for day in (first, last))
        return self._listed(self._stored().filter(col(layout.column).between(*bounds)))

    def read_days(self, time_col: str, first: date, last: date) -> DataFrame:
        """Read the rows with ``time_col`` in a date range, pruning partitions where possible."""
        return self._visible(
            self.scan_days(time_col, first, last).filter(
                in_date_range(time_col, first, last)
            )
        )

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions. ``None`` selects the null partition."""
        requested = set(values)
        column = col(self.layout.column)
        is_requested = column.cast("string").isin(
            sorted(str(v) for v in requested - {None})
        )
        predicate = (
            is_requested | column.isNull() if None in requested else is_requested
        )
        return self._visible(self._stored().filter(predicate))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows of ``df`` map to."""
        if not self.partitions():
            return create_literal_df(self.spark, [], self.schema)
        # Safe to collect: there is only one value per day, month or bucket.
        affected_partitions = df.select(self.layout.value()).distinct().collect()
        return self._listed(self.read_partitions(row[0] for row in affected_partitions))

    def _create(self, schema: StructType) -> None:
        location = self._folders()[-1]
        partition_clause = ""
        if self.layout:
            partition_dirs = files.entries(self.spark, location, "*=*")
            if any(
                not entry.name.startswith(f"{self.layout.column}=")
                for entry in partition_dirs
            ):
                raise ValueError(
                    f"{self.name} exists with other partitions, in {location}"
                )
            empty_df = create_literal_df(self.spark, [], schema)
            schema = empty_df.withColumn(self.layout.column, self.layout.value()).schema
            partition_clause = f"PARTITIONED BY ({self.layout.column})"
        files.create_directory(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {quote_sql_string(location)}"
        )

    def _write(
        self, df: DataFrame, mode: str, options: dict[str, str], *metrics: Column
    ) -> dict[str, Any]:
        """Write by path and then sync the catalog, because ``insertInto`` takes no options."""
        table_schema = self._stored().schema
        out_df = self._arranged(df)
        observation = Observation()
        if metrics:
            out_df = out_df.observe(observation, *metrics)
        writer = (
            out_df.select(table_schema.names).to(table_schema).write.options(**options)
        )
        with wide_row_settings(self.spark), many_file_settings(self.spark):
            writer.parquet(
                self._folder(), mode, self.layout.column if self.layout else None
            )
        self.recover()
        return observation.get if metrics else {}

    def _stored(self) -> DataFrame:
        return self.spark.table(self.name)

    def _listed(self, df: DataFrame) -> DataFrame:
        """Warm the session's file listing cache for the partitions that ``df`` reads."""
        if self.layout:
            with many_file_settings(self.spark):
                df._jdf.inputFiles()
        return df

    def _visible(self, df: DataFrame) -> DataFrame:
        return (
            df.drop(self.layout.column) if self.layout and self.layout.derived else df
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return self.layout.arrange(df) if self.layout else df

    def _save(self, df: DataFrame, name: str, path: str) -> None:
        partition_by = self.layout.column if self.layout else None
        with wide_row_settings(df.sparkSession), many_file_settings(df.sparkSession):
            self._arranged(df).write.saveAsTable(
                name, "parquet", None, partition_by, path=path
            )

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {old_name} RENAME TO {new_name.rpartition('.')[2]}"
        )

    def _first_folder(self) -> str:
        return f"{get_namespace_location(self.spark, self.namespace)}/{self.short_name}"

    def _versions(self) -> list[str]:
        markers = files.entries(
            self.spark, self.side_folder("versions"), f"*{_PUBLISHED_MARKER}"
        )
        return [marker.name.removesuffix(_PUBLISHED_MARKER) for marker in markers]

    def _folders(self) -> list[str]:
        """Return the data directory of each table version, from oldest to current."""
        versions_dir = self.side_folder("versions")
        return [
            self._first_folder(),
            *(f"{versions_dir}/{name}" for name in self._versions()),
        ]

    def _folder(self) -> str:
        metadata_row = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
        ).first()
        return json.loads(metadata_row[0])["location"]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
