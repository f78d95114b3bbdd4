"""Relational database tables that executors read and write over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from triplake.session import is_single_process
from triplake.storage import files
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import validate_identifier

log = logging.getLogger(__name__)

DATABASE_URL_KEY = "spark.triplake.databaseUrl"
DEFAULT_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class Connection:
    """A JDBC URL, its connection properties, and the maximum number of concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8


def get_configured_connection(spark: SparkSession) -> Connection:
    """Return the connection configured in ``spark.triplake.databaseUrl``."""
    url = spark.conf.get(DATABASE_URL_KEY, None)
    if not url:
        raise RuntimeError(
            f"set {DATABASE_URL_KEY} to a database that every executor can reach"
        )
    return Connection(url)


def default_connection(spark: SparkSession) -> Connection:
    """Return the configured connection, falling back to a new embedded database in local mode.

    Embedded Derby ships with Spark and needs no server, but only one process can open it.
    """
    if spark.conf.get(DATABASE_URL_KEY, None) or not is_single_process(spark):
        return get_configured_connection(spark)
    derby_dir = ScratchDirectory(spark).path
    files.create_directory(spark, derby_dir)
    # Derby interprets a path that starts with two slashes as a server address.
    derby_dir = derby_dir.removeprefix("file:").removeprefix("//")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{derby_dir}/derby.log")
    return Connection(f"jdbc:derby:{derby_dir}/database;create=true")


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table that is read and written in batches of ``batch_size`` rows."""

    spark: SparkSession
    connection: Connection
    name: str
    batch_size: int = DEFAULT_BATCH_SIZE

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    def create_empty(self, template_df: DataFrame) -> None:
        """Replace the table with an empty one that has the schema of ``template_df``."""
        self._write(template_df.limit(0), "overwrite")

    def append(self, df: DataFrame) -> None:
        """Insert rows in batches. Each task is one transaction, which rolls back on failure."""
        self._write(df, "append")

    def replace(self, df: DataFrame, max_attempts: int = 2) -> int:
        """Replace the table with ``df`` and return the row count reported by the database.

        If an executor is lost just after committing, its task is retried and inserts duplicates.
        This shows up as a row count mismatch, in which case the table is reloaded.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            self.create_empty(df)
            self.append(df)
            actual_count = self.count()
            if actual_count == expected_count:
                log.info("wrote %d rows to %s", actual_count, self.name)
                return actual_count
            log.warning(
                "%s holds %d rows instead of %d",
                self.name,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not write exactly {expected_count} rows to {self.name}"
        )

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return int(self.summarize("COUNT(*) AS n").first()[0])

    def summarize(self, columns: str, group_by: str | None = None) -> DataFrame:
        """Push an aggregation down to the database so that only the result is transferred."""
        group_by_clause = f" GROUP BY {group_by}" if group_by else ""
        return self._select(
            f"(SELECT {columns} FROM {self.name}{group_by_clause}) summary"
        )

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.connection.url
        )
        return dialect.quoteIdentifier(column)

    def read(self) -> DataFrame:
        """Read the table over a single connection, which is sufficient for a dimension table."""
        return self._select(self.name)

    def read_in_ranges(self, partition_column: str) -> DataFrame:
        """Read the table in parallel, with one range of a numeric column per connection."""
        column = self.quoted(partition_column)
        lower, upper = self.summarize(
            f"MIN({column}) AS low, MAX({column}) AS high"
        ).first()
        bounds = (lower or 0, (upper or 0) + 1)
        return self._select(
            self.name, partition_column, *bounds, self.connection.max_connections
        )

    def _select(self, source: str, *partition_args: str | int) -> DataFrame:
        reader = self.spark.read.options(
            fetchsize=self.batch_size, preferTimestampNTZ=True
        )
        properties = dict(self.connection.properties)
        return reader.jdbc(
            self.connection.url, source, *partition_args, properties=properties
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        options = {
            "batchsize": self.batch_size,
            "numPartitions": self.connection.max_connections,
        }
        properties = dict(self.connection.properties)
        df.write.options(**options).jdbc(
            self.connection.url, self.name, mode, properties
        )
