"""Command-line interface. Commands exit with status 1 if a file is rejected or missing."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from triplake import job_list
from triplake.feeds import FEEDS
from triplake.months import Month
from triplake.plans.loads import backfill, keyed, parquet_landing, redelivery, refresh
from triplake.plans.loads.load_log import REFUSED
from triplake.plans.responses import products
from triplake.plans.warehouse import compaction
from triplake.session import build_session
from triplake.sources.dataset import read_trips, run_sql
from triplake.sources.external import create_monthly_external_tables
from triplake.sources.json_files import read_documents
from triplake.sources.landing import Landing
from triplake.storage.database import (
    DEFAULT_BATCH_SIZE,
    DatabaseTable,
    get_configured_connection,
)
from triplake.storage.tables import Table
from triplake.streaming.loads import watch

_PROFILES = {"strict": keyed.STRICT, "warehouse": keyed.WAREHOUSE}

_OPTIONS = {
    "job": {"help": "a name from 'triplake jobs'"},
    "statement": {"help": "SQL over the tables of the data folder"},
    "--data-dir": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "job option",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "rows to show"},
    "--landing": {"required": True, "help": "folder of monthly files"},
    "--feed": {"choices": FEEDS, "default": "yellow"},
    "--feeds": {"choices": FEEDS, "nargs": "+", "default": list(FEEDS)},
    "--year": {"type": int, "required": True},
    "--month": {"type": int, "required": True},
    "--first": {"type": Month.parse, "required": True, "metavar": "YYYY-MM"},
    "--last": {"type": Month.parse, "required": True, "metavar": "YYYY-MM"},
    "--file": {"required": True, "help": "the lookup as a CSV file"},
    "--table": {"required": True, "help": "the table to replace"},
    "--database": {
        "action": "store_true",
        "help": "the table is in spark.triplake.databaseUrl",
    },
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "rows per insert",
    },
    "--namespace": {"required": True, "help": "where the <feed>_tripdata tables are"},
    "--profile": {"choices": _PROFILES, "default": "warehouse"},
    "--file-bytes": {"type": int, "default": compaction.DEFAULT_FILE_BYTES},
    "--every": {
        "help": "keep running and look again at this interval, such as '1 hour'"
    },
    "--responses": {
        "required": True,
        "help": "a JSON file, a folder of them, or a pattern",
    },
    "--keep": {
        "nargs": "+",
        "default": products.DEFAULT_FIELDS,
        "help": "product fields to keep",
    },
    "--records": {
        "required": True,
        "help": "new folder for the kept fields, as JSON Lines",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in job_list.all_jobs().items():
            print(
                f"{name}({', '.join(job_list.option_names(job))})\n    {_docstring_summary(job)}"
            )
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("triplake").setLevel(logging.INFO)
    spark = spark or build_session(options.master, _parse_assignments(options.conf))
    return int(bool(options.command(spark, options)))


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a job against a data directory."""
    job = job_list.all_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"there is no job {options.job!r}; 'triplake jobs' lists them")
    job_options = job_list.parse_options(job, _parse_assignments(options.set))
    _write_or_show(job(spark, options.data_dir, **job_options), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against a data directory."""
    _write_or_show(run_sql(spark, options.data_dir, options.statement), options)


def _land(spark: SparkSession, options: Namespace) -> bool:
    """Copy monthly Parquet trip data to the landing zone, skipping existing months."""
    feed = FEEDS[options.feed]
    landing = Landing(spark, options.landing)
    trips = read_trips(spark, options.data_dir, feed)
    months = options.first.through(options.last)
    report = parquet_landing.land_months(trips, feed, months, landing)
    report.rows(spark).show(len(months), truncate=False)
    return not report.succeeded


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a table with one month's CSV file."""
    landing = Landing(spark, options.landing)
    target = _get_overwrite_target(spark, options)
    print(
        refresh.ingest_month(
            landing, options.year, options.month, target, FEEDS[options.feed]
        )
    )


def _zones(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the zone table with a new version of the lookup file."""
    refresh.replace_zones(options.file, _get_overwrite_target(spark, options))


def _load(spark: SparkSession, options: Namespace) -> bool:
    """Merge one month's CSV file into its feed's table."""
    feed = FEEDS[options.feed]
    landing = Landing(spark, options.landing)
    target = f"{options.namespace}.{feed.stem}"
    profile = _PROFILES[options.profile]
    result = keyed.load_month(
        landing, feed, options.year, options.month, target, profile
    )
    print(result)
    return result.status == REFUSED


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Reload a redelivered month into its warehouse table, replacing changed rows."""
    feed = FEEDS[options.feed]
    landing = Landing(spark, options.landing)
    target = f"{options.namespace}.{feed.stem}"
    print(redelivery.reload_month(landing, feed, options.year, options.month, target))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a feed's table into large files, clustered by vendor."""
    feed = FEEDS[options.feed]
    profile = _PROFILES[options.profile]
    target = keyed.KeyedLoad(
        spark, feed, f"{options.namespace}.{feed.stem}", profile
    ).open_target()
    compaction.compact(target, options.file_bytes).show(options.rows)


def _external(spark: SparkSession, options: Namespace) -> None:
    """Create an external table for each CSV file in the landing zone."""
    for table in create_monthly_external_tables(
        Landing(spark, options.landing), options.namespace
    ):
        print(table.name)


def _backfill(spark: SparkSession, options: Namespace) -> bool:
    """Merge a range of months into the feeds' tables."""
    landing = Landing(spark, options.landing)
    profile = _PROFILES[options.profile]
    report = backfill.backfill(
        _build_manifest(spark, options), landing, options.namespace, profile
    )
    return _show_statuses(report.orderBy("entry_id"), options)


def _audit(spark: SparkSession, options: Namespace) -> bool:
    """Report which months are loaded, pending in the landing zone, or missing."""
    profile = _PROFILES[options.profile]
    loaded_files = backfill.read_loaded_filenames(spark, options.namespace, profile)
    report = backfill.audit_manifest(
        _build_manifest(spark, options), Landing(spark, options.landing), loaded_files
    )
    return _show_statuses(report.orderBy("filename"), options)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Incrementally merge CSV files that have arrived since the last run."""
    feed = FEEDS[options.feed]
    landing = Landing(spark, options.landing)
    target = f"{options.namespace}.{feed.stem}"
    profile = _PROFILES[options.profile]
    watch(feed, landing, target, profile, options.every).finish()


def _prices(spark: SparkSession, options: Namespace) -> None:
    """Write the mean price per brand from saved catalog responses (one per file)."""
    responses_df = read_documents(spark, options.responses)
    target = Table(spark, options.table)
    products.write_mean_prices(
        responses_df, options.records, target, options.keep
    ).show(options.rows)


_COMMANDS = {
    _run: "job --data-dir --set --output --rows",
    _sql: "statement --data-dir --output --rows",
    _land: "--data-dir --feed --first --last --landing",
    _ingest: "--landing --feed --year --month --table --database --batch-size",
    _zones: "--file --table --database --batch-size",
    _load: "--landing --feed --year --month --namespace --profile",
    _reload: "--landing --feed --year --month --namespace",
    _compact: "--feed --namespace --profile --file-bytes --rows",
    _external: "--landing --namespace",
    _backfill: "--landing --feeds --first --last --namespace --profile --rows",
    _audit: "--landing --feeds --first --last --namespace --profile --rows",
    _watch: "--landing --feed --namespace --profile --every",
    _prices: "--responses --keep --records --table --rows",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="triplake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the jobs and their options.").set_defaults(
        command=None
    )
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=_docstring_summary(command)
        )
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **_OPTIONS[name])
    return parser


def _docstring_summary(function: Callable[..., object]) -> str:
    return function.__doc__.splitlines()[0]


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _show_statuses(report: DataFrame, options: Namespace) -> bool:
    """Show a file status report and return whether any file is missing or rejected."""
    report.show(options.rows, truncate=False)
    return not report.filter(col("status").isin(backfill.MISSING, REFUSED)).isEmpty()


def _build_manifest(spark: SparkSession, options: Namespace) -> DataFrame:
    feeds = [FEEDS[name] for name in options.feeds]
    return backfill.build_manifest(spark, feeds, options.first.through(options.last))


def _get_overwrite_target(
    spark: SparkSession, options: Namespace
) -> Table | DatabaseTable:
    if options.database:
        return DatabaseTable(
            spark, get_configured_connection(spark), options.table, options.batch_size
        )
    return Table(spark, options.table)
