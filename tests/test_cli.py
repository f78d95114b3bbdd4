"""Test the CLI in-process using the shared test SparkSession."""

import inspect
from datetime import date

import pytest

from tests.made_up import write_landing_csv, line
from triplake import job_list
from triplake.cli import main
from triplake.feeds import YELLOW
from triplake.plans.retrieval.offline_models import quoting_model

JOBS = job_list.all_jobs()
MODEL = f"{quoting_model.__module__}:quoting_model"


def test_all_jobs_are_listed_and_accept_spark_and_data_dir(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    for name, job in JOBS.items():
        assert f"{name}(" in listing
        assert list(inspect.signature(job).bind("", "").arguments) == [
            "spark",
            "data_dir",
        ]


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("top_zones_by_revenue", "day", "2024-03-01", date(2024, 3, 1)),
        ("top_zones_by_revenue", "feed", "yellow", YELLOW),
        ("csv_warehouse_build", "years", "2020,2021", [2020, 2021]),
        ("ingest_note_embeddings", "drop", "false", False),
        ("plain_chat_answers", "load_model", MODEL, quoting_model),
    ],
)
def test_parses_options_to_declared_types(job, option, text, value):
    assert job_list.parse_options(JOBS[job], {option: text}) == {option: value}


@pytest.mark.parametrize(
    "options", [{"colour": "red"}, {"feed": "red"}, {"limit": "few"}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        job_list.parse_options(JOBS["busiest_days"], options)


def test_run_and_sql_commands(spark, small_data, tmp_path, capsys):
    output_path = str(tmp_path / "days")
    command = (
        f"run busiest_days --data-dir {small_data} --set limit=3 --output {output_path}"
    )
    assert main(command.split(), spark) == 0
    assert spark.read.parquet(output_path).count() == 3
    assert (
        main(["sql", "SELECT count(*) FROM zones", "--data-dir", small_data], spark)
        == 0
    )
    assert "260" in capsys.readouterr().out


def test_prices_from_saved_responses(spark, tmp_path, namespace):
    (tmp_path / "page.json").write_text(
        '{\n"products": [{"price": 1},\n{"price": 2}]\n}'
    )
    command = f"prices --responses {tmp_path}/*.json --records {tmp_path}/out --table {namespace}.p"
    assert main(command.split(), spark) == 0
    assert spark.table(f"{namespace}.p").collect() == [("N/A", 1.5)]


def test_exit_code_reports_rejected_and_missing_files(
    spark, small_data, landing, namespace
):
    def run_cli(command):
        return main([*command.split(), "--landing", landing.folder], spark)

    write_landing_csv(landing, "2021-01", line())
    # The malformed line is synthetic.
    write_landing_csv(landing, "2021-02", "faulty")
    strict_args = f"--namespace {namespace} --profile strict"
    assert run_cli(f"load --year 2021 --month 2 {strict_args}") == 1
    assert (
        run_cli(f"backfill --feeds yellow --first 2021-01 --last 2021-01 {strict_args}")
        == 0
    )
    assert (
        run_cli(f"audit --feeds yellow --first 2021-01 --last 2021-02 {strict_args}")
        == 0
    )
    assert run_cli(f"audit --first 2021-01 --last 2021-01 {strict_args}") == 1
    assert run_cli(f"land --data-dir {small_data} --first 2024-06 --last 2024-07") == 1


def test_loads_reloads_and_compacts_month(spark, landing, namespace):
    month_args = f"--landing {landing.folder} --year 2021 --month 1"
    for tip, command in (
        (1, f"load {month_args}"),
        (5, f"reload {month_args}"),
        (9, "compact"),
    ):
        write_landing_csv(landing, "2021-01", line(tip_amount=tip))
        assert main([*command.split(), "--namespace", namespace], spark) == 0
    assert (
        main(["external", "--landing", landing.folder, "--namespace", namespace], spark)
        == 0
    )
    tables = (
        spark.table(f"{namespace}.yellow_tripdata{suffix}")
        for suffix in ("", "_2021_01_ext")
    )
    assert [table.select("tip_amount").collect() for table in tables] == [
        [(5,)],
        [(9,)],
    ]
