import json
from dataclasses import replace

import pytest

from bidloom import cli
from bidloom.commands import COMMANDS
from bidloom.jobs.runs import RowChanges
from bidloom.sources.mart import Mart
from bidloom.tables import DOMAIN_SOURCE, METACATEGORY_DIM, Table
from tests.support import add_parquet_file

JOB_ARGUMENTS = {
    "backfill_days": [
        "--first-day",
        "2025-04-06",
        "--last-day",
        "2025-04-07",
        "--count-once",
    ],
    "catch_up_domain_dim": ["--source-taken-at", "2025-04-08T08:00+02:00"],
    "restate_late_days": ["--arrived-before", "2025-03-20"],
}
ROW_DELETING_JOBS = ("prune_retired_categories", "compact_domain_dim")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def launch(spark, sample_data, output, monkeypatch):
    monkeypatch.setattr(cli, "sleep", lambda seconds: None)
    common_args = [
        "--input",
        str(sample_data / "sf0.001"),
        "--output",
        str(output),
        "--run-time",
        "2025-04-08T06:00",
    ]
    return lambda job, *arguments: cli.main([job, *common_args, *arguments], spark)


@pytest.mark.parametrize(
    "job", [name for name in COMMANDS if name != "ingest_bid_export_files"]
)
def test_job_runs_and_reports_row_counts(spark, sample_data, tmp_path, batched, job):
    def check(job):
        path_args = [
            "--input",
            str(sample_data / "sf0.001"),
            "--output",
            str(tmp_path / job),
        ]
        arguments = [
            job,
            *path_args,
            "--run-time",
            "2025-04-08T06:00",
            "--retries",
            "0",
            *JOB_ARGUMENTS.get(job, []),
        ]
        report = cli.run(spark, cli.parse_arguments(arguments))
        assert report.job == job
        assert (
            report.rows_after
            == COMMANDS[job].count_rows(Mart(spark, str(tmp_path / job)).snapshot())
            > 0
        )
        assert (
            report.rows_removed > 0
            if job in ROW_DELETING_JOBS
            else report.rows_removed == 0
        )

    batched(check)


def test_export_file_ingestion_is_idempotent(launch, tmp_path, capsys):
    # Synthetic export file with a header, an all-null row and a truncated line.
    (tmp_path / "bids.csv").write_text(
        f"domain_name,report_day,\n{',' * 16}\na.example,2025"
    )
    assert [
        launch("ingest_bid_export_files", "--input", str(tmp_path / "*.csv"))
        for _ in range(2)
    ] == [0, 0]
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(report["rows_inserted"], report["rows_after"]) for report in reports] == [
        (1, 1),
        (0, 1),
    ]


def test_publish_overwrites_table_and_result_is_queryable(
    spark, launch, output, capsys
):
    assert [launch("publish", "request_funnel") for _ in range(2)] == [
        cli.SUCCEEDED
    ] * 2
    first_report, second_report = map(json.loads, capsys.readouterr().out.splitlines())
    Mart(spark, str(output)).snapshot().create_views()
    row_count = spark.sql("SELECT * FROM request_funnel").count()
    assert (
        first_report["rows_after"]
        == second_report["rows_before"]
        == second_report["rows_after"]
        == row_count
        > 0
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["load_domain_performance", "--report-day", "2025-02-30"],
        ["refresh_domain_dim", "--run-time", "noon"],
        ["refresh_domain_dim", "--count-once"],
        ["backfill_days", "--first-day", "2025-04-07", "--last-day", "2025-04-06"],
    ],
)
def test_invalid_arguments_are_rejected(launch, output, arguments):
    with pytest.raises(SystemExit) as exc_info:
        launch(*arguments)
    assert exc_info.value.code == cli.REJECTED
    assert not output.exists()


def test_missing_column_is_rejected_before_writing(launch, output, tmp_path, caplog):
    add_parquet_file(tmp_path, DOMAIN_SOURCE, [])
    add_parquet_file(tmp_path, Table(DOMAIN_SOURCE.name, DOMAIN_SOURCE.fields[1:]), [])
    add_parquet_file(tmp_path, METACATEGORY_DIM, [])
    assert launch("refresh_domain_dim", "--input", str(tmp_path)) == cli.REJECTED
    assert "domain_source.domain_name is missing" in caplog.text
    assert not output.exists()


@pytest.mark.parametrize(("failures", "status"), [(1, cli.SUCCEEDED), (2, cli.FAILED)])
def test_failed_job_is_retried_once_after_five_minutes(
    launch, monkeypatch, failures, status
):
    attempts, retry_delays = [], []

    def flaky_action(mart, options, bids_df):
        attempts.append(options.run_time)
        if len(attempts) <= failures:
            raise OSError("storage is away")
        return RowChanges()

    monkeypatch.setitem(
        COMMANDS,
        "quarantine_bid_rows",
        replace(COMMANDS["quarantine_bid_rows"], action=flaky_action),
    )
    monkeypatch.setattr(cli, "sleep", retry_delays.append)
    assert launch("quarantine_bid_rows") == status
    assert retry_delays == [300]
    assert attempts == [attempts[0]] * 2
