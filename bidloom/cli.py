"""Command-line entry point for schedulers: run a job by name and report what it wrote.

The report is one line of JSON. The exit status is 0 on success, 1 if the job failed after any retries, and 2
if its arguments or inputs failed validation, in which case nothing was written.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from time import sleep
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bidloom.audits import queries as audit_queries
from bidloom.commands import COMMANDS
from bidloom.functions.times import as_utc
from bidloom.jobs.dimension import AmbiguousMerge, import_dimension
from bidloom.jobs.runs import RowChanges
from bidloom.models import queries as model_queries
from bidloom.reports import queries as report_queries
from bidloom.schedule import RETRY_DELAY
from bidloom.session import build_session
from bidloom.sources.inputs import SchemaError, check_tables, table_exists
from bidloom.sources.mart import Mart
from bidloom.streaming.live import LiveTable
from bidloom.tables import DOMAIN_DIM, INPUTS, Table

log = logging.getLogger(__name__)

SUCCEEDED, FAILED, REJECTED = 0, 1, 2

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (audit_queries, report_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


class RunReport(NamedTuple):
    """Row counts for a run's target table. A reloaded row counts as both removed and inserted."""

    job: str
    rows_before: int
    rows_inserted: int
    rows_updated: int
    rows_removed: int
    rows_after: int


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def day(text: str) -> date:
    """Parse an ISO 8601 date."""
    return date.fromisoformat(text)


def positive_number(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


COMMON_OPTIONS = {
    "--input": dict(
        required=True, help="folder of <table>.parquet inputs, or catalog:<database>"
    ),
    "--output": dict(required=True, help="folder of the mart to write to"),
    "--run-time": dict(type=instant, help="the time to stamp rows with (default: now)"),
    "--report-day": dict(
        type=day, help="the day to report on (default: the day before the run time)"
    ),
    "--retries": dict(
        type=int, default=1, help="how often to retry a failed job (default: once)"
    ),
    "--retry-delay": dict(
        type=float, default=RETRY_DELAY.total_seconds(), help="seconds (default: 300)"
    ),
}
JOB_OPTIONS = {
    "--run-id": dict(
        help="names the run, so that triggering it again has no further effect"
    ),
    "--null-safe-changes": dict(
        action="store_true", help="count changes to and from null as changes"
    ),
    "--random-uids": dict(
        action="store_true", help="give each new row of a new domain its own random uid"
    ),
    "--strict": dict(
        action="store_true",
        help="refuse if several source rows would change one stored row",
    ),
    "--source-taken-at": dict(
        type=instant, required=True, help="when the source table was copied"
    ),
    "--count-once": dict(
        action="store_true", help="don't multiply sums by a domain's registry rows"
    ),
    "--null-safe-keys": dict(
        action="store_true", help="align groups that have null keys"
    ),
    "--days": dict(
        type=day,
        nargs="+",
        help="the days to redo (default: all; for replace_days, the report day)",
    ),
    "--first-day": dict(type=day, required=True, help="the first day to load"),
    "--last-day": dict(type=day, required=True, help="the last day to load"),
    "--days-per-commit": dict(
        type=positive_number, default=31, help="the most work that a stop can lose"
    ),
    "--arrived-before": dict(
        type=instant, help="leave rows that arrived later to the next run"
    ),
    "--interval": dict(
        help="keep running, with a batch every e.g. '5 minutes' (default: catch up and end)"
    ),
    "--files-per-batch": dict(
        type=positive_number, default=1000, help="the most input files in one batch"
    ),
}


def parse_arguments(arguments: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the arguments. Exit with status 2 on an unknown job or an invalid value."""
    parser = argparse.ArgumentParser(prog="bidloom", description=__doc__)
    common = argparse.ArgumentParser(add_help=False)
    for flag, settings in COMMON_OPTIONS.items():
        common.add_argument(flag, **settings)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, parents=[common], help=command.action.__doc__
        )
        for flag in command.options:
            job_parser.add_argument(flag, **JOB_OPTIONS[flag])
    publish = subparsers.add_parser(
        "publish", parents=[common], help="Store an audit, report or model as a table."
    )
    publish.add_argument(
        "analysis", choices=sorted(ANALYSES), metavar="NAME", help="one of %(choices)s"
    )

    options = parser.parse_args(arguments)
    if "first_day" in options and options.last_day < options.first_day:
        parser.error("--last-day is before --first-day")
    if options.retries < 0 or options.retry_delay < 0:
        parser.error("--retries and --retry-delay cannot be negative")
    options.run_time = options.run_time or datetime.now(UTC)
    options.report_day = options.report_day or options.run_time.date() - timedelta(
        days=1
    )
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> RunReport:
    """Run the job, retrying on failure. Schema errors and ambiguous merges are deterministic, so are not retried."""
    run_once = _publish if options.job == "publish" else _run_job
    for _ in range(options.retries):
        try:
            return run_once(spark, options)
        except (SchemaError, AmbiguousMerge):
            raise
        except Exception:
            log.exception(
                "%s failed; retrying in %g seconds", options.job, options.retry_delay
            )
            sleep(options.retry_delay)
    return run_once(spark, options)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the CLI and return its exit status."""
    options = parse_arguments(arguments)
    try:
        report = run(spark or build_session(f"bidloom {options.job}"), options)
    except SchemaError as error:
        log.error("%s was not started: %s", options.job, error)
        return REJECTED
    except AmbiguousMerge as error:
        log.error("%s was refused: %s", options.job, error)
        return FAILED
    except Exception:
        log.exception("%s failed", options.job)
        return FAILED
    print(json.dumps(report._asdict()))
    return SUCCEEDED


def _run_job(spark: SparkSession, options: argparse.Namespace) -> RunReport:
    command = COMMANDS[options.job]
    mart = Mart(spark, options.output)
    check_tables(spark, options.input, *command.reads, days=command.days(options))
    needs_dimension = command.target == DOMAIN_DIM and not mart.snapshot().has(
        DOMAIN_DIM
    )
    if needs_dimension and table_exists(spark, options.input, DOMAIN_DIM):
        check_tables(spark, options.input, DOMAIN_DIM)
        import_dimension(mart, options.input)
    snapshot_before = mart.snapshot()
    changes = command.run(mart, options)
    snapshot_after = mart.snapshot()
    rows_before = command.count_rows(snapshot_before)
    rows_after = command.count_rows(snapshot_after)
    if isinstance(command.target, LiveTable):
        changes = command.target.changes_since(snapshot_before, snapshot_after)
    inserted, updated = changes or RowChanges(inserted=rows_after - rows_before)
    return RunReport(
        options.job,
        rows_before,
        inserted,
        updated,
        rows_before + inserted - rows_after,
        rows_after,
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> RunReport:
    check_tables(
        spark,
        options.input,
        *(table for table in INPUTS if table_exists(spark, options.input, table)),
    )
    analysis = ANALYSES[options.analysis]
    date_params = {"report_day", "run_time"} & inspect.signature(
        analysis
    ).parameters.keys()
    result = analysis(
        spark, options.input, **{name: getattr(options, name) for name in date_params}
    )
    table = Table(options.analysis, tuple(result.schema))
    transaction = Mart(spark, options.output).begin()
    rows_before = transaction.read(table).count()
    rows_written = transaction.overwrite(table, result)
    transaction.commit()
    return RunReport(
        options.analysis, rows_before, rows_written, 0, rows_before, rows_written
    )
