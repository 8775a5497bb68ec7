"""Recovery drills that simulate schedules, failures and reruns on a scratch mart.

They run the real jobs on real inputs to verify that recovery leaves the tables in the expected state on a given
cluster and file system.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime, timedelta

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom import cli
from bidloom.functions.aggregates import totals
from bidloom.jobs import performance
from bidloom.jobs.dimension import catch_up_dimension, refresh_dimension
from bidloom.jobs.onboarding import onboard_domains
from bidloom.jobs.queries import CLASSIFICATION, create_scratch_mart
from bidloom.plans.performance import Facts
from bidloom.plans.registry import filter_unregistered
from bidloom.schedule import (
    REPORT_DAY,
    RETRY_DELAY,
    RUN_TIME,
    days_between,
    scheduled_run,
)
from bidloom.sources.inputs import read_table, read_tables
from bidloom.sources.mart import Draft, Mart
from bidloom.sources.scratch import scratch_path
from bidloom.tables import (
    DOMAIN_DIM,
    DOMAIN_PERFORMANCE,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE,
    DOMAIN_SOURCE_EDITS,
    METACATEGORY_DIM,
    PERFORMANCE_INPUTS,
)

DAY = timedelta(days=1)


class Stopped(RuntimeError):
    """Raised by :class:`FaultInjectingMart` to simulate a job failure."""


class FaultInjectingMart(Mart):
    """A mart that fails a job after its output is written but before it is committed.

    The first ``after_commits`` commits succeed.
    """

    def __init__(self, mart: Mart, after_commits: int = 0):
        super().__init__(mart.spark, mart.root)
        self.last_version = mart.latest_version() + after_commits

    def publish(self, txn: Draft) -> None:
        if txn.version >= self.last_version:
            raise Stopped(f"stopped before version {txn.version + 1} was committed")
        super().publish(txn)


def refresh_domain_dim_retry(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the dimension after a failed refresh, a retry five minutes later and a duplicate trigger."""
    mart = create_scratch_mart(spark, location)
    inputs = read_tables(spark, location, *CLASSIFICATION)
    _run_until_failure(refresh_dimension, mart, *inputs, run_time)
    refresh_dimension(mart, *inputs, run_time + RETRY_DELAY)
    refresh_dimension(mart, *inputs, run_time + 2 * RETRY_DELAY)
    return mart.read(DOMAIN_DIM)


def domain_dim_daily_runs(
    spark: SparkSession, location: str, first_run: datetime = RUN_TIME, runs: int = 7
) -> DataFrame:
    """Return the dimension after a week of daily refreshes, with source edits applied between runs."""
    mart = create_scratch_mart(spark, location)
    inputs = read_tables(
        spark, location, DOMAIN_SOURCE, DOMAIN_SOURCE_EDITS, METACATEGORY_DIM
    )
    catch_up_dimension(
        mart, *inputs, first_run, [first_run + offset * DAY for offset in range(runs)]
    )
    return mart.read(DOMAIN_DIM)


def domain_performance_append_retry(
    spark: SparkSession, location: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Summarize the loads after one day's append, a failed append for the next day, its retry and a manual rerun."""
    mart = Mart.in_scratch(spark)
    facts = Facts(*read_tables(spark, location, *PERFORMANCE_INPUTS))
    run_time = scheduled_run(report_day + DAY)
    performance.append_day(mart, facts, report_day - DAY, run_time - DAY)
    _run_until_failure(performance.append_day, mart, facts, report_day, run_time)
    performance.append_day(mart, facts, report_day, run_time + RETRY_DELAY)
    performance.append_day(mart, facts, report_day, run_time + DAY)
    return _summarize_loads(mart)


def replace_days(
    spark: SparkSession,
    location: str,
    report_day: date = REPORT_DAY,
    reload_after: timedelta = 13 * DAY,
) -> DataFrame:
    """Return the reporting table after loading three days on time and later overwriting the last one twice."""
    mart = Mart.in_scratch(spark)
    facts = Facts(*read_tables(spark, location, *PERFORMANCE_INPUTS))
    days = days_between(report_day - 2 * DAY, report_day)
    run_time = scheduled_run(report_day + DAY)
    performance.replace_days(mart, facts.arrived_before(run_time), days, run_time)
    for _ in range(2):
        performance.replace_days(mart, facts, [report_day], run_time + reload_after)
    return mart.read(DOMAIN_PERFORMANCE)


def restate_late_days(
    spark: SparkSession,
    location: str,
    first_run: datetime = RUN_TIME + 2 * DAY,
    pause: timedelta = 20 * DAY,
) -> DataFrame:
    """Summarize each day after two incremental loads, the second of which picks up late-arriving rows."""
    mart = Mart.in_scratch(spark)
    facts = Facts(*read_tables(spark, location, *PERFORMANCE_INPUTS))
    performance.restate_late_days(mart, facts, first_run, arrived_before=first_run)
    performance.restate_late_days(mart, facts, first_run + pause)
    return _summarize_loads(mart)


def onboard_new_domains(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME + 13 * DAY
) -> DataFrame:
    """Retry a failed onboarding run on a table loaded the day before, and return the domains it adds."""
    mart = Mart.in_scratch(spark)
    facts = Facts(*read_tables(spark, location, *PERFORMANCE_INPUTS))
    source = read_table(spark, location, DOMAIN_SOURCE)
    performance.restate_late_days(mart, facts, run_time - DAY)
    _run_until_failure(onboard_domains, mart, source, facts, run_time)
    onboard_domains(mart, source, facts, run_time)
    by_domain = mart.read(DOMAIN_PERFORMANCE).groupBy("domain_name")
    domain_totals = by_domain.agg(
        F.count("*").alias("row_count"), *totals("publisher_revenue_usd")
    )
    new_domains = filter_unregistered(
        mart.read(DOMAIN_REGISTRY), facts.registry
    ).select("domain_name", "id")
    return new_domains.join(domain_totals, "domain_name", "left").fillna(
        {"row_count": 0}
    )


def run_jobs_entry_point(
    spark: SparkSession, location: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Run both daily jobs through the CLI, as a scheduler would, and return their reports."""
    path_args = ["--input", location, "--output", scratch_path(spark, "mart")]
    date_args = [
        "--report-day",
        str(report_day),
        "--run-time",
        str(scheduled_run(report_day + DAY)),
    ]
    reports = [
        cli.run(spark, cli.parse_arguments([job, *path_args, *date_args]))._asdict()
        for job in ("refresh_domain_dim", "load_domain_performance")
    ]
    return spark.createDataFrame(pyarrow.Table.from_pylist(reports)).drop(
        "rows_removed"
    )


def _run_until_failure(job: Callable, mart: Mart, *args) -> None:
    """Run a job with a failure injected before commit, and verify that the files visible to readers are unchanged."""
    folders_before = mart.snapshot().folders
    with suppress(Stopped):
        job(FaultInjectingMart(mart), *args)
    if mart.snapshot().folders != folders_before:
        raise RuntimeError(f"a stopped run of {job.__name__} is visible in {mart.root}")


def _summarize_loads(mart: Mart) -> DataFrame:
    by_load = mart.read(DOMAIN_PERFORMANCE).groupBy("report_day", "created_at")
    return by_load.agg(
        F.count("*").alias("row_count"), *totals("impressions", "publisher_revenue_usd")
    )
