"""CLI command registry: the input tables, options and target table of each job."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.jobs import dimension, intake, onboarding, performance, upkeep
from bidloom.jobs.runs import RowChanges
from bidloom.plans.performance import Corrections, Facts
from bidloom.schedule import daily_run_times, days_between
from bidloom.sources.exports import read_export_lines
from bidloom.sources.inputs import read_table, stream_table
from bidloom.sources.mart import Mart, Snapshot
from bidloom.streaming import dimension as live_dimension
from bidloom.streaming import facts as live_facts
from bidloom.streaming.live import LiveTable
from bidloom.tables import (
    BID_DAILY,
    BID_EXPORT_LINES,
    CPR_DAILY,
    DEVICE_TYPE_DIM,
    DOMAIN_DIM,
    DOMAIN_PERFORMANCE,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE,
    DOMAIN_SOURCE_EDITS,
    METACATEGORY_DIM,
    PERFORMANCE_INPUTS,
    Table,
)

CORRECTION_OPTIONS = ("--count-once", "--null-safe-keys")
RANGE_OPTIONS = ("--first-day", "--last-day", "--days-per-commit")
STREAM_OPTIONS = ("--interval", "--files-per-batch")


@dataclass(frozen=True)
class Command:
    """A job registered as a CLI subcommand.

    ``action`` receives the mart, the parsed options and one DataFrame per table in ``reads``. Streaming actions
    return no row counts. ``days`` maps the options to the report days that the job reads; None means all days.
    """

    action: Callable[..., RowChanges | None]
    reads: tuple[Table, ...]
    target: Table | LiveTable
    options: tuple[str, ...]
    streams: tuple[Table, ...] = ()
    days: Callable[[Namespace], list[date] | None] = lambda options: getattr(
        options, "days", None
    )

    def run(self, mart: Mart, options: Namespace) -> RowChanges | None:
        return self.action(
            mart, options, *(self._input(mart, options, table) for table in self.reads)
        )

    def count_rows(self, snapshot: Snapshot) -> int:
        """Count the rows of the job's target table in the given snapshot."""
        return (
            self.target.read(snapshot)
            if isinstance(self.target, LiveTable)
            else snapshot.read(self.target)
        ).count()

    def _input(self, mart: Mart, options: Namespace, table: Table) -> DataFrame:
        if table in self.streams:
            return stream_table(
                mart.spark, options.input, table, options.files_per_batch
            )
        df = read_table(mart.spark, options.input, table)
        return (
            onboarding.extended_registry(mart.snapshot(), df)
            if table == DOMAIN_REGISTRY
            else df
        )


COMMANDS: dict[str, Command] = {}


def command(
    input_tables: tuple[Table, ...], target: Table | LiveTable, *options: str, **kwargs
) -> Callable:
    """Register the decorated function as a subcommand of the same name, with its docstring as the help text."""

    def register(action: Callable) -> Callable:
        COMMANDS[action.__name__] = Command(
            action, input_tables, target, options, **kwargs
        )
        return action

    return register


def _report_days(options: Namespace) -> list[date]:
    if "first_day" in options:
        return days_between(options.first_day, options.last_day)
    return getattr(options, "days", None) or [options.report_day]


@command(
    (DOMAIN_SOURCE, METACATEGORY_DIM),
    DOMAIN_DIM,
    "--run-id",
    "--null-safe-changes",
    "--strict",
    "--random-uids",
)
def refresh_domain_dim(
    mart: Mart, options: Namespace, *inputs: DataFrame
) -> RowChanges:
    """Upsert the classification source into the domain dimension."""
    return dimension.refresh_dimension(
        mart,
        *inputs,
        options.run_time,
        run_id=options.run_id,
        null_safe_changes=options.null_safe_changes,
        strict=options.strict,
        new_uid=F.uuid() if options.random_uids else None,
    )


@command(
    (DOMAIN_SOURCE, DOMAIN_SOURCE_EDITS, METACATEGORY_DIM),
    DOMAIN_DIM,
    "--source-taken-at",
)
def catch_up_domain_dim(
    mart: Mart, options: Namespace, *inputs: DataFrame
) -> RowChanges:
    """Run every daily refresh due since the source snapshot, replaying the edits in order."""
    run_times = daily_run_times(options.source_taken_at, options.run_time)
    return dimension.catch_up_dimension(
        mart, *inputs, options.source_taken_at, run_times
    )


@command((DOMAIN_SOURCE,), DOMAIN_DIM)
def prune_retired_categories(
    mart: Mart, options: Namespace, source: DataFrame
) -> RowChanges:
    """Archive the dimension rows whose domain or category is no longer in the source."""
    return upkeep.prune_dimension(mart, source)


@command((), DOMAIN_DIM)
def compact_domain_dim(mart: Mart, options: Namespace) -> RowChanges:
    """Deduplicate the dimension by key."""
    return upkeep.compact_dimension(mart)


@command((DOMAIN_SOURCE,), DOMAIN_DIM)
def assign_domain_uids(mart: Mart, options: Namespace, source: DataFrame) -> RowChanges:
    """Assign exactly one surrogate key to each domain."""
    return upkeep.repair_uids(mart, source)


@command((DOMAIN_SOURCE_EDITS,), upkeep.TAXONOMY_HISTORY)
def domain_taxonomy_history(
    mart: Mart, options: Namespace, edits: DataFrame
) -> RowChanges:
    """Rebuild the validity periods of each domain's taxonomy path."""
    return upkeep.rebuild_taxonomy_history(mart, edits)


@command(
    PERFORMANCE_INPUTS,
    DOMAIN_PERFORMANCE,
    "--run-id",
    *CORRECTION_OPTIONS,
    days=_report_days,
)
def load_domain_performance(
    mart: Mart, options: Namespace, *inputs: DataFrame
) -> RowChanges:
    """Append the report day to the reporting table."""
    return performance.append_day(
        mart,
        Facts(*inputs),
        options.report_day,
        options.run_time,
        run_id=options.run_id,
        corrections=_corrections(options),
    )


@command(
    PERFORMANCE_INPUTS,
    DOMAIN_PERFORMANCE,
    "--days",
    *CORRECTION_OPTIONS,
    days=_report_days,
)
def replace_days(mart: Mart, options: Namespace, *inputs: DataFrame) -> RowChanges:
    """Recompute and overwrite the given days in the reporting table."""
    days = _report_days(options)
    return performance.replace_days(
        mart, Facts(*inputs), days, options.run_time, corrections=_corrections(options)
    )


@command(
    PERFORMANCE_INPUTS,
    DOMAIN_PERFORMANCE,
    *RANGE_OPTIONS,
    *CORRECTION_OPTIONS,
    days=_report_days,
)
def backfill_days(mart: Mart, options: Namespace, *inputs: DataFrame) -> RowChanges:
    """Backfill a date range in the reporting table, resuming after an interruption."""
    return performance.backfill(
        mart,
        Facts(*inputs),
        options.first_day,
        options.last_day,
        options.run_time,
        days_per_commit=options.days_per_commit,
        corrections=_corrections(options),
    )


@command(
    PERFORMANCE_INPUTS, DOMAIN_PERFORMANCE, "--arrived-before", *CORRECTION_OPTIONS
)
def restate_late_days(mart: Mart, options: Namespace, *inputs: DataFrame) -> RowChanges:
    """Reload the days that have received rows since the last run."""
    return performance.restate_late_days(
        mart,
        Facts(*inputs),
        options.run_time,
        arrived_before=options.arrived_before,
        corrections=_corrections(options),
    )


@command((DOMAIN_SOURCE, *PERFORMANCE_INPUTS), DOMAIN_PERFORMANCE, *CORRECTION_OPTIONS)
def onboard_new_domains(
    mart: Mart, options: Namespace, source: DataFrame, *inputs: DataFrame
) -> RowChanges:
    """Register classified domains missing from the registry and backfill their rows in the reporting table."""
    return onboarding.onboard_domains(
        mart, source, Facts(*inputs), options.run_time, _corrections(options)
    )


@command(
    (CPR_DAILY, BID_DAILY, DOMAIN_REGISTRY), performance.ADDITIVE_PERFORMANCE, "--days"
)
def domain_performance_additive(
    mart: Mart, options: Namespace, *inputs: DataFrame
) -> RowChanges:
    """Rebuild the additive reporting fact table."""
    return performance.rebuild_additive_fact(mart, *inputs, options.days)


@command((BID_EXPORT_LINES,), intake.EXPORTED_BIDS)
def ingest_bid_export(mart: Mart, options: Namespace, lines: DataFrame) -> RowChanges:
    """Load new bid export lines and quarantine the malformed ones."""
    return intake.ingest_export(mart, lines)


@command((), intake.EXPORTED_BIDS)
def ingest_bid_export_files(mart: Mart, options: Namespace) -> RowChanges:
    """Load new bid export lines from the text files at --input and quarantine the malformed ones."""
    return intake.ingest_export(mart, read_export_lines(mart.spark, options.input))


@command((BID_DAILY,), intake.CLEAN_BIDS, "--days")
def quarantine_bid_rows(mart: Mart, options: Namespace, bids: DataFrame) -> RowChanges:
    """Split the bid fact table into valid and quarantined rows."""
    return intake.quarantine_bids(mart, bids, options.days)


@command(
    (BID_DAILY, DOMAIN_REGISTRY, DEVICE_TYPE_DIM),
    live_facts.LIVE_BID_TOTALS,
    *STREAM_OPTIONS,
    streams=(BID_DAILY,),
)
def stream_bid_rollup(mart: Mart, options: Namespace, *inputs: DataFrame) -> None:
    """Incrementally update daily bid totals as bid files arrive."""
    live_facts.maintain_bid_totals(mart, *inputs, options.interval).awaitTermination()


@command(
    PERFORMANCE_INPUTS,
    live_facts.LIVE_PERFORMANCE,
    *STREAM_OPTIONS,
    *CORRECTION_OPTIONS,
    streams=(CPR_DAILY, BID_DAILY),
)
def stream_domain_performance(
    mart: Mart, options: Namespace, *inputs: DataFrame
) -> None:
    """Incrementally update the reporting table as files arrive for either fact table."""
    live_facts.maintain_performance(
        mart, Facts(*inputs), options.interval, _corrections(options)
    ).awaitTermination()


@command(
    (DOMAIN_SOURCE_EDITS, METACATEGORY_DIM),
    live_dimension.LIVE_DOMAIN_DIM,
    *STREAM_OPTIONS,
    streams=(DOMAIN_SOURCE_EDITS,),
)
def stream_domain_dim_upsert(
    mart: Mart, options: Namespace, *inputs: DataFrame
) -> None:
    """Upsert classification edits into a live dimension as they arrive."""
    live_dimension.upsert_edits(mart, *inputs, options.interval).awaitTermination()


@command((CPR_DAILY,), live_facts.UNIQUE_CPR, *STREAM_OPTIONS, streams=(CPR_DAILY,))
def stream_dedupe_cpr(mart: Mart, options: Namespace, cpr: DataFrame) -> None:
    """Deduplicate and append delivery records as they arrive."""
    live_facts.deduplicate_deliveries(mart, cpr, options.interval).awaitTermination()


@command(
    (BID_DAILY, DOMAIN_REGISTRY),
    live_facts.ARRIVAL_WINDOWS,
    *STREAM_OPTIONS,
    streams=(BID_DAILY,),
)
def stream_arrival_monitor(mart: Mart, options: Namespace, *inputs: DataFrame) -> None:
    """Count the bid feed's total, late and unregistered rows in sliding windows."""
    live_facts.monitor_arrivals(mart, *inputs, options.interval).awaitTermination()


def _corrections(options: Namespace) -> Corrections:
    return Corrections(options.count_once, options.null_safe_keys)
