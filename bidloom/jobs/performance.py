"""Reporting table loads: daily append, partition overwrite, backfill and restatement for late-arriving data."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.predicates import not_null, on_days
from bidloom.functions.ratios import KPIS, kpis
from bidloom.functions.times import as_utc, instant_literal
from bidloom.jobs.runs import RowChanges
from bidloom.plans.performance import (
    Corrections,
    Facts,
    compute_additive_sums,
    finalize_report,
    build_domain_performance,
    compute_report_sums,
)
from bidloom.plans.registry import may_be_registered
from bidloom.schedule import days_between
from bidloom.sources.mart import Draft, Mart, rebalance_for_write
from bidloom.tables import (
    BID_MEASURES,
    CPR_MEASURES,
    DOMAIN_PERFORMANCE,
    FACT_KEY_FIELDS,
    MONEY_TOTAL,
    RATIO,
    Table,
    fields,
    measure_fields,
)

log = logging.getLogger(__name__)

ADDITIVE_PERFORMANCE = Table(
    "domain_performance_additive",
    FACT_KEY_FIELDS
    + measure_fields(MONEY_TOTAL, *CPR_MEASURES, *BID_MEASURES)
    + fields(RATIO, *KPIS),
    partition_by="report_day",
)

ARRIVAL_WATERMARK_KEY = "restate/arrivals_loaded_until"


def append_day(
    mart: Mart,
    facts: Facts,
    day: date,
    run_time: datetime,
    *,
    run_id: str | None = None,
    corrections: Corrections = Corrections(),
) -> RowChanges:
    """Append one day's rows to the reporting table, leaving existing rows unchanged.

    Runs are idempotent per day and ``run_id``, which defaults to the run time. A new run for an already
    loaded day appends duplicates; use :func:`replace_days` to reload a day.
    """
    txn = mart.begin()
    run_key = f"append/{day}/{run_id or as_utc(run_time).isoformat()}"
    if run_key in txn.marks:
        log.warning(
            "%s was committed by the run of %s; nothing to do",
            run_key,
            txn.marks[run_key],
        )
        return RowChanges()
    rows_written = txn.append(
        DOMAIN_PERFORMANCE,
        build_domain_performance(facts.on_days([day]), run_time, corrections),
    )
    txn.marks[run_key] = as_utc(run_time).isoformat()
    txn.commit()
    return RowChanges(inserted=rows_written)


def replace_days(
    mart: Mart,
    facts: Facts,
    days: Collection[date],
    run_time: datetime,
    *,
    corrections: Corrections = Corrections(),
) -> RowChanges:
    """Overwrite the given days' partitions from the current facts, clearing days that produce no rows."""
    txn = mart.begin()
    rows_written = _reload(txn, facts, days, run_time, corrections)
    txn.commit()
    return RowChanges(inserted=rows_written)


def backfill(
    mart: Mart,
    facts: Facts,
    first_day: date,
    last_day: date,
    run_time: datetime,
    *,
    days_per_commit: int = 31,
    corrections: Corrections = Corrections(),
) -> RowChanges:
    """Load an inclusive date range, overwriting its existing partitions.

    A checkpoint is committed with each batch, so after a failure the same range resumes after its last committed day.
    Rerunning a completed backfill reloads the whole range without creating duplicates.
    """
    txn = mart.begin()
    checkpoint_key = f"backfill/{first_day}/{last_day}/{corrections}"
    days = days_between(first_day, last_day)
    rows_written = 0
    for start in range(txn.marks.get(checkpoint_key, 0), len(days), days_per_commit):
        end = start + days_per_commit
        rows_written += _reload(txn, facts, days[start:end], run_time, corrections)
        txn.marks[checkpoint_key] = end if end < len(days) else 0
        txn.commit()
    return RowChanges(inserted=rows_written)


def restate_late_days(
    mart: Mart,
    facts: Facts,
    run_time: datetime,
    *,
    arrived_before: datetime | None = None,
    corrections: Corrections = Corrections(),
) -> RowChanges:
    """Reload the days that have received rows since the previous run; the first run loads all days.

    ``arrived_before`` excludes later rows, to reproduce an earlier run or to skip files that are still landing.
    """
    txn = mart.begin()
    facts = new_facts = facts.arrived_before(arrived_before)
    if watermark := txn.marks.get(ARRIVAL_WATERMARK_KEY):
        new_facts = facts.where(
            F.col("arrived_at") >= instant_literal(datetime.fromisoformat(watermark))
        )
    affected_days = new_facts.cpr.select("report_day").union(
        new_facts.bids.select("report_day")
    )
    days = [
        row.report_day
        for row in affected_days.where(not_null("report_day")).distinct().collect()
    ]
    rows_written = _reload(txn, facts, days, run_time, corrections) if days else 0
    next_watermark = min(as_utc(run_time), as_utc(arrived_before or run_time))
    txn.marks[ARRIVAL_WATERMARK_KEY] = next_watermark.isoformat()
    txn.commit()
    return RowChanges(inserted=rows_written)


def rebuild_additive_fact(
    mart: Mart,
    cpr: DataFrame,
    bids: DataFrame,
    registry: DataFrame,
    days: Collection[date] | None = None,
) -> RowChanges:
    """Rebuild the additive version of the reporting table for the given days (default: all)."""
    txn = mart.begin()
    sums = compute_additive_sums(
        cpr.where(on_days(days)), bids.where(on_days(days)), registry
    )
    rows_written = txn.replace(
        ADDITIVE_PERFORMANCE,
        rebalance_for_write(ADDITIVE_PERFORMANCE, sums).select("*", *kpis(*KPIS)),
        days,
    )
    txn.commit()
    return RowChanges(inserted=rows_written)


def _reload(
    txn: Draft,
    facts: Facts,
    days: Collection[date],
    run_time: datetime,
    corrections: Corrections,
) -> int:
    facts = facts.on_days(days)
    if len(days) > 1:
        # Multi-day loads benefit from dropping unregistered traffic at the scan, three shuffles before the registry join.
        prefiltered = facts.where(may_be_registered(facts.registry))
        sums = rebalance_for_write(
            DOMAIN_PERFORMANCE, compute_report_sums(prefiltered, corrections)
        )
    else:
        sums = compute_report_sums(facts, corrections)
    return txn.replace(DOMAIN_PERFORMANCE, finalize_report(sums, run_time), days)
