"""Onboard classified domains that are missing from the registry and backfill their performance history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.predicates import not_null
from bidloom.jobs.runs import RowChanges
from bidloom.operators.joins import lookup_join
from bidloom.operators.windows import DistributedWindow
from bidloom.plans.performance import (
    Corrections,
    Facts,
    finalize_report,
    compute_report_sums,
)
from bidloom.plans.registry import filter_registered, filter_unregistered
from bidloom.sources.mart import Mart, Snapshot, rebalance_for_write
from bidloom.sources.scratch import materialize, materialize_counted
from bidloom.tables import DOMAIN_PERFORMANCE, DOMAIN_REGISTRY, DOMAIN_SOURCE, Table

# Registry rows added by onboarding so far.
ONBOARDED_DOMAINS = Table("onboarded_domains", DOMAIN_REGISTRY.fields)
MAX_ID = 2**63 - 1


def extended_registry(snapshot: Snapshot, registry: DataFrame) -> DataFrame:
    """Union the externally maintained registry with the onboarded domains missing from it."""
    if not snapshot.has(ONBOARDED_DOMAINS):
        return registry
    return registry.unionByName(
        filter_unregistered(snapshot.read(ONBOARDED_DOMAINS), registry)
    )


def onboard_domains(
    mart: Mart,
    source: DataFrame,
    facts: Facts,
    run_time: datetime,
    corrections: Corrections = Corrections(),
) -> RowChanges:
    """Register all unregistered source domains and append their full history to the reporting table.

    The extended registry and the new rows are committed atomically, so a failure between the two writes publishes
    neither, and a rerun after success is a no-op. Other domains' fact rows are filtered out before aggregation.
    """
    txn = mart.begin()
    registry = extended_registry(txn, facts.registry)
    new_domains, count = materialize_counted(
        filter_unregistered(source.select("domain_name").distinct(), registry), "names"
    )
    if not count:
        return RowChanges()
    entries = _add_row_numbers(new_domains).join(
        _add_row_numbers(_unused_ids(registry, count)), "number"
    )
    literal_exprs = [
        "string(NULL) AS app_name",
        f"'{DOMAIN_SOURCE.name}' AS source_table",
    ]
    entries = materialize(
        entries.selectExpr("domain_name", "id", *literal_exprs), "entries"
    )
    txn.append(ONBOARDED_DOMAINS, entries)
    txn.overwrite(DOMAIN_REGISTRY, registry.unionByName(entries))

    cpr, bids = (
        filter_registered(fact.where(not_null("report_day")), entries)
        for fact in (facts.cpr, facts.bids)
    )
    sums = compute_report_sums(Facts(cpr, bids, entries, facts.devices), corrections)
    rows_written = txn.append(
        DOMAIN_PERFORMANCE,
        finalize_report(rebalance_for_write(DOMAIN_PERFORMANCE, sums), run_time),
    )
    txn.commit()
    return RowChanges(inserted=rows_written)


def _unused_ids(registry: DataFrame, count: int) -> DataFrame:
    """Return at least ``count`` unused ids after the current maximum, or fill gaps from 1 if that would overflow."""
    max_used_id, used_count = registry.agg(
        F.coalesce(F.max("id"), F.lit(0)), F.count("id")
    ).first()
    if max_used_id + count < MAX_ID:
        return registry.sparkSession.range(max_used_id + 1, max_used_id + 1 + count)
    return lookup_join(
        registry.sparkSession.range(1, 1 + count + used_count),
        registry.select("id").distinct(),
        "id",
        "anti",
    )


def _add_row_numbers(df: DataFrame) -> DataFrame:
    window = DistributedWindow([], df.columns)
    return window.apply(window.split(df), number=window.row_number()).select(
        *df.columns, "number"
    )
