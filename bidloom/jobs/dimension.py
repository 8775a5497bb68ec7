"""Daily refresh of the domain dimension."""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bidloom.functions.times import as_utc, instant_literal
from bidloom.jobs.runs import RowChanges, write_concurrently
from bidloom.operators.merge import ACTION_COLUMN, INSERTED, UPDATED, Merge
from bidloom.plans.dimension import (
    find_conflicting_keys,
    explode_category_tokens,
    build_dimension_merge,
    apply_source_edits,
    build_insert_rows,
    build_next_dimension,
)
from bidloom.sources.inputs import parquet_path, read_table
from bidloom.sources.mart import Draft, Mart, Snapshot
from bidloom.sources.scratch import materialize_counted
from bidloom.tables import (
    DIMENSION_ATTRIBUTES,
    DIMENSION_KEYS,
    DOMAIN_DIM,
    TIMESTAMP,
    INTEGER,
    Table,
    fields,
)

log = logging.getLogger(__name__)

RUN_MARKER_PREFIX = "refresh/"

# Conflicting source rows for the same target row, recorded per run for manual resolution in the source.
DIMENSION_CONFLICTS = Table(
    "domain_dim_conflicts",
    DOMAIN_DIM.pick(*DIMENSION_KEYS, *DIMENSION_ATTRIBUTES)
    + fields(TIMESTAMP, "run_time"),
)

# Keys that caused the latest strict refresh to abort; empty if it succeeded.
BLOCKING_KEYS = Table(
    "domain_dim_blocking_keys",
    DOMAIN_DIM.pick(*DIMENSION_KEYS) + fields(INTEGER, "blocking_rows", "candidates"),
)


class AmbiguousMerge(ValueError):
    """Raised by a strict refresh when multiple source rows would update the same target row."""


def import_dimension(mart: Mart, location: str) -> None:
    """Initialize a mart from an external dimension. Its files are read in place and never modified."""
    txn = mart.begin()
    if path := parquet_path(location, DOMAIN_DIM):
        txn.adopt(DOMAIN_DIM, path)
    else:
        txn.overwrite(DOMAIN_DIM, read_table(mart.spark, location, DOMAIN_DIM))
    txn.commit()


def refresh_dimension(
    mart: Mart,
    source: DataFrame,
    categories: DataFrame,
    run_time: datetime,
    *,
    run_id: str | None = None,
    null_safe_changes: bool = False,
    strict: bool = False,
    new_uid: Column | None = None,
) -> RowChanges:
    """Upsert the source's domains and categories into the mart's dimension, creating it if needed.

    Runs are idempotent per ``run_id``, which defaults to the UTC date of ``run_time``; pass a different id to
    refresh twice in one day. A run older than an already committed run is also a no-op, since it would restore
    stale values.

    ``null_safe_changes`` also detects changes to or from null. A target row with conflicting source rows is left
    unchanged, and those source rows are written to ``domain_dim_conflicts``. With ``strict``, the run instead
    aborts if multiple source rows would update the same target row: the dimension is unchanged, the keys are
    written to ``domain_dim_blocking_keys`` and :class:`AmbiguousMerge` is raised.

    ``new_uid`` overrides the name-based id of new domains; ``F.uuid()`` gives each of their rows a random id.
    """
    txn = mart.begin()
    if not _is_due(txn, run_time, run_id):
        return RowChanges()
    tokens = explode_category_tokens(source)
    target = txn.read(DOMAIN_DIM)
    if txn.has(DOMAIN_DIM):
        tokens, token_count = materialize_counted(tokens, "tokens")
        merge = build_dimension_merge(
            tokens, categories, target, null_safe_changes
        ).narrowed(token_count)
    else:
        merge = build_dimension_merge(tokens, categories, target, null_safe_changes)
    if strict and (
        conflict_count := txn.overwrite(BLOCKING_KEYS, find_conflicting_keys(merge))
    ):
        txn.commit()
        raise AmbiguousMerge(
            f"{conflict_count} keys have several changing source rows; see {BLOCKING_KEYS.name}"
        )
    if txn.has(DOMAIN_DIM):
        changes = _upsert(txn, merge, run_time, new_uid)
    else:
        changes = RowChanges(
            inserted=txn.append(DOMAIN_DIM, build_insert_rows(merge, run_time, new_uid))
        )
    txn.marks[_run_marker_key(run_time, run_id)] = as_utc(run_time).isoformat()
    txn.commit()
    return changes


def catch_up_dimension(
    mart: Mart,
    source: DataFrame,
    edits: DataFrame,
    categories: DataFrame,
    source_snapshot_time: datetime,
    run_times: Iterable[datetime],
) -> RowChanges:
    """Run the scheduled daily refreshes in order, each against the source as of its run time.

    Each run commits before the next reads its result, and a restart resumes after the last committed run.
    """
    snapshot, results = mart.snapshot(), []
    for run_time in sorted(time for time in run_times if _is_due(snapshot, time)):
        current_source = apply_source_edits(
            source, edits, source_snapshot_time, run_time
        )
        results.append(refresh_dimension(mart, current_source, categories, run_time))
    return RowChanges(
        sum(result.inserted for result in results),
        sum(result.updated for result in results),
    )


def _run_marker_key(run_time: datetime, run_id: str | None = None) -> str:
    return f"{RUN_MARKER_PREFIX}{run_id or as_utc(run_time).date()}"


def _is_due(snapshot: Snapshot, run_time: datetime, run_id: str | None = None) -> bool:
    run_key = _run_marker_key(run_time, run_id)
    for key, time in snapshot.marks.items():
        if (
            key == run_key
            or key.startswith(RUN_MARKER_PREFIX)
            and datetime.fromisoformat(time) > as_utc(run_time)
        ):
            log.warning(
                "%s was committed by the run of %s; %s has nothing to do",
                key,
                time,
                run_key,
            )
            return False
    return True


def _upsert(
    txn: Draft, merge: Merge, run_time: datetime, new_uid: Column | None
) -> RowChanges:
    action_counts = Observation()
    counters = [
        F.count_if(F.col(ACTION_COLUMN) == action).alias(action)
        for action in (INSERTED, UPDATED)
    ]
    merged = build_next_dimension(merge, run_time, new_uid).observe(
        action_counts, *counters
    )
    write_concurrently(
        txn.mart.spark,
        lambda: txn.overwrite(DOMAIN_DIM, merged),
        lambda: txn.append(
            DIMENSION_CONFLICTS,
            merge.conflicts().withColumn("run_time", instant_literal(run_time)),
        ),
    )
    return RowChanges(action_counts.get[INSERTED], action_counts.get[UPDATED])
