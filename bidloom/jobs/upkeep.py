"""Maintenance jobs that clean up the domain dimension and preserve the history it overwrites."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bidloom.jobs.runs import RowChanges, write_concurrently
from bidloom.plans import upkeep
from bidloom.sources.mart import Mart
from bidloom.tables import (
    DIMENSION_KEYS,
    DOMAIN_DIM,
    TIMESTAMP,
    INTEGER,
    TEXT,
    TIERS,
    Table,
    fields,
)

DIMENSION_ARCHIVE = Table(
    "domain_dim_archive", DOMAIN_DIM.fields + fields(TEXT, "outcome")
)
MERGED_KEYS = Table(
    "domain_dim_merged_keys",
    DOMAIN_DIM.pick(*DIMENSION_KEYS) + fields(INTEGER, "merged_rows"),
)
DOMAIN_UIDS = Table(
    "domain_uids",
    fields(TEXT, "domain_name")
    + fields(INTEGER, "stored_uids")
    + fields(TEXT, "kept_uid", "uid"),
)
UID_SUCCESSORS = Table(
    "domain_uid_successors",
    fields(TEXT, "domain_name", "replaced_uid", "successor_uid"),
)
TAXONOMY_HISTORY = Table(
    "domain_taxonomy_history",
    fields(TEXT, "domain_name")
    + fields(INTEGER, "version")
    + fields(TEXT, *TIERS)
    + fields(TIMESTAMP, "valid_from", "valid_to"),
)


def prune_dimension(mart: Mart, source: DataFrame) -> RowChanges:
    """Move dimension rows to the archive if their domain or category is no longer in the source."""
    txn = mart.begin()
    classified = upkeep.classify_retired_rows(txn.read(DOMAIN_DIM), source)
    is_active = F.col("outcome") == upkeep.KEPT
    write_concurrently(
        mart.spark,
        lambda: txn.overwrite(DOMAIN_DIM, classified.where(is_active)),
        lambda: txn.append(DIMENSION_ARCHIVE, classified.where(~is_active)),
    )
    txn.commit()
    return RowChanges()


def compact_dimension(mart: Mart) -> RowChanges:
    """Deduplicate the dimension by key, drop rows with null keys, and record the keys that had duplicates."""
    txn = mart.begin()
    compacted = upkeep.compacted(txn.read(DOMAIN_DIM))
    write_concurrently(
        mart.spark,
        lambda: txn.overwrite(DOMAIN_DIM, compacted),
        lambda: txn.overwrite(MERGED_KEYS, compacted.where("merged_rows > 1")),
    )
    txn.commit()
    return RowChanges()


def repair_uids(mart: Mart, source: DataFrame) -> RowChanges:
    """Assign a single uid to all rows of each domain, and record the successor of every replaced uid."""
    txn = mart.begin()
    dimension = txn.read(DOMAIN_DIM)
    txn.overwrite(DOMAIN_UIDS, upkeep.build_uid_assignments(dimension, source))
    assignments = txn.read(DOMAIN_UIDS)
    metrics = Observation()
    repaired = upkeep.with_assigned_uids(dimension, assignments)
    write_concurrently(
        mart.spark,
        lambda: txn.overwrite(
            DOMAIN_DIM,
            repaired.observe(metrics, F.count_if("reassigned").alias("rows")),
        ),
        lambda: txn.append(
            UID_SUCCESSORS, upkeep.build_uid_remapping(dimension, assignments)
        ),
    )
    txn.commit()
    return RowChanges(updated=metrics.get["rows"])


def rebuild_taxonomy_history(mart: Mart, edits: DataFrame) -> RowChanges:
    """Rebuild the history table from the full change feed, since a late-arriving edit can renumber later versions."""
    txn = mart.begin()
    rows_written = txn.overwrite(TAXONOMY_HISTORY, upkeep.build_taxonomy_history(edits))
    txn.commit()
    return RowChanges(inserted=rows_written)
