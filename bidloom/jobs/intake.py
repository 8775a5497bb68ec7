"""Jobs that validate bid rows and quarantine the invalid ones."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.predicates import on_days
from bidloom.jobs.runs import RowChanges, write_concurrently
from bidloom.operators.joins import lookup_join
from bidloom.plans.intake import EXPORT_FIELDS, OK, get_violated_rules, parse_export
from bidloom.sources.mart import (
    Mart,
    Snapshot,
    rebalance_for_write,
    get_partition_values,
)
from bidloom.sources.scratch import materialize
from bidloom.tables import BID_DAILY, BID_EXPORT_LINES, TEXT, Table, fields

LINE_KEYS = ["file_name", "line_id"]

EXPORTED_BIDS = Table(
    "bid_export_rows",
    BID_EXPORT_LINES.pick(*LINE_KEYS) + EXPORT_FIELDS,
    partition_by="report_day",
)
EXPORT_QUARANTINE = Table(
    "bid_export_quarantine", BID_EXPORT_LINES.fields + fields(TEXT, "status")
)
LOADED_FILES = Table("bid_export_files", EXPORTED_BIDS.pick("file_name", "report_day"))
CLEAN_BIDS = Table("bid_daily_clean", BID_DAILY.fields, partition_by="report_day")
BID_QUARANTINE = Table(
    "bid_daily_quarantine",
    BID_DAILY.fields + fields(TEXT, "reasons"),
    partition_by="report_day",
)


def ingest_export(mart: Mart, lines: DataFrame) -> RowChanges:
    """Append new export lines: valid ones to the typed table, the rest to the quarantine table.

    Both tables store each line's file name and id, so a file can be redelivered or delivered in parts. A third
    table tracks each file's partitions, so loading a new file does not scan any existing lines.
    """
    txn = mart.begin()
    is_valid = F.col("status") == OK
    parsed = parse_export(_filter_new_lines(lines, txn)).withColumn(
        "raw_line", F.when(~is_valid, F.col("raw_line"))
    )
    parsed = materialize(parsed, "parsed")
    rows_written, *_ = write_concurrently(
        mart.spark,
        lambda: txn.append(
            EXPORTED_BIDS, rebalance_for_write(EXPORTED_BIDS, parsed.where(is_valid))
        ),
        lambda: txn.append(EXPORT_QUARANTINE, parsed.where(~is_valid)),
        lambda: txn.append(
            LOADED_FILES, parsed.select(*LOADED_FILES.columns).distinct()
        ),
    )
    txn.commit()
    return RowChanges(inserted=rows_written)


def quarantine_bids(
    mart: Mart, bids: DataFrame, days: Collection[date] | None = None
) -> RowChanges:
    """Route every bid row for the given days (default: all) to either the clean table or the quarantine table."""
    txn = mart.begin()
    validated = bids.where(on_days(days)).withColumn("reasons", get_violated_rules())
    is_valid = F.col("reasons") == ""
    rows_written, _ = write_concurrently(
        mart.spark,
        lambda: txn.replace(
            CLEAN_BIDS, rebalance_for_write(CLEAN_BIDS, validated.where(is_valid)), days
        ),
        lambda: txn.replace(
            BID_QUARANTINE,
            rebalance_for_write(BID_QUARANTINE, validated.where(~is_valid)),
            days,
        ),
    )
    txn.commit()
    return RowChanges(inserted=rows_written)


def _filter_new_lines(lines: DataFrame, snapshot: Snapshot) -> DataFrame:
    if not snapshot.has(LOADED_FILES):
        return lines
    seen_files = lookup_join(
        snapshot.read(LOADED_FILES),
        lines.select("file_name").distinct(),
        "file_name",
        "left_semi",
    )
    if not (days := get_partition_values(EXPORTED_BIDS, seen_files)):
        return lines
    loaded = (
        snapshot.read(EXPORTED_BIDS, days)
        .select(LINE_KEYS)
        .union(snapshot.read(EXPORT_QUARANTINE).select(LINE_KEYS))
    )
    return lines.join(
        lookup_join(loaded, seen_files.select("file_name"), "file_name", "left_semi"),
        LINE_KEYS,
        "left_anti",
    )
