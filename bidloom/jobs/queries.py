"""Dry runs: each query runs a job on an input location, writes to a new scratch mart and returns the output."""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.jobs import intake, performance, upkeep
from bidloom.jobs.dimension import (
    BLOCKING_KEYS,
    DIMENSION_CONFLICTS,
    AmbiguousMerge,
    import_dimension,
    refresh_dimension,
)
from bidloom.plans.intake import EXPORT_FIELDS, OK
from bidloom.plans.performance import Corrections, Facts
from bidloom.plans.upkeep import KEPT
from bidloom.schedule import REPORT_DAY, RUN_TIME
from bidloom.sources.inputs import read_table, read_tables
from bidloom.sources.mart import Mart
from bidloom.tables import (
    BID_DAILY,
    BID_EXPORT_LINES,
    CPR_DAILY,
    DIMENSION_KEYS,
    DOMAIN_DIM,
    DOMAIN_PERFORMANCE,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE,
    DOMAIN_SOURCE_EDITS,
    METACATEGORY_DIM,
    PERFORMANCE_INPUTS,
)

CLASSIFICATION = (DOMAIN_SOURCE, METACATEGORY_DIM)


def create_scratch_mart(spark: SparkSession, location: str) -> Mart:
    """Create a scratch mart seeded with the dimension stored at ``location``."""
    mart = Mart.in_scratch(spark)
    import_dimension(mart, location)
    return mart


def refresh_domain_dim(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the dimension after the daily upsert of the source's domains and categories."""
    mart = create_scratch_mart(spark, location)
    refresh_dimension(mart, *read_tables(spark, location, *CLASSIFICATION), run_time)
    return mart.read(DOMAIN_DIM)


def refresh_domain_dim_null_safe(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the dimension after an upsert that also applies changes to and from null."""
    mart = create_scratch_mart(spark, location)
    refresh_dimension(
        mart,
        *read_tables(spark, location, *CLASSIFICATION),
        run_time,
        null_safe_changes=True
    )
    return mart.read(DOMAIN_DIM)


def refresh_domain_dim_strict(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the keys that abort a strict upsert. The result is empty if and only if the upsert committed."""
    mart = create_scratch_mart(spark, location)
    with suppress(AmbiguousMerge):
        refresh_dimension(
            mart, *read_tables(spark, location, *CLASSIFICATION), run_time, strict=True
        )
    return mart.read(BLOCKING_KEYS)


def domain_dim_conflicts(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the conflicting rows skipped by the daily upsert, which need to be fixed in the source."""
    mart = create_scratch_mart(spark, location)
    refresh_dimension(mart, *read_tables(spark, location, *CLASSIFICATION), run_time)
    return mart.read(DIMENSION_CONFLICTS)


def domain_dim_first_load(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the dimension created by the daily upsert on its initial load."""
    mart = Mart.in_scratch(spark)
    refresh_dimension(mart, *read_tables(spark, location, *CLASSIFICATION), run_time)
    return mart.read(DOMAIN_DIM)


def prune_retired_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return every dimension row with its pruning outcome: kept, or the reason it was archived."""
    mart = create_scratch_mart(spark, location)
    upkeep.prune_dimension(mart, read_table(spark, location, DOMAIN_SOURCE))
    retained_rows = mart.read(DOMAIN_DIM).withColumn("outcome", F.lit(KEPT))
    return retained_rows.unionByName(mart.read(upkeep.DIMENSION_ARCHIVE))


def compact_domain_dim(spark: SparkSession, location: str) -> DataFrame:
    """Return the dimension deduplicated by key, with the number of rows merged for each key."""
    mart = create_scratch_mart(spark, location)
    upkeep.compact_dimension(mart)
    with_counts = mart.read(DOMAIN_DIM).join(
        mart.read(upkeep.MERGED_KEYS), list(DIMENSION_KEYS), "left"
    )
    return with_counts.fillna({"merged_rows": 1})


def assign_domain_uids(spark: SparkSession, location: str) -> DataFrame:
    """Return each domain's single surrogate key after repair, along with its previous state."""
    mart = create_scratch_mart(spark, location)
    upkeep.repair_uids(mart, read_table(spark, location, DOMAIN_SOURCE))
    return mart.read(upkeep.DOMAIN_UIDS)


def domain_taxonomy_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the validity periods of each domain's taxonomy path."""
    mart = Mart.in_scratch(spark)
    upkeep.rebuild_taxonomy_history(
        mart, read_table(spark, location, DOMAIN_SOURCE_EDITS)
    )
    return mart.read(upkeep.TAXONOMY_HISTORY)


def load_domain_performance(
    spark: SparkSession,
    location: str,
    report_day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
    corrections: Corrections = Corrections(),
) -> DataFrame:
    """Return the rows that the daily load appends to the reporting table."""
    mart = Mart.in_scratch(spark)
    facts = Facts(*read_tables(spark, location, *PERFORMANCE_INPUTS))
    performance.append_day(mart, facts, report_day, run_time, corrections=corrections)
    return mart.read(DOMAIN_PERFORMANCE)


def domain_performance_corrected(
    spark: SparkSession,
    location: str,
    report_day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the daily load with null-safe join keys and without double counting from registry join fan-out."""
    corrections = Corrections(count_once=True, null_safe_keys=True)
    return load_domain_performance(spark, location, report_day, run_time, corrections)


def backfill_days(
    spark: SparkSession,
    location: str,
    first_day: date = date(2025, 3, 17),
    last_day: date = date(2025, 4, 13),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the reporting table after backfilling a date range in one restartable job."""
    mart = Mart.in_scratch(spark)
    facts = Facts(*read_tables(spark, location, *PERFORMANCE_INPUTS))
    performance.backfill(mart, facts, first_day, last_day, run_time)
    return mart.read(DOMAIN_PERFORMANCE)


def domain_performance_additive(spark: SparkSession, location: str) -> DataFrame:
    """Combine both fact tables at a common grain without double counting, keeping groups found in only one."""
    mart = Mart.in_scratch(spark)
    performance.rebuild_additive_fact(
        mart, *read_tables(spark, location, CPR_DAILY, BID_DAILY, DOMAIN_REGISTRY)
    )
    return mart.read(performance.ADDITIVE_PERFORMANCE)


def ingest_bid_export(spark: SparkSession, location: str) -> DataFrame:
    """Return every export line with its status and, if it was loaded, its typed values."""
    mart = Mart.in_scratch(spark)
    intake.ingest_export(mart, read_table(spark, location, BID_EXPORT_LINES))
    valid_lines = mart.read(intake.EXPORTED_BIDS).withColumn("status", F.lit(OK))
    lines = valid_lines.unionByName(
        mart.read(intake.EXPORT_QUARANTINE), allowMissingColumns=True
    )
    return lines.select("line_id", "status", *(field.name for field in EXPORT_FIELDS))


def quarantine_bid_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the invalid bid rows with the validation rules they violate."""
    mart = Mart.in_scratch(spark)
    intake.quarantine_bids(mart, read_table(spark, location, BID_DAILY))
    return mart.read(intake.BID_QUARANTINE)
