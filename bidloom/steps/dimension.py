"""The steps of the dimension refresh, in execution order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.ids import domain_uuid
from bidloom.functions.text import split_list, strip_white_space
from bidloom.operators.joins import lookup_join
from bidloom.operators.merge import ACTION_COLUMN, INSERTED, UNCHANGED, UPDATED, Merge
from bidloom.plans import dimension
from bidloom.schedule import RUN_TIME
from bidloom.sources.inputs import read_table, read_tables
from bidloom.sources.mart import Mart
from bidloom.tables import (
    DIMENSION_INPUTS,
    DIMENSION_KEYS,
    DOMAIN_DIM,
    DOMAIN_SOURCE,
    METACATEGORY_DIM,
    AUDIT_COLUMNS,
    TEXT,
    TIERS,
    Table,
    fields,
)

MERGE_TRACE = Table(
    "domain_dim_merge_trace", DOMAIN_DIM.fields + fields(TEXT, ACTION_COLUMN)
)


def ifnull_default(spark: SparkSession, location: str) -> DataFrame:
    """Return each source row's category list, replacing null with an empty string."""
    category_list = F.ifnull("metacategory", F.lit("")).alias("metacategory")
    return read_table(spark, location, DOMAIN_SOURCE).select(
        "domain_name", category_list
    )


def split_string(spark: SparkSession, location: str) -> DataFrame:
    """Split each category list into untrimmed items with their 0-based positions."""
    items = F.posexplode(split_list("metacategory")).alias("position", "item")
    return read_table(spark, location, DOMAIN_SOURCE).select("domain_name", items)


def trim_string(spark: SparkSession, location: str) -> DataFrame:
    """Return each list item with its whitespace-trimmed token."""
    return split_string(spark, location).select(
        "domain_name", "item", strip_white_space("item").alias("token")
    )


def explode_delimited(spark: SparkSession, location: str) -> DataFrame:
    """Explode each source row into one row per token, preserving rows with an empty list."""
    return dimension.explode_category_tokens(read_table(spark, location, DOMAIN_SOURCE))


def category_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Build merge candidates by joining tokens to category attributes, which are null for unknown categories."""
    return dimension.build_candidates(
        *read_tables(spark, location, DOMAIN_SOURCE, METACATEGORY_DIM)
    )


def merge_match(spark: SparkSession, location: str) -> DataFrame:
    """Return each candidate's key and whether it already exists in the dimension."""
    merge = _build_merge(spark, location)
    target_keys = merge.target.select(
        *DIMENSION_KEYS, F.lit(True).alias("matched")
    ).distinct()
    source_keys = merge.look_up(merge.source).select(*DIMENSION_KEYS)
    return lookup_join(source_keys, target_keys, DIMENSION_KEYS, "left").fillna(False)


def change_predicate(spark: SparkSession, location: str) -> DataFrame:
    """Return each target row's key and whether any candidate differs in an attribute that is non-null in both."""
    changed = (F.col(ACTION_COLUMN) != UNCHANGED).alias("changed")
    return _build_merge(spark, location).stored_rows().select(*DIMENSION_KEYS, changed)


def merge_update_changed(spark: SparkSession, location: str) -> DataFrame:
    """Return the target rows that the refresh updates, with their new values."""
    return (
        _build_next_dimension(spark, location)
        .where(F.col(ACTION_COLUMN) == UPDATED)
        .drop(ACTION_COLUMN)
    )


def filter_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Return the key and uid of target rows with a non-null uid to reuse."""
    return (
        read_table(spark, location, DOMAIN_DIM)
        .where(F.isnotnull("uid"))
        .select(*DIMENSION_KEYS, "uid")
    )


def existing_uid_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Join each source domain to its existing uids, or null if it has none."""
    existing_uids = dimension.get_stored_uids(read_table(spark, location, DOMAIN_DIM))
    return lookup_join(
        _read_source_domains(spark, location), existing_uids, "domain_name", "left"
    )


def generate_uuid(spark: SparkSession, location: str) -> DataFrame:
    """Generate a name-based uid (the default) and a random uid for each source row."""
    uids = [
        domain_uuid("domain_name").alias("name_based_uid"),
        F.uuid().alias("random_uid"),
    ]
    return read_table(spark, location, DOMAIN_SOURCE).select("domain_name", *uids)


def assign_surrogate_key(spark: SparkSession, location: str) -> DataFrame:
    """Assign each source domain its existing uids, or a new uid if it has none."""
    return dimension.with_uids(
        _read_source_domains(spark, location), read_table(spark, location, DOMAIN_DIM)
    )


def merge_insert_new(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows that the refresh inserts."""
    return dimension.build_insert_rows(_build_merge(spark, location), RUN_TIME).select(
        *DOMAIN_DIM.columns
    )


def audit_stamps(spark: SparkSession, location: str) -> DataFrame:
    """Return the audit timestamps of upserted rows. Inserts set both; updates set only ``last_modified_at``."""
    upserted = _build_next_dimension(spark, location).where(
        F.col(ACTION_COLUMN).isin(INSERTED, UPDATED)
    )
    return upserted.select(*DIMENSION_KEYS, ACTION_COLUMN, *AUDIT_COLUMNS)


def statement_timestamp(spark: SparkSession, location: str) -> DataFrame:
    """Return each target row's key and the days since its last change, as of a single ``checked_at`` timestamp."""
    now = F.current_timestamp()
    age = F.timestamp_diff("DAY", "last_modified_at", now).alias("days_unchanged")
    return read_table(spark, location, DOMAIN_DIM).select(
        *DIMENSION_KEYS, now.alias("checked_at"), age
    )


def coalesce_first(spark: SparkSession, location: str) -> DataFrame:
    """Return the most specific non-null taxonomy tier for each source row."""
    narrowest_tier = F.coalesce(*reversed(TIERS)).alias("narrowest_tier")
    return read_table(spark, location, DOMAIN_SOURCE).select(
        "domain_name", narrowest_tier
    )


def merge_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Publish the full refreshed dimension, with each row's merge action, to a scratch mart and read it back."""
    txn = Mart.in_scratch(spark).begin()
    txn.overwrite(MERGE_TRACE, _build_next_dimension(spark, location))
    txn.commit()
    return txn.mart.read(MERGE_TRACE)


def _read_source_domains(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, DOMAIN_SOURCE).select("domain_name").distinct()


def _build_merge(spark: SparkSession, location: str) -> Merge:
    source, categories, target = read_tables(spark, location, *DIMENSION_INPUTS)
    return dimension.build_dimension_merge(
        dimension.explode_category_tokens(source), categories, target
    )


def _build_next_dimension(spark: SparkSession, location: str) -> DataFrame:
    return dimension.build_next_dimension(_build_merge(spark, location), RUN_TIME)
