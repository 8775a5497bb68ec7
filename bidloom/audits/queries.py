"""Audit entry points that read their tables from an input location."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bidloom.audits import classification, reconciliation, registry
from bidloom.audits.profile import column_profile
from bidloom.sources.inputs import check_tables, read_table, read_tables
from bidloom.tables import (
    BID_DAILY,
    CPR_DAILY,
    DEVICE_TYPE_DIM,
    DIMENSION_INPUTS,
    DOMAIN_DIM,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE,
    METACATEGORY_DIM,
    PERFORMANCE_INPUTS,
)


def validate_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Validate the schemas of the seven job inputs, then profile every column."""
    tables = DIMENSION_INPUTS + PERFORMANCE_INPUTS
    check_tables(spark, location, *tables)
    profiles = [
        column_profile(table, read_table(spark, location, table)) for table in tables
    ]
    return reduce(DataFrame.unionByName, profiles)


def domain_dim_change_preview(spark: SparkSession, location: str) -> DataFrame:
    """List attributes that differ between the source and the dimension, and whether a refresh would detect them."""
    return classification.preview_dimension_changes(
        *read_tables(spark, location, *DIMENSION_INPUTS)
    )


def unknown_category_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Find tokens that match no category, with their usage counts and the likely intended category."""
    return classification.find_unknown_category_ids(
        *read_tables(spark, location, DOMAIN_SOURCE, METACATEGORY_DIM)
    )


def classification_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Break down the daily revenue of registered domains by their classification status in the dimension."""
    return classification.dimension_coverage(
        *read_tables(spark, location, CPR_DAILY, DOMAIN_REGISTRY, DOMAIN_DIM)
    )


def registry_fanout_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find domains with multiple registry rows and measure how much the join fan-out inflates reported spend."""
    return registry.fanout(*read_tables(spark, location, DOMAIN_REGISTRY, BID_DAILY))


def unregistered_domain_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Return the spend and revenue that reporting drops for unregistered domains, with suggested registry matches."""
    return registry.unregistered_traffic(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY, DOMAIN_REGISTRY)
    )


def lookalike_domains(spark: SparkSession, location: str) -> DataFrame:
    """Find unregistered bid domains at edit distance 1 from a registered domain (possible typos or spoofing)."""
    return registry.find_similar_domains(
        *read_tables(spark, location, BID_DAILY, DOMAIN_REGISTRY)
    )


def device_decode_audit(spark: SparkSession, location: str) -> DataFrame:
    """Flag device ids in the fact tables that map to no name or to multiple names."""
    return registry.device_mapping_status(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY, DEVICE_TYPE_DIM)
    )


def fact_alignment_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count matched and unmatched groups between the two fact tables per day, with their spend and revenue."""
    return reconciliation.alignment(*read_tables(spark, location, CPR_DAILY, BID_DAILY))


def revenue_waterfall(spark: SparkSession, location: str) -> DataFrame:
    """Trace daily publisher revenue from the raw fact table to the reporting table."""
    return reconciliation.revenue_waterfall(
        *read_tables(spark, location, *PERFORMANCE_INPUTS)
    )


def spend_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile spend between the two fact tables per publisher and day, with a 5% tolerance."""
    return reconciliation.spend_reconciliation(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY)
    )


def late_arrival_profile(spark: SparkSession, location: str) -> DataFrame:
    """Measure each report day's completeness as of each daily run, to help schedule reloads."""
    return reconciliation.late_arrivals(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY)
    )


def redelivery_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count redelivered rows and sum the double-counted spend per fact table and day."""
    return reconciliation.duplicate_deliveries(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY)
    )


def publisher_delivery_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find date ranges with bids but no delivery rows, per publisher and domain, so the data can be re-requested."""
    return reconciliation.delivery_gaps(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY)
    )
