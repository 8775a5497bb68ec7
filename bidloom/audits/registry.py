"""Audits of the registry and device lookups: join fan-out, dropped rows and missing names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import as_money, or_zero, total_or_zero
from bidloom.functions.text import bare_domain
from bidloom.operators.joins import lookup_join
from bidloom.operators.similarity import find_one_edit_pairs
from bidloom.plans.performance import aggregate_both_facts
from bidloom.plans.registry import (
    filter_unregistered,
    get_registered_domains,
    get_registry_counts,
)
from bidloom.sources.scratch import materialize


def fanout(registry: DataFrame, bids: DataFrame) -> DataFrame:
    """Return domains with multiple distinct registry rows and the bid spend overstated by the join fan-out."""
    fanout_domains = get_registry_counts(registry).where(F.col("registry_rows") > 1)
    extra_copies = F.col("registry_rows") * F.col("identities") - 1
    return (
        fanout_domains.join(_spend_by_domain(bids), "domain_name", "left")
        .withColumn("bid_spend_usd", or_zero("bid_spend_usd"))
        .withColumn("overstated_usd", as_money(F.col("bid_spend_usd") * extra_copies))
    )


def unregistered_traffic(
    cpr: DataFrame, bids: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return row counts, spend and revenue per unregistered domain, with any registry match after normalization."""
    measures = ("bid_spend_usd", "publisher_revenue_usd")
    unregistered = filter_unregistered(
        aggregate_both_facts(cpr, bids, ["domain_name"], measures), registry
    )
    registered = (
        get_registered_domains(registry)
        .toDF("bare")
        .withColumn("suggested_domain", F.col("bare"))
    )
    suggestions = lookup_join(
        unregistered.withColumn("bare", bare_domain("domain_name")),
        registered,
        "bare",
        "left",
    )
    return suggestions.select(
        "domain_name",
        "bid_rows",
        "cpr_rows",
        *map(or_zero, measures),
        "suggested_domain"
    )


def find_similar_domains(bids: DataFrame, registry: DataFrame) -> DataFrame:
    """Pair each unregistered bid domain and its spend with every registered domain at edit distance 1."""
    unregistered = materialize(
        filter_unregistered(_spend_by_domain(bids), registry), "suspects"
    )
    registered = get_registered_domains(registry).toDF("registered_domain")
    pairs = find_one_edit_pairs(
        unregistered, "domain_name", registered, "registered_domain"
    )
    return pairs.select("domain_name", "registered_domain", "bid_spend_usd")


def device_mapping_status(
    cpr: DataFrame, bids: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return each device id in the fact tables with its traffic and status: unknown, ambiguous, unnamed or ok."""
    traffic = aggregate_both_facts(cpr, bids, ["device_type_id"], ["bid_spend_usd"])
    name_counts = (
        devices.select(F.col("id").alias("device_type_id"), "type_name")
        .distinct()
        .groupBy("device_type_id")
        .agg(F.count("*").alias("names"), F.count("type_name").alias("real_names"))
    )
    status = (
        F.when(F.isnull("names"), "unknown")
        .when(F.col("names") > 1, "ambiguous")
        .when(F.col("real_names") == 0, "unnamed")
        .otherwise("ok")
    )
    return lookup_join(traffic, name_counts, "device_type_id", "left").select(
        "device_type_id",
        or_zero("names"),
        status.alias("status"),
        "bid_rows",
        "cpr_rows",
        or_zero("bid_spend_usd"),
    )


def _spend_by_domain(bids: DataFrame) -> DataFrame:
    return bids.groupBy("domain_name").agg(total_or_zero("bid_spend_usd"))
