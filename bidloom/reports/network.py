"""Graph and similarity reports for domains and publishers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import total, total_or_zero
from bidloom.functions.predicates import not_null
from bidloom.operators.graph import connected_components, page_rank
from bidloom.operators.joins import lookup_join
from bidloom.operators.similarity import find_similar_sets
from bidloom.plans.registry import get_registered_domains
from bidloom.sources.scratch import materialize


def find_similar_publishers(
    bids: DataFrame, threshold: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return all account pairs whose domain sets meet the Jaccard ``threshold`` and ``min_shared`` overlap."""
    publisher_domains = (
        bids.select("publisher_account_id", "domain_name").dropna().distinct()
    )
    pairs = find_similar_sets(
        publisher_domains.toDF("set_id", "item"), threshold, min_shared
    )
    return pairs.toDF("publisher_a", "publisher_b", "shared_domains", "similarity")


def build_identity_groups(registry: DataFrame, cpr: DataFrame) -> DataFrame:
    """Map each registered domain to its property, with the property's domain count and total revenue.

    A property is a connected component of domains linked by shared IDs. It is named after its
    lexicographically smallest domain.
    """
    registrations = registry.select("id", "domain_name").dropna()
    # Link each ID's domains to its minimum domain name, which connects them without generating all pairs.
    representatives = registrations.groupBy("id").agg(F.min("domain_name").alias("dst"))
    edges = lookup_join(registrations, representatives, "id").select(
        F.col("domain_name").alias("src"), "dst"
    )
    components = connected_components(edges).toDF("domain_name", "component")
    revenue = cpr.groupBy("domain_name").agg(total("publisher_revenue_usd"))
    members = materialize(
        get_registered_domains(registry)
        .join(revenue, "domain_name", "left")
        .join(components, "domain_name", "left")
        .withColumn("component", F.coalesce("component", "domain_name")),
        "members",
    )
    properties = members.groupBy("component").agg(
        F.min("domain_name").alias("property_name"),
        F.count("*").alias("property_domains"),
        total_or_zero("property_revenue_usd", "publisher_revenue_usd"),
    )
    return lookup_join(members, properties, "component").drop(
        "component", "publisher_revenue_usd"
    )


def compute_supply_rank(bids: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute PageRank on the spend-weighted domain-publisher graph, using only edges with positive spend."""
    edges = (
        bids.where(not_null("domain_name", "publisher_account_id"))
        .groupBy("domain_name", "publisher_account_id")
        .agg(F.sum("bid_spend_usd").alias("weight"))
        .where("weight > 0")
        .select(
            _build_node_id("domain", "domain_name"),
            _build_node_id("publisher", "publisher_account_id"),
            "weight",
        )
    )
    node_id_parts = F.split("node", ":", 2)
    scores = page_rank(edges.toDF("src", "dst", "weight"), iterations)
    return scores.select(
        node_id_parts[0].alias("node_type"), node_id_parts[1].alias("node"), "score"
    )


def _build_node_id(node_type: str, key_col: str) -> Column:
    return F.concat(F.lit(f"{node_type}:"), F.col(key_col).cast("string"))
