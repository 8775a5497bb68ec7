"""Audits of the classification source against the category table and the stored dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import total, total_or_zero
from bidloom.functions.predicates import not_null
from bidloom.operators.joins import lookup_join
from bidloom.plans.dimension import (
    build_candidates,
    key_categories_by_token,
    explode_category_tokens,
)
from bidloom.plans.registry import filter_registered
from bidloom.sources.scratch import materialize
from bidloom.tables import DIMENSION_ATTRIBUTES, DIMENSION_KEYS


def preview_dimension_changes(
    source: DataFrame, categories: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return each distinct pair of differing stored and source values, per key and attribute.

    ``detected`` is true if a default refresh would detect the change, which requires both values to be non-null.
    Most keys have identical attributes in all their rows and are filtered out first. The remaining values are
    deduplicated before the join, so its output is only slightly larger than the final result.
    """
    candidates = build_candidates(source, categories)
    attributes = F.struct(*DIMENSION_ATTRIBUTES)
    differing_keys = (
        candidates.unionByName(dimension.select(*candidates.columns))
        .groupBy(*DIMENSION_KEYS)
        .agg((F.min(attributes) != F.max(attributes)).alias("varies"))
        .where("varies")
    )
    differing_keys = materialize(differing_keys, "keys")
    stored = _unpivot_attributes(dimension, differing_keys, "stored_value")
    proposed = _unpivot_attributes(candidates, differing_keys, "source_value")
    return (
        lookup_join(stored, proposed, [*DIMENSION_KEYS, "attribute"])
        .where(~F.equal_null("stored_value", "source_value"))
        .withColumn("detected", not_null("stored_value", "source_value"))
    )


def find_unknown_category_ids(source: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the non-empty tokens that match no category, with their occurrence and domain counts.

    ``likely_uid`` is set when the token is a known id written with leading zeros or a trailing ``.0``.
    """
    known_categories = (
        key_categories_by_token(categories).select("metacategory_id", "uid").distinct()
    )
    tokens = explode_category_tokens(source).where(F.col("metacategory_id") != "")
    unknown_counts = (
        lookup_join(tokens, known_categories, "metacategory_id", "left_anti")
        .groupBy(F.col("metacategory_id").alias("token"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("domain_name").alias("domains"),
        )
    )
    parsed_uid = F.regexp_extract("token", r"\A([0-9]++)(?:\.0)?\z", 1).try_cast("long")
    uids = known_categories.select("uid", F.col("uid").alias("likely_uid"))
    return lookup_join(
        unknown_counts.withColumn("uid", parsed_uid), uids, "uid", "left"
    ).drop("uid")


def dimension_coverage(
    cpr: DataFrame, registry: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Aggregate registered domain counts and revenue by day and dimension coverage status.

    The registry and the dimension are maintained separately, so a reported domain may be ``missing`` from the
    dimension. Otherwise it is ``no_category`` (no category name), ``no_tier`` (no tier 1 name) or ``classified``.
    """
    status = F.when(F.count("metacategory_name") == 0, "no_category").when(
        F.count("iab2_tier_1_name") == 0, "no_tier"
    )
    domain_coverage = dimension.groupBy("domain_name").agg(
        status.otherwise("classified").alias("coverage")
    )
    daily = filter_registered(
        cpr.groupBy("domain_name", "report_day").agg(total("publisher_revenue_usd")),
        registry,
    )
    return (
        lookup_join(daily, domain_coverage, "domain_name", "left")
        .fillna({"coverage": "missing"})
        .groupBy("report_day", "coverage")
        .agg(F.count("*").alias("domains"), total_or_zero("publisher_revenue_usd"))
    )


def _unpivot_attributes(df: DataFrame, keys: DataFrame, value_column: str) -> DataFrame:
    matched = lookup_join(df, keys, DIMENSION_KEYS, "left_semi")
    return matched.unpivot(
        list(DIMENSION_KEYS), list(DIMENSION_ATTRIBUTES), "attribute", value_column
    ).distinct()
