"""Reports by domain category and content taxonomy tier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.aggregates import first_row, latest_edit, totals, totals_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import kpi, kpi_measures, kpis, safe_divide
from bidloom.functions.times import first_midnight
from bidloom.operators.baskets import count_co_occurrences
from bidloom.operators.joins import lookup_join
from bidloom.plans.dimension import key_categories_by_token, explode_category_tokens
from bidloom.tables import DIMENSION_KEYS, TIERS


def get_category_memberships(source: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the distinct ``(domain_name, metacategory_uid)`` pairs for non-null domains and known categories."""
    category_lookup = key_categories_by_token(categories).select(
        "metacategory_id", F.col("uid").alias("metacategory_uid")
    )
    tokens = explode_category_tokens(source.where(not_null("domain_name")))
    return (
        lookup_join(tokens, category_lookup, "metacategory_id")
        .select("domain_name", "metacategory_uid")
        .distinct()
    )


def build_category_bridge(source: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the bridge table with category names and a ``weight`` that splits each domain's measures evenly."""
    category_names = categories.groupBy(F.col("uid").alias("metacategory_uid")).agg(
        F.min("metacategory_name").alias("metacategory_name")
    )
    # Each window partition has at most one row per known category.
    weight = 1 / F.count("*").over(Window.partitionBy("domain_name"))
    weighted = get_category_memberships(source, categories).withColumn("weight", weight)
    return lookup_join(weighted, category_names, "metacategory_uid").select(
        "domain_name", "metacategory_uid", "metacategory_name", "weight"
    )


def compute_category_performance(cpr: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute daily revenue and click-through rate per category, grouping uncategorized domains under a null id.

    A domain counts in full toward each of its categories, except in ``attributed_revenue_usd``, which splits
    its revenue evenly and therefore sums to the fact table's total.
    """
    measures = ["publisher_revenue_usd", *kpi_measures("click_through_rate")]
    memberships = (
        dimension.where(not_null(*DIMENSION_KEYS)).select(*DIMENSION_KEYS).distinct()
    )
    category_counts = memberships.groupBy("domain_name").agg(
        F.count("*").alias("categories")
    )
    daily_sums = cpr.groupBy("domain_name", "report_day").agg(
        *totals_or_zero(*measures)
    )
    revenue_share = safe_divide(
        "publisher_revenue_usd", F.coalesce("categories", F.lit(1))
    )
    keys = ["metacategory_id", "report_day"]
    return (
        lookup_join(
            daily_sums,
            lookup_join(memberships, category_counts, "domain_name"),
            "domain_name",
            "left",
        )
        .groupBy(*keys)
        .agg(
            F.count("domain_name").alias("domains"),
            F.sum(revenue_share).alias("attributed_revenue_usd"),
            *totals(*measures)
        )
        .select(
            *keys,
            "domains",
            "publisher_revenue_usd",
            "attributed_revenue_usd",
            kpi("click_through_rate")
        )
    )


def compute_category_affinity(
    source: DataFrame, categories: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Compute confidence and lift in both directions for category pairs sharing at least ``min_shared`` domains.

    Only known categories are included, so each domain's basket and the co-occurrence matrix are bounded by the
    size of the category table and do not grow with the source.
    """
    uids = [
        row.uid
        for row in categories.where(not_null("uid")).select("uid").distinct().collect()
    ]
    by_domain = get_category_memberships(source, categories).groupBy("domain_name")
    baskets = by_domain.agg(F.collect_list("metacategory_uid").alias("basket")).select(
        "basket"
    )
    pair_counts = (
        count_co_occurrences(baskets, uids)
        .where(F.col("baskets") >= min_shared)
        .toDF("uid_a", "uid_b", "shared_domains")
    )
    # The matrix diagonal holds each category's domain count, which is the maximum of its row and column.
    count_a, count_b = (
        F.max("shared_domains").over(Window.partitionBy(uid_col))
        for uid_col in ("uid_a", "uid_b")
    )
    domain_count = baskets.select(F.count("*")).scalar()
    with_confidence = pair_counts.withColumns(
        {"confidence": F.col("shared_domains") / count_a, "with_b": count_b}
    )
    lift = F.col("confidence") * domain_count / F.col("with_b")
    return (
        with_confidence.where("uid_a != uid_b").withColumn("lift", lift).drop("with_b")
    )


def compute_taxonomy_rollup(bids: DataFrame, source: DataFrame) -> DataFrame:
    """Roll up bid performance at every taxonomy level, from the grand total (level 0) to tier 4.

    A domain with conflicting source rows uses the first path in sort order, so totals match across levels.
    """
    ratios = ["viewability", "bid_cpm"]
    sum_exprs = totals_or_zero("impressions", "bid_spend_usd", *kpi_measures(*ratios))
    paths = (
        source.groupBy("domain_name")
        .agg(first_row(*TIERS).alias("path"))
        .select("domain_name", "path.*")
    )
    tier_level = (len(TIERS) - F.bit_count(F.grouping_id())).alias("tier_level")
    return (
        bids.groupBy("domain_name")
        .agg(*sum_exprs)
        .join(paths, "domain_name", "left")
        .rollup(*TIERS)
        .agg(tier_level, F.count("domain_name").alias("domains"), *sum_exprs)
        .select(
            "tier_level",
            *TIERS,
            "domains",
            "impressions",
            "bid_spend_usd",
            *kpis(*ratios)
        )
    )


def compute_spend_by_tier_as_of(bids: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute daily impressions and spend by each domain's top tier at the start of the day and its current top tier.

    The as-of join unions daily sums with daily tier changes and forward fills the latest change per domain.
    Each window partition has at most two rows per calendar day, regardless of the number of bids or edits.
    """
    measures = ["impressions", "bid_spend_usd"]
    daily_sums = (
        bids.where(not_null("report_day"))
        .groupBy("domain_name", "report_day")
        .agg(*totals(*measures))
    )
    # Wrap the tier in a struct so that ignorenulls does not skip a change to a null tier.
    tier_changes = (
        edits.where(not_null("domain_name"))
        .groupBy("domain_name", first_midnight("changed_at").alias("report_day"))
        .agg(latest_edit("iab2_tier_1_name").alias("change"))
    )
    window = Window.partitionBy("domain_name").orderBy("report_day", F.isnull("change"))
    tiers = {
        name: F.last("change", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name, frame_end in (
            ("tier_then", Window.currentRow),
            ("tier_now", Window.unboundedFollowing),
        )
    }
    return (
        daily_sums.unionByName(tier_changes, allowMissingColumns=True)
        .withColumns(
            {name: change["iab2_tier_1_name"] for name, change in tiers.items()}
        )
        .where(F.isnull("change"))
        .groupBy("report_day", *tiers)
        .agg(*totals_or_zero(*measures))
    )
