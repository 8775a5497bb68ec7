"""Domain-level performance and comparison reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import totals, totals_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import KPIS, kpi, kpi_measures, kpis, safe_divide
from bidloom.operators.joins import lookup_join
from bidloom.operators.windows import DistributedWindow
from bidloom.plans.dimension import get_top_tiers
from bidloom.plans.performance import compute_additive_performance
from bidloom.plans.registry import decode_devices, filter_registered
from bidloom.sources.scratch import materialize


def compute_daily_kpis(
    cpr: DataFrame, bids: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute all nine KPIs and four headline totals per registered domain and day."""
    keys = ["domain_name", "report_day"]
    measures = [
        "impressions",
        "market_impressions",
        "bid_spend_usd",
        "publisher_revenue_usd",
    ]
    return compute_additive_performance(cpr, bids, registry, keys).select(
        *keys, *measures, *KPIS
    )


def compute_device_win_rates(
    bids: DataFrame, registry: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute exchange and publisher win rates and bid CPM per registered domain, day and device type."""
    keys = ["domain_name", "report_day", "device_type"]
    kpi_names = ["exchange_win_rate", "publisher_win_rate", "bid_cpm"]
    device_totals = (
        decode_devices(bids, devices)
        .groupBy(*keys)
        .agg(*totals(*kpi_measures(*kpi_names)))
    )
    return filter_registered(device_totals, registry).select(*keys, *kpis(*kpi_names))


def compute_app_performance(cpr: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate delivery metrics per app and channel, counting a domain once for each app it is registered to."""
    kpi_names = ["click_through_rate", "revenue_per_impression"]
    agg_exprs = totals(*kpi_measures(*kpi_names))
    apps = (
        registry.where(not_null("app_name"))
        .select("domain_name", "app_name")
        .distinct()
    )
    return (
        lookup_join(
            cpr.groupBy("domain_name", "channel").agg(*agg_exprs), apps, "domain_name"
        )
        .groupBy("app_name", "channel")
        .agg(F.count("*").alias("domains"), *agg_exprs)
        .select(
            "app_name",
            "channel",
            "domains",
            "market_impressions",
            "publisher_revenue_usd",
            *kpis(*kpi_names)
        )
    )


def compute_spend_concentration(
    bids: DataFrame, head_percent: int = 80, middle_percent: int = 95
) -> DataFrame:
    """Rank domains with positive spend and band them by the cumulative spend share of higher-ranked domains."""
    spend = F.col("bid_spend_usd")
    domain_spend = (
        bids.where(not_null("domain_name"))
        .groupBy("domain_name")
        .agg(*totals("bid_spend_usd"))
        .where(spend > 0)
    )
    rank_window = DistributedWindow([], ["negated_spend", "domain_name"])
    ranked = rank_window.apply(
        rank_window.split(domain_spend.withColumn("negated_spend", -spend)),
        spend_rank=rank_window.row_number(),
        so_far=rank_window.running_sum(spend),
        in_all=rank_window.group_sum(spend),
    )
    prior_x100 = (F.col("so_far") - spend) * 100
    total = F.col("in_all")
    band = F.when(prior_x100 < total * head_percent, "head").when(
        prior_x100 < total * middle_percent, "middle"
    )
    return ranked.select(
        "domain_name",
        "bid_spend_usd",
        "spend_rank",
        safe_divide("so_far", total).alias("cumulative_share"),
        band.otherwise("tail").alias("band"),
    )


def compute_peer_benchmark(
    bids: DataFrame, source: DataFrame, min_measures: int = 1000
) -> DataFrame:
    """Return viewability, the exact tier-1 median and percentile rank for domains with enough measurements."""
    domain_viewability = materialize(
        bids.groupBy("domain_name")
        .agg(*totals_or_zero(*kpi_measures("viewability")))
        .where(F.col("viewability_measures") >= min_measures)
        .join(get_top_tiers(source).where(not_null("iab2_tier_1_name")), "domain_name")
        .select("domain_name", "iab2_tier_1_name", kpi("viewability")),
        "domains",
    )
    # Aggregate ties before ranking to avoid skew: even a value shared by most domains becomes a single row.
    keys = ["iab2_tier_1_name", "viewability"]
    window = DistributedWindow(keys[:1], keys[1:])
    freq = F.col("count")
    distribution = window.apply(
        window.split(domain_viewability.groupBy(*keys).count()),
        up_to=window.running_sum(freq),
        peers=window.group_sum(freq),
    ).withColumn("below", F.col("up_to") - freq)
    median_rows = distribution.where("2 * below <= peers AND 2 * up_to >= peers")
    medians = median_rows.groupBy("iab2_tier_1_name").agg(
        F.avg("viewability").alias("peer_median")
    )
    joined = lookup_join(
        lookup_join(domain_viewability, distribution, keys), medians, "iab2_tier_1_name"
    )
    return joined.select(
        *domain_viewability.columns,
        "peers",
        "peer_median",
        F.expr("below / peers").alias("share_below")
    )
