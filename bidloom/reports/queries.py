"""Report entry points that read their input tables from a given location."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bidloom.jobs.queries import refresh_domain_dim
from bidloom.reports import (
    content,
    domains,
    markets,
    network,
    placements,
    publishers,
    trends,
)
from bidloom.schedule import RUN_TIME
from bidloom.sources.inputs import read_table, read_tables
from bidloom.tables import (
    BID_DAILY,
    CPR_DAILY,
    DEVICE_TYPE_DIM,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE,
    DOMAIN_SOURCE_EDITS,
    METACATEGORY_DIM,
)


def domain_daily_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return all nine KPIs per registered domain and day, computed from totals without join fan-out."""
    return domains.compute_daily_kpis(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY, DOMAIN_REGISTRY)
    )


def domain_device_win_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return win rates and mean bid price per registered domain, day and device type."""
    return domains.compute_device_win_rates(
        *read_tables(spark, location, BID_DAILY, DOMAIN_REGISTRY, DEVICE_TYPE_DIM)
    )


def app_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return delivery and revenue per app and channel, across all domains and bundles registered to the app."""
    return domains.compute_app_performance(
        *read_tables(spark, location, CPR_DAILY, DOMAIN_REGISTRY)
    )


def spend_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Rank domains by spend and split them into head (80%), middle (15%) and tail bands."""
    return domains.compute_spend_concentration(read_table(spark, location, BID_DAILY))


def domain_peer_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark each domain's viewability against domains in the same tier-1 content category."""
    return domains.compute_peer_benchmark(
        *read_tables(spark, location, BID_DAILY, DOMAIN_SOURCE)
    )


def rolling_domain_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return each domain's bid metrics over a rolling seven-day window."""
    return trends.compute_rolling_kpis(read_table(spark, location, BID_DAILY))


def week_over_week_spend(spark: SparkSession, location: str) -> DataFrame:
    """Return each domain's week-over-week spend change, decomposed into volume and price effects."""
    return trends.compute_weekly_spend_changes(read_table(spark, location, CPR_DAILY))


def domain_spend_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Return days on which a domain's spend spikes or drops relative to its median."""
    return trends.detect_spend_anomalies(read_table(spark, location, BID_DAILY))


def domain_retention_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Return weekly retention for domain cohorts defined by first delivery week."""
    return trends.compute_retention_cohorts(read_table(spark, location, CPR_DAILY))


def domain_category_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Return a cleaned many-to-many bridge table of domains and known categories, with allocation weights."""
    return content.build_category_bridge(
        *read_tables(spark, location, DOMAIN_SOURCE, METACATEGORY_DIM)
    )


def category_performance(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return daily revenue and click-through rate per category, using the refreshed domain dimension."""
    domain_dim = refresh_domain_dim(spark, location, run_time)
    return content.compute_category_performance(
        read_table(spark, location, CPR_DAILY), domain_dim
    )


def category_affinity(spark: SparkSession, location: str) -> DataFrame:
    """Return category pairs that co-occur on at least three domains, for building inventory packages."""
    return content.compute_category_affinity(
        *read_tables(spark, location, DOMAIN_SOURCE, METACATEGORY_DIM)
    )


def taxonomy_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up bid performance along the four-tier content taxonomy, with subtotals at every level."""
    return content.compute_taxonomy_rollup(
        *read_tables(spark, location, BID_DAILY, DOMAIN_SOURCE)
    )


def taxonomy_spend_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return daily spend by the domains' point-in-time and current tier-1 categories."""
    return content.compute_spend_by_tier_as_of(
        *read_tables(spark, location, BID_DAILY, DOMAIN_SOURCE_EDITS)
    )


def publisher_monthly_statement(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly earnings, refunds and exchange margin per publisher account."""
    return publishers.build_monthly_statement(read_table(spark, location, CPR_DAILY))


def request_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Return the funnel from requests to auctions, fills and impressions per publisher and channel."""
    return publishers.request_funnel(read_table(spark, location, CPR_DAILY))


def supply_path_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Compare each domain's direct and reseller cost per impression."""
    return publishers.compare_supply_paths(read_table(spark, location, CPR_DAILY))


def video_placement_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return video completion per day and placement, allocating bid counts pro rata to avoid double counting."""
    return placements.compute_video_completion(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY)
    )


def bid_kpi_cube(spark: SparkSession, location: str) -> DataFrame:
    """Return bid KPIs for every grouping set of channel, media subtype, country and device."""
    return markets.build_kpi_cube(read_table(spark, location, BID_DAILY))


def top_domains_per_market(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten registered domains by revenue per country and channel."""
    return markets.find_top_domains(
        *read_tables(spark, location, CPR_DAILY, DOMAIN_REGISTRY)
    )


def bid_guidance_table(spark: SparkSession, location: str) -> DataFrame:
    """Return a price per domain, country and media subtype, falling back to broader averages for low traffic."""
    return markets.build_price_guidance(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY)
    )


def approx_domain_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct domains with impressions per country, daily and over the trailing week."""
    return markets.estimate_domain_reach(read_table(spark, location, BID_DAILY))


def approx_bid_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate bid price quantiles per country and media subtype."""
    return markets.estimate_price_quantiles(read_table(spark, location, BID_DAILY))


def approx_heavy_domains(spark: SparkSession, location: str) -> DataFrame:
    """Return domains that account for at least 1% of a day's requests."""
    return markets.find_heavy_hitter_domains(read_table(spark, location, CPR_DAILY))


def similar_publishers(spark: SparkSession, location: str) -> DataFrame:
    """Return account pairs that sell largely the same domains, a sign of duplicated supply."""
    return network.find_similar_publishers(read_table(spark, location, BID_DAILY))


def domain_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group renamed and aliased domains into properties, with each property's revenue."""
    return network.build_identity_groups(
        *read_tables(spark, location, DOMAIN_REGISTRY, CPR_DAILY)
    )


def supply_graph_rank(spark: SparkSession, location: str) -> DataFrame:
    """Return the PageRank centrality of each domain and publisher in the spend-weighted supply graph."""
    return network.compute_supply_rank(read_table(spark, location, BID_DAILY))
