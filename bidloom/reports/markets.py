"""Reports by market: country, channel, media subtype and device."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.aggregates import or_zero, total_or_zero, totals, totals_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import kpi, kpi_measures, kpis, safe_divide
from bidloom.operators.joins import lookup_join
from bidloom.plans.performance import aggregate_both_facts
from bidloom.plans.registry import filter_registered
from bidloom.sources.scratch import materialize

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_kpi_cube(bids: DataFrame) -> DataFrame:
    """Compute bid KPIs for all 16 grouping sets of channel, media subtype, country and device.

    ``rolled_up`` is a bitmask of the omitted dimensions (8, 4, 2, 1) that distinguishes subtotals from null values.

    ``cube`` with a distinct count would shuffle each domain's aggregates 16 times. Instead, pre-aggregate by
    domain and the four dimensions, then repartition by domain so each task expands and counts its domains locally.
    """
    dim_bits = {"channel": 8, "media_subtype": 4, "country": 2, "device_type_id": 1}
    kpi_names = [
        "vtr",
        "viewability",
        "exchange_win_rate",
        "publisher_win_rate",
        "bid_cpm",
    ]
    agg_exprs = totals("bid_spend_usd", *kpi_measures(*kpi_names))
    cube_keys = ["rolled_up", *dim_bits]
    return (
        bids.groupBy(*dim_bits, "domain_name")
        .agg(*agg_exprs)
        .repartition("domain_name")
        .withColumn("rolled_up", F.expr("explode(sequence(0, 15))"))
        .withColumns(
            {
                dim: F.expr(f"if(rolled_up & {bit} = 0, {dim}, NULL)")
                for dim, bit in dim_bits.items()
            }
        )
        .groupBy(*cube_keys, "domain_name")
        .agg(*agg_exprs)
        .groupBy(*cube_keys)
        .agg(F.count("domain_name").alias("domains"), *agg_exprs)
        .select(
            *cube_keys, "domains", "impressions", "bid_spend_usd", *kpis(*kpi_names)
        )
    )


def find_top_domains(cpr: DataFrame, registry: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top registered domains by revenue per country and channel, with their market share.

    Spark applies the rank limit in every task before the shuffle, which avoids a full sort of a large market.
    """
    market_keys = ["country", "channel"]
    domain_revenue = cpr.groupBy(*market_keys, "domain_name").agg(
        total_or_zero("publisher_revenue_usd")
    )
    registered = filter_registered(domain_revenue, registry)
    window = Window.partitionBy(*market_keys).orderBy(
        F.desc("publisher_revenue_usd"), "domain_name"
    )
    top_rows = registered.withColumn("revenue_rank", F.row_number().over(window)).where(
        F.col("revenue_rank") <= top_n
    )
    market_totals = registered.groupBy(*market_keys).agg(
        F.sum("publisher_revenue_usd").alias("market_usd")
    )
    share = safe_divide("publisher_revenue_usd", "market_usd").alias("market_share")
    return lookup_join(top_rows, market_totals, market_keys, nulls_match=True).select(
        *market_keys, "revenue_rank", "domain_name", "publisher_revenue_usd", share
    )


def build_price_guidance(
    cpr: DataFrame, bids: DataFrame, min_impressions: int = 10_000
) -> DataFrame:
    """Compute bid spend per impression for each domain, country and media subtype.

    ``basis`` is the most granular aggregation level with enough impressions, falling back from domain to
    market, then media subtype, then all traffic.
    """
    keys = ["domain_name", "country", "media_subtype"]
    measures = kpi_measures("bid_guidance")

    def build_level_struct(basis: str, measure_cols: list[Column]) -> Column:
        return F.struct(F.lit(basis).alias("basis"), *measure_cols).alias(basis)

    domain_totals = materialize(
        aggregate_both_facts(cpr, bids, keys, measures).where(not_null(*keys)),
        "inventory",
    )
    markets = domain_totals.groupBy("country", "media_subtype").agg(
        build_level_struct("market", totals_or_zero(*measures))
    )
    media = domain_totals.groupBy("media_subtype").agg(
        build_level_struct("media", totals_or_zero(*measures))
    )
    overall = domain_totals.select(
        build_level_struct("all", totals_or_zero(*measures))
    ).scalar()
    levels = [
        build_level_struct("domain", [or_zero(name) for name in measures]),
        F.col("market"),
        F.col("media"),
    ]
    selected = F.coalesce(
        *(
            F.when(level.market_impressions >= min_impressions, level)
            for level in levels
        ),
        overall,
    )
    return (
        lookup_join(
            domain_totals,
            lookup_join(markets, media, "media_subtype"),
            ["country", "media_subtype"],
        )
        .withColumn("chosen", selected)
        .select(*keys, "chosen.*")
        .select(*keys, "basis", "market_impressions", kpi("bid_guidance"))
    )


def estimate_domain_reach(
    bids: DataFrame, window_days: int = 7, precision: int = 14
) -> DataFrame:
    """Estimate distinct domains with impressions per country, daily and over the trailing ``window_days`` days.

    Builds one HyperLogLog sketch of ``2 ** precision`` registers per country and day (about 0.8% error at 14)
    and merges the sketches over the window, so the fact table is scanned once and no domain names are shuffled.
    """
    active = bids.where(
        not_null("domain_name", "report_day") & (F.col("impressions") > 0)
    )
    # Hash the names first: sketches ignore the empty string, which is a valid domain name here.
    daily = active.groupBy("country", "report_day").agg(
        F.hll_sketch_agg(F.xxhash64("domain_name"), precision).alias("sketch")
    )
    window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("report_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        "country",
        "report_day",
        F.hll_sketch_estimate("sketch").alias("daily_domains"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "weekly_domains"
        ),
    )


def estimate_price_quantiles(bids: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate row-level bid CPM quantiles per country and media subtype, with rank error up to ``1 / accuracy``."""
    priced_bids = bids.where(
        (F.col("non_zero_bids") > 0) & not_null("non_zero_bids_value_usd")
    )
    quantiles = F.percentile_approx(
        kpi("bid_cpm"), list(PRICE_QUANTILES.values()), accuracy
    )
    return (
        priced_bids.groupBy("country", "media_subtype")
        .agg(F.count("*").alias("row_count"), quantiles.alias("prices"))
        .withColumns(
            {name: F.col("prices")[index] for index, name in enumerate(PRICE_QUANTILES)}
        )
        .drop("prices")
    )


def find_heavy_hitter_domains(
    cpr: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Return domains that account for at least ``1 / share_denominator`` of a day's requests.

    Map-side partial aggregation makes summing per day and domain cheap, so ``estimated_requests`` is exact.
    """
    active = cpr.where(
        not_null("domain_name", "report_day") & (F.col("all_requests") > 0)
    )
    domain_totals = active.groupBy("report_day", "domain_name").agg(
        F.sum("all_requests").alias("estimated_requests")
    )
    daily_totals = domain_totals.groupBy("report_day").agg(
        F.sum("estimated_requests").alias("day_requests")
    )
    scaled_requests = (
        F.col("estimated_requests").cast("decimal(19,0)") * share_denominator
    )
    return lookup_join(domain_totals, daily_totals, "report_day").where(
        scaled_requests >= F.col("day_requests")
    )
