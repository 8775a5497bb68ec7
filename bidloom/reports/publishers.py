"""Publisher revenue, request funnel and supply path reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import as_money, total_or_zero, totals, totals_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import safe_divide


def build_monthly_statement(cpr: DataFrame) -> DataFrame:
    """Compute earnings, refunds, payable amount and exchange margin per account and month.

    Only the payable amount is rounded, once after aggregation, to cents with ties away from zero.
    """
    net_revenue = F.col("earned_usd") + F.col("refunded_usd")
    return (
        cpr.where(not_null("publisher_account_id", "report_day"))
        .groupBy(
            "publisher_account_id", F.trunc("report_day", "month").alias("month_start")
        )
        .agg(
            *totals_or_zero("market_impressions", "demand_partner_spend_usd"),
            total_or_zero("earned_usd", "greatest(publisher_revenue_usd, 0)"),
            total_or_zero("refunded_usd", "least(publisher_revenue_usd, 0)"),
        )
        .withColumn("payable_usd", F.round(net_revenue, 2).cast("decimal(28,2)"))
        .withColumn(
            "margin_usd", as_money(F.col("demand_partner_spend_usd") - net_revenue)
        )
        .withColumn("take_rate", safe_divide("margin_usd", "demand_partner_spend_usd"))
    )


def request_funnel(cpr: DataFrame) -> DataFrame:
    """Compute request, auction, fill and impression counts and conversion rates per account and channel."""
    stages = [
        "all_requests",
        "market_requests",
        "exchange_fills",
        "market_impressions",
        "private_market_impressions",
    ]
    rate_names = ["auction_rate", "fill_rate", "render_rate", "private_share"]
    rates = {
        name: safe_divide(stage, prev_stage)
        for name, prev_stage, stage in zip(rate_names, stages, stages[1:])
    }
    stage_totals = cpr.groupBy("publisher_account_id", "channel").agg(*totals(*stages))
    return stage_totals.withColumns(rates).drop("private_market_impressions")


def compare_supply_paths(cpr: DataFrame) -> DataFrame:
    """Compare direct and reseller cost per impression for domains with impressions on both supply paths."""
    seller_totals = (
        cpr.where(not_null("domain_name", "is_direct"))
        .groupBy("domain_name", "is_direct", "publisher_account_id")
        .agg(*totals("market_impressions", "demand_partner_spend_usd"))
    )
    return (
        seller_totals.groupBy("domain_name")
        .agg(
            total_or_zero("direct_impressions", "if(is_direct, market_impressions, 0)"),
            total_or_zero("resold_impressions", "if(is_direct, 0, market_impressions)"),
            F.expr(
                "count(publisher_account_id) FILTER (WHERE NOT is_direct) AS resellers"
            ),
            total_or_zero("direct_usd", "if(is_direct, demand_partner_spend_usd, 0)"),
            total_or_zero("resold_usd", "if(is_direct, 0, demand_partner_spend_usd)"),
        )
        .where("direct_impressions > 0 AND resold_impressions > 0")
        .withColumn("direct_cost", safe_divide("direct_usd", "direct_impressions"))
        .withColumn("resold_cost", safe_divide("resold_usd", "resold_impressions"))
        .withColumn("cost_ratio", safe_divide("resold_cost", "direct_cost"))
        .drop("direct_usd", "resold_usd")
    )
