"""Audits that reconcile the two fact tables with each other and with the reporting table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.aggregates import (
    as_money,
    or_zero,
    total,
    total_or_zero,
    totals,
    totals_or_zero,
)
from bidloom.functions.predicates import not_null
from bidloom.functions.times import days_late
from bidloom.operators.joins import lookup_join
from bidloom.plans.performance import GROUP_KEYS, aggregate_both_facts
from bidloom.plans.registry import decode_devices, get_registry_counts
from bidloom.tables import FACT_KEYS


def alignment(cpr: DataFrame, bids: DataFrame) -> DataFrame:
    """Aggregate group counts, spend and revenue by day, match status and whether a null key prevents the join."""
    measures = ("bid_spend_usd", "publisher_revenue_usd")
    presence = _unmatched_status().otherwise("both").alias("presence")
    return (
        aggregate_both_facts(cpr, bids, FACT_KEYS, measures)
        .groupBy("report_day", presence, (~not_null(*FACT_KEYS)).alias("has_null_key"))
        .agg(F.count("*").alias("group_count"), *totals_or_zero(*measures))
    )


def revenue_waterfall(
    cpr: DataFrame, bids: DataFrame, registry: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute each day's publisher revenue after every stage of the daily load.

    The stages are: raw; filtered to registered domains; fanned out by registry rows and device names; matched to
    a bid group; and fanned out by registry identity, which gives the total in the reporting table.
    """
    # The device join emits one row per device name, so count the raw amount on the first copy only.
    deliveries = decode_devices(
        cpr.where(not_null("report_day")), devices, flag_repeats=True
    ).selectExpr(
        *GROUP_KEYS,
        "if(is_repeat, 0, publisher_revenue_usd) AS raw_usd",
        "publisher_revenue_usd AS decoded_usd",
    )
    bid_keys = (
        decode_devices(bids, devices)
        .where(not_null(*GROUP_KEYS))
        .selectExpr(*GROUP_KEYS, "true AS is_bid")
    )
    by_domain = (
        deliveries.unionByName(bid_keys, allowMissingColumns=True)
        .groupBy(*GROUP_KEYS)
        .agg(
            *totals("raw_usd", "decoded_usd"),
            F.count("*").alias("rows"),
            F.count("is_bid").alias("bid_rows"),
        )
        .where("rows > bid_rows")
        .groupBy("domain_name", "report_day")
        .agg(
            *totals("raw_usd", "decoded_usd"),
            total("bid_for_usd", "if(bid_rows > 0, decoded_usd, 0)"),
        )
    )
    return (
        lookup_join(by_domain, get_registry_counts(registry), "domain_name", "left")
        .groupBy("report_day")
        .agg(
            total_or_zero("raw_usd"),
            total_or_zero("registered_usd", "if(registry_rows > 0, raw_usd, 0)"),
            total_or_zero("multiplied_usd", "decoded_usd * registry_rows"),
            total_or_zero("matched_usd", "bid_for_usd * registry_rows"),
            total_or_zero("reported_usd", "bid_for_usd * (registry_rows * identities)"),
        )
    )


def spend_reconciliation(
    cpr: DataFrame, bids: DataFrame, tolerance_percent: int = 5
) -> DataFrame:
    """Compare both fact tables' spend per publisher and day, with a tolerance relative to the larger amount."""
    keys = ["publisher_account_id", "report_day"]
    bid_spend = or_zero("bid_spend_usd")
    cpr_spend = or_zero("demand_partner_spend_usd")
    is_close = (
        F.abs(bid_spend - cpr_spend) * 100
        <= F.greatest(F.abs(bid_spend), F.abs(cpr_spend)) * tolerance_percent
    )
    return aggregate_both_facts(
        cpr, bids, keys, ["bid_spend_usd", "demand_partner_spend_usd"]
    ).select(
        *keys,
        F.when(F.col("bid_rows") > 0, bid_spend).alias("bid_spend_usd"),
        F.when(F.col("cpr_rows") > 0, cpr_spend).alias("demand_partner_spend_usd"),
        as_money(bid_spend - cpr_spend).alias("difference_usd"),
        _unmatched_status().when(is_close, "agree").otherwise("differ").alias("status"),
    )


def delivery_gaps(cpr: DataFrame, bids: DataFrame) -> DataFrame:
    """Find ranges of consecutive days on which a publisher's domain has bids but no delivery rows."""
    keys = ["publisher_account_id", "domain_name"]
    daily_totals = aggregate_both_facts(
        cpr, bids, [*keys, "report_day"], ["bid_spend_usd"]
    )
    gaps = daily_totals.where(not_null(*keys, "report_day") & (F.col("cpr_rows") == 0))
    # Gaps and islands: date minus row number is constant over consecutive days. Partitions have at most one row a day.
    island_key = F.date_sub(
        "report_day",
        F.row_number().over(Window.partitionBy(*keys).orderBy("report_day")),
    )
    return (
        gaps.withColumn("run", island_key)
        .groupBy(*keys, "run")
        .agg(
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
            F.count("*").alias("gap_days"),
            total_or_zero("bid_spend_usd"),
        )
        .drop("run")
    )


def late_arrivals(cpr: DataFrame, bids: DataFrame) -> DataFrame:
    """Aggregate row counts and spend by fact table, day and daily runs missed, with cumulative completeness."""
    arrivals = _arrival_delays(bids, "bid_daily", "bid_spend_usd").unionByName(
        _arrival_delays(cpr, "cpr_daily", "demand_partner_spend_usd")
    )
    day_window = Window.partitionBy("fact", "report_day")
    cumulative_rows, total_rows = (
        F.sum("row_count").over(w)
        for w in (day_window.orderBy("days_late"), day_window)
    )
    return (
        arrivals.groupBy("fact", "report_day", "days_late")
        .agg(F.count("*").alias("row_count"), total_or_zero("spend_usd"))
        .withColumn("completeness", cumulative_rows / total_rows)
    )


def duplicate_deliveries(cpr: DataFrame, bids: DataFrame) -> DataFrame:
    """Count duplicate rows, ignoring ``arrived_at``, and sum the spend they add per fact table and day.

    Batch loads don't deduplicate these rows, so this measures how much redelivery inflates the reporting input.
    """
    record_counts = _duplicate_counts(bids, "bid_daily", "bid_spend_usd").unionByName(
        _duplicate_counts(cpr, "cpr_daily", "demand_partner_spend_usd")
    )
    return record_counts.groupBy("fact", "report_day").agg(
        total("row_count", "count"),
        total("repeated_rows", "count - 1"),
        total_or_zero("spend_usd", "amount * count"),
        total_or_zero("repeated_usd", "amount * (count - 1)"),
    )


def _unmatched_status() -> Column:
    return F.when(F.col("cpr_rows") == 0, "bid_only").when(
        F.col("bid_rows") == 0, "cpr_only"
    )


def _arrival_delays(fact: DataFrame, fact_name: str, spend_column: str) -> DataFrame:
    return fact.where(not_null("report_day")).select(
        F.lit(fact_name).alias("fact"),
        "report_day",
        days_late("report_day", "arrived_at").alias("days_late"),
        F.col(spend_column).alias("spend_usd"),
    )


def _duplicate_counts(fact: DataFrame, fact_name: str, spend_column: str) -> DataFrame:
    counts = fact.groupBy(*fact.drop("arrived_at").columns).count()
    return counts.select(
        F.lit(fact_name).alias("fact"),
        "report_day",
        F.col(spend_column).alias("amount"),
        "count",
    )
