"""Queries that run each stream over all available input, write to a scratch mart and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.aggregates import totals_or_zero
from bidloom.plans.performance import Facts
from bidloom.sources.inputs import read_table, read_tables, stream_table
from bidloom.sources.mart import Mart
from bidloom.streaming import dimension, facts
from bidloom.tables import (
    BID_DAILY,
    CPR_DAILY,
    DEVICE_TYPE_DIM,
    DOMAIN_DIM,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE_EDITS,
    METACATEGORY_DIM,
)


def stream_bid_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the bid stream into totals and win rates per domain, day and device type."""
    mart = Mart.in_scratch(spark)
    lookups = read_tables(spark, location, DOMAIN_REGISTRY, DEVICE_TYPE_DIM)
    facts.maintain_bid_totals(
        mart, stream_table(spark, location, BID_DAILY), *lookups
    ).awaitTermination()
    return facts.LIVE_BID_TOTALS.read(mart.snapshot())


def stream_domain_performance(spark: SparkSession, location: str) -> DataFrame:
    """Build the reporting table from both fact streams, updating it when late rows arrive."""
    mart = Mart.in_scratch(spark)
    streams = [stream_table(spark, location, table) for table in (CPR_DAILY, BID_DAILY)]
    lookups = read_tables(spark, location, DOMAIN_REGISTRY, DEVICE_TYPE_DIM)
    facts.maintain_performance(mart, Facts(*streams, *lookups)).awaitTermination()
    return facts.LIVE_PERFORMANCE.read(mart.snapshot())


def stream_domain_dim_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the edit stream into the domain dimension. A late edit never overwrites a newer one."""
    mart = Mart.in_scratch(spark)
    edits = stream_table(spark, location, DOMAIN_SOURCE_EDITS)
    dimension.upsert_edits(
        mart, edits, read_table(spark, location, METACATEGORY_DIM)
    ).awaitTermination()
    return dimension.LIVE_DOMAIN_DIM.read(mart.snapshot()).select(*DOMAIN_DIM.columns)


def stream_dedupe_cpr(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the delivery stream and return record counts, impressions and revenue per publisher and day."""
    mart = Mart.in_scratch(spark)
    facts.deduplicate_deliveries(
        mart, stream_table(spark, location, CPR_DAILY)
    ).awaitTermination()
    return (
        mart.read(facts.UNIQUE_CPR)
        .groupBy("publisher_account_id", "report_day")
        .agg(
            F.count("*").alias("record_count"),
            *totals_or_zero("market_impressions", "publisher_revenue_usd")
        )
    )


def stream_arrival_monitor(spark: SparkSession, location: str) -> DataFrame:
    """Return the bid feed's volume, late rows and unregistered rows per channel and sliding window."""
    mart = Mart.in_scratch(spark)
    bids = stream_table(spark, location, BID_DAILY)
    facts.monitor_arrivals(
        mart, bids, read_table(spark, location, DOMAIN_REGISTRY)
    ).awaitTermination()
    return facts.ARRIVAL_WINDOWS.read(mart.snapshot()).drop("window_day")
