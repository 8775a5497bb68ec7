"""The steps of the daily load, in execution order, applied to all days in the fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions import ratios
from bidloom.functions.aggregates import total
from bidloom.operators.joins import lookup_join
from bidloom.plans import performance
from bidloom.plans.performance import ACTIVITY_AMOUNTS, GROUP_KEYS, Facts
from bidloom.plans.registry import (
    decode_devices,
    get_registry_counts,
    get_registry_identities,
)
from bidloom.schedule import REPORT_DAY, RUN_TIME
from bidloom.sources.inputs import read_table, read_tables
from bidloom.sources.mart import Mart, rebalance_for_write
from bidloom.tables import (
    BID_DAILY,
    CPR_DAILY,
    DEVICE_TYPE_DIM,
    DOMAIN_PERFORMANCE,
    DOMAIN_REGISTRY,
    FACT_KEYS,
    PERFORMANCE_INPUTS,
    SLICE_KEYS,
)

ROW_KEYS = (*GROUP_KEYS, *SLICE_KEYS, "domain_id", "app_name")


def table_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read the delivery fact table with its declared schema, as the jobs do."""
    return read_table(spark, location, CPR_DAILY)


def filter_report_day(
    spark: SparkSession, location: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Return the bid rows for one report day."""
    return _read_facts(spark, location).on_days([report_day]).bids


def project_alias(spark: SparkSession, location: str) -> DataFrame:
    """Return the registry with its columns named as in the reporting table."""
    return read_table(spark, location, DOMAIN_REGISTRY).withColumnRenamed(
        "id", "domain_id"
    )


def distinct_projection(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the registry. A domain's traffic is counted once per distinct row."""
    return project_alias(spark, location).distinct()


def cast_to_string(spark: SparkSession, location: str) -> DataFrame:
    """Cast each registry id to a string to match the reporting table."""
    return project_alias(spark, location).select(
        "domain_name", F.col("domain_id").cast("string"), "app_name"
    )


def distinct_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the identities used in reporting, deduplicating registry rows that differ only in ``source_table``."""
    return get_registry_identities(read_table(spark, location, DOMAIN_REGISTRY)).drop(
        "registry_rows"
    )


def registered_domain_join(spark: SparkSession, location: str) -> DataFrame:
    """Join each bid row to its domain's distinct registry rows. This fan-out is what multiplies the sums."""
    bids = read_table(spark, location, BID_DAILY).select(*FACT_KEYS, "bid_spend_usd")
    return lookup_join(bids, distinct_projection(spark, location), "domain_name")


def cte_reuse(spark: SparkSession, location: str) -> DataFrame:
    """Return each registered domain's spend and revenue, both weighted by the same registry row count."""
    cpr, bids, registry = read_tables(
        spark, location, CPR_DAILY, BID_DAILY, DOMAIN_REGISTRY
    )
    counts = domains = get_registry_counts(registry)
    for fact, measure in ((bids, "bid_spend_usd"), (cpr, "publisher_revenue_usd")):
        totals = (
            fact.groupBy("domain_name").agg(total(measure)).join(counts, "domain_name")
        )
        weighted_totals = totals.groupBy("domain_name").agg(
            total(measure, f"{measure} * registry_rows")
        )
        domains = domains.join(weighted_totals, "domain_name", "left")
    return domains


def device_decode(spark: SparkSession, location: str) -> DataFrame:
    """Join each bid row to every device name for its device id, or null if the id is unknown."""
    bids, devices = read_tables(spark, location, BID_DAILY, DEVICE_TYPE_DIM)
    return decode_devices(bids.select(*FACT_KEYS, "bid_spend_usd"), devices)


def cpr_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Sum the nine delivery measures by group and slice, including those that the reporting table omits."""
    return performance.aggregate_cpr(
        *read_tables(spark, location, CPR_DAILY, DOMAIN_REGISTRY, DEVICE_TYPE_DIM)
    )


def bid_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Sum the ten bid measures by group, including inactive groups, before the fan-out across delivery slices."""
    return performance.aggregate_bids(
        *read_tables(spark, location, BID_DAILY, DOMAIN_REGISTRY, DEVICE_TYPE_DIM)
    )


def attach_domain_attributes(spark: SparkSession, location: str) -> DataFrame:
    """Join each bid group to every distinct id and app name pair for its domain."""
    return lookup_join(
        bid_rollup(spark, location), distinct_rows(spark, location), "domain_name"
    )


def align_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return all 19 summed measures per bid group, matching delivery slice and registry identity."""
    facts = _read_facts(spark, location)
    return performance.with_identities(
        performance.build_aligned_groups(facts), facts.registry
    )


def nullif_zero(spark: SparkSession, location: str) -> DataFrame:
    """Return each bid row's video starts as a divisor, replacing zero with null."""
    divisor = F.nullif("video_starts", F.lit(0)).alias("divisor")
    return read_table(spark, location, BID_DAILY).select(
        *FACT_KEYS, "video_starts", divisor
    )


def safe_divide(spark: SparkSession, location: str) -> DataFrame:
    """Compute video completes per start for each bid row. A zero or null divisor yields null, not an error."""
    completion = ratios.safe_divide("video_completes", "video_starts").alias(
        "completion"
    )
    return read_table(spark, location, BID_DAILY).select(*FACT_KEYS, completion)


def percent_scale(spark: SparkSession, location: str) -> DataFrame:
    """Return VTR and viewability as percentages for each bid row."""
    return read_table(spark, location, BID_DAILY).select(
        *FACT_KEYS, *ratios.kpis("vtr", "viewability")
    )


def click_through_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return clicks per click-trackable impression, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "click_through_rate")


def revenue_per_impression(spark: SparkSession, location: str) -> DataFrame:
    """Return publisher revenue per impression, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "revenue_per_impression")


def cost_per_impression(spark: SparkSession, location: str) -> DataFrame:
    """Return demand partner spend per impression, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "cost_per_impression")


def vtr(spark: SparkSession, location: str) -> DataFrame:
    """Return the percentage of started videos that were completed, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "vtr")


def viewability(spark: SparkSession, location: str) -> DataFrame:
    """Return the percentage of measured impressions that were viewable, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "viewability")


def exchange_win_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of non-zero bids that won at the exchange, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "exchange_win_rate")


def publisher_win_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of winning bids that became impressions, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "publisher_win_rate")


def bid_cpm(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean non-zero bid, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "bid_cpm")


def bid_guidance(spark: SparkSession, location: str) -> DataFrame:
    """Return a bid group's total spend divided by each delivery slice's impressions, with the underlying measures."""
    return _select_kpi_with_measures(spark, location, "bid_guidance")


def filter_any_nonzero(spark: SparkSession, location: str) -> DataFrame:
    """Return the active rows, with the eleven metrics that the activity filter checks."""
    facts = _read_facts(spark, location)
    active_groups = performance.build_aligned_groups(facts).where(
        performance.is_active()
    )
    enriched = performance.with_identities(active_groups, facts.registry)
    return enriched.select(*ROW_KEYS, *ratios.kpis(*ratios.KPIS), *ACTIVITY_AMOUNTS)


def domain_performance(spark: SparkSession, location: str) -> DataFrame:
    """Compute the 39 reporting columns for every day without writing them."""
    dated_facts = _read_facts(spark, location).where(F.isnotnull("report_day"))
    return performance.build_domain_performance(dated_facts, RUN_TIME)


def append_insert(spark: SparkSession, location: str) -> DataFrame:
    """Append the :func:`domain_performance` rows to an empty reporting table and read them back."""
    txn = Mart.in_scratch(spark).begin()
    txn.append(
        DOMAIN_PERFORMANCE,
        rebalance_for_write(DOMAIN_PERFORMANCE, domain_performance(spark, location)),
    )
    txn.commit()
    return txn.mart.read(DOMAIN_PERFORMANCE)


def _read_facts(spark: SparkSession, location: str) -> Facts:
    return Facts(*read_tables(spark, location, *PERFORMANCE_INPUTS))


def _select_kpi_with_measures(
    spark: SparkSession, location: str, name: str
) -> DataFrame:
    return align_facts(spark, location).select(
        *ROW_KEYS, *ratios.kpi_measures(name), ratios.kpi(name)
    )
