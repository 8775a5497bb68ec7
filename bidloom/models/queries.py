"""Entry points that train and score each model on the tables at an input location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidloom.models.auctions import recommend_prices, score_win_rates
from bidloom.models.clicks import score_click_rates
from bidloom.models.forecast import forecast_revenue
from bidloom.models.segments import segment_domains
from bidloom.models.tiers import suggest_tiers
from bidloom.models.traffic import score_traffic
from bidloom.schedule import REPORT_DAY
from bidloom.sources.inputs import read_table, read_tables
from bidloom.tables import BID_DAILY, CPR_DAILY, DOMAIN_REGISTRY, DOMAIN_SOURCE


def click_rate_model(
    spark: SparkSession, location: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Train on data before the report day and predict click rates for all inventory seen from that day onward."""
    return score_click_rates(read_table(spark, location, CPR_DAILY), report_day)


def win_rate_model(
    spark: SparkSession, location: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Train on data before the report day and predict win rates by inventory and price from that day onward."""
    return score_win_rates(read_table(spark, location, BID_DAILY), report_day)


def bid_price_recommendation(spark: SparkSession, location: str) -> DataFrame:
    """Recommend the lowest bid expected to win 40% of auctions, per domain, market and media subtype."""
    return recommend_prices(read_table(spark, location, BID_DAILY))


def domain_tier_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Suggest a top-level taxonomy tier for each domain based on its name and categories."""
    return suggest_tiers(read_table(spark, location, DOMAIN_SOURCE))


def domain_segments(spark: SparkSession, location: str) -> DataFrame:
    """Group domains into five inventory segments by price, viewability and win rate."""
    return segment_domains(read_table(spark, location, BID_DAILY))


def publisher_revenue_forecast(
    spark: SparkSession,
    location: str,
    report_day: date = REPORT_DAY,
    lookback: int = 28,
) -> DataFrame:
    """Forecast each publisher's revenue for the week starting on the report day, alongside actual revenue.

    The forecast is based on the preceding ``lookback`` days.
    """
    return forecast_revenue(
        read_table(spark, location, CPR_DAILY), report_day, lookback=lookback
    )


def suspect_traffic_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score domains and publishers for likely invalid traffic."""
    return score_traffic(
        *read_tables(spark, location, CPR_DAILY, BID_DAILY, DOMAIN_REGISTRY)
    )
