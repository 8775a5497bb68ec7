"""Click-through rate prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import totals
from bidloom.models.odds import OddsModel, sigmoid

CONTEXT_COLUMNS = ("channel", "media_subtype", "country", "device_type_id")


def score_click_rates(cpr: DataFrame, first_scored_day: date) -> DataFrame:
    """Train on days before ``first_scored_day`` and predict click-through rates for inventory from that day onward.

    Rows with invalid click counts are excluded from both training and scoring.
    """
    clicks = F.col("clicks")
    tracked_impressions = F.col("impressions_with_click_macro")
    valid_rows = cpr.where(
        (tracked_impressions > 0) & clicks.between(0, tracked_impressions)
    )
    is_training = F.col("report_day") < first_scored_day
    misses = F.greatest(tracked_impressions - clicks, F.lit(0.5))
    training_data = valid_rows.where(is_training).withColumns(
        {"hits": clicks, "log_misses": F.log(misses)}
    )
    inventory = (
        valid_rows.where(~is_training)
        .groupBy("domain_name", *CONTEXT_COLUMNS)
        .agg(*totals("clicks", "impressions_with_click_macro"))
    )
    scored = OddsModel.fit(training_data, CONTEXT_COLUMNS).with_log_odds(inventory)
    return scored.withColumn("predicted_rate", sigmoid(F.col("log_odds"))).drop(
        "log_odds"
    )
