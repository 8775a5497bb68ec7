"""Model exchange win probability by inventory and price, and recommend bid prices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import totals
from bidloom.functions.ratios import kpi, kpis
from bidloom.models.odds import OddsModel, sigmoid

MARKET = ("country", "channel", "media_subtype")
CONTEXT_COLUMNS = ("channel", "media_subtype", "country", "device_type_id")
MEASURES = ("fills", "non_zero_bids", "non_zero_bids_value_usd")

# Irreducible variance of a row's log odds. It prevents high-volume rows from dominating the fit.
ROW_VARIANCE = 0.01


@dataclass(frozen=True)
class WinCurve:
    """Win rate model: odds of winning = (inventory's odds at unit price) * price ** ``elasticity``."""

    elasticity: float
    at_unit_price: OddsModel

    @classmethod
    def fit(cls, bids: DataFrame, context_cols: Sequence[str]) -> "WinCurve":
        """Fit the curve on bid rows with a positive price and a valid fill count."""
        auctions = _filter_valid_bids(bids).withColumns(
            {
                "bid_cpm": kpi("bid_cpm"),
                "losses": F.col("non_zero_bids") - F.col("fills"),
            }
        )
        elasticity = _estimate_elasticity(auctions, ["domain_name", *context_cols])
        log_misses = F.log(F.greatest("losses", F.lit(0.5))) + elasticity * F.log(
            "bid_cpm"
        )
        outcomes = auctions.withColumns(
            {"hits": F.col("fills"), "log_misses": log_misses}
        )
        return cls(elasticity, OddsModel.fit(outcomes, context_cols))


def score_win_rates(bids: DataFrame, first_scored_day: date) -> DataFrame:
    """Train on days before ``first_scored_day`` and predict daily win rates from bid prices for the remaining days."""
    is_training = F.col("report_day") < first_scored_day
    curve = WinCurve.fit(bids.where(is_training), CONTEXT_COLUMNS)
    keys = ["domain_name", *CONTEXT_COLUMNS, "report_day"]
    inventory = (
        _filter_valid_bids(bids.where(~is_training))
        .groupBy(*keys)
        .agg(*totals(*MEASURES))
    )
    scored = curve.at_unit_price.with_log_odds(
        inventory.select(*keys, "fills", "non_zero_bids", kpi("bid_cpm"))
    )
    log_odds = F.col("log_odds") + curve.elasticity * F.log("bid_cpm")
    return scored.withColumn("predicted_rate", sigmoid(log_odds)).drop("log_odds")


def recommend_prices(bids: DataFrame, target_win_rate: float = 0.4) -> DataFrame:
    """Return the lowest whole-cent CPM expected to reach the target win rate per domain, market and media subtype.

    ``evidence`` indicates reliability: ``observed`` if the price is within the inventory's historical bid range,
    ``extrapolated`` if it is outside it, and ``none``, with a null price, if higher bids do not raise the win rate.
    """
    if not 0 < target_win_rate < 1:
        raise ValueError(
            f"the target win rate must lie between 0 and 1, not {target_win_rate}"
        )
    curve = WinCurve.fit(bids, MARKET)
    keys = ["domain_name", *MARKET]
    inventory = (
        _filter_valid_bids(bids.where(F.isnotnull("domain_name")))
        .groupBy(*keys)
        .agg(
            *totals(*MEASURES),
            F.min(kpi("bid_cpm")).alias("lowest"),
            F.max(kpi("bid_cpm")).alias("highest"),
        )
    )
    price = F.lit(None)
    if curve.elasticity > 0:
        log_odds_gap = math.log(target_win_rate / (1 - target_win_rate)) - F.col(
            "log_odds"
        )
        price = F.ceil(
            F.exp(log_odds_gap / curve.elasticity).try_cast("decimal(27,15)"), 2
        )
    recommended_cpm = F.col("recommended_cpm")
    in_range = recommended_cpm.between(F.col("lowest"), F.col("highest"))
    return (
        curve.at_unit_price.with_log_odds(inventory)
        .withColumn(
            "recommended_cpm",
            F.when(price < 0.01, 0.01).otherwise(price).cast("double"),
        )
        .select(
            *keys,
            "non_zero_bids",
            *kpis("bid_cpm", "exchange_win_rate"),
            F.lit(target_win_rate).alias("target_win_rate"),
            recommended_cpm,
            F.when(in_range, "observed")
            .when(~in_range, "extrapolated")
            .otherwise("none")
            .alias("evidence"),
        )
    )


def _filter_valid_bids(bids: DataFrame) -> DataFrame:
    return bids.where(
        "non_zero_bids > 0 AND non_zero_bids_value_usd > 0 AND fills BETWEEN 0 AND non_zero_bids"
    )


def _estimate_elasticity(auctions: DataFrame, group_keys: Sequence[str]) -> float:
    """Estimate the weighted least-squares slope of log odds on log price *within* inventory groups.

    A pooled slope would be confounded: expensive inventory is also more competitive, so higher bids seem to win less.
    """
    wins = F.col("fills") + 0.5
    losses = F.col("losses") + 0.5
    x = F.log("bid_cpm")
    y = F.log(wins / losses)
    w = 1 / (1 / wins + 1 / losses + ROW_VARIANCE)
    points = auctions.select(*group_keys, x.alias("x"), y.alias("y"), w.alias("w"))
    moments = points.groupBy(*group_keys).agg(
        F.expr("sum(w * x * y) - sum(w * x) * sum(w * y) / sum(w)").alias(
            "covariation"
        ),
        F.expr("sum(w * x * x) - sum(w * x) * sum(w * x) / sum(w)").alias("variation"),
    )
    # Adding 1 applies a standard normal prior, which gives a slope of 0 when prices never vary.
    return (
        moments.select(F.sum("covariation") / (F.sum("variation") + 1)).first()[0]
        or 0.0
    )
