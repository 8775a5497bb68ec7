"""Anomaly scoring for likely invalid traffic.

Bots and made-for-advertising sites tend to have high click-through and video completion rates, low viewability
and a large share of resold or unregistered inventory. No single signal is conclusive, so the score measures
how far an entity deviates from its peers across all signals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import totals, totals_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import KPIS, kpi_measures, kpis, safe_divide
from bidloom.operators.joins import lookup_join
from bidloom.plans.registry import get_registered_domains
from bidloom.sources.scratch import materialize

# Whether a high (1) or low (-1) value of each rate is suspicious.
RATE_DIRECTIONS = {"click_through_rate": 1, "viewability": -1, "vtr": 1}
SHARE_NUMERATORS = {
    "resold_share": "resold_impressions",
    "unregistered_share": "unregistered_impressions",
}
SIGNALS = (*RATE_DIRECTIONS, *SHARE_NUMERATORS)

# Pseudo-counts that shrink low-volume entities towards the baseline, so that noise alone cannot flag them.
PRIOR_EVENTS = 10
PRIOR_IMPRESSIONS = 1000

# Lower bound on the z-score denominator, for signals with little variance among peers.
MIN_SPREAD = {
    **dict.fromkeys(RATE_DIRECTIONS, 0.25),
    **dict.fromkeys(SHARE_NUMERATORS, 0.4),
}

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def score_traffic(
    cpr: DataFrame, bids: DataFrame, registry: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return one row per domain and per publisher with its rates, ``score``, ``main_signal`` and ``flagged``.

    Each rate is first compared with the expected rate for the entity's media mix, as video is clicked far
    more than banners. Each signal is then converted to a robust z-score within its entity type. The score is
    the L2 norm of the z-scores that deviate in the suspicious direction.
    """
    entities = materialize(
        _aggregate_entities(_aggregate_segments(cpr, bids, registry)), "entities"
    )
    quartiles = entities.groupBy("entity_type").agg(
        *(
            F.percentile_approx(f"{name}_signal", [0.25, 0.5, 0.75]).alias(
                f"{name}_quartiles"
            )
            for name in SIGNALS
        )
    )
    scored = lookup_join(entities, quartiles, "entity_type").withColumns(
        {f"{n}_z": _positive_robust_z_score(n) for n in SIGNALS}
    )
    score = F.sqrt(sum(F.col(f"{name}_z") ** 2 for name in SIGNALS))
    main_signal = F.greatest(
        *(F.struct(F.col(f"{n}_z").alias("z"), F.lit(n).alias("name")) for n in SIGNALS)
    )
    return scored.select(
        "entity_type",
        "entity",
        "market_impressions",
        *kpis(*RATE_DIRECTIONS),
        *(
            safe_divide(numerator, "market_impressions").alias(name)
            for name, numerator in SHARE_NUMERATORS.items()
        ),
        score.alias("score"),
        F.when(score > 0, main_signal["name"]).alias("main_signal"),
        (score >= threshold).alias("flagged"),
    )


def _aggregate_segments(
    cpr: DataFrame, bids: DataFrame, registry: DataFrame
) -> DataFrame:
    """Sum measures by domain, publisher and media subtype, and add expected counts from subtype baseline rates."""
    impressions = F.greatest("market_impressions", F.lit(0))
    counts = {
        "market_impressions": impressions,
        "resold_impressions": F.when(~F.col("is_direct"), impressions),
    }
    for events, trials, _ in map(KPIS.get, RATE_DIRECTIONS):
        is_valid = F.col(events).between(0, F.col(trials))
        counts |= {
            events: F.when(is_valid, F.col(events)),
            trials: F.when(is_valid, F.col(trials)),
        }
    traffic = cpr.unionByName(bids, allowMissingColumns=True).withColumns(counts)
    segments = traffic.groupBy(
        "domain_name", "publisher_account_id", "media_subtype"
    ).agg(*totals(*counts))
    segments = materialize(segments, "cells")
    baselines = segments.groupBy("media_subtype").agg(
        *(
            safe_divide(*map(F.sum, kpi_measures(name))).alias(f"{name}_norm")
            for name in RATE_DIRECTIONS
        )
    )
    segments = lookup_join(segments, baselines, "media_subtype", nulls_match=True)
    segments = lookup_join(
        segments,
        get_registered_domains(registry).withColumn("listed", F.lit(True)),
        "domain_name",
        "left",
    )
    expected = {
        f"{name}_expected": F.col(f"{name}_norm") * F.col(KPIS[name].denominator)
        for name in RATE_DIRECTIONS
    }
    unregistered = F.when(F.isnull("listed"), F.col("market_impressions"))
    return segments.withColumns({**expected, "unregistered_impressions": unregistered})


def _aggregate_entities(segments: DataFrame) -> DataFrame:
    """Sum measures per domain and per publisher, and add signals for which higher values are more suspicious."""
    entity_map = F.create_map(
        F.lit("domain"),
        F.col("domain_name"),
        F.lit("publisher"),
        F.col("publisher_account_id").cast("string"),
    )
    measures = [
        "market_impressions",
        *SHARE_NUMERATORS.values(),
        *kpi_measures(*RATE_DIRECTIONS),
        *(f"{n}_expected" for n in RATE_DIRECTIONS),
    ]
    signals = {
        name: sign * _log_odds_ratio(name) for name, sign in RATE_DIRECTIONS.items()
    }
    signals |= {
        name: F.col(numerator) / (F.col("market_impressions") + PRIOR_IMPRESSIONS)
        for name, numerator in SHARE_NUMERATORS.items()
    }
    return (
        segments.select(F.explode(entity_map).alias("entity_type", "entity"), *measures)
        .where(not_null("entity"))
        .groupBy("entity_type", "entity")
        .agg(*totals_or_zero(*measures))
        .withColumns({f"{name}_signal": signal for name, signal in signals.items()})
    )


def _log_odds_ratio(rate: str) -> Column:
    trials = F.col(KPIS[rate].denominator)
    observed, expected = (
        F.log((F.col(events) + PRIOR_EVENTS) / (trials - F.col(events) + PRIOR_EVENTS))
        for events in (KPIS[rate].numerator, f"{rate}_expected")
    )
    return F.when(trials > 0, observed - expected)


def _positive_robust_z_score(signal: str) -> Column:
    """Return the signal's robust z-score from its peers' median and IQR, or 0 if it is negative or null."""
    q1, median, q3 = (F.col(f"{signal}_quartiles")[index] for index in range(3))
    spread = F.greatest((q3 - q1) / NORMAL_IQR, F.lit(MIN_SPREAD[signal]))
    return F.greatest((F.col(f"{signal}_signal") - median) / spread, F.lit(0.0))
