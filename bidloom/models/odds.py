"""A success rate model that is robust to sparse and unseen inventory. All computation is done in log space."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import total
from bidloom.operators.joins import lookup_join
from bidloom.sources.scratch import materialize, materialize_counted

# Prior strengths, as pseudo-counts of hits, for shrinking each factor toward 1.
DOMAIN_PRIOR_HITS = 4.0
CELL_PRIOR_HITS = 40.0

# Variance of a context's log odds due to its mix of domains.
CONTEXT_VARIANCE = 0.02


@dataclass(frozen=True)
class OddsModel:
    """Hierarchical model: odds of a hit = context odds * domain factor * cell factor.

    A cell is a (domain, context) pair. Context odds come from a log-linear regression on one-hot encoded columns such
    as channel and country. Each factor is the ratio of observed to expected hits, shrunk toward 1 (a Poisson-gamma
    posterior mean). High-volume cells therefore follow their own data, sparse cells shrink toward the domain-level
    estimate, and unseen domains fall back to the context odds.
    """

    context: Sequence[str]
    regression: PipelineModel | None
    domain_effects: DataFrame
    cell_effects: DataFrame

    @classmethod
    def fit(cls, outcomes: DataFrame, context_cols: Sequence[str]) -> "OddsModel":
        """Fit the model on rows with ``domain_name``, the context columns, ``hits`` and ``log_misses``."""
        cell_keys = ["domain_name", *context_cols]
        cells = materialize(
            _aggregate_in_log_space(outcomes, cell_keys, "log_misses"), "cells"
        )
        regression = _fit_regression(cells, context_cols)
        expected = _with_context_odds(cells, regression, context_cols).selectExpr(
            "*", "log_odds + log_misses AS expected"
        )
        domain_effects = _aggregate_in_log_space(
            expected, ["domain_name"], "expected"
        ).select(
            "domain_name",
            _log_factor(F.col("expected"), DOMAIN_PRIOR_HITS).alias("domain_effect"),
        )
        cell_effect = _log_factor(F.expr("expected + domain_effect"), CELL_PRIOR_HITS)
        adjusted = lookup_join(expected, domain_effects, "domain_name")
        return cls(
            context_cols,
            regression,
            domain_effects,
            adjusted.select(*cell_keys, cell_effect.alias("cell_effect")),
        )

    def with_log_odds(self, inventory: DataFrame) -> DataFrame:
        """Add ``log_odds`` to rows with the domain and context columns. It is -inf if the training data had no hits."""
        scored = _with_context_odds(inventory, self.regression, self.context)
        scored = lookup_join(scored, self.domain_effects, "domain_name", "left")
        scored = lookup_join(
            scored,
            self.cell_effects,
            ["domain_name", *self.context],
            "left",
            nulls_match=True,
        )
        log_odds = F.expr(
            "log_odds + coalesce(domain_effect, 0) + coalesce(cell_effect, 0)"
        )
        return scored.select(
            *inventory.columns, F.coalesce(log_odds, F.lit(-math.inf)).alias("log_odds")
        )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def _fit_regression(
    cells: DataFrame, context_cols: Sequence[str]
) -> PipelineModel | None:
    """Fit a weighted ridge regression on per-context log odds, or return None if there are no hits.

    Weights are bounded so that extreme counts cannot destabilize or dominate the fit. The penalty does not grow
    with the number of contexts, so the shrinkage of a rare value depends only on its own sample size.
    """
    overall = _aggregate_in_log_space(cells, [], "log_misses").first()
    if not overall.hits:
        return None
    # Smooth with a pseudo-count of 0.5 hits at the overall odds so that contexts without hits get a finite label.
    hits = F.col("hits") + 0.5
    log_misses = _log_add_exp(
        F.col("log_misses"), F.lit(overall.log_misses + math.log(0.5 / overall.hits))
    )
    contexts = _aggregate_in_log_space(cells, context_cols, "log_misses").select(
        _context_terms(context_cols).alias("terms"),
        (F.log(hits) - log_misses).alias("label"),
        (1 / (1 / hits + CONTEXT_VARIANCE)).alias("weight"),
    )
    contexts, n_contexts = materialize_counted(contexts, "contexts")
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=n_contexts * len(context_cols)
    )
    penalty = 1 / contexts.agg(F.sum("weight")).first()[0]
    ridge = LinearRegression(
        weightCol="weight", regParam=penalty, standardization=False
    )
    return Pipeline(stages=[encoder, ridge]).fit(contexts)


def _with_context_odds(
    df: DataFrame, regression: PipelineModel | None, context_cols: Sequence[str]
) -> DataFrame:
    if regression is None:
        return df.withColumn("log_odds", F.lit(None).cast("double"))
    predictions = regression.transform(
        df.withColumn("terms", _context_terms(context_cols))
    )
    return predictions.select(*df.columns, F.col("prediction").alias("log_odds"))


def _context_terms(context_cols: Sequence[str]) -> Column:
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
            for name in context_cols
        )
    )


def _aggregate_in_log_space(
    df: DataFrame, keys: Sequence[str], log_col: str
) -> DataFrame:
    """Compute the sum of ``hits`` and the log-sum-exp of ``log_col`` per key.

    Values are first bucketed by magnitude, rescaled to fit in a double, and summed. Most keys have only one bucket.
    """
    scale = F.col("scale")
    buckets = df.groupBy(*keys, F.round(log_col, -2).alias("scale"))
    partial_sums = buckets.agg(
        total("hits"),
        F.sum(F.exp(F.col(log_col) - F.round(log_col, -2))).alias("scaled"),
    )
    log_sum = F.aggregate(
        F.collect_list(scale + F.log("scaled")), F.lit(-math.inf), _log_add_exp
    )
    return partial_sums.groupBy(*keys).agg(total("hits"), log_sum.alias(log_col))


def _log_add_exp(first: Column, second: Column) -> Column:
    """Compute ``log(exp(first) + exp(second))`` without overflow."""
    return F.greatest(first, second) + F.log1p(F.exp(-F.abs(first - second)))


def _log_factor(log_expected: Column, prior_hits: float) -> Column:
    return F.log(F.col("hits") + prior_hits) - _log_add_exp(
        log_expected, F.lit(math.log(prior_hits))
    )
