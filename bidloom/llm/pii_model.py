"""Gradient-boosted tree classifier for PII spans, trained and calibrated with MLlib and applied as a SQL expression."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.llm.columns import or_empty
from bidloom.llm.pii_candidates import KINDS, generate_candidates
from bidloom.sources.scratch import materialize


class SpanModel(NamedTuple):
    """JSON-serializable parameters of a fitted span classifier."""

    margin_sql: str
    """SQL expression for the weighted sum of tree predictions over ``candidate.features``."""
    margins: Sequence[float]
    probabilities: Sequence[float]
    """Calibrated probability for each interval, with the ascending ``margins`` as inclusive lower bounds."""
    thresholds: Mapping[str, float]
    """Minimum probability at which each kind is redacted."""

    def probability(self, margin: Column) -> Column:
        bin_index = F.size(
            F.filter(F.lit(list(self.margins)), lambda boundary: boundary <= margin)
        )
        return F.lit([0.0, *self.probabilities])[bin_index]

    def threshold(self, kind: Column) -> Column:
        return F.map_from_arrays(
            F.lit(list(self.thresholds)), F.lit(list(self.thresholds.values()))
        )[kind]


def fit_span_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 12,
    max_depth: int = 6,
    recall_weight: float = 2.0,
) -> SpanModel:
    """Fit a span classifier on at most ``max_examples`` rows of ``(text, spans)``.

    ``spans`` lists every ground-truth ``(kind, start, end)``. Two thirds of the texts are used to train the trees.
    The rest are held out to calibrate the margins with isotonic regression and to select the threshold for each kind
    that maximizes the F-beta score, with ``recall_weight`` as beta.
    """
    sample_df = (
        examples.select(or_empty().alias("text"), "spans")
        .orderBy(F.hash("text"), "text")
        .limit(max_examples)
    )
    candidate = F.col("candidate")
    is_positive = F.exists(
        "spans",
        lambda s: (s.kind == candidate.kind)
        & (s.start == candidate.start)
        & (s.end == candidate.end),
    )
    in_base_span = F.exists(
        "candidates",
        lambda c: c.is_base & (c.start <= candidate.start) & (candidate.end <= c.end),
    )
    candidates_df = sample_df.withColumn(
        "candidates", generate_candidates(F.col("text"))
    )
    labelled_df = candidates_df.withColumn(
        "candidate", F.explode_outer("candidates")
    ).where(candidate.isNotNull() & ~in_base_span)
    labelled_df = labelled_df.select(
        "candidate",
        F.when(is_positive, 1.0).otherwise(0.0).alias("label"),
        (F.xxhash64("text") % 3 == 0).alias("held_out"),
    )
    labelled_df = materialize(labelled_df, "candidates")
    if len(labelled_df.select("label", "held_out").distinct().collect()) < 4:
        raise ValueError(
            "the examples give too few true and false candidates to fit and calibrate a model"
        )

    train_df = labelled_df.where("NOT held_out").select(
        "label", array_to_vector(candidate.features).alias("features")
    )
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=4,
        seed=0,
    )
    margin_sql = _model_to_sql(classifier.setCheckpointInterval(-1).fit(train_df))
    scored_df = labelled_df.where("held_out").select(
        "candidate.kind", "label", _margin(margin_sql).alias("margin")
    )
    scored_df = materialize(scored_df, "margins")
    calibrator = IsotonicRegression(featuresCol="margin").fit(scored_df)
    model = SpanModel(
        margin_sql, calibrator.boundaries.tolist(), calibrator.predictions.tolist(), {}
    )
    calibrated_df = scored_df.withColumn(
        "probability", model.probability(F.col("margin"))
    )
    return model._replace(
        thresholds=dict.fromkeys(KINDS, 0.5)
        | _best_thresholds(calibrated_df, recall_weight)
    )


def _margin(margin_sql: str) -> Column:
    """Evaluate the margin inside a lambda to bypass codegen, which would exceed the JVM's method size limit."""
    return F.expr(f"transform(array(candidate), candidate -> {margin_sql})[0]")


def _best_thresholds(
    calibrated_df: DataFrame, recall_weight: float
) -> dict[str, float]:
    """Return the threshold that maximizes the F-beta score for each kind with positive examples.

    Each threshold is the midpoint between the lowest probability to redact and the next lower probability.
    """
    counts_df = calibrated_df.groupBy("kind", "probability").agg(
        F.sum("label").alias("true"), F.count("*").alias("all")
    )
    kind_window = Window.partitionBy("kind")
    desc_window = kind_window.orderBy(F.desc("probability"))
    true_pos = F.sum("true").over(desc_window)
    predicted_pos = F.sum("all").over(desc_window)
    actual_pos = F.sum("true").over(kind_window)
    thresholds_df = counts_df.select(
        "kind",
        (true_pos / (recall_weight**2 * actual_pos + predicted_pos)).alias("f_score"),
        (
            (F.col("probability") + F.lead("probability", 1, 0.0).over(desc_window)) / 2
        ).alias("threshold"),
    )
    best_df = (
        thresholds_df.where("f_score > 0 AND threshold > 0")
        .groupBy("kind")
        .agg(F.max(F.struct("f_score", "threshold")))
    )
    return {kind: best["threshold"] for kind, best in best_df.collect()}


def _model_to_sql(model: GBTClassificationModel) -> str:
    def node_to_sql(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
            return f"{float(line.removeprefix('Predict:'))!r}D"
        left = node_to_sql(lines)
        _ = next(lines)
        right = node_to_sql(lines)
        return f"IF(candidate.features[{split[1]}] <= {split[2]}D, {left}, {right})"

    trees = (
        node_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
