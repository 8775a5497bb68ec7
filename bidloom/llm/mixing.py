"""Mix sources to target weights by sampling whole documents, fitting each budget as a subset sum problem."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.columns import or_empty, extract_words
from bidloom.llm.storage import settle
from bidloom.operators.joins import lookup_join
from bidloom.operators.windows import DistributedWindow

Weights = Mapping[str | None, float] | Sequence[float]
SIZE_CLASS_KEYS = ["source", "size"]


def word_count() -> Column:
    return F.size(extract_words(or_empty()))


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return ``(row, source, size, source_size, target, copies)``, giving each row's number of copies in the mix.

    ``docs`` must have ``doc_id`` and ``source``; ``row`` is a struct of all its columns. ``budget`` times the total
    size is allocated to the sources by weight. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed to the other sources. ``weights`` is either a mapping from source to weight (default
    0), or a sequence assigned round-robin to the sources in code point order, nulls last.

    Each source is repeated for as many full epochs as fit its target. For the remainder, :func:`fit_budget` sets a
    quota per document size, which is filled by seeded sampling. Null is treated as a regular source, rows of null or
    zero size are never selected, and rows with the same id, including null, are sampled individually in input order.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.struct(
            F.xxhash64(F.lit(seed), "doc_id"), F.monotonically_increasing_id()
        ).alias("lot"),
    )
    rows = settle(rows, "sized")
    size_classes = settle(rows.groupBy(*SIZE_CLASS_KEYS).count(), "sizes")
    sources = size_classes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = _allocate_targets(
        settle(_add_source_weights(sources, weights), "sources"), budget, max_epochs
    )
    quotas = settle(
        _allocate_quotas(
            lookup_join(size_classes, targets, "source", nulls_match=True), seed
        ),
        "quotas",
    )
    cutoffs = lookup_join(
        quotas,
        _sampling_cutoffs(rows, quotas),
        SIZE_CLASS_KEYS,
        "left",
        nulls_match=True,
    )
    is_sampled = F.coalesce(F.col("lot") <= F.col("last_lot"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + is_sampled.cast("long")
    ).otherwise(0)
    plan = lookup_join(
        rows, settle(cutoffs, "draws"), SIZE_CLASS_KEYS, nulls_match=True
    )
    return plan.select(
        "row", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each planned row ``copies`` times and restore its original columns."""
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def fit_budget(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int = 0,
    reserve: int = 1 << 14,
) -> np.ndarray:
    """Return how many of the ``counts[i]`` documents of each size to select to get closest to the budget.

    ``sizes`` must be ascending. All but a reserve is allocated by sampling the same fraction of every size. This
    preserves the size distribution and makes the cost of the knapsack for the remainder independent of the budget.
    """
    if budget <= 0:
        return np.zeros_like(counts)
    rng = np.random.default_rng(seed)
    fraction = max(budget - max(reserve, 2 * sizes[-1]), 0) / (sizes @ counts)
    selected = np.diff(
        np.floor(np.cumsum(counts) * fraction + rng.random()), prepend=0
    ).astype(np.int64)
    return selected + _knapsack(
        sizes, counts - selected, int(budget - sizes @ selected), rng
    )


def _knapsack(
    sizes: np.ndarray, counts: np.ndarray, target: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum by binary splitting of each count into 0/1 items of 1, 2, 4, ... documents."""
    reachable = np.zeros(target + min(target, sizes[-1]) + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    items = []
    for i in rng.permutation(np.flatnonzero(sizes)):
        remaining = min(counts[i], (len(reachable) - 1) // sizes[i])
        n_docs = 1
        while remaining and not reachable[target]:
            weight = n_docs * sizes[i]
            new_sums = weight + np.flatnonzero(
                reachable[:-weight] & ~reachable[weight:]
            )
            reachable[new_sums], backpointers[new_sums] = True, len(items)
            items.append((i, n_docs))
            remaining -= n_docs
            n_docs = min(2 * n_docs, remaining)

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - target))]
    selected = np.zeros_like(counts)
    while total:
        i, n_docs = items[backpointers[total]]
        selected[i] += n_docs
        total -= n_docs * sizes[i]
    return selected


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    window = DistributedWindow([], ["unnamed", "source"])
    ranked = window.apply(
        window.split(sources.withColumn("unnamed", F.isnull("source"))),
        rank=window.row_number(),
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: raise the size per unit of weight until uncapped sources use up the budget."""
    weight = F.col("weight")
    cap = max_epochs * F.col("source_size")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            budget * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(weight * level, cap).alias("target")
            )
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _allocate_quotas(size_classes: DataFrame, seed: int) -> DataFrame:
    """Add the full ``epochs`` and each size's ``quota``. A source of n words has at most sqrt(2n) + 1 distinct sizes."""

    def fit_source(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        epochs, remainder = divmod(
            round(source["target"][0].as_py()), max(source["source_size"][0].as_py(), 1)
        )
        quota = fit_budget(
            source["size"].to_numpy(), source["count"].to_numpy(), remainder, seed
        )
        with_epochs = source.drop_columns("count").append_column(
            "epochs", pa.array(np.full(len(source), epochs))
        )
        return with_epochs.append_column("quota", pa.array(quota))

    schema = "source string, size long, source_size long, target double, epochs long, quota long"
    return size_classes.groupBy("source").applyInArrow(fit_source, schema)


def _sampling_cutoffs(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the highest sampling key (``lot``) within quota per source and size. Groups may be arbitrarily skewed."""
    window = DistributedWindow(SIZE_CLASS_KEYS, ["lot"])
    positive_quotas = quotas.where("quota > 0").select(*SIZE_CLASS_KEYS, "quota")
    candidates = lookup_join(
        rows.select(*SIZE_CLASS_KEYS, "lot"),
        positive_quotas,
        SIZE_CLASS_KEYS,
        nulls_match=True,
    )
    ranked = window.apply(window.split(candidates), rank=window.row_number())
    return ranked.where("rank = quota").select(
        *SIZE_CLASS_KEYS, F.col("lot").alias("last_lot")
    )
