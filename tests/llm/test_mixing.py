from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidloom.llm.mixing import apply_mix, fit_budget, plan_mix, word_count
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    words,
)


def create_sized_df(spark, **counts):
    """Create the given number of rows for each source, with sizes cycling from 1 to 100."""
    sources = F.lit(
        [
            None if name == "null" else name
            for name, count in counts.items()
            for _ in range(count // 100)
        ]
    )
    df = spark.range(sum(counts.values())).selectExpr(
        "id AS doc_id", "id % 100 + 1 AS words"
    )
    return df.withColumn("source", sources[F.expr("int(doc_id div 100)")])


def collect_totals_by_source(plan):
    totals = plan.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    return {source: (target, total) for source, target, total in totals.collect()}


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_matches_brute_force_optimum(histogram, budget_fraction):
    sizes, counts = np.array(sorted(histogram.items())).T
    budget = int(budget_fraction * (sizes @ counts))
    selected_counts = fit_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    candidates = product(*map(range, counts + 1))
    assert abs(sizes @ selected_counts - budget) == min(
        abs(sizes @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_and_preserves_size_distribution():
    sizes = np.arange(5000)
    counts = 10**10 // (sizes + 1) ** 2
    budget = int(sizes @ counts) // 3
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(np.full(5000, 1 / 3), abs=0.02)


def test_caps_targets_and_redistributes_excess_iteratively(spark):
    # In code point order, Z, a, é and null get weights 3, 1, 2 and 3. Z is capped first, é only after Z's excess is added.
    plan = plan_mix(
        create_sized_df(spark, a=1000, null=1400, Z=100, é=600),
        F.col("words"),
        (3, 1, 2),
        1.5,
        2,
    )
    expected_hundreds = {"Z": 2, "é": 12, "a": 8.125, None: 24.375}
    assert collect_totals_by_source(plan) == {
        source: (5050 * n, round(5050 * n)) for source, n in expected_hundreds.items()
    }
    assert set(collect_multiset(plan, "source", "copies")) == {
        ("Z", 2),
        ("é", 2),
        ("a", 0),
        ("a", 1),
        (None, 1),
        (None, 2),
    }


def test_named_weights_exclude_unlisted_sources_and_sampling_depends_only_on_seed(
    spark,
):
    df = create_sized_df(spark, a=800, b=800, c=400)
    baseline, repartitioned, reseeded = (
        plan_mix(
            df.repartition(partitions), F.col("words"), {"a": 1, "b": 3}, 0.4, seed=seed
        )
        for partitions, seed in ((1, 0), (5, 0), (1, 1))
    )
    assert collect_totals_by_source(baseline) == {
        "a": (10_100, 10_100),
        "b": (30_300, 30_300),
        "c": (0, 0),
    }
    assert (
        collect_multiset(baseline)
        == collect_multiset(repartitioned)
        != collect_multiset(reseeded)
    )


def test_samples_edge_case_and_duplicate_rows_individually(spark):
    rows = EDGE_CASE_ROWS + [(7, "three more words", "copies")] * 1000
    docs = create_documents_df(spark, rows)
    plan = plan_mix(docs, word_count(), (1,), budget=0.1, max_epochs=2)
    assert collect_multiset(plan, "row.doc_id", "size") == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    target, sampled_words = collect_totals_by_source(plan)["copies"]
    assert 1000 < target < 2000 and abs(sampled_words - target) <= 2
    mixed = apply_mix(plan)
    assert mixed.columns == docs.columns
    assert collect_multiset(mixed, "doc_id") == {
        (7,): sampled_words // 3,
        (-4,): 6,
        (None,): 4,
        (2**63 - 1,): 2,
    }
