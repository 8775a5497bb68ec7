"""Test the join, window, graph and similarity operators against reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bidloom.operators import joins
from bidloom.operators.baskets import count_co_occurrences
from bidloom.operators.graph import connected_components, page_rank
from bidloom.operators.joins import lookup_join
from bidloom.operators.similarity import find_one_edit_pairs, find_similar_sets
from bidloom.operators.windows import DistributedWindow
from tests.support import (
    NO_COALESCE_CONF,
    SHUFFLE_JOIN_CONF,
    NO_AQE_CONF,
    get_max_partition_share,
    settings,
    values,
)

AQE_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame with half its rows on one key, and a lookup whose last step groups by the join key."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    df = spark.range(0, 20_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 1, nullif(id % 997, 3)) AS key", "md5(string(id))"
    )
    return (
        df,
        spark.range(1500)
        .selectExpr("nullif(id % 500, 7) AS key")
        .groupBy("key")
        .count(),
    )


@pytest.mark.parametrize(
    "session", [SHUFFLE_JOIN_CONF, NO_AQE_CONF], ids=["split", "salted"]
)
def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, session):
    df, lookup = skewed
    with settings(spark, session):
        assert get_max_partition_share(df.join(lookup, "key", "left")) > 0.5
        assert get_max_partition_share(lookup_join(df, lookup, "key", "left")) < 0.25
        df, lookup = (lookup_join(side, lookup, "key", "left_semi") for side in skewed)
        assert get_max_partition_share(lookup_join(df, lookup, "key", "left")) < 0.25


@pytest.mark.parametrize("session", [{}, NO_AQE_CONF], ids=["adaptive", "salted"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, how, session):
    df, lookup = skewed
    lookup = lookup.union(lookup.where("key < 5")).withColumn(
        "key", F.col("key").cast("int")
    )
    with settings(spark, session):
        assert values(lookup_join(df, lookup, "key", how)) == values(
            df.join(lookup, "key", how)
        )


def test_lookup_join_handles_skew_hidden_by_averaged_shuffle_block_sizes(spark, skewed):
    context_conf = spark._jsc.sc().conf()
    factor_key = "spark.shuffle.accurateBlockSkewedFactor"
    original_factor = context_conf.get(factor_key, "-1")
    context_conf.set(factor_key, "-1")
    try:
        with settings(
            spark,
            SHUFFLE_JOIN_CONF
            | {"spark.sql.shuffle.partitions": "2001"}
            | AQE_COALESCE_CONF,
        ):
            assert get_max_partition_share(lookup_join(*skewed, "key", "left")) < 0.1
    finally:
        context_conf.set(factor_key, original_factor)


def test_salts_all_hot_keys_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    df = spark.range(0, 1500 * 4, 1, 4).selectExpr("id % 1500 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "1500"}):
        salted, _ = joins._salt_hot_keys(df, df, ["key"])
    assert salted.distinct().count() == 1500 * 4


def test_null_keys_match_only_in_null_safe_join(skewed):
    assert lookup_join(*skewed, "key").where("key IS NULL").isEmpty()
    assert (
        lookup_join(*skewed, "key", nulls_match=True).where("key IS NULL").count() == 11
    )


@pytest.mark.parametrize("groups", [["team"], []])
def test_distributed_window_matches_native_window(spark, groups):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, 0, nullif(id % 7, 2)) AS team",
        "xxhash64(id) AS turn",
        "id AS points",
        "nullif(id % 4, 0) AS tag",
    )
    distributed = DistributedWindow(groups, ["turn"])
    native = Window.partitionBy(*groups).orderBy("turn")
    with settings(spark, NO_COALESCE_CONF):
        blocks = distributed.split(df)
    assert max(count for _, count in values(blocks.groupBy("_block").count())) < 750

    points, tag = F.col("points"), F.col("tag")
    window_exprs = {
        "number": (distributed.row_number(), F.row_number().over(native)),
        "so_far": (distributed.running_sum(points), F.sum(points).over(native)),
        "in_all": (
            distributed.group_sum(points),
            F.sum(points).over(Window.partitionBy(*groups)),
        ),
        "before": (distributed.previous(tag), F.lag(tag).over(native)),
        "after": (distributed.following(tag), F.lead(tag).over(native)),
    }
    actual = distributed.apply(
        blocks, **{name: pair[0] for name, pair in window_exprs.items()}
    )
    expected = df.withColumns({name: pair[1] for name, pair in window_exprs.items()})
    assert values(actual, *expected.columns) == values(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    dirty_edges = [(-1, -2), (5000, 5000), (None, 1), (5001, None)]
    components = defaultdict(set)
    for node, label in values(
        connected_components(
            spark.createDataFrame(edges + dirty_edges, "src long, dst long")
        )
    ):
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        {-1, -2, -3},
        set(range(300)),
        set(range(1000, 1200)),
    ]
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    rng = random.Random(2)
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in combinations(range(12), 2)
        if a == 0 or rng.random() < 0.2
    ]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    out_weights = [
        sum(weight for a, _, weight in directed_edges if a == node)
        for node in range(12)
    ]
    scores = [1 / 12] * 12
    for _ in range(iterations):
        inflows = [
            sum(
                scores[a] * w / out_weights[a]
                for a, b, w in directed_edges
                if b == node
            )
            for node in range(12)
        ]
        scores = [0.15 / 12 + 0.85 * inflow for inflow in inflows]
    ranked = page_rank(
        spark.createDataFrame(edges, "src long, dst long, weight long"), iterations
    )
    assert [score for _, score in values(ranked)] == pytest.approx(scores, rel=1e-12)


def test_co_occurrences_match_brute_force(spark):
    rng = random.Random(6)
    items = [-5, 0, 3, 7, 2**53 + 1, 2**53 + 2]
    baskets = [rng.sample(items, rng.randint(0, 4)) for _ in range(9000)] + [None]
    expected = Counter(
        pair for basket in baskets for pair in product(basket or [], repeat=2)
    )
    df = spark.createDataFrame(
        [(basket,) for basket in baskets], "basket array<long>"
    ).repartition(2)
    assert {
        (a, b): count for a, b, count in values(count_co_occurrences(df, [99, *items]))
    } == expected


def test_one_edit_pairs_match_brute_force(spark):
    def get_deletions(text):
        return {text[:i] + text[i + 1 :] for i in range(len(text))}

    def is_one_edit_apart(a, b):
        return (
            sum(x != y for x, y in zip(a, b)) == 1
            if len(a) == len(b)
            else a in get_deletions(b) or b in get_deletions(a)
        )

    texts = [
        "".join(letters)
        for length in range(4)
        for letters in product("aé😀", repeat=length)
    ]
    texts += ["xy" * 200, "xy" * 200 + "z", "xy" * 100 + "yy" + "xy" * 99, "yx" * 200]
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "a string")
    expected = sorted(
        (a, b) for a, b in product(texts, texts) if is_one_edit_apart(a, b)
    )
    with_oversized_text = df.union(spark.sql("SELECT repeat('xy', 1000000)"))
    assert (
        values(find_one_edit_pairs(with_oversized_text, "a", df.toDF("b"), "b"))
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "min_shared", "small_size"),
    [(0.5, 3, 20), (0.5, 4, 6), (0.3, 1, 4), (1, 2, 3)],
)
def test_similar_sets_match_brute_force(spark, threshold, min_shared, small_size):
    rng = random.Random(3)
    sets = [
        set(rng.choices(range(14), range(14, 0, -1), k=rng.randint(1, 12)))
        for _ in range(120)
    ]
    sets += sets[:5]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= min_shared and len(x & y) / len(x | y) >= threshold
    ]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    members = spark.createDataFrame(rows, "set_id long, item long")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            values(find_similar_sets(members, threshold, min_shared, small_size))
            == expected
            != []
        )


def test_items_common_to_all_sets_generate_no_candidate_pairs(spark):
    # A self-join on the three common items would produce billions of rows.
    members = spark.range(50_000).selectExpr(
        "id AS set_id", "explode(sequence(-3, 2)) AS slot"
    )
    members = members.selectExpr(
        "set_id", "if(slot < 0, slot, greatest(set_id, 1) * 3 + slot) AS item"
    )
    assert values(find_similar_sets(members, 0.5, 3)) == [(0, 1, 6, 1.0)]


def test_small_sets_of_frequent_items_avoid_join_explosion(spark):
    # Each item appears in about 1,300 sets, so joining on single items would produce a hundred million rows.
    rng = random.Random(8)
    sets = [sorted(rng.sample(range(300), 4)) for _ in range(100_000)]
    inverted_index = defaultdict(list)
    for set_id, items in enumerate(sets):
        for triple in combinations(items, 3):
            inverted_index[triple].append(set_id)
    expected = {
        pair for set_ids in inverted_index.values() for pair in combinations(set_ids, 2)
    }
    sets_df = spark.createDataFrame(
        pyarrow.table({"set_id": range(len(sets)), "items": sets})
    )
    pairs = find_similar_sets(
        sets_df.selectExpr("set_id", "explode(items) AS item"), 0.5, 3
    )
    assert values(pairs, "set_a", "set_b") == sorted(expected)
