"""Test the merge operator against a row-by-row reference implementation."""

import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from bidloom.operators import joins
from bidloom.operators.merge import Merge
from bidloom.tables import INTEGER, TEXT, Table, fields
from tests.support import create_df, values

TABLE = Table("rows", fields(TEXT, "key", "colour") + fields(INTEGER, "size"))
VALUES = (["red", "red", "red", "blue", "white", None], [10, 10, 10, 9, 11, None])
ROWS_STRATEGY = st.lists(
    st.tuples(*map(st.sampled_from, ([*"abcdef", None], *VALUES))),
    min_size=30,
    max_size=70,
)


def generate_rows(count):
    """Generate random rows with enough keys to cover nearly all combinations of a few versions per key."""
    rng = random.Random(count)
    return [
        tuple(map(rng.choice, ([*map(str, range(500)), None], *VALUES)))
        for _ in range(count)
    ]


def compute_expected_merge(target, source, null_safe):
    def is_update(old, new):
        differences = (
            a != b and (null_safe or None not in (a, b)) for a, b in zip(old, new)
        )
        return old[0] is not None and old[0] == new[0] and any(differences)

    stored = Counter()
    conflicts = set()
    conflict_counts = Counter()
    for old in target:
        updates = [new for new in source if is_update(old, new)]
        if len(set(updates)) > 1:
            stored[(*old, "conflict")] += 1
            conflicts.update(updates)
        else:
            stored[(*updates[0], "updated") if updates else (*old, "unchanged")] += 1
        conflict_counts[old[0]] += len(updates) > 1
    target_keys = {old[0] for old in target} - {None}
    ambiguous = {
        (key, count, sum(new[0] == key for new in source))
        for key, count in conflict_counts.items()
        if count
    }
    return [
        stored,
        Counter(new for new in source if new[0] not in target_keys),
        Counter(conflicts),
        Counter(ambiguous),
    ]


def to_dataframe(spark, rows):
    return create_df(spark, TABLE, *(dict(zip(TABLE.columns, row)) for row in rows))


@pytest.mark.parametrize("crowd_limit", [1, 100], ids=["crowded", "uncrowded"])
@pytest.mark.parametrize("null_safe", [False, True])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@example(target=generate_rows(1000), source=generate_rows(2000))
@given(target=ROWS_STRATEGY, source=ROWS_STRATEGY)
def test_merge_matches_reference(spark, null_safe, crowd_limit, target, source):
    input_dfs = to_dataframe(spark, target), to_dataframe(spark, source)
    merge = Merge(
        *input_dfs, ["key"], ["colour", "size"], null_safe, crowd_limit=crowd_limit
    )
    results = (
        merge.stored_rows(),
        merge.new_rows(),
        merge.conflicts(),
        merge.ambiguous_keys(),
    )
    assert [Counter(values(result)) for result in results] == compute_expected_merge(
        target, source, null_safe
    )


@pytest.mark.parametrize(
    ("null_safe", "sieve_words"), [(False, 1000), (True, 1000), (False, 1)]
)
def test_prefiltered_merge_matches_reference(
    spark, monkeypatch, null_safe, sieve_words
):
    monkeypatch.setattr(joins, "MOST_SIEVE_WORDS", sieve_words)
    unchanged_rows = [(f"alike {i}", "red", None) for i in range(2000)]
    target = generate_rows(600) + unchanged_rows
    source = generate_rows(700) + unchanged_rows
    merge = Merge(
        to_dataframe(spark, target),
        to_dataframe(spark, source),
        ["key"],
        ["colour", "size"],
        null_safe,
    ).narrowed()
    results = (
        merge.stored_rows(),
        merge.new_rows(),
        merge.conflicts(),
        merge.ambiguous_keys(),
    )
    assert [Counter(values(result)) for result in results] == compute_expected_merge(
        target, source, null_safe
    )
    assert (merge.settled.count() > 1800) == (sieve_words > 1)


def test_merge_finds_single_update_on_hot_key_without_join_explosion(spark):
    count = 100_000
    target = spark.range(count).selectExpr(
        "'hot' AS key", "'red' AS colour", "bigint(NULL) AS size"
    )
    source = spark.range(count).selectExpr(
        "'hot' AS key", "if(id = 777, 'blue', 'red') AS colour", "id AS size"
    )
    merged = Merge(target, source, ["key"], ["colour", "size"]).stored_rows()
    assert values(merged.groupBy(*merged.columns).count()) == [
        ("hot", "blue", 777, "updated", count)
    ]
