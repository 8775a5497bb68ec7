"""Exact similarity joins that use selective blocking keys to avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.operators.windows import DistributedWindow
from bidloom.sources.scratch import materialize

PAIR_COLUMNS = ["small", "large", "small_size", "large_size"]
ITEMS_PER_KEY = 3


def find_one_edit_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all distinct row pairs whose strings differ by one inserted, deleted or substituted code point.

    Each string is keyed by itself and its single-character deletion variants. Two different strings have edit
    distance 1 if and only if one is a variant of the other, or both give the same variant at the same position.
    Each key covers almost the whole string, so common prefixes and suffixes do not cause join skew.
    The two sides must have different column names, and the smaller should be ``left``.
    """
    left_pos = F.col(f"{left_col}_at")
    right_pos = F.col(f"{right_col}_at")
    left = left.where(
        F.length(left_col) <= right.select(F.max(F.length(right_col))).scalar() + 1
    )
    right = _filter_by_prefix_or_suffix(
        right, right_col, left.select(F.col(left_col).alias(right_col))
    )
    # Spark's size estimates ignore the explode, so without the hint it might broadcast a large side.
    return (
        _generate_deletion_variants(left, left_col)
        .join(_generate_deletion_variants(right, right_col).hint("merge"), "form")
        .where((left_pos == right_pos) | (left_pos == 0) | (right_pos == 0))
        .where(F.levenshtein(left_col, right_col, 1) == 1)
        .select(*left.columns, *right.columns)
        .distinct()
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_overlap: int = 1, max_small_size: int = 20
) -> DataFrame:
    """Return all set pairs with a Jaccard similarity of at least ``threshold`` and ``min_overlap`` or more common items.

    ``members`` holds distinct non-null ``(set_id, item)`` rows. The result has ``set_a < set_b``,
    ``shared`` and ``similarity``.

    Candidates come from prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
    duplicate detection", 2008): with items sorted by ascending frequency, similar sets must have overlapping
    prefixes. A set's most frequent items therefore generate no candidates, but still count during verification.
    Sets of up to ``max_small_size`` items often have no rare item, so they are joined to each other on multi-item
    keys. Larger sets are never collected into one row or task. ``max_small_size`` does not affect the result.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    item_counts = members.groupBy("item").agg(F.count("*").alias("popularity"))
    window = DistributedWindow(["set_id"], ["popularity", "item"])
    members = window.split(lookup_join(members, item_counts, "item"))
    ranked = window.apply(
        members, position=window.row_number(), size=window.group_sum(F.lit(1))
    )
    ranked = materialize(
        ranked.select("item", "set_id", "size", "position").where(
            f"size >= {min_overlap}"
        ),
        "ranked",
    )

    small_overlaps = _count_small_set_overlaps(
        ranked.where(F.col("size") <= max_small_size), min_jaccard, min_overlap
    )
    large_overlaps = _count_large_set_overlaps(
        ranked.where(_meets_min_ratio("size", min_jaccard, F.lit(max_small_size))),
        min_jaccard,
        max_small_size,
    )
    return (
        small_overlaps.unionByName(large_overlaps)
        .where(
            (F.col("shared") >= min_overlap)
            & _meets_jaccard_threshold("shared", min_jaccard)
        )
        .select(
            F.least("small", "large").alias("set_a"),
            F.greatest("small", "large").alias("set_b"),
            "shared",
            F.expr("shared / (small_size + large_size - shared)").alias("similarity"),
        )
    )


def _count_small_set_overlaps(
    ranked: DataFrame, threshold: Fraction, min_overlap: int
) -> DataFrame:
    """Count the common items of candidate pairs of small sets.

    If two sets share at least n items, their first k common items lie in the prefix that excludes each set's
    last n - k. Each set is keyed by every k-combination of that prefix. To avoid duplicates, a pair is kept
    only for the key made of its first k common items.
    """
    key_size = min(min_overlap, ITEMS_PER_KEY)
    sorted_items = F.sort_array(F.collect_list(F.struct("position", "item")))["item"]
    sets = ranked.groupBy("set_id", "size").agg(sorted_items.alias("items"))

    def generate_join_keys(side: str, min_ratio: Fraction) -> DataFrame:
        required_overlap = F.expr(
            f"(size * {min_ratio.numerator} + {min_ratio.denominator - 1}) div {min_ratio.denominator}"
        )
        max_unmatched = (
            F.col("size") - F.greatest(required_overlap, F.lit(min_overlap))
        ).cast("int")
        combinations = sets.withColumn("place0", F.lit(0))
        for i in range(1, key_size + 1):
            positions = F.sequence(F.col(f"place{i - 1}") + 1, max_unmatched + i)
            combinations = combinations.withColumn(f"place{i}", F.explode(positions))
        key = F.array(
            *(F.element_at("items", F.col(f"place{i}")) for i in range(1, key_size + 1))
        )
        return combinations.select(key, "set_id", "size", "items").toDF(
            "key", side, f"{side}_size", f"{side}_items"
        )

    sides = generate_join_keys("large", threshold), generate_join_keys(
        "small", 2 * threshold / (1 + threshold)
    )
    intersection = F.array_intersect("small_items", "large_items")
    pairs = lookup_join(*sides, "key").where(
        _is_ordered() & (F.slice(intersection, 1, key_size) == F.col("key"))
    )
    return pairs.select(
        *PAIR_COLUMNS, F.size(intersection).cast("long").alias("shared")
    )


def _count_large_set_overlaps(
    ranked: DataFrame, threshold: Fraction, max_small_size: int
) -> DataFrame:
    # Positional filter: the overlap cannot exceed the number of items from the first common item onwards.
    suffix_sizes = ranked.select(
        "item", "set_id", "size", (F.col("size") - F.col("position") + 1).alias("rest")
    )
    small_prefixes = suffix_sizes.where(
        _meets_min_ratio("rest", 2 * threshold / (1 + threshold), F.col("size"))
    )
    large_prefixes = suffix_sizes.where(
        _meets_min_ratio("rest", threshold, F.col("size"))
        & (F.col("size") > max_small_size)
    )
    candidates = (
        lookup_join(
            large_prefixes.toDF("item", "large", "large_size", "large_rest"),
            small_prefixes.toDF("item", "small", "small_size", "small_rest"),
            "item",
        )
        .withColumn("at_most", F.least("small_rest", "large_rest"))
        .where(_is_ordered() & _meets_jaccard_threshold("at_most", threshold))
        .select(*PAIR_COLUMNS)
        .distinct()
    )
    items = ranked.select("set_id", "item")
    candidate_items = lookup_join(candidates, items.toDF("small", "item"), "small")
    common_items = lookup_join(
        candidate_items, items.toDF("large", "item"), ["large", "item"], "left_semi"
    )
    return common_items.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def _is_ordered() -> Column:
    return F.struct("small_size", "small") < F.struct("large_size", "large")


def _meets_jaccard_threshold(overlap_col: str, threshold: Fraction) -> Column:
    return _meets_min_ratio(
        overlap_col,
        threshold,
        F.col("small_size") + F.col("large_size") - F.col(overlap_col),
    )


def _filter_by_prefix_or_suffix(
    df: DataFrame, text_col: str, other_df: DataFrame
) -> DataFrame:
    """Keep rows whose first or second half is the prefix or suffix of a similar-length string in ``other_df``.

    A single edit leaves one half of a string intact, so no matches are lost.
    """
    half_hashes_sql = f"explode(array(xxhash64(_n, left(`{text_col}`, _n div 2)), xxhash64(-_n, right(`{text_col}`, _n - _n div 2))))"
    candidate_lengths = F.expr(
        f"explode(sequence(length(`{text_col}`) - 1, length(`{text_col}`) + 1))"
    )
    other_hashes = (
        other_df.withColumn("_n", candidate_lengths)
        .select(F.expr(half_hashes_sql).alias("_half"))
        .distinct()
    )
    hashed_df = df.withColumn("_n", F.length(text_col)).withColumn(
        "_half", F.expr(half_hashes_sql)
    )
    return lookup_join(hashed_df, other_hashes, "_half", "left_semi").select(
        *df.columns
    )


def _generate_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Return one hashed variant per string and deleted position; position 0 is the original string."""
    text = F.col(text_col)
    pos = F.col(f"{text_col}_at")
    positions = df.withColumn(
        f"{text_col}_at", F.explode(F.sequence(F.lit(0), F.length(text)))
    )
    return positions.withColumn(
        "form", F.xxhash64(F.concat(F.left(text, pos - 1), F.substr(text, pos + 1)))
    )


def _meets_min_ratio(count_col: str, min_ratio: Fraction, total: Column) -> Column:
    """Test ``count_col >= min_ratio * total`` in integer arithmetic, so rounding cannot drop a pair at the threshold."""
    return F.col(count_col) * min_ratio.denominator >= total * min_ratio.numerator
