import random

import pytest
from pyspark.sql import functions as F

from bidloom.llm.fingerprints import compare_versions, subtract_fingerprints
from tests.llm.corpus import EDGE_CASE_ROWS, words


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def extract_paragraphs(text):
    return {line for line in (text or "").split("\n") if words(line)}


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(1)
    pairs = [
        tuple(
            make_paragraphs(rng.sample(range(n + 3), rng.randint(n // 2, n)))
            for _ in "ab"
        )
        for n in range(150)
    ]
    pairs += [
        (make_paragraphs(range(20_000)), make_paragraphs(range(2, 20_001))),
        (make_paragraphs(range(3000)), None),
        ("a\nb\n\na", " \nb\na"),
    ]
    pairs += [
        (old_row[1], new_row[1])
        for old_row in EDGE_CASE_ROWS[:-1]
        for new_row in EDGE_CASE_ROWS[:-1]
    ]
    rows = [
        (
            *pair,
            *(
                list(extract_paragraphs(a) - extract_paragraphs(b))
                for a, b in (pair, pair[::-1])
            ),
        )
        for pair in pairs
    ]
    versions = spark.createDataFrame(
        rows, "old string, new string, gone array<string>, come array<string>"
    )
    digests = {
        name: F.sort_array(F.transform(name, lambda line: F.xxhash64(line)))
        for name in ("gone", "come")
    }
    versions = compare_versions(
        versions.withColumns({**digests, "fingerprint": F.lit(1)}), "old", ["new"]
    )
    fingerprint_diff = subtract_fingerprints(
        F.col("fingerprint"), F.col("new_fingerprint")
    )
    return versions.withColumn("stored", fingerprint_diff).collect()


def test_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = extract_paragraphs(row.old)
        new = extract_paragraphs(row.new)
        diff = row.new_difference
        assert (diff.decoded, diff.removed, diff.added) == (True, row.gone, row.come)
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.fingerprint == row.new_fingerprint) == (old == new)


def test_table_width_scales_with_diff_size_not_text_size(compared):
    small_diff_row, large_diff_row = compared[150:152]
    assert (
        small_diff_row.new_difference.width == 8
        and len(small_diff_row.fingerprint) < 1000
    )
    assert large_diff_row.new_difference.width == 2048


def test_stored_fingerprints_decode_when_initial_width_suffices(compared):
    for row in compared:
        assert row.stored.decoded == (row.new_difference.width == 8)
        assert set(row.stored.removed) <= set(row.gone) and set(
            row.stored.added
        ) <= set(row.come)
        assert not row.stored.decoded or (row.stored.removed, row.stored.added) == (
            row.gone,
            row.come,
        )


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(
        spark.createDataFrame([], "old string, new string"), "old", ["new"]
    ).isEmpty()
