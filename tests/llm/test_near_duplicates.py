from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm import near_duplicates
from bidloom.llm.minhash import (
    SimilarityConfig,
    shingle,
    signatures,
    filter_candidate_pairs,
)
from bidloom.llm.near_duplicates import drop_near_duplicates, link_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    make_document_rows,
    generate_text,
    mutate_words,
    words,
)


def make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


ROWS = EDGE_CASE_ROWS + make_document_rows(
    [
        *(mutate_words(generate_text("crowd", 200), n, n % 5) for n in range(150)),
        *(
            f"{generate_text('shared passage', 100)} {generate_text(n, 20)}"
            for n in range(40)
        ),
        *(make_number_sequence(5 * n, 5 * n + 100) for n in range(30)),
        # Boundary case: sharing 80 of 100 shingles meets the Jaccard threshold, but 79 does not.
        *(
            make_number_sequence(start, start + size)
            for start, size in ((1000, 104), (1000, 84), (2000, 104), (2000, 83))
        ),
        *(
            "two words",
            "two  words\n",
            "two words more",
            mutate_words(generate_text("very long", 30_000), 0, 300),
        ),
    ]
)


def expected_classes_and_links(rows, shingle_size=5, threshold=0.8):
    """Return each row's cluster members and link count, using all-pairs Jaccard similarity."""
    tokenized_docs = [words(row[1]) for row in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in tokenized_docs
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_shared / (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
            >= threshold
        ):
            link_counts.update((a, b))
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    return [(frozenset(members), link_counts[i]) for i, members in enumerate(clusters)]


def get_min_doc_id(rows, members):
    return min((rows[i][0] for i in members if rows[i][0] is not None), default=None)


def linked(rows, *similarity):
    clustered_rows = zip(rows, expected_classes_and_links(rows, *similarity))
    return Counter(
        (row[0], get_min_doc_id(rows, members), n_links)
        for row, (members, n_links) in clustered_rows
    )


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [(SimilarityConfig(), 7), (SimilarityConfig(2, 0.6), 768)],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity, block_size):
    assert collect_multiset(
        link_documents(create_documents_df(spark, ROWS), similarity, block_size)
    ) == linked(ROWS, *similarity[:2])


def expected_retained_ids(rows):
    return Counter(
        (get_min_doc_id(rows, members),)
        for members in {members for members, _ in expected_classes_and_links(rows)}
    )


@pytest.mark.parametrize("block_size", [3, 768])
def test_deduplication_keeps_one_row_per_cluster(spark, block_size):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df, block_size=block_size)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == expected_retained_ids(ROWS)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of input tile rows and linked texts for each comparison pass."""
    counts, find_links = [], near_duplicates._links

    def spy_find_links(tiles_df, *args):
        links_df = find_links(tiles_df, *args)
        counts.append((tiles_df.count(), links_df.count()))
        return links_df

    monkeypatch.setattr(near_duplicates, "_links", spy_find_links)
    return counts


def test_deduplication_scales_linearly_for_large_cluster(spark, passes):
    rows = make_document_rows(f"{generate_text('crowd', 200)} {n}" for n in range(1500))
    assert collect_multiset(
        drop_near_duplicates(create_documents_df(spark, rows), block_size=20), "doc_id"
    ) == {(0,): 1}
    # Comparing all pairs of the cluster's 75 blocks would require 75 rows per text and band.
    assert (
        sum(n_tile_rows for n_tile_rows, _ in passes)
        < 1.1 * len(rows) * SimilarityConfig().bands
    )


def test_link_counting_scales_linearly_for_dense_cluster(spark, passes):
    rows = make_document_rows(
        f"{generate_text('crowd', 200)} {n % 1500}" for n in range(1600)
    )
    links_df = link_documents(create_documents_df(spark, rows), block_size=20)
    assert collect_multiset(links_df) == Counter((n, 0, 1599) for n in range(1600))
    assert sum(n_tile_rows for n_tile_rows, _ in passes) < 2 * len(rows)


def test_finds_cross_block_links_in_skewed_bucket(spark, passes):
    passage = generate_text("passage", 150)
    core_texts = [f"{passage} {generate_text(n, 12)}" for n in range(40)]
    # Each leaf text links to exactly one core text; each paired text links only to its counterpart.
    leaf_texts = [f"{text} {generate_text(text, 30)}" for text in core_texts[:20]]
    paired_texts = [
        f"{generate_text(f'twin {n}', 40)} {passage} {suffix}"
        for n in range(20)
        for suffix in "ab"
    ]
    rows = make_document_rows(core_texts + leaf_texts + paired_texts)
    assert len(expected_retained_ids(rows)) == 21
    assert collect_multiset(
        drop_near_duplicates(create_documents_df(spark, rows), block_size=4), "doc_id"
    ) == expected_retained_ids(rows)
    assert passes[1][1] > 0


def test_least_matches_returns_min_counts_where_posterior_reaches_tolerance():
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches, n_compared):
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for step, min_matches in enumerate(SimilarityConfig().least_matches(), 1):
        assert (
            compute_posterior(min_matches - 1, 32 * step)
            < SimilarityConfig().tolerance
            <= compute_posterior(min_matches, 32 * step)
        )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 500), (35, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    texts = [
        make_number_sequence(1000 * n, 1000 * n + 4 + size)
        for n in range(500)
        for size in (100, shared)
    ]
    band_keys, minhash_values = signatures(
        *shingle(pa.array(texts), 5), SimilarityConfig()
    )
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        (shared / 100) ** 5, abs=0.015
    )
    assert (
        filter_candidate_pairs(
            band_keys[:, :0], minhash_values, 0, SimilarityConfig().least_matches()
        ).shape[1]
        == survivors
    )
