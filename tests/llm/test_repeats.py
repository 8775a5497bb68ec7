import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm.batches import counts_to_offsets
from bidloom.llm.bwt import build_suffix_array
from bidloom.llm.queries import repeated_passages
from bidloom.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    make_document_rows,
    generate_text,
    mutate_words,
)


def expected_without_repeats(rows, min_bytes):
    texts = [(text or "").encode() for _, text, *_ in rows]
    ngram_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if ngram_counts[text[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()


def assert_matches_reference(spark, rows, min_bytes, **options):
    result_rows = remove_repeats(
        create_documents_df(spark, rows), min_bytes, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in result_rows
    )
    assert actual == Counter(expected_without_repeats(rows, min_bytes))


def expected_passages(rows, min_words):
    tokenized_docs = [tuple((text or "").encode().split()) for _, text, *_ in rows]
    ngram_counts = Counter(
        tokens[i : i + min_words]
        for tokens in tokenized_docs
        for i in range(len(tokens) - min_words + 1)
    )
    for tokens in tokenized_docs:
        repeat_mask = np.zeros(len(tokens), bool)
        for i in range(len(tokens) - min_words + 1):
            if ngram_counts[tokens[i : i + min_words]] > 1:
                repeat_mask[i : i + min_words] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        yield tuple(zip(boundaries[::2], boundaries[1::2]))


def assert_passages_match_reference(spark, rows, min_bytes, passage_words, **options):
    result_rows = remove_repeats(
        create_documents_df(spark, rows),
        min_bytes,
        passage_words=passage_words,
        **options,
    ).collect()
    actual = Counter(
        (
            (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept),
            tuple(map(tuple, row.passages)),
        )
        for row in result_rows
    )
    assert actual == Counter(
        zip(
            expected_without_repeats(rows, min_bytes),
            expected_passages(rows, passage_words),
        )
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 2, 5]), min_size=1, max_size=14), min_size=1
    ),
    st.integers(1, 30),
)
def test_suffix_array_bwt_and_lcp_match_brute_force(
    tmp_path_factory, strings, block_rows
):
    symbols = sum(strings, [])
    offsets = counts_to_offsets(list(map(len, strings)))
    suffixes = sorted(
        (
            symbols[position:stop],
            position,
            symbols[position - 1] if position > start else 0,
        )
        for start, stop in pairwise(offsets)
        for position in range(start, stop)
    )
    lcp_array = [
        0,
        *(
            len(os.path.commonprefix([previous[0], current[0]]))
            for previous, current in pairwise(suffixes)
        ),
    ]
    scratch_dir = tmp_path_factory.getbasetemp() / "suffixes"
    rows = build_suffix_array(np.array(symbols), offsets, str(scratch_dir), block_rows)
    assert rows.tolist() == [
        (position, bwt_symbol, lcp)
        for (_, position, bwt_symbol), lcp in zip(suffixes, lcp_array)
    ]
    assert not list(scratch_dir.iterdir())


def test_400_byte_repeats_match_brute_force(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=20_000))
    boundary_cases = [
        f"{'<' * (n % 9)}{letters[500 * n : 500 * n + 395 + n]}>" for n in range(20)
    ]
    near_duplicates = [
        mutate_words(generate_text("original", 600), n, n) for n in range(12)
    ]
    overlapping = [
        "a" * 400,
        "b" * 401,
        "c" * 300_000,
        "xyz" * 134,
        "uvw" * 135,
        generate_text("twice", 70) * 2,
    ]
    periodic = [generate_text("period", n_words, 99) * 30 for n_words in (2, 9, 30)]
    assert_matches_reference(
        spark,
        make_document_rows(
            [letters, *boundary_cases, *near_duplicates, *overlapping, *periodic]
        )
        + EDGE_CASE_ROWS,
        400,
    )


@pytest.mark.parametrize(("span", "crowd"), [(16, 10**6), (21, 3)])
def test_dense_repeats_match_brute_force_regardless_of_anchor_skew(spark, span, crowd):
    rng = random.Random(span)
    texts = ["".join(rng.choices("aaaé", k=rng.randrange(90))) for _ in range(120)]
    assert_matches_reference(spark, make_document_rows(texts), span, crowd=crowd)


def test_reports_duplicate_passage_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {over_limit} two",
        over_limit.replace(" ", "\n"),
        f"three {at_limit}",
        f"{at_limit} four",
        generate_text("clean", 200),
    ]
    create_documents_df(spark, make_document_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = repeated_passages(spark, str(tmp_path))
    expected = [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    assert collect_multiset(
        result_df, "doc_id", "n_removed", "n_passage_words"
    ) == Counter(expected)


def test_51_word_passages_match_brute_force(spark):
    source_words = generate_text("source", 2000).split()
    boundary_cases = [
        " ".join(["<"] * (n % 9) + source_words[100 * n : 100 * n + 46 + n] + [">"])
        for n in range(12)
    ]
    near_duplicates = [
        mutate_words(generate_text("original", 600, 5 + n % 2), n, n) for n in range(12)
    ]
    overlapping = [
        "a " * 51,
        "b " * 52,
        "c\t " * 100_000,
        "x y z " * 17,
        "u v w " * 18,
        f"{generate_text('twice', 70)} " * 2,
    ]
    periodic = [
        f"{generate_text('period', n_words, 99)} " * 30 for n_words in (2, 9, 30)
    ]
    texts = [
        " ".join(source_words),
        *boundary_cases,
        *near_duplicates,
        *overlapping,
        *periodic,
    ]
    assert_passages_match_reference(
        spark, make_document_rows(texts) + EDGE_CASE_ROWS, 400, 51
    )


@pytest.mark.parametrize(("passage_words", "crowd"), [(9, 10**6), (12, 3)])
def test_dense_passages_match_brute_force_regardless_of_anchor_skew(
    spark, passage_words, crowd
):
    rng = random.Random(passage_words)
    texts = [
        "".join(rng.choices(["a ", "a\n", "a  ", "é "], k=rng.randrange(50)))
        for _ in range(120)
    ]
    assert_passages_match_reference(
        spark, make_document_rows(texts), 21, passage_words, crowd=crowd
    )


def test_null_and_blank_texts_have_no_passages(spark):
    assert_passages_match_reference(
        spark, make_document_rows([None, "", " \n", " " * 500]), 400, 51
    )
