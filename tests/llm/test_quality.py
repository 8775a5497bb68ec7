import random
import re
from collections import Counter

import pytest

from bidloom.llm.quality import fit_prior, evaluate_documents, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    make_document_rows,
    generate_text,
    words,
)

MEASURES = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_measures(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    )


def junk(seed):
    return generate_text(seed, 60).replace(" ", " ## ")


def test_quality_measures_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "b", "a!", "1", "#", " ", " ", "\n", "\r\n"], k=k))
        for k in range(200)
    ]
    rows = (
        make_document_rows([*random_texts, "a " * 50_000, "x\n\n \n \nx\nx "])
        + EDGE_CASE_ROWS
    )
    assert collect_multiset(
        evaluate_documents(create_documents_df(spark, rows)), *MEASURES
    ) == Counter(expected_quality_measures(*row[:2]) for row in rows)


def test_each_rule_fails_just_past_its_threshold(spark):
    repeated_text = f"{generate_text(1, 25, 99)} {generate_text(1, 25, 99)}"
    expected = {
        generate_text(0, 50): [],
        generate_text(0, 49): ["too_short"],
        f"{repeated_text} {generate_text(2, 50)}": [],
        f"{repeated_text} {generate_text(2, 49)}": ["repeated_words"],
        generate_text(0, 50) + "#" * 5: [],
        generate_text(0, 50) + "#" * 6: ["symbols"],
        generate_text(0, 60, 99) + "\nmenu" * 3: [],
        generate_text(0, 60, 99) + "\nmenu" * 4: ["repeated_lines"],
        generate_text(0, 50) + "x" * 800: ["word_length"],
    }
    evaluated_rows = (
        evaluate_documents(create_documents_df(spark, make_document_rows(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in evaluated_rows] == [
        (rules, not rules) for rules in expected.values()
    ]


def test_blocks_host_only_with_sufficient_evidence(spark):
    fail_pass_counts = {
        "https://WWW.Spam.example/page": (40, 3),
        "unlucky": (2, 1),
        None: (30, 1),
    }
    fail_pass_counts |= {f"host {n}": (n % 4, 30) for n in range(40)}
    text_host_pairs = [
        (make_text(f"{host} {n}"), host)
        for host, counts in fail_pass_counts.items()
        for make_text, count in zip(
            (junk, lambda seed: generate_text(seed, 60)), counts
        )
        for n in range(count)
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(text_host_pairs)]
    )
    assert collect_multiset(
        evaluate_documents(docs_df).where("host_blocked"), "host", "kept"
    ) == {("spam.example", False): 43}
    expected = {
        (host,): n_passing
        for host, (_, n_passing) in list(fail_pass_counts.items())[1:]
    }
    assert collect_multiset(filter_by_quality(docs_df), "source") == expected


def test_fit_prior_recovers_known_beta_distribution(spark):
    rng = random.Random(2)
    doc_counts = [rng.randint(5, 200) for _ in range(3000)]
    host_stats = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in doc_counts
    ]
    prior = fit_prior(
        spark.createDataFrame(host_stats, "documents long, failures long")
    )
    assert prior == pytest.approx((0.2, 1 / 11), rel=0.1)


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, (-4, "short", "b")])
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id", "text", "source") == Counter(
        row for row in EDGE_CASE_ROWS if len(words(row[1])) >= 50
    )
