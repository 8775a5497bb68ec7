import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from bidloom.llm.license_notices import PHRASES, TEMPLATES
from bidloom.llm.licenses import containment_join, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    make_document_rows,
    generate_text,
    mutate_words,
)


def tokenize_lowercase(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def expected_license_scan(doc_id, text):
    tokens = tokenize_lowercase(text)
    phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    mentions = [
        (pos, label)
        for pos in range(len(tokens))
        for label, p in phrases
        if tokens[pos : pos + len(p)] == p
    ]
    templates = [
        (label, set(pairwise(tokenize_lowercase(notice))))
        for label, notice in TEMPLATES
    ]
    stride = max(len(tokenize_lowercase(notice)) for _, notice in TEMPLATES)
    blocks = [
        (pos, set(pairwise(tokens[pos : pos + 2 * stride + 1])))
        for pos in range(0, len(tokens), stride)
    ]
    scores = {
        (pos, label, len(bigrams & block) / len(bigrams))
        for pos, block in blocks
        for label, bigrams in templates
    }
    return (
        doc_id,
        len(tokens),
        tuple(sorted(mentions)),
        tuple(sorted(match for match in scores if match[2] >= 0.8)),
    )


def test_scan_matches_brute_force_reference(spark):
    rng = random.Random(1)
    notices = [
        mutate_words(notice, n, n % 2)
        for n in range(4)
        for _, notice in (*TEMPLATES, *PHRASES)
    ]
    texts = [
        f"{generate_text(n, rng.randrange(70))} {notice} {rng.choice(notices)}"
        for n, notice in enumerate(notices)
    ]
    rows = (
        make_document_rows(
            [
                *texts,
                "the MIT",
                "License general",
                "public license",
                "MİT license, ÉMIT_LICENSE",
            ]
        )
        + EDGE_CASE_ROWS
    )
    results = scan_licenses(create_documents_df(spark, rows, 1)).collect()
    actual = Counter(
        (
            r.doc_id,
            r.n_words,
            tuple(map(tuple, r.mentions)),
            tuple(map(tuple, r.matches)),
        )
        for r in results
    )
    assert actual == Counter(expected_license_scan(*row[:2]) for row in rows)


def test_labels_common_license_notices(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "(c) Someone. ALL RIGHTS\n * RESERVED; parts under the mit-license": [
            "all-rights-reserved",
            "mit",
        ],
        "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and\n"
        "# associated documentation files": ["mit"],
        "All our rights to the reserved seats lapse with the public license plate.": [],
    }
    results = (
        scan_licenses(create_documents_df(spark, make_document_rows(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in results] == list(expected.values())


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_filters_drop_no_matches(spark, threshold):
    rng = random.Random(2)
    templates = [set(rng.sample(range(20), rng.randint(3, 10))) for _ in range(12)] + [
        set(range(20))
    ]
    blocks = [
        set(rng.choices(range(20), range(1, 21), k=rng.randrange(40)))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [(i, list(block)) for i, block in enumerate(blocks)],
        "block int, tokens array<int>",
    )
    scores = [
        (i, j, len(block & template) / len(template))
        for i, block in enumerate(blocks)
        for j, template in enumerate(templates)
    ]
    joined = containment_join(df, templates, threshold).drop("tokens")
    assert collect_multiset(joined) == Counter(
        match for match in scores if match[2] >= threshold
    )


def test_supports_full_license_texts_as_templates(spark):
    # The license texts are synthetic.
    templates = [(f"terms-{n}", generate_text(f"terms {n}", 3000)) for n in range(3)]
    texts = [
        f"{generate_text(0, 500)} {mutate_words(templates[1][1], 0, n_edits)} {generate_text(1, 4000)}"
        for n_edits in (0, 200, 500)
    ]
    results = (
        scan_licenses(create_documents_df(spark, make_document_rows(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in results] == [["terms-1"], ["terms-1"], []]
