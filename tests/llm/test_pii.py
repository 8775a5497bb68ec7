"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re
from collections import Counter

import pytest

from bidloom.llm.pii import find_personal_data, redact_personal_data, stock_model
from bidloom.llm.pii_examples import generate_synthetic_examples
from bidloom.llm.pii_model import fit_span_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    make_document_rows,
)
from tests.support import get_physical_plan


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_base_spans(text):
    matches = [
        (kind, m)
        for kind, (pattern, _) in BASE_RULES.items()
        for m in re.finditer(pattern, text or "")
    ]
    return tuple(
        sorted(
            ((kind, *m.span()) for kind, m in matches if BASE_RULES[kind][1](m[0])),
            key=lambda s: s[1],
        )
    )


def collect_detected_spans(spark, rows):
    detections = (
        find_personal_data(create_documents_df(spark, rows), stock_model(spark))
        .select("row.doc_id", "spans")
        .collect()
    )
    return [
        (doc_id, tuple(span[:3] for span in spans if span.is_base))
        for doc_id, spans in detections
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"0123456789....  --+()@aZ_😀é\n",
        "a@b.c",
        "1.2.",
        "0255",
        "256",
        "+49 30",
        "4111 1111 1111 1111",
    ]
    rows = (
        make_document_rows(
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)
        )
        + EDGE_CASE_ROWS
    )
    expected = [(doc_id, expected_base_spans(text)) for doc_id, text, _ in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(BASE_RULES)
    assert Counter(collect_detected_spans(spark, rows)) == Counter(expected)


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    pathological_texts = [
        "a" * 500_000 + " @ 1",
        "7" * 200_000,
        "1 " * 100_000,
        "+1" + "(" * 200_000,
        "x at y" + " dot z" * 50_000,
    ]
    spans_by_doc = dict(
        collect_detected_spans(
            spark,
            make_document_rows(
                [*pathological_texts, "a@b" + ".c" * 100_000, "é a@b.example " * 20_000]
            ),
        )
    )
    assert [len(spans_by_doc[doc_id]) for doc_id in range(7)] == [
        0,
        0,
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert spans_by_doc[6][-1] == ("email", 279_988, 279_999)


def test_redaction_preserves_text_between_spans_in_long_document(spark):
    template = (
        "\N{BYTE ORDER MARK} é😀\ufffe some words of prose stand here, and then {}"
    )
    docs_df = create_documents_df(
        spark, make_document_rows([template.format("a@b.example") * 20_000 + " end"])
    )
    assert (
        redact_personal_data(docs_df, stock_model(spark)).first().text
        == template.format("[EMAIL]") * 20_000 + " end"
    )


def test_redaction_is_context_aware(spark):
    non_pii_texts = [
        "Your order 5550142398 of 2024-03-17 14:05:09 weighs 1 250 000 kg.",
        "Fixed in commit 3f786850e387550fdab836ed7e6dc881de23001b, look at example.com.",
        "The count was 4111111111111112 in build 10.0.19041.388.",
    ]
    expected = {
        "Write to ann.lee@mail.example or +1 (202) 555-0142.": "Write to [EMAIL] or [PHONE].",
        "😀 192.0.2.17 paid with 4111 1111 1111 1111": "😀 [IP] paid with [CARD]",
        "Please call 5550142398 or (202) 555-0143 today": "Please call [PHONE] or [PHONE] today",
        "My card number is 4111111111111112.": "My card number is [CARD].",
        "Use 4012888888881881 03 29 737 online": "Use [CARD] 03 29 737 online",
        "I am ann [at] mail [dot] example, SSN 987-65-4320": "I am [EMAIL], SSN [NATIONAL_ID]",
        'token = "3f786850e387550fdab836ed7e6dc881de23001b"': 'token = "[SECRET]"',
        "Pay to DE00 1234 5678 9012 3456 78 from 2001:db8::8a2e:7334": "Pay to [IBAN] from [IP]",
        "root@192.0.2.17 +1 202 555 0142@mail.example!": "[EMAIL] [PHONE]!",
        **dict(zip(non_pii_texts, non_pii_texts)),
    }
    docs_df = create_documents_df(spark, make_document_rows(expected) + EDGE_CASE_ROWS)
    redacted_df = redact_personal_data(docs_df, stock_model(spark))
    assert redacted_df.columns == docs_df.columns
    assert collect_multiset(redacted_df, "doc_id", "text", "source") == Counter(
        make_document_rows(expected.values()) + EDGE_CASE_ROWS
    )


def test_precision_recall_and_calibration_on_holdout_set(spark):
    holdout_df = generate_synthetic_examples(spark, 9000).offset(6000)
    rows = find_personal_data(holdout_df, stock_model(spark)).collect()
    predictions = [
        (span.probability, span[:3] in row.row.spans)
        for row in rows
        for span in row.spans
        if not span.is_base
    ]
    covered = [
        any(s.start <= t.start and t.end <= s.end for s in row.spans)
        for row in rows
        for t in row.row.spans
    ]
    expected_true_positives, true_positives = map(sum, zip(*predictions))
    assert (
        true_positives / len(predictions) > 0.95 and sum(covered) / len(covered) > 0.97
    )
    assert expected_true_positives == pytest.approx(true_positives, rel=0.03)


def test_redaction_plan_has_no_shuffle_or_python_udf(spark):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    assert not re.search(
        "Exchange|Python|Arrow|UDF",
        get_physical_plan(redact_personal_data(docs_df, stock_model(spark))),
    )


def test_fit_rejects_training_data_without_labeled_spans(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 100).where("size(spans) = 0"))
