"""Regex-based generation of candidate PII spans, and feature extraction for the span classifier.

A candidate is ``(kind, start, end, is_base, features)``, with zero-based, end-exclusive code point offsets. A base
candidate is unambiguously well-formed and needs no model. All patterns are possessive or anchored at the start of a
run, so long runs of letters or digits are matched in linear time without growing the stack.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
CONTEXT_CHARS = 32

# Context keywords that precede each PII kind, keywords that precede non-PII numbers and codes, and unit suffixes.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|host|address|client|server",
    "card": "card|visa|mastercard|amex|credit|carte|kreditkarte|tarjeta",
    "phone": "tel|phone|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "national_id": "ssn|social security|taxpayer|national id",
    "secret": "token|secret|password|passwd|key|apikey|bearer|credentials?",
}
NON_PII_CUES = "order|invoice|isbn|version|build|commit|checksum|sha1|sha256|md5|serial|tracking|part|ref|total|page"
UNITS = "usd|eur|km|kg|mb|bytes|views|people|items|ms"


class CandidateGenerator(NamedTuple):
    kind: str
    pattern: str
    is_base: Callable[[Column], Column] = lambda match: F.lit(False)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        return (
            F.when(
                index_from_right % 2 == 1,
                F.translate(digit, "0123456789", "0246813579"),
            )
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_digits(match)), ""), luhn_value), F.lit(0), add
    )
    return F.length(_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# Generators keyed by a cheap prefilter pattern that all their matches contain. Most texts don't match and are skipped.
GENERATORS = {
    "@": [
        CandidateGenerator(
            "email",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda match: F.lit(True),
        ),
    ],
    rf"(?i)(?:at[\])}} ]|@ ) ?[\w-]++{OBFUSCATED_DOT}[\w-]": [
        CandidateGenerator(
            "email",
            rf"(?i)(?<![\w.%+-])[\w.%+-]++{OBFUSCATED_AT}[\w-]++(?:{OBFUSCATED_DOT}[\w-]++)++",
        ),
    ],
    "[0-9]": [
        CandidateGenerator(
            "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
        ),
        CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number),
        CandidateGenerator(
            "card",
            r"[0-9](?<![0-9].)(?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        ),
        CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
        CandidateGenerator(
            "phone", r"[(+0-9](?<![\w+(].)\+?[0-9](?:[ ()./-]{0,2}[0-9]){5,}+"
        ),
        CandidateGenerator(
            "national_id",
            r"[0-9](?<![0-9].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        ),
        CandidateGenerator(
            "iban",
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        ),
        CandidateGenerator(
            "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])"
        ),
        CandidateGenerator(
            "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
        ),
    ],
}


def generate_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text. Candidates from different generators may overlap."""
    match_arrays = []
    for prefilter, generators in GENERATORS.items():
        matches = F.concat(
            *(_find_matches(text, generator) for generator in generators)
        )
        match_arrays.append(F.when(text.rlike(prefilter), matches).otherwise(F.array()))

    def build_candidate(match: Column) -> Column:
        features = F.array(
            *(feature.cast("double") for feature in _extract_features(match))
        ).alias("features")
        return F.struct(
            *(match[name].alias(name) for name in ("kind", "start", "end", "is_base")),
            features,
        )

    return F.transform(F.concat(*match_arrays), build_candidate)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the leftmost regex matches with their offsets and surrounding context.

    Spark doesn't expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                generator.is_base(values[i]).alias("is_base"),
                values[i].alias("value"),
                F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))).alias("before"),
                F.lower(F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        matches = let(
            F.split(text, generator.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_if_nonempty
    )


def _extract_features(match: Column) -> list[Column]:
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?<!\p{{L}})(?:{cues})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
        )

    char_patterns = (
        "[0-9]",
        "[a-z]",
        "[A-Z]",
        "[g-zG-Z]",
        "[0-9]+",
        r"\.",
        "-",
        " ",
        ":",
        "/",
        "_",
        r"[(\[{]",
    )
    format_features = [
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in char_patterns),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        value.rlike(r"^\(?[+0]"),
        value.rlike(r"^(?:19|20)[0-9]{2}[ ./-]|[./-](?:19|20)[0-9]{2}$"),
        value.rlike(r"(?i)\Wdot\W"),
        (kind == "card") & _is_card_number(value),
    ]
    context_features = [
        F.coalesce(
            *(F.when(kind == name, is_preceded_by(cues)) for name, cues in CUES.items())
        ),
        is_preceded_by(NON_PII_CUES),
        before.rlike(r"[=:] ?[\"']?$"),
        before.rlike(r"[\p{L}_/#$€£-]$") | after.rlike(r"^[\p{L}_/:-]"),
        after.rlike(rf"^ ?(?:%|€|(?:{UNITS})(?!\p{{L}}))"),
    ]
    return [*(kind == name for name in KINDS), *format_features, *context_features]
