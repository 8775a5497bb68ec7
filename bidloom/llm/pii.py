"""PII detection and redaction using built-in expressions, in a single scan of the corpus with no shuffle."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.columns import let, or_empty, prefix_scan
from bidloom.llm.pii_candidates import KINDS, generate_candidates
from bidloom.llm.pii_examples import generate_synthetic_examples
from bidloom.llm.pii_model import SpanModel, fit_span_model


@lru_cache(maxsize=1)
def stock_model(spark: SparkSession) -> SpanModel:
    """Return a default model trained on synthetic examples, for use when no labelled data is available."""
    return fit_span_model(generate_synthetic_examples(spark))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII spans and return ``(row, spans)``, where ``row`` is a struct of all input columns.

    Each span is ``(kind, start, end, is_base, probability)``, with offsets in code points. Spans are sorted by start,
    then kind. Base spans are always kept and may overlap. Any other candidate is kept if its probability meets the
    threshold for its kind and no other selected span contains it. For identical ranges, the higher probability is
    kept. Null or empty text has no spans, and duplicate rows are preserved.
    """
    candidates_df = docs.select(
        F.struct("*").alias("row"), generate_candidates(or_empty()).alias("candidates")
    )
    scored = F.expr(
        f"transform(candidates, candidate -> struct(candidate AS span, {model.margin_sql} AS margin))"
    )

    def add_probability(candidate: Column) -> Column:
        span = candidate["span"]
        probability = F.when(span["is_base"], 1.0).otherwise(
            model.probability(candidate["margin"])
        )
        return span.dropFields("features").withField("probability", probability)

    selected = F.filter(
        F.transform(scored, add_probability),
        lambda span: span["probability"] >= model.threshold(span["kind"]),
    )
    kinds = F.lit(list(KINDS))
    spans = _sort_spans(
        _drop_nested_spans(selected),
        lambda span: [span["start"], F.array_position(kinds, span["kind"])],
    )
    return candidates_df.select("row", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, leaving everything else unchanged.

    Overlapping spans are merged and use the placeholder of the first span. Null text stays null.
    """
    redacted = let(
        F.col("spans"), lambda spans: _redact_spans(F.col("row.text"), spans)
    )
    redacted_df = find_personal_data(docs, model).select(
        "row", redacted.alias("redacted")
    )
    return redacted_df.select(
        F.col("row").withField("text", F.col("redacted")).alias("row")
    ).select("row.*")


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    def add_sort_keys(span: Column) -> Column:
        return F.struct(
            *(key.alias(f"key{i}") for i, key in enumerate(key_fn(span))),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, add_sort_keys))["span"]


def _drop_nested_spans(spans: Column) -> Column:
    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda s, i: s["is_base"]
                | (i == 0)
                | (s["end"] > F.get(max_ends, i - 1)),
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), filter_by_max_end)

    return let(
        _sort_spans(
            spans, lambda s: [s["start"], -s["end"], ~s["is_base"], -s["probability"]]
        ),
        drop_nested,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices as UTF-32, since UTF-8 would need a scan from the start for each span."""

    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_segment),
            slice_text(F.element_at(max_ends, -1), F.octet_length(text)),
        )

    def redact_utf32(utf32_bytes: Column) -> Column:
        return let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: replace_spans(utf32_bytes, max_ends),
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        let(F.encode(text, "UTF-32"), redact_utf32)
    )
