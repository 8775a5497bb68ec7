"""Exact substring deduplication: remove long repeated byte sequences from a corpus and detect repeated passages.

Building one suffix array over the whole corpus would take one iteration per byte of the longest text, each rewriting
all of it. The corpus is therefore partitioned into small groups that each contain every occurrence of their windows:

1. Every window of ``span`` bytes selects a content-defined anchor within itself, so equal windows get equal anchors.
   Consecutive windows with the same anchor form a chunk. A chunk with a unique anchor can't contain a repeat.
2. Identical chunks are counted and deduplicated. A skewed anchor, one with too many distinct chunks, is lengthened
   until its chunks split into smaller groups.
3. Each task sorts the suffixes of its chunks column by column (:mod:`bidloom.llm.bwt`) and finds repeated windows
   from their longest common prefixes. Hashes only determine partitioning; repeats are detected by comparing bytes.

Word windows go through the same steps in the same jobs. A chunk's ``unit`` says whether its offsets and lengths are
in bytes or words, and the ``piece`` column holds its id.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import flatten_bytes, slice_batches, slice_batches_by_group
from bidloom.llm.columns import doc_id, let, or_empty, sha256, extract_words
from bidloom.llm.repeat_kernels import (
    SYMBOL_BYTES,
    anchor_length,
    chunk_by_anchor,
    chunk_words_by_anchor,
    find_repeated_windows,
    find_repeated_word_windows,
)
from bidloom.llm.storage import settle
from bidloom.operators.joins import lookup_join, sieve
from bidloom.sources.files import HadoopFileSystem
from bidloom.sources.scratch import scratch_path

# The version is a hash of the text, which distinguishes rows that share an id.
DOCUMENT_KEYS = ["doc_id", "version"]
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
# Unit codes, also used as indices into the per-unit length lists.
BYTES, WORDS = range(2)
MIN_PASSAGE_WORDS = 4
FILTER_BITS_PER_ANCHOR = 32


def remove_repeats(
    docs: DataFrame,
    span: int = 400,
    crowd: int = 2000,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated byte sequences from each document's UTF-8 text and return ``(doc_id, n_bytes, removed, kept)``.

    A byte is removed if it lies in a window of ``span`` bytes that also occurs elsewhere, in the same document or
    another; all occurrences are removed. ``removed`` lists the maximal ``(start, end)`` ranges. ``kept`` is the rest,
    as binary, since a range may end inside a character. Duplicate rows count as repeats, and null text is treated as
    empty. ``crowd`` is the skew threshold: the maximum number of distinct chunks per anchor in one task. It does not
    affect the result.

    Byte matching misses a copied passage if its words are short or its line breaks differ. If ``passage_words`` is
    set, an extra ``passages`` column lists the maximal zero-based ``(start, end)`` word ranges covered by repeated
    windows of that many words, ignoring whitespace differences. Passages are only reported, not removed.
    """
    if span < 2 * SYMBOL_BYTES:
        raise ValueError(f"the span must be at least {2 * SYMBOL_BYTES} bytes")
    if passage_words is not None and passage_words < MIN_PASSAGE_WORDS:
        raise ValueError(f"a passage must have at least {MIN_PASSAGE_WORDS} words")
    spans = [span, passage_words] if passage_words else [span]
    lead_counts = [length - anchor_length(length) + 1 for length in spans]
    data = or_empty().cast("binary")
    texts = docs.select(doc_id(), F.xxhash64(data).alias("version"), data.alias("data"))
    repeats = _find_repeated_spans(
        _chunks_with_shared_anchors(texts, spans),
        DOCUMENT_KEYS,
        spans,
        lead_counts,
        crowd,
    )
    repeats = repeats.groupBy(*DOCUMENT_KEYS).agg(
        F.collect_set(F.struct("unit", "start", "end")).alias("covered")
    )
    joined = lookup_join(
        texts, settle(repeats, "covered"), DOCUMENT_KEYS, "left", nulls_match=True
    )
    ranges_type = "array<struct<start: long, end: long>>"
    schema = f"doc_id long, n_bytes long, removed {ranges_type}, kept binary, passages {ranges_type}"
    result = joined.select(
        "doc_id", "data", F.sort_array("covered").alias("covered")
    ).mapInArrow(_remove_repeated_spans, schema)
    return result if passage_words else result.drop("passages")


def _chunks_with_shared_anchors(texts: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return the chunks whose anchor occurs more than once.

    Anchors are counted before attaching chunk bytes, which overlap and would total several times the corpus size.
    """
    schema = "doc_id long, version long, unit int, start long, windows long, lead long, anchor long, times long"
    chunks = settle(
        texts.mapInArrow(partial(_chunk_batches, spans=spans), schema), "cuts"
    )
    shared_anchors = (
        chunks.groupBy("anchor")
        .agg(F.sum("times").alias("pieces"))
        .where("pieces > 1")
        .select("anchor")
    )
    candidates = lookup_join(chunks, shared_anchors, "anchor", "left_semi").groupBy(
        *DOCUMENT_KEYS
    )
    candidates = candidates.agg(
        F.collect_set(
            F.struct("unit", "start", "windows", "lead", "anchor", "times")
        ).alias("cuts")
    )

    def extract_chunks(text: Column) -> Column:
        def attach_data(chunk: Column) -> Column:
            length = chunk.windows + _length_for_unit(spans, chunk.unit) - 1
            return chunk.withField(
                "data",
                _slice_text(text.data, text.words, chunk.unit, chunk.start, length),
            )

        return F.transform(F.sort_array("cuts"), attach_data)

    words = F.when(
        F.array_contains("cuts.unit", WORDS),
        extract_words(F.col("data").cast("string")),
    )
    candidate_docs = lookup_join(
        texts, settle(candidates, "wanted"), DOCUMENT_KEYS, nulls_match=True
    )
    return candidate_docs.select(
        *DOCUMENT_KEYS,
        F.inline(let(F.struct("data", words.alias("words")), extract_chunks)),
    )


def _find_repeated_spans(
    chunks: DataFrame,
    parent_keys: Sequence[str],
    spans: Sequence[int],
    lead_counts: Sequence[int],
    crowd: int,
) -> DataFrame:
    """Return ``(*parent_keys, unit, start, end)``: the byte and word ranges of each parent in repeated windows.

    A lead is the offset of an anchor within a window. ``lead_counts`` gives, per unit, the number of distinct leads
    that windows with the same anchor can have.
    """
    chunk_id = sha256(
        F.concat(
            F.format_string("%d %d %d ", "unit", "anchor", "lead").cast("binary"),
            "data",
        )
    )
    chunks = settle(chunks.withColumn("piece", chunk_id), "pieces")
    counts = settle(
        chunks.groupBy("unit", "anchor", "piece", "windows").agg(
            F.sum("times").alias("copies")
        ),
        "counts",
    )
    # The counts alone are sufficient when an anchor has one distinct chunk or all of its chunks have duplicates.
    anchors = counts.groupBy("unit", "anchor").agg(
        F.count("*").alias("pieces"), F.min("copies").alias("fewest")
    )
    anchors = settle(anchors.where("pieces > 1 AND fewest = 1"), "anchors")
    is_skewed = (F.col("pieces") > crowd) & (_length_for_unit(lead_counts) > 1)

    def get_distinct_chunks(selected_anchors: DataFrame) -> DataFrame:
        selected_anchors = selected_anchors.select("anchor")
        might_match = sieve(
            selected_anchors,
            F.col("anchor"),
            FILTER_BITS_PER_ANCHOR * selected_anchors.count(),
        )
        candidates = chunks.where(might_match).select(
            "unit", "anchor", "piece", "windows", "lead", "data"
        )
        return lookup_join(
            candidates, selected_anchors, "anchor", "left_semi"
        ).distinct()

    duplicates = counts.where("copies > 1").select(
        "piece", F.lit(0), F.col("windows") + _length_for_unit(spans) - 1
    )
    repeats = settle(
        _find_repeats_by_suffix_array(
            get_distinct_chunks(anchors.where(~is_skewed)), spans
        ),
        "indexed",
    ).union(duplicates)
    if not anchors.where(is_skewed).isEmpty():
        band_widths = [-(-lead_count // 4) for lead_count in lead_counts]
        subchunks = _lengthen_anchors(
            get_distinct_chunks(anchors.where(is_skewed)),
            _length_for_unit(spans),
            _length_for_unit(band_widths),
        )
        repeats = repeats.union(
            _find_repeated_spans(subchunks, ["whole"], spans, band_widths, crowd).drop(
                "unit"
            )
        )
    last_start = F.col("start") + (F.col("times") - 1) * F.col("windows")
    return lookup_join(chunks, repeats, "piece").select(
        *parent_keys,
        "unit",
        (F.col("start") + F.col("first")).alias("start"),
        (last_start + F.col("stop")).alias("end"),
    )


def _lengthen_anchors(chunks: DataFrame, span: Column, band_width: Column) -> DataFrame:
    """Split chunks into bands of ``band_width`` leads, using the overlap of a band's windows as their new anchor."""
    lead = F.col("lead")
    band = F.col("band")
    data = F.col("data")
    slice_chunk = partial(
        _slice_text, data, F.split(data.cast("string"), " "), F.col("unit")
    )
    last_lead = lead - F.col("windows") + 1
    max_lead = F.least(lead, (band + 1) * band_width - 1)
    min_lead = F.greatest(last_lead, band * band_width)
    return chunks.withColumn(
        "band",
        F.explode(
            F.sequence(F.floor(last_lead / band_width), F.floor(lead / band_width))
        ),
    ).select(
        F.col("piece").alias("whole"),
        "unit",
        (lead - max_lead).alias("start"),
        (max_lead - min_lead + 1).alias("windows"),
        max_lead.alias("lead"),
        F.xxhash64(
            "unit", band, slice_chunk(lead - band * band_width, span - band_width + 1)
        ).alias("anchor"),
        F.lit(1).alias("times"),
        slice_chunk(lead - max_lead, max_lead - min_lead + span).alias("data"),
    )


def _find_repeats_by_suffix_array(chunks: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Find repeated byte or word ranges in distinct chunks by suffix sorting, returning ``(piece, first, stop)``."""
    scratch_dir = scratch_path(chunks.sparkSession, "suffixes")
    scratch_dir = HadoopFileSystem(chunks.sparkSession, scratch_dir).absolute(
        scratch_dir
    )

    def find_repeats(batch: pa.RecordBatch, unit: int) -> pa.RecordBatch:
        data, span = batch["data"], spans[unit]
        if unit == WORDS:
            rows, starts, stops = find_repeated_word_windows(data, span, scratch_dir)
        else:
            rows, starts, stops = find_repeated_windows(
                *flatten_bytes(data), batch["lead"].to_numpy(), span, scratch_dir
            )
        return pa.record_batch(
            {
                "piece": batch["piece"].take(rows),
                "first": starts,
                "stop": stops + span - 1,
            }
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _ in slice_batches_by_group(batches, ["unit", "anchor"], "data"):
            units = batch["unit"].to_numpy()
            for unit in np.unique(units):
                yield find_repeats(batch.filter(units == unit), unit)

    partitioned = chunks.repartition("anchor").sortWithinPartitions("unit", "anchor")
    return partitioned.mapInArrow(
        process_partition, "piece binary, first long, stop long"
    )


def _length_for_unit(lengths: Sequence[int], unit: Column | str = "unit") -> Column:
    return F.get(F.lit(list(lengths)), unit)


def _slice_text(
    data: Column, words: Column, unit: Column, start: Column, length: Column
) -> Column:
    """Return a byte or word slice of a text as binary. Words are joined with single spaces."""
    position = (start + 1).cast("int")
    length = length.cast("int")
    joined = F.array_join(F.slice(words, position, length), " ").cast("binary")
    return F.when(unit == WORDS, joined).otherwise(F.substring(data, position, length))


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], spans: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        data = batch["data"]
        for unit, span in enumerate(spans):
            chunks = (
                chunk_words_by_anchor(data, span)
                if unit == WORDS
                else chunk_by_anchor(*flatten_bytes(data), span)
            )._asdict()
            rows = chunks.pop("text")
            doc_keys = {name: batch[name].take(rows) for name in DOCUMENT_KEYS}
            yield pa.record_batch(
                doc_keys | {"unit": np.full(len(rows), unit, np.int32)} | chunks
            )


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        texts, repeats_by_doc = batch["data"].to_pylist(), batch["covered"].to_pylist()
        removed, passages = (
            [_merge_spans(repeats or [], unit) for repeats in repeats_by_doc]
            for unit in (BYTES, WORDS)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.fromiter(map(len, texts), np.int64),
                "removed": pa.array(removed, SPANS_TYPE),
                "kept": pa.array(map(_remove_byte_ranges, texts, removed), pa.binary()),
                "passages": pa.array(passages, SPANS_TYPE),
            }
        )


def _merge_spans(sorted_spans: Iterable[dict], unit: int) -> list[tuple[int, int]]:
    merged = []
    for span in (span for span in sorted_spans if span["unit"] == unit):
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_byte_ranges(text: bytes, runs: Sequence[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for run in runs for offset in run), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
