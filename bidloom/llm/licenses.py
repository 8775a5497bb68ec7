"""Detect licence notices with an exact set containment join between text blocks and templates.

Blocks and templates are sets of tokens, where each token is a word bigram. The join uses the prefix, length
and positional filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.batches import (
    binary_array,
    flatten_bytes,
    group_offsets,
    slice_batches,
    split_words,
)
from bidloom.llm.columns import doc_id, or_empty
from bidloom.llm.license_notices import PHRASES, TEMPLATES
from bidloom.llm.storage import settle
from bidloom.operators.joins import lookup_join

Notices = Sequence[tuple[str, str]]
# Translation table for UTF-8 bytes: lowercases A-Z and replaces non-alphanumeric ASCII with a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, n_words, mentions, matches, labels)`` for every document.

    ``mentions`` lists phrase occurrences as ``(word, label)``, where ``word`` is a zero-based word offset.
    ``matches`` lists ``(word, label, containment)`` for each block containing at least ``threshold`` of a template's
    tokens. Blocks are twice as long as the longest template and overlap by half, so every notice fits in one block
    regardless of line breaks. ``labels`` is the sorted union of the labels in both arrays. All three arrays are
    empty for null or empty text. Duplicate input rows each produce an output row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be over 0 and at most 1")
    template_words = [_tokenize(text) for _, text in templates]
    if min(map(len, template_words), default=0) < 2:
        raise ValueError("the scan needs templates of two words or more")
    token_ids = {
        pair: i
        for i, pair in enumerate(
            sorted({pair for words in template_words for pair in pairwise(words)})
        )
    }
    token_sets = [
        {token_ids[pair] for pair in pairwise(words)} for words in template_words
    ]

    scanned = _scan_documents(
        docs, list(token_ids), phrases, stride=max(map(len, template_words))
    )
    scanned = settle(
        scanned.withColumn("row", F.monotonically_increasing_id()), "scanned"
    )
    blocks = scanned.select("row", F.inline("blocks"))
    label = F.lit([label for label, _ in templates])[F.col("template")].alias("label")
    matches = containment_join(blocks, token_sets, threshold).groupBy("row")
    matches = matches.agg(
        F.sort_array(F.collect_set(F.struct("word", label, "containment"))).alias(
            "matches"
        )
    )
    results = scanned.join(matches, "row", "left").withColumn(
        "matches", F.coalesce("matches", F.array())
    )
    labels = F.sort_array(F.array_union("mentions.label", "matches.label")).alias(
        "labels"
    )
    return results.select(
        "doc_id",
        "n_words",
        F.sort_array("mentions").alias("mentions"),
        "matches",
        labels,
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[set[int]], threshold: float
) -> DataFrame:
    """Join each block to every ``template`` (by index) whose ``containment`` in it is at least ``threshold``.

    A block's ``tokens`` must be distinct, and each must occur in some template. Tokens are ordered by ascending
    frequency across all blocks, so that joining on the prefix tokens generates few candidates.
    The frequencies are collected to the driver, since their number is bounded by the template vocabulary.
    """
    frequency = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    ranks = np.argsort(
        np.argsort(
            [frequency.get(token, 0) for token in range(max(map(max, templates)) + 1)]
        )
    ).tolist()
    overlaps = [
        next(n for n in range(1, len(tokens) + 1) if n / len(tokens) >= threshold)
        for tokens in templates
    ]
    ranked = pa.array(
        [sorted(ranks[token] for token in tokens) for tokens in templates],
        pa.list_(pa.int32()),
    )
    # Spark knows the size of an Arrow table, and so can broadcast a small one without shuffling the blocks first.
    table = pa.table(
        {
            "template": np.arange(len(templates), dtype=np.int32),
            "wanted": ranked,
            "needed": overlaps,
        }
    )
    templates_df = blocks.sparkSession.createDataFrame(table)
    min_overlap = min(overlaps)

    block_ranks = F.col("held")
    size = F.size("held")
    required_overlap = F.col("needed")
    prefix = F.slice("wanted", 1, F.size("wanted") - required_overlap + 1)
    prefix_index = templates_df.select(
        "template", "needed", F.posexplode(prefix).alias("template_place", "rank")
    )
    sorted_ranks = F.sort_array(
        F.transform("tokens", lambda token: F.lit(np.array(ranks, np.int32))[token])
    )
    probes = blocks.where(F.size("tokens") >= min_overlap).withColumn(
        "held", sorted_ranks
    )
    probes = probes.select(
        "*",
        F.posexplode(F.slice(block_ranks, 1, size - min_overlap + 1)).alias(
            "place", "rank"
        ),
    )
    length_filter = size >= required_overlap
    positional_filter = size - F.col("place") >= required_overlap
    # Deduplicate pairs that join on several tokens by keeping only the match on the rarest one.
    is_first_match = ~F.arrays_overlap(
        _rank_prefix(block_ranks, "place"),
        _rank_prefix(F.col("wanted"), "template_place"),
    )
    candidates = lookup_join(probes, prefix_index, "rank").where(
        length_filter & positional_filter
    )
    candidates = lookup_join(candidates, templates_df.drop("needed"), "template").where(
        is_first_match
    )
    scored = candidates.withColumn(
        "containment",
        F.size(F.array_intersect(block_ranks, "wanted")) / F.size("wanted"),
    )
    return scored.where(F.col("containment") >= threshold).select(
        *blocks.columns, "template", "containment"
    )


def _rank_prefix(ranks: Column, position_col: str) -> Column:
    return F.slice(ranks, 1, F.col(position_col))


def _tokenize(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(NORMALIZATION_TABLE).split()
    ]


def _scan_documents(
    docs: DataFrame, bigrams: Sequence[tuple[str, str]], phrases: Notices, stride: int
) -> DataFrame:
    """Count words, find phrases and extract each block's template tokens in a single pass over the texts."""
    phrase_words = [_tokenize(text) for _, text in phrases]
    codes = {
        word: i
        for i, word in enumerate(
            sorted({word for words in (*bigrams, *phrase_words) for word in words})
        )
    }
    bigram_codes = [
        codes[first] * len(codes) + codes[second] for first, second in bigrams
    ]
    encoded_phrases = [
        (label, [codes[word] for word in words])
        for (label, _), words in zip(phrases, phrase_words)
    ]

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            data, byte_offsets = flatten_bytes(batch["text"])
            normalized = np.frombuffer(
                data.tobytes().translate(NORMALIZATION_TABLE), np.uint8
            )
            words, offsets = split_words(
                binary_array(normalized, byte_offsets).view(pa.string())
            )
            word_codes = _lookup_indices(words, list(codes))
            mentions = _find_mentions(word_codes, offsets, encoded_phrases)
            blocks = _build_token_blocks(
                word_codes, offsets, len(codes), bigram_codes, stride
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "mentions": mentions,
                    "blocks": blocks,
                }
            )

    schema = (
        "doc_id long, n_words long, mentions array<struct<word: long, label: string>>, "
        "blocks array<struct<word: long, tokens: array<int>>>"
    )
    return docs.select(doc_id(), or_empty().alias("text")).mapInArrow(
        scan_partition, schema
    )


def _lookup_indices(values: pa.Array, vocabulary: Sequence) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or -1 if it is absent."""
    return (
        pc.index_in(values, pa.array(vocabulary, values.type)).fill_null(-1).to_numpy()
    )


def _filter_within_text_bounds(
    starts: np.ndarray, length: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and text indices of the word spans that do not cross a text boundary."""
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[text_ids + 1]
    return starts[in_bounds], text_ids[in_bounds]


def _find_mentions(
    word_codes: np.ndarray,
    offsets: np.ndarray,
    phrases: Sequence[tuple[str, list[int]]],
) -> pa.Array:
    mentions = [[] for _ in offsets[1:]]
    positions = np.flatnonzero(word_codes >= 0)
    for label, words in phrases:
        starts, text_ids = _filter_within_text_bounds(
            positions[word_codes[positions] == words[0]], len(words), offsets
        )
        is_match = (word_codes[starts[:, None] + np.arange(len(words))] == words).all(
            axis=1
        )
        for start, text_id in zip(starts[is_match], text_ids[is_match]):
            mentions[text_id].append((start - offsets[text_id], label))
    return pa.array(
        mentions, pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    )


def _build_token_blocks(
    word_codes: np.ndarray,
    offsets: np.ndarray,
    n_codes: int,
    bigram_codes: Sequence[int],
    stride: int,
) -> pa.Array:
    starts, text_ids = _filter_within_text_bounds(
        np.flatnonzero((word_codes[:-1] >= 0) & (word_codes[1:] >= 0)), 2, offsets
    )
    tokens = _lookup_indices(
        pa.array(
            word_codes[starts].astype(np.int64) * n_codes + word_codes[starts + 1]
        ),
        bigram_codes,
    )
    entries = np.column_stack(
        [text_ids, (starts - offsets[text_ids]) // stride, tokens]
    )[tokens >= 0]
    overlap_entries = entries[entries[:, 1] > 0] - [0, 1, 0]
    text_ids, block_ids, tokens = np.unique(
        np.concatenate([entries, overlap_entries]), axis=0
    ).T
    bounds = group_offsets(text_ids, block_ids)
    block_tokens = pa.ListArray.from_arrays(bounds, tokens.astype(np.int32))
    blocks = pa.StructArray.from_arrays(
        [block_ids[bounds[:-1]] * stride, block_tokens], ["word", "tokens"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids[bounds[:-1]], np.arange(len(offsets))), blocks
    )
