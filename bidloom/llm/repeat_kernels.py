"""Executor-side kernels for :mod:`bidloom.llm.repeats`: content-defined chunking and duplicate window detection."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from bidloom.llm.batches import (
    group_offsets,
    counts_to_offsets,
    concat_ranges,
    split_words,
)
from bidloom.llm.bwt import build_suffix_array

SYMBOL_BYTES = 8
# This byte never occurs in valid UTF-8.
PADDING = 0xFF
WINDOWS_PER_BLOCK = 1 << 15
# An odd multiplier with well-mixed bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Chunks(NamedTuple):
    """Runs of consecutive windows with the same anchor (minimizer)."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    """Offset of the anchor from the start of the chunk, in bytes or words."""
    anchor: np.ndarray
    """Hash of the anchor's content."""
    times: np.ndarray
    """Number of consecutive occurrences of the same chunk, as found in periodic text."""


def anchor_length(window_size: int) -> int:
    """Return the largest power of two up to ``window_size / 4``. Longer anchors are rarer but produce more chunks."""
    return 1 << (window_size.bit_length() - 3)


def chunk_by_anchor(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    alphabet: np.ndarray | None = None,
) -> Chunks:
    """Group all sliding windows of ``window_size`` elements in the texts into chunks by anchor.

    A window's anchor is its minimizer: the leftmost n-gram with the lowest hash. If the elements are IDs local to
    this batch of texts, ``alphabet`` maps each ID to a value that is consistent across batches.
    """
    change_points, positions, hashes = _anchor_changes(
        data if alphabet is None else alphabet[data], window_size
    )
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([change_points, offsets, stops]))
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_ids]
    text_ids, starts, window_counts = (
        text_ids[in_bounds],
        boundaries[:-1][in_bounds],
        np.diff(boundaries)[in_bounds],
    )
    anchor_indices = np.searchsorted(change_points, starts, "right") - 1
    anchor_offsets, hashes = positions[anchor_indices] - starts, hashes[anchor_indices]

    is_run_start = np.zeros(len(starts) + 1, bool)
    is_run_start[group_offsets(text_ids, window_counts, anchor_offsets, hashes)] = True
    raw = data.tobytes()
    byte_starts = starts * data.itemsize
    overlap = (window_size - 1) * data.itemsize
    for i in np.flatnonzero(~is_run_start):
        is_run_start[i] = not raw.startswith(
            raw[byte_starts[i - 1] : byte_starts[i] + overlap], byte_starts[i]
        )
    run_offsets = np.flatnonzero(is_run_start)
    run_values = (
        column[run_offsets[:-1]]
        for column in (
            text_ids,
            starts - offsets[text_ids],
            window_counts,
            anchor_offsets,
            hashes,
        )
    )
    return Chunks(*run_values, np.diff(run_offsets))


def chunk_words_by_anchor(texts: pa.Array, window_size: int) -> Chunks:
    """Apply :func:`chunk_by_anchor` to windows of ``window_size`` words."""
    word_ids, offsets, vocabulary = _dictionary_encode_words(texts)
    return chunk_by_anchor(
        word_ids,
        offsets,
        window_size,
        np.fromiter(map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64),
    )


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offsets: np.ndarray,
    window_size: int,
    folder: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(chunk, first, stop)`` for each run of window starts whose bytes occur more than once in these chunks.

    Identical windows have their anchors at the same offset. Reading the chunks as 8-byte symbols aligned to the anchor
    therefore misses no matches, and reduces both the step count and the file sizes by a factor of 8. Windows are then
    compared by longest common prefix (LCP) over their whole symbols, plus the partial symbols at either end.
    """
    sizes = np.diff(offsets)
    padding = -anchor_offsets % SYMBOL_BYTES
    # Pad the end of every chunk so that no window crosses into the next chunk.
    symbol_offsets = counts_to_offsets((padding + sizes) // SYMBOL_BYTES + 1)
    chunk_starts = symbol_offsets[:-1] * SYMBOL_BYTES + padding
    padded = np.full((symbol_offsets[-1] + 1) * SYMBOL_BYTES, PADDING, np.uint8)
    padded[concat_ranges(chunk_starts, sizes)] = data
    values = padded.view(">u8").astype(np.uint64)
    alphabet, symbols = np.unique(values[:-1], return_inverse=True)
    suffix_array = build_suffix_array(symbols + 1, symbol_offsets, folder)
    prev_values = np.append(values[-1], alphabet)[suffix_array["bwt"]]

    is_repeated = np.zeros(len(padded), bool)
    for head_bytes in range(SYMBOL_BYTES):
        num_symbols, tail_bytes = divmod(window_size - head_bytes, SYMBOL_BYTES)
        matches_prev = suffix_array["lcp"] >= num_symbols
        candidates = np.flatnonzero(matches_prev | np.append(matches_prev[1:], False))
        starts = suffix_array["start"][candidates].astype(np.int64)
        heads = prev_values[candidates] & np.uint64((1 << 8 * head_bytes) - 1)
        tails = values[starts + num_symbols] & np.uint64(
            (1 << 64) - (1 << 64 - 8 * tail_bytes)
        )
        is_duplicate = _is_duplicated(
            np.cumsum(~matches_prev)[candidates], heads, tails
        )
        is_repeated[starts[is_duplicate] * SYMBOL_BYTES - head_bytes] = True

    starts = np.flatnonzero(is_repeated)
    chunk_ids = np.maximum(np.searchsorted(chunk_starts, starts, "right") - 1, 0)
    starts -= chunk_starts[chunk_ids]
    in_bounds = (starts >= 0) & (starts + window_size <= sizes[chunk_ids])
    return _consecutive_runs(chunk_ids[in_bounds], starts[in_bounds])


def find_repeated_word_windows(
    texts: pa.Array, window_size: int, folder: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`find_repeated_windows`, but for windows of ``window_size`` words. Each word is one symbol."""
    word_ids, offsets, _ = _dictionary_encode_words(texts)
    suffix_array = build_suffix_array(word_ids + 1, offsets, folder)
    matches_prev = suffix_array["lcp"] >= window_size
    starts = np.sort(
        suffix_array["start"][matches_prev | np.append(matches_prev[1:], False)]
    )
    chunk_ids = np.searchsorted(offsets, starts, "right") - 1
    return _consecutive_runs(chunk_ids, starts - offsets[chunk_ids])


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the words of UTF-8 texts into flat word IDs, per-text offsets and an ID-to-bytes dictionary."""
    words, offsets = split_words(texts.cast(pa.string(), safe=False))
    words = words.cast(pa.binary()).dictionary_encode()
    return words.indices.to_numpy(), offsets, words.dictionary


def _consecutive_runs(
    chunk_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    run_offsets = group_offsets(chunk_ids, starts - np.arange(len(starts)))
    return (
        chunk_ids[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        starts[run_offsets[:-1]] + np.diff(run_offsets),
    )


def _is_duplicated(*keys: np.ndarray) -> np.ndarray:
    order = np.lexsort(keys)
    group_sizes = np.diff(group_offsets(*(key[order] for key in keys)))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)
    return is_duplicate


def _anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window starts at which the anchor changes, with the position and hash of each new anchor."""
    results = [np.empty((3, 0), np.int64)]
    position_mask = np.uint64((1 << (WINDOWS_PER_BLOCK + window_size).bit_length()) - 1)
    for block_start in range(0, len(data) - window_size + 1, WINDOWS_PER_BLOCK):
        hashes = _gram_hashes(
            data[block_start : block_start + WINDOWS_PER_BLOCK + window_size - 1],
            anchor_length(window_size),
        )
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minima(
            packed_keys, window_size - anchor_length(window_size) + 1
        )
        change_points = group_offsets(minima)[:-1]
        positions = (minima[change_points] & position_mask).astype(np.int64)
        results.append(
            np.stack(
                [
                    block_start + change_points,
                    block_start + positions,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    results = np.concatenate(results, axis=1)
    return tuple(results[:, group_offsets(results[1])[:-1]])


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes, width = data.astype(np.uint64), 1
    while width < ngram_size:
        hashes = (
            hashes[:-width] * np.uint64(pow(HASH_MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
    return hashes * np.uint64(HASH_MULTIPLIER)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
