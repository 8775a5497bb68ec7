"""Executor-side routines for :mod:`bidloom.llm.near_duplicates`: shingling, MinHash, pruning and exact Jaccard."""

from collections.abc import Iterable
from itertools import accumulate
from math import comb, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from bidloom.llm.batches import (
    group_offsets,
    counts_to_offsets,
    concat_ranges,
    split_words,
)

# An odd multiplier with no regular bit pattern.
HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
MATRIX_CELLS = 1 << 22


class SimilarityConfig(NamedTuple):
    """Similarity criteria and false negative tolerance for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    """The chance that the bands miss a pair at the threshold, and the posterior under which a pair is dropped."""
    hashes_per_step: int = 32
    steps: int = 4

    @property
    def band_rows(self) -> int:
        """The most rows per band (1 to 16) that keep the band collision probability at the threshold at least 0.3."""
        return max(
            rows for rows in range(1, 17) if rows == 1 or self.threshold**rows >= 0.3
        )

    @property
    def bands(self) -> int:
        return (
            1
            if self.threshold == 1
            else int(log(self.tolerance) / log(1 - self.threshold**self.band_rows)) + 1
        )

    def least_matches(self) -> list[int]:
        """Return the minimum match count after each step for which P(similarity >= threshold) >= tolerance.

        With a uniform prior, m matches of n give the posterior Beta(m + 1, n - m + 1). Its mass above t equals
        P(Binomial(n + 1, t) <= m). See Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", 2012.
        """
        min_matches, t = [], self.threshold
        for step in range(1, self.steps + 1):
            n = step * self.hashes_per_step
            posteriors = accumulate(
                comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(
                sum(posterior < self.tolerance for posterior in posteriors)
            )
        return min_matches


def shingle(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles and per-text offsets. A shorter text yields one shingle."""
    words, word_offsets = split_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    counts = np.diff(word_offsets)
    padded_offsets = counts_to_offsets(np.maximum(counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = _combine_hashes(
        padded[i : len(padded) - width + 1 + i] for i in range(width)
    )
    counts = np.diff(padded_offsets) - width + 1
    return hashes[concat_ranges(padded_offsets[:-1], counts)], counts_to_offsets(counts)


def signatures(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's LSH band keys and additional one-byte MinHash values for pruning.

    Pruning uses separate values because candidates are selected on the band values, which biases their match rate
    upward. One-byte values can also collide by chance, but this only delays pruning a pair.
    """
    n_band_hashes = similarity.bands * similarity.band_rows
    n_hashes = n_band_hashes + similarity.steps * similarity.hashes_per_step
    odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(odd_hashes)
    factors = np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(n_hashes)], np.uint32
    )
    minhashes = np.array(
        [
            np.minimum.reduceat(np.multiply(odd_hashes, factor, permuted), offsets[:-1])
            for factor in factors
        ]
    )
    keys = _combine_hashes(
        minhashes[:n_band_hashes]
        .astype(np.uint64)
        .reshape(similarity.band_rows, similarity.bands, -1)
    )
    return keys.view(np.int64).T, (minhashes[n_band_hashes:] >> 1).astype(np.uint8).T


def filter_candidate_pairs(
    earlier_keys: np.ndarray, minhashes: np.ndarray, split: int, min_matches: list[int]
) -> np.ndarray:
    """Return the row pairs in a tile that share no earlier band key and have enough MinHash matches at every step.

    Rows before ``split`` are paired with rows at or after it. A split of 0 pairs all rows with each other.
    """
    keys = np.ascontiguousarray(earlier_keys.T)
    left, right = np.nonzero(
        ~(keys[:, : split or None, None] == keys[:, None, split:]).any(axis=0)
    )
    pairs = np.stack([left, right + split])[:, left < right + split]
    matches = np.zeros(pairs.shape[1], np.int32)
    width = minhashes.shape[1] // len(min_matches)
    for step, required in enumerate(min_matches):
        if not pairs.size:
            break
        step_hashes = minhashes[:, step * width : (step + 1) * width]
        matches += (step_hashes[pairs[0]] == step_hashes[pairs[1]]).sum(
            axis=1, dtype=np.int32
        )
        pairs = pairs[:, matches >= required]
        matches = matches[matches >= required]
    return pairs


def jaccard(shingles: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity from the shared-shingle incidence matrix times its transpose."""
    n_texts = len(counts)
    cells = np.sort(
        np.unique(shingles, return_inverse=True)[1] * n_texts
        + np.repeat(np.arange(n_texts), counts)
    )
    columns, text_ids = np.divmod(cells[group_offsets(cells)[:-1]], n_texts)
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(columns) > 1
    text_ids = text_ids[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    intersections = np.zeros(pairs.shape[1])
    width = min(MATRIX_CELLS // n_texts, is_shared.sum() + 1)
    for start in range(0, is_shared.sum(), width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        matrix = np.zeros((n_texts, width), np.float32)
        matrix[text_ids[chunk], columns[chunk] - start] = 1
        intersections += (matrix @ matrix.T)[pairs[0], pairs[1]]
    return intersections / (sizes[pairs].sum(axis=0) - intersections)


def component_roots(n_rows: int, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, treating ``pairs`` as edges."""
    roots = np.arange(n_rows)
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return roots


def _combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    hashes = np.uint64(0)
    for part in parts:
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ part) * HASH_MULTIPLIER
    return hashes
