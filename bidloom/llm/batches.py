"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of the column, which bounds a kernel's working memory."""
    for batch in batches:
        for first, stop in chunk_ranges(
            counts_to_offsets(pc.binary_length(batch[column]).to_numpy()), size
        ):
            yield batch.slice(first, stop - first)


def slice_batches_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    size: int = SLICE_BYTES,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like :func:`slices` for rows sorted by numeric keys, but no group is cut. Also gives the groups' offsets."""
    held = None
    for batch in slice_batches(batches, column, size):
        held = batch if held is None else pa.concat_batches([held, batch])
        bounds = group_offsets(*(held[key].to_numpy() for key in keys))
        if len(bounds) > 2:
            yield held.slice(0, bounds[-2]), bounds[:-1]
            held = held.slice(bounds[-2])
    if held is not None:
        yield held, np.array([0, len(held)])


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    starts = np.ones(len(keys[0]) + 1, bool)
    starts[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(starts)


def chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items that hold about ``size`` elements together."""
    return pairwise(group_offsets(offsets[:-1] // size).tolist())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each item starts when they lie end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the elements between each two offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts end to end, and each text's offset among them."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return (
        (words, offsets)
        if filled.all()
        else (words.filter(filled), counts_to_offsets(filled)[offsets])
    )
