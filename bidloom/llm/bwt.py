"""External-memory suffix array construction for a string collection, column by column using sequential I/O.

This is the algorithm of Bauer, Cox and Rosone ("Lightweight algorithms for constructing and inverting the BWT
of string collections", 2013) with the LCP computation of Cox, Garofalo, Rosone and Sciortino ("Lightweight LCP
construction for very large collections of strings", 2016). Step k inserts the k-th symbol from the end of every
string. It sequentially reads the previous step's file and writes the next one, collecting everything the following
step needs in the same pass. Suffixes are never compared directly.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bidloom.llm.storage import resolve_filesystem

# One row per suffix in sorted order: its start offset, the preceding symbol (0 at the start of a string), and
# the length of its longest common prefix (LCP) with the previous suffix.
ROW_DTYPE = np.dtype([("start", "<i4"), ("bwt", "<i4"), ("lcp", "<i4")])
RAW_ROW_DTYPE = np.dtype((np.void, ROW_DTYPE.itemsize))
LCP_INFINITY = np.int32(np.iinfo(np.int32).max)


class Insertions(NamedTuple):
    """The suffixes inserted in one step, sorted by their position in the output file."""

    places: np.ndarray
    rows: np.ndarray
    lcp_below: np.ndarray


def build_suffix_array(
    symbols: np.ndarray, offsets: np.ndarray, temp_dir: str, block_rows: int = 1 << 15
) -> np.ndarray:
    """Return a ``ROW_DTYPE`` row for every non-empty suffix of the non-empty strings delimited by ``offsets``.

    Symbols are small integers starting at 1. Rows are sorted by suffix, with ties in input string order. Temporary
    files are written to ``temp_dir`` and deleted afterwards.
    """
    fs, path = resolve_filesystem(temp_dir)
    fs.create_dir(path)
    stem = f"{path}/{uuid.uuid4().hex}"
    n_strings = len(offsets) - 1
    prev_symbols = np.concatenate([[0], symbols[:-1]])
    prev_symbols[offsets[:-1]] = 0
    symbol_counts = np.zeros(symbols.max() + 1, np.int32)
    symbol_counts[0] = n_strings

    empty_suffixes = _make_rows(offsets[1:], symbols[offsets[1:] - 1], 0)
    inserts = Insertions(
        np.arange(n_strings), empty_suffixes, np.zeros(n_strings, np.int32)
    )
    step = n_rows = 0
    fs.open_output_stream(f"{stem}-0").close()
    while len(inserts.places):
        n_rows += len(inserts.places)
        symbol_mask = np.zeros(len(symbol_counts), bool)
        symbol_mask[inserts.rows["bwt"]] = True
        symbol_mask[0] = False
        with fs.open_input_stream(f"{stem}-{step}") as source, fs.open_output_stream(
            f"{stem}-{step + 1}"
        ) as sink:
            occurrences = _find_occurrences(
                _merge(source, sink, inserts, n_rows, block_rows), symbol_mask
            )
        fs.delete_file(f"{stem}-{step}")
        inserts = _extend_suffixes(inserts, occurrences, symbol_counts, prev_symbols)
        step += 1

    with fs.open_input_stream(f"{stem}-{step}") as result_file:
        rows = np.frombuffer(result_file.read(n_rows * ROW_DTYPE.itemsize), ROW_DTYPE)
    fs.delete_file(f"{stem}-{step}")
    return rows[n_strings:]


def _make_rows(
    starts: np.ndarray, bwt: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    rows = np.empty(len(starts), ROW_DTYPE)
    rows["start"], rows["bwt"], rows["lcp"] = starts, bwt, lcp
    return rows


def _merge(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    inserts: Insertions,
    n_rows: int,
    block_rows: int,
) -> Iterator[np.ndarray]:
    """Merge ``inserts`` into the rows from ``source``, yielding each block after writing it to ``sink``."""
    for base in range(0, n_rows, block_rows):
        block = np.empty(min(block_rows, n_rows - base), RAW_ROW_DTYPE)
        in_block = slice(*np.searchsorted(inserts.places, [base, base + len(block)]))
        is_existing = np.ones(len(block), bool)
        is_existing[inserts.places[in_block] - base] = False
        block[is_existing] = np.frombuffer(
            source.read_buffer(
                (len(block) - in_block.stop + in_block.start) * ROW_DTYPE.itemsize
            ),
            RAW_ROW_DTYPE,
        )
        block[inserts.places[in_block] - base] = inserts.rows[in_block].view(
            RAW_ROW_DTYPE
        )
        predecessors = slice(
            *np.searchsorted(inserts.places, [base - 1, base + len(block) - 1])
        )
        block.view(ROW_DTYPE)["lcp"][inserts.places[predecessors] + 1 - base] = (
            inserts.lcp_below[predecessors]
        )
        sink.write(block.view(np.uint8))
        yield block.view(ROW_DTYPE)


def _find_occurrences(
    blocks: Iterable[np.ndarray], symbol_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the position, symbol and minimum LCP since the previous match for each BWT match of ``symbol_mask``."""
    occurrences = []
    base = 0
    running_min = LCP_INFINITY
    for block in blocks:
        matches = np.flatnonzero(symbol_mask.take(block["bwt"]))
        minima = np.minimum.reduceat(
            np.concatenate([[running_min], block["lcp"], [LCP_INFINITY]]),
            np.append(0, matches + 2),
        )
        occurrences.append((base + matches, block["bwt"][matches], minima[:-1]))
        base, running_min = base + len(block), minima[-1]
    return tuple(map(np.concatenate, zip(*occurrences)))


def _extend_suffixes(
    prev_inserts: Insertions,
    occurrences: tuple[np.ndarray, ...],
    symbol_counts: np.ndarray,
    prev_symbols: np.ndarray,
) -> Insertions:
    """Extend each suffix S from the previous step with its preceding symbol c, updating ``symbol_counts`` in place.

    By LF-mapping, cS sorts after all suffixes that start with a smaller symbol, plus one for each c before S in the
    BWT. Its LCP with each neighbour is one more than the LCP of S with the nearest row on that side whose BWT symbol
    is c.
    """
    positions, bwt, minima = occurrences
    is_active = prev_inserts.rows["bwt"] > 0
    match_idx = np.searchsorted(positions, prev_inserts.places[is_active])
    by_symbol = np.sort(bwt.astype(np.int64) << 32 | np.arange(len(bwt)))
    order = np.argsort(bwt[match_idx].astype(np.int64) << 32 | match_idx)
    match_idx = match_idx[order]
    starts = prev_inserts.rows["start"][is_active][order] - 1
    symbols = bwt[match_idx].astype(np.int64)
    sorted_idx = np.searchsorted(by_symbol, symbols << 32 | match_idx)

    np.add.at(symbol_counts, symbols, np.int32(1))
    new_positions = (
        np.cumsum(symbol_counts, dtype=np.int32)[symbols - 1]
        + sorted_idx
        - np.searchsorted(by_symbol, symbols << 32)
    )

    neighbours = np.concatenate([[0], by_symbol, [0]])[[sorted_idx, sorted_idx + 2]]
    same_symbol = neighbours >> 32 == symbols
    neighbour_idx = neighbours & 0xFFFFFFFF
    lcp = np.zeros(same_symbol.shape, np.int32)
    lcp[same_symbol] = 1 + _range_minima(
        minima,
        np.minimum(match_idx, neighbour_idx)[same_symbol] + 1,
        np.maximum(match_idx, neighbour_idx)[same_symbol] + 1,
    )
    return Insertions(
        new_positions, _make_rows(starts, prev_symbols[starts], lcp[0]), lcp[1]
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty ``values[start:stop]``.

    Uses the sparse table method: each range is covered by two overlapping ranges of power-of-two length.
    """
    minima = np.empty(len(starts), values.dtype)
    levels = np.frexp(stops - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        width = 1 << level
        query_idx = np.flatnonzero(levels == level)
        minima[query_idx] = np.minimum(
            values[starts[query_idx]], values[stops[query_idx] - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima
