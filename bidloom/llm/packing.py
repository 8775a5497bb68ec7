"""Pack documents into training sequences using online bin packing with a bounded number of open windows."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bidloom.llm.columns import doc_id, or_empty
from bidloom.llm.storage import settle
from bidloom.llm.tokens import ID_TYPE, Vocabulary, make_encoder

COUNTS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
PLACED = pa.schema(
    [
        *((name, pa.int64()) for name in COUNTS),
        ("ids", pa.binary()),
        ("is_leftover", pa.bool_()),
    ]
)
# A sequence id is the partition id followed by a SERIAL_BITS-bit counter. The merge fan-in is 2 ** MERGE_BITS.
SERIAL_BITS = 32
MERGE_BITS = 6


class DocumentChunk(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


class OpenWindow(NamedTuple):
    room: int
    pieces: list[DocumentChunk]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    open_windows: int = 32,
    max_padding: int = 16,
) -> DataFrame:
    """Pack documents and return ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` for each chunk.

    Every token belongs to exactly one chunk. A sequence's chunks are contiguous from offset 0, and at most one
    sequence falls short of ``length`` by more than ``max_padding``. Sequence ids are unique but not consecutive.
    Null or empty text is encoded as just the end token, and duplicate rows are packed once per occurrence.

    Each partition is packed locally by :func:`pack_best_fit`. Its remaining underfilled windows are merged, and
    only the last of them is shuffled, to be combined with those of other partitions in a tree merge.
    """
    if not 0 <= max_padding < length or open_windows < 1:
        raise ValueError(
            "packing needs an open window, and sequences longer than their padding"
        )
    encode = make_encoder(docs.sparkSession, vocabulary)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            _documents_to_chunks(encode(batches)), length, open_windows, max_padding
        )
        windows = _merge_underfilled_windows(windows, length, max_padding)
        numbered_windows = zip(
            count(TaskContext.get().partitionId() << SERIAL_BITS), windows
        )
        return (
            _windows_to_batch(window_batch, max_padding)
            for window_batch in batched(numbered_windows, 512)
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        ).to_pylist()
        chunks = (
            DocumentChunk(
                r["doc_id"],
                r["doc_tokens"],
                r["start"],
                np.frombuffer(r["ids"], ID_TYPE),
            )
            for r in rows
        )
        # Merged windows are fuller than those they replace, so there are enough existing sequence ids to reuse.
        free_ids = sorted({row["sequence_id"] for row in rows})
        return pa.table(
            _windows_to_batch(
                zip(free_ids, pack_best_fit(chunks, length, 1, max_padding)),
                max_padding,
            )
        )

    schema = from_arrow_schema(PLACED)
    packed = settle(
        docs.select(doc_id(), or_empty().alias("text")).mapInArrow(
            pack_partition, schema
        ),
        "packed",
    )
    max_leftover_id = (
        packed.where("is_leftover").agg(F.max("sequence_id")).first()[0] or 0
    )
    completed = []
    for shift in count(SERIAL_BITS + MERGE_BITS, MERGE_BITS):
        completed.append(packed.where("NOT is_leftover"))
        leftovers = packed.where("is_leftover").withColumn(
            "circle", F.shiftright("sequence_id", shift)
        )
        packed = settle(
            leftovers.groupBy("circle").applyInArrow(merge_leftovers, schema), "merged"
        )
        if not max_leftover_id >> shift:
            return reduce(DataFrame.unionByName, completed, packed).drop("is_leftover")


def padded_sequences(
    chunks: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble :func:`pack_documents` output into ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` training rows.

    ``ids`` holds ``n_tokens`` token ids, right-padded to ``length``; a longer sequence raises an error. ``doc_ids``
    and ``offsets`` give each chunk's document and start position, so that cross-document attention can be masked.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    length_error = F.raise_error(f"a sequence has more than {length} ids")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.col("n_tokens") <= length, padded)
        .otherwise(length_error)
        .alias("ids"),
    )


def pack_best_fit(
    chunks: Iterable[DocumentChunk], length: int, open_windows: int, max_padding: int
) -> Iterator[OpenWindow]:
    """Place each chunk in the best-fitting open window. Yield windows as they close, then those still open.

    If a chunk fits no window and the ``open_windows`` limit is reached, the fullest window is closed. If that would
    need more than ``max_padding`` padding, the chunk is split to fill the window first. A chunk longer than
    ``length`` fills whole windows first.
    """
    free_space = attrgetter("room")
    windows: list[OpenWindow] = []
    for chunk in chunks:
        while size := len(chunk.ids):
            if (best_index := bisect_left(windows, size, key=free_space)) < len(
                windows
            ):
                window = windows.pop(best_index)
            elif size >= length or len(windows) < open_windows:
                window = OpenWindow(length, [])
            elif (window := windows.pop(0)).room <= max_padding:
                yield window
                continue
            n_packed = min(size, window.room)
            window.pieces.append(chunk._replace(ids=chunk.ids[:n_packed]))
            window = window._replace(room=window.room - n_packed)
            chunk = chunk._replace(
                start=chunk.start + n_packed, ids=chunk.ids[n_packed:]
            )
            if window.room:
                insort(windows, window, key=free_space)
            else:
                yield window
    yield from windows


def _merge_underfilled_windows(
    windows: Iterable[OpenWindow], length: int, max_padding: int
) -> Iterator[OpenWindow]:
    leftovers = []
    for window in windows:
        if window.room > max_padding:
            leftovers += window.pieces
        else:
            yield window
    yield from pack_best_fit(leftovers, length, 1, max_padding)


def _documents_to_chunks(
    encoded_batches: Iterable[tuple[pa.Array, pa.Array]],
) -> Iterator[DocumentChunk]:
    for doc_ids, encoded_docs in encoded_batches:
        for document_id, token_bytes in zip(
            doc_ids.to_pylist(), encoded_docs.to_pylist()
        ):
            ids = np.frombuffer(token_bytes, ID_TYPE)
            yield DocumentChunk(document_id, len(ids), 0, ids)


def _windows_to_batch(
    windows: Iterable[tuple[int, OpenWindow]], max_padding: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, (padding, chunks) in windows:
        offset = 0
        for document_id, doc_tokens, start, ids in chunks:
            rows.append(
                (
                    document_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                    padding > max_padding,
                )
            )
            offset += len(ids)
    return pa.record_batch(list(map(list, zip(*rows))), schema=PLACED)
