"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

Each shard has three headerless little-endian files:

- ``<shard>.tokens``: the documents' concatenated token ids, as uint16 if the vocabulary fits, otherwise uint32;
- ``<shard>.offsets``: the start offset of each document and the end offset of the last one, in tokens, as uint64;
- ``<shard>.docs``: each document's int64 id, followed by a byte that is 1 if the id is null.

The Parquet table ``manifest`` is written last. It records each shard's ``base``, the token count of all prior shards.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidloom.llm.batches import binary_array, flatten_bytes, chunk_ranges
from bidloom.llm.columns import doc_id, or_empty
from bidloom.llm.storage import resolve_filesystem, new_file, settle
from bidloom.llm.tokens import ID_TYPE, Vocabulary, make_encoder, smallest_id_type
from bidloom.sources.files import HadoopFileSystem

OFFSET_TYPE = np.dtype("<u8")
DOC_TYPE = np.dtype([("id", "<i8"), ("is_null", "?")])
DOCS_PER_READ = 1 << 16
TOKENS_PER_READ = 1 << 20


def write_token_files(docs: DataFrame, output_dir: str, vocabulary: Vocabulary) -> None:
    """Tokenize the documents and write them in ascending ``doc_id`` order, one shard per shuffle partition.

    Null ids sort first, and ties are broken by a hash of the text. Null or empty text encodes to just the
    end-of-document token. Empty input produces an empty manifest. Raises ``FileExistsError`` if ``output_dir``
    already has a manifest.
    """
    fs = HadoopFileSystem(docs.sparkSession, output_dir)
    output_dir = fs.absolute(output_dir)
    if fs.exists(f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    encode = make_encoder(docs.sparkSession, vocabulary)
    id_type = smallest_id_type(vocabulary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_shard(
                output_dir,
                TaskContext.get().partitionId(),
                id_type,
                encode(chain([first_batch], batches)),
            )

    texts = docs.select(doc_id(), or_empty().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = settle(
        ordered.mapInArrow(
            write_partition, "shard long, id_type string, n_docs long, n_tokens long"
        ),
        "shards",
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each document, where ``start`` is its global token offset."""
    input_dir = HadoopFileSystem(spark, input_dir).absolute(input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    input_dir, shard["shard"], np.dtype(shard["id_type"]), shard["base"]
                )

    shards = spark.read.parquet(f"{input_dir}/manifest")
    partitioned = shards.repartition(max(shards.count(), 1))
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    output_dir: str,
    shard: int,
    id_type: np.dtype,
    encoded_batches: Iterable[tuple[pa.Array, pa.Array]],
) -> pa.RecordBatch:
    n_docs = n_tokens = 0
    with (
        new_file(output_dir, f"{shard:06d}.tokens") as tokens_file,
        new_file(output_dir, f"{shard:06d}.offsets") as offsets_file,
        new_file(output_dir, f"{shard:06d}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, OFFSET_TYPE))
        for doc_ids, ids in encoded_batches:
            data, byte_offsets = flatten_bytes(ids)
            end_offsets = n_tokens + byte_offsets[1:] // ID_TYPE.itemsize
            tokens_file.write(data.view(ID_TYPE).astype(id_type))
            offsets_file.write(end_offsets.astype(OFFSET_TYPE))
            docs_file.write(
                np.rec.fromarrays(
                    [doc_ids.fill_null(0), doc_ids.is_null()], dtype=DOC_TYPE
                ).tobytes()
            )
            n_docs, n_tokens = n_docs + len(ids), int(end_offsets[-1])
    return pa.record_batch(
        {
            "shard": [shard],
            "id_type": [id_type.str],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(
    input_dir: str, shard: int, id_type: np.dtype, base_offset: int
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(f"{input_dir}/{shard:06d}")
    with (
        fs.open_input_file(f"{path}.tokens") as tokens_file,
        fs.open_input_file(f"{path}.offsets") as offsets_file,
        fs.open_input_file(f"{path}.docs") as docs_file,
    ):
        n_docs = docs_file.size() // DOC_TYPE.itemsize
        for first_doc in range(0, n_docs, DOCS_PER_READ):
            records = _read_array(
                docs_file, DOC_TYPE, first_doc, min(first_doc + DOCS_PER_READ, n_docs)
            )
            offsets = _read_array(
                offsets_file, OFFSET_TYPE, first_doc, first_doc + len(records) + 1
            ).astype(np.int64)
            doc_ids = pa.array(records["id"].copy(), mask=records["is_null"].copy())
            for start, stop in chunk_ranges(offsets, TOKENS_PER_READ):
                batch_offsets = offsets[start : stop + 1]
                ids = binary_array(
                    _read_array(
                        tokens_file, id_type, batch_offsets[0], batch_offsets[-1]
                    ).astype(ID_TYPE),
                    batch_offsets - batch_offsets[0],
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": base_offset + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": ids,
                    }
                )


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, stop: int
) -> np.ndarray:
    """Read elements ``[start, stop)`` of a flat file, as a view if it is memory-mapped or else with a ranged read."""
    file.seek(start * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer((stop - start) * dtype.itemsize), dtype, stop - start
    )
