"""Read and write WARC files (ISO 28500) as DataFrames of ``(header, payload)``.

``header`` holds all bytes of a record before its payload: the WARC fields and, for an HTTP message, its start line
and headers.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.batches import SLICE_BYTES, slice_batches
from bidloom.llm.storage import resolve_filesystem, new_file, settle
from bidloom.sources.files import HadoopFileSystem

RECORD_END = b"\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.I | re.M)
HTTP_CONTENT = re.compile(rb"^content-type:\s*application/http", re.I | re.M)
BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class WarcError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 3) -> int:
    """Write one file per partition, with one gzip member per record, and return the record count.

    Null payloads are written as empty. ``output_dir`` must not exist. A ``_SUCCESS`` marker is written on completion.
    """
    fs = HadoopFileSystem(records.sparkSession, output_dir)
    output_dir = fs.absolute(output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        n_records = 0
        with new_file(
            output_dir, f"{TaskContext.get().partitionId():06d}.warc.gz"
        ) as file:
            for batch in slice_batches(chain([first_batch], batches), "record"):
                for record in batch["record"].to_pylist():
                    file.write(
                        zlib.compress(
                            record, compression_level, wbits=16 + zlib.MAX_WBITS
                        )
                    )
                n_records += len(batch)
        yield pa.record_batch({"records": [n_records]})

    serialized = F.concat(
        "header", F.coalesce("payload", F.lit(b"")), F.lit(RECORD_END)
    )
    counts = settle(
        records.select(serialized.alias("record")).mapInArrow(
            write_partition, "records long"
        ),
        "written",
    )
    fs.create(f"{output_dir}/_SUCCESS", "")
    return counts.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory. Files are streamed, so they can be of any size."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            fs, path = resolve_filesystem(location)
            with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as stream:
                yield from _batch_records(parse_records(stream))

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files.select("path").mapInArrow(
        read_partition, "header binary, payload binary"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` for each record in an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise WarcError(f"a record starts with {version[:40]!r}")
        lines = [version]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        fields = b"".join(lines)
        if not (length_match := CONTENT_LENGTH.search(fields)):
            raise WarcError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise WarcError("a record does not end where its Content-Length says")
        payload_offset = 0
        if HTTP_CONTENT.search(fields):
            payload_offset = (
                blank_line.end()
                if (blank_line := BLANK_LINE.search(block))
                else len(block)
            )
        yield fields + block[:payload_offset], block[payload_offset:]


def make_header(
    fields: dict[str, Column | str], payload_bytes: Column, http_head: Column | str = ""
) -> Column:
    """Build a record header, adding ``Content-Length`` and omitting null fields."""
    fields = {
        **fields,
        "Content-Length": F.octet_length(F.lit(http_head)) + payload_bytes,
    }
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), F.lit(http_head)
    ).cast("binary")


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, returning null if it is missing."""
    fields = F.substring_index(F.col("header").cast("string"), "\r\n\r\n", 1)
    return F.get(
        F.regexp_extract_all(fields, F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)"), 1), 0
    )


def _batch_records(records: Iterable[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for header, payload in records:
        rows.append({"header": header, "payload": payload})
        batch_bytes += len(header) + len(payload)
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
