"""Read per-file Parquet schemas. Spark infers from one file or merges schemas, which hides missing columns."""

from collections.abc import Collection, Iterator
from datetime import date

import pyarrow
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.predicates import on_days
from bidloom.sources.files import HadoopFileSystem

# Tasks load fetched files into memory. Larger files are few relative to their size, so they are opened individually.
LARGEST_FETCHED = 256 << 20


def read_file_schemas(
    spark: SparkSession, path: str, days: Collection[date] | None = None
) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Yield a sample file path and its Spark dtypes for each distinct schema among the table's files."""
    if HadoopFileSystem(spark, path).is_file(path):
        yield path, spark.read.parquet(path).dtypes
        return
    files = spark.read.format("binaryFile").load(path).drop("modificationTime")
    if "report_day" in files.columns:
        files = files.where(on_days(days))
    partition_dtypes = files.drop("path", "length", "content").dtypes
    pyarrow_accessible = _is_pyarrow_accessible(
        HadoopFileSystem(spark, path).absolute(path)
    )
    for (sample_path,) in _deduplicate_by_schema(
        files.select("path") if pyarrow_accessible else _with_footers(files)
    ).toLocalIterator():
        yield sample_path, spark.read.parquet(sample_path).dtypes + partition_dtypes


def _is_pyarrow_accessible(uri: str) -> bool:
    try:
        pyarrow.fs.FileSystem.from_uri(uri.removeprefix("file:"))
    except (OSError, pyarrow.ArrowException):
        return False
    return True


def _with_footers(files: DataFrame) -> DataFrame:
    """Read ``(path, footer)`` rows using Spark. A footer ends with its little-endian length and four magic bytes."""
    size_bytes = F.concat(
        *(F.substring("content", -offset, 1) for offset in range(5, 9))
    )
    size = F.least(F.conv(F.hex(size_bytes), 16, 10).cast("long") + 8, "length").cast(
        "int"
    )
    within_limit = F.col("length") <= LARGEST_FETCHED
    footers = files.where(within_limit).select(
        "path", F.substring("content", -size, size).alias("footer")
    )
    return footers.unionByName(
        files.where(~within_limit).select("path"), allowMissingColumns=True
    )


def _deduplicate_by_schema(files: DataFrame) -> DataFrame:
    """Return one file path per distinct schema, reading the footers on the executors.

    A file that PyArrow can't open is treated as a distinct schema, so Spark reads it instead.
    """

    def get_schema_key(path: str, footer: bytes | None = None) -> str:
        source = pyarrow.BufferReader(footer) if footer else path.removeprefix("file:")
        try:
            return pyarrow.parquet.read_schema(source).to_string(
                show_schema_metadata=False
            )
        except (OSError, pyarrow.ArrowException):
            return path

    def extract_schemas(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            schemas = pyarrow.array(
                [get_schema_key(**file) for file in batch.to_pylist()], "string"
            )
            yield pyarrow.record_batch({"path": batch["path"], "schema": schemas})

    return (
        files.mapInArrow(extract_schemas, "path string, schema string")
        .groupBy("schema")
        .agg(F.min("path"))
        .drop("schema")
    )
