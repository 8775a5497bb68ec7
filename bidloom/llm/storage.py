"""Shared storage helpers for accessing files from tasks and materializing intermediate results."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame

from bidloom.sources.scratch import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch space with shuffle file cleanup enabled.

    Shuffle files can be as large as the corpus and would otherwise remain until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    if previous_value == "true":
        return materialize(df, label)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and path. Local files are memory-mapped."""
    if location.startswith(("/", "file:")):
        return LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", location)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file and rename it on success.

    Failed or duplicate task attempts therefore never leave a partial file under the final name.
    """
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")
