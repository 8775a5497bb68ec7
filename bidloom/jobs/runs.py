"""Shared utilities for batch jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class RowChanges(NamedTuple):
    """Number of rows a run inserted and updated in its main table."""

    inserted: int = 0
    updated: int = 0


def write_concurrently(spark: SparkSession, *writes: Callable[[], int]) -> list[int]:
    """Write to different tables concurrently, so small writes can use cores left idle by large ones."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]
