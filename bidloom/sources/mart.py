"""Atomic publishing of Parquet tables.

Spark cannot overwrite files that the same job reads, and a failed append leaves partial output.
Each run therefore writes to new folders with Spark's standard writer and then creates one small manifest
that lists the folders and schema of every table::

    <root>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_commits/<version>.json

Readers use the latest manifest, so they see all of a run's writes or none. No files are overwritten or deleted.
A mart supports one writer at a time; on a commit conflict, the later run fails instead of overwriting the other.
The mart's own folders are listed relative to the root, so it can be copied or accessed through different paths.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidloom.sources.files import HadoopFileSystem
from bidloom.sources.scratch import scratch_path
from bidloom.tables import Table

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentCommitError(RuntimeError):
    """Raised when another run has committed since this transaction read the mart."""


class Snapshot:
    """The state of a mart's tables as of one commit.

    ``marks`` holds job state persisted between runs: completed runs, arrival times and stream positions.
    """

    def __init__(self, mart: "Mart", version: int):
        manifest = (
            json.loads(mart.files.read_text(mart.manifest_path(version)))
            if version
            else {}
        )
        self.mart = mart
        self.version = version
        self.folders = {
            name: list(map(mart.resolve, paths))
            for name, paths in manifest.get("folders", {}).items()
        }
        self.tables = {
            name: _deserialize_table(name, spec)
            for name, spec in manifest.get("tables", {}).items()
        }
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        return table.name in self.tables

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Return an empty DataFrame if it was never written."""
        folders = self._folders(table, partitions)
        if not folders:
            return self.mart.spark.createDataFrame([], table.schema).limit(0)
        reader = self.mart.spark.read.schema(table.schema)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.mart.root}/{table.name}")
        return reader.parquet(*folders).selectExpr(*table.columns)

    def create_views(self) -> None:
        """Register every table as a temporary view for ``spark.sql``, pinned to this snapshot."""
        for name, table in self.tables.items():
            self.read(table).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and aborted writes, which can be expired once older snapshots are unused.

        Writes from a run in progress are excluded because they belong to a later version.
        """
        referenced = {folder for folders in self.folders.values() for folder in folders}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table in self.tables:
            for name in self.mart.files.names(f"{self.mart.root}/{table}"):
                write_path, version_match = (
                    f"{self.mart.root}/{table}/{name}",
                    re.match(r"write=v(\d+)-", name),
                )
                if write_path in referenced_parents:
                    candidates += [
                        f"{write_path}/{part}"
                        for part in self.mart.files.names(write_path)
                        if "=" in part
                    ]
                elif version_match and int(version_match[1]) <= self.version:
                    candidates.append(write_path)
        return [folder for folder in candidates if folder not in referenced]

    def _folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        folders = self.folders.get(table.name, [])
        if partitions is None:
            return folders
        partition_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until :meth:`commit`.

    Every write resolves columns by name, casts them to the declared types and returns the number of rows written.
    """

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the contents of an unpartitioned table, without copying them."""
        self.tables[table.name] = table
        self.folders[table.name] = [
            HadoopFileSystem(self.mart.spark, path).absolute(path)
        ]

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df`` to the table."""
        return self._write(table, df, superseded=[])

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite the whole table with ``df``, which may be derived from the same table."""
        return self.replace(table, df, partitions=None)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection | None
    ) -> int:
        """Overwrite the given partitions (all if None) with ``df``. Those that receive no rows become empty."""
        return self._write(table, df, superseded=self._folders(table, partitions))

    def consolidate(self, table: Table, most_folders: int = 16) -> None:
        """Compact the small files of partitions that appends have spread over more than ``most_folders`` folders."""
        folder_counts = Counter(map(_parse_partition_value, self._folders(table)))
        if fragmented := [
            partition
            for partition, count in folder_counts.items()
            if count > most_folders
        ]:
            self.replace(
                table,
                rebalance_for_write(table, self.read(table, fragmented)),
                fragmented,
            )

    def commit(self) -> None:
        """Atomically publish this transaction's writes and ``marks``."""
        self.mart.publish(self)
        self.version += 1

    def _write(self, table: Table, df: DataFrame, superseded: list[str]) -> int:
        folder = f"{self.mart.root}/{table.name}/write=v{self.version + 1}-{uuid.uuid4().hex}"
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.fields
        ]
        observation = Observation()
        df = df.selectExpr(*cast_exprs).observe(observation, F.count("*").alias("rows"))
        df.write.parquet(folder, partitionBy=table.partition_by)
        row_count = observation.get["rows"]
        new_folders = [folder] if row_count else []
        if table.partition_by:
            names = self.mart.files.names(folder)
            new_folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(f"{table.partition_by}=")
            ]
        self.tables[table.name] = table
        self.folders[table.name] = (
            sorted(set(self._folders(table)) - set(superseded)) + new_folders
        )
        return row_count


class Mart:
    """A versioned collection of published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Mart":
        """Create an empty mart in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "mart"))

    def resolve(self, folder: str) -> str:
        """Resolve a folder path from a manifest to a fully qualified URI."""
        return folder if re.match(r"[\w+.-]+:/", folder) else f"{self.root}/{folder}"

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest version, or 0 if none. Versions are contiguous, so a binary search avoids listing them."""
        low, high = 0, 1
        while self.files.exists(self.manifest_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(self.manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version, defaulting to the latest."""
        return Snapshot(self, self.latest_version() if version is None else version)

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.snapshot().read(table, partitions)

    def begin(self) -> Draft:
        """Begin a transaction from the latest commit."""
        return Draft(self, self.latest_version())

    def publish(self, txn: Draft) -> None:
        """Write the manifest for the transaction's next version, failing if another run has already committed it."""
        tables = {name: _serialize_table(table) for name, table in txn.tables.items()}
        folders = {
            name: [f.removeprefix(f"{self.root}/") for f in uris]
            for name, uris in txn.folders.items()
        }
        manifest = json.dumps(
            {"folders": folders, "marks": txn.marks, "tables": tables}
        )
        if not self.files.create(self.manifest_path(txn.version + 1), manifest):
            raise ConcurrentCommitError(
                f"{self.root} has changed since version {txn.version}"
            )


def get_partition_values(table: Table, df: DataFrame) -> list[str | None]:
    """Collect the distinct partition values in ``df``: one per partition folder, regardless of row count."""
    return [
        row[0]
        for row in df.select(F.col(table.partition_by).cast("string"))
        .distinct()
        .collect()
    ]


def rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance ``df`` by the table's partition column so that each task writes a few large files.

    Rebalancing splits a skewed partition across as many tasks as its size requires.
    """
    return df.hint("rebalance", table.partition_by)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _serialize_table(table: Table) -> dict:
    return {"schema": table.schema.jsonValue(), "partition_by": table.partition_by}


def _deserialize_table(name: str, spec: dict) -> Table:
    return Table(name, tuple(StructType.fromJson(spec["schema"])), spec["partition_by"])
