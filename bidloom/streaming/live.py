"""Merge-on-read tables that streams update by appending, so write volume is proportional to batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from bidloom.jobs.runs import RowChanges
from bidloom.operators.joins import lookup_join
from bidloom.sources.mart import (
    Draft,
    Snapshot,
    rebalance_for_write,
    get_partition_values,
)
from bidloom.tables import INTEGER, Table, fields

# Number of appends at one level that are compacted into a single append at the next level.
APPENDS_PER_LEVEL = 16
# Merge changes into the base once the affected base partitions have at most this many rows per change row.
BASE_TO_CHANGES = 8


@dataclass(frozen=True)
class LiveTable:
    """A table stored as ``<name>_base`` plus a ``<name>_changes`` log, which :meth:`read` merges.

    ``fold`` computes the current rows from their union and must be a no-op on the base alone. Changes may have
    ``extra`` columns, which are null in the base. ``keys`` identify a row of the result.
    """

    table: Table
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]
    extra: tuple[StructField, ...] = ()

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def base(self) -> Table:
        return replace(self.table, name=f"{self.name}_base")

    @property
    def changes(self) -> Table:
        return Table(
            f"{self.name}_changes",
            self.table.fields + self.extra + fields(INTEGER, "level"),
            "level",
        )

    def read(self, stored: Snapshot) -> DataFrame:
        """Return the table's current rows."""
        base = stored.read(self.base)
        return (
            self._folded(base, stored.read(self.changes))
            if stored.folders.get(self.changes.name)
            else base
        )

    def read_groups(self, stored: Snapshot, groups: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``groups``, which must include the partition column."""
        dfs = stored.read(
            self.base, get_partition_values(self.base, groups)
        ), stored.read(self.changes)
        return self._folded(
            *(
                lookup_join(df, groups, groups.columns, "left_semi", nulls_match=True)
                for df in dfs
            )
        )

    def add(self, txn: Draft, rows: DataFrame, *, is_clustered: bool = False) -> None:
        """Append a batch's changes. The first batch becomes the base, so it must already be in merged form.

        That batch is rebalanced by the partition column unless ``is_clustered`` is set.
        """
        if not txn.has(self.base):
            txn.append(self.base, rows if is_clustered else self._laid_out(rows))
            return
        txn.append(self.changes, rows.withColumn("level", F.lit(0)))
        append_count = txn.marks[f"appends/{self.name}"] = (
            txn.marks.get(f"appends/{self.name}", 0) + 1
        )
        if level := next(
            level
            for level in count()
            if append_count % APPENDS_PER_LEVEL ** (level + 1)
        ):
            self._tidy(txn, level)

    def changes_since(
        self, old_snapshot: Snapshot, new_snapshot: Snapshot
    ) -> RowChanges:
        """Count the keys inserted and updated between two snapshots."""
        old_df, new_df = (
            self.read(snapshot).select(
                F.struct(*self.keys).alias("key"), F.struct("*").alias(name)
            )
            for name, snapshot in (("old", old_snapshot), ("new", new_snapshot))
        )
        counts = new_df.join(old_df, "key", "left").selectExpr(
            "count_if(old IS NULL)", "count_if(old != new)"
        )
        return RowChanges(*counts.first())

    def _tidy(self, txn: Draft, level: int) -> None:
        """Compact change directories. A row is rewritten once per level, then with a bounded share of the base."""
        changes = txn.read(self.changes)
        affected_partitions = (
            get_partition_values(self.base, changes)
            if self.table.partition_by
            else None
        )
        base = txn.read(self.base, affected_partitions)
        if base.count() <= BASE_TO_CHANGES * changes.count():
            txn.replace(
                self.base,
                self._laid_out(self._folded(base, changes)),
                affected_partitions,
            )
            txn.overwrite(self.changes, changes.limit(0))
        else:
            compacted = txn.read(self.changes, range(level)).withColumn(
                "level", F.lit(level)
            )
            txn.replace(self.changes, compacted.hint("rebalance"), range(level))

    def _folded(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return self.fold(base.unionByName(changes, allowMissingColumns=True)).select(
            *self.table.columns
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rebalance_for_write(self.base, rows) if self.table.partition_by else rows
