"""Window functions over groups that are too large for one task.

A standard window sorts each group in a single task. Here the rows are range-partitioned into balanced blocks,
each function is evaluated within its block, and one summary row per block propagates state between blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bidloom.operators.joins import lookup_join
from bidloom.sources.scratch import materialize


class DistributedWindowFunction(NamedTuple):
    """A window function evaluated in three phases."""

    summary: Column
    """A partial aggregate over the rows of one block."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry-in from the other blocks, given the window over a group's ordered summaries."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's result, given the carry-in and the window over its block's ordered rows."""


class DistributedWindow:
    """A distributed equivalent of ``Window.partitionBy(*groups).orderBy(*order)``.

    The sort key is ascending and must be unique within a group. If ``groups`` is empty, all rows form one group.
    """

    def __init__(self, groups: Sequence[str], order: Sequence[str]):
        self.groups = list(groups) or ["_whole"]
        self.order = list(order)

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row a block ID. The result is materialized because range boundaries are randomly sampled."""
        if self.groups == ["_whole"]:
            df = df.withColumn("_whole", F.lit(True))
        partitioned = df.repartitionByRange(*self.groups, *self.order)
        return materialize(
            partitioned.withColumn("_block", F.spark_partition_id()), "blocks"
        )

    def apply(
        self, blocks: DataFrame, **functions: DistributedWindowFunction
    ) -> DataFrame:
        """Add one column per function to the output of :meth:`split`, or to any subset of it."""
        block_keys = [*self.groups, "_block"]
        summary_window = Window.partitionBy(*self.groups).orderBy("_block")
        row_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        summaries = blocks.groupBy(*block_keys).agg(
            *(f.summary.alias(name) for name, f in functions.items())
        )
        carry_ins = summaries.withColumns(
            {
                name: f.carry(F.col(name), summary_window)
                for name, f in functions.items()
            }
        )
        joined = lookup_join(blocks, carry_ins, block_keys, nulls_match=True)
        return joined.withColumns(
            {name: f.finish(F.col(name), row_window) for name, f in functions.items()}
        )

    def running_sum(self, value: Column) -> DistributedWindowFunction:
        """Return the cumulative sum of a non-null value, including the current row."""

        def carry(summary: Column, blocks: WindowSpec) -> Column:
            return F.sum(summary).over(
                blocks.rowsBetween(Window.unboundedPreceding, -1)
            )

        def finish(carry_in: Column, row_window: WindowSpec) -> Column:
            cumulative_window = row_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return F.coalesce(carry_in, F.lit(0)) + F.sum(value).over(cumulative_window)

        return DistributedWindowFunction(F.sum(value), carry, finish)

    def row_number(self) -> DistributedWindowFunction:
        """Return the 1-based row number within the group."""
        return self.running_sum(F.lit(1))

    def group_sum(self, value: Column) -> DistributedWindowFunction:
        """Return the sum of a value over the whole group."""

        def carry(summary: Column, blocks: WindowSpec) -> Column:
            return F.sum(summary).over(
                blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )

        return DistributedWindowFunction(
            F.sum(value), carry, lambda carry_in, row_window: carry_in
        )

    def previous(self, value: Column) -> DistributedWindowFunction:
        """Return the previous row's value (``lag``), or null for a group's first row."""
        return self._neighbour(value, F.max_by, F.lag)

    def following(self, value: Column) -> DistributedWindowFunction:
        """Return the next row's value (``lead``), or null for a group's last row."""
        return self._neighbour(value, F.min_by, F.lead)

    def _neighbour(
        self, value: Column, boundary_agg: Callable, offset_func: Callable
    ) -> DistributedWindowFunction:
        def finish(carry_in: Column, row_window: WindowSpec) -> Column:
            in_block = offset_func(F.lit(True)).over(row_window)
            return F.when(in_block, offset_func(value).over(row_window)).otherwise(
                carry_in
            )

        summary = boundary_agg(value, F.struct(*self.order))
        return DistributedWindowFunction(
            summary, lambda boundary, blocks: offset_func(boundary).over(blocks), finish
        )
