"""A join-based upsert that overwrites changed attributes (slowly changing dimension type 1)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.predicates import differs, not_null
from bidloom.operators.joins import lookup_join, sieve
from bidloom.sources.scratch import materialize

ACTION_COLUMN = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
CONFLICT = "conflict"
BLOOM_BITS_PER_ROW = 8


@dataclass(frozen=True)
class Merge:
    """The result of merging ``source`` into ``target``. Both sides may contain duplicate keys.

    Rows match on ``keys``; null keys never match. A source row *changes* a matched row if a ``tracked``
    column differs; null versus non-null counts only with ``null_safe``. A *version* is a distinct combination
    of tracked values in the source for a key. ``weight`` names a source column with the number of rows that
    each row represents. ``look_up`` enriches the source with its missing tracked columns and may cause a small
    fan-out; it is applied after the joins to keep shuffled rows narrow. ``settled`` holds additional target
    rows that are known to be unchanged, and ``undivided`` is the original table before it was split into
    ``target`` and ``settled`` (see :meth:`narrowed`).

    The two sides are joined once and filtered to the changes, which are usually few enough to be broadcast
    back to the target. A target row joins to at most ``crowd_limit`` source rows: a key with more is first
    reduced to a subset of versions that is guaranteed to give the same result (see :meth:`_decisive`).
    """

    target: DataFrame
    source: DataFrame
    keys: Sequence[str]
    tracked: Sequence[str]
    null_safe: bool = False
    weight: str | None = None
    crowd_limit: int = 32
    look_up: Callable[[DataFrame], DataFrame] = lambda df: df
    settled: DataFrame | None = None
    undivided: DataFrame | None = None

    def narrowed(self, source_count: int | None = None) -> "Merge":
        """Return an equivalent merge with its join inputs pruned to roughly the keys that are new or may change.

        A key is unchanged if it exists in the target and all its rows on both sides have the same 64-bit digest.
        Only digests are shuffled for this check. They include the key, so keys whose hashes collide are simply
        joined in full. Pass ``source_count``, if known, to avoid the scan that counts the source rows.
        """
        if source_count is None:
            source_count = self.source.count()
        key_hash = F.hash(*self.keys)
        compare_cols = [*self.keys, *self.tracked]
        # Spark's hash functions skip nulls, so hash each column's null indicator too.
        hash_cols = key_hash.alias("slot"), F.xxhash64(
            *compare_cols, *map(F.isnull, compare_cols)
        ).alias("digest")
        target_hashes = self.target.where(not_null(*self.keys)).select(
            *hash_cols, F.lit(False).alias("offered")
        )
        source_hashes = self.look_up(self.source).select(
            *hash_cols, F.lit(True).alias("offered")
        )
        may_change = F.expr(
            "every(offered) OR any(offered) AND min(digest) != max(digest) AS is_open"
        )
        candidates = (
            target_hashes.union(source_hashes)
            .groupBy("slot")
            .agg(may_change)
            .where("is_open")
        )
        is_candidate = sieve(
            candidates.select("slot"), key_hash, BLOOM_BITS_PER_ROW * source_count
        )
        source = materialize(self.source.where(is_candidate), "involved-source")
        is_candidate &= not_null(*self.keys)
        target = materialize(self.target.where(is_candidate), "involved-target")
        unchanged = self.and_settled(self.target.where(~is_candidate))
        return replace(
            self,
            target=target,
            source=source,
            settled=unchanged,
            undivided=self.whole_target(),
        )

    def whole_target(self) -> DataFrame:
        """Return the full pre-merge target, including rows pruned as unchanged."""
        return (
            self.and_settled(self.target) if self.undivided is None else self.undivided
        )

    def and_settled(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the target rows pruned as unchanged, if any."""
        return (
            df
            if self.settled is None
            else df.unionByName(self.settled, allowMissingColumns=True)
        )

    def stored_rows(self, on_update: Mapping[str, Column] | None = None) -> DataFrame:
        """Return each target row once, with updates applied and its ``merge_action``.

        A row changed by exactly one version takes all of that version's values, including nulls, and the
        ``on_update`` assignments. A row that several versions would change is a conflict and is left unmodified.
        """
        target = self.target.withColumn("_old", F.struct(*self.tracked))
        joined = self.and_settled(
            lookup_join(target, self._verdicts, [*self.keys, "_old"], "left")
        )
        can_update = F.col("_agreed")
        updates = {
            name: F.expr(f"if(_agreed, _new.`{name}`, `{name}`)")
            for name in self.tracked
        }
        updates |= {
            name: F.when(can_update, new).otherwise(F.col(name))
            for name, new in (on_update or {}).items()
        }
        action = (
            F.when(can_update, UPDATED).when(~can_update, CONFLICT).otherwise(UNCHANGED)
        )
        return joined.withColumns({**updates, ACTION_COLUMN: action}).drop(
            "_old", "_new", "_agreed"
        )

    def new_rows(self) -> DataFrame:
        """Return the source rows with no match in the target, including duplicates."""
        return self.look_up(
            lookup_join(
                self.source,
                self.target.select(*self.keys).distinct(),
                self.keys,
                "left_anti",
            )
        )

    def conflicts(self) -> DataFrame:
        """Return the conflicting source versions that prevent a target row from being updated."""
        bounds = (
            self._verdicts.where("NOT _agreed")
            .groupBy(*self.keys)
            .agg(self._bound("min"), self._bound("max"))
        )
        return (
            self._as_offers(lookup_join(self.source, bounds, self.keys), "_min", "_max")
            .where(self._differs("_min") | self._differs("_max"))
            .select(*self.keys, "_new.*")
            .distinct()
        )

    def ambiguous_keys(self) -> DataFrame:
        """Return the keys on which SQL ``MERGE`` fails: multiple source rows, even duplicates, change one target row.

        ``blocking_rows`` counts the affected target rows and ``candidates`` counts all source rows for the key.
        """
        target_counts = self._held.groupBy(*self.keys, "_old").count()
        blocked_keys = (
            self._changes(target_counts)
            .groupBy(*target_counts.columns)
            .agg(F.sum("_copies").alias("changers"))
            .where("changers > 1")
            .groupBy(*self.keys)
            .agg(F.sum("count").alias("blocking_rows"))
        )
        source_counts = (
            self._as_offers(self.source)
            .groupBy(*self.keys)
            .agg(F.sum("_copies").alias("candidates"))
        )
        return blocked_keys.join(source_counts, list(self.keys))

    @cached_property
    def _held(self) -> DataFrame:
        return self.target.where(not_null(*self.keys)).select(
            *self.keys, F.struct(*self.tracked).alias("_old")
        )

    def _as_offers(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        row_weight = F.expr(f"bigint({self.weight or 1}) AS _copies")
        return self.look_up(df).select(
            *self.keys, *extra_cols, F.struct(*self.tracked).alias("_new"), row_weight
        )

    @cached_property
    def _verdicts(self) -> DataFrame:
        """The ``_new`` values for each changed key and ``_old`` pair; ``_agreed`` is false if versions conflict."""
        grouped_changes = self._changes(self._held).groupBy(*self.keys, "_old")
        resolved = grouped_changes.agg(
            F.expr("min(_new) AS _new"), F.expr("min(_new) <=> max(_new) AS _agreed")
        )
        return materialize(resolved, "verdicts")

    def _changes(self, target: DataFrame) -> DataFrame:
        """Join each target row to the source rows that change it, or to a sufficient subset for hot keys."""
        source = self.source.where(not_null(*self.keys))
        extra_cols = target.drop(*self.keys).columns
        hot_keys = (
            source.groupBy(*self.keys)
            .count()
            .where(f"count > {self.crowd_limit}")
            .select(*self.keys)
        )
        if hot_keys.isEmpty():
            return self._as_offers(
                lookup_join(target, source, self.keys), *extra_cols
            ).where(self._differs("_old"))
        regular_rows, hot_rows = (
            lookup_join(source, hot_keys, self.keys, how)
            for how in ("left_anti", "left_semi")
        )
        regular_matches = self._as_offers(
            lookup_join(target, regular_rows, self.keys), *extra_cols
        )
        hot_matches = lookup_join(
            target, self._decisive(self._as_offers(hot_rows)), self.keys
        )
        return regular_matches.unionByName(hot_matches).where(self._differs("_old"))

    def _decisive(self, candidates: DataFrame) -> DataFrame:
        """Keep at most four versions per key and tracked column without changing the merge result.

        The result depends only on whether zero, one or several versions change a row. When sorted by a column,
        the versions that differ from any given value lie at the two ends. The first two and last two therefore
        include all of them if there are fewer than two, and at least two otherwise. Spark applies each
        rank limit before the shuffle, so no task receives all the rows of a key.
        """
        versions = candidates.groupBy(*self.keys, "_new").agg(
            F.sum("_copies").alias("_copies")
        )
        values = F.array(*(F.col("_new")[name].cast("string") for name in self.tracked))
        exploded = versions.select("*", F.posexplode(values).alias("_column", "_value"))
        if not self.null_safe:
            exploded = exploded.where(not_null("_value"))
        window = Window.partitionBy(*self.keys, "_column")
        lowest, highest = (
            exploded.withColumn(
                "_rank", F.row_number().over(window.orderBy(order, "_new"))
            ).where("_rank <= 2")
            for order in (F.asc("_value"), F.desc("_value"))
        )
        return lowest.unionByName(highest).select(*versions.columns).distinct()

    def _bound(self, agg_func: str) -> Column:
        """Return the min or max of a key's target values.

        A version changes at least one target row if and only if it differs from either bound.
        """
        if self.null_safe:
            return F.expr(f"{agg_func}(_old) AS _{agg_func}")
        fields_sql = ", ".join(
            f"{agg_func}(_old.`{name}`) AS `{name}`" for name in self.tracked
        )
        return F.expr(f"struct({fields_sql}) AS _{agg_func}")

    def _differs(self, old_col: str) -> Column:
        return differs(old_col, "_new", self.tracked, self.null_safe)
