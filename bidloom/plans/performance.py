"""Build the reporting table from the delivery and bid facts."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.aggregates import totals
from bidloom.functions.predicates import any_nonzero, not_null, on_days
from bidloom.functions.ratios import KPIS, kpis
from bidloom.functions.times import insert_stamps, instant_literal
from bidloom.operators.joins import lookup_join
from bidloom.plans.registry import (
    decode_devices,
    filter_registered,
    get_registry_identities,
    get_registry_weights,
)
from bidloom.tables import (
    BID_MEASURES,
    CPR_MEASURES,
    DOMAIN_PERFORMANCE,
    FACT_KEYS,
    SLICE_KEYS,
)

# The fact keys with the device name in place of its id, so ids that share a name are grouped together.
GROUP_KEYS = tuple(
    "device_type" if key == "device_type_id" else key for key in FACT_KEYS
)

# A non-zero value in any of these columns makes a group active even if all its ratios are zero or null.
ACTIVITY_AMOUNTS = ("demand_partner_spend_usd", "publisher_revenue_usd")

FEWEST_RANGE_ROWS = 20_000
MOST_RANGE_ROWS = 200_000
DAY_RANGE = "day_range"
# Used only for partitioning, so a null day can safely share its number with a real day.
DAY_NUMBER = "coalesce(unix_date(report_day), 0L)"
# Large days are split on domain boundaries where possible, because a domain's rows compress better together.
DOMAIN_BUCKETS = 64
DOMAIN_BUCKET = f"pmod(hash(domain_name), {DOMAIN_BUCKETS})"

DailyBucketCounts = Mapping[int, Sequence[int]]


@dataclass(frozen=True)
class Facts:
    """The four inputs of the reporting table."""

    cpr: DataFrame
    bids: DataFrame
    registry: DataFrame
    devices: DataFrame

    def where(self, condition: Column) -> "Facts":
        """Return a copy with both fact tables filtered by ``condition``."""
        return replace(
            self, cpr=self.cpr.where(condition), bids=self.bids.where(condition)
        )

    def on_days(self, days: Collection[date]) -> "Facts":
        """Filter both fact tables to the given report days."""
        return self.where(on_days(days))

    def arrived_before(self, cutoff: datetime | None) -> "Facts":
        """Keep the fact rows that arrived before ``cutoff``, or all rows if it is ``None``."""
        return (
            self.where(F.col("arrived_at") < instant_literal(cutoff))
            if cutoff
            else self
        )


@dataclass(frozen=True)
class Corrections:
    """Opt-in corrections that change the reporting table's default results."""

    count_once: bool = False
    """Count a fact row once, instead of once per distinct registry row of its domain."""
    null_safe_keys: bool = False
    """Use null-safe equality when joining bid groups to delivery groups."""


def aggregate_cpr(cpr: DataFrame, registry: DataFrame, devices: DataFrame) -> DataFrame:
    """Sum delivery measures per group and slice, using the reporting table's registry weights."""
    return aggregate_with_registry_weights(
        cpr, registry, devices, GROUP_KEYS + SLICE_KEYS, CPR_MEASURES
    )


def aggregate_bids(
    bids: DataFrame, registry: DataFrame, devices: DataFrame
) -> DataFrame:
    """Sum bid measures per group, using the reporting table's registry weights."""
    return aggregate_with_registry_weights(
        bids, registry, devices, GROUP_KEYS, BID_MEASURES
    )


def aggregate_with_registry_weights(
    fact: DataFrame,
    registry: DataFrame,
    devices: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum measures weighted by each domain's distinct registry row count, excluding unregistered domains.

    Weights are applied after aggregation. Joining the registry to the raw rows would give the same
    result but shuffle the entire fact table on its most skewed column.
    """
    sums = _aggregate_fact(fact, devices, keys, measures)
    joined = lookup_join(sums, get_registry_weights(registry), "domain_name")
    return _apply_registry_weights(joined, measures).select(*keys, *measures)


def build_aligned_groups(facts: Facts, null_safe_keys: bool = False) -> DataFrame:
    """Left join bid groups to their delivery slices, returning all 19 sums.

    A bid group without delivery keeps one row with null delivery sums, and delivery without bids is
    dropped. Bid sums are repeated on every slice, so they are not additive across rows; use
    :func:`compute_additive_performance` for additive results.
    """
    bids = _aggregate_fact(facts.bids, facts.devices, GROUP_KEYS, BID_MEASURES)
    slices = _aggregate_fact(
        facts.cpr, facts.devices, GROUP_KEYS + SLICE_KEYS, CPR_MEASURES
    )
    if null_safe_keys:
        return lookup_join(bids, slices, GROUP_KEYS, "left", nulls_match=True)
    # Bid groups are unique and already partitioned by the join keys, so they are not shuffled again.
    return bids.join(slices, list(GROUP_KEYS), "left")


def is_active() -> Column:
    """Return a predicate for groups with a non-zero ratio, spend or revenue. Requests or bids alone don't count.

    A ratio is non-zero exactly when its numerator and denominator both are, so inactive groups can be filtered
    out before any further join or division.
    """
    has_nonzero_ratio = " OR ".join(
        f"{kpi.numerator} != 0 AND {kpi.denominator} != 0" for kpi in KPIS.values()
    )
    return F.expr(has_nonzero_ratio) | any_nonzero(*ACTIVITY_AMOUNTS)


def with_identities(
    groups: DataFrame, registry: DataFrame, count_once: bool = False
) -> DataFrame:
    """Join each group to its domain's registry identities, applying registry weights unless ``count_once`` is set."""
    joined = lookup_join(groups, get_registry_identities(registry), "domain_name")
    if not count_once:
        joined = _apply_registry_weights(joined, CPR_MEASURES + BID_MEASURES)
    return joined.drop("registry_rows")


def build_domain_performance(
    facts: Facts,
    run_time: datetime,
    corrections: Corrections = Corrections(),
    *,
    summed: bool = False,
    day_rows: DailyBucketCounts | None = None,
) -> DataFrame:
    """Build the 39-column reporting table for all active groups. Rows are unique on the 11 dimension columns.

    Set ``summed`` if the facts are pre-aggregated at their own grain and so have no hot keys to reduce before a
    shuffle. This returns the same rows with fewer shuffles, clustered by day. The input is counted first unless
    ``day_rows`` provides :func:`count_rows_by_day_and_bucket` for both facts, from before or after aggregation.
    """
    sums = (
        _compute_report_sums_by_day(facts, corrections, day_rows)
        if summed
        else compute_report_sums(facts, corrections)
    )
    return finalize_report(sums, run_time)


def count_rows_by_day_and_bucket(df: DataFrame) -> DailyBucketCounts:
    """Return the row count of each domain bucket, keyed by day number in ascending order."""
    bucket_counts = {}
    for day, bucket, count in sorted(
        df.groupBy(F.expr(DAY_NUMBER), F.expr(DOMAIN_BUCKET)).count().collect()
    ):
        bucket_counts.setdefault(day, [0] * DOMAIN_BUCKETS)[bucket] = count
    return bucket_counts


def repartition_by_day_range(
    df: DataFrame, keys: Sequence[str], day_rows: DailyBucketCounts
) -> DataFrame:
    """Range partition rows so one shuffle covers both grouping by ``keys`` and ``day_range``, and writing by day.

    Equal-sized ranges are derived from the cumulative counts of :func:`count_rows_by_day_and_bucket`, which avoids
    Spark's sampling pass for range bounds. A group's hash determines its offset within its bucket, which spreads out
    skewed domains. The partition count scales with the row count, so task memory does not grow with the input.
    """
    offsets = list(accumulate(chain(*day_rows.values()), initial=0))
    row_count = max(offsets[-1], 1)
    min_splits = min(
        df.sparkSession.sparkContext.defaultParallelism - 1,
        row_count // FEWEST_RANGE_ROWS,
    )
    num_partitions = 1 + max(min_splits, row_count // MOST_RANGE_ROWS)
    day_index = (
        F.array_position(_constant_array(day_rows.keys()), F.expr(DAY_NUMBER)) - 1
    )
    bucket_index = (day_index * DOMAIN_BUCKETS + F.expr(DOMAIN_BUCKET)).cast("int")
    start, end = (
        F.get(_constant_array(offsets), index)
        for index in (bucket_index, bucket_index + 1)
    )
    position = start + F.pmod(F.xxhash64(*keys), F.greatest(end - start, F.lit(1)))
    with_partition_id = df.select(
        (position / row_count * num_partitions).cast("int").alias(DAY_RANGE),
        *order_keys_day_first(df.columns),
    )
    return with_partition_id.repartitionById(num_partitions, DAY_RANGE)


def order_keys_day_first(keys: Sequence[str]) -> list[str]:
    """Move ``report_day`` to the front of the keys to match the sort order of a day-partitioned write."""
    return sorted(keys, key=lambda key: key != "report_day")


def compute_report_sums(
    facts: Facts, corrections: Corrections = Corrections()
) -> DataFrame:
    """Compute the reporting table's dimension columns and sums, which are cheaper to shuffle than the final rows."""
    active_groups = build_aligned_groups(facts, corrections.null_safe_keys).where(
        is_active()
    )
    return with_identities(active_groups, facts.registry, corrections.count_once)


def finalize_report(sums: DataFrame, run_time: datetime) -> DataFrame:
    """Add ratios and audit timestamps to the output of :func:`compute_report_sums`."""
    return (
        sums.select("*", *kpis(*KPIS))
        .withColumns(
            {
                "publisher_account_id": F.expr("string(publisher_account_id)"),
                **insert_stamps(run_time),
            }
        )
        .selectExpr(*DOMAIN_PERFORMANCE.columns)
    )


def aggregate_both_facts(
    cpr: DataFrame, bids: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure from its own fact table for every key combination in either table. Null keys match.

    ``cpr_rows`` and ``bid_rows`` hold each table's row count. Aggregating the union takes one shuffle, whereas a
    null-safe full outer join of two aggregates would take four.
    """
    tagged_cpr = cpr.select(
        *keys, *(m for m in measures if m in CPR_MEASURES), F.lit(True).alias("in_cpr")
    )
    tagged_bids = bids.select(
        *keys, *(m for m in measures if m in BID_MEASURES), F.lit(True).alias("in_bids")
    )
    return (
        tagged_cpr.unionByName(tagged_bids, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *totals(*measures),
            F.count("in_cpr").alias("cpr_rows"),
            F.count("in_bids").alias("bid_rows"),
        )
    )


def compute_additive_performance(
    cpr: DataFrame,
    bids: DataFrame,
    registry: DataFrame,
    keys: Sequence[str] = FACT_KEYS,
) -> DataFrame:
    """Compute all sums and ratios for registered domains at a single grain, counting each fact row exactly once."""
    return compute_additive_sums(cpr, bids, registry, keys).select("*", *kpis(*KPIS))


def compute_additive_sums(
    cpr: DataFrame,
    bids: DataFrame,
    registry: DataFrame,
    keys: Sequence[str] = FACT_KEYS,
) -> DataFrame:
    """Compute the sums for :func:`compute_additive_performance`, without the ratios."""
    sums = aggregate_both_facts(cpr, bids, keys, CPR_MEASURES + BID_MEASURES).drop(
        "cpr_rows", "bid_rows"
    )
    return filter_registered(sums, registry)


def _compute_report_sums_by_day(
    facts: Facts, corrections: Corrections, day_rows: DailyBucketCounts | None
) -> DataFrame:
    """Return the same rows as :func:`compute_report_sums` by joining bids to the registry, then unioning both facts."""
    if day_rows is None:
        day_rows = count_rows_by_day_and_bucket(
            facts.bids.unionByName(facts.cpr, allowMissingColumns=True)
        )
    identity_cols = ("domain_id", "app_name", "registry_rows")
    bids = lookup_join(
        facts.bids.select(*FACT_KEYS, *BID_MEASURES),
        get_registry_identities(facts.registry),
        "domain_name",
    )
    cpr = decode_devices(
        facts.cpr.select(*FACT_KEYS, *SLICE_KEYS, *CPR_MEASURES), facts.devices
    )
    if not corrections.null_safe_keys:
        cpr = cpr.where(not_null(*GROUP_KEYS))
    unioned = (
        decode_devices(bids, facts.devices)
        .unionByName(cpr, allowMissingColumns=True)
        .drop("device_type_id")
    )
    is_bid = not_null("registry_rows")
    group_window = Window.partitionBy(*order_keys_day_first(GROUP_KEYS), DAY_RANGE)
    slices = F.collect_list(F.when(~is_bid, F.struct(*SLICE_KEYS, *CPR_MEASURES))).over(
        group_window
    )
    active_groups = (
        repartition_by_day_range(unioned, GROUP_KEYS, day_rows)
        .groupBy(*GROUP_KEYS, *SLICE_KEYS, *identity_cols, DAY_RANGE)
        .agg(*totals(*CPR_MEASURES, *BID_MEASURES))
        .withColumn("slices", slices)
        .where(is_bid)
        .select(*GROUP_KEYS, *identity_cols, *BID_MEASURES, F.inline_outer("slices"))
        .where(is_active())
    )
    if not corrections.count_once:
        active_groups = _apply_registry_weights(
            active_groups, CPR_MEASURES + BID_MEASURES
        )
    return active_groups.drop("registry_rows")


def _constant_array(numbers: Iterable[int]) -> Column:
    """Build an array from a single literal, since ``F.lit`` would create one expression per element."""
    return F.from_json(F.lit(str(list(numbers))), "array<bigint>")


def _aggregate_fact(
    fact: DataFrame, devices: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return decode_devices(fact, devices).groupBy(*keys).agg(*totals(*measures))


def _apply_registry_weights(sums: DataFrame, measures: Sequence[str]) -> DataFrame:
    dtypes = dict(sums.dtypes)
    return sums.withColumns(
        {m: F.expr(f"CAST({m} * registry_rows AS {dtypes[m]})") for m in measures}
    )
