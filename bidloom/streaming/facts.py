"""Streaming queries over the bid and delivery fact tables."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.aggregates import total, totals, totals_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import kpis
from bidloom.functions.times import days_late, hour_start, utc_day
from bidloom.operators.joins import lookup_join
from bidloom.plans.performance import (
    DAY_RANGE,
    Corrections,
    DailyBucketCounts,
    Facts,
    order_keys_day_first,
    build_domain_performance,
    repartition_by_day_range,
    aggregate_with_registry_weights,
    count_rows_by_day_and_bucket,
)
from bidloom.plans.registry import get_registered_domains
from bidloom.sources.mart import Draft, Mart, rebalance_for_write, get_partition_values
from bidloom.sources.scratch import materialize
from bidloom.streaming.live import LiveTable
from bidloom.streaming.sink import start_stream
from bidloom.tables import (
    BID_DAILY,
    BID_MEASURES,
    CPR_DAILY,
    CPR_MEASURES,
    DATE,
    DOMAIN_PERFORMANCE,
    FACT_KEYS,
    BOOLEAN,
    TIMESTAMP,
    INTEGER,
    MONEY_TOTAL,
    RATIO,
    SLICE_KEYS,
    TEXT,
    Table,
    fields,
    measure_fields,
)

ROLLUP_KEYS = ("domain_name", "report_day", "device_type")
ROLLUP_MEASURES = ("non_zero_bids", "fills", "impressions", "bid_spend_usd")
ROLLUP_KPIS = ("exchange_win_rate", "publisher_win_rate")
ARRIVAL_MEASURES = ("row_count", "late_rows", "unregistered_rows", "bid_spend_usd")
SUM_KEYS = ("is_bid", *FACT_KEYS, *SLICE_KEYS)
WINDOW_KEYS = ("window_day", "window_start", "channel")
# Rows sharing these keys are revised together. Device is excluded: the reporting table has its name, the facts its id.
REVISION_KEYS = [key for key in FACT_KEYS if key != "device_type_id"]


def _aggregate_bid_totals(sums: DataFrame) -> DataFrame:
    return (
        sums.groupBy(*ROLLUP_KEYS)
        .agg(*totals(*ROLLUP_MEASURES))
        .select("*", *kpis(*ROLLUP_KPIS))
    )


def _aggregate_fact_sums(sums: DataFrame, *dealt_by: str) -> DataFrame:
    return (
        sums.groupBy(*SUM_KEYS, *dealt_by)
        .agg(*totals(*CPR_MEASURES, *BID_MEASURES))
        .drop(*dealt_by)
    )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    """Return each group's latest revision. Every revision has a marker row; a marker alone deletes the group."""
    latest_revisions = (
        rows.where("is_marker")
        .groupBy(*REVISION_KEYS)
        .agg(F.max("revision").alias("latest"))
    )
    data_rows = lookup_join(
        rows.where("is_marker IS NULL"),
        latest_revisions,
        REVISION_KEYS,
        "left",
        nulls_match=True,
    )
    return data_rows.where("revision <=> latest")


def _aggregate_arrival_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*WINDOW_KEYS).agg(*totals_or_zero(*ARRIVAL_MEASURES))


LIVE_BID_TOTALS = LiveTable(
    Table(
        "live_bid_totals",
        BID_DAILY.pick("domain_name", "report_day")
        + fields(TEXT, "device_type")
        + measure_fields(MONEY_TOTAL, *ROLLUP_MEASURES)
        + fields(RATIO, *ROLLUP_KPIS),
        partition_by="report_day",
    ),
    ROLLUP_KEYS,
    _aggregate_bid_totals,
)

# Running totals of both fact tables at their source grain, including inactive groups and groups found in only one.
RUNNING_FACT_SUMS = LiveTable(
    Table(
        "running_fact_sums",
        fields(BOOLEAN, "is_bid")
        + CPR_DAILY.pick(*FACT_KEYS, *SLICE_KEYS)
        + measure_fields(MONEY_TOTAL, *CPR_MEASURES, *BID_MEASURES),
        partition_by="report_day",
    ),
    SUM_KEYS,
    _aggregate_fact_sums,
)

LIVE_PERFORMANCE = LiveTable(
    replace(DOMAIN_PERFORMANCE, name="live_domain_performance"),
    [*REVISION_KEYS, "device_type", *SLICE_KEYS, "domain_id", "app_name"],
    _get_latest_revisions,
    extra=fields(INTEGER, "revision") + fields(BOOLEAN, "is_marker"),
)

UNIQUE_CPR = Table("cpr_daily_unique", CPR_DAILY.fields, partition_by="report_day")

ARRIVAL_WINDOWS = LiveTable(
    Table(
        "bid_arrival_windows",
        fields(TIMESTAMP, "window_start")
        + fields(TEXT, "channel")
        + measure_fields(MONEY_TOTAL, *ARRIVAL_MEASURES)
        + fields(DATE, "window_day"),
        partition_by="window_day",
    ),
    WINDOW_KEYS,
    _aggregate_arrival_counts,
)


def maintain_bid_totals(
    mart: Mart,
    bids: DataFrame,
    registry: DataFrame,
    devices: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain bid totals and win rates per domain, day and device type, weighted as in the reporting table."""

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        batch_totals = aggregate_with_registry_weights(
            batch, registry, devices, ROLLUP_KEYS, ROLLUP_MEASURES
        )
        LIVE_BID_TOTALS.add(txn, batch_totals.select("*", *kpis(*ROLLUP_KPIS)))

    projected_bids = bids.select(
        "domain_name", "report_day", "device_type_id", *ROLLUP_MEASURES
    )
    return start_stream(mart, LIVE_BID_TOTALS, projected_bids, process_batch, interval)


def maintain_performance(
    mart: Mart,
    facts: Facts,
    interval: str | None = None,
    corrections: Corrections = Corrections(),
) -> StreamingQuery:
    """Incrementally maintain a reporting table that matches a batch load of all rows from both fact streams.

    Groups affected by a batch are recomputed from the running sums and replace their stored rows; all other
    rows keep their audit timestamps. This can also delete rows: a row that becomes inactive, or a bid-only row
    once its matching delivery record arrives.
    """

    def build_report(sums: DataFrame, row_counts: DailyBucketCounts) -> DataFrame:
        summed_facts = Facts(
            sums.where("NOT is_bid"),
            sums.where("is_bid"),
            facts.registry,
            facts.devices,
        )
        return build_domain_performance(
            summed_facts,
            datetime.now(UTC),
            corrections,
            summed=True,
            day_rows=row_counts,
        )

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        if not txn.has(LIVE_PERFORMANCE.base):
            row_counts = count_rows_by_day_and_bucket(batch)
            sums = _aggregate_fact_sums(
                repartition_by_day_range(batch, SUM_KEYS, row_counts), DAY_RANGE
            )
            # Clustering rows by domain improves compression of both the files and downstream shuffles.
            RUNNING_FACT_SUMS.add(
                txn,
                sums.sortWithinPartitions(*order_keys_day_first(SUM_KEYS)),
                is_clustered=True,
            )
            LIVE_PERFORMANCE.add(
                txn,
                build_report(RUNNING_FACT_SUMS.read(txn), row_counts),
                is_clustered=True,
            )
            return
        RUNNING_FACT_SUMS.add(txn, _aggregate_fact_sums(batch))
        affected_keys = materialize(batch.select(*REVISION_KEYS).distinct(), "touched")
        sums = materialize(RUNNING_FACT_SUMS.read_groups(txn, affected_keys), "sums")
        markers = affected_keys.withColumn(
            "publisher_account_id", F.expr("string(publisher_account_id)")
        )
        report = build_report(sums, count_rows_by_day_and_bucket(sums))
        changes = report.unionByName(
            markers.withColumn("is_marker", F.lit(True)), allowMissingColumns=True
        )
        LIVE_PERFORMANCE.add(txn, changes.withColumn("revision", F.lit(txn.version)))

    combined_facts = facts.cpr.withColumn("is_bid", F.lit(False)).unionByName(
        facts.bids.withColumn("is_bid", F.lit(True)), allowMissingColumns=True
    )
    valid_facts = combined_facts.where(not_null("domain_name", "report_day")).drop(
        "arrived_at"
    )
    return start_stream(mart, LIVE_PERFORMANCE, valid_facts, process_batch, interval)


def deduplicate_deliveries(
    mart: Mart, cpr: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each delivery record once, regardless of how late its duplicates arrive.

    Duplicates match on every column except ``arrived_at``, including the report day, so a batch is checked
    only against its own day partitions. Only stored rows with a matching hash are compared in full.
    """
    dedup_keys = [name for name in CPR_DAILY.columns if name != "arrived_at"]
    row_hash = F.xxhash64(*dedup_keys).alias("digest")

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        new_records = batch.groupBy(*dedup_keys).agg(
            F.min("arrived_at").alias("arrived_at")
        )
        if txn.has(UNIQUE_CPR):
            existing = txn.read(
                UNIQUE_CPR, get_partition_values(UNIQUE_CPR, batch)
            ).select(*dedup_keys, row_hash)
            hash_matches = lookup_join(
                existing, batch.select(row_hash).distinct(), "digest", "left_semi"
            )
            new_records = lookup_join(
                new_records, hash_matches, dedup_keys, "left_anti", nulls_match=True
            )
        txn.append(UNIQUE_CPR, rebalance_for_write(UNIQUE_CPR, new_records))
        txn.consolidate(UNIQUE_CPR)

    return start_stream(mart, UNIQUE_CPR, cpr, process_batch, interval)


def monitor_arrivals(
    mart: Mart, bids: DataFrame, registry: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track volume, late rows and unregistered rows per channel in three-hour windows that slide hourly."""
    registered_domains = get_registered_domains(registry).withColumn(
        "registered", F.lit(True)
    )

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        domain_totals = batch.groupBy("hour", "channel", "domain_name").agg(
            F.count("*").alias("row_count"),
            F.count_if("late").alias("late_rows"),
            total("bid_spend_usd"),
        )
        window_totals = (
            lookup_join(domain_totals, registered_domains, "domain_name", "left")
            .withColumn(
                "unregistered_rows", F.when(F.isnull("registered"), F.col("row_count"))
            )
            .groupBy(
                F.window("hour", "3 hours", "1 hour").start.alias("window_start"),
                "channel",
            )
            .agg(*totals_or_zero(*ARRIVAL_MEASURES))
        )
        ARRIVAL_WINDOWS.add(
            txn, window_totals.withColumn("window_day", utc_day("window_start"))
        )

    arrivals = bids.select(
        hour_start("arrived_at").alias("hour"),
        (days_late("report_day", "arrived_at") > 0).alias("late"),
        "channel",
        "domain_name",
        "bid_spend_usd",
    )
    return start_stream(mart, ARRIVAL_WINDOWS, arrivals, process_batch, interval)
