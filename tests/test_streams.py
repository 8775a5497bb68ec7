"""Compare each stream with its reference SQL, using out-of-order edge-case rows, multiple batches and injected failures."""

import random
from datetime import date

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from bidloom.jobs.drills import Stopped, FaultInjectingMart
from bidloom.plans.performance import (
    Corrections,
    Facts,
    build_domain_performance,
    repartition_by_day_range,
    count_rows_by_day_and_bucket,
)
from bidloom.schedule import RUN_TIME
from bidloom.sources.inputs import read_table, read_tables, stream_table
from bidloom.sources.mart import Mart
from bidloom.streaming import dimension, facts, live, sql
from bidloom.streaming.facts import LIVE_PERFORMANCE
from bidloom.streaming.live import LiveTable
from bidloom.streaming.queries import stream_domain_performance
from bidloom.tables import (
    BID_DAILY,
    CPR_DAILY,
    DEVICE_TYPE_DIM,
    DOMAIN_PERFORMANCE,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE_EDITS,
    INTEGER,
    METACATEGORY_DIM,
    PERFORMANCE_INPUTS,
    AUDIT_COLUMNS,
    Table,
    fields,
)
from tests.odd_rows import generate_edge_case_rows
from tests.support import (
    add_parquet_file,
    assert_matches,
    run_duckdb_query,
    get_max_partition_share,
    collect_records,
    settings,
    shuffled,
    values,
    write_inputs,
)


def maintain_performance(mart, *inputs):
    return facts.maintain_performance(mart, Facts(*inputs))


# Per stream: streaming sources, static sources, target table and reference SQL for the expected output.
LOOKUPS = [DOMAIN_REGISTRY, DEVICE_TYPE_DIM]
STREAMS = {
    facts.maintain_bid_totals: (
        [BID_DAILY],
        LOOKUPS,
        facts.LIVE_BID_TOTALS,
        sql.STREAM_BID_ROLLUP,
    ),
    maintain_performance: (
        [CPR_DAILY, BID_DAILY],
        LOOKUPS,
        LIVE_PERFORMANCE,
        sql.UNSTAMPED_DOMAIN_PERFORMANCE,
    ),
    facts.deduplicate_deliveries: (
        [CPR_DAILY],
        [],
        facts.UNIQUE_CPR,
        sql.UNIQUE_DELIVERY_RECORDS,
    ),
    facts.monitor_arrivals: (
        [BID_DAILY],
        [DOMAIN_REGISTRY],
        facts.ARRIVAL_WINDOWS,
        sql.STREAM_ARRIVAL_MONITOR,
    ),
    dimension.upsert_edits: (
        [DOMAIN_SOURCE_EDITS],
        [METACATEGORY_DIM],
        dimension.LIVE_DOMAIN_DIM,
        sql.STREAM_DOMAIN_DIM_UPSERT,
    ),
}


class CrashAfterCommitMart(Mart):
    """Mart that fails right after a commit, before Spark records the batch as complete in its checkpoint."""

    def publish(self, txn):
        super().publish(txn)
        raise Stopped("stopped after the commit")


@pytest.mark.parametrize("start", STREAMS)
def test_stream_processes_rows_exactly_once_across_failures_and_batches(
    spark, mart, tmp_path, start
):
    streaming_sources, static_sources, table, reference_sql = STREAMS[start]
    rows = generate_edge_case_rows()
    location = str(tmp_path / "landing")
    expected = run_duckdb_query(write_inputs(tmp_path / "whole", rows), reference_sql)
    for source in streaming_sources:
        random.Random(5).shuffle(rows[source])
    for source in static_sources:
        add_parquet_file(tmp_path / "landing", source, rows[source])

    def write_input_batch(batch_index):
        for source in streaming_sources:
            add_parquet_file(tmp_path / "landing", source, rows[source][batch_index::2])

    def run_stream(target_mart):
        streams = [
            stream_table(spark, location, source) for source in streaming_sources
        ]
        start(
            target_mart, *streams, *read_tables(spark, location, *static_sources)
        ).awaitTermination()

    write_input_batch(0)
    with pytest.raises(StreamingQueryException, match="stopped after"):
        run_stream(CrashAfterCommitMart(spark, mart.root))
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_stream(FaultInjectingMart(mart))
    run_stream(mart)
    assert mart.latest_version() == 2
    result_df = (
        table.read(mart.snapshot())
        if isinstance(table, LiveTable)
        else mart.read(table)
    )
    assert_matches(result_df.select(*expected.column_names), expected)


def count_written_rows(directory):
    return sum(
        pyarrow.parquet.read_metadata(file).num_rows
        for file in directory.rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "start", [facts.maintain_bid_totals, maintain_performance, dimension.upsert_edits]
)
def test_small_batch_into_large_table_has_low_write_amplification(
    spark, locations, tmp_path, batched, start
):
    def check(start):
        streaming_sources, static_sources, *_ = STREAMS[start]
        landing_dir = tmp_path / start.__name__ / "landing"
        output_dir = tmp_path / start.__name__ / "mart"
        row_counts = []
        for batch_slice in (slice(None), slice(None, None, 100)):
            for source in streaming_sources:
                add_parquet_file(
                    landing_dir,
                    source,
                    collect_records(read_table(spark, locations["sample"], source))[
                        batch_slice
                    ],
                )
            streams = [
                stream_table(spark, str(landing_dir), source)
                for source in streaming_sources
            ]
            lookups = read_tables(spark, locations["sample"], *static_sources)
            start(Mart(spark, str(output_dir)), *streams, *lookups).awaitTermination()
            row_counts.append(count_written_rows(output_dir))
        assert 0 < row_counts[1] - row_counts[0] < 0.03 * row_counts[0]

    batched(check)


@pytest.mark.parametrize("partition_by", ["part", None])
def test_compaction_limits_change_directories_and_defers_base_rewrite(
    spark, mart, monkeypatch, partition_by
):
    monkeypatch.setattr(live, "APPENDS_PER_LEVEL", 2)
    table_spec = Table("sums", fields(INTEGER, "key", "part", "n"), partition_by)
    table = LiveTable(
        table_spec,
        ["key"],
        lambda df: df.groupBy("key", "part").sum("n").toDF(*table_spec.columns),
    )
    txn = mart.begin()
    base_dir_history = []
    change_dir_counts = []
    for batch_size in (400, *[10] * 7):
        table.add(
            txn,
            spark.range(batch_size).selectExpr(
                "id AS key", "nullif(id % 2, 0) AS part", "1 AS n"
            ),
        )
        base_dir_history.append(txn.folders[table.base.name])
        change_dir_counts.append(len(txn.folders.get(table.changes.name, [])))
    assert change_dir_counts == [0, 1, 1, 2, 1, 2, 0, 1]
    assert [base_dirs == base_dir_history[0] for base_dirs in base_dir_history] == [
        True
    ] * 6 + [False] * 2
    assert values(table.read(txn), "key", "n") == [
        (key, 8 if key < 10 else 1) for key in range(400)
    ]


def test_streaming_domain_performance_matches_batch_result(spark, locations):
    result_df = stream_domain_performance(spark, locations["sample"])
    assert result_df.schema == DOMAIN_PERFORMANCE.schema
    assert result_df.where("(created_at <= last_modified_at) IS NOT TRUE").isEmpty()
    assert_matches(
        result_df.drop(*AUDIT_COLUMNS),
        run_duckdb_query(locations["sample"], sql.UNSTAMPED_DOMAIN_PERFORMANCE),
    )


@pytest.mark.parametrize(
    "corrections", [Corrections(), Corrections(count_once=True, null_safe_keys=True)]
)
def test_preaggregated_plan_matches_default_plan_output(spark, locations, corrections):
    inputs = Facts(*read_tables(spark, locations["odd"], *PERFORMANCE_INPUTS))
    expected = build_domain_performance(inputs, RUN_TIME, corrections).toArrow()
    assert_matches(
        build_domain_performance(inputs, RUN_TIME, corrections, summed=True), expected
    )


def test_initial_load_shuffles_fact_rows_under_three_times_and_writes_one_file_per_day(
    spark, tmp_path
):
    base_row = dict(
        domain_name="a.example",
        channel="WEB",
        media_subtype="BANNER",
        country="DE",
        device_type_id=1,
    )
    base_row |= dict(clicks=1, fills=1, non_zero_bids=2)
    rows = [
        {**base_row, "report_day": date(2025, 4, 1 + n % 4), "publisher_account_id": n}
        for n in range(2000)
    ]
    lookups = {
        DOMAIN_REGISTRY: [base_row],
        DEVICE_TYPE_DIM: [{"id": 1, "type_name": "Phone"}],
    }
    location = write_inputs(tmp_path, {CPR_DAILY: rows, BID_DAILY: rows, **lookups})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), shuffled(
        spark
    ) as shuffle_metrics:
        result_df = stream_domain_performance(spark, location)
    assert values(result_df, "clicks", "fills") == [(1, 1)] * len(rows)
    assert 0 < shuffle_metrics["rows"] < 3 * 2 * len(rows)
    assert len(result_df.inputFiles()) == 4


def test_initial_load_scans_facts_and_aggregates_at_most_twice_each(spark, tmp_path):
    base_row = dict(
        domain_name="a.example",
        report_day=date(2025, 4, 7),
        channel="WEB",
        media_subtype="BANNER",
    )
    base_row |= dict(country="DE", device_type_id=1, clicks=1, fills=1, non_zero_bids=2)
    rows = [{**base_row, "publisher_account_id": n} for n in range(2000)]
    lookups = {
        DOMAIN_REGISTRY: [base_row],
        DEVICE_TYPE_DIM: [{"id": 1, "type_name": "Phone"}],
    }
    location = write_inputs(tmp_path, {CPR_DAILY: rows, BID_DAILY: rows, **lookups})
    with shuffled(spark) as scan_metrics:
        result_df = stream_domain_performance(spark, location)
    assert values(result_df, "clicks", "fills") == [(1, 1)] * len(rows)
    assert 0 < scan_metrics["scanned"] < 4.1 * 2 * len(rows)


def test_repartition_by_day_range_handles_skew_and_colocates_duplicate_and_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("bidloom.plans.performance.MOST_RANGE_ROWS", 2000)
    keys_df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, 'hot.example', string(nullif(id % 500, 1))) AS domain_name",
        "date_add(DATE '1970-01-01', if(id % 3 = 0, 7, int(nullif(id % 5, 1)))) AS report_day",
        "nullif(id, 0) AS publisher_account_id",
    )
    df = keys_df.union(keys_df)
    repartitioned_df = repartition_by_day_range(
        df, df.columns, count_rows_by_day_and_bucket(df)
    )
    assert get_max_partition_share(repartitioned_df) < 0.06
    assert values(repartitioned_df, *df.columns) == values(df)
    assert (
        len(
            set(
                values(repartitioned_df.selectExpr(*df.columns, "spark_partition_id()"))
            )
        )
        == 20_000
    )


def test_first_batch_without_valid_rows_produces_empty_table(spark, tmp_path):
    invalid_rows = [{}, {"domain_name": "a.example"}, {"report_day": date(2025, 4, 7)}]
    location = write_inputs(
        tmp_path, {BID_DAILY: invalid_rows, DOMAIN_REGISTRY: invalid_rows}
    )
    assert stream_domain_performance(spark, location).isEmpty()


def test_late_rows_update_and_delete_only_affected_groups(spark, mart, tmp_path):
    keys = dict(
        domain_name="a.example",
        report_day=date(2025, 4, 7),
        channel="WEB",
        media_subtype="BANNER",
    )
    keys |= dict(device_type_id=1, publisher_account_id=7)
    bids = [
        {**keys, "country": country, "fills": 1, "non_zero_bids": 2}
        for country in ("DE", "FR", "US")
    ]
    lookups = {
        DOMAIN_REGISTRY: [keys],
        DEVICE_TYPE_DIM: [{"id": 1, "type_name": "Phone"}],
    }
    location = write_inputs(tmp_path, {BID_DAILY: bids, **lookups})

    def run_stream_and_collect():
        streams = [
            stream_table(spark, location, source) for source in (CPR_DAILY, BID_DAILY)
        ]
        maintain_performance(
            mart, *streams, *read_tables(spark, location, *LOOKUPS)
        ).awaitTermination()
        return values(
            LIVE_PERFORMANCE.read(mart.snapshot()),
            "country",
            "clicks",
            "last_modified_at",
        )

    initial_rows = run_stream_and_collect()
    assert [row[:2] for row in initial_rows] == [
        ("DE", None),
        ("FR", None),
        ("US", None),
    ]
    add_parquet_file(tmp_path, CPR_DAILY, [{**keys, "country": "FR", "clicks": 3}])
    add_parquet_file(tmp_path, BID_DAILY, [{**keys, "country": "US", "fills": -1}])
    unchanged_row, updated_row = run_stream_and_collect()
    assert unchanged_row == initial_rows[0]
    assert updated_row[:2] == ("FR", 3) and updated_row[2] > unchanged_row[2]
    assert LIVE_PERFORMANCE.changes_since(mart.snapshot(1), mart.snapshot()) == (0, 1)


def test_running_stream_processes_one_new_file_per_batch(spark, mart, tmp_path):
    record = {"report_day": date(2025, 4, 7), "clicks": 1}
    add_parquet_file(tmp_path, CPR_DAILY, [record])
    query = facts.deduplicate_deliveries(
        mart, stream_table(spark, str(tmp_path), CPR_DAILY, 1), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_parquet_file(tmp_path, CPR_DAILY, [record])
        # Spark's hash functions skip nulls, so moving the value to another column causes a hash collision.
        add_parquet_file(
            tmp_path, CPR_DAILY, [record | {"clicks": None, "all_requests": 1}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert mart.latest_version() == 3
    assert values(mart.read(facts.UNIQUE_CPR), "clicks", "all_requests") == [
        (1, None),
        (None, 1),
    ]


def test_rejects_checkpoint_that_does_not_match_mart(spark, mart, locations):
    txn = mart.begin()
    txn.marks[f"stream/{facts.UNIQUE_CPR.name}"] = 5
    txn.commit()
    with pytest.raises(StreamingQueryException, match="holds batch 5"):
        facts.deduplicate_deliveries(
            mart, stream_table(spark, locations["odd"], CPR_DAILY)
        ).awaitTermination()
