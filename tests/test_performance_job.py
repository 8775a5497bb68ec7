"""Tests for the domain performance table against hand-computed cases. Each case uses its own domain."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bidloom.functions.ratios import KPIS
from bidloom.jobs.drills import Stopped, FaultInjectingMart
from bidloom.jobs.performance import (
    ADDITIVE_PERFORMANCE,
    append_day,
    backfill,
    rebuild_additive_fact,
    replace_days,
    restate_late_days,
)
from bidloom.operators import joins
from bidloom.plans.performance import Corrections, Facts, build_domain_performance
from bidloom.sources.inputs import read_tables
from bidloom.tables import (
    BID_DAILY,
    CPR_DAILY,
    DEVICE_TYPE_DIM,
    DOMAIN_PERFORMANCE,
    DOMAIN_REGISTRY,
    PERFORMANCE_INPUTS,
)
from tests.support import create_df, collect_records, shuffled, values

MONDAY = date(2025, 4, 7)
NOW = datetime(2025, 4, 8, 6, tzinfo=UTC)
DAY = timedelta(days=1)
KEYS = dict(
    report_day=MONDAY,
    channel="WEB",
    media_subtype="VIDEO",
    country="US",
    device_type_id=1,
)
KEYS |= dict(publisher_account_id=7, arrived_at=NOW - DAY)
CPR_METRICS = dict(clicks=5, impressions_with_click_macro=100, market_impressions=200)
CPR_METRICS |= dict(
    demand_partner_spend_usd=Decimal(4), publisher_revenue_usd=Decimal(3)
)
BID_METRICS = dict(
    video_completes=30,
    video_starts=40,
    viewables=45,
    viewability_measures=90,
    fills=50,
    non_zero_bids=200,
)
BID_METRICS |= dict(
    impressions=40, non_zero_bids_value_usd=Decimal(500), bid_spend_usd=Decimal(2)
)
NO_FILL_METRICS = dict.fromkeys(CPR_METRICS | BID_METRICS, 0) | dict(
    all_requests=9, non_zero_bids=9
)

# Per-case overrides of the default input: one registry row and one row in each fact table.
CASES = {
    "base": {},
    "no impressions": dict(cpr=[{"market_impressions": 0}]),
    "second list": dict(registry=[{}, {}, {"source_table": "apps"}]),
    "second app": dict(registry=[{}, {"app_name": "other"}]),
    "device with two names": dict(
        cpr=[{"device_type_id": 2}], bids=[{"device_type_id": 2}]
    ),
    "devices with one name": dict(bids=[{}, {"device_type_id": 3}]),
    "two slices": dict(cpr=[{}, {"is_direct": True, "market_impressions": 100}]),
    "bids only": dict(cpr=[]),
    "delivery only": dict(bids=[]),
    "null country": dict(cpr=[{"country": None}], bids=[{"country": None}]),
    "unknown device": dict(cpr=[{"device_type_id": 98}], bids=[{"device_type_id": 99}]),
    "idle": dict(cpr=[NO_FILL_METRICS], bids=[NO_FILL_METRICS]),
    "refund": dict(
        cpr=[NO_FILL_METRICS | {"publisher_revenue_usd": Decimal(-1)}],
        bids=[NO_FILL_METRICS],
    ),
    "unregistered": dict(registry=[]),
}

# Expected (clicks, fills, bid_guidance) for each output row, by case.
BASE, UNMATCHED = (5, 50, 0.01), (None, 50, None)
EXPECTED_METRICS = {
    "base": [BASE],
    "no impressions": [(5, 50, None)],
    "second list": [(10, 100, 0.01)],
    "second app": [(10, 100, 0.01)] * 2,
    "device with two names": [BASE] * 2,
    "devices with one name": [(5, 100, 0.02)],
    "two slices": [BASE, (5, 50, 0.02)],
    "bids only": [UNMATCHED],
    "null country": [UNMATCHED],
    "unknown device": [UNMATCHED],
    "refund": [(0, 0, None)],
}
EXPECTED_DEDUPLICATED = {"second list": [BASE], "second app": [BASE] * 2}
EXPECTED_NULL_SAFE = {"null country": [BASE], "unknown device": [BASE]}


def make_facts(spark, cases):
    def build_input_df(table, input_name, defaults):
        rows = (
            {"domain_name": name, **defaults, **row}
            for name, case in cases.items()
            for row in case.get(input_name, [{}])
        )
        return create_df(spark, table, *rows)

    device_types = [(1, "Phone"), (1, "Phone"), (2, "TV"), (2, "Stick"), (3, "Phone")]
    devices_df = create_df(
        spark,
        DEVICE_TYPE_DIM,
        *({"id": type_id, "type_name": name} for type_id, name in device_types),
    )
    registry_df = build_input_df(DOMAIN_REGISTRY, "registry", {"id": 11})
    return Facts(
        build_input_df(CPR_DAILY, "cpr", KEYS | CPR_METRICS),
        build_input_df(BID_DAILY, "bids", KEYS | BID_METRICS),
        registry_df,
        devices_df,
    )


def make_bid_facts(spark, *rows):
    return make_facts(spark, {"a.example": dict(bids=rows)})


def read_loaded_rows(mart):
    return values(mart.read(DOMAIN_PERFORMANCE), "report_day", "created_at", "fills")


def test_computes_all_kpi_ratios(spark):
    (row,) = collect_records(
        build_domain_performance(make_facts(spark, {"base": {}}), NOW)
    )
    assert len(row) == 39
    assert [row[name] for name in KPIS] == [
        0.05,
        0.015,
        0.02,
        75,
        50,
        0.25,
        0.8,
        2.5,
        0.01,
    ]
    assert (row["domain_id"], row["publisher_account_id"]) == ("11", "7")
    assert row["created_at"] == row["last_modified_at"] == NOW


@pytest.mark.parametrize(
    ("corrections", "differences"),
    [
        (Corrections(), {}),
        (Corrections(count_once=True), EXPECTED_DEDUPLICATED),
        (Corrections(null_safe_keys=True), EXPECTED_NULL_SAFE),
    ],
)
def test_output_rows_match_expected_metrics(spark, corrections, differences):
    result_df = build_domain_performance(make_facts(spark, CASES), NOW, corrections)
    metrics_by_domain = {}
    for name, *metrics in values(
        result_df, "domain_name", "clicks", "fills", "bid_guidance"
    ):
        metrics_by_domain.setdefault(name, []).append(tuple(metrics))
    assert metrics_by_domain == EXPECTED_METRICS | differences


def test_append_is_atomic_and_idempotent_per_run(spark, mart):
    facts = make_bid_facts(spark, {}, {"report_day": MONDAY + DAY})
    with pytest.raises(Stopped):
        append_day(FaultInjectingMart(mart), facts, MONDAY, NOW)
    assert read_loaded_rows(mart) == []
    assert [
        append_day(mart, facts, MONDAY, run_time).inserted
        for run_time in (NOW, NOW, NOW + DAY)
    ] == [1, 0, 1]
    assert read_loaded_rows(mart) == [(MONDAY, NOW, 50), (MONDAY, NOW + DAY, 50)]


def test_replace_days_clears_day_with_no_output_rows(spark, mart):
    replace_days(
        mart,
        make_bid_facts(spark, {}, {"report_day": MONDAY + DAY}),
        [MONDAY, MONDAY + DAY],
        NOW,
    )
    replace_days(mart, make_bid_facts(spark), [MONDAY], NOW + DAY)
    assert read_loaded_rows(mart) == [(MONDAY + DAY, NOW, 50)]


def test_backfill_resumes_from_last_commit(spark, mart):
    days = [MONDAY + n * DAY for n in range(-1, 4)]
    backfill_args = (
        make_bid_facts(spark, *({"report_day": day} for day in days)),
        days[1],
        days[3],
    )
    with pytest.raises(Stopped):
        backfill(
            FaultInjectingMart(mart, after_commits=1),
            *backfill_args,
            NOW,
            days_per_commit=2,
        )
    committed_rows = [(day, NOW, 50) for day in days[1:3]]
    assert read_loaded_rows(mart) == committed_rows
    backfill(mart, *backfill_args, NOW + DAY)
    assert read_loaded_rows(mart) == [*committed_rows, (days[3], NOW + DAY, 50)]
    backfill(mart, *backfill_args, NOW + 2 * DAY)
    assert read_loaded_rows(mart) == [(day, NOW + 2 * DAY, 50) for day in days[1:4]]


def test_backfill_matches_union_of_daily_loads(spark, mart, locations):
    facts = Facts(*read_tables(spark, locations["odd"], *PERFORMANCE_INPUTS))
    for day in (MONDAY, MONDAY + DAY):
        append_day(mart, facts, day, NOW)
    daily_load_rows = values(mart.read(DOMAIN_PERFORMANCE))
    assert (
        backfill(mart, facts, MONDAY, MONDAY + DAY, NOW).inserted
        == len(daily_load_rows)
        > 0
    )
    assert values(mart.read(DOMAIN_PERFORMANCE)) == daily_load_rows


def test_backfill_avoids_shuffling_unregistered_domains_and_hot_key_duplicates(
    spark, mart
):
    unregistered_cases = {f"{i}.example": dict(registry=[]) for i in range(5000)}
    facts = make_facts(
        spark,
        {"hot.example": dict(cpr=[{}] * 5000, bids=[{}] * 5000), **unregistered_cases},
    )
    with shuffled(spark) as shuffle_metrics:
        backfill(mart, facts, MONDAY, MONDAY + DAY, NOW)
    assert values(mart.read(DOMAIN_PERFORMANCE), "domain_name", "clicks", "fills") == [
        ("hot.example", 25_000, 250_000)
    ]
    assert 0 < shuffle_metrics["rows"] < 1000


@pytest.mark.parametrize(
    ("corrections", "sieve_words"),
    [(Corrections(), 1000), (Corrections(count_once=True, null_safe_keys=True), 1)],
)
def test_backfill_matches_daily_load_for_nulls_and_duplicates(
    spark, mart, monkeypatch, corrections, sieve_words
):
    monkeypatch.setattr(joins, "MOST_SIEVE_WORDS", sieve_words)
    registry_only_cases = {f"{i}.example": dict(cpr=[], bids=[]) for i in range(1000)}
    facts = make_facts(
        spark,
        {
            **CASES,
            **registry_only_cases,
            None: {},
            "": dict(bids=[{}] * 2, registry=[{}] * 2),
        },
    )
    backfill(mart, facts, MONDAY, MONDAY + DAY, NOW, corrections=corrections)
    expected_df = build_domain_performance(
        facts.on_days([MONDAY, MONDAY + DAY]), NOW, corrections
    )
    assert values(mart.read(DOMAIN_PERFORMANCE)) == values(expected_df) != []


def test_backfill_with_empty_registry_clears_target_days(spark, mart):
    backfill(mart, make_bid_facts(spark, {}), MONDAY, MONDAY + DAY, NOW)
    backfill(
        mart,
        make_facts(spark, {"a.example": dict(registry=[])}),
        MONDAY,
        MONDAY + DAY,
        NOW,
    )
    assert read_loaded_rows(mart) == []


def test_restates_only_days_with_newly_arrived_rows(spark, mart):
    facts = make_bid_facts(
        spark,
        {"report_day": MONDAY - DAY},
        {},
        {"arrived_at": NOW},
        {"report_day": None},
    )
    restate_late_days(mart, facts, NOW, arrived_before=NOW)
    assert read_loaded_rows(mart) == [(MONDAY - DAY, NOW, 50), (MONDAY, NOW, 50)]
    assert [restate_late_days(mart, facts, NOW + n * DAY).inserted for n in (1, 2)] == [
        1,
        0,
    ]
    assert read_loaded_rows(mart) == [(MONDAY - DAY, NOW, 50), (MONDAY, NOW + DAY, 100)]


def test_additive_fact_avoids_double_counting_and_rebuilds_by_day(spark, mart):
    facts = make_facts(
        spark,
        {name: CASES[name] for name in ("delivery only", "second app", "two slices")},
    )
    two_day_bids_df = facts.bids.union(
        facts.bids.withColumn("report_day", F.lit(MONDAY + DAY))
    )
    rebuild_additive_fact(mart, facts.cpr.limit(0), two_day_bids_df, facts.registry)
    rebuild_additive_fact(mart, facts.cpr, facts.bids, facts.registry, [MONDAY])
    assert values(
        mart.read(ADDITIVE_PERFORMANCE), "report_day", "domain_name", "clicks", "fills"
    ) == [
        (MONDAY, "delivery only", 5, None),
        (MONDAY, "second app", 5, 50),
        (MONDAY, "two slices", 10, 50),
        (MONDAY + DAY, "second app", None, 50),
        (MONDAY + DAY, "two slices", None, 50),
    ]
