"""Tests for physical plan properties that query results on small inputs would not reveal."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F

from bidloom.audits import queries as audits
from bidloom.jobs import queries as jobs
from bidloom.models import queries as models
from bidloom.plans.performance import Facts, build_domain_performance
from bidloom.reports import queries as reports
from bidloom.schedule import RUN_TIME
from bidloom.sources.inputs import read_tables
from bidloom.streaming import queries as streams
from bidloom.tables import PERFORMANCE_INPUTS
from tests.support import (
    SHUFFLE_JOIN_CONF,
    executed_plans,
    get_max_partition_share,
    get_physical_plan,
    discover_queries,
    settings,
)


@pytest.fixture
def facts(spark, locations):
    return Facts(*read_tables(spark, locations["sample"], *PERFORMANCE_INPUTS))


def test_daily_load_pushes_down_date_filter_and_prunes_columns(facts):
    plan = get_physical_plan(
        build_domain_performance(facts.on_days([date(2025, 4, 7)]), RUN_TIME)
    )
    assert plan.count("EqualTo(report_day,2025-04-07)") == 2
    assert "exchange_fills" not in plan and "arrived_at" not in plan


def test_daily_load_distributes_skewed_domain_across_partitions(spark, facts):
    skewed_domain = F.expr(
        "if(xxhash64(publisher_account_id, report_day) > 0, 'hot.example', domain_name)"
    )
    cpr_df, bids_df = (
        df.withColumn("domain_name", skewed_domain) for df in (facts.cpr, facts.bids)
    )
    registry_df = facts.registry.union(
        spark.sql("SELECT 'hot.example', 1L, 'app', 'sites'")
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert (
            get_max_partition_share(
                build_domain_performance(
                    Facts(cpr_df, bids_df, registry_df, facts.devices), RUN_TIME
                )
            )
            < 0.2
        )


def test_top_domains_applies_window_group_limit_before_shuffle(spark, locations):
    plan = get_physical_plan(reports.top_domains_per_market(spark, locations["sample"]))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("query", discover_queries(audits, reports).values())
def test_audits_and_reports_avoid_cross_joins_row_udfs_and_forced_broadcasts(
    spark, sample_data, batched, query
):
    def check(query):
        plan = get_physical_plan(query(spark, str(sample_data / "sf0.001")))
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas|BroadcastExchange", plan
        )
        assert ("InArrow" in plan) == (query is reports.category_affinity)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        batched(check)


def test_jobs_streams_and_models_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, sample_data
):
    def run_query(query):
        query(spark, str(sample_data / "sf0.001")).write.format("noop").mode(
            "overwrite"
        ).save()

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        with ThreadPoolExecutor(max_workers=6) as pool:
            query_count = len(
                list(
                    pool.map(
                        run_query, discover_queries(jobs, streams, models).values()
                    )
                )
            )
    assert len(plans) > 2 * query_count
    assert not re.findall(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow|BroadcastExchange",
        "".join(plans),
    )


def test_dimension_refresh_scans_and_explodes_source_once(spark, locations):
    with executed_plans(spark) as plans:
        jobs.refresh_domain_dim(spark, locations["sample"])
    assert (
        "".join(plans).count("domain_source.parquet")
        == "".join(plans).count("explode(split(")
        == 1
    )


@pytest.mark.parametrize("job", [jobs.backfill_days, jobs.domain_performance_additive])
def test_ratios_and_audit_columns_are_derived_after_last_shuffle(
    spark, sample_data, job
):
    with executed_plans(spark) as plans:
        job(spark, str(sample_data / "sf0.001"))
    shuffles = "".join(re.findall(r"\) Exchange\n.*\n.*", "".join(plans)))
    assert shuffles.count("REBALANCE") == 1 and not re.search(
        "vtr#|created_at#", shuffles
    )


def test_revenue_waterfall_scans_each_fact_table_once(spark, locations):
    plan = get_physical_plan(audits.revenue_waterfall(spark, locations["sample"]))
    assert plan.count("cpr_daily.parquet") == plan.count("bid_daily.parquet") == 1
