"""Compare every exact, deterministic query against its reference SQL in DuckDB."""

import pytest

from bidloom.audits import queries as audits
from bidloom.audits import sql as audits_sql
from bidloom.jobs import drills
from bidloom.jobs import queries as jobs
from bidloom.jobs import sql as jobs_sql
from bidloom.operators import joins
from bidloom.reports import queries as reports
from bidloom.reports import sql as reports_sql
from bidloom.steps import dimension as dimension_steps
from bidloom.steps import performance as performance_steps
from bidloom.steps import sql as steps_sql
from bidloom.streaming import queries as streams
from bidloom.streaming import sql as streams_sql
from tests.support import (
    SHUFFLE_JOIN_CONF,
    NO_AQE_CONF,
    assert_matches,
    run_duckdb_query,
    discover_queries,
    settings,
)

PACKAGES = [
    (discover_queries(jobs, drills), jobs_sql),
    (discover_queries(dimension_steps, performance_steps), steps_sql),
    (discover_queries(audits), audits_sql),
    (discover_queries(reports), reports_sql),
    (discover_queries(streams), streams_sql),
]
QUERIES_WITH_SQL = {
    name: (query, getattr(sql_module, name.upper()))
    for queries, sql_module in PACKAGES
    for name, query in queries.items()
    if hasattr(sql_module, name.upper())
}


@pytest.mark.parametrize("inputs", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, locations, batched, name, inputs):
    def check(name, inputs):
        query, reference_sql = QUERIES_WITH_SQL[name]
        assert_matches(
            query(spark, locations[inputs]),
            run_duckdb_query(locations[inputs], reference_sql),
        )

    batched(check)


@pytest.mark.parametrize(
    "session", [SHUFFLE_JOIN_CONF, NO_AQE_CONF], ids=["split", "salted"]
)
@pytest.mark.parametrize("name", ["refresh_domain_dim", "load_domain_performance"])
def test_daily_job_results_are_independent_of_session_config(
    spark, locations, monkeypatch, name, session
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    query, reference_sql = QUERIES_WITH_SQL[name]
    non_default_conf = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, session | non_default_conf):
        assert_matches(
            query(spark, locations["odd"]),
            run_duckdb_query(locations["odd"], reference_sql),
        )


def test_only_approximate_and_nondeterministic_queries_lack_reference_sql():
    queries_without_sql = {
        name for queries, _ in PACKAGES for name in queries
    } - QUERIES_WITH_SQL.keys()
    assert queries_without_sql == {
        "approx_bid_price_quantiles",
        "approx_domain_reach",
        "generate_uuid",
        "onboard_new_domains",
        "statement_timestamp",
        "stream_domain_performance",
    }
