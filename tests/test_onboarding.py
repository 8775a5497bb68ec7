from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from bidloom.jobs import sql
from bidloom.jobs.drills import Stopped, FaultInjectingMart, onboard_new_domains
from bidloom.jobs.onboarding import extended_registry, onboard_domains
from bidloom.jobs.performance import restate_late_days
from bidloom.plans.performance import Facts, build_domain_performance
from bidloom.schedule import RUN_TIME
from bidloom.sources.inputs import read_table, read_tables
from bidloom.tables import (
    DOMAIN_PERFORMANCE,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE,
    PERFORMANCE_INPUTS,
    AUDIT_COLUMNS,
)
from tests.support import assert_matches, run_duckdb_query, create_df, values

NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)


@pytest.mark.parametrize("inputs", ["sample", "odd", "empty"])
def test_onboarded_domains_match_reference_sql(spark, locations, batched, inputs):
    def check(inputs):
        onboarded = onboard_new_domains(spark, locations[inputs])
        assert_matches(
            onboarded.drop("id"),
            run_duckdb_query(locations[inputs], sql.ONBOARDED_DOMAIN_TOTALS),
        )

    batched(check)


def test_onboarding_matches_full_load_and_preserves_existing_rows(
    spark, mart, sample_data
):
    location = str(sample_data / "sf0.001")
    source = read_table(spark, location, DOMAIN_SOURCE)
    facts = Facts(*read_tables(spark, location, *PERFORMANCE_INPUTS))
    restate_late_days(mart, facts, RUN_TIME)
    existing_rows = Counter(values(mart.read(DOMAIN_PERFORMANCE)))
    with pytest.raises(Stopped):
        onboard_domains(FaultInjectingMart(mart), source, facts, NEXT_RUN_TIME)
    inserted = [
        onboard_domains(mart, source, facts, NEXT_RUN_TIME).inserted for _ in range(2)
    ]

    actual = mart.read(DOMAIN_PERFORMANCE)
    new_rows = Counter(values(actual)) - existing_rows
    assert inserted == [new_rows.total(), 0] and {row[-2:] for row in new_rows} == {
        (NEXT_RUN_TIME, NEXT_RUN_TIME)
    }
    assert mart.latest_version() == 2
    full_load = build_domain_performance(
        replace(facts, registry=mart.read(DOMAIN_REGISTRY)), NEXT_RUN_TIME
    )
    assert values(actual.drop(*AUDIT_COLUMNS)) == values(
        full_load.where("report_day IS NOT NULL").drop(*AUDIT_COLUMNS)
    )


@pytest.mark.parametrize(
    ("used", "given"), [([7, None], [8, 9]), ([2**63 - 1, 1, 3], [2, 4])]
)
def test_new_ids_increment_from_max_or_fill_gaps_on_overflow(
    spark, mart, locations, used, given
):
    registry = create_df(
        spark,
        DOMAIN_REGISTRY,
        *({"domain_name": "old", "id": domain_id} for domain_id in used)
    )
    facts = replace(
        Facts(*read_tables(spark, locations["empty"], *PERFORMANCE_INPUTS)),
        registry=registry,
    )
    source = create_df(
        spark,
        DOMAIN_SOURCE,
        *({"domain_name": name} for name in ("old", "b", "a", "b", None))
    )
    onboard_domains(mart, source, facts, NEXT_RUN_TIME)
    new_rows = [
        (name, domain_id, None, "domain_source") for name, domain_id in zip("ab", given)
    ]
    assert values(mart.read(DOMAIN_REGISTRY)) == new_rows + values(registry)
    upstream_registry = create_df(spark, DOMAIN_REGISTRY, {"domain_name": "a"})
    assert values(extended_registry(mart.snapshot(), upstream_registry)) == [
        ("a", None, None, None),
        new_rows[1],
    ]
