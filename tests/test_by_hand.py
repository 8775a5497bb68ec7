"""Test audits and reports on small inputs against hand-computed results, including boundary conditions."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from bidloom.audits import queries as audits
from bidloom.jobs import queries as jobs
from bidloom.reports import queries as reports
from bidloom.tables import (
    BID_DAILY,
    CPR_DAILY,
    DEVICE_TYPE_DIM,
    DOMAIN_DIM,
    DOMAIN_REGISTRY,
    DOMAIN_SOURCE,
    DOMAIN_SOURCE_EDITS,
    METACATEGORY_DIM,
    is_money,
)
from tests.support import values, write_inputs

MONDAY = date(2025, 4, 7)
MIDNIGHT = datetime(2025, 4, 7, tzinfo=UTC)
TICK = timedelta(microseconds=1)
CASES = {}


def day(offset):
    return MONDAY + timedelta(days=offset)


def hour(offset):
    return MIDNIGHT + timedelta(hours=offset)


def rows(table, columns, *data):
    """Return a (table, records) pair. Each input row is a tuple of column values, or a scalar for a single column."""

    def cast_value(name, value):
        return Decimal(str(value)) if is_money(name) and value is not None else value

    tuples = (row if isinstance(row, tuple) else (row,) for row in data)
    return table, [
        {name: cast_value(name, value) for name, value in zip(columns.split(), row)}
        for row in tuples
    ]


def register_case(query, *inputs, expected, only="true"):
    CASES[query.__name__] = query, dict(inputs), only, expected


register_case(
    audits.validate_inputs,
    rows(
        DEVICE_TYPE_DIM,
        "id type_name",
        (-1, "\N{EM SPACE}\t"),
        (0, "😀😀😀"),
        (None, ""),
        (None, None),
    ),
    only="table_name = 'device_type_dim' OR column_name = 'source_table'",
    expected=[
        ("device_type_dim", "id", 4, 2, None, None, 1),
        ("device_type_dim", "type_name", 4, 1, 2, 3, None),
        ("domain_registry", "source_table", 0, 0, 0, None, None),
    ],
)
register_case(
    audits.domain_dim_change_preview,
    rows(
        DOMAIN_SOURCE,
        "domain_name metacategory iab2_tier_1_name",
        ("a", " 1,1,2", "News"),
        (None, "1", "News"),
    ),
    rows(METACATEGORY_DIM, "uid metacategory_name", (1, "One")),
    rows(
        DOMAIN_DIM,
        "domain_name metacategory_id iab2_tier_1_name",
        ("a", "1", "news"),
        (None, "1", "Sport"),
    ),
    expected=[
        ("a", "1", "iab2_tier_1_name", "news", "News", True),
        ("a", "1", "metacategory_name", None, "One", False),
    ],
)
register_case(
    audits.unknown_category_tokens,
    rows(
        DOMAIN_SOURCE,
        "domain_name metacategory",
        ("a", "7,007, 007,,7.00"),
        (None, "007,7.0"),
        ("b", "9" * 30),
    ),
    rows(METACATEGORY_DIM, "uid", 7, 7),
    expected=[
        ("007", 3, 1, 7),
        ("7.0", 1, 0, 7),
        ("7.00", 1, 1, None),
        ("9" * 30, 1, 1, None),
    ],
)
register_case(
    audits.classification_coverage,
    rows(
        CPR_DAILY,
        "domain_name publisher_revenue_usd",
        ("a", 1),
        ("a", 1),
        ("b", 4),
        ("c", 8),
        ("d", None),
        ("e", 32),
    ),
    rows(DOMAIN_REGISTRY, "domain_name", *"aabcd"),
    rows(
        DOMAIN_DIM,
        "domain_name metacategory_name iab2_tier_1_name",
        ("a", "x"),
        ("a", None, "y"),
        ("b", "x"),
        "c",
    ),
    expected=[
        (None, "classified", 1, 2),
        (None, "missing", 1, 0),
        (None, "no_category", 1, 8),
        (None, "no_tier", 1, 4),
    ],
)
register_case(
    audits.registry_fanout_audit,
    rows(
        DOMAIN_REGISTRY,
        "domain_name id source_table",
        ("a", 1, "x"),
        ("a", 1, "y"),
        "a",
        "b",
        "b",
        "c",
        ("c", 1),
    ),
    rows(BID_DAILY, "domain_name bid_spend_usd", ("a", 5), ("a", 5), ("b", 1)),
    expected=[("a", 3, 2, 10, 50), ("c", 2, 2, 0, 0)],
)
register_case(
    audits.unregistered_domain_traffic,
    rows(DOMAIN_REGISTRY, "domain_name", "a.example"),
    rows(
        BID_DAILY,
        "domain_name bid_spend_usd",
        (" HTTPS://WWW.A.example./x ", 2),
        ("a.example", 1),
        (None, 1),
    ),
    rows(
        CPR_DAILY,
        "domain_name publisher_revenue_usd",
        ("www.www.a.example", 3),
        "www.www.a.example",
    ),
    expected=[
        (" HTTPS://WWW.A.example./x ", 1, 0, 2, 0, "a.example"),
        ("www.www.a.example", 0, 2, 0, 3, None),
    ],
)
register_case(
    audits.lookalike_domains,
    rows(DOMAIN_REGISTRY, "domain_name", "news", "news", "newt"),
    rows(
        BID_DAILY,
        "domain_name bid_spend_usd",
        ("new", 1),
        ("new", 1),
        "News",
        ("nwes", 9),
        ("news", 9),
    ),
    expected=[("News", "news", 0), ("new", "news", 2), ("new", "newt", 2)],
)
register_case(
    audits.device_decode_audit,
    rows(
        DEVICE_TYPE_DIM,
        "id type_name",
        (1, "TV"),
        (1, "TV"),
        (2, "PC"),
        2,
        3,
        (None, "Other"),
        (9, "Unused"),
    ),
    rows(BID_DAILY, "device_type_id bid_spend_usd", (1, 1), (2, 2), (None, 4)),
    rows(CPR_DAILY, "device_type_id", 2, 3),
    expected=[
        (1, 1, "ok", 1, 0, 1),
        (2, 2, "ambiguous", 1, 1, 2),
        (3, 1, "unnamed", 0, 1, 0),
        (None, 0, "unknown", 1, 0, 4),
    ],
)

KEYS = "report_day channel media_subtype publisher_account_id domain_name country device_type_id"
GROUP = (MONDAY, "WEB", "VIDEO", 7)
register_case(
    audits.fact_alignment_audit,
    rows(
        BID_DAILY,
        f"{KEYS} bid_spend_usd",
        (*GROUP, "a", "US", 1, 1),
        (*GROUP, "a", None, 1, 2),
        (*GROUP, "a", "us", 1),
    ),
    rows(
        CPR_DAILY,
        f"{KEYS} publisher_revenue_usd",
        *[(*GROUP, "a", "US", 1, 4)] * 2,
        (*GROUP, "a", None, 1, 16),
    ),
    expected=[
        (MONDAY, "bid_only", False, 1, 0, 0),
        (MONDAY, "both", False, 1, 1, 8),
        (MONDAY, "both", True, 1, 2, 16),
    ],
)
register_case(
    audits.revenue_waterfall,
    rows(
        CPR_DAILY,
        f"{KEYS} publisher_revenue_usd",
        (*GROUP, "a", "US", 1, 1),
        (*GROUP, "a", "US", 9, 10),
        (*GROUP, "unregistered", "US", 1, 100),
    ),
    rows(
        BID_DAILY,
        KEYS,
        (*GROUP, "a", "US", 2),
        (*GROUP, "a", "US", 9),
        (day(1), *GROUP[1:], "a", "US", 2),
    ),
    rows(
        DOMAIN_REGISTRY,
        "domain_name id source_table",
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("a", 2, "x"),
    ),
    rows(DEVICE_TYPE_DIM, "id type_name", (1, "PC"), (1, "TV"), (2, "TV")),
    expected=[(MONDAY, 111, 11, 36, 3, 6)],
)
register_case(
    audits.spend_reconciliation,
    rows(
        BID_DAILY,
        "publisher_account_id bid_spend_usd",
        (1, 100),
        (2, 100),
        (3, -95),
        4,
        None,
    ),
    rows(
        CPR_DAILY,
        "publisher_account_id demand_partner_spend_usd",
        (1, 95),
        (2, 94.999999),
        (3, -100),
        (5, 1),
        None,
    ),
    expected=[
        (1, None, 100, 95, 5, "agree"),
        (2, None, 100, 94.999999, 5.000001, "differ"),
        (3, None, -95, -100, 5, "agree"),
        (4, None, 0, None, 0, "bid_only"),
        (5, None, None, 1, -1, "cpr_only"),
        (None, None, 0, 0, 0, "agree"),
    ],
)
register_case(
    audits.late_arrival_profile,
    rows(
        BID_DAILY,
        "report_day arrived_at bid_spend_usd",
        *(
            (MONDAY, time, 1)
            for time in (
                hour(-99),
                hour(30) - TICK,
                hour(30),
                hour(54) - TICK,
                hour(54),
            )
        ),
        (None, hour(0), 1),
    ),
    expected=[
        ("bid_daily", MONDAY, late, n, n, share)
        for late, n, share in ((0, 2, 0.4), (1, 2, 0.8), (2, 1, 1))
    ],
)
register_case(
    audits.redelivery_audit,
    rows(
        BID_DAILY,
        "arrived_at bid_spend_usd",
        (hour(0), 5),
        (hour(0), 5),
        (hour(9), 5),
        (hour(0), 1),
    ),
    expected=[("bid_daily", None, 4, 2, 16, 10)],
)
register_case(
    audits.publisher_delivery_gaps,
    rows(
        BID_DAILY,
        "publisher_account_id domain_name report_day bid_spend_usd",
        *((7, "a", day(n), 1) for n in (0, 1, 1, 2, 3, 5)),
        (None, "a", MONDAY, 1),
    ),
    rows(
        CPR_DAILY,
        "publisher_account_id domain_name report_day",
        (7, "a", day(2)),
        (8, "a", day(3)),
    ),
    expected=[
        (7, "a", day(0), day(1), 2, 3),
        (7, "a", day(3), day(3), 1, 1),
        (7, "a", day(5), day(5), 1, 1),
    ],
)
register_case(
    jobs.domain_taxonomy_history,
    rows(
        DOMAIN_SOURCE_EDITS,
        "domain_name edit_id changed_at iab2_tier_1_name",
        ("a", 5, hour(0), "News"),
        ("a", 1, hour(1), "Overruled"),
        ("a", 2, hour(1), "News"),
        ("a", 3, hour(2), None),
        ("a", 4, hour(3), None),
        (None, 6, hour(0), "News"),
    ),
    expected=[
        ("a", 1, "News", None, None, None, hour(0), hour(2)),
        ("a", 2, None, None, None, None, hour(2), None),
    ],
)
register_case(
    reports.domain_daily_kpis,
    rows(DOMAIN_REGISTRY, "domain_name id", ("a", 1), ("a", 2)),
    rows(
        CPR_DAILY,
        "domain_name market_impressions publisher_revenue_usd",
        ("a", 10, 1),
        ("a", 30, 1),
        ("b", 1, 1),
    ),
    rows(
        BID_DAILY,
        "domain_name impressions fills non_zero_bids bid_spend_usd",
        ("a", 3, 4, 0, 8),
    ),
    expected=[
        ("a", None, 3, 40, 8, 2, None, 0.05, None, None, None, None, 0.75, None, 0.2)
    ],
)
register_case(
    reports.domain_device_win_rates,
    rows(DOMAIN_REGISTRY, "domain_name id", ("a", 1), ("a", 2)),
    rows(DEVICE_TYPE_DIM, "id type_name", (1, "PC"), (1, "TV"), (2, "TV")),
    rows(
        BID_DAILY,
        "domain_name device_type_id non_zero_bids fills impressions non_zero_bids_value_usd",
        ("a", 1, 10, 5, 4, 20),
        ("a", 2, 30, 5, 1, 20),
        ("a", 9, 10, 0, 0, None),
        ("b", 1, 10, 5, 4, 20),
    ),
    expected=[
        ("a", None, "PC", 0.5, 0.8, 2),
        ("a", None, "TV", 0.25, 0.5, 1),
        ("a", None, None, 0, None, None),
    ],
)
register_case(
    reports.app_performance,
    rows(
        DOMAIN_REGISTRY,
        "domain_name app_name id",
        ("a", "X", 1),
        ("a", "X", 2),
        ("a", "Y"),
        ("b", "X"),
        "c",
    ),
    rows(
        CPR_DAILY,
        "domain_name market_impressions publisher_revenue_usd",
        ("a", 10, 1),
        ("b", 30, 1),
        ("c", 1, 1),
    ),
    expected=[("X", None, 2, 40, 2, None, 0.05), ("Y", None, 1, 10, 1, None, 0.1)],
)
register_case(
    reports.spend_concentration,
    rows(
        BID_DAILY,
        "domain_name bid_spend_usd",
        ("b", 40),
        ("B", 40),
        ("c", 15),
        ("d", 5),
        ("e", 0),
        (None, 9),
    ),
    expected=[
        ("B", 40, 1, 0.4, "head"),
        ("b", 40, 2, 0.8, "head"),
        ("c", 15, 3, 0.95, "middle"),
        ("d", 5, 4, 1, "tail"),
    ],
)
register_case(
    reports.domain_peer_benchmark,
    rows(
        DOMAIN_SOURCE,
        "domain_name iab2_tier_1_name",
        ("a", "Sport"),
        *((name, "News") for name in "abcde"),
    ),
    rows(
        BID_DAILY,
        "domain_name viewables viewability_measures",
        *(
            ("a", 100, 1000),
            ("b", 300, 3000),
            ("c", 500, 1000),
            ("d", 900, 1000),
            ("e", 0, 999),
            ("f", 0, 1000),
        ),
    ),
    expected=[
        (name, "News", rate, 4, 30, below)
        for name, rate, below in zip("abcd", (10, 10, 50, 90), (0, 0, 0.5, 0.75))
    ],
)
register_case(
    reports.rolling_domain_kpis,
    rows(
        BID_DAILY,
        "domain_name report_day bid_spend_usd fills non_zero_bids",
        *(
            ("a", day(0), 1, 1, 2),
            ("a", day(6), 2, 1, 6),
            ("a", day(7), 4, 3, 4),
            ("a", day(14)),
        ),
    ),
    expected=[
        ("a", day(0), 1, 1, None, 0.5, None),
        ("a", day(6), 2, 3, None, 0.25, None),
        ("a", day(7), 2, 6, None, 0.4, None),
        ("a", day(14), 1, None, None, None, None),
    ],
)
register_case(
    reports.week_over_week_spend,
    rows(
        CPR_DAILY,
        "domain_name report_day demand_partner_spend_usd market_impressions",
        *(("a", day(6), 10, 100), ("a", day(7), 30, 200), ("b", day(14), 5, 1)),
    ),
    expected=[
        ("a", day(7), 30, 10, 20, 2, 1.5),
        ("a", day(14), 0, 30, -30, None, None),
        ("b", day(14), 5, 0, 5, None, None),
    ],
)
# The median is 10 and the median absolute deviation is 1, so 15 is just within bounds. Domain b has one day too few.
DAILY_SPEND = (4, 9, 9, 9, 9, 9, 10, 10, 11, 11, 11, 11, 15, 15.000001)
register_case(
    reports.domain_spend_anomalies,
    rows(
        BID_DAILY,
        "domain_name report_day bid_spend_usd",
        *(
            (name, day(n), spend)
            for name, start in (("a", 0), ("b", 1))
            for n, spend in enumerate(DAILY_SPEND[start:])
        ),
    ),
    expected=[
        ("a", day(0), 4, 10, 1, "drop"),
        ("a", day(13), 15.000001, 10, 1, "spike"),
    ],
)
register_case(
    reports.domain_retention_cohorts,
    rows(
        CPR_DAILY,
        "domain_name report_day market_impressions",
        *(
            ("a", day(0), 1),
            ("a", day(1), 1),
            ("a", day(14), 1),
            ("b", day(6), 1),
            ("c", day(0), 0),
            ("c", day(7), 1),
        ),
    ),
    expected=[(day(0), 0, 2, 1), (day(0), 2, 1, 0.5), (day(7), 0, 1, 1)],
)
register_case(
    reports.domain_category_bridge,
    rows(
        DOMAIN_SOURCE,
        "domain_name metacategory",
        ("a", "1, 1,03"),
        ("a", "2"),
        ("b", "9"),
        (None, "1"),
    ),
    rows(METACATEGORY_DIM, "uid metacategory_name", (1, "one"), (1, "Uno"), 1, 2, 3),
    expected=[("a", 1, "Uno", 0.5), ("a", 2, None, 0.5)],
)
register_case(
    reports.category_performance,
    rows(DOMAIN_SOURCE, "domain_name metacategory", ("a", "1,1"), ("b", "1")),
    rows(DOMAIN_DIM, "domain_name metacategory_id", ("a", "2"), "c"),
    rows(
        CPR_DAILY,
        "domain_name publisher_revenue_usd clicks impressions_with_click_macro",
        *(("a", 10, 1, 10), ("b", 1, 0, 10), ("c", 2), (None, 4)),
    ),
    expected=[
        ("1", None, 2, 11, 6, 0.05),
        ("2", None, 1, 10, 5, 0.1),
        (None, None, 1, 6, 6, None),
    ],
)
register_case(
    reports.category_affinity,
    rows(
        DOMAIN_SOURCE,
        "domain_name metacategory",
        *zip("abccdef", ("1,2,3", "2,1,3,3", "1", "2", "1", "3", "9")),
    ),
    rows(METACATEGORY_DIM, "uid", 1, 2, 3),
    expected=[(1, 2, 3, 0.75, 1.25), (2, 1, 3, 1, 1.25)],
)
register_case(
    reports.taxonomy_rollup,
    rows(
        DOMAIN_SOURCE,
        "domain_name iab2_tier_1_name iab2_tier_2_name",
        ("a", "N"),
        ("a", "N", "X"),
        ("b", "N"),
    ),
    rows(BID_DAILY, "domain_name impressions", ("a", 1), ("b", 2), ("c", 4), (None, 8)),
    only="tier_level < 3",
    expected=[
        (level, tier_1, tier_2, None, None, domains, impressions, 0, None, None)
        for level, tier_1, tier_2, domains, impressions in (
            (0, None, None, 3, 15),
            (1, "N", None, 2, 3),
            (1, None, None, 1, 12),
            (2, "N", "X", 1, 1),
            (2, "N", None, 1, 2),
            (2, None, None, 1, 12),
        )
    ],
)
register_case(
    reports.taxonomy_spend_as_of,
    rows(
        DOMAIN_SOURCE_EDITS,
        "domain_name edit_id changed_at iab2_tier_1_name",
        ("a", 2, hour(0), "News"),
        ("a", 1, hour(0), "Overruled"),
        ("a", 3, hour(24) + TICK),
        ("a", 4, hour(99), "Now"),
    ),
    rows(
        BID_DAILY,
        "domain_name report_day impressions",
        *(("a", day(n), 1) for n in (-1, 0, 1, 2)),
    ),
    expected=[
        (day(n), tier, "Now", 1, 0)
        for n, tier in ((-1, None), (0, "News"), (1, "News"), (2, None))
    ],
)
register_case(
    reports.publisher_monthly_statement,
    rows(
        CPR_DAILY,
        "publisher_account_id report_day demand_partner_spend_usd publisher_revenue_usd",
        *(
            (1, day(0), 2, 1.0025),
            (1, day(23), 0, 0.0025),
            (1, day(24), 0, -0.005),
            (2, day(0), 1, 0.004999),
        ),
    ),
    expected=[
        (1, date(2025, 4, 1), 0, 2, 1.005, 0, 1.01, 0.995, 0.4975),
        (1, date(2025, 5, 1), 0, 0, 0, -0.005, -0.01, 0.005, None),
        (2, date(2025, 4, 1), 0, 1, 0.004999, 0, 0, 0.995001, 0.995001),
    ],
)
register_case(
    reports.request_funnel,
    rows(
        CPR_DAILY,
        "all_requests market_requests exchange_fills market_impressions",
        (100, 50, 4, 5),
        (100, None, 6, 7),
    ),
    expected=[(None, None, 200, 50, 10, 12, 0.25, 0.2, 1.2, None)],
)
register_case(
    reports.supply_path_comparison,
    rows(
        CPR_DAILY,
        "domain_name is_direct market_impressions demand_partner_spend_usd publisher_account_id",
        *(
            ("a", True, 10, 1, 1),
            ("a", False, 5, 2, 2),
            ("a", False, 5, 1),
            ("a", None, 99, 99, 3),
        ),
        *(
            ("free", True, 1),
            ("free", False, 1, 1),
            ("direct", True, 1, 1),
            ("direct", False, 0, 1),
        ),
    ),
    expected=[("a", 10, 10, 1, 0.1, 0.3, 3), ("free", 1, 1, 0, 0, 1, None)],
)
register_case(
    reports.video_placement_performance,
    rows(
        BID_DAILY,
        "country video_starts video_completes",
        ("US", 10, 5),
        ("FR", 4, 1),
        ("DE", 0, 9),
    ),
    rows(
        CPR_DAILY,
        "country video_placement market_impressions",
        ("US", 1, 3),
        ("US", 2, 1),
        ("FR", 3, 0),
        ("DE", 4, 1),
    ),
    expected=[
        (None, 1, 7.5, 3.75, 50),
        (None, 2, 2.5, 1.25, 50),
        (None, None, 4, 1, 25),
    ],
)
register_case(
    reports.bid_kpi_cube,
    rows(
        BID_DAILY,
        "channel domain_name impressions fills",
        ("WEB", "a", 1, 2),
        (None, "a", 2, 8),
        (None, None, 2, 0),
    ),
    only="rolled_up IN (7, 15)",
    expected=[
        (
            rolled_up,
            channel,
            None,
            None,
            None,
            1,
            impressions,
            None,
            None,
            None,
            None,
            rate,
            None,
        )
        for rolled_up, channel, impressions, rate in (
            (7, "WEB", 1, 0.5),
            (7, None, 4, 0.5),
            (15, None, 5, 0.5),
        )
    ],
)
register_case(
    reports.top_domains_per_market,
    rows(DOMAIN_REGISTRY, "domain_name", *"abcdefghijkzz"),
    rows(
        CPR_DAILY,
        "domain_name publisher_revenue_usd",
        ("z", 9),
        ("unregistered", 99),
        *((n, 1) for n in "abcdefghijk"),
    ),
    expected=[
        (None, None, 1, "z", 9, 0.45),
        *((None, None, rank, n, 1, 0.05) for rank, n in enumerate("abcdefghi", 2)),
    ],
)
register_case(
    reports.bid_guidance_table,
    rows(
        CPR_DAILY,
        "domain_name country media_subtype market_impressions",
        *(
            ("a", "US", "V", 10_000),
            ("b", "US", "V", 9_999),
            ("c", "FR", "V", 1),
            ("d", "US", "B", 5_000),
        ),
        (None, "US", "B", 99_999),
    ),
    rows(
        BID_DAILY,
        "domain_name country media_subtype bid_spend_usd",
        ("a", "US", "V", 100),
    ),
    expected=[
        ("a", "US", "V", "domain", 10_000, 0.01),
        ("b", "US", "V", "market", 19_999, 100 / 19_999),
        ("c", "FR", "V", "media", 20_000, 0.005),
        ("d", "US", "B", "all", 25_000, 0.004),
    ],
)
register_case(
    reports.approx_heavy_domains,
    rows(
        CPR_DAILY,
        "report_day domain_name all_requests",
        *(
            (MONDAY, *row)
            for row in (
                ("a", 983),
                ("b", 5),
                ("b", 5),
                ("b", -9),
                ("c", 7),
                (None, 999),
            )
        ),
    ),
    expected=[(MONDAY, "a", 983, 1000), (MONDAY, "b", 10, 1000)],
)
register_case(
    reports.similar_publishers,
    rows(
        BID_DAILY,
        "publisher_account_id domain_name",
        *(
            (seller, name)
            for seller, names in enumerate(("abcc", "abcdef", "abcuvwx", "ab", "ab"))
            for name in names
        ),
        *((None, name) for name in "abc"),
    ),
    expected=[(0, 1, 3, 0.5)],
)
register_case(
    reports.domain_identity_groups,
    rows(
        DOMAIN_REGISTRY,
        "domain_name id",
        ("c", 1),
        ("b", 1),
        ("b", 2),
        ("a", 2),
        "a",
        "d",
        (None, 1),
    ),
    rows(
        CPR_DAILY,
        "domain_name publisher_revenue_usd",
        ("b", 1),
        ("b", 1),
        ("c", 4),
        ("e", 8),
    ),
    expected=[("a", "a", 3, 6), ("b", "a", 3, 6), ("c", "a", 3, 6), ("d", "d", 1, 0)],
)
# In a three-node star graph, the centre's PageRank converges from 1/3 to 18/37; each step scales the error by -0.85.
CENTRE_RANK = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**10
PREVIOUS_CENTRE_RANK = 18 / 37 - (1 / 3 - 18 / 37) * 0.85**9
register_case(
    reports.supply_graph_rank,
    rows(
        BID_DAILY,
        "domain_name publisher_account_id bid_spend_usd",
        ("7", 7, 1),
        ("b", 7, 3),
        ("c", 7, 0),
        ("d", None, 1),
    ),
    expected=[
        ("domain", "7", 0.05 + 0.85 * PREVIOUS_CENTRE_RANK / 4),
        ("domain", "b", 0.05 + 0.85 * PREVIOUS_CENTRE_RANK * 3 / 4),
        ("publisher", "7", CENTRE_RANK),
    ],
)


def rounded(row):
    return tuple(
        round(float(value), 9) if isinstance(value, (float, Decimal)) else value
        for value in row
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, batched, name):
    def check(name):
        query, inputs, only, expected = CASES[name]
        result_df = query(spark, write_inputs(tmp_path / name, inputs)).where(only)
        assert list(map(rounded, values(result_df))) == list(map(rounded, expected))

    batched(check)


def test_revenue_waterfall_matches_loaded_table_totals(spark, locations):
    totals_df = (
        jobs.backfill_days(spark, locations["sample"])
        .groupBy("report_day")
        .sum("publisher_revenue_usd")
    )
    assert values(
        audits.revenue_waterfall(spark, locations["sample"]),
        "report_day",
        "reported_usd",
    ) == values(totals_df)
