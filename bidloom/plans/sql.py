"""DuckDB SQL fragments for the logic of the two daily jobs, shared by each package's ``sql`` module.

The queries are reference implementations for the tests. They favor simplicity over scalability,
and the library never runs them.
"""

from collections.abc import Iterable

from bidloom.tables import (
    BID_MEASURES,
    CPR_MEASURES,
    DIMENSION_ATTRIBUTES,
    DOMAIN_PERFORMANCE,
    is_money,
)

TIERS = "iab2_tier_1_name, iab2_tier_2_name, iab2_tier_3_name, iab2_tier_4_name"
ATTRIBUTES = ", ".join(DIMENSION_ATTRIBUTES)
FACT_KEYS = "domain_name, report_day, channel, media_subtype, country, device_type_id, publisher_account_id"
GROUP_KEYS = FACT_KEYS.replace("device_type_id", "device_type")
RUN_TIME = "2025-04-08 06:00:00"

REGISTERED = (
    "(SELECT DISTINCT domain_name FROM domain_registry WHERE domain_name IS NOT NULL)"
)
REGISTRY_ROWS = "(SELECT DISTINCT * FROM domain_registry)"
IDENTITIES = "(SELECT DISTINCT domain_name, id::VARCHAR AS domain_id, app_name FROM domain_registry)"
DEVICE_NAMES = "(SELECT DISTINCT id AS device_type_id, type_name AS device_type FROM device_type_dim)"


def ratio_sql(numerator: str, denominator: str) -> str:
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


RATIOS = {
    "click_through_rate": ratio_sql("clicks", "impressions_with_click_macro"),
    "revenue_per_impression": ratio_sql("publisher_revenue_usd", "market_impressions"),
    "cost_per_impression": ratio_sql("demand_partner_spend_usd", "market_impressions"),
    "vtr": ratio_sql("video_completes", "video_starts") + " * 100",
    "viewability": ratio_sql("viewables", "viewability_measures") + " * 100",
    "exchange_win_rate": ratio_sql("fills", "non_zero_bids"),
    "publisher_win_rate": ratio_sql("impressions", "fills"),
    "bid_cpm": ratio_sql("non_zero_bids_value_usd", "non_zero_bids"),
    "bid_guidance": ratio_sql("bid_spend_usd", "market_impressions"),
}
IS_ACTIVE = " OR ".join(
    f"{name} <> 0"
    for name in (*RATIOS, "demand_partner_spend_usd", "publisher_revenue_usd")
)


def ratios_sql(*names: str) -> str:
    return ", ".join(f"{RATIOS[name]} AS {name}" for name in names)


def format_columns(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template for each column, with ``{0}`` as its name and ``{1}`` as the SQL type of its sum."""
    return separator.join(
        template.format(name, "DECIMAL(28,6)" if is_money(name) else "BIGINT")
        for name in names
    )


def sums_sql(*names: str) -> str:
    return format_columns("sum({0})::{1} AS {0}", names)


def sums_or_zero_sql(*names: str) -> str:
    return format_columns("coalesce(sum({0}), 0)::{1} AS {0}", names)


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def uuid5_sql(name: str) -> str:
    """Return SQL for a version 5 UUID in the DNS namespace, with a fixed UUID for a null name."""
    digest = f"sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode({name}))"
    variant = f"'89ab'[('0x' || {digest}[17])::INT % 4 + 1]"
    uuid_hex = (
        f"{digest}[1:12] || '5' || {digest}[14:16] || {variant} || {digest}[18:32]"
    )
    return (
        f"coalesce(({uuid_hex})::UUID::VARCHAR, 'abe3ab8f-f910-5ca9-9f19-4a7825d1a8c4')"
    )


def items(source: str) -> str:
    return f"(SELECT *, unnest(string_split(coalesce(metacategory, ''), ',')) AS item FROM {source})"


def tokens(source: str = "domain_source") -> str:
    return f"(SELECT * EXCLUDE (metacategory, item), {trim_sql('item')} AS metacategory_id FROM {items(source)})"


def candidates_sql(source: str = "domain_source") -> str:
    return f"""(
        SELECT domain_name, metacategory_id, {ATTRIBUTES}
        FROM {tokens(source)} LEFT JOIN metacategory_dim ON uid::VARCHAR = metacategory_id)"""


def with_uids_sql(rows: str, stored: str = "domain_dim") -> str:
    return f"""(
        SELECT * REPLACE (coalesce(uid, {uuid5_sql("domain_name")}) AS uid)
        FROM {rows} LEFT JOIN (SELECT domain_name, uid FROM {stored} GROUP BY ALL HAVING count(uid) > 0)
        USING (domain_name))"""


def changes(comparison: str = "<>") -> str:
    """Return the SQL predicate under which the candidate row ``offered`` updates the stored row ``held``."""
    return f"""held.domain_name = offered.domain_name AND held.metacategory_id = offered.metacategory_id
        AND ({format_columns(f"held.{{0}} {comparison} offered.{{0}}", DIMENSION_ATTRIBUTES, " OR ")})"""


def refresh_with_action_sql(
    run_time: str = RUN_TIME,
    source: str = "domain_source",
    stored: str = "domain_dim",
    comparison: str = "<>",
) -> str:
    """Return SQL for the refreshed dimension, with each row's ``merge_action`` as the last column."""
    return f"""(
        WITH offered AS MATERIALIZED {with_uids_sql(candidates_sql(source), stored)},
        held AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {stored}),
        versions AS (
            SELECT DISTINCT row_id, struct_pack({format_columns("offered.{0}", DIMENSION_ATTRIBUTES)}) AS version
            FROM held JOIN offered ON {changes(comparison)}),
        verdicts AS (SELECT row_id, count(*) AS n, any_value(version) AS version FROM versions GROUP BY row_id)
        SELECT domain_name, metacategory_id,
            {format_columns("if(n = 1, version.{0}, {0}) AS {0}", DIMENSION_ATTRIBUTES)},
            created_at::TIMESTAMP AS created_at,
            if(n = 1, TIMESTAMP '{run_time}', last_modified_at::TIMESTAMP) AS last_modified_at, uid,
            CASE WHEN n = 1 THEN 'updated' WHEN n > 1 THEN 'conflict' ELSE 'unchanged' END AS merge_action
        FROM held LEFT JOIN verdicts USING (row_id)
        UNION ALL
        SELECT * EXCLUDE (uid), TIMESTAMP '{run_time}', TIMESTAMP '{run_time}', uid, 'inserted'
        FROM offered ANTI JOIN held USING (domain_name, metacategory_id))"""


def refresh_sql(**kwargs: str) -> str:
    return f"SELECT * EXCLUDE (merge_action) FROM {refresh_with_action_sql(**kwargs)}"


def rollup(
    fact: str, keys: str, measures: Iterable[str], registry: str = REGISTRY_ROWS
) -> str:
    return f"""(
        SELECT {keys}, {sums_sql(*measures)}
        FROM {fact} JOIN {registry} USING (domain_name) LEFT JOIN {DEVICE_NAMES} USING (device_type_id)
        GROUP BY ALL)"""


def align_facts_sql(
    rows: str = "true", registry: str = REGISTRY_ROWS, equality: str = "="
) -> str:
    """Return SQL for all sums and ratios of the facts matching the ``rows`` predicate, including inactive groups."""
    bids = rollup(f"(FROM bid_daily WHERE {rows})", GROUP_KEYS, BID_MEASURES, registry)
    cpr = rollup(
        f"(FROM cpr_daily WHERE {rows})",
        f"{GROUP_KEYS}, video_placement, is_direct",
        CPR_MEASURES,
        registry,
    )
    join_condition = format_columns(
        f"bids.{{0}} {equality} cpr.{{0}}", GROUP_KEYS.split(", "), " AND "
    )
    return f"""(
        SELECT *, {ratios_sql(*RATIOS)}
        FROM (SELECT bids.*, cpr.* EXCLUDE ({GROUP_KEYS}) FROM {bids} bids LEFT JOIN {cpr} cpr ON {join_condition})
        JOIN {IDENTITIES} USING (domain_name))"""


def performance(rows: str, run_time: str = RUN_TIME, **corrections: str) -> str:
    """Return SQL that builds the reporting table from the facts matching the ``rows`` predicate."""
    return f"""
        SELECT {", ".join(DOMAIN_PERFORMANCE.columns)}
        FROM (
            SELECT * REPLACE (publisher_account_id::VARCHAR AS publisher_account_id),
                TIMESTAMP '{run_time}' AS created_at, TIMESTAMP '{run_time}' AS last_modified_at
            FROM {align_facts_sql(rows, **corrections)}
            WHERE {IS_ACTIVE})"""


def full_join_facts_sql(keys: str, measures: Iterable[str]) -> str:
    """Return SQL for a null-safe full outer join of the two aggregated fact tables."""
    cpr, bids = (
        ", ".join(
            [keys, *(sums_sql(name) for name in measures if name in fact_measures)]
        )
        for fact_measures in (CPR_MEASURES, BID_MEASURES)
    )
    return f"""(
        SELECT {format_columns("coalesce(cpr.{0}, bids.{0}) AS {0}", keys.split(", "))}, {", ".join(measures)},
            coalesce(cpr.n, 0) AS cpr_rows, coalesce(bids.n, 0) AS bid_rows
        FROM (SELECT {cpr}, count(*) AS n FROM cpr_daily GROUP BY ALL) cpr
        FULL JOIN (SELECT {bids}, count(*) AS n FROM bid_daily GROUP BY ALL) bids
        ON {format_columns("cpr.{0} IS NOT DISTINCT FROM bids.{0}", keys.split(", "), " AND ")})"""
