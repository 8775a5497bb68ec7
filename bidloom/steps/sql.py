"""DuckDB reference queries that compute each step's expected output from the input tables."""

from bidloom.plans.sql import (
    DEVICE_NAMES,
    FACT_KEYS,
    GROUP_KEYS,
    IDENTITIES,
    IS_ACTIVE,
    RATIOS,
    align_facts_sql,
    candidates_sql,
    changes,
    items,
    performance,
    ratio_sql,
    ratios_sql,
    rollup,
    trim_sql,
    sums_sql,
    tokens,
    refresh_with_action_sql,
    with_uids_sql,
)
from bidloom.tables import BID_MEASURES, CPR_MEASURES

_SOURCE_DOMAINS = "(SELECT DISTINCT domain_name FROM domain_source)"
_ROW_KEYS = f"{GROUP_KEYS}, video_placement, is_direct, domain_id, app_name"

IFNULL_DEFAULT = (
    "SELECT domain_name, coalesce(metacategory, '') AS metacategory FROM domain_source"
)

SPLIT_STRING = """
    SELECT domain_name, unnest(range(len(listed)))::INT AS position, unnest(listed) AS item
    FROM (SELECT domain_name, string_split(coalesce(metacategory, ''), ',') AS listed FROM domain_source)"""

TRIM_STRING = f"SELECT domain_name, item, {trim_sql('item')} AS token FROM {items('domain_source')}"
EXPLODE_DELIMITED = f"SELECT * FROM {tokens()}"
CATEGORY_LOOKUP = f"SELECT * FROM {candidates_sql()}"

MERGE_MATCH = f"""
    SELECT domain_name, metacategory_id, EXISTS (
        FROM domain_dim d WHERE d.domain_name = c.domain_name AND d.metacategory_id = c.metacategory_id
    ) AS matched
    FROM {candidates_sql()} c"""

CHANGE_PREDICATE = f"""
    SELECT domain_name, metacategory_id, EXISTS (FROM {candidates_sql()} offered WHERE {changes()}) AS changed
    FROM domain_dim held"""

MERGE_UPSERT = f"SELECT * FROM {refresh_with_action_sql()}"
MERGE_UPDATE_CHANGED = f"SELECT * EXCLUDE (merge_action) FROM {refresh_with_action_sql()} WHERE merge_action = 'updated'"
MERGE_INSERT_NEW = f"SELECT * EXCLUDE (merge_action) FROM {refresh_with_action_sql()} WHERE merge_action = 'inserted'"

AUDIT_STAMPS = f"""
    SELECT domain_name, metacategory_id, merge_action, created_at, last_modified_at
    FROM {refresh_with_action_sql()}
    WHERE merge_action IN ('inserted', 'updated')"""

FILTER_NOT_NULL = (
    "SELECT domain_name, metacategory_id, uid FROM domain_dim WHERE uid IS NOT NULL"
)

EXISTING_UID_LOOKUP = f"""
    SELECT DISTINCT domain_name, uid FROM {_SOURCE_DOMAINS} LEFT JOIN ({FILTER_NOT_NULL}) USING (domain_name)"""

ASSIGN_SURROGATE_KEY = f"SELECT * FROM {with_uids_sql(_SOURCE_DOMAINS)}"

COALESCE_FIRST = """
    SELECT domain_name,
        coalesce(iab2_tier_4_name, iab2_tier_3_name, iab2_tier_2_name, iab2_tier_1_name) AS narrowest_tier
    FROM domain_source"""

TABLE_SCAN = "SELECT * REPLACE (arrived_at::TIMESTAMP AS arrived_at) FROM cpr_daily"

FILTER_REPORT_DAY = """
    SELECT * REPLACE (arrived_at::TIMESTAMP AS arrived_at) FROM bid_daily WHERE report_day = '2025-04-07'"""

PROJECT_ALIAS = (
    "SELECT domain_name, id AS domain_id, app_name, source_table FROM domain_registry"
)
DISTINCT_PROJECTION = f"SELECT DISTINCT * FROM ({PROJECT_ALIAS})"
CAST_TO_STRING = (
    "SELECT domain_name, id::VARCHAR AS domain_id, app_name FROM domain_registry"
)
DISTINCT_ROWS = f"SELECT * FROM {IDENTITIES} WHERE domain_name IS NOT NULL"

REGISTERED_DOMAIN_JOIN = f"""
    SELECT {FACT_KEYS}, bid_spend_usd, domain_id, app_name, source_table
    FROM bid_daily JOIN ({DISTINCT_PROJECTION}) USING (domain_name)"""

CTE_REUSE = f"""
    WITH listed AS (SELECT DISTINCT * FROM domain_registry WHERE domain_name IS NOT NULL),
    spend AS (
        SELECT domain_name, {sums_sql("bid_spend_usd")} FROM bid_daily JOIN listed USING (domain_name) GROUP BY ALL),
    revenue AS (
        SELECT domain_name, {sums_sql("publisher_revenue_usd")}
        FROM cpr_daily JOIN listed USING (domain_name) GROUP BY ALL)
    FROM (SELECT domain_name, count(*) AS registry_rows, count(DISTINCT (id, app_name)) AS identities
        FROM listed GROUP BY ALL)
    LEFT JOIN spend USING (domain_name) LEFT JOIN revenue USING (domain_name)"""

DEVICE_DECODE = f"""
    SELECT {FACT_KEYS}, bid_spend_usd, device_type FROM bid_daily LEFT JOIN {DEVICE_NAMES} USING (device_type_id)"""

CPR_ROLLUP = f"SELECT * FROM {rollup('cpr_daily', f'{GROUP_KEYS}, video_placement, is_direct', CPR_MEASURES)}"
BID_ROLLUP = f"SELECT * FROM {rollup('bid_daily', GROUP_KEYS, BID_MEASURES)}"
ATTACH_DOMAIN_ATTRIBUTES = f"{BID_ROLLUP} JOIN {IDENTITIES} USING (domain_name)"
ALIGN_FACTS = f"SELECT * EXCLUDE ({', '.join(RATIOS)}) FROM {align_facts_sql()}"

NULLIF_ZERO = f"SELECT {FACT_KEYS}, video_starts, nullif(video_starts, 0) AS divisor FROM bid_daily"
SAFE_DIVIDE = f"SELECT {FACT_KEYS}, {ratio_sql('video_completes', 'video_starts')} AS completion FROM bid_daily"
PERCENT_SCALE = f"SELECT {FACT_KEYS}, {ratios_sql('vtr', 'viewability')} FROM bid_daily"


def _select_aligned_sql(columns: str) -> str:
    return f"SELECT {_ROW_KEYS}, {columns} FROM {align_facts_sql()}"


CLICK_THROUGH_RATE = _select_aligned_sql(
    "clicks, impressions_with_click_macro, click_through_rate"
)
REVENUE_PER_IMPRESSION = _select_aligned_sql(
    "publisher_revenue_usd, market_impressions, revenue_per_impression"
)
COST_PER_IMPRESSION = _select_aligned_sql(
    "demand_partner_spend_usd, market_impressions, cost_per_impression"
)
VTR = _select_aligned_sql("video_completes, video_starts, vtr")
VIEWABILITY = _select_aligned_sql("viewables, viewability_measures, viewability")
EXCHANGE_WIN_RATE = _select_aligned_sql("fills, non_zero_bids, exchange_win_rate")
PUBLISHER_WIN_RATE = _select_aligned_sql("impressions, fills, publisher_win_rate")
BID_CPM = _select_aligned_sql("non_zero_bids_value_usd, non_zero_bids, bid_cpm")
BID_GUIDANCE = _select_aligned_sql("bid_spend_usd, market_impressions, bid_guidance")

FILTER_ANY_NONZERO = f"""
    {_select_aligned_sql(", ".join(RATIOS) + ", demand_partner_spend_usd, publisher_revenue_usd")} WHERE {IS_ACTIVE}"""

DOMAIN_PERFORMANCE = performance("report_day IS NOT NULL")
APPEND_INSERT = DOMAIN_PERFORMANCE
