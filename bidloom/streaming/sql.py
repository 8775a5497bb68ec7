"""DuckDB reference queries giving each stream's expected output after all input has been processed."""

from bidloom.plans.sql import (
    ATTRIBUTES,
    REGISTERED,
    uuid5_sql,
    performance,
    ratios_sql,
    rollup,
    sums_or_zero_sql,
    tokens,
)

_TOTALS = ["non_zero_bids", "fills", "impressions", "bid_spend_usd"]

STREAM_BID_ROLLUP = f"""
    SELECT *, {ratios_sql("exchange_win_rate", "publisher_win_rate")}
    FROM {rollup("bid_daily", "domain_name, report_day, device_type", _TOTALS)}"""

# Exclude the audit timestamps: the stream sets them to the batch processing time, which SQL cannot reproduce.
UNSTAMPED_DOMAIN_PERFORMANCE = f"""
    SELECT * EXCLUDE (created_at, last_modified_at) FROM ({performance("report_day IS NOT NULL")})"""

STREAM_DOMAIN_DIM_UPSERT = f"""
    SELECT domain_name, metacategory_id, {ATTRIBUTES}, min(changed_at::TIMESTAMP) OVER same_key AS created_at,
        changed_at::TIMESTAMP AS last_modified_at, {uuid5_sql("domain_name")} AS uid
    FROM {tokens("domain_source_edits")}
    LEFT JOIN (SELECT DISTINCT ON (uid) * FROM metacategory_dim ORDER BY ALL) m ON m.uid::VARCHAR = metacategory_id
    WHERE domain_name IS NOT NULL
    WINDOW same_key AS (PARTITION BY domain_name, metacategory_id)
    QUALIFY row_number() OVER (same_key ORDER BY changed_at DESC, edit_id DESC) = 1"""

UNIQUE_DELIVERY_RECORDS = "SELECT DISTINCT * EXCLUDE (arrived_at) FROM cpr_daily"

STREAM_DEDUPE_CPR = f"""
    SELECT publisher_account_id, report_day, count(*) AS record_count,
        {sums_or_zero_sql("market_impressions", "publisher_revenue_usd")}
    FROM ({UNIQUE_DELIVERY_RECORDS})
    GROUP BY ALL"""

STREAM_ARRIVAL_MONITOR = f"""
    SELECT date_trunc('hour', arrived_at::TIMESTAMP) - to_hours(back) AS window_start, channel,
        count(*) AS row_count,
        count(*) FILTER (arrived_at::TIMESTAMP >= report_day + INTERVAL 30 HOUR) AS late_rows,
        count(*) FILTER (domain_name IS NULL OR domain_name NOT IN {REGISTERED}) AS unregistered_rows,
        {sums_or_zero_sql("bid_spend_usd")}
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM bid_daily)
    GROUP BY ALL"""
