"""DuckDB reference queries that compute each audit's expected result from the input tables."""

from pyspark.sql.types import StructField

from bidloom.plans.sql import (
    DEVICE_NAMES,
    FACT_KEYS,
    GROUP_KEYS,
    IDENTITIES,
    REGISTERED,
    REGISTRY_ROWS,
    full_join_facts_sql,
    candidates_sql,
    format_columns,
    trim_sql,
    sums_or_zero_sql,
    tokens,
)
from bidloom.tables import (
    DIMENSION_ATTRIBUTES,
    DIMENSION_INPUTS,
    INTEGER,
    MONEY,
    PERFORMANCE_INPUTS,
    TEXT,
)

_SPEND = f"(SELECT domain_name, {sums_or_zero_sql('bid_spend_usd')} FROM bid_daily GROUP BY ALL)"


def _column_profile_sql(table_name: str, field: StructField) -> str:
    name, is_text = field.name, field.dataType == TEXT
    blank_count = f"count(*) FILTER ({trim_sql(name)} = '')" if is_text else "NULL"
    max_length = f"max(length({name}))" if is_text else "NULL"
    negative_count = (
        f"count(*) FILTER ({name} < 0)"
        if field.dataType in (INTEGER, MONEY)
        else "NULL"
    )
    return f"""
        SELECT '{table_name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_count, {blank_count} AS blank_count, {max_length} AS max_length,
            {negative_count} AS negative_count
        FROM {table_name}"""


VALIDATE_INPUTS = " UNION ALL ".join(
    _column_profile_sql(table.name, field)
    for table in DIMENSION_INPUTS + PERFORMANCE_INPUTS
    for field in table.fields
)

DOMAIN_DIM_CHANGE_PREVIEW = f"""
    SELECT DISTINCT *, stored_value IS NOT NULL AND source_value IS NOT NULL AS detected
    FROM (
        SELECT domain_name, metacategory_id, unnest([{format_columns("'{0}'", DIMENSION_ATTRIBUTES)}]) AS attribute,
            unnest([{format_columns("held.{0}", DIMENSION_ATTRIBUTES)}]) AS stored_value,
            unnest([{format_columns("offered.{0}", DIMENSION_ATTRIBUTES)}]) AS source_value
        FROM domain_dim held JOIN {candidates_sql()} offered USING (domain_name, metacategory_id))
    WHERE stored_value IS DISTINCT FROM source_value"""

UNKNOWN_CATEGORY_TOKENS = f"""
    SELECT *, (
        SELECT any_value(uid) FROM metacategory_dim
        WHERE uid::VARCHAR = regexp_extract(token, '^0*([0-9]+)([.]0)?$', 1)) AS likely_uid
    FROM (
        SELECT metacategory_id AS token, count(*) AS occurrences, count(DISTINCT domain_name) AS domains
        FROM {tokens()} ANTI JOIN metacategory_dim ON uid::VARCHAR = metacategory_id
        WHERE metacategory_id <> ''
        GROUP BY ALL)"""

CLASSIFICATION_COVERAGE = f"""
    SELECT report_day, CASE
        WHEN NOT EXISTS (FROM domain_dim d WHERE d.domain_name = c.domain_name) THEN 'missing'
        WHEN NOT EXISTS (FROM domain_dim d WHERE d.domain_name = c.domain_name AND metacategory_name IS NOT NULL)
            THEN 'no_category'
        WHEN NOT EXISTS (FROM domain_dim d WHERE d.domain_name = c.domain_name AND iab2_tier_1_name IS NOT NULL)
            THEN 'no_tier'
        ELSE 'classified' END AS coverage,
        count(DISTINCT domain_name) AS domains, {sums_or_zero_sql("publisher_revenue_usd")}
    FROM cpr_daily c WHERE domain_name IN {REGISTERED}
    GROUP BY report_day, coverage"""

REGISTRY_FANOUT_AUDIT = f"""
    SELECT domain_name, registry_rows, identities, coalesce(s.bid_spend_usd, 0) AS bid_spend_usd,
        (coalesce(s.bid_spend_usd, 0) * (registry_rows * identities - 1))::DECIMAL(28,6) AS overstated_usd
    FROM (
        SELECT domain_name, count(*) AS registry_rows, count(DISTINCT (id, app_name)) AS identities
        FROM {REGISTRY_ROWS} WHERE domain_name IS NOT NULL GROUP BY ALL)
    LEFT JOIN {_SPEND} s USING (domain_name)
    WHERE registry_rows > 1"""

UNREGISTERED_DOMAIN_TRAFFIC = f"""
    SELECT t.domain_name, bid_rows, cpr_rows, coalesce(bid_spend_usd, 0) AS bid_spend_usd,
        coalesce(publisher_revenue_usd, 0) AS publisher_revenue_usd, r.domain_name AS suggested_domain
    FROM {full_join_facts_sql("domain_name", ["bid_spend_usd", "publisher_revenue_usd"])} t
    LEFT JOIN {REGISTERED} r ON r.domain_name = lower(trim(t.domain_name, ' '))
        .regexp_replace('^https?://', '').split_part('/', 1).regexp_replace('^www[.]', '')
        .regexp_replace('[.]$', '')
    WHERE t.domain_name IS NOT NULL AND t.domain_name NOT IN {REGISTERED}"""

# Generate every single-character edit of each domain name, using the characters found in the registry.
LOOKALIKE_DOMAINS = f"""
    WITH alphabet AS (SELECT unnest(string_split(domain_name, '')) AS letter FROM {REGISTERED} UNION SELECT ''),
    cuts AS (
        SELECT *, unnest(range(length(domain_name) + 1)) AS cut
        FROM {_SPEND} WHERE domain_name NOT IN {REGISTERED}),
    edited AS (
        SELECT *, unnest([domain_name[:cut] || letter || domain_name[cut + 1:],
            domain_name[:cut] || letter || domain_name[cut + 2:]]) AS registered_domain
        FROM (SELECT *, unnest((SELECT list(letter) FROM alphabet)) AS letter FROM cuts))
    SELECT DISTINCT domain_name, registered_domain, bid_spend_usd
    FROM edited WHERE registered_domain IN {REGISTERED}"""

DEVICE_DECODE_AUDIT = f"""
    SELECT device_type_id, count(d.device_type_id) AS names,
        CASE WHEN names = 0 THEN 'unknown' WHEN names > 1 THEN 'ambiguous'
            WHEN count(device_type) = 0 THEN 'unnamed' ELSE 'ok' END AS status,
        bid_rows, cpr_rows, coalesce(bid_spend_usd, 0) AS bid_spend_usd
    FROM {full_join_facts_sql("device_type_id", ["bid_spend_usd"])} t LEFT JOIN {DEVICE_NAMES} d USING (device_type_id)
    GROUP BY device_type_id, bid_rows, cpr_rows, t.bid_spend_usd"""

FACT_ALIGNMENT_AUDIT = f"""
    SELECT report_day,
        CASE WHEN cpr_rows = 0 THEN 'bid_only' WHEN bid_rows = 0 THEN 'cpr_only' ELSE 'both' END AS presence,
        {format_columns("{0} IS NULL", FACT_KEYS.split(", "), " OR ")} AS has_null_key,
        count(*) AS group_count, {sums_or_zero_sql("bid_spend_usd", "publisher_revenue_usd")}
    FROM {full_join_facts_sql(FACT_KEYS, ["bid_spend_usd", "publisher_revenue_usd"])}
    GROUP BY ALL"""

_STAGE_TOTAL = """(
    SELECT coalesce(sum(publisher_revenue_usd), 0) FROM {0} WHERE report_day = days.report_day
)::DECIMAL(28,6) AS {0}_usd"""

REVENUE_WATERFALL = f"""
    WITH raw AS (FROM cpr_daily),
    registered AS (FROM raw JOIN {REGISTERED} USING (domain_name)),
    multiplied AS (
        FROM raw JOIN {REGISTRY_ROWS} USING (domain_name) LEFT JOIN {DEVICE_NAMES} USING (device_type_id)),
    matched AS (
        FROM multiplied SEMI JOIN (FROM bid_daily LEFT JOIN {DEVICE_NAMES} USING (device_type_id))
        USING ({GROUP_KEYS})),
    reported AS (
        SELECT report_day, publisher_revenue_usd FROM matched JOIN {IDENTITIES} USING (domain_name))
    SELECT report_day, {format_columns(_STAGE_TOTAL, ["raw", "registered", "multiplied", "matched", "reported"])}
    FROM (SELECT DISTINCT report_day FROM raw WHERE report_day IS NOT NULL) days"""

SPEND_RECONCILIATION = f"""
    SELECT publisher_account_id, report_day, if(bid_rows > 0, bid, NULL) AS bid_spend_usd,
        if(cpr_rows > 0, delivered, NULL) AS demand_partner_spend_usd,
        (bid - delivered)::DECIMAL(28,6) AS difference_usd,
        CASE WHEN cpr_rows = 0 THEN 'bid_only' WHEN bid_rows = 0 THEN 'cpr_only'
            WHEN abs(bid - delivered) <= 0.05 * greatest(abs(bid), abs(delivered)) THEN 'agree'
            ELSE 'differ' END AS status
    FROM (
        SELECT *, coalesce(bid_spend_usd, 0) AS bid, coalesce(demand_partner_spend_usd, 0) AS delivered
        FROM {full_join_facts_sql("publisher_account_id, report_day", ["bid_spend_usd", "demand_partner_spend_usd"])})"""

LATE_ARRIVAL_PROFILE = f"""
    WITH arrivals AS (
        SELECT 'bid_daily' AS fact, report_day, arrived_at, bid_spend_usd AS spend_usd FROM bid_daily
        UNION ALL SELECT 'cpr_daily', report_day, arrived_at, demand_partner_spend_usd FROM cpr_daily),
    counts AS (
        SELECT fact, report_day, if(overdue < 0, 0, 1 + overdue // 86400000000) AS days_late,
            count(*) AS row_count, {sums_or_zero_sql("spend_usd")}
        FROM (SELECT *, epoch_us(arrived_at) - epoch_us(report_day + INTERVAL 30 HOUR) AS overdue FROM arrivals)
        WHERE report_day IS NOT NULL
        GROUP BY ALL)
    SELECT *, sum(row_count) OVER (same_day ORDER BY days_late) / sum(row_count) OVER same_day AS completeness
    FROM counts
    WINDOW same_day AS (PARTITION BY fact, report_day)"""

REDELIVERY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{fact}' AS fact, report_day, count(*) FILTER (sign > 0) AS row_count, sum(sign)::BIGINT AS repeated_rows,
        coalesce(sum({spend_column}) FILTER (sign > 0), 0)::DECIMAL(28,6) AS spend_usd,
        coalesce(sum({spend_column}::DECIMAL(28,6) * sign), 0)::DECIMAL(28,6) AS repeated_usd
    FROM (SELECT * EXCLUDE (arrived_at), 1 AS sign FROM {fact}
        UNION ALL SELECT DISTINCT * EXCLUDE (arrived_at), -1 FROM {fact})
    GROUP BY report_day"""
    for fact, spend_column in (
        ("bid_daily", "bid_spend_usd"),
        ("cpr_daily", "demand_partner_spend_usd"),
    )
)

PUBLISHER_DELIVERY_GAPS = f"""
    WITH gaps AS (
        SELECT *, dense_rank() OVER (PARTITION BY publisher_account_id, domain_name ORDER BY report_day) AS nth
        FROM bid_daily ANTI JOIN cpr_daily USING (publisher_account_id, domain_name, report_day)
        WHERE publisher_account_id IS NOT NULL AND domain_name IS NOT NULL AND report_day IS NOT NULL)
    SELECT publisher_account_id, domain_name, min(report_day) AS first_day, max(report_day) AS last_day,
        last_day - first_day + 1 AS gap_days, {sums_or_zero_sql("bid_spend_usd")}
    FROM gaps
    GROUP BY publisher_account_id, domain_name, report_day - nth::INT"""
