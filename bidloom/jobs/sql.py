"""DuckDB SQL over the input tables that computes the expected result of each job scenario."""

from bidloom.plans.sql import (
    ATTRIBUTES,
    FACT_KEYS,
    RATIOS,
    REGISTERED,
    RUN_TIME,
    TIERS,
    full_join_facts_sql,
    candidates_sql,
    changes,
    format_columns,
    uuid5_sql,
    performance,
    ratios_sql,
    refresh_sql,
    sums_sql,
    tokens,
    refresh_with_action_sql,
    with_uids_sql,
)
from bidloom.tables import BID_DAILY, BID_MEASURES, CPR_MEASURES

_REPORT_DAY = "report_day = '2025-04-07'"
_LOAD_TOTALS = f"report_day, created_at, count(*) AS row_count, {sums_sql('impressions', 'publisher_revenue_usd')}"

REFRESH_DOMAIN_DIM = refresh_sql()
REFRESH_DOMAIN_DIM_NULL_SAFE = refresh_sql(comparison="IS DISTINCT FROM")
REFRESH_DOMAIN_DIM_RETRY = refresh_sql(run_time="2025-04-08 06:05:00")

DOMAIN_DIM_FIRST_LOAD = f"""
    SELECT *, TIMESTAMP '{RUN_TIME}' AS created_at, TIMESTAMP '{RUN_TIME}' AS last_modified_at,
        {uuid5_sql("domain_name")} AS uid
    FROM {candidates_sql()}"""

REFRESH_DOMAIN_DIM_STRICT = f"""
    WITH offered AS {with_uids_sql(candidates_sql())},
    held AS (SELECT *, row_number() OVER () AS row_id FROM domain_dim),
    blocking AS (
        SELECT row_id, held.domain_name, held.metacategory_id
        FROM held JOIN offered ON {changes()}
        GROUP BY ALL HAVING count(*) > 1)
    FROM (SELECT domain_name, metacategory_id, count(*) AS blocking_rows FROM blocking GROUP BY ALL)
    JOIN (SELECT domain_name, metacategory_id, count(*) AS candidates FROM offered GROUP BY ALL)
    USING (domain_name, metacategory_id)"""

DOMAIN_DIM_CONFLICTS = f"""
    WITH held AS (SELECT *, row_number() OVER () AS row_id FROM domain_dim)
    SELECT DISTINCT * EXCLUDE (row_id), TIMESTAMP '{RUN_TIME}' AS run_time
    FROM (SELECT DISTINCT row_id, offered.* FROM held JOIN {candidates_sql()} offered ON {changes()})
    QUALIFY count(*) OVER (PARTITION BY row_id) > 1"""


def _daily_run_sql(day: int) -> str:
    run_time = f"2025-04-{day:02} 06:00:00"
    return f"""
        edits_{day} AS (
            SELECT DISTINCT ON (domain_name) domain_name, metacategory, {TIERS}
            FROM domain_source_edits
            WHERE domain_name IS NOT NULL AND changed_at >= '{RUN_TIME}' AND arrived_at < '{run_time}'
            ORDER BY changed_at DESC, edit_id DESC),
        source_{day} AS (FROM domain_source ANTI JOIN edits_{day} USING (domain_name) UNION ALL FROM edits_{day}),
        after_{day} AS MATERIALIZED (
            {refresh_sql(run_time=run_time, source=f"source_{day}", stored=f"after_{day - 1}")})"""


DOMAIN_DIM_DAILY_RUNS = f"WITH after_7 AS (FROM domain_dim), {', '.join(map(_daily_run_sql, range(8, 15)))} FROM after_14"

_STORED = """(
    SELECT * REPLACE (created_at::TIMESTAMP AS created_at, last_modified_at::TIMESTAMP AS last_modified_at)
    FROM domain_dim)"""

PRUNE_RETIRED_CATEGORIES = f"""
    SELECT *, CASE
        WHEN domain_name IS NULL OR metacategory_id IS NULL THEN 'no_key'
        WHEN NOT EXISTS (FROM domain_source s WHERE s.domain_name = d.domain_name) THEN 'domain_gone'
        WHEN NOT EXISTS (
            FROM {tokens()} t WHERE t.domain_name = d.domain_name AND t.metacategory_id = d.metacategory_id
        ) THEN 'category_gone'
        ELSE 'kept' END AS outcome
    FROM {_STORED} d"""

COMPACT_DOMAIN_DIM = f"""
    SELECT * REPLACE (first(created_at) OVER by_age AS created_at, first(uid) OVER by_age AS uid),
        count(*) OVER same_key AS merged_rows
    FROM {_STORED}
    WHERE domain_name IS NOT NULL AND metacategory_id IS NOT NULL
    WINDOW same_key AS (PARTITION BY domain_name, metacategory_id), by_age AS (same_key ORDER BY created_at, uid)
    QUALIFY row_number() OVER (same_key ORDER BY last_modified_at DESC NULLS LAST, {ATTRIBUTES}) = 1"""

ASSIGN_DOMAIN_UIDS = f"""
    SELECT domain_name, count(DISTINCT d.uid) AS stored_uids,
        first(d.uid ORDER BY created_at, d.uid) FILTER (d.uid IS NOT NULL) AS kept_uid,
        coalesce(kept_uid, {uuid5_sql("domain_name")}) AS uid
    FROM (SELECT domain_name FROM domain_dim UNION SELECT domain_name FROM domain_source)
    LEFT JOIN domain_dim d USING (domain_name)
    WHERE domain_name IS NOT NULL
    GROUP BY domain_name"""

DOMAIN_TAXONOMY_HISTORY = f"""
    WITH states AS (
        SELECT DISTINCT ON (domain_name, changed_at) *, [{TIERS}] AS path
        FROM domain_source_edits WHERE domain_name IS NOT NULL ORDER BY edit_id DESC),
    openings AS (
        FROM states QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY domain_name ORDER BY changed_at))
    SELECT domain_name, row_number() OVER timeline AS version, {TIERS}, changed_at::TIMESTAMP AS valid_from,
        lead(changed_at::TIMESTAMP) OVER timeline AS valid_to
    FROM openings
    WINDOW timeline AS (PARTITION BY domain_name ORDER BY changed_at)"""

LOAD_DOMAIN_PERFORMANCE = performance(_REPORT_DAY)
DOMAIN_PERFORMANCE_CORRECTED = performance(
    _REPORT_DAY, registry=REGISTERED, equality="IS NOT DISTINCT FROM"
)
BACKFILL_DAYS = performance("report_day BETWEEN '2025-03-17' AND '2025-04-13'")

DOMAIN_PERFORMANCE_APPEND_RETRY = f"""
    SELECT {_LOAD_TOTALS}
    FROM ({performance("report_day = '2025-04-06'", "2025-04-07 06:00:00")}
        UNION ALL {performance(_REPORT_DAY, "2025-04-08 06:05:00")}
        UNION ALL {performance(_REPORT_DAY, "2025-04-09 06:00:00")})
    GROUP BY ALL"""

REPLACE_DAYS = f"""
    {performance(f"report_day IN ('2025-04-05', '2025-04-06') AND arrived_at < '{RUN_TIME}'")}
    UNION ALL {performance(_REPORT_DAY, "2025-04-21 06:00:00")}"""

RESTATE_LATE_DAYS = f"""
    WITH runs AS (
        SELECT report_day,
            if(max(arrived_at) >= '2025-04-10 06:00:00', '2025-04-30 06:00', '2025-04-10 06:00')::TIMESTAMP
                AS created_at
        FROM (FROM cpr_daily UNION ALL BY NAME FROM bid_daily)
        GROUP BY report_day)
    SELECT {_LOAD_TOTALS}
    FROM (SELECT * EXCLUDE (created_at) FROM ({performance("true")})) JOIN runs USING (report_day)
    GROUP BY ALL"""

RUN_JOBS_ENTRY_POINT = f"""
    SELECT 'refresh_domain_dim' AS job, (SELECT count(*) FROM domain_dim) AS rows_before,
        count(*) FILTER (merge_action = 'inserted') AS rows_inserted,
        count(*) FILTER (merge_action = 'updated') AS rows_updated, count(*) AS rows_after
    FROM {refresh_with_action_sql()}
    UNION ALL
    SELECT 'load_domain_performance', 0, count(*), 0, count(*) FROM ({LOAD_DOMAIN_PERFORMANCE})"""

DOMAIN_PERFORMANCE_ADDITIVE = f"""
    SELECT * EXCLUDE (cpr_rows, bid_rows), {ratios_sql(*RATIOS)}
    FROM {full_join_facts_sql(FACT_KEYS, CPR_MEASURES + BID_MEASURES)}
    WHERE domain_name IN {REGISTERED}"""

_FORMATS = {
    "string": "(?s).*",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "bigint": "-?[0-9]+",
    "decimal(18,6)": "-?[0-9]{1,12}([.][0-9]{1,6})?",
}
_CELLS = [
    (f.name, f"cells[{n}]", f.dataType.simpleString())
    for n, f in enumerate(BID_DAILY.fields[:17], 1)
]
_FITS = " AND ".join(
    f"({cell} = '' OR regexp_full_match({cell}, '{_FORMATS[dtype]}') AND try_cast({cell} AS {dtype}) IS NOT NULL)"
    for _, cell, dtype in _CELLS
)
_VALUES = ", ".join(
    f"if(status = 'ok', try_cast(nullif({cell}, '') AS {dtype}), NULL) AS {name}"
    for name, cell, dtype in _CELLS
)

INGEST_BID_EXPORT = f"""
    SELECT line_id, status, {_VALUES}
    FROM (
        SELECT *, CASE
            WHEN raw_line = '' THEN 'blank'
            WHEN starts_with(raw_line, 'domain_name,report_day,') THEN 'header'
            WHEN len(cells) <> 17 THEN 'bad_field_count'
            WHEN {_FITS} AND cells[2] NOT LIKE '0000%' THEN 'ok'
            ELSE 'bad_value' END AS status
        FROM (SELECT *, string_split(raw_line, ',') AS cells FROM bid_export_lines))"""

QUARANTINE_BID_ROWS = f"""
    SELECT * REPLACE (arrived_at::TIMESTAMP AS arrived_at), concat_ws(',',
        if(coalesce(domain_name, '') = '' OR report_day IS NULL OR publisher_account_id IS NULL,
            'missing_key', NULL),
        if({format_columns("{0} < 0", BID_MEASURES[:8], " OR ")}, 'negative_count', NULL),
        if(fills > non_zero_bids, 'fills_over_bids', NULL),
        if(impressions > fills, 'impressions_over_fills', NULL),
        if(viewables > viewability_measures, 'viewables_over_measures', NULL),
        if(video_completes > video_starts, 'completes_over_starts', NULL)) AS reasons
    FROM bid_daily
    WHERE reasons <> ''"""

_NEW_DOMAINS = """(
    SELECT DISTINCT domain_name, 0 AS id, NULL AS app_name
    FROM domain_source ANTI JOIN domain_registry USING (domain_name) WHERE domain_name IS NOT NULL)"""

# Onboarding assigns arbitrary ids, so they are excluded from the expected result.
ONBOARDED_DOMAIN_TOTALS = f"""
    WITH added AS MATERIALIZED {_NEW_DOMAINS},
    reported AS (WITH domain_registry AS (FROM added) {performance("report_day IS NOT NULL")})
    SELECT domain_name, count(report_day) AS row_count, {sums_sql("publisher_revenue_usd")}
    FROM added LEFT JOIN reported USING (domain_name)
    GROUP BY domain_name"""
