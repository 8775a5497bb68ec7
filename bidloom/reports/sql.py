"""DuckDB reference queries over the input tables that define the expected output of each exact report."""

from bidloom.plans.sql import (
    FACT_KEYS,
    RATIOS,
    REGISTERED,
    TIERS,
    full_join_facts_sql,
    format_columns,
    ratio_sql,
    ratios_sql,
    rollup,
    sums_sql,
    sums_or_zero_sql,
    tokens,
)
from bidloom.tables import BID_MEASURES, CPR_MEASURES

_DATED = "domain_name IS NOT NULL AND report_day IS NOT NULL"
_MEMBERSHIPS = f"""(
    SELECT domain_name, uid, min(metacategory_name) AS metacategory_name
    FROM {tokens()} JOIN metacategory_dim ON uid::VARCHAR = metacategory_id
    WHERE domain_name IS NOT NULL
    GROUP BY ALL)"""

DOMAIN_DAILY_KPIS = f"""
    SELECT domain_name, report_day, impressions, market_impressions, bid_spend_usd, publisher_revenue_usd,
        {ratios_sql(*RATIOS)}
    FROM {full_join_facts_sql("domain_name, report_day", CPR_MEASURES + BID_MEASURES)}
    WHERE domain_name IN {REGISTERED}"""

DOMAIN_DEVICE_WIN_RATES = f"""
    SELECT domain_name, report_day, device_type, {ratios_sql("exchange_win_rate", "publisher_win_rate", "bid_cpm")}
    FROM {rollup("bid_daily", "domain_name, report_day, device_type", BID_MEASURES, REGISTERED)}"""

APP_PERFORMANCE = f"""
    SELECT app_name, channel, domains, market_impressions, publisher_revenue_usd,
        {ratios_sql("click_through_rate", "revenue_per_impression")}
    FROM (
        SELECT app_name, channel, count(DISTINCT domain_name) AS domains, {sums_sql(*CPR_MEASURES)}
        FROM cpr_daily JOIN (SELECT DISTINCT domain_name, app_name FROM domain_registry) USING (domain_name)
        WHERE app_name IS NOT NULL
        GROUP BY ALL)"""

SPEND_CONCENTRATION = f"""
    WITH spenders AS (
        SELECT domain_name, {sums_sql("bid_spend_usd")} FROM bid_daily WHERE domain_name IS NOT NULL GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER ranking AS spend_rank, sum(bid_spend_usd) OVER ranking AS so_far,
            sum(bid_spend_usd) OVER () AS in_all
        FROM spenders WHERE bid_spend_usd > 0
        WINDOW ranking AS (ORDER BY bid_spend_usd DESC, domain_name))
    SELECT domain_name, bid_spend_usd, spend_rank, {ratio_sql("so_far", "in_all")} AS cumulative_share,
        CASE WHEN so_far - bid_spend_usd < 0.8 * in_all THEN 'head'
            WHEN so_far - bid_spend_usd < 0.95 * in_all THEN 'middle' ELSE 'tail' END AS band
    FROM ranked"""

DOMAIN_PEER_BENCHMARK = f"""
    WITH measured AS (
        SELECT domain_name, iab2_tier_1_name, {ratios_sql("viewability")}
        FROM (SELECT domain_name, {sums_or_zero_sql(*BID_MEASURES)} FROM bid_daily GROUP BY ALL)
        JOIN (SELECT domain_name, min(iab2_tier_1_name) AS iab2_tier_1_name FROM domain_source GROUP BY ALL)
        USING (domain_name)
        WHERE viewability_measures >= 1000 AND iab2_tier_1_name IS NOT NULL)
    SELECT *, count(*) OVER tier AS peers, median(viewability) OVER tier AS peer_median,
        (rank() OVER (tier ORDER BY viewability) - 1) / peers AS share_below
    FROM measured
    WINDOW tier AS (PARTITION BY iab2_tier_1_name)"""

ROLLING_DOMAIN_KPIS = f"""
    SELECT domain_name, report_day, active_days, bid_spend_usd,
        {ratios_sql("viewability", "exchange_win_rate", "bid_cpm")}
    FROM (
        SELECT domain_name, d.report_day, count(DISTINCT b.report_day) AS active_days, {sums_sql(*BID_MEASURES)}
        FROM (SELECT DISTINCT domain_name, report_day FROM bid_daily) d JOIN bid_daily b USING (domain_name)
        WHERE b.report_day BETWEEN d.report_day - 6 AND d.report_day
        GROUP BY ALL)"""

WEEK_OVER_WEEK_SPEND = f"""
    WITH weekly AS (
        SELECT domain_name, date_trunc('week', report_day)::DATE AS week_start,
            sum(demand_partner_spend_usd)::DECIMAL(28,6) AS spend, sum(market_impressions) AS shown
        FROM cpr_daily WHERE {_DATED} GROUP BY ALL),
    paired AS (
        SELECT domain_name, week_start, coalesce(own.spend, 0) AS spend_usd,
            coalesce(earlier.spend, 0) AS previous_spend_usd, own.shown, earlier.shown AS shown_before,
            own.shown > 0 AND earlier.shown > 0 AND earlier.spend > 0 AS comparable
        FROM weekly own FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly) earlier
        USING (domain_name, week_start))
    SELECT domain_name, week_start, spend_usd, previous_spend_usd,
        (spend_usd - previous_spend_usd)::DECIMAL(28,6) AS change_usd,
        if(comparable, shown / shown_before, NULL) AS volume_factor,
        if(comparable, (spend_usd / shown) / (previous_spend_usd / shown_before), NULL) AS price_factor
    FROM paired
    WHERE week_start > (SELECT min(week_start) FROM weekly) AND week_start <= (SELECT max(week_start) FROM weekly)"""

# Increase the decimal scale by two to keep both medians exact.
DOMAIN_SPEND_ANOMALIES = f"""
    WITH daily AS (
        SELECT domain_name, report_day, {sums_or_zero_sql("bid_spend_usd")} FROM bid_daily WHERE {_DATED} GROUP BY ALL),
    centred AS (
        SELECT *, median(bid_spend_usd::DECIMAL(30,8)) OVER (PARTITION BY domain_name) AS middle
        FROM daily QUALIFY count(*) OVER (PARTITION BY domain_name) >= 14),
    spread AS (
        SELECT *, median(abs(bid_spend_usd - middle)) OVER (PARTITION BY domain_name) AS deviation FROM centred)
    SELECT domain_name, report_day, bid_spend_usd, middle::DOUBLE AS median_usd,
        deviation::DOUBLE AS deviation_usd, if(bid_spend_usd > middle, 'spike', 'drop') AS direction
    FROM spread
    WHERE deviation > 0 AND abs(bid_spend_usd - middle) > 5 * deviation"""

DOMAIN_RETENTION_COHORTS = f"""
    WITH active AS (
        SELECT DISTINCT domain_name, date_trunc('week', report_day)::DATE AS week
        FROM cpr_daily WHERE {_DATED} AND market_impressions > 0),
    cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_week) AS members
        FROM (SELECT domain_name, min(week) AS cohort_week FROM active GROUP BY ALL))
    SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, count(*) AS active_domains,
        count(*) / any_value(members) AS retention
    FROM active JOIN cohorts USING (domain_name)
    GROUP BY ALL"""

DOMAIN_CATEGORY_BRIDGE = f"""
    SELECT domain_name, uid AS metacategory_uid, metacategory_name,
        1 / count(*) OVER (PARTITION BY domain_name) AS weight
    FROM {_MEMBERSHIPS}"""

CATEGORY_PERFORMANCE = f"""
    WITH listed AS (
        SELECT *, count(*) OVER (PARTITION BY domain_name) AS categories
        FROM (SELECT domain_name, metacategory_id FROM domain_dim WHERE metacategory_id IS NOT NULL
            UNION SELECT domain_name, metacategory_id FROM {tokens()}))
    SELECT metacategory_id, report_day, domains, publisher_revenue_usd, attributed_revenue_usd,
        {ratios_sql("click_through_rate")}
    FROM (
        SELECT metacategory_id, report_day, count(DISTINCT domain_name) AS domains, {sums_or_zero_sql(*CPR_MEASURES)},
            sum(coalesce(publisher_revenue_usd, 0) / coalesce(categories, 1)) AS attributed_revenue_usd
        FROM cpr_daily LEFT JOIN listed USING (domain_name)
        GROUP BY ALL)"""

CATEGORY_AFFINITY = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY uid) AS reach FROM {_MEMBERSHIPS})
    SELECT a.uid AS uid_a, b.uid AS uid_b, count(*) AS shared_domains, count(*) / a.reach AS confidence,
        confidence * (SELECT count(DISTINCT domain_name) FROM members) / b.reach AS lift
    FROM members a JOIN members b USING (domain_name)
    WHERE a.uid <> b.uid
    GROUP BY a.uid, b.uid, a.reach, b.reach
    HAVING count(*) >= 3"""

TAXONOMY_ROLLUP = f"""
    SELECT tier_level, {TIERS}, domains, impressions, bid_spend_usd, {ratios_sql("viewability", "bid_cpm")}
    FROM (
        SELECT (4 - bit_count(grouping({TIERS})))::INT AS tier_level, {TIERS},
            count(DISTINCT domain_name) AS domains, {sums_or_zero_sql(*BID_MEASURES)}
        FROM bid_daily
        LEFT JOIN (SELECT DISTINCT ON (domain_name) * FROM domain_source ORDER BY {TIERS}) USING (domain_name)
        GROUP BY ROLLUP ({TIERS})
        HAVING count(*) > 0)"""

_LAST_TIER = """
    SELECT last(iab2_tier_1_name ORDER BY changed_at, edit_id)
    FROM domain_source_edits e WHERE e.domain_name = b.domain_name"""

TAXONOMY_SPEND_AS_OF = f"""
    SELECT report_day, tier_then, tier_now, {sums_or_zero_sql("impressions", "bid_spend_usd")}
    FROM (
        SELECT *, ({_LAST_TIER} AND changed_at::TIMESTAMP <= report_day::TIMESTAMP) AS tier_then,
            ({_LAST_TIER}) AS tier_now
        FROM bid_daily b WHERE report_day IS NOT NULL)
    GROUP BY ALL"""

PUBLISHER_MONTHLY_STATEMENT = f"""
    SELECT *, round(earned_usd + refunded_usd, 2)::DECIMAL(28,2) AS payable_usd,
        (demand_partner_spend_usd - earned_usd - refunded_usd)::DECIMAL(28,6) AS margin_usd,
        {ratio_sql("margin_usd", "demand_partner_spend_usd")} AS take_rate
    FROM (
        SELECT publisher_account_id, date_trunc('month', report_day)::DATE AS month_start,
            {sums_or_zero_sql("market_impressions", "demand_partner_spend_usd")},
            sum(greatest(publisher_revenue_usd, 0))::DECIMAL(28,6) AS earned_usd,
            sum(least(publisher_revenue_usd, 0))::DECIMAL(28,6) AS refunded_usd
        FROM cpr_daily
        WHERE publisher_account_id IS NOT NULL AND report_day IS NOT NULL
        GROUP BY ALL)"""

REQUEST_FUNNEL = f"""
    SELECT publisher_account_id, channel, all_requests, market_requests, exchange_fills, market_impressions,
        {ratio_sql("market_requests", "all_requests")} AS auction_rate,
        {ratio_sql("exchange_fills", "market_requests")} AS fill_rate,
        {ratio_sql("market_impressions", "exchange_fills")} AS render_rate,
        {ratio_sql("private_market_impressions", "market_impressions")} AS private_share
    FROM (SELECT publisher_account_id, channel, {sums_sql(*CPR_MEASURES)} FROM cpr_daily GROUP BY ALL)"""

SUPPLY_PATH_COMPARISON = f"""
    WITH sides AS (
        SELECT domain_name, is_direct, sum(market_impressions)::BIGINT AS shown,
            count(DISTINCT publisher_account_id) AS sellers,
            {ratio_sql("coalesce(sum(demand_partner_spend_usd), 0)", "shown")} AS cost
        FROM cpr_daily GROUP BY domain_name, is_direct HAVING shown > 0)
    SELECT domain_name, direct.shown AS direct_impressions, resold.shown AS resold_impressions,
        resold.sellers AS resellers, direct.cost AS direct_cost, resold.cost AS resold_cost,
        {ratio_sql("resold.cost", "direct.cost")} AS cost_ratio
    FROM sides direct JOIN sides resold USING (domain_name)
    WHERE direct.is_direct AND NOT resold.is_direct"""

VIDEO_PLACEMENT_PERFORMANCE = f"""
    WITH played AS (SELECT {FACT_KEYS}, {sums_or_zero_sql("video_starts", "video_completes")} FROM bid_daily GROUP BY ALL),
    slices AS (
        SELECT *, market_impressions / sum(market_impressions) OVER (PARTITION BY {FACT_KEYS}) AS share
        FROM cpr_daily WHERE market_impressions > 0)
    SELECT *, {ratios_sql("vtr")}
    FROM (
        SELECT played.report_day, video_placement, sum(video_starts * coalesce(share, 1)) AS video_starts,
            sum(video_completes * coalesce(share, 1)) AS video_completes
        FROM played LEFT JOIN slices
        ON {format_columns("played.{0} IS NOT DISTINCT FROM slices.{0}", FACT_KEYS.split(", "), " AND ")}
        WHERE video_starts > 0
        GROUP BY ALL)"""

_AXES = "channel, media_subtype, country, device_type_id"

BID_KPI_CUBE = f"""
    SELECT rolled_up, {_AXES}, domains, impressions, bid_spend_usd,
        {ratios_sql("vtr", "viewability", "exchange_win_rate", "publisher_win_rate", "bid_cpm")}
    FROM (
        SELECT grouping({_AXES})::INT AS rolled_up, {_AXES}, count(DISTINCT domain_name) AS domains,
            {sums_sql(*BID_MEASURES)}
        FROM bid_daily GROUP BY CUBE ({_AXES}) HAVING count(*) > 0)"""

TOP_DOMAINS_PER_MARKET = f"""
    SELECT country, channel,
        row_number() OVER (market ORDER BY publisher_revenue_usd DESC, domain_name)::INT AS revenue_rank,
        domain_name, publisher_revenue_usd,
        {ratio_sql("publisher_revenue_usd", "sum(publisher_revenue_usd) OVER market")} AS market_share
    FROM (
        SELECT country, channel, domain_name, {sums_or_zero_sql("publisher_revenue_usd")}
        FROM cpr_daily WHERE domain_name IN {REGISTERED} GROUP BY ALL)
    WINDOW market AS (PARTITION BY country, channel)
    QUALIFY revenue_rank <= 10"""

_SCOPE = """{{
    basis: '{0}',
    market_impressions: sum(coalesce(market_impressions, 0)) OVER in_{0}::BIGINT,
    bid_spend_usd: sum(coalesce(bid_spend_usd, 0)) OVER in_{0}
}}"""

BID_GUIDANCE_TABLE = f"""
    WITH scoped AS (
        SELECT domain_name, country, media_subtype, [{format_columns(_SCOPE, ["domain", "market", "media", "all"])}] AS scopes
        FROM {full_join_facts_sql("domain_name, country, media_subtype", ["market_impressions", "bid_spend_usd"])}
        WHERE domain_name IS NOT NULL AND country IS NOT NULL AND media_subtype IS NOT NULL
        WINDOW in_domain AS (PARTITION BY domain_name, country, media_subtype),
            in_market AS (PARTITION BY country, media_subtype),
            in_media AS (PARTITION BY media_subtype), in_all AS ())
    SELECT domain_name, country, media_subtype, basis, market_impressions, {ratios_sql("bid_guidance")}
    FROM (
        SELECT *, unnest([s FOR s IN scopes IF s.market_impressions >= 10000 OR s.basis = 'all'][1])
        FROM scoped)"""

APPROX_HEAVY_DOMAINS = f"""
    SELECT report_day, domain_name, sum(all_requests)::BIGINT AS estimated_requests,
        sum(sum(all_requests)) OVER (PARTITION BY report_day)::BIGINT AS day_requests
    FROM cpr_daily WHERE {_DATED} AND all_requests > 0
    GROUP BY report_day, domain_name
    QUALIFY estimated_requests >= 0.01 * day_requests"""

SIMILAR_PUBLISHERS = """
    WITH portfolios AS (
        SELECT publisher_account_id AS account, domain_name, count(*) OVER (PARTITION BY account) AS size
        FROM bid_daily WHERE domain_name IS NOT NULL GROUP BY account, domain_name)
    SELECT a.account AS publisher_a, b.account AS publisher_b, count(*) AS shared_domains,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM portfolios a JOIN portfolios b USING (domain_name)
    WHERE a.account < b.account
    GROUP BY a.account, b.account, a.size, b.size
    HAVING shared_domains >= 3 AND similarity >= 0.5"""

DOMAIN_IDENTITY_GROUPS = f"""
    WITH RECURSIVE reached AS (
        SELECT domain_name, domain_name AS other FROM {REGISTERED}
        UNION
        SELECT reached.domain_name, far.domain_name
        FROM reached JOIN domain_registry near ON near.domain_name = other JOIN domain_registry far USING (id)),
    revenue AS (SELECT domain_name, {sums_sql("publisher_revenue_usd")} FROM cpr_daily GROUP BY ALL)
    SELECT domain_name, property_name, count(*) OVER property AS property_domains,
        coalesce(sum(publisher_revenue_usd) OVER property, 0)::DECIMAL(28,6) AS property_revenue_usd
    FROM (SELECT domain_name, min(other) AS property_name FROM reached GROUP BY ALL)
    LEFT JOIN revenue USING (domain_name)
    WINDOW property AS (PARTITION BY property_name)"""

_RANK_ITERATIONS = ", ".join(
    f"""scores_{iteration} AS (
        SELECT dst AS src, 0.15 / (SELECT count(*) FROM scores_0) + 0.85 * sum(score * share) AS score
        FROM arcs JOIN scores_{iteration - 1} USING (src) GROUP BY dst)"""
    for iteration in range(1, 11)
)

SUPPLY_GRAPH_RANK = f"""
    WITH edges AS (
        SELECT ['domain', domain_name] AS src, ['publisher', publisher_account_id::VARCHAR] AS dst,
            sum(bid_spend_usd) AS weight
        FROM bid_daily WHERE domain_name IS NOT NULL AND publisher_account_id IS NOT NULL
        GROUP BY ALL HAVING weight > 0),
    arcs AS MATERIALIZED (
        SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share
        FROM (FROM edges UNION ALL SELECT dst, src, weight FROM edges)),
    scores_0 AS MATERIALIZED (SELECT src, 1 / count(*) OVER () AS score FROM arcs GROUP BY src),
    {_RANK_ITERATIONS}
    SELECT src[1] AS node_type, src[2] AS node, score FROM scores_10"""
