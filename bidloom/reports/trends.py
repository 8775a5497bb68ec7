"""Domain-level time series reports.

Each report first aggregates the fact table by domain and day or week. A domain's window partition therefore has
at most one row per calendar day, regardless of skew in the fact table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.aggregates import as_money, total_or_zero, totals, totals_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import kpi_measures, kpis, safe_divide
from bidloom.functions.times import week_start

DOMAIN_DAY_KEYS = ("domain_name", "report_day")


def compute_rolling_kpis(bids: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute spend and bid KPIs over the trailing ``window_days`` calendar days, for each day a domain has bids."""
    kpi_names = ["viewability", "exchange_win_rate", "bid_cpm"]
    measures = ["bid_spend_usd", *kpi_measures(*kpi_names)]
    daily = (
        bids.where(not_null(*DOMAIN_DAY_KEYS))
        .groupBy(*DOMAIN_DAY_KEYS)
        .agg(*totals(*measures))
    )
    window = (
        Window.partitionBy("domain_name")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    rolling_sums = {measure: F.sum(measure).over(window) for measure in measures}
    return (
        daily.withColumn("day_number", F.unix_date("report_day"))
        .withColumns({"active_days": F.count("*").over(window), **rolling_sums})
        .select(
            *DOMAIN_DAY_KEYS,
            "active_days",
            as_money(F.col("bid_spend_usd")),
            *kpis(*kpi_names),
        )
    )


def compute_weekly_spend_changes(cpr: DataFrame) -> DataFrame:
    """Decompose each domain's week-over-week spend change into multiplicative volume and price factors.

    The first week in the data is excluded because it has no previous week to compare against.
    """
    valid_cpr = cpr.where(not_null(*DOMAIN_DAY_KEYS)).withColumn(
        "week", week_start("report_day")
    )
    weekly = valid_cpr.groupBy("domain_name", "week").agg(
        *totals("demand_partner_spend_usd", "market_impressions")
    )
    week_range = valid_cpr.select(
        F.struct(F.min("week").alias("first"), F.max("week").alias("last"))
    ).scalar()
    # Emit each week's totals twice: for that week and as the baseline for the next, which may have no rows.
    exploded = weekly.withColumn(
        "week_start", F.explode(F.array("week", F.date_add("week", 7)))
    )
    week_pairs = (
        exploded.withColumn("span", week_range)
        .where("week_start > span.first AND week_start <= span.last")
        .groupBy("domain_name", "week_start")
        .agg(
            total_or_zero(
                "spend_usd", "if(week = week_start, demand_partner_spend_usd, 0)"
            ),
            total_or_zero(
                "previous_spend_usd",
                "if(week < week_start, demand_partner_spend_usd, 0)",
            ),
            total_or_zero("shown", "if(week = week_start, market_impressions, 0)"),
            total_or_zero(
                "shown_before", "if(week < week_start, market_impressions, 0)"
            ),
        )
    )
    is_comparable = F.expr("shown > 0 AND shown_before > 0 AND previous_spend_usd > 0")
    unit_prices = safe_divide("spend_usd", "shown"), safe_divide(
        "previous_spend_usd", "shown_before"
    )
    change_cols = {
        "change_usd": as_money(F.col("spend_usd") - F.col("previous_spend_usd")),
        "volume_factor": F.when(is_comparable, safe_divide("shown", "shown_before")),
        "price_factor": F.when(is_comparable, safe_divide(*unit_prices)),
    }
    return week_pairs.withColumns(change_cols).drop("shown", "shown_before")


def detect_spend_anomalies(
    bids: DataFrame, min_days: int = 14, mad_threshold: int = 5
) -> DataFrame:
    """Return days when a domain's spend is over ``mad_threshold`` median absolute deviations (MAD) from its median.

    Intermediate medians are doubled to avoid division, which keeps the decimal comparison exact.
    """
    daily = (
        bids.where(not_null(*DOMAIN_DAY_KEYS))
        .groupBy(*DOMAIN_DAY_KEYS)
        .agg(*totals_or_zero("bid_spend_usd"))
    )
    with_day_count = daily.withColumn(
        "days", F.count("*").over(Window.partitionBy("domain_name"))
    )
    with_median = _with_doubled_median(
        with_day_count.where(F.col("days") >= min_days), "bid_spend_usd", "median_x2"
    )
    deviation_x2 = F.col("bid_spend_usd") * 2 - F.col("median_x2")
    with_mad = _with_doubled_median(
        with_median.withColumn("gap_x2", F.abs(deviation_x2)), "gap_x2", "deviation_x4"
    )
    mad_x4 = F.col("deviation_x4")
    return with_mad.where(
        (mad_x4 > 0) & (F.col("gap_x2") * 2 > mad_x4 * mad_threshold)
    ).select(
        *daily.columns,
        safe_divide("median_x2", F.lit(2)).alias("median_usd"),
        safe_divide(mad_x4, F.lit(4)).alias("deviation_usd"),
        F.when(deviation_x2 > 0, "spike").otherwise("drop").alias("direction"),
    )


def compute_retention_cohorts(cpr: DataFrame) -> DataFrame:
    """Compute weekly active domain counts and retention for cohorts defined by first delivery week."""
    delivery = cpr.where(not_null(*DOMAIN_DAY_KEYS) & (F.col("market_impressions") > 0))
    active_weeks = delivery.select(
        "domain_name", week_start("report_day").alias("week")
    ).distinct()
    weeks_since = F.expr("datediff(week, cohort_week) div 7").alias("weeks_since")
    # Every domain is active in its cohort's first week, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_domains").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("domain_name"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_domains"))
        .withColumn("retention", F.col("active_domains") / cohort_size)
    )


def _with_doubled_median(
    daily: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add twice each domain's median: the sum of the two middle values, or twice the middle value for odd counts."""
    window = Window.partitionBy("domain_name").orderBy(value_col)
    ranked = daily.withColumn(
        "from_middle", F.abs(F.row_number().over(window) * 2 - F.col("days") - 1)
    )
    weight = F.greatest(2 - F.col("from_middle"), F.lit(0)).cast("byte")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ranked.withColumn(
        output_col, F.sum(F.col(value_col) * weight).over(unbounded_window)
    )
