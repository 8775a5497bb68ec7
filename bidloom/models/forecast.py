"""Revenue forecasts for publisher accounts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import or_zero, total_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import safe_divide


def forecast_revenue(
    cpr: DataFrame, first_day: date, horizon: int = 7, lookback: int = 28
) -> DataFrame:
    """Forecast each known account's revenue for ``horizon`` days from ``first_day``, alongside actual revenue.

    The forecast is the account's level times a day-of-week seasonal weight pooled across all accounts. The level is
    the median deseasonalized daily revenue over the lookback window, with inactive days counted as zero. The median
    minimizes absolute error and is robust to spikes and refunds. Only days before ``first_day`` are used for fitting.
    """
    account_key = "publisher_account_id"
    day = F.col("report_day")
    revenue = total_or_zero("actual_usd", "publisher_revenue_usd")
    daily = (
        cpr.where(not_null(account_key, "report_day"))
        .groupBy(account_key, "report_day")
        .agg(revenue)
    )
    history = daily.where(day < first_day)
    in_lookback = day >= first_day - timedelta(days=lookback)
    n_days, weekday_weights = _weekly_pattern(history.where(in_lookback))
    seasonal_weight = F.lit(weekday_weights)[F.weekday(day)]

    # Each account's array holds at most `lookback` values.
    deseasonalized = F.collect_list(
        F.when(in_lookback, safe_divide("actual_usd", seasonal_weight))
    )
    sorted_values = F.sort_array(
        F.concat(
            deseasonalized, F.array_repeat(F.lit(0.0), n_days - F.size(deseasonalized))
        )
    )
    median = (
        F.get(sorted_values, (n_days - 1) // 2) + F.get(sorted_values, n_days // 2)
    ) / 2
    levels = history.groupBy(account_key).agg(
        F.coalesce(median, F.lit(0.0)).alias("level")
    )

    last_day = first_day + timedelta(days=horizon - 1)
    return (
        levels.withColumn(
            "report_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .join(
            daily.where(day.between(first_day, last_day)),
            [account_key, "report_day"],
            "left",
        )
        .select(
            account_key,
            day,
            or_zero("actual_usd"),
            (F.col("level") * seasonal_weight).alias("forecast_usd"),
        )
    )


def _weekly_pattern(daily: DataFrame) -> tuple[int, list[float]]:
    """Return the number of days with data and each weekday's mean turnover (absolute revenue), starting on Monday.

    Weekdays without turnover are imputed with the mean of the others.
    """
    weekday_stats = (
        daily.groupBy(F.weekday("report_day").alias("weekday"))
        .agg(
            F.count_distinct("report_day").alias("days"),
            F.sum(F.abs("actual_usd")).alias("turnover"),
        )
        .collect()
    )
    means = {
        row.weekday: float(row.turnover) / row.days
        for row in weekday_stats
        if row.turnover
    }
    default_mean = sum(means.values()) / len(means) if means else 1.0
    return sum(row.days for row in weekday_stats), [
        means.get(weekday, default_mean) for weekday in range(7)
    ]
