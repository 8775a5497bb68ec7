"""Safe division and the nine performance KPIs built on it."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Kpi(NamedTuple):
    """A ratio of two summed measures."""

    numerator: str
    denominator: str
    percent: bool = False


# Business definitions, in the reporting table's column order.
KPIS = {
    "click_through_rate": Kpi("clicks", "impressions_with_click_macro"),
    "revenue_per_impression": Kpi("publisher_revenue_usd", "market_impressions"),
    "cost_per_impression": Kpi("demand_partner_spend_usd", "market_impressions"),
    "vtr": Kpi("video_completes", "video_starts", percent=True),
    "viewability": Kpi("viewables", "viewability_measures", percent=True),
    "exchange_win_rate": Kpi("fills", "non_zero_bids"),
    "publisher_win_rate": Kpi("impressions", "fills"),
    # Bids are already quoted per thousand impressions, so their mean needs no scaling.
    "bid_cpm": Kpi("non_zero_bids_value_usd", "non_zero_bids"),
    "bid_guidance": Kpi("bid_spend_usd", "market_impressions"),
}


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is zero.

    Both operands are cast to double first, because decimal division may keep as few as six decimal places.
    """
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def kpi(name: str) -> Column:
    """Compute the named KPI from pre-aggregated columns, with the same semantics as :func:`safe_divide`."""
    numerator, denominator, percent = KPIS[name]
    return F.expr(
        f"try_divide(double({numerator}), double({denominator})){' * 100' if percent else ''} AS {name}"
    )


def kpis(*names: str) -> list[Column]:
    """Return one column per KPI, aliased to its name."""
    return [kpi(name) for name in names]


def kpi_measures(*names: str) -> list[str]:
    """Return the distinct measures that must be summed to compute the given KPIs."""
    return list(dict.fromkeys(measure for name in names for measure in KPIS[name][:2]))


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
