"""Test the accuracy of sketch-based reports against exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from bidloom.reports.queries import approx_bid_price_quantiles, approx_domain_reach
from tests.support import run_duckdb_query, collect_records


@pytest.fixture(params=["large", "odd", "empty"])
def location(request, locations):
    return locations[request.param]


def test_reach_is_within_five_percent(spark, location):
    daily_domains = run_duckdb_query(
        location,
        """SELECT country, report_day, list(DISTINCT domain_name) AS names FROM bid_daily
        WHERE domain_name IS NOT NULL AND report_day IS NOT NULL AND impressions > 0 GROUP BY ALL""",
    )
    names_by_key = {
        (row["country"], row["report_day"]): row["names"]
        for row in daily_domains.to_pylist()
    }
    estimates = collect_records(approx_domain_reach(spark, location))
    assert len(estimates) == len(names_by_key)
    for row in estimates:
        for column, window_days in (("daily_domains", 1), ("weekly_domains", 7)):
            window_keys = [
                (row["country"], row["report_day"] - timedelta(offset))
                for offset in range(window_days)
            ]
            exact_count = len(
                {name for key in window_keys for name in names_by_key.get(key, [])}
            )
            assert row[column] == pytest.approx(exact_count, rel=0.05)


def test_price_quantile_rank_error_is_within_half_a_percent(spark, location):
    groups = run_duckdb_query(
        location,
        """SELECT country, media_subtype, list(non_zero_bids_value_usd::DOUBLE / non_zero_bids) AS prices
        FROM bid_daily WHERE non_zero_bids > 0 AND non_zero_bids_value_usd IS NOT NULL GROUP BY ALL""",
    )
    prices_by_key = {
        (row["country"], row["media_subtype"]): sorted(row["prices"])
        for row in groups.to_pylist()
    }
    estimates = collect_records(approx_bid_price_quantiles(spark, location))
    assert len(estimates) == len(prices_by_key)
    for row in estimates:
        prices = prices_by_key[row["country"], row["media_subtype"]]
        assert row["row_count"] == len(prices)
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for percent in (10, 50, 90, 99):
            lower_rank, upper_rank = (
                rank_fn(prices, row[f"p{percent}"])
                for rank_fn in (bisect_left, bisect_right)
            )
            assert lower_rank < upper_rank
            assert (
                100 * lower_rank / len(prices) <= percent + 0.5
                and 100 * upper_rank / len(prices) >= percent - 0.5
            )
