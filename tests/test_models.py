"""Test the models on held-out sample data, synthetic data with known ground truth, and sparse inputs."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidloom.models import queries
from bidloom.models.auctions import WinCurve, recommend_prices, score_win_rates
from bidloom.models.clicks import score_click_rates
from bidloom.models.forecast import forecast_revenue
from bidloom.models.segments import FEATURES
from bidloom.models.tiers import suggest_tiers
from bidloom.models.traffic import score_traffic
from bidloom.sources.inputs import read_table
from bidloom.tables import BID_DAILY, CPR_DAILY, DOMAIN_REGISTRY, DOMAIN_SOURCE
from tests.support import (
    SHUFFLE_JOIN_CONF,
    assert_matches,
    run_duckdb_query,
    create_df,
    discover_queries,
    collect_records,
    settings,
    shuffled,
    values,
)

SPLIT_DATE = date(2025, 4, 7)
INVENTORY_COLUMNS = "domain_name, channel, media_subtype, country, device_type_id"
USABLE_CLICKS = """cpr_daily WHERE impressions_with_click_macro > 0
    AND clicks BETWEEN 0 AND impressions_with_click_macro"""
USABLE_BIDS = "bid_daily WHERE non_zero_bids > 0 AND non_zero_bids_value_usd > 0 AND fills BETWEEN 0 AND non_zero_bids"

# Maps each rate model to (grouping keys, filtered source, successes column, trials column).
RATE_MODELS = {
    queries.click_rate_model: (
        INVENTORY_COLUMNS,
        USABLE_CLICKS,
        "clicks",
        "impressions_with_click_macro",
    ),
    queries.win_rate_model: (
        f"{INVENTORY_COLUMNS}, report_day",
        USABLE_BIDS,
        "fills",
        "non_zero_bids",
    ),
}


@pytest.mark.parametrize("model", RATE_MODELS)
def test_rate_models_beat_global_rate_baseline_on_holdout(spark, locations, model):
    keys, source_sql, successes, trials = RATE_MODELS[model]
    agg_sql = f"sum({successes})::BIGINT AS {successes}, sum({trials})::BIGINT AS {trials} FROM {source_sql}"
    (train,) = run_duckdb_query(
        locations["sample"], f"SELECT {agg_sql} AND report_day < '{SPLIT_DATE}'"
    ).to_pylist()
    holdout = run_duckdb_query(
        locations["sample"],
        f"SELECT {keys}, {agg_sql} AND report_day >= '{SPLIT_DATE}' GROUP BY ALL",
    )
    scored = model(spark, locations["sample"])
    assert_matches(scored.select(*holdout.column_names), holdout)

    scored_pdf = scored.toPandas()
    errors = [
        (
            scored_pdf[trials]
            * (scored_pdf[successes] / scored_pdf[trials] - rate) ** 2
        ).sum(skipna=False)
        for rate in (scored_pdf.predicted_rate, train[successes] / train[trials])
    ]
    assert errors[0] < 0.25 * errors[1]


@pytest.mark.parametrize(
    ("model", "table", "outcome", "prediction"),
    [
        (score_click_rates, CPR_DAILY, "clicks", "predicted_rate"),
        (score_win_rates, BID_DAILY, "fills", "predicted_rate"),
        (forecast_revenue, CPR_DAILY, "publisher_revenue_usd", "forecast_usd"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, locations, model, table, outcome, prediction
):
    df = read_table(spark, locations["odd"], table)
    variants = [
        df.withColumn(
            outcome, F.expr(f"if(report_day < '{SPLIT_DATE}', {outcome}, {n})")
        )
        for n in (0, 1)
    ]
    first, second = (
        values(model(variant, SPLIT_DATE), prediction) for variant in variants
    )
    assert first and np.allclose(first, second, rtol=1e-9)


def test_sparse_inventory_shrinks_to_domain_prior_and_unseen_to_context_prior(spark):
    def make_row(domain, media, day_offset, clicks, impressions):
        keys = {
            "domain_name": domain,
            "media_subtype": media,
            "report_day": SPLIT_DATE + timedelta(days=day_offset),
        }
        return {**keys, "clicks": clicks, "impressions_with_click_macro": impressions}

    train = [
        make_row(str(n), media, -1, clicks, 10_000)
        for n in range(30)
        for media, clicks in (("A", 10), ("B", 100))
    ]
    train += [make_row("keen", "B", -1, 300, 10_000), make_row("lucky", "A", -1, 1, 1)]
    holdout = [make_row(domain, "A", 0, 0, 1) for domain in ("keen", "lucky", "unseen")]
    scored = score_click_rates(
        create_df(spark, CPR_DAILY, *train, *holdout), SPLIT_DATE
    )
    expected = {"keen": 0.003, "lucky": 0.00125, "unseen": 0.001}
    assert dict(values(scored, "domain_name", "predicted_rate")) == pytest.approx(
        expected, rel=0.15
    )


def test_rare_value_of_high_cardinality_feature_affects_prediction(spark):
    def make_row(domain, country, channel, day_offset, clicks):
        keys = {
            "domain_name": domain,
            "country": country,
            "channel": channel,
            "report_day": SPLIT_DATE + timedelta(day_offset),
        }
        return {**keys, "clicks": clicks, "impressions_with_click_macro": 10_000}

    train = [
        make_row(str(n), str(n), channel, -1, 10)
        for n in range(600)
        for channel in "AB"
    ]
    train.append(make_row("x", "rare", "A", -1, 500))
    holdout = [make_row("unseen", country, "B", 0, 0) for country in ("0", "rare")]
    scored = score_click_rates(
        create_df(spark, CPR_DAILY, *train, *holdout), SPLIT_DATE
    )
    assert dict(values(scored, "country", "predicted_rate")) == pytest.approx(
        {"0": 0.001, "rare": 0.05}, rel=0.4
    )


def make_auction_bids(spark, win_rate_fn):
    """Create bids for three domains, each priced relative to its own base price."""
    rows = [
        {
            "domain_name": f"level {base_price}",
            "non_zero_bids": 100_000,
            "fills": round(100_000 * win_rate_fn(percent / 100)),
            "non_zero_bids_value_usd": Decimal(1000 * base_price * percent),
        }
        for base_price, percents in (
            (1, (50, 100, 200)),
            (4, (50, 100, 200)),
            (9, (20, 30, 40)),
        )
        for percent in percents
    ]
    return create_df(spark, BID_DAILY, *rows)


def test_recommended_prices_match_known_win_curve(spark):
    prices = recommend_prices(
        make_auction_bids(spark, lambda price: price**2 / (1 + price**2)),
        target_win_rate=0.5,
    )
    assert values(prices, "recommended_cpm", "evidence") == [
        (pytest.approx(1, rel=0.02), "observed"),
        (pytest.approx(4, rel=0.02), "observed"),
        (pytest.approx(9, rel=0.02), "extrapolated"),
    ]


def test_fits_steep_win_curve_without_overflow(spark):
    # Raising a price of one million to the power of 60 (the slope) would overflow a double.
    def make_row(i):
        log_ratio = (i % 21 - 10) / 100
        fills = round(100_000 / (1 + math.exp(-60 * log_ratio)))
        value = Decimal(round(10**11 * math.exp(log_ratio)))
        return {
            "domain_name": "a",
            "non_zero_bids": 100_000,
            "fills": fills,
            "non_zero_bids_value_usd": value,
        }

    bids = create_df(spark, BID_DAILY, *map(make_row, range(2100)))
    assert WinCurve.fit(bids, ["country"]).elasticity == pytest.approx(60, rel=0.01)
    expected = 10**6 * math.exp(math.log(9) / 60)
    assert values(recommend_prices(bids, 0.9), "recommended_cpm") == [
        (pytest.approx(expected, rel=0.001),)
    ]


def test_recommends_no_price_when_elasticity_is_negative(spark):
    prices = recommend_prices(make_auction_bids(spark, lambda price: 1 / (1 + price)))
    assert values(prices, "recommended_cpm", "evidence") == [(None, "none")] * 3


def test_training_is_stable_with_extreme_counts_and_prices(spark):
    rng = random.Random(7)

    def make_row():
        bids = rng.choice([1, 100, 2**53])
        keys = {
            "country": rng.choice("ABC"),
            "channel": rng.choice("XY"),
            "domain_name": rng.choice("abcd"),
        }
        value = Decimal(rng.choice(["0.000001", "1", "999999999999.999999"]))
        outcome = {
            "non_zero_bids": bids,
            "fills": rng.choice([0, 1, bids]),
            "non_zero_bids_value_usd": value,
        }
        return {
            **keys,
            **outcome,
            "report_day": SPLIT_DATE - timedelta(rng.randrange(2)),
        }

    rates = values(
        score_win_rates(
            create_df(spark, BID_DAILY, *(make_row() for _ in range(60))), SPLIT_DATE
        ),
        "predicted_rate",
    )
    assert rates and all(0 <= rate <= 1 for (rate,) in rates)


def test_holdout_bids_near_recommended_price_achieve_target_win_rate(spark, locations):
    bids = read_table(spark, locations["large"], BID_DAILY)
    keys = ["domain_name", "country", "channel", "media_subtype"]
    prices = recommend_prices(bids.where(F.col("report_day") < SPLIT_DATE), 0.4).select(
        *keys, "recommended_cpm"
    )
    holdout = bids.where(
        f"report_day >= '{SPLIT_DATE}' AND fills BETWEEN 0 AND non_zero_bids"
    ).join(prices, keys)
    near_price = holdout.where(
        "try_divide(non_zero_bids_value_usd, non_zero_bids * recommended_cpm) BETWEEN 0.95 AND 1.05"
    )
    assert near_price.selectExpr("sum(fills) / sum(non_zero_bids)").first()[
        0
    ] == pytest.approx(0.4, abs=0.02)


def test_tier_classifier_is_accurate_on_holdout(spark, locations):
    predictions = queries.domain_tier_classifier(spark, locations["sample"])
    labels_sql = """SELECT domain_name, min(iab2_tier_1_name) AS known_tier,
        if(known_tier IS NULL, 'unlabelled', if(length(domain_name) % 5 = 0, 'test', 'train')) AS subset
        FROM domain_source WHERE domain_name IS NOT NULL GROUP BY domain_name"""
    assert_matches(
        predictions.drop("predicted_tier"),
        run_duckdb_query(locations["sample"], labels_sql),
    )
    holdout_pdf = predictions.where("subset = 'test'").toPandas()
    assert (holdout_pdf.predicted_tier == holdout_pdf.known_tier).mean() > 0.75


@pytest.mark.parametrize(("known", "predicted"), [("News", "News"), (None, None)])
def test_tier_classifier_predicts_only_training_labels(spark, known, predicted):
    tiers = {"a": known, "aaaaa": "Held out", "": None}
    rows = [
        {"domain_name": name, "iab2_tier_1_name": tier} for name, tier in tiers.items()
    ]
    assert (
        values(suggest_tiers(create_df(spark, DOMAIN_SOURCE, *rows)), "predicted_tier")
        == [(predicted,)] * 3
    )


def test_rare_term_in_large_vocabulary_determines_tier(spark):
    def make_row(name, categories, tier):
        return {
            "domain_name": name,
            "metacategory": ",".join(map(str, categories)),
            "iab2_tier_1_name": tier,
        }

    common = [
        make_row(f"{n:03}", range(n % 40, 40_000, 40), "News" if n < 42 else "Sport")
        for n in range(80)
    ]
    rare = [
        make_row("100", ["rare"], "Sport"),
        make_row("101", ["rare"], None),
        make_row("102", [], None),
    ]
    predictions = suggest_tiers(create_df(spark, DOMAIN_SOURCE, *common, *rare)).where(
        "subset = 'unlabelled'"
    )
    assert values(predictions, "domain_name", "predicted_tier") == [
        ("101", "Sport"),
        ("102", "News"),
    ]


def test_scoring_does_not_shuffle_domain_tier_cross_product(spark):
    num_domains, num_tiers = 2000, 100
    rows = [
        {
            "domain_name": f"{n:04}",
            "metacategory": f"{n % num_tiers}",
            "iab2_tier_1_name": f"tier {n % num_tiers}",
        }
        for n in range(num_domains)
    ]
    with settings(spark, SHUFFLE_JOIN_CONF), shuffled(spark) as shuffle_metrics:
        predictions = values(
            suggest_tiers(create_df(spark, DOMAIN_SOURCE, *rows)),
            "domain_name",
            "predicted_tier",
        )
    assert predictions == [
        (row["domain_name"], row["iab2_tier_1_name"]) for row in rows
    ]
    assert 0 < shuffle_metrics["rows"] < num_domains * num_tiers / 4


def test_segments_are_compact_and_ordered_by_price(spark, locations):
    segmented = queries.domain_segments(spark, locations["sample"])
    features_sql = """SELECT domain_name, ln(sum(non_zero_bids_value_usd) / sum(non_zero_bids)) AS log_price,
        least(1, greatest(0, sum(viewables) / sum(viewability_measures))) AS view_rate,
        least(1, greatest(0, sum(fills) / sum(non_zero_bids))) AS win_rate
        FROM bid_daily WHERE domain_name IS NOT NULL GROUP BY domain_name
        HAVING sum(non_zero_bids) >= 1000 AND sum(viewability_measures) >= 100 AND sum(non_zero_bids_value_usd) > 0"""
    assert_matches(
        segmented.drop("segment"), run_duckdb_query(locations["sample"], features_sql)
    )
    segmented_pdf = segmented.toPandas()
    points = segmented_pdf[list(FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segmented_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segmented_pdf.segment).mean() > 0.98
    assert ((points - centroids[segmented_pdf.segment]) ** 2).sum() < 0.4 * (
        points**2
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_forecast_beats_seasonal_naive_baseline(spark, locations):
    totals = run_duckdb_query(
        locations["sample"],
        "SELECT publisher_account_id, report_day, coalesce(sum(publisher_revenue_usd), 0) FROM cpr_daily GROUP BY ALL",
    )
    revenue = {
        (account, day): amount
        for account, day, amount in zip(*totals.to_pydict().values())
        if account and day
    }
    rows = values(queries.publisher_revenue_forecast(spark, locations["sample"]))
    assert len(rows) == 7 * len(
        {account for account, day in revenue if day < SPLIT_DATE}
    )
    assert all(
        actual == revenue.get((account, day), 0) for account, day, actual, _ in rows
    )
    naive_error = sum(
        abs(actual - revenue.get((account, day - timedelta(7)), 0))
        for account, day, actual, _ in rows
    )
    assert sum(
        abs(float(actual) - forecast) for *_, actual, forecast in rows
    ) < 0.85 * float(naive_error)


def test_forecast_reproduces_weekly_seasonality(spark):
    weekly_pattern = [1, 1, 1, 1, 2, 3, 3]
    rows = [
        {
            "publisher_account_id": scale,
            "report_day": day,
            "publisher_revenue_usd": scale * weekly_pattern[day.weekday()],
        }
        for scale in (1, 10)
        for day in (SPLIT_DATE - timedelta(days_ago) for days_ago in range(1, 15))
    ]
    forecasts = [
        row[-1]
        for row in values(
            forecast_revenue(create_df(spark, CPR_DAILY, *rows), SPLIT_DATE)
        )
    ]
    assert forecasts == pytest.approx(
        weekly_pattern + [10 * amount for amount in weekly_pattern]
    )


def test_flags_only_injected_invalid_traffic(spark):
    rng = random.Random(4)

    def make_row(
        name,
        media="BANNER",
        publisher=None,
        impressions=100_000,
        ctr=0.004,
        view_rate=0.6,
    ):
        keys = {
            "domain_name": name,
            "media_subtype": media,
            "publisher_account_id": publisher or rng.randrange(1, 20),
        }
        counts = dict.fromkeys(
            [
                "market_impressions",
                "impressions_with_click_macro",
                "viewability_measures",
            ],
            impressions,
        )
        rates = {
            "clicks": ctr * rng.uniform(0.8, 1.2),
            "viewables": view_rate * rng.uniform(0.9, 1.1),
        }
        return {
            **keys,
            **counts,
            **{name: int(impressions * rate) for name, rate in rates.items()},
            "is_direct": True,
        }

    rows = [make_row(f"site {n}") for n in range(60)] + [
        make_row(f"video {n}", "VIDEO", ctr=0.05) for n in range(5)
    ]
    rows += [
        make_row("thin", impressions=10, ctr=0.3),
        make_row("clicker", publisher=99, ctr=0.05),
    ]
    rows += [make_row("hidden", publisher=98, view_rate=0.02)]
    scores = score_traffic(
        *(
            create_df(spark, table, *rows)
            for table in (CPR_DAILY, BID_DAILY, DOMAIN_REGISTRY)
        )
    )
    assert values(scores.where("flagged"), "entity_type", "entity", "main_signal") == [
        ("domain", "clicker", "click_through_rate"),
        ("domain", "hidden", "viewability"),
        ("publisher", "98", "viewability"),
        ("publisher", "99", "click_through_rate"),
    ]


def test_flagged_domains_have_higher_invalid_rate_in_reviews(spark, locations):
    scores = queries.suspect_traffic_scores(spark, locations["large"]).where(
        "entity_type = 'domain'"
    )
    reviews = spark.read.parquet(f"{locations['large']}/traffic_reviews.parquet")
    reviews_by_flag = reviews.join(scores, F.expr("domain_name = entity")).groupBy(
        "flagged"
    )
    invalid_rates = dict(
        values(reviews_by_flag.agg(F.avg(F.col("is_invalid").cast("int"))))
    )
    assert invalid_rates[True] > 2.5 * invalid_rates[False]


@pytest.mark.parametrize("model", discover_queries(queries).values())
def test_models_handle_edge_case_and_empty_inputs(spark, locations, batched, model):
    def check(model):
        edge_case_df = model(spark, locations["odd"])
        empty_df = model(spark, locations["empty"])
        assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
        rows = collect_records(edge_case_df)
        assert rows and all(row[edge_case_df.columns[-1]] is not None for row in rows)
        assert all(
            math.isfinite(value)
            for row in rows
            for value in row.values()
            if isinstance(value, float)
        )
        assert all(0 <= row.get("predicted_rate", 0) <= 1 for row in rows)

    batched(check)
