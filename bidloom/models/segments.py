"""Inventory segmentation: cluster domains by price, viewability and win rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.aggregates import totals_or_zero
from bidloom.functions.predicates import not_null
from bidloom.functions.ratios import kpi, kpi_measures, safe_divide
from bidloom.sources.scratch import materialize

FEATURES = ("log_price", "view_rate", "win_rate")


def segment_domains(bids: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Cluster domains with sufficient traffic using k-means, scaling each feature to unit variance.

    Segments are numbered by ascending centroid price, so the IDs are comparable across runs.
    """
    domains = materialize(_build_features(bids), "domains")
    count, *stddevs = domains.select(F.count("*"), *map(F.stddev_pop, FEATURES)).first()
    if not count:
        return domains.withColumn("segment", F.lit(0))
    scaled = F.array(
        *(F.col(name) / (stddev or 1) for name, stddev in zip(FEATURES, stddevs))
    )
    features_df = domains.withColumn("features", array_to_vector(scaled))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(features_df)
    prices = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(range(len(prices)), key=prices.__getitem__)
    segment = F.array_position(F.lit(clusters_by_price), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *domains.columns, segment.cast("int").alias("segment")
    )


def _build_features(bids: DataFrame) -> DataFrame:
    return (
        bids.where(not_null("domain_name"))
        .groupBy("domain_name")
        .agg(
            *totals_or_zero(
                *kpi_measures("bid_cpm", "viewability", "exchange_win_rate")
            )
        )
        .where(
            "non_zero_bids >= 1000 AND viewability_measures >= 100 AND non_zero_bids_value_usd > 0"
        )
        .select(
            "domain_name",
            F.log(kpi("bid_cpm")).alias("log_price"),
            _clip_rate(safe_divide("viewables", "viewability_measures")).alias(
                "view_rate"
            ),
            _clip_rate(kpi("exchange_win_rate")).alias("win_rate"),
        )
    )


def _clip_rate(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0))
