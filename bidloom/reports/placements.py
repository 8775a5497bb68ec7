"""Video metrics by placement, a dimension available only in the delivery fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.aggregates import totals
from bidloom.functions.predicates import any_nonzero
from bidloom.functions.ratios import kpi
from bidloom.tables import FACT_KEYS

VIDEO_COUNTS = ("video_starts", "video_completes")


def compute_video_completion(cpr: DataFrame, bids: DataFrame) -> DataFrame:
    """Compute video starts, completes and completion rate per day and placement.

    Each bid group's counts are allocated to its placements in proportion to impressions, or to a null placement
    if it has no delivered impressions. Totals therefore reconcile with the bid groups that have video starts.
    """
    video_bids = bids.where(any_nonzero(*VIDEO_COUNTS)).select(
        *FACT_KEYS, *VIDEO_COUNTS
    )
    delivery = cpr.where(F.col("market_impressions") > 0).select(
        *FACT_KEYS, "video_placement", "market_impressions"
    )
    # The union puts bid counts on the group's null placement. Each window partition has one row per placement code.
    placements = (
        video_bids.unionByName(delivery, allowMissingColumns=True)
        .groupBy(*FACT_KEYS, "video_placement")
        .agg(*totals(*VIDEO_COUNTS, "market_impressions"))
        .fillna(0, [*VIDEO_COUNTS, "market_impressions"])
    )
    window = Window.partitionBy(*FACT_KEYS)
    share = F.coalesce(
        F.try_divide("market_impressions", F.sum("market_impressions").over(window)),
        F.lit(1.0),
    )
    return (
        placements.withColumns(
            {
                "share": share,
                **{name: F.sum(name).over(window) for name in VIDEO_COUNTS},
            }
        )
        .where("video_starts > 0 AND share > 0")
        .groupBy("report_day", "video_placement")
        .agg(
            *(F.sum(F.col(name) * F.col("share")).alias(name) for name in VIDEO_COUNTS)
        )
        .select("*", kpi("vtr"))
    )
