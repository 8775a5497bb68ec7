"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports averaged block sizes, which would hide a hot key from skew join handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # This threshold applies to runtime sizes, so it can safely be higher than the one for estimates.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # One job generates more than the default 100 classes, and streaming or scheduled runs reuse them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # These two settings let identical generated code be compiled once across stages and micro-batches.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The aggregations have far more groups than the small first-level hash map can hold.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "bidloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions are left to ``spark-submit``.

    These settings only tune performance and skew handling; they do not affect results.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
