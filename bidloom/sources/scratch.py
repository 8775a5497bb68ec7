"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/bidloom/{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer
    its actual size instead of an estimate.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.count("*").alias("rows")), label
    )
    return materialized, observation.get["rows"]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidloom-"))
    return sc.getCheckpointDir()
