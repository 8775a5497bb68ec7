"""Read bid export files as a table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators.windows import DistributedWindow
from bidloom.tables import BID_EXPORT_LINES


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at a path or glob, returning each line with its full file path and 1-based line number.

    Line numbers don't depend on how Spark splits a file, so they are stable identifiers across reads.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("raw_line"),
    )
    window = DistributedWindow(["file_name"], ["split_start", "read_order"])
    return window.apply(window.split(lines), line_id=window.row_number()).select(
        *BID_EXPORT_LINES.columns
    )
