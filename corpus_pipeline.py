"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages except the last
preserve their input columns. The first stage drops documents with null or empty text, the second removes duplicate
rows, and nulls in other columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.mixing import apply_mix, plan_mix, word_count
from bidloom.llm.near_duplicates import drop_near_duplicates
from bidloom.llm.packing import pack_documents
from bidloom.llm.pii import redact_personal_data, stock_model
from bidloom.llm.quality import filter_by_quality
from bidloom.llm.queries import MIX, read_corpus, word_vocabulary
from bidloom.llm.storage import settle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule or come from a blocked source."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    return redact_personal_data(docs, stock_model(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents are repeated with the same id."""
    return apply_mix(plan_mix(docs, word_count(), **MIX))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids."""
    return pack_documents(docs, word_vocabulary(), length=2048).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet before the next stage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
