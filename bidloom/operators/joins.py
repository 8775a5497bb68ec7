"""A skew-tolerant equi-join and a Bloom filter for pruning join inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.sources.scratch import materialize

# The target size of a salt bucket is a quarter of the average task's rows, with this as the minimum.
ROWS_PER_SALT = 500_000
SALTS_PER_TASK = 4
# Cap the Bloom filter at 8 MB. Exceeding its capacity only raises the false positive rate.
MOST_SIEVE_WORDS = 2**20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform ``rows.join(lookup, on, how)`` for inner, left, semi and anti joins whose left side may be skewed.

    There is no broadcast hint: Spark broadcasts the lookup when its size is under the session's threshold.
    Larger lookups use a shuffle join, and adaptive query execution (AQE) splits the skewed partitions. AQE can
    do that only when both sides are shuffled specifically for this join, not when one reuses the partitioning
    of an aggregation or another join on the same key. Adding a salt to the join key, even a constant one,
    forces a dedicated shuffle. If the session cannot detect skew, hot keys are spread over multiple salt values.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _is_skew_join_effective(rows.sparkSession):
        # Always 0, but unlike a literal it is not optimised away.
        rows, lookup = (
            side.selectExpr("*", f"hash(`{keys[0]}`) & 0 AS _salt")
            for side in (rows, lookup)
        )
    else:
        rows, lookup = _salt_hot_keys(rows, lookup, keys)
    aliases = {key: f"_lookup_{key}" for key in (*keys, "_salt")}
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
        )
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        "_salt", *aliases.values()
    )


def sieve(hashes: DataFrame, probe: Column, num_bits: int) -> Column:
    """Build a Bloom filter predicate that tests whether ``probe`` is in the single column of ``hashes``.

    The filter uses one hash and about ``num_bits`` bits. It can give false positives but no false negatives,
    so it can prune rows that cannot match a join without shuffling them.
    """
    num_words = min(num_bits // 64 + 1, MOST_SIEVE_WORDS)
    bit_positions = hashes.toDF("hash").selectExpr(
        f"pmod(hash, {64 * num_words}) AS place"
    )
    masks = bit_positions.selectExpr(
        "place DIV 64 AS word", "shiftleft(1L, int(place % 64)) AS bits"
    )
    zero_words = hashes.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "id", "0L"
    )
    words = masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitset = materialize(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS words"),
        "sieve",
    )
    bit_position = F.pmod(probe, F.lit(64 * num_words)).cast("int")
    return (
        F.bit_get(
            F.get(bitset.scalar(), F.shiftright(bit_position, 6)), bit_position % 64
        )
        == 1
    )


def _is_skew_join_effective(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is enabled and able to detect skewed partitions.

    Above a partition count threshold, Spark reports average block sizes unless configured to track skewed blocks.
    """
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if any(spark.conf.get(setting).lower() != "true" for setting in settings):
        return False
    if _get_shuffle_partitions(spark) <= int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    ):
        return True
    return (
        float(
            spark.sparkContext.getConf().get(
                "spark.shuffle.accurateBlockSkewedFactor", "-1"
            )
        )
        > 0
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows over several ``_salt`` values and replicate its lookup rows for each salt.

    There are fewer than ``SALTS_PER_TASK`` hot keys per partition at any row count, so they are safe to broadcast.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in keys)
    ).alias("_key")
    counts = rows.groupBy(key_hash).count()
    bucket_size = counts.select(F.sum("count")).scalar() / (
        SALTS_PER_TASK * _get_shuffle_partitions(rows.sparkSession)
    )
    num_buckets = F.ceil(F.col("count") / F.greatest(bucket_size, F.lit(ROWS_PER_SALT)))
    hot_keys = F.broadcast(
        materialize(
            counts.select("_key", num_buckets.alias("_salts")).where("_salts > 1"),
            "hot-keys",
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    # Unlike a random salt, the partition ID is stable across task retries.
    return add_salt(rows, F.spark_partition_id() % num_salts), add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
