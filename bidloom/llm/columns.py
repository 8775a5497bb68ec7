"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def sha256(value: Column | str) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return F.unhex(F.sha2(value, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indexes(count: Column) -> Column:
    """Return an array of 0 to ``count - 1``, or an empty array if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Uses stride doubling, since appending to an array would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            indexes(F.ceil(F.log2(F.size(arr))).cast("int")), arr, scan_step
        ),
    )
