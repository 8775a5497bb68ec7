"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
SYLLABLES = ("an", "be", "ço", "du", "él", "fa", "gi", "ho", "ñu", "ßa", "語", "😀")

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "anchor band candidate candidates copies count data digest host ids keeper kept labels lot measures n_words "
    "node piece rank row size spans start target version weight _block _salt"
).split()


def generate_text(seed, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def mutate_words(text: str, seed, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = generate_text(rng.random(), 1)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null, empty, blank and very long texts; null, duplicate and extreme ids; a duplicate row; unusual whitespace.
EDGE_CASE_ROWS = [
    (-1, None, "a"),
    (-2, "", None),
    (-3, " \t\r\n\x0b\x0c ", "a"),
    (None, generate_text("no id", 70), "b"),
    (None, generate_text("no id either", 80), None),
    (None, None, None),
    (-4, generate_text("repeated row", 90), "b"),
    (-4, generate_text("repeated row", 90), "b"),
    (-4, generate_text("repeated id", 60), "b"),
    (
        2**63 - 1,
        "one\N{NO-BREAK SPACE}word\x1c\x85\x00 é ́ΟΔΟΣ\r\nİ <|endoftext|>'s",
        "é",
    ),
    (-(2**63), generate_text("very long", 30_000), "Z"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` rows, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("x")))
    )


def make_document_rows(
    texts: Iterable[str | None], source: str = "a", first_id: int = 0
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts, first_id)]


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
