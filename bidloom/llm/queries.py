"""Entry points that run each corpus operator with production settings, given a SparkSession and an input folder."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.archive import archive_pages, index_records, restore_records
from bidloom.llm.licenses import scan_licenses
from bidloom.llm.mixing import plan_mix, word_count
from bidloom.llm.near_duplicates import link_documents
from bidloom.llm.packing import pack_documents
from bidloom.llm.pii import find_personal_data, stock_model
from bidloom.llm.quality import evaluate_documents
from bidloom.llm.repeats import remove_repeats
from bidloom.llm.token_files import read_token_files, write_token_files
from bidloom.llm.tokens import Vocabulary
from bidloom.sources.scratch import scratch_path

MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        1,
        drops_spaces=True,
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using 5-word shingles at 0.8 similarity."""
    return link_documents(read_corpus(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(read_corpus(spark, folder), stock_model(spark)).select(
        "row.doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicate 400-byte substrings and return per-document removal counts and a digest of the remainder.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, regardless of their byte length.
    """
    passage_word_count = F.aggregate(
        "passages", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(
        read_corpus(spark, folder), span=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_word_count.alias("n_passage_words"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels. ``score`` is the containment of its best-matching template, or 0."""
    return scan_licenses(read_corpus(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct("mentions.label"))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    tokens_path = scratch_path(spark, "tokens")
    write_token_files(read_corpus(spark, folder), tokens_path, word_vocabulary())
    return read_token_files(spark, tokens_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def web_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages, then read the archive back and return an index of its records."""
    archive_path = scratch_path(spark, "archive")
    archive_pages(read_corpus(spark, folder, "pages"), archive_path, datetime.now(UTC))
    return index_records(restore_records(spark, archive_path))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each document chunk."""
    return pack_documents(
        read_corpus(spark, folder), word_vocabulary(), length=2048
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, with a budget of 150% of the corpus and up to 2 epochs per source."""
    word_counts_df = read_corpus(spark, folder).select(
        "doc_id", "source", word_count().alias("words")
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan_mix(word_counts_df, F.col("words"), **MIX).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_cols = [
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    ]
    return evaluate_documents(read_corpus(spark, folder)).select(
        "doc_id", *metric_cols, "base_failed", "kept", *reason_cols
    )
