"""Test the production queries and the pipeline on the sample corpus and an empty corpus."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bidloom.llm import queries
from bidloom.llm.storage import settle
from tests.llm import test_archive, test_licenses, test_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    make_document_rows,
    generate_text,
    mutate_words,
    words,
)
from tests.llm.test_near_duplicates import linked
from tests.llm.test_pii import BASE_RULES, expected_base_spans
from tests.llm.test_repeats import expected_without_repeats
from tests.support import discover_queries


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def personal_data(rows):
    for doc_id, text in rows:
        spans = expected_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        yield doc_id, *(
            sum(span[0] == kind for span in spans) for kind in BASE_RULES
        ), sha256(serialized_spans.encode())


def repeats(rows):
    for doc_id, n_bytes, removed_spans, retained_bytes in expected_without_repeats(
        rows, 400
    ):
        yield doc_id, n_bytes, n_bytes - len(retained_bytes), len(
            removed_spans
        ), sha256(retained_bytes)


def licenses(rows):
    for doc_id, n_words, mentions, _ in (
        test_licenses.expected_license_scan(*row) for row in rows
    ):
        positions = [position for position, _ in mentions]
        labels = ",".join(sorted({label for _, label in mentions}))
        yield doc_id, n_words, len(positions), min(positions, default=None), max(
            positions, default=None
        ), labels


def token_files(rows):
    tokenizer = Tokenizer.from_file(queries.word_vocabulary().path)
    start = 0
    for doc_id, text in sorted(rows):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield doc_id, start, len(token_ids), zlib.crc32(token_ids)
        start += len(token_ids)


# Maps each query to its input table and a brute-force implementation of its leading result columns.
REFERENCE_IMPLEMENTATIONS = {
    queries.near_duplicate_classes: ("documents", linked),
    queries.personal_data_spans: ("documents", personal_data),
    queries.repeated_passages: ("documents", repeats),
    queries.license_labels: ("documents", licenses),
    queries.token_file_index: ("documents", token_files),
    queries.web_archive_index: (
        "pages",
        lambda rows: [
            (page_id, *test_archive.compute_size_and_digest(html))
            for page_id, html in rows
        ],
    ),
    queries.source_mix: (
        "documents",
        lambda rows: [(doc_id, len(words(text))) for doc_id, text in rows],
    ),
    queries.quality_verdicts: (
        "documents",
        lambda rows: [test_quality.expected_quality_measures(*row) for row in rows],
    ),
}
COLUMNS = {"documents": ["doc_id", "text"], "pages": ["page_id", "html"]}
QUERIES = [
    query
    for query in discover_queries(queries).values()
    if query is not queries.read_corpus
]


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_on_sample_corpus(spark, sample_data, batched, query):
    def check(query):
        data_dir, (table, reference_impl) = (
            sample_data / "sf0.001",
            REFERENCE_IMPLEMENTATIONS[query],
        )
        rows = list(
            zip(
                *pq.read_table(data_dir / f"{table}.parquet", columns=COLUMNS[table])
                .to_pydict()
                .values()
            )
        )
        expected = Counter(reference_impl(rows))
        result_df = query(spark, str(data_dir))
        assert (
            collect_multiset(result_df, *result_df.columns[: len(next(iter(expected)))])
            == expected
        )

    batched(check)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, sample_data, tmp_path, batched, query):
    for table in COLUMNS:
        schema = pq.read_schema(sample_data / "sf0.001" / f"{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")

    def check(query):
        assert query(spark, str(tmp_path)).collect() == []

    batched(check)


def test_each_pipeline_stage_applies_its_transformation(spark):
    original_text = generate_text("original", 300)
    pii_prefix = generate_text("private", 80)
    # The email address is synthetic.
    texts = [
        original_text,
        mutate_words(original_text, 0, 2),
        generate_text("junk", 80).replace(" ", "## "),
        f"{pii_prefix} ann@mail.example",
    ]
    docs_df = create_documents_df(
        spark, make_document_rows(texts) + EDGE_CASE_ROWS
    ).withColumn("n_chars", F.length("text").cast("long"))
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(settle(stage(spark, stage_dfs[-1], ""), name))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = stage_dfs

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert collect_multiset(filtered_df, "doc_id") == {
        (0,): 1,
        (1,): 1,
        (3,): 1,
        (None,): 2,
        (-4,): 3,
        (-(2**63),): 1,
    }
    assert collect_multiset(filtered_df, "doc_id") - collect_multiset(
        deduplicated_df, "doc_id"
    ) == {(1,): 1, (-4,): 1}
    changed_rows = collect_multiset(redacted_df, "text", "n_chars") - collect_multiset(
        deduplicated_df, "text", "n_chars"
    )
    assert changed_rows == {(f"{pii_prefix} [EMAIL]", len(pii_prefix) + 8): 1}
    assert (
        set(collect_multiset(mixed_df)) <= set(collect_multiset(redacted_df))
        and max(collect_multiset(mixed_df).values()) == 2
    )
    sampled_rows = mixed_df.select(F.lit(0), "text").collect()
    assert packed_df.agg(F.sum("length")).first()[0] == sum(
        row[2] for row in token_files(sampled_rows)
    )
