"""Validate token files and sequence packing against direct tokenization of the full texts."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidloom.llm import packing, tokens
from bidloom.llm.packing import DocumentChunk, pack_best_fit, pack_documents
from bidloom.llm.queries import word_vocabulary
from bidloom.llm.token_files import read_token_files, write_token_files
from bidloom.llm.tokens import Vocabulary
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    generate_text,
)

ROWS = (
    make_document_rows(
        [*(generate_text(n, n * 7 % 90) for n in range(300)), "marks ~ in~ ~~ words"]
    )
    + EDGE_CASE_ROWS
)


def expected_encodings(vocabulary):
    texts = [text or "" for _, text, _ in ROWS]
    encodings = Tokenizer.from_file(vocabulary.path).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (row[0], (*encoding.ids, vocabulary.end_id))
        for row, encoding in zip(ROWS, encodings)
    ]


def ids_of(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


def byte_vocabulary():
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=70_000
    )


@pytest.mark.parametrize(
    ("vocabulary", "id_type"), [(word_vocabulary, "<u2"), (byte_vocabulary, "<u4")]
)
def test_token_files_contain_all_tokens_in_doc_id_order(
    spark, tmp_path, monkeypatch, vocabulary, id_type
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    with support.settings(spark, support.NO_COALESCE_CONF):
        write_token_files(create_documents_df(spark, ROWS), str(tmp_path), vocabulary())
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert Counter((row.doc_id, ids_of(row)) for row in rows) == Counter(
        expected_encodings(vocabulary())
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row[0] for row in ROWS if row[0] is not None
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    shards = sorted(tmp_path.glob("*.tokens"))
    memmap_ids = []
    for shard in shards:
        offsets = np.memmap(shard.with_suffix(".offsets"), "<u8", "r")
        memmap_ids += [
            tuple(ids.tolist())
            for ids in np.split(np.memmap(shard, id_type, "r"), offsets[1:-1])
        ]
    assert len(shards) > 1 and memmap_ids == list(map(ids_of, rows))
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, ROWS), str(tmp_path), vocabulary())


def pack_sizes_into_windows(sizes, *limits):
    chunks = (
        DocumentChunk(doc_id, size, 0, np.arange(size))
        for doc_id, size in enumerate(sizes)
    )
    return [
        [len(chunk.ids) for chunk in window.pieces]
        for window in pack_best_fit(chunks, *limits)
    ]


def test_packing_selects_best_fit_window_and_closes_fullest_first():
    assert pack_sizes_into_windows([5, 7, 2, 6, 4], 10, 2, 1) == [[7, 2], [6, 4], [5]]
    assert pack_sizes_into_windows([5, 7, 2, 6, 4], 10, 2, 0) == [
        [7, 2, 1],
        [5, 5],
        [4],
    ]
    assert pack_sizes_into_windows([3, 25], 10, 2, 1) == [[10], [10], [3, 5]]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 50)), st.integers(1, 4), st.integers(0, 15))
def test_only_final_open_windows_exceed_max_padding(sizes, open_windows, max_padding):
    window_lengths = list(
        map(sum, pack_sizes_into_windows(sizes, 16, open_windows, max_padding))
    )
    assert sum(window_lengths) == sum(sizes) and max(window_lengths, default=0) <= 16
    assert all(length >= 16 - max_padding for length in window_lengths[:-open_windows])


def test_packs_each_token_once_with_at_most_one_underfilled_sequence(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "MERGE_BITS", 1)
    chunks = pack_documents(
        create_documents_df(spark, ROWS, 5),
        word_vocabulary(),
        256,
        open_windows=4,
        max_padding=3,
    ).collect()
    actual = [
        (chunk.doc_id, chunk.doc_tokens, *indexed_token)
        for chunk in chunks
        for indexed_token in enumerate(ids_of(chunk), chunk.start)
    ]
    expected = [
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in expected_encodings(word_vocabulary())
        for indexed_token in enumerate(ids)
    ]
    assert Counter(actual) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and chunk.length == len(ids_of(chunk))
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert all(253 <= length <= 256 for length in sorted(sequence_lengths.values())[1:])
