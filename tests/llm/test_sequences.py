from collections import Counter

import numpy as np
import pytest

from bidloom.llm.packing import pack_documents, padded_sequences
from bidloom.llm.queries import word_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    make_document_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def pieces(spark):
    rows = make_document_rows(generate_text(n, n) for n in range(60)) + EDGE_CASE_ROWS
    return pack_documents(
        create_documents_df(spark, rows), word_vocabulary(), length=256
    )


def test_sequences_contain_all_chunks_followed_by_padding(pieces):
    actual = Counter()
    for row in padded_sequences(pieces, 256, pad_id=70_000).collect():
        *chunks, padding = np.split(
            np.frombuffer(row.ids, "<u4"), [*row.offsets[1:], row.n_tokens]
        )
        assert padding.tolist() == [70_000] * (256 - row.n_tokens)
        actual.update(
            (row.sequence_id, doc_id, chunk.tobytes())
            for doc_id, chunk in zip(row.doc_ids, chunks)
        )
    assert actual == collect_multiset(pieces, "sequence_id", "doc_id", "ids")


def test_oversized_sequence_raises_instead_of_truncating(pieces):
    with pytest.raises(Exception, match="more than 100 ids"):
        padded_sequences(pieces, 100).collect()


def test_empty_input_returns_no_sequences(pieces):
    assert padded_sequences(pieces.limit(0)).isEmpty()
