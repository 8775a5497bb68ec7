"""Tokenize text inside Spark tasks. Token ids are packed into binary values as little-endian uint32."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bidloom.llm.batches import binary_array, flatten_bytes, slice_batches, split_words

ID_TYPE = np.dtype("<u4")
REMEMBERED_BYTES = 56 << 20
WORD_MARK = " ~ "


class Vocabulary(NamedTuple):
    """The path to a ``tokenizers`` file and the end-of-document token id."""

    path: str
    end_id: int
    drops_spaces: bool = False
    """Whether the tokenizer always splits on whitespace and discards it, which allows caching token ids per word."""


def smallest_id_type(vocabulary: Vocabulary) -> np.dtype:
    max_id = max(
        vocabulary.end_id, *Tokenizer.from_file(vocabulary.path).get_vocab().values()
    )
    return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE


def make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[pa.Array, pa.Array]]]:
    """Build a task function that maps ``(doc_id, text)`` batches to document and token ids. Text must not be null."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    empty_cache = {"words": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
    # Each worker reuses its copy of a broadcast variable, so the word cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, empty_cache))
    end_token_bytes = np.array(vocabulary.end_id, ID_TYPE).tobytes()

    def encode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_tokenizer, cache = broadcast_state.value
        for batch in slice_batches(batches, "text", 4 << 20):
            if vocabulary.drops_spaces:
                ids = _encode_by_word(
                    worker_tokenizer, cache, batch["text"].cast(pa.string())
                )
            else:
                ids = _encode(worker_tokenizer, batch["text"].to_pylist())
            yield batch["doc_id"], pc.binary_join_element_wise(
                ids, end_token_bytes, b""
            )

    return encode


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    encodings = (
        e
        for batch in batched(texts, 256)
        for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )
    return pa.array(
        [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> Iterator[pa.Array]:
    """Encode each batch of words as one delimited string, then split the token ids on the delimiter.

    Falls back to encoding words separately if the delimiter is not a single token or its id occurs within a word.
    """
    delimiter_ids = tokenizer.encode(WORD_MARK, add_special_tokens=False).ids
    for batch in batched(words, 512):
        ids = flatten_bytes(_encode(tokenizer, [WORD_MARK.join([*batch, ""])]))[0].view(
            ID_TYPE
        )
        delimiter_indices = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) == 1 and len(delimiter_indices) == len(batch):
            yield binary_array(
                np.delete(ids, delimiter_indices),
                np.append(0, delimiter_indices - np.arange(len(batch))),
            )
        else:
            yield _encode(tokenizer, batch)


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[str, pa.Array], texts: pa.Array
) -> pa.Array:
    """Encode texts word by word. ``cache`` holds encoded ``words`` and their ``ids``, and is updated in place."""
    words, word_offsets = split_words(texts)
    dict_encoded = words.dictionary_encode()
    matches = (
        pc.index_in(cache["words"], dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    cache_indices = np.full(len(dict_encoded.dictionary), -1)
    cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    new_words = dict_encoded.dictionary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cache["words"]) + np.arange(len(new_words))
    new_ids = _encode_words(tokenizer, new_words.to_numpy(zero_copy_only=False))
    cache.update(
        words=pa.concat_arrays([cache["words"], new_words]),
        ids=pa.concat_arrays([cache["ids"], *new_ids]),
    )

    data, offsets = flatten_bytes(
        cache["ids"].take(cache_indices).take(dict_encoded.indices)
    )
    if (cache_bytes := cache["words"].nbytes + cache["ids"].nbytes) > REMEMBERED_BYTES:
        # Evict the newest entries, since frequent words tend to be cached early.
        cache.update(
            {
                name: values[: len(values) * REMEMBERED_BYTES // cache_bytes * 3 // 4]
                for name, values in cache.items()
            }
        )
    return binary_array(data, offsets[word_offsets])
