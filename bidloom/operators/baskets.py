"""Item co-occurrence counts for market basket analysis."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow
from pyspark.sql import DataFrame

# Chunk size that keeps each matrix multiplication small and its counts exact in float32.
BASKETS_PER_PRODUCT = 4096


def count_co_occurrences(baskets: DataFrame, items: Collection[int]) -> DataFrame:
    """Count the baskets containing each co-occurring item pair, as ``(item_a, item_b, baskets)``.

    ``baskets`` has a single array column whose values must all be in ``items``, a code list that does not grow
    with the data. Instead of exploding baskets into pairs, each task computes ``X.T @ X`` for its basket-by-item
    incidence matrix ``X``. The size of that product depends only on the code list.
    """
    codes = np.array(sorted(items), np.int64)

    def count_partition(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        counts = np.zeros((len(codes), len(codes)), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BASKETS_PER_PRODUCT):
                chunk = batch.column(0).slice(start, BASKETS_PER_PRODUCT)
                row_indices = np.repeat(
                    np.arange(len(chunk)), chunk.value_lengths().fill_null(0)
                )
                incidence = np.zeros((len(chunk), len(codes)), np.float32)
                incidence[row_indices, np.searchsorted(codes, chunk.flatten())] = 1
                counts += (incidence.T @ incidence).astype(np.int64)
        a, b = counts.nonzero()
        yield pyarrow.record_batch(
            {"item_a": codes[a], "item_b": codes[b], "baskets": counts[a, b]}
        )

    partial_counts = baskets.mapInArrow(
        count_partition, "item_a long, item_b long, baskets long"
    )
    return (
        partial_counts.groupBy("item_a", "item_b")
        .sum("baskets")
        .toDF(*partial_counts.columns)
    )
