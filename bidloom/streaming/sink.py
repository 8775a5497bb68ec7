"""Exactly-once delivery of micro-batches to a mart.

Fact rows can arrive arbitrarily late and must still be counted, so no watermark could safely evict state from
Spark's state store. Streams keep their state in mart tables instead, and each batch appends to them.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bidloom.sources.mart import Draft, Mart
from bidloom.streaming.live import LiveTable
from bidloom.tables import Table


def start_stream(
    mart: Mart,
    table: Table | LiveTable,
    stream_df: DataFrame,
    process_batch: Callable[[Draft, DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Start the query that maintains ``table``, calling ``process_batch`` once per micro-batch of ``stream_df``.

    With an ``interval`` such as ``"5 minutes"`` it runs until stopped; otherwise it stops after processing all
    available data. Restarting on the same mart resumes from the checkpoint. The batch id is committed atomically
    with the batch's writes, so a batch that Spark replays after a failure is detected and skipped.
    """
    batch_id_key = f"stream/{table.name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        txn = mart.begin()
        last_batch_id = txn.marks.get(batch_id_key, -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{table.name} holds batch {last_batch_id}, but its checkpoint offers {batch_id}"
            )
        process_batch(txn, batch)
        txn.marks[batch_id_key] = batch_id
        txn.commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{mart.root}/_streams/{table.name}"
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )
