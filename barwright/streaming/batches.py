"""Start streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch, label)`` for each micro-batch, checkpointing under ``path``.

    The label is an idempotency key: on restart, Spark replays the unfinished batch with the same
    label, and tables that already committed it skip the write. With a trigger ``interval`` such as
    ``"1 minute"`` the query keeps running; without one it processes the available data and stops.
    """

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}:{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_with_label).trigger(**trigger)
    return writer.option("checkpointLocation", f"{path}/offsets").start()
