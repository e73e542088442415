"""Write a stream to a table, committing each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.sources.tables import Table


def is_batch_committed(table: Table, progress: dict) -> bool:
    """Return whether the batch in ``progress``, or a later one, has already been committed to the table."""
    return table.notes().get("last_batch", -1) >= progress["last_batch"]


def catch_up(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame, dict], None]
) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint.

    ``process_batch`` receives a micro-batch and progress metadata, which it must commit with its change to the
    table. Spark may replay the last batch after a restart, and the metadata shows whether it was already committed.
    A dropped or truncated table is rebuilt from the start of the stream.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        progress = {"last_batch": batch_id}
        if not is_batch_committed(table, progress):
            process_batch(batch_df, progress)

    checkpoint_path = f"{table.path}/stream{table.generation() or ''}"
    writer = stream_df.writeStream.foreachBatch(process_if_uncommitted).option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
