"""Exactly-once streaming sink for a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.store import TableStore, Transaction

BatchHandler = Callable[[Transaction, DataFrame], object]


def create_transactional_writer(
    store: TableStore, name: str, stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer that runs `handler` in one transaction per micro-batch. The caller sets a trigger and starts it.

    The batch ID is committed with the batch's changes, so a batch that Spark replays after a restart
    is detected and skipped. The checkpoint is kept in the store, under `name`, so that it stays in
    sync with the tables.
    """
    batch_id_key = f"stream/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as tx:
            last_batch_id = tx.marks.get(batch_id_key, -1)
            if batch_id == last_batch_id + 1:
                handler(tx, batch_df)
                tx.marks[batch_id_key] = batch_id
            elif batch_id == last_batch_id:
                # Stateful operators upstream only save their state if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint of {name} is at batch {batch_id}, but its tables at {last_batch_id}"
                )

    checkpoint_dir = f"{store.root}/checkpoints/{name}"
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
