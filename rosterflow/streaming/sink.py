"""Commit each micro-batch of a stream to a warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.sources.warehouse import Transaction, Warehouse


def build_transactional_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build an unstarted writer that calls `write_batch` in one transaction per micro-batch.

    The commit also records the batch ID, which makes writes idempotent: if Spark retries a batch
    after a failure just after its commit, nothing is written twice. The checkpoint is stored
    inside the warehouse so that it always stays with the data.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if batch_id > transaction.batches.get(name, -1):
                write_batch(transaction, batch_df)
                transaction.batches[name] = batch_id
            else:
                # The stream's state store advances only if the batch is evaluated.
                batch_df.write.format("noop").mode("overwrite").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the stream, process all available data and wait for it to terminate."""
    writer.trigger(availableNow=True).start().awaitTermination()
