"""Start checkpointed streaming queries with an available-now or processing-time trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rxlake.operators.frames import cached
from rxlake.storage.lake import Lake
from rxlake.streaming.first_seen import Indexes, apply_index_rows, with_index_rows

BatchHandler = Callable[[Lake, DataFrame, int], None]

# Set on a stream's private session. Compressing rows that are cached for one batch costs more than
# parsing them, and a small batch should not be written as one file per shuffle partition.
_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Unless the session overrides these, keep state off-heap and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_checkpointed_writer(
    lake: Lake, stream: DataFrame, name: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from its checkpoint.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as "1 minute".
    """
    writer = stream.writeStream.option("checkpointLocation", lake.checkpoint(name))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    lake: Lake,
    stream: DataFrame,
    name: str,
    handler: BatchHandler,
    every: str | None,
    indexes: Indexes | None = None,
) -> StreamingQuery:
    """Call ``handler(lake, batch, version)`` on each micro-batch, adding a first-seen column per index.

    The handler reads its tables as of ``version - 1`` and writes them as ``version``. A batch that is
    retried after a restart therefore sees the same state and skips the writes it already committed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for setting, value in _BATCH_SETTINGS.items():
            batch.sparkSession.conf.set(setting, value)
        with cached(batch):
            if indexes:
                # Materialize the batch: state is only committed once every partition has been computed.
                batch.count()
                batch = apply_index_rows(batch, indexes)
            handler(Lake(batch.sparkSession, lake.root), batch, batch_id + 1)

    if indexes:
        stream = with_index_rows(stream, indexes)
        for setting, value in _STATE_STORE_SETTINGS.items():
            lake.spark.conf.set(setting, lake.spark.conf.get(setting, value))
    return (
        build_checkpointed_writer(lake, stream, name, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
