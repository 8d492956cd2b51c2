"""Start streaming queries that write their micro-batches to the warehouse.

Spark replays the last micro-batch after a failure, so every handler must be idempotent. No stream
uses a watermark, so late-arriving sales are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.publishing import refresh_publications
from shelfcast.sources.warehouse import Warehouse

# State has one entry per item, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch`, resuming from checkpoint `name`.

    If `every` is a trigger interval such as "5 minutes", the query runs until stopped. If None, it
    processes the available data and exits. State uses RocksDB unless the session sets a provider.
    """

    def process_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        refresh_publications(warehouse)

    conf = stream_df.sparkSession.conf
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_CONFIG.items()
        if not conf.get(key, None)
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").trigger(**trigger)
    writer = writer.option("checkpointLocation", warehouse.checkpoint_path(name))
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        return writer.foreachBatch(process_and_publish).start()
    finally:
        for key in defaults:
            conf.unset(key)
