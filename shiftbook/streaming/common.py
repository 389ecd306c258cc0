"""What the streams share: starting a query that keeps its state in RocksDB."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_keyed(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts ``stream``, an aggregation by key, and gives ``step`` the keys that
    each micro-batch changed.

    The state lives in RocksDB, on the executors' disks and in the
    checkpoint, so it may outgrow their memory.  A query takes the session's
    setting as it starts; afterwards the session has its own again."""
    conf = stream.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)
    try:
        writer = stream.writeStream.outputMode("update").foreachBatch(step).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()
    finally:
        conf.set(PROVIDER, before)
