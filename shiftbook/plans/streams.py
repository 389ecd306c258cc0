"""Streaming jobs over the landed webhook posts of a data folder.

Both run the stream to completion (``availableNow``) from a checkpoint under
the storage root and return the resulting table.  Run again with the same
checkpoint, they resume where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftbook.operators.events import first_landed
from shiftbook.operators.lifecycle import fold_by_event_time
from shiftbook.sinks.storage import new_location
from shiftbook.streaming import ingest, order_state

# A stream source must be a folder or a pattern; this one also matches a table that is a single file.
POSTS = "webhook_posts[.]parquet"


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_location(spark, "stream_ingest")
    q = ingest.start_ingest(
        spark, f"{data_dir}/{POSTS}", f"{base}/inbox", f"{base}/quarantine", f"{base}/_checkpoint"
    )
    q.awaitTermination()
    return first_landed(spark.read.parquet(f"{base}/inbox")).select(
        "event_id", "order_id", "event_type", "order_status", "merchant_id", "payload", "received_at"
    )


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order state with couriers, updates applied as they arrive."""
    return streamed_state(spark, data_dir, order_state.by_arrival(data_dir))


def event_time_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order state by when things happened; a late event corrects what was stored."""
    return streamed_state(spark, data_dir, fold_by_event_time)


def streamed_state(spark: SparkSession, data_dir: str, fold) -> DataFrame:
    """Streams the posts into an inbox, and the inbox into order state."""
    base = new_location(spark, "stream_orders")
    ingest.start_ingest(
        spark, f"{data_dir}/{POSTS}", f"{base}/inbox", f"{base}/quarantine", f"{base}/_checkpoint"
    ).awaitTermination()
    order_state.start_order_state(spark, f"{base}/inbox", f"{base}/state", f"{base}/_state_checkpoint", fold).awaitTermination()
    return order_state.current_state(spark, f"{base}/state")
