"""Continuous event intake from a stream of webhook posts.

The first copy of every event is a streaming minimum by event id that is kept
for ever.  A micro-batch looks up the keys of its own posts in the state, never
the inbox, so it costs the same however long the history is.  Each writes the
events whose first copy it brought to a folder of its own in the inbox; a
batch replayed after a restart finds that done.

Files may be read in any order.  When an earlier copy comes in later, it is
written too, and :func:`shiftbook.operators.events.first_landed` takes the earliest.
Rejected posts go through the same aggregation, by their content, to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.sinks.storage import write_once
from shiftbook.sources import webhooks
from shiftbook.streaming.common import start_keyed

POST_SCHEMA = "received_at timestamp, body string"
#: ``other_orders`` are orders that other copies of the event name.
INBOX_SCHEMA = ("event_id string, order_id bigint, event_type string, order_status string, merchant_id string, payload string, "
                "received_at timestamp, status string, processing_attempts int, other_orders array<bigint>, batch_id bigint")


def post_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Webhook posts landed as Parquet files in folder ``source`` (optionally
    only file names matching ``file_glob``), read as a stream."""
    reader = spark.readStream.schema(POST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def first_copies(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The events, and the rejected posts, whose first copy came with this micro-batch."""
    parsed = webhooks.parse_posts(posts, settings).withColumn("read_at", F.current_timestamp())
    valid = F.col("reject_reason").isNull()
    keys = [F.when(valid, F.col("event_id")).alias("event_id"), "reject_reason", F.when(~valid, F.col("received_at")).alias("rejected_at"),
            F.when(~valid, F.sha2("body", 256)).alias("rejected_body")]
    # Both uses of the current time give the start of the micro-batch.  Of equal copies the one read first stays.
    copy = F.struct("received_at", "body", "order_id", "event_type", F.col("e.order_status").alias("order_status"), "merchant_id",
                    "byte_length", "read_at")
    first = parsed.groupBy(*keys).agg(F.min(copy).alias("first"), F.collect_set("order_id").alias("orders"))
    return first.filter(F.col("first.read_at") == F.current_timestamp())


def start_ingest(spark: SparkSession, source: str, inbox_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None, file_glob: str | None = None,
                 settings: Settings = DEFAULT_SETTINGS):
    """Starts the intake query; returns the ``StreamingQuery``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted = batch.filter("reject_reason IS NULL").select(
                "event_id", "first.order_id", "first.event_type", "first.order_status", "first.merchant_id",
                F.col("first.body").alias("payload"), "first.received_at", F.lit("pending").alias("status"),
                F.lit(0).alias("processing_attempts"), F.array_except("orders", F.array("first.order_id")).alias("other_orders"))
            write_once(accepted, f"{inbox_path}/batch_id={batch_id}")
            rejected = batch.filter("reject_reason IS NOT NULL").select("first.received_at", "first.body", "first.byte_length", "reject_reason")
            write_once(rejected, f"{quarantine_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return start_keyed(first_copies(post_stream(spark, source, max_files_per_trigger, file_glob), settings), land, checkpoint, available_now)
