"""Continuous order state from the event inbox.

The stream of newly landed events (see :mod:`shiftbook.streaming.ingest`) is
collected by order.  The state store holds each order's few events as small records, without
their payloads, so a micro-batch folds only the orders that it touches and never
reads the inbox again.  The batch operators do the folding, so a stream and a batch agree.

When an earlier copy of an event replaces the one known so far, both the order
it names and the order that the old copy named are folded anew.

Each micro-batch writes the orders it changed to a folder of its own.  The
current state of an order is its row from the greatest batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.operators import events, lifecycle, orders
from shiftbook.operators.common import reliable_checkpoint
from shiftbook.operators.enrichment import enrich_orders
from shiftbook.sinks.storage import make_folder, write_once
from shiftbook.sources import documents, webhooks
from shiftbook.sources.tables import Inputs
from shiftbook.streaming.common import start_keyed
from shiftbook.streaming.ingest import INBOX_SCHEMA

STATE_COLUMNS = (
    "order_id", "status", "status_changed_at", "delivered_at", "cancelled_at", "delivery_man_name",
)


def order_events(spark: SparkSession, inbox_path: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All events of each order that a micro-batch touches, kept as streaming state."""
    landed = spark.readStream.schema(INBOX_SCHEMA).parquet(make_folder(spark, inbox_path))
    posts = landed.select("received_at", F.col("payload").alias("body"), "other_orders", "batch_id")
    told = events.classified(webhooks.valid_posts(posts, settings, keep=("other_orders", "batch_id")))
    event = F.struct("event_id", "batch_id", F.col("order_id").alias("owner"), "merchant_id", "action", "told_status", "event_at",
                     "received_at", "cancellation_reason")
    named = F.array_union(F.array("order_id"), "other_orders")
    return told.select(F.explode(named).alias("order_id"), event.alias("event")).groupBy("order_id").agg(F.collect_set("event").alias("events"))


def latest_events(changed: DataFrame) -> DataFrame:
    """One row per event of the ``changed`` orders: its first copy, if that names the order."""
    each = changed.select("order_id", F.explode("events").alias("event"))
    # A copy lands after another one only when it is the earlier of the two.
    last = each.groupBy("order_id", "event.event_id").agg(F.max_by("event", "event.batch_id").alias("event"))
    return last.filter("event.owner = order_id").select("order_id", "event.*").drop("owner", "batch_id")


def by_arrival(data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> Callable[[DataFrame], DataFrame]:
    """Folds events in the order of their arrival, with the documents and couriers of ``data_dir``."""

    def fold(log: DataFrame) -> DataFrame:
        t, touched = Inputs(log.sparkSession, data_dir), log.select("order_id").distinct()
        routed = events.routed(log)
        # Read for the times of fetches and for the documents; saved, so that they are parsed once.
        docs = reliable_checkpoint(documents.usable_order_docs(t.order_docs.join(touched, "order_id", "left_semi")))
        enriched = reliable_checkpoint(enrich_orders(routed.filter(F.col("action") == "create"), docs, t.merchants, settings))
        updates = lifecycle.applied_updates(routed, lifecycle.created_orders(enriched))
        state = lifecycle.fold_orders(lifecycle.first_creates(enriched), updates, settings)
        dashboards = documents.latest_usable_dashboard_docs(t.dashboard_docs.join(touched, "order_id", "left_semi"))
        return lifecycle.attach_couriers(state, orders.extract_couriers(dashboards), settings).select(*STATE_COLUMNS)

    return fold


def start_order_state(spark: SparkSession, inbox_path: str, state_path: str, checkpoint: str, fold: Callable[[DataFrame], DataFrame],
                      available_now: bool = True, settings: Settings = DEFAULT_SETTINGS):
    """Starts the order-state query, which gives the events of changed orders to
    ``fold`` and keeps what it returns; returns the ``StreamingQuery``."""

    def step(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            state = fold(latest_events(changed)).withColumn("known", F.lit(True))
            # An order may lose its only event to another order; its row then says that there is none.
            write_once(changed.select("order_id").join(state, "order_id", "left"), f"{state_path}/batch_id={batch_id}")
        finally:
            changed.unpersist()

    return start_keyed(order_events(spark, inbox_path, settings), step, checkpoint, available_now)


def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Each order's row from the latest micro-batch that touched it."""
    rows = spark.read.parquet(state_path)
    latest = F.max_by(F.struct(*[c for c in rows.columns if c not in ("order_id", "batch_id")]), F.col("batch_id"))
    return rows.groupBy("order_id").agg(latest.alias("_s")).filter("_s.known").select("order_id", "_s.*").drop("known")
