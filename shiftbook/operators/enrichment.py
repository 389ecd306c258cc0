"""Turning create events into order rows from the vendor's order document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.functions.time import business_day
from shiftbook.operators.common import point_bucket, reliable_checkpoint
from shiftbook.operators.orders import normalized, with_distance
from shiftbook.sources.documents import with_parsed_body


def next_fetches(events: DataFrame, times: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """``events(order_id, event_id, received_at)`` with ``fetched_at``: the first of their
    order's fetch ``times`` at or after the event, or NULL.

    The lookup runs in two levels and moves nothing but keys and times.  Within each
    time range of an order, a window carries fetches back to the events before them; across
    ranges, one row each carries the first fetch of the nearest later range.  So even an
    order with very many events is spread over as many tasks as it has ranges.
    """
    axis = events.select("order_id", "event_id", F.col("received_at").alias("_t"), F.lit(None).cast("timestamp").alias("_fetch")).unionByName(
        times.select("order_id", F.lit(None).cast("string").alias("event_id"), F.col("fetched_at").alias("_t"), F.col("fetched_at").alias("_fetch"))
    ).withColumns({"_range": point_bucket(F.col("_t"), range_seconds), "_is_event": F.col("_fetch").isNull()})
    # Latest first; a fetch at the very instant of an event counts.
    within = Window.partitionBy("order_id", "_range").orderBy(F.col("_t").desc(), "_is_event").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("order_id").orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = axis.groupBy("order_id", "_range").agg(F.min("_fetch").alias("_first")).select(
        "order_id", "_range", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    near = axis.withColumn("_near", F.last("_fetch", ignorenulls=True).over(within)).filter("_is_event")
    return near.join(carried, ["order_id", "_range"]).select(
        "order_id", "event_id", F.col("_t").alias("received_at"), F.coalesce("_near", "_later").alias("fetched_at"))


def document_for_events(events: DataFrame, docs: DataFrame, older: bool = True) -> DataFrame:
    """For each event, the usable document it would have fetched.

    The first usable fetch at or after the event's arrival, else (with
    ``older``) the latest one (ties: smallest body).  ``events`` needs ``event_id``, ``order_id``,
    ``merchant_id``, ``received_at``; ``docs`` comes from
    :func:`shiftbook.sources.documents.parse_order_docs`.  Events without a
    usable document keep NULL document columns.

    Fetches are chosen by their times alone; the documents themselves are
    shuffled once, as text, to be joined to the events that chose them.
    """
    usable = docs.filter("usable")
    # Read several times below; saved, so that the documents are not parsed for each.
    times = reliable_checkpoint(usable.select("order_id", "fetched_at").distinct())
    chosen = next_fetches(events, times)
    if older:
        latest = times.groupBy("order_id").agg(F.max("fetched_at").alias("_latest"))
        chosen = chosen.join(latest, "order_id", "left").withColumn("fetched_at", F.coalesce("fetched_at", "_latest")).drop("_latest")
    fetched = usable.groupBy("order_id", "fetched_at").agg(F.min("body").alias("body"))
    keys = ["order_id", "event_id", "received_at"]
    found = with_parsed_body(events.join(chosen, keys).join(fetched, ["order_id", "fetched_at"], "left"))
    return found.select(*events.columns, "fetched_at", F.col("body").alias("doc_body"), "d")


def enrich_orders(creates: DataFrame, docs: DataFrame, merchants: DataFrame,
                  settings: Settings = DEFAULT_SETTINGS, older: bool = True) -> DataFrame:
    """One row per create event: the order it produces, or ``ok = false``.

    An event fails when no usable document exists for its order or its store
    is unknown; ``error`` says which.  Order fields follow the document's
    alias rules; ``created_at`` falls back to the event's arrival; distance,
    zone and business day use the event's store.  ``doc_key`` is a hash of the
    chosen document's body; with ``fetched_at`` it finds that document again.
    """
    events = creates.select("event_id", "order_id", "merchant_id", "received_at")
    with_doc = document_for_events(events, docs, older)
    keyed = with_doc.withColumn("doc_key", F.when(F.col("doc_body").isNotNull(), F.xxhash64("doc_body")))
    flat = normalized(keyed, keep=("event_id", "merchant_id", "received_at", "fetched_at", "doc_key"))
    stores = merchants.select(
        F.col("merchant_id").alias("_m"), "default_start_time", "default_end_time"
    )
    joined = flat.join(stores, F.col("merchant_id") == F.col("_m"), "left")
    joined = with_distance(joined, merchants, settings=settings)
    has_doc = F.col("doc_key").isNotNull()
    known = F.col("_m").isNotNull()
    ok = has_doc & known
    created = F.coalesce(F.col("created_at"), F.col("received_at"))
    error = (
        F.when(~has_doc, F.concat(F.lit("no usable order document for order "), F.col("order_id").cast("string")))
        .when(~known, F.concat(F.lit("unknown merchant "), F.coalesce(F.col("merchant_id"), F.lit("NULL"))))
    )
    order_fields = [
        "uid", "display_id", "order_type", "sales_channel", "status", "cancellation_reason",
        "total_value", "delivery_fee", "customer_id", "customer_name", "customer_phone",
        "customer_orders_count", "delivery_neighborhood", "delivery_city", "n_items", "n_payments",
        "distance_km", "distance_zone", "fetched_at", "doc_key",
    ]
    return joined.select(
        "event_id",
        "order_id",
        ok.alias("ok"),
        "merchant_id",
        F.when(ok, business_day(created, F.col("default_start_time"), F.col("default_end_time"), settings)).alias(
            "operation_day"
        ),
        F.when(ok, created).alias("created_at"),
        *[F.when(ok, F.col(c)).alias(c) for c in order_fields],
        F.when(ok, F.concat(F.lit(settings.source_event_prefix), F.col("order_id").cast("string"))).alias(
            "source_event_id"
        ),
        "received_at",
        error.alias("error"),
    )
