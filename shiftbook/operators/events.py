"""Event intake: first-arrival deduplication, routing and the pending backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.functions.time import parse_instant
from shiftbook.operators.common import desc_ts, first_per_key, global_rank, reliable_checkpoint
from shiftbook.sources import webhooks

INBOX_COLUMNS = (
    "event_id", "order_id", "event_type", "order_status", "merchant_id", "payload",
    "received_at", "status", "processing_attempts",
)


def first_arrival_key():
    """Earliest arrival first; equal arrival times go to the smallest body."""
    return F.struct(F.col("received_at").alias("r"), F.col("body").alias("b"))


def dedupe_events(valid: DataFrame) -> DataFrame:
    """One row per ``event_id``: its first arrival, and how many other copies came.

    The key is kept forever, so later copies (identical or changed, minutes or
    days later) are all dropped; rerunning over old plus new posts gives the
    same rows.
    """
    cols = [c for c in valid.columns if c not in ("event_id", "body")]
    packed = F.struct(*[F.col(c) for c in cols])
    # The body rides only in the ordering key (it breaks arrival-time ties).
    first = F.min(F.struct(first_arrival_key().alias("k"), packed.alias("v")))
    return valid.groupBy("event_id").agg(
        first.alias("_row"),
        (F.count("*") - 1).alias("duplicates"),
    ).select("event_id", "_row.v.*", F.col("_row.k.b").alias("body"), "duplicates")


def inbox_rows(deduped: DataFrame) -> DataFrame:
    """Inbox shape of deduplicated posts: every event lands as ``pending``."""
    return deduped.select(
        "event_id",
        "order_id",
        "event_type",
        "order_status",
        "merchant_id",
        F.col("body").alias("payload"),
        "received_at",
        F.lit("pending").alias("status"),
        F.lit(0).alias("processing_attempts"),
    )


def classified(deduped: DataFrame) -> DataFrame:
    """``deduped`` with ``told_status``, ``action`` and ``event_at``.

    The told status is ``order_status`` when non-empty, else ``new_status``,
    lower-cased and stripped of surrounding white space.  The event time is
    ``created_at``, else ``timestamp``, else the arrival time.
    """
    os_, et = F.col("order_status"), F.col("event_type")
    raw = F.when(os_.isNotNull() & (os_ != ""), os_).otherwise(F.col("new_status"))
    told = F.col("told_status")
    action = (
        F.when(et == "ORDER_CREATED", "create")
        .when(et == "ORDER_STATUS_UPDATED", F.when(F.coalesce(told, F.lit("")) != "", "update").otherwise("noop"))
        .otherwise("ignored")
    )
    ca = F.col("created_at_text")
    ev_text = F.when(ca.isNotNull() & (ca != ""), ca).otherwise(F.col("timestamp_text"))
    return (
        deduped.withColumn("told_status", F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")))
        .withColumn("action", action)
        .withColumn("event_at", F.coalesce(parse_instant(ev_text), F.col("received_at")))
    )


def route_events(deduped: DataFrame) -> DataFrame:
    """Classifies each event as ``create``, ``update``, ``noop`` or ``ignored``;
    only updates carry a new status and a cancellation reason."""
    return routed(classified(deduped))


def routed(told: DataFrame) -> DataFrame:
    """:func:`classified` events in the shape of :func:`route_events`."""
    is_update = F.col("action") == "update"
    return told.select(
        "event_id",
        "order_id",
        "merchant_id",
        "action",
        F.when(is_update, F.col("told_status")).alias("new_status"),
        "event_at",
        "received_at",
        F.when(is_update, F.col("cancellation_reason")).alias("cancellation_reason"),
    )


def route_first_arrivals(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """:func:`route_events` of each event's first arrival, saved, without moving bodies.

    A body decides only between copies of an event that arrived at the same
    instant and say different things.  Those few posts are looked up again; all
    others are chosen by arrival time from their routed fields alone.
    """
    told = route_events(webhooks.valid_posts(posts, settings))
    fields = [c for c in told.columns if c not in ("event_id", "received_at")]
    # Both are among the earliest copies: the one with the smallest fields and the one with the greatest.
    least = F.min(F.struct("received_at", F.struct(*fields).alias("said")))
    greatest = F.max(F.struct(desc_ts("received_at").alias("t"), F.struct(*fields).alias("said")))
    firsts = reliable_checkpoint(told.groupBy("event_id").agg(least.alias("_a"), greatest.alias("_b")).select(
        "event_id", "_a.received_at", "_a.said.*", (F.col("_a.said") != F.col("_b.said")).alias("_tied")))
    tied = firsts.filter("_tied").select("event_id", "received_at")
    if tied.isEmpty():
        return firsts.select(*told.columns)
    at_once = posts.join(tied.select("received_at").distinct(), "received_at", "left_semi")
    copies = webhooks.valid_posts(at_once, settings).join(tied, ["event_id", "received_at"], "left_semi")
    by_body = reliable_checkpoint(route_events(dedupe_events(copies)))
    return firsts.filter(~F.col("_tied")).select(*told.columns).unionByName(by_body)


def order_timeline(deduped: DataFrame) -> DataFrame:
    """Every status an order went through, in the order things happened, with
    the minutes it stayed in each.

    Events of equal status in a row are one stay; a status that returns later
    is a new one.  Events without a status are left out, but a creation without
    one is ``pending``.  The spelling ``canceled`` counts as ``cancelled``.
    """
    status = F.coalesce(F.nullif("told_status", F.lit("")), F.lit("pending"))
    moved = classified(deduped).filter(F.col("action").isin("create", "update")).withColumn(
        "status", F.when(status == "canceled", "cancelled").otherwise(status)
    )
    in_time = Window.partitionBy("order_id").orderBy("event_at", "received_at", "event_id")
    first = moved.withColumn("_before", F.lag("status").over(in_time)).filter(~F.col("_before").eqNullSafe(F.col("status")))
    ended = F.lead("event_at").over(in_time)
    return first.select(
        "order_id", F.row_number().over(in_time).alias("position"), "merchant_id", "status", F.col("event_at").alias("started_at"),
        ended.alias("ended_at"), ((F.unix_micros(ended) - F.unix_micros("event_at")) / 60_000_000).alias("minutes"),
    )


def first_landed(inbox: DataFrame) -> DataFrame:
    """The inbox with the earliest post of each event (ties: smallest payload),
    whichever landed first."""
    return first_per_key(inbox, ["event_id"], F.struct(F.col("received_at").alias("r"), F.col("payload").alias("b"))).select(*inbox.columns)


def pending_events(inbox: DataFrame, as_of, n: int | None = None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The backlog at ``as_of``: pending events under the attempt limit, oldest first.

    With ``n`` only the first ``n`` are returned (a distributed top-n); without
    it every event is ranked by a distributed global sort.
    """
    backlog = inbox.filter(
        (F.col("status") == "pending")
        & (F.col("processing_attempts") < settings.max_attempts)
        & (F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    ).select("event_id", "order_id", "event_type", "order_status", "received_at", "processing_attempts")
    order = [F.col("received_at").asc(), F.col("event_id").asc()]
    if n is not None:
        top = backlog.orderBy(*order).limit(n)
        return global_rank(top, order).select("rank", *[c for c in backlog.columns])
    return global_rank(backlog, order).select("rank", *[c for c in backlog.columns])
