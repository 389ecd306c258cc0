"""Order state: folding status updates into each order's current row.

The fold is an aggregate per order (``max_by`` keyed on arrival order), so
Spark combines partial results before the shuffle and no order's history is
ever sorted in one task.  The same change log also yields *versions*: the
state after each update together with the interval during which it was
current, used to rebuild point-in-time snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.operators.common import first_per_key

ORDER_STATE_COLUMNS = (
    "order_id", "merchant_id", "created_at", "status", "status_changed_at", "confirmed_at", "ready_at",
    "released_at", "waiting_to_catch_at", "canceling_at", "cancelled_at", "closed_at", "delivered_at",
    "cancellation_reason", "updated_at",
)

#: What :func:`attach_couriers` adds to an order.
COURIER_COLUMNS = ("delivery_man_id", "delivery_man_name", "delivery_man_phone", "delivery_route", "api_dashboard_response")
#: What :func:`order_versions` needs of enriched creates.
VERSION_INPUTS = ("order_id", "event_id", "ok", "merchant_id", "operation_day", "order_type", "created_at", "status", "received_at")


def first_creates(enriched: DataFrame) -> DataFrame:
    """The first successful create of each order, in (arrival, event id) order."""
    ok = enriched.filter("ok")
    order = F.struct(F.col("received_at").alias("r"), F.col("event_id").alias("e"))
    return first_per_key(ok, ["order_id"], order)


def created_orders(enriched: DataFrame) -> DataFrame:
    """``order_id`` and ``received_at`` of :func:`first_creates`, without moving whole order rows."""
    return enriched.filter("ok").groupBy("order_id").agg(F.min("received_at").alias("received_at"))


def applied_updates(routed: DataFrame, creates: DataFrame) -> DataFrame:
    """Status updates that apply: those arriving at or after their order's creation.

    ``creates`` needs no more than the columns of :func:`created_orders`.
    """
    ups = routed.filter(F.col("action") == "update").select(
        "order_id", "event_id", "received_at", "event_at", "new_status", "cancellation_reason"
    )
    born = creates.select("order_id", F.col("received_at").alias("_created_received_at"))
    return ups.join(born, "order_id").filter(F.col("received_at") >= F.col("_created_received_at")).drop(
        "_created_received_at"
    )


def fold_orders(creates: DataFrame, updates: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Current state of every created order after applying its updates."""
    seq = F.struct(F.col("received_at").alias("r"), F.col("event_id").alias("e"))
    status = F.col("new_status")
    aggs = [
        F.max_by(F.struct("new_status", "event_at"), seq).alias("_last"),
        F.max("received_at").alias("_last_received"),
        F.max(status == settings.released_status).alias("_released"),
        F.max_by(
            "cancellation_reason",
            F.when(status.isin(*settings.reason_statuses) & F.col("cancellation_reason").isNotNull(), seq),
        ).alias("_reason"),
    ]
    for st, col in settings.milestones:
        aggs.append(F.max_by("event_at", F.when(status == st, seq)).alias(col))
    folded = updates.groupBy("order_id").agg(*aggs)
    joined = creates.join(folded, "order_id", "left")
    milestone_cols = [c for _, c in settings.milestones]
    return joined.select(
        *[c for c in creates.columns if c not in ("status", "cancellation_reason")],
        F.coalesce(F.col("_last.new_status"), F.col("status")).alias("status"),
        F.col("_last.event_at").alias("status_changed_at"),
        *milestone_cols,
        F.coalesce(F.col("_reason"), F.col("cancellation_reason")).alias("cancellation_reason"),
        F.coalesce(F.col("_last_received"), F.col("received_at")).alias("updated_at"),
        F.coalesce(F.col("_released"), F.lit(False)).alias("released_seen"),
    )


def fold_by_event_time(told: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """State of every order by when things happened, not when word of them arrived.

    ``told`` are events from :func:`shiftbook.operators.events.classified`, each once.
    An order's creations and updates are sorted by event time, then arrival,
    then id, so any order of arrival gives the same state.  ``canceled`` counts as
    ``cancelled``, and a creation without a status as ``pending``.
    ``late_events`` counts events that arrived after one that follows them.
    """
    told_status = F.coalesce(F.nullif("told_status", F.lit("")), F.lit("pending"))
    moved = told.filter(F.col("action").isin("create", "update")).withColumn(
        "status", F.when(told_status == "canceled", settings.cancelled_status).otherwise(told_status))
    later = Window.partitionBy("order_id").orderBy(F.desc("event_at"), F.desc("received_at"), F.desc("event_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    moved = moved.withColumn("late", F.coalesce(F.min("received_at").over(later) < F.col("received_at"), F.lit(False)))
    place = F.struct("event_at", "received_at", "event_id")
    names = {"canceled": settings.cancelled_status}
    explained = (F.col("action") == "update") & F.col("status").isin(*[names.get(s, s) for s in settings.reason_statuses])
    last = F.max_by(F.struct("status", "event_at"), place)
    return moved.groupBy("order_id").agg(
        F.min_by("merchant_id", place).alias("merchant_id"),
        last["status"].alias("status"),
        last["event_at"].alias("status_changed_at"),
        *[F.max(F.when(F.col("status") == names.get(s, s), F.col("event_at"))).alias(column) for s, column in settings.milestones],
        F.max_by("cancellation_reason", F.when(explained & F.col("cancellation_reason").isNotNull(), place)).alias("cancellation_reason"),
        F.count_if("late").alias("late_events"),
    )


def attach_couriers(orders: DataFrame, couriers: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Courier fields on delivery orders that reached ``released``; NULL elsewhere.

    ``couriers`` is :func:`shiftbook.operators.orders.extract_couriers` output.
    """
    takes = (F.col("order_type") == settings.default_order_type) & F.col("released_seen")
    c = couriers.select(
        "order_id",
        F.col("delivery_man_id").alias("_cid"),
        F.col("delivery_man_name").alias("_cname"),
        F.col("delivery_man_phone").alias("_cphone"),
        F.col("delivery_route").alias("_croute"),
        F.col("api_dashboard_response").alias("_cbody"),
    )
    joined = orders.join(c, "order_id", "left")
    return joined.select(
        *orders.columns,
        F.when(takes, F.col("_cid")).alias("delivery_man_id"),
        F.when(takes, F.col("_cname")).alias("delivery_man_name"),
        F.when(takes, F.col("_cphone")).alias("delivery_man_phone"),
        F.when(takes, F.col("_croute")).alias("delivery_route"),
        F.when(takes, F.col("_cbody")).alias("api_dashboard_response"),
    )


def order_versions(creates: DataFrame, updates: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every state an order passed through, with ``[valid_from, valid_to)``.

    Version 0 is the created order; each update that arrives at or after it starts a
    new version at its arrival time.  Milestones and the released flag carry forward.
    A window per order orders its few changes; no key spans more than one
    order's history.  Creations and ``updates`` meet in that window alone, so updates need
    not be joined to their orders before, and those of unknown orders drop out there.
    """
    base_cols = ["order_id", "merchant_id", "operation_day", "order_type", "created_at"]
    v0 = creates.select(
        *base_cols,
        F.col("received_at").alias("valid_from"),
        F.lit(0).alias("_step"),
        F.lit("").alias("_event_id"),
        F.col("status").alias("new_status"),
        F.lit(None).cast("timestamp").alias("event_at"),
    )
    vu = updates.select(
        "order_id",
        F.col("received_at").alias("valid_from"),
        F.lit(1).alias("_step"),
        F.col("event_id").alias("_event_id"),
        "new_status",
        "event_at",
    )
    w = Window.partitionBy("order_id").orderBy("valid_from", "_step", "_event_id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log = v0.unionByName(vu, allowMissingColumns=True).withColumn("_created", F.max(F.col("_step") == 0).over(run)).filter("_created")
    # The creation is now each order's first row.
    cols = {c: F.first(c).over(run) for c in base_cols if c != "order_id"}
    for st, col in settings.milestones:
        cols[col] = F.last(F.when(F.col("new_status") == st, F.col("event_at")), ignorenulls=True).over(run)
    cols["released_seen"] = F.max(
        (F.col("new_status") == settings.released_status) & (F.col("_step") == 1)
    ).over(run)
    cols["valid_to"] = F.lead("valid_from").over(w)
    versions = log.withColumns(cols).withColumnRenamed("new_status", "status")
    return versions.select(
        *base_cols, "valid_from", "valid_to", "status",
        *[c for _, c in settings.milestones], "released_seen",
    )
