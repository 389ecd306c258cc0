"""Shifts: business days, opening and closing, and per-shift metrics.

A shift is one store's business day.  It opens with its first order and
closes at the earliest of an operator's close request, the first start of
the store's closing hour, and the opening of the store's next shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.functions.time import (
    business_day,
    local_hour,
    minutes_between,
    next_local_hour_after,
    round_half_away,
)

SHIFT_KEYS = ["merchant_id", "operation_day"]


def ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def business_days(orders: DataFrame, merchants: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each order's business day under its store's hours; unknown stores drop out."""
    stores = merchants.select("merchant_id", "default_start_time", "default_end_time")
    return orders.join(stores, "merchant_id").select(
        "order_id",
        "merchant_id",
        "created_at",
        business_day(F.col("created_at"), F.col("default_start_time"), F.col("default_end_time"), settings).alias(
            "operation_day"
        ),
    )


def shift_openings(orders: DataFrame, as_of) -> DataFrame:
    """(store, business day) with its first order at or before ``as_of``.

    A grouped ``min`` with map-side combining: a busy store sends one partial
    row per task, not its orders.
    """
    return (
        orders.filter(F.col("created_at") <= ts(as_of))
        .groupBy(*SHIFT_KEYS)
        .agg(F.min("created_at").alias("opened_at"))
    )


def roll_over_shifts(openings: DataFrame) -> DataFrame:
    """Each shift with the opening of the same store's next shift, if any."""
    w = Window.partitionBy("merchant_id").orderBy("operation_day")
    return openings.select(*SHIFT_KEYS, "opened_at", F.lead("opened_at").over(w).alias("rolled_over_at"))


def assign_shifts(openings: DataFrame, merchants: DataFrame, close_requests: DataFrame, as_of,
                  settings: Settings = DEFAULT_SETTINGS, this_hour: bool = True) -> DataFrame:
    """Shifts with opening, closing (NULL while open at ``as_of``), hours and capacity.
    Without ``this_hour``, closings scheduled for the local hour of ``as_of`` are still to come."""
    stores = merchants.select(
        "merchant_id",
        F.col("default_start_time").alias("start_time"),
        F.col("default_end_time").alias("end_time"),
        F.col("default_delivery_capacity").alias("delivery_capacity"),
    ).distinct()
    rolled = roll_over_shifts(openings).join(stores, "merchant_id")
    # Openings and requests on one time axis of a store, latest first: each opening takes the request seen last.
    requests = close_requests.select("merchant_id", F.col("requested_at").alias("_at"), F.lit(True).alias("_asked"))
    axis = rolled.withColumns({"_at": F.col("opened_at"), "_asked": F.lit(False)}).unionByName(requests, allowMissingColumns=True)
    backwards = Window.partitionBy("merchant_id").orderBy(F.desc("_at"), F.desc("_asked")).rowsBetween(Window.unboundedPreceding, 0)
    with_req = axis.withColumn("_request", F.last(F.when(F.col("_asked"), F.col("_at")), True).over(backwards)).filter(~F.col("_asked"))
    scheduled = next_local_hour_after(F.col("opened_at"), (F.col("end_time") / 3600).cast("int"), settings)
    if not this_hour:
        scheduled = F.when(~((scheduled <= ts(as_of)) & (scheduled > ts(as_of) - F.expr("INTERVAL 1 HOUR"))), scheduled)
    closing = F.least(F.col("_request"), scheduled, F.col("rolled_over_at"))
    return with_req.select(
        F.concat_ws(":", "merchant_id", F.col("operation_day").cast("string")).alias("shift_id"),
        *SHIFT_KEYS,
        "opened_at",
        F.when(closing <= ts(as_of), closing).alias("closed_at"),
        "start_time",
        "end_time",
        "delivery_capacity",
    )


def latest_open_shift(shifts: DataFrame) -> DataFrame:
    """Per store, the most recently opened shift that is still open."""
    open_ = shifts.filter(F.col("closed_at").isNull())
    return open_.groupBy("merchant_id").agg(
        F.max_by(F.struct("operation_day", "opened_at", "delivery_capacity"), F.struct("opened_at", "operation_day")).alias(
            "_s"
        )
    ).select("merchant_id", "_s.*")


def close_due_shifts(shifts: DataFrame, merchants: DataFrame, as_of, stores: list[str] | None = None,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest open shift of listed stores, or of active stores whose closing
    hour is the local hour of ``as_of``; closed at ``as_of``."""
    latest = latest_open_shift(shifts)
    m = merchants.select("merchant_id", "is_active", "default_end_time")
    listed = F.col("merchant_id").isin(*(stores or [])) if stores else F.lit(False)
    due = (F.col("is_active") == F.lit(True)) & (
        (F.col("default_end_time") / 3600).cast("int") == local_hour(ts(as_of), settings)
    )
    return (
        latest.join(m, "merchant_id", "left")
        .withColumn("reason", F.when(listed, "requested").when(due, "scheduled"))
        .filter(F.col("reason").isNotNull())
        .select("merchant_id", "operation_day", "opened_at", ts(as_of).alias("closed_at"), "reason")
    )


def shift_order_stats(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All per-shift order aggregates in one grouped pass.

    ``orders`` carries ``merchant_id``, ``operation_day``, ``status``,
    ``total_value``, ``created_at``, ``delivered_at`` and ``distance_zone``.
    """
    cancelled = F.col("status") == settings.cancelled_status
    zone = F.col("distance_zone")
    return orders.groupBy(*SHIFT_KEYS).agg(
        F.count("*").cast("int").alias("n_orders"),
        F.count_if(cancelled).cast("int").alias("n_cancelled"),
        F.sum("total_value").alias("revenue"),
        F.avg(F.when(F.col("delivered_at").isNotNull(), minutes_between(F.col("created_at"), F.col("delivered_at")))).alias(
            "_delivery_minutes"
        ),
        F.avg(F.when(~cancelled, F.col("total_value"))).alias("_ticket"),
        F.count_if(zone == "near").alias("orders_near"),
        F.count_if(zone == "medium").alias("orders_medium"),
        F.count_if(zone == "far").alias("orders_far"),
    )


def shift_channel_mix(orders: DataFrame) -> DataFrame:
    """Map of sales channel to order count per shift (shifts with a channel only)."""
    per = orders.filter(F.col("sales_channel").isNotNull()).groupBy(*SHIFT_KEYS, "sales_channel").agg(
        F.count("*").alias("n")
    )
    return per.groupBy(*SHIFT_KEYS).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("sales_channel", "n")))).alias("orders_by_channel")
    )


def finalize_shifts(shifts: DataFrame, stats: DataFrame) -> DataFrame:
    """Final totals of each closed shift."""
    closed = shifts.filter(F.col("closed_at").isNotNull()).select(*SHIFT_KEYS, "closed_at")
    j = closed.join(stats, SHIFT_KEYS, "left")
    return j.select(
        *SHIFT_KEYS,
        "closed_at",
        F.coalesce("n_orders", F.lit(0)).cast("int").alias("total_orders"),
        F.coalesce("n_cancelled", F.lit(0)).cast("int").alias("canceled_orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(12,2)").alias("total_revenue"),
        round_half_away(F.col("_delivery_minutes")).cast("int").alias("avg_delivery_minutes"),
    )


def shift_avg_ticket(shifts: DataFrame, stats: DataFrame) -> DataFrame:
    j = shifts.select(*SHIFT_KEYS).join(stats, SHIFT_KEYS, "left")
    return j.select(
        *SHIFT_KEYS,
        F.coalesce(round_half_away(F.col("_ticket"), 2), F.lit(0)).cast("decimal(10,2)").alias("avg_ticket"),
    )


def shift_zone_counts(shifts: DataFrame, stats: DataFrame) -> DataFrame:
    j = shifts.select(*SHIFT_KEYS).join(stats, SHIFT_KEYS, "left")
    return j.select(*SHIFT_KEYS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
        "orders_near", "orders_medium", "orders_far")])


def _ratio(num: Column, den: Column, scale: int = 2) -> Column:
    return round_half_away(num.cast("decimal(20,4)") / den.cast("decimal(20,4)"), scale)


def shift_summary(shifts: DataFrame, stats: DataFrame, channels: DataFrame, as_of) -> DataFrame:
    """One row per shift: timing, totals, ticket, zones, channels and ratios.

    Totals exist only for closed shifts; open shifts show NULL totals, zero
    revenue and zero cancellation rate.
    """
    j = shifts.join(stats, SHIFT_KEYS, "left").join(channels, SHIFT_KEYS, "left")
    closed = F.col("closed_at").isNotNull()
    total = F.when(closed, F.coalesce("n_orders", F.lit(0))).cast("int")
    cancelled = F.when(closed, F.coalesce("n_cancelled", F.lit(0))).cast("int")
    revenue = F.coalesce(F.when(closed, F.coalesce("revenue", F.lit(0))), F.lit(0)).cast("decimal(12,2)")
    end = F.coalesce(F.col("closed_at"), ts(as_of))
    hours = round_half_away(
        (F.unix_micros(end) - F.unix_micros("opened_at")).cast("decimal(20,0)") / F.lit(3_600_000_000), 2
    )
    cap = F.col("delivery_capacity")
    return j.select(
        *SHIFT_KEYS,
        "opened_at",
        "closed_at",
        hours.cast("decimal(10,2)").alias("duration_hours"),
        total.alias("total_orders"),
        cancelled.alias("canceled_orders"),
        revenue.alias("total_revenue"),
        F.coalesce(round_half_away(F.col("_ticket"), 2), F.lit(0)).cast("decimal(10,2)").alias("avg_ticket"),
        F.lit(None).cast("int").alias("avg_preparation_minutes"),
        F.when(closed, round_half_away(F.col("_delivery_minutes")).cast("int")).alias("avg_delivery_minutes"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders_near", "orders_medium", "orders_far")],
        "orders_by_channel",
        cap.alias("delivery_capacity"),
        F.when(cap > 0, _ratio(total, cap)).otherwise(F.lit(0)).cast("decimal(10,2)").alias("orders_per_driver"),
        F.when(total > 0, _ratio(cancelled * 100, total)).otherwise(F.lit(0)).cast("decimal(10,2)").alias(
            "cancellation_rate"
        ),
    )
