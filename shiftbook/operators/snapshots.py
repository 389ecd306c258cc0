"""Operational snapshots of open shifts, at one instant or every five minutes.

A snapshot counts each open shift's work in progress, busy couriers, recent
throughput and the mean times of its last deliveries.  The series form
rebuilds past snapshots from order *versions* (see
:func:`shiftbook.operators.lifecycle.order_versions`) instead of replaying
the log once per tick:

* status counts are +1/-1 deltas at the first tick of each version's
  validity, summed and then accumulated along the tick axis of each shift;
* distinct busy couriers and the trailing hour expand only the short versions
  that can contribute to them;
* a delivered order counts among the last deliveries of every tick until its
  shift ends.  It goes to the few power-of-two blocks of ticks that make up that
  time; each block keeps its last five, and a tick takes the last five of its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.functions.time import MICROS_PER_SECOND, minutes_between, round_half_away
from shiftbook.operators.shifts import SHIFT_KEYS, ts


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def _zero(col: str, typ: str = "int") -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(typ).alias(col)


def wip_counts(open_shifts: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    st = F.col("status")
    agg = orders.groupBy(*SHIFT_KEYS).agg(
        _count(st.isin(*settings.queue_statuses)).alias("orders_in_queue"),
        _count(st.isin(*settings.ready_statuses)).alias("orders_ready_waiting"),
        _count(st.isin(*settings.in_delivery_statuses)).alias("orders_in_delivery"),
        _count(~st.isin(*settings.inactive_statuses)).alias("orders_total_active"),
    )
    j = open_shifts.select(*SHIFT_KEYS).join(agg, SHIFT_KEYS, "left")
    return j.select(*SHIFT_KEYS, *[_zero(c) for c in (
        "orders_in_queue", "orders_ready_waiting", "orders_in_delivery", "orders_total_active")])


def busy_couriers(open_shifts: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    busy = orders.filter(F.col("status").isin(*settings.in_delivery_statuses) & F.col("delivery_man_name").isNotNull())
    agg = busy.groupBy(*SHIFT_KEYS).agg(F.count_distinct("delivery_man_name").alias("delivery_men_busy"))
    j = open_shifts.select(*SHIFT_KEYS).join(agg, SHIFT_KEYS, "left")
    return j.select(*SHIFT_KEYS, _zero("delivery_men_busy"))


def hourly_throughput(open_shifts: DataFrame, orders: DataFrame, as_of,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    now = ts(as_of)
    since = F.timestamp_micros(F.unix_micros(now) - settings.throughput_window_seconds * MICROS_PER_SECOND)
    done = (F.col("status") == settings.delivered_status) & (F.col("delivered_at") >= since) & (
        F.col("delivered_at") <= now
    )
    agg = orders.groupBy(*SHIFT_KEYS).agg(_count(done).alias("throughput_per_hour"))
    j = open_shifts.select(*SHIFT_KEYS).join(agg, SHIFT_KEYS, "left")
    return j.select(*SHIFT_KEYS, _zero("throughput_per_hour", "bigint"))


def _recent_candidates(orders: DataFrame, settings: Settings) -> DataFrame:
    return orders.filter(
        (F.col("status") == settings.delivered_status)
        & F.col("confirmed_at").isNotNull()
        & F.col("ready_at").isNotNull()
        & F.col("released_at").isNotNull()
        & F.col("delivered_at").isNotNull()
    )


def recent_deliveries(shifts: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                      keys: list[str] | None = None) -> DataFrame:
    """Per shift, the last ``n`` delivered orders with all four milestones.

    ``row_number() <= n`` plans as a WindowGroupLimit, which also trims each
    shift to ``n`` rows before the shuffle.
    """
    keys = keys or SHIFT_KEYS
    cand = _recent_candidates(orders, settings).join(shifts.select(*keys).distinct(), keys)
    w = Window.partitionBy(*keys).orderBy(F.col("delivered_at").desc(), F.col("order_id").desc())
    return cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= settings.recent_deliveries).select(
        *keys, F.col("rank").cast("int"), "order_id", "delivered_at", "confirmed_at", "ready_at", "released_at"
    )


def recent_averages(shifts: DataFrame, recent: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or SHIFT_KEYS
    agg = recent.groupBy(*keys).agg(
        F.avg(minutes_between(F.col("confirmed_at"), F.col("ready_at"))).alias("_prep"),
        F.avg(minutes_between(F.col("released_at"), F.col("delivered_at"))).alias("_deliv"),
    )
    j = shifts.select(*keys).join(agg, keys, "left")
    return j.select(
        *keys,
        F.coalesce(round_half_away(F.col("_prep")).cast("int"), F.lit(0)).alias("avg_preparation_time_last_5"),
        F.coalesce(round_half_away(F.col("_deliv")).cast("int"), F.lit(0)).alias("avg_delivery_time_last_5"),
    )


SNAPSHOT_COLUMNS = (
    "merchant_id", "operation_day", "snapshot_at", "orders_in_queue", "orders_ready_waiting",
    "orders_in_delivery", "orders_total_active", "delivery_men_active", "delivery_men_busy",
    "delivery_capacity_total", "throughput_per_hour", "avg_preparation_time_last_5",
    "avg_delivery_time_last_5", "predicted_wait_minutes",
)


def operation_snapshots(shifts: DataFrame, orders: DataFrame, as_of,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One snapshot per open shift at ``as_of``; empty shifts give zeros."""
    open_ = shifts.filter(F.col("closed_at").isNull())
    shift_orders = orders.join(open_.select(*SHIFT_KEYS), SHIFT_KEYS)
    wip = wip_counts(open_, shift_orders, settings)
    busy = busy_couriers(open_, shift_orders, settings)
    thr = hourly_throughput(open_, shift_orders, as_of, settings)
    avgs = recent_averages(open_, recent_deliveries(open_, shift_orders, settings))
    j = (
        open_.select(*SHIFT_KEYS, "delivery_capacity")
        .join(wip, SHIFT_KEYS, "left")
        .join(busy, SHIFT_KEYS, "left")
        .join(thr, SHIFT_KEYS, "left")
        .join(avgs, SHIFT_KEYS, "left")
    )
    return j.select(
        *SHIFT_KEYS,
        ts(as_of).alias("snapshot_at"),
        "orders_in_queue", "orders_ready_waiting", "orders_in_delivery", "orders_total_active",
        F.col("delivery_capacity").alias("delivery_men_active"),
        "delivery_men_busy",
        F.col("delivery_capacity").alias("delivery_capacity_total"),
        "throughput_per_hour",
        "avg_preparation_time_last_5",
        "avg_delivery_time_last_5",
        F.lit(None).cast("int").alias("predicted_wait_minutes"),
    )


# ---------------------------------------------------------------- series --

def _ceil_step(micros: Column, step: int) -> Column:
    return -F.floor(-micros / step).cast("bigint") * step


def shift_ticks(shifts: DataFrame, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tick grid of each shift: clock-aligned instants from the first tick at
    or after its opening, before its closing (or up to ``as_of`` while open).
    Also returns the open interval in microseconds for the version joins."""
    step = settings.snapshot_every_seconds * MICROS_PER_SECOND
    end_excl = F.coalesce(F.unix_micros("closed_at"), F.unix_micros(ts(as_of)) + 1)
    s = shifts.select(
        *SHIFT_KEYS, "delivery_capacity",
        F.unix_micros("opened_at").alias("_open_us"),
        end_excl.alias("_end_us"),
    )
    first = _ceil_step(F.col("_open_us"), step)
    last = _ceil_step(F.col("_end_us"), step) - step
    return s.withColumn("_first", first).withColumn("_last", last)


def versions_in_shifts(versions: DataFrame, shifts: DataFrame, as_of, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Order versions with the open interval of their shift, for :func:`snapshot_series`.

    Every figure of a snapshot needs both, so they are joined once and not for each."""
    hours = shift_ticks(shifts, as_of, settings).select(*SHIFT_KEYS, "_open_us", "_end_us")
    return versions.join(hours, SHIFT_KEYS).select(
        *SHIFT_KEYS, "order_id", "order_type", "status", "released_seen", "confirmed_at", "ready_at", "released_at", "delivered_at",
        F.unix_micros("valid_from").alias("_from"), F.coalesce(F.unix_micros("valid_to"), F.lit(2**62)).alias("_to"), "_open_us", "_end_us")


def _version_span(versions: DataFrame, lo: Column, hi: Column, step: int) -> DataFrame:
    """Versions clipped to their shift's open interval: first tick index and end tick (exclusive)."""
    start = F.greatest(lo, F.col("_open_us"))
    stop = F.least(hi, F.col("_end_us"))
    return versions.withColumn("_t0", _ceil_step(start, step)).withColumn("_t1", _ceil_step(stop, step))


def tick_blocks(first: Column, end: Column) -> Column:
    """The fewest blocks ``(level, block)`` that make up the ticks from ``first``
    up to ``end`` (exclusive): block ``b`` of level ``k`` holds the ``2**k`` ticks
    from ``b * 2**k`` on.  At most two are taken from each level."""
    down = lambda n, k: F.call_function("shiftright", n, k)
    levels = F.sequence(F.lit(0), F.ceil(F.log2((end - first).cast("double"))).cast("int"))

    def ends(k: Column) -> Column:
        low, high = -down(-first, k), down(end, k)
        block = lambda odd, at: F.when((low < high) & (odd % 2 != 0), F.struct(k.alias("level"), at.alias("block")))
        return F.array(block(low, low), block(high, high - 1))

    return F.filter(F.flatten(F.transform(levels, ends)), lambda b: b.isNotNull())


def last_deliveries_by_tick(deliveries: DataFrame, grid: DataFrame, step: int, n: int) -> DataFrame:
    """The last ``n`` of the ``deliveries`` that hold at each tick of ``grid``.

    ``deliveries`` hold from ``_t0`` up to ``_t1``.  Each becomes a number of rows that grows
    with the logarithm of its ticks."""
    latest = [F.col("delivered_at").desc(), F.col("order_id").desc()]

    def top(rows: DataFrame, keys: list[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*latest))
        return rows.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")

    index = lambda c: F.floor(F.col(c) / step)
    held = deliveries.filter(F.col("_t1") > F.col("_t0")).select(
        *SHIFT_KEYS, "order_id", "confirmed_at", "ready_at", "released_at", "delivered_at",
        F.inline(tick_blocks(index("_t0"), index("_t1"))))
    blocks = top(held, [*SHIFT_KEYS, "level", "block"])
    deepest = blocks.groupBy(*SHIFT_KEYS).agg(F.max("level").alias("_deepest"))
    lookups = grid.select(*SHIFT_KEYS, "tick").join(deepest, SHIFT_KEYS).withColumn(
        "level", F.explode(F.sequence(F.lit(0), "_deepest"))).withColumn("block", F.call_function("shiftright", index("tick"), F.col("level")))
    return top(lookups.join(blocks, [*SHIFT_KEYS, "level", "block"]), [*SHIFT_KEYS, "tick"])


def snapshot_series(shifts: DataFrame, versions: DataFrame, couriers: DataFrame, as_of,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Snapshots every ``snapshot_every_seconds`` while each shift is open.

    ``shifts`` are the shifts at the final ``as_of``; ``versions`` carries the
    order versions from :func:`versions_in_shifts`; ``couriers`` the
    courier of each order.  Each row equals :func:`operation_snapshots` at
    that tick over the posts received up to it.
    """
    step = settings.snapshot_every_seconds * MICROS_PER_SECOND
    ticks = shift_ticks(shifts, as_of, settings)
    grid = ticks.filter(F.col("_first") <= F.col("_last")).select(
        *SHIFT_KEYS, "delivery_capacity",
        F.explode(F.sequence(F.col("_first"), F.col("_last"), F.lit(step))).alias("tick"),
    )
    st = F.col("status")

    # Status counts: +1 from the first tick a version is current, -1 from the first tick it is not.
    spans = _version_span(versions, F.col("_from"), F.col("_to"), step).filter(F.col("_t1") > F.col("_t0"))
    flags = {
        "orders_in_queue": st.isin(*settings.queue_statuses),
        "orders_ready_waiting": st.isin(*settings.ready_statuses),
        "orders_in_delivery": st.isin(*settings.in_delivery_statuses),
        "orders_total_active": ~st.isin(*settings.inactive_statuses),
    }
    flagged = spans.select(*SHIFT_KEYS, "_t0", "_t1", *[c.cast("int").alias(n) for n, c in flags.items()])
    deltas = flagged.select(*SHIFT_KEYS, F.col("_t0").alias("tick"), *flags).unionByName(
        flagged.select(*SHIFT_KEYS, F.col("_t1").alias("tick"), *[(-F.col(n)).alias(n) for n in flags])
    ).groupBy(*SHIFT_KEYS, "tick").agg(*[F.sum(n).alias(n) for n in flags])
    running = Window.partitionBy(*SHIFT_KEYS).orderBy("tick").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = grid.join(deltas, SHIFT_KEYS + ["tick"], "left").select(
        *SHIFT_KEYS, "tick", "delivery_capacity",
        *[F.coalesce(F.sum(F.coalesce(F.col(n), F.lit(0))).over(running), F.lit(0)).cast("int").alias(n) for n in flags],
    )

    def expand(df: DataFrame) -> DataFrame:
        return df.filter(F.col("_t1") > F.col("_t0")).withColumn(
            "tick", F.explode(F.sequence(F.col("_t0"), F.col("_t1") - step, F.lit(step)))
        )

    # Distinct busy couriers: only versions in delivery with a visible courier.
    names = couriers.select("order_id", F.col("delivery_man_name").alias("_name"))
    busy_v = versions.filter(
        st.isin(*settings.in_delivery_statuses)
        & F.col("released_seen")
        & (F.col("order_type") == settings.default_order_type)
    ).join(names, "order_id").filter(F.col("_name").isNotNull())
    busy = expand(_version_span(busy_v, F.col("_from"), F.col("_to"), step)).groupBy(
        *SHIFT_KEYS, "tick"
    ).agg(F.count_distinct("_name").alias("delivery_men_busy"))

    # Trailing-hour throughput: delivered versions within an hour of delivery.
    window_us = settings.throughput_window_seconds * MICROS_PER_SECOND
    dv = versions.filter((st == settings.delivered_status) & F.col("delivered_at").isNotNull()).withColumn(
        "_d", F.unix_micros("delivered_at")
    )
    thr = expand(
        _version_span(dv, F.greatest(F.col("_from"), F.col("_d")), F.least(F.col("_to"), F.col("_d") + window_us + 1), step)
    ).groupBy(*SHIFT_KEYS, "tick").agg(F.count("*").alias("throughput_per_hour"))

    # Last deliveries per tick: delivered versions with all four milestones.
    cand = versions.filter(
        (st == settings.delivered_status)
        & F.col("confirmed_at").isNotNull() & F.col("ready_at").isNotNull()
        & F.col("released_at").isNotNull() & F.col("delivered_at").isNotNull()
    )
    top = last_deliveries_by_tick(_version_span(cand, F.col("_from"), F.col("_to"), step), grid, step, settings.recent_deliveries)
    avgs = top.groupBy(*SHIFT_KEYS, "tick").agg(
        F.avg(minutes_between(F.col("confirmed_at"), F.col("ready_at"))).alias("_prep"),
        F.avg(minutes_between(F.col("released_at"), F.col("delivered_at"))).alias("_deliv"),
    )

    keys = SHIFT_KEYS + ["tick"]
    out = counts.join(busy, keys, "left").join(thr, keys, "left").join(avgs, keys, "left")
    return out.select(
        *SHIFT_KEYS,
        F.timestamp_micros("tick").alias("snapshot_at"),
        "orders_in_queue", "orders_ready_waiting", "orders_in_delivery", "orders_total_active",
        F.col("delivery_capacity").alias("delivery_men_active"),
        _zero("delivery_men_busy"),
        F.col("delivery_capacity").alias("delivery_capacity_total"),
        _zero("throughput_per_hour", "bigint"),
        F.coalesce(round_half_away(F.col("_prep")).cast("int"), F.lit(0)).alias("avg_preparation_time_last_5"),
        F.coalesce(round_half_away(F.col("_deliv")).cast("int"), F.lit(0)).alias("avg_delivery_time_last_5"),
        F.lit(None).cast("int").alias("predicted_wait_minutes"),
    )
