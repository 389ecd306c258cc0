"""Auditing closed shifts against the vendor's records.

Every step is a join between landed vendor feeds and local tables over all
audited shifts at once: missing orders (anti-join), courier counts
(time-bucketed interval join), courier corrections (semi-joins on the
divergent couriers) and the cash-register match (bucketed band join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.functions import json as J
from shiftbook.functions.time import local_instant, parse_instant_or_local
from shiftbook.operators.common import desc_ts, first_per_key, interval_join
from shiftbook.operators.shifts import SHIFT_KEYS

WINDOW = ["merchant_id", "window_start", "window_end"]


def with_scheduled_window(shifts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds the store's scheduled hours of the shift's business day as
    ``window_start`` / ``window_end`` (the window the vendor feeds use)."""
    end_day = F.when(F.col("end_time") < F.col("start_time"), F.date_add("operation_day", 1)).otherwise(
        F.col("operation_day")
    )
    return shifts.withColumn("window_start", local_instant(F.col("operation_day"), F.col("start_time"), settings)).withColumn(
        "window_end", local_instant(end_day, F.col("end_time"), settings)
    )


def audited_shifts(shifts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Closed shifts, with their scheduled vendor window."""
    return with_scheduled_window(shifts.filter(F.col("closed_at").isNotNull()), settings)


def missing_orders(audited: DataFrame, history: DataFrame, local_orders: DataFrame) -> DataFrame:
    """Vendor-listed orders of each audited shift unknown to the local orders table."""
    listed = history.join(audited.select(*SHIFT_KEYS, "window_start", "window_end"), WINDOW)
    return listed.join(local_orders.select("order_id"), "order_id", "left_anti").select(
        *SHIFT_KEYS, "order_id", F.col("status").alias("vendor_status")
    )


def recover_orders(missing: DataFrame, latest_docs: DataFrame, audited: DataFrame,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Minimal order rows for missing orders that have a usable vendor document.

    Recovery reads the vendor's camel-case keys and books the order on the
    audited shift and its store; one missing from several shifts joins the one opened first.
    """
    docs = latest_docs.select("order_id", "d")
    shifts = missing.join(audited.select(*SHIFT_KEYS, "opened_at"), SHIFT_KEYS)
    j = first_per_key(shifts, ["order_id"], F.struct("opened_at", *SHIFT_KEYS), [*SHIFT_KEYS, "opened_at"]).join(docs, "order_id")
    d = F.col("d")
    short = d["shortId"]
    id_text = F.coalesce(J.as_text(d["id"]), F.col("order_id").cast("string"))
    customer = J.first_truthy(d["customer"])
    return j.select(
        "order_id",
        *SHIFT_KEYS,
        F.when(J.is_truthy(short), J.as_text(short)).otherwise(F.right(id_text, F.lit(4))).alias("display_id"),
        F.when(d["status"].isNull(), F.lit(settings.recovered_status)).otherwise(J.as_text(d["status"])).alias("status"),
        F.when(d["type"].isNull(), F.lit(settings.default_order_type)).otherwise(J.as_text(d["type"])).alias("order_type"),
        J.as_text(J.field(customer, "name")).alias("customer_name"),
        J.as_text(J.field(customer, "phone")).alias("customer_phone"),
        J.as_money(d["total"]).alias("total_value"),
        J.as_money(J.unless_absent(d["deliveryFee"], F.parse_json(F.lit("0")))).alias("delivery_fee"),
        F.coalesce(parse_instant_or_local(J.as_text(d["createdAt"]), settings), F.col("opened_at")).alias("created_at"),
    )


def _audit_orders(audited: DataFrame, orders: DataFrame, settings: Settings) -> DataFrame:
    """Local delivery orders with a courier created inside each audited shift's
    [opened_at, closed_at] at the same store, whatever the order's own shift."""
    o = orders.filter(
        (F.col("order_type") == settings.default_order_type) & F.col("delivery_man_id").isNotNull()
    ).select(
        "order_id", "merchant_id", "created_at", "status", "delivery_man_id", "delivery_man_name",
        F.col("operation_day").alias("own_day"),
    )
    s = audited.select("merchant_id", F.col("operation_day").alias("audit_day"), "opened_at", "closed_at")
    return interval_join(o, s, ["merchant_id"], "created_at", "opened_at", "closed_at", settings.range_bucket_seconds)


def courier_order_counts(audited: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return (
        _audit_orders(audited, orders, settings)
        .groupBy("merchant_id", F.col("audit_day").alias("operation_day"), F.col("delivery_man_id").cast("bigint"))
        .agg(F.count("*").alias("local_total"))
    )


def courier_divergence(audited: DataFrame, vendor_totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Couriers whose positive vendor total differs from the local count."""
    vendor = vendor_totals.join(audited.select(*SHIFT_KEYS, "window_start", "window_end"), WINDOW)
    local = counts.select(*SHIFT_KEYS, F.col("delivery_man_id").alias("courier_id"), "local_total")
    j = vendor.join(local, SHIFT_KEYS + ["courier_id"], "left")
    return j.select(
        *SHIFT_KEYS, "courier_id", "vendor_total", F.coalesce("local_total", F.lit(0)).cast("bigint").alias("local_total")
    ).filter((F.col("vendor_total") > 0) & (F.col("vendor_total") != F.col("local_total")))


def correct_couriers(divergence: DataFrame, audited: DataFrame, summaries: DataFrame, order_lists: DataFrame,
                     orders: DataFrame) -> DataFrame:
    """Listed orders of divergent couriers, reassigned to the vendor's courier.

    An order listed under several divergent couriers takes the one placed
    last in the vendor's summary; if several shifts list it, the shift opened
    last decides.
    """
    div = divergence.join(audited.select(*SHIFT_KEYS, "opened_at", "window_start", "window_end"), SHIFT_KEYS)
    listed = div.join(order_lists.select(*WINDOW, "courier_id", "order_id"), WINDOW + ["courier_id"])
    named = listed.join(summaries.select(*WINDOW, "courier_id", "name", "phone_number", "position"), WINDOW + ["courier_id"])
    local = orders.select("order_id", "merchant_id", F.col("delivery_man_phone").alias("_old_phone"))
    matched = named.join(local, ["order_id", "merchant_id"])
    picked = first_per_key(
        matched, ["order_id"],
        F.struct(desc_ts("opened_at").alias("o"), (-F.col("position")).alias("p"), F.col("courier_id").alias("c")),
        ["merchant_id", "operation_day", "courier_id", "name", "phone_number", "_old_phone"],
    )
    return picked.select(
        "order_id",
        "merchant_id",
        "operation_day",
        F.col("courier_id").cast("bigint").alias("delivery_man_id"),
        F.col("name").alias("delivery_man_name"),
        F.coalesce(F.col("phone_number"), F.col("_old_phone")).alias("delivery_man_phone"),
    )


def courier_audit(corrections: DataFrame, audited: DataFrame, orders: DataFrame,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Before/after view of couriers for shifts that receive corrections.  An
    order created as one shift closes and the next opens stands in its own one."""
    touched = corrections.select(*SHIFT_KEYS).distinct()
    shifts = audited.join(touched, SHIFT_KEYS, "left_semi")
    current = _audit_orders(shifts, orders, settings).select(
        "order_id", "merchant_id", F.col("audit_day").alias("operation_day"), "status",
        F.col("delivery_man_id").cast("bigint").alias("old_courier_id"),
        F.col("delivery_man_name").alias("old_courier_name"),
        (~F.col("audit_day").eqNullSafe(F.col("own_day"))).alias("_foreign"),
    )
    current = first_per_key(current, ["order_id"], F.struct("_foreign", "operation_day")).drop("_foreign")
    change = corrections.select(
        "order_id",
        F.col("merchant_id").alias("_cm"),
        F.col("operation_day").alias("_cd"),
        F.col("delivery_man_id").alias("new_courier_id"),
        F.col("delivery_man_name").alias("new_courier_name"),
    )
    j = current.join(change, "order_id", "full_outer")
    state = orders.select(
        "order_id",
        F.col("status").alias("_st"),
        F.col("delivery_man_id").cast("bigint").alias("_oid"),
        F.col("delivery_man_name").alias("_oname"),
    )
    j = j.join(state, "order_id", "left")
    return j.select(
        F.coalesce("merchant_id", "_cm").alias("merchant_id"),
        F.coalesce("operation_day", "_cd").alias("operation_day"),
        "order_id",
        F.coalesce("status", "_st").alias("status"),
        F.coalesce("old_courier_id", "_oid").alias("old_courier_id"),
        F.coalesce("old_courier_name", "_oname").alias("old_courier_name"),
        "new_courier_id",
        "new_courier_name",
        F.col("new_courier_id").isNotNull().alias("changed"),
    )


def _set_digests(pairs: DataFrame, name: str) -> DataFrame:
    """Each courier's set of orders in a vendor window as a few numbers that don't depend on its order."""
    digest = F.struct(F.count("*"), F.bit_xor(F.xxhash64("order_id")), F.sum(F.hash("order_id")))
    return pairs.groupBy(*WINDOW, "courier_id").agg(digest.alias(name))


def courier_swaps(audited: DataFrame, orders: DataFrame, order_lists: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Deliveries of audited shifts whose courier differs from the vendor's lists.

    Both sides first sum up each courier's orders per window.  An order can only
    differ if it belongs to a courier whose two digests differ, here or there; only those
    orders are compared one by one.  Shifts without a landed list are left out.
    """
    listed = order_lists.filter("courier_id IS NOT NULL AND order_id IS NOT NULL").select(*WINDOW, "courier_id", "order_id").distinct()
    shifts = audited.join(order_lists.select(*WINDOW).distinct(), WINDOW, "left_semi").select(*SHIFT_KEYS, "window_start", "window_end")
    local = orders.filter(F.col("order_type") == settings.default_order_type).join(shifts, SHIFT_KEYS).select(
        *WINDOW, "operation_day", "order_id", "status", F.col("delivery_man_id").cast("bigint").alias("courier_id"), "delivery_man_name")
    assigned = local.filter("courier_id IS NOT NULL")
    both = _set_digests(assigned, "here").join(_set_digests(listed, "there"), WINDOW + ["courier_id"], "full_outer")
    changed = both.filter(~F.col("here").eqNullSafe(F.col("there"))).select(*WINDOW, "courier_id")
    touched = assigned.join(changed, WINDOW + ["courier_id"], "left_semi").select("merchant_id", "order_id").union(
        listed.join(changed, WINDOW + ["courier_id"], "left_semi").select("merchant_id", "order_id")).distinct()
    keys = ["merchant_id", "order_id"]
    vendor = listed.join(touched, keys, "left_semi").groupBy(*keys).agg(F.sort_array(F.collect_set("courier_id")).alias("vendor_courier_ids"))
    none = F.array().cast("array<bigint>")
    mine, theirs = F.col("courier_id"), F.coalesce("vendor_courier_ids", none)
    kind = (
        F.when(mine.isNull(), "unknown_here").when(F.size(theirs) == 0, "unlisted")
        .when(F.array_contains(theirs, mine), "shared").otherwise("swapped")
    )
    differs = ~F.when(mine.isNull(), none).otherwise(F.array(mine)).eqNullSafe(theirs)
    return local.join(touched, keys, "left_semi").join(vendor, keys, "left").filter(differs).select(
        "order_id", "merchant_id", "operation_day", "status", mine.alias("local_courier_id"), F.col("delivery_man_name").alias("local_courier_name"),
        theirs.alias("vendor_courier_ids"), kind.alias("kind"))


def match_cash_flows(audited: DataFrame, sessions: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """First-listed register session opened within the band around each shift's opening."""
    band = settings.register_match_seconds * 1_000_000
    s = audited.select(
        *SHIFT_KEYS, "opened_at",
        F.timestamp_micros(F.unix_micros("opened_at") - band).alias("_lo"),
        F.timestamp_micros(F.unix_micros("opened_at") + band).alias("_hi"),
    )
    r = sessions.select("merchant_id", "cash_flow_id", "open_at", "position").filter(F.col("open_at").isNotNull())
    cand = interval_join(r, s, ["merchant_id"], "open_at", "_lo", "_hi", settings.range_bucket_seconds)
    order = F.struct(F.col("position").alias("p"), F.col("cash_flow_id").alias("c"))
    return first_per_key(cand, SHIFT_KEYS, order, ["cash_flow_id", "open_at"])


def attach_cash_summary(matches: DataFrame, details: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(10,2)")
    j = matches.join(details, "cash_flow_id", "left")
    return j.select(
        *SHIFT_KEYS,
        "cash_flow_id",
        F.coalesce("initial_value", zero).alias("cash_flow_initial_value"),
        F.coalesce("expected_value", zero).alias("cash_flow_expected_value"),
        F.coalesce("final_value", zero).alias("cash_flow_final_value"),
        F.col("summary").alias("cash_flow_summary"),
    )


def normalize_cash_operations(matches: DataFrame, operations: DataFrame,
                              settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Non-sale movements of matched sessions, first landing per operation id,
    once per shift the session was matched to."""
    kind = F.col("kind")
    matched = operations.join(matches.select("cash_flow_id").distinct(), "cash_flow_id", "left_semi")
    kept = matched.filter(kind.isNull() | ~kind.isin(*settings.sale_kinds)).filter(F.col("id").isNotNull())
    order = F.struct(F.col("fetched_at").alias("f"), F.col("position").alias("p"), F.col("cash_flow_id").alias("c"))
    first = first_per_key(kept, ["id"], order)
    j = first.join(matches.select(*SHIFT_KEYS, "cash_flow_id"), "cash_flow_id")
    return j.select(
        "id", *SHIFT_KEYS, "cash_flow_id", "kind", "description", "value", "payment_method_id",
        "payment_method_name", "created_at", "order_id", "user_name",
    )
