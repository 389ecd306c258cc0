"""Vendor audit feeds as landed: order-list pages, courier summaries and
order lists, cash-register sessions, their summaries and their movements.

Each reader parses bodies with an explicit schema, flattens arrays with
``posexplode`` and resolves repeated landings with a keyed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS
from shiftbook.functions import json as J
from shiftbook.functions.time import parse_instant
from shiftbook.operators.common import desc_ts, first_per_key

WINDOW = ["merchant_id", "window_start", "window_end"]


def read_order_history(pages: DataFrame) -> DataFrame:
    """Distinct (store window, order id) entries over all pages with their raw status.

    Envelopes ``{orders: [...]}``, ``{data: [...]}`` and a bare list are
    accepted; ``orders`` wins when both keys are set.  When copies of an
    entry differ, the page fetched last (then the highest page) wins.
    """
    distinct = pages.dropDuplicates(WINDOW + ["page", "fetched_at", "body"])
    env = F.from_json(F.col("body"), "struct<orders: variant, data: variant>")
    bare = F.from_json(F.col("body"), "array<variant>")
    is_list = F.col("body").rlike(r"^\s*\[")
    entries = F.when(is_list, bare).otherwise(
        F.coalesce(
            F.when(J.is_truthy(env["orders"]), J.array_of(env["orders"])),
            J.array_of(env["data"]),
        )
    )
    flat = distinct.select(*WINDOW, "page", "fetched_at", F.posexplode(entries).alias("pos", "e"))
    flat = flat.select(
        *WINDOW, "page", "fetched_at", "pos",
        J.as_long(J.field(F.col("e"), "id")).alias("order_id"),
        J.as_text(J.field(F.col("e"), "status")).alias("status"),
    ).filter(F.col("order_id").isNotNull())
    order = F.struct(desc_ts("fetched_at").alias("f"), (-F.col("page")).alias("p"), F.col("pos").alias("i"))
    return first_per_key(flat, WINDOW + ["order_id"], order, ["status"])


def read_courier_summaries(summaries: DataFrame) -> DataFrame:
    """One row per (store window, courier): the latest landing, then lowest position.

    ``summary`` keeps the parsed ``summary_by_order_status`` list.
    """
    parsed = summaries.withColumn(
        "s", F.from_json("body", "struct<id: variant, name: variant, phone_number: variant, summary_by_order_status: variant>")
    )
    flat = parsed.select(
        *WINDOW,
        J.as_long(F.col("s.id")).alias("courier_id"),
        J.as_text(F.col("s.name")).alias("name"),
        J.as_text(F.col("s.phone_number")).alias("phone_number"),
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        J.array_of(F.col("s.summary_by_order_status")).alias("summary"),
    )
    order = F.struct(desc_ts("fetched_at").alias("f"), F.col("position").alias("p"))
    return first_per_key(flat, WINDOW + ["courier_id"], order, ["name", "phone_number", "position", "summary"])


def courier_vendor_totals(courier_summaries: DataFrame) -> DataFrame:
    """Vendor's order total per courier and store window (absent quantity = 0)."""
    qty = F.aggregate(
        F.coalesce(F.col("summary"), F.array().cast("array<variant>")),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(J.as_long(J.field(x, "quantity")), F.lit(0).cast("bigint")),
    )
    return courier_summaries.select(*WINDOW, "courier_id", qty.alias("vendor_total"))


def read_courier_order_lists(lists: DataFrame) -> DataFrame:
    """Distinct (store window, courier, order) pairs, with the order's first
    position in the courier's latest-fetched list (NULL when only an older
    landing lists it)."""
    keys = WINDOW + ["courier_id"]
    flat = lists.select(
        *keys, "fetched_at",
        F.posexplode(F.from_json("body", "array<variant>")).alias("pos", "e"),
    ).select(*keys, "fetched_at", "pos", J.as_long(J.field(F.col("e"), "id")).alias("order_id")).filter(
        F.col("order_id").isNotNull()
    )
    latest = flat.groupBy(*keys).agg(F.max("fetched_at").alias("_latest"))
    tagged = flat.join(latest, keys)
    return tagged.groupBy(*keys, "order_id").agg(
        F.min(F.when(F.col("fetched_at") == F.col("_latest"), F.col("pos"))).cast("int").alias("list_position")
    )


def read_register_sessions(sessions: DataFrame) -> DataFrame:
    """One row per (store, register session) from its latest landing."""
    s = sessions.withColumn("s", F.from_json("body", "struct<id: variant, open_at: string, closed_at: string, status: string>"))
    flat = s.select(
        "merchant_id",
        J.as_long(F.col("s.id")).alias("cash_flow_id"),
        parse_instant(F.col("s.open_at")).alias("open_at"),
        parse_instant(F.col("s.closed_at")).alias("closed_at"),
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        "body",
    ).filter(F.col("cash_flow_id").isNotNull())
    order = F.struct(desc_ts("fetched_at").alias("f"), F.col("position").alias("p"), F.col("body").alias("b"))
    return first_per_key(flat, ["merchant_id", "cash_flow_id"], order, ["open_at", "closed_at", "position"])


def read_register_details(summaries: DataFrame) -> DataFrame:
    """Totals of each register session from its latest landing (absent = 0)."""
    order = F.struct(desc_ts("fetched_at").alias("f"), F.col("body").alias("b"))
    latest = first_per_key(summaries, ["cash_flow_id"], order, ["body"])
    s = F.from_json("body", "struct<initial_value: variant, expected_value: variant, final_value: variant>")
    parsed = latest.withColumn("s", s)
    zero = F.lit(0).cast("decimal(10,2)")
    return parsed.select(
        "cash_flow_id",
        *[F.coalesce(J.as_money(F.col(f"s.{c}")), zero).alias(c) for c in ("initial_value", "expected_value", "final_value")],
        F.col("body").alias("summary"),
    )


def read_register_operations(operations: DataFrame) -> DataFrame:
    """Register movements with typed fields, one row per landing."""
    schema = (
        "id: variant, kind: string, description: string, value: variant, payment_method_id: variant, "
        "payment_method_name: string, created_at: string, order_id: variant, user: variant"
    )
    p = operations.withColumn("o", F.from_json("body", f"struct<{schema}>"))
    value = F.col("o.value")
    number = J.as_money(value)
    parsed_value = J.as_money(J.field(value, "parsedValue"))
    user = J.first_truthy(F.col("o.user"))
    name = J.field(user, "name")
    # A missing user, or a user without a name key, is the system user; a null name stays null.
    user_name = F.when(name.isNull(), F.lit(DEFAULT_SETTINGS.default_cash_user)).otherwise(J.as_text(name))
    return p.select(
        "cash_flow_id",
        "position",
        "fetched_at",
        J.as_long(F.col("o.id")).alias("id"),
        F.col("o.kind").alias("kind"),
        F.col("o.description").alias("description"),
        F.coalesce(number, parsed_value, F.lit(0).cast("decimal(10,2)")).alias("value"),
        J.as_int(F.col("o.payment_method_id")).alias("payment_method_id"),
        F.col("o.payment_method_name").alias("payment_method_name"),
        parse_instant(F.col("o.created_at")).alias("created_at"),
        J.as_long(F.col("o.order_id")).alias("order_id"),
        user_name.alias("user_name"),
    )
