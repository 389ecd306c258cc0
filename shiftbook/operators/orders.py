"""Flattening vendor order documents into order, item, payment and courier rows.

All functions work on parsed documents (column ``d`` from
:mod:`shiftbook.sources.documents`) and apply the vendor's alias rules with
built-in expressions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.functions import json as J
from shiftbook.functions.geo import distance_zone, haversine_km
from shiftbook.functions.time import parse_instant_or_local


def _status(raw: Column, settings: Settings) -> Column:
    text = J.as_text(raw)
    return F.when(~J.is_truthy(raw), F.lit(settings.default_status)).otherwise(
        F.replace(F.lower(text), F.lit(" "), F.lit("_"))
    )


def with_order_parts(df: DataFrame) -> DataFrame:
    """Resolves the vendor's alias chains of ``d`` into raw VARIANT columns.

    Two staged projections: the sub-documents (customer, address) first, then
    each ``a or b`` pick.  Staging lets Catalyst evaluate each chain once
    instead of inlining it into every expression that reads it.
    """
    d = F.col("d")
    stage1 = df.withColumns({
        "_client": J.first_truthy(d["client"], d["customer"]),
        "_addr": J.first_truthy(d["delivery_address"], d["deliveryAddress"]),
    })
    client, address = F.col("_client"), F.col("_addr")
    return stage1.withColumns({
        "_name": J.first_truthy(J.field(client, "name"), J.field(client, "fullName")),
        "_phone": J.first_truthy(J.field(client, "telephone"), J.field(client, "phone"), J.field(client, "cellphone")),
        "_lat": J.first_truthy(*[J.field(address, k) for k in ("lat", "latitude", "latitud")]),
        "_lng": J.first_truthy(*[J.field(address, k) for k in ("lng", "longitude", "longitud", "lon")]),
        "_items": J.first_truthy(d["order_items"], d["items"]),
        "_pays": J.first_truthy(d["payment_values"], d["payments"]),
        "_channel": J.first_truthy(d["sales_channel"]),
        "_total": J.unless_absent(d["total"], J.unless_absent(d["final_value"], F.parse_json(F.lit("0")))),
    })


def order_columns(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Typed order fields of a parsed order document, by the vendor's alias rules.

    Expects the columns of :func:`with_order_parts`.
    """
    d = F.col("d")
    client, address = F.col("_client"), F.col("_addr")
    uid_raw = d["id"]
    uid = F.when(J.is_truthy(uid_raw), J.as_text(uid_raw))
    display = d["display_id"]
    display_id = F.when(
        display.isNull() | F.is_variant_null(display), F.when(uid.isNotNull(), F.right(uid, F.lit(4)))
    ).otherwise(J.as_text(display))
    created_raw = d["created_at"]
    created = F.when(J.is_truthy(created_raw), parse_instant_or_local(J.as_text(created_raw), settings))
    fee = J.unless_absent(d["delivery_fee"], F.parse_json(F.lit("0")))
    return {
        "uid": uid,
        "display_id": display_id,
        "order_type": F.when(d["order_type"].isNull(), F.lit(settings.default_order_type)).otherwise(
            J.as_text(d["order_type"])
        ),
        "sales_channel": F.coalesce(J.as_text(F.col("_channel")), F.lit(settings.default_sales_channel)),
        "status": _status(d["status"], settings),
        "created_at": created,
        "cancellation_reason": J.as_text(d["cancellation_reason"]),
        "total_value": J.as_money(F.col("_total")),
        "delivery_fee": J.as_money(fee),
        "customer_id": J.as_long(J.field(client, "id")),
        "customer_name": J.as_text(F.col("_name")),
        "customer_phone": J.as_text(F.col("_phone")),
        "customer_orders_count": J.as_int(J.field(client, "orders_count")),
        "delivery_neighborhood": J.as_text(J.field(address, "neighborhood")),
        "delivery_city": J.as_text(J.field(address, "city")),
        "n_items": F.coalesce(F.size(J.array_of(F.col("_items"))), F.lit(0)),
        "n_payments": F.coalesce(F.size(J.array_of(F.col("_pays"))), F.lit(0)),
    }


NORMALIZED_COLUMNS = (
    "order_id", "uid", "display_id", "order_type", "sales_channel", "status", "created_at",
    "cancellation_reason", "total_value", "delivery_fee", "customer_id", "customer_name",
    "customer_phone", "customer_orders_count", "delivery_neighborhood", "delivery_city",
    "n_items", "n_payments",
)


def coordinates() -> tuple[Column, Column]:
    """Customer latitude and longitude; both NULL unless both read as numbers.

    Expects the columns of :func:`with_order_parts`.
    """
    lat, lng = J.as_double(F.col("_lat")), J.as_double(F.col("_lng"))
    both = lat.isNotNull() & lng.isNotNull()
    return F.when(both, lat), F.when(both, lng)


def normalized(docs: DataFrame, keep: tuple = (), settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``keep`` columns plus the typed order fields and customer coordinates."""
    staged = with_order_parts(docs)
    cols = order_columns(settings)
    lat, lng = coordinates()
    return staged.select(
        *keep, "order_id", *[c.alias(n) for n, c in cols.items()], lat.alias("latitude"), lng.alias("longitude")
    )


def normalize_orders(docs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One typed order row per chosen document (input: ``order_id`` and ``d``)."""
    return normalized(docs, settings=settings).select(*NORMALIZED_COLUMNS)


def extract_coordinates(docs: DataFrame) -> DataFrame:
    staged = with_order_parts(docs)
    lat, lng = coordinates()
    return staged.select("order_id", lat.alias("latitude"), lng.alias("longitude"))


def with_distance(df: DataFrame, merchants: DataFrame, store_col: str = "merchant_id",
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds ``distance_km`` and ``distance_zone`` from ``latitude``/``longitude``.

    ``merchants`` is a dimension joined on the store id; Spark broadcasts it
    when its measured size is under the broadcast threshold and falls back to
    a shuffled join otherwise.
    """
    stores = merchants.select(
        F.col("merchant_id").alias("_store"),
        F.col("address_lat").cast("double").alias("_slat"),
        F.col("address_lng").cast("double").alias("_slng"),
        F.col("distance_threshold_near").alias("_near"),
        F.col("distance_threshold_medium").alias("_medium"),
    )
    joined = df.join(stores, F.col(store_col) == F.col("_store"), "left")
    km = haversine_km(F.col("_slat"), F.col("_slng"), F.col("latitude"), F.col("longitude"), settings)
    return (
        joined.withColumn("distance_km", km)
        .withColumn("distance_zone", distance_zone(F.col("distance_km"), F.col("_near"), F.col("_medium"), settings))
        .drop("_store", "_slat", "_slng", "_near", "_medium")
    )


def order_distances(docs: DataFrame, merchants: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Store-to-customer distance of each chosen document, using the row's store."""
    staged = with_order_parts(docs)
    lat, lng = coordinates()
    located = staged.select("order_id", "merchant_id", lat.alias("latitude"), lng.alias("longitude"))
    return with_distance(located, merchants, settings=settings).select(
        "order_id", "merchant_id", "distance_km", "distance_zone"
    )


def explode_order_items(docs: DataFrame) -> DataFrame:
    """One row per item line, keyed by order and 0-based position."""
    d = F.col("d")
    items = J.array_of(J.first_truthy(d["order_items"], d["items"]))
    exploded = docs.select("order_id", F.posexplode(items).alias("position", "it"))
    it = F.col("it")
    price = J.as_money(J.field(it, "price"))
    qty = J.field(it, "quantity")
    return exploded.select(
        "order_id",
        F.col("position").cast("int"),
        J.as_long(J.field(it, "item_id")).alias("item_id"),
        J.as_text(J.field(it, "name")).alias("name"),
        J.as_text(J.field(it, "category_name")).alias("category_name"),
        F.when(qty.isNull() | F.is_variant_null(qty), F.lit(1)).otherwise(J.as_int(qty)).alias("quantity"),
        F.coalesce(J.as_money(J.field(it, "unit_price")), price, F.lit(0).cast("decimal(10,2)")).alias("unit_price"),
        F.coalesce(J.as_money(J.field(it, "total_price")), price, F.lit(0).cast("decimal(10,2)")).alias("total_price"),
    )


def explode_order_payments(docs: DataFrame) -> DataFrame:
    """One row per payment, keyed by order and 0-based position."""
    d = F.col("d")
    pays = J.array_of(J.first_truthy(d["payment_values"], d["payments"]))
    exploded = docs.select("order_id", F.posexplode(pays).alias("position", "p"))
    p = F.col("p")
    zero = F.lit(0).cast("decimal(10,2)")
    return exploded.select(
        "order_id",
        F.col("position").cast("int"),
        J.as_text(J.field(p, "payment_method")).alias("payment_method"),
        J.as_text(J.field(p, "payment_type")).alias("payment_type"),
        J.as_text(J.field(p, "status")).alias("status"),
        F.coalesce(J.as_money(J.field(p, "total")), J.as_money(J.field(p, "total_value")), zero).alias("total_value"),
        J.as_money(J.field(p, "change_for")).alias("change_for"),
        F.coalesce(J.as_money(J.field(p, "payment_fee")), zero).alias("payment_fee"),
        J.as_text(J.field(p, "card_number")).alias("card_number"),
        J.as_text(J.field(p, "card_brand")).alias("card_brand"),
        J.as_text(J.field(p, "observation")).alias("observation"),
    )


def courier_columns(d: Column) -> dict[str, Column]:
    """Courier and route of a parsed dashboard document (``data`` or ``order`` or root)."""
    data, order = d["data"], d["order"]
    kind = F.when(J.is_truthy(data), "data").when(J.is_truthy(order), "order").otherwise("root")

    def core(name: str) -> Column:
        return (
            F.when(kind == "data", J.field(data, name))
            .when(kind == "order", J.field(order, name))
            .otherwise(d[name])
        )

    man = core("delivery_man")
    route = core("delivery_route")
    route_id = J.field(route, "id")
    return {
        "delivery_man_id": J.as_int(J.field(man, "id")),
        "delivery_man_name": J.as_text(J.field(man, "name")),
        "delivery_man_phone": J.as_text(J.first_truthy(J.field(man, "phone_number"), J.field(man, "phone"))),
        "delivery_route": F.when(J.is_truthy(route_id), J.as_text(route_id)),
    }


def extract_couriers(dashboards: DataFrame) -> DataFrame:
    """Courier fields of each order's chosen dashboard document (input: ``order_id``, ``d``, ``body``)."""
    cols = courier_columns(F.col("d"))
    return dashboards.select(
        "order_id", *[c.alias(n) for n, c in cols.items()], F.col("body").alias("api_dashboard_response")
    )
