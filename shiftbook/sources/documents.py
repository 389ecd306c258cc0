"""Vendor order and dashboard documents as landed by the fetchers.

A fetched body is *usable* when it is a non-empty JSON object that is not
flagged with a truthy ``_api_error``.  Bodies are parsed once into VARIANT
fields so that the alias rules in :mod:`shiftbook.operators.orders` can tell
absent keys, JSON nulls, numbers and text apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.functions import json as J

ORDER_FIELDS = (
    "id", "display_id", "order_type", "sales_channel", "status", "created_at",
    "cancellation_reason", "total", "final_value", "delivery_fee", "client", "customer",
    "delivery_address", "deliveryAddress", "order_items", "items", "payment_values",
    "payments", "_api_error", "shortId", "type", "createdAt", "deliveryFee",
)

DASHBOARD_FIELDS = ("data", "order", "delivery_man", "delivery_route", "_api_error")


def _usable(body, parsed):
    return (
        J.object_check(body, parsed)
        & ~J.empty_object(body)
        & ~J.is_truthy(parsed["_api_error"])
    )


def with_parsed_body(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``body`` parsed as ``d``."""
    return J.parsed_once(docs, "d", J.parse_object(F.col("body"), J.variant_struct(*ORDER_FIELDS)))


def parse_order_docs(order_docs: DataFrame) -> DataFrame:
    """Every fetch row with the parsed body ``d`` and a ``usable`` flag.

    A parsed body is several times as large as its text.  Steps that shuffle or
    sort documents therefore take the text and parse what they have chosen.
    """
    return with_parsed_body(order_docs).withColumn("usable", _usable(F.col("body"), F.col("d")))


def usable_order_docs(order_docs: DataFrame) -> DataFrame:
    """The usable fetches as text, flagged ``usable`` like those of :func:`parse_order_docs`."""
    parsed = with_parsed_body(order_docs)
    return parsed.filter(_usable(F.col("body"), F.col("d"))).drop("d").withColumn("usable", F.lit(True))  # Not to be checked again.


def newest_first(ts: str = "fetched_at", tie: str = "body"):
    """Ordering key: greatest ``ts`` first, then the smallest ``tie``."""
    return F.struct((-F.unix_micros(F.col(ts))).alias("t"), F.col(tie).alias("b"))


def read_order_documents(order_docs: DataFrame) -> DataFrame:
    """Per order: the latest usable fetch, how many distinct usable versions
    exist and how many fetches failed.  Orders whose fetches all failed are
    kept with a NULL body.  Rows landed twice count once; whole rows are compared,
    so an order with very many fetches does not land in one task."""
    docs = parse_order_docs(order_docs.dropDuplicates(["order_id", "merchant_id", "fetched_at", "body"]))
    usable_key = F.when(F.col("usable"), newest_first())
    return docs.groupBy("order_id").agg(
        F.min_by(F.struct("merchant_id", "fetched_at", "body"), usable_key).alias("pick"),
        F.max_by("merchant_id", F.struct("fetched_at", "body")).alias("last_merchant"),
        F.count_distinct(F.when(F.col("usable"), F.col("body"))).alias("versions"),
        F.count_if(~F.col("usable")).alias("failed_fetches"),
    ).select(
        "order_id",
        F.coalesce("pick.merchant_id", "last_merchant").alias("merchant_id"),
        F.col("pick.fetched_at").alias("fetched_at"),
        F.col("pick.body").alias("body"),
        "versions",
        "failed_fetches",
    )


def latest_usable_order_docs(order_docs: DataFrame) -> DataFrame:
    """The latest usable fetch of each order, with its parsed body ``d``."""
    return latest_usable_from_parsed(parse_order_docs(order_docs))


def latest_usable_from_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`latest_usable_order_docs` over already parsed fetches."""
    return with_parsed_body(latest_fetches(parsed.filter("usable")))


def latest_fetches(docs: DataFrame) -> DataFrame:
    """The latest fetch of each order (ties: smallest body), as text."""
    row = F.struct((-F.unix_micros("fetched_at")).alias("t"), "body", "merchant_id", "fetched_at")
    return docs.groupBy("order_id").agg(F.min(row).alias("p")).select("order_id", "p.merchant_id", "p.fetched_at", "p.body")


def with_parsed_dashboard(docs: DataFrame) -> DataFrame:
    return J.parsed_once(docs, "d", J.parse_object(F.col("body"), J.variant_struct(*DASHBOARD_FIELDS)))


def parse_dashboard_docs(dashboard_docs: DataFrame) -> DataFrame:
    return with_parsed_dashboard(dashboard_docs).withColumn("usable", _usable(F.col("body"), F.col("d")))


def latest_usable_dashboard_docs(dashboard_docs: DataFrame) -> DataFrame:
    """The latest usable courier-view fetch of each order (ties: smallest body)."""
    return with_parsed_dashboard(latest_fetches(parse_dashboard_docs(dashboard_docs).filter("usable")))
