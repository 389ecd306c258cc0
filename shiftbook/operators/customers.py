"""Who the customers are: orders that share an id or a phone belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.common import reliable_checkpoint
from shiftbook.operators.components import connected
from shiftbook.operators.reports import was_cancelled


def with_customer(orders: DataFrame) -> DataFrame:
    """``orders`` with ``customer``, equal for all orders that share ``customer_id``
    or the digits of ``customer_phone``, directly or through further orders.

    Each distinct pair of id and phone is one link, so a customer with very many
    orders weighs no more than one with few.  Orders with neither are left out.
    """
    by_id = F.concat(F.lit("id "), F.col("customer_id").cast("string"))
    by_phone = F.concat(F.lit("phone "), F.nullif(F.regexp_replace("customer_phone", "[^0-9]", ""), F.lit("")))
    known = orders.withColumns({"_id": by_id, "_phone": by_phone}).withColumn("_node", F.coalesce("_id", "_phone")).filter("_node is not null")
    links = known.filter("_id is not null and _phone is not null").select(F.col("_id").alias("a"), F.col("_phone").alias("b")).distinct()
    roots = connected(links).select(F.col("node").alias("_node"), "root")
    return known.join(roots, "_node", "left").withColumn("customer", F.coalesce("root", "_node")).drop("_id", "_phone", "_node", "root")


def customer_history(orders: DataFrame) -> DataFrame:
    """One row per customer, over all stores: what they ordered, and when.

    The name is the one on the latest order that has any.  Money counts orders that were not cancelled."""
    marked = reliable_checkpoint(with_customer(orders.select(
        "order_id", "merchant_id", "status", "created_at", "total_value", "customer_id", "customer_phone", "customer_name")))
    named = F.when(F.trim("customer_name") != "", F.struct("created_at", "order_id"))
    # Stores are counted in two steps: one row per customer and store, then one per customer.
    per_store = marked.groupBy("customer", "merchant_id").agg(
        F.min("order_id").alias("first_order_id"),
        F.max(F.when(named.isNotNull(), F.struct(named.alias("at"), "customer_name"))).alias("_name"),
        F.count("*").alias("orders"),
        F.count_if(was_cancelled()).alias("cancelled_orders"),
        F.sum(F.when(~was_cancelled(), F.col("total_value"))).alias("spent"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    return per_store.groupBy("customer").agg(
        F.min("first_order_id").alias("first_order_id"),
        F.max("_name")["customer_name"].alias("customer_name"),
        F.sum("orders").alias("orders"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(14,2)").alias("spent"),
        F.count("merchant_id").alias("stores"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
    ).drop("customer")
