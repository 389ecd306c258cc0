"""Webhook posts: parsing the envelope and validating each post.

Every post is parsed once against an explicit envelope schema; the whole body
is kept as the payload.  ``order_id`` is read as VARIANT because a number and
a string of digits are both accepted while other values are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.functions import json as J
from shiftbook.functions.time import parse_instant

ENVELOPE = (
    "event_id: string, event_type: string, order_id: variant, merchant_id: string, "
    "created_at: string, `timestamp`: string, order_status: string, new_status: string, "
    "previous_status: string, cancellation_reason: string, order_type: string, "
    "sales_channel: string, delivery_man_name: string"
)

# Reject reasons, in the order they are checked.
REJECT_REASONS = (
    "oversize",
    "not_json",
    "missing_event_id",
    "missing_order_id",
    "missing_event_type",
    "missing_merchant_id",
    "bad_order_id",
    "bad_timestamp",
)


def parse_posts(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds ``byte_length``, the parsed envelope ``e`` and ``reject_reason``.

    Oversize bodies are not parsed at all.
    """
    size = F.octet_length("body")
    oversize = size > settings.max_event_bytes
    parsed = F.when(~oversize, J.parse_object(F.col("body"), ENVELOPE))
    df = J.parsed_once(posts.withColumn("byte_length", size), "e", parsed)
    e = F.col("e")
    is_obj = J.object_check(F.col("body"), e)
    order_id = J.as_long(e["order_id"])
    bad_ts = (e["created_at"].isNotNull() & parse_instant(e["created_at"]).isNull()) | (
        e["timestamp"].isNotNull() & parse_instant(e["timestamp"]).isNull()
    )
    reason = (
        F.when(oversize, "oversize")
        .when(~is_obj | F.col("body").isNull(), "not_json")
        .when(e["event_id"].isNull(), "missing_event_id")
        .when(e["order_id"].isNull() | F.is_variant_null(e["order_id"]), "missing_order_id")
        .when(e["event_type"].isNull(), "missing_event_type")
        .when(e["merchant_id"].isNull(), "missing_merchant_id")
        .when(order_id.isNull(), "bad_order_id")
        .when(bad_ts, "bad_timestamp")
    )
    return (
        df.withColumn("reject_reason", reason)
        .withColumn("event_id", e["event_id"])
        .withColumn("event_type", F.upper(F.trim(e["event_type"])))
        .withColumn("order_id", order_id)
        .withColumn("merchant_id", e["merchant_id"])
    )


def validate_events(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per post: accepted (``reject_reason`` NULL) or the first failing rule."""
    return parse_posts(posts, settings).select(
        "received_at", "event_id", "event_type", F.col("byte_length").cast("int"), "reject_reason"
    )


def valid_posts(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS, keep: tuple = ()) -> DataFrame:
    """Accepted posts with their typed envelope fields and the columns to ``keep``."""
    return (
        parse_posts(posts, settings)
        .filter(F.col("reject_reason").isNull())
        .select(
            "received_at",
            "body",
            "event_id",
            "event_type",
            "order_id",
            "merchant_id",
            F.col("e.order_status").alias("order_status"),
            F.col("e.new_status").alias("new_status"),
            F.col("e.created_at").alias("created_at_text"),
            F.col("e.timestamp").alias("timestamp_text"),
            F.col("e.cancellation_reason").alias("cancellation_reason"),
            *keep,
        )
    )


def quarantined_posts(posts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rejected posts with their reason, for the quarantine table."""
    return (
        parse_posts(posts, settings)
        .filter(F.col("reject_reason").isNotNull())
        .select("received_at", "body", "byte_length", "reject_reason")
    )
