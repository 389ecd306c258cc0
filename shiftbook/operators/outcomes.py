"""Processing outcomes of landed events and explicit replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings


def event_outcomes(inbox: DataFrame, enriched: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Outcome of one processing pass over the inbox.

    Only a create whose enrichment fails is ``failed``; updates, no-ops,
    ignored types and updates of unknown orders are ``processed``.  Each
    event is judged on its own row, so one bad event never stops another.
    """
    fails = enriched.filter(~F.col("ok")).select("event_id", F.col("error").alias("_error"))
    j = inbox.select("event_id", "received_at").join(fails, "event_id", "left")
    failed = F.col("_error").isNotNull()
    return j.select(
        "event_id",
        F.when(failed, "failed").otherwise("processed").alias("status"),
        F.lit(1).alias("processing_attempts"),
        F.when(failed, F.left(F.col("_error"), F.lit(settings.error_text_chars))).alias("last_error"),
        F.when(~failed, F.col("received_at")).alias("processed_at"),
    )


def replay_failed_events(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Resets requested, currently failed events to pending; others are untouched."""
    asked = requests.filter(F.col("action") == "retry_event").select("event_id").filter(
        F.col("event_id").isNotNull()
    ).distinct().withColumn("_asked", F.lit(True))
    j = outcomes.join(asked, "event_id", "left")
    reset = F.coalesce(F.col("_asked"), F.lit(False)) & (F.col("status") == "failed")
    return j.select(
        "event_id",
        F.when(reset, "pending").otherwise(F.col("status")).alias("status"),
        F.when(reset, 0).otherwise(F.col("processing_attempts")).alias("processing_attempts"),
        F.when(reset, F.lit(None).cast("string")).otherwise(F.col("last_error")).alias("last_error"),
        F.when(reset, F.lit(None).cast("timestamp")).otherwise(F.col("processed_at")).alias("processed_at"),
        reset.alias("replayed"),
    )
