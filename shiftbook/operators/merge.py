"""Merging re-enriched orders and their children into existing tables.

Parquet has no UPDATE, so a merge writes a new table.  The existing one is
joined from its side alone, so that Spark can broadcast a small batch and
scan the table without shuffling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns the vendor's conflict rule lets a re-enrichment change.
MUTABLE = ("status", "distance_km", "distance_zone", "updated_at")


def upsert_orders(existing: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Merges one row per key of ``batch`` into ``existing`` (one row per key).

    New keys are inserted whole.  For existing keys only status, distance,
    zone and ``updated_at`` change, and the cancellation reason when the new
    one is non-null; every other column keeps its first value.  Applying the
    same batch twice changes nothing.
    """
    new = lambda c: F.col(f"_new_{c}")
    changes = batch.select(key, *[F.col(c).alias(f"_new_{c}") for c in (*MUTABLE, "cancellation_reason")], F.lit(True).alias("_got"))
    kept = existing.join(changes, key, "left").select(*[
        F.when(F.col("_got"), new(c)).otherwise(F.col(c)).alias(c) if c in MUTABLE
        else F.coalesce(new(c), F.col(c)).alias(c) if c == "cancellation_reason" else F.col(c)
        for c in existing.columns])
    known = existing.select(key).join(batch.select(key), key, "left_semi")
    return kept.unionByName(batch.join(known, key, "left_anti").select(*existing.columns))


def replace_children(existing: DataFrame, refreshed: DataFrame, refreshed_orders: DataFrame,
                     key: str = "order_id") -> DataFrame:
    """Children of refreshed orders are replaced wholesale by ``refreshed``
    (an empty list leaves none); other orders keep theirs."""
    kept = existing.join(refreshed_orders.select(key).distinct(), key, "left_anti")
    return kept.unionByName(refreshed.select(*existing.columns))
