"""How long a customer who orders now will wait, learned from past shifts.

A past order's wait, from its creation to its delivery, is paired with the last
snapshot of its store before it.  Boosted regression trees learn waits from the
load that the snapshots show.  The latest part of the past is kept back to learn how
far predictions can be trusted: the confidence of a prediction is the share of
orders with an equally high prediction that arrived within ``within_minutes`` of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.functions.time import MICROS_PER_SECOND, local_hour
from shiftbook.operators.common import point_bucket, reliable_checkpoint

#: A snapshot says nothing about orders created later than this after it.
SNAPSHOT_REACH_SECONDS = 600


def load_features(settings: Settings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """What the model sees of a snapshot, all as numbers.

    Orders are also set against the couriers there are and against the pace of the last hour.
    Stores without a known capacity count their busy couriers."""
    seen = ("orders_in_queue", "orders_ready_waiting", "orders_in_delivery", "delivery_men_busy", "throughput_per_hour",
            "avg_preparation_time_last_5", "avg_delivery_time_last_5")
    count = {c: F.coalesce(F.col(c), F.lit(0)).cast("double") for c in seen}
    couriers = F.greatest(F.coalesce(F.col("delivery_capacity_total"), F.lit(0)).cast("double"), count["delivery_men_busy"], F.lit(1.0))
    waiting = count["orders_ready_waiting"]
    return count | {
        "couriers": couriers,
        "waiting_per_courier": waiting / couriers,
        "busy_share": count["orders_in_delivery"] / couriers,
        "minutes_to_clear": 60 * waiting / F.greatest(count["throughput_per_hour"], F.lit(1.0)),
        "local_hour": local_hour(F.col("snapshot_at"), settings).cast("double"),
    }


def with_features(snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``snapshots`` with the vector column ``load``."""
    named = {f"_{name}": value for name, value in load_features(settings).items()}
    return VectorAssembler(inputCols=list(named), outputCol="load").transform(snapshots.withColumns(named)).drop(*named)


def waits_after_snapshots(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per delivered order with a snapshot shortly before it: ``load`` of
    the last one and the order's ``wait`` in minutes.

    Both sides meet in time buckets of a store, so a busy store is spread like any other."""
    waits = orders.filter("delivered_at >= created_at").select(
        "order_id", "merchant_id", "created_at", "delivered_at",
        ((F.unix_micros("delivered_at") - F.unix_micros("created_at")) / (60 * MICROS_PER_SECOND)).alias("wait"),
        point_bucket(F.col("created_at"), SNAPSHOT_REACH_SECONDS).alias("_bucket"))
    bucket = point_bucket(F.col("snapshot_at"), SNAPSHOT_REACH_SECONDS)
    loads = snapshots.select("merchant_id", "snapshot_at", "load", F.explode(F.array(bucket, bucket + 1)).alias("_bucket"))
    age = F.unix_micros("created_at") - F.unix_micros("snapshot_at")
    near = waits.join(loads, ["merchant_id", "_bucket"]).filter(age.between(0, SNAPSHOT_REACH_SECONDS * MICROS_PER_SECOND))
    return near.groupBy("order_id", "merchant_id", "created_at", "delivered_at", "wait").agg(F.max_by("load", "snapshot_at").alias("load"))


@dataclass(frozen=True)
class WaitModel:
    """Predicted minutes from a snapshot's load, and the share of good predictions by their height."""

    minutes: GBTRegressionModel
    trust: IsotonicRegressionModel


def fit_wait_model(orders: DataFrame, snapshots: DataFrame, until=None, within_minutes: float = 5.0, kept_back: float = 0.25,
                   trees: int = 30, depth: int = 5, settings: Settings = DEFAULT_SETTINGS) -> WaitModel | None:
    """Fits the model to past ``orders`` and ``snapshots``, using only what was
    known at ``until``.  Returns None when there is no order to learn from."""
    pairs = waits_after_snapshots(orders, with_features(snapshots, settings))
    if until is not None:
        pairs = pairs.filter(F.col("delivered_at") < F.lit(until).cast("timestamp"))
    pairs = reliable_checkpoint(pairs)
    span = pairs.agg(F.min(F.unix_micros("created_at")).alias("first"), F.max(F.unix_micros("created_at")).alias("last")).first()
    if span["first"] is None:
        return None
    split = span["last"] - int(kept_back * (span["last"] - span["first"]))
    early, late = pairs.filter(F.unix_micros("created_at") <= split), pairs.filter(F.unix_micros("created_at") >= split)
    boosted = GBTRegressor(featuresCol="load", labelCol="wait", predictionCol="expected", maxIter=trees, maxDepth=depth, stepSize=0.2,
                           subsamplingRate=0.8, minInstancesPerNode=10, seed=11)
    minutes = boosted.fit(early)
    hit = F.abs(F.col("expected") - F.col("wait")) <= within_minutes
    judged = minutes.transform(late).withColumn("hit", hit.cast("double"))
    # Long waits are harder to foresee, so trust falls with the prediction.
    trust = IsotonicRegression(featuresCol="expected", labelCol="hit", predictionCol="trust", isotonic=False).fit(judged)
    return WaitModel(minutes, trust)


def predict_waits(snapshots: DataFrame, model: WaitModel | None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``snapshots`` with ``predicted_wait_minutes`` and ``prediction_confidence``; both are NULL without a model."""
    plain = snapshots.drop("predicted_wait_minutes", "prediction_confidence")
    if model is None:
        return plain.withColumns({"predicted_wait_minutes": F.lit(None).cast("int"),
                                  "prediction_confidence": F.lit(None).cast("decimal(3,2)")})
    judged = model.trust.transform(model.minutes.transform(with_features(plain, settings)))
    return judged.withColumns({
        "predicted_wait_minutes": F.greatest(F.round("expected"), F.lit(0.0)).cast("int"),
        "prediction_confidence": F.least(F.greatest("trust", F.lit(0.0)), F.lit(1.0)).cast("decimal(3,2)"),
    }).drop("load", "expected", "trust")
