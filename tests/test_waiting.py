"""Wait-time model: pairing on made-up rows, and its quality on a later week than it learned from."""

import numpy as np
from pyspark.sql import functions as F

from shiftbook.operators import waiting
from shiftbook.sources.tables import read_table

SNAPSHOT = ("merchant_id string, snapshot_at timestamp, orders_in_queue int, orders_ready_waiting int, orders_in_delivery int, "
            "delivery_men_busy int, delivery_capacity_total int, throughput_per_hour int, avg_preparation_time_last_5 int, "
            "avg_delivery_time_last_5 int")


def test_orders_meet_the_last_snapshot_before_them(spark):
    at = lambda minute: f"2025-02-03 21:{minute:02d}:00"
    loads = spark.createDataFrame(
        [("a", at(m), m, 0, 0, 0, None if m == 9 else 0, 0, 0, 0) for m in (0, 9, 10, 30)] + [("b", at(11), 99, 0, 0, 0, 0, 0, 0, 0)],
        SNAPSHOT.replace("snapshot_at timestamp", "snapshot_at string")).withColumn("snapshot_at", F.to_timestamp("snapshot_at"))
    orders = spark.createDataFrame(
        [(1, "a", at(9), at(40)), (2, "a", at(12), at(22)), (3, "a", at(29), at(40)), (4, "a", at(12), None), (5, "c", at(12), at(13))],
        "order_id long, merchant_id string, created_at string, delivered_at string").withColumns(
        {c: F.to_timestamp(c) for c in ("created_at", "delivered_at")})
    got = {r.order_id: (r.load[0], r.wait) for r in waiting.waits_after_snapshots(orders, waiting.with_features(loads)).collect()}
    assert got == {1: (9.0, 31.0), 2: (10.0, 10.0)}  # Order 3 comes too late after any snapshot, 4 never arrived, 5 has none.


def test_model_beats_the_hourly_mean_on_a_later_week(spark, sf001):
    orders, loads = read_table(spark, sf001, "past_orders"), read_table(spark, sf001, "past_snapshots")
    cut = orders.agg((F.max("created_at") - F.expr("interval 7 days")).alias("cut")).first().cut
    model = waiting.fit_wait_model(orders, loads, until=cut)
    later = waiting.waits_after_snapshots(orders.filter(F.col("created_at") >= cut), waiting.with_features(loads))
    judged = model.trust.transform(model.minutes.transform(later)).drop("load").toPandas()
    known = orders.filter((F.col("created_at") < cut) & (F.col("delivered_at") < cut)).toPandas()
    minutes = (known.delivered_at - known.created_at).dt.total_seconds() / 60
    hourly = minutes.groupby([known.merchant_id, known.created_at.dt.hour]).mean()
    plain = [hourly.get((m, t.hour), minutes.mean()) for m, t in zip(judged.merchant_id, judged.created_at)]
    error = np.abs(judged.expected - judged.wait)
    assert error.mean() < 0.8 * np.abs(plain - judged.wait).mean()
    assert abs((error <= 5).mean() - judged.trust.mean()) < 0.08


def test_no_past_gives_no_prediction(spark):
    loads = spark.createDataFrame([], SNAPSHOT)
    orders = spark.createDataFrame([], "order_id long, merchant_id string, created_at timestamp, delivered_at timestamp")
    assert waiting.fit_wait_model(orders, loads) is None
    one = spark.range(1).selectExpr("1 AS orders_in_queue", "5 AS predicted_wait_minutes")
    assert waiting.predict_waits(one, None).first().asDict() == {
        "orders_in_queue": 1, "predicted_wait_minutes": None, "prediction_confidence": None}
