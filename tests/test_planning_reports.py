"""Customers, combos, settlements, late orders and the forecast, against plain versions on rows made up for the tests."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from shiftbook.operators import customers, forecast, shifts

ORDER = "order_id long, merchant_id string, status string, created_at string, total_value int, customer_id long, customer_phone string, customer_name string"


def test_customers_are_joined_through_ids_and_phones(spark):
    rows = [(5, "1", "closed", "2025-03-01", 10, 7, "(11) 9-1", "Ana"), (4, "2", None, "2025-03-02", 20, None, "1191", " "),  # By phone.
            (6, "1", "canceled", "2025-03-03", 40, 8, "11 91", None), (3, None, "ready", "2025-03-04", None, 8, "n/a", "Ana B"),  # Through order 6.
            (9, "1", "ready", "2025-03-05", 1, None, "n/a", "Eve"), (8, "1", "cancelled", "2025-03-06", 5, 1191, None, None)]  # An id is no phone.
    orders = spark.createDataFrame(rows, ORDER).withColumn("created_at", F.col("created_at").cast("timestamp"))
    found = {r["first_order_id"]: (*tuple(r)[1:6], r["first_order_at"].day, r["last_order_at"].day) for r in customers.customer_history(orders).collect()}
    assert found == {3: ("Ana B", 4, 1, Decimal(30), 2, 1, 4), 8: (None, 1, 1, Decimal(0), 1, 6, 6)}
    assert customers.customer_history(orders.limit(0)).count() == 0


def test_chains_of_customers_meet(spark):
    rng = Random(3)
    rows = [(i, "1", "closed", "2025-03-01", 1, rng.randrange(150) if rng.random() < .9 else None, str(rng.randrange(150)) if rng.random() < .6 else None, None) for i in range(220)]
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for at in (5, 6):
            low = defaultdict(lambda: 999)
            for r in rows:
                low[r[at]] = min(low[r[at]], group[r[0]])
            group |= {r[0]: low[r[at]] for r in rows if r[at] is not None}
    want = {group[r[0]] for r in rows if r[5] is not None or r[6] is not None}
    found = customers.customer_history(spark.createDataFrame(rows, ORDER).withColumn("created_at", F.col("created_at").cast("timestamp"))).collect()
    assert {r["first_order_id"] for r in found} == want and len(found) == len(want)


def test_forecast_uses_the_past_alone_and_beats_repetition(spark, sf001):
    past = spark.read.parquet(f"{sf001}/past_orders.parquet")
    cut = forecast.last_week(past)
    found = {(r["merchant_id"], r["hour_start"]): r for r in forecast.order_forecast(past, cut).collect()}
    counted = defaultdict(int)
    for r in past.select("merchant_id", F.date_trunc("hour", "created_at").alias("at")).collect():
        counted[tuple(r)] += 1
    assert all(r["actual_orders"] == counted[at] for at, r in found.items()) and len(found) % 168 == 0
    repeated = sum(abs(counted[store, hour - timedelta(days=7)] - counted[store, hour]) for store, hour in found)
    assert sum(abs(r["expected_orders"] - r["actual_orders"]) for r in found.values()) < repeated
    before = forecast.order_forecast(past.filter(F.col("created_at") < cut), cut).collect()
    assert {(r["merchant_id"], r["hour_start"]): r["expected_orders"] for r in before} == {at: r["expected_orders"] for at, r in found.items()}
    assert forecast.order_forecast(past.limit(0), forecast.last_week(past.limit(0))).count() == 0


def test_forecast_weighs_the_same_weekday(spark):
    cut = datetime(2025, 3, 10)
    orders = spark.createDataFrame([("1", cut - timedelta(days=d, minutes=-5)) for d in (7, 7, 3, 14)], "merchant_id string, created_at timestamp")
    week = [r["expected_orders"] for r in forecast.order_forecast(orders, F.lit(cut)).orderBy("hour_start").collect()]
    # 14 known days, two of each weekday: 14 + 2 * 2 = 18 in all.
    assert week[0] == (3 * 3 + 1) / 18 and week[24] == 4 / 18 and week[4 * 24] == (3 + 3) / 18 and week[1] == 0


def test_shifts_close_at_the_next_request(spark):
    at = lambda day, hour: datetime(2025, 3, day, hour)
    openings = spark.createDataFrame([("1", at(d, 0), at(d, 15)) for d in (3, 4, 5)] + [("2", at(3, 0), at(3, 15))], "merchant_id string, operation_day timestamp, opened_at timestamp")
    stores = spark.createDataFrame([(m, 0, 23 * 3600, 2) for m in "112"], "merchant_id string, default_start_time int, default_end_time int, default_delivery_capacity int")
    asked = spark.createDataFrame([("1", at(3, 16)), ("1", at(3, 17)), ("1", at(4, 15)), ("1", at(3, 14)), ("1", None), ("9", at(3, 16))], "merchant_id string, requested_at timestamp")
    found = shifts.assign_shifts(openings.withColumn("operation_day", F.to_date("operation_day")), stores, asked, "2025-03-05 16:00:00+00:00").collect()
    closed = {(r["merchant_id"], r["operation_day"].day): r["closed_at"] for r in found}
    assert len(found) == 4 and closed["1", 3] == at(3, 16) and closed["1", 4] == at(4, 15) and closed["1", 5] is None and closed["2", 3] == at(4, 2)
