"""Alias rules of vendor JSON, distance and zone rules, business days."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from shiftbook.functions import json as J
from shiftbook.functions.geo import distance_zone, haversine_km
from shiftbook.functions.time import business_day, next_local_hour_after


def _values(spark, body, expr_builder):
    df = spark.createDataFrame([(body,)], "body string")
    df = df.withColumn("v", F.from_json("body", "struct<a: variant, b: variant>"))
    return df.select(expr_builder(F.col("v.a"), F.col("v.b")).alias("x")).collect()[0]["x"]


def test_first_truthy_skips_python_falsy_values(spark):
    def pick(a, b):
        return J.as_text(J.first_truthy(a, b))

    assert _values(spark, '{"a": 0, "b": "x"}', pick) == "x"
    assert _values(spark, '{"a": "", "b": "x"}', pick) == "x"
    assert _values(spark, '{"a": [], "b": "x"}', pick) == "x"
    assert _values(spark, '{"a": {}, "b": "x"}', pick) == "x"
    assert _values(spark, '{"a": false, "b": "x"}', pick) == "x"
    assert _values(spark, '{"a": "0", "b": "x"}', pick) == "0"
    assert _values(spark, '{"a": 0.0}', pick) is None


def test_unless_absent_keeps_json_null(spark):
    def get(a, b):
        return J.as_money(J.unless_absent(a, F.parse_json(F.lit("7"))))

    assert _values(spark, '{"b": 1}', get) == Decimal("7.00")
    assert _values(spark, '{"a": null}', get) is None
    assert _values(spark, '{"a": "12.5"}', get) == Decimal("12.50")
    assert _values(spark, '{"a": "abc"}', get) is None
    assert _values(spark, '{"a": true}', get) is None


def test_integer_reading(spark):
    def to_long(a, b):
        return J.as_long(a)

    assert _values(spark, '{"a": 123}', to_long) == 123
    assert _values(spark, '{"a": "123"}', to_long) == 123
    assert _values(spark, '{"a": "12a"}', to_long) is None
    assert _values(spark, '{"a": 12.5}', to_long) is None
    assert _values(spark, '{"a": "-5"}', to_long) is None


def test_distances_on_great_circles(spark):
    # A degree along the equator or a meridian is 6371 * pi / 180 km.
    arcs = {(0.0, 0.0, 0.0, 1.0): 1, (10.0, 20.0, -10.0, 20.0): 20, (0.0, 30.0, 90.0, 0.0): 90, (45.0, 0.0, -45.0, 180.0): 180,
            (0.0, 179.5, 0.0, -179.5): 1, (7.0, 8.0, 7.0, 8.0): 0}
    invalid = [(90.5, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, -180.5)]
    df = spark.createDataFrame([*arcs, *invalid], "a double, b double, c double, d double")
    out = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert [float(km) for km in out[:len(arcs)]] == [round(6371 * math.pi * degrees / 180, 2) for degrees in arcs.values()]
    assert out[len(arcs):] == [None, None]


def test_zone_limits_belong_to_the_nearer_zone(spark):
    # Distance, the store's two limits (none or 0: 2 and 5 km), and the zone.
    cases = [("0.00", None, None, "near"), ("2.00", None, "0", "near"), ("2.01", "0", None, "medium"), ("5.00", None, None, "medium"),
             ("5.01", None, None, "far"), ("3.10", "3.10", "3.20", "near"), ("3.20", "3.10", "3.20", "medium"), ("3.21", "3.10", "3.20", "far"),
             (None, "1", "2", None)]
    df = spark.createDataFrame(cases, "km string, n string, m string, zone string").selectExpr(
        "cast(km AS decimal(10,2)) km", "cast(n AS decimal(4,2)) n", "cast(m AS decimal(4,2)) m", "zone")
    assert df.filter(~distance_zone(F.col("km"), F.col("n"), F.col("m")).eqNullSafe(F.col("zone"))).count() == 0


def test_business_day_boundary_for_overnight_store(spark):
    # 18:00-02:00 store; 02:00:00 local belongs to the previous day, 02:00:01 to the same day.
    rows = [(dt.datetime(2025, 3, 4, 5, 0, 0),), (dt.datetime(2025, 3, 4, 5, 0, 1),), (dt.datetime(2025, 3, 4, 2, 59, 59),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    out = [r[0] for r in df.select(business_day(F.col("ts"), F.lit(64800), F.lit(7200))).collect()]
    assert out == [dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 3)]
    day_store = [r[0] for r in df.select(business_day(F.col("ts"), F.lit(36000), F.lit(82800))).collect()]
    assert day_store == [dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(2025, 3, 3)]


def test_next_closing_hour_is_strictly_after(spark):
    rows = [(dt.datetime(2025, 3, 3, 22, 0, 0),), (dt.datetime(2025, 3, 4, 5, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    out = [r[0] for r in df.select(next_local_hour_after(F.col("ts"), F.lit(2))).collect()]
    assert out == [dt.datetime(2025, 3, 4, 5, 0), dt.datetime(2025, 3, 5, 5, 0)]


def test_bodies_between_braces_are_not_searched_for_white_space(spark):
    bodies = {'{"a": 1}': True, ' \n{"a": 1}\t ': True, '{"a": 1} {"a": 2}': False, '[{"a": 1}]': False, '{"a": 1': False, "": False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("p", J.parse_object(F.col("body"), "a: int"))
    checked = df.select("body", J.object_check(F.col("body"), F.col("p")).alias("ok"))
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert "StartsWith(body" in plan and "EndsWith(body" in plan
    assert {r["body"]: bool(r["ok"]) for r in checked.collect()} == bodies
