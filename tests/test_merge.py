"""Merges on made-up orders, rule by rule."""

from pyspark.sql import functions as F

from shiftbook.operators import merge

ORDERS = "order_id long, status string, distance_km int, distance_zone string, cancellation_reason string, customer_name string, updated_at int"


def test_upsert_follows_the_rule_of_each_column(spark, tmp_path):
    old = spark.createDataFrame([(1, "ready", 3, "near", "late", "Ana", 1), (2, "ready", 3, "near", "late", "Bia", 1), (3, "new", None, None, None, "Caio", 1)], ORDERS)
    batch = spark.createDataFrame([(1, "closed", None, None, None, "Other", 2), (2, None, 7, "far", "again", None, 2), (9, "closed", 1, "near", None, "Davi", 2)], ORDERS)
    want = [(1, "closed", None, None, "late", "Ana", 2), (2, None, 7, "far", "again", "Bia", 2), (3, "new", None, None, None, "Caio", 1),
            (9, "closed", 1, "near", None, "Davi", 2)]
    merged = merge.upsert_orders(old, batch)
    assert sorted(map(tuple, merged.collect())) == want
    assert sorted(map(tuple, merge.upsert_orders(merged, batch).collect())) == want
    # A small batch is broadcast, and the table isn't shuffled.
    for name, rows in {"old": old, "batch": batch}.items():
        rows.write.parquet(str(tmp_path / name))
    stored = merge.upsert_orders(*(spark.read.parquet(str(tmp_path / name)) for name in ("old", "batch")))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert sorted(map(tuple, merge.upsert_orders(old.limit(0), batch).collect())) == sorted(map(tuple, batch.collect()))


def test_children_are_replaced_as_a_whole(spark):
    schema = "order_id long, position int, name string"
    old = spark.createDataFrame([(1, 0, "pie"), (1, 1, "tea"), (2, 0, "pie"), (3, 0, "soup")], schema)
    fresh = spark.createDataFrame([(1, 0, "cake"), (4, 0, "rice")], schema)
    refreshed = spark.range(1, 5).filter("id <> 3").select(F.col("id").alias("order_id"))
    assert sorted(map(tuple, merge.replace_children(old, fresh, refreshed).collect())) == [(1, 0, "cake"), (3, 0, "soup"), (4, 0, "rice")]
