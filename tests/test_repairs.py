"""Audits that build on each other, and inputs that must not stop a job."""

from pyspark.sql import functions as F

from shiftbook.functions import json as J
from shiftbook.operators import shifts
from shiftbook.plans import composite, jobs, streams
from shiftbook.sources import webhooks


def test_recovered_orders_get_couriers_and_choices_narrow_the_audit(spark, sf0001):
    everything = composite.recover_shifts(spark, sf0001).toPandas()
    assert everything["order_id"].is_unique and (everything["recovered"] | everything["corrected"]).all()
    assert (everything["recovered"] & everything["corrected"] & everything["delivery_man_id"].notna()).any()
    later = composite.recover_shifts(spark, sf0001, since="2025-03-20 00:00:00+00:00").toPandas()
    assert 0 < len(later) < len(everything) and set(later["order_id"]) <= set(everything["order_id"])


def test_audit_without_findings_is_empty(spark, sf0001):
    assert composite.recover_shifts(spark, sf0001, shift=("no such store", "2025-03-10")).count() == 0
    assert composite.reconcile_shifts(spark, sf0001, as_of="2025-03-01 00:00:00+00:00").count() == 0


def test_backfill_loads_each_order_once(spark, sf0001):
    loaded = composite.backfill_orders(spark, sf0001)
    assert loaded.count() == loaded.select("order_id").distinct().count() > 0


def test_amount_too_large_for_the_column_is_null(spark):
    # Made-up amounts.
    row = spark.sql("""SELECT parse_json('150000000') AS a, parse_json('1e300') AS b, parse_json('"12.5"') AS c""")
    assert [None if x is None else float(x) for x in row.select(*[J.as_money(F.col(c)) for c in "abc"]).first()] == [None, None, 12.5]


def test_two_objects_in_one_body_are_not_json(spark):
    # Made-up bodies: two objects, two with a comma, one with a list of objects, one with braces in a text.
    bodies = ['{"event_id":"a"} {"b":1}', '{"event_id":"a"},{"b":1}', '{"event_id":"a","l":[{},{}]}', '{"event_id":"} {"}']
    posts = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("received_at", F.lit("2025-03-03").cast("timestamp"))
    reasons = [r["reject_reason"] for r in webhooks.validate_events(posts.coalesce(1)).collect()]
    assert reasons == ["not_json", "not_json", "missing_order_id", "missing_order_id"]


def test_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    posts = spark.read.parquet(f"{sf0001}/webhook_posts.parquet")
    posts.repartitionByRange(4, "received_at").write.parquet(str(tmp_path / "webhook_posts.parquet"))
    parts = streams.stream_ingest_events(spark, str(tmp_path))
    assert {r["event_id"] for r in parts.collect()} == {r["event_id"] for r in streams.stream_ingest_events(spark, sf0001).collect()}


def test_refresh_keeps_later_updates_and_replaces_children(spark, sf0001):
    d = jobs._d(spark, sf0001)
    refreshed = composite.refresh_closed_orders(spark, sf0001)
    assert refreshed.count() == refreshed.select("order_id").distinct().count() >= d.orders().count()
    delivered = d.orders().filter("status = 'delivered'").join(refreshed.select("order_id", F.col("status").alias("now")), "order_id")
    assert delivered.filter("now in ('pending', 'waiting_confirmation')").count() == 0
    assert refreshed.filter("n_items > 0").count() > 0


def test_scheduled_closing_happens_in_its_hour(spark):
    # A made-up store open from 18:00 to 02:00, whose shift opened at 18:05 local time.
    row = spark.sql("""SELECT '1' merchant_id, DATE'2025-03-10' operation_day, TIMESTAMP'2025-03-10 21:05:00Z' opened_at, true is_active,
                       64800 default_start_time, 7200 default_end_time, 3 default_delivery_capacity""")
    requests = spark.createDataFrame([], "merchant_id string, requested_at timestamp")

    def due(as_of):
        found = shifts.assign_shifts(row.select("merchant_id", "operation_day", "opened_at"), row, requests, as_of, this_hour=False)
        return [r["reason"] for r in shifts.close_due_shifts(found, row, as_of).collect()]

    assert [due(f"2025-03-11 {t}:00+00:00") for t in ("04:59", "05:00", "05:59", "06:00")] == [[], ["scheduled"], ["scheduled"], []]
