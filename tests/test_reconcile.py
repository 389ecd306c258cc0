"""Audits on made-up shifts: one row per order where shifts meet, and couriers compared by their sets of orders."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shiftbook.operators import reconcile
from shiftbook.plans import jobs
from shiftbook.sinks.storage import append_new_keys

DAY, NEXT = date(2025, 3, 3), date(2025, 3, 4)
NOON = datetime(2025, 3, 4, 12)


@pytest.fixture(scope="module")
def shifts(spark):
    rows = [("1", day, NOON.replace(day=day.day), NOON.replace(day=day.day + 1), 43200, 43199) for day in (DAY, NEXT)]
    return reconcile.with_scheduled_window(spark.createDataFrame(
        rows, "merchant_id string, operation_day date, opened_at timestamp, closed_at timestamp, start_time int, end_time int"))


def local_orders(spark, rows):
    """``(id, day, courier)``, all created at the instant when one shift closes and the next opens."""
    return spark.createDataFrame([(i, "1", day, NOON, "closed", "delivery", c, f"courier {c}", None) for i, day, c in rows],
                                 "order_id long, merchant_id string, operation_day date, created_at timestamp, status string, order_type string, "
                                 "delivery_man_id int, delivery_man_name string, delivery_man_phone string")


def test_an_order_between_two_shifts_is_audited_once(spark, shifts):
    orders = local_orders(spark, [(1, DAY, 5), (2, NEXT, 5)])
    planned = spark.createDataFrame([(1, "1", DAY, 6, "Eva"), (9, "1", NEXT, 6, "Eva")],
                                    "order_id long, merchant_id string, operation_day date, delivery_man_id long, delivery_man_name string")
    got = {r.order_id: (r.operation_day, r.old_courier_id, r.changed) for r in reconcile.courier_audit(planned, shifts, orders).collect()}
    assert got == {1: (DAY, 5, True), 2: (NEXT, 5, False), 9: (NEXT, None, True)}
    assert reconcile.courier_audit(planned, shifts, orders).count() == 3


def test_an_order_missing_from_two_shifts_is_recovered_once(spark, shifts):
    from shiftbook.sources import documents

    docs = spark.createDataFrame([(7, "1", NOON, '{"id": 7, "shortId": "A7", "total": 5}')], "order_id long, merchant_id string, fetched_at timestamp, body string")
    missing = spark.createDataFrame([("1", day, 7, "closed") for day in (NEXT, DAY)], "merchant_id string, operation_day date, order_id long, vendor_status string")
    found = reconcile.recover_orders(missing, documents.latest_usable_from_parsed(documents.parse_order_docs(docs)), shifts).collect()
    assert [(r.order_id, r.operation_day, r.display_id) for r in found] == [(7, DAY, "A7")]


def test_appends_take_one_row_per_key(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5), (1, 3), (2, 4)], "k int, at int")
    assert append_new_keys(spark, rows, str(tmp_path / "t"), ["k"], earliest_by=["at"]) == 2
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [(1, 3), (2, 4)]
    assert append_new_keys(spark, rows, str(tmp_path / "any"), ["k"]) == 2


def plain_swaps(orders, lists):
    out = {}
    for order, _, mine in orders:
        theirs = sorted({c for _, c, listed in lists if order in listed})
        if theirs != ([] if mine is None else [mine]):
            out[order] = (theirs, "unknown_here" if mine is None else "unlisted" if not theirs else "shared" if mine in theirs else "swapped")
    return out


def test_swaps_that_keep_totals_equal_are_found(spark, shifts):
    orders = [(1, DAY, 5), (2, DAY, 6), (3, DAY, 7), (4, DAY, 7), (5, DAY, None), (6, DAY, None), (7, NEXT, 8), (8, NEXT, 9), (10, NEXT, 9)]
    lists = [(DAY, 5, [2]), (DAY, 6, [1]), (DAY, 7, [3, 4]), (DAY, 8, [5, 77]), (NEXT, 8, [7]), (NEXT, 9, [10]), (NEXT, 11, [3])]
    window = {r.operation_day: (r.window_start, r.window_end) for r in shifts.collect()}
    listed = spark.createDataFrame([("1", *window[d], c, o) for d, c, found in lists for o in found] * 2,
                                   "merchant_id string, window_start timestamp, window_end timestamp, courier_id long, order_id long")
    got = reconcile.courier_swaps(shifts, local_orders(spark, orders), listed).collect()
    assert {r.order_id: (r.vendor_courier_ids, r.kind) for r in got} == plain_swaps(orders, lists)
    assert len(got) == 5
    # Without a list for its window, a shift is left out.
    first = listed.filter(F.col("window_start") == window[DAY][0])
    assert {r.operation_day for r in reconcile.courier_swaps(shifts, local_orders(spark, orders), first).collect()} == {DAY}


def test_courier_reports_have_long_ids(spark, sf0001):
    assert dict(jobs.courier_performance(spark, sf0001).dtypes)["delivery_man_id"] == "bigint"
