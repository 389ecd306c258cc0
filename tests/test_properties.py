"""Cross-checks between jobs: series vs single snapshots, stream vs batch, sinks."""

import os
import shutil
import tempfile

import pyspark.sql.functions as F

from shiftbook.plans import jobs
from shiftbook.plans.pipeline import Delivery
from shiftbook.operators import snapshots
from shiftbook.sinks.storage import append_new_keys
from shiftbook.streaming import ingest, order_state

SNAP_COLS = ["merchant_id", "operation_day", "orders_in_queue", "orders_ready_waiting", "orders_in_delivery",
             "orders_total_active", "delivery_men_busy", "throughput_per_hour", "avg_preparation_time_last_5",
             "avg_delivery_time_last_5"]


def test_each_tick_equals_snapshot_at_that_instant(spark, sf0001):
    d = Delivery(spark, sf0001)
    as_of = jobs.DEFAULT_AS_OF
    series = snapshots.snapshot_series(d.shifts(as_of), d.versions(as_of), d.couriers, as_of)
    ticks = [r[0] for r in series.select("snapshot_at").distinct().orderBy(F.rand(7)).limit(2).collect()]
    for tick in ticks:
        instant = tick.strftime("%Y-%m-%d %H:%M:%S")
        single = snapshots.operation_snapshots(d.shifts(instant), d.orders(instant), instant)
        at_tick = series.filter(F.col("snapshot_at") == F.lit(instant).cast("timestamp"))
        # Shifts open at the tick by the final closing instant are also open at that instant.
        a = sorted(tuple(r) for r in at_tick.select(*SNAP_COLS).collect())
        b = sorted(tuple(r) for r in single.join(at_tick.select("merchant_id", "operation_day"),
                                                    ["merchant_id", "operation_day"]).select(*SNAP_COLS).collect())
        assert a == b, instant


def _split_posts(spark, data_dir, parts):
    """Copies the posts into several files in arrival order, to feed a stream."""
    src = tempfile.mkdtemp(prefix="posts-")
    posts = spark.read.parquet(os.path.join(data_dir, "webhook_posts.parquet"))
    bounds = posts.select(F.percentile_approx("received_at", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("received_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("received_at") <= F.lit(edges[i + 1]))
        path = os.path.join(src, f"part-{i:03d}")
        posts.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return src, paths


def test_stream_intake_equals_batch_across_restarts(spark, sf0001):
    src, paths = _split_posts(spark, sf0001, 4)
    staging = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    inbox, quarantine, ckpt = f"{out}/inbox", f"{out}/quarantine", f"{out}/ckpt"
    try:
        for i, p in enumerate(paths):
            # Land one more file, then run the stream to completion and stop: a restart per file.
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(p, f), os.path.join(staging, f"posts-{i:03d}.parquet"))
            q = ingest.start_ingest(spark, staging, inbox, quarantine, ckpt)
            q.awaitTermination()
        # A replay of the last batch after a restart adds nothing.
        q = ingest.start_ingest(spark, staging, inbox, quarantine, ckpt)
        q.awaitTermination()
        got = spark.read.parquet(inbox).select("event_id", "received_at", "payload")
        want = jobs._d(spark, sf0001).inbox.select("event_id", "received_at", "payload")
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        shutil.rmtree(src, ignore_errors=True)
        shutil.rmtree(staging, ignore_errors=True)
        shutil.rmtree(out, ignore_errors=True)


def test_stream_order_state_equals_batch(spark, sf0001):
    src, paths = _split_posts(spark, sf0001, 3)
    out = tempfile.mkdtemp(prefix="stream-orders-")
    try:
        staging = os.path.join(out, "landing")
        os.makedirs(staging)
        for i, p in enumerate(paths):
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(p, f), os.path.join(staging, f"posts-{i:03d}.parquet"))
            ingest.start_ingest(spark, staging, f"{out}/inbox", f"{out}/q", f"{out}/ckpt").awaitTermination()
            order_state.start_order_state(spark, f"{out}/inbox", f"{out}/state", f"{out}/state_ckpt",
                                          order_state.by_arrival(sf0001)).awaitTermination()
        got = order_state.current_state(spark, f"{out}/state").select(*order_state.STATE_COLUMNS)
        want = jobs._d(spark, sf0001).orders().select(*order_state.STATE_COLUMNS)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        shutil.rmtree(src, ignore_errors=True)
        shutil.rmtree(out, ignore_errors=True)


def test_keyed_append_is_idempotent(spark):
    # Tiny made-up rows.
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert append_new_keys(spark, rows, path, ["k"]) == 2
    assert append_new_keys(spark, rows, path, ["k"]) == 0
    more = spark.createDataFrame([(2, "changed"), (3, "c")], "k int, v string")
    assert append_new_keys(spark, more, path, ["k"]) == 1
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_second_reconciliation_finds_no_missing_orders(spark, sf0001):
    from shiftbook.operators import reconcile

    a = jobs._audit(spark, sf0001, jobs.DEFAULT_AS_OF)
    recovered = a.recovered().select("order_id")
    known = a.d.lifecycle(jobs.DEFAULT_AS_OF).select("order_id").unionByName(recovered)
    missing_docs = a.missing().join(a.d.latest_docs.select("order_id"), "order_id", "left_anti")
    again = reconcile.missing_orders(a.audited, a.history, known)
    # Only vendor orders without any usable document can stay missing.
    assert again.select("order_id").exceptAll(missing_docs.select("order_id")).count() == 0


def test_named_store_closes_its_latest_open_shift(spark, sf001):
    open_now = jobs.latest_open_shift(spark, sf001).orderBy("merchant_id").collect()
    assert open_now
    store = open_now[0]["merchant_id"]
    closed = jobs.close_due_shifts(spark, sf001, stores=[store]).collect()
    assert [(r["merchant_id"], r["reason"]) for r in closed] == [(store, "requested")]
    assert closed[0]["operation_day"] == open_now[0]["operation_day"]


def test_backlog_top_n_is_the_head_of_the_full_ranking(spark, sf0001):
    full = jobs.pending_events(spark, sf0001).orderBy("rank").limit(5).collect()
    top = jobs.pending_events(spark, sf0001, n=5).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r["event_id"] for r in top] == [r["event_id"] for r in full]
