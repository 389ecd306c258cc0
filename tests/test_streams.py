"""Keyed streams on made-up posts that arrive in the wrong order, twice, or with another body."""

import json
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from shiftbook.operators.events import classified, dedupe_events, first_landed
from shiftbook.operators.lifecycle import fold_by_event_time
from shiftbook.sources.webhooks import valid_posts
from shiftbook.streaming import ingest, order_state

START = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)
MILESTONES = {"confirmed": "confirmed_at", "ready": "ready_at", "released": "released_at", "waiting_to_catch": "waiting_to_catch_at",
              "canceling": "canceling_at", "cancelled": "cancelled_at", "closed": "closed_at", "delivered": "delivered_at"}


def post(event, order, minute, happened, status=None, kind="ORDER_STATUS_UPDATED", **more):
    body = {"event_id": event, "event_type": kind, "order_id": order, "merchant_id": "7", "created_at": (START + timedelta(minutes=happened)).isoformat()}
    return START + timedelta(minutes=minute), json.dumps(body | ({"order_status": status} if status else {}) | more)


def made_up_posts():
    rng, posts = random.Random(4), []
    for order in range(30):
        steps = ["confirmed", "ready", "released", "delivered"] if order % 4 else ["confirmed", " Canceling", "canceled"]
        posts.append(post(f"{order}-new", order, order, order, kind="ORDER_CREATED"))
        for i, status in enumerate(steps):
            happened = order + 5 * i + 5
            posts.append(post(f"{order}-{i}", order, happened + rng.randrange(0, 12), happened, status, cancellation_reason=f"why {i}"))
    posts += rng.sample(posts, 20)
    posts += [(t + timedelta(days=3), body) for t, body in rng.sample(posts, 20)]
    # The first copy of this event names order 3, a later one order 900, which has no other event.
    posts += [post("moved", 900, 80, 70, "closed"), post("moved", 3, 60, 70, "closed"), (START, "no json"), (START, None)]
    rng.shuffle(posts)
    return posts


def plain_state(posts):
    """Each order's state by event time, folded one event after another."""
    first = {}
    for received, body in sorted((p for p in posts if p[1] and p[1] != "no json")):
        first.setdefault(json.loads(body)["event_id"], (received, json.loads(body)))
    orders = {}
    for received, e in first.values():
        orders.setdefault(e["order_id"], []).append((datetime.fromisoformat(e["created_at"]), received, e["event_id"], e))
    out = {}
    for order, log in orders.items():
        log.sort(key=lambda x: x[:3])
        row = dict.fromkeys(MILESTONES.values()) | {"order_id": order, "merchant_id": "7", "cancellation_reason": None}
        for happened, _, _, e in log:
            status = e.get("order_status", "pending").strip().lower().replace("canceled", "cancelled")
            row |= {"status": status, "status_changed_at": happened}
            if status in MILESTONES:
                row[MILESTONES[status]] = happened
            if status in ("cancelled", "canceling"):
                row["cancellation_reason"] = e["cancellation_reason"]
        row["late_events"] = sum(any(later[1] < x[1] for later in log[i + 1:]) for i, x in enumerate(log))
        out[order] = row
    return out


def rows_of(state):
    times = ["status_changed_at", *MILESTONES.values()]
    utc = state.withColumns({c: F.unix_micros(c) for c in times}).collect()
    at = lambda us: None if us is None else datetime.fromtimestamp(us / 1e6, timezone.utc)
    return {r.order_id: {k: at(v) if k in times else v for k, v in r.asDict().items()} for r in utc}


def test_event_time_state_equals_a_plain_fold(spark):
    posts = made_up_posts()
    rows = spark.createDataFrame(posts, "received_at timestamp, body string").repartition(3)
    assert rows_of(fold_by_event_time(classified(dedupe_events(valid_posts(rows))))) == plain_state(posts)


def test_streams_correct_their_state_across_restarts(spark, tmp_path):
    posts, parts = made_up_posts(), 3
    # The copy that names order 900 is read before the one that counts.
    moved = lambda p, order: f'"event_id": "moved", "event_type": "ORDER_STATUS_UPDATED", "order_id": {order},' in (p[1] or "")
    posts.sort(key=lambda p: moved(p, 3) - moved(p, 900))
    paths = [str(tmp_path / name) for name in ("posts", "inbox", "quarantine", "state", "intake", "fold")]
    source, inbox, quarantine, state, intake, folding = paths
    for i in range(parts):
        part = posts[i * len(posts) // parts:(i + 1) * len(posts) // parts]
        spark.createDataFrame(part, "received_at timestamp, body string").coalesce(1).write.mode("append").parquet(source)
        first = ingest.start_ingest(spark, source, inbox, quarantine, intake)
        first.awaitTermination()
        second = order_state.start_order_state(spark, inbox, state, folding, fold_by_event_time)
        second.awaitTermination()
        # Each run reads what is new and nothing else.
        landed = spark.read.parquet(f"{inbox}/batch_id={i}").count()
        assert sum(p["numInputRows"] for p in first.recentProgress) == len(part)
        assert sum(p["numInputRows"] for p in second.recentProgress) == landed
        if i == parts - 2:
            assert 900 in rows_of(order_state.current_state(spark, state))
    got, want = rows_of(order_state.current_state(spark, state)), plain_state(posts)
    assert got == want and 900 not in got
    events = first_landed(spark.read.parquet(inbox)).select("event_id", "order_id", "received_at", "payload")
    batch = dedupe_events(valid_posts(spark.createDataFrame(posts, "received_at timestamp, body string"))).select(
        "event_id", "order_id", "received_at", F.col("body").alias("payload"))
    assert events.exceptAll(batch).isEmpty() and batch.exceptAll(events).isEmpty()
    assert sorted(str(r.body) for r in spark.read.parquet(quarantine).collect()) == ["None", "no json"]
