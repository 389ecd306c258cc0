"""Validation, deduplication, routing and the lifecycle fold on made-up posts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shiftbook.operators import events, lifecycle
from shiftbook.sources import webhooks

T0 = dt.datetime(2025, 3, 3, 21, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def posts(spark, rows):
    return spark.createDataFrame(rows, "received_at timestamp, body string")


def ev(event_id, event_type, order_id=1, merchant_id=10, **extra):
    body = {"event_id": event_id, "event_type": event_type, "order_id": order_id, "merchant_id": merchant_id}
    body.update(extra)
    return json.dumps(body)


def test_reject_reasons_in_rule_order(spark):
    # Made-up posts; several are deliberately truncated, oversized or malformed for the test.
    rows = [
        (at(0), ev("e1", "ORDER_CREATED")),
        (at(1), "x" * 512_001),
        (at(2), '{"event_id": "e2", "event_type"'),
        (at(3), "[]"),
        (at(4), ""),
        (at(5), json.dumps({"event_type": "ORDER_CREATED", "order_id": 1, "merchant_id": 1})),
        (at(6), json.dumps({"event_id": "e3", "event_type": "X", "merchant_id": 1})),
        (at(7), json.dumps({"event_id": "e4", "order_id": 1, "merchant_id": 1})),
        (at(8), json.dumps({"event_id": "e5", "event_type": "X", "order_id": 1})),
        (at(9), ev("e6", "X", order_id="12a")),
        (at(10), ev("e7", "X", order_id=1.5)),
        (at(11), ev("e8", "X", created_at="2025-02-30T25:61:00")),
        (at(12), ev("e9", "X", timestamp="2025-03-03T18:00:00")),
        (at(13), ev("e10", "  order_created ", order_id="42", created_at="2025-03-03T18:00:00-03:00")),
        (at(14), ev("e11", "X", order_id=None)),
    ]
    out = webhooks.validate_events(posts(spark, rows)).orderBy("received_at").collect()
    reasons = [r["reject_reason"] for r in out]
    assert reasons == [
        None, "oversize", "not_json", "not_json", "not_json", "missing_event_id", "missing_order_id",
        "missing_event_type", "missing_merchant_id", "bad_order_id", "bad_order_id", "bad_timestamp",
        "bad_timestamp", None, "missing_order_id",
    ]
    assert out[13]["event_type"] == "ORDER_CREATED"
    assert out[0]["byte_length"] == len(rows[0][1].encode("utf-8"))


def test_first_arrival_wins_and_counts_copies(spark):
    rows = [
        (at(5), ev("a", "ORDER_CREATED", note="b")),
        (at(1), ev("a", "ORDER_CREATED", note="z")),
        (at(1), ev("a", "ORDER_CREATED", note="y")),
        (at(60 * 30), ev("a", "ORDER_CREATED", note="late")),
        (at(2), ev("b", "ORDER_CREATED")),
    ]
    out = {r["event_id"]: r for r in events.dedupe_events(webhooks.valid_posts(posts(spark, rows))).collect()}
    assert out["a"]["received_at"] == at(1)
    assert json.loads(out["a"]["body"])["note"] == "y"
    assert out["a"]["duplicates"] == 3
    assert out["b"]["duplicates"] == 0


def test_routing_statuses_and_event_time(spark):
    rows = [
        (at(0), ev("c", "ORDER_CREATED")),
        (at(1), ev("u1", "ORDER_STATUS_UPDATED", order_status="\tReady  ", new_status="x")),
        (at(2), ev("u2", "ORDER_STATUS_UPDATED", order_status="", new_status="In Transit", timestamp="2025-03-03T21:01:00Z")),
        (at(3), ev("u3", "ORDER_STATUS_UPDATED")),
        (at(4), ev("p", "PAYMENT_RECEIVED")),
        (at(5), ev("u4", "ORDER_STATUS_UPDATED", new_status="canceled", cancellation_reason="late",
                   created_at="2025-03-03T18:30:00-03:00")),
    ]
    routed = {r["event_id"]: r for r in events.route_events(events.dedupe_events(webhooks.valid_posts(posts(spark, rows)))).collect()}
    assert routed["c"]["action"] == "create"
    assert routed["u1"]["new_status"] == "ready"
    assert routed["u2"]["new_status"] == "in transit"
    assert routed["u2"]["event_at"] == dt.datetime(2025, 3, 3, 21, 1)
    assert routed["u1"]["event_at"] == at(1)
    assert routed["u3"]["action"] == "noop"
    assert routed["p"]["action"] == "ignored"
    assert routed["u4"]["event_at"] == dt.datetime(2025, 3, 3, 21, 30)
    assert routed["u4"]["cancellation_reason"] == "late"


def _fold(spark, creates, updates):
    c = spark.createDataFrame(
        creates,
        "order_id long, event_id string, received_at timestamp, merchant_id string, status string, "
        "cancellation_reason string, order_type string, operation_day date, created_at timestamp",
    )
    u = spark.createDataFrame(
        updates,
        "order_id long, event_id string, received_at timestamp, event_at timestamp, new_status string, "
        "cancellation_reason string, action string",
    )
    applied = lifecycle.applied_updates(u.withColumn("merchant_id", F.lit("10")), c)
    return c, applied, {r["order_id"]: r for r in lifecycle.fold_orders(c, applied).collect()}


def test_fold_applies_updates_in_arrival_order(spark):
    day = dt.date(2025, 3, 3)
    creates = [(1, "c1", at(10), "10", "pending", None, "delivery", day, at(9)),
               (2, "c2", at(0), "10", "pending", "doc reason", "delivery", day, at(0))]
    updates = [
        (1, "u0", at(5), at(5), "confirmed", None, "update"),      # before creation: ignored
        (1, "u1", at(11), at(11), "confirmed", None, "update"),
        (1, "u2", at(12), at(12), "delivered", None, "update"),
        (1, "u3", at(13), at(4), "delivered", None, "update"),     # repeat overwrites, by arrival
        (2, "v1", at(1), at(1), "cancelled", "nope", "update"),
        (2, "v2", at(2), at(2), "canceling", None, "update"),
        (2, "v3", at(3), at(3), "canceled", "customer", "update"),
    ]
    _, _, out = _fold(spark, creates, updates)
    o1, o2 = out[1], out[2]
    assert o1["status"] == "delivered"
    assert o1["confirmed_at"] == at(11)
    assert o1["delivered_at"] == at(4)
    assert o1["status_changed_at"] == at(4)
    assert o1["updated_at"] == at(13)
    assert o2["status"] == "canceled"
    assert o2["cancelled_at"] == at(3)
    assert o2["canceling_at"] == at(2)
    assert o2["cancellation_reason"] == "customer"


def test_versions_agree_with_fold_at_each_instant(spark):
    day = dt.date(2025, 3, 3)
    creates = [(1, "c1", at(0), "10", "pending", None, "delivery", day, at(0))]
    updates = [(1, "u1", at(2), at(2), "confirmed", None, "update"),
               (1, "u2", at(4), at(4), "released", None, "update"),
               (1, "u3", at(6), at(3), "delivered", None, "update")]
    c, applied, _ = _fold(spark, creates, updates)
    versions = lifecycle.order_versions(c, applied).orderBy("valid_from").collect()
    assert [v["status"] for v in versions] == ["pending", "confirmed", "released", "delivered"]
    assert versions[-1]["delivered_at"] == at(3)
    assert versions[-1]["confirmed_at"] == at(2)
    assert [v["released_seen"] for v in versions] == [False, False, True, True]
    assert versions[-1]["valid_to"] is None


def test_outcomes_fail_only_failed_enrichments_and_replay_resets_requested(spark):
    from shiftbook.operators import outcomes

    inbox = spark.createDataFrame(
        [("a", at(0)), ("b", at(1)), ("c", at(2)), ("d", at(3))], "event_id string, received_at timestamp"
    )
    enriched = spark.createDataFrame(
        [("a", True, None), ("b", False, "no usable order document " + "x" * 600)],
        "event_id string, ok boolean, error string",
    )
    done = {r["event_id"]: r for r in outcomes.event_outcomes(inbox, enriched).collect()}
    assert done["a"]["status"] == "processed" and done["c"]["status"] == "processed"
    assert done["b"]["status"] == "failed" and len(done["b"]["last_error"]) == 500
    assert all(r["processing_attempts"] == 1 for r in done.values())
    requests = spark.createDataFrame(
        [("r1", "retry_event", "b"), ("r2", "retry_event", "b"), ("r3", "retry_event", "a"),
         ("r4", "retry_event", "missing"), ("r5", "close_shift", None)],
        "request_id string, action string, event_id string",
    )
    replay = {r["event_id"]: r for r in outcomes.replay_failed_events(outcomes.event_outcomes(inbox, enriched), requests).collect()}
    assert replay["b"]["status"] == "pending" and replay["b"]["processing_attempts"] == 0
    assert replay["b"]["last_error"] is None and replay["b"]["replayed"]
    assert replay["a"]["status"] == "processed" and not replay["a"]["replayed"]
    assert len(replay) == 4
