"""Steps that choose documents or orders move no more than they need for it."""

import datetime as dt
import json
import re

from shiftbook.operators import enrichment, events, lifecycle, shifts
from shiftbook.plans import composite, jobs
from shiftbook.plans.pipeline import Delivery
from shiftbook.sources import documents

T0 = dt.datetime(2025, 3, 3, 21, 0, 0)


def fetches(spark):
    rows = [(1, "10", T0 + dt.timedelta(hours=h), json.dumps({"id": 1, "total": t})) for h, t in ((0, 5), (1, 7), (1, 6), (1, 6))]
    return spark.createDataFrame(rows, "order_id long, merchant_id string, fetched_at timestamp, body string")


def aggregates(df):
    """The grouping steps of the plan of ``df``, as text."""
    return re.findall(r"Aggregate .*", df._jdf.queryExecution().optimizedPlan().toString())


def test_documents_are_chosen_as_text(spark):
    latest = documents.latest_usable_order_docs(fetches(spark))
    events = spark.createDataFrame([("e", 1, "10", T0)], "event_id string, order_id long, merchant_id string, received_at timestamp")
    found = enrichment.document_for_events(events, documents.parse_order_docs(fetches(spark)))
    assert len(aggregates(latest)) == 1
    assert not [step for df in (latest, found) for step in aggregates(df) if re.search(r"\bd#", step)]
    assert [json.loads(r["body"])["total"] for r in latest.collect()] == [6]
    assert [json.loads(r["doc_body"])["total"] for r in found.collect()] == [5]


def test_created_orders_are_the_first_creates(spark, sf0001):
    enriched = Delivery(spark, sf0001).enriched()
    created = lifecycle.created_orders(enriched)
    assert not [step for step in aggregates(created) if "customer_name" in step]
    assert sorted(created.collect()) == sorted(lifecycle.first_creates(enriched).select("order_id", "received_at").collect())


def test_audit_knows_orders_without_folding_their_updates(spark, sf0001):
    d = Delivery(spark, sf0001)
    known = jobs.Audit(d, jobs.DEFAULT_AS_OF).known
    assert ("lifecycle", None) not in d._memo
    assert sorted(known.collect()) == sorted(d.lifecycle().select("order_id").collect())


def test_landed_events_are_routed_without_a_second_deduplication(spark, sf0001, monkeypatch):
    d = Delivery(spark, sf0001)
    monkeypatch.setattr(composite, "_d", lambda *_: d)
    composite.build_orders_from_events(spark, sf0001)
    assert "deduped" not in vars(d)
    assert sorted(d.routed.collect(), key=str) == sorted(Delivery(spark, sf0001).routed.collect(), key=str)


def test_events_are_routed_without_moving_bodies(spark, sf0001):
    d = Delivery(spark, sf0001)
    routed = d.routed
    assert "deduped" not in vars(d)
    assert sorted(routed.collect(), key=str) == sorted(events.route_events(d.deduped).collect(), key=str)


def test_copies_of_one_instant_are_told_apart_by_body(spark):
    # Posts made up for the test: the smaller body has the greater status, and a later copy the smallest.
    def post(minute, status, **more):
        body = more | {"event_id": "e", "event_type": "ORDER_STATUS_UPDATED", "order_id": 1, "merchant_id": "10", "order_status": status}
        return T0 + dt.timedelta(minutes=minute), json.dumps(body)

    posts = spark.createDataFrame([post(0, "ready", a=2), post(0, "released", a=1), post(5, "closed", a=0)], "received_at timestamp, body string")
    assert [r["new_status"] for r in events.route_first_arrivals(posts).collect()] == ["released"]


def test_orders_are_folded_and_given_couriers_in_one_step(spark, sf0001):
    d = Delivery(spark, sf0001)
    d.orders()
    assert ("lifecycle", None) not in d._memo
    plain = Delivery(spark, sf0001).lifecycle()
    assert d.lifecycle().columns == plain.columns
    assert sorted(d.lifecycle().collect(), key=str) == sorted(plain.collect(), key=str)


def test_shifts_open_without_folding_updates(spark, sf0001):
    d = Delivery(spark, sf0001)
    opened = d.openings(jobs.DEFAULT_AS_OF)
    assert ("lifecycle", jobs.DEFAULT_AS_OF) not in d._memo
    from_state = shifts.shift_openings(d.lifecycle(jobs.DEFAULT_AS_OF), jobs.DEFAULT_AS_OF)
    assert sorted(opened.collect(), key=str) == sorted(from_state.collect(), key=str)


def test_versions_leave_out_updates_from_before_the_creation(spark):
    created = [(1, "c", T0, "10", "pending", "delivery", T0.date(), T0)]
    creates = spark.createDataFrame(created, "order_id long, event_id string, received_at timestamp, merchant_id string, status string, "
                                             "order_type string, operation_day date, created_at timestamp")
    told = [(1, "early", -1, "released"), (1, "a", 0, "confirmed"), (1, "b", 1, "delivered"), (2, "unknown", 1, "ready")]
    updates = spark.createDataFrame([(o, e, T0 + dt.timedelta(minutes=m), T0, s) for o, e, m, s in told],
                                    "order_id long, event_id string, received_at timestamp, event_at timestamp, new_status string")
    versions = lifecycle.order_versions(creates, updates).orderBy("valid_from", "valid_to").collect()
    assert [(v["status"], v["released_seen"], v["merchant_id"]) for v in versions if v["valid_to"]] == [
        ("pending", False, "10"), ("confirmed", False, "10")]
    assert [(v["status"], v["released_at"], v["created_at"]) for v in versions if not v["valid_to"]] == [("delivered", None, T0)]


def test_documents_are_checked_once(spark):
    plan = documents.usable_order_docs(fetches(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(VariantType,true)") == 1
