"""Vendor document rules: usability, alias picks, items, payments, couriers."""

import datetime as dt
import json
from decimal import Decimal



from shiftbook.operators import enrichment, orders
from shiftbook.sources import documents

T0 = dt.datetime(2025, 3, 3, 21, 0, 0)


def docs(spark, rows):
    return spark.createDataFrame(rows, "order_id long, merchant_id string, fetched_at timestamp, body string")


def test_read_order_documents_picks_latest_usable(spark):
    rows = [
        (1, "10", T0, json.dumps({"id": 1, "status": "pending"})),
        (1, "10", T0 + dt.timedelta(hours=1), json.dumps({"id": 1, "status": "closed"})),
        (1, "10", T0 + dt.timedelta(hours=1), json.dumps({"id": 1, "status": "closed"})),
        (1, "10", T0 + dt.timedelta(hours=2), json.dumps({"_api_error": True})),
        (1, "10", T0 + dt.timedelta(hours=3), "{}"),
        (2, "10", T0, "null"),
        (2, "10", T0, ""),
    ]
    out = {r["order_id"]: r for r in documents.read_order_documents(docs(spark, rows)).collect()}
    assert json.loads(out[1]["body"])["status"] == "closed"
    assert out[1]["versions"] == 2
    assert out[1]["failed_fetches"] == 2
    assert out[2]["body"] is None and out[2]["versions"] == 0 and out[2]["failed_fetches"] == 2


def test_normalize_alias_rules(spark):
    # Customer names, phones and addresses are made up for the test.
    body = {
        "id": 2200000124, "status": "Waiting Confirmation", "total": None, "final_value": 10,
        "sales_channel": "", "customer": {"fullName": "Ana", "phone": "", "cellphone": "9"},
        "deliveryAddress": {"neighborhood": "Centro", "lat": 0, "latitude": "-23.5", "lng": "-51.1"},
        "items": [{"item_id": 7, "name": "Pão", "price": "3.5"}, {"name": "Suco", "quantity": 2, "unit_price": 4,
                                                                  "total_price": 8}],
        "payments": [{"payment_method": "pix", "total_value": "11.5"}, {"payment_method": "cash"}],
        "created_at": "2025-03-03T18:00:00-03:00",
    }
    camel = {"id": 77, "shortId": "0077", "type": "takeout", "total": "9.90", "createdAt": "2025-03-03T21:00:00Z",
             "customer": {"name": "Bia"}}
    d = documents.latest_usable_order_docs(docs(spark, [(1, "10", T0, json.dumps(body)), (2, "10", T0, json.dumps(camel))]))
    n = {r["order_id"]: r for r in orders.normalize_orders(d).collect()}
    a, b = n[1], n[2]
    assert a["status"] == "waiting_confirmation"
    assert a["total_value"] is None
    assert a["sales_channel"] == "app_proprio"
    assert a["display_id"] == "0124"
    assert a["customer_name"] == "Ana" and a["customer_phone"] == "9"
    assert a["created_at"] == dt.datetime(2025, 3, 3, 21, 0)
    assert a["n_items"] == 2 and a["n_payments"] == 2
    assert b["order_type"] == "delivery" and b["total_value"] == Decimal("9.90") and b["created_at"] is None
    assert b["delivery_fee"] == Decimal("0.00") and b["display_id"] == "77"
    coords = {r["order_id"]: (r["latitude"], r["longitude"]) for r in orders.extract_coordinates(d).collect()}
    assert coords[1] == (-23.5, -51.1)
    assert coords[2] == (None, None)
    items = orders.explode_order_items(d).orderBy("order_id", "position").collect()
    assert [(i["quantity"], i["unit_price"], i["total_price"]) for i in items] == [
        (1, Decimal("3.50"), Decimal("3.50")), (2, Decimal("4.00"), Decimal("8.00"))]
    pays = orders.explode_order_payments(d).orderBy("position").collect()
    assert [(p["total_value"], p["payment_fee"], p["change_for"]) for p in pays] == [
        (Decimal("11.50"), Decimal("0.00"), None), (Decimal("0.00"), Decimal("0.00"), None)]


def test_coordinate_text_zero_counts_but_number_zero_does_not(spark):
    rows = [(1, "10", T0, json.dumps({"delivery_address": {"lat": "0", "lng": "0"}})),
            (2, "10", T0, json.dumps({"delivery_address": {"lat": 0, "lng": 5}})),
            (3, "10", T0, json.dumps({"delivery_address": {"lat": "n/a", "lng": 5}}))]
    d = documents.latest_usable_order_docs(docs(spark, rows))
    out = {r["order_id"]: (r["latitude"], r["longitude"]) for r in orders.extract_coordinates(d).collect()}
    assert out == {1: (0.0, 0.0), 2: (None, None), 3: (None, None)}


def test_couriers_from_data_order_or_root(spark):
    # Courier names and phones are made up for the test.
    rows = [
        (1, "10", T0, json.dumps({"data": {"delivery_man": {"id": "90", "name": "A", "phone": "1"}, "delivery_route": {"id": 4}}})),
        (2, "10", T0, json.dumps({"data": {}, "order": {"delivery_man": {"id": "x9", "name": "B", "phone_number": "2"}}})),
        (3, "10", T0, json.dumps({"delivery_man": None, "delivery_route": {"id": 0}})),
        (4, "10", T0, json.dumps({"_api_error": True, "delivery_man": {"id": 1}})),
    ]
    dash = documents.latest_usable_dashboard_docs(docs(spark, rows))
    out = {r["order_id"]: r for r in orders.extract_couriers(dash).collect()}
    assert (out[1]["delivery_man_id"], out[1]["delivery_man_phone"], out[1]["delivery_route"]) == (90, "1", "4")
    assert (out[2]["delivery_man_id"], out[2]["delivery_man_name"], out[2]["delivery_man_phone"]) == (None, "B", "2")
    assert out[3]["delivery_man_name"] is None and out[3]["delivery_route"] is None
    assert 4 not in out


def test_event_takes_first_document_fetched_after_it_else_latest(spark):
    rows = [(1, "10", T0, json.dumps({"status": "a"})),
            (1, "10", T0 + dt.timedelta(minutes=10), json.dumps({"status": "b"})),
            (1, "10", T0 + dt.timedelta(minutes=20), json.dumps({"status": "c"})),
            (2, "10", T0, json.dumps({"status": "old"}))]
    parsed = documents.parse_order_docs(docs(spark, rows))
    ev = spark.createDataFrame(
        [("e1", 1, "10", T0 + dt.timedelta(minutes=5)), ("e2", 2, "10", T0 + dt.timedelta(minutes=5)),
         ("e3", 3, "10", T0)],
        "event_id string, order_id long, merchant_id string, received_at timestamp",
    )
    out = {r["event_id"]: r for r in enrichment.document_for_events(ev, parsed).collect()}
    assert json.loads(out["e1"]["doc_body"])["status"] == "b"
    assert json.loads(out["e2"]["doc_body"])["status"] == "old"
    assert out["e3"]["doc_body"] is None



def test_next_fetch_equals_a_plain_search_across_ranges(spark):
    from datetime import datetime, timedelta

    at = lambda minute: datetime(2025, 3, 3) + timedelta(minutes=minute)
    fetched = {1: [3, 3, 64, 65, 300, 1000], 2: [10], 3: []}
    asked = [(order, f"{order}-{m}", m) for order in fetched for m in [*range(0, 80, 3), 64, 239, 240, 299, 300, 301, 1000, 1001]]
    times = spark.createDataFrame([(o, at(m)) for o, found in fetched.items() for m in found], "order_id long, fetched_at timestamp")
    events = spark.createDataFrame([(o, e, at(m)) for o, e, m in asked], "order_id long, event_id string, received_at timestamp")
    got = {r.event_id: r.fetched_at for r in enrichment.next_fetches(events, times).collect()}
    assert got == {e: next((at(f) for f in fetched[o] if f >= m), None) for o, e, m in asked}
