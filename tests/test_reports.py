"""Manager reports and the order timeline on rows made up for the tests."""

from pyspark.sql import functions as F

from shiftbook.operators import events
from shiftbook.sources import webhooks

DAY = "2025-03-10"


def at(minute):
    return f"2025-03-10 15:{minute:02d}:00"


def test_timeline_follows_event_times_and_repeated_stays(spark):
    def post(event, minute, kind, status, landed):
        return (f'{{"event_id":"{event}","order_id":1,"merchant_id":"3","event_type":"{kind}","order_status":"{status}",'
                f'"timestamp":"2025-03-10T15:{minute:02d}:00Z"}}', at(landed))

    update = "ORDER_STATUS_UPDATED"
    rows = [post("a", 0, "ORDER_CREATED", "", 0), post("d", 9, update, "Ready ", 1), post("b", 3, update, "ready", 20), post("c", 5, update, "canceled", 6),
            post("e", 10, update, "ready", 11), post("f", 11, update, "", 12), post("g", 12, "PAYMENT_RECEIVED", "paid", 12), post("b", 4, update, "closed", 30)]
    posts = spark.createDataFrame(rows, "body string, received_at string").withColumn("received_at", F.col("received_at").cast("timestamp"))
    found = events.order_timeline(events.dedupe_events(webhooks.valid_posts(posts))).orderBy("position").collect()
    assert [(r["position"], r["status"], r["minutes"]) for r in found] == [(1, "pending", 3.0), (2, "ready", 2.0), (3, "cancelled", 4.0), (4, "ready", None)]
