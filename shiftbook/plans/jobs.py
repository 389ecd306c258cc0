"""Named jobs: each takes a Spark session and the folder of landed tables and
returns the job's result DataFrame.

Jobs that depend on "now" take an explicit ``as_of`` instant.  The default,
:data:`DEFAULT_AS_OF`, is 22:00 local time on the last business day of the
landed sample data (2025-03-30), when evening stores are open and every
earlier shift is closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.operators import customers, events, forecast, lifecycle, orders, reports, shifts, snapshots, waiting
from shiftbook.operators.common import reliable_checkpoint
from shiftbook.operators.shifts import SHIFT_KEYS
from shiftbook.plans.pipeline import Delivery, shared_delivery
from shiftbook.sinks.storage import append_new_keys, merge_by_key, new_location, write_and_read, write_table
from shiftbook.sources import documents, webhooks

# Audit instant used when a job is not given one: 2025-03-30 22:00 at UTC-3.
DEFAULT_AS_OF = "2025-03-31 01:00:00+00:00"
# Instant that splits the sample history into "already loaded" and "new batch".
DEFAULT_CUT = "2025-03-17 03:00:00+00:00"


def _d(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> Delivery:
    return shared_delivery(spark, data_dir, settings)


# ------------------------------------------------------------ documents --

def read_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return documents.read_order_documents(d.inputs.order_docs)


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.normalize_orders(_d(spark, data_dir).latest_docs)


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.explode_order_items(_d(spark, data_dir).latest_docs)


def explode_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.explode_order_payments(_d(spark, data_dir).latest_docs)


def extract_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).couriers.drop("api_dashboard_response")


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.extract_coordinates(_d(spark, data_dir).latest_docs)


def order_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return orders.order_distances(d.latest_docs, d.merchants).select("order_id", "merchant_id", "distance_km")


def distance_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return orders.order_distances(d.latest_docs, d.merchants).select("order_id", "distance_km", "distance_zone")


# --------------------------------------------------------------- events --

def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates every post; rejected posts are written to a quarantine table."""
    d = _d(spark, data_dir)
    write_table(webhooks.quarantined_posts(d.posts), new_location(spark, "quarantine"))
    return webhooks.validate_events(d.posts)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).deduped.select("event_id", "received_at", "body", "duplicates")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).routed


def pending_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int | None = None) -> DataFrame:
    return events.pending_events(_d(spark, data_dir).inbox, as_of, n)


# --------------------------------------------------------------- orders --

def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriches every create event; failures go to an outcome log with their reason."""
    d = _d(spark, data_dir)
    failed = d.enriched().filter(~F.col("ok")).select(
        "event_id", "order_id", F.lit("failed").alias("status"), F.col("error").alias("last_error")
    )
    write_table(failed, new_location(spark, "enrichment_failures"))
    return d.enriched().select(
        "event_id", "order_id", "ok", "merchant_id", "operation_day", "status", "created_at",
        "total_value", "distance_km", "distance_zone", "source_event_id",
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order state, written as the orders table partitioned by business day."""
    orders_table = _d(spark, data_dir).lifecycle().select(*lifecycle.ORDER_STATE_COLUMNS, "operation_day")
    return write_and_read(orders_table, "orders", ["operation_day"]).select(*lifecycle.ORDER_STATE_COLUMNS)


def business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return shifts.business_days(d.lifecycle().select("order_id", "merchant_id", "created_at"), d.merchants)


def attach_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _d(spark, data_dir).orders().select(
        "order_id", "delivery_man_id", "delivery_man_name", "delivery_man_phone", "delivery_route",
        "api_dashboard_response",
    )


def order_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.operators.worklists import order_worklists as build

    return build(_d(spark, data_dir).orders())


def order_details(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    o = d.lifecycle(as_of).select("order_id", "merchant_id", "operation_day", "status", "total_value")
    m = d.merchants.select("merchant_id", F.col("name").alias("merchant_name"))
    s = d.shifts(as_of).select(*SHIFT_KEYS, F.col("opened_at").alias("shift_opened_at"))
    return o.join(m, "merchant_id").join(s, SHIFT_KEYS).select(
        "order_id", "merchant_id", "merchant_name", "operation_day", "shift_opened_at", "status", "total_value"
    )


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each order stayed in each status."""
    return events.order_timeline(_d(spark, data_dir).deduped)


# -------------------------------------------------------------- reports --

def courier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, delivery minutes, distance and fees of each courier and day."""
    return reports.courier_performance(_d(spark, data_dir).orders())


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each store sells, by menu item."""
    d = _d(spark, data_dir)
    return reports.product_sales(d.lifecycle(), orders.explode_order_items(d.latest_docs))


def cash_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each closed shift's cash register beside its orders."""
    a = _audit(spark, data_dir, as_of)
    return reports.cash_audit(a.cash_summary(), a.d.lifecycle(as_of), a.cash_operations())


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders over all stores."""
    return customers.customer_history(_d(spark, data_dir).lifecycle())


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items that customers order together."""
    d = _d(spark, data_dir)
    return reports.items_bought_together(d.lifecycle(), orders.explode_order_items(d.latest_docs))


def payment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takings and fees by store, day and means of payment."""
    d = _d(spark, data_dir)
    return reports.payment_settlement(d.lifecycle(), orders.normalize_orders(d.latest_docs), orders.explode_order_payments(d.latest_docs))


def delayed_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, share: float = 0.9) -> DataFrame:
    """Open orders that wait for longer than is usual at their store."""
    d = _d(spark, data_dir)
    known = webhooks.valid_posts(d.posts.filter(F.col("received_at") <= shifts.ts(as_of)))
    timeline = reliable_checkpoint(events.order_timeline(events.dedupe_events(known)))
    return reports.delayed_orders(timeline, as_of, share)


def order_forecast(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """Orders per store and hour, a week ahead of ``cut``; by default the latest week, to test the forecast."""
    past = _d(spark, data_dir).inputs.past_orders
    return forecast.order_forecast(past, forecast.last_week(past) if cut is None else shifts.ts(cut))


# --------------------------------------------------------------- shifts --

def assign_shifts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _d(spark, data_dir).shifts(as_of)


def roll_over_shifts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return shifts.roll_over_shifts(_d(spark, data_dir).openings(as_of))


def latest_open_shift(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return shifts.latest_open_shift(_d(spark, data_dir).shifts(as_of))


def close_due_shifts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     stores: list[str] | None = None) -> DataFrame:
    d = _d(spark, data_dir)
    return shifts.close_due_shifts(d.shifts_before_closing(as_of), d.merchants, as_of, stores)


def finalize_shifts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals of closed shifts, stored on the shift table (written as a new version)."""
    d = _d(spark, data_dir)
    final = shifts.finalize_shifts(d.shifts(as_of), d.shift_stats(as_of))
    merge_by_key(spark, d.shifts(as_of), final, SHIFT_KEYS,
                 ["total_orders", "canceled_orders", "total_revenue", "avg_delivery_minutes"], "shifts")
    return final


def shift_avg_ticket(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    return shifts.shift_avg_ticket(d.shifts(as_of), d.shift_stats(as_of))


def shift_zone_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    return shifts.shift_zone_counts(d.shifts(as_of), d.shift_stats(as_of))


def shift_channel_mix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    return d.shifts(as_of).select(*SHIFT_KEYS).join(d.channel_mix(as_of), SHIFT_KEYS, "left")


def shift_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    return shifts.shift_summary(d.shifts(as_of), d.shift_stats(as_of), d.channel_mix(as_of), as_of)


# ------------------------------------------------------------ snapshots --

def _open_state(d: Delivery, as_of):
    return d.shifts(as_of).filter(F.col("closed_at").isNull()), d.orders(as_of)


def wip_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    open_, o = _open_state(d, as_of)
    return snapshots.wip_counts(open_, o.join(open_.select(*SHIFT_KEYS), SHIFT_KEYS))


def busy_couriers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    open_, o = _open_state(d, as_of)
    return snapshots.busy_couriers(open_, o.join(open_.select(*SHIFT_KEYS), SHIFT_KEYS))


def hourly_throughput(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    open_, o = _open_state(d, as_of)
    return snapshots.hourly_throughput(open_, o.join(open_.select(*SHIFT_KEYS), SHIFT_KEYS), as_of)


def recent_deliveries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    return snapshots.recent_deliveries(d.shifts(as_of), d.orders(as_of)).select(
        *SHIFT_KEYS, "rank", "order_id", "delivered_at"
    )


def recent_averages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    s = d.shifts(as_of)
    return snapshots.recent_averages(s, snapshots.recent_deliveries(s, d.orders(as_of)))


def operation_snapshots(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    return snapshots.operation_snapshots(d.shifts(as_of), d.orders(as_of), as_of)


def snapshot_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = _d(spark, data_dir)
    series = snapshots.snapshot_series(d.shifts(as_of), d.versions(as_of), d.couriers, as_of)
    return series.select(
        *SHIFT_KEYS, "snapshot_at", "orders_in_queue", "orders_total_active", "delivery_men_busy",
        "throughput_per_hour", "avg_delivery_time_last_5",
    )


def predict_wait_minutes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every snapshot of the series, how long a customer who orders then
    will wait, and how likely it is that this is right to within five minutes.
    The model learns from the weeks before (``past_orders``, ``past_snapshots``)."""
    d = _d(spark, data_dir)
    series = snapshots.snapshot_series(d.shifts(as_of), d.versions(as_of), d.couriers, as_of)
    return waiting.predict_waits(series, d.wait_model).select(
        *SHIFT_KEYS, "snapshot_at", "orders_total_active", "predicted_wait_minutes", "prediction_confidence")


# ------------------------------------------------------- reconciliation --

class Audit:
    """Reconciliation frames over one data folder at ``as_of``.

    Frames that several steps read (parsed feeds, courier counts,
    divergence, missing orders, register matches) are built once and saved
    as stages, like the order state they are derived from.
    """

    def __init__(self, d: Delivery, as_of, audited: DataFrame | None = None, loaded: DataFrame | None = None):
        """``audited`` replaces the closed shifts; ``loaded`` are orders stored besides those of the events."""
        from shiftbook.operators import reconcile
        from shiftbook.sources import feeds

        self.d, self.as_of = d, as_of
        self.R, self.Fd = reconcile, feeds
        # Stages over all closed shifts are shared by the jobs of a session; others belong to this audit.
        self._own: dict | None = None if audited is None and loaded is None else {}
        self.orders = d.orders(as_of).select(*self.ORDER_COLUMNS)  # Before the shifts, which then read the saved orders.
        self.audited = reconcile.audited_shifts(d.shifts(as_of), d.settings) if audited is None else audited
        self.loaded = loaded
        self.known = d.created().select("order_id")  # The whole orders table, whenever an order arrived.
        if loaded is not None:
            self.orders = self.orders.unionByName(
                loaded.join(self.orders, "order_id", "left_anti").select(*set(self.ORDER_COLUMNS) & set(loaded.columns)), allowMissingColumns=True)
            self.known = self.known.unionByName(loaded.select("order_id"))

    ORDER_COLUMNS = ("order_id", "merchant_id", "operation_day", "created_at", "status", "order_type", "delivery_man_id", "delivery_man_name",
                     "delivery_man_phone")

    def _saved(self, name, build):
        if self._own is None:
            return self.d._saved(("audit", self.as_of, name), build)
        if name not in self._own:
            self._own[name] = reliable_checkpoint(build())
        return self._own[name]

    @property
    def history(self):
        return self.d._saved("history", lambda: self.Fd.read_order_history(self.d.inputs.history_pages))

    @property
    def summaries(self):
        return self.d._saved("summaries", lambda: self.Fd.read_courier_summaries(self.d.inputs.courier_summaries))

    @property
    def order_lists(self):
        return self.d._saved("order_lists", lambda: self.Fd.read_courier_order_lists(self.d.inputs.courier_order_lists))

    @property
    def sessions(self):
        return self.d._saved("sessions", lambda: self.Fd.read_register_sessions(self.d.inputs.register_sessions))

    def missing(self):
        return self._saved("missing", lambda: self.R.missing_orders(self.audited, self.history, self.known))

    def recovered(self):
        return self.R.recover_orders(self.missing(), self.d.latest_docs, self.audited, self.d.settings)

    def counts(self):
        return self._saved("counts", lambda: self.R.courier_order_counts(self.audited, self.orders, self.d.settings))

    def divergence(self):
        return self._saved(
            "divergence",
            lambda: self.R.courier_divergence(self.audited, self.Fd.courier_vendor_totals(self.summaries), self.counts()),
        )

    def corrections(self):
        return self.R.correct_couriers(self.divergence(), self.audited, self.summaries, self.order_lists, self.orders)

    def cash_matches(self):
        return self._saved("cash_matches", lambda: self.R.match_cash_flows(self.audited, self.sessions, self.d.settings))

    def cash_summary(self):
        details = self.Fd.read_register_details(self.d.inputs.register_summaries)
        return self.R.attach_cash_summary(self.cash_matches(), details)

    def cash_operations(self):
        ops = self.Fd.read_register_operations(self.d.inputs.register_operations)
        return self.R.normalize_cash_operations(self.cash_matches(), ops, self.d.settings)


def _audit(spark, data_dir, as_of) -> Audit:
    return Audit(_d(spark, data_dir), as_of)


def read_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.sources import feeds

    return feeds.read_order_history(_d(spark, data_dir).inputs.history_pages)


def read_courier_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.sources import feeds

    return feeds.read_courier_summaries(_d(spark, data_dir).inputs.courier_summaries).drop("summary")


def read_courier_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.sources import feeds

    return feeds.read_courier_order_lists(_d(spark, data_dir).inputs.courier_order_lists)


def read_register_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.sources import feeds

    return feeds.read_register_sessions(_d(spark, data_dir).inputs.register_sessions)


def read_register_details(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.sources import feeds

    return feeds.read_register_details(_d(spark, data_dir).inputs.register_summaries)


def courier_vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.sources import feeds

    return feeds.courier_vendor_totals(feeds.read_courier_summaries(_d(spark, data_dir).inputs.courier_summaries))


def missing_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _audit(spark, data_dir, as_of).missing()


def recover_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Minimal rows for missing orders, inserted into the orders table only
    for ids it does not hold."""
    a = _audit(spark, data_dir, as_of)
    recovered = a.recovered()
    path = new_location(spark, "orders")
    write_table(a.d.lifecycle(as_of).select("order_id", "merchant_id", "operation_day", "status", "created_at"), path)
    append_new_keys(spark, recovered.select("order_id", "merchant_id", "operation_day", "status", "created_at"),
                    path, ["order_id"])
    return recovered


def courier_order_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _audit(spark, data_dir, as_of).counts()


def courier_divergence(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _audit(spark, data_dir, as_of).divergence()


def correct_couriers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Courier corrections, written as corrected order rows."""
    return write_and_read(_audit(spark, data_dir, as_of).corrections().drop("operation_day"), "corrected_orders")


def courier_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _audit(spark, data_dir, as_of)
    return a.R.courier_audit(a.corrections(), a.audited, a.orders, a.d.settings)


def courier_swaps(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deliveries of closed shifts whose courier differs from the vendor's lists, even where totals agree."""
    a = _audit(spark, data_dir, as_of)
    return a.R.courier_swaps(a.audited, a.d.orders(as_of), a.order_lists, a.d.settings)


def match_cash_flows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _audit(spark, data_dir, as_of).cash_matches()


def attach_cash_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Register totals of matched shifts, stored on the shift table (new version)."""
    a = _audit(spark, data_dir, as_of)
    cash = a.cash_summary()
    merge_by_key(spark, a.d.shifts(as_of), cash, SHIFT_KEYS, [c for c in cash.columns if c not in SHIFT_KEYS], "shifts")
    return cash


def normalize_cash_operations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Non-sale register movements, appended by operation id and shift."""
    ops = _audit(spark, data_dir, as_of).cash_operations()
    path = new_location(spark, "cash_flow_operations")
    append_new_keys(spark, ops, path, ["id"] + SHIFT_KEYS)
    return spark.read.parquet(path).select(*ops.columns)


# ------------------------------------------------------------- backfill --

def shifts_from_cash_flows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Past shifts rebuilt from register sessions, merged into the shift table
    (closing and register id updated on conflict)."""
    from shiftbook.operators import backfill
    from shiftbook.sources import feeds

    d = _d(spark, data_dir)
    rebuilt = backfill.shifts_from_cash_flows(feeds.read_register_sessions(d.inputs.register_sessions), d.merchants)
    existing = d.shifts(as_of).drop("shift_id").withColumn("cash_flow_id", F.lit(None).cast("bigint"))
    merge_by_key(spark, existing, rebuilt, SHIFT_KEYS + ["opened_at"], ["closed_at", "cash_flow_id"], "shifts")
    return rebuilt


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.operators import backfill
    from shiftbook.sources import feeds

    d = _d(spark, data_dir)
    sessions = feeds.read_register_sessions(d.inputs.register_sessions)
    built = backfill.shifts_from_cash_flows(sessions, d.merchants)
    return backfill.backfill_progress(sessions, built, d.admin_requests)


# ------------------------------------------------------------- outcomes --

def event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One processing pass: writes the outcome log and the dead-letter table."""
    from shiftbook.operators import outcomes

    d = _d(spark, data_dir)
    log = write_and_read(outcomes.event_outcomes(d.inbox, d.enriched()), "event_outcomes")
    write_table(log.filter(F.col("status") == "failed"), new_location(spark, "dead_letter"))
    return log.drop("processed_at")


def replay_failed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from shiftbook.operators import outcomes

    d = _d(spark, data_dir)
    done = outcomes.event_outcomes(d.inbox, d.enriched())
    return outcomes.replay_failed_events(done, d.admin_requests).drop("processed_at")
