"""Whole jobs that chain several steps and write their tables.

Each returns a small report DataFrame computed by Spark from what it wrote;
the written tables sit under the storage root for later jobs to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators import merge, orders, reconcile, shifts
from shiftbook.operators.backfill import requested_days, shifts_from_cash_flows
from shiftbook.operators.common import first_per_key, reliable_checkpoint
from shiftbook.operators.outcomes import event_outcomes
from shiftbook.operators.shifts import SHIFT_KEYS
from shiftbook.plans.jobs import DEFAULT_AS_OF, Audit, _d
from shiftbook.plans.writers import ORDER_TABLE, closing_enrichment, land_events
from shiftbook.sinks import publish as pub
from shiftbook.sinks.storage import append_new_keys, new_location, write_and_read, write_table
from shiftbook.sources import feeds
from shiftbook.sources.documents import with_parsed_body


def refresh_closed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enriches every order at its last ``closed`` update: status, distance,
    items and payments come from the first document fetched after it, and an
    order never created is created from it.  A status update that arrived after
    the closing keeps its status.  Writes the orders, items and payments;
    returns the orders with the number of each order's items and payments."""
    d = _d(spark, data_dir)
    base = new_location(spark, "refreshed")
    state = d.orders()
    closing = reliable_checkpoint(closing_enrichment(d, last=True))
    updates = d.routed.filter(F.col("action") == "update").groupBy("order_id").agg(
        F.max_by(F.struct("received_at", "new_status"), F.struct("received_at", "event_id")).alias("_last"))
    later = F.col("_last.received_at") > F.col("received_at")
    batch = closing.join(updates, "order_id", "left").withColumn(
        "status", F.when(later, F.col("_last.new_status")).otherwise(F.col("status"))
    ).withColumn("updated_at", F.greatest("fetched_at", "_last.received_at"))
    write_table(merge.upsert_orders(state.select(*ORDER_TABLE), batch.select(*ORDER_TABLE)), f"{base}/orders", partition_by=["operation_day"])

    # An order's children are those of the one document that its row was last read from.
    source = ["order_id", "fetched_at", "doc_key"]
    chosen = closing.select(*source).unionByName(state.join(closing, "order_id", "left_anti").select(*source))
    texts = d.docs.withColumn("doc_key", F.xxhash64("body")).join(chosen, source, "left_semi").dropDuplicates(source)
    docs = with_parsed_body(reliable_checkpoint(texts))  # Read for the items and for the payments.
    counts = {}
    for name, explode in (("items", orders.explode_order_items), ("payments", orders.explode_order_payments)):
        write_table(explode(docs), f"{base}/order_{name}")
        counts[name] = spark.read.parquet(f"{base}/order_{name}").groupBy("order_id").agg(F.count("*").alias(f"n_{name}"))
    refreshed = spark.read.parquet(f"{base}/orders").join(counts["items"], "order_id", "left").join(counts["payments"], "order_id", "left")
    return refreshed.fillna(0, ["n_items", "n_payments"])


def build_orders_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts to inbox, orders (partitioned by business day), items,
    payments, couriers and event outcomes.  Returns row counts per table."""
    d = _d(spark, data_dir)
    base = new_location(spark, "build")
    land_events(spark, d.posts, f"{base}/inbox", f"{base}/quarantine")
    inbox = spark.read.parquet(f"{base}/inbox")
    d.route_inbox(inbox)
    enriched = d.enriched()
    outcomes = event_outcomes(inbox, enriched, d.settings)
    write_table(outcomes, f"{base}/outcomes")
    write_table(outcomes.filter(F.col("status") == "failed"), f"{base}/dead_letter")
    state = d.orders()
    write_table(state, f"{base}/orders", partition_by=["operation_day"])
    # Children come from each order's latest usable document (its closing version when refreshed).
    docs = d.latest_docs.join(state.select("order_id"), "order_id", "left_semi")
    write_table(orders.explode_order_items(docs), f"{base}/order_items")
    write_table(orders.explode_order_payments(docs), f"{base}/order_payments")
    tables = ["inbox", "quarantine", "outcomes", "dead_letter", "orders", "order_items", "order_payments"]
    counts = None
    for t in tables:
        c = spark.read.parquet(f"{base}/{t}").agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _repair(spark: SparkSession, a: Audit, base: str) -> tuple[Audit, DataFrame, DataFrame]:
    """Inserts the missing orders of the audited shifts, then corrects couriers
    with the inserted orders among the local ones.  Returns the audit after the
    insertion, the inserted orders and the corrections, both written under ``base``."""
    write_table(a.recovered(), f"{base}/recovered_orders")
    inserted = spark.read.parquet(f"{base}/recovered_orders")
    after = Audit(a.d, a.as_of, a.audited, inserted if a.loaded is None else a.loaded.unionByName(inserted, allowMissingColumns=True))
    write_table(after.corrections(), f"{base}/courier_corrections")
    return after, inserted, spark.read.parquet(f"{base}/courier_corrections")


def _attach_register(spark: SparkSession, a: Audit, base: str) -> tuple[DataFrame, DataFrame]:
    """Stores the matched register's totals on each audited shift, and its non-sale movements."""
    cash = a.cash_summary()
    write_table(a.audited.drop("cash_flow_id").join(cash, SHIFT_KEYS, "left"), f"{base}/shifts")
    append_new_keys(spark, a.cash_operations(), f"{base}/cash_flow_operations", ["id"] + SHIFT_KEYS)
    return spark.read.parquet(f"{base}/shifts"), spark.read.parquet(f"{base}/cash_flow_operations")


def _reconcile(spark: SparkSession, a: Audit, base: str) -> DataFrame:
    """Recovers missing orders, corrects couriers on old and recovered orders,
    and attaches the register; one report row per audited shift."""
    after, inserted, corrections = _repair(spark, a, base)
    audited, operations = _attach_register(spark, a, base)

    def per(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*SHIFT_KEYS).agg(F.count("*").alias(name))

    found = {"missing_orders": a.missing(), "recovered_orders": inserted, "divergent_couriers": after.divergence(),
             "corrected_orders": corrections, "cash_operations": operations}
    report = audited.select(*SHIFT_KEYS, "cash_flow_id", "cash_flow_final_value")
    for name, rows in found.items():
        report = report.join(per(rows, name), SHIFT_KEYS, "left")
    return report.select(*SHIFT_KEYS, *[F.coalesce(c, F.lit(0)).alias(c) for c in found], "cash_flow_id", "cash_flow_final_value")


def reconcile_shifts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audits every closed shift at ``as_of`` against the vendor feeds."""
    a = Audit(_d(spark, data_dir), as_of)
    return _reconcile(spark, a, new_location(spark, "reconcile"))


def recover_shifts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, since=None,
                   shift: tuple[str, str] | None = None) -> DataFrame:
    """Repairs the closed shifts opened ``since`` an instant, or the one ``shift``
    (store, business day), or all: orders that only the vendor knows are inserted
    and couriers corrected.  Returns one row per inserted or corrected order."""
    d = _d(spark, data_dir)
    a = Audit(d, as_of)
    if since is not None or shift is not None:
        chosen = a.audited
        if since is not None:
            chosen = chosen.filter(F.col("opened_at") >= shifts.ts(since))
        if shift is not None:
            chosen = chosen.filter((F.col("merchant_id") == shift[0]) & (F.col("operation_day") == F.lit(shift[1]).cast("date")))
        a = Audit(d, as_of, chosen)
    base = new_location(spark, "recover_shifts")
    after, inserted, corrections = _repair(spark, a, base)
    _attach_register(spark, a, base)
    changes = inserted.select("order_id", F.lit(True).alias("recovered")).join(
        corrections.select("order_id", F.lit(True).alias("corrected"), F.struct(
            "delivery_man_id", "delivery_man_name", "delivery_man_phone").alias("new")), "order_id", "full_outer")
    courier = lambda c, kind: F.when(F.col("corrected"), F.col(f"new.{c}")).otherwise(F.col(c)).cast(kind).alias(c)
    repaired = changes.join(after.orders, "order_id").select(
        "order_id", "merchant_id", F.coalesce("recovered", F.lit(False)).alias("recovered"),
        F.coalesce("corrected", F.lit(False)).alias("corrected"), "status", courier("delivery_man_id", "bigint"),
        courier("delivery_man_name", "string"), courier("delivery_man_phone", "string"))
    return write_and_read(repaired, "repaired_orders")


def close_and_reconcile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        stores: list[str] | None = None) -> DataFrame:
    """Hourly job: closes due shifts at ``as_of``, reconciles those, and
    finalizes and republishes the summary of all."""
    d = _d(spark, data_dir)
    due = shifts.close_due_shifts(d.shifts_before_closing(as_of), d.merchants, as_of, stores, d.settings)
    closed_now = due.select(*SHIFT_KEYS, F.col("closed_at").alias("_closed_now"))
    s = d.shifts(as_of).join(closed_now, SHIFT_KEYS, "left").withColumn(
        "closed_at", F.coalesce("_closed_now", "closed_at")
    ).drop("_closed_now")
    base = new_location(spark, "close_and_reconcile")
    final = shifts.finalize_shifts(s, d.shift_stats(as_of))
    write_table(final, f"{base}/finalized")
    closed = reconcile.audited_shifts(s, d.settings).join(closed_now, SHIFT_KEYS, "left_semi")
    report = _reconcile(spark, Audit(d, as_of, closed), base)
    summary = shifts.shift_summary(s, d.shift_stats(as_of), d.channel_mix(as_of), as_of)
    pub.publish(spark, summary, "shift_summary", f"{base}/published")
    return report.join(final.select(*SHIFT_KEYS, "total_orders", "total_revenue"), SHIFT_KEYS, "left")


def _backfill(spark: SparkSession, d, as_of, base: str) -> DataFrame:
    """Rebuilds shifts from the register sessions of requested days, loads their
    vendor-listed orders from the latest usable documents with the list's raw
    status, and reconciles the shifts with those orders in place.  An order
    belongs to the first session of its day.  Returns the report."""
    sessions = feeds.read_register_sessions(d.inputs.register_sessions)
    days = requested_days(d.admin_requests).withColumnRenamed("day", "operation_day")
    write_table(shifts_from_cash_flows(sessions, d.merchants, d.settings).join(days, SHIFT_KEYS, "left_semi"), f"{base}/shifts")
    rebuilt = spark.read.parquet(f"{base}/shifts")
    # Sessions of one store and day share the vendor's window, so they are audited as one shift.
    whole_days = first_per_key(rebuilt, SHIFT_KEYS, F.struct("opened_at")).drop("closed_at").join(
        rebuilt.groupBy(*SHIFT_KEYS).agg(F.max("closed_at").alias("closed_at")), SHIFT_KEYS)
    windows = reconcile.with_scheduled_window(whole_days, d.settings)
    history = feeds.read_order_history(d.inputs.history_pages)
    listed = first_per_key(
        history.join(windows.select(*SHIFT_KEYS, "opened_at", "window_start", "window_end"), ["merchant_id", "window_start", "window_end"]),
        ["order_id"], F.struct("opened_at", "merchant_id", "status"), [*SHIFT_KEYS, "status"])
    docs = d.latest_docs.join(listed.select("order_id"), "order_id", "left_semi")
    flat = orders.normalized(docs, keep=("merchant_id",)).withColumnRenamed("merchant_id", "_doc_store")
    located = orders.with_distance(
        listed.select("order_id", *SHIFT_KEYS, F.col("status").alias("vendor_status")).join(flat, "order_id"),
        d.merchants, settings=d.settings,
    )
    loaded = located.select(
        "order_id", *SHIFT_KEYS, F.col("vendor_status").alias("status"), "created_at", "total_value",
        "sales_channel", "order_type", "distance_km", "distance_zone",
    )
    write_table(loaded, f"{base}/orders", partition_by=["operation_day"])
    return _reconcile(spark, Audit(d, as_of, windows, spark.read.parquet(f"{base}/orders")), f"{base}/reconcile")


def backfill_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loads the vendor-listed orders of every shift rebuilt for a history
    request, then reconciles those shifts.  Returns the loaded orders."""
    base = new_location(spark, "backfill")
    _backfill(spark, _d(spark, data_dir), as_of, base)
    return spark.read.parquet(f"{base}/orders")


def historical_sync(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole backfill: rebuild shifts, load their orders, reconcile them and
    report progress per requesting store."""
    from shiftbook.operators.backfill import backfill_progress

    d = _d(spark, data_dir)
    base = new_location(spark, "historical_sync")
    report = _backfill(spark, d, as_of, base)
    sessions = feeds.read_register_sessions(d.inputs.register_sessions)
    progress = backfill_progress(sessions, spark.read.parquet(f"{base}/shifts"), d.admin_requests, d.settings)
    per_store = report.groupBy("merchant_id").agg(
        F.count("*").alias("shifts_reconciled"),
        F.sum("recovered_orders").alias("orders_recovered"),
        F.sum("corrected_orders").alias("couriers_corrected"),
    )
    loaded_n = spark.read.parquet(f"{base}/orders").groupBy("merchant_id").agg(F.count("*").alias("orders_loaded"))
    return progress.join(loaded_n, "merchant_id", "left").join(per_store, "merchant_id", "left")
