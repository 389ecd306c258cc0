"""The shared dataflow of the delivery jobs, built lazily over one data folder.

``Delivery`` builds each derived DataFrame once per ``as_of``.  The stage
boundaries that several steps of one job read -- routed events, enriched
creates, the order state -- are saved with a reliable checkpoint in the
session's checkpoint directory: later steps read the saved rows instead of
re-planning (and re-parsing) the whole lineage, and a lost executor costs a
re-read, not a recomputation from the raw posts.  Nothing here collects data
to the Spark driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings
from shiftbook.operators import enrichment, events, lifecycle, orders, shifts, snapshots, waiting
from shiftbook.operators.common import reliable_checkpoint
from shiftbook.sources import documents, webhooks
from shiftbook.sources.tables import Inputs, spread


class Delivery:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS,
                 materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.inputs = Inputs(spark, data_dir)
        self._memo: dict = {}
        self.materialize = materialize

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _saved(self, key, build):
        """Like :meth:`_once`, but saves the result with a reliable checkpoint."""
        return self._once(key, lambda: reliable_checkpoint(build()) if self.materialize else build())

    # -- events ---------------------------------------------------------
    @cached_property
    def posts(self) -> DataFrame:
        return spread(self.inputs.webhook_posts)

    @cached_property
    def merchants(self) -> DataFrame:
        return self.inputs.merchants

    @cached_property
    def admin_requests(self) -> DataFrame:
        return self.inputs.admin_requests

    @cached_property
    def valid(self) -> DataFrame:
        return webhooks.valid_posts(self.posts, self.settings)

    @cached_property
    def deduped(self) -> DataFrame:
        return events.dedupe_events(self.valid)

    @cached_property
    def inbox(self) -> DataFrame:
        return events.inbox_rows(self.deduped)

    @property
    def routed(self) -> DataFrame:
        if not self.materialize:
            return self._once("routed", lambda: events.route_events(self.deduped))
        return self._once("routed", lambda: events.route_first_arrivals(self.posts, self.settings))

    def route_inbox(self, inbox: DataFrame) -> DataFrame:
        """:attr:`routed` from an inbox that holds each event of these posts once, so they are not deduplicated again."""
        landed = inbox.select("received_at", F.col("payload").alias("body"))
        return self._saved("routed", lambda: events.route_events(webhooks.valid_posts(landed, self.settings)))

    def routed_until(self, as_of=None) -> DataFrame:
        if as_of is None:
            return self.routed
        return self._once(("routed", as_of), lambda: self.routed.filter(F.col("received_at") <= shifts.ts(as_of)))

    # -- documents ------------------------------------------------------
    @property
    def docs(self) -> DataFrame:
        """Usable fetches as text, saved so that only one pass parses every document to tell which are usable."""
        return self._saved("docs", lambda: documents.usable_order_docs(self.inputs.order_docs))

    @property
    def latest_docs(self) -> DataFrame:
        """The latest usable fetch of each order; saved as text, which is a fraction of its parsed form."""
        return documents.with_parsed_body(self._saved("latest_docs", lambda: documents.latest_fetches(self.docs)))

    @property
    def couriers(self) -> DataFrame:
        return self._saved(
            "couriers",
            lambda: orders.extract_couriers(documents.latest_usable_dashboard_docs(self.inputs.dashboard_docs)),
        )

    # -- orders ---------------------------------------------------------
    def enriched(self, as_of=None) -> DataFrame:
        """Enrichment of create events received up to ``as_of``.

        A create's enrichment does not depend on ``as_of``, so all creates
        are enriched once and each instant filters that table.
        """
        def build():
            creates = self.routed.filter(F.col("action") == "create")
            return enrichment.enrich_orders(creates, self.docs, self.merchants, self.settings)

        everything = self._saved("enriched", build)
        if as_of is None:
            return everything
        return self._once(("enriched", as_of), lambda: everything.filter(F.col("received_at") <= shifts.ts(as_of)))

    def creates(self, as_of=None) -> DataFrame:
        return self._once(("creates", as_of), lambda: lifecycle.first_creates(self.enriched(as_of)))

    def births(self, as_of=None) -> DataFrame:
        """:meth:`creates` with the few columns that shifts and versions need, saved for both."""
        return self._saved(
            ("births", as_of), lambda: lifecycle.first_creates(self.enriched(as_of).select(*lifecycle.VERSION_INPUTS)))

    def created(self, as_of=None) -> DataFrame:
        """The id of every created order and when its first create arrived."""
        return self._once(("created", as_of), lambda: lifecycle.created_orders(self.enriched(as_of)))

    def updates(self, as_of=None) -> DataFrame:
        return self._once(
            ("updates", as_of), lambda: lifecycle.applied_updates(self.routed_until(as_of), self.created(as_of))
        )

    def _folded(self, as_of) -> DataFrame:
        return lifecycle.fold_orders(self.creates(as_of), self.updates(as_of), self.settings)

    def lifecycle(self, as_of=None) -> DataFrame:
        """Order state at ``as_of`` (posts received up to it); read from :meth:`orders` where that is saved."""
        if ("orders", as_of) in self._memo:
            return self.orders(as_of).drop(*lifecycle.COURIER_COLUMNS)
        return self._saved(("lifecycle", as_of), lambda: self._folded(as_of))

    def orders(self, as_of=None) -> DataFrame:
        """:meth:`lifecycle` with couriers attached.  Built first, it folds and attaches in one shuffle of the orders."""
        def build():
            state = self._memo.get(("lifecycle", as_of))
            return lifecycle.attach_couriers(self._folded(as_of) if state is None else state, self.couriers, self.settings)

        return self._saved(("orders", as_of), build)

    def versions(self, as_of) -> DataFrame:
        """Every state of the orders, with the hours of their shift."""
        def build():
            updates = self.routed_until(as_of).filter(F.col("action") == "update")
            states = lifecycle.order_versions(self.births(as_of), updates, self.settings)
            return snapshots.versions_in_shifts(states, self.shifts(as_of), as_of, self.settings)

        return self._saved(("versions", as_of), build)

    # -- shifts ---------------------------------------------------------
    @cached_property
    def close_requests(self) -> DataFrame:
        return self.admin_requests.filter(F.col("action") == "close_shift")

    def openings(self, as_of) -> DataFrame:
        """When each shift opened.  Updates don't change that, so they are not folded for it."""
        def build():
            folded = ("orders", as_of) in self._memo or ("lifecycle", as_of) in self._memo
            return shifts.shift_openings(self.lifecycle(as_of) if folded else self.births(as_of), as_of)

        return self._once(("openings", as_of), build)

    def shifts(self, as_of) -> DataFrame:
        return self._saved(
            ("shifts", as_of),
            lambda: shifts.assign_shifts(self.openings(as_of), self.merchants, self.close_requests, as_of, self.settings),
        )

    def shifts_before_closing(self, as_of) -> DataFrame:
        """The shifts as the hourly closing job finds them at ``as_of``."""
        return shifts.assign_shifts(self.openings(as_of), self.merchants, self.close_requests, as_of, self.settings, this_hour=False)

    def shift_stats(self, as_of) -> DataFrame:
        return self._once(("stats", as_of), lambda: shifts.shift_order_stats(self.lifecycle(as_of), self.settings))

    @cached_property
    def wait_model(self) -> waiting.WaitModel | None:
        return waiting.fit_wait_model(self.inputs.past_orders, self.inputs.past_snapshots, settings=self.settings)

    def channel_mix(self, as_of) -> DataFrame:
        return self._once(("channels", as_of), lambda: shifts.shift_channel_mix(self.lifecycle(as_of)))


def input_fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Sizes, file counts and modification times of the landed tables.

    Read from file-system metadata only; any new or rewritten input file
    changes the fingerprint.
    """
    from shiftbook.sources.tables import INPUT_TABLES

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in INPUT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((name, None))
            continue
        summary = fs.getContentSummary(path)
        out.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


_SHARED: dict = {}


def shared_delivery(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> Delivery:
    """The :class:`Delivery` of ``data_dir`` shared by all jobs of a session.

    Its saved stages (routed events, enriched creates, order state) are
    derived tables of the current inputs; jobs that read the same inputs
    reuse them, and a change to any input file starts a fresh one.
    """
    key = (spark.sparkContext.applicationId, data_dir, settings, input_fingerprint(spark, data_dir))
    if key not in _SHARED:
        _SHARED[key] = Delivery(spark, data_dir, settings)
    return _SHARED[key]

