"""Business rules and thresholds shared by every job.

One frozen object holds the values the jobs agree on, so a team can change
a status set or a threshold in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Business time zone as a fixed offset from UTC, in minutes (UTC-3, no DST).
    utc_offset_minutes: int = -180
    # Largest accepted webhook body, in UTF-8 bytes.
    max_event_bytes: int = 512_000
    # Statuses whose update stamps a milestone column: status -> column.
    milestones: tuple = (
        ("confirmed", "confirmed_at"),
        ("ready", "ready_at"),
        ("released", "released_at"),
        ("waiting_to_catch", "waiting_to_catch_at"),
        ("canceling", "canceling_at"),
        ("canceled", "cancelled_at"),
        ("closed", "closed_at"),
        ("delivered", "delivered_at"),
    )
    # Updates with these statuses may carry a cancellation reason.
    reason_statuses: tuple = ("canceled", "canceling")
    # Work-in-progress status sets used by the snapshots.
    queue_statuses: tuple = ("pending", "confirmed", "preparing")
    ready_statuses: tuple = ("ready",)
    in_delivery_statuses: tuple = ("dispatched", "in_transit")
    inactive_statuses: tuple = ("delivered", "cancelled", "closed")
    # Status counted as a cancellation in shift totals (exact spelling).
    cancelled_status: str = "cancelled"
    # Worklist of deliveries still waiting for a courier excludes these.
    unassigned_done_statuses: tuple = ("delivered", "cancelled", "canceled")
    # Order status that triggers the courier overlay and the re-enrichment.
    released_status: str = "released"
    closed_status: str = "closed"
    delivered_status: str = "delivered"
    # Distance zones (km) when a store has no threshold of its own.
    default_near_km: float = 2.0
    default_medium_km: float = 5.0
    earth_radius_km: float = 6371.0
    # Defaults applied while normalizing vendor documents.
    default_order_type: str = "delivery"
    default_sales_channel: str = "app_proprio"
    default_status: str = "pending"
    recovered_status: str = "closed"
    source_event_prefix: str = "api_partner_"
    # Snapshot cadence and look-backs.
    snapshot_every_seconds: int = 300
    throughput_window_seconds: int = 3600
    recent_deliveries: int = 5
    # Inbox retry policy and error text length.
    max_attempts: int = 3
    error_text_chars: int = 500
    # Reconciliation: register sessions are matched within this distance.
    register_match_seconds: int = 7200
    # Cash operations that are sales and therefore not copied.
    sale_kinds: tuple = ("sale", "ifood_sale")
    default_cash_user: str = "Sistema"
    # Longest accepted backfill request, in days.
    max_sync_days: int = 31
    # Bucket size used to turn time-range joins into equi-joins.
    range_bucket_seconds: int = 86_400

    @property
    def utc_offset_micros(self) -> int:
        return self.utc_offset_minutes * 60 * 1_000_000

    def milestone_column(self, status: str) -> str | None:
        return dict(self.milestones).get(status)


DEFAULT_SETTINGS = Settings()
