"""Operational worklists over the current order state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings


def order_worklists(orders: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per (worklist, order).  An order may sit in several lists.

    ``used_for_training`` is never set by any job, so every order is in
    ``untrained``.
    """
    st = F.col("status")
    lists = {
        "active": ~st.isin(*settings.inactive_statuses),
        "unassigned_delivery": (F.col("order_type") == settings.default_order_type)
        & F.col("delivery_man_name").isNull()
        & ~st.isin(*settings.unassigned_done_statuses),
        "ifood": F.col("sales_channel") == "ifood",
        "untrained": F.lit(True),
    }
    tagged = orders.select(
        "order_id", "merchant_id", "status",
        F.array(*[F.when(c, F.lit(name)) for name, c in lists.items()]).alias("_lists"),
    )
    return tagged.select(F.explode("_lists").alias("worklist"), "order_id", "merchant_id", "status").filter(
        F.col("worklist").isNotNull()
    )
