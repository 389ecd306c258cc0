"""shiftbook: delivery-operations analytics on Spark.

Turns landed webhook posts and vendor documents into orders, shifts,
operational snapshots and audits, using DataFrame operations only.
"""

from shiftbook.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
