"""Time arithmetic in the business zone, done on epoch microseconds.

The business zone is a fixed offset from UTC, so local dates and times of day
are integer arithmetic on ``unix_micros``; results do not depend on the Spark
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# ISO 8601 instant with a date, a time and an explicit offset or Z.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})$"
# ISO 8601 date and time without an offset (read as business-local time).
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def parse_instant(text: Column) -> Column:
    """ISO 8601 text with an offset or Z as a timestamp; NULL when invalid."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def parse_instant_or_local(text: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """ISO 8601 text; without an offset it is read as business-local time."""
    # Read the wall-clock text as UTC (independent of the session time zone), then shift to the business zone.
    naive = F.try_to_timestamp(F.concat(text, F.lit("Z")))
    as_local = F.timestamp_micros(F.unix_micros(naive) - F.lit(settings.utc_offset_micros))
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text)).when(
        text.rlike(ISO_LOCAL), as_local
    )


def local_micros(ts: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Microseconds since the epoch on the business wall clock."""
    return F.unix_micros(ts) + F.lit(settings.utc_offset_micros)


def local_date(ts: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    return F.date_from_unix_date(F.floor(local_micros(ts, settings) / MICROS_PER_DAY).cast("int"))


def local_time_micros(ts: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Microseconds after local midnight."""
    return F.pmod(local_micros(ts, settings), F.lit(MICROS_PER_DAY))


def local_hour(ts: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    return (local_time_micros(ts, settings) / (3600 * MICROS_PER_SECOND)).cast("int")


def local_instant(day: Column, seconds_of_day: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """UTC instant of ``seconds_of_day`` on local date ``day``."""
    micros = (
        F.unix_date(day).cast("bigint") * MICROS_PER_DAY
        + seconds_of_day.cast("bigint") * MICROS_PER_SECOND
        - F.lit(settings.utc_offset_micros)
    )
    return F.timestamp_micros(micros)


def business_day(
    ts: Column, start_time: Column, end_time: Column, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Business day of an instant for a store open from ``start_time`` to ``end_time``.

    Stores whose hours cross midnight (start after end) book the early hours,
    up to and including the closing second, on the previous day.
    """
    crosses = start_time > end_time
    early = local_time_micros(ts, settings) <= end_time.cast("bigint") * MICROS_PER_SECOND
    day = local_date(ts, settings)
    return F.when(crosses & early, F.date_sub(day, 1)).otherwise(day)


def next_local_hour_after(ts: Column, hour: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """First instant strictly after ``ts`` whose local time is ``hour``:00:00."""
    lm = local_micros(ts, settings)
    day_start = lm - F.pmod(lm, F.lit(MICROS_PER_DAY))
    candidate = day_start + hour.cast("bigint") * 3600 * MICROS_PER_SECOND
    candidate = F.when(candidate <= lm, candidate + MICROS_PER_DAY).otherwise(candidate)
    return F.timestamp_micros(candidate - F.lit(settings.utc_offset_micros))


def minutes_between(start: Column, end: Column) -> Column:
    """Exact minutes from ``start`` to ``end`` as a decimal."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(20,0)") / F.lit(60_000_000).cast(
        "decimal(20,0)"
    )


def round_half_away(x: Column, scale: int = 0) -> Column:
    """Decimal rounding half away from zero (SQL ``ROUND`` on numerics)."""
    return F.round(x.cast("decimal(38,10)"), scale)


def ceil_to(ts: Column, seconds: int) -> Column:
    """Smallest multiple of ``seconds`` (UTC epoch) at or after ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(-F.floor(-F.unix_micros(ts) / step).cast("bigint") * step)
