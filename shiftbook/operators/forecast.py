"""Orders per store and hour for the week to come.

The forecast for an hour is the weighted mean of the same hour on the days before
the forecast begins.  Days of the same weekday weigh more, the others steady the
mean, which counts of a few orders need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR, DAY_HOURS, WEEK_HOURS = 3600, 24, 168


def last_week(orders: DataFrame) -> Column:
    """The instant a week before the end of the hour of the latest order (NULL without orders)."""
    last = orders.agg(F.floor(F.unix_seconds(F.max("created_at")) / HOUR)).first()[0]
    return F.timestamp_seconds(F.lit(None if last is None else (last + 1 - WEEK_HOURS) * HOUR).cast("bigint"))


def order_forecast(orders: DataFrame, cut: Column, days: int = 28, weekday_weight: int = 3) -> DataFrame:
    """``expected_orders`` and ``actual_orders`` of every hour of the week from
    ``cut`` (a full hour) on, for each store that had an order before it.

    Only orders before the cut shape the forecast, those of the last ``days`` days.
    Orders are counted per store and hour first, so the rest works on at most
    ``24 * (days + 7)`` rows a store."""
    first_hour = F.floor(F.unix_seconds(cut) / HOUR)
    # Hours from the cut on are 0, 1, ...; those before it are negative.
    hours = orders.groupBy(
        "merchant_id", (F.floor(F.unix_seconds("created_at") / HOUR) - first_hour).alias("hour")).agg(F.count("*").alias("n"))
    stores = hours.filter("hour < 0").groupBy("merchant_id").agg(
        F.least(F.ceil(-F.min("hour") / DAY_HOURS), F.lit(days)).alias("known_days"))
    ahead = F.sequence(F.lit(0), F.lit(6))
    back = -F.floor(F.col("hour") / DAY_HOURS)  # 1: the last day before the cut.
    past = hours.filter(F.col("hour").between(-days * DAY_HOURS, -1)).select(
        "merchant_id", "n", F.pmod("hour", F.lit(DAY_HOURS)).alias("of_day"), back.alias("back"), F.explode(ahead).alias("day"))
    weight = F.when((F.col("day") + F.col("back")) % 7 == 0, weekday_weight).otherwise(1)
    seen = past.groupBy("merchant_id", (F.col("day") * DAY_HOURS + F.col("of_day")).alias("hour")).agg(F.sum(weight * F.col("n")).alias("weighted"))
    actual = hours.filter(F.col("hour").between(0, WEEK_HOURS - 1)).select("merchant_id", "hour", F.col("n").alias("actual"))
    week = stores.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    same_weekday = F.floor((F.col("known_days") + F.floor(F.col("hour") / DAY_HOURS)) / 7)
    weights = F.col("known_days") + (weekday_weight - 1) * same_weekday
    return week.join(seen, ["merchant_id", "hour"], "left").join(actual, ["merchant_id", "hour"], "left").select(
        "merchant_id", F.timestamp_seconds(F.unix_seconds(cut) + F.col("hour") * HOUR).alias("hour_start"),
        (F.coalesce("weighted", F.lit(0)) / weights).cast("double").alias("expected_orders"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual_orders"))
