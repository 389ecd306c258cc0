"""Blocks of ticks: they cover what they should, and the last deliveries per tick equal a plain scan."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from shiftbook.operators.shifts import SHIFT_KEYS
from shiftbook.operators.snapshots import last_deliveries_by_tick, tick_blocks


def test_blocks_cover_each_tick_once(spark):
    spans = spark.sql("SELECT a.id AS a, b.id AS b FROM range(0, 40) a JOIN range(0, 80) b ON a.id < b.id")
    for row in spans.withColumn("blocks", tick_blocks(F.col("a"), F.col("b"))).collect():
        covered = [t for k, b in row.blocks for t in range(b << k, (b + 1) << k)]
        assert sorted(covered) == list(range(row.a, row.b))
        assert len(row.blocks) <= 2 * max(1, (row.b - row.a).bit_length())


def test_last_deliveries_equal_a_plain_scan(spark):
    step, ticks, base = 300, 50, datetime(2025, 3, 3)
    spans = [(i, i * 7 % 31, i * 7 % 31 + 1 + i * i % 40) for i in range(60)] + [(99, 5, 5)]
    when = lambda i: base + timedelta(minutes=i * 13 % 17)  # Many deliveries at the same minute.
    rows = [("m", date(2025, 3, 3), i, *[when(i)] * 4, a * step, b * step) for i, a, b in spans]
    held = spark.createDataFrame(rows, "merchant_id string, operation_day date, order_id long, confirmed_at timestamp, ready_at timestamp, "
                                       "released_at timestamp, delivered_at timestamp, _t0 long, _t1 long")
    grid = spark.range(ticks).select(F.lit("m").alias(SHIFT_KEYS[0]), F.lit(date(2025, 3, 3)).alias(SHIFT_KEYS[1]), (F.col("id") * step).alias("tick"))
    got = {}
    for r in last_deliveries_by_tick(held, grid, step, 5).collect():
        got.setdefault(r.tick // step, set()).add(r.order_id)
    want = {t: {i for _, i in sorted(((when(i), i) for i, a, b in spans if a <= t < b), reverse=True)[:5]} for t in range(ticks)}
    assert got == {t: found for t, found in want.items() if found}
