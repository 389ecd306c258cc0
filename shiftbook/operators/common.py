"""Reusable DataFrame patterns: one row per key, interval joins, global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MICROS = 1_000_000


def first_per_key(df: DataFrame, keys: list[str], order: Column, cols: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` struct.

    An aggregate (``min_by``) rather than a ranking window, so Spark combines
    partial results before the shuffle and never sorts a whole key group.
    """
    cols = cols or [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.min_by(packed, order).alias("_row")).select(*keys, "_row.*")


def desc_ts(col: str | Column) -> Column:
    """Sort key that puts the latest timestamp first in an ascending order."""
    c = F.col(col) if isinstance(col, str) else col
    return -F.unix_micros(c)


def day_buckets(start: Column, end: Column, bucket_seconds: int) -> Column:
    """Array of bucket numbers (epoch ``bucket_seconds``) touched by [start, end]."""
    step = bucket_seconds * MICROS
    lo = F.floor(F.unix_micros(start) / step).cast("bigint")
    hi = F.floor(F.unix_micros(end) / step).cast("bigint")
    return F.sequence(lo, hi)


def point_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / (bucket_seconds * MICROS)).cast("bigint")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    point_ts: str,
    start: str,
    end: str,
    bucket_seconds: int = 86_400,
    how: str = "inner",
) -> DataFrame:
    """Rows of ``points`` joined to ``intervals`` of the same keys with
    ``start <= point_ts <= end``.

    Spark has no range-join strategy, so each interval is exploded into the
    time buckets it covers and the join runs as an equi-join on
    ``keys + bucket``; only candidates of the same bucket are compared, which
    keeps a busy key from pairing every point with every interval.
    Intervals must be short relative to ``bucket_seconds`` times the number
    of buckets one is allowed to span.
    """
    iv = intervals.withColumn("_bucket", F.explode(day_buckets(F.col(start), F.col(end), bucket_seconds)))
    pt = points.withColumn("_bucket", point_bucket(F.col(point_ts), bucket_seconds))
    cond = [pt[k] == iv[k] for k in keys] + [pt["_bucket"] == iv["_bucket"]]
    joined = pt.join(iv, cond, how)
    joined = joined.filter((F.col(point_ts) >= F.col(start)) & (F.col(point_ts) <= F.col(end)))
    for k in keys:
        joined = joined.drop(iv[k])
    return joined.drop(pt["_bucket"]).drop(iv["_bucket"])


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds a dense 1-based position over the whole DataFrame in ``order``.

    ``order`` must be a total order (unique keys).  The sorted data is
    range-partitioned across tasks; each task numbers its own rows, and the
    per-partition counts (one small row per partition) give the offsets.
    No task ever holds more than its own partition.
    """
    spark = df.sparkSession
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = reliable_checkpoint(sorted_df)
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    ranked = sorted_df.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    del spark
    return ranked.withColumn(name, F.col("_offset") + local + 1).drop("_part", "_offset", "_mid")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Saves ``df`` as a Parquet table under the session's checkpoint directory
    (shared storage on a cluster) and returns a DataFrame reading it back.

    Later steps, and any recomputation after a lost executor, start from the
    saved rows instead of the whole lineage; being columnar, the saved table
    also gives later scans column pruning and filter pushdown.
    """
    from shiftbook.sinks.storage import ensure_checkpoint_dir

    import uuid

    root = ensure_checkpoint_dir(df.sparkSession)
    path = f"{root}/stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
