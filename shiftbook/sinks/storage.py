"""Where jobs write, and the write patterns they share.

Output lives under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage.  Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators.common import first_per_key


def storage_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, else the checkpoint
    directory of the running context.  Only a local session that has neither
    gets a private temporary folder; a cluster session must name a shared one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shiftbook jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shiftbook-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    root = storage_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output of table ``name``."""
    return f"{storage_root(spark)}/tables/{name}/run-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None, earliest_by: list[str] | None = None) -> int:
    """Appends one row for each key that is not yet in the table at ``path``.

    With ``earliest_by`` it is the key's earliest row in these columns, and it is appended too if
    it comes before every row of its key in the table.  Rerunning with the same
    rows adds nothing, so a retried job is idempotent.  Returns the number of rows appended.
    """
    place = F.struct(*earliest_by) if earliest_by else None
    unique = first_per_key(rows, keys, place).select(*rows.columns) if earliest_by else rows.dropDuplicates(keys)
    rows = unique.persist()  # Read for its keys, for its partitions and to be written.
    try:
        new_rows = rows
        if exists(spark, path):
            current = spark.read.parquet(path)
            if partition_by:
                # Only partitions that receive rows can hold clashing keys; the semi-join on the
                # partition columns lets dynamic partition pruning skip the others.
                current = current.join(rows.select(*partition_by).distinct(), partition_by, "left_semi")
            # Existing keys that clash with this batch: a semi-join whose small side (the batch's keys) can be
            # broadcast, so the growing table is scanned but never shuffled; then drop those from the batch.
            clashing = current.join(rows.select(*keys), keys, "left_semi")
            if earliest_by:
                first = clashing.groupBy(*keys).agg(F.min(place).alias("_first"))
                new_rows = rows.join(first, keys, "left").filter(F.col("_first").isNull() | (place < F.col("_first"))).select(*rows.columns)
            else:
                new_rows = rows.join(clashing.select(*keys), keys, "left_anti")
        new_rows = new_rows.persist()
        n = new_rows.count()
        if n or not exists(spark, path):  # An empty first batch still makes the table.
            writer = arranged(new_rows, partition_by).write.mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        new_rows.unpersist()
        return n
    finally:
        rows.unpersist()


def arranged(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """``df`` with each table partition in few tasks, so that few files are
    written; Spark splits the tasks of a large one."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = arranged(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_once(df: DataFrame, path: str) -> None:
    """Writes ``df`` to ``path`` unless an earlier attempt at the same work has
    finished there.  Nothing is deleted: of an attempt cut off while it put its files in
    place, rows may stand twice, so readers take one row per key."""
    if not exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("append").parquet(path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Makes the folder ``path`` if it is missing, so that a stream can start before its first file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path


def with_partition_date(df: DataFrame, ts: str, name: str) -> DataFrame:
    """Adds the UTC date of ``ts`` as ``name`` (a daily partition column)."""
    return df.withColumn(name, F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int")))


def write_and_read(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as a new table ``name`` under the storage root and
    returns the table read back, with ``df``'s columns in order."""
    spark = df.sparkSession
    path = new_location(spark, name)
    write_table(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


def merge_by_key(spark: SparkSession, existing: DataFrame, updates: DataFrame, keys: list[str],
                 changed: list[str], name: str) -> str:
    """Writes ``existing`` merged with ``updates`` as a new table: rows with a
    matching key take the ``changed`` columns from ``updates``; other update
    rows are inserted.  Returns the new table's path."""
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in updates.columns if c not in keys]).withColumn(
        "_u", F.lit(True)
    )
    cols = [c for c in existing.columns if c not in keys]
    j = existing.withColumn("_e", F.lit(True)).join(u, keys, "full_outer")
    out = [F.col(k) for k in keys]
    for c in cols:
        new = F.col(f"_u_{c}") if c in updates.columns else F.lit(None)
        if c in changed:
            out.append(F.when(F.col("_u").isNotNull(), new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_e").isNotNull(), F.col(c)).otherwise(new).alias(c))
    path = new_location(spark, name)
    write_table(j.select(*out), path)
    return path
