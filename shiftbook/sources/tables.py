"""Access to the landed input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "merchants",
    "webhook_posts",
    "order_docs",
    "dashboard_docs",
    "history_pages",
    "courier_summaries",
    "courier_order_lists",
    "register_sessions",
    "register_summaries",
    "register_operations",
    "admin_requests",
    "past_orders",
    "past_snapshots",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy handle on the landed tables of a folder: ``Inputs(spark, d).order_docs``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def spread(df: DataFrame) -> DataFrame:
    """Round-robins ``df`` over the session's parallelism when its scan yields
    fewer partitions than that (a few large files); otherwise returns it
    unchanged.  Parsing JSON bodies then uses every core.  On a cluster
    reading many files the scan already has more partitions than cores, so
    no shuffle is added."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
