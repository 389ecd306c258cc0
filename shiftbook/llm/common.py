"""What the corpus operators share: input tables and saved stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftbook.operators.common import reliable_checkpoint
from shiftbook.sources.tables import read_table

PACKAGE_HOME = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table.  Also lets Python workers import this package from where
    the Spark driver did, which matters when it is run from a checkout."""
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_HOME not in paths:
        env["PYTHONPATH"] = os.pathsep.join([PACKAGE_HOME, *paths])
    return read_table(spark, data_dir, name)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that a
    lost executor costs a read and not the work before it."""
    return reliable_checkpoint(df)
