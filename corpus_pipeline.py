"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes ``(spark, docs, data_dir)``, works on every document that the
stages before it kept, and returns a DataFrame.  ``run`` writes each stage's
result to the shared checkpoint folder and reads it back, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftbook.llm.common import saved, table
from shiftbook.llm.packing import pack_documents
from shiftbook.llm.secrets import mask_secrets
from shiftbook.llm.simhash import keep_one_of_each
from shiftbook.llm.toxicity import drop_toxic

STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each near-duplicate group", keep_one_of_each),
    ("mask secrets", mask_secrets),
    ("pack into sequences", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
