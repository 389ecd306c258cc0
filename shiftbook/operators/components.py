"""Connected components of a link table, as repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.operators.common import reliable_checkpoint as saved


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``, where ``root`` is the
    smallest node that links reach.

    Each step hangs every node's larger neighbours, then its smaller ones, on
    its smallest neighbour (large-star and small-star), which halves long
    chains.  Only one minimum per node is aggregated, so a node with very many
    links never gathers them in one task.  Each step is saved, so a lost
    executor repeats one step at most.  Links with a null end are ignored.
    """
    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).filter("a > b").distinct()
        edges = saved(hang(large, keep_self=True).filter("a > b").distinct())
        before, state = state, fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def hang(edges: DataFrame, keep_self: bool = False) -> DataFrame:
    """Links from the neighbours of each ``a`` to the smallest node next to it
    (or itself): its larger neighbours, or, with ``keep_self``, all and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = edges.join(least, "a")
    if keep_self:
        return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
    return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        least.select("a", F.col("low").alias("b")))


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
