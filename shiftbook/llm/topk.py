"""Exact top-k search by inner product, pruned with segment statistics.

Vectors are cut into segments, first one, then four, then sixteen.  The means and standard
deviations of the segments bound the distance of two vectors from below:

    |q - x|^2 >= sum over segments of width * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2)

With both lengths known this bounds the inner product (|q|^2 + |x|^2 - |q - x|^2) / 2
from above.  A candidate that cannot reach the query's k-th best score so far is
dropped at the coarsest resolution that shows it; survivors get exact scores.

Queries and candidates are dealt into blocks and each task compares two
blocks, so neither side is broadcast or gathered.  Each task returns its best k
for each query, and the best k of those are the result.

Defined cases: vectors that are null, empty, or hold null or non-finite
components take no part; vectors of different length are not compared; ties go
to the smaller id; a query with fewer candidates than k gets all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.llm.common import saved, table

RESOLUTIONS = (1, 4, 16)
RESULT = "query_id long, vec_id long, score long"
LONGEST = 2**63 - 1


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that the dot product of two rows
    bounds the inner product of their vectors from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    columns = [f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)]
    return np.stack(columns, axis=1)


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row-wise integer inner products; those beyond 64 bits are held at the limits."""
    if queries.size and np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= 2**53:
        sums = [sum(int(a) * int(b) for a, b in zip(q, x)) for q, x in zip(queries, vectors)]
        return np.array([max(-LONGEST - 1, min(LONGEST, s)) for s in sums], dtype=np.int64)
    return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores.astype(object) if len(scores) and scores.min() == -LONGEST - 1 else -scores, query))
    of = query[order]
    rank = np.arange(len(of)) - np.searchsorted(of, of)
    return order[rank < k]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, tile: int = 2048) -> pd.DataFrame:
    """The k best candidates of each query, itself excepted."""
    levels = [(statistics(queries, s), statistics(vectors, s)) for s in RESOLUTIONS]
    reach, sizes = np.linalg.norm(queries, axis=1)[:, None], np.linalg.norm(vectors, axis=1)
    large = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= 2**53
    kept_q, kept_v, kept_s = (np.zeros(0, np.int64) for _ in range(3))
    floor = np.full(len(queries), -np.inf)  # each query's k-th best score so far
    for start in range(0, len(vectors), tile):
        here = slice(start, start + tile)
        open_ = query_ids[:, None] != ids[here]
        lowest = floor[:, None] - 1e-9 * reach * sizes[here] - 1e-6
        for q_stats, v_stats in levels:
            open_ &= q_stats @ v_stats[here].T >= lowest
            if not open_.any():
                break
        # Gathering a pair costs as much as scoring several in one matrix product.
        if not large and 8 * open_.sum() > open_.size:
            scores = np.where(open_, queries @ vectors[here].T, -np.inf)
            if scores.shape[1] > k:
                floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
            of_q, of_v = np.nonzero((scores >= floor[:, None]) & open_)
            found = scores[of_q, of_v].astype(np.int64)
        else:
            of_q, of_v = np.nonzero(open_)
            found = exact_scores(queries[of_q], vectors[of_v + start])
        kept_q, kept_v, kept_s = (np.concatenate(x) for x in ((kept_q, of_q), (kept_v, of_v + start), (kept_s, found)))
        top = best(kept_q, ids[kept_v], kept_s, k)
        kept_q, kept_v, kept_s = kept_q[top], kept_v[top], kept_s[top]
        full = np.flatnonzero(np.bincount(kept_q, minlength=len(queries)) == k)
        floor[full] = kept_s[np.searchsorted(kept_q, full, "right") - 1]
    return pd.DataFrame({"query_id": query_ids[kept_q], "vec_id": ids[kept_v], "score": kept_s})


def top_k(vectors: DataFrame, is_query, k: int = 5, query_block: int = 512, candidate_block: int = 1 << 14) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows of ``vectors(id, vector)``
    that satisfy ``is_query``, against all other rows."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = saved(vectors.filter("id is not null and size(vector) > 0").filter(finite).withColumn("width", F.size("vector")))
    queries = usable.filter(is_query)
    n, m = usable.count(), queries.count()
    rows, columns = -(-m // query_block) or 1, -(-n // candidate_block) or 1
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.withColumn("row", block(rows)).withColumn("column", every(columns))
    right = usable.withColumn("column", block(columns)).withColumn("row", every(rows))

    def compare(mine: pd.DataFrame, all_: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or all_.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search(mine["id"].to_numpy(), np.stack(mine["vector"]), all_["id"].to_numpy(), np.stack(all_["vector"]), k)

    keys = ("width", "row", "column")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding, on components scaled to integers."""
    # floor() makes a number of infinity, so what is not finite becomes null here.
    scaled = lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.transform("embedding", scaled).alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0)
