"""Toxicity grading by cumulative-link ordinal regression.

A document is a sparse set of words and word beginnings.  One weight for each gives it a severity
``s``; ordered thresholds ``t1 < t2 < ...`` cut that one line into grades, with
``P(grade <= k) = sigmoid(t[k+1] - s)``, so every threshold shares the weights.
The model reports the expected grade and the chance of any toxicity.

The word statistics are counted by Spark over the labelled sample; only the
chosen words of that bounded sample reach the Spark driver, where the small
convex fit runs.  Scoring is a per-row function over whole texts.

Defined cases: a null or empty text has no words and scores as the thresholds
alone say; repeated rows score alike; labels that are null, or name a document
that is not there, are ignored; with no labelled rows, or one grade only, no
word has weight and every document gets that grade (0 without labels).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook.llm.common import saved, table

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as features beside whole words, so that inflected and compound forms share a weight.
STEMS = range(3, 8)
RESULT = "severity double, grade int, toxic_probability double, toxic boolean"


def features(text: str | None) -> set[str]:
    """The distinct words of ``text``, each after a space, and their beginnings."""
    words = set(WORD.findall(text.lower())) if text else set()
    return {w[:k] for k in STEMS for w in words}.union(" " + w for w in words)


@F.pandas_udf(T.ArrayType(T.StringType()))
def feature_list(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(features(t)))


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by word and the ascending ``thresholds`` between grades."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: tuple[float, ...] = ()
    lowest: int = 0

    def severity(self, text: str | None) -> float:
        return sum(map(self.weights.__getitem__, sorted(self.weights.keys() & features(text))))

    def grades(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade for each score."""
        below = [sigmoid(t - scores) for t in self.thresholds]
        edges = np.stack([np.zeros_like(scores), *below, np.ones_like(scores)])
        return np.diff(edges, axis=0).T


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(rows: np.ndarray, cols: np.ndarray, grades: np.ndarray, n_words: int, penalty: float = 0.05,
                steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood.

    ``rows``/``cols`` name the words present in each document; ``grades`` are
    0..K-1 with every grade present.  Thresholds stay ordered because their
    gaps are fitted as exponentials.
    """
    n, k = len(grades), int(grades.max()) + 1
    share = np.cumsum(np.bincount(grades, minlength=k))[:-1] / n
    start = np.log(share / (1 - share))
    params = np.concatenate([np.zeros(n_words), start[:1], np.log(np.diff(start))])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, gaps = params[:n_words], np.exp(params[n_words + 1:])
        cuts = np.concatenate([[-np.inf], params[n_words] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(rows, w[cols], n)
        hi, lo = sigmoid(cuts[grades + 1] - score), sigmoid(cuts[grades] - score)
        p = np.maximum(hi - lo, 1e-12)
        by_score = hi + lo - 1
        by_cut = np.bincount(grades, hi * (1 - hi) / p, k)[:-1] - np.bincount(grades, lo * (1 - lo) / p, k)[1:]
        tail = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(cols, by_score[rows], n_words) - penalty * w, tail[:1], tail[1:] * gaps]) / n
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        params = params + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return params[:n_words], params[n_words] + np.concatenate([[0.0], np.cumsum(np.exp(params[n_words + 1:]))])


def fit(labelled: DataFrame, text_col: str = "text", grade_col: str = "grade", max_words: int = 2000,
        min_docs: int = 3) -> OrdinalModel:
    """Fits the model on a bounded sample of labelled rows (see
    ``labelled_sample``) and the ``max_words`` features that best tell grades apart."""
    sample = saved(labelled.filter(F.col(grade_col).isNotNull()).select(
        F.col(grade_col).cast("int").alias("grade"), feature_list(text_col).alias("words")))
    totals = {r["grade"]: r["n"] for r in sample.groupBy("grade").agg(F.count("*").alias("n")).collect()}
    levels = sorted(totals)
    if len(levels) < 2:
        return OrdinalModel(lowest=levels[0] if levels else 0)
    n, mean = sum(totals.values()), sum(g * c for g, c in totals.items()) / sum(totals.values())
    # Standard score of the mean grade among documents that hold the word.
    per_word = sample.select("grade", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("docs"), F.sum("grade").alias("sum"))
    spread = max(1e-9, sum(c * (g - mean) ** 2 for g, c in totals.items()) / n) ** 0.5
    chosen = (per_word.filter(F.col("docs") >= min_docs)
              .withColumn("z", F.abs(F.col("sum") - F.col("docs") * mean) / (F.sqrt("docs") * spread))
              .orderBy(F.desc("z"), "word").limit(max_words).select("word").collect())
    index = {r["word"]: i for i, r in enumerate(chosen)}
    known = F.array(*map(F.lit, index)) if index else F.array().cast("array<string>")
    docs = sample.select("grade", F.array_intersect("words", known).alias("words")).collect()
    cols = np.array([index[w] for d in docs for w in d["words"]], dtype=np.int64)
    at = np.repeat(np.arange(len(docs)), [len(d["words"]) for d in docs])
    grades = np.searchsorted(levels, [d["grade"] for d in docs])
    weights, thresholds = fit_ordinal(at, cols, grades, len(index))
    return OrdinalModel({w: float(weights[i]) for w, i in index.items()}, tuple(map(float, thresholds)), levels[0])


def grade(docs: DataFrame, model: OrdinalModel, text_col: str = "text", cutoff: float = 0.5) -> DataFrame:
    """``docs`` with severity (the expected grade), the likeliest grade, the
    chance of a grade above the lowest, and whether that reaches ``cutoff``.
    Columns of these names that ``docs`` already has are replaced."""

    @F.pandas_udf(RESULT)
    def score(texts: pd.Series) -> pd.DataFrame:
        p = model.grades(np.array([model.severity(t) for t in texts], dtype=float))
        steps = np.arange(p.shape[1])
        toxic = 1 - p[:, 0]
        return pd.DataFrame({"severity": model.lowest + p @ steps, "grade": model.lowest + p.argmax(1),
                             "toxic_probability": toxic, "toxic": toxic >= cutoff})

    names = [part.split()[0] for part in RESULT.split(", ")]
    scored = docs.drop(*names).withColumn("_graded", score(F.col(text_col)))
    return scored.select("*", "_graded.*").drop("_graded")


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> DataFrame:
    """Texts of at most ``max_rows`` labelled documents, chosen by a hash of
    their id, with a severity grade: 0 clean, 1 toxic, 2 toxic and of low
    quality as well, which marks the worst of them."""
    toxic = F.col("toxic").cast("int")
    graded = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(toxic + F.when((toxic > 0) & (F.col("quality") == 0), 1).otherwise(0)).alias("grade"))
    sample = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def model_from(spark: SparkSession, data_dir: str, docs: DataFrame) -> OrdinalModel:
    return fit(labelled_sample(docs, table(spark, data_dir, "labels")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades every document with a model fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return grade(docs.select("doc_id", "text"), model_from(spark, data_dir, docs)).drop("text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the toxic ones."""
    return grade(docs, model_from(spark, data_dir, docs)).filter("not toxic").select(*docs.columns)
