"""Text quality by a byte-level convolutional network in numpy.

Learned filters slide over the UTF-8 bytes of the whole text.  Their mean
responses within overlapping chunks of 64 bytes, and the share of bytes that
repeat what stood shortly before, go through a second layer of filters.  The
strongest response of each over all chunks decides on one probability, so a bad
passage counts wherever it stands and a long text needs no more memory than its bytes.

The network is fitted on the Spark driver with a bounded sample of labelled
documents (``max_rows`` of each label, none over ``max_bytes``).  Scoring reads whole texts.

Defined cases: a null or empty text is scored like one of padding alone; labels
that are null are ignored; without labels of both kinds every document
gets the smoothed share of good ones; repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook.llm.common import table

#: Bytes of a block; a chunk is two neighbouring blocks, so chunks overlap by half.
BLOCK = 32
#: Bytes that a first-layer filter covers, and filters of both layers.
WIDTH, LOW, HIGH = 4, 16, 16
#: How far back a repetition of four bytes is looked for.
REACH = 32
#: Zeros after each text, so that neither filters nor repetitions reach into the next one.
GAP = 40
SLICE = 1 << 15


@dataclass
class Network:
    """``bytes[k][b]``: response of each low filter to byte ``b`` at its place ``k``."""

    bytes: np.ndarray
    low_bias: np.ndarray
    high: np.ndarray
    high_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def random(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(0.3, WIDTH, 256, LOW), np.zeros(LOW, np.float32), draw(0.5, LOW + 1, HIGH), np.zeros(HIGH, np.float32),
                   draw(0.3, HIGH), np.zeros(1, np.float32))


def joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, each filled up with zeros to whole
    blocks, and the block where each begins."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    blocks = [-(-(len(r) + GAP) // BLOCK) for r in raw]
    data = b"".join(r.ljust(n * BLOCK, b"\0") for r, n in zip(raw, blocks))
    return np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype(np.int64)


def repeats(data: np.ndarray) -> np.ndarray:
    """Share of bytes in each block whose four bytes also begin at most ``REACH`` bytes earlier."""
    out = np.zeros(len(data) // BLOCK, np.float32)
    for at in range(0, len(data), SLICE):
        part = np.concatenate([np.zeros(max(0, REACH - at), np.uint8), data[max(0, at - REACH):at + SLICE + 3], np.zeros(3, np.uint8)])
        n = min(SLICE, len(data) - at)
        four = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(part, 4)).view(np.uint32).ravel()[:REACH + n]
        here, seen = four[REACH:], np.zeros(n, bool)
        for lag in range(2, REACH + 1):
            seen |= here == four[REACH - lag:REACH - lag + n]
        out[at // BLOCK:(at + n) // BLOCK] = (seen & (part[REACH:REACH + n] > 0)).reshape(-1, BLOCK).mean(axis=1)
    return out


def low_responses(net: Network, data: np.ndarray) -> np.ndarray:
    """What the low filters answer at every place of ``data`` from the ``WIDTH``-th on."""
    n = data.shape[-1] - WIDTH + 1
    total = net.bytes[0][data[..., :n]] + net.low_bias
    for k in range(1, WIDTH):
        total += net.bytes[k][data[..., k:k + n]]
    return np.maximum(total, 0, out=total)


def chunk_inputs(net: Network, data: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Mean low response and repetition of every chunk: a block and the next one."""
    means = np.empty((len(repeated), LOW + 1), np.float32)
    means[:, LOW] = repeated
    for at in range(0, len(data), SLICE):
        before = data[at - WIDTH + 1:at] if at else np.zeros(WIDTH - 1, np.uint8)
        response = low_responses(net, np.concatenate([before, data[at:at + SLICE]]))
        means[at // BLOCK:(at + len(response)) // BLOCK, :LOW] = response.reshape(-1, BLOCK, LOW).mean(axis=1)
    return (means + np.roll(means, -1, axis=0)) / 2


def high_responses(net: Network, inputs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What the high filters answer in every chunk.  A text's last block is padding, so no chunk begins there."""
    out = np.maximum(inputs @ net.high + net.high_bias, 0)
    out[np.append(starts[1:], len(out)) - 1] = 0
    return out


def logits(net: Network, texts: list[str | None]) -> np.ndarray:
    if not texts:
        return np.zeros(0)
    data, starts = joined(texts)
    chunks = high_responses(net, chunk_inputs(net, data, repeats(data)), starts)
    return np.maximum.reduceat(chunks, starts, axis=0) @ net.out + net.out_bias[0]


def gradient(net: Network, data: np.ndarray, starts: np.ndarray, repeated: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
    """Slope of the mean logistic loss by each array of the network.  Of every
    text only the chunks that win the maximum of a high filter matter."""
    inputs = chunk_inputs(net, data, repeated)
    responses = high_responses(net, inputs, starts)
    ends = [*starts[1:], len(repeated)]
    winner = np.array([s + responses[s:e].argmax(axis=0) for s, e in zip(starts, ends)])
    best = np.take_along_axis(responses, winner, axis=0)
    chance = 1 / (1 + np.exp(-(best @ net.out + net.out_bias[0])))
    error = ((chance - good) / len(good)).astype(np.float32)
    back = error[:, None] * net.out * (best > 0)
    by_high = np.stack([inputs[winner[:, f]].T @ back[:, f] for f in range(HIGH)], axis=1)
    chunk, place = np.unique(winner, return_inverse=True)
    by_chunk = np.zeros((len(chunk), LOW), np.float32)
    np.add.at(by_chunk, place.reshape(-1), (back[:, :, None] * net.high.T[:, :LOW]).reshape(-1, LOW))
    padded = np.concatenate([np.zeros(WIDTH - 1, np.uint8), data, np.zeros(BLOCK, np.uint8)])
    seen = padded[chunk[:, None] * BLOCK + np.arange(2 * BLOCK + WIDTH - 1)]
    by_place = (low_responses(net, seen) > 0) * by_chunk[:, None, :] / (2 * BLOCK)
    by_bytes = np.empty_like(net.bytes)
    for k in range(WIDTH):
        cell = seen[:, k:k + 2 * BLOCK, None].astype(np.int64) * LOW + np.arange(LOW)
        by_bytes[k] = np.bincount(cell.ravel(), by_place.ravel(), 256 * LOW).reshape(256, LOW)
    return [by_bytes, by_place.sum(axis=(0, 1)), by_high, back.sum(axis=0), error @ best, error.sum(keepdims=True)]


def fit_network(texts: list[str | None], good: np.ndarray, passes: int = 12, least_steps: int = 400, batch: int = 32, rate: float = 0.01, decay: float = 1e-4,
                seed: int = 7) -> Network:
    """A network fitted to ``good`` (0 or 1 for each text) by Adam, in
    ``passes`` over the texts, or more if that makes too few steps."""
    net, rng = Network.random(seed), np.random.default_rng(seed)
    weights = [net.bytes, net.low_bias, net.high, net.high_bias, net.out, net.out_bias]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    parts = [joined([t]) for t in texts]
    repeated = [repeats(data) for data, _ in parts]
    per_pass = -(-len(texts) // batch)
    passes = max(passes, -(-least_steps // per_pass))
    steps = passes * per_pass
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, per_pass):
            data = np.concatenate([parts[i][0] for i in chosen])
            starts = np.concatenate([[0], np.cumsum([len(repeated[i]) for i in chosen])[:-1]]).astype(np.int64)
            slopes = gradient(net, data, starts, np.concatenate([repeated[i] for i in chosen]), good[chosen])
            step += 1
            speed = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, m, s, g in zip(weights, mean, square, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= speed * m / (np.sqrt(s) + 1e-8) + rate * decay * w
    return net


@dataclass(frozen=True)
class QualityModel:
    """A network and what to add to its result; without one all texts score alike."""

    network: Network | None
    shift: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        raw = logits(self.network, texts) if self.network else np.zeros(len(texts))
        return 0.5 * (1 + np.tanh(0.5 * (raw.astype(float) + self.shift)))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 1000, max_bytes: int = 16384) -> QualityModel:
    """Fits the model to the texts of ``docs(id, text)`` that ``labels(id, good)`` names.

    The sample takes ``max_rows`` of each label by a hash of the id and leaves out those with
    texts over ``max_bytes``.  So rare bad texts are learned as well as good ones; the
    result is then shifted to the share of good texts among all labelled ones."""
    counts = {r["good"]: r["n"] for r in labels.groupBy("good").agg(F.count("*").alias("n")).collect()}
    prior = float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)))
    chosen = [labels.filter(F.col("good") == g).orderBy(F.xxhash64("id"), "id").limit(max_rows) for g in (0, 1)]
    # The sample's ids are few, so they go to the texts and not the texts to them.
    sample = docs.select("id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
    rows = sample.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes).select("id", "text", "good").collect()
    rows.sort(key=lambda r: (r["id"], r["text"] or ""))
    ones = sum(r["good"] for r in rows)
    if not 0 < ones < len(rows):
        return QualityModel(None, prior)
    network = fit_network([r["text"] for r in rows], np.array([r["good"] for r in rows], np.float32))
    return QualityModel(network, prior - float(np.log((ones + 1) / (len(rows) - ones + 1))))


def score(text: F.Column, model: QualityModel) -> F.Column:
    """The chance that a text is good, from its bytes alone."""

    @F.pandas_udf(T.DoubleType())
    def run(texts: pd.Series) -> pd.Series:
        values, group, size = [], [], 0
        for t in texts:
            group.append(t)
            size += len(t or "")
            if size > 1 << 20:
                values.append(model.scores(group))
                group, size = [], 0
        return pd.Series(np.concatenate([*values, model.scores(group)]))

    return run(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model that two thirds of the labels teach;
    ``held_out`` marks the documents of the other third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = table(spark, data_dir, "labels").filter("quality is not null").filter(~held_out)
    labels = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").cast("int").alias("good"))
    model = fit(docs.withColumnRenamed("doc_id", "id"), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
