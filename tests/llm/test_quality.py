"""The quality network: its slopes, its independence of batches, and held-out accuracy on made-up texts."""

import numpy as np
from pyspark.sql import functions as F

from shiftbook.llm import quality

NAMES = ("bytes", "low_bias", "high", "high_bias", "out", "out_bias")


def test_gradient_equals_small_differences():
    texts, good = ["abc def " * 9, "HELLO!! WORLD!! " * 5, "one | two | three", "x" * 100], np.array([1, 0, 0, 1])
    net = quality.Network.random(3)
    for name in NAMES:
        setattr(net, name, getattr(net, name).astype(float))
    data, starts = quality.joined(texts)
    slopes = quality.gradient(net, data, starts, quality.repeats(data), good)
    loss = lambda: np.mean(np.log1p(np.exp(-quality.logits(net, texts) * (2 * good - 1))))
    for name, slope in zip(NAMES, slopes):
        weights, at = getattr(net, name), np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, step = weights[at], 1e-4
        weights[at] = before + step
        up = loss()
        weights[at] = before - step
        assert np.isclose((up - loss()) / (2 * step), slope[at], rtol=0.02), name
        weights[at] = before


def test_a_text_scores_alike_in_any_company():
    net = quality.Network.random(3)
    texts = [None, "", "a", "some words " * 10, "é" * 33, "long text, " * 9000]
    alone = [quality.logits(net, [t])[0] for t in texts]
    assert np.allclose(quality.logits(net, texts), alone, atol=1e-4)
    assert alone[0] == alone[1]


def made_up(rng, bad):
    """A text of random words, or one with a shouted, repeated or ruled passage somewhere in it."""
    words = ["".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(rng.integers(60, 300))]
    if bad:
        at, kind = rng.integers(0, len(words) - 40), rng.integers(0, 3)
        part = words[at:at + 40]
        words[at:at + 40] = [w.upper() + "!!" for w in part] if kind == 0 else part[:1] * 40 if kind == 1 else [w + " |" for w in part]
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", "x")], "doc_id long, text string, good string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, q) for i, _, q in rows] + [(1, None), (99999, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in quality.document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == 902 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held = [(got[i].predicted, q) for i, _, q in rows if got[i].held_out]
    assert 200 < len(held) < 400
    assert np.mean([p == q for p, q in held]) >= 0.95
    assert got[5000].score == got[5001].score


def test_missing_labels_and_empty_tables(spark):
    none, unlabelled = spark.createDataFrame([], "id long, text string"), spark.createDataFrame([], "id long, good int")
    assert quality.fit(none, unlabelled).scores(["a", None]).tolist() == [0.5, 0.5]
    labels = spark.createDataFrame([(1, 1), (2, 1)], "id long, good int")
    model = quality.fit(spark.createDataFrame([(1, "a"), (2, None)], "id long, text string"), labels)
    assert np.allclose(model.scores(["b"]), 0.75)
    assert np.allclose(quality.fit(none, labels).scores(["b"]), 0.75)
    assert none.select(quality.score(F.col("text"), model)).count() == 0
