"""The forest on made-up labelled lines that it has not seen, against the plain rule that takes every assigned value."""

import hashlib

import numpy as np

from shiftbook.llm import secrets


def test_forest_removes_false_positives_of_the_rule(spark):
    words = ["horse", "battery", "window", "garden"]
    rows = []
    for i, (text, value, label) in enumerate(secrets.example_texts(words, rows=1500, seed=99)):
        at = text.find(value)
        rows += [(str(i), *found, label if at <= found[0] < at + len(value) else 0) for found in secrets.candidates(text)]
    held_out = secrets.with_features(spark.createDataFrame(rows, f"{secrets.FINDING}, label int"), words)
    judged = secrets.judge(held_out, secrets.example_findings(spark, words)).select("label", "assigned", "before_words", "is_secret").toPandas()
    rule = judged.assigned & [any(w in secrets.CREDENTIAL_NAMES for w in before) for before in judged.before_words]
    precision = lambda said: judged.label[said].mean()
    assert precision(judged.is_secret) > 0.93 > precision(rule) + 0.1
    assert judged.is_secret[judged.label == 1].mean() > 0.93


def test_placeholders_stay_and_keys_go(spark):
    # All credentials here are made up for the test.
    key = hashlib.sha256(b"made up").hexdigest()
    kept = ['api_key = "your-api-key-here"', "password=changeme", 'token: "xxxxxxxxxxxxxxxxxxxxxxxx"', 'secret = "EXAMPLETOKEN1234"', f"commit {key}",
            "password = example_password_123"]
    rows = [(i, t, len(t), "mine", i) for i, t in enumerate([*kept, f'api_key = "{key}"', f"password={key[:20]}"])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars int, text_key string, spans int")
    got = secrets.mask_secrets(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in got] == [*kept, f'api_key = "{secrets.MASK}"', f"password={secrets.MASK}"]
    assert all(r.text_key == "mine" and r.spans == r.doc_id and r.n_chars == len(r.text) for r in got)
    assert [r.text for r in secrets.mask_secrets(spark, docs.select("text"), "").collect() if secrets.MASK in r.text]


def test_own_labels_decide(spark):
    texts = [(f"token = '{hashlib.md5(str(i).encode()).hexdigest()}'" if i % 2 else f"token = 'team-{i}-{i}-{i}-{i}'",) for i in range(60)]
    docs = spark.createDataFrame(texts, "text string")
    labelled = secrets.find(docs).selectExpr("*", "cast(value LIKE 'team%' AS int) AS label")
    judged = secrets.scan(docs, labelled=labelled).toPandas()
    assert np.array_equal(judged.is_secret, judged.value.str.startswith("team"))
