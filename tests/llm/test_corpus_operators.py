"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts, tokens and chat lines here are made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

from shiftbook.llm import chat, fingerprints, licenses, packing, pieces, secrets, simhash, topk, toxicity, warc
from shiftbook.operators.components import connected

TEXTS = [None, "", " ", "one", "The quick brown fox.\nIt jumps! Over é 日本 dogs? yes", "a b c d e f g " * 40, "same text here", "same text here",
         "MIT License; licensed under the Apache License, Version 2.0", "x" * 3000, "word " * 5000]
SCHEMA = "doc_id bigint, text string, n_chars bigint, fingerprint string, severity string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls everywhere, repeats, a long text, and columns that clash with results."""
    rows = [(i, t, len(t or ""), "mine", "own") for i, t in enumerate(TEXTS)] + [(None, None, None, None, None), (None, "one", 3, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_toxicity_on_held_out_rows(spark, docs, none):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    rows = []
    for i in range(600):
        grade = int(rng.integers(0, 3))
        rows.append((i, " ".join([*(word() for _ in range(30)), *["nastyword", "vileword"][:grade]]), grade))
    labelled = spark.createDataFrame(rows, "doc_id int, text string, grade int")
    model = toxicity.fit(labelled.filter("doc_id < 400"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    held_out = toxicity.grade(labelled.filter("doc_id >= 400").withColumnRenamed("grade", "true"), model).toPandas()
    assert (held_out["grade"] == held_out["true"]).mean() > 0.95
    odd = toxicity.grade(docs, model).toPandas()
    assert len(odd) == docs.count() and not odd["toxic"].any() and odd["severity"].dtype == float
    assert toxicity.grade(none, model).count() == 0
    assert toxicity.fit(labelled.limit(0)).severity("nastyword") == 0


def test_pieces_equal_the_library_and_decode(spark, docs, none):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [t or "" for t in TEXTS] + ["=" * 500, "\t\r\n\x00 😀", " " * 99 + "a", "aaab" * 300]
    codec = pieces.PieceCodec(model)
    assert list(codec.encode(texts)) == [library.encode(t) for t in texts]
    # Long words that share beginnings, in an order in which the search must go back and start again.
    words = ["aaab" * n + end for n in (300, 299, 5, 300) for end in ("", "ing", "é")]
    assert [list(i) for i in codec.search(pieces.SPACE + w for w in words)] == [library.encode(w) for w in words]
    back = pieces.decode(pieces.encode(docs, model).withColumnRenamed("text", "before"), model)
    assert back.filter("round_trip and text = coalesce(before, '')").count() == docs.count()
    assert pieces.encode(none, model).count() == 0


def test_license_places_equal_a_plain_scan(docs, none):
    found = licenses.scan(docs).filter("doc_id is not null").collect()
    for row in found:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (row["text"] or "").lower())
        expected = sorted((t.label, i) for t in licenses.PHRASES for i in range(len(words)) if words[i:i + len(t.text.split())] == t.text.split())
        assert row["n_words"] == len(words)
        assert sorted((p["label"], p["start"]) for p in row["places"] if p["base"]) == expected
    assert any(p["label"] == "apache-2.0" for row in found for p in row["places"])
    assert licenses.scan(none).count() == 0


def test_usual_file_headers_have_their_version(spark):
    gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    rows = spark.createDataFrame([(gpl,), (mpl,), *[("mozilla public license 1.1",)] * 9], "text string")
    found = [{p["label"] for p in r["places"]} for r in licenses.scan(rows).collect()]
    assert found == [{"gpl", "gpl-3.0"}, {"mpl", "mpl-2.0"}, *[{"mpl"}] * 9]


def test_fingerprints_recover_the_difference(spark):
    one, two = "\n".join(f"line {i}" for i in range(300)), "\n".join(f"line {i}" for i in range(5, 420))
    rows = spark.createDataFrame([(one, two), (one, one), (None, ""), (one, None), ("a\nb", "a\nc")], "a string, b string")
    own, other = fingerprints.digests(rows["a"]), fingerprints.digests(rows["b"])
    sides = rows.select("a", "b", own.alias("x"), other.alias("y")).select("*", fingerprints.sketch("x").alias("xc"), fingerprints.sketch("y").alias("yc"))
    found = sides.select("x", "y", fingerprints.differing(sides["x"], sides["xc"], sides["y"], sides["yc"]).alias("d")).collect()
    for row in found:
        assert sorted(row["d"]) == sorted(set(row["x"]) ^ set(row["y"]))
    assert [len(r["d"]) for r in found] == [125, 0, 0, 300, 2]


def test_next_text_follows_descending_ids(docs, none):
    rows = fingerprints.with_next(docs.select("doc_id", "text")).filter("doc_id is not null").collect()
    n = len(TEXTS)
    assert {r["doc_id"]: r["next_text"] for r in rows} == {i: TEXTS[(i - 1) % n] for i in range(n)}
    assert fingerprints.with_next(none.select("doc_id", "text")).count() == 0


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, docs, none):
    found = {r["id"]: r for r in simhash.near_duplicates(docs).filter("id is not null").collect()}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == {i: plain_simhash(t) for i, t in enumerate(TEXTS)}
    assert found[7]["component_id"] == 6 and found[2]["component_id"] == 0
    assert simhash.near_duplicates(none).count() == 0
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and kept.filter("doc_id in (6, 7)").count() == 1


def test_one_row_of_each_class_stays_where_ids_repeat(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, "q r s t u"), (3, "q r s t u"), (None, "v w x y z"), (None, "v w x y z"), (None, "a b c d")]
    kept = simhash.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id int, text string"), "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(1, "a b c d"), (2, "q r s t u"), (None, "v w x y z")]


def test_no_task_of_the_trie_join_grows_with_a_crowded_subtree(spark):
    crowd = spark.range(6000).selectExpr("id * 5 AS fingerprint").union(spark.range(50).selectExpr("id << 58"))
    tasks = simhash.dealt(crowd, 2, 100).groupBy("other", "other_part", "guest", "visits").count().toPandas()
    assert tasks["other_part"].max() > 50 and tasks["count"].max() < 200


@pytest.mark.parametrize("part_rows, prefix", [(1 << 16, 0), (40, 0), (7, 0), (7, 40)])
def test_trie_join_links_what_brute_force_links(spark, part_rows, prefix):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 60, dtype=np.uint64)
    base[:50] >>= np.uint64(prefix)  # With a prefix, most stand in one subtree.
    near = [b ^ np.uint64(1 << int(i)) ^ np.uint64(1 << int(j)) for b in base[:20] for i, j in rng.integers(0, 64, (6, 2))]
    values = np.unique(np.concatenate([base, np.array(near, dtype=np.uint64)]))
    low = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    while ((step := np.where(close, low[None], len(values)).min(1)) != low).any():
        low = step
    frame = spark.createDataFrame([(int(v),) for v in values.view("int64")], "fingerprint bigint")
    groups = {}
    for node, root in connected(simhash.near_links(frame, 2, part_rows)).collect():
        groups.setdefault(root, set()).add(node % 2**64)
    expected = {frozenset(values[low == k].tolist()) for k in set(low.tolist()) if (low == k).sum() > 1}
    assert {frozenset(g) for g in groups.values()} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    roots = dict(map(tuple, connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert roots == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_chat_recovers_hidden_speakers(spark, monkeypatch):
    rows = [(c, t, ("user", "assistant")[t % 2] if (c + t) % 5 else None, f"line {t} of {c}") for c in range(40) for t in range(9)]
    lines = spark.createDataFrame([*rows, (None, None, None, None), (1, None, "robot", "")], "conv_id int, turn int, role string, text string")
    told = {(r["conv_id"], r["turn"]): r["role"] for r in chat.parse(lines).collect()}
    assert len(told) == len(rows) + 2
    assert all(told[c, t] == ("user", "assistant")[t % 2] for c, t, _, _ in rows)
    monkeypatch.setattr(chat, "BLOCK", 2)
    assert told == {(r["conv_id"], r["turn"]): r["role"] for r in chat.parse(lines).collect()}
    written = spark.createDataFrame([(1, "User: hi\nhow are you?\nAssistant: fine <|user|>")], "id int, text string")
    parsed = sorted(chat.parse(chat.lines_of(written, "id", "text"), 0.9).collect(), key=lambda r: r["turn"])
    assert "".join(r["rendered"] for r in parsed) == "<|user|>\nhi\nhow are you?\n<|assistant|>\nfine < |user|>\n"
    assert chat.parse(lines.limit(0)).count() == 0


def test_chat_cuts_crowded_turns_and_keeps_their_order(spark, monkeypatch):
    # Made-up lines: many with one turn number or none, and many copies of one line.
    many = [(None, turn, ("user", None, "assistant")[i % 3], f"line {i}?"[:5 + i % 4]) for i in range(150) for turn in (3, None)]
    rows = [*many, *[(None, 3, None, "again")] * 90, *[(1, t, "user", "hi") for t in range(20)]]
    lines = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    listed = lambda: [line for r in sorted(chat.blocks_of(lines).collect(), key=lambda r: (r["conv_id"] or 0, r["block"])) for line in r["lines"]]
    whole, told = listed(), sorted(map(str, chat.parse(lines).collect()))
    monkeypatch.setattr(chat, "BLOCK", 4)
    assert max(len(r["lines"]) for r in chat.blocks_of(lines).collect()) <= 4 * chat.CROWD
    assert listed() == whole and len(whole) == len(rows)
    assert sorted(map(str, chat.parse(lines).collect())) == told


def test_secrets_are_masked_and_numbers_stay(spark, docs, none):
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{key(i)}" here' if i % 2 else f"order number {10**16 + i * 7919} paid", 1) for i in range(60)]
    texts = spark.createDataFrame([*rows, (None, None, None)], "doc_id int, text string, n_chars int")
    clean = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(spark, texts, "").collect()}
    assert clean == {None: None} | {i: f'set token = "{secrets.MASK}" here' if i % 2 else t for i, t, _ in rows}
    assert secrets.mask_secrets(spark, docs, "").exceptAll(docs).count() == 0
    assert secrets.mask_secrets(spark, none, "").count() == 0


def test_whole_values_of_credentials_are_masked(spark):
    # All credentials here are made up for the test.
    jwt = ".".join(hashlib.sha256(str(i).encode()).hexdigest()[:30 + i] for i in range(3))
    secret = {'password = "%s"': "hunter2024", "DB_PASSWORD=%s": "correcthorse", 'api_key: "%s",': "qwertyuiopasdfgh", "token = %s": jwt,
              "-H 'Authorization: Bearer %s' x": jwt, '{"clientSecret": "%s", "id": 5}': "a b$c!d", "?user=me&password=%s&page=2": "p@ss,w0rd",
              "pwd: %s": "it's-2024", r'{\"password\": \"%s\"}': "abc"}
    plain = ["The key: always be kind", "sorted(rows, key=len)", "password = get_password(user)", '{"key": "colour"}', "password: str", "token = self.token"]
    noise = [f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}"' if i % 2 else f"order number {10**16 + i * 7919} paid" for i in range(200)]
    texts = [*(k % v for k, v in secret.items()), *plain, *noise]
    rows = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id int, text string, n_chars int")
    clean = [r["text"] for r in secrets.mask_secrets(spark, rows, "").orderBy("doc_id").collect()]
    assert clean[:len(secret) + len(plain)] == [k % secrets.MASK for k in secret] + plain


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 12)) * 9)
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (None, [1.0] * 12), (903, [])]
    found = topk.top_k(spark.createDataFrame(rows, "id bigint, vector array<double>"), "id % 10 = 0", 5, 8, 64).collect()
    scores = (vectors @ vectors.T).astype(int)
    expected = {(q, r + 1, i, int(scores[q, i])) for q in range(0, 300, 10)
                for r, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:5])}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


@pytest.mark.parametrize("range_bytes", [97, 5000, 1 << 25])
def test_warc_round_trip_at_any_split(spark, tmp_path, range_bytes):
    payloads = [None, "", "<p>é</p>", "x" * 50_000, "\x1f\x8b\x08 text", *[hashlib.sha256(str(i).encode()).hexdigest() * (i % 9) for i in range(60)]]
    rows = [(f"urn:{i}", "http://a.example/\nb" if i % 2 else None, p, "urn:0" if i == 1 else None) for i, p in enumerate(payloads)]
    files = warc.write(spark.createDataFrame(rows, "record_id string, uri string, payload string, refers_to string").repartition(3), str(tmp_path))
    found = {r["record_id"]: r for r in warc.read(files, range_bytes).collect()}
    assert len(found) == len(rows) and found["urn:1"]["record_type"] == "revisit" and found["urn:1"]["refers_to"] == "urn:0"
    assert all(bytes(found[i]["payload"]).decode() == (p or "") for i, _, p, r in rows if not r)


def test_packing_places_each_token_once(spark, docs, none):
    encode = lambda: lambda text: [ord(c) for c in text]
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=40, pool=8)
    packed = packing.pack(docs.filter("doc_id is not null"), encode, limits, prompt_col="severity").toPandas()
    for i, own in packed.groupby("example_id"):
        own = own.sort_values("start")
        ids = [*b"own", *map(ord, TEXTS[i] or ""), 0]
        assert [x for part in own["ids"] for x in part] == ids and (own["example_tokens"] == len(ids)).all()
        assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(own["ids"], own["ids_crc32"]))
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        loss = (sequence["start"] + sequence["length"] - sequence["start"].clip(lower=3)).clip(lower=0)
        assert sequence["length"].sum() <= 64 and len(sequence) <= 4 and loss.sum() <= 40
    assert packing.pack(none, encode).count() == 0


def test_packing_ids_equal_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encode = tokenizers.Tokenizer.from_file(path), packing.byte_tokenizer(path)
    for text in [t or "" for t in TEXTS] + ["a<|endoftext|> b", "  \n\n x", "it's 123 été"]:
        assert encode(text) == library.encode(text, add_special_tokens=False).ids
