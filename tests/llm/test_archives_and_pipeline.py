"""The archive reader's tasks and revisits, and what the pipeline keeps, on made-up rows."""

import base64
import hashlib
import os

from pyspark.sql import functions as F

import corpus_pipeline
from shiftbook.llm import simhash, warc

PAGES = "page_id long, url string, html string"


def test_ranges_are_read_by_many_tasks(spark, tmp_path):
    payload = lambda i: hashlib.sha512(str(i).encode()).hexdigest() * 8
    records = spark.range(400).repartition(3).select(F.col("id").cast("string").alias("record_id"), F.lit("http://x").alias("uri"),
                                                     F.udf(payload)("id").alias("payload"), F.lit(None).cast("string").alias("refers_to"))
    files = warc.write(records, str(tmp_path))
    read = warc.read(files, range_bytes=1 << 13).withColumn("task", F.spark_partition_id())
    rows = read.select("record_id", "payload", "task").collect()
    assert {int(r.record_id): bytes(r.payload).decode() for r in rows} == {i: payload(i) for i in range(400)} and len(rows) == 400
    assert len({r.task for r in rows}) >= 8


def test_pages_of_equal_content_revisit_the_last_one(spark, tmp_path):
    pages = [(1, "a", "same"), (5, "b", "same"), (3, None, "same"), (4, "d", "other"), (6, "e", None), (7, "f", ""), (8, "g", "é" * 70000)]
    spark.createDataFrame(pages, PAGES).write.parquet(str(tmp_path / "some" / "pages.parquet"))
    got = {r.page_id: r for r in warc.archived_pages(spark, str(tmp_path / "some")).collect()}
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    last = {digest(html): page for page, _, html in sorted(pages, key=lambda p: p[0])}
    for page, _, html in pages:
        first = last[digest(html)]
        want = (len((html or "").encode()), digest(html), "response" if first == page else "revisit", None if first == page else first)
        assert (got[page].payload_bytes, got[page].payload_digest, got[page].record_type, got[page].refers_to) == want
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_rows_that_differ_only_in_their_nulls_both_stay(spark):
    text = "one two three four five six seven"
    rows = [(1, text, None), (1, None, text), (2, text, None), (3, "quite another text about other things", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {tuple(r) for r in simhash.keep_one_of_each(spark, docs, "").collect()}
    assert kept == {rows[0], rows[1], rows[3]}


def test_pipeline_packs_what_it_should_keep(spark, tmp_path):
    word = lambda i, k: hashlib.md5(f"{i} {k}".encode()).hexdigest()[:6].translate(str.maketrans("0123456789", "ghijklmnop"))
    plain = lambda i: " ".join(word(i, k) for k in range(60))
    # Documents 0 to 99 differ, 100 to 109 repeat the first ten, 200 to 239 hold a made-up word that is labelled toxic.
    texts = {i: plain(i) for i in range(100)} | {100 + i: plain(i) for i in range(10)} | {200 + i: plain(200 + i) + " vileword vileword" for i in range(40)}
    texts[50] += f' password = "{hashlib.sha256(b"made up").hexdigest()}"'
    docs = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(900, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i >= 200)) for i in texts if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(100), 900}
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    masked = corpus_pipeline.STAGES[2][1](spark, docs, str(tmp_path)).filter("text LIKE '%[SECRET]%'").collect()
    assert [r.doc_id for r in masked] == [50] and "TOKENIZER_DIR" in os.environ
