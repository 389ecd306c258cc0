"""The manifest against a plain recursive tree over made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shiftbook.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node its siblings left and right on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 3 * 3:i // 3 * 3 + 3]
            path.append(("".join(run[:i % 3]), "".join(run[i % 3 + 1:])))
        nodes, at = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def expected(rows):
    """``{(source, id): [(leaf, subroot, root, siblings), ...]}`` for rows ``(source, id, text)``."""
    digest = lambda r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees, out = {}, {}
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[1] is not None, r[1] or 0, digest(r)))
        trees[name] = (members, *plain_tree([digest(r) for r in members]))
    root, tops = plain_tree([trees[name][1] for name in names])
    for name, top in zip(names, tops):
        members, subroot, paths = trees[name]
        for row, path in zip(members, paths):
            out.setdefault(row[:2], []).append((digest(row), subroot, root, "".join(a + b for a, b in path + top)))
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 1}, {"é": 4, "z": 243, None: 2}, {"hot": 800, "b": 244, "c": 1, "d": 9, "": 5}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(s, i * 7 % 1009, None if i % 50 == 3 else f"text {i}\n" * (i % 3)) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, id long, text string").repartition(5)
    leaves = docs.withColumn("digest", merkle.record_digest(F.col("source"), F.col("id"), F.col("text")))
    found = merkle.manifest(leaves, "source", ["id"])
    got = found.select("item.source", "item.id", "digest", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof"),
                       merkle.folded(F.col("digest"), F.col("path")).alias("folded")).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        leaf, subroot, root, siblings = want[(r.source, r.id)][0]
        assert (r.digest, r.subroot, r.root, r.proof, r.folded) == (leaf, subroot, root, sha(siblings), root)


def test_repeated_rows_and_ids_are_leaves_of_their_own(spark):
    rows = [("s", 1, "same")] * 300 + [("s", None, None)] * 2 + [("s", 1, "other"), ("t", 1, "")]
    leaves = spark.createDataFrame(rows, "source string, id long, text string").withColumn(
        "digest", merkle.record_digest(F.col("source"), F.col("id"), F.col("text")))
    got = merkle.manifest(leaves, "source", ["id"]).select(
        "item.source", "item.id", "digest", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof")).collect()
    want = sorted((str(k), leaf, sub, root, sha(rest)) for k, found in expected(rows).items() for leaf, sub, root, rest in found)
    assert sorted((str((r.source, r.id)), r.digest, r.subroot, r.root, r.proof) for r in got) == want


def test_query_finds_removed_line_breaks_and_survives_odd_tables(spark, tmp_path):
    # "family", "place" and "digest" clash with names that the operator uses itself.
    schema = "doc_id long, text string, lang string, source string, n_chars long, family string, place int, digest string"
    rows = [(i, "a\nb" if i % 2 else "ab", "en", None if i % 5 else "s", 3, "x", 1, "y") for i in range(40)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "full" / "documents.parquet"))
    got = merkle.document_manifest(spark, str(tmp_path / "full")).collect()
    tampered = {r[0] for r in spark.range(40).filter(F.crc32(F.col("id").cast("string")) % 2 == 0).collect()}
    assert {r.doc_id for r in got if not r.verified} == {i for i in tampered if i % 2} and len(got) == 40
    assert len({r.root for r in got}) == 1
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert merkle.document_manifest(spark, str(tmp_path / "none")).count() == 0
