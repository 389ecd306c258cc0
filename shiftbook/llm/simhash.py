"""SimHash near-duplicates by a self-join of the fingerprints' binary trie.

A document's fingerprint takes each bit from the majority of its shingles'
hashes.  Two fingerprints are linked when at most ``max_bits`` bits differ.
The links are found by walking pairs of nodes of a binary trie together: a pair
carries the number of bits in which its two prefixes differ and is dropped once
that exceeds the budget.  Spark spreads the upper trie levels: fingerprints go
to the subtrees that are close enough, and each task walks down from one.  A
subtree with too many fingerprints is dealt into parts of bounded size, and each
task compares two of them.

Defined cases: a null or empty text has fingerprint 0, which links like any
other; equal texts share one fingerprint and are joined through it; documents
without an id get a component but never name it; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook.llm.common import saved, table
from shiftbook.operators.components import connected


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``width`` space-joined words; words are
    separated by ASCII white space and lower-cased in A-Z."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_digest
    hashes = [digest(joined[s:e - 1], 42) for s, e in zip(starts, ends[width - 1:] or ends[-1:])]
    return np.frombuffer(b"".join(hashes), ">u8")


def simhash(text: str | None, width: int = 3) -> int:
    """The fingerprint as a signed 64-bit number: a bit is set when more than
    half of the shingle hashes have it."""
    hashes = shingle_hashes(text, width)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(np.frombuffer(hashes[at:at + (1 << 16)].tobytes(), np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0]) if len(hashes) else 0


def with_fingerprint(docs: DataFrame, text_col: str = "text", width: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint`` as a bigint."""

    @F.pandas_udf(T.LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(text_col))


def near_pairs(left: np.ndarray, right: np.ndarray, max_bits: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two sorted uint64 arrays whose values differ in at most
    ``max_bits`` bits, in batches; with ``same`` each pair of one array once.

    A trie node is a range of a sorted array.  ``todo`` holds batches of node
    pairs: both ranges, the bits still allowed, and the level.
    """
    if not len(left) or not len(right):
        return
    todo = [(63, np.array([[0, len(left), 0, len(right), max_bits]]))]
    while todo:
        bit, pairs = todo.pop()
        if len(pairs) > 1 << 17:
            todo += [(bit, part) for part in np.array_split(pairs, len(pairs) // (1 << 17) + 1)]
            continue
        la, lb, ra, rb, spare = pairs.T
        small = (lb - la) * (rb - ra) <= 16 if bit >= 0 else np.ones(len(pairs), bool)
        if small.any():
            yield from compare(left, right, pairs[small], max_bits, same)
        la, lb, ra, rb, spare = pairs[~small].T
        if not len(la):
            continue
        lm, rm = split(left, la, bit), split(right, ra, bit)
        twin = same & (la == ra)
        children = np.concatenate([
            np.stack([la, lm, ra, rm, spare], 1), np.stack([lm, lb, rm, rb, spare], 1),
            np.stack([la, lm, rm, rb, spare - 1], 1), np.stack([lm, lb, ra, rm, spare - 1], 1)[~twin]])
        keep = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] >= 0)
        todo.append((bit - 1, children[keep]))


def split(values: np.ndarray, start: np.ndarray, bit: int) -> np.ndarray:
    """Where the 1-branch at ``bit`` begins in the node that begins at ``start``."""
    one = np.uint64(1 << bit)
    return np.searchsorted(values, (values[start] & ~np.uint64((2 << bit) - 1)) | one)


def compare(left: np.ndarray, right: np.ndarray, pairs: np.ndarray, max_bits: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checks every value pair of the given (small) node pairs."""
    la, lb, ra, rb, _ = pairs.T
    sizes = (lb - la) * (rb - ra)
    edges = np.searchsorted(np.cumsum(sizes), np.arange(1 << 22, sizes.sum(), 1 << 22))
    for part in np.split(np.arange(len(pairs)), edges):
        n = sizes[part]
        of = np.repeat(part, n)
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i, j = la[of] + k // (rb - ra)[of], ra[of] + k % (rb - ra)[of]
        near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
        if same:
            near &= i < j
        if near.any():
            yield i[near], j[near]


def lowest_linked(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links reach.  Batches
    are merged as they come, so memory follows the nodes, not the links."""
    low = np.arange(n)
    for i, j in links:
        while True:
            a, b = low[i], low[j]
            open_ = a != b
            if not open_.any():
                break
            i, j, a, b = i[open_], j[open_], a[open_], b[open_]
            np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
            while (low != low[low]).any():
                low = low[low]
    return low


def link_parts(max_bits: int):
    """Walks one part of the trie with visiting parts, and once with itself; returns links
    that connect the same fingerprints as all close pairs do, at most one for each."""

    def walk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own, visitors = (np.sort(rows["fingerprint"][rows["visits"] == v].to_numpy("int64").view("uint64")) for v in (False, True))
        values = np.concatenate([own, visitors])
        across = ((i, j + len(own)) for i, j in near_pairs(own, visitors, max_bits, False))
        inside = near_pairs(own, own, max_bits, True) if key[2] == 0 else ()
        low = lowest_linked(len(values), chain(inside, across))
        moved = np.flatnonzero(low != np.arange(len(values)))
        values = values.view("int64")
        return pd.DataFrame({"a": values[moved], "b": values[low[moved]]})

    return walk


def dealt(fingerprints: DataFrame, max_bits: int, part_rows: int) -> DataFrame:
    """Distinct fingerprints as ``(other, other_part, guest, visits, fingerprint)``;
    the first three name the task that compares them.

    The trie is cut into subtrees of about ``part_rows`` fingerprints, crowded ones into
    numbered parts.  Each fingerprint visits the parts before its own that are close.  A task
    takes one part and the visitors from parts of one number, so both sides are bounded."""
    values = fingerprints.select("fingerprint").distinct()
    levels = min(16, (values.count() // part_rows).bit_length())
    close = [m for m in range(1 << levels) if m.bit_count() <= max_bits]
    node = F.shiftrightunsigned("fingerprint", 64 - levels).cast("int") if levels else F.lit(0)
    near = F.filter(F.array(*[F.col("node").bitwiseXOR(F.lit(m)) for m in close]), lambda other: other <= F.col("node"))
    # At most 2**16 rows: one for each subtree, with its parts and the most parts of a subtree that visits it.
    parts = values.groupBy(node.alias("node")).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    guests = parts.select(F.explode(near).alias("other"), "parts").groupBy("other").agg(F.max("parts").alias("guests"))
    hosts = parts.withColumnRenamed("node", "other").join(guests, "other")
    own = values.withColumn("node", node).join(F.broadcast(parts), "node")
    own = own.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")).drop("parts")
    met = own.withColumn("other", F.explode(near)).join(F.broadcast(hosts), "other")
    last = F.when(F.col("other") == F.col("node"), F.col("part")).otherwise(F.col("parts") - 1)
    met = met.withColumn("other_part", F.explode(F.sequence(F.lit(0), last)))
    at_home = (F.col("other") == F.col("node")) & (F.col("other_part") == F.col("part"))
    guest = F.explode(F.when(at_home, F.sequence(F.lit(0), F.col("guests") - 1)).otherwise(F.array("part")))
    return met.select("other", "other_part", guest.alias("guest"), (~at_home).alias("visits"), "fingerprint")


def near_links(fingerprints: DataFrame, max_bits: int = 2, part_rows: int = 1 << 16) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect exactly those
    that chains of at most ``max_bits`` differing bits connect."""
    return dealt(fingerprints, max_bits, part_rows).groupBy("other", "other_part", "guest").applyInPandas(link_parts(max_bits), "a bigint, b bigint")


def rooted(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes(fingerprint, ...)`` with ``root``, the fingerprint that names all linked ones."""
    roots = connected(near_links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    return classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``;
    ``component_id`` is the smallest id among the documents that links reach."""
    marked = saved(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", width).drop("text"))
    classes = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    placed = rooted(classes, max_bits)
    named = placed.join(placed.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that of the smallest
    id, then of the smallest hashes of text and row.  Rows without an id come last."""
    # Two hashes of the whole row tell rows apart where ids repeat or are missing.  Hashes skip nulls, so
    # they also take in where those stand.
    fields = [*map(F.col, docs.columns), *(F.col(c).isNull() for c in docs.columns)]
    row = F.struct(F.xxhash64(*fields).alias("_row"), F.hash(*fields).alias("_row2"))
    rank = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text_hash"), row.alias("row"))
    marked = with_fingerprint(docs.select("text", rank.alias("rank"))).drop("text")
    classes = saved(marked.groupBy("fingerprint").agg(F.min("rank").alias("rank")))
    kept = rooted(classes, 2).groupBy("root").agg(F.min("rank").alias("rank")).select("rank.row.*")
    # Equal rows are made one before the shuffle, so many copies do not meet in one task.
    rows = docs.select("*", row.alias("_key")).select(*docs.columns, "_key.*").dropDuplicates(["_row", "_row2"])
    return rows.join(kept, ["_row", "_row2"], "left_semi").select(*docs.columns)
