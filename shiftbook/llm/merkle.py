"""Merkle manifests: one root digest for a dataset and a proof for every row.

The rows of a group (a source, say) are the leaves of a tree in which every
three consecutive nodes hash to their parent; the groups' roots form one more
such tree.  A block of 243 consecutive nodes keeps each of its levels as one
long string of hex digests.  Fixed-width pieces of that string are hashed to the
next level, and the pieces on both sides of a node are its siblings, so five
levels need one row and no join.  Block roots are the nodes of the next stage.

Rows are placed by a distributed sort and positions are counted per partition,
so a group that holds most rows is spread like any other.

Defined cases: a null field is hashed as ``-``, an empty one as ``0:``; a null
group is a group of its own and comes first; equal rows are leaves of their own;
an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftbook.llm.common import saved, table

FAN_IN = 3
#: Tree levels within one block, and the nodes that it holds at most.
LEVELS = 5
BLOCK = FAN_IN**LEVELS
#: Characters of a hex digest.
WIDTH = 64


def record_digest(*fields: Column) -> Column:
    """SHA-256 of all fields, each with its length in bytes so that they can't run together."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes(family, digest, ...)`` with ``place``, their position within the
    family from 0 on, and ``total``, how many the family has."""
    # Equal rows are told apart by where they were read, so that the sort can spread them.
    spread = nodes.withColumn("_read", F.monotonically_increasing_id())
    ordered = saved(spread.orderBy("family", *order, "digest", "_read").drop("_read").withColumn("_at", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))
    runs = ordered.groupBy("family", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    family = Window.partitionBy("family")
    before = F.sum("_n").over(family.orderBy("_part")) - F.col("_n")
    runs = runs.select(F.col("family").alias("_family"), F.col("_part").alias("_run"), (before - F.col("_first")).alias("_shift"),
                       F.sum("_n").over(family).alias("total"))
    same = F.col("family").eqNullSafe(F.col("_family")) & (F.col("_part") == F.col("_run"))
    return ordered.join(runs, same).withColumn("place", F.col("_at") + F.col("_shift")).drop(
        "_at", "_part", "_family", "_run", "_shift")


def parents(level: Column) -> Column:
    """The next level of a level's string: one digest for every three."""
    step = FAN_IN * WIDTH
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / step).cast("int"))
    hashed = F.transform(starts, lambda i: F.sha2(F.substring(level, i * step + 1, F.lit(step)), 256))
    return F.array_join(hashed, "").cast("binary")


def blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of consecutive ``nodes(family, place, total, digest, item)``.

    ``level0`` to ``level5`` are the levels, ``grows0`` to ``grows4`` say whether
    a level has parents.  A block that is its family's only one (``alone``) ends at its root; all
    others go up every level, as their nodes do in the whole tree.
    """
    packed = F.sort_array(F.collect_list(F.struct("place", "digest", "item")))
    out = nodes.groupBy("family", F.floor(F.col("place") / BLOCK).alias("block"), "total").agg(packed.alias("nodes")).select(
        "family", "block", "total", (F.col("total") <= BLOCK).alias("alone"), F.col("nodes.item").alias("items"),
        F.array_join("nodes.digest", "").cast("binary").alias("level0"))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        out = out.withColumn(f"grows{k}", ~F.col("alone") | (F.octet_length(level) > WIDTH))
        out = out.withColumn(f"level{k + 1}", F.when(F.col(f"grows{k}"), parents(level)).otherwise(level))
    return out.withColumn("peak", F.col(f"level{LEVELS}").cast("string"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """All stages of blocks, from the nodes up to where every family has one root."""
    stages = []
    while True:
        stages.append(saved(blocks(nodes)))
        rest = stages[-1].filter("not alone")
        if rest.isEmpty():
            return stages
        nodes = rest.select("family", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
                            F.col("peak").alias("digest"), F.lit(None).cast("int").alias("item"))


def roots(stages: list[DataFrame]) -> DataFrame:
    """``(family, peak)``: each family's root."""
    found = [stage.filter("alone").select("family", "peak") for stage in stages]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def siblings(index: Column) -> Column:
    """What stands left and right of a block's node on each level, bottom up."""
    steps = []
    for k in range(LEVELS):
        node = F.floor(index / FAN_IN**k).cast("int")
        turn = node % FAN_IN
        left = F.substring(F.col(f"level{k}"), (node - turn) * WIDTH + 1, turn * WIDTH)
        right = F.substring(F.col(f"level{k}"), (node + 1) * WIDTH + 1, (FAN_IN - 1 - turn) * WIDTH)
        steps.append(F.struct(left.alias("left"), right.alias("right"), F.col(f"grows{k}").alias("grows")))
    return F.filter(F.array(*steps), lambda step: step["grows"])


def descend(stages: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """``(family, place, item, digest, path, peak, root)`` for each node of the lowest stage.

    ``crowns(family, path, root)`` says how each family's root (``peak``) goes on to the root of
    all.  It joins one row per family; below, each block finds its own path."""
    crowns = crowns.select(F.col("family").alias("_family"), F.col("path").alias("above"), "root")
    found = None
    for stage in reversed(stages):
        known = stage.filter("alone").join(crowns, F.col("family").eqNullSafe(F.col("_family"))).drop("_family")
        if found is not None:
            upper = found.select(F.col("family").alias("_family"), F.col("place").alias("_place"), F.col("path").alias("above"), "root",
                                 F.col("peak").alias("_peak"))
            mine = F.col("family").eqNullSafe(F.col("_family")) & (F.col("block") == F.col("_place"))
            rest = stage.filter("not alone").join(upper, mine).withColumn("peak", F.col("_peak"))
            known = known.unionByName(rest.drop("_family", "_place", "_peak"))
        nodes = F.transform("items", lambda item, i: F.struct(
            (F.col("block") * BLOCK + i).alias("place"), item.alias("item"),
            F.substring(F.col("level0"), i * WIDTH + 1, F.lit(WIDTH)).cast("string").alias("digest"),
            F.concat(siblings(i), F.col("above")).alias("path")))
        found = known.select("family", "peak", "root", F.explode(nodes).alias("_node")).select("family", "_node.*", "peak", "root")
    return found


def folded(digest: Column, path: Column) -> Column:
    """The root that ``digest`` and the siblings on its ``path`` lead to."""
    up = lambda low, step: F.sha2(F.concat(step["left"], low.cast("binary"), step["right"]), 256)
    return F.aggregate(path, digest, up)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on ``path``, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"]).cast("string")), ""), 256)


def manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Proofs for ``leaves``, which need a column ``digest``.

    Leaves of equal ``group`` form a tree in ascending ``order``, and the groups' roots one more.
    Returns ``item`` (all columns of the leaf), ``path`` (its siblings up to the root), ``subroot`` and ``root``.
    """
    row = leaves.select(F.col(group).alias("family"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order)], "digest",
                        F.struct(*[c for c in leaves.columns if c != "digest"]).alias("item"))
    keys = [f"_by{i}" for i in range(len(order))]
    stages = climb(placed(row, keys).drop(*keys))
    tops = roots(stages).select(F.lit(0).alias("family"), F.col("family").alias("_group"), F.col("peak").alias("digest"),
                                F.struct(F.col("family").alias("group")).alias("item"))
    upper = climb(placed(tops, ["_group"]).drop("_group"))
    steps = "array<struct<left:binary,right:binary,grows:boolean>>"
    crown = roots(upper).select("family", F.array().cast(steps).alias("path"), F.col("peak").alias("root"))
    crowns = descend(upper, crown).select(F.col("item.group").alias("family"), "path", "root")
    return descend(stages, crowns).select("item", "digest", "path", F.col("peak").alias("subroot"), "root")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against copies of which about half lost their line breaks."""
    docs = table(spark, data_dir, "documents")
    leaf = lambda text: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = saved(docs.select("doc_id", "source", leaf(F.col("text")).alias("digest"),
                               F.when(changed, leaf(F.translate("text", "\n", ""))).alias("tampered")))
    proofs = manifest(leaves, "source", ["doc_id"])
    found = folded(F.coalesce("item.tampered", "digest"), F.col("path"))
    return proofs.select(F.col("item.doc_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                         proof_digest(F.col("path")).alias("proof_sha256"), found.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
