"""Chat transcripts: a hidden Markov model recovers who speaks each line.

The hidden states are the roles.  A line shows a speaker marker (a role given
with it, or one written in front of it) or none, and its length and whether it
asks something.  How roles follow each other and what their lines look like is
counted over all marked lines.  Viterbi decoding then gives every line its most
likely speaker, so missing and wrong markers are mended, and lines are rendered
in one canonical form.

Conversations are cut into blocks of ``BLOCK`` turn numbers.  A block is summed
up by the best score from each role before it to each role at its end; joining
those small tables gives the exact best path through any number of blocks, so
a very long conversation is decoded by many tasks.  Where turn numbers repeat, a
block with far more lines is cut further, at places in the order of its lines.

Defined cases: a null text is empty; lines without a turn number come last, in
the order of a hash of their text; repeated rows are lines of their own; an
unknown role counts as no marker; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook.llm.common import saved, table

ROLES = ("system", "user", "assistant")
ALIASES = {"system": 0, "user": 1, "human": 1, "customer": 1, "assistant": 2, "ai": 2, "bot": 2, "model": 2, "gpt": 2}
MARKER = r"^\s*(?:#+\s*|<\|)?(" + "|".join(ALIASES) + r")\s*(?::|>|\|>)\s*"
BLOCK = 256
#: A block may have this many times ``BLOCK`` lines before it is cut further.
CROWD = 4
#: Trust in a marker, and how often roles follow each other before anything is counted (last row: at the beginning).
TRUST = 0.98
HABITS = np.array([[0.1, 1.0, 0.1], [0.1, 0.1, 1.0], [0.1, 1.0, 0.1], [0.5, 1.0, 0.1]])
LOOKS = 8
START = len(ROLES)


def lines_of(transcripts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The lines of whole transcripts, in the columns that ``parse`` takes."""
    lines = transcripts.select(F.col(id_col).alias("conv_id"), F.posexplode(F.split(text_col, r"\r?\n")).alias("turn", "text"))
    return lines.filter("trim(text) <> ''").select("conv_id", F.col("turn").cast("long"), F.lit(None).cast("string").alias("role"), "text")


def marker_code(role: Column) -> Column:
    codes = F.create_map(*[F.lit(x) for pair in ALIASES.items() for x in pair])
    return F.coalesce(codes[F.lower(F.trim(role))], F.lit(-1))


def blocks_of(lines: DataFrame) -> DataFrame:
    """One row for each block, with at most ``CROWD * BLOCK`` lines in order."""
    text = F.coalesce("text", F.lit(""))
    written = F.regexp_extract(text, "(?i)" + MARKER, 1)
    marker = F.when(marker_code(F.col("role")) >= 0, marker_code(F.col("role"))).otherwise(marker_code(written))
    said = F.when(written != "", F.regexp_replace(text, "(?i)" + MARKER, "")).otherwise(text)
    size = F.length(said)
    look = F.when(size < 40, 0).when(size < 200, 1).when(size < 1000, 2).otherwise(3) * 2 + said.rlike(r"\?\s*$").cast("int")
    late = F.shiftrightunsigned(F.xxhash64(text), 44)
    place = F.coalesce(F.col("turn").cast("long"), late + (1 << 50))
    line = F.struct(place.alias("place"), F.xxhash64(text, "role").alias("tie"), F.col("turn").cast("long").alias("turn"),
                    marker.alias("marker"), look.alias("look"), said.alias("text"))
    block = F.floor(place / BLOCK).alias("block")
    sizes = lines.select("conv_id", block).groupBy("conv_id", "block").agg(F.count("*").alias("size"))
    crowded = saved(sizes.filter(F.col("size") > CROWD * BLOCK))
    placed = lines.select("conv_id", block, line.alias("line"))
    if crowded.isEmpty():
        return saved(gathered(placed))
    # Each row here stands for more than CROWD * BLOCK lines, so there are few.
    known = F.broadcast(crowded.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), "size"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
    return saved(gathered(placed.join(known, same, "left_anti")).unionByName(cut(placed.join(known, same))))


def gathered(placed: DataFrame) -> DataFrame:
    key = F.struct("block", F.lit(0).cast("long").alias("stretch"), F.lit(0).cast("long").alias("piece")).alias("block")
    return placed.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("line")).alias("lines")).select("conv_id", key, "lines")


def cut(crowded: DataFrame) -> DataFrame:
    """Blocks of at most ``BLOCK`` lines from ``crowded(conv_id, block, size, line)``.

    Equal lines are counted.  Ranges of place and tie hash deal a block's lines
    into stretches; the lines' positions in a stretch say which piece they are in,
    and a line with very many copies goes through several pieces."""
    spot = (F.col("line.place") - F.col("block") * BLOCK) * (1 << 55) + F.shiftright("line.tie", 9) + (1 << 54)
    dealt = crowded.withColumn("spot", spot).withColumn("bits", F.ceil(F.log2(F.col("size") * 4 / BLOCK)).cast("int"))
    stretch = F.expr("shiftright(spot, 63 - bits)").alias("stretch")
    counted = dealt.select("conv_id", "block", stretch, "line").groupBy("conv_id", "block", "stretch", "line").agg(F.count("*").alias("n"))
    order = Window.partitionBy("conv_id", "block", "stretch").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = counted.withColumn("end", F.sum("n").over(order)).withColumn("start", F.col("end") - F.col("n"))
    pieces = ranged.withColumn("piece", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("end") - 1) / BLOCK))))
    copies = F.least("end", (F.col("piece") + 1) * BLOCK) - F.greatest("start", F.col("piece") * BLOCK)
    key = ["conv_id", "block", "stretch", "piece"]
    parts = pieces.select(*key, F.struct("line", copies.cast("int").alias("copies")).alias("part")).repartition(*key)
    found = parts.groupBy(*key).agg(F.sort_array(F.collect_list("part")).alias("parts"))
    lines = F.flatten(F.transform("parts", lambda p: F.array_repeat(p["line"], p["copies"])))
    return found.select("conv_id", F.struct("block", "stretch", "piece").alias("block"), lines.alias("lines"))


def learn(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the next role (rows: the role before, last the
    beginning) and of a line's look by role, counted over all marked lines."""
    markers = F.concat(F.array(F.lit(-1)), F.col("lines.marker"))
    inside = blocks.select(F.explode(F.arrays_zip(markers.alias("a"), F.col("lines.marker").alias("b"), F.col("lines.look").alias("look"))).alias("p")).select("p.*")
    # From block to block only the outer markers are needed, not the lines.
    ends = blocks.select("conv_id", "block", F.col("lines.marker")[0].alias("b"), F.element_at("lines.marker", -1).alias("last"))
    before = F.lag("last").over(Window.partitionBy("conv_id").orderBy("block"))
    between = ends.select(F.coalesce(before, F.lit(START)).alias("a"), "b", F.lit(-1).alias("look"))
    counts = inside.unionByName(between).filter("b >= 0").groupBy("a", "b", "look").agg(F.count("*").alias("n")).collect()
    steps, looks = HABITS.copy(), np.ones((len(ROLES), LOOKS))
    for before, role, look, n in counts:
        if look >= 0:
            looks[role, look] += n
        if before >= 0:
            steps[before, role] += n
    return np.log(steps / steps.sum(1, keepdims=True)), np.log(looks / looks.sum(1, keepdims=True))


def evidence(lines: list, looks: np.ndarray) -> np.ndarray:
    """Log-probability of each line under each role."""
    found = looks.T[[line["look"] for line in lines]]
    told = np.log(np.where(np.eye(len(ROLES)) > 0, TRUST, (1 - TRUST) / (len(ROLES) - 1)))
    marked = np.array([line["marker"] for line in lines])
    return found + np.where(marked[:, None] >= 0, told[marked], 0.0)


def best_paths(lines: list, looks: np.ndarray, steps: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi: the score of the best path from the role ``before`` the lines to
    each last role, and backpointers.  ``steps`` has the log-probabilities of the
    next role for lines without and with a marker."""
    scores, marked = evidence(lines, looks), [int(line["marker"] >= 0) for line in lines]
    reached, back = steps[marked[0]][before] + scores[0], np.zeros(scores.shape, np.int64)
    for i in range(1, len(scores)):
        ways = reached[:, None] + steps[marked[i]][:START]
        back[i] = ways.argmax(0)
        reached = ways.max(0) + scores[i]
    return reached, back


def through_blocks(tables: np.ndarray) -> list[tuple[int, int]]:
    """The role before and at the end of each block on the best path.
    ``tables[b][i][j]`` is block b's best score from role i before it to j."""
    reached, back = tables[0][START], []
    for block in tables[1:]:
        ways = reached[:, None] + block[:START]
        back.append(ways.argmax(0))
        reached = ways.max(0)
    ends = [int(reached.argmax())]
    for pointers in reversed(back):
        ends.append(int(pointers[ends[-1]]))
    ends.reverse()
    return list(zip([START, *ends], ends))


def parse(lines: DataFrame, goes_on: float = 0.0) -> DataFrame:
    """``lines(conv_id, turn, role, text)`` with the recovered ``role``, whether
    the line ``opens`` a turn, and its canonical form; a line without a marker
    goes on with the turn of the same speaker before it.  ``goes_on`` is the
    share of unmarked lines that do so whatever speakers are used to: 0 where
    each row is a turn, near 1 for the lines of written transcripts."""
    blocks = blocks_of(lines)
    usual, looks = learn(blocks)
    steps = np.stack([np.log((1 - goes_on) * np.exp(usual) + goes_on * np.eye(START + 1, START)), usual])
    steps[0][START] = usual[START]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def summed_up(lines: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([best_paths(x, looks, steps, r)[0] for r in range(START + 1)]) for x in lines], dtype=object)

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
    def joined(tables: pd.Series) -> pd.Series:
        return pd.Series([through_blocks(np.stack(t).reshape(-1, START + 1, START)) for t in tables], dtype=object)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def decoded(lines: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for rows, (before, last) in zip(lines, ends):
            _, back = best_paths(rows, looks, steps, before)
            path = [last]
            for pointers in back[:0:-1]:
                path.append(int(pointers[path[-1]]))
            out.append(path[::-1])
        return pd.Series(out, dtype=object)

    tables = blocks.select("conv_id", F.struct("block", summed_up("lines").alias("table")).alias("t"))
    ends = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.explode(F.arrays_zip(F.col("t.block").alias("block"), joined(F.col("t.table")).alias("ends"))).alias("e"))
    known = ends.select(F.col("conv_id").alias("_conv"), F.col("e.block").alias("_block"), F.col("e.ends").alias("ends"))
    whole = blocks.join(known, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")))
    spoken = whole.withColumn("roles", decoded("lines", "ends"))
    earlier = F.concat(F.array(F.col("ends")[0]), F.col("roles"))
    row = spoken.select("conv_id", F.explode(F.arrays_zip("lines", "roles", earlier.alias("earlier"))).alias("r")).filter("r.lines is not null")
    names = F.array(*map(F.lit, ROLES))
    opens = (F.col("r.lines.marker") >= 0) | (F.col("r.roles") != F.col("r.earlier"))
    # A text cannot open a turn by itself: the header's first two characters are kept apart in it.
    plain = F.replace(F.col("r.lines.text"), F.lit("<|"), F.lit("< |"))
    return row.select(
        "conv_id", F.col("r.lines.turn").alias("turn"), names[F.col("r.roles")].alias("role"), opens.alias("opens"),
        F.concat(F.when(opens, F.concat(F.lit("<|"), names[F.col("r.roles")], F.lit("|>\n"))).otherwise(""), plain, F.lit("\n")).alias("rendered"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation with its speaker, in canonical form."""
    return parse(table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text"))
