"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is the set of its passages (paragraphs, cut at sentence ends).  Each
passage becomes a 64-bit digest whose low bits check the high ones, and is
XORed into one cell in each of three rows of a table.  XORing the tables of two
versions cancels the passages they share.  A cell whose content passes its own
check holds a single digest: taking that out of its other cells may free the
next, and so on until the table is empty and all differing digests are known.
If cells remain, the attempt is repeated with a larger sketch, made of several tables.

Everything is SQL functions on single rows, so a comparison needs no shuffle.

Defined cases: a null or empty text has no passages and an all-zero
fingerprint; two texts without passages are alike (1.0); a passage that
repeats within a text counts once; equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.llm.common import table

CHECK_BITS = 24
#: Cells in each of the three rows of a table.
WIDTH = 16
#: Digests that a table of a larger sketch holds on average if the texts share nothing.
LOAD = 16
RETRIES = 20


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def check(value: Column) -> Column:
    """What the low bits of a digest with ``value``'s high bits must be."""
    return F.xxhash64(value.bitwiseAND(F.lit(-1 << CHECK_BITS))).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def digests(text: Column) -> Column:
    """The distinct digests of the passages of ``text``."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n|[.!?] "), lambda p: p != "")
    keys = F.transform(passages, lambda p: F.xxhash64(p))
    return F.array_distinct(F.transform(keys, lambda k: k.bitwiseAND(F.lit(-1 << CHECK_BITS)).bitwiseOR(check(k))))


def toggle(cells: Column, found: Column, salt: Column | int) -> Column:
    """``cells`` after XORing each digest of ``found`` into its three cells, chosen by a salted hash."""

    bit = lambda h, row: F.call_function("shiftleft", F.lit(1).cast("long"), (
        F.pmod(F.shiftrightunsigned(h, 21 * row), F.lit(WIDTH)) + row * WIDTH).cast("int"))
    # A digest with the set of its cells as bits.
    placed = F.transform(found, lambda d: F.struct(d.alias("digest"), let(
        F.xxhash64(d, F.lit(salt)), lambda h: bit(h, 0).bitwiseOR(bit(h, 1)).bitwiseOR(bit(h, 2))).alias("in")))
    return F.aggregate(placed, cells, lambda t, p: F.transform(t, lambda cell, i: cell.bitwiseXOR(
        p["digest"] * F.call_function("shiftrightunsigned", p["in"], i).bitwiseAND(F.lit(1)))))


def sketch(found: Column, salt: Column | int = 0) -> Column:
    return toggle(F.array_repeat(F.lit(0).cast("long"), 3 * WIDTH), found, salt)


def subtract(ours: Column, theirs: Column) -> Column:
    return F.zip_with(ours, theirs, lambda a, b: a.bitwiseXOR(b))


def peel(cells: Column, salt: Column | int = 0) -> Column:
    """The digests in ``cells``, or null if some cannot be told apart."""
    nothing = F.array().cast("array<bigint>")

    def round_(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c: (c != 0) & (c.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)) == check(c))))
        return F.when(state["done"], state).otherwise(let(single, lambda s: F.struct(
            toggle(state["cells"], s, salt).alias("cells"), F.concat(state["found"], s).alias("found"), (F.size(s) == 0).alias("done"))))

    start = F.struct(cells.alias("cells"), nothing.alias("found"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(3 * WIDTH + 1)), start, round_,
                       lambda end: F.when(~F.exists(end["cells"], lambda c: c != 0), end["found"]))


def peel_larger(ours: Column, theirs: Column) -> Column:
    """As ``peel`` of the subtracted sketches, with digests dealt by hash to a
    square of tables that can hold all of them.  A table that still cannot be
    peeled is built again with other cells for its digests."""
    side = F.ceil(F.sqrt((F.size(ours) + F.size(theirs)) / LOAD)).cast("int")
    seats = F.sequence(F.lit(0), side - 1)
    among = lambda found, seat, salt: F.filter(found, lambda d: F.pmod(F.xxhash64(d, F.lit(salt)), side) == seat)
    attempt = lambda a, b, salt: peel(subtract(sketch(a, salt), sketch(b, salt)), salt)
    retried = lambda pair: F.aggregate(F.sequence(F.lit(1), F.lit(RETRIES)), F.lit(None).cast("array<bigint>"), lambda known, salt: F.when(
        known.isNotNull(), known).otherwise(attempt(pair["a"], pair["b"], salt)))
    both = lambda a, b, seat, salt: F.struct(among(a, seat, salt).alias("a"), among(b, seat, salt).alias("b"))
    row = lambda pair: F.flatten(F.transform(seats, lambda seat: let(both(pair["a"], pair["b"], seat, -2), retried)))
    # flatten() of an array that holds a null is null, so one table that never peels shows in the result.
    return F.flatten(F.transform(seats, lambda seat: let(both(ours, theirs, seat, -1), row)))


def differing(ours: Column, our_cells: Column, theirs: Column, their_cells: Column) -> Column:
    """The digests that only one of two texts has, from their fingerprints or,
    where those are too small for the difference, from larger sketches."""
    return F.coalesce(peel(subtract(our_cells, their_cells)), peel_larger(ours, theirs))


def likeness(ours: Column, theirs: Column, difference: Column) -> Column:
    """Share of passages, counted on both sides, that both texts have."""
    both = F.size(ours) + F.size(theirs)
    return F.when(both == 0, 1.0).otherwise(1.0 - F.coalesce(F.size(difference), both) / both)


def as_text(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))), "")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``next_text``, the text of the next smaller id; the smallest
    id is followed by the largest.  A row without an id has an empty next text.

    Ids are cut into ranges of equal size.  The largest id of a range also
    visits the range above, whose smallest id it follows, so one shuffle does."""
    spark, key = docs.sparkSession, F.col(id_col)
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends, top = docs.agg(F.percentile_approx(id_col, [i / parts for i in range(1, parts)], 100 * parts), F.max(id_col)).first()
    ends = sorted({e for e in ends or [] if e < top})
    steps = [1 << k for k in reversed(range(len(ends).bit_length()))]
    known = F.array(*map(F.lit, ends)).cast("array<bigint>")
    # Binary search for the number of range ends below the id.
    part = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) < key, at + step).otherwise(at)) if steps else F.lit(0)
    home = F.struct(part.alias("part"), F.lit(0).alias("guest"))
    above = F.struct((part + 1).alias("part"), F.lit(1).alias("guest"))
    around = F.struct(F.lit(0).alias("part"), F.lit(2).alias("guest"))
    seats = F.filter(F.array(home, F.when(F.array_contains(known, key), above), F.when(key == F.lit(top), around)), lambda s: s.isNotNull())
    order = Window.partitionBy("_seat.part").orderBy("_seat.guest", F.desc(id_col), F.xxhash64(text_col))
    placed = docs.filter(key.isNotNull()).withColumn("_seat", F.explode(seats))
    linked = placed.withColumn("next_text", F.lead(text_col).over(order)).filter("_seat.guest = 0").drop("_seat")
    return linked.unionByName(docs.filter(key.isNull()).withColumn("next_text", F.lit("")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version whose second half
    comes from the next document, and how alike the fingerprints are."""
    docs = with_next(table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    texts = docs.withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"), digests(F.col("next_text")).alias("following"))
    cells = texts.select("*", *[sketch(F.col(c)).alias(f"{c}_cells") for c in ("own", "changed", "following")])
    compared = lambda other: likeness(F.col("own"), F.col(other), differing(F.col("own"), F.col("own_cells"), F.col(other), F.col(f"{other}_cells")))
    return cells.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own_cells")).alias("fingerprint"),
                        as_text(F.col("changed_cells")).alias("edited_fingerprint"),
                        compared("changed").alias("near_edited"), compared("following").alias("near_next"))
