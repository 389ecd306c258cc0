"""Packs tokenized examples into training sequences: vector bin packing.

A sequence is a bin with three limits: tokens, segments (pieces of examples)
and loss-bearing tokens.  Of the waiting examples that fit whole, it takes the
one whose demand has the largest dot product with the room that is left, so an
example that uses much of what is plentiful goes first.  When none fits, or the
last segment is at stake, an example is cut to fill the room.  Each task packs the
examples of its own partition from a pool of bounded size, so nothing is
shuffled.  The last tokens of a partition go to sequences whose lengths are
powers of two, which need no padding.

Defined cases: a null or empty text is the closing id alone; repeated rows are
packed each on their own; an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.common import table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULT = "example_id {}, start long, length long, ids_crc32 long, example_tokens long, sequence_id long, offset long, ids array<int>"


@lru_cache(2)
def byte_tokenizer(path: str) -> Callable[[str], list[int]]:
    """An encoder for the vocabulary of a byte-level BPE ``tokenizer.json``.
    Added tokens are recognised in the text, as that file's own library does."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # The format writes a byte as its Latin-1 character if that is printable, else as the next character from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in spec["model"]["vocab"].items() if piece not in added}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    return lambda text: encoding.encode(text, allowed_special="all")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how many examples wait for one at most."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    pool: int = 512


class Pool:
    """Examples that wait for a sequence, each with the position of its next token."""

    def __init__(self, limits: Limits):
        self.limits, self.examples = limits, []
        self.at, self.size, self.loss_from = (np.zeros(limits.pool + 1, np.int64) for _ in range(3))

    def add(self, example_id, ids: np.ndarray, loss_from: int) -> None:
        n = len(self.examples)
        self.examples.append((example_id, ids))
        self.at[n], self.size[n], self.loss_from[n] = 0, len(ids), loss_from

    def waiting(self) -> int:
        n = len(self.examples)
        return int((self.size[:n] - self.at[:n]).sum())

    def sequence(self, capacity: int) -> Iterator[tuple]:
        """Fills one sequence: (example id, its ids, start, length, offset) of each piece."""
        room = np.array([capacity, self.limits.segments, self.limits.loss_tokens])
        full = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        while self.examples and room[0] and room[1]:
            n = len(self.examples)
            tokens = self.size[:n] - self.at[:n]
            loss = self.size[:n] - np.maximum(self.at[:n], self.loss_from[:n])
            fits = (tokens <= room[0]) & (loss <= room[2])
            if fits.any() and (room[1] > 1 or not (~fits).any()):
                gain = tokens * (room[0] / full[0] ** 2) + loss * (room[2] / full[2] ** 2)
                best = int(np.where(fits, gain, -1.0).argmax())
                length = int(tokens[best])
            else:
                free = np.maximum(self.loss_from[:n] - self.at[:n], 0)
                most = np.minimum(np.minimum(tokens, room[0]), free + room[2])
                best = int(most.argmax())
                length = int(most[best])
                if not length:
                    return
            start = int(self.at[best])
            lost = max(0, start + length - max(start, int(self.loss_from[best])))
            yield (*self.examples[best], start, length, capacity - int(room[0]))
            room -= (length, 1, lost)
            self.at[best] += length
            if self.at[best] == self.size[best]:
                self.examples[best] = self.examples[-1]
                for column in (self.at, self.size, self.loss_from):
                    column[best] = column[n - 1]
                self.examples.pop()


def sequences(examples: Iterable[tuple], limits: Limits) -> Iterator[list[tuple]]:
    """Packs a stream of (id, token ids, position of the first loss-bearing token)."""
    pool = Pool(limits)
    for example_id, ids, loss_from in examples:
        if len(ids):
            pool.add(example_id, ids, min(loss_from, len(ids)))
        while len(pool.examples) > limits.pool - 1:
            yield list(pool.sequence(limits.tokens))
    while left := pool.waiting():
        yield list(pool.sequence(min(limits.tokens, 1 << (left.bit_length() - 1))))


def pack(examples: DataFrame, encode: Callable[[], Callable[[str], list[int]]], limits: Limits = Limits(),
         id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None, end_id: int = 0) -> DataFrame:
    """One row for each piece of each example: where it stands in its example and
    in which sequence, with its ids and their CRC-32.

    ``encode`` makes the encoder on the worker.  ``end_id`` closes every
    example.  ``prompt_col`` is a text before ``text_col`` whose tokens bear no loss.
    """
    rows = examples.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           (F.col(prompt_col) if prompt_col else F.lit(None).cast("string")).alias("prompt"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens_of = encode()

        def tokenized() -> Iterator[tuple]:
            for batch in batches:
                for example_id, text, prompt in zip(batch["id"].array, batch["text"], batch["prompt"]):
                    before = tokens_of(prompt) if prompt else []
                    yield example_id, np.array([*before, *(tokens_of(text) if text else []), end_id], "<u4"), len(before)

        first, out = (TaskContext.get().partitionId() << 33), []
        for n, pieces in enumerate(sequences(tokenized(), limits)):
            for example_id, ids, start, length, offset in pieces:
                part = ids[start:start + length]
                out.append((example_id, start, length, zlib.crc32(part.tobytes()), len(ids), first + n, offset, part.astype("i4")))
            if len(out) >= 4096:
                yield frame(out)
                out = []
        yield frame(out)

    names = [part.split()[0] for part in RESULT.split(", ")]
    id_type = rows.schema["id"].dataType

    def frame(out: list[tuple]) -> pd.DataFrame:
        made = pd.DataFrame(out, columns=names)
        made["example_id"] = made["example_id"].astype(object).where(made["example_id"].notna(), None)
        return made

    return rows.mapInPandas(run, RESULT.format(id_type.simpleString()))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """``docs`` in sequences of at most 1024 tokens, with their ids.  The tokenizer
    file defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack(docs, lambda: byte_tokenizer(path))
    return packed.withColumnsRenamed({"example_id": "doc_id", "example_tokens": "doc_tokens"})


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences."""
    return pack_documents(spark, table(spark, data_dir, "documents"), data_dir).drop("ids")
