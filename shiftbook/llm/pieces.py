"""SentencePiece encoding and decoding with a streaming Viterbi search.

The text runs through a lattice of vocabulary pieces.  Every position keeps one
backpointer: the last piece of the best segmentation that ends there.  For a
byte-pair model the best segmentation is the one that merging yields, and it is
known by its joints: merging leaves a sequence of pieces as it is exactly when
it leaves each two neighbours apart.  So a piece may end the path at a position
when merging it with the piece before it leaves both alone, and each position
has one such piece.

The search holds only the last positions that a piece can still span.  Once the
backpointer paths of all of them run through one boundary, the ids before it
are final and leave the window, so a text of any length needs little memory.

Ids equal those of the sentencepiece library for models with identity
normalisation.  Defined cases: a null or empty text has no ids; a character
outside the vocabulary becomes its UTF-8 byte pieces; the character U+2581,
which the format uses for a space, decodes as a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook.llm.common import table

SPACE = "▁"
NEVER = float("inf")
#: A worker remembers the ids of words of so many letters in all, and takes texts in groups of so many letters.
MEMO_LETTERS = 8_000_000
GROUP_LETTERS = 4_000_000
RESULT = "ids array<int>, n_ids int, round_trip boolean"


class PieceCodec:
    """The vocabulary of a byte-pair SentencePiece model with byte pieces."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        everything = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in everything]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in everything if model.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.spelled = [byte_of.get(i) or self.pieces[i].replace(SPACE, " ").encode() for i in everything]
        self.ids = {self.pieces[i]: i for i in everything
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.costs = {p: -model.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.longest = max(map(len, self.ids), default=1)
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        # No piece goes on past a word's end, so every path has a boundary before the next space.
        self.words = re.compile("(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.apart = lru_cache(1 << 18)(self._apart)
        self.known: dict[str, tuple[int, ...]] = {}
        self.letters = 0

    def merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours in the order of the model's scores, leftmost first."""
        parts = list(text)
        costs = [self.costs.get(a + b, NEVER) for a, b in pairwise(parts)]
        while costs and (best := min(costs)) < NEVER:
            i = costs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = self.costs.get(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = self.costs.get(parts[i] + parts[i + 1], NEVER)
        return parts

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces as they are (``left`` is empty at the beginning)."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def search(self, words: Iterable[str]) -> Iterator[tuple[int, ...]]:
        """Ids of each word.  Words in sorted order are the quickest: the search goes on
        from the positions shared with the word before, if those are still open.

        Ids are final once the paths of all positions that a piece can still begin at
        run through one boundary; ``start`` is the last such boundary, and ``last[i]`` the
        last piece of the best path over the characters up to ``start + i``."""
        apart, known, longest = self.apart, self.ids, self.longest
        before, start, final, last = "", 0, [], [""]
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
            if shared < start:
                shared, start, final, last = 0, 0, [], [""]
            del last[shared - start + 1:]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - 1, max(start, end - longest) - 1, -1):  # One piece always fits.
                    piece = word[begin:end]
                    if (piece in known or begin == end - 1) and apart(last[begin - start], piece):
                        break
                last.append(piece)
                if len(last) > 2 * longest and (done := self.meeting(last)):
                    final += self.path(last[:done + 1])
                    last, start = last[done:], start + done
            before = word
            yield (*final, *self.path(last))

    def meeting(self, last: list[str]) -> int:
        """The boundary through which the paths of all open positions run."""
        live = set(range(len(last) - self.longest, len(last)))
        while len(live) > 1:
            at = max(live)
            live.remove(at)
            live.add(at - len(last[at]))
        return live.pop()

    def path(self, last: list[str]) -> list[int]:
        end, found = len(last) - 1, []
        while end > 0:
            piece = last[end]
            end -= len(piece)
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[b] for b in reversed(piece.encode("utf-8", "surrogatepass"))]
        found.reverse()
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Ids of each text.  Texts are taken in groups, whose new words are searched together."""
        group, size = [], 0
        for text in texts:
            group.append(self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            size += len(text or "")
            if size > GROUP_LETTERS:
                yield from self.encode_words(group)
                group, size = [], 0
        yield from self.encode_words(group)

    def encode_words(self, group: list[list[str]]) -> Iterator[list[int]]:
        words = set().union(*group)
        new = sorted(words - self.known.keys())
        self.letters += sum(map(len, new))
        if self.letters > MEMO_LETTERS:
            self.known = {w: self.known[w] for w in words.difference(new)}
            self.letters = sum(map(len, words))
        self.known.update(zip(new, self.search(new)))
        for text in group:
            yield list(chain.from_iterable(map(self.known.__getitem__, text)))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(2)
def codec(model_file: str) -> PieceCodec:
    """One codec for each model and Python worker."""
    return PieceCodec(model_file)


def encode(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the ids of each whole text, their number, and whether they
    decode to the text again.  ``model_file`` must be readable on every executor."""

    @F.pandas_udf(RESULT)
    def ids_of(texts: pd.Series) -> pd.DataFrame:
        pieces = codec(model_file)
        ids = list(pieces.encode(texts))
        back = [pieces.decode(i) == (t or "").replace(SPACE, " ") for i, t in zip(ids, texts)]
        return pd.DataFrame({"ids": ids, "n_ids": list(map(len, ids)), "round_trip": back})

    return docs.drop("ids", "n_ids", "round_trip").withColumn("_pieces", ids_of(text_col)).select("*", "_pieces.*").drop("_pieces")


def decode(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``text``, what the ids stand for (null ids: empty)."""

    @F.pandas_udf(T.StringType())
    def text_of(ids: pd.Series) -> pd.Series:
        pieces = codec(model_file)
        return ids.map(lambda i: pieces.decode(i) if i is not None else "")

    return encoded.withColumn("text", text_of(ids_col))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document.  The model defaults to ``piece_bpe_32k.model``
    in the folder that the environment variable TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(table(spark, data_dir, "documents").select("doc_id", "text"), model_file).drop("text")
