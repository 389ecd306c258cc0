"""Licence scan with a positional index of rare words.

Each licence template is a short word sequence with key phrases that a real
notice must hold.  Words are weighed by inverse document frequency over the
whole corpus, and only the rarest words of a template's key phrases enter the
index, with their offsets.  A file looks up those words, rarest first; word positions minus offsets
give candidate starts, and a start that all indexed words of a template agree
on is verified against the key phrases.

Words are runs of ASCII letters and digits or of any non-ASCII characters,
lower-cased in A-Z only.  Defined cases: a null or empty text has no words, no
places and empty label lists; repeated rows give repeated results; a phrase
that occurs several times counts at every place.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook.llm.common import table

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and phrases that must stand in it.
    Without key phrases the whole text is the one phrase."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    base: bool = False


# Short names that mark a licence wherever they stand.
PHRASES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
)
# Opening sentences of the licences' own notices, with the words that tell them apart.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2.0", ("apache license", "version 2.0")),
    Template("gpl-2.0", "gnu general public license version 2", ("general public license", "version 2")),
    Template("gpl-3.0", "gnu general public license version 3", ("general public license", "version 3")),
    *(Template(f"gpl-{n}.0", f"gnu general public license as published by the free software foundation {either}version {n}",
               ("general public license", f"version {n}")) for n in (2, 3) for either in ("either ", "")),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mit-terms", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files", ("permission is hereby granted free of charge", "this software")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("source and binary forms", "with or without modification")),
    Template("mpl", "mozilla public license"),
    # Also with "v." for "version".
    Template("mpl-2.0", "mozilla public license version 2.0", ("mozilla public license", "2.0")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted", ("with or without fee",)),
    Template("cc-by-4.0", "cc by 4.0"),
    Template("cc-by-sa-4.0", "cc by sa 4.0"),
    Template("cc-by-nc-4.0", "cc by nc 4.0"),
    Template("cc0", "cc0 1.0 universal"),
    Template("unlicense", "free and unencumbered software released into the public domain", ("unencumbered software",)),
)


class LicenseIndex:
    """Postings of the ``rare`` highest-IDF words of each template's key phrases:
    word -> [(template number, offset in it)]."""

    def __init__(self, templates: Iterable[Template], idf: dict[bytes, float], rare: int = 3):
        self.templates = tuple(templates)
        self.phrases = [[words_of(p) for p in t.key_phrases or (t.text,)] for t in self.templates]
        self.lengths, self.needed, self.postings, self.weights = [], [], {}, []
        for n, t in enumerate(self.templates):
            words = words_of(t.text)
            starts = [next(i for i in range(len(words)) if words[i:i + len(p)] == p) for p in self.phrases[n]]
            first = {w: s + i for s, p in reversed(list(zip(starts, self.phrases[n]))) for i, w in reversed(list(enumerate(p)))}
            chosen = sorted(first, key=lambda w: (-idf.get(w, 0.0), first[w]))[:rare]
            self.lengths.append(len(words))
            self.needed.append(len(chosen))
            self.weights.append(sum(idf.get(w, 0.0) for w in words))
            for w in chosen:
                self.postings.setdefault(w, []).append((n, first[w]))
        self.order = sorted(self.postings, key=lambda w: (-idf.get(w, 0.0), w))

    def places(self, words: list[bytes]) -> list[tuple[int, int]]:
        """(template, start) of every verified notice in ``words``."""
        present = self.postings.keys() & words
        if not present:
            return []
        at: dict[bytes, list[int]] = {w: [] for w in self.order if w in present}
        for i, w in enumerate(words):
            if w in present:
                at[w].append(i)
        starts: dict[int, set[int]] = {}
        left = dict(enumerate(self.needed))
        for w, positions in at.items():
            for n, offset in self.postings[w]:
                here = {p - offset for p in positions}
                starts[n] = starts[n] & here if n in starts else here
                left[n] -= 1
        return sorted((n, s) for n, found in starts.items() if not left[n] for s in found if s >= 0 and self.verify(n, s, words))

    def verify(self, n: int, start: int, words: list[bytes]) -> bool:
        span = words[start:start + self.lengths[n]]
        return all(any(span[i:i + len(p)] == p for i in range(len(span) - len(p) + 1)) for p in self.phrases[n])


def license_words(templates: Iterable[Template]) -> list[str]:
    return sorted({w.decode() for t in templates for w in words_of(t.text)})


def inverse_frequencies(docs: DataFrame, templates: Iterable[Template], text_col: str = "text") -> dict[bytes, float]:
    """IDF over all of ``docs`` of the words that templates use."""
    known = {w.encode() for w in license_words(templates)}

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w.decode() for w in known.intersection(words_of(t))])

    # The row of nulls counts the documents themselves.
    counts = docs.select(F.explode(F.concat(present(text_col), F.array(F.lit(None).cast("string")))).alias("word"))
    found = {r["word"]: r["n"] for r in counts.groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = found.pop(None, 0)
    return {w: math.log((total + 1) / (found.get(w.decode(), 0) + 1)) + 1 for w in known}


def scan(docs: DataFrame, templates: Iterable[Template] = PHRASES + NOTICES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``places``: one struct for each licence found,
    with its label, whether it is a base phrase, and its first word's position."""
    templates = tuple(templates)
    index = LicenseIndex(templates, inverse_frequencies(docs, templates, text_col))
    heaviest = max([*index.weights, 1e-9])

    @F.pandas_udf("n_words long, places array<struct<label: string, base: boolean, start: long, weight: double>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = words_of(text)
            out.append((len(words), [
                {"label": templates[n].label, "base": templates[n].base, "start": s, "weight": index.weights[n] / heaviest}
                for n, s in index.places(words)]))
        return pd.DataFrame(out, columns=["n_words", "places"])

    return docs.drop("n_words", "places").withColumn("_found", find(text_col)).select("*", "_found.*").drop("_found")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence labels.  ``score`` is the weight of its rarest
    notice (0 without any), as a share of the heaviest template's."""
    found = scan(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda p: p["base"])
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["weight"])), F.lit(0.0)).alias("score"), "places")
