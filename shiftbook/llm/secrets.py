"""Secret scan with a random forest that removes false positives.

Candidates are the whole values that are assigned to a credential's name, of any
length and characters, and every other long run of key-like characters with a
digit in it.  What tells
a credential from a checksum, a number or a long name is its length, how its
characters follow each other, how much of it common words and the words of
placeholders cover, whether it is part of a path, and the words before it.  A random
forest learns that from labelled findings and decides alone, so it also rejects
sample keys and placeholders that stand where a credential would.  Where a team has
no labelled findings yet, made-up lines of code and settings start it off.

Defined cases: a null or empty text has no candidates; repeated rows have the
same findings; with labels of one kind only, that kind is the answer to all;
other columns of the documents are kept as they are, whatever their names.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook.llm.common import saved, table

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}={0,2}")
WORD = re.compile(r"[^\W\d_]+")
# Names that credentials are assigned to.
CREDENTIAL_NAMES = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "auth", "bearer", "credential", "credentials",
                    "authorization", "passphrase")
ASSIGNMENT = re.compile(r"(?:=+>?|:=?)[ \t]*(?:(?:[Bb]earer|[Bb]asic)[ \t]+)?")
NAME_BEFORE = re.compile(r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:(" + "|".join(CREDENTIAL_NAMES) + r"))[_\-]?[0-9]*[\\\"'`\]]*[ \t]*$")
QUOTED = re.compile(r"(\\*[\"'`])(?!\s)((?:\\.|[^\\\n])+?)\1")
# A quote inside a word belongs to the value; a tag or the next parameter does not.
BARE = re.compile(r"(?:[^\s\"'`<,;&]|[\"'`](?=\w)|<(?![/!A-Za-z])|[,;&](?![\w.\-]{1,60}[=:]))+")
# A call, an index or a braced term is no value; what stands in it is looked at by itself.
EXPRESSION = re.compile(r"\$?\{|[A-Za-z_][\w.]{0,80}[(\[]")
REFERENCE = re.compile(r"\$\w+$|[A-Za-z]+(?:[._][A-Za-z]+)+$")
NOT_VALUES = {"none", "null", "nil", "true", "false", "undefined", "str", "string", "bytes", "int", "len", "lambda", "any", "optional", "required"}
# What placeholders and sample keys are made of.
PLACEHOLDER_WORDS = ("your", "example", "sample", "dummy", "test", "placeholder", "changeme", "change", "replace", "insert", "enter", "here",
                     "token", "secret", "password", "apikey", "value", "fake", "todo", "redacted", "demo", "default", "hidden", "removed")
# Names before random-looking values that are no credentials.
HARMLESS_NAMES = ("id", "commit", "sha", "sha256", "checksum", "order", "build", "version", "file", "etag", "hash", "digest", "uuid", "path")
# These names alone also stand before other things, so only key-like values count.
WEAK_NAMES = {"key", "token", "auth", "bearer"}
KEY_LIKE = re.compile(r"(?=\D*\d)(?:(?=.*[A-Za-z])\S{8,}|\S{16,})|[A-Za-z]{16,}")
MASK = "[SECRET]"
FINDING = ("text_key string, start int, length int, before string, before_words array<string>, assigned boolean, quoted boolean, "
           "in_path boolean, value string")


def assigned_values(text: str) -> Iterator[tuple[int, int, str, bool]]:
    """Start and end of each value assigned to a credential's name, that name,
    and whether the value seems to be a literal one."""
    done = 0
    for sign in ASSIGNMENT.finditer(text):
        name = NAME_BEFORE.search(text[max(0, sign.start() - 60):sign.start()]) if sign.start() >= done else None
        if not name:
            continue
        quoted = QUOTED.match(text, sign.end())
        found = quoted or not EXPRESSION.match(text, sign.end()) and BARE.match(text, sign.end())
        if not found:
            continue
        start, end = found.span(2 if quoted else 0)
        if not quoted:
            value = text[start:end].rstrip(",;")
            end = start + len(value if re.search(r"[(\[{]", value) else value.rstrip(",;)]}"))
        if end > start:
            before = text[max(0, sign.start() - 60):sign.start()][:name.start()]
            weak = name[1].lower() in WEAK_NAMES and not re.search(r"[\w\-]$", before)
            is_literal = literal(text[start:end], bool(quoted), weak, text[end:end + 20])
            # A quoted text can hold further assignments.
            done = done if quoted and not is_literal else end
            yield start, end, name[1].lower(), is_literal


def literal(value: str, quoted: bool, weak: bool, after: str) -> bool:
    if weak and not KEY_LIKE.fullmatch(value) or re.match(r"\w+://", value):
        return False
    if quoted:
        return True
    in_sentence = value.isalpha() and re.match(r"[ \t]+\w", after)
    return not (in_sentence or REFERENCE.match(value) or value.lower() in NOT_VALUES)


def candidates(text: str | None) -> Iterator[tuple]:
    """Start, length and surroundings of each candidate in ``text``."""
    text, whole = text or "", []
    for start, end, name, is_literal in assigned_values(text):
        # Long runs in an expression or a sentence are candidates of their own.
        if is_literal or not CANDIDATE.search(text, start, end):
            whole.append((start, end))
            yield surroundings(text, start, end, name, is_literal)
    at = 0
    for found in CANDIDATE.finditer(text):
        while at < len(whole) and whole[at][1] <= found.start():
            at += 1
        if at == len(whole) or found.end() <= whole[at][0]:
            yield surroundings(text, *found.span())


def surroundings(text: str, start: int, end: int, name: str | None = None, assigned: bool = False) -> tuple:
    before, value = text[max(0, start - 60):start], text[start:end]
    words = [w.lower() for w in WORD.findall(before)]
    words += [name] if name and name not in words[-1:] else []
    return (start, end - start, before, words[-3:],
            assigned if name else before.rstrip("\"'` ").endswith(("=", ":")),
            before.endswith(('"', "'", "`")), before.endswith(("/", ".", "\\", "?", "&")) or "/" in value, value)


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The candidates of each distinct text, keyed by the text's SHA-256."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in FINDING.split(", ")]
        for batch in batches:
            rows = [(key, *c) for key, text in zip(batch["text_key"], batch["text"]) for c in candidates(text)]
            yield pd.DataFrame(rows, columns=names)

    keyed = docs.select(F.sha2(text_col, 256).alias("text_key"), F.col(text_col).alias("text"))
    return saved(keyed.mapInPandas(run, FINDING).dropDuplicates(["text_key", "start"]))


def common_words(findings: DataFrame, size: int = 2000) -> list[str]:
    """The ``size`` words that stand before candidates most often."""
    words = findings.select(F.explode("before_words").alias("word")).filter("length(word) > 3")
    counts = words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r["word"] for r in counts.collect()]


def features(value: str, before: list[str], assigned: bool, quoted: bool, in_path: bool, dictionary: set[str]) -> list[float]:
    n = len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    steps = Counter(zip(value, value[1:]))
    counts = Counter(value)
    letters = WORD.findall(value.lower())
    covered, sample = (sum(len(part) for word in letters for part in longest_words(word, known)) for known in (dictionary, set(PLACEHOLDER_WORDS)))
    in_row = sum(ord(b) - ord(a) in (0, 1) for a, b in zip(value, value[1:]))
    return [
        float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / n, len(steps) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()), kinds.count("d") / n, kinds.count("u") / n,
        covered / n, sample / n, in_row / n, float(in_path), float(assigned), float(quoted), float(any(w in CREDENTIAL_NAMES for w in before)),
    ]


def longest_words(word: str, dictionary: set[str]) -> Iterator[str]:
    """Dictionary words found in ``word`` from left to right, the longest first."""
    at = 0
    while at < len(word):
        for end in range(min(len(word), at + 16), at + 3, -1):
            if word[at:end] in dictionary:
                yield word[at:end]
                at = end - 1
                break
        at += 1


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with ``features``, the numbers that the forest sees."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def numbers(value: pd.Series, before: pd.Series, assigned: pd.Series, quoted: pd.Series, in_path: pd.Series) -> pd.Series:
        known = set(dictionary)
        return pd.Series([features(v, list(b), a, q, p, known) for v, b, a, q, p in zip(value, before, assigned, quoted, in_path)], dtype=object)

    return findings.withColumn("features", numbers("value", "before_words", "assigned", "quoted", "in_path"))


def example_texts(words: list[str], rows: int = 4000, seed: int = 3) -> Iterator[tuple[str, str, int]]:
    """Made-up lines of code and settings: the text, the value in it, and whether that is a secret.

    Secrets are random keys and people's passwords; everything else is what scanners take
    for them: placeholders, sample keys, counters, references, and random ids under harmless names."""
    rng = random.Random(seed)
    text = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    word = lambda: rng.choice(words) if words and rng.random() < 0.5 else text("abcdefghilmnoprstu", 4, 9)
    alphanumeric = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    run = "0123456789abcdefghijklmnopqrstuvwxyz"
    keys = [lambda: text("0123456789abcdef", 24, 64), lambda: text(alphanumeric + "_-", 16, 80),
            lambda: ".".join(text(alphanumeric, 20, 60) for _ in range(3))]
    passwords = [lambda: word() + text("0123456789!$#", 1, 5), lambda: word() + word(), lambda: text(alphanumeric + "!$%@#,' ", 6, 14).strip(" ',"),
                 lambda: text("abcdefghijklmnopqrstuvwxyz", 3, 18)]
    placeholders = [
        lambda: rng.choice("-_ ").join(rng.choices(PLACEHOLDER_WORDS, k=rng.randint(1, 4))),
        lambda: "".join(rng.choices(PLACEHOLDER_WORDS, k=rng.randint(1, 3))) + text("0123456789", 0, 4),
        lambda: text(alphanumeric, 4, 14).upper() + rng.choice(PLACEHOLDER_WORDS).upper(),
        lambda: rng.choice("xX0*.1a-") * rng.randint(3, 40), lambda: (run[rng.randint(0, 9):] * 2)[:rng.randint(8, 40)],
        lambda: f"<{rng.choice(PLACEHOLDER_WORDS)}-{word()}>"]
    other = [*keys, lambda: text("0123456789", 16, 20), lambda: "/".join(text(alphanumeric, 5, 12) for _ in range(4))]
    shapes = ['{} = "{}"', "{}={}", '"{}": "{}",', "{}: '{}'", "export {}={}", "?page=1&{}={}&x=2", '{{\\"{}\\": \\"{}\\"}}']
    for _ in range(rows):
        secret, named = rng.random() < 0.5, rng.random() < 0.7
        name = rng.choice(CREDENTIAL_NAMES)
        if secret:
            value = rng.choice(keys if name in WEAK_NAMES else keys + passwords)()
        elif named:
            value = rng.choice(placeholders)()
        else:
            name, value = rng.choice(HARMLESS_NAMES), rng.choice(other)()
        name = rng.choice([name, name.upper(), f"{word()}_{name}", f"{word()}{name.title()}"])
        yield f"{word()} {rng.choice(shapes).format(name, value)} {word()}", value, int(secret)
    for name in CREDENTIAL_NAMES:
        for line in ("{0} = get_{0}(user)", "{0} = self.{0}", "{0}: str", "sorted(rows, {0}=len)", '{{"{0}": "colour"}}', "The {0}: always there", "{0} = ${0}"):
            yield line.format(name), "", 0


def example_findings(spark: SparkSession, dictionary: list[str]) -> DataFrame:
    """Labelled findings to start with, for teams that have none of their own yet."""
    rows = []
    for i, (text, value, label) in enumerate(example_texts(dictionary)):
        inside = range(text.find(value), text.find(value) + len(value))
        rows += [(str(i), *found, label if found[0] in inside else 0) for found in candidates(text)]
    return with_features(spark.createDataFrame(rows, f"{FINDING}, label int"), dictionary)


def judge(findings: DataFrame, labelled: DataFrame, max_rows: int = 20_000, trees: int = 30, depth: int = 10) -> DataFrame:
    """``findings(features)`` with the ``probability`` of a secret, and ``is_secret`` where that is over one half.

    The forest alone decides.  It is trained on ``labelled(features, label)``, at most ``max_rows``
    of them and half of each kind at most."""
    sample = [labelled.filter(F.col("label") == k).orderBy(F.xxhash64("text_key", "start")).limit(max_rows // 2) for k in (0, 1)]
    sample = saved(sample[0].unionByName(sample[1]).select(array_to_vector("features").alias("vector"), F.col("label").cast("double").alias("label")))
    known = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(known) < 2:
        sure = F.lit(known[0] if known else 0.0)
        return findings.withColumn("probability", sure).withColumn("is_secret", sure > 0.5)
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=depth, seed=7,
                                    rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction").fit(sample)
    judged = forest.transform(findings.withColumn("vector", array_to_vector("features")))
    judged = judged.withColumn("probability", vector_to_array("_probability")[1])
    return judged.withColumn("is_secret", F.col("probability") > 0.5).drop("vector", "_raw", "_probability", "_prediction")


def scan(docs: DataFrame, text_col: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """Judged findings of each distinct text of ``docs``.  ``labelled`` are findings
    (:func:`find`) with a ``label``; without them the forest learns from made-up examples."""
    found = find(docs, text_col)
    dictionary = common_words(found)
    known = example_findings(docs.sparkSession, dictionary) if labelled is None else with_features(labelled, dictionary)
    return judge(with_features(found, dictionary), known)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in every document: where it stands, and whether it is a secret."""
    docs = table(spark, data_dir, "documents")
    found = scan(docs).select("text_key", "start", "length", "probability", "is_secret")
    return docs.select("doc_id", F.sha2("text", 256).alias("text_key")).join(found, "text_key").drop("text_key")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with each secret replaced by a mask, and ``n_chars`` to match."""

    @F.pandas_udf(T.StringType())
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([mask(t, s) for t, s in zip(texts, spans)], dtype=object)

    spans = scan(docs).filter("is_secret").groupBy("text_key").agg(F.sort_array(F.collect_list(F.array("start", "length"))).alias("spans"))
    # The row travels as one column, so none of its names can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.sha2("text", 256).alias("text_key")).join(spans, "text_key", "left")
    clean = rows.select("row", F.when(F.col("spans").isNotNull(), masked("row.text", "spans")).alias("clean"))
    changed = {"text": F.coalesce("clean", "row.text"), "n_chars": F.coalesce(F.length("clean"), "row.n_chars") if "n_chars" in docs.columns else None}
    return clean.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mask(text: str | None, spans) -> str | None:
    if spans is None:
        return text
    out, at = [], 0
    for start, length in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, start + length)
    return "".join([*out, text[at:]])
