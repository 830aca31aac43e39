"""Find credentials in texts, with a random forest against false positives.

Patterns propose candidates generously: provider formats, private keys, user and
password in URLs, values assigned to names like ``password``, and long strings
that mix letters and digits. A random
forest, trained on labelled findings, then judges each by its length, character
transitions, the share covered by dictionary words, the path of the text and
the words next to it.

Null and empty texts have no findings. Repeated rows repeat their findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.secret_examples import Finding, labelled_findings
from ratinglab.llm.text_arrays import slices

LEAST_PROBABILITY = 0.5
CONTEXT = 48
MASK = "[secret]"

#: A private key up to its END line; if that is missing, as far as headers and encoded lines go.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[nr])*(?:[A-Za-z][A-Za-z-]*: [^\n]*|[A-Za-z0-9+/=]{16,}))*(?:\s+[A-Za-z0-9+/=]+\s*\Z)?)"
)
IN_URL = r"(?<=://)[^\s/:@\"'<>]*:[^\s/\"'<>]+(?=@[^\s@])"

PROVIDER_FORMATS = [
    r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36}",
    r"(?<![A-Za-z0-9])AIza[A-Za-z0-9_-]{35}",
    r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{20,}",
    PRIVATE_KEY,
    IN_URL,
]
#: The other patterns leave URLs with a password to IN_URL.
ASSIGNED = (
    r"(?i:password|passwd|secret|token|api_?key|access_?key|pwd)[\"']?\s*[:=]\s*[\"']?"
    r"(?![A-Za-z][A-Za-z0-9+.-]*://[^\s/:@]*:[^\s/]+@|-----BEGIN )([^\s\"',;]{8,})"
)
MIXED = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])(?!//[^\s/:@]*:[^\s/]+@)"
    r"[A-Za-z0-9+/_-]{20,}={0,2}"
)
CANDIDATE = re.compile("|".join([*PROVIDER_FORMATS, ASSIGNED, MIXED]))

DICTIONARY = re.compile(
    "password|example|changeme|secret|token|your|here|test|user|name|mail|file|index|version|license|value|"
    "the|and|ing|tion|ver|der|con|pre|men|ment|sta|qui|gra|hel|nor|wa|lo|an|en|in|or|re|un|ti|be|ka|fer|x{4,}"
)
SECRET_WORDS = re.compile(r"(?i)pass(?:word|wd)|secret|token|key|auth|credential")
HASH_WORDS = re.compile(r"(?i)commit|sha\d*|md5|digest|checksum|revision|parent|uuid|\bid\b|card|order|example")
TEST_PATH = re.compile(r"(?i)test|doc|example|fixture|sample")


def features(found: str, before: str, after: str, path: str) -> list[float]:
    """What the forest sees of a finding."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in found]
    pairs = Counter(zip(kinds, kinds[1:], strict=False))
    n = max(1, len(found))
    changes = sum(times for (a, b), times in pairs.items() if a != b)
    entropy = -sum(k / n * math.log2(k / n) for k in Counter(found).values())
    return [
        float(len(found)),
        changes / n,
        (pairs["l", "d"] + pairs["d", "l"]) / n,
        (pairs["u", "d"] + pairs["d", "u"]) / n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        kinds.count("o") / n,
        entropy,
        sum(len(word) for word in DICTIONARY.findall(found.lower())) / n,
        float(bool(re.match("AKIA|gh[pousr]_|AIza|xox|-----BEGIN", found)) or (before.endswith("://") and after[:1] == "@")),
        float(bool(SECRET_WORDS.search(before[-24:]))),
        float(bool(HASH_WORDS.search(before[-24:]))),
        float(bool(re.search(r"[:=]\s*[\"']?$", before))),
        float(bool(HASH_WORDS.search(after[:24]))),
        float(bool(TEST_PATH.search(path))),
    ]


def train(spark: SparkSession, findings: list[Finding] | None = None) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings, by default on those of ``secret_examples``."""
    rows = [(features(*finding[:4]), float(finding[4])) for finding in findings or labelled_findings()]
    table = spark.createDataFrame(rows, "features array<double>, label double")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=3)
    return forest.fit(table.withColumn("features", array_to_vector("features")))


def find_secrets(docs: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """Candidates in ``docs`` (doc_id, text, and source as their path if there is one).

    Returns doc_id, text_hash (which tells texts with one doc_id apart), start (in
    characters), found, probability and is_secret.
    """
    path = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_hash"), text.alias("text"), path.alias("path"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for doc_id, text_hash, text, path in zip(*(c.to_pylist() for c in part.columns), strict=True):
                for match in CANDIDATE.finditer(text or ""):
                    start, end = match.span(1) if match.group(1) else match.span()
                    context = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
                    rows.append((doc_id, text_hash, start, text[start:end], features(text[start:end], *context, path)))
            if rows:
                names = ["doc_id", "text_hash", "start", "found", "features"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names)

    found = texts.mapInArrow(run, "doc_id bigint, text_hash bigint, start bigint, found string, features array<double>")
    judged = forest.transform(found.withColumn("features", array_to_vector("features")))
    chance = vector_to_array("probability")[1]
    return judged.select(
        "doc_id", "text_hash", "start", "found", chance.alias("probability"), (chance >= LEAST_PROBABILITY).alias("is_secret")
    )


def mask_secrets(docs: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask, where it was found; no row is dropped."""
    place = F.struct("start", F.length("found").alias("length"))
    secrets = find_secrets(docs, forest).where("is_secret").groupBy("doc_id", "text_hash")
    # The last go first, so that the places of the others stay right.
    secrets = secrets.agg(F.sort_array(F.collect_set(place), asc=False).alias("places"))
    text = F.col("doc.text").cast("string")
    masked = F.aggregate("places", text, lambda text, at: F.overlay(text, F.lit(MASK), at["start"] + 1, at["length"]))
    # Columns of any name stay apart from those of the secrets.
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").cast("bigint").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_hash"))
    text = F.when(F.col("places").isNull(), text).otherwise(masked)
    joined = rows.join(secrets, same, "left")
    return joined.select(*(text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
