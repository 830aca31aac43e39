"""Recognise licence texts by the digest of their canonical form.

Letter case, punctuation, spacing, copyright lines and equivalent spellings are
normalised, and what remains is hashed and joined to the digests of known
texts. Both a whole document and every run of its lines count as a text,
however the lines are wrapped, so that notices and whole licences inside a
document are found. A run is only hashed if its first words begin a known text.
SPDX-License-Identifier lines are read as such and need no known text.

A null or blank text has no licence. Rows with equal ids share their notices. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.licence_texts import KNOWN

#: The table of known digests is sent to every executor up to this many texts, which take about 100 bytes each.
LARGEST_BROADCAST = 100_000

#: Runs of lines are looked up by so many words first.
FIRST_WORDS = 4

_SPDX_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)"
SPDX_BETWEEN = r"[()]|\s+WITH\s+\S+|\s+(?:AND|OR)\s+"

#: Spellings that mean the same, after case and punctuation are gone.
SPELLINGS = [
    (r"licence", "license"),
    (r"sub license", "sublicense"),
    (r"non infringement", "noninfringement"),
    (r"merchantibility", "merchantability"),
    (r"\bhttps\b", "http"),
    (r"\b(author|copyright holder|copyright owner)s?\b", "holder"),
]


def canonical_lines(text: Column) -> Column:
    """The text's lines that carry terms: lower case, words only, one spelling."""
    out = F.lower(F.coalesce(text, F.lit("")))
    out = F.regexp_replace(out, r"(?m)^[^\p{L}\n]*(copyright|©|\(c\))[^\n]*\d{4}[^\n]*$", "")
    out = F.regexp_replace(out, r"all rights reserved\.?", "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS:
        out = F.regexp_replace(out, spelling, usual)
    lines = F.transform(F.split(out, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def digest(words: Column) -> Column:
    return F.sha2(words, 256)


def first_words(words: Column) -> Column:
    return F.substring_index(words, " ", FIRST_WORDS)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | DataFrame = KNOWN) -> DataFrame:
    """(digest, first_words, length, licence) of known texts, given as pairs or as a table (licence, text)."""
    if isinstance(texts, DataFrame):
        table = texts
    else:
        # They come from the driver and are few: one partition needs no shuffles.
        table = spark.createDataFrame(texts, "licence string, text string").coalesce(1)
    return (
        table.select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("words"))
        .where("words != ''")
        .groupBy(digest(F.col("words")).alias("digest"), first_words(F.col("words")).alias("first_words"), F.length("words").alias("length"))
        .agg(F.min("licence").alias("licence"))
    )


def spdx_names(text: Column) -> Column:
    """Licences in the text's SPDX-License-Identifier lines, without exceptions (WITH ...)."""
    found = F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1))
    names = F.flatten(F.transform(found, lambda line: F.split(F.regexp_replace(line, SPDX_BETWEEN, " "), " +")))
    names = F.transform(names, lambda name: F.regexp_replace(name, r"^(A?GPL-\d\.\d|LGPL-\d\.\d|GFDL-\d\.\d)$", "$1-only"))
    names = F.transform(names, lambda name: F.regexp_replace(name, r"^([AL]?GPL-\d\.\d)\+$", "$1-or-later"))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def known_runs(lines: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, licence, one_line) of each run of ``lines`` (doc_id, lines) that is a known text."""
    # Many known texts begin alike, but few of their lengths lead to the end of a line.
    lengths = known.select("first_words", "length").distinct()
    begins = ", ".join(f"'{row.first_words}'" for row in lengths.select("first_words").distinct().collect())
    longest = known.agg(F.max("length")).first()[0] or 0
    # A run begins with words of its first line, or of the next ones if that is short.
    starts = f"""filter(flatten(transform(lines, (line, at) -> transform(
        array_distinct(array(
            substring_index(line, ' ', {FIRST_WORDS}),
            substring_index(array_join(slice(lines, at + 1, {FIRST_WORDS}), ' '), ' ', {FIRST_WORDS})
        )), words -> struct(words, at)))), start -> start.words IN ({begins or "''"}))"""
    rest = F.array_join(F.slice("lines", F.col("start.at") + 1, F.lit(longest + 1)), "\n")
    run = F.substring(F.col("rest"), F.lit(1), F.col("length"))
    after = F.substring(F.col("rest"), F.col("length") + 1, F.lit(1))
    return (
        lines.select("doc_id", "lines", F.explode(F.expr(starts)).alias("start"))
        .select("doc_id", F.col("start.words").alias("first_words"), F.substring(rest, 1, longest + 1).alias("rest"))
        .join(F.broadcast(lengths), "first_words")
        .where(after.isin("", "\n"))
        .select("doc_id", digest(F.translate(run, "\n", " ")).alias("digest"), (~F.contains(run, F.lit("\n"))).alias("one_line"))
        .join(known.select("digest", "licence"), "digest")
        .select("doc_id", "licence", "one_line")
    )


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its digest, the licence it is, and those that it names or holds.

    Returns doc_id, text_digest, licence (null if the document is none) and
    notices (sorted licence names, maybe none). In a document that is a licence
    itself, only notices of one line count.
    """
    known = known.persist()
    if known.count() <= LARGEST_BROADCAST:
        known = F.broadcast(known)
    text = F.col("text").cast("string")
    lines = docs.select("doc_id", canonical_lines(text).alias("lines"))
    whole = lines.select("doc_id", digest(F.array_join("lines", " ")).alias("text_digest"))
    named = docs.where(F.contains(text, F.lit("SPDX-License-Identifier:"))).select(
        "doc_id", F.explode(spdx_names(text)).alias("licence"), F.lit(True).alias("one_line")
    )
    notices = (
        known_runs(lines, known)
        .unionAll(named)
        .groupBy(F.col("doc_id").alias("noticed_id"))
        .agg(
            F.sort_array(F.collect_set("licence")).alias("all"),
            F.sort_array(F.collect_set(F.when(F.col("one_line"), F.col("licence")))).alias("of_one_line"),
        )
    )
    found = F.when(F.col("licence").isNull(), F.col("all")).otherwise(F.col("of_one_line"))
    return (
        whole.join(known.select(F.col("digest").alias("text_digest"), "licence"), "text_digest", "left")
        .join(notices, F.col("doc_id").eqNullSafe(F.col("noticed_id")), "left")
        .select("doc_id", "text_digest", "licence", F.coalesce(found, F.array().cast("array<string>")).alias("notices"))
    )
