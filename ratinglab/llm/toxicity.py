"""Score texts for toxicity with a weighted finite-state grammar over clauses.

Words are first rewritten to classes: insults, threatening verbs, targets, first
persons, intentions, negation and reported speech. Four transducers over these
classes, composed into one, then read whole clauses of any length. The first finds
threats, which take a speaker who intends to hurt someone addressed: "I will kill
you" is one, "we beat them" and "this may hurt you" are not. The others weigh
insults and threats that are negated ("not an idiot"), reported ("he said idiot")
or aimed at someone ("you idiot").

The insult lexicon is learned from labelled texts. An insult is a word or word
beginning that labelled toxic texts use in many places and other texts hardly
ever; beginnings cover inflected and compound forms. Its weight is the log of
how much likelier it is in toxic texts. Uses are counted by the word before
them, so a text with many copies counts once. The weight of threats is learned in
the same way, starting from the belief that they are much likelier in toxic texts.

A score is the probability from the prior and all clauses' weights. Null, empty
and unmatched texts get the prior alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.storage import stored
from ratinglab.llm.transducers import START, Transducer

#: About how many labelled texts of each kind the grammar is learned from, at most.
TOXIC_EXAMPLES = 3000
OTHER_EXAMPLES = 6000

SHORTEST_BEGINNING = 3
LONGEST_BEGINNING = 9
LEAST_SHARE = 0.005
LEAST_WEIGHT = 3.0

#: Classes of words in four languages. I stands for insults, H for whole threats, O for all other words.
WORD_CLASSES = {
    "V": "kill hurt shoot stab burn strangle murder töten töte umbringen erschießen verletzen schlagen"
    " tuer frapper blesser étrangler matar herir golpear",
    "T": "you your yours u he she they him her them du dich dir ihr euch tu te toi vous il elle eres tú usted él ella",
    "Y": "yourself yourselves",
    "S": "i we ich wir je nous yo nosotros",
    "M": "will shall want going gonna werde werden vais allons veux quiero voy vamos",
    "F": "i'll we'll",
    "N": "not no never isn't aren't wasn't don't won't nicht kein keine nie pas jamais non nunca jamás tampoco",
    "R": "said says say called wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
    "A": "a an the such really so very am are is do to all of both ein eine der die das und un une le la les una el los las",
}
CLASS_OF = {word: letter for letter, words in WORD_CLASSES.items() for word in words.split()}
ALPHABET = "IHO" + "".join(WORD_CLASSES)

THREATS = Transducer(ALPHABET, [
    (START, "S", "speaker"), (START, "F", "intends"), (START, "V", "orders"),
    ("speaker", "AN", "speaker"), ("speaker", "MF", "intends"),
    ("intends", "AMNS", "intends"), ("intends", "O", "astray"), ("intends", "V", "hurts"), ("intends", "T", "aims"),
    ("astray", "AN", "astray"), ("astray", "V", "hurts"),
    ("aims", "AN", "aims"), ("aims", "V", START, "H", 1.0),
    ("hurts", "A", "hurts"), ("hurts", "TY", START, "H", 1.0),
    ("orders", "A", "orders"), ("orders", "Y", START, "H", 1.0),
])
NEGATION = Transducer(ALPHABET, [
    (START, "N", "negated"), ("negated", "ATSMFVN", "negated"),
    ("negated", "I", START, "I", 0.2), ("negated", "H", START, "H", 0.05),
])
REPORTS = Transducer(ALPHABET, [
    (START, "R", "reported"), ("reported", "ATSMFVNR", "reported"),
    ("reported", "I", START, "I", 0.5), ("reported", "H", START, "H", 0.5),
])
TARGETS = Transducer(ALPHABET, [
    (START, "T", "aimed"), ("aimed", "AT", "aimed"), ("aimed", "O", "nearly"), ("nearly", "A", "nearly"),
    ("aimed", "I", START, "I", 1.25), ("nearly", "I", START, "I", 1.25),
])
CLAUSES = THREATS.then(NEGATION).then(REPORTS).then(TARGETS)

#: Before any label is seen, a threat is this many times likelier in a toxic text.
THREAT_ODDS = 150

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_ENDS = ".!?;:\n"
CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")


@dataclass(frozen=True)
class Grammar:
    """Learned insult beginnings with weights (a final space marks a whole word), the prior log odds, and threats' weight."""

    insults: dict[str, float]
    prior: float
    threat: float = math.log(THREAT_ODDS)


def learn(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn the grammar from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Rows with a null label or text don't count, and repeated rows count each time.
    Beyond TOXIC_EXAMPLES and OTHER_EXAMPLES labels, a sample by the ids' hash is
    used; it is small enough to send to every task. An insult takes a least share
    of these uses, which bounds the lexicon. Without toxic rows it is empty.
    """
    usable = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    counts = {row.toxic: row["count"] for row in usable.groupBy("toxic").count().collect()}
    toxic, other = counts.get(True, 0), counts.get(False, 0)
    prior = math.log((toxic + 0.5) / (other + 0.5)) if toxic + other else -2.0
    prior = min(-0.5, prior)
    if not toxic:
        return Grammar({}, prior)
    share_used = F.when(F.col("toxic"), TOXIC_EXAMPLES / toxic).otherwise(OTHER_EXAMPLES / max(other, 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share_used)
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    examples = stored(texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").repartition(tasks), "toxicity-examples")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    uses = (
        examples.select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.arrays_zip(
            F.col("words").alias("word"), F.concat(F.array(F.lit("")), F.col("words")).alias("before")
        )).alias("use"))
        .select("toxic", "use.word", "use.before")
        .where(f"length(word) >= {SHORTEST_BEGINNING}")
        .distinct()
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
    )
    totals = uses.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    beginnings = F.transform(
        F.sequence(F.lit(SHORTEST_BEGINNING), F.least(F.length("word"), F.lit(LONGEST_BEGINNING))),
        lambda n: F.substring(F.col("word"), F.lit(1), n),
    )
    forms = F.concat(beginnings, F.array(F.concat("word", F.lit(" "))))
    share = lambda column, total: (F.col(column) + 0.5) / F.lit(float((total or 0) + 1))
    least = max(5, round(LEAST_SHARE * min(toxic, TOXIC_EXAMPLES)))
    weighed = (
        uses.select(F.explode(forms).alias("form"), "toxic", "other")
        .groupBy("form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= least) & (F.col("other") <= 0.02 * F.col("toxic")))
        .withColumn("weight", F.log(share("toxic", totals.toxic) / share("other", totals.other)))
        .where(F.col("weight") >= LEAST_WEIGHT)
        .collect()
    )
    return Grammar(_smallest_cover({row.form: (row.toxic, row.weight) for row in weighed}), prior, _threat_weight(examples))


def _threat_weight(examples: DataFrame) -> float:
    """Log of how much likelier threats are in toxic examples; at least zero."""

    @F.pandas_udf("boolean")
    def threatens(texts: pd.Series) -> pd.Series:
        score = Scorer(Grammar({}, 0.0, 1.0)).score
        return texts.map(lambda text: score(text) > 0.7)

    counts = {row.toxic: row for row in examples.groupBy("toxic").agg(
        F.count("*").alias("texts"), F.count_if(threatens("text")).alias("threats")
    ).collect()}
    share = lambda toxic, before: (before + (counts[toxic].threats if toxic in counts else 0)) / (
        1 + (counts[toxic].texts if toxic in counts else 0)
    )
    return max(0.0, math.log(share(True, 1.0) / share(False, 1.0 / THREAT_ODDS)))


def _smallest_cover(forms: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Forms as long as they lose no uses, and none that a shorter one covers."""
    covered: dict[str, int] = {}
    for form, (uses, _) in forms.items():
        for n in range(SHORTEST_BEGINNING, len(form)):
            covered[form[:n]] = max(covered.get(form[:n], 0), uses)
    kept: dict[str, float] = {}
    for form in sorted(forms, key=len):
        uses, weight = forms[form]
        if covered.get(form, 0) < 0.9 * uses and not any(form[:n] in kept for n in range(len(form))):
            kept[form] = weight
    return kept


class Scorer:
    """Runs a grammar over texts."""

    def __init__(self, grammar: Grammar) -> None:
        self._grammar = grammar
        starts = "|".join(re.escape(x).replace(r"\ ", r"(?![^\W\d_])") for x in sorted(grammar.insults))
        threats = "|".join(WORD_CLASSES["V"].split())
        found = [rf"(?:{starts})"] if starts else []
        self._may_match = re.compile(rf"(?<![^\W\d_])(?:{'|'.join([*found, rf'(?:{threats})(?![^\W\d_])'])})")

    def _insult(self, word: str) -> float:
        insults = self._grammar.insults
        weight = insults.get(word + " ", 0.0)
        return max([weight, *(insults.get(word[:n], 0.0) for n in range(SHORTEST_BEGINNING, len(word) + 1))])

    def _clause(self, clause: str) -> float:
        """Weight of the heaviest insult plus that of the heaviest threat."""
        words = WORD.findall(clause)
        weights = [self._insult(word) for word in words]
        classes = ["I" if weight else CLASS_OF.get(word, "O") for word, weight in zip(words, weights, strict=True)]
        insult = threat = 0.0
        for (written, factor), weight in zip(CLAUSES.run(classes), weights, strict=True):
            if written == "I":
                insult = max(insult, weight * factor)
            elif written == "H":
                threat = max(threat, self._grammar.threat * factor)
        return insult + threat

    def score(self, text: str) -> float:
        text = text.lower().replace("\u2019", "'")
        total, done = self._grammar.prior, 0
        for match in self._may_match.finditer(text):
            if match.start() < done:
                continue
            start = max(done, *(text.rfind(end, done, match.start()) + 1 for end in CLAUSE_ENDS))
            end = CLAUSE_END.search(text, match.end())
            done = end.start() if end else len(text)
            total += self._clause(text[start:done])
        return 1 / (1 + math.exp(-min(total, 50.0)))


def score(text: Column, grammar: Grammar) -> Column:
    """Toxicity of a text column, 0 to 1."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(grammar)
        for texts in batches:
            yield pd.Series([scorer.score(text or "") for text in texts], dtype="float64")

    return run(text.cast("string"))


def is_held_out(doc_id: str = "doc_id"):
    """A third of the ids, whose labels are for evaluation only."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1
