"""Find documents that contain items of an evaluation benchmark.

The items are indexed, not the corpus: an inverted index from terms to items
with their BM25 weights, divided by the item's weight against itself, so that 1
means a full match. Every passage of every document is a query. As in
block-max WAND, a passage is dropped if the largest weights that its terms have
anywhere can't reach the threshold; then only those blocks of items are opened
whose own largest weights can. Items are classed by length, and passages are as
long as the items that they are tested for. An item that passes is verified by
the phrases that occur in the passage. If the item has an answer, both question
and answer must be there. Otherwise most of all its phrases must be, or most of
its first part and most of the rest.

Scripts that put no spaces between words are compared by characters. Items of
fewer than LEAST_WORDS words, such as a mere "Yes", would match ordinary texts and
are left out.

The index goes to the tasks in parts of at most ITEMS_PER_PART items, so its
memory is bounded; the next part is sent when the last is searched. Null or wordless documents match nothing, and null or
wordless items match no document. Items with equal texts are all reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.batches import ranges
from ratinglab.llm.storage import stored
from ratinglab.llm.text_arrays import slices

ITEMS_PER_PART = 50_000
ITEMS_PER_BLOCK = 16
LENGTH_CLASSES = 8

K1 = 1.2
B = 0.75

#: Share of an item's own BM25 weight that a passage must reach to be verified.
LEAST_SCORE = 0.5
#: Share of the phrases of an item, or of both its question and answer, that must occur.
LEAST_OVERLAP = 0.6
PHRASE_WORDS = 3
LEAST_WORDS = 2
ANSWER_SHARE = 0.3

#: Punctuation outside ASCII, which separates words.
PUNCTUATION = re.compile("[\u00a0-\u00a9\u00ab-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u2000-\u200b\u2010-\u205f\u3000-\u3004\u3008-\u3020\u3030\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
#: Characters of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, each a word.
UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
#: Lower case is applied first; everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", PUNCTUATION.sub(" ", text))
    return text.encode().translate(SEPARATORS).split()


def phrases(words: list[bytes], size: int = PHRASE_WORDS) -> set[tuple[bytes, ...]]:
    size = min(size, len(words))
    return set(zip(*(words[k:] for k in range(size)), strict=False))


class ItemIndex:
    """Postings of benchmark items in blocks, each with its largest weight."""

    def __init__(self, items: list[tuple[int, str, str | None]]) -> None:
        split = [(item_id, words_of(text), words_of(answer)) for item_id, text, answer in items]
        # Id, all words, and how many of them are the answer.
        self.items = [(item_id, text + answer, len(answer) if text else 0) for item_id, text, answer in split if len(text + answer) >= LEAST_WORDS]
        self.terms: dict[bytes, int] = {}
        # Items of similar length stand together, so that a block's bound is close to its items' scores.
        self.items.sort(key=lambda item: len(item[1]))
        lengths = np.array([len(words) for _, words, _ in self.items] or [1])
        found: list[tuple[int, int, int]] = []
        for at, (_, words, _) in enumerate(self.items):
            for word, times in Counter(words).items():
                found.append((self.terms.setdefault(word, len(self.terms)), at, times))
        found.sort()
        term, item, times = np.array(found or [(0, 0, 1)]).T
        in_items = np.bincount(term)[term]
        idf = np.log(1 + (len(self.items) - in_items + 0.5) / (in_items + 0.5))
        weight = idf * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / lengths.mean()))
        weight /= np.bincount(item, weights=weight)[item]
        self._item, self._weight = item, weight
        n_terms = max(1, len(self.terms))
        self._postings = np.searchsorted(term, np.arange(n_terms + 1))
        # One entry for each term and block that it occurs in.
        block = item // ITEMS_PER_BLOCK
        start = np.flatnonzero(np.append(True, (np.diff(term) != 0) | (np.diff(block) != 0)))
        self._block = block[start]
        self._block_weight = np.maximum.reduceat(weight, start)
        self._blocks = np.searchsorted(term[start], np.arange(n_terms + 1))
        # The first test knows each term's largest weight among items of similar length.
        classes = min(LENGTH_CLASSES, len(lengths))
        class_of = np.arange(len(lengths)) * classes // len(lengths)
        self._lengths = [int(lengths[class_of == k].max()) for k in range(classes)]
        # The last column stands for words that no item has.
        self._largest = np.zeros((len(self._lengths), n_terms + 1))
        np.maximum.at(self._largest, (class_of[item], term), weight)
        self._parts = [_question_and_answer(words, answer) for _, words, answer in self.items]
        self._whole = [None if answer else phrases(words) for _, words, answer in self.items]

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, float, float, float]]:
        """(item, score, question overlap, answer overlap) of each item in a document, best passage first."""
        if not self.items or not words:
            return
        term_of = self.terms.get
        terms = np.array([term_of(word, -1) for word in words])
        best: dict[int, tuple[float, float, float]] = {}
        for length, largest in zip(self._lengths, self._largest, strict=True):
            sums = np.append(0.0, np.cumsum(largest[terms]))
            starts = np.arange(0, len(words), max(1, length // 4))
            ends = np.minimum(starts + length, len(words))
            for at in np.flatnonzero(sums[ends] - sums[starts] >= LEAST_SCORE):
                query = np.unique(terms[starts[at] : ends[at]])
                query = query[query >= 0]
                if largest[query].sum() >= LEAST_SCORE:
                    near = words[max(0, starts[at] - length) : ends[at] + length]
                    self._verify(query, near, best)
        for at, found in best.items():
            yield (self.items[at][0], *found)

    def _verify(self, query: np.ndarray, near: list[bytes], best: dict[int, tuple[float, float, float]]) -> None:
        """Keep the retrieved items that are near the passage."""
        near_phrases: dict[int, set] = {}

        def share(part: set) -> float:
            size = len(next(iter(part)))
            if size not in near_phrases:
                near_phrases[size] = phrases(near, size)
            return len(part & near_phrases[size]) / len(part)

        for at, score in self._retrieve(query):
            question, answer = map(share, self._parts[at])
            whole = self._whole[at]
            if min(question, answer) >= LEAST_OVERLAP or (whole and share(whole) >= LEAST_OVERLAP):
                best[at] = max(best.get(at, (0.0, 0.0, 0.0)), (score, question, answer))

    def _retrieve(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items that reach the threshold, from blocks that can."""
        entries = ranges(self._blocks[query], self._blocks[query + 1])
        bounds = np.bincount(self._block[entries], weights=self._block_weight[entries])
        open_block = bounds >= LEAST_SCORE
        if not open_block.any():
            return
        entries = ranges(self._postings[query], self._postings[query + 1])
        entries = entries[open_block[self._item[entries] // ITEMS_PER_BLOCK]]
        scores = np.bincount(self._item[entries], weights=self._weight[entries])
        for at in np.flatnonzero(scores >= LEAST_SCORE):
            yield int(at), float(scores[at])


def _question_and_answer(words: list[bytes], answer: int) -> tuple[set, set]:
    """Phrases of both parts; without an answer, the last words stand for it."""
    cut = len(words) - (answer or max(min(PHRASE_WORDS, len(words)), round(ANSWER_SHARE * len(words))))
    return phrases(words[:cut] or words), phrases(words[cut:])


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text) and item of ``items`` in it.

    Items have item_id, text, and maybe answer.

    Returns doc_id, item_id, score (share of the item's BM25 weight) and the
    shares of question and answer phrases found.
    """
    spark = docs.sparkSession
    answer = F.col("answer").cast("string") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.where("text IS NOT NULL").select("item_id", "text", answer.alias("answer")).distinct()
    parts = max(1, -(-items.count() // ITEMS_PER_PART))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    columns = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"

    def search(part: int) -> tuple[DataFrame, Broadcast]:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast([tuple(row) for row in rows])

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(sent.value)
            for batch in slices(batches, "text"):
                ids, bodies = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
                found = [(i, *m) for i, body in zip(ids, bodies, strict=True) for m in index.matches(words_of(body))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=columns)

        return texts.mapInArrow(run, schema), sent

    if parts == 1:
        return search(0)[0]
    found = []
    for part in range(parts):
        rows, sent = search(part)
        found.append(stored(rows, "contamination"))
        sent.destroy()
    return reduce(DataFrame.unionAll, found)
