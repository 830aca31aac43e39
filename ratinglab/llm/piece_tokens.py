"""Encode texts with a SentencePiece model, one distinct marked word at a time.

SentencePiece turns spaces into markers and puts one before the text. In a model
whose pieces never have a marker after another character, no piece spans the
start of a marked word, so a text's ids are those of its marked words in order.

So the texts of a slice are split into marked words, the distinct ones are looked up
or segmented once, and their ids are joined back by position. A task keeps the table
of distinct words for its next slices. The table is bounded and starts anew when
full; results don't depend on it. It stays in the task because a shuffle of all
words by their text would move several times the corpus.

Models with other normalisation rules or with pieces across markers are refused.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.batches import ranges
from ratinglab.llm.text_arrays import slices

MARKER = "▁"
TABLE_WORDS = 400_000
LONGEST_KEPT = 64

#: A marked word: its markers and what follows them.
MARKED_WORD = re.compile(" +[^ ]*")


class WordTable:
    """Ids of marked words, each segmented once while it stays in the table."""

    def __init__(self, model_bytes: bytes) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
            raise ValueError("this model has pieces that cross a whitespace marker")
        if self._model.normalize("a  ﬁ ") != f"{MARKER}a{MARKER}{MARKER}ﬁ{MARKER}":
            raise ValueError("this model normalises its input")
        self._marker = np.array([self._model.piece_to_id(MARKER)], np.int32)
        self._ids: dict[str, np.ndarray] = {}

    def ids_of(self, words: list[str]) -> list[np.ndarray]:
        """The ids of distinct marked words, from the table or segmented now."""
        known = self._ids.get
        found = [known(word) for word in words]
        new = [at for at, ids in enumerate(found) if ids is None]
        if len(self._ids) + len(new) > TABLE_WORDS:
            self._ids = {}
        # The library puts the first marker itself, except for a marker alone.
        segmented = self._model.encode([words[at][1:] for at in new], num_threads=1) if new else []
        for at, ids in zip(new, segmented, strict=True):
            found[at] = np.array(ids, np.int32) if words[at] != " " else self._marker
            if len(words[at]) <= LONGEST_KEPT:
                self._ids[words[at]] = found[at]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text's with the end id, and where each text ends."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
        words = pc.split_pattern(texts, " ")
        first = words.offsets.to_numpy().astype(np.int64)
        words = words.flatten()
        filled = pc.greater(pc.binary_length(words), 0)
        first = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[first]
        empty_texts = pc.sum(pc.equal(pc.binary_length(texts), 0)).as_py() or 0
        if len(words) - first[-1] > empty_texts:
            # Spaces in a row, or at an end, make words of several markers or of one alone.
            found = [MARKED_WORD.findall(" " + text) if text else [] for text in texts.to_pylist()]
            first = np.cumsum([0, *map(len, found)])
            words = pa.array([word for text in found for word in text], pa.string())
            marked = words.dictionary_encode()
            distinct = marked.dictionary.to_pylist()
        else:
            marked = words.filter(filled).dictionary_encode()
            distinct = [" " + word for word in marked.dictionary.to_pylist()]
        table = [*self.ids_of(distinct), np.zeros(0, np.int32)]
        sizes = np.array([len(ids) for ids in table])
        starts = np.cumsum(sizes) - sizes
        at = marked.indices.to_numpy()
        ids = np.concatenate(table)[ranges(starts[at], starts[at] + sizes[at])]
        ends = np.concatenate([[0], np.cumsum(sizes[at])])[first[1:]]
        return np.insert(ids, ends, self._model.eos_id()), ends + np.arange(1, len(ends) + 1)

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist())


def encode_texts(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """doc_id and ``ids`` of every row of ``docs``, and with ``decode`` their decoded text.

    ``model_path`` is a file on the machine that starts the job; tasks get its
    content with their code. A null text is empty and has the end id only.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)
        for part in slices(batches, "text"):
            ids, ends = table.encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids, pa.int32()))
            texts = [table.decode(x) for x in np.split(ids, ends[:-1])] if decode else [None] * len(ends)
            decoded = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, decoded], names=["doc_id", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    encoded = texts.mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")
    return encoded if decode else encoded.drop("decoded")
