"""Remove long byte strings that occurred before, anywhere in the corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier (in
a document with a smaller id, or earlier in the same document) is removed, as
in exact substring deduplication with suffix arrays. Matches never cross
documents and are judged on the input.

How it scales:

1. Each window of ``length`` bytes is represented by the smallest-hashed gram
   inside it. Consecutive windows mostly share theirs, so about one gram in 35
   bytes is shuffled, and equal windows always choose equal grams.
2. Grams that occur once cannot belong to a repeated string. Around the others,
   documents are cut into stretches: the windows of one gram and their bytes.
3. Stretches are dealt by gram to shards of bounded size. A shard finds its
   equal windows with a suffix array and common prefixes; a gram with more
   stretches than a shard holds is continued in the next one, which looks its
   strings up in the earlier shards' by binary search.
4. Only the first place of each string goes back to its document; every other
   window of a shared gram is a repeat.

Copies of one stretch collapse to the earliest in each task before step 3, so a
passage found in a third of all documents reaches its shard a few times only.

Null texts are empty. Rows with equal ids count as one document: neither starts
before the other, so equal places in them are all kept. A null id comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.shared_keys import rows_with_shared_key
from ratinglab.llm.suffix_array import common_prefixes, sorted_suffixes
from ratinglab.llm.text_arrays import SubstringHashes, distinct_rows, flat_bytes, signed, slices

STRING_BYTES = 100
GRAM_BYTES = 32
SHARD_BYTES = 1 << 20

_POSITION_BITS = 24
_LARGEST_PIECE = (1 << _POSITION_BITS) - 1


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what is left and what went.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), the
    remaining bytes as ``kept`` and their SHA-256 as lower-case hex.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("row_key", F.xxhash64("doc_id", "text"))
    grams = texts.mapInArrow(_window_grams(length), "gram bigint, row_key bigint, place bigint")
    places = (
        rows_with_shared_key(grams, "gram")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("place", "gram")).alias("places"))
    )
    marked = texts.join(places, "row_key", "left")
    stretches = marked.where("places IS NOT NULL").mapInArrow(
        _stretches(length), "gram bigint, doc_id bigint, row_key bigint, place bigint, stretch binary"
    )
    first = (
        stretches.repartition("gram")
        .sortWithinPartitions("gram", "doc_id", "place")
        .mapInArrow(_first_windows(length), "row_key bigint, first_place bigint")
        .groupBy("row_key")
        .agg(F.collect_set("first_place").alias("first_places"))
    )
    return marked.join(first, "row_key", "left").mapInArrow(
        _cut(length),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string",
    )


def _pack(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A run of window starts as one number that sorts by its start."""
    return (start << 10) | windows


def _window_grams(length: int):
    span = length - GRAM_BYTES + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = flat_bytes(part.column("text"))
            row_keys = part.column("row_key").to_numpy()
            step = _LARGEST_PIECE - length
            for at in range(0, len(data), step):
                yield from _grams_of(data[at : at + step + length - 1], at, starts, row_keys)

    def _grams_of(data, at, starts, row_keys):
        n = len(data) - length + 1
        if n <= 0:
            return
        hashes = SubstringHashes(data).of_length(GRAM_BYTES)
        low = np.uint64(_LARGEST_PIECE)
        best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < span:
            best = np.minimum(best[: n], best[span - width : span - width + n])
        # Windows that run over the end of their document do not exist.
        whole = np.ones(n, bool)
        inner = starts[(starts > at) & (starts < at + len(data))] - at
        for edge in inner:
            whole[max(0, edge - length + 1) : edge] = False
        at_window = np.flatnonzero(whole)
        if not len(at_window):
            return
        new = np.flatnonzero(distinct_rows(best[at_window]))
        begin = at_window[new]
        windows = np.diff(np.append(new, len(at_window)))
        row = np.searchsorted(starts, begin + at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(signed(hashes[(best[begin] & low).astype(np.int64)])),
                pa.array(row_keys[row]),
                pa.array(_pack(begin + at - starts[row], windows)),
            ],
            names=["gram", "row_key", "place"],
        )

    return run


def _lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row lengths of a list column (null: 0) and its values end to end."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return lengths.astype(np.int64), column.flatten()


def _earliest_copies(
    gram: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Of equal stretches the earliest, which speaks for all; and whether its gram has others."""
    order = np.lexsort((place, doc, content, gram))
    group = distinct_rows(content[order]) | distinct_rows(gram[order])
    heads = order[np.flatnonzero(group)][np.cumsum(group) - 1]
    earliest = (doc[order] == doc[heads]) & (place[order] == place[heads])
    of_gram = np.cumsum(distinct_rows(gram[order])) - 1
    various = np.bincount(of_gram, weights=group)[of_gram] > 1
    return order[earliest], various[earliest]


def _stretches(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = flat_bytes(part.column("text"))
            counts, values = _lists(part.column("places"))
            place, gram = (values.field(i).to_numpy() for i in (0, 1))
            row = np.repeat(np.arange(len(counts)), counts)
            begin = starts[row] + (place >> 10)
            end = begin + (place & 1023) + length - 1
            doc = pc.fill_null(part.column("doc_id"), np.iinfo(np.int64).min).to_numpy()[row]
            keep, _ = _earliest_copies(gram, SubstringHashes(data).of(begin, end), doc, place)
            if not len(keep):
                continue
            sizes = end[keep] - begin[keep]
            ends = np.cumsum(sizes)
            source = np.arange(ends[-1]) + np.repeat(begin[keep] - (ends - sizes), sizes)
            offsets = np.append(0, ends).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(gram[keep]),
                    pa.array(doc[keep]),
                    pa.array(part.column("row_key").to_numpy()[row[keep]]),
                    pa.array(place[keep]),
                    pa.Array.from_buffers(
                        pa.binary(), len(keep), [None, pa.py_buffer(offsets), pa.py_buffer(data[source])]
                    ),
                ],
                names=["gram", "doc_id", "row_key", "place", "stretch"],
            )

    return run


def _first_windows(length: int):
    """Stretches in the order of gram and place, in; the first place of each of their strings, out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen(length)
        waiting: list[pa.RecordBatch] = []
        waiting_bytes = 0
        for part in slices(batches, "stretch", SHARD_BYTES):
            waiting.append(part)
            waiting_bytes += part.column("stretch").nbytes
            if waiting_bytes < SHARD_BYTES:
                continue
            shard = pa.concat_batches(waiting)
            grams = shard.column("gram").to_numpy()
            # The last gram waits for the rest of its stretches, unless it fills the shard.
            last = int(np.argmax(grams == grams[-1])) or len(grams)
            yield from _shard(shard.slice(0, last), seen)
            waiting = [shard.slice(last)] if last < len(grams) else []
            waiting_bytes = sum(x.column("stretch").nbytes for x in waiting)
        if waiting:
            yield from _shard(pa.concat_batches(waiting), seen)

    def _shard(part: pa.RecordBatch, seen: _Seen) -> Iterator[pa.RecordBatch]:
        data, starts = flat_bytes(part.column("stretch"))
        gram, doc, place = (part.column(c).to_numpy() for c in ("gram", "doc_id", "place"))
        keep, various = _earliest_copies(gram, SubstringHashes(data).of(starts[:-1], starts[1:]), doc, place)
        # Stretches that only have copies need no sorting: the earliest is first in full.
        various |= seen.continues(gram[keep]) | (gram[0] == gram[-1])
        single = part.take(pa.array(keep[~various]))
        yield pa.RecordBatch.from_arrays(
            [single.column("row_key"), single.column("place")], names=["row_key", "first_place"]
        )
        if various.any():
            yield _sort_shard(part.take(pa.array(np.sort(keep[various]))), seen)

    def _sort_shard(part: pa.RecordBatch, seen: _Seen) -> pa.RecordBatch:
        data, starts = flat_bytes(part.column("stretch"))
        gram, doc, place, row_key = (part.column(c).to_numpy() for c in ("gram", "doc_id", "place", "row_key"))
        windows = place & 1023
        stretch = np.repeat(np.arange(len(gram)), windows)
        offset = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
        window = starts[:-1][stretch] + offset
        order = sorted_suffixes(data)
        prefix = common_prefixes(data, order, starts[:-1], length)
        group = np.empty(len(data), np.int64)
        group[order] = np.cumsum(prefix < length)
        # Rows come in the order of gram, document and place: a group's earliest is that of least (document, start).
        start = (place >> 10)[stretch] + offset
        by_time = np.lexsort((start, doc[stretch], group[window]))
        head = np.flatnonzero(distinct_rows(group[window][by_time]))
        heads = by_time[np.repeat(head, np.diff(np.append(head, len(by_time))))]
        first = (doc[stretch][by_time] == doc[stretch][heads]) & (start[by_time] == start[heads])
        first = by_time[first]
        first = first[~seen.before(data, window[first], gram[stretch[first]], gram)]
        is_first = np.zeros(len(stretch), bool)
        is_first[first] = True
        begins = is_first & (distinct_rows(stretch) | ~np.append(False, is_first[:-1]))
        run = np.flatnonzero(begins)
        sizes = np.bincount(np.cumsum(begins)[is_first] - 1, minlength=len(run))
        return pa.RecordBatch.from_arrays(
            [pa.array(row_key[stretch[run]]), pa.array(_pack(start[run], sizes))],
            names=["row_key", "first_place"],
        )

    return run


class _Seen:
    """Strings of the gram that the last shard ended with, sorted, for the shards that continue it."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._gram: int | None = None
        self._strings = np.zeros(0, f"S{length}")

    def continues(self, gram: np.ndarray) -> np.ndarray:
        return gram == self._gram if len(self._strings) else np.zeros(len(gram), bool)

    def before(self, data: np.ndarray, window: np.ndarray, gram: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """Whether an earlier shard had each window's string; then remember this shard's last gram."""
        found = np.zeros(len(window), bool)
        if self._gram == shard[0] and len(self._strings):
            mine = np.flatnonzero(gram == shard[0])
            strings = self._cut(data, window[mine])
            at = np.minimum(np.searchsorted(self._strings, strings), len(self._strings) - 1)
            found[mine] = self._strings[at] == strings
        else:
            self._strings = self._strings[:0]
        if self._gram != shard[-1]:
            self._strings = self._strings[:0]
        self._gram = shard[-1]
        if shard[0] == shard[-1]:
            new = self._cut(data, window[~found])
            self._strings = np.unique(np.concatenate([self._strings, new]))
        return found

    def _cut(self, data: np.ndarray, window: np.ndarray) -> np.ndarray:
        pieces = data[window[:, None] + np.arange(self._length)]
        return np.ascontiguousarray(pieces).view(f"S{self._length}").ravel()


def _covered(starts: np.ndarray, counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The window starts that packed runs name, over all texts end to end."""
    begin = np.repeat(starts[:-1], counts) + (places >> 10)
    change = np.zeros(starts[-1] + 1, np.int32)
    np.add.at(change, begin, 1)
    np.subtract.at(change, begin + (places & 1023), 1)
    return np.cumsum(change[:-1]) > 0


def _cut(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, starts = flat_bytes(part.column("text"))
            counts, values = _lists(part.column("places"))
            repeated = _covered(starts, counts, values.field(0).to_numpy())
            counts, values = _lists(part.column("first_places"))
            begin = np.flatnonzero(repeated & ~_covered(starts, counts, values.to_numpy()))
            change = np.zeros(len(data) + 1, np.int32)
            change[begin] += 1
            change[begin + length] -= 1
            removed = np.cumsum(change[:-1]) > 0
            so_far = np.append(0, np.cumsum(removed))
            run_starts = removed.copy()
            run_starts[1:] &= ~removed[:-1]
            inner = starts[:-1][starts[:-1] < len(data)]
            run_starts[inner] = removed[inner]
            runs = np.append(0, np.cumsum(run_starts))
            kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(starts)),
                    pa.array(np.diff(so_far[starts])),
                    pa.array(np.diff(runs[starts])),
                    pa.array(kept, pa.binary()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return run
