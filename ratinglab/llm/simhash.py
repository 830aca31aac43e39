"""Near duplicates by SimHash fingerprints, found with BK-trees.

A fingerprint has 64 bits. Two that differ in at most two bits agree in at least
two of any four parts of them, so fingerprints are sharded by each pair of equal
parts, and only those of one shard are compared. A shard that is still large is
sharded once more by its remaining 32 bits; that leaves 16 bits to differ, hence
at most 65,536 different fingerprints in a shard, whatever the data.

Each shard becomes a BK-tree: a child hangs on its parent by their Hamming
distance, and a search follows only the edges that the triangle inequality
leaves within the radius. The trees of many shards are built and searched
together, level by level.

Equal fingerprints are one node with its number of documents, and a shard emits
links to one member of each linked group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.batches import ranges, whole_groups
from ratinglab.llm.components import connected_components
from ratinglab.llm.hot_keys import join_per_key
from ratinglab.llm.storage import stored

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Largest Hamming distance of linked fingerprints. Sharding is exact up to two.
RADIUS = 2
#: Shards with more fingerprints than this are sharded again.
LARGE_SHARD = 4096

HASHES_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1 << 17
#: Most pairs of a query and a tree node that one step of a search may hold.
PAIRS_AT_ONCE = 1 << 22


def fingerprint(text: str | None) -> int:
    """The SimHash of a text as an unsigned number; zero without words.

    Words are parted by ASCII white space and lower-cased in A-Z only. Each run
    of three words counts, repeated ones too; a shorter text is one run.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[: -SHINGLE_WORDS])] if len(words) > SHINGLE_WORDS else [0]
    ends = ends[SHINGLE_WORDS - 1 :] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for first in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(first, first + HASHES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (a bigint with the same 64 bits) of every row of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint bigint"
    return rows.mapInArrow(run, schema)


class BKForest:
    """BK-trees of distinct fingerprints, one for each shard; ``shards`` is sorted."""

    EDGES = 65

    def __init__(self, values: np.ndarray, shards: np.ndarray) -> None:
        self.values = values
        is_root = np.ones(len(values), bool)
        is_root[1:] = shards[1:] != shards[:-1]
        self.roots = np.maximum.accumulate(np.where(is_root, np.arange(len(values)), 0))
        self.sizes = np.bincount(self.roots, minlength=len(values))[self.roots]
        places = np.full(len(values), -1)
        parents, waiting = self.roots.copy(), np.flatnonzero(~is_root)
        while len(waiting):
            # The first to come to an edge becomes its node; later ones go on from there.
            place = parents[waiting] * self.EDGES + self._distance(waiting, parents[waiting])
            taken, first, edge = np.unique(place, return_index=True, return_inverse=True)
            places[waiting[first]] = taken
            parents[waiting] = waiting[first][edge]
            waiting = np.delete(waiting, first)
        self._nodes = np.argsort(places, kind="stable")[int(is_root.sum()) :]
        self._places = places[self._nodes]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.values[a] ^ self.values[b]).astype(np.int64)

    def links(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of positions in one tree within the radius, the larger first."""
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        pieces = np.cumsum(self.sizes) // PAIRS_AT_ONCE
        for asked in np.split(np.arange(len(self.values)), np.flatnonzero(np.diff(pieces)) + 1):
            asked = asked[self.sizes[asked] > 1]
            node = self.roots[asked]
            while len(asked):
                distance = self._distance(asked, node)
                near = (distance <= radius) & (asked > node)
                pairs.append((asked[near], node[near]))
                edges = node * self.EDGES
                low = np.searchsorted(self._places, edges + np.maximum(distance - radius, 0))
                high = np.searchsorted(self._places, edges + np.minimum(distance + radius, 64), side="right")
                asked, node = np.repeat(asked, high - low), self._nodes[ranges(low, high)]
        return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that links lead to, for each of ``count`` positions."""
    root = np.arange(count)
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _shard_links(radius: int):
    """Links within the shards of a partition that is sorted by shard."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "shard", ROWS_AT_ONCE):
            values = rows.column("fingerprint").to_numpy()
            a, b = BKForest(values.view(np.uint64), rows.column("shard").to_numpy()).links(radius)
            root = smallest_reachable(len(values), a, b)
            member = np.flatnonzero(root != np.arange(len(root)))
            linked = [pa.array(values[member]), pa.array(values[root[member]])]
            yield pa.RecordBatch.from_arrays(linked, names=["a", "b"])

    return run


def _agreements(value: str, bits: int) -> Column:
    """For each pair of the four parts of a number: the pair and its parts as ``key``, the others as ``rest``."""
    width = bits // 4
    part = lambda i: f"(shiftrightunsigned({value}, {i * width}) & {(1 << width) - 1})"
    join = lambda i, j: f"shiftleft({part(i)}, {width}) + {part(j)}"
    pairs = list(combinations(range(4), 2))
    structs = [
        f"struct({n << (2 * width)} + {join(*pair)} AS key, {join(*(i for i in range(4) if i not in pair))} AS rest)"
        for n, pair in enumerate(pairs)
    ]
    return F.expr(f"explode(array({', '.join(structs)}))")


def close_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all of ``distinct`` (fingerprint) within ``radius``, directly or through others."""
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"radius must be 0 to {RADIUS}")
    first = distinct.select("fingerprint", _agreements("fingerprint", 64).alias("at"))
    first = first.select("fingerprint", F.col("at.key").alias("shard"), F.col("at.rest").alias("rest"))
    sizes = first.groupBy("shard").count().where("count > 1")
    first = first.join(sizes, "shard")
    again = first.where(F.col("count") > LARGE_SHARD).select("fingerprint", "shard", _agreements("rest", 32).alias("at"))
    # The second kind of shard is numbered below zero, apart from the first.
    finer = again.select("fingerprint", (-1 - F.shiftleft("shard", 19) - F.col("at.key")).alias("shard"))
    sharded = first.where(F.col("count") <= LARGE_SHARD).select("fingerprint", "shard").unionAll(finer)
    return sharded.repartition("shard").sortWithinPartitions("shard").mapInArrow(_shard_links(radius), "a bigint, b bigint")


def similar_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id of every row of ``docs`` (doc_id, text).

    A component is all documents that links reach, named by its smallest doc_id.
    Null and empty texts and those of white space alone have fingerprint zero and
    are linked like any other. Repeated rows each get a row. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs), "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.count("*").alias("rows"), F.min("doc_id").alias("least_id"))
    nodes = stored(nodes, "distinct-fingerprints")
    linked = connected_components(close_fingerprints(nodes.select("fingerprint"), radius))
    members = nodes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint")
    names = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = members.join(names, "component").select("fingerprint", "component_id")
    nodes = nodes.join(named, "fingerprint", "left")
    nodes = nodes.select("fingerprint", "rows", F.coalesce("component_id", "least_id").alias("component_id"))
    return join_per_key(rows, stored(nodes, "fingerprint-groups"), "fingerprint", "rows").select(
        "doc_id", "fingerprint", "component_id"
    )
