"""Link documents whose word shingles overlap, and name the groups they form.

Two documents link when the Jaccard similarity of their sets of shingles is at
least ``PERCENT`` of a hundred. The join is exact:

1. Documents with equal sets are one from here on.
2. In one fixed order of all shingles, linked documents share one of their first
   few (the shortest prefix that any partner must hit). Only prefixes are
   shuffled, and only shingles that two documents have there go on.
3. Similar documents are put into small groups, by their size and the shingle
   that they share with most others. The token-group matrix lists which shingle
   occurs in which group, and how early; pairs of groups that share none, or only
   too late for a link, are never compared.
4. Each set has a parity sketch: a bit for every bucket of shingles that holds an
   odd number of them. Two sets differ in at least as many shingles as their
   sketches do in bits. This bound settles most pairs of documents, so that only
   groups and texts that may still link are opened.
5. Opening a pair of groups starts with another bound: a document stays only if
   enough of its shingles are in the other group's union. Exact overlaps are
   counted for the rest.

Frequent shingles come last in the order, so passages that many documents share
seldom stand in a prefix. The frequencies are estimates; they change the work
and not the result.

Null, empty and blank texts have no shingles and link with nothing. Rows with
equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.batches import ranges
from ratinglab.llm.components import connected_components
from ratinglab.llm.shared_keys import rows_with_shared_key
from ratinglab.llm.storage import stored
from ratinglab.llm.text_arrays import SubstringHashes, distinct_rows, flat_bytes, mix, signed, slices

SHINGLE_WORDS = 5
PERCENT = 80
GROUP_DOCUMENTS = 48

#: Frequencies are counted for so many buckets of shingles.
BUCKETS = 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
WORD_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, sorted by both."""
    data, starts = flat_bytes(column)
    data = LOWER[data]
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]
    begins = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    words = SubstringHashes(data).of(begins, np.flatnonzero(last) + 1)
    row = np.searchsorted(starts, begins, side="right") - 1
    in_row = np.bincount(row, minlength=len(column))
    place = np.arange(len(row)) - (np.cumsum(in_row) - in_row)[row]
    left = in_row[row] - place
    sums = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(WORD_FACTORS):
        n = len(words) - k
        if n > 0:
            sums[:n] += np.where(left[:n] > k, words[k:] * factor, np.uint64(0))
    whole = (left >= SHINGLE_WORDS) | (place == 0)
    row, hashes = row[whole], mix(sums[whole])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = distinct_rows(hashes) | distinct_rows(row)
    return row[new], hashes[new]


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(BUCKETS)).astype(np.int64)


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How frequent the shingles of each bucket are, in steps of a quarter of a doubling; 0 for the rest.

    A task reports only the buckets that clearly exceed its average.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(BUCKETS, np.int64)
        for part in slices(batches, "text"):
            times += np.bincount(_bucket(shingle_sets(part.column("text"))[1]), minlength=BUCKETS)
        mean = times.mean()
        often = np.flatnonzero(times > mean + 4 * np.sqrt(mean) + 2)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(times[often])], names=["bucket", "times"])

    counts = texts.mapInArrow(count, "bucket bigint, times bigint").groupBy("bucket").agg(F.sum("times").alias("times"))
    levels = np.zeros(BUCKETS, np.uint8)
    for row in counts.select("bucket", F.ceil(4 * F.log2("times")).alias("level")).toLocalIterator():
        levels[row.bucket] = row.level
    return levels


def _parities(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The parity sketch of each row: about a bit for each shingle, in whole 64-bit words."""
    bits = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    starts = np.append(0, np.cumsum(bits))
    bucket = (hashes & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(starts[row] + bucket, minlength=starts[-1]) & 1
    data = np.packbits(odd.astype(bool), bitorder="little")
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(data)]
    )


def _described(texts: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Per row: size, two hashes and parity sketch of its set, and the prefix that every partner must hit."""
    sent = texts.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, hashes = shingle_sets(part.column("text"))
            sizes = np.bincount(row, minlength=part.num_rows)
            ends = np.cumsum(sizes)
            total = lambda values, ends=ends, sizes=sizes: np.diff(np.append(np.uint64(0), np.append(np.uint64(0), np.cumsum(values))[ends]))
            order = np.lexsort((hashes, sent.value[_bucket(hashes)], row))
            needed = -(-PERCENT * sizes // 100)
            prefix = np.where(sizes > 0, sizes - needed + 1, 0)
            chosen = order[ranges(ends - sizes, ends - sizes + prefix)]
            offsets = pa.array(np.append(0, np.cumsum(prefix)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes),
                    pa.array(signed(total(hashes))),
                    pa.array(signed(total(mix(hashes)))),
                    _parities(row, hashes, sizes),
                    pa.ListArray.from_arrays(offsets, pa.array(signed(hashes[chosen]))),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "parity", "prefix"],
            )

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, parity binary, prefix array<bigint>"
    return texts.mapInArrow(run, schema)


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles and component_id, the smallest id it is linked to."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(_described(texts, _frequencies(texts)), "shingles")
    same = ["set_a", "set_b"]
    sets = described.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))
    first = described.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    entries = first.select("doc_id", "n_shingles", F.posexplode("prefix").alias("place", "shingle"))
    shared = stored(rows_with_shared_key(entries, "shingle"), "shared")
    components = connected_components(_links(texts, described, _grouped(shared), shared))
    named = sets.join(components, F.col("first_id") == F.col("node"), "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return described.join(named, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))


def _grouped(shared: DataFrame) -> DataFrame:
    """(doc_id, group): documents of similar size that share their most common shingle, few in each group."""
    counts = shared.groupBy("shingle").agg(F.count("*").alias("n"))
    # Sizes in one band differ by less than linked documents may.
    band = F.floor(F.log(F.max("n_shingles")) / F.log(F.lit(100 / PERCENT)))
    home = (
        shared.join(counts, "shingle")
        .groupBy("doc_id")
        .agg(F.max(F.struct("n", "shingle")).alias("most"), band.alias("band"))
        .select("doc_id", F.xxhash64("most.shingle", "band").alias("home"))
    )
    sizes = home.groupBy("home").agg(F.ceil(F.count("*") / GROUP_DOCUMENTS).alias("groups"))
    slot = F.pmod(F.xxhash64("doc_id"), F.col("groups"))
    return stored(home.join(sizes, "home").select("doc_id", F.xxhash64("home", slot).alias("group")), "groups")


def _pairs(groups: DataFrame, shared: DataFrame) -> DataFrame:
    """(left, right): all pairs of different groups that can have links."""
    matrix = (
        shared.join(groups, "doc_id")
        .groupBy("shingle", "group")
        .agg(
            F.min("n_shingles").alias("least"),
            F.max("n_shingles").alias("most"),
            F.max(F.col("n_shingles") - F.col("place")).alias("rest"),
        )
    )
    # Shingles before the first common one are not shared, so what follows it in either set must suffice.
    side = lambda name: matrix.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in matrix.columns[1:]))
    enough = f"{100 + PERCENT} * least(left_rest, right_rest) >= {PERCENT} * (left_least + right_least)"
    sizes = f"100 * left_most >= {PERCENT} * right_least AND 100 * right_most >= {PERCENT} * left_least"
    # The smaller group is sent to the larger one.
    ordered = "(left_most, left_group) < (right_most, right_group)"
    return (
        side("left").join(side("right"), "shingle")
        .where(f"left_group != right_group AND {enough} AND {sizes}")
        .select(
            F.expr(f"if({ordered}, left_group, right_group)").alias("left"),
            F.expr(f"if({ordered}, right_group, left_group)").alias("right"),
        )
        .distinct()
    )


def _links(texts: DataFrame, described: DataFrame, groups: DataFrame, shared: DataFrame) -> DataFrame:
    """Links within groups and between all pairs of groups that can have any."""
    sketches = stored(_members(described.select("doc_id", "n_shingles", "parity"), groups), "sketches")
    near = stored(
        _facing(sketches, _pairs(groups, shared)).mapInArrow(_near, "left bigint, right bigint, near array<bigint>"), "near"
    )
    # Written first, so that Spark knows how few documents are left before it moves any text.
    left = near.select(F.explode("near").alias("doc_id")).distinct()
    left = stored(groups.join(left, "doc_id", "left_semi"), "opened")
    # Texts travel, not their sets: they are a third of the size.
    members = stored(_members(texts, left), "members")
    return _facing(members, near.where("left != right"), near.where("left = right")).mapInArrow(_open, "a bigint, b bigint")


def _members(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """(group, members): the rows of each group's documents."""
    return rows.join(groups, "doc_id").groupBy("group").agg(F.collect_list(F.struct(*rows.columns)).alias("members"))


def _facing(members: DataFrame, pairs: DataFrame, alone: DataFrame | None = None) -> DataFrame:
    """The members of each pair of groups, and of each group in ``alone`` (by default, all) with itself."""
    named = lambda name: members.select(F.col("group").alias(name), F.col("members").alias(f"{name}_members"))
    across = pairs.join(named("left"), "left").join(named("right"), "right")
    if alone is not None:
        members = members.join(alone.select(F.col("left").alias("group")), "group", "left_semi")
    both = [F.col(source).alias(name) for source, name in (("group", "left"), ("group", "right"))]
    both += [F.col("members").alias(f"{name}_members") for name in ("left", "right")]
    columns = ["left", "right", "left_members", "right_members"]
    return across.select(*columns).unionAll(members.where("size(members) > 1").select(*both))


def _near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups with the documents whose sketches allow a link between them."""
    for batch in batches:
        pairs = []
        for k in range(batch.num_rows):
            left, right = (batch.column(name)[k].as_py() for name in ("left", "right"))
            a, b = (batch.column(f"{name}_members")[k].values for name in ("left", "right"))
            may = _may_link(a, b)
            if left == right:
                np.fill_diagonal(may, False)
            if may.any():
                ids = [x.field("doc_id").to_numpy()[may.any(axis=axis)] for x, axis in ((a, 1), (b, 0))]
                pairs.append((left, right, np.unique(np.concatenate(ids))))
        if pairs:
            columns = [pa.array(x, kind) for x, kind in zip(zip(*pairs), (pa.int64(), pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, names=["left", "right", "near"])


def _may_link(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    """For each two documents, whether their sizes and sketches allow a link."""
    sizes, other_sizes = (x.field("n_shingles").to_numpy() for x in (left, right))
    sketches, others = ([np.frombuffer(p, np.uint64) for p in x.field("parity").to_pylist()] for x in (left, right))
    most = (100 - PERCENT) * (sizes[:, None] + other_sizes)
    may = (100 + PERCENT) * np.abs(sizes[:, None] - other_sizes) <= most
    lengths, other_lengths = (np.array([len(x) for x in xs]) for xs in (sketches, others))
    for n in np.unique(lengths):
        for m in np.unique(other_lengths):
            rows, columns = np.flatnonzero(lengths == n), np.flatnonzero(other_lengths == m)
            block = np.ix_(rows, columns)
            if may[block].any():
                a, b = (_folded(x, min(n, m)) for x in ([sketches[i] for i in rows], [others[i] for i in columns]))
                differ = np.stack([np.bitwise_count(b ^ one).sum(axis=1, dtype=np.int64) for one in a])
                may[block] &= (100 + PERCENT) * differ <= most[block]
    return may


def _folded(sketches: list[np.ndarray], words: int) -> np.ndarray:
    """Sketches of one length cut to ``words``: buckets that fall together add up."""
    return np.bitwise_xor.reduce(np.stack(sketches).reshape(len(sketches), -1, words), axis=1)


def _open(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of two groups: each linked document with the smallest it reaches."""
    for batch in batches:
        for k in range(batch.num_rows):
            left, right = (_sets(batch.column(f"{side}_members")[k]) for side in ("left", "right"))
            a, b = _linked(*left, *right)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _forest(left[0][a], right[0][b])], names=["a", "b"])


def _sets(group: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, sizes, and (shingle, member) sorted by shingle."""
    members = group.values
    member, shingles = shingle_sets(members.field("text"))
    order = np.argsort(shingles, kind="stable")
    sizes = np.bincount(member, minlength=len(members))
    return members.field("doc_id").to_numpy(), sizes, shingles[order], member[order]


def _linked(ids, sizes, shingles, member, other_ids, other_sizes, other_shingles, other_member):
    low = np.searchsorted(other_shingles, shingles, side="left")
    high = np.searchsorted(other_shingles, shingles, side="right")
    # No partner can share more with a document than its whole group does.
    in_union = np.bincount(member[high > low], minlength=len(ids))
    stays = (100 * in_union >= PERCENT * sizes)[member]
    low, high, member = low[stays], high[stays], member[stays]
    pair = np.repeat(member, high - low) * len(other_ids) + other_member[ranges(low, high)]
    both = np.bincount(pair, minlength=len(ids) * len(other_ids)).reshape(len(ids), len(other_ids))
    either = sizes[:, None] + other_sizes - both
    return np.nonzero((100 * both >= PERCENT * either) & (both > 0))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link for each document."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        np.minimum.at(new, b, least[a])
        if (new == least).all():
            break
        least = new
    hangs = least != np.arange(len(nodes))
    return nodes[hangs], nodes[least[hangs]]
