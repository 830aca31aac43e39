"""SimHash groups against a comparison of all pairs, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ratinglab.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(values):
    """The smallest id reachable from each id through pairs that differ in two bits at most."""
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, a in values.items():
            for j, b in values.items():
                if (a ^ b).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


TEXTS = [
    None, "", " \t\n", "One", "one", "one two", "one two three", "a b c d", "A  B\tC d", "É é 漢字 x y", "É é 漢字 x y z",
    "x " * 5000, "\x1cz\x1c z z z",
]


def test_fingerprints_equal_the_plain_form():
    for text in TEXTS:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    monkeypatch.setattr(simhash, "HASHES_AT_ONCE", 7)
    text = " ".join(random.Random(1).choices("abcdefg", k=60))
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def _near_values(seed, count, free_bits):
    """Numbers of which many differ in few bits."""
    rng = random.Random(seed)
    base = rng.getrandbits(64)
    return [base ^ sum(1 << b for b in rng.sample(range(free_bits), rng.choice([0, 1, 2, 3, 6]))) for _ in range(count)]


@pytest.mark.parametrize("pairs_at_once", [50, 1 << 22])
def test_trees_find_all_close_pairs(monkeypatch, pairs_at_once):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", pairs_at_once)
    values = np.unique(np.array(_near_values(3, 300, 64), np.uint64))
    shards = np.sort(np.arange(len(values)) % 3)
    found = set(zip(*(x.tolist() for x in simhash.BKForest(values, shards).links(2))))
    expected = {
        (i, j) for i in range(len(values)) for j in range(i)
        if shards[i] == shards[j] and (int(values[i]) ^ int(values[j])).bit_count() <= 2
    }
    assert found == expected and len(found) > 20


@pytest.mark.parametrize("large_shard", [2, 4096])
def test_links_join_what_all_pairs_join(spark, monkeypatch, large_shard):
    monkeypatch.setattr(simhash, "LARGE_SHARD", large_shard)
    values = sorted(set(_near_values(5, 150, 64) + _near_values(6, 150, 40)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    place = {v: i for i, v in enumerate(signed)}
    links = [(place[r.a], place[r.b]) for r in simhash.close_fingerprints(table).collect()]
    a, b = (np.array(x, np.int64) for x in zip(*links))
    expected = groups_by_all_pairs(dict(enumerate(values)))
    assert simhash.smallest_reachable(len(values), a, b).tolist() == [expected[i] for i in range(len(values))]


def test_groups_equal_all_pairs(spark):
    words = random.Random(2).choices([f"w{i}" for i in range(500)], k=400)
    texts = TEXTS + [" ".join(words)] * 3 + [" ".join([*words[:i], "new", *words[i:]]) for i in range(0, 400, 20)]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)] + [(0, None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, shard string")
    found = simhash.similar_groups(docs).collect()
    assert len(found) == len(rows)
    values = {i: plain_fingerprint(text) for i, text in enumerate(texts)}
    expected = groups_by_all_pairs(values)
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found} == {(i, values[i], expected[i]) for i in values}
    assert simhash.similar_groups(docs.limit(0)).collect() == []
