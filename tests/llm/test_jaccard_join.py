"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ratinglab.llm import jaccard_join

SCHEMA = "doc_id bigint, text string, node string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    name = {doc_id: doc_id for doc_id in sets}
    root = lambda x: x if name[x] == x else root(name[x])
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[a]:
                x, y = sorted((root(a), root(b)))
                name[y] = x
    return sorted((doc_id, len(sets[doc_id]), root(doc_id)) for doc_id in sets)


def made_up_rows():
    rng = random.Random(8)
    word = lambda: rng.choice(["Aa", "b", "é", "É", "ccc", "d.", "e", "f g", "h", "i", "jj", "K"])
    text = lambda n: [word() for _ in range(n)]

    def edited(words, times):
        words = list(words)
        for _ in range(times):
            words[rng.randrange(len(words))] = word()
        return words

    rows, base = [], text(120)
    for _ in range(90):
        rows.append(edited(base, rng.randint(0, 6)))
    for _ in range(6):
        chain = text(60)
        for _ in range(6):
            chain = edited(chain, 1)
            rows.append(chain)
    common = text(30)
    rows += [text(rng.randint(1, 30)) + common for _ in range(30)]
    rows += [text(rng.randint(0, 9)) for _ in range(40)]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in rows]
    texts += [texts[0], texts[0].upper(), None, "", " \n ", "\x0b", "one", "One", "one two", "a b c d e", "a b c d e f"]
    rng.shuffle(texts)
    return list(enumerate(texts, 7))


@pytest.mark.parametrize("group", [jaccard_join.GROUP_DOCUMENTS, 5])
def test_equals_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(jaccard_join, "GROUP_DOCUMENTS", group)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, jaccard_join.similar_groups(docs).collect())) == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(3, "a b c d e f", "x"), (3, "a b c d e f", "x"), (None, "a b c d e f", "x")]
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in got] == [3, 3, 3]


def test_sketches_keep_every_link_and_settle_unlike_sets():
    rng = np.random.default_rng(1)
    new = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64)
    base = new(600)
    mixes = [(600, 0), (590, 5), (500, 10), (510, 30), (480, 0), (550, 60), (540, 70), (300, 300), (0, 500), (0, 3)]
    sets = [np.concatenate([rng.choice(base, kept, replace=False), new(added)]) for kept, added in mixes]
    sizes = np.array([len(x) for x in sets])
    parity = jaccard_join._parities(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), sizes)
    table = pa.StructArray.from_arrays([pa.array(sizes), parity], names=["n_shingles", "parity"])
    may = jaccard_join._may_link(table, table)
    both = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    linked = 100 * both >= 80 * (sizes[:, None] + sizes - both)
    assert may[linked].all()
    assert not may[:7, 7:].any()
