"""Repeated-string removal against a brute-force scan of all strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ratinglab.llm import repeated_strings
from ratinglab.llm.suffix_array import common_prefixes, sorted_suffixes

SCHEMA = "doc_id bigint, text string, place string"


def brute_force(rows, length=100):
    earliest = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            earliest[string] = min(earliest.get(string, (doc_id, at)), (doc_id, at))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if earliest[data[at : at + length]] < (doc_id, at):
                gone[at : at + length] = True
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("ab cdé") for _ in range(n))
    shared, longer = text(120), text(400)
    rows = [(i, text(rng.randint(0, 500))) for i in range(12)]
    rows += [(100 + i, text(rng.randint(0, 90)) + shared + text(rng.randint(0, 90))) for i in range(40)]
    rows += [(200 + i, longer[rng.randint(0, 150) :] + text(30)) for i in range(20)]
    rows += [(300 + i, longer) for i in range(5)]
    rows += [(400, "a" * 700), (401, "a" * 350), (402, "ab" * 300), (403, None), (404, ""), (405, shared[:99])]
    rows += [(406, text(60) + shared + shared + text(10)), (407, "x\x00" * 80), (408, "x\x00" * 80 + "y")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_bytes", [repeated_strings.SHARD_BYTES, 1500])
def test_equals_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_strings, "SHARD_BYTES", shard_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    got = repeated_strings.remove_repeated_strings(docs).drop("kept").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_repeated_rows_keep_their_text(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=300))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text, "b")], SCHEMA)
    got = repeated_strings.remove_repeated_strings(docs).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 300)]


def test_empty_table(spark):
    assert repeated_strings.remove_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_suffixes_and_prefixes():
    rng = np.random.default_rng(3)
    for n in (1, 2, 9, 300):
        data = rng.integers(97, 99, n, dtype=np.uint8)
        order = sorted_suffixes(data)
        text = data.tobytes()
        assert list(order) == sorted(range(n), key=lambda i: text[i:])
        prefix = common_prefixes(data, order, np.array([0]), 50)
        for k in range(1, n):
            a, b = text[order[k - 1] :], text[order[k] :]
            same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert prefix[k] == min(same, 50)
