"""Repairs of made-up conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from ratinglab.llm import conversations
from ratinglab.llm.conversations import CUT_OFF, LETTERS, OTHER, REMOVED, cheapest_edits

RIGHT = re.compile(r"(s?(ua)+)?")


def first_of_cheapest(kinds):
    """Cost and edits by trying all edit strings in order of cost, then of the alphabet."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(kinds) and RIGHT.fullmatch(roles):
            return cost, edits
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        steps = [("I", 5, at, "u"), ("I", 5, at, "a")]
        if at < len(kinds):
            fault, letter = divmod(kinds[at], LETTERS)
            steps.append(("D", 2, at + 1, ""))
            if fault != REMOVED:
                extra = 5 * (fault == CUT_OFF)
                steps += [("R", 1 + extra, at + 1, "u"), ("R", 1 + extra, at + 1, "a")]
                if letter != OTHER:
                    steps.append(("K", extra, at + 1, "sua"[letter]))
        for edit, price, to, role in steps:
            heapq.heappush(queue, (cost + price, edits + edit, to, roles + role))


@pytest.mark.parametrize("block", [1, 2, 64])
def test_edits_are_the_first_of_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rng = random.Random(block)
    assert cheapest_edits(b"") == (0, "")
    for _ in range(300):
        kinds = bytes(rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 10]) for _ in range(rng.randint(1, 6)))
        assert cheapest_edits(kinds) == first_of_cheapest(kinds), kinds


def test_long_conversations_take_linear_work():
    kinds = bytes(random.Random(1).choice([0, 1, 2, 3, 5, 6, 9, 10]) for _ in range(50_000))
    cost, edits = cheapest_edits(kinds)
    assert cost > 0 and len(edits) >= len(kinds)


# Made-up turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!\n "), (1, 5, "user", "cut"),
    (2, None, "user", None), (2, 3, None, "What."), (2, 3, "user", "Same."), (2, 3, "user", "Same."),
    (3, 0, "assistant", " \t"), (4, None, "tool", "Fine."), (4, None, "assistant", "Yes."),
    (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."), (5, -(2**63), "user", "a."), (5, 2**63 - 1, "u", "a."),
]


def test_faults_edits_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*row, "x", 7) for row in TURNS], "conv_id bigint, turn bigint, role string, text string, audit string, hash int")
    audits = conversations.audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found == {
        1: (2, 0, 0, 1, 0, 2, "KKKD"),
        2: (0, 1, 1, 0, 3, 6, "DRRD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 1, 2, "RR"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        5: (None, 0, 0, 0, 1, 1, "KR"),
    }
    repaired = conversations.repaired_turns(turns, audits)
    rows = sorted(((r.conv_id or 0, r.position, r.role, r.text) for r in repaired.collect()))
    assert [r for r in rows if r[0] in (0, 1, 5)] == [
        (0, 0, "user", "Lost."), (0, 1, "assistant", "Found."),
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!\n "),
        (5, 0, "user", "a."), (5, 1, "assistant", "a."),
    ]
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert digests[None] == hashlib.sha256(b"user:Lost.\nassistant:Found.").hexdigest()
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi!\n ").hexdigest()
    assert 3 not in digests
    assert conversations.audit_conversations(turns.limit(0)).collect() == []
