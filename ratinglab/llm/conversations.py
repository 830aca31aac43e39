"""Repair the structure of conversations with the cheapest edits.

A conversation is right if it is empty, or if user and assistant take turns,
beginning with the user and ending with the assistant, after at most one system
turn. Only the first letter of a role counts. Turns that are blank or repeat an
earlier one must go; a turn that ends without a full stop, question or
exclamation mark may stay at a cost.

The cheapest edits are found by iterative-deepening A*: a depth-first search
tries edits in alphabetical order under a cost bound that grows by one, and
remembers which states failed with how much left to spend. The first path that
ends well is the answer: the cheapest, and of equally cheap ones the first in
the alphabet. Long conversations are searched in blocks from the last to the
first. Each block is solved for every state it may begin in, with the known cost
of all that follows, so the work grows with the length and not with its square.

Turns are ordered by number (nulls first), then by role and text. Null roles and
texts count as one space. For the search a conversation meets in one task as
about 35 bytes a turn, its audit being one value; its texts pass through one task
in order, and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.functions.batches import runs, whole_groups

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5

#: Kinds of turns: the first letter of the role, plus LETTERS times the fault.
LETTERS = 4
SYSTEM, USER, ASSISTANT, OTHER = range(LETTERS)
SOUND, REMOVED, CUT_OFF = range(3)

#: States of a repaired conversation: what it ends in so far. NOTHING and ANSWERED may be the end.
NOTHING, AFTER_SYSTEM, ASKED, ANSWERED = range(4)
NEVER = 1 << 60
AT_END = (0, NEVER, NEVER, 0)

BLOCK_TURNS = 64
ROWS_AT_ONCE = 1 << 16

BLANKS = " \t\n\v\f\r"


def _next_letter(state: int) -> int:
    return ASSISTANT if state == ASKED else USER


def _after(letter: int) -> int:
    return {SYSTEM: AFTER_SYSTEM, USER: ASKED, ASSISTANT: ANSWERED}[letter]


def _least_cost(kind: int) -> int:
    fault, letter = divmod(kind, LETTERS)
    if fault != SOUND:
        return COST[DELETE]
    return COST[REROLE] if letter == OTHER else 0


class _Block:
    """The search over some turns, given the cost of what follows from each state."""

    def __init__(self, kinds: bytes, following: Sequence[int], last: bool) -> None:
        self._kinds, self._following, self._last = kinds, following, last
        self._ahead = [min(following)]
        for kind in reversed(kinds):
            self._ahead.append(self._ahead[-1] + _least_cost(kind))
        self._ahead.reverse()
        self._failed: dict[tuple[int, int], int] = {}

    def cheapest(self, state: int) -> tuple[int, str, int]:
        """Cost to the end of the conversation, this block's edits, and the state after them."""
        for bound in count(self._ahead[0]):
            path: list[str] = []
            end = self._search(0, state, bound, path)
            if end is not None:
                return bound, "".join(reversed(path)), end
        raise AssertionError

    def _search(self, at: int, state: int, left: int, path: list[str]) -> int | None:
        if self._ahead[at] > left or self._failed.get((at, state), -1) >= left:
            return None
        if at == len(self._kinds) and self._following[state] <= left:
            return state
        for edit, to, then, cost in self._edits(at, state):
            end = self._search(to, then, left - cost, path)
            if end is not None:
                path.append(edit)
                return end
        self._failed[at, state] = left
        return None

    def _edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in alphabetical order: letter, next turn, next state, cost."""
        wanted = _next_letter(state)
        if at == len(self._kinds):
            # Between blocks, turns are inserted by the later one.
            if self._last:
                yield INSERT, at, _after(wanted), COST[INSERT]
            return
        fault, letter = divmod(self._kinds[at], LETTERS)
        yield DELETE, at + 1, state, COST[DELETE]
        yield INSERT, at, _after(wanted), COST[INSERT]
        if fault == REMOVED:
            return
        extra = CUT_OFF_COST if fault == CUT_OFF else 0
        if letter == wanted or (letter == SYSTEM and state == NOTHING):
            yield KEEP, at + 1, _after(letter), COST[KEEP] + extra
        yield REROLE, at + 1, _after(wanted), COST[REROLE] + extra


@lru_cache(maxsize=1 << 16)
def _solved(kinds: bytes, following: tuple[int, ...], last: bool, state: int) -> tuple[int, str, int]:
    return _Block(kinds, following, last).cheapest(state)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for turns of these kinds."""
    following: tuple[int, ...] = AT_END
    solved = []
    starts = range(0, max(len(kinds), 1), BLOCK_TURNS)
    for start in reversed(starts):
        block = kinds[start : start + BLOCK_TURNS], following, start == starts[-1]
        states = range(LETTERS) if start else [NOTHING]
        solved.append([_solved(*block, state) for state in states])
        following = tuple(cost for cost, _, _ in solved[-1])
    state, edits = NOTHING, []
    for block in reversed(solved):
        _, part, state = block[state]
        edits.append(part)
    return following[0], "".join(edits)


def _in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with the keys that order turns."""
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    return rows.withColumns({
        "opening": F.left("text", F.lit(40)),
        "hash": F.xxhash64("role", "text"),
        "hash2": F.xxhash64(F.lit(1), "text", "role"),
    })


#: Nulls come first.
ORDER = "turn", "role", "opening", "hash", "hash2"


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): its faults and the cheapest repair.

    gaps: missing turn numbers between the least and the greatest (null if they
    exceed 64 bits). blank, duplicate, truncated: turns by their first fault.
    illegal: neighbours whose roles don't follow each other. cost and audit: the
    cheapest edits and their initials (Delete, Insert, Keep, Rerole). An empty
    table gives an empty result.
    """
    text = F.rtrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(text == "", REMOVED).when(F.right(text, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    rows = _in_order(turns).withColumn("kind", (letter + LETTERS * fault).cast("tinyint"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
    schema = f"conv_id {id_type}, {', '.join(f'{c} bigint' for c in counts)}, audit string"
    return (
        rows.drop("text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *ORDER)
        .select("conv_id", "turn", "kind", "hash", "hash2")
        .mapInArrow(_audits, schema)
    )


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, "conv_id", ROWS_AT_ONCE):
        ids, ends = runs(rows.column("conv_id"))
        starts = np.array([0, *ends[:-1]])
        per_conversation = lambda flags: np.add.reduceat(flags, starts, dtype=np.int64)
        conversation = np.repeat(np.arange(len(ends)), np.diff([0, *ends]))
        kinds = rows.column("kind").to_numpy().astype(np.uint8)
        fault, letter = kinds // LETTERS, kinds % LETTERS
        # The sort is stable, so of equal turns the earliest comes first.
        keys = [rows.column("hash2").to_numpy(), rows.column("hash").to_numpy(), conversation]
        order = np.lexsort(keys)
        again = np.zeros(len(kinds), bool)
        again[order[1:]] = np.logical_and.reduce([key[order[1:]] == key[order[:-1]] for key in keys])
        blank = fault == REMOVED
        duplicate = again & ~blank
        kinds[duplicate] = REMOVED * LETTERS + letter[duplicate]
        follows = np.zeros((LETTERS, LETTERS), bool)
        follows[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
        illegal = np.zeros(len(kinds), bool)
        illegal[1:] = ~follows[letter[:-1], letter[1:]]
        illegal[starts] = False
        data = kinds.tobytes()
        found = [cheapest_edits(data[start:end]) for start, end in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(_gaps(rows.column("turn"), starts, ends), pa.int64()),
                pa.array(per_conversation(blank)),
                pa.array(per_conversation(duplicate)),
                pa.array(per_conversation((fault == CUT_OFF) & ~duplicate)),
                pa.array(per_conversation(illegal)),
                pa.array([cost for cost, _ in found], pa.int64()),
                pa.array([edits for _, edits in found], pa.string()),
            ],
            names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
        )


def _gaps(turns: pa.Array, starts: np.ndarray, ends: list[int]) -> list[int | None]:
    """Numbers missing between the first and last turn; turns are sorted, nulls first."""
    known = turns.is_valid().to_numpy(zero_copy_only=False)
    numbers = turns.fill_null(0).to_numpy()
    new = known.copy()
    new[1:] &= (numbers[1:] != numbers[:-1]) | ~known[:-1]
    new[starts] = known[starts]
    distinct = np.add.reduceat(new, starts, dtype=np.int64)
    firsts = np.minimum(starts + np.add.reduceat(~known, starts, dtype=np.int64), np.array(ends) - 1)
    gaps = []
    for first, end, different in zip(firsts, ends, distinct):
        missing = int(numbers[end - 1]) - int(numbers[first]) + 1 - int(different) if different else 0
        gaps.append(missing if missing < 2**63 else None)
    return gaps


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, position from 0, role, text) that the edits of ``audits`` leave of ``turns``.

    Each partition holds whole conversations, in order. Inserted turns have an
    empty text. Conversations of which nothing is left have no rows.
    """
    rows = _in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select("conv_id", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:-1]), "audit")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    # A conversation's audit comes before its turns.
    return (
        rows.unionByName(plans)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
        .select("conv_id", "role", "text", "audit")
        .mapInArrow(_apply, f"conv_id {id_type}, position bigint, role string, text string")
    )


class _Repair:
    """Follows the edits of one conversation, turn by turn."""

    def __init__(self, conv_id, edits: str) -> None:
        self._id, self._edits, self._at, self._position, self._state = conv_id, edits, 0, 0, NOTHING

    def _turn(self, role: str, text: str) -> tuple:
        self._state = {"s": AFTER_SYSTEM, "u": ASKED, "a": ANSWERED}[role[0]]
        self._position += 1
        return self._id, self._position - 1, role, text

    def inserted(self) -> Iterator[tuple]:
        while self._edits[self._at : self._at + 1] == INSERT:
            self._at += 1
            yield self._turn(self._wanted(), "")

    def _wanted(self) -> str:
        return "assistant" if self._state == ASKED else "user"

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self._edits[self._at]
        self._at += 1
        if edit != DELETE:
            yield self._turn(role if edit == KEEP else self._wanted(), text)


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = "conv_id", "position", "role", "text"
    repair = _Repair(None, "")
    id_type = None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = id_type, pa.int64(), pa.string(), pa.string()
        columns = zip(*rows) if rows else ([],) * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        id_type = batch.column("conv_id").type
        rows: list[tuple] = []
        for conv_id, role, text, edits in zip(*(column.to_pylist() for column in batch.columns)):
            if edits is None:
                rows += repair.turn(role, text)
            else:
                rows += repair.inserted()
                repair = _Repair(conv_id, edits)
        yield batch_of(rows)
    if id_type is not None:
        yield batch_of(list(repair.inserted()))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of the ``role:text`` lines of each conversation of ``repaired_turns``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, id_type = None, None, None
        done: list[tuple] = []
        for batch in batches:
            id_type = batch.column("conv_id").type
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digest_batch(done, id_type)
            done = []
        if digest:
            yield _digest_batch([(current, digest.hexdigest())], id_type)

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {id_type}, repaired_sha256 string")


def _digest_batch(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = pa.array([i for i, _ in done], id_type), pa.array([d for _, d in done], pa.string())
    return pa.RecordBatch.from_arrays(list(columns), names=["conv_id", "repaired_sha256"])
