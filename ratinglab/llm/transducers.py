"""Weighted finite-state transducers that read and write one symbol per step."""

from __future__ import annotations

from collections.abc import Iterable

START = "start"


class Transducer:
    """Rewrites symbols and weighs them, depending on those before.

    An arc is (state, symbols, next state), with the symbol to write and its
    factor if they change: for each of the symbols there is one arc. Without an
    arc, a symbol leads back to the start, and from there as it does at the start.
    """

    def __init__(self, alphabet: str, arcs: Iterable[tuple]) -> None:
        self.alphabet = alphabet
        given = {(state, symbol): (to, *out) for state, symbols, to, *out in arcs for symbol in symbols}
        states = {START} | {state for state, _ in given} | {arc[0] for arc in given.values()}
        self.arcs = {}
        for state in states:
            for symbol in alphabet:
                to, *out = given.get((state, symbol)) or given.get((START, symbol)) or (START,)
                self.arcs[state, symbol] = (to, *(out or (symbol, 1.0)))
        self.start = START

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes, and factors multiply."""
        both = object.__new__(Transducer)
        both.alphabet, both.start, both.arcs = self.alphabet, (self.start, other.start), {}
        waiting, seen = [both.start], {both.start}
        while waiting:
            state = waiting.pop()
            for symbol in self.alphabet:
                left, written, factor = self.arcs[state[0], symbol]
                right, written, more = other.arcs[state[1], written]
                both.arcs[state, symbol] = (left, right), written, factor * more
                if (left, right) not in seen:
                    seen.add((left, right))
                    waiting.append((left, right))
        return both

    def run(self, symbols: Iterable[str]) -> list[tuple[str, float]]:
        """What is written for each symbol, with its factor."""
        state, out = self.start, []
        for symbol in symbols:
            state, written, factor = self.arcs[state, symbol]
            out.append((written, factor))
        return out
