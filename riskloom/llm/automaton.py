"""Regular expressions compiled into one deterministic automaton over bytes.

Patterns may use literal characters, ``\\xHH`` and escaped punctuation,
classes, groups, alternation and the repetitions ``?``, ``*`` and ``+``.
Subset construction turns all patterns into one table of transitions, which
partition refinement then makes as small as possible.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Graph:
    """A nondeterministic automaton: per state, free moves and moves on a set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.step: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.step.append(None)
        return len(self.free) - 1


class _Parser:
    """Builds the states of one pattern; every part is a pair of its entry and exit."""

    def __init__(self, graph: _Graph, pattern: str, ignore_case: bool):
        self.graph, self.pattern, self.at, self.ignore_case = graph, pattern, 0, ignore_case

    def _next(self) -> str:
        return self.pattern[self.at] if self.at < len(self.pattern) else ""

    def alternatives(self) -> tuple[int, int]:
        entry, exit_ = self.graph.state(), self.graph.state()
        while True:
            first, last = self._sequence()
            self.graph.free[entry].append(first)
            self.graph.free[last].append(exit_)
            if self._next() != "|":
                return entry, exit_
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        entry = last = self.graph.state()
        while self._next() not in ("", "|", ")"):
            first, end = self._repeated()
            self.graph.free[last].append(first)
            last = end
        return entry, last

    def _repeated(self) -> tuple[int, int]:
        first, last = self._single()
        sign = self._next()
        if sign and sign in "?*+":
            self.at += 1
            entry, exit_ = self.graph.state(), self.graph.state()
            self.graph.free[entry] += [first] + [exit_] * (sign != "+")
            self.graph.free[last] += [exit_] + [first] * (sign != "?")
            return entry, exit_
        return first, last

    def _single(self) -> tuple[int, int]:
        if self._next() == "(":
            self.at += 1
            part = self.alternatives()
            self.at += 1
            return part
        allowed = self._class() if self._next() == "[" else {self._character()}
        if self.ignore_case:
            allowed |= {ord(chr(x).swapcase()) for x in allowed if chr(x).isascii() and chr(x).isalpha()}
        first, last = self.graph.state(), self.graph.state()
        self.graph.step[first] = (frozenset(allowed), last)
        return first, last

    def _character(self) -> int:
        character = self._next()
        self.at += 1
        if character != "\\":
            return ord(character)
        character = self._next()
        self.at += 1
        if character != "x":
            return ord(character)
        self.at += 2
        return int(self.pattern[self.at - 2:self.at], 16)

    def _class(self) -> set[int]:
        self.at += 1
        allowed: set[int] = set()
        while self._next() != "]":
            low = high = self._character()
            if self._next() == "-" and self.pattern[self.at + 1] != "]":
                self.at += 1
                high = self._character()
            allowed |= set(range(low, high + 1))
        self.at += 1
        return allowed


@dataclass(frozen=True)
class Automaton:
    """``table[state, kind]`` is the next state, where ``kinds`` maps each byte to its kind.

    ``accepts[state]`` has one bit for each pattern that ends there. State 0 is
    the first one; ``dead`` (or -1) leads nowhere.
    """
    table: np.ndarray
    kinds: np.ndarray
    accepts: np.ndarray
    dead: int

    def resets(self) -> np.ndarray:
        """Which bytes lead to the first state from everywhere, so that a scan can begin after them."""
        return (self.table == 0).all(axis=0)[self.kinds]


def compile_patterns(patterns: list[str], ignore_case: list[bool], anchored: bool = False) -> Automaton:
    """One automaton for all patterns; unless ``anchored``, a match may begin at any byte."""
    graph = _Graph()
    parts = [_Parser(graph, p, fold).alternatives() for p, fold in zip(patterns, ignore_case)]

    def closure(states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for other in graph.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)

    kinds, samples = np.zeros(256, np.int64), []
    known: dict[tuple, int] = {}
    moves = [x[0] for x in graph.step if x]
    for byte in range(256):
        kinds[byte] = known.setdefault(tuple(byte in x for x in moves), len(known))
        if len(known) > len(samples):
            samples.append(byte)

    begin = closure({entry for entry, _ in parts})
    subsets, rows = {begin: 0}, []
    for subset in (order := [begin]):
        row = []
        for byte in samples:
            reached = {graph.step[s][1] for s in subset if graph.step[s] and byte in graph.step[s][0]}
            following = closure(reached) | (frozenset() if anchored else begin)
            if following not in subsets:
                subsets[following] = len(order)
                order.append(following)
            row.append(subsets[following])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum(1 << k for k, (_, last) in enumerate(parts) if last in subset) for subset in order])

    # States are alike if they accept alike and lead to states that are alike.
    _, group = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)
        if finer.max() == group.max():
            break
        group = finer
    _, leaders, names = np.unique(group, return_index=True, return_inverse=True)
    rank = np.argsort(np.argsort(leaders))  # keeps the first state first
    small = np.empty((len(leaders), len(samples)), np.int64)
    small[rank] = rank[names[table[leaders]]]
    marks = np.empty(len(leaders), np.int64)
    marks[rank] = accepts[leaders]
    stuck = np.flatnonzero((small == np.arange(len(small))[:, None]).all(axis=1) & (marks == 0))
    return Automaton(small, kinds, marks, int(stuck[0]) if len(stuck) and anchored else -1)
