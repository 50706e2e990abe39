"""Deterministic automata over bytes, compiled from regular expressions.

Covers what scanning rules need: literals, sets, alternatives, groups, greedy
repeats and ``(?i:...)``. Look-around, anchors and back references are refused.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

import numpy as np


def _byte_set(items: list, ignore_case: bool) -> frozenset[int]:
    found: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif kind is not op.NEGATE:
            raise ValueError(f"{kind} isn't supported in a set")
    if ignore_case:
        found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(set(range(256)) - found if items[0][0] is op.NEGATE else found)


class Nfa:
    """States with byte-set moves and empty moves; ``backwards`` reads each pattern from its end."""

    def __init__(self, backwards: bool = False):
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, ignore_case: bool = False) -> int:
        """Appends the parsed pattern ``items`` after ``start``; returns the state at its end."""
        for kind, value in reversed(list(items)) if self.backwards else items:
            end = self.state()
            if kind in (op.LITERAL, op.IN):
                self.moves[start].append((_byte_set(value if kind is op.IN else [(kind, value)], ignore_case), end))
            elif kind is op.SUBPATTERN:
                self.empty[self.add(value[3], start, ignore_case or bool(value[1] & re.IGNORECASE))].append(end)
            elif kind is op.BRANCH:
                for way in value[1]:
                    first = self.state()
                    self.empty[start].append(first)
                    self.empty[self.add(way, first, ignore_case)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, what = value
                for _ in range(least):
                    start = self.add(what, start, ignore_case)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.empty[start].append(loop)
                    self.empty[self.add(what, loop, ignore_case)].append(loop)
                    start = loop
                else:
                    for _ in range(most - least):
                        self.empty[start].append(end)
                        start = self.add(what, start, ignore_case)
                self.empty[start].append(end)
            else:
                raise ValueError(f"{kind} isn't supported")
            start = end
        return start

    def closure(self, states) -> frozenset[int]:
        seen, stack = set(states), list(states)
        while stack:
            for s in self.empty[stack.pop()]:
                if s not in seen:
                    seen.add(s)
                    stack.append(s)
        return frozenset(seen)


class Automaton:
    """One minimal automaton for several patterns.

    ``byte_class`` maps a byte to its column of ``table``; ``table[state,
    column]`` is the next state; ``accepts[state]`` has bit k set when pattern k
    ends there. State ``start`` is first. ``anywhere`` lets matches begin at any byte.
    """

    def __init__(self, patterns: list[bytes], backwards: bool = False, anywhere: bool = False):
        nfa = Nfa(backwards)
        first = nfa.state()
        ends = {nfa.add(_parser.parse(p), first): 1 << k for k, p in enumerate(patterns)}
        sets = sorted({s for moves in nfa.moves for s, _ in moves}, key=sorted)
        marks = np.array([[b in s for s in sets] for b in range(256)])
        _, sample, classes = np.unique(marks, axis=0, return_index=True, return_inverse=True)
        self.byte_class = classes.reshape(-1).astype(np.uint8).tobytes()
        begin = nfa.closure([first])
        known, rows, accepts, queue = {begin: 0}, [], [], [begin]
        for states in queue:
            accepts.append(sum({ends[s] for s in states if s in ends}))
            row = []
            for byte in sample.tolist():
                after = nfa.closure([t for s in states for chars, t in nfa.moves[s] if byte in chars]) | (begin if anywhere else frozenset())
                if after not in known:
                    known[after] = len(known)
                    queue.append(after)
                row.append(known[after])
            rows.append(row)
        self._minimise(np.array(rows), np.array(accepts))

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        """Merges states that accept alike and lead to merged states alike, until nothing splits any more."""
        group, count = np.unique(accepts, return_inverse=True)[1], 0
        while group.max() + 1 != count:
            count = group.max() + 1
            group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        _, sample = np.unique(group, return_index=True)
        self.table, self.accepts, self.start = group[table[sample]], accepts[sample], int(group[0])
