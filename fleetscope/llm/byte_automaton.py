"""Regular expressions compiled into one deterministic byte automaton.

The rules' expressions become a nondeterministic automaton, subset construction makes it
deterministic, and states that behave alike are merged. What remains is one transition array, so
a text is searched for all rules at once with one array lookup per byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as kind
from re import _parser as regex_parser

import numpy as np

ALL_BYTES = frozenset(range(256))


class _Steps:
    """States with the bytes that lead from one to the next; ``None`` stands for no byte."""

    def __init__(self) -> None:
        self.arcs: list[list[tuple[frozenset | None, int]]] = []

    def state(self) -> int:
        self.arcs.append([])
        return len(self.arcs) - 1

    def arc(self, start: int, end: int, by: frozenset | None = None) -> None:
        self.arcs[start].append((by, end))

    def add(self, items, start: int, fold: bool) -> int:
        """Add a parsed expression that begins in ``start``; returns the state where it ends."""
        for op, value in items:
            if op in (kind.LITERAL, kind.IN):
                end = self.state()
                self.arc(start, end, _bytes(op, value, fold))
            elif op is kind.SUBPATTERN:
                _, flags, _, inner = value
                end = self.add(inner, start, fold or bool(flags & regex_parser.SRE_FLAG_IGNORECASE))
            elif op is kind.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.arc(self.add(choice, start, fold), end)
            elif op is kind.MAX_REPEAT:
                least, most, inner = value
                end = start
                for _ in range(least):
                    end = self.add(inner, end, fold)
                if most is kind.MAXREPEAT:
                    loop = self.state()
                    self.arc(end, loop)
                    self.arc(self.add(inner, loop, fold), loop)
                    end = loop
                else:
                    last = self.state()
                    for _ in range(most - least):
                        self.arc(end, last)
                        end = self.add(inner, end, fold)
                    self.arc(end, last)
                    end = last
            else:
                raise ValueError(f"not supported in a byte rule: {op}")
            start = end
        return start


def _bytes(op, value, fold: bool) -> frozenset:
    if op is kind.LITERAL:
        found = {value}
    else:
        found, negated = set(), False
        for part, x in value:
            if part is kind.NEGATE:
                negated = True
            elif part is kind.LITERAL:
                found.add(x)
            elif part is kind.RANGE:
                found.update(range(x[0], x[1] + 1))
            else:
                raise ValueError(f"not supported in a byte class: {part}")
        found = ALL_BYTES - found if negated else found
    if fold:
        found = found | {ord(chr(x).swapcase()) for x in found if chr(x).isascii() and chr(x).isalpha()}
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``table[state * 256 + byte]`` is the next state times 256.

    The start state is 0. States that complete a rule come last: from ``first_hit`` on, where
    ``hits`` tells the completed rules as a bit mask. A state of ``dead`` never completes any.
    """

    table: np.ndarray
    first_hit: int
    hits: tuple[int, ...]
    dead: int


def compile_rules(patterns: list[str], anywhere: bool) -> Automaton:
    """One automaton for all ``patterns``; ``anywhere`` searches, else matches begin at once."""
    steps = _Steps()
    root = steps.state()
    ends = {}
    for number, pattern in enumerate(patterns):
        start = steps.state()
        steps.arc(root, start)
        ends[steps.add(regex_parser.parse(pattern), start, False)] = 1 << number

    def closure(states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for by, end in steps.arcs[todo.pop()]:
                if by is None and end not in seen:
                    seen.add(end)
                    todo.append(end)
        return frozenset(s for s in seen if s in ends or any(by for by, _ in steps.arcs[s]))

    # Bytes that no rule tells apart share a class.
    sets = list({by for arcs in steps.arcs for by, _ in arcs if by})
    marks = [tuple(b in s for s in sets) for b in range(256)]
    classes = list(dict.fromkeys(marks))
    class_of = np.array([classes.index(m) for m in marks])
    sample = [marks.index(c) for c in classes]

    first = closure([root])
    numbers, todo, rows = {first: 0}, [first], []
    for state in todo:
        row = []
        for byte in sample:
            after = {end for s in state for by, end in steps.arcs[s] if by and byte in by}
            after = closure(after) | (first if anywhere else frozenset())
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    hits = np.array([sum({ends[s] for s in state if s in ends}) for state in todo])
    return _minimal(np.array(rows), hits, class_of)


def _minimal(rows: np.ndarray, hits: np.ndarray, class_of: np.ndarray) -> Automaton:
    """Merge states that no text can tell apart, and number those with hits last."""
    group = np.unique(hits, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[rows]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    members = np.unique(group, return_index=True)[1]
    order = sorted(range(len(members)), key=lambda g: (hits[members[g]] > 0, g != group[0], g))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    table = rank[group[rows[members[order]]]][:, class_of] * 256
    hit = [int(hits[members[g]]) for g in order]
    own = np.arange(len(order)) * 256
    dead = [s for s in range(len(order)) if not hit[s] and (table[s] == own[s]).all()]
    return Automaton(table.ravel(), 256 * sum(not h for h in hit), tuple(hit), int(own[dead[0]]) if dead else -1)
