"""A semi-Markov conditional random field over stretches of numbers.

A stretch is cut into atoms: digit groups and the characters between them. A candidate is any run
of atoms up to a fixed length, described as a whole (how many digits, how they are grouped, whether
a check digit fits). The model scores candidates of every kind, and dynamic programming picks the
boundaries and kinds that score best together.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np

KINDS = ("ip", "card", "phone")
MAX_ATOMS = 13
ATOM = re.compile(r"[0-9]+|[^0-9]")
FEATURES = 15
TRAINING_ROWS = 400
STEPS = 60


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def features(span: str, before: str, after: str) -> list[float]:
    """Description of a whole candidate; ``before`` and ``after`` are the characters around it."""
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    marks = set(re.sub("[0-9]", "", span))
    n, sizes = len(digits), [len(g) for g in groups]
    plus = span[0] == "+"
    quad = marks == {"."} and len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)
    even = len(groups) == 1 or len(marks) == 1 and max(sizes[:-1]) == min(sizes[:-1]) == 4
    local = n == 10 and sizes == [3, 3, 4] and len(marks) >= 1
    return [
        1.0, quad, 13 <= n <= 19 and luhn(digits), n == 16, even and not plus, plus, plus and 8 <= n <= 15,
        local, "(" in marks and span.count("(") == span.count(")"), n < 8 or n > 19, len(groups) / 4,
        before.isalnum() or after.isalnum(), before in ("+", "(", ".", "-"), after in (".", "-", ")"),
        span.count("(") != span.count(")"),
    ]


class Stretch:
    """Atoms of a stretch and its candidates: segment (i, j) covers the atoms from i up to j."""

    def __init__(self, text: str, start: int, end: int):
        self.cuts = [start, *(m.end() for m in ATOM.finditer(text, start, end))]
        self.segments, rows = [], []
        for i in range(len(self.cuts) - 1):
            first = text[self.cuts[i]]
            if first not in "+(" and not first.isdigit():
                continue
            for j in range(i + 1, min(i + MAX_ATOMS, len(self.cuts) - 1) + 1):
                a, b = self.cuts[i], self.cuts[j]
                if b - a > 40:
                    break
                if text[b - 1].isdigit() and b - a >= 7:
                    self.segments.append((i, j))
                    rows.append(features(text[a:b], text[a - 1:a], text[b:b + 1]))
        self.features = np.array(rows, dtype=float).reshape(-1, FEATURES)


def best_segments(stretch: Stretch, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """The best-scoring choice of spans that do not overlap, as (start, end, kind)."""
    if not stretch.segments:
        return []
    scores = stretch.features @ weights.T
    ending: dict[int, list[tuple[int, float, int]]] = {}
    for (i, j), row in zip(stretch.segments, scores):
        kind = int(row.argmax())
        if row[kind] > 0:
            ending.setdefault(j, []).append((i, float(row[kind]), kind))
    best, choice = [0.0], [None]
    for j in range(1, len(stretch.cuts)):
        score, pick = best[j - 1], None
        for i, gain, kind in ending.get(j, ()):
            if best[i] + gain > score:
                score, pick = best[i] + gain, (i, kind)
        best.append(score)
        choice.append(pick)
    found, j = [], len(stretch.cuts) - 1
    while j:
        if choice[j]:
            i, kind = choice[j]
            found.append((stretch.cuts[i], stretch.cuts[j], KINDS[kind]))
            j = i
        else:
            j -= 1
    return found[::-1]


def _expected(stretch: Stretch, scores: np.ndarray) -> np.ndarray:
    """Probability of every (segment, kind) under the model, by the forward-backward method."""
    count = len(stretch.cuts)
    total = np.logaddexp.reduce(scores, axis=1)
    forward, backward = np.zeros(count), np.zeros(count)
    ending, beginning = [[] for _ in range(count)], [[] for _ in range(count)]
    for k, (i, j) in enumerate(stretch.segments):
        ending[j].append((i, total[k]))
        beginning[i].append((j, total[k]))
    for j in range(1, count):
        forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[i] + s for i, s in ending[j])])
    for i in range(count - 2, -1, -1):
        backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[j] + s for j, s in beginning[i])])
    i, j = np.array(stretch.segments).T
    return np.exp(forward[i, None] + scores + backward[j, None] - forward[-1])


def training_rows(count: int, seed: int = 7) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Invented stretches of numbers with their true spans. None of the numbers is real."""
    draw = random.Random(seed)

    def number(n: int) -> str:
        return str(draw.randint(1, 9)) + "".join(str(draw.randint(0, 9)) for _ in range(n - 1))

    def card() -> str:
        digits = number(15)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        mark = draw.choice(["", "", " ", "-"])
        return mark.join(digits[k:k + 4] for k in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return draw.choice([f"+{number(1)} ({a}) {b}-{c}", f"+{number(2)} {a} {b}{c}", f"({a}) {b}-{c}",
                            f"{a}-{b}-{c}", f"+{number(2)}-{a}-{c}-{b}", f"{a}.{b}.{c}", f"+{number(12)}"])

    def other() -> str:
        wrong = number(16)
        while luhn(wrong):
            wrong = number(16)
        return draw.choice([number(draw.randint(1, 12)), wrong, f"20{number(2)}-0{number(1)}-1{number(1)}",
                            f"{number(2)} {number(3)} {number(3)}", f"{number(1)}.{number(2)}.{number(1)}",
                            f"{number(3)} {number(4)}", f"20{number(2)}-20{number(2)}"])

    makers = {"card": card, "phone": phone, "ip": lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4))}
    rows = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(draw.choice([1, 1, 2, 3])):
            kind = draw.choice([*KINDS, None])
            text += " " if text else ""
            piece = makers[kind]() if kind else other()
            spans += [(len(text), len(text) + len(piece), kind)] if kind else []
            text += piece
        rows.append((text, spans))
    return rows


@lru_cache(maxsize=2)
def trained_weights(rows: int = TRAINING_ROWS, steps: int = STEPS) -> np.ndarray:
    """Weights fitted by gradient ascent on the likelihood of ``rows`` invented stretches."""
    stretches, truth = [], []
    for text, spans in training_rows(rows):
        stretch = Stretch(text, 0, len(text))
        if stretch.segments:
            true = np.zeros((len(stretch.segments), len(KINDS)))
            places = {(stretch.cuts[i], stretch.cuts[j]): k for k, (i, j) in enumerate(stretch.segments)}
            for start, end, kind in spans:
                true[places[start, end], KINDS.index(kind)] = 1
            stretches.append(stretch)
            truth.append(true)
    weights, squares = np.zeros((len(KINDS), FEATURES)), np.full((len(KINDS), FEATURES), 1e-6)
    for _ in range(steps):
        slope = -0.02 * weights
        for stretch, true in zip(stretches, truth):
            slope += (true - _expected(stretch, stretch.features @ weights.T)).T @ stretch.features
        squares += slope ** 2
        weights = weights + 1.5 * slope / np.sqrt(squares)
    return weights
