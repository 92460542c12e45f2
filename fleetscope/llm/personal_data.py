"""Search of whole texts for personal data: mail and network addresses, payment cards, phones.

Fixed rules find what is plainly written. A semi-Markov model reads every stretch of numbers as a
whole and adds what the rules miss, such as two card numbers side by side or a phone number
without a country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame

from fleetscope.llm.span_model import Stretch, best_segments, luhn, trained_weights
from fleetscope.llm.text_batches import map_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Seven digits or more with at most three other characters between two of them.
NUMBERS = re.compile(r"[+(]{0,2}[0-9](?:[\x20().+-]{0,3}[0-9]){6,}")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each rule that do not overlap, without those that fail its check."""
    found, end = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        # The name before the sign: as far back as its characters reach.
        at = max(end, m.start() - 64)
        while at > end and text[at] in LOCAL_PART:
            at = max(end, at - 4096)
        start = m.start() - len(text[at:m.start()]) + len(text[at:m.start()].rstrip(LOCAL_PART))
        if start < m.start():
            found.append(("email", start, m.end()))
            end = m.end()
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def model_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """What the model finds in the stretches of numbers."""
    return [(kind, start, end) for m in NUMBERS.finditer(text)
            for start, end, kind in best_segments(Stretch(text, *m.span()), weights)]


def personal_spans(text: str, weights: np.ndarray) -> tuple[list, list]:
    """The rules' spans, and all spans: those and what the model adds without touching them."""
    if not re.search("[0-9@]", text):
        return [], []
    rules = rule_spans(text)
    taken = sorted((start, end) for _, start, end in rules)
    starts, ends = [s for s, _ in taken], np.maximum.accumulate([0, *(e for _, e in taken)])
    added = [(kind, start, end) for kind, start, end in model_spans(text, weights)
             if ends[bisect_left(starts, end)] <= start]

    def order(spans: list) -> list:
        return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))

    return order(rules), order(rules + added)


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``doc_id``, ``rule_spans`` and ``spans`` of every document, as arrays of (kind, start, end).

    Offsets count code points and ``end`` is exclusive; spans are ordered by kind, then start. A
    null or empty text has none, repeated rows have equal ones. The model is fitted once, on
    invented numbers, so the same text gives the same spans in any corpus.
    """
    weights = trained_weights()

    def rows(ids: list, texts: list) -> list[tuple]:
        def shaped(spans: list) -> list[dict]:
            return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]

        return [(i, *map(shaped, personal_spans(data.decode("utf-8", "replace"), weights)))
                for i, data in zip(ids, texts)]

    span = "array<struct<kind:string,start:long,end:long>>"
    return map_texts(docs, rows, f"doc_id long, rule_spans {span}, spans {span}", text_column=text_column)
