"""Search of whole texts for credentials with one combined byte automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetscope.llm.byte_automaton import Automaton, compile_rules
from fleetscope.llm.text_batches import code_points, map_texts


@dataclass(frozen=True)
class Rule:
    """``head`` followed by as many characters of ``tail`` as there are, ``least`` or more.

    What ``rest`` matches right behind them belongs to the secret too.
    """

    name: str
    head: str
    tail: str
    least: int
    rest: str = ""


# What follows the BEGIN line of a private key. Up to an END line, anything may stand between the
# pieces of base64 (header fields, quotes, markup, escaped line ends), but no long stretch of prose.
# Without an END line the key goes on as long as pieces of base64 follow each other; its last piece
# may be short, which can take in one word of the text behind a cut key.
_OTHER = r"(?:(?!-----)[\s\S]){0,120}?"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_BREAK = r"(?:\\[nrt]|<[^<>]{0,80}>|[^A-Za-z0-9+/=-]){0,80}+"
_FIELDS = r"(?:\s*[A-Z][A-Za-z-]+:\x20[^\n]*\n)*+"
KEY_BODY = (rf"{_FIELDS}(?:{_OTHER}{_BASE64}{{16,}}+)*+{_OTHER}-----END\x20[A-Z\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----"
            rf"|{_FIELDS}(?:{_BREAK}{_BASE64}{{16,}}+)++(?:{_BREAK}{_BASE64}++)?")

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abeprs]-", "[A-Za-z0-9-]", 20),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?----", "-", 1, KEY_BODY),
)
@lru_cache(maxsize=4)
def _automata(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    # With a head, one tail character is enough for the search, which keeps the automaton small; the
    # length that the rule asks for is checked on the span found.
    search = [f"{r.head}{r.tail}" if r.head else f"{r.tail}{{{r.least},}}" for r in rules]
    return compile_rules(search, anywhere=True), [compile_rules([f"{r.head}{r.tail}+"], anywhere=False) for r in rules]


def _rules_in(data: bytes, table: list[int], first_hit: int, hits: tuple[int, ...]) -> int:
    """Bit mask of the rules that occur anywhere: one pass over the bytes for all rules."""
    state = found = 0
    for byte in data:
        state = table[state + byte]
        if state >= first_hit:
            found |= hits[state >> 8]
    return found


def _spans(data: bytes, table: list[int], first_hit: int, dead: int) -> list[tuple[int, int]]:
    """Leftmost longest matches of one rule that do not overlap."""
    spans, at, size = [], 0, len(data)
    alive = [byte for byte in range(256) if table[byte] != dead]
    starts = re.compile(b"[" + b"".join(b"\\x%02x" % b for b in alive) + b"]") if alive else None
    while starts and (m := starts.search(data, at)):
        at = m.start()
        state, end = 0, 0
        for i in range(at, size):
            state = table[state + data[i]]
            if state == dead:
                break
            if state >= first_hit:
                end = i + 1
        if end:
            spans.append((at, end))
        at = end or at + 1
    return spans


def _find(rules: tuple[Rule, ...]):
    """A function from a text's bytes to its secrets as (start, rule number, end) in bytes, sorted."""
    search, single = _automata(rules)
    table, first_hit, hits = search.table.tolist(), search.first_hit, search.hits
    one = [(a.table.tolist(), a.first_hit, a.dead) for a in single]
    tails = [re.compile(f"(?:{r.head})({r.tail}+)".encode()) for r in rules]
    rests = [re.compile(f"(?:{r.rest})?".encode()) for r in rules]

    def find(data: bytes) -> list[tuple[int, int, int]]:
        found = _rules_in(data, table, first_hit, hits)
        return sorted((start, k, rests[k].match(data, end).end()) for k in range(len(rules)) if found >> k & 1
                      for start, end in _spans(data, *one[k])
                      if len(tails[k].fullmatch(data, start, end)[1]) >= rules[k].least)

    return find


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Offsets count code points and ``end`` is exclusive. Spans of one kind never overlap; they are
    ordered by start, then by the order of ``rules``. A null or empty text has no spans, repeated
    rows have equal ones. A text of any length is read in one pass, without a shuffle.
    """
    def rows(ids: list, texts: list) -> list[tuple]:
        find = _find(rules)
        out = []
        for i, data in zip(ids, texts):
            at = seen = 0
            spans = []
            for start, k, end in find(data):
                seen, at = seen + code_points(data[at:start]), start
                spans.append({"kind": rules[k].name, "start": seen, "end": seen + code_points(data[start:end])})
            out.append((i, spans))
        return out

    return map_texts(docs, rows, "doc_id long, spans array<struct<kind:string,start:long,end:long>>",
                     text_column=text_column)


def redact(docs: DataFrame, mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with ``mark`` in place of every secret in ``text``.

    All columns keep their names, types and order, and all rows stay. Secrets that overlap get one
    mark between them; null texts stay null.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _find(rules)
        for batch in batches:
            texts = []
            for text in batch.column(at).to_pylist():
                data, end, parts = (text or "").encode(), 0, []
                for start, _, stop in find(data):
                    if start >= end:
                        parts += [data[end:start], mark.encode()]
                    end = max(end, stop)
                texts.append(b"".join([*parts, data[end:]]).decode() if parts else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
