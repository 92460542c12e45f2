"""Word runs, source mixing and middle filling against plain versions, on small and odd tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from fleetscope.llm import middle_filling, queries, source_mixing, word_runs

SCHEMA = "doc_id long, text string, source string, size string, runs string, output string, part string"
TEXTS = [None, "", " \n\t ", "one", "go " * 40, "a b " * 5 + "a\n" + "c d e " * 9, "x" * 100_000, "é ü\n" * 7 + "end", "tick tock " * 30_000,
         "holds <S> already\nand more\n", "no end of line", "\n\n\n", "a <\nS> b\n<\nP>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"site{k % 3}" if k else None) for k, t in enumerate(TEXTS)]
    rows = [*rows, rows[5], (None, None, None)]
    return spark.createDataFrame([(*r, *["clash"] * 4) for r in rows], SCHEMA).repartition(3)


def plain_runs(words):
    """All runs by walking along the text once for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k + period - start >= max(6, 4 * period):
                found.setdefault((start, k + period), period)
            k += 1
    return sorted((start, period, end) for (start, end), period in found.items())


def test_runs_equal_a_plain_search():
    draw = random.Random(4)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(0, 6)):
            parts = [(draw.choices([b"a", b"b", b"c"], k=draw.randint(1, 30)) * draw.randint(1, 9))[:draw.randint(1, 150)]
                     for _ in range(draw.randint(0, 5))]
            texts.append([w for part in parts for w in part])
        for words, runs in zip(texts, word_runs.find_runs(texts), strict=True):
            assert [(s, p, e) for s, e, p in runs.tolist()] == plain_runs(words)


def test_collapsed_texts(docs):
    rows = word_runs.collapse_runs(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    got = {r.doc_id: r for r in rows}
    assert [tuple(r) for r in got[5].runs] == [(0, 11, 2), (11, 27, 3)]
    assert (got[4].collapsed_text, got[5].collapsed_text, got[8].collapsed_text) == ("go", "a b c d e", "tick tock")
    assert (got[7].collapsed_text, got[0].collapsed_text, got[None].runs) == ("é ü end", "", [])
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0
    longest = {r.doc_id: r for r in queries.word_run_digests(docs).collect()}
    assert (longest[5].n_runs, longest[5].start, longest[5].length, longest[5].period, longest[5].exponent_milli) == (2, 11, 27, 3, 9000)
    assert longest[3].n_runs == 0 and longest[3].start is None and longest[3].runs_sha256 == longest[0].runs_sha256


def shared(sizes, weights):
    """Targets by sharing the excess again and again."""
    targets, open_sources, rest = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        unit = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > 3 * sizes[s]}
        for s in full or open_sources:
            targets[s] = 3.0 * sizes[s] if full else unit * weights[s]
        rest -= sum(3 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def test_mixture_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(k, " ".join(["word"] * draw.choice([0, 1, 5, 30, 200])), draw.choice(["a", "a", "a", "b", "c", "d", None]))
            for k in range(900)] + [(1000, "few words here", "e"), (1001, None, "f")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    planned = source_mixing.plan_mixture(table, parts=7).collect()
    again = source_mixing.plan_mixture(table.repartition(2), parts=7).collect()
    assert sorted(map(str, planned)) == sorted(map(str, again)) and len(planned) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in planned:
        assert r.size == len((dict((k, t) for k, t, _ in rows)[r.doc_id] or "").split()) and r.taken <= 3 * r.size
        assert [c.position for c in r.copies] == sorted(c.position for c in r.copies) and sum(c.words for c in r.copies) == r.taken
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    names = sorted(filter(None, sizes)) + [None]
    want = shared(sizes, {s: k % 3 + 1 for k, s in enumerate(names)})
    assert targets == pytest.approx(want) and targets["e"] == 9
    assert all(0 <= targets[s] - taken[s] < 1.001 for s in names)


def test_mixture_follows_the_schedule(spark):
    rows = [(k, "ten words are in each of the texts made here", s) for k, s in enumerate(["a", "b"] * 2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # a has weight 1 throughout; b has none in the first half and then rises to 4.
    schedules = spark.createDataFrame([("a", [(0.0, 1.0), (1.0, 1.0)]), ("b", [(0.0, 0.0), (0.5, 0.0), (1.0, 4.0)])],
                                      "source string, schedule array<struct<at:double,weight:double>>")
    due = source_mixing.training_order(source_mixing.plan_mixture(table, schedules)).collect()
    assert [r.position for r in due] == sorted(r.position for r in due)
    def words(source, begin, end):
        return sum(r.words for r in due if r.source == source and begin <= r.position < end)
    assert words("a", 0, 0.5) == pytest.approx(10_000, rel=0.01) and words("b", 0, 0.5) <= 10
    assert words("b", 0.5, 0.75) == pytest.approx(5_000, rel=0.01) and words("b", 0.75, 1.01) == pytest.approx(15_000, rel=0.01)


def test_mixture_of_odd_tables(docs):
    rows = source_mixing.plan_mixture(docs).collect()
    assert len(rows) == len(TEXTS) + 2 and all(r.taken <= 3 * r.size for r in rows)
    assert source_mixing.plan_mixture(docs.limit(0)).count() == 0
    silent = source_mixing.plan_mixture(docs.where("text is null")).collect()
    assert [(r.size, r.taken, r.target, r.copies) for r in silent] == [(0, 0, 0.0, [])] * 2


def test_middle_filling(docs):
    rows = middle_filling.restore_texts(middle_filling.fill_in_middle(docs)).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r.doc_id] or "" if r.doc_id is not None else ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert (r.text, r.n_lines) == (text, len(lines))
        if r.doc_id in (None, 0, 1, 9):
            assert (r.form, r.output, r.prefix_chars) == ("plain", text, None)
            continue
        cuts = sorted(x % (len(lines) + 1) for x in middle_filling.draws(r.doc_id, 7)[:2])
        prefix, middle, suffix = ("".join(lines[a:b]) for a, b in zip([0, *cuts], [*cuts, None]))
        want = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert (r.output, r.prefix_chars, r.middle_chars) == (want[r.form], len(prefix), len(middle))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert middle_filling.fill_in_middle(docs, percent=0).where("form <> 'plain'").isEmpty()
    assert middle_filling.fill_in_middle(docs.limit(0)).count() == 0
