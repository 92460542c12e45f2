"""Passages that repeat across a corpus, found by hashing its paragraphs, lines and sentences.

Every paragraph, line and sentence that is long enough is a unit; neighbouring short sentences form
units together, also across the ends of lines. So a repeated stretch is found from its first to its
last whole sentence, whether it fills a paragraph or lies in the middle of a line. Units are equal when
their words are, without case and punctuation at their edges. Of equal units the earliest in the
corpus stays. The others are merged where they touch; what is then long enough to be a passage, and
no sentence that recurs by chance, is reported with its place in the original text.
"""

from __future__ import annotations

import re
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.text_batches import map_texts
from fleetscope.session import ensure_checkpoint_dir

# A sentence ends with its line, with a full stop, question or exclamation mark before a blank, or
# with such a mark of a script that sets no blanks.
UNIT = re.compile(r"[^\n]*?(?:[.!?…](?=[^\S\n])|[。！？]|(?=\n|\Z))")
EDGES = ".,;:!?\"'()[]{}«»“”„…。！？、，"
# Thai, Lao, Burmese, Khmer, Chinese and Japanese set no blanks between words.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                      r"\U00020000-\U0003ffff]")
# So many characters count as one word: in those scripts, and in a longer string without blanks.
UNSPACED_CHARS, WORD_CHARS = 2, 20
# A text has many passages, so few texts' passages are held in memory together.
TEXTS_AT_ONCE = 500


def _size(words: list[str]) -> int:
    """Number of words, where characters count if there are no blanks to tell words by."""
    size = sum(1 + len(w) // WORD_CHARS for w in words)
    text = "".join(words)
    return size if text.isascii() else max(size, len(UNSPACED.findall(text)) // UNSPACED_CHARS)


def _shortest_runs(sizes: list[int], least: int) -> list[tuple[int, int]]:
    """From every sentence on, the shortest run of size ``least``, as its first and its last sentence."""
    runs, end, total = [], 0, 0
    for first, size in enumerate(sizes):
        while total < least and end < len(sizes):
            total += sizes[end]
            end += 1
        if total < least:
            break
        runs.append((first, end - 1))
        total -= size
    return runs


def text_units(text: str, min_words: int) -> list[tuple[int, int, int, int, bytes]]:
    """(start, end, words before, words up to its end, digest) of every unit with at least ``min_words`` words.

    Offsets count code points. Units are whole paragraphs and lines, and the shortest runs of
    sentences from every start and to every end.
    """
    spans, plain, sizes, lines, paragraphs = [], [], [], [0], [0]
    for m in UNIT.finditer(text):
        words = m[0].lower().split()
        if words:
            start = m.start() + len(m[0]) - len(m[0].lstrip())
            if breaks := text.count("\n", spans[-1][1], start) if spans else 0:
                lines.append(len(sizes))
                if breaks > 1:
                    paragraphs.append(len(sizes))
            spans.append((start, m.end()))
            plain.append(" ".join([w.strip(EDGES) for w in words]))
            sizes.append(len(words) if len(words) >= min_words else _size(words))
    runs, last = set(_shortest_runs(sizes, min_words)), len(sizes) - 1
    if len(runs) and min(sizes) < min_words:
        runs.update((last - b, last - a) for a, b in _shortest_runs(sizes[::-1], min_words))
    before = [0, *accumulate(sizes)]
    for cuts in (lines, paragraphs):
        runs.update((a, b - 1) for a, b in zip(cuts, [*cuts[1:], len(sizes)]) if before[b] - before[a] >= min_words)
    return [(spans[a][0], spans[b][1], before[a], before[b + 1], _digest("\n".join(plain[a:b + 1]))) for a, b in runs]


def _digest(passage: str) -> bytes:
    return xxhash.xxh3_128_digest(passage.encode("utf-8", "surrogatepass"))


def repeated_units(docs: DataFrame, min_words: int = 8, passage_words: int = 25,
                   text_column: str = "text") -> DataFrame:
    """One row per part of a text to remove: ``doc_id``, ``start``, ``end``, ``kept_doc_id``, ``kept_start``, ``copies``.

    The unit with the smallest (doc_id, start) stays, wherever it is; a null ``doc_id`` ranks
    first, and a copy that overlaps it stays too. Units have ``min_words`` words or more, and
    passages, which may consist of many units, ``passage_words``. Rows do not overlap: a unit ends
    where the next one to remove starts. Null and empty texts have no units. Repeated rows keep
    one occurrence between them: equal rows count as one, so a row's only copy is never removed;
    different texts with one id are told apart. The copies of a frequent unit are counted where
    they are read and joined with one written row for the unit, so Spark can split them over tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def rows(ids: list, texts: list) -> list[tuple]:
        return [(digest, i, xxhash.xxh64_intdigest(data) >> 1, start, end, first, last) for i, data in zip(ids, texts)
                for start, end, first, last, digest in text_units(data.decode("utf-8", "replace"), min_words)]

    units = map_texts(docs, rows, "digest binary, doc_id long, text_key long, start int, end int, first_word int, last_word int",
                      text_column=text_column, at_once=TEXTS_AT_ONCE)
    first = units.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start", "end", "text_key")).alias("kept"), F.count("*").alias("copies")).where(
        "copies > 1").checkpoint()
    in_kept = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key")) & (
        F.col("start") < F.col("kept.end")) & (F.col("end") > F.col("kept.start"))
    copies = units.join(first, "digest").where(~in_kept)
    # Of units with one start, the longest holds the others.
    longest = copies.groupBy("doc_id", "text_key", "start").agg(F.max(F.struct(
        "end", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"), "copies",
        "first_word", "last_word")).alias("copy")).select("doc_id", "text_key", "start", "copy.*")
    text = Window.partitionBy("doc_id", "text_key").orderBy("start")
    reached = F.max("last_word").over(text.rowsBetween(Window.unboundedPreceding, -1))
    parted = longest.select("*", F.lead("start").over(text).alias("following"),
                            F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int").alias("parts"))
    numbered = parted.withColumn("passage", F.sum("parts").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    passage = Window.partitionBy("doc_id", "text_key", "passage")
    words = F.max("last_word").over(passage) - F.min("first_word").over(passage)
    return numbered.withColumn("words", words).where(F.col("words") >= passage_words).select(
        "doc_id", F.col("start").cast("long"), F.least("end", "following").cast("long").alias("end"),
        "kept_doc_id", F.col("kept_start").cast("long"), "copies")
