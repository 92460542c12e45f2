"""Rearranged training texts from which a model learns to fill in the middle.

A text is cut at two line ends into a prefix, a middle and a suffix, which are put in an order
where the middle comes last. One match of a repeated group captures every line of the text, so the
ends of its captures are all the places where a cut may fall.
"""

from __future__ import annotations

import hashlib

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.text_batches import map_texts

LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the document and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def rearrange(text: str, numbers: list[int], percent: int = 100,
              suffix_first_percent: int = 50) -> tuple[int, str, int | None, int | None, str]:
    """(lines, form, characters of the prefix, of the middle, output) of one text.

    ``numbers`` choose the two cuts, whether the text is rearranged at all, and the form: ``psm``
    (prefix, suffix, middle) or ``spm`` (suffix first). A text that is empty, or already holds
    one of the marks, stays ``plain``.
    """
    ends = [0, *LINES.fullmatch(text).ends(1)]
    n = len(ends) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or numbers[2] % 100 >= percent:
        return n, "plain", None, None, text
    first, second = sorted(ends[number % (n + 1)] for number in numbers[:2])
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    if numbers[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, suffix + prefix + middle
    return n, "psm", first, second - first, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these with the suffix
    first. The choices depend on the seed and the ``doc_id`` alone, so reruns agree and repeated
    rows give equal outputs; a null id counts as an empty one. Lengths count code points and are
    null for plain texts. A null text counts as empty and stays plain.
    """
    def rows(ids: list, texts: list) -> list[tuple]:
        return [(i, *rearrange(data.decode("utf-8", "replace"), draws(i, seed), percent, suffix_first_percent))
                for i, data in zip(ids, texts)]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, rows, f"doc_id {id_type}, n_lines long, form string, prefix_chars long, middle_chars long, "
                                 "output string", text_column=text_column)


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` (with ``output`` and ``form``) with the original ``text`` beside it."""
    # No text that was rearranged holds a mark, and no two marks can overlap.
    part = F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return rearranged.withColumn("text", F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
                                 .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1]))
                                 .otherwise(F.col("output")))
