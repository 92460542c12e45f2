"""Line-first cleaning of documents.

Each line is judged on its own: it must end like a sentence, must not be a row of menu
entries, and must not hold a boilerplate phrase. Lines that fail are taken out, and a document
that loses too much of its text, or that is too short or too repetitive, is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

# A sentence ends in one of these marks, perhaps inside closing quotes or brackets; a line of
# which more than a tenth is symbols is no sentence.
SENTENCE_END = r"""[.!?:;…。！？؟।]["'”’»›)\]}]*\s*$"""
LAST_CHARS = 8
# Two or more menu separators standing between entries.
MENU_ROW = r"\s[|»›•·>]\s.*\s[|»›•·>]\s"
# Phrases of notices and page furniture; case does not matter. They condemn a short line, not a
# paragraph that happens to mention one.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "uses cookies", "use of cookies", "enable javascript", "lorem ipsum", "licensed under",
    "released under the", "sign up for", "subscribe to our", "click here to",
)
NOTICE_CHARS = 200


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{BLANK}+"), "")


def _has_word(line: Column) -> Column:
    return line.rlike(NOT_BLANK)


def _line_passes(line: Column) -> Column:
    ending = F.substring(F.rtrim(line), -LAST_CHARS, LAST_CHARS)
    punctuated = ending.rlike(SENTENCE_END) & (F.regexp_count(line, F.lit(SYMBOL)) * 10 <= F.length(line))
    notice = (F.length(line) <= NOTICE_CHARS) & F.lower(line).rlike("|".join(BOILERPLATE))
    return punctuated & ~line.rlike(MENU_ROW) & ~notice


def clean_lines(docs: DataFrame, text_column: str = "text", min_words: int = 50,
                max_repeated_percent: int = 50, max_lost_percent: int = 50) -> DataFrame:
    """Judge every document and clean its lines.

    Returns one row per input row: ``doc`` (all input columns, untouched, as one struct, so their
    names cannot clash with the new ones), ``clean_text``, the measures ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``lost_chars`` (word
    characters on removed lines), ``base_failed`` and ``kept``. A null or empty text has no words
    and is rejected. Repeated rows are judged alike. Everything happens inside the row, so no
    data is shuffled and long texts cost time in proportion to their length.
    """
    text = F.coalesce(F.col(f"doc.`{text_column}`"), F.lit(""))
    step = docs.select(F.struct("*").alias("doc")).select(
        "doc", text.alias("text")).select("*", _words(F.col("text")).alias("words")).select(
        "*", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"))

    # One number per three-word window: its hash with the last bits replaced by its position, so
    # that sorting plain numbers brings equal windows together. 64 bits less the position's leave
    # chance matches within one document a probability below one in a billion.
    bits = F.coalesce(F.length(F.bin(F.col("n_words"))).cast("int"), F.lit(1))
    step = step.select("*", bits.alias("bits")).select("*", F.sort_array(F.when(
        F.col("n_words") >= 3,
        F.transform(F.sequence(F.lit(0), F.col("n_words") - 3), lambda i: F.coalesce(
            F.call_function("shiftleft", F.xxhash64(
                F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)), F.col("bits"))
            .bitwiseOR(i.cast("long")), F.lit(0).cast("long")))).otherwise(
        F.array().cast("array<bigint>"))).alias("windows"))

    def window_hash(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("bits"))

    repeated = F.filter("windows", lambda w, k:
                        (window_hash(w) == window_hash(F.get("windows", k + 1)))
                        | (window_hash(w) == window_hash(F.get("windows", k - 1))))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    step = step.select("doc", "text", "n_words", "word_chars", repeated.alias("repeated"), mask.alias("mask"))
    covered = F.flatten(F.transform("repeated", lambda w: F.transform(
        F.array(F.lit(0), F.lit(1), F.lit(2)), lambda j: w.bitwiseAND(F.col("mask")) + j)))

    lines = F.split(F.col("text"), "\n")
    step = step.select(
        "doc", "text", "n_words", "word_chars",
        F.size(F.array_distinct(covered)).alias("n_repeat_words"),
        F.filter(lines, _has_word).alias("lines"),
        F.array_join(F.filter(lines, lambda x: ~_has_word(x) | _line_passes(x)), "\n").alias("clean_text"))
    lost_words = _words(F.array_join(F.filter("lines", lambda x: ~_line_passes(x)), "\n"))
    step = step.select(
        "doc", "clean_text",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
        F.length(F.array_join(lost_words, "")).cast("long").alias("lost_chars"))

    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return step.select("*", failed.alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("lost_chars") <= max_lost_percent * F.col("word_chars")))


def settled(judged: DataFrame) -> DataFrame:
    """``judged`` (with a column ``kept``), safe to filter, with its rows and kept rows observed.

    A filter that moved below the measures would compute every measure again inside its own
    condition; it never moves below an observation.
    """
    return judged.observe("line_quality", F.count("*").alias("judged"), F.count_if("kept").alias("kept"))
