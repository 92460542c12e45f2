"""String and time expressions shared by the analyses (all JVM-side)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_instant(value) -> Column:
    """A literal instant from a ``datetime`` or ISO text; naive values are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse wall-clock text that is known to be UTC into an instant."""
    return F.to_timestamp(F.concat(text, F.lit(" +0000")), pattern + " Z")


def statement_shape(sql: Column) -> Column:
    """Abstract a statement to its shape, as a slow-log digest does.

    Quoted literals become 'S' (or "S"), whole numbers become N, a comma
    separated run of N becomes one N, white space runs become one space and
    outer blanks go.  Case is kept.  A doubled quote ('O''Hara') or a
    backslash escape stays inside its literal, so it is one literal.
    """
    # Java's regex recurses once per iteration of a group unless the group's
    # loop is possessive, and thousands of escapes in one literal would
    # overflow its stack.
    # Both kinds of quotes are matched in one pass, so that a quote inside the
    # other kind's literal starts none.
    single = r"(')[^'\\]*+(?:(?:\\.|'')[^'\\]*+)*+'"
    double = r'(")[^"\\]*+(?:(?:\\.|"")[^"\\]*+)*+"'
    s = F.regexp_replace(sql, f"{single}|{double}", "$1$2S$1$2")
    s = F.regexp_replace(s, r"\b\d+\b", "N")
    s = F.regexp_replace(s, r"\bN\s*,\s*(?=N\b)", "")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def user_of(user_host: Column) -> Column:
    """Database user of a slow-log ``user_host``: the text before the first '['."""
    return F.substring_index(user_host, "[", 1)


def address_of(user_host: Column) -> Column:
    """Client address of a slow-log ``user_host``: the text in the last brackets."""
    return F.regexp_extract(user_host, r"\[([^\[\]]*)\][^\[\]]*$", 1)


def html_escape(text: Column) -> Column:
    """Escape &, <, >, double and single quotes so no markup survives."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
