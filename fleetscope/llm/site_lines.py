"""Removal of boilerplate lines that spread over many sites.

How many sites show a line is estimated with one HyperLogLog sketch per line, merged by the
aggregation. Only lines whose estimate lies too close to the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import ensure_checkpoint_dir

SKETCH_BITS = 12
# Three standard errors of a sketch with 2^12 buckets.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
# A very frequent line is joined in so many parts.
PARTS = 64


def _key(line: Column) -> Column:
    """Lines are equal if they are so without case and surrounding blanks."""
    return F.xxhash64(F.lower(F.trim(line)))


def _keys(text: Column) -> Column:
    """The key of every line of a text, null for lines of blanks."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(x.rlike(r"\S"), _key(x)))


def _part(digest: Column) -> Column:
    return F.pmod(digest, F.lit(PARTS)).cast("int").alias("part")


def in_parts(lines: DataFrame) -> DataFrame:
    """Every ``line`` once for each part, so that its occurrences can be joined in as many tasks."""
    return lines.select("line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))


def widespread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Keys (column ``line``) of the lines that occur on at least ``min_sites`` distinct sites.

    ``docs`` has the columns ``site`` and ``text``. Rows without a site count for no site.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = docs.where("site is not null").select("site", _part(F.xxhash64("text")), F.explode(
        _keys(F.col("text"))).alias("line")).where("line is not null")
    margin = max(1.0, SKETCH_ERROR * min_sites)
    # A line with fewer copies than the threshold cannot reach it, so its estimate is not needed.
    likely = (lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"),
                                        F.count("*").alias("copies"))
              .where(F.col("copies") >= min_sites)
              .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites - margin).checkpoint())
    near = likely.where(F.col("sites") <= min_sites + margin)
    exact = (lines.join(in_parts(near), ["line", "part"], "left_semi").select("line", "site").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    # Written, so that the joins with it can split a frequent line over tasks.
    return likely.where(F.col("sites") > min_sites + margin).select("line").union(exact.select("line")).checkpoint()


def remove_widespread_lines(docs: DataFrame, site_column: str = "source", text_column: str = "text",
                            min_sites: int = 10) -> DataFrame:
    """Take lines found on ``min_sites`` or more sites out of every text.

    Returns one row per input row: ``doc`` (all input columns as one struct, so that their names
    cannot clash), ``clean_text``, ``n_lines`` and ``n_removed`` (lines with more than blanks).
    Null texts stay null with no lines; blank lines stay; repeated rows are cleaned alike.
    """
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col(f"doc.`{text_column}`").alias("text"), F.col(f"doc.`{site_column}`").cast("string").alias("site"))
    # Rows with equal texts lose the same lines, so the text's digest is the key of the join. Only
    # digests, line keys and places take part in it until the few affected texts are known.
    digest = [F.xxhash64("text").alias("digest"), F.crc32(F.col("text").cast("binary")).alias("digest2")]
    widespread = in_parts(widespread_lines(rows.select("site", "text"), min_sites))
    found = (rows.select(*digest, _part(F.xxhash64("text")), F.posexplode(_keys(F.col("text"))).alias("place", "line"))
             .where("line is not null").join(widespread, ["line", "part"], "left_semi")
             .groupBy("digest", "digest2").agg(F.array_sort(F.collect_set("place")).alias("removed")))
    joined = rows.select("doc", "text", *digest).join(found, ["digest", "digest2"], "left").select(
        "doc", "text", "removed", F.coalesce(F.split("text", "\n"), F.array().cast("array<string>")).alias("lines"))

    def between(k: Column) -> Column:
        """The lines after the removed one before ``k`` and before the ``k``th."""
        start = F.coalesce(F.get("removed", k - 1) + 1, F.lit(0))
        return F.slice("lines", start + 1, F.coalesce(F.get("removed", k), F.size("lines")) - start)

    stays = F.flatten(F.transform(F.sequence(F.lit(0), F.size("removed")), between))
    return joined.select(
        "doc", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("clean_text"),
        F.size(F.filter("lines", lambda x: x.rlike(r"\S"))).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"))
