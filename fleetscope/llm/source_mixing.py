"""Mixing of document sources to target weights that change in the course of training.

Each source has a schedule of weights over training time, from 0 to 1. The area below it is the
source's share of all words, and how much of that area lies before a moment is how much of the
source is wanted by then. Turned around, that tells at which moment each of its documents is due.
Documents sorted by this position form the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are dealt into so many parts by a hash, so that running totals are formed
# part by part and no task holds a whole source.
PARTS = 4096


def rising_weights(sources: DataFrame, even: float = 2.0) -> DataFrame:
    """A schedule for every ``source``: weights 1, 2, 3, 1, ... in the sources' order, null last.

    All sources start with the weight ``even`` and move in a straight line to where the mean over
    the whole training is their own weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    mean = ((F.row_number().over(order) - 1) % 3 + 1).cast("double")
    knots = F.array(_knot(F.lit(0.0), F.lit(even)), _knot(F.lit(1.0), 2 * mean - even))
    return sources.select("source", knots.alias("schedule"))


def _knot(at: Column, weight: Column) -> Column:
    return F.struct(at.alias("at"), weight.alias("weight"))


def _pieces(schedule: Column) -> Column:
    """The straight pieces between knots, with the area below each."""
    def piece(k: Column) -> Column:
        a, b = F.get(schedule, k), F.get(schedule, k + 1)
        width = b["at"] - a["at"]
        return F.struct(a["at"].alias("at"), width.alias("width"), a["weight"].alias("first"),
                        b["weight"].alias("last"), ((a["weight"] + b["weight"]) / 2 * width).alias("area"))

    return F.transform(F.sequence(F.lit(0), F.size(schedule) - 2), piece)


def _moment(pieces: Column, area: Column) -> Column:
    """The time up to which ``area`` lies below the schedule."""
    def step(state: Column, piece: Column) -> Column:
        rest = F.least(F.greatest(state["rest"], F.lit(0.0)), piece["area"])
        slope = (piece["last"] - piece["first"]) / piece["width"]
        root = piece["first"] + F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * slope * rest, F.lit(0.0)))
        inside = F.least(F.when(root > 0, 2 * rest / root).otherwise(0.0), piece["width"])
        at = F.when(state["rest"] > 0, piece["at"] + inside).otherwise(state["at"])
        return F.struct((state["rest"] - piece["area"]).alias("rest"), at.alias("at"))

    return F.aggregate(pieces, F.struct(area.alias("rest"), F.lit(0.0).alias("at")), step, lambda state: state["at"])


def source_targets(totals: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``totals`` (``source``, ``source_size``, ``weight``) with the ``target`` words of each source.

    The targets share the size of all sources by weight, but none exceeds ``max_repeats`` times its
    source's size; what these sources cannot give is shared by the others. There is one row for
    each source that the mixture weighs, so these few are ordered in one task.
    """
    most = F.col("source_size") * F.lit(max_repeats).cast("double")
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # What each unit of weight gets if the sources up to here are used up, which is highest once
    # just those are that cannot give more.
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    shared = totals.withColumn("unit", left / F.sum("weight").over(after))
    return shared.withColumn("unit", F.max("unit").over(every)).withColumn(
        "target", F.least(most, F.col("unit") * F.col("weight"))).drop("unit")


def plan_mixture(docs: DataFrame, schedules: DataFrame | None = None, max_repeats: int = 3, seed: int = 7,
                 text_column: str = "text", parts: int = PARTS) -> DataFrame:
    """How much of every document the mixture takes, and when.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` and ``copies``, an array of (position, words) with one entry each time
    the document is due; positions lie between 0 and 1. A source gives its documents in an order
    drawn by a hash of the seed, id and text, again from the start when it is used up. The
    document at which its target is reached is cut there, so a source's taken words equal its
    target rounded down. ``schedules`` has an array ``schedule`` of (at, weight) for each
    ``source``, from time 0 to 1, with weights of zero or more and a positive area, by default
    ``rising_weights``; a source without one gives nothing.

    A null text has size 0, and a null source is a source of its own. Documents without words are
    never due. Reruns agree, whatever the partitions; equal rows follow each other. Only ids,
    sources and sizes are written and shuffled, not the texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long")
    draw = F.xxhash64(F.lit(seed), "doc_id", text_column)
    sized = docs.select("doc_id", "source", size.alias("size"), draw.alias("draw")).withColumn(
        "part", F.pmod("draw", F.lit(parts)).cast("int")).checkpoint()

    in_source = Window.partitionBy("source").orderBy("part")
    by_part = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    part_start = F.sum("part_size").over(in_source) - F.col("part_size")
    by_part = by_part.select("source", "part", part_start.alias("part_start"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if schedules is None:
        schedules = rising_weights(totals.select("source"))
    planned = schedules.select(F.col("source").alias("named"), _pieces(F.col("schedule")).alias("pieces")).withColumn(
        "weight", F.aggregate("pieces", F.lit(0.0), lambda total, piece: total + piece["area"]))
    known = totals.join(planned, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    targets = source_targets(known, max_repeats)

    placed = by_part.withColumnsRenamed({"source": "of", "part": "of_part"}).join(
        targets, F.col("of").eqNullSafe(F.col("source")), "left").drop("source")
    in_part = Window.partitionBy("source", "part").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = sized.withColumn("before", F.coalesce(F.sum("size").over(in_part), F.lit(0))).join(
        placed, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))

    goal = F.floor("target")

    def copy(k: Column) -> Column:
        start = k * F.col("source_size") + F.col("part_start") + F.col("before")
        return F.struct(_moment(F.col("pieces"), start / F.col("target") * F.col("weight")).alias("position"),
                        F.least(F.col("size"), goal - start).alias("words"))

    copies = F.when(F.col("target") > 0, F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda c: c["words"] > 0))
    empty = F.array().cast("array<struct<position:double,words:bigint>>")
    rows = rows.select("doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                       F.coalesce(copies, empty).alias("copies"))
    return rows.withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]))


def training_order(planned: DataFrame) -> DataFrame:
    """``planned`` with one row for each time a document is due, sorted by ``position``.

    Rows are dealt into ranges of positions and sorted there, so no task sees them all.
    """
    due = planned.select("*", F.inline("copies")).drop("copies")
    return due.orderBy("position", "source", "doc_id")
