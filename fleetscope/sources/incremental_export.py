"""Exports that hold only what changed since the export before.

A collection is one instance's table catalogue, and each capture of it is a run of the export.  The
first run exports every document (a table's entry), a later one those that are new or differ, and
the names of those that are gone.  Any run's state can be restored from the files alone.

Layout below the destination: ``changes/export=<n>/run=<r>`` holds the documents, ``runs/export=<n>``
one row per run with its counts.  The runs are written last and tell which changes count, so an
export that broke off is simply overwritten by the next one.  A capture that arrives after a later
one was exported is left out, since the later files build on what came before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fleetscope.operators.slowlog import row_digest
from fleetscope.tables import SCHEMAS, read_if_written

NAME = ["table_schema", "table_name"]
VALUES = [f.name for f in SCHEMAS["table_catalog"].fields if f.name not in ("capture_id", *NAME)]
DOCUMENT = ["instance_id", *NAME]
RUNS = ("instance_id string, captured_at timestamp, capture_id bigint, run int, documents bigint, added bigint, "
        "changed bigint, removed bigint, export int")

CHANGES = StructType([
    *SCHEMAS["table_catalog"].fields[1:], StructField("instance_id", StringType()), StructField("kind", StringType()),
    StructField("export", IntegerType()), StructField("run", IntegerType())])


def exported_runs(spark: SparkSession, dest: str) -> DataFrame:
    """One row per exported run with its counts."""
    runs = read_if_written(lambda: spark.read.schema(RUNS).parquet(f"{dest}/runs"))
    return spark.createDataFrame([], RUNS) if runs is None else runs


def _changes(states: DataFrame) -> DataFrame:
    """What differs between an instance's consecutive runs, one row per changed document and run."""
    by_run = Window.partitionBy(*DOCUMENT).orderBy("run")
    document = F.struct(*VALUES)
    seen = states.withColumns({
        "in_previous": F.coalesce(F.lag("run").over(by_run) == F.col("run") - 1, F.lit(False)),
        "same": F.lag(document).over(by_run).eqNullSafe(document),
        "in_next": F.coalesce(F.lead("run").over(by_run) == F.col("run") + 1, F.lit(False))})
    kind = F.when(~F.col("in_previous"), "added").when(~F.col("same"), "changed")
    kept = seen.where("not is_base").select("run", kind.alias("kind"), *DOCUMENT, *VALUES).where("kind is not null")
    gone = seen.where("not in_next and run < newest").select(
        (F.col("run") + 1).alias("run"), F.lit("removed").alias("kind"), *DOCUMENT)
    return kept.unionByName(gone, allowMissingColumns=True)


def export_changes(spark: SparkSession, captures: DataFrame, catalog: DataFrame, dest: str) -> None:
    """Export all runs that are later than an instance's last exported one.

    Of the exported runs only each instance's last is read again, to compare the next one with it.
    """
    done = exported_runs(spark, dest)
    export = (done.agg(F.max("export")).first()[0] or 0) + 1
    at = F.struct("captured_at", "capture_id")
    last = done.groupBy("instance_id").agg(F.max("run").alias("last_run"), F.max(at).alias("last_at"))
    in_order = Window.partitionBy("instance_id").orderBy("captured_at", "capture_id")
    runs = captures.select("instance_id", "captured_at", "capture_id").join(
        catalog.select("capture_id").distinct(), "capture_id", "left_semi").join(last, "instance_id", "left").where(
        F.col("last_at").isNull() | (at >= F.col("last_at"))).withColumns({
            "is_base": F.coalesce(at == F.col("last_at"), F.lit(False)),
            "run": F.coalesce(F.col("last_run") - 1, F.lit(0)) + F.row_number().over(in_order)}).withColumn(
        "newest", F.max("run").over(Window.partitionBy("instance_id"))).where("not is_base or newest > run")
    if runs.isEmpty():
        return
    # Catalogues compress so well that their files look small enough to broadcast; as rows they are not.
    states = catalog.hint("merge").join(runs, "capture_id")
    (_changes(states).hint("rebalance", "run").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("run").parquet(f"{dest}/changes/export={export}"))
    written = spark.read.parquet(f"{dest}/changes/export={export}").groupBy("instance_id", "run").agg(*[
        F.count_if(F.col("kind") == kind).alias(kind) for kind in ("added", "changed", "removed")])
    sizes = states.where("not is_base").groupBy("instance_id", "captured_at", "capture_id", "run").agg(
        F.count(F.lit(1)).alias("documents"))
    sizes.join(written, ["instance_id", "run"], "left").fillna(0, ["added", "changed", "removed"]).write.mode(
        "overwrite").option("partitionOverwriteMode", "static").parquet(f"{dest}/runs/export={export}")


def restore(spark: SparkSession, dest: str) -> DataFrame:
    """The documents of every exported run, rebuilt from the files; filter on ``capture_id`` for one run.

    A document's change holds from its run until the document's next change.
    """
    runs = exported_runs(spark, dest)
    last = runs.groupBy("instance_id").agg(F.max("run").alias("last_run"))
    exports = runs.select("export").distinct()
    changes = read_if_written(lambda: spark.read.schema(CHANGES).parquet(f"{dest}/changes"))
    if changes is None:
        changes = spark.createDataFrame([], CHANGES)
    changes = changes.join(exports, "export", "left_semi").hint("merge").join(last, "instance_id")
    until = F.coalesce(F.lead("run").over(Window.partitionBy(*DOCUMENT).orderBy("run")) - 1, F.col("last_run"))
    return changes.withColumn("until", until).where("kind <> 'removed'").select(
        *DOCUMENT, *VALUES, F.explode(F.sequence("run", "until")).alias("run")).hint("merge").join(
        runs.select("instance_id", "run", "capture_id"), ["instance_id", "run"]).drop("run")


def audit(spark: SparkSession, catalog: DataFrame, dest: str) -> DataFrame:
    """The exported runs with the number of documents restored for each.

    Every restored state is compared with ``catalog`` by sums of row digests; a difference is an error.
    """
    def digests(states: DataFrame, suffix: str) -> DataFrame:
        hashes: dict[str, Column] = row_digest([*NAME, *VALUES])
        return states.groupBy("capture_id").agg(F.count(F.lit(1)).alias(f"count_{suffix}"), *[
            F.sum(value.cast("decimal(20,0)")).alias(f"{name}_{suffix}") for name, value in hashes.items()])

    both = exported_runs(spark, dest).join(digests(restore(spark, dest), "restored"), "capture_id", "left").join(
        digests(catalog, "source"), "capture_id", "left")
    equal = (F.col("row_a_restored") == F.col("row_a_source")) & (F.col("row_b_restored") == F.col("row_b_source"))
    problem = F.concat(F.lit("the export does not restore capture "), F.col("capture_id").cast("string"))
    return both.select(
        "instance_id", "captured_at", "capture_id", "documents", "added", "changed", "removed",
        F.when(equal, F.col("count_restored")).otherwise(F.raise_error(problem).cast("bigint")).alias("restored"))


# Reference SQL (DuckDB) for the audit of a complete export.
EXPORTED_RUNS_SQL = f"""
WITH r AS (SELECT instance_id, captured_at, capture_id,
                  row_number() OVER (PARTITION BY instance_id ORDER BY captured_at, capture_id) AS run
           FROM capture_runs WHERE capture_id IN (SELECT capture_id FROM table_catalog)),
d AS (SELECT r.*, table_schema, table_name, row({', '.join(VALUES)}) AS doc FROM r JOIN table_catalog USING (capture_id)),
now AS (SELECT d.instance_id, d.captured_at, d.capture_id, d.run, count(*) AS documents,
               count(*) FILTER (WHERE p.run IS NULL) AS added,
               count(*) FILTER (WHERE p.run IS NOT NULL AND p.doc IS DISTINCT FROM d.doc) AS changed
        FROM d LEFT JOIN d p ON p.instance_id = d.instance_id AND p.run = d.run - 1
                            AND p.table_schema = d.table_schema AND p.table_name = d.table_name GROUP BY ALL)
SELECT n.instance_id, n.captured_at, n.capture_id, n.documents, n.added, n.changed,
       CAST(coalesce(p.documents - (n.documents - n.added), 0) AS BIGINT) AS removed, n.documents AS restored
FROM now n LEFT JOIN now p ON p.instance_id = n.instance_id AND p.run = n.run - 1
"""
