"""Health findings kept current while capture tables arrive as streams.

Capture runs and their child rows land as files in separate folders, in any
order and possibly days late.  All of them are read by one streaming query (a
``unionByName`` of the table streams, so there is one checkpoint and one
batch order).  Each micro-batch:

1. stores the rows it brought under ``seen/<table>/batch_id=N``;
2. finds the captures it touched, adds the next successful capture of the same
   instance (its thread-creation rate compares it with the touched one) and
   their predecessors, and writes this list under ``affected/batch_id=N``;
3. recomputes the findings with the batch plan over everything seen so far of
   the listed captures, and writes them under ``updates/batch_id=N``.

The current findings are, per capture and item, those of the latest batch
that recomputed them.  Writes are keyed by batch id, so replaying a batch
after a failure rewrites the same folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetscope.operators import findings as fd
from fleetscope.tables import COPY_KEYS, SCHEMAS, read_if_written, read_landed

STREAMED = ["capture_runs", "setting_lines", "engine_status", "session_snapshots", "open_transactions",
            "lock_wait_edges", "table_catalog"]
FINDING_KEYS = ["capture_id", "item_no", "check", "severity"]


def _seen(spark: SparkSession, root: str, name: str, upto: int, captures: DataFrame | None = None) -> DataFrame:
    """The rows of a table stored so far without copies, of all captures or only the given ones."""
    schema = StructType(list(SCHEMAS[name].fields) + [StructField("batch_id", LongType())])
    df = read_if_written(lambda: spark.read.schema(schema).parquet(f"{root}/seen/{name}"))
    if df is None:
        return spark.createDataFrame([], SCHEMAS[name])
    rows = df.where(F.col("batch_id") <= upto).drop("batch_id")
    if captures is not None:
        rows = rows.join(captures, "capture_id", "left_semi")
    key = COPY_KEYS.get(name)
    return rows.dropDuplicates(list(key)) if key else rows.distinct()


def affected_captures(runs: DataFrame, touched: DataFrame) -> DataFrame:
    """Captures to recompute (``redo``: touched plus next successful ones) and the context they need
    (the previous successful captures)."""
    hit = F.coalesce("hit", F.lit(False))
    # Failed captures have windows of their own, in which neighbours do not count.
    ok = F.isnull("error")
    w = Window.partitionBy("instance_id", ok).orderBy("captured_at", "capture_id")
    return runs.join(touched.withColumn("hit", F.lit(True)), "capture_id", "left").select(
        "capture_id", "instance_id", "captured_at", "error",
        (hit | (ok & F.lag(hit, 1, False).over(w))).alias("redo"),
        (ok & F.lead(hit, 1, False).over(w)).alias("context"),
    ).where("redo or context").drop("context")


def run_findings_stream(spark: SparkSession, landings: dict[str, str], target: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Keep findings current until every landing folder is drained."""
    streams = [
        read_landed(spark, name, landings[name], files_per_batch).withColumn("_table", F.lit(name))
        for name in STREAMED
    ]
    arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    root = target.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name in STREAMED:
            cols = [f.name for f in SCHEMAS[name].fields]
            (batch.where(F.col("_table") == name).select(*cols)
             .write.mode("overwrite").parquet(f"{root}/seen/{name}/batch_id={batch_id}"))
        affected = affected_captures(_seen(spark, root, "capture_runs", batch_id), batch.select("capture_id").distinct())
        # Every table and most checks are joined to these captures, so they are worked out once.
        affected.write.mode("overwrite").parquet(f"{root}/affected/batch_id={batch_id}")
        batch.unpersist()
        captures = spark.read.schema(affected.schema).parquet(f"{root}/affected/batch_id={batch_id}")
        tables = {name: _seen(spark, root, name, batch_id, captures) for name in STREAMED if name != "capture_runs"}
        # Several checks read the catalogues and the session lists.
        shared = [tables[name].persist() for name in ("table_catalog", "session_snapshots")]
        found = fd.health_findings(fd.graded_captures(
            captures, tables["setting_lines"], tables["table_catalog"], tables["engine_status"],
            tables["session_snapshots"], tables["open_transactions"], tables["lock_wait_edges"],
        ).join(captures.where("redo"), "capture_id", "left_semi"))
        found.select(*FINDING_KEYS).write.mode("overwrite").parquet(f"{root}/updates/batch_id={batch_id}")
        for table in shared:
            table.unpersist()

    query = (arriving.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_findings(spark: SparkSession, target: str) -> DataFrame:
    """The latest findings per capture and item."""
    updates = spark.read.parquet(f"{target.rstrip('/')}/updates")
    latest = updates.groupBy("capture_id", "item_no").agg(
        F.max_by(F.struct("check", "severity"), "batch_id").alias("f")
    )
    return latest.select("capture_id", F.col("item_no").cast("int").alias("item_no"), "f.check",
                         F.col("f.severity").cast("int").alias("severity"))
