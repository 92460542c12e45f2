"""Whole jobs: read raw telemetry, compute, and write tables a fleet team keeps.

Every job reads with declared schemas, writes with dynamic partition overwrite
(a rerun replaces exactly the days it produces, so nothing is written twice),
and returns a DataFrame read back from what it wrote.  Targets are folders on
shared storage; the ``(spark, data_dir)`` entry points put them under the
session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetscope.functions.text import utc_day
from fleetscope.operators import attribution as at
from fleetscope.operators import client_reports as cr
from fleetscope.operators import findings as fd
from fleetscope.operators import host_io as io
from fleetscope.operators import hosts as hs
from fleetscope.operators import locks as lk
from fleetscope.operators import quality
from fleetscope.operators.slowlog import SLOW_LOG_COLUMNS, distinct_measures, without_monitoring
from fleetscope.plans import fleet
from fleetscope.session import work_dir
from fleetscope.sources import incremental_export
from fleetscope.streaming.incidents import capture_outcomes, incidents
from fleetscope.streaming.slowlog import run_stream_ingest
from fleetscope.tables import CAPTURE_CHILD_TABLES, SCHEMAS, Telemetry, read_if_written, table_path


# JSON keeps null fields and full microsecond timestamps (UTC).
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _overwrite_days(df: DataFrame, target: str, fmt: str = "parquet", by: str = "day", **options) -> None:
    # REBALANCE lets adaptive execution split an oversized day and merge small
    # ones, so each task writes files of a reasonable size into few folders.
    writer = (df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(by))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.format(fmt).save(target)


# --- slow-log ingest ------------------------------------------------------------

INGESTED_SCHEMA = StructType(
    list(SCHEMAS["slow_queries"].fields)
    + [StructField("delivered", SCHEMAS["slow_queries"]["thread_id"].dataType), StructField("day", DateType())]
)


def ingest_slow_log(delivered: DataFrame) -> DataFrame:
    """One row per distinct delivered slow-log row with its delivery count.

    Rows equal in every column are one row; any difference (even blanks or
    case in the text) keeps both.  The day is the UTC date of ``start_time``,
    so late rows land in the day they ran.
    """
    return (
        delivered.groupBy(*SLOW_LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("delivered"))
        .withColumn("day", utc_day(F.col("start_time")))
    )


def _load_progress(spark: SparkSession, source: str, target: str) -> str:
    """The folder with the progress of the current load of ``source``.

    A stream never reads a file again, so a load only goes on while all files it has seen are
    still there and unchanged; else a new one starts. The files of each load are listed with their
    sizes and times.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select("path", "length", "modificationTime"))
    listed = read_if_written(lambda: spark.read.parquet(f"{target}/_files"))
    load = 0
    if listed is not None:
        load = listed.agg(F.max("load")).first()[0]
        known = listed.where(F.col("load") == load)
        if not known.join(files, ["path", "length", "modificationTime"], "left_anti").isEmpty():
            load += 1
    files.coalesce(1).write.mode("overwrite").parquet(f"{target}/_files/load={load}")
    return f"{target}/_progress/load={load}"


def run_slow_log_ingest(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Load delivered slow-log rows into a clean table partitioned by day.

    Progress is kept below ``target``: a rerun reads only files that arrived since, and a run that
    was stopped goes on where it was. If files were rewritten or taken away, all are loaded anew.
    """
    # A stream reads a folder or whatever matches a pattern; the pattern also fits a table in one file.
    source = table_path(source_dir, "slow_queries").removesuffix("t") + "[t]"
    run_stream_ingest(spark, source, target, _load_progress(spark, source, target), files_per_batch=1000)
    return read_slow_log_table(spark, f"{target}/table")


def read_slow_log_table(spark: SparkSession, target: str) -> DataFrame:
    table = spark.read.schema(INGESTED_SCHEMA).parquet(target)
    return table.select(*SLOW_LOG_COLUMNS, "day", "delivered")


def slow_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean day-partitioned slow-log table with delivery counts."""
    return run_slow_log_ingest(spark, data_dir, work_dir(spark, "slow_log", data_dir))


# --- changes-only export ------------------------------------------------------------

def run_incremental_export(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Export what changed in each table catalogue since the last export to ``target``, then check every state."""
    t = Telemetry(spark, source_dir)
    incremental_export.export_changes(spark, t.capture_runs, t.table_catalog, target)
    return incremental_export.audit(spark, t.table_catalog, target)


# --- health reports ----------------------------------------------------------------

def run_health_report_job(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Raw capture tables to one JSON health report per capture, by day."""
    report = fd.health_report(fleet._graded(Telemetry(spark, source_dir)))
    doc = F.to_json(F.struct(*[F.col(c) for c in report.columns]), JSON_OPTIONS)
    out = report.select(utc_day(F.col("captured_at")).alias("day"), doc.alias("value"))
    _overwrite_days(out, target, fmt="text")
    return read_health_reports(spark, target)


def read_health_reports(spark: SparkSession, target: str) -> DataFrame:
    docs = spark.read.schema("value string, day date").format("text").load(target)
    return docs.select(
        F.get_json_object("value", "$.capture_id").cast("bigint").alias("capture_id"), "day",
        F.get_json_object("value", "$.code").cast("int").alias("code"),
        F.get_json_object("value", "$.worst").cast("int").alias("worst"),
        F.col("value").alias("json"),
    )


def health_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health reports written as JSON by day, read back."""
    return run_health_report_job(spark, data_dir, work_dir(spark, "health_reports", data_dir))


def run_host_report_job(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Raw host command output to one JSON host report per host capture, by day."""
    report = hs.host_summaries(Telemetry(spark, source_dir).host_outputs)
    body = [c for c in report.columns if c not in ("sections", "failed")]
    doc = F.to_json(F.struct(*[F.col(c) for c in body]), JSON_OPTIONS)
    out = report.select(
        utc_day(F.col("captured_at")).alias("day"),
        F.to_json(F.struct("host_id", "captured_at", "sections", "failed", doc.alias("report")), JSON_OPTIONS)
        .alias("value"),
    )
    _overwrite_days(out, target, fmt="text")
    docs = spark.read.schema("value string, day date").format("text").load(target)
    meta = F.from_json("value", "host_id string, captured_at timestamp, sections int, failed int, report string")
    return docs.select(meta.alias("m"), "day").select(
        "m.host_id", "m.captured_at", "day", "m.sections", "m.failed", F.col("m.report").alias("json")
    )


def host_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host reports written as JSON by day, read back."""
    return run_host_report_job(spark, data_dir, work_dir(spark, "host_reports", data_dir))


# --- pressure on hosts -----------------------------------------------------------------

def run_host_pressure_job(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Hourly slow-statement time beside each machine's CPU and disk use, written by day."""
    t = Telemetry(spark, source_dir)
    hourly = at.host_pressure(t.slow_queries, t.db_instances, hs.host_history(t.host_outputs),
                              io.host_io_history(t.host_io_outputs))
    _overwrite_days(hourly.withColumn("day", utc_day(F.col("hour"))), target)
    return spark.read.schema(hourly.schema).parquet(target).select(*hourly.columns)


def host_pressure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pressure table of all hosts, written by day and read back."""
    return run_host_pressure_job(spark, data_dir, work_dir(spark, "host_pressure", data_dir))


# --- instance timelines ------------------------------------------------------------------

TIMELINE = ("instance_id string, at timestamp, day date, kind string, subject string, `before` string, `after` string")


def _lock_incidents(t: Telemetry) -> DataFrame:
    return incidents(capture_outcomes(t.capture_runs, t.session_snapshots, t.open_transactions, t.perf_threads,
                                      t.perf_statements))


def timeline_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restarts, changed settings and tables, deadlocks, lock incidents and changed severities."""
    t = Telemetry(spark, source_dir)
    blocked = _lock_incidents(t)
    tables = fleet.catalog_changes(spark, source_dir).join(
        t.capture_runs.select("capture_id", "captured_at"), "capture_id")

    def events(rows: DataFrame, when: str, kind, subject=None, before=None, after=None) -> DataFrame:
        def text(value) -> Column:
            return (F.lit(None) if value is None else F.col(value) if isinstance(value, str) else value).cast("string")

        return rows.select("instance_id", F.col(when).alias("at"), utc_day(F.col(when)).alias("day"),
                           (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
                           text(subject).alias("subject"), text(before).alias("before"), text(after).alias("after"))

    parts = [
        events(fleet.restart_detection(spark, source_dir), "restarted_at", "restart"),
        events(fleet.config_drift(spark, source_dir), "captured_at", "setting_changed", "name", "previous_value", "value"),
        events(tables, "captured_at", F.concat(F.lit("table_"), "change"), F.concat_ws(".", "table_schema", "table_name")),
        events(fleet.deadlock_history(spark, source_dir), "deadlock_at", "deadlock"),
        events(fleet.finding_transitions(spark, source_dir), "captured_at", "severity_changed", "check",
               "previous_severity", "severity"),
        events(blocked, "started_at", "mdl_blocked"),
        events(blocked.where("ended_at is not null"), "ended_at", "mdl_recovered"),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_instance_timeline_job(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """One dated timeline per instance for incident reviews, written by day."""
    _overwrite_days(timeline_events(spark, source_dir), target)
    written = spark.read.schema(TIMELINE).parquet(target)
    return written.select("instance_id", "at", "day", "kind", "subject", "before", "after")


def instance_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline of every instance, written by day and read back."""
    return run_instance_timeline_job(spark, data_dir, work_dir(spark, "instance_timeline", data_dir))


# --- client reports -----------------------------------------------------------------------

def run_client_report_job(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """One JSON service report per client and week; a rerun replaces the weeks that it writes."""
    t = Telemetry(spark, source_dir)
    statements = distinct_measures(without_monitoring(t.slow_queries), "instance_id", "start_time", "sql_text", "query_time_us")
    report = cr.client_reports(
        t.db_instances, statements, t.capture_runs, fleet.health_findings(spark, source_dir),
        fleet.restart_detection(spark, source_dir), fleet.deadlock_history(spark, source_dir), _lock_incidents(t))
    _overwrite_days(report.select("week", F.to_json(F.struct(*report.columns), JSON_OPTIONS).alias("value")), target,
                    fmt="text", by="week")
    written = spark.read.schema("value string, week date").text(target)
    return written.select(F.from_json("value", cr.REPORT).alias("report")).select("report.*")


def client_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly client reports written as JSON, read back."""
    return run_client_report_job(spark, data_dir, work_dir(spark, "client_reports", data_dir))


# --- metadata-lock incidents ----------------------------------------------------------

def run_mdl_incident_job(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Evidence, plan and incident record per capture, written by day.

    Advice only: the records name the sessions to end; nothing is executed,
    and no connection details or credentials appear in any row.
    """
    t = Telemetry(spark, source_dir)
    captures = t.capture_runs
    waiters = lk.mdl_waiters(t.session_snapshots)
    plan = fleet._plan(t)
    report = lk.mdl_report(captures, plan, waiters, fleet._ages(t), fleet._failed(t))
    records = report.join(captures.select("capture_id", "captured_at"), "capture_id").withColumn(
        "day", utc_day(F.col("captured_at"))
    )
    _overwrite_days(records, target)
    written = spark.read.parquet(target)
    summary = written.select(
        "capture_id", "outcome", F.size("actions").cast("bigint").alias("actions"),
        F.size("waiters").cast("bigint").alias("waiters"),
    )
    out = captures.select("capture_id", "instance_id", "captured_at", "error").join(summary, "capture_id", "left")
    failed = F.col("error").isNotNull()
    return out.select(
        "capture_id", "instance_id", "captured_at",
        F.when(failed, F.lit("failed")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(failed, F.lit(0).cast("bigint")).otherwise(F.col("actions")).alias("actions"),
        F.when(~failed, F.col("waiters")).alias("waiters"),
    )


def mdl_incident_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata-lock incident records written by day, summarised per capture."""
    return run_mdl_incident_job(spark, data_dir, work_dir(spark, "mdl_incidents", data_dir))


# --- capture ingest --------------------------------------------------------------------

def run_capture_ingest(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Validate collector runs: keep good captures, quarantine the rest.

    Writes ``captures`` (runs with status ok), ``quarantine`` (failed and
    incomplete runs with the reason) and ``orphans/<table>`` (child rows whose
    capture has no run).  Input rows are copied unchanged.
    """
    t = Telemetry(spark, source_dir)
    runs = t.raw("capture_runs")
    ids = None
    for name in CAPTURE_CHILD_TABLES:
        part = t.raw(name).select("capture_id")
        ids = part if ids is None else ids.unionByName(part)
    child_counts = ids.groupBy("capture_id").agg(F.count(F.lit(1)).alias("child_rows"))
    status = quality.capture_status(runs, t.raw("setting_lines"), child_counts)
    full = runs.join(status.select("capture_id", "status", "reason"), "capture_id")
    full.where(F.col("status") == "ok").drop("status", "reason").write.mode("overwrite").parquet(
        f"{target}/captures"
    )
    full.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{target}/quarantine")
    known = runs.select("capture_id").distinct()
    for name in CAPTURE_CHILD_TABLES:
        t.raw(name).join(known, "capture_id", "left_anti").write.mode("overwrite").parquet(
            f"{target}/orphans/{name}"
        )
    return status.drop("reason")


def capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run status after validation; good and bad runs written apart."""
    return run_capture_ingest(spark, data_dir, work_dir(spark, "capture_ingest", data_dir))


def capture_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instance: completeness and timeliness of its collector runs."""
    t = Telemetry(spark, data_dir)
    return quality.capture_quality(t.capture_runs, t.setting_lines, t.engine_status)
