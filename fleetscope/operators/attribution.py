"""What slow statements go with: the tables they name, their machine's load, changed settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import statement_shape
from fleetscope.operators.settings import consecutive_pairs
from fleetscope.operators.slowlog import distinct_measures, without_monitoring

SECOND = 1_000_000
HOUR = 3600 * SECOND

# One pass from left to right: what cannot name a table is consumed first, so that words inside
# literals, comments and quoted names never count. The name itself is only looked at, not consumed,
# because it may be a keyword that names a table in turn (LOAD DATA ... INTO TABLE t).
_COMMENT = r"/\*.*?(?:\*/|\z)"
_GAP = rf"(?:\s++|{_COMMENT})++"
_PART = r"(?:[\p{L}\p{N}_$]++|`[^`]++`)"
_NOT_NAMING = rf"""'[^']*+'?|"[^"]*+"?|`[^`]*+`?|{_COMMENT}|\b(?:for|key){_GAP}update\b"""
TABLE_NAMES = rf"(?is){_NOT_NAMING}|(?<![\p{{L}}\p{{N}}_$])(?:from|join|update|into|table){_GAP}(?=({_PART}(?:\.{_PART})?))"
# Escaped quotes and backslashes; without them a literal ends at the next quote of its kind.
ESCAPED = r"""\\['"\\]"""


def named_tables(sql: Column, db: Column) -> Column:
    """Distinct tables that a statement names, as an array of (table_schema, table_name).

    A table follows FROM, JOIN, UPDATE, INTO or TABLE. Names without a schema belong to ``db``.
    """
    names = F.regexp_extract_all(F.regexp_replace(sql, ESCAPED, ""), F.lit(TABLE_NAMES), F.lit(1))

    def split(name: Column) -> Column:
        def part(group: int) -> Column:
            found = F.regexp_extract(name, rf"^(?:({_PART})\.)?({_PART})$", group)
            return F.nullif(F.replace(found, F.lit("`"), F.lit("")), F.lit(""))

        return F.struct(F.coalesce(part(1), F.nullif(db, F.lit(""))).alias("table_schema"), part(2).alias("table_name"))

    return F.array_distinct(F.transform(F.filter(names, lambda n: n != ""), split))


def slow_table_load(slow_log: DataFrame, catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Slow statements, their time and rows examined per instance and table named in them.

    ``table_rows`` comes from the instance's latest catalogue. Texts are parsed where they are read
    and stay out of the shuffle.
    """
    named = distinct_measures(
        without_monitoring(slow_log), "instance_id", "query_time_us", "rows_examined",
        named_tables(F.col("sql_text"), F.col("db")).alias("tables"))
    load = named.select("instance_id", "query_time_us", "rows_examined", F.inline("tables")).groupBy(
        "instance_id", "table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("executions"), (F.sum("query_time_us") / F.lit(1e6)).alias("total_seconds"),
        F.sum("rows_examined").alias("rows_examined"))
    return load.join(latest_table_rows(catalog, captures), ["instance_id", "table_schema", "table_name"], "left")


def latest_table_rows(catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """``table_rows`` of every table in each instance's latest catalogue."""
    latest = captures.join(catalog.select("capture_id").distinct(), "capture_id").groupBy("instance_id").agg(
        F.max_by("capture_id", F.struct("captured_at", "capture_id")).alias("capture_id"))
    return catalog.join(latest, "capture_id").select("instance_id", "table_schema", "table_name", "table_rows")


def full_scan_statements(slow_log: DataFrame, catalog: DataFrame, captures: DataFrame) -> DataFrame:
    """Statement shapes that examined at least as many rows as the largest table they name holds.

    The largest table is looked up once for each distinct list of named tables, of which there are
    few, so the statements themselves are never multiplied.
    """
    statements = distinct_measures(
        without_monitoring(slow_log), "instance_id", "query_time_us", "rows_examined", "rows_sent",
        statement_shape(F.col("sql_text")).alias("shape"), named_tables(F.col("sql_text"), F.col("db")).alias("tables"))
    lists = without_monitoring(slow_log).select(
        "instance_id", named_tables(F.col("sql_text"), F.col("db")).alias("tables")).distinct()
    largest = lists.select("*", F.inline("tables")).join(
        latest_table_rows(catalog, captures).where("table_rows > 0"), ["instance_id", "table_schema", "table_name"]
    ).groupBy("instance_id", "tables").agg(
        F.min(F.struct((-F.col("table_rows")).alias("negative"), "table_schema", "table_name")).alias("largest"))
    scan = F.col("rows_examined") >= F.col("table_rows")

    def of_scans(value: str) -> Column:
        return F.sum(F.when(scan, F.col(value)))

    return statements.join(largest, ["instance_id", "tables"]).select(
        "*", "largest.table_schema", "largest.table_name", (-F.col("largest.negative")).alias("table_rows")).groupBy(
        "instance_id", "shape", "table_schema", "table_name", "table_rows").agg(
        F.count(F.lit(1)).alias("executions"), F.count_if(scan).alias("scans"),
        (of_scans("query_time_us") / F.lit(1e6)).alias("total_seconds"),
        of_scans("rows_examined").alias("rows_examined"), of_scans("rows_sent").alias("rows_sent")).where("scans > 0")


def config_change_impact(drift: DataFrame, captures: DataFrame, slow_log: DataFrame, hours: int = 24) -> DataFrame:
    """Slow statements in the ``hours`` before and after each configuration change.

    ``drift`` has one row per changed variable. The change happened between the capture that shows
    it and the previous successful one; statements in between count on neither side. Each window is
    cut into clock hours, on which it meets the statements, so a busy instance spreads over tasks.
    """
    pairs = consecutive_pairs(captures.where("error is null")).select("instance_id", "captured_at", "previous_at")
    changes = drift.groupBy("instance_id", "captured_at").agg(F.array_sort(F.collect_set("name")).alias("changed")).join(
        pairs.where("previous_at is not null"), ["instance_id", "captured_at"])
    span = hours * HOUR
    before, after = F.unix_micros("previous_at"), F.unix_micros("captured_at")
    windows = changes.select("instance_id", "captured_at", F.inline(F.array(
        F.struct(F.lit("before").alias("side"), (before - span).alias("low"), before.alias("high")),
        F.struct(F.lit("after").alias("side"), after.alias("low"), (after + span).alias("high"))))).select(
        "*", F.explode(F.sequence(F.floor(F.col("low") / HOUR), F.floor((F.col("high") - 1) / HOUR))).alias("hour"))
    at = F.unix_micros("start_time")
    statements = distinct_measures(without_monitoring(slow_log), "instance_id", at.alias("at"), "query_time_us").select(
        "*", F.floor(F.col("at") / HOUR).alias("hour"))
    met = statements.join(windows, ["instance_id", "hour"]).where("at >= low and at < high")
    sums = met.groupBy("instance_id", "captured_at").agg(*[
        measure for side in ("before", "after") for measure in (
            F.count_if(F.col("side") == side).alias(f"executions_{side}"),
            (F.avg(F.when(F.col("side") == side, F.col("query_time_us"))) / F.lit(1e6)).alias(f"mean_seconds_{side}"))])
    return changes.join(sums, ["instance_id", "captured_at"], "left").select(
        "instance_id", "captured_at", "previous_at", "changed",
        *[F.coalesce(f"executions_{side}", F.lit(0)).cast("long").alias(f"executions_{side}")
          for side in ("before", "after")],
        "mean_seconds_before", "mean_seconds_after",
        F.try_divide("mean_seconds_after", "mean_seconds_before").alias("ratio"))


def host_pressure(slow_log: DataFrame, instances: DataFrame, history: DataFrame, io_history: DataFrame) -> DataFrame:
    """Slow-statement time per host and UTC hour beside the machine's CPU and disk use.

    ``history`` and ``io_history`` are long rows of samples. A sample that several captures show
    counts once, as the latest capture has it.
    """
    def hour(at: str) -> Column:
        return F.timestamp_micros(F.floor(F.unix_micros(at) / HOUR) * HOUR)

    per_instance = distinct_measures(
        without_monitoring(slow_log), "instance_id", hour("start_time").alias("hour"), "query_time_us").groupBy(
        "instance_id", "hour").agg(F.count(F.lit(1)).alias("executions"), F.sum("query_time_us").alias("total_us"))
    load = per_instance.join(instances.where("host_id is not null").select("instance_id", "host_id"), "instance_id").groupBy(
        "host_id", "hour").agg(F.sum("executions").alias("executions"),
                               (F.sum("total_us") / F.lit(1e6)).alias("total_seconds"))

    def hourly(samples: DataFrame, measure: Column) -> DataFrame:
        once = samples.groupBy("host_id", "sample_time", "device").agg(F.max_by("value", "captured_at").alias("value"))
        return once.groupBy("host_id", hour("sample_time").alias("hour")).agg(measure)

    cpu = hourly(history.where("series = 'cpu' and device = 'all' and metric = '%idle'"),
                 F.avg(100 - F.col("value")).alias("cpu_busy_pct"))
    disk = hourly(io_history.where("series = 'disk' and metric = '%util'"), F.max("value").alias("disk_util_pct"))
    return load.join(cpu, ["host_id", "hour"], "left").join(disk, ["host_id", "hour"], "left")


# Reference SQL (DuckDB) for the analyses; tests compare it with the plans.
STATEMENTS_SQL = "SELECT DISTINCT * FROM slow_queries WHERE NOT contains(lower(sql_text), 'analysis_')"


def config_change_impact_sql(drift_sql: str) -> str:
    return f"""
WITH s AS ({STATEMENTS_SQL}),
p AS (SELECT instance_id, captured_at,
             lag(captured_at) OVER (PARTITION BY instance_id ORDER BY captured_at, capture_id) AS previous_at
      FROM capture_runs WHERE error IS NULL),
c AS (SELECT instance_id, captured_at, list_sort(list(DISTINCT name)) AS changed FROM ({drift_sql}) GROUP BY ALL),
j AS (
    SELECT c.instance_id, c.captured_at, p.previous_at, c.changed,
           count(b.start_time) AS executions_before, avg(b.query_time_us) / 1e6 AS mean_seconds_before
    FROM c JOIN p USING (instance_id, captured_at)
    LEFT JOIN s b ON b.instance_id = c.instance_id AND b.start_time >= p.previous_at - INTERVAL 24 HOUR
                 AND b.start_time < p.previous_at
    GROUP BY ALL
)
SELECT j.instance_id, j.captured_at, previous_at, changed, executions_before, count(a.start_time) AS executions_after,
       mean_seconds_before, avg(a.query_time_us) / 1e6 AS mean_seconds_after,
       avg(a.query_time_us) / 1e6 / nullif(mean_seconds_before, 0) AS ratio
FROM j LEFT JOIN s a ON a.instance_id = j.instance_id AND a.start_time >= j.captured_at
                    AND a.start_time < j.captured_at + INTERVAL 24 HOUR
GROUP BY j.instance_id, j.captured_at, previous_at, changed, executions_before, mean_seconds_before
"""


def host_pressure_sql(history_sql: str, io_history_sql: str) -> str:
    return f"""
WITH load AS (
    SELECT host_id, date_trunc('hour', start_time) AS hour, count(*) AS executions,
           sum(query_time_us) / 1e6 AS total_seconds
    FROM ({STATEMENTS_SQL}) JOIN db_instances USING (instance_id) WHERE host_id IS NOT NULL GROUP BY ALL
),
cpu AS (
    SELECT host_id, date_trunc('hour', sample_time) AS hour, avg(100 - value) AS cpu_busy_pct
    FROM (SELECT host_id, sample_time, arg_max(value, captured_at) AS value FROM ({history_sql})
          WHERE series = 'cpu' AND device = 'all' AND metric = '%idle' GROUP BY ALL) GROUP BY ALL
),
disk AS (
    SELECT host_id, date_trunc('hour', sample_time) AS hour, max(value) AS disk_util_pct
    FROM (SELECT host_id, sample_time, device, arg_max(value, captured_at) AS value FROM ({io_history_sql})
          WHERE series = 'disk' AND metric = '%util' GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM load LEFT JOIN cpu USING (host_id, hour) LEFT JOIN disk USING (host_id, hour)
"""
