"""The graded health report: 22 findings per capture, nested into one report.

Each source of findings (the rules over the settings, the catalogue, the
engine's status text, the locks) gives one row per capture with a column for
each item.  These are joined to the capture list and the wide row is unfolded
into 22 rows at the end, so a capture that failed or lacks an input gets all
of them too, with an error instead of a severity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import utc_day
from fleetscope.operators import capacity, checks, locks
from fleetscope.operators.settings import settings_snapshot

# (item_no, query name, category, description, solution) in report order.
ITEMS = [
    (1, "status_summary", "overview", "Server version, load and mean queries per second.", ""),
    (2, "size_summary", "capacity", "Total, data and index size of base tables.", ""),
    (3, "schema_sizes", "capacity", "Data and index size per schema.", ""),
    (4, "largest_tables", "capacity", "The ten largest tables.", ""),
    (5, "engine_counts", "capacity", "Tables per table type and storage engine.", ""),
    (6, "innodb_sizes", "capacity", "Size and share of InnoDB base tables.", ""),
    (7, "myisam_sizes", "capacity", "Size and share of MyISAM base tables.", ""),
    (8, "check_deadlock", "locks", "Latest deadlock recorded by the storage engine.",
     "Review the statements of both transactions and access rows in one order."),
    (9, "check_row_locks", "locks", "Transaction blocking the most row-lock waiters.",
     "Find why the blocking transaction stays open; commit or roll it back."),
    (10, "check_metadata_locks", "locks", "Sessions waiting for a table metadata lock.",
     "End the transaction holding the table, then rerun the waiting statement."),
    (11, "check_slow_log", "logging", "Slow-query log state and share of slow statements.",
     "Enable the slow log and tune the statements it records."),
    (12, "check_aborted_connections", "connections", "Share of aborted connection attempts.",
     "Check client credentials, network timeouts and max_connect_errors."),
    (13, "check_max_connections", "connections", "Peak connections against the configured limit.",
     "Raise max_connections to the suggested value or pool client connections."),
    (14, "check_binlog", "replication", "Binary-log format, sync, expiry and state.",
     "Use ROW format, sync_binlog=1, an expiry and keep the log on."),
    (15, "check_durability", "durability", "Commit flushing and doublewrite buffer.",
     "Set innodb_flush_log_at_trx_commit=1 and innodb_doublewrite=ON."),
    (16, "check_temp_tables", "memory", "Share of implicit temporary tables written to disk.",
     "Raise tmp_table_size and max_heap_table_size together, or index the queries."),
    (17, "check_table_cache", "memory", "Table cache fill and hit rate.", "Raise table_open_cache."),
    (18, "check_thread_cache", "memory", "Thread creation rate and cached threads.", "Raise thread_cache_size."),
    (19, "check_query_cache", "memory", "Query cache state.", "Set query_cache_type=OFF."),
    (20, "check_sort_buffer", "memory", "Merge passes per sort.", "Raise sort_buffer_size for the sessions that sort."),
    (21, "check_join_buffer", "memory", "Joins without usable indexes.", "Add indexes on the join columns."),
    (22, "check_open_files", "files", "Open files against the limit.", "Raise open_files_limit."),
]
ITEM_NAMES = [name for _, name, *_ in ITEMS]
REFERENCE = "server documentation: server system variables and status variables"

FINDING = "struct<severity:int,issue:string,result:array<map<string,string>>,error:string>"


def _row_map(cols: list[str]) -> Column:
    pairs = ", ".join(f"'{c}', cast({c} as string)" for c in cols)
    return F.expr(f"map({pairs})")


def _finding(severity: Column, result: Column, issue: str | Column | None = None, error: Column | None = None) -> Column:
    """One item's finding; a text as ``issue`` is its name when the severity is above 0."""
    if not isinstance(issue, Column):
        issue = F.when(severity > 0, F.lit(issue))
    error = F.lit(None) if error is None else error
    return F.struct(severity, issue, result, error).cast(FINDING)


def _snapshot_findings(lines: DataFrame, captures: DataFrame, wanted: list[str]) -> DataFrame:
    """``capture_id`` and a column for the finding of each rule over the settings."""
    graded = checks.graded(settings_snapshot(lines, captures, checks.settings_of(wanted)), wanted)
    found = []
    for name in wanted:
        values = checks.metrics(name)
        severity = F.col(f"{name}__severity")
        result = F.array(F.create_map(*[x for key, value in values.items() for x in (F.lit(key), value.cast("string"))]))
        if name == "check_aborted_connections":
            result = F.when(severity.isNull() | (severity > 0), result)
        found.append(_finding(severity, result, values.get("issue", name.removeprefix("check_").replace("_", " ")),
                              F.col(f"{name}__error")).alias(name))
    return graded.select("capture_id", *found)


def sorted_maps(order: list[str], cols: list[str]) -> Column:
    """Aggregate: the group's rows as string maps, ordered by ``order``.

    Maps cannot be compared, so the sort compares only a struct of the keys.
    """
    rows = F.collect_list(F.struct(F.struct(*[F.col(c) for c in order]).alias("k"), _row_map(cols).alias("m")))
    ordered = F.array_sort(
        rows, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0)
    )
    return F.transform(ordered, lambda x: x["m"])


SHARE_COLUMNS = ["total_gib", "data_gib", "index_gib", "index_pct", "data_pct"]


def _listed(df: DataFrame, name: str, cols: list[str], order: list[str]) -> DataFrame:
    """One capture's report rows as evidence (bounded per capture)."""
    return df.groupBy("capture_id").agg(sorted_maps(order, cols).alias("rows")).select(
        "capture_id", _finding(F.lit(0), F.col("rows")).alias(name))


def _catalogue_findings(catalog: DataFrame, wanted: set[str]) -> list[DataFrame]:
    out = []
    # One aggregation of the catalogue serves the three per-capture summaries.
    sums = capacity.base_table_sums(catalog, ["innodb", "myisam"])
    summaries = []
    if "size_summary" in wanted:
        summaries.append(("size_summary", capacity.size_columns(), SHARE_COLUMNS))
    for name, engine in (("innodb_sizes", "innodb"), ("myisam_sizes", "myisam")):
        if name in wanted:
            summaries.append((name, capacity.engine_columns(engine), [*SHARE_COLUMNS, "share_of_index_pct", "share_of_data_pct"]))
    if summaries:
        out.append(sums.select("capture_id", *[_finding(F.lit(0), F.array(F.create_map(*[
            x for c in cols for x in (F.lit(c), measures[c].cast("string"))]))).alias(name)
            for name, measures, cols in summaries]))
    if "schema_sizes" in wanted:
        out.append(_listed(capacity.schema_sizes(catalog, None), "schema_sizes",
                           ["table_schema", "data_mib", "index_mib"], ["table_schema"]))
    if "largest_tables" in wanted:
        out.append(_listed(capacity.largest_tables(catalog, None), "largest_tables",
                           ["rank", "table_schema", "table_name", "table_rows", "data_mib", "index_mib"], ["rank"]))
    if "engine_counts" in wanted:
        out.append(_listed(capacity.engine_counts(catalog, None), "engine_counts",
                           ["table_type", "engine", "tables"], ["table_type", "engine"]))
    return out


def _lock_findings(captures: DataFrame, engine_status: DataFrame, sessions: DataFrame, transactions: DataFrame,
                   edges: DataFrame, wanted: set[str]) -> list[DataFrame]:
    out, severity, error = [], F.col("severity"), F.col("error")
    if "check_deadlock" in wanted:
        section = F.when(severity > 0, F.array(F.create_map(F.lit("section"), F.col("section"))))
        out.append(checks.check_deadlock(captures, engine_status).select(
            "capture_id", _finding(severity, section, "deadlock", error).alias("check_deadlock")))
    if "check_row_locks" in wanted:
        blocker = F.when(severity > 0, F.array(_row_map(["blocking_trx_id", "waits", "blocking_session_id", "user", "host"])))
        out.append(locks.check_row_locks(captures, edges, transactions, sessions).select(
            "capture_id", _finding(severity, blocker, "row lock waits", error).alias("check_row_locks")))
    if "check_metadata_locks" in wanted:
        waiters = locks.mdl_waiters(sessions)
        evidence = waiters.groupBy("capture_id").agg(
            sorted_maps(["id"], ["id", "state", "command", "info", "time"]).alias("evidence"))
        out.append(locks.check_metadata_locks(captures, waiters).join(evidence, "capture_id", "left").select(
            "capture_id", _finding(severity, F.when(severity > 0, F.col("evidence")), "metadata lock waits", error)
            .alias("check_metadata_locks")))
    return out


def graded_captures(captures: DataFrame, lines: DataFrame, catalog: DataFrame, engine_status: DataFrame,
                    sessions: DataFrame, transactions: DataFrame, edges: DataFrame, checks_wanted="all") -> DataFrame:
    """One row per capture with its ``findings`` (all, or only the named ones) as an array in item order."""
    wanted = set(ITEM_NAMES) if checks_wanted == "all" else set(checks_wanted)
    rules = [name for name in ITEM_NAMES if name in wanted and name in checks.RULES]
    parts = [_snapshot_findings(lines, captures, rules)] if rules else []
    parts += _catalogue_findings(catalog, wanted)
    parts += _lock_findings(captures, engine_status, sessions, transactions, edges, wanted)
    wide = captures.select("capture_id", "instance_id", "captured_at", F.col("error").alias("capture_error"))
    for part in parts:
        wide = wide.join(part, "capture_id", "left")

    def text(value: str) -> str:
        return "'" + value.replace("'", "\\'") + "'"

    items = ", ".join(
        f"named_struct('item_no', {no}, 'check', {text(name)}, 'category', {text(category)}, "
        f"'description', {text(description)}, 'solution', {text(solution)}, 'found', {name})"
        for no, name, category, description, solution in ITEMS if name in wide.columns)
    findings = f"""transform(array({items}), x -> named_struct(
        'item_no', x.item_no, 'check', x.check, 'category', x.category,
        'severity', if(capture_error is null, x.found.severity, null),
        'issue', if(capture_error is null, x.found.issue, null),
        'description', x.description, 'reference', {text(REFERENCE)}, 'solution', x.solution,
        'result', if(capture_error is null, x.found.result, null),
        'error', case when capture_error is not null then 'capture failed'
                      when x.found.severity is null and x.found.error is null then 'no input for this item in the capture'
                      else x.found.error end)) as findings"""
    return wide.selectExpr("capture_id", "instance_id", "captured_at", "capture_error", findings)


def health_findings(graded: DataFrame) -> DataFrame:
    """One row for each finding of ``graded_captures``."""
    return graded.select("capture_id", "instance_id", "captured_at", F.inline("findings"))


def health_report(graded: DataFrame) -> DataFrame:
    """One nested report per capture: findings in item order and an overall status."""
    errors = F.expr("""filter(concat(array(capture_error), transform(findings, x -> x.error)), e -> e is not null)""")
    return graded.withColumn("errors", errors).selectExpr(
        "capture_id", "instance_id", "captured_at", "if(size(errors) > 0, 1, 0) as code",
        "if(size(errors) > 0, array_join(errors, '; '), null) as msg",
        "array_max(transform(findings, x -> x.severity)) as worst", "findings as data")


def finding_transitions(findings: DataFrame, captures: DataFrame) -> DataFrame:
    """Severity changes of each check between consecutive successful captures.

    Failed captures are removed with a semi-join on the capture list, so the
    findings are evaluated once; the window sorts one instance's captures per
    check, a bounded history per key.
    """
    ok = findings.join(captures.where(F.col("error").isNull()).select("capture_id"), "capture_id", "left_semi")
    w = Window.partitionBy("instance_id", "check").orderBy("captured_at", "capture_id")
    paired = ok.select(
        "instance_id", "check", "captured_at", "severity",
        F.lag("captured_at").over(w).alias("previous_at"),
        F.lag("severity").over(w).alias("previous_severity"),
    )
    return paired.where(
        F.col("previous_at").isNotNull() & ~F.col("severity").eqNullSafe(F.col("previous_severity"))
    ).select("instance_id", "check", "captured_at", "previous_at", F.col("previous_severity").cast("int"),
             F.col("severity").cast("int"))


def fleet_health_scoreboard(graded: DataFrame) -> DataFrame:
    """Per instance and day: captures by worst severity and the check firing most.

    Each capture is reduced to its worst severity and the (at most 22) items
    of severity 2 or more.  The daily aggregation then counts captures and
    gathers those items; the top check is picked from that bounded list (most
    findings, then item order).
    """
    caps = graded.select(
        "instance_id", utc_day(F.col("captured_at")).alias("day"), F.col("capture_error").alias("error"),
        F.expr("array_max(transform(findings, x -> x.severity))").alias("worst"),
        F.expr("""transform(filter(findings, x -> x.severity >= 2),
                            x -> named_struct('item_no', x.item_no, 'check', x.check))""").alias("fired"))
    daily = caps.groupBy("instance_id", "day").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.col("error")).alias("failed"),
        F.count(F.when(F.col("worst") == 1, 1)).alias("sev1"),
        F.count(F.when(F.col("worst") == 2, 1)).alias("sev2"),
        F.count(F.when(F.col("worst") == 3, 1)).alias("sev3"),
        F.flatten(F.collect_list("fired")).alias("fired"),
    )
    fired = F.col("fired")
    ranked = F.transform(
        F.array_distinct(fired),
        lambda d: F.struct(
            (-F.size(F.filter(fired, lambda f: f["item_no"] == d["item_no"]))).alias("neg"),
            d["item_no"].alias("item_no"), d["check"].alias("check"),
        ),
    )
    best = F.array_min(ranked)
    return daily.select(
        "instance_id", "day", "captures", "failed", "sev1", "sev2", "sev3",
        best["check"].alias("top_check"), (-best["neg"]).cast("bigint").alias("top_check_count"),
    )
