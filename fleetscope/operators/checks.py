"""Graded health checks of one capture's configuration and counters.

Each check is a rule over the settings snapshot (one row per successful
capture): the settings it needs, and SQL for its severity (0 info, 1 warning,
2 serious, 3 disaster) and for the metrics it shows.  Any set of rules is
evaluated together in a few projections, each of which uses the columns of the
one before: settings as typed values, what is wrong with them per rule and the
rounded ratios, then severities.  So nothing is computed twice, however many
rules share it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.numeric import human_size, ratio_half_up

KEY_COLUMNS = ["capture_id", "instance_id", "captured_at"]

# Settings the checks read, by dump.
USED_SETTINGS = {
    "variables": [
        "version", "max_connections", "slow_query_log", "long_query_time", "slow_query_log_file",
        "min_examined_row_limit", "log_queries_not_using_indexes", "log_bin", "binlog_format",
        "sync_binlog", "expire_logs_days", "innodb_flush_log_at_trx_commit", "innodb_doublewrite",
        "tx_isolation", "innodb_lock_wait_timeout", "max_heap_table_size", "tmp_table_size",
        "table_open_cache", "thread_cache_size", "query_cache_type", "sort_buffer_size",
        "read_rnd_buffer_size", "join_buffer_size", "open_files_limit",
    ],
    "status": [
        "Questions", "Threads_connected", "Uptime", "Aborted_connects", "Connections",
        "Max_used_connections", "Slow_queries", "Created_tmp_disk_tables", "Created_tmp_tables",
        "Created_tmp_files", "Open_tables", "Opened_tables", "Threads_created", "Threads_cached",
        "Sort_scan", "Sort_range", "Sort_merge_passes", "Select_full_join", "Select_range_check",
        "Open_files",
    ],
}
DUMP_OF = {name: dump for dump, names in USED_SETTINGS.items() for name in names}


@dataclass(frozen=True)
class Rule:
    """One check in SQL, where a setting's name stands for its typed value.

    ``{ratio}`` stands for the rounded ratio and ``{ok}`` for "all inputs can be used".
    """

    severity: str
    metrics: dict[str, str | Callable[[], Column]]
    text: tuple[str, ...] = ()  # settings that must be there
    whole: tuple[str, ...] = ()  # settings that must be whole numbers
    shown: tuple[str, ...] = ()  # settings that may be missing
    nonzero: dict[str, str] = field(default_factory=dict)  # expressions that must not be 0, with their names
    only_if: str = "true"  # when the numbers are needed at all
    ratio: tuple[str, str, int] | None = None  # dividend, divisor and decimals


def _readable(setting: str) -> Callable[[], Column]:
    return lambda: human_size(F.expr(setting))


RULES = {
    "status_summary": Rule(
        text=("version",), whole=("Questions", "Threads_connected", "Uptime"), nonzero={"Uptime": "status Uptime"},
        ratio=("Questions", "Uptime", 2), severity="0",
        metrics={"version": "version", "questions": "Questions", "threads_connected": "Threads_connected", "qps": "{ratio}"}),
    "check_slow_log": Rule(
        text=("slow_query_log",), only_if="slow_query_log = 'ON'", whole=("Slow_queries", "Questions"),
        nonzero={"Questions": "status Questions"}, ratio=("Slow_queries", "Questions", 2),
        shown=("long_query_time", "slow_query_log_file", "min_examined_row_limit", "log_queries_not_using_indexes"),
        severity="if(slow_query_log <> 'ON' or {ratio} > 0.1D, 1, 0)",
        metrics={"slow_query_log": "slow_query_log", "ratio": "{ratio}", "long_query_time": "long_query_time",
                 "slow_query_log_file": "slow_query_log_file", "min_examined_row_limit": "min_examined_row_limit",
                 "log_queries_not_using_indexes": "log_queries_not_using_indexes"}),
    "check_aborted_connections": Rule(
        whole=("Aborted_connects", "Connections"), nonzero={"Connections": "status Connections"},
        ratio=("Aborted_connects", "Connections", 2), severity="if({ratio} > 0.1D, 1, 0)",
        metrics={"aborted_connects": "Aborted_connects", "connections": "Connections", "ratio": "if({ok}, {ratio}, null)"}),
    "check_max_connections": Rule(
        whole=("Max_used_connections", "max_connections", "Threads_connected"),
        nonzero={"max_connections": "variables max_connections"}, ratio=("Max_used_connections", "max_connections", 2),
        severity="if({ratio} > 0.85D, 2, 0)",
        # A quarter more than the peak, rounded half up.
        metrics={"max_used_connections": "Max_used_connections", "max_connections": "max_connections",
                 "threads_connected": "Threads_connected", "ratio": "if({ok}, {ratio}, null)",
                 "suggested": "(Max_used_connections * 5 + 2) div 4"}),
    "check_binlog": Rule(
        text=("log_bin", "binlog_format", "sync_binlog", "expire_logs_days"),
        severity="""case when log_bin <> 'ON' or binlog_format <> 'ROW' then 2
                    when sync_binlog <> '1' or expire_logs_days = '0' then 1 else 0 end""",
        metrics={"log_bin": "log_bin", "binlog_format": "binlog_format", "sync_binlog": "sync_binlog",
                 "expire_logs_days": "expire_logs_days",
                 "issue": """case when not {ok} then null when binlog_format <> 'ROW' then 'binlog_format'
                             when sync_binlog <> '1' then 'sync_binlog' when expire_logs_days = '0' then 'expire_logs_days'
                             when log_bin <> 'ON' then 'log_bin' end"""}),
    "check_durability": Rule(
        text=("innodb_flush_log_at_trx_commit", "innodb_doublewrite"), shown=("tx_isolation", "innodb_lock_wait_timeout"),
        severity="if(innodb_flush_log_at_trx_commit = '1' and innodb_doublewrite = 'ON', 0, 1)",
        metrics={"innodb_flush_log_at_trx_commit": "innodb_flush_log_at_trx_commit", "innodb_doublewrite": "innodb_doublewrite",
                 "tx_isolation": "tx_isolation", "innodb_lock_wait_timeout": "innodb_lock_wait_timeout"}),
    "check_temp_tables": Rule(
        whole=("Created_tmp_disk_tables", "Created_tmp_tables", "Created_tmp_files", "max_heap_table_size", "tmp_table_size"),
        nonzero={"Created_tmp_tables": "status Created_tmp_tables"},
        severity="if(Created_tmp_disk_tables * 4 > Created_tmp_tables, 2, 0)",
        metrics={"ratio": "if({ok}, Created_tmp_disk_tables / nullif(Created_tmp_tables, 0), null)",
                 "tmp_limit": "least(max_heap_table_size, tmp_table_size)", "tmp_files": "Created_tmp_files"}),
    "check_table_cache": Rule(
        whole=("Open_tables", "table_open_cache", "Opened_tables"),
        nonzero={"table_open_cache": "variables table_open_cache", "Opened_tables": "status Opened_tables"},
        # At least 95% full with a hit rate of at most 85%, compared exactly on whole numbers.
        severity="if(Open_tables * 100 >= table_open_cache * 95 and Open_tables * 100 <= Opened_tables * 85, 2, 0)",
        metrics={"open_tables": "Open_tables", "table_open_cache": "table_open_cache", "opened_tables": "Opened_tables",
                 "fill": "Open_tables / nullif(table_open_cache, 0)", "hit_rate": "Open_tables / nullif(Opened_tables, 0)"}),
    "check_thread_cache": Rule(
        whole=("Threads_created", "Uptime", "Threads_cached"), nonzero={"Uptime": "status Uptime"}, shown=("thread_cache_size",),
        ratio=("Threads_created", "Uptime", 4),
        severity="if(({ratio} >= 2 or coalesce(current_rate >= 2, false)) and Threads_cached <= 1, 2, 0)",
        metrics={"created_rate": "{ratio}", "current_rate": "current_rate", "threads_cached": "Threads_cached",
                 "thread_cache_size": "thread_cache_size"}),
    "check_query_cache": Rule(
        text=("query_cache_type",), severity="if(query_cache_type = 'OFF', 0, 2)",
        metrics={"query_cache_type": "query_cache_type"}),
    "check_sort_buffer": Rule(
        whole=("Sort_scan", "Sort_range", "Sort_merge_passes", "sort_buffer_size", "read_rnd_buffer_size"),
        nonzero={"Sort_scan + Sort_range": "sorts (Sort_scan + Sort_range)"},
        ratio=("Sort_merge_passes", "Sort_scan + Sort_range", 4), severity="if({ratio} >= 2, 2, 0)",
        metrics={"sorts": "Sort_scan + Sort_range", "sort_merge_passes": "Sort_merge_passes",
                 "ratio": "if({ok}, {ratio}, null)", "sort_buffer": _readable("sort_buffer_size"),
                 "read_rnd_buffer": _readable("read_rnd_buffer_size")}),
    "check_join_buffer": Rule(
        whole=("Select_full_join", "Select_range_check", "join_buffer_size"),
        severity="if(Select_range_check = 0 and Select_full_join = 0, 0, 2)",
        metrics={"select_full_join": "Select_full_join", "select_range_check": "Select_range_check",
                 "join_buffer": _readable("join_buffer_size + 4096")}),
    "check_open_files": Rule(
        whole=("Open_files", "open_files_limit"), nonzero={"open_files_limit": "variables open_files_limit"},
        ratio=("Open_files", "open_files_limit", 4), severity="if({ratio} >= 0.75D, 2, 0)",
        metrics={"open_files": "Open_files", "open_files_limit": "open_files_limit", "ratio": "if({ok}, {ratio}, null)"}),
}


def settings_of(names: list[str]) -> list[str]:
    """The settings that these rules read."""
    return list(dict.fromkeys(s for n in names for s in (*RULES[n].text, *RULES[n].whole, *RULES[n].shown)))


def _thread_rate() -> Column:
    """Per-second growth of Threads_created since the instance's previous snapshot.

    Null for the first snapshot, for a missing or non-whole value or uptime, after a restart
    (uptime did not grow by the gap within 60 s) or when the counter fell, as in ``counter_rates``.
    """
    w = Window.partitionBy("instance_id").orderBy("captured_at", "capture_id")
    gap = (F.unix_micros("captured_at") - F.unix_micros(F.lag("captured_at").over(w))) / F.lit(1_000_000.0)
    growth = F.col("Threads_created") - F.lag("Threads_created").over(w)
    steady = F.col("Uptime") >= F.lag("Uptime").over(w) + gap - F.lit(60.0)
    return F.when(steady & (growth >= 0) & (gap > 0), growth / gap)


def _sql(name: str, text: str) -> str:
    return text.replace("{ratio}", f"{name}__ratio").replace("{ok}", f"({name}__error is null)")


def graded(snapshot: DataFrame, names: list[str]) -> DataFrame:
    """The snapshot's keys and typed settings with ``<rule>__error``, ``__ratio`` and ``__severity`` of each rule."""
    used, whole = settings_of(names), {s for n in names for s in RULES[n].whole}
    texts = snapshot.selectExpr(*KEY_COLUMNS, *[
        f"try_element_at({DUMP_OF[s]}, '{s}') as {s}{'__text' if s in whole else ''}" for s in used])
    typed = texts.selectExpr(*KEY_COLUMNS, *[
        f"try_cast({s}__text as bigint) as {s}" if s in whole else s for s in used], *[
        f"case when {s}__text is null then 'missing {DUMP_OF[s]} {s}' "
        f"when try_cast({s}__text as bigint) is null then 'non-numeric {DUMP_OF[s]} {s}' end as {s}__problem"
        for s in used if s in whole])
    if "check_thread_cache" in names:
        typed = typed.withColumn("current_rate", _thread_rate())

    def error(name: str) -> str:
        rule = RULES[name]
        problems = [f"if({s} is null, 'missing {DUMP_OF[s]} {s}', null)" for s in rule.text]
        problems += [f"if({rule.only_if}, {s}__problem, null)" for s in rule.whole]
        problems += [f"if({rule.only_if} and {value} = 0, 'zero {label}', null)" for value, label in rule.nonzero.items()]
        return f"nullif(concat_ws('; ', {', '.join(problems)}), '') as {name}__error"

    ratios = [ratio_half_up(F.expr(over), F.expr(under), places).alias(f"{n}__ratio")
              for n in names if RULES[n].ratio for over, under, places in [RULES[n].ratio]]
    judged = typed.select("*", *[F.expr(error(n)) for n in names], *ratios)
    return judged.selectExpr("*", *[
        _sql(n, f"cast(if({{ok}}, {RULES[n].severity}, null) as int) as {n}__severity") for n in names])


def metrics(name: str) -> dict[str, Column]:
    """A rule's metrics as columns of ``graded``."""
    return {key: F.expr(_sql(name, value)) if isinstance(value, str) else value()
            for key, value in RULES[name].metrics.items()}


def snapshot_check(snapshot: DataFrame, name: str) -> DataFrame:
    """Run one check: one row per snapshot with its metrics, severity and error."""
    return graded(snapshot, [name]).select(
        *KEY_COLUMNS, *[value.alias(key) for key, value in metrics(name).items()],
        F.col(f"{name}__severity").alias("severity"), F.col(f"{name}__error").alias("error"))


DEADLOCK_HEADING = "LATEST DETECTED DEADLOCK"


def check_deadlock(captures: DataFrame, engine_status: DataFrame) -> DataFrame:
    """Severity 2 when the engine status shows a latest-deadlock section.

    The section runs from its heading up to the next ``TRANSACTIONS`` after it;
    another section starting with ``LATEST`` is never taken.
    """
    good = captures.where(F.col("error").isNull()).select(*KEY_COLUMNS)
    joined = good.join(engine_status.select("capture_id", "status_text"), "capture_id", "left")
    text = F.col("status_text")
    start = F.instr(text, DEADLOCK_HEADING)
    tail = F.substring(text, start, F.length(text))
    end = F.instr(tail, "TRANSACTIONS")
    section = F.when(end > 0, F.substring(tail, 1, end - 1)).otherwise(tail)
    has = start > 0
    return joined.select(
        *KEY_COLUMNS,
        F.when(has, section).alias("section"),
        F.when(text.isNotNull(), F.when(has, 2).otherwise(0)).cast("int").alias("severity"),
        F.when(text.isNull(), F.lit("no engine status text for this capture")).alias("error"),
    )


# Reference SQL (DuckDB) for the snapshot checks; tests compare it with the plans.
# ``_SNAPSHOT_SQL`` has one row per successful capture and one text column per
# setting a check reads, holding the value on the highest line of that name.
_FLAT = ",\n".join(
    f"""max(value) FILTER (WHERE dump = '{d}' AND name = '{n}') AS "{d}__{n}\""""
    for d, names in USED_SETTINGS.items() for n in names
)
_SNAPSHOT_SQL = f"""
    WITH latest AS (
        SELECT capture_id, dump, name, arg_max_null(value, line_no) AS value FROM setting_lines
        WHERE name IS NOT NULL AND name <> 'Variable_name' GROUP BY ALL
    ),
    flat AS (SELECT capture_id, {_FLAT} FROM latest GROUP BY capture_id)
    SELECT r.capture_id, r.instance_id, r.captured_at, flat.* EXCLUDE (capture_id)
    FROM capture_runs r LEFT JOIN flat USING (capture_id) WHERE r.error IS NULL
"""


def _v(dump: str, name: str) -> str:
    return f'"{dump}__{name}"'


def _whole(dump: str, name: str) -> str:
    c = _v(dump, name)
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


def _half_up(n: str, d: str, places: int) -> str:
    scale = 10 ** places
    return (f"(CASE WHEN {d} <> 0 THEN CAST((2 * CAST({n} AS HUGEINT) * {scale} + {d}) // "
            f"(2 * CAST({d} AS HUGEINT)) AS DOUBLE) / {scale} END)")


def _need_text(dump: str, name: str) -> str:
    return f"CASE WHEN {_v(dump, name)} IS NULL THEN 'missing {dump} {name}' END"


def _need_whole(dump: str, name: str, gate: str = "true") -> str:
    c = _v(dump, name)
    return (f"CASE WHEN ({gate}) AND {c} IS NULL THEN 'missing {dump} {name}' END, "
            f"CASE WHEN ({gate}) AND {c} IS NOT NULL AND {_whole(dump, name)} IS NULL "
            f"THEN 'non-numeric {dump} {name}' END")


def _error(*parts: str) -> str:
    return f"nullif(concat_ws('; ', {', '.join(parts)}), '')"


def _readable(v: str) -> str:
    units = [("T", 1024 ** 4), ("G", 1024 ** 3), ("M", 1024 ** 2), ("K", 1024)]
    cases = " ".join(f"WHEN {v} >= {size} THEN CAST(round_even({v} / {size}.0, 0) AS BIGINT) || '{u}'"
                     for u, size in units)
    return f"(CASE {cases} ELSE CAST({v} AS BIGINT) || 'b' END)"


def _check_sql(body: str) -> str:
    return f"WITH s AS ({_SNAPSHOT_SQL}),\nc AS (SELECT *, {body.split('|', 1)[0]} FROM s)\n{body.split('|', 1)[1]}"


_Q, _U = _whole("status", "Questions"), _whole("status", "Uptime")
STATUS_SUMMARY_SQL = _check_sql(f"""
{_error(_need_text("variables", "version"), _need_whole("status", "Questions"),
        _need_whole("status", "Threads_connected"), _need_whole("status", "Uptime"),
        f"CASE WHEN {_U} = 0 THEN 'zero status Uptime' END")} AS err
|SELECT capture_id, instance_id, captured_at, "variables__version" AS version, {_Q} AS questions,
       {_whole("status", "Threads_connected")} AS threads_connected, {_half_up(_Q, _U, 2)} AS qps,
       CAST(CASE WHEN err IS NULL THEN 0 END AS INTEGER) AS severity, err AS error
FROM c
""")

_AB, _CO = _whole("status", "Aborted_connects"), _whole("status", "Connections")
CHECK_ABORTED_CONNECTIONS_SQL = _check_sql(f"""
{_error(_need_whole("status", "Aborted_connects"), _need_whole("status", "Connections"),
        f"CASE WHEN {_CO} = 0 THEN 'zero status Connections' END")} AS err,
{_half_up(_AB, _CO, 2)} AS ratio
|SELECT capture_id, instance_id, captured_at, {_AB} AS aborted_connects, {_CO} AS connections,
       CASE WHEN err IS NULL THEN ratio END AS ratio,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN ratio > 0.1 THEN 1 ELSE 0 END END AS INTEGER) AS severity,
       err AS error
FROM c
""")

_MU, _MC = _whole("status", "Max_used_connections"), _whole("variables", "max_connections")
CHECK_MAX_CONNECTIONS_SQL = _check_sql(f"""
{_error(_need_whole("status", "Max_used_connections"), _need_whole("variables", "max_connections"),
        _need_whole("status", "Threads_connected"),
        f"CASE WHEN {_MC} = 0 THEN 'zero variables max_connections' END")} AS err,
{_half_up(_MU, _MC, 2)} AS ratio
|SELECT capture_id, instance_id, captured_at, {_MU} AS max_used_connections, {_MC} AS max_connections,
       {_whole("status", "Threads_connected")} AS threads_connected, CASE WHEN err IS NULL THEN ratio END AS ratio,
       CAST({_half_up(f"{_MU} * 5", "4", 0)} AS BIGINT) AS suggested,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN ratio > 0.85 THEN 2 ELSE 0 END END AS INTEGER) AS severity,
       err AS error
FROM c
""")

_ON = "(\"variables__slow_query_log\" = 'ON')"
_SQ = _whole("status", "Slow_queries")
CHECK_SLOW_LOG_SQL = _check_sql(f"""
{_error(_need_text("variables", "slow_query_log"), _need_whole("status", "Slow_queries", _ON),
        _need_whole("status", "Questions", _ON), f"CASE WHEN {_ON} AND {_Q} = 0 THEN 'zero status Questions' END")}
    AS err,
{_half_up(_SQ, _Q, 2)} AS ratio
|SELECT capture_id, instance_id, captured_at, "variables__slow_query_log" AS slow_query_log, ratio,
       "variables__long_query_time" AS long_query_time, "variables__slow_query_log_file" AS slow_query_log_file,
       "variables__min_examined_row_limit" AS min_examined_row_limit,
       "variables__log_queries_not_using_indexes" AS log_queries_not_using_indexes,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN NOT {_ON} THEN 1 WHEN ratio > 0.1 THEN 1 ELSE 0 END END
            AS INTEGER) AS severity,
       err AS error
FROM c
""")

_BIN = {n: _v("variables", n) for n in ("log_bin", "binlog_format", "sync_binlog", "expire_logs_days")}
CHECK_BINLOG_SQL = _check_sql(f"""
{_error(*[_need_text("variables", n) for n in _BIN])} AS err,
CASE WHEN {_BIN["binlog_format"]} <> 'ROW' THEN 'binlog_format' WHEN {_BIN["sync_binlog"]} <> '1' THEN 'sync_binlog'
     WHEN {_BIN["expire_logs_days"]} = '0' THEN 'expire_logs_days' END AS matched,
CASE WHEN {_BIN["binlog_format"]} <> 'ROW' THEN 2 WHEN {_BIN["sync_binlog"]} <> '1' THEN 1
     WHEN {_BIN["expire_logs_days"]} = '0' THEN 1 ELSE 0 END AS matched_severity
|SELECT capture_id, instance_id, captured_at, {_BIN["log_bin"]} AS log_bin, {_BIN["binlog_format"]} AS binlog_format,
       {_BIN["sync_binlog"]} AS sync_binlog, {_BIN["expire_logs_days"]} AS expire_logs_days,
       CASE WHEN err IS NULL THEN CASE WHEN {_BIN["log_bin"]} = 'ON' THEN matched
                                       ELSE coalesce(matched, 'log_bin') END END AS issue,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN {_BIN["log_bin"]} = 'ON' THEN matched_severity ELSE 2 END END
            AS INTEGER) AS severity,
       err AS error
FROM c
""")

CHECK_DURABILITY_SQL = _check_sql(f"""
{_error(_need_text("variables", "innodb_flush_log_at_trx_commit"), _need_text("variables", "innodb_doublewrite"))}
    AS err
|SELECT capture_id, instance_id, captured_at,
       "variables__innodb_flush_log_at_trx_commit" AS innodb_flush_log_at_trx_commit,
       "variables__innodb_doublewrite" AS innodb_doublewrite, "variables__tx_isolation" AS tx_isolation,
       "variables__innodb_lock_wait_timeout" AS innodb_lock_wait_timeout,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN "variables__innodb_flush_log_at_trx_commit" = '1'
            AND "variables__innodb_doublewrite" = 'ON' THEN 0 ELSE 1 END END AS INTEGER) AS severity,
       err AS error
FROM c
""")

_DT, _TT = _whole("status", "Created_tmp_disk_tables"), _whole("status", "Created_tmp_tables")
CHECK_TEMP_TABLES_SQL = _check_sql(f"""
{_error(_need_whole("status", "Created_tmp_disk_tables"), _need_whole("status", "Created_tmp_tables"),
        _need_whole("status", "Created_tmp_files"), _need_whole("variables", "max_heap_table_size"),
        _need_whole("variables", "tmp_table_size"),
        f"CASE WHEN {_TT} = 0 THEN 'zero status Created_tmp_tables' END")} AS err
|SELECT capture_id, instance_id, captured_at,
       CASE WHEN err IS NULL THEN {_DT} / {_TT} END AS ratio,
       least({_whole("variables", "max_heap_table_size")}, {_whole("variables", "tmp_table_size")}) AS tmp_limit,
       {_whole("status", "Created_tmp_files")} AS tmp_files,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN {_DT} * 4 > {_TT} THEN 2 ELSE 0 END END AS INTEGER) AS severity,
       err AS error
FROM c
""")

_OT, _TC, _OD = _whole("status", "Open_tables"), _whole("variables", "table_open_cache"), _whole("status", "Opened_tables")
CHECK_TABLE_CACHE_SQL = _check_sql(f"""
{_error(_need_whole("status", "Open_tables"), _need_whole("variables", "table_open_cache"),
        _need_whole("status", "Opened_tables"), f"CASE WHEN {_TC} = 0 THEN 'zero variables table_open_cache' END",
        f"CASE WHEN {_OD} = 0 THEN 'zero status Opened_tables' END")} AS err
|SELECT capture_id, instance_id, captured_at, {_OT} AS open_tables, {_TC} AS table_open_cache,
       {_OD} AS opened_tables, {_OT} / nullif({_TC}, 0) AS fill, {_OT} / nullif({_OD}, 0) AS hit_rate,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN {_OT} * 100 >= {_TC} * 95 AND {_OT} * 100 <= {_OD} * 85
            THEN 2 ELSE 0 END END AS INTEGER) AS severity,
       err AS error
FROM c
""")

CHECK_QUERY_CACHE_SQL = _check_sql(f"""
{_error(_need_text("variables", "query_cache_type"))} AS err
|SELECT capture_id, instance_id, captured_at, "variables__query_cache_type" AS query_cache_type,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN "variables__query_cache_type" = 'OFF' THEN 0 ELSE 2 END END
            AS INTEGER) AS severity,
       err AS error
FROM c
""")

_SORTS = f"({_whole('status', 'Sort_scan')} + {_whole('status', 'Sort_range')})"
_SMP = _whole("status", "Sort_merge_passes")
CHECK_SORT_BUFFER_SQL = _check_sql(f"""
{_error(_need_whole("status", "Sort_scan"), _need_whole("status", "Sort_range"),
        _need_whole("status", "Sort_merge_passes"), _need_whole("variables", "sort_buffer_size"),
        _need_whole("variables", "read_rnd_buffer_size"),
        f"CASE WHEN {_SORTS} = 0 THEN 'zero sorts (Sort_scan + Sort_range)' END")} AS err,
{_half_up(_SMP, _SORTS, 4)} AS ratio
|SELECT capture_id, instance_id, captured_at, {_SORTS} AS sorts, {_SMP} AS sort_merge_passes,
       CASE WHEN err IS NULL THEN ratio END AS ratio,
       {_readable(_whole("variables", "sort_buffer_size"))} AS sort_buffer,
       {_readable(_whole("variables", "read_rnd_buffer_size"))} AS read_rnd_buffer,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN ratio >= 2 THEN 2 ELSE 0 END END AS INTEGER) AS severity,
       err AS error
FROM c
""")

_FJ, _RC = _whole("status", "Select_full_join"), _whole("status", "Select_range_check")
CHECK_JOIN_BUFFER_SQL = _check_sql(f"""
{_error(_need_whole("status", "Select_full_join"), _need_whole("status", "Select_range_check"),
        _need_whole("variables", "join_buffer_size"))} AS err
|SELECT capture_id, instance_id, captured_at, {_FJ} AS select_full_join, {_RC} AS select_range_check,
       {_readable("(" + _whole("variables", "join_buffer_size") + " + 4096)")} AS join_buffer,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN {_RC} = 0 AND {_FJ} = 0 THEN 0 ELSE 2 END END AS INTEGER)
           AS severity,
       err AS error
FROM c
""")

_OF, _OL = _whole("status", "Open_files"), _whole("variables", "open_files_limit")
CHECK_OPEN_FILES_SQL = _check_sql(f"""
{_error(_need_whole("status", "Open_files"), _need_whole("variables", "open_files_limit"),
        f"CASE WHEN {_OL} = 0 THEN 'zero variables open_files_limit' END")} AS err,
{_half_up(_OF, _OL, 4)} AS ratio
|SELECT capture_id, instance_id, captured_at, {_OF} AS open_files, {_OL} AS open_files_limit,
       CASE WHEN err IS NULL THEN ratio END AS ratio,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN ratio >= 0.75 THEN 2 ELSE 0 END END AS INTEGER) AS severity,
       err AS error
FROM c
""")

_TCR, _TCA = _whole("status", "Threads_created"), _whole("status", "Threads_cached")
CHECK_THREAD_CACHE_SQL = _check_sql(f"""
{_error(_need_whole("status", "Threads_created"), _need_whole("status", "Uptime"),
        _need_whole("status", "Threads_cached"), f"CASE WHEN {_U} = 0 THEN 'zero status Uptime' END")} AS err,
{_half_up(_TCR, _U, 4)} AS created_rate,
{_TCR} AS v, {_U} AS up
|, r AS (
    SELECT *, lag(v) OVER w AS prev_v, lag(up) OVER w AS prev_up, lag(captured_at) OVER w AS prev_at FROM c
    WINDOW w AS (PARTITION BY instance_id ORDER BY captured_at, capture_id)
), k AS (
    SELECT *, CASE WHEN up >= prev_up + (epoch_us(captured_at) - epoch_us(prev_at)) / 1e6 - 60 AND v >= prev_v
                        AND epoch_us(captured_at) > epoch_us(prev_at)
                   THEN (v - prev_v) / ((epoch_us(captured_at) - epoch_us(prev_at)) / 1e6) END AS current_rate
    FROM r
)
SELECT capture_id, instance_id, captured_at, created_rate, current_rate, {_TCA} AS threads_cached,
       "variables__thread_cache_size" AS thread_cache_size,
       CAST(CASE WHEN err IS NULL THEN CASE WHEN (created_rate >= 2 OR coalesce(current_rate >= 2, false))
            AND {_TCA} <= 1 THEN 2 ELSE 0 END END AS INTEGER) AS severity,
       err AS error
FROM k
""")

_TAIL = "substr(e.status_text, strpos(e.status_text, 'LATEST DETECTED DEADLOCK'))"
CHECK_DEADLOCK_SQL = f"""
SELECT r.capture_id, r.instance_id, r.captured_at,
       CASE WHEN strpos(e.status_text, 'LATEST DETECTED DEADLOCK') > 0 THEN
            CASE WHEN strpos({_TAIL}, 'TRANSACTIONS') > 0
                 THEN substr({_TAIL}, 1, strpos({_TAIL}, 'TRANSACTIONS') - 1) ELSE {_TAIL} END END AS section,
       CAST(CASE WHEN e.status_text IS NOT NULL THEN
            CASE WHEN strpos(e.status_text, 'LATEST DETECTED DEADLOCK') > 0 THEN 2 ELSE 0 END END AS INTEGER)
           AS severity,
       CASE WHEN e.status_text IS NULL THEN 'no engine status text for this capture' END AS error
FROM capture_runs r LEFT JOIN (SELECT DISTINCT * FROM engine_status) e USING (capture_id)
WHERE r.error IS NULL
"""

DEADLOCK_HISTORY_SQL = f"""
WITH d AS (
    SELECT instance_id, captured_at,
           regexp_extract(section, '^LATEST DETECTED DEADLOCK\\s*\\n-+\\s*\\n(\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d)', 1)
               AS stamp
    FROM ({CHECK_DEADLOCK_SQL}) WHERE section IS NOT NULL
)
SELECT instance_id, strptime(stamp || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS deadlock_at,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS captures
FROM d WHERE stamp <> '' GROUP BY ALL
"""
