"""Named fleet analyses: each takes a session and the folder of telemetry tables.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs with declared schemas and returns a DataFrame; nothing is
collected to the driver.  Report parameters default to the fleet's 28-day
reporting window starting 2024-03-01 (UTC) and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import attribution as at
from fleetscope.operators import capacity as cap
from fleetscope.operators import checks as ck
from fleetscope.operators import findings as fd
from fleetscope.operators import forecast as fc
from fleetscope.operators import host_io as io
from fleetscope.operators import hosts as hs
from fleetscope.operators import locks as lk
from fleetscope.operators import pileups
from fleetscope.operators import settings as st
from fleetscope.operators import slowlog as sl
from fleetscope.session import ensure_checkpoint_dir
from fleetscope.tables import Telemetry

REPORT_START = "2024-03-01 00:00:00"
REPORT_END = "2024-03-29 00:00:00"
REGRESSION_SPLIT = "2024-03-15 00:00:00"


def _window(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return sl.slow_log_window(Telemetry(spark, data_dir).raw("slow_queries"), start, end)


def _measures(spark: SparkSession, data_dir: str, start, end, *columns: str) -> DataFrame:
    """Some columns of the window's distinct rows, for analyses that do not read the statements."""
    rows = sl.window_filter(Telemetry(spark, data_dir).raw("slow_queries"), start, end)
    return sl.distinct_measures(rows, "instance_id", "start_time", *columns)


def clean_window(spark: SparkSession, table: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Window rows read from the clean slow-log table that ``slow_log_ingest`` writes.

    The table already holds each distinct row once, partitioned by UTC day, so
    this read prunes to the window's days and needs no copy-removal shuffle:
    the way to feed every slow-log analysis once the fleet's log is ingested.
    The result equals ``slow_log_window`` over the raw rows.
    """
    rows = spark.read.parquet(table)
    days = (F.col("day") >= F.to_date(F.lit(str(start)[:10]))) & (F.col("day") <= F.to_date(F.lit(str(end)[:10])))
    return sl.window_filter(rows.where(days), start, end).select(*sl.SLOW_LOG_COLUMNS)


# --- slow log -----------------------------------------------------------------

def slow_log_window(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Distinct slow-log rows of the window, monitoring statements removed."""
    return _window(spark, data_dir, start, end)


def slow_query_stats(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Count and mean time per exact statement text, instance and day."""
    return sl.slow_query_stats(_window(spark, data_dir, start, end)).drop("total_us")


def slow_query_top(spark: SparkSession, data_dir: str, n: int = 3, start=REPORT_START,
                   end=REPORT_END) -> DataFrame:
    """The n most frequent slow statements per instance and day (flagship)."""
    return sl.slow_query_top(sl.slow_query_stats(_window(spark, data_dir, start, end)), n)


def slow_report(spark: SparkSession, data_dir: str, n: int = 3, start=REPORT_START,
                end=REPORT_END) -> DataFrame:
    """Daily mail subject and HTML table of each instance's top statements."""
    t = Telemetry(spark, data_dir)
    top = sl.slow_query_top(sl.slow_query_stats(_window(spark, data_dir, start, end)), n)
    return sl.slow_report(top, t.db_instances, n)


def slow_query_trend(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily slow-statement volume and time per instance, day over day."""
    return sl.slow_query_trend(_measures(spark, data_dir, start, end, "query_time_us"))


def slow_query_percentiles(spark: SparkSession, data_dir: str, start=REPORT_START,
                           end=REPORT_END) -> DataFrame:
    """Approximate p50/p95/p99 statement time per instance and day."""
    return sl.slow_query_percentiles(_measures(spark, data_dir, start, end, "query_time_us"))


def distinct_statements_approx(spark: SparkSession, data_dir: str, start=REPORT_START,
                               end=REPORT_END) -> DataFrame:
    """Distinct statement texts and shapes per instance and day."""
    return sl.distinct_statements(_window(spark, data_dir, start, end))


def slow_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements grouped by shape per instance, with the digest measures."""
    return sl.slow_digest(sl.distinct_rows(Telemetry(spark, data_dir).raw("slow_queries")))


def slow_digest_top(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent statement shapes per instance."""
    return sl.slow_digest_top(slow_digest(spark, data_dir), n)


def slow_log_user_breakdown(spark: SparkSession, data_dir: str, start=REPORT_START,
                            end=REPORT_END) -> DataFrame:
    """Statements per instance, day and database user."""
    return sl.slow_log_user_breakdown(_window(spark, data_dir, start, end))


def client_daily_summary(spark: SparkSession, data_dir: str, start=REPORT_START,
                         end=REPORT_END) -> DataFrame:
    """Daily slow-statement totals per customer across its instances."""
    t = Telemetry(spark, data_dir)
    return sl.client_daily_summary(_measures(spark, data_dir, start, end, "query_time_us"), t.db_instances)


def slow_query_regressions(spark: SparkSession, data_dir: str, start=REPORT_START,
                           split=REGRESSION_SPLIT, end=REPORT_END, factor: float = 1.5) -> DataFrame:
    """Shapes whose mean time grew by the factor from the first to the second half."""
    return sl.slow_query_regressions(_window(spark, data_dir, start, end), split, end, factor)


def fleet_heavy_shapes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent statement shapes over the whole fleet and span."""
    return sl.fleet_heavy_shapes(sl.distinct_rows(Telemetry(spark, data_dir).raw("slow_queries")), k)


def slow_query_plan_changes(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Shapes whose rows examined per execution jumped tenfold from one active day to the next."""
    return sl.slow_query_plan_changes(_window(spark, data_dir, start, end))


def slow_shape_first_seen(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """First and last day of each statement shape per instance, new shapes flagged."""
    return sl.slow_shape_first_seen(_window(spark, data_dir, start, end))


def slow_query_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned next-day slow-statement volume per instance, from all days in the log."""
    rows = sl.without_monitoring(Telemetry(spark, data_dir).slow_queries)
    ensure_checkpoint_dir(spark)
    # Fitting and scoring both read the small daily table, so it is written once.
    return fc.forecast_next_day(fc.daily_volume(sl.distinct_measures(rows, "instance_id", "start_time")).checkpoint())


def slow_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow-log load per instance and table named in the statements, over all days."""
    t = Telemetry(spark, data_dir)
    return at.slow_table_load(t.slow_queries, t.table_catalog, t.capture_runs)


def full_scan_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement shapes that read whole tables, the first candidates for a missing index."""
    t = Telemetry(spark, data_dir)
    return at.full_scan_statements(t.slow_queries, t.table_catalog, t.capture_runs)


def slow_pileups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which at least two slow statements of an instance ran at every moment."""
    return pileups.slow_pileups(Telemetry(spark, data_dir).slow_queries)


def config_change_impact(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Slow-log volume and mean time before and after each configuration change."""
    t = Telemetry(spark, data_dir)
    return at.config_change_impact(config_drift(spark, data_dir), t.capture_runs, t.slow_queries, hours)


# --- capacity -----------------------------------------------------------------

def _catalog(spark: SparkSession, data_dir: str):
    t = Telemetry(spark, data_dir)
    return t.table_catalog, t.capture_runs


def schema_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data and index MiB per schema per catalogue capture."""
    return cap.schema_sizes(*_catalog(spark, data_dir))


def engine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables per table type and engine per catalogue capture."""
    return cap.engine_counts(*_catalog(spark, data_dir))


def size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-table total, data and index GiB with shares per catalogue capture."""
    return cap.size_summary(*_catalog(spark, data_dir))


def innodb_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """InnoDB base-table sizes and shares per catalogue capture."""
    return cap.engine_sizes(*_catalog(spark, data_dir), "innodb")


def myisam_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """MyISAM base-table sizes and shares per catalogue capture."""
    return cap.engine_sizes(*_catalog(spark, data_dir), "myisam")


def largest_tables(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n largest tables per catalogue capture."""
    return cap.largest_tables(*_catalog(spark, data_dir), n)


def capacity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-table growth per instance between its first and last catalogue."""
    return cap.capacity_growth(*_catalog(spark, data_dir))


def fleet_engine_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide tables and bytes per engine from each instance's latest catalogue."""
    return cap.fleet_engine_mix(*_catalog(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables added or dropped between consecutive catalogues of an instance."""
    return cap.catalog_changes(*_catalog(spark, data_dir))


def disk_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until each disk with data directories is full at the databases' growth."""
    t = Telemetry(spark, data_dir)
    folders = st.latest_variable(t.setting_lines, t.capture_runs, "datadir").join(
        t.db_instances.select("instance_id", "host_id"), "instance_id")
    return cap.disk_runway(folders, hs.host_filesystems(t.host_outputs), capacity_growth(spark, data_dir))


def memory_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory that each host's servers may take at full connections, now and with the suggested limits.

    Only the settings of each instance's latest successful capture are read.
    """
    t = Telemetry(spark, data_dir)
    good = t.capture_runs.where("error is null")
    latest = good.groupBy("instance_id").agg(
        F.max_by("capture_id", F.struct("captured_at", "capture_id")).alias("capture_id")).select("capture_id")
    names = [cap.SHARED_BUFFER, *cap.CONNECTION_BUFFERS, "max_connections", "Max_used_connections", "Threads_connected"]
    snapshots = st.settings_snapshot(
        t.setting_lines.join(latest, "capture_id", "left_semi"), good.join(latest, "capture_id", "left_semi"), names)
    peaks = cap.connection_peaks(snapshots, ck.snapshot_check(snapshots, "check_max_connections"))
    return cap.memory_headroom(t.db_instances, peaks, hs.host_inventory(t.host_outputs))


# --- settings and checks ----------------------------------------------------------

def _snapshot(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    t = Telemetry(spark, data_dir)
    return st.settings_snapshot(t.setting_lines, t.capture_runs, names)


def settings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables and status maps per successful capture."""
    return _snapshot(spark, data_dir)


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second change of Threads_created between consecutive captures."""
    return st.counter_rates(_snapshot(spark, data_dir))


def restart_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server restarts inferred from uptime."""
    return st.restart_detection(_snapshot(spark, data_dir))


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables changed between consecutive successful captures."""
    return st.config_drift(_snapshot(spark, data_dir))


def config_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables of each instance's latest capture that differ from its version's fleet majority."""
    return st.config_outliers(_snapshot(spark, data_dir))


def config_outlier_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each capture graded by how many variables differ from the norm of its server version."""
    return st.config_outlier_grade(_snapshot(spark, data_dir))


def setting_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines a snapshot cannot use as they stand."""
    return st.setting_line_anomalies(Telemetry(spark, data_dir).setting_lines)


def _snapshot_check(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return ck.snapshot_check(_snapshot(spark, data_dir, ck.settings_of([name])), name)

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} finding per successful capture."
    return run


status_summary = _snapshot_check("status_summary")
check_aborted_connections = _snapshot_check("check_aborted_connections")
check_max_connections = _snapshot_check("check_max_connections")
check_slow_log = _snapshot_check("check_slow_log")
check_binlog = _snapshot_check("check_binlog")
check_durability = _snapshot_check("check_durability")
check_temp_tables = _snapshot_check("check_temp_tables")
check_table_cache = _snapshot_check("check_table_cache")
check_query_cache = _snapshot_check("check_query_cache")
check_sort_buffer = _snapshot_check("check_sort_buffer")
check_join_buffer = _snapshot_check("check_join_buffer")
check_open_files = _snapshot_check("check_open_files")
check_thread_cache = _snapshot_check("check_thread_cache")


def check_deadlock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest deadlock section of the engine status per successful capture."""
    t = Telemetry(spark, data_dir)
    return ck.check_deadlock(t.capture_runs, t.engine_status)


def deadlock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deadlocks per instance."""
    return lk.deadlock_history(check_deadlock(spark, data_dir))


def deadlock_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions of each distinct deadlock and which one was rolled back."""
    return lk.deadlock_participants(check_deadlock(spark, data_dir))


# --- locks ------------------------------------------------------------------------

def mdl_waiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions waiting for a table metadata lock."""
    return lk.mdl_waiters(Telemetry(spark, data_dir).session_snapshots)


def mdl_blocked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that metadata-lock waiters wait on."""
    return lk.mdl_blocked_tables(mdl_waiters(spark, data_dir))


def _ages(t: Telemetry) -> DataFrame:
    return lk.open_transaction_ages(t.open_transactions, t.session_snapshots, t.capture_runs)


def open_transaction_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open transactions with session and age."""
    return _ages(Telemetry(spark, data_dir))


def check_row_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top row-lock blocker and its session per capture."""
    t = Telemetry(spark, data_dir)
    return lk.check_row_locks(t.capture_runs, t.lock_wait_edges, t.open_transactions, t.session_snapshots)


def check_metadata_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata-lock waiter count and grade per capture."""
    t = Telemetry(spark, data_dir)
    return lk.check_metadata_locks(t.capture_runs, lk.mdl_waiters(t.session_snapshots))


def _failed(t: Telemetry) -> DataFrame:
    blocked = lk.mdl_blocked_tables(lk.mdl_waiters(t.session_snapshots))
    return lk.mdl_failed_statements(t.perf_threads, t.perf_statements, blocked)


def mdl_failed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed statements that mention a table blocked by a metadata lock."""
    return _failed(Telemetry(spark, data_dir))


def _case_a(t: Telemetry) -> DataFrame:
    return lk.mdl_long_transactions(lk.mdl_waiters(t.session_snapshots), _ages(t), t.capture_runs)


def mdl_long_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case A: transactions older than the longest-waiting DDL."""
    return _case_a(Telemetry(spark, data_dir))


def mdl_other_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case B: open transactions of sessions that are not waiting."""
    t = Telemetry(spark, data_dir)
    return lk.mdl_other_transactions(t.open_transactions, t.session_snapshots)


def _plan(t: Telemetry) -> DataFrame:
    return lk.capture_plans(t.capture_runs, t.session_snapshots, t.open_transactions, t.perf_threads, t.perf_statements)


def mdl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advised kill list per successful capture."""
    return _plan(Telemetry(spark, data_dir))


def mdl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata-lock incident record per successful capture."""
    t = Telemetry(spark, data_dir)
    return lk.mdl_report(t.capture_runs, _plan(t), lk.mdl_waiters(t.session_snapshots), _ages(t), _failed(t))


def lock_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root blockers of row-lock wait chains per capture."""
    return lk.lock_chain_roots(Telemetry(spark, data_dir).lock_wait_edges)


def lock_wait_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row-lock waits, worst blocker and deepest wait chain per instance."""
    t = Telemetry(spark, data_dir)
    edges = t.lock_wait_edges
    return lk.lock_wait_history(edges, lk.lock_chain_roots(edges), t.capture_runs)


def long_transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest open transaction per instance and day."""
    t = Telemetry(spark, data_dir)
    return lk.long_transaction_history(_ages(t), t.capture_runs)


def mdl_hotspot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables most often blocked by metadata locks across the fleet."""
    t = Telemetry(spark, data_dir)
    return lk.mdl_hotspot_tables(lk.mdl_blocked_tables(lk.mdl_waiters(t.session_snapshots)), t.capture_runs)


# --- health report ------------------------------------------------------------------

def _graded(t: Telemetry, checks_wanted="all") -> DataFrame:
    return fd.graded_captures(t.capture_runs, t.setting_lines, t.table_catalog, t.engine_status,
                              t.session_snapshots, t.open_transactions, t.lock_wait_edges, checks_wanted)


def health_findings(spark: SparkSession, data_dir: str, checks_wanted="all") -> DataFrame:
    """All 22 graded findings per capture, in item order."""
    return fd.health_findings(_graded(Telemetry(spark, data_dir), checks_wanted))


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested health report per capture."""
    return fd.health_report(_graded(Telemetry(spark, data_dir)))


def finding_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity changes per check between consecutive successful captures."""
    t = Telemetry(spark, data_dir)
    return fd.finding_transitions(fd.health_findings(_graded(t)), t.capture_runs)


def fleet_health_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instance and day: worst severities and the check firing most."""
    return fd.fleet_health_scoreboard(_graded(Telemetry(spark, data_dir)))


# --- hosts --------------------------------------------------------------------------

def _outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry(spark, data_dir).host_outputs


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel, OS family, CPU and memory facts per host capture."""
    return hs.host_inventory(_outputs(spark, data_dir))


def host_filesystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mounted filesystems per host capture, sizes in bytes."""
    return hs.host_filesystems(_outputs(spark, data_dir))


def host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical CPU, load and memory series as long rows."""
    return hs.host_history(_outputs(spark, data_dir))


def host_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second vmstat samples as long rows."""
    return hs.host_samples(_outputs(spark, data_dir))


def host_sockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP sockets with peer address, port and state."""
    return hs.host_sockets(_outputs(spark, data_dir))


def host_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process rows with CPU and memory share."""
    return hs.host_processes(_outputs(spark, data_dir))


def connection_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sockets per TCP state per host capture."""
    return hs.connection_states(hs.host_sockets(_outputs(spark, data_dir)))


def connection_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Established connections per remote address, ranked."""
    return hs.connection_peers(hs.host_sockets(_outputs(spark, data_dir)))


def top_cpu_processes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The processes with the highest CPU share per host capture."""
    return hs.top_processes(hs.host_processes(_outputs(spark, data_dir)), "cpu_pct", n)


def top_memory_processes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The processes with the highest memory share per host capture."""
    return hs.top_processes(hs.host_processes(_outputs(spark, data_dir)), "mem_pct", n)


def host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per host capture with facts, filesystems, connections, processes."""
    return hs.host_report(_outputs(spark, data_dir))


def disk_fill_alerts(spark: SparkSession, data_dir: str, threshold: int = 90) -> DataFrame:
    """Nearly full filesystems in each host's latest df output."""
    return hs.disk_fill_alerts(hs.host_filesystems(_outputs(spark, data_dir)), threshold)


def host_cpu_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and peak CPU busy share per host."""
    return hs.host_cpu_daily(hs.host_history(_outputs(spark, data_dir)))


def host_io_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical I/O, disk and network series as long rows."""
    return io.host_io_history(Telemetry(spark, data_dir).host_io_outputs)


def host_io_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second iostat samples per disk as long rows."""
    return io.host_io_samples(Telemetry(spark, data_dir).host_io_outputs)
