"""Report queries on one small fleet built by hand, with every value worked out."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetscope.operators.findings import ITEM_NAMES
from fleetscope.plans import fleet, jobs
from fleetscope.tables import SCHEMAS, table_path

AT = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
DDL = "alter table shop.orders add x int"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """A capture with a blocked ALTER, a healthy one ten minutes later, and a failed one."""
    later = [AT + dt.timedelta(minutes=10 * k) for k in range(3)]
    lines = [(c, d, k, n, v) for c in (1, 2) for d, k, n, v in [
        ("status", 2, "Aborted_connects", "20" if c == 1 else "1"), ("status", 3, "Connections", "100"),
        ("variables", 2, "query_cache_type", "OFF"), ("variables", 3, "log_bin", "OFF"),
        ("variables", 4, "binlog_format", "ROW"), ("variables", 5, "sync_binlog", "1"), ("variables", 6, "expire_logs_days", "7")]]
    rows = {
        "capture_runs": [(1, "db-a", later[0], later[0], 9, None), (2, "db-a", later[1], later[1], 9, None),
                         (3, "db-a", later[2], later[2], None, "timeout")],
        "setting_lines": lines,
        "table_catalog": [(1, "shop", "orders", "BASE TABLE", "InnoDB", 10, 3 << 30, 1 << 30)],
        "engine_status": [(1, "calm"), (2, "calm")],
        "session_snapshots": [(1, 5, "app", "10.0.0.1:1", "shop", "Query", 30, "Waiting for table metadata lock", DDL),
                              (1, 6, "batch", "10.0.0.2:1", "shop", "Sleep", 90, "", None)],
        "open_transactions": [(1, "T1", "RUNNING", later[0] - dt.timedelta(seconds=120), 6, None)],
        "host_outputs": [("h1", later[0], "netstat -nat", "Active\nProto\ntcp 0 0 10.0.0.9:3306 10.0.0.1:5 ESTABLISHED\n"
                                                          "tcp 0 0 10.0.0.9:3306 10.0.0.2:5 ESTABLISHED"),
                         ("h1", later[0], "ps -aux", "USER PID\n" + "\n".join(
                             f"mysql {k} {k}.5 {9 - k}.0 1 1 ? S 10:00 0:01 mysqld --id={k}" for k in range(1, 8))),
                         ("h1", later[0], "df -h", "Filesystem\n/dev/sda1 2K 1K 1K 50% /\nbroken line"),
                         ("h1", later[0], "lscpu", None)],
    }
    folder = str(tmp_path_factory.mktemp("reports"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(table_path(folder, name))
    return folder


def test_health_findings_and_report(spark, data):
    found = {(r.capture_id, r.check): r for r in fleet.health_findings(spark, data).collect()}
    assert len(found) == 3 * len(ITEM_NAMES)
    graded = {key: r.severity for key, r in found.items() if r.severity is not None}
    first = {"size_summary": 0, "schema_sizes": 0, "largest_tables": 0, "engine_counts": 0, "innodb_sizes": 0, "myisam_sizes": 0,
             "check_deadlock": 0, "check_row_locks": 0, "check_metadata_locks": 3, "check_aborted_connections": 1,
             "check_binlog": 2, "check_query_cache": 0}
    second = {"check_deadlock": 0, "check_row_locks": 0, "check_metadata_locks": 0, "check_aborted_connections": 0,
              "check_binlog": 2, "check_query_cache": 0}
    assert graded == {**{(1, k): v for k, v in first.items()}, **{(2, k): v for k, v in second.items()}}
    assert found[1, "check_binlog"].issue == "log_bin" and found[3, "check_binlog"].error == "capture failed"
    assert found[1, "size_summary"].result[0]["total_gib"] == "4.0"
    assert found[1, "check_metadata_locks"].result[0]["info"] == DDL
    assert found[2, "check_metadata_locks"].result is None and found[2, "check_aborted_connections"].result is None
    assert found[2, "size_summary"].error == "no input for this item in the capture"
    assert "missing status Uptime" in found[1, "status_summary"].error
    reports = {r.capture_id: r for r in fleet.health_report(spark, data).collect()}
    assert [(reports[k].code, reports[k].worst, len(reports[k].data)) for k in (1, 2, 3)] == [(1, 3, 22), (1, 2, 22), (1, None, 22)]
    assert reports[3].msg.startswith("timeout; capture failed")
    written = {r.capture_id: r for r in jobs.health_report_job(spark, data).collect()}
    assert [(written[k].code, written[k].worst) for k in (1, 2, 3)] == [(1, 3), (1, 2), (1, None)]
    assert jobs.health_report_job(spark, data).count() == 3


def test_scoreboard_and_transitions(spark, data):
    day = fleet.fleet_health_scoreboard(spark, data).first()
    assert (day.captures, day.failed, day.sev1, day.sev2, day.sev3, day.top_check, day.top_check_count) == (
        3, 1, 0, 1, 1, "check_binlog", 2)
    moved = {r.check: (r.previous_severity, r.severity) for r in fleet.finding_transitions(spark, data).collect()}
    catalogue = {name: (0, None) for name in ITEM_NAMES[1:7]}
    assert moved == catalogue | {"check_metadata_locks": (3, 0), "check_aborted_connections": (1, 0)}


def test_lock_report(spark, data):
    reports = {r.capture_id: r for r in fleet.mdl_report(spark, data).collect()}
    assert set(reports) == {1, 2}
    assert (reports[1].outcome, reports[1].actions, reports[1].epoch_seconds) == ("case_a", ["kill 6;"], int(AT.timestamp()))
    assert [(t.trx_id, t.age_seconds, t.id) for t in reports[1].transactions] == [("T1", 120, 6)]
    assert (reports[2].outcome, reports[2].actions, reports[2].waiters) == ("clear", [], [])
    for _ in range(2):
        summary = {r.capture_id: (r.outcome, r.actions, r.waiters) for r in jobs.mdl_incident_job(spark, data).collect()}
        assert summary == {1: ("case_a", 1, 1), 2: ("clear", 0, 0), 3: ("failed", 0, None)}


def test_host_report(spark, data):
    report = fleet.host_report(spark, data).first()
    assert report.states == {"ESTABLISHED": 2} and report.cpus is None
    assert [p.pid for p in report.top_cpu] == [7, 6, 5, 4, 3] and [p.pid for p in report.top_memory] == [1, 2, 3, 4, 5]
    assert [(f.mount, f.size_bytes, f.use_pct) for f in report.filesystems] == [("/", 2048, 50)]
    written = jobs.host_report_job(spark, data).collect()
    assert [(r.sections, r.failed) for r in written] == [(3, 1)]
