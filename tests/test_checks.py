"""Health checks at, below and above their thresholds, with missing inputs."""

from __future__ import annotations

import datetime as dt

from fleetscope.operators import checks as ck
from fleetscope.operators.settings import settings_snapshot
from fleetscope.tables import SCHEMAS

UTC = dt.timezone.utc
AT = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)


def snapshot(spark, dumps: list[dict]):
    """One capture per entry of ``dumps``: {'variables': {...}, 'status': {...}}."""
    captures, lines = [], []
    for cid, d in enumerate(dumps, start=1):
        captures.append((cid, "db-test", AT + dt.timedelta(hours=cid), AT + dt.timedelta(hours=cid), 99, None))
        for dump in ("variables", "status"):
            lines.append((cid, dump, 1, "Variable_name", "Value"))
            for no, (name, value) in enumerate(d.get(dump, {}).items(), start=2):
                lines.append((cid, dump, no, name, value))
    cap = spark.createDataFrame(captures, SCHEMAS["capture_runs"])
    return settings_snapshot(spark.createDataFrame(lines, SCHEMAS["setting_lines"]), cap)


def grades(spark, name, dumps, column="severity"):
    rows = ck.snapshot_check(snapshot(spark, dumps), name).orderBy("capture_id").collect()
    return [r[column] for r in rows]


def test_aborted_connections_rounds_before_comparing(spark):
    dumps = [{"status": {"Aborted_connects": "104", "Connections": "1000"}},
             {"status": {"Aborted_connects": "105", "Connections": "1000"}},
             {"status": {"Aborted_connects": "5", "Connections": "0"}}]
    assert grades(spark, "check_aborted_connections", dumps) == [0, 1, None]
    assert grades(spark, "check_aborted_connections", dumps, "ratio") == [0.1, 0.11, None]
    errors = grades(spark, "check_aborted_connections", dumps, "error")
    assert errors[0] is None and errors[1] is None and "zero" in errors[2]


def test_temp_tables_compares_the_exact_ratio(spark):
    limits = {"max_heap_table_size": "33554432", "tmp_table_size": "16777216"}
    dumps = [{"status": {"Created_tmp_disk_tables": "25", "Created_tmp_tables": "100", "Created_tmp_files": "3"},
              "variables": limits},
             {"status": {"Created_tmp_disk_tables": "26", "Created_tmp_tables": "100", "Created_tmp_files": "3"},
              "variables": limits}]
    assert grades(spark, "check_temp_tables", dumps) == [0, 2]
    assert grades(spark, "check_temp_tables", dumps, "tmp_limit") == [16777216, 16777216]


def test_sort_buffer_threshold_and_readable_sizes(spark):
    sizes = {"sort_buffer_size": "262144", "read_rnd_buffer_size": "1000"}
    dumps = [{"status": {"Sort_merge_passes": "199", "Sort_scan": "60", "Sort_range": "40"}, "variables": sizes},
             {"status": {"Sort_merge_passes": "200", "Sort_scan": "60", "Sort_range": "40"}, "variables": sizes}]
    assert grades(spark, "check_sort_buffer", dumps) == [0, 2]
    assert grades(spark, "check_sort_buffer", dumps, "sort_buffer") == ["256K", "256K"]
    assert grades(spark, "check_sort_buffer", dumps, "read_rnd_buffer") == ["1000b", "1000b"]


def test_join_buffer_adds_a_page(spark):
    dumps = [{"status": {"Select_full_join": "0", "Select_range_check": "0"},
              "variables": {"join_buffer_size": "262144"}},
             {"status": {"Select_full_join": "1", "Select_range_check": "0"},
              "variables": {"join_buffer_size": "262144"}}]
    assert grades(spark, "check_join_buffer", dumps) == [0, 2]
    assert grades(spark, "check_join_buffer", dumps, "join_buffer") == ["260K", "260K"]


def test_open_files_rounds_to_four_places(spark):
    dumps = [{"status": {"Open_files": "7499"}, "variables": {"open_files_limit": "10000"}},
             {"status": {"Open_files": "7500"}, "variables": {"open_files_limit": "10000"}},
             {"status": {"Open_files": "many"}, "variables": {"open_files_limit": "10000"}}]
    assert grades(spark, "check_open_files", dumps) == [0, 2, None]
    assert "non-numeric" in grades(spark, "check_open_files", dumps, "error")[2]


def test_binlog_first_match_and_log_off(spark):
    ok = {"log_bin": "ON", "binlog_format": "ROW", "sync_binlog": "1", "expire_logs_days": "7"}
    dumps = [{"variables": ok},
             {"variables": {**ok, "binlog_format": "MIXED", "sync_binlog": "0"}},
             {"variables": {**ok, "expire_logs_days": "0"}},
             {"variables": {**ok, "log_bin": "OFF", "expire_logs_days": "0"}},
             {"variables": {**ok, "log_bin": "OFF"}},
             {"variables": {k: v for k, v in ok.items() if k != "sync_binlog"}}]
    assert grades(spark, "check_binlog", dumps) == [0, 2, 1, 2, 2, None]
    assert grades(spark, "check_binlog", dumps, "issue") == [
        None, "binlog_format", "expire_logs_days", "expire_logs_days", "log_bin", None]


def test_query_cache_and_durability(spark):
    dumps = [{"variables": {"query_cache_type": "OFF", "innodb_flush_log_at_trx_commit": "1",
                            "innodb_doublewrite": "ON"}},
             {"variables": {"query_cache_type": "DEMAND", "innodb_flush_log_at_trx_commit": "2",
                            "innodb_doublewrite": "ON"}},
             {"variables": {}}]
    assert grades(spark, "check_query_cache", dumps) == [0, 2, None]
    assert grades(spark, "check_durability", dumps) == [0, 1, None]


def test_later_line_wins_and_null_value_stays_null(spark):
    cap = spark.createDataFrame([(1, "db-test", AT, AT, 9, None)], SCHEMAS["capture_runs"])
    lines = spark.createDataFrame([
        (1, "variables", 1, "Variable_name", "Value"),
        (1, "variables", 2, "max_connections", "100"),
        (1, "variables", 3, "max_connections", "200"),
        (1, "variables", 4, "log_bin", "ON"),
        (1, "variables", 5, "log_bin", None),
    ], SCHEMAS["setting_lines"])
    row = settings_snapshot(lines, cap).first()
    assert row.variables == {"max_connections": "200", "log_bin": None}


def test_whole_numbers_allow_blanks_but_not_decimals(spark):
    dumps = [{"status": {"Open_files": " 7500 "}, "variables": {"open_files_limit": "10000"}},
             {"status": {"Open_files": "7500.5"}, "variables": {"open_files_limit": "10000"}}]
    assert grades(spark, "check_open_files", dumps) == [2, None]
    assert "non-numeric status Open_files" in grades(spark, "check_open_files", dumps, "error")[1]


def test_config_outliers_majority_per_version(spark):
    from fleetscope.operators.settings import config_outliers

    caps, lines = [], []
    # Four 8.0 servers (three agree on sync_binlog=1) and two 5.7 servers (too few to compare).
    servers = [("a", "8.0", "1"), ("b", "8.0", "1"), ("c", "8.0", "1"), ("d", "8.0", "0"),
               ("e", "5.7", "0"), ("f", "5.7", "1")]
    for cid, (name, version, sync) in enumerate(servers, start=1):
        caps.append((cid, f"db-{name}", AT, AT, 1, None))
        for no, (k, v) in enumerate({"version": version, "sync_binlog": sync,
                                     "datadir": f"/data/{name}"}.items(), start=2):
            lines.append((cid, "variables", no, k, v))
    snap = settings_snapshot(spark.createDataFrame(lines, SCHEMAS["setting_lines"]),
                             spark.createDataFrame(caps, SCHEMAS["capture_runs"]))
    got = [(r.instance_id, r.name, r.value, r.fleet_value, r.fleet_share, r.instances)
           for r in config_outliers(snap).collect()]
    assert got == [("db-d", "sync_binlog", "0", "1", 0.75, 4)]
