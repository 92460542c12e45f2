"""Tables named in statements, their load, and timelines of instances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.operators import attribution as at
from fleetscope.plans import fleet, jobs
from fleetscope.tables import SCHEMAS

AT = dt.datetime(2024, 3, 4, 6, tzinfo=dt.timezone.utc)

# Made-up statements with the tables they name when the session's schema is ``app``.
STATEMENTS = {
    "select * from a join shop.b on a.id = b.id": {("app", "a"), ("shop", "b")},
    "SELECT * FROM `my from x`.`order` JOIN\n`odd.name`": {("my from x", "order"), ("app", "odd.name")},
    "select 'from x', \"join y\" from t where c = 'it\\'s from z'": {("app", "t")},
    "select 'O''Hara from q' from t": {("app", "t")},
    "select 1 /* from hidden */ from t for update": {("app", "t")},
    "insert into t (a) values (1) on duplicate key update a = 2": {("app", "t")},
    "load data infile 'f' into table t": {("app", "table"), ("app", "t")},
    "update t set a = 1": {("app", "t")},
    "select * from (select 1) x": set(),
    "select * from t, t2 join t on 1 = 1": {("app", "t")},
    "delete from $t_1": {("app", "$t_1")},
    "select information from_t": set(),
    "": set(),
    "select " + "'a\\'b', " * 5000 + "1 from t": {("app", "t")},
    "select * from t where c = 'cut off from u": {("app", "t")},
}


def test_named_tables(spark):
    df = spark.createDataFrame([(sql, "app") for sql in STATEMENTS], "sql string, db string")
    rows = df.select("sql", at.named_tables(F.col("sql"), F.col("db")).alias("t")).collect()
    assert {r.sql: {tuple(t) for t in r.t} for r in rows} == STATEMENTS
    assert all(len(r.t) == len(STATEMENTS[r.sql]) for r in rows)


def slow_row(sql: str, micros: int, db: str | None = "app", minute: int = 0) -> tuple:
    return ("i1", AT + dt.timedelta(minutes=minute), AT, "u[u] @ [10.0.0.1]", micros, 0, 1, 10, db, 1, 1, sql)


def test_table_load_counts_copies_once(spark):
    log = spark.createDataFrame(
        [slow_row("select * from t", 1_000_000)] * 2 + [
            slow_row("select * from t join t u", 500_000), slow_row("select * from t", 1, ""),
            slow_row("select * from t /* ANALYSIS_x */", 9)], SCHEMAS["slow_queries"])
    captures = spark.createDataFrame([(1, "i1", AT, AT, 1, None), (2, "i1", AT + dt.timedelta(days=1), AT, 1, None)],
                                     SCHEMAS["capture_runs"])
    catalog = spark.createDataFrame([(c, "app", "t", "BASE TABLE", "InnoDB", 100 * c, 1, 1) for c in (1, 2)],
                                    SCHEMAS["table_catalog"])
    got = {(r.table_schema, r.table_name): r[3:] for r in at.slow_table_load(log, catalog, captures).collect()}
    assert got == {("app", "t"): (2, 1.5, 20, 200), (None, "t"): (1, 1e-6, 10, None)}


def test_timeline_holds_every_event_once_after_a_rerun(spark, sf0001, tmp_path):
    jobs.run_instance_timeline_job(spark, sf0001, str(tmp_path))
    rows = jobs.run_instance_timeline_job(spark, sf0001, str(tmp_path))
    kinds = {r.kind: r["count"] for r in rows.groupBy("kind").count().collect()}
    assert kinds.get("setting_changed", 0) == fleet.config_drift(spark, sf0001).count()
    assert kinds.get("severity_changed", 0) == fleet.finding_transitions(spark, sf0001).count()
    assert kinds.get("deadlock", 0) == fleet.deadlock_history(spark, sf0001).count()
    assert kinds.get("restart", 0) == fleet.restart_detection(spark, sf0001).count()
    changes = {f"table_{r.change}": r["count"] for r in
               fleet.catalog_changes(spark, sf0001).groupBy("change").count().collect()}
    assert {k: n for k, n in kinds.items() if k.startswith("table_")} == changes
    assert kinds.get("mdl_recovered", 0) <= kinds.get("mdl_blocked", 0)
    assert rows.where("day <> to_date(at)").count() == 0


def test_full_scans_of_the_largest_named_table(spark):
    """Made-up statements: the larger table decides, ties go to the lower name, unknown tables don't count."""
    def statement(n, sql, examined, sent=1):
        return ("db-a", AT, AT, "app[app] @ [10.0.0.1]", n * 1_000_000, 0, sent, examined, "app", n, 1, sql)

    log = spark.createDataFrame([
        statement(1, "select * from big join small where id = 1", 1000), statement(2, "select * from big join small where id = 2", 999),
        statement(2, "select * from big join small where id = 2", 999), statement(3, "select * from small join twin", 10, 7),
        statement(4, "select * from empty", 5), statement(5, "select * from gone", 5), statement(6, "select 1", 5),
        statement(7, "select a from big", 3), statement(8, "select * from big /* analysis_ */", 5000),
    ], SCHEMAS["slow_queries"])
    captures = spark.createDataFrame([(1, "db-a", AT, AT, 1, None)], SCHEMAS["capture_runs"])
    catalog = spark.createDataFrame([
        (1, "app", name, "BASE TABLE", "InnoDB", rows, 1, 1)
        for name, rows in [("big", 1000), ("small", 10), ("twin", 10), ("empty", 0)]], SCHEMAS["table_catalog"])
    found = at.full_scan_statements(log, catalog, captures).select(
        "shape", "table_name", "table_rows", "executions", "scans", "total_seconds", "rows_examined", "rows_sent")
    assert sorted(map(tuple, found.collect())) == [
        ("select * from big join small where id = N", "big", 1000, 2, 1, 1.0, 1000, 1),
        ("select * from small join twin", "small", 10, 1, 1, 3.0, 10, 7)]
