"""Slow-log analyses: reference SQL comparisons and small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.text import statement_shape
from fleetscope.operators import slowlog as sl
from fleetscope.plans import fleet
from fleetscope.tables import SCHEMAS
from tests.conftest import assert_same_rows, duck, rows_of

UTC = dt.timezone.utc


def test_slow_query_top_matches_reference_sql(spark, sf001):
    got = rows_of(fleet.slow_query_top(spark, sf001))
    cols, want = duck(sf001, sl.SLOW_QUERY_TOP_SQL)
    assert cols == ["instance_id", "day", "rank", "sql_text", "executions", "mean_seconds"]
    assert_same_rows(got, want)


def test_slow_query_stats_matches_reference_sql(spark, sf001):
    got = rows_of(fleet.slow_query_stats(spark, sf001))
    _, want = duck(sf001, sl.SLOW_QUERY_STATS_SQL)
    assert_same_rows(got, want)


def _log_rows(spark, rows):
    base = dict(
        instance_id="db-a", ingested_at=dt.datetime(2024, 3, 2, tzinfo=UTC), user_host="app[app] @  [10.0.0.1]",
        lock_time_us=0, rows_sent=1, rows_examined=1, db="shop", thread_id=1, server_id=7,
    )
    schema = SCHEMAS["slow_queries"]
    full = [tuple({**base, **r}[f.name] for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_window_bounds_copies_and_monitoring(spark):
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    t1 = dt.datetime(2024, 3, 29, tzinfo=UTC)
    rows = [
        dict(start_time=t0, query_time_us=1, sql_text="select 1"),            # at start: in
        dict(start_time=t0, query_time_us=1, sql_text="select 1"),            # exact copy: once
        dict(start_time=t1, query_time_us=1, sql_text="select 2"),            # at end: out
        dict(start_time=t0, query_time_us=1, sql_text="select * from ANALYSIS_x.t"),  # monitoring
        dict(start_time=t0, query_time_us=1, sql_text=" select 1"),           # differs in blanks: kept
    ]
    out = sl.slow_log_window(_log_rows(spark, rows), "2024-03-01 00:00:00", "2024-03-29 00:00:00")
    assert sorted(r.sql_text for r in out.collect()) == [" select 1", "select 1"]


def test_top_ties_and_half_up_rounding(spark):
    t = dt.datetime(2024, 3, 5, 10, tzinfo=UTC)
    rows = [
        dict(start_time=t, query_time_us=18_002_000, sql_text="c"),
        dict(start_time=t, query_time_us=2_001_000, sql_text="b"),
        dict(start_time=t, query_time_us=2_001_000, sql_text="a"),
        dict(start_time=t, query_time_us=1_000_500, sql_text="d"),
    ]
    stats = sl.slow_query_stats(sl.slow_log_window(_log_rows(spark, rows), "2024-03-01", "2024-03-29"))
    top = sl.slow_query_top(stats, 3).orderBy("rank").collect()
    assert [r.sql_text for r in top] == ["c", "a", "b"]
    assert [r.mean_seconds for r in top] == [18.002, 2.001, 2.001]
    one = sl.slow_query_top(stats, 4).where("sql_text = 'd'").collect()[0]
    assert one.mean_seconds == 1.001  # 1.0005 rounds half up


@pytest.mark.parametrize("quote", ["'", '"'])
@pytest.mark.parametrize("inside", ["\\\\n", "doubled"])
def test_shape_of_a_literal_with_many_escapes(spark, quote, inside):
    literal = quote + (2 * quote if inside == "doubled" else inside) * 50_000 + quote
    table = spark.createDataFrame([(f"insert into t values ({literal}, 5)",)], "sql string")
    assert table.select(statement_shape(F.col("sql"))).first()[0] == f"insert into t values ({quote}S{quote}, N)"


def test_statement_shape(spark):
    df = spark.createDataFrame(
        [
            ("  SELECT * FROM t WHERE a = 'x''y' AND b IN (1, 2,3)  ",),
            ('insert into t values ("a", 12)',),
            ("select page_view_0 from t1 where id=5\n  limit 10",),
            ("select * from t where id in (" + ", ".join(str(i) for i in range(5000)) + ")",),
            ("select 'a' , '' , 'it''s' , \"q\"\"q\" from t",),
        ],
        ["sql"],
    )
    got = [r[0] for r in df.select(statement_shape(F.col("sql"))).collect()]
    assert got[0] == "SELECT * FROM t WHERE a = 'S' AND b IN (N)"  # 'x''y' is one literal
    assert got[1] == 'insert into t values ("S", N)'
    assert got[2] == "select page_view_0 from t1 where id=N limit N"
    assert got[3] == "select * from t where id in (N)"
    assert got[4] == "select 'S' , 'S' , 'S' , \"S\" from t"


def test_digest_clients(spark):
    t = dt.datetime(2024, 3, 5, 10, tzinfo=UTC)
    rows = [
        dict(start_time=t, query_time_us=1, sql_text="select 1", user_host="u1[u1] @  [10.0.0.1]"),
        dict(start_time=t, query_time_us=3, sql_text="select 2", user_host="u1[u1] @  [10.0.0.2]"),
        dict(start_time=t, query_time_us=5, sql_text="select 3", user_host="u2[u2] @  [10.0.0.2]"),
        dict(start_time=t, query_time_us=7, sql_text="select 4 from x", user_host="u2[u2] @  [10.0.0.9]"),
    ]
    got = {r.shape: r for r in sl.slow_digest(sl.distinct_rows(_log_rows(spark, rows))).collect()}
    assert got["select N"].clients == "2users@2hosts"
    assert got["select N"].executions == 3
    assert got["select N from x"].clients == "u2@10.0.0.9"


def test_clean_table_feeds_the_same_answers(spark, sf001, tmp_path):
    from fleetscope.plans import jobs

    table = str(tmp_path / "clean")
    jobs.run_slow_log_ingest(spark, sf001, table)
    table += "/table"
    from_clean = sl.slow_query_top(sl.slow_query_stats(fleet.clean_window(spark, table)), 3)
    assert sorted(map(str, from_clean.collect())) == sorted(map(str, fleet.slow_query_top(spark, sf001).collect()))
    plan = fleet.clean_window(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "Exchange" not in plan


def test_shape_of_mixed_quotes(spark):
    cases = {
        """a = "it's" and b = 'x'""": """a = "S" and b = 'S'""",
        """a = 'say "x"' and b = "y\"""": """a = 'S' and b = "S\"""",
        "a = 'O''Hara' and b = 'c'": "a = 'S' and b = 'S'",
        "a = 'it\\'s' and b = 12": "a = 'S' and b = N",
        "id in (" + ", ".join(map(str, range(5000))) + ")": "id in (N)",
    }
    table = spark.createDataFrame([(k,) for k in cases], "sql string")
    got = {r.sql: r.shape for r in table.withColumn("shape", statement_shape(F.col("sql"))).collect()}
    assert got == cases


def test_regressions_from_a_period_without_time(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [("i", day + dt.timedelta(days=d, seconds=k), us) for d, us in ((1, 0), (20, 5)) for k in range(6)]
    log = spark.createDataFrame(rows, "instance_id string, start_time timestamp, query_time_us long").withColumn(
        "sql_text", F.lit("select 1"))
    assert [r.ratio for r in sl.slow_query_regressions(log, day + dt.timedelta(days=14), None).collect()] == [None]
