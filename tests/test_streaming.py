"""Streaming jobs on small hand-built deliveries, compared with the batch plans."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from fleetscope.operators import findings
from fleetscope.plans.jobs import ingest_slow_log, run_slow_log_ingest
from fleetscope.streaming import health
from fleetscope.tables import SCHEMAS

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 3, 5, tzinfo=UTC)
WINDOW = ("2024-03-01 00:00:00", "2024-03-29 00:00:00")


def slow_row(start, ingested, text, us=1_000_000, instance="db-a"):
    return (instance, start, ingested, "app[app] @  [10.0.0.1]", us, 0, 1, 1, "shop", 7, 1, text)


def deliveries():
    """Three delivery files in arrival order; one row is a redelivered copy
    and one arrives two days after it ran."""
    h = dt.timedelta(hours=1)
    first = [slow_row(DAY + h, DAY + 2 * h, "select 1"), slow_row(DAY + h, DAY + 2 * h, "select 1"),
             slow_row(DAY + 2 * h, DAY + 3 * h, "select 2", 3_000_000)]
    second = [slow_row(DAY + 26 * h, DAY + 27 * h, "select 1"), slow_row(DAY + 27 * h, DAY + 28 * h, "select 3")]
    third = [slow_row(DAY + 3 * h, DAY + 50 * h, "select 2", 5_000_000),
             slow_row(DAY + 75 * h, DAY + 76 * h, "select 4")]
    return [first, second, third]


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["slow_queries"]).repartition(1).write.mode("overwrite").parquet(folder)


def rows(df):
    return sorted(map(str, df.collect()))


def test_ingest_notices_rewritten_files(spark, tmp_path):
    source, target = tmp_path / "in", str(tmp_path / "out")
    folder = str(source / "slow_queries.parquet")
    first, second, third = deliveries()

    def check(*batches):
        everything = spark.createDataFrame([r for b in batches for r in b], SCHEMAS["slow_queries"])
        want = ingest_slow_log(everything)
        for _ in range(2):
            got = run_slow_log_ingest(spark, str(source), target)
            assert rows(got.select(*want.columns)) == rows(want)

    land(spark, first + third, folder)
    check(first, third)
    spark.createDataFrame(second, SCHEMAS["slow_queries"]).repartition(1).write.mode("append").parquet(folder)
    check(first, second, third)
    land(spark, second, folder)  # the same rows as before under new file names, and fewer days
    check(second)
    part = next((source / "slow_queries.parquet").glob("part-*.parquet"))
    spark.createDataFrame(first, SCHEMAS["slow_queries"]).toPandas().to_parquet(part, coerce_timestamps="us")
    next((source / "slow_queries.parquet").glob(".part-*.crc")).unlink()
    check(first)


class HeldState:
    """The part of a stream's keyed state that the incident follower uses."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_findings_take_small_files_together(spark, tmp_path):
    folders = {name: str(tmp_path / name) for name in health.STREAMED}
    for name, folder in folders.items():
        for i in range(3):
            spark.createDataFrame([], SCHEMAS[name]).repartition(1).write.parquet(f"{folder}/{i}")
    health.run_findings_stream(spark, {k: f"{v}/*" for k, v in folders.items()}, str(tmp_path / "out"),
                               str(tmp_path / "ck"))
    assert [f.name for f in (tmp_path / "out/updates").glob("batch_id=*")] == ["batch_id=0"]


def capture_deliveries():
    """Invented captures in arrival order: two of an instance, then one that lies between them, with a failed one.

    Lines of capture 4 arrive before its run and rows come twice. From the late capture on, the last one shows
    many new threads a second.
    """
    def run(capture, minute, error=None, instance="db-a"):
        at = DAY + dt.timedelta(minutes=minute)
        return (capture, instance, at, at, 1, error)

    def lines(capture, minute, created):
        values = {"Uptime": 100_000 + 60 * minute, "Threads_created": created, "Threads_cached": 0}
        return [(capture, "status", i, name, str(value)) for i, (name, value) in enumerate(values.items())]

    def tables(*captures):
        return [(c, "shop", name, "BASE TABLE", "InnoDB", 1, 1 << 30, 1 << 20) for c in captures for name in ("a", "b")]

    waits = [(2, 7, "app", "10.0.0.1:1", "shop", "Query", 30, "Waiting for table metadata lock", "drop table a")]
    return [
        {"capture_runs": [run(1, 0), run(3, 60)], "table_catalog": tables(1, 3),
         "setting_lines": lines(1, 0, 0) + lines(3, 60, 3000) + lines(4, 0, 9)},
        {"capture_runs": [run(2, 50), run(5, 55, "timeout"), run(6, 5, instance=None), run(1, 0)],
         "setting_lines": lines(2, 50, 0) + lines(1, 0, 0), "session_snapshots": waits * 2, "table_catalog": tables(2, 2)},
        {"capture_runs": [run(4, 0, instance="db-b")]},
    ]


def test_findings_stream_equals_batch_with_late_captures(spark, tmp_path):
    folders = {name: str(tmp_path / "in" / name) for name in health.STREAMED}
    severities = []
    for i, delivery in enumerate(capture_deliveries()):
        for name, folder in folders.items():
            spark.createDataFrame(delivery.get(name, []), SCHEMAS[name]).repartition(1).write.parquet(f"{folder}/{i}")
        health.run_findings_stream(spark, {k: f"{v}/*" for k, v in folders.items()}, str(tmp_path / "out"),
                                   str(tmp_path / "ck"))
        got = health.read_findings(spark, str(tmp_path / "out"))
        severities.append(got.where("capture_id = 3 and check = 'check_thread_cache'").first().severity)
    tables = [spark.read.parquet(f"{folders[name]}/*").distinct() for name in (
        "capture_runs", "setting_lines", "table_catalog", "engine_status", "session_snapshots", "open_transactions",
        "lock_wait_edges")]
    want = findings.health_findings(findings.graded_captures(*tables)).select(*health.FINDING_KEYS)
    assert rows(got) == rows(want)
    assert severities == [0, 2, 2]


def test_affected_captures_come_from_one_pass_over_the_runs(spark):
    runs = spark.createDataFrame([(k, "db-a", DAY + dt.timedelta(minutes=k), DAY, 1, "timeout" if k == 4 else None)
                                  for k in range(8)], SCHEMAS["capture_runs"])
    affected = health.affected_captures(runs, spark.createDataFrame([(3,), (99,)], "capture_id bigint"))
    assert {r.capture_id: r.redo for r in affected.collect()} == {2: False, 3: True, 5: True}
    plan = affected._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 2 and plan.count("Window ") == 1
