"""Grades of configuration outliers on hand-built snapshots."""

from __future__ import annotations

import datetime as dt

from fleetscope.operators.settings import config_outlier_grade


def test_grades_against_the_norm_of_the_version(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [(k, f"db-{k}", day, {"version": "8.0", "size": "1", "id": str(k)}) for k in range(3)]
    rows += [(3, "db-3", day, {"version": "8.0", "size": "2", "id": None}),  # differs in its older capture too
             (4, "db-3", day + dt.timedelta(1), {"version": "8.0", "size": "2"}),
             (5, "db-0", day - dt.timedelta(1), {"version": "5.7", "size": "1"}), (6, "db-6", day, {"size": "1"})]
    table = spark.createDataFrame(
        rows, "capture_id long, instance_id string, captured_at timestamp, variables map<string,string>")
    got = {r.capture_id: (r.outliers, r.severity, r.error is None) for r in config_outlier_grade(table).collect()}
    assert got == {0: (0, 0, True), 1: (0, 0, True), 2: (0, 0, True), 3: (1, 1, True), 4: (1, 1, True),
                   5: (None, None, False), 6: (None, None, False)}
