"""Exports of changes give back every earlier state."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetscope.sources import incremental_export as ie
from fleetscope.tables import Telemetry
from tests.conftest import assert_same_rows, data_root, duck, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_in_two_steps_and_again(spark, tmp_path, folder):
    data_dir = os.path.join(data_root(), folder)
    t, dest = Telemetry(spark, data_dir), str(tmp_path)
    middle = t.capture_runs.select(F.timestamp_micros(F.avg(F.unix_micros("captured_at")).cast("long"))).first()[0]
    ie.export_changes(spark, t.capture_runs.where(F.col("captured_at") < F.lit(middle)), t.table_catalog, dest)
    for _ in range(2):
        ie.export_changes(spark, t.capture_runs, t.table_catalog, dest)
    assert sorted(os.listdir(tmp_path / "changes")) == ["export=1", "export=2"]
    found = ie.audit(spark, t.table_catalog, dest)
    columns, wanted = duck(data_dir, ie.EXPORTED_RUNS_SQL)
    assert columns == found.columns
    assert_same_rows(rows_of(found), wanted)
    source = t.table_catalog.join(t.capture_runs.select("capture_id", "instance_id"), "capture_id")
    restored = ie.restore(spark, dest).select(*source.columns)
    assert restored.exceptAll(source).isEmpty() and source.exceptAll(restored).isEmpty()


def test_nothing_to_export(spark, tmp_path):
    t = Telemetry(spark, os.path.join(data_root(), "sf0.001"))
    ie.export_changes(spark, t.capture_runs.limit(0), t.table_catalog, str(tmp_path))
    assert ie.audit(spark, t.table_catalog, str(tmp_path)).isEmpty()


def test_catalogues_are_not_broadcast(spark, tmp_path, monkeypatch):
    """Their files are small, but the rows of a large fleet don't fit one machine."""
    t, joins, changes = Telemetry(spark, os.path.join(data_root(), "sf0.001")), [], ie._changes

    def noted(states):
        plan = states._jdf.queryExecution().executedPlan().toString()
        joins.append(next(line for line in plan.splitlines() if "Join" in line))
        return changes(states)

    monkeypatch.setattr(ie, "_changes", noted)
    ie.export_changes(spark, t.capture_runs, t.table_catalog, str(tmp_path))
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
