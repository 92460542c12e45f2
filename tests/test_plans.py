"""Physical plans of the batch analyses: no Cartesian products or nested-loop
joins, Python only where a per-capture group is bounded, and no single-partition
exchange except over bounded inputs."""

from __future__ import annotations

import inspect

import pytest

from fleetscope.plans import fleet

# Per-capture lock-graph walk: one server's waits at one moment per group.
PYTHON_ALLOWED = {"lock_chain_roots", "lock_wait_history"}
# The rank offsets of mdl_hotspot_tables come from one row per distinct count.
SINGLE_PARTITION_ALLOWED = {"mdl_hotspot_tables"}
SKIP = {"clean_window", "slow_query_forecast"}

ANALYSES = sorted(
    name for name, fn in inspect.getmembers(fleet, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == fleet.__name__ and name not in SKIP
)


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_shape(spark, sf0001, name):
    plan = getattr(fleet, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in PYTHON_ALLOWED:
        assert "FlatMapGroupsInPandas" not in plan
    if name not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan


def test_time_bound_reaches_the_scan(spark, sf0001):
    plan = fleet.slow_query_top(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_time), IsNotNull(sql_text), GreaterThanOrEqual(start_time" in plan
    assert "WindowGroupLimit" in plan
