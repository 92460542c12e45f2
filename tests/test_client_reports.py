"""Weekly client reports on small made-up events, and the job's written form."""

from __future__ import annotations

import datetime as dt
import os
from fleetscope.plans import fleet, jobs
from fleetscope.tables import Telemetry
from tests.conftest import data_root

MONDAY = dt.date(2024, 3, 4)
SUNDAY_NIGHT = dt.datetime(2024, 3, 10, 23, 59, tzinfo=dt.timezone.utc)
NEXT = SUNDAY_NIGHT + dt.timedelta(minutes=1)


def test_job_counts_everything_once_even_when_rerun(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    t = Telemetry(spark, data_dir)
    for _ in range(2):
        rows = jobs.run_client_report_job(spark, data_dir, str(tmp_path)).collect()
    assert len({(r.client, r.week) for r in rows}) == len(rows)
    assert sum(r.captures for r in rows) == t.capture_runs.count()
    assert sum(r.restarts for r in rows) == fleet.restart_detection(spark, data_dir).where("restarted_at is not null").count()
    assert sum(r.executions for r in rows) == t.slow_queries.distinct().where("not contains(lower(sql_text), 'analysis_')").count()
