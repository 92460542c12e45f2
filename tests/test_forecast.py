"""The learned forecast, measured on held-out days against a naive forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.operators import forecast as fc
from fleetscope.plans import fleet


def test_forecast_beats_naive_on_held_out_days(spark, sf001):
    daily = fc.daily_volume(fleet.slow_log_window(spark, sf001))
    last = daily.agg(F.max("day")).first()[0]
    model_err = naive_err = 0.0
    for back in range(3):
        cut = F.date_sub(F.lit(last), back)
        pred = fc.forecast_next_day(daily.where(F.col("day") < cut))
        j = pred.join(daily.withColumnRenamed("executions", "actual"), ["instance_id", "day"])
        r = j.agg(F.sum(F.abs(F.col("forecast_executions") - F.col("actual"))),
                  F.sum(F.abs(F.col("last_executions") - F.col("actual"))), F.count(F.lit(1))).first()
        assert r[2] > 0
        model_err += r[0]
        naive_err += r[1]
    assert model_err <= naive_err


def test_forecast_one_row_per_instance(spark, sf0001):
    out = fleet.slow_query_forecast(spark, sf0001)
    assert out.count() == out.select("instance_id").distinct().count()
    assert out.where(F.col("forecast_executions") < 0).count() == 0
