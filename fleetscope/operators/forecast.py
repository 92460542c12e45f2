"""Next-day forecast of slow-statement volume per instance.

Daily volume per instance is made dense over each instance's span of days (a
day without slow statements counts as 0).  Window functions over each
instance's days give the features: today's volume, yesterday's, the mean of
the last seven days and the weekday of the day being forecast.  One linear
model is learned for the whole fleet with Spark ML (distributed training over
all instance-days whose next day is known) and applied to each instance's last
day.  The model works on volumes relative to the instance's own seven-day
mean, so quiet and busy instances share it.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import utc_day

FEATURES = ["rel_today", "rel_yesterday", *[f"dow_{i}" for i in range(1, 7)]]


def daily_volume(window_rows: DataFrame) -> DataFrame:
    """Executions per instance and UTC day, with 0 for days without rows."""
    counts = window_rows.groupBy("instance_id", utc_day(F.col("start_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("executions")
    )
    spans = counts.groupBy("instance_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("instance_id", F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(counts, ["instance_id", "day"], "left").select(
        "instance_id", "day", F.coalesce("executions", F.lit(0)).alias("executions")
    )


def volume_features(daily: DataFrame) -> DataFrame:
    """Features of each instance-day and the next day's volume (the target)."""
    w = Window.partitionBy("instance_id").orderBy("day")
    mean7 = F.avg("executions").over(w.rowsBetween(-6, 0))
    base = F.greatest(mean7, F.lit(1.0))
    next_day = F.date_add("day", 1)
    out = daily.select(
        "instance_id", "day", "executions",
        base.alias("scale"),
        (F.col("executions") / base).alias("rel_today"),
        (F.coalesce(F.lag("executions").over(w), F.col("executions")) / base).alias("rel_yesterday"),
        (F.lead("executions").over(w) / base).alias("rel_target"),
        F.dayofweek(next_day).alias("dow"),
    )
    for i in range(1, 7):
        out = out.withColumn(f"dow_{i}", (F.col("dow") == i).cast("double"))
    return out


def forecast_next_day(daily: DataFrame) -> DataFrame:
    """Learn the fleet model and forecast the day after each instance's last day."""
    feats = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(volume_features(daily))
    train = feats.where(F.col("rel_target").isNotNull())
    model = LinearRegression(featuresCol="features", labelCol="rel_target", regParam=0.01).fit(train)
    last = feats.withColumn(
        "is_last", F.col("day") == F.max("day").over(Window.partitionBy("instance_id"))
    ).where("is_last")
    scored = model.transform(last)
    return scored.select(
        "instance_id",
        F.date_add("day", 1).alias("day"),
        F.greatest(F.col("prediction") * F.col("scale"), F.lit(0.0)).alias("forecast_executions"),
        F.col("executions").alias("last_executions"),
        (F.col("scale")).alias("mean7_executions"),
        F.lit(model.summary.numInstances).cast("bigint").alias("training_days"),
    )
