"""Periods in which slow statements of one server ran at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.attribution import HOUR, STATEMENTS_SQL
from fleetscope.operators.slowlog import SLOW_LOG_COLUMNS, row_digest, without_monitoring


def _before_each_hour(hourly: DataFrame, name: str) -> DataFrame:
    """Sum of ``name`` over an instance's earlier hours; there are as many rows as hours with events."""
    earlier = Window.partitionBy("instance_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return hourly.select("instance_id", "hour", F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"earlier_{name}"))


def slow_pileups(slow_log: DataFrame, running: int = 2) -> DataFrame:
    """Longest unbroken periods with at least ``running`` statements of an instance at every moment.

    Each statement's start adds one to the number running and its end takes one off. The numbers are
    summed up hour by hour and then within each hour, so a busy instance spreads over many tasks.
    Pile-ups are numbered in the same way, and a statement belongs to all from the one it starts in
    (or the next) to the last that opened before its end.
    """
    statement = ["instance_id", "row_a", "row_b"]
    start = F.unix_micros("start_time")
    statements = without_monitoring(slow_log).where("query_time_us > 0").select(
        start.alias("start"), "query_time_us", "sql_text", "instance_id",
        *[value.alias(name) for name, value in row_digest(SLOW_LOG_COLUMNS).items()]).distinct()
    events = statements.select(*statement, F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), "query_time_us", "sql_text"),
        F.struct((F.col("start") + F.col("query_time_us")).alias("at"), F.lit(-1).alias("change"),
                 F.lit(None).cast("long").alias("query_time_us"), F.lit(None).cast("string").alias("sql_text")),
    ))).withColumn("hour", F.floor(F.col("at") / HOUR))

    in_hour = Window.partitionBy("instance_id", "hour").orderBy("at")
    same_time = in_hour.rangeBetween(Window.currentRow, Window.currentRow)

    def so_far(value: str | Column) -> Column:
        return F.sum(value).over(in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow))

    changes = _before_each_hour(events.groupBy("instance_id", "hour").agg(F.sum("change").alias("change")), "change")
    counted = events.join(changes, ["instance_id", "hour"]).withColumns({
        "now": F.col("earlier_change") + so_far("change"), "net": F.sum("change").over(same_time),
        "first": F.coalesce(F.lag("at").over(in_hour) != F.col("at"), F.lit(True)),
    }).withColumn("opens", (F.col("now") >= running) & (F.col("now") - F.col("net") < running))
    opened = F.when(F.col("first") & F.col("opens"), 1).otherwise(0)
    openings = _before_each_hour(
        counted.groupBy("instance_id", "hour").agg(F.sum(opened).alias("opened")), "opened")
    numbered = counted.join(openings, ["instance_id", "hour"]).withColumn(
        "pileup", F.col("earlier_opened") + so_far(opened))

    is_start = F.col("change") == 1
    spans = numbered.groupBy(*statement).agg(
        F.max(F.when(is_start, F.col("pileup") + F.when(F.col("now") >= running, 0).otherwise(1))).alias("from"),
        F.max(F.when(~is_start, F.col("pileup") - F.col("opens").cast("int"))).alias("to"),
        F.max(F.when(is_start, F.struct("at", "query_time_us", "sql_text"))).alias("s"))
    members = spans.where("from <= to").select("instance_id", F.explode(F.sequence("from", "to")).alias("pileup"), "s.*")
    oldest = F.struct("at", -F.col("query_time_us"), "sql_text")
    totals = members.groupBy("instance_id", "pileup").agg(
        F.count(F.lit(1)).alias("statements"), (F.sum("query_time_us") / F.lit(1e6)).alias("total_seconds"),
        F.min_by("sql_text", oldest).alias("oldest_sql"))
    closes = (F.col("now") < running) & (F.col("now") - F.col("net") >= running)
    bounds = numbered.groupBy("instance_id", "pileup").agg(
        F.timestamp_micros(F.min(F.when(F.col("opens"), F.col("at")))).alias("started_at"),
        F.timestamp_micros(F.min(F.when(closes, F.col("at")))).alias("ended_at"), F.max("now").alias("peak"))
    return bounds.join(totals, ["instance_id", "pileup"]).select(
        "instance_id", "started_at", "ended_at", "peak", "statements", "total_seconds", "oldest_sql")


# Reference SQL (DuckDB): every statement is compared with every pile-up of its instance.
SLOW_PILEUPS_SQL = f"""
WITH s AS (SELECT instance_id, epoch_us(start_time) AS lo, epoch_us(start_time) + query_time_us AS hi, query_time_us,
                  sql_text FROM ({STATEMENTS_SQL}) WHERE query_time_us > 0),
p AS (SELECT instance_id, t, sum(d) AS net
      FROM (SELECT instance_id, lo AS t, 1 AS d FROM s UNION ALL SELECT instance_id, hi, -1 FROM s) GROUP BY ALL),
c AS (SELECT *, sum(net) OVER (PARTITION BY instance_id ORDER BY t) AS now FROM p),
b AS (SELECT instance_id, t, now, lead(t) OVER (PARTITION BY instance_id ORDER BY t) AS until
      FROM c WHERE (now >= 2) <> (now - net >= 2)),
u AS (SELECT b.instance_id, b.t, b.until, max(c.now) AS peak
      FROM b JOIN c ON c.instance_id = b.instance_id AND c.t >= b.t AND c.t < b.until WHERE b.now >= 2 GROUP BY ALL)
SELECT u.instance_id, make_timestamptz(u.t) AS started_at, make_timestamptz(u.until) AS ended_at,
       CAST(peak AS BIGINT) AS peak, count(*) AS statements, sum(query_time_us) / 1e6 AS total_seconds,
       first(sql_text ORDER BY lo, query_time_us DESC, sql_text) AS oldest_sql
FROM u JOIN s ON s.instance_id = u.instance_id AND s.lo < u.until AND s.hi > u.t GROUP BY ALL
"""
