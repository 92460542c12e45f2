"""Slow-query analyses over the slow-log table of the whole fleet.

The slow log arrives with redelivered copies (rows equal in every column), so
every analysis starts from ``distinct_rows``.  The copy removal shuffles on all
columns, which spreads even a hot instance or a hot statement evenly; later
aggregations run partial (map-side) aggregation before their own shuffle, so a
key holding a third of the rows still reduces to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.numeric import ratio_half_up
from fleetscope.functions.text import (
    address_of,
    html_escape,
    statement_shape,
    user_of,
    utc_day,
    utc_instant,
)

SLOW_LOG_COLUMNS = [
    "instance_id", "start_time", "ingested_at", "user_host", "query_time_us", "lock_time_us",
    "rows_sent", "rows_examined", "db", "thread_id", "server_id", "sql_text",
]

MONITORING_PATTERN = "analysis_"


def row_digest(columns: list[str]) -> dict[str, Column]:
    """Two independently seeded 64-bit hashes of a whole row, nulls told apart from absent values."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return {"row_a": F.xxhash64(F.lit(1), *parts), "row_b": F.xxhash64(F.lit(2), *parts)}


def distinct_rows(slow_log: DataFrame) -> DataFrame:
    """One row per distinct slow-log row (redelivered copies count once)."""
    return slow_log.select(*SLOW_LOG_COLUMNS).distinct()


def distinct_measures(slow_log: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of each distinct slow-log row.

    Copies are told by a 128-bit digest of the whole row, so statement texts stay out of the
    shuffle unless they are asked for.
    """
    digests = [value.alias(name) for name, value in row_digest(SLOW_LOG_COLUMNS).items()]
    return slow_log.select(*columns, *digests).distinct().drop("row_a", "row_b")


def without_monitoring(slow_log: DataFrame, pattern: str = MONITORING_PATTERN) -> DataFrame:
    """Rows whose text does not contain ``pattern``, ignoring case."""
    return slow_log.where(~F.contains(F.lower(F.col("sql_text")), F.lit(pattern.lower())))


def window_filter(slow_log: DataFrame, start, end, pattern: str = MONITORING_PATTERN) -> DataFrame:
    """Rows with ``start <= start_time < end`` whose text does not contain
    ``pattern`` (ignoring case).  Start and end are UTC instants or ISO text.

    The time bound is a plain comparison on ``start_time`` so it reaches the
    Parquet scan as a pushed filter; the text test runs right after the scan.
    """
    lo, hi = utc_instant(start), utc_instant(end)
    return without_monitoring(slow_log.where((F.col("start_time") >= lo) & (F.col("start_time") < hi)), pattern)


def slow_log_window(slow_log: DataFrame, start, end, pattern: str = MONITORING_PATTERN) -> DataFrame:
    """Distinct slow-log rows of a time window, without monitoring statements."""
    return distinct_rows(window_filter(slow_log, start, end, pattern))


def slow_query_stats(window_rows: DataFrame) -> DataFrame:
    """Count, mean and total seconds per instance, UTC day and exact statement."""
    return (
        window_rows.withColumn("day", utc_day(F.col("start_time")))
        .groupBy("instance_id", "day", "sql_text")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.sum("query_time_us").alias("total_us"),
        )
        .select(
            "instance_id", "day", "sql_text", "executions",
            (F.col("total_us") / F.col("executions") / F.lit(1_000_000.0)).alias("mean_seconds"),
            (F.col("total_us") / F.lit(1_000_000.0)).alias("total_seconds"),
            "total_us",
        )
    )


def slow_query_top(stats: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent statements per instance and day.

    Order: executions, then unrounded mean time (both descending), then text by
    code point.  ``row_number() <= n`` plans as a WindowGroupLimit, so each task
    keeps only its own top ``n`` per group before the shuffle.
    """
    w = Window.partitionBy("instance_id", "day").orderBy(
        F.col("executions").desc(), F.col("mean_seconds").desc(), F.col("sql_text").asc()
    )
    return (
        stats.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "instance_id", "day", F.col("rank").cast("int").alias("rank"), "sql_text", "executions",
            ratio_half_up(F.col("total_us"), F.col("executions") * F.lit(1_000_000), 3).alias("mean_seconds"),
        )
    )


def slow_report(top: DataFrame, instances: DataFrame, n: int = 3) -> DataFrame:
    """Mail content per instance and day: a subject and an HTML table of the top
    statements in rank order, statements HTML-escaped.

    The rows of one group are at most ``n``, so ``collect_list`` is bounded.
    """
    clients = instances.select("instance_id", F.trim(F.col("client")).alias("client"))
    grouped = top.groupBy("instance_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("rank", "sql_text", "executions", "mean_seconds"))).alias("rows")
    )
    row_html = F.transform(
        F.col("rows"),
        lambda r: F.format_string(
            "<tr><td>%d</td><td>%s</td><td>%d</td><td>%.3f</td></tr>",
            r["rank"], html_escape(r["sql_text"]), r["executions"], r["mean_seconds"],
        ),
    )
    next_day = F.date_add(F.col("day"), 1)
    subject = F.format_string(
        "[%s] %s: top %d slow statements from %s to %s",
        F.coalesce(F.col("client"), F.lit("unknown client")), F.col("instance_id"), F.lit(n),
        F.date_format(F.col("day"), "yyyy-MM-dd"), F.date_format(next_day, "yyyy-MM-dd"),
    )
    html = F.concat(
        F.lit("<table><tr><th>rank</th><th>statement</th><th>executions</th><th>mean seconds</th></tr>"),
        F.array_join(row_html, ""),
        F.lit("</table>"),
    )
    return (
        grouped.join(clients, "instance_id", "left")
        .select("instance_id", "day", "client", subject.alias("subject"), html.alias("html"),
                F.size("rows").cast("int").alias("rows"))
    )


def slow_query_trend(window_rows: DataFrame) -> DataFrame:
    """Daily volume and time per instance with the day-over-day change."""
    daily = (
        window_rows.withColumn("day", utc_day(F.col("start_time")))
        .groupBy("instance_id", "day")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.sum("query_time_us").alias("total_us"),
            F.max("query_time_us").alias("max_us"),
        )
    )
    # One row per instance and day: the window sorts a handful of rows per instance.
    w = Window.partitionBy("instance_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_exec = F.lag("executions").over(w)
    return daily.select(
        "instance_id", "day", "executions",
        (F.col("total_us") / F.lit(1_000_000.0)).alias("total_seconds"),
        (F.col("total_us") / F.col("executions") / F.lit(1_000_000.0)).alias("mean_seconds"),
        (F.col("max_us") / F.lit(1_000_000.0)).alias("max_seconds"),
        F.when(prev_day == F.date_sub(F.col("day"), 1), prev_exec).alias("prev_executions"),
    ).withColumn(
        "change_pct",
        (F.col("executions") - F.col("prev_executions")) / F.col("prev_executions") * F.lit(100.0),
    )


def slow_query_percentiles(window_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of statement time per instance and day.

    ``percentile_approx`` is a mergeable sketch with partial aggregation; with
    accuracy 10,000 the rank error is at most n/10,000 and small groups are exact.
    """
    return (
        window_rows.withColumn("day", utc_day(F.col("start_time")))
        .groupBy("instance_id", "day")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.percentile_approx(F.col("query_time_us"), [0.5, 0.95, 0.99], accuracy).alias("p"),
        )
        .select(
            "instance_id", "day", "executions",
            (F.col("p")[0] / F.lit(1_000_000.0)).alias("p50_seconds"),
            (F.col("p")[1] / F.lit(1_000_000.0)).alias("p95_seconds"),
            (F.col("p")[2] / F.lit(1_000_000.0)).alias("p99_seconds"),
        )
    )


def distinct_statements(window_rows: DataFrame) -> DataFrame:
    """Distinct statement texts and shapes per instance and day.

    Counts distinct 64-bit hashes of the text and of the shape: a two-phase
    aggregation that shuffles 8-byte keys instead of whole statements, exact up
    to hash collisions (negligible at 2^-64 per pair within one day).
    """
    return (
        window_rows.select(
            "instance_id",
            utc_day(F.col("start_time")).alias("day"),
            F.xxhash64("sql_text").alias("text_hash"),
            F.xxhash64(statement_shape(F.col("sql_text"))).alias("shape_hash"),
        )
        .groupBy("instance_id", "day")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.count_distinct("text_hash").alias("distinct_texts"),
            F.count_distinct("shape_hash").alias("distinct_shapes"),
        )
    )


def _clients(users: Column, hosts: Column, one_user: Column, one_host: Column) -> Column:
    user_part = F.when(users == 1, one_user).otherwise(F.concat(users.cast("string"), F.lit("users")))
    host_part = F.when(hosts == 1, one_host).otherwise(F.concat(hosts.cast("string"), F.lit("hosts")))
    return F.concat(user_part, F.lit("@"), host_part)


def slow_digest(distinct_log: DataFrame) -> DataFrame:
    """Aggregate statements by shape per instance with the digest measures."""
    shaped = distinct_log.select(
        "instance_id",
        statement_shape(F.col("sql_text")).alias("shape"),
        "query_time_us", "lock_time_us", "rows_sent",
        user_of(F.col("user_host")).alias("user"),
        address_of(F.col("user_host")).alias("address"),
    )
    agg = shaped.groupBy("instance_id", "shape").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("query_time_us").alias("q"),
        F.sum("lock_time_us").alias("l"),
        F.sum("rows_sent").alias("total_rows"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("address").alias("hosts"),
        F.min("user").alias("one_user"),
        F.min("address").alias("one_host"),
    )
    ex = F.col("executions")
    return agg.select(
        "instance_id", "shape", "executions",
        (F.col("q") / ex / F.lit(1e6)).alias("mean_seconds"),
        (F.col("q") / F.lit(1e6)).alias("total_seconds"),
        (F.col("l") / ex / F.lit(1e6)).alias("mean_lock_seconds"),
        (F.col("l") / F.lit(1e6)).alias("total_lock_seconds"),
        (F.col("total_rows") / ex).alias("mean_rows"),
        "total_rows",
        _clients(F.col("users"), F.col("hosts"), F.col("one_user"), F.col("one_host")).alias("clients"),
    )


def slow_digest_top(digest: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent shapes per instance (then total time, then shape)."""
    w = Window.partitionBy("instance_id").orderBy(
        F.col("executions").desc(), F.col("total_seconds").desc(), F.col("shape").asc()
    )
    return (
        digest.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("instance_id", "rank", "shape", "executions", "mean_seconds", "total_seconds",
                "mean_lock_seconds", "total_lock_seconds", "mean_rows", "total_rows", "clients")
    )


def slow_log_user_breakdown(window_rows: DataFrame) -> DataFrame:
    """Statements per instance, day and database user, with distinct addresses."""
    return (
        window_rows.select(
            "instance_id", utc_day(F.col("start_time")).alias("day"),
            user_of(F.col("user_host")).alias("user"),
            address_of(F.col("user_host")).alias("address"),
            "query_time_us", "lock_time_us", "rows_examined",
        )
        .groupBy("instance_id", "day", "user")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            (F.sum("query_time_us") / F.lit(1e6)).alias("total_seconds"),
            (F.sum("lock_time_us") / F.lit(1e6)).alias("total_lock_seconds"),
            F.sum("rows_examined").alias("rows_examined"),
            F.count_distinct("address").alias("addresses"),
        )
    )


def client_daily_summary(window_rows: DataFrame, instances: DataFrame) -> DataFrame:
    """Daily totals per client across its instances.

    The client key is the trimmed label ignoring case, shown as the trimmed form
    of its alphabetically first spelling.  Instances are a small dimension; the
    statement rows are first reduced to one row per instance and day, so the
    join only ever sees (instances x days) rows whatever the log volume.
    """
    labelled = instances.select(
        "instance_id",
        F.trim(F.col("client")).alias("label"),
        F.lower(F.trim(F.col("client"))).alias("client_key"),
    )
    names = labelled.where(F.col("client_key").isNotNull()).groupBy("client_key").agg(
        F.min("label").alias("client")
    )
    per_instance = (
        window_rows.select("instance_id", utc_day(F.col("start_time")).alias("day"), "query_time_us")
        .groupBy("instance_id", "day")
        .agg(F.count(F.lit(1)).alias("executions"), F.sum("query_time_us").alias("total_us"))
    )
    keyed = per_instance.join(labelled.select("instance_id", "client_key"), "instance_id", "left").join(
        names, "client_key", "left"
    )
    return keyed.groupBy("client", "day").agg(
        F.count_distinct("instance_id").alias("instances"),
        F.sum("executions").alias("executions"),
        (F.sum("total_us") / F.lit(1e6)).alias("total_seconds"),
    )


def slow_query_regressions(window_rows: DataFrame, split, end, factor: float = 1.5,
                           min_rows: int = 5) -> DataFrame:
    """Shapes whose mean time grew by ``factor`` from the first to the second period.

    ``window_rows`` covers both periods; ``split`` starts the second one.
    """
    shaped = window_rows.select(
        "instance_id",
        statement_shape(F.col("sql_text")).alias("shape"),
        F.when(F.col("start_time") < utc_instant(split), 1).otherwise(2).alias("period"),
        "query_time_us",
    )
    agg = shaped.groupBy("instance_id", "shape").agg(
        F.sum(F.when(F.col("period") == 1, 1).otherwise(0)).alias("executions1"),
        F.sum(F.when(F.col("period") == 2, 1).otherwise(0)).alias("executions2"),
        F.sum(F.when(F.col("period") == 1, F.col("query_time_us"))).alias("q1"),
        F.sum(F.when(F.col("period") == 2, F.col("query_time_us"))).alias("q2"),
    )
    # mean2 >= factor * mean1, compared exactly on whole numbers.
    num, den = _fraction(factor)
    exact = (F.col("q2").cast("decimal(38,0)") * F.col("executions1") * F.lit(den)
             >= F.col("q1").cast("decimal(38,0)") * F.col("executions2") * F.lit(num))
    return (
        agg.where((F.col("executions1") >= min_rows) & (F.col("executions2") >= min_rows) & exact)
        .select(
            "instance_id", "shape",
            F.col("executions1").cast("bigint").alias("executions1"),
            F.col("executions2").cast("bigint").alias("executions2"),
            (F.col("q1") / F.col("executions1") / F.lit(1e6)).alias("mean1"),
            (F.col("q2") / F.col("executions2") / F.lit(1e6)).alias("mean2"),
        )
        .withColumn("ratio", F.try_divide("mean2", "mean1"))
    )


def _fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(x))
    return f.numerator, f.denominator


def fleet_heavy_shapes(distinct_log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent shapes over the whole fleet and span.

    Counts are exact: a partial aggregation per task, one shuffle of (shape,
    instance) partial counts, then a bounded top-k (TakeOrderedAndProject).
    """
    per_instance = distinct_log.select(
        statement_shape(F.col("sql_text")).alias("shape"), "instance_id"
    ).groupBy("shape", "instance_id").agg(F.count(F.lit(1)).alias("n"))
    per_shape = per_instance.groupBy("shape").agg(
        F.sum("n").alias("executions"), F.count(F.lit(1)).alias("instances")
    )
    top = per_shape.orderBy(F.col("executions").desc(), F.col("shape").asc()).limit(k)
    w = Window.orderBy(F.col("executions").desc(), F.col("shape").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "shape", "executions", "instances"
    )


# Reference SQL (DuckDB, tables registered as views under their names) that
# states the same answers as the Spark plans above; tests compare the two.
_WINDOW_SQL = """
    SELECT DISTINCT * FROM slow_queries
    WHERE start_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
      AND start_time < TIMESTAMPTZ '2024-03-29 00:00:00+00'
      AND strpos(lower(sql_text), 'analysis_') = 0
"""

SLOW_QUERY_STATS_SQL = f"""
WITH w AS ({_WINDOW_SQL})
SELECT instance_id, CAST(timezone('UTC', start_time) AS DATE) AS day, sql_text,
       count(*) AS executions,
       sum(query_time_us) / count(*) / 1e6 AS mean_seconds,
       sum(query_time_us) / 1e6 AS total_seconds
FROM w GROUP BY ALL
"""

SLOW_QUERY_TOP_SQL = f"""
WITH w AS ({_WINDOW_SQL}),
s AS (
    SELECT instance_id, CAST(timezone('UTC', start_time) AS DATE) AS day, sql_text,
           count(*) AS executions, CAST(sum(query_time_us) AS HUGEINT) AS total_us
    FROM w GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id, day
        ORDER BY executions DESC, total_us / executions DESC, sql_text) AS rank
    FROM s
)
SELECT instance_id, day, CAST(rank AS INTEGER) AS rank, sql_text, executions,
       CAST((2 * total_us * 1000 + executions * 1000000) // (2 * executions * 1000000) AS DOUBLE)
           / 1000 AS mean_seconds
FROM r WHERE rank <= 3
"""

SLOW_LOG_WINDOW_SQL = _WINDOW_SQL

_DAY = "CAST(timezone('UTC', start_time) AS DATE)"
_USER = "split_part(user_host, '[', 1)"
_ADDRESS = r"regexp_extract(user_host, '\[([^\[\]]*)\][^\[\]]*$', 1)"
# Statement shape: quoted literals, whole numbers, runs of N and white space.
_SHAPE = r"""trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(sql_text,
    '('')[^''\\]*(?:(?:\\.|'''')[^''\\]*)*''|(")[^"\\]*(?:(?:\\.|"")[^"\\]*)*"', '\1\2S\1\2', 'g'),
    '\b\d+\b', 'N', 'g'),
    '\bN(?:\s*,\s*N\b)+', 'N', 'g'),
    '\s+', ' ', 'g'))"""

SLOW_QUERY_TREND_SQL = f"""
WITH w AS ({_WINDOW_SQL}),
d AS (
    SELECT instance_id, {_DAY} AS day, count(*) AS executions,
           sum(query_time_us) / 1e6 AS total_seconds, sum(query_time_us) / count(*) / 1e6 AS mean_seconds,
           max(query_time_us) / 1e6 AS max_seconds
    FROM w GROUP BY ALL
)
SELECT a.instance_id, a.day, a.executions, a.total_seconds, a.mean_seconds, a.max_seconds,
       b.executions AS prev_executions,
       (a.executions - b.executions) / b.executions * 100.0 AS change_pct
FROM d a LEFT JOIN d b ON a.instance_id = b.instance_id AND b.day = a.day - INTERVAL 1 DAY
"""

SLOW_LOG_USER_BREAKDOWN_SQL = f"""
WITH w AS ({_WINDOW_SQL})
SELECT instance_id, {_DAY} AS day, {_USER} AS "user", count(*) AS executions,
       sum(query_time_us) / 1e6 AS total_seconds, sum(lock_time_us) / 1e6 AS total_lock_seconds,
       sum(rows_examined) AS rows_examined, count(DISTINCT {_ADDRESS}) AS addresses
FROM w GROUP BY ALL
"""

CLIENT_DAILY_SUMMARY_SQL = f"""
WITH w AS ({_WINDOW_SQL}),
inst AS (SELECT instance_id, lower(trim(client)) AS client_key, trim(client) AS label FROM db_instances),
names AS (SELECT client_key, min(label) AS client FROM inst WHERE client_key IS NOT NULL GROUP BY ALL)
SELECT n.client, {_DAY} AS day, count(DISTINCT w.instance_id) AS instances, count(*) AS executions,
       sum(query_time_us) / 1e6 AS total_seconds
FROM w LEFT JOIN inst i USING (instance_id) LEFT JOIN names n ON n.client_key = i.client_key
GROUP BY ALL
"""

DISTINCT_STATEMENTS_SQL = f"""
WITH w AS ({_WINDOW_SQL})
SELECT instance_id, {_DAY} AS day, count(*) AS executions, count(DISTINCT sql_text) AS distinct_texts,
       count(DISTINCT {_SHAPE}) AS distinct_shapes
FROM w GROUP BY ALL
"""

_DIGEST_SQL = f"""
    SELECT instance_id, {_SHAPE} AS shape, count(*) AS executions,
           sum(query_time_us) / count(*) / 1e6 AS mean_seconds, sum(query_time_us) / 1e6 AS total_seconds,
           sum(lock_time_us) / count(*) / 1e6 AS mean_lock_seconds, sum(lock_time_us) / 1e6 AS total_lock_seconds,
           sum(rows_sent) / count(*) AS mean_rows, sum(rows_sent) AS total_rows,
           CASE WHEN count(DISTINCT {_USER}) = 1 THEN min({_USER})
                ELSE count(DISTINCT {_USER}) || 'users' END || '@' ||
           CASE WHEN count(DISTINCT {_ADDRESS}) = 1 THEN min({_ADDRESS})
                ELSE count(DISTINCT {_ADDRESS}) || 'hosts' END AS clients
    FROM (SELECT DISTINCT * FROM slow_queries) GROUP BY ALL
"""

SLOW_DIGEST_SQL = _DIGEST_SQL

SLOW_DIGEST_TOP_SQL = f"""
SELECT instance_id, CAST(rank AS INTEGER) AS rank, shape, executions, mean_seconds, total_seconds,
       mean_lock_seconds, total_lock_seconds, mean_rows, total_rows, clients
FROM (SELECT *, row_number() OVER (PARTITION BY instance_id
        ORDER BY executions DESC, total_seconds DESC, shape) AS rank FROM ({_DIGEST_SQL}))
WHERE rank <= 10
"""

SLOW_QUERY_REGRESSIONS_SQL = f"""
WITH w AS ({_WINDOW_SQL}),
s AS (
    SELECT instance_id, {_SHAPE} AS shape,
           count(*) FILTER (WHERE start_time < TIMESTAMPTZ '2024-03-15 00:00:00+00') AS executions1,
           count(*) FILTER (WHERE start_time >= TIMESTAMPTZ '2024-03-15 00:00:00+00') AS executions2,
           sum(query_time_us) FILTER (WHERE start_time < TIMESTAMPTZ '2024-03-15 00:00:00+00') AS q1,
           sum(query_time_us) FILTER (WHERE start_time >= TIMESTAMPTZ '2024-03-15 00:00:00+00') AS q2
    FROM w GROUP BY ALL
)
SELECT instance_id, shape, executions1, executions2, q1 / executions1 / 1e6 AS mean1,
       q2 / executions2 / 1e6 AS mean2, (q2 / executions2 / 1e6) / (q1 / executions1 / 1e6) AS ratio
FROM s
WHERE executions1 >= 5 AND executions2 >= 5
  AND CAST(q2 AS HUGEINT) * executions1 * 2 >= CAST(q1 AS HUGEINT) * executions2 * 3
"""

FLEET_HEAVY_SHAPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY executions DESC, shape) AS INTEGER) AS rank, shape, executions, instances
FROM (SELECT {_SHAPE} AS shape, count(*) AS executions, count(DISTINCT instance_id) AS instances
      FROM (SELECT DISTINCT * FROM slow_queries) GROUP BY ALL)
ORDER BY executions DESC, shape LIMIT 20
"""


def slow_shape_first_seen(window_rows: DataFrame, settle_days: int = 7) -> DataFrame:
    """When each statement shape first appeared on each instance.

    One row per instance and shape: the first and last UTC day it ran, the days
    it ran on, its executions and total seconds, and ``new`` when it first ran
    more than ``settle_days`` after the instance's first slow statement (a shape
    that appeared after the log had settled, such as one from a deployment).
    Both aggregations are partial before their shuffle, and each instance's first
    day is one row joined back.
    """
    shaped = window_rows.select(
        "instance_id", statement_shape(F.col("sql_text")).alias("shape"),
        utc_day(F.col("start_time")).alias("day"), "query_time_us",
    )
    per_shape = shaped.groupBy("instance_id", "shape").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"), F.count(F.lit(1)).alias("executions"),
        (F.sum("query_time_us") / F.lit(1e6)).alias("total_seconds"),
    )
    started = window_rows.groupBy("instance_id").agg(utc_day(F.min("start_time")).alias("instance_start"))
    return per_shape.join(started, "instance_id").withColumn(
        "new", F.datediff("first_day", "instance_start") > F.lit(settle_days)).drop("instance_start")


SLOW_SHAPE_FIRST_SEEN_SQL = f"""
WITH w AS ({_WINDOW_SQL}),
s AS (
    SELECT instance_id, {_SHAPE} AS shape, min({_DAY}) AS first_day, max({_DAY}) AS last_day,
           count(DISTINCT {_DAY}) AS active_days, count(*) AS executions, sum(query_time_us) / 1e6 AS total_seconds
    FROM w GROUP BY ALL
)
SELECT *, first_day - min(first_day) OVER (PARTITION BY instance_id) > 7 AS new FROM s
"""


def slow_query_plan_changes(window_rows: DataFrame, factor: float = 10.0, min_executions: int = 3) -> DataFrame:
    """Statement shapes whose rows examined per execution jumped from one active
    day to the next, a sign that the server chose a different execution plan.

    Per instance, shape and UTC day: executions and mean rows examined.  A day
    is flagged when both it and the shape's previous active day have at least
    ``min_executions`` runs and the mean grew by ``factor`` or more (compared
    exactly on whole numbers).  The window sorts one shape's days, a bounded
    history per key.
    """
    daily = window_rows.select(
        "instance_id", statement_shape(F.col("sql_text")).alias("shape"),
        utc_day(F.col("start_time")).alias("day"), "rows_examined",
    ).groupBy("instance_id", "shape", "day").agg(
        F.count(F.lit(1)).alias("executions"), F.sum("rows_examined").alias("examined")
    )
    w = Window.partitionBy("instance_id", "shape").orderBy("day")
    paired = daily.select(
        "*", F.lag("day").over(w).alias("previous_day"), F.lag("executions").over(w).alias("previous_executions"),
        F.lag("examined").over(w).alias("previous_examined"),
    )
    num, den = _fraction(factor)
    grew = (F.col("examined").cast("decimal(38,0)") * F.col("previous_executions") * F.lit(den)
            >= F.col("previous_examined").cast("decimal(38,0)") * F.col("executions") * F.lit(num))
    return paired.where(
        (F.col("executions") >= min_executions) & (F.col("previous_executions") >= min_executions)
        & (F.col("previous_examined") > 0) & grew
    ).select(
        "instance_id", "shape", "day", "previous_day", "executions",
        (F.col("previous_examined") / F.col("previous_executions")).alias("previous_mean_rows_examined"),
        (F.col("examined") / F.col("executions")).alias("mean_rows_examined"),
    )


SLOW_QUERY_PLAN_CHANGES_SQL = f"""
WITH w AS ({_WINDOW_SQL}),
d AS (
    SELECT instance_id, {_SHAPE} AS shape, {_DAY} AS day, count(*) AS executions,
           CAST(sum(rows_examined) AS HUGEINT) AS examined
    FROM w GROUP BY ALL
),
p AS (
    SELECT *, lag(day) OVER s AS previous_day, lag(executions) OVER s AS previous_executions,
           lag(examined) OVER s AS previous_examined
    FROM d WINDOW s AS (PARTITION BY instance_id, shape ORDER BY day)
)
SELECT instance_id, shape, day, previous_day, executions,
       previous_examined / previous_executions AS previous_mean_rows_examined,
       examined / executions AS mean_rows_examined
FROM p
WHERE executions >= 3 AND previous_executions >= 3 AND previous_examined > 0
  AND examined * previous_executions >= 10 * previous_examined * executions
"""
