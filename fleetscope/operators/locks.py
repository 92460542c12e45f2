"""Lock analyses of capture runs: metadata-lock waiters, their blockers, row-lock
waits and the advised kill plan.

Session ids are unique only within one capture, so every join here includes
``capture_id``.  A capture's session list, transactions and lock edges are
bounded by one server's state at one moment, so per-capture grouping (and the
one per-capture graph walk) never gathers more than one server's rows.
The plan is advice only: nothing here contacts or changes a server.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from fleetscope.functions.text import utc_day, utc_timestamp

MDL_STATE = "waiting for table metadata lock"
# First five characters (lower case) of statements that take an exclusive
# metadata lock: ALTER, OPTIMIZE, REPAIR, CREATE, LOCK, DROP.
DDL_PREFIXES = ["alter", "optim", "repai", "creat", "lock ", "drop "]
KEY = ["capture_id", "instance_id", "captured_at"]


def mdl_waiters(sessions: DataFrame) -> DataFrame:
    """Sessions waiting for a table metadata lock."""
    return sessions.where(F.lower(F.col("state")) == F.lit(MDL_STATE)).select(
        "capture_id", "id", "state", "command", "info", "time"
    )


# The last FROM / TABLE / INTO / UPDATE followed by blanks, then a plain,
# back-quoted or schema-qualified name; group 2 is the table part.
_PART = r"(`[^`]+`|[^\s.`(),;]+)"
BLOCKED_TABLE_PATTERN = r"(?is).*\b(?:from|table|into|update)\s+(?:" + _PART + r"\.)?" + _PART


def mdl_blocked_tables(waiters: DataFrame) -> DataFrame:
    """Distinct (capture, table) pairs that metadata-lock waiters wait on."""
    raw = F.regexp_extract(F.col("info"), BLOCKED_TABLE_PATTERN, 2)
    name = F.nullif(F.regexp_replace(raw, "`", ""), F.lit(""))
    return (
        waiters.where(F.col("info").isNotNull())
        .select("capture_id", name.alias("table_name"))
        .where(F.col("table_name").isNotNull())
        .distinct()
    )


def open_transaction_ages(transactions: DataFrame, sessions: DataFrame, captures: DataFrame) -> DataFrame:
    """Open transactions with their session and whole-second age at capture time."""
    sess = sessions.select("capture_id", "id", "user", "db", "command", "state")
    trx = transactions.withColumn("id", F.col("trx_mysql_thread_id")).join(sess, ["capture_id", "id"])
    with_time = trx.join(captures.select("capture_id", "captured_at"), "capture_id")
    age = ((F.unix_micros("captured_at") - F.unix_micros("trx_started")) / F.lit(1_000_000.0)).cast("bigint")
    return with_time.select(
        "capture_id", "trx_id", age.alias("age_seconds"), "captured_at", "trx_started",
        "id", "user", "db", "command", "state", "trx_state", "trx_query",
    )


def _numeric_id(col: str) -> Column:
    return F.col(col).try_cast("decimal(38,0)")


def check_row_locks(captures: DataFrame, edges: DataFrame, transactions: DataFrame,
                    sessions: DataFrame) -> DataFrame:
    """The transaction blocking the most direct row-lock waiters per capture.

    Ties go to the numerically lowest trx id.  Chains are not followed here
    (see ``lock_chain_roots``).
    """
    waits = edges.groupBy("capture_id", "blocking_trx_id").agg(F.count(F.lit(1)).alias("waits"))
    top = waits.groupBy("capture_id").agg(
        F.min_by(
            F.struct("blocking_trx_id", "waits"),
            F.struct((-F.col("waits")).alias("w"), _numeric_id("blocking_trx_id").alias("n"),
                     F.col("blocking_trx_id").alias("s")),
        ).alias("top")
    ).select("capture_id", F.col("top.blocking_trx_id").alias("blocking_trx_id"), F.col("top.waits").alias("waits"))
    trx = transactions.select("capture_id", F.col("trx_id").alias("blocking_trx_id"),
                              F.col("trx_mysql_thread_id").alias("blocking_session_id"))
    sess = sessions.select("capture_id", F.col("id").alias("blocking_session_id"), "user", "host")
    named = top.join(trx, ["capture_id", "blocking_trx_id"], "left").join(
        sess, ["capture_id", "blocking_session_id"], "left"
    )
    out = captures.select(*KEY, "error").join(named, "capture_id", "left")
    ok = F.col("error").isNull()
    return out.select(
        *KEY,
        F.when(ok, F.col("blocking_trx_id")).alias("blocking_trx_id"),
        F.when(ok, F.col("waits")).alias("waits"),
        F.when(ok, F.col("blocking_session_id")).alias("blocking_session_id"),
        F.when(ok, F.col("user")).alias("user"),
        F.when(ok, F.col("host")).alias("host"),
        F.when(ok, F.when(F.col("waits").isNotNull(), 3).otherwise(0)).cast("int").alias("severity"),
        "error",
    )


def check_metadata_locks(captures: DataFrame, waiters: DataFrame) -> DataFrame:
    """Severity 3 when any session of the capture waits for a metadata lock."""
    counts = waiters.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n"))
    out = captures.select(*KEY, "error").join(counts, "capture_id", "left")
    ok = F.col("error").isNull()
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    return out.select(
        *KEY,
        F.when(ok, n).alias("waiters"),
        F.when(ok, F.when(n > 0, 3).otherwise(0)).cast("int").alias("severity"),
        "error",
    )


def mdl_failed_statements(threads: DataFrame, statements: DataFrame, blocked: DataFrame) -> DataFrame:
    """Failed current statements mentioning (ignoring case) a blocked table.

    A semi join on capture_id with the text condition keeps each statement
    once however many names it mentions.
    """
    stmts = threads.join(statements, ["capture_id", "thread_id"]).where(F.col("message_text").isNotNull())
    names = blocked.select(F.col("capture_id").alias("b_capture"), F.lower("table_name").alias("b_name"))
    hit = stmts.join(
        names,
        (stmts["capture_id"] == names["b_capture"]) & F.contains(F.lower(stmts["sql_text"]), names["b_name"]),
        "left_semi",
    )
    return hit.select("capture_id", "thread_id", "processlist_id", "processlist_time", "sql_text", "message_text")


def mdl_long_transactions(waiters: DataFrame, ages: DataFrame, captures: DataFrame) -> DataFrame:
    """Case A: transactions older than the longest wait of a DDL statement."""
    ddl = waiters.where(F.lower(F.substring("info", 1, 5)).isin(DDL_PREFIXES))
    longest = ddl.groupBy("capture_id").agg(F.max("time").alias("wait_seconds"))
    waiting_ddl = ddl.join(longest, "capture_id").where(F.col("time") == F.col("wait_seconds")).select(
        "capture_id", F.col("id").alias("session_id")
    )
    collector = captures.select("capture_id", "collector_session_id")
    cands = (
        ages.select("capture_id", F.col("id").alias("session_id"), "trx_id", "age_seconds")
        .join(longest, "capture_id")
        .where(F.col("age_seconds") > F.col("wait_seconds"))
        .join(collector, "capture_id", "left")
        .where(~F.col("session_id").eqNullSafe(F.col("collector_session_id")))
        .join(waiting_ddl, ["capture_id", "session_id"], "left_anti")
    )
    return cands.groupBy("capture_id", "session_id").agg(
        F.max_by("trx_id", "age_seconds").alias("trx_id"),
        F.max("age_seconds").alias("age_seconds"),
        F.first("wait_seconds").alias("wait_seconds"),
    )


def mdl_other_transactions(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Case B: sessions with an open transaction that are not MDL waiters."""
    sess = sessions.select("capture_id", F.col("id").alias("session_id"), "state")
    trx = transactions.select("capture_id", F.col("trx_mysql_thread_id").alias("session_id"), "trx_id")
    both = trx.join(sess, ["capture_id", "session_id"]).where(
        F.col("state").isNotNull() & (F.lower(F.col("state")) != F.lit(MDL_STATE))
    )
    return both.groupBy("capture_id", "session_id").agg(F.min("trx_id").alias("trx_id"))


CAUSES = {
    "case_a": "a transaction older than the longest-waiting DDL statement holds the metadata lock",
    "case_b": "an open transaction of a session that is not itself waiting is suspected to hold the lock",
    "case_c": "a failed statement on the blocked table left its session holding the lock",
    "unresolved": "sessions wait for a metadata lock but no holder could be identified",
    "clear": "no session waits for a metadata lock",
}


def mdl_plan(captures: DataFrame, waiters: DataFrame, case_a: DataFrame, case_b: DataFrame,
             failed: DataFrame) -> DataFrame:
    """Advised kill list per successful capture: the first non-empty of cases
    A, B and C; ``clear`` without waiters; ``unresolved`` when none applies."""
    cands = (
        case_a.select("capture_id", "session_id", F.lit(1).alias("priority"))
        .unionByName(case_b.select("capture_id", "session_id", F.lit(2).alias("priority")))
        .unionByName(failed.select("capture_id", F.col("processlist_id").alias("session_id"),
                                   F.lit(3).alias("priority")))
        .where(F.col("session_id").isNotNull())
        .distinct()
    )
    best = cands.groupBy("capture_id").agg(F.min("priority").alias("priority"))
    chosen = cands.join(best, ["capture_id", "priority"])
    counts = waiters.groupBy("capture_id").agg(F.count(F.lit(1)).alias("waiters"))
    good = captures.where(F.col("error").isNull()).select("capture_id")
    plan = good.join(counts, "capture_id", "left").join(chosen, "capture_id", "left")
    has_waiters = F.coalesce(F.col("waiters"), F.lit(0)) > 0
    outcome = (
        F.when(~has_waiters, "clear")
        .when(F.col("priority") == 1, "case_a")
        .when(F.col("priority") == 2, "case_b")
        .when(F.col("priority") == 3, "case_c")
        .otherwise("unresolved")
    )
    session = F.when(has_waiters, F.col("session_id"))
    cause = F.create_map(*[x for k, v in CAUSES.items() for x in (F.lit(k), F.lit(v))])
    planned = plan.select("capture_id", outcome.alias("outcome"), session.alias("session_id")).distinct()
    return planned.select(
        "capture_id", "outcome", "session_id",
        F.when(F.col("session_id").isNotNull(),
               F.concat(F.lit("kill "), F.col("session_id").cast("string"), F.lit(";"))).alias("action"),
        cause[F.col("outcome")].alias("cause"),
    )


def capture_plans(captures: DataFrame, sessions: DataFrame, transactions: DataFrame, threads: DataFrame,
                  statements: DataFrame) -> DataFrame:
    """``mdl_plan`` from the captured tables.

    Only captures with a waiter need a holder found, and they are few, so all
    other rows are dropped right where they are read.
    """
    waiters = mdl_waiters(sessions)
    blocked = waiters.select("capture_id").distinct()
    runs, sessions, transactions, threads, statements = [
        table.join(blocked, "capture_id", "left_semi") for table in (captures, sessions, transactions, threads, statements)]
    ages = open_transaction_ages(transactions, sessions, runs)
    return mdl_plan(captures, waiters, mdl_long_transactions(waiters, ages, runs),
                    mdl_other_transactions(transactions, sessions),
                    mdl_failed_statements(threads, statements, mdl_blocked_tables(waiters)))


def mdl_report(captures: DataFrame, plan: DataFrame, waiters: DataFrame, ages: DataFrame,
               failed: DataFrame) -> DataFrame:
    """One incident record per successful capture with evidence and actions."""
    w = waiters.groupBy("capture_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "state", "command", "info", "time"))).alias("waiters")
    )
    t = ages.groupBy("capture_id").agg(
        F.array_sort(F.collect_list(F.struct("trx_id", "age_seconds", "id", "user", "db", "command", "state",
                                             "trx_state", "trx_query"))).alias("transactions")
    )
    f = failed.groupBy("capture_id").agg(
        F.array_sort(F.collect_list(F.struct("processlist_id", "processlist_time", "sql_text",
                                             "message_text"))).alias("failed")
    )
    p = plan.groupBy("capture_id").agg(
        F.first("outcome").alias("outcome"),
        F.first("cause").alias("cause"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("action").isNotNull(), F.struct("session_id", "action")))),
            lambda x: x["action"],
        ).alias("actions"),
    )
    good = captures.where(F.col("error").isNull()).select("capture_id", "instance_id", "captured_at")
    out = good.join(p, "capture_id", "left").join(w, "capture_id", "left").join(t, "capture_id", "left").join(
        f, "capture_id", "left"
    )

    def empty(name: str, like: DataFrame) -> Column:
        return F.coalesce(F.col(name), F.array().cast(like.schema[name].dataType)).alias(name)

    return out.select(
        "capture_id", "instance_id", F.unix_seconds("captured_at").alias("epoch_seconds"), "outcome",
        empty("waiters", w), empty("transactions", t), empty("failed", f),
        F.coalesce(F.col("actions"), F.array().cast("array<string>")).alias("actions"), "cause",
    )


CHAIN_SCHEMA = StructType([
    StructField("capture_id", LongType()), StructField("trx_id", StringType()),
    StructField("root_trx_id", StringType()), StructField("hops", IntegerType()),
    StructField("in_cycle", BooleanType()),
])


def lock_chain_roots(edges: DataFrame) -> DataFrame:
    """Root blockers reachable from each waiting transaction, with hop counts.

    The walk runs per capture with ``applyInPandas``: one capture's lock graph
    is one server's waits at one moment, so each group stays small.  The walk
    is defined inside so it ships to the executors with the plan.
    """

    def _walk_chains(edges: pd.DataFrame) -> pd.DataFrame:
        """Shortest hops from every requester to every root of one capture's graph."""
        capture = int(edges["capture_id"].iloc[0])
        out_edges: dict[str, list[str]] = {}
        for req, blk in zip(edges["requesting_trx_id"], edges["blocking_trx_id"]):
            out_edges.setdefault(req, []).append(blk)
        blockers = set(edges["blocking_trx_id"])
        roots = {b for b in blockers if b not in out_edges}
        rows = []
        for start in out_edges:
            dist = {}
            queue = deque((nxt, 1) for nxt in out_edges[start])
            on_cycle = False
            while queue:
                node, d = queue.popleft()
                if node == start:
                    on_cycle = True
                if node in dist:
                    continue
                dist[node] = d
                for nxt in out_edges.get(node, ()):
                    if nxt not in dist:
                        queue.append((nxt, d + 1))
            reached = sorted((r, dist[r]) for r in roots if r in dist)
            if not reached:
                rows.append((capture, start, None, None, True))
            for root, hops in reached:
                rows.append((capture, start, root, hops, on_cycle))
        return pd.DataFrame(rows, columns=["capture_id", "trx_id", "root_trx_id", "hops", "in_cycle"]).astype(
            {"hops": "Int32"}
        )

    return (
        edges.select("capture_id", "requesting_trx_id", "blocking_trx_id")
        .groupBy("capture_id")
        .applyInPandas(_walk_chains, CHAIN_SCHEMA)
    )


def long_transaction_history(ages: DataFrame, captures: DataFrame, threshold: int = 600) -> DataFrame:
    """Per instance and UTC day: the oldest open transaction and how many
    captures had one running longer than ``threshold`` seconds."""
    rows = ages.join(captures.select("capture_id", "instance_id"), "capture_id").withColumn(
        "day", utc_day(F.col("captured_at"))
    )
    return rows.groupBy("instance_id", "day").agg(
        F.max("age_seconds").alias("max_age_seconds"),
        F.count_distinct(F.when(F.col("age_seconds") > threshold, F.col("capture_id"))).alias("captures_over"),
        F.max_by("user", F.struct(F.col("age_seconds"), (-F.col("id")).alias("i"))).alias("longest_user"),
    )


def mdl_hotspot_tables(blocked: DataFrame, captures: DataFrame) -> DataFrame:
    """Tables most often blocked by metadata locks across the fleet, ranked.

    The rank (captures descending, then name) is built without a global window:
    names are numbered within each ``captures`` value by a partitioned window,
    and each group is offset by the number of names in groups with more
    captures, taken from a histogram with one row per distinct count.
    """
    agg = blocked.join(captures.select("capture_id", "instance_id"), "capture_id").groupBy("table_name").agg(
        F.count_distinct("capture_id").alias("captures"), F.count_distinct("instance_id").alias("instances")
    )
    within = agg.withColumn("pos", F.row_number().over(Window.partitionBy("captures").orderBy("table_name")))
    hist = agg.groupBy("captures").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.col("captures").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select("captures", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    return within.join(offsets, "captures").select(
        "table_name", "captures", "instances", (F.col("before") + F.col("pos")).cast("int").alias("rank")
    )


DEADLOCK_TIME_PATTERN = r"^LATEST DETECTED DEADLOCK\s*\n-+\s*\n(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"


def deadlock_history(deadlocks: DataFrame) -> DataFrame:
    """Distinct deadlocks per instance, however many captures repeat them."""
    stamp = F.regexp_extract(F.col("section"), DEADLOCK_TIME_PATTERN, 1)
    rows = deadlocks.where(F.col("section").isNotNull()).select(
        "instance_id", "captured_at",
        utc_timestamp(F.nullif(stamp, F.lit("")), "yyyy-MM-dd HH:mm:ss").alias("deadlock_at"),
    ).where(F.col("deadlock_at").isNotNull())
    return rows.groupBy("instance_id", "deadlock_at").agg(
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
        F.count(F.lit(1)).alias("captures"),
    )


# A deadlock section has one part per transaction, with the lock that it waited for.
_PART = r"^\*\*\* \((\d+)\) TRANSACTION:"
_SESSION = r"MySQL thread id (\d+)[^\n]*+((?:\n(?!\*\*\*)[^\n]*+)*+)"
_WAITED = rf"(?s){_PART}.*?\n\*\*\* \(\1\) WAITING FOR THIS LOCK TO BE GRANTED:[^\n]*\n([^\n]*)"
_NAME = r"(?:`[^`]+`|[^\s`.]+)"


def deadlock_participants(deadlocks: DataFrame) -> DataFrame:
    """The transactions of each distinct deadlock, as the first capture that shows it has them.

    A section without a readable time gives no rows; what a transaction's part doesn't say is null.
    """
    def found(text: str | Column, pattern: str, group: int = 1) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))

    stamp = utc_timestamp(found("section", DEADLOCK_TIME_PATTERN), "yyyy-MM-dd HH:mm:ss")
    sections = deadlocks.select("instance_id", stamp.alias("deadlock_at"), "captured_at", "capture_id", "section").where(
        "deadlock_at is not null").groupBy("instance_id", "deadlock_at").agg(
        F.min_by("section", F.struct("captured_at", "capture_id")).alias("section"))
    parts = sections.select("*", F.explode(F.split("section", f"(?m)(?={_PART})")).alias("part")).where(
        F.col("part").rlike(_PART)).withColumns({"n": found("part", _PART), "lock": found("part", _WAITED, 2)})
    return parts.select(
        "instance_id", "deadlock_at", F.col("n").cast("int").alias("n"),
        found("part", r"^[^\n]*\n[^\n]*?TRANSACTION (\d+)").alias("trx_id"),
        found("part", _SESSION).cast("bigint").alias("session_id"),
        F.nullif(F.regexp_replace(F.regexp_extract("part", _SESSION, 2), r"^\s++|\s++$", ""), F.lit("")).alias("statement"),
        F.replace(found("lock", rf"of table ({_NAME}(?:\.{_NAME})?)"), F.lit("`"), F.lit("")).alias("waits_for"),
        found("lock", r"\bindex (\S+)").alias("index_name"),
        F.contains("section", F.concat(F.lit("WE ROLL BACK TRANSACTION ("), "n", F.lit(")"))).alias("rolled_back"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# the same answers as the plans above; tests compare the two.
_SESSIONS = "(SELECT DISTINCT * FROM session_snapshots)"
_TRX = "(SELECT DISTINCT * FROM open_transactions)"
_AGES = f"""
    SELECT t.capture_id, t.trx_id,
           CAST(trunc((epoch_us(r.captured_at) - epoch_us(t.trx_started)) / 1e6) AS BIGINT) AS age_seconds,
           r.captured_at, t.trx_started, s.id, s."user", s.db, s.command, s.state, t.trx_state, t.trx_query
    FROM {_TRX} t
    JOIN {_SESSIONS} s ON s.capture_id = t.capture_id AND s.id = t.trx_mysql_thread_id
    JOIN capture_runs r ON r.capture_id = t.capture_id
"""

MDL_WAITERS_SQL = f"""
SELECT capture_id, id, state, command, info, time FROM {_SESSIONS}
WHERE lower(state) = 'waiting for table metadata lock'
"""

OPEN_TRANSACTION_AGES_SQL = _AGES

CHECK_METADATA_LOCKS_SQL = f"""
WITH w AS (SELECT capture_id, count(*) AS n FROM ({MDL_WAITERS_SQL}) GROUP BY ALL)
SELECT r.capture_id, r.instance_id, r.captured_at,
       CASE WHEN r.error IS NULL THEN coalesce(w.n, 0) END AS waiters,
       CAST(CASE WHEN r.error IS NULL THEN CASE WHEN coalesce(w.n, 0) > 0 THEN 3 ELSE 0 END END AS INTEGER)
           AS severity,
       r.error
FROM capture_runs r LEFT JOIN w USING (capture_id)
"""

MDL_OTHER_TRANSACTIONS_SQL = f"""
SELECT t.capture_id, t.trx_mysql_thread_id AS session_id, min(t.trx_id) AS trx_id
FROM {_TRX} t JOIN {_SESSIONS} s ON s.capture_id = t.capture_id AND s.id = t.trx_mysql_thread_id
WHERE s.state IS NOT NULL AND lower(s.state) <> 'waiting for table metadata lock'
GROUP BY ALL
"""

LONG_TRANSACTION_HISTORY_SQL = f"""
WITH a AS ({_AGES})
SELECT r.instance_id, CAST(timezone('UTC', a.captured_at) AS DATE) AS day, max(age_seconds) AS max_age_seconds,
       count(DISTINCT a.capture_id) FILTER (WHERE age_seconds > 600) AS captures_over,
       arg_max_null("user", (age_seconds IS NOT NULL, coalesce(age_seconds, 0), -id)) AS longest_user
FROM a JOIN capture_runs r USING (capture_id)
GROUP BY ALL
"""

CHECK_ROW_LOCKS_SQL = f"""
WITH waits AS (
    SELECT capture_id, blocking_trx_id, count(*) AS waits FROM lock_wait_edges GROUP BY ALL
),
top AS (
    SELECT capture_id, arg_max(blocking_trx_id, (waits, -TRY_CAST(blocking_trx_id AS HUGEINT))) AS blocking_trx_id,
           max(waits) AS waits
    FROM waits GROUP BY ALL
)
SELECT r.capture_id, r.instance_id, r.captured_at,
       CASE WHEN r.error IS NULL THEN top.blocking_trx_id END AS blocking_trx_id,
       CASE WHEN r.error IS NULL THEN top.waits END AS waits,
       CASE WHEN r.error IS NULL THEN t.trx_mysql_thread_id END AS blocking_session_id,
       CASE WHEN r.error IS NULL THEN s."user" END AS "user",
       CASE WHEN r.error IS NULL THEN s.host END AS host,
       CAST(CASE WHEN r.error IS NULL THEN CASE WHEN top.waits IS NOT NULL THEN 3 ELSE 0 END END AS INTEGER)
           AS severity,
       r.error
FROM capture_runs r
LEFT JOIN top USING (capture_id)
LEFT JOIN {_TRX} t ON t.capture_id = r.capture_id AND t.trx_id = top.blocking_trx_id
LEFT JOIN {_SESSIONS} s ON s.capture_id = r.capture_id AND s.id = t.trx_mysql_thread_id
"""

_PART_SQL = r"(`[^`]+`|[^\s.`(),;]+)"
MDL_BLOCKED_TABLES_SQL = f"""
SELECT DISTINCT capture_id, table_name FROM (
    SELECT capture_id, nullif(replace(regexp_extract(info,
        '(?is).*\\b(?:from|table|into|update)\\s+(?:{_PART_SQL}\\.)?{_PART_SQL}', 2), '`', ''), '') AS table_name
    FROM ({MDL_WAITERS_SQL}) WHERE info IS NOT NULL
) WHERE table_name IS NOT NULL
"""

MDL_FAILED_STATEMENTS_SQL = f"""
WITH b AS ({MDL_BLOCKED_TABLES_SQL}),
s AS (
    SELECT t.capture_id, t.thread_id, t.processlist_id, t.processlist_time, s.sql_text, s.message_text
    FROM (SELECT DISTINCT * FROM perf_threads) t JOIN (SELECT DISTINCT * FROM perf_statements) s
      USING (capture_id, thread_id)
    WHERE s.message_text IS NOT NULL
)
SELECT * FROM s
WHERE EXISTS (SELECT 1 FROM b WHERE b.capture_id = s.capture_id AND strpos(lower(s.sql_text), lower(b.table_name)) > 0)
"""

MDL_LONG_TRANSACTIONS_SQL = f"""
WITH ddl AS (
    SELECT * FROM ({MDL_WAITERS_SQL})
    WHERE lower(substr(info, 1, 5)) IN ('alter', 'optim', 'repai', 'creat', 'lock ', 'drop ')
),
t AS (SELECT capture_id, max(time) AS wait_seconds FROM ddl GROUP BY ALL),
x AS (SELECT d.capture_id, d.id FROM ddl d JOIN t USING (capture_id) WHERE d.time = t.wait_seconds),
a AS ({_AGES})
SELECT a.capture_id, a.id AS session_id, arg_max(a.trx_id, a.age_seconds) AS trx_id,
       max(a.age_seconds) AS age_seconds, any_value(t.wait_seconds) AS wait_seconds
FROM a JOIN t USING (capture_id) JOIN capture_runs r ON r.capture_id = a.capture_id
WHERE a.age_seconds > t.wait_seconds AND a.id IS DISTINCT FROM r.collector_session_id
  AND NOT EXISTS (SELECT 1 FROM x WHERE x.capture_id = a.capture_id AND x.id = a.id)
GROUP BY ALL
"""

_CAUSE_SQL = "CASE outcome " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CAUSES.items()) + " END"
MDL_PLAN_SQL = f"""
WITH c AS (
    SELECT capture_id, session_id, 1 AS p FROM ({MDL_LONG_TRANSACTIONS_SQL})
    UNION SELECT capture_id, session_id, 2 FROM ({MDL_OTHER_TRANSACTIONS_SQL})
    UNION SELECT capture_id, processlist_id, 3 FROM ({MDL_FAILED_STATEMENTS_SQL})
),
chosen AS (
    SELECT * FROM c WHERE session_id IS NOT NULL
    QUALIFY p = min(p) OVER (PARTITION BY capture_id)
),
n AS (SELECT capture_id, count(*) AS waiters FROM ({MDL_WAITERS_SQL}) GROUP BY ALL),
plan AS (
    SELECT DISTINCT r.capture_id,
           CASE WHEN coalesce(n.waiters, 0) = 0 THEN 'clear' WHEN ch.p = 1 THEN 'case_a' WHEN ch.p = 2 THEN 'case_b'
                WHEN ch.p = 3 THEN 'case_c' ELSE 'unresolved' END AS outcome,
           CASE WHEN coalesce(n.waiters, 0) > 0 THEN ch.session_id END AS session_id
    FROM capture_runs r LEFT JOIN n USING (capture_id) LEFT JOIN chosen ch ON ch.capture_id = r.capture_id
    WHERE r.error IS NULL
)
SELECT capture_id, outcome, session_id, 'kill ' || session_id || ';' AS action, {_CAUSE_SQL} AS cause FROM plan
"""

MDL_HOTSPOT_TABLES_SQL = f"""
SELECT table_name, count(DISTINCT b.capture_id) AS captures, count(DISTINCT r.instance_id) AS instances,
       CAST(row_number() OVER (ORDER BY count(DISTINCT b.capture_id) DESC, table_name) AS INTEGER) AS rank
FROM ({MDL_BLOCKED_TABLES_SQL}) b JOIN capture_runs r ON r.capture_id = b.capture_id
GROUP BY table_name
"""

# Shortest wait paths by a bounded recursive walk (a shortest path never
# repeats a transaction, so it has at most as many hops as the capture has edges).
LOCK_CHAIN_ROOTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT capture_id, requesting_trx_id AS r, blocking_trx_id AS b FROM lock_wait_edges),
n AS (SELECT capture_id, count(*) AS edges FROM e GROUP BY ALL),
walk(capture_id, start, node, hops) AS (
    SELECT capture_id, r, b, 1 FROM e
    UNION
    SELECT w.capture_id, w.start, e.b, w.hops + 1
    FROM walk w JOIN e ON e.capture_id = w.capture_id AND e.r = w.node JOIN n ON n.capture_id = w.capture_id
    WHERE w.hops < n.edges
),
best AS (SELECT capture_id, start, node, min(hops) AS hops FROM walk GROUP BY ALL),
roots AS (SELECT DISTINCT capture_id, b AS node FROM e
          WHERE NOT EXISTS (SELECT 1 FROM e e2 WHERE e2.capture_id = e.capture_id AND e2.r = e.b)),
starts AS (SELECT DISTINCT capture_id, r AS start FROM e),
cyc AS (SELECT DISTINCT capture_id, start FROM best WHERE node = start),
reach AS (SELECT b.capture_id, b.start, b.node AS root, b.hops FROM best b JOIN roots r USING (capture_id, node))
SELECT s.capture_id, s.start AS trx_id, reach.root AS root_trx_id, CAST(reach.hops AS INTEGER) AS hops,
       CASE WHEN reach.root IS NULL THEN true ELSE cyc.start IS NOT NULL END AS in_cycle
FROM starts s LEFT JOIN reach ON reach.capture_id = s.capture_id AND reach.start = s.start
LEFT JOIN cyc ON cyc.capture_id = s.capture_id AND cyc.start = s.start
"""


def lock_wait_history(edges: DataFrame, chains: DataFrame, captures: DataFrame) -> DataFrame:
    """Per instance and UTC day: row-lock pressure seen in the captures.

    ``captures_with_waits`` counts captures with any wait edge, ``waits`` all
    edges, ``max_blocked_by_one`` the most direct waiters on one blocker in one
    capture, and ``max_chain_hops`` the longest shortest path from a waiter to
    its root blocker.  Edges and chains are reduced per capture first, so the
    daily aggregation sees one row per capture.
    """
    per_blocker = edges.groupBy("capture_id", "blocking_trx_id").agg(F.count(F.lit(1)).alias("n"))
    per_capture = per_blocker.groupBy("capture_id").agg(
        F.sum("n").alias("waits"), F.max("n").alias("max_blocked_by_one")
    )
    depth = chains.groupBy("capture_id").agg(F.max("hops").alias("max_chain_hops"))
    rows = per_capture.join(depth, "capture_id", "left").join(
        captures.select("capture_id", "instance_id", "captured_at"), "capture_id"
    )
    return rows.groupBy("instance_id", utc_day(F.col("captured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("captures_with_waits"),
        F.sum("waits").alias("waits"),
        F.max("max_blocked_by_one").alias("max_blocked_by_one"),
        F.max("max_chain_hops").cast("int").alias("max_chain_hops"),
    )


LOCK_WAIT_HISTORY_SQL = f"""
WITH pb AS (SELECT capture_id, blocking_trx_id, count(*) AS n FROM lock_wait_edges GROUP BY ALL),
pc AS (SELECT capture_id, sum(n) AS waits, max(n) AS max_blocked_by_one FROM pb GROUP BY ALL),
d AS (SELECT capture_id, max(hops) AS max_chain_hops FROM ({LOCK_CHAIN_ROOTS_SQL}) GROUP BY ALL)
SELECT r.instance_id, CAST(timezone('UTC', r.captured_at) AS DATE) AS day, count(*) AS captures_with_waits,
       CAST(sum(waits) AS BIGINT) AS waits, max(max_blocked_by_one) AS max_blocked_by_one,
       CAST(max(max_chain_hops) AS INTEGER) AS max_chain_hops
FROM pc LEFT JOIN d USING (capture_id) JOIN capture_runs r ON r.capture_id = pc.capture_id
GROUP BY ALL
"""
