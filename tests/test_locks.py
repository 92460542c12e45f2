"""Lock analyses on small hand-built captures."""

from __future__ import annotations

import datetime as dt

from fleetscope.operators import locks as lk
from fleetscope.tables import SCHEMAS

UTC = dt.timezone.utc
AT = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
MDL = "Waiting for table metadata lock"


def sessions(spark, rows):
    full = [(c, i, "app", "10.0.0.1:5000", "shop", cmd, t, st, info) for c, i, cmd, t, st, info in rows]
    return spark.createDataFrame(full, SCHEMAS["session_snapshots"])


def test_blocked_table_names(spark):
    s = sessions(spark, [
        (1, 1, "Query", 10, MDL, "ALTER TABLE `orders` ADD COLUMN x int"),
        (1, 2, "Query", 5, "waiting for TABLE metadata lock", "select * from shop.`order_items` where id = 1"),
        (1, 3, "Query", 5, MDL, "lock tables t write"),
        (1, 4, "Query", 5, MDL, "insert into `shop`.`payments` values (1)"),
        (2, 1, "Query", 5, MDL, "update Stock set n = 1"),
        (2, 2, "Sleep", 5, "", None),
    ])
    got = sorted(tuple(r) for r in lk.mdl_blocked_tables(lk.mdl_waiters(s)).collect())
    assert got == [(1, "order_items"), (1, "orders"), (1, "payments"), (2, "Stock")]


def test_chain_roots_with_cycle_and_two_roots(spark):
    edges = spark.createDataFrame([
        (1, "10", "20"), (1, "20", "30"), (1, "10", "40"),   # 10 -> 20 -> 30 (root), 10 -> 40 (root)
        (1, "50", "60"), (1, "60", "50"),                     # cycle without a root
        (2, "10", "20"),                                      # same ids, other capture
    ], SCHEMAS["lock_wait_edges"])
    got = sorted((r.capture_id, r.trx_id, r.root_trx_id or "", r.hops or 0, r.in_cycle)
                 for r in lk.lock_chain_roots(edges).collect())
    assert got == [
        (1, "10", "30", 2, False), (1, "10", "40", 1, False), (1, "20", "30", 1, False),
        (1, "50", "", 0, True), (1, "60", "", 0, True), (2, "10", "20", 1, False),
    ]


def test_row_lock_top_blocker_ties_to_lowest_id(spark):
    caps = spark.createDataFrame([(1, "db", AT, AT, 9, None), (2, "db", AT, AT, 9, None),
                                  (3, "db", AT, AT, None, "connect failed")], SCHEMAS["capture_runs"])
    edges = spark.createDataFrame([(1, "5", "100"), (1, "6", "100"), (1, "7", "99"), (1, "8", "99")],
                                  SCHEMAS["lock_wait_edges"])
    trx = spark.createDataFrame([(1, "99", "RUNNING", AT, 42, None)], SCHEMAS["open_transactions"])
    sess = sessions(spark, [(1, 42, "Sleep", 100, "", None)])
    rows = {r.capture_id: r for r in lk.check_row_locks(caps, edges, trx, sess).collect()}
    assert (rows[1].blocking_trx_id, rows[1].waits, rows[1].blocking_session_id, rows[1].severity) == ("99", 2, 42, 3)
    assert (rows[2].blocking_trx_id, rows[2].severity) == (None, 0)
    assert rows[3].severity is None and rows[3].error == "connect failed"


def test_plan_outcomes(spark):
    caps = spark.createDataFrame([(c, "db", AT, AT, 7, None) for c in (1, 2, 3, 4)], SCHEMAS["capture_runs"])
    sess = sessions(spark, [
        (1, 10, "Query", 30, MDL, "alter table t add x int"),   # case A: trx older than 30 s
        (1, 11, "Sleep", 0, "", None),
        (2, 10, "Query", 30, MDL, "select * from t"),            # case B: open trx of a non-waiter
        (2, 11, "Sleep", 0, "", None),
        (3, 10, "Query", 30, MDL, "select * from t"),            # nobody to blame
        (4, 11, "Sleep", 0, "", None),                           # no waiter
    ])
    trx = spark.createDataFrame([
        (1, "a", "RUNNING", AT - dt.timedelta(seconds=100), 11, None),
        (2, "b", "RUNNING", AT - dt.timedelta(seconds=5), 11, None),
    ], SCHEMAS["open_transactions"])
    ages = lk.open_transaction_ages(trx, sess, caps)
    waiters = lk.mdl_waiters(sess)
    threads = spark.createDataFrame([], SCHEMAS["perf_threads"])
    stmts = spark.createDataFrame([], SCHEMAS["perf_statements"])
    plan = lk.mdl_plan(caps, waiters, lk.mdl_long_transactions(waiters, ages, caps),
                       lk.mdl_other_transactions(trx, sess),
                       lk.mdl_failed_statements(threads, stmts, lk.mdl_blocked_tables(waiters)))
    got = sorted((r.capture_id, r.outcome, r.action) for r in plan.collect())
    assert got == [(1, "case_a", "kill 11;"), (2, "case_b", "kill 11;"), (3, "unresolved", None), (4, "clear", None)]


def test_deadlock_participants(spark):
    """Made-up sections: a repeated one, parts with missing facts, and one without a time."""
    head = "LATEST DETECTED DEADLOCK\n------------------------\n"
    section = (
        head + "2024-03-02 14:21:15 0x25\n"
        "*** (1) TRANSACTION:\nTRANSACTION 927, ACTIVE 25 sec starting index read\n"
        "MySQL thread id 107, OS thread handle 5, query id 9 10.0.0.1 app updating\n"
        "UPDATE t\nSET a = 1 \n"
        "*** (1) HOLDS THE LOCK(S):\nRECORD LOCKS index held of table `shop`.`other` trx id 927\n"
        "*** (1) WAITING FOR THIS LOCK TO BE GRANTED:\n"
        "RECORD LOCKS space id 4 index PRIMARY of table `shop`.`order item` trx id 927 lock_mode X\n"
        "*** (2) TRANSACTION:\nTRANSACTION 677, ACTIVE 17 sec\nMySQL thread id 562, OS thread handle 1\n"
        "*** WE ROLL BACK TRANSACTION (2)\n")
    first, later = dt.datetime(2024, 3, 2, 15), dt.datetime(2024, 3, 2, 16)
    deadlocks = spark.createDataFrame(
        [("db-a", 2, later, section.replace("927", "1")), ("db-a", 1, first, section), ("db-a", 3, later, None),
         ("db-a", 4, later, head + "no time\n*** (1) TRANSACTION:\nTRANSACTION 5\n")],
        "instance_id string, capture_id long, captured_at timestamp, section string")
    rows = sorted(tuple(r)[2:] for r in lk.deadlock_participants(deadlocks).collect())
    assert rows == [(1, "927", 107, "UPDATE t\nSET a = 1", "shop.order item", "PRIMARY", False),
                    (2, "677", 562, None, None, None, True)]
