"""Hand-worked cases for edge rules: each builds a few rows, including odd ones, and checks exact results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleetlens.operators import backups, databases, errorlog, jobs, sessions, workload
from fleetlens.sources.schemas import schema_of

T0 = dt.datetime(2026, 1, 1, 0, 0)
T1 = dt.datetime(2026, 1, 1, 0, 5)


def _file(server, ts, db, fid, reads, stall_r, writes=0, stall_w=0, used=100, size=200):
    return (server, ts, db, fid, f"f{fid}", "ROWS", f"/d/f{fid}", "/d", size, used, -1, 10, False, reads, reads * 8192,
            stall_r, writes, writes * 8192, stall_w, 1 << 40, 1 << 39)


def test_filter_databases_rules(spark):
    rows = [(1, 1, "master", T0, "ONLINE", "SIMPLE", 150, "MULTI_USER", False, False, "NOTHING", None),
            (1, 5, "a", T0, "RESTORING", "FULL", 140, "SINGLE_USER", True, False, "LOG_BACKUP", None),
            (1, 6, "b", T0, "ONLINE", "FULL", 150, "MULTI_USER", False, False, "NOTHING", Decimal(42)),
            (2, 5, "c", T0, "ONLINE", "BULK_LOGGED", 100, "MULTI_USER", False, False, "NOTHING", None)]
    got = sorted((r.server_id, r.database_id, r.rule) for r in
                 databases.filter_databases(spark.createDataFrame(rows, schema_of("databases"))).collect())
    assert got == [(1, 1, 3), (1, 5, 1), (1, 5, 4), (1, 5, 5), (1, 5, 6), (1, 5, 7), (1, 5, 8), (1, 6, 1), (2, 5, 2)]


def test_property_sheet_nulls(spark):
    rows = [(1, 5, "a", dt.datetime(2026, 1, 2, 3, 4, 5, 678000), "ONLINE", "FULL", 150, "MULTI_USER", True, False,
             "NOTHING", None)]
    df = spark.createDataFrame(rows, schema_of("databases"))
    dropped = {r.property: r.value for r in databases.property_sheet(df).collect()}
    kept = {r.property: r.value for r in databases.property_sheet(df, keep_nulls=True).collect()}
    assert dropped["create_date"] == "2026-01-02 03:04:05.678" and dropped["is_read_only"] == "ON"
    assert dropped["is_auto_shrink_on"] == "OFF" and "last_log_backup_lsn" not in dropped
    assert kept["last_log_backup_lsn"] is None and len(kept) == 10


def test_stitch_error_log_example(spark):
    # made-up log lines for the test
    rows = [(1, T0, "spid5", "Error: 5, Severity: 16, State: 1.  "), (1, T0, "spid5", "disk full\t"),
            (1, T0, "spid5", "disk full"), (1, T1, "spid7", "started"), (1, T1, "spid9", "Error: 9 alone"),
            (1, T0, "spid5", "Error: 6, Severity: 10, State: 1.")]
    log = spark.createDataFrame(rows, schema_of("error_log"))
    every = sorted(r.text for r in errorlog.stitch_error_log(log).collect())
    assert every == ["Error: 5, Severity: 16, State: 1. disk full", "Error: 6, Severity: 10, State: 1. disk full",
                     "started"]
    errors = sorted(r.text for r in errorlog.stitch_error_log(log, errors_only=True, search="SEVERITY: 16").collect())
    assert errors == ["Error: 5, Severity: 16, State: 1. disk full"]


def test_blocking_sessions_example(spark):
    base = schema_of("session_requests")
    cols = [f.split(" ")[0] for f in base.split(", ")]

    def row(sid, blocker, status="running"):
        values = {c: None for c in cols}
        values.update(server_id=1, snapshot_ts=T0, session_id=sid, blocking_session_id=blocker, status=status,
                      is_user_process=True, is_collector=False, database_id=5, held_locks=[],
                      open_transaction_count=0, last_write_ts=T0, login_name="x")
        return tuple(values[c] for c in cols[:24]) + (values["held_locks"],)

    rows = [row(3, 2), row(2, 1), row(1, 0, "sleeping"), row(4, 99)]
    df = spark.createDataFrame(rows, base)
    got = sorted((r.session_id, r.role) for r in sessions.blocking_sessions(df).collect())
    assert got == [(1, "blocker"), (2, "blocked"), (2, "blocker"), (3, "blocked"), (4, "blocked")]


def test_backup_history_chain_base(spark):
    def b(i, t, start, copy=False, db="a"):
        return (i, 1, i, db, t, "FULL", copy, start, start + dt.timedelta(hours=1), 100, 0, f"/b/{i}")
    rows = [b(1, "D", dt.datetime(2026, 1, 1, 23, 30), copy=True), b(2, "L", dt.datetime(2026, 1, 2)),
            b(3, "D", dt.datetime(2026, 1, 3)), b(4, "L", dt.datetime(2026, 1, 3, 0, 30)),
            b(5, "L", dt.datetime(2026, 1, 3, 2)), b(6, "Q", dt.datetime(2026, 1, 3))]
    df = spark.createDataFrame(rows, schema_of("backup_sets"))
    got = {r.backup_set_id: (r.no_base_full, r.marker, r.type_text) for r in backups.backup_history(df).collect()}
    assert got[1] == (False, "(+1)", "Database") and got[2][0] and got[4][0]
    assert got[5][0] is False and got[6] == (False, "", "Differential partial")
    assert [r.backup_set_id for r in backups.backup_history(df, kind="other").collect()] == [6]


def test_open_transaction_units(spark):
    base = schema_of("session_requests")
    cols = [f.split(" ")[0] for f in base.split(", ")][:24]

    def row(sid, age_s, read_ago, write_ago):
        values = {c: None for c in cols}
        values.update(server_id=1, snapshot_ts=T1, session_id=sid, is_user_process=True, is_collector=False,
                      database_id=5, status="sleeping", open_transaction_count=1, login_name="x",
                      transaction_begin_ts=T1 - dt.timedelta(seconds=age_s),
                      last_read_ts=None if read_ago is None else T1 - dt.timedelta(seconds=read_ago),
                      last_write_ts=T1 - dt.timedelta(seconds=write_ago))
        return tuple(values[c] for c in cols) + ([],)

    df = spark.createDataFrame([row(1, 59, None, 5), row(2, 7300, 100, 50), row(3, 600, 10, 20)], base)
    got = {r.session_id: (r.age_unit, r.age_value, r.idle_s) for r in sessions.open_transactions(df).collect()}
    assert got == {1: ("s", 59, 5), 2: ("h", 2, 100), 3: ("min", 10, 20)}


def test_job_without_runs_keeps_nulls(spark):
    rows = [(1, 1, "j1", "nightly", 1, "s1", 1, 20260101, 0, 5, "ok", None),
            (2, 1, "j1", "nightly", 0, "(outcome)", 0, 20260101, 0, 10, "failed run", "ops"),
            (3, 1, "j2", "hourly", 1, "s1", 1, 20260101, 10000, 5, "running", None)]
    got = {r.job_id: r for r in jobs.job_status(spark.createDataFrame(rows, schema_of("job_history"))).collect()}
    assert (got["j1"].runs, got["j1"].steps, got["j1"].last_status, got["j1"].last_message) == (
        1, 1, "failed", "failed run")
    assert (got["j2"].runs, got["j2"].last_run_start, got["j2"].last_status) == (0, None, None)


def test_adhoc_and_parallelism_edges(spark):
    long_reason = "X" * 101
    plans = [('<Q DegreeOfParallelism="4"><R Parallel="1"/></Q>', "Compiled Plan", "Adhoc", 1, 1000),
             (f'<Q DegreeOfParallelism="n/a" NonParallelPlanReason="{long_reason}"/>', "Compiled Plan", "Adhoc", 3, 3000),
             ('<Q NonParallelPlanReason="MaxDOPSetToOne"/>', "Compiled Plan", "Prepared", 1, 500)]
    cols = [f.split(" ")[0] for f in schema_of("query_stats").split(", ")]
    rows = []
    for i, (plan, cache, obj, uses, size) in enumerate(plans):
        v = {c: 0 for c in cols}
        v.update(server_id=1, snapshot_ts=T0, query_hash="q", sql_handle="s", plan_handle=f"p{i}", database_id=5,
                 statement_end_offset=-1, creation_time=T0, last_execution_time=T0, cacheobjtype=cache, objtype=obj,
                 usecounts=uses, size_in_bytes=size, query_plan=plan)
        rows.append(tuple(v[c] for c in cols))
    v = {c: 0 for c in cols}
    v.update(server_id=2, snapshot_ts=T0, query_hash="q", sql_handle="s", plan_handle="p9", database_id=None,
             statement_end_offset=-1, creation_time=T0, last_execution_time=T0, cacheobjtype="Parse Tree",
             objtype="View", usecounts=1, size_in_bytes=1, query_plan=None)
    rows.append(tuple(v[c] for c in cols))
    df = spark.createDataFrame(rows, schema_of("query_stats"))
    share = {r.server_id: r for r in workload.adhoc_share(df).collect()}
    assert (share[1].plans, share[1].single_plans, share[1].pct_count, share[1].pct_bytes) == (2, 1, 50.0, 25.0)
    assert (share[2].plans, share[2].pct_count, share[2].pct_bytes, share[2].total_gb) == (0, None, None, 0.0)
    par = sorted((r.is_parallel, r.reason, r.dop, r.plans) for r in workload.plan_parallelism(df).collect())
    assert par == [(False, "MaxDOPSetToOne", 0, 1), (False, "other", 0, 1), (True, "other", 4, 1)]


def test_statement_deltas_reset_on_recompile(spark):
    cols = [f.split(" ")[0] for f in schema_of("query_stats").split(", ")]
    t2 = dt.datetime(2026, 1, 1, 0, 10)

    def row(ts, created, execs, cpu, handle="p1"):
        v = {c: 0 for c in cols}
        v.update(server_id=1, snapshot_ts=ts, query_hash="q", sql_handle="s", plan_handle=handle, database_id=5,
                 statement_end_offset=-1, creation_time=created, last_execution_time=ts, cacheobjtype="Compiled Plan",
                 objtype="Adhoc", usecounts=1, size_in_bytes=1, query_plan=None, execution_count=execs,
                 total_worker_time=cpu)
        return tuple(v[c] for c in cols)

    rows = [row(T0, T0, 10, 1000), row(T1, T0, 15, 3000), row(t2, t2, 4, 800), row(t2, T0, 1, 10, "p2")]
    got = {(r.plan_handle, r.snapshot_ts): (r.executions, r.avg_cpu_ms, r.was_reset) for r in
           workload.statement_deltas(spark.createDataFrame(rows, schema_of("query_stats"))).collect()}
    assert got == {("p1", T1): (5, 0.4, False), ("p1", t2): (4, 0.2, True), ("p2", t2): (1, 0.01, False)}


def test_query_regression_against_earlier_average(spark):
    cols = [f.split(" ")[0] for f in schema_of("query_stats").split(", ")]

    def row(minute, execs, cpu):
        v = {c: 0 for c in cols}
        v.update(server_id=1, snapshot_ts=T0 + dt.timedelta(minutes=minute), query_hash="q", sql_handle="s",
                 plan_handle="p", database_id=5, statement_end_offset=-1, creation_time=T0,
                 last_execution_time=T0, cacheobjtype="Compiled Plan", objtype="Adhoc", usecounts=1, size_in_bytes=1,
                 query_plan=None, execution_count=execs, total_worker_time=cpu)
        return tuple(v[c] for c in cols)

    # per interval: 10 runs at 1 ms, 10 at 1 ms, 20 at 3 ms, 5 at 10 ms
    rows = [row(0, 0, 0), row(5, 10, 10000), row(10, 20, 20000), row(15, 40, 80000), row(20, 45, 130000)]
    stats = spark.createDataFrame(rows, schema_of("query_stats"))

    def found(**options):
        return [(r.executions, r.avg_cpu_ms, r.baseline_cpu_ms, r.ratio)
                for r in workload.query_regressions(stats, **options).orderBy("snapshot_ts").collect()]

    assert found() == [(20, 3.0, 1.0, 3.0), (5, 10.0, 2.0, 5.0)]
    assert found(min_executions=10) == [(20, 3.0, 1.0, 3.0)]


def test_error_trend_counts_headers_once_per_line(spark):
    # made-up log lines for the test
    t2 = dt.datetime(2026, 1, 2, 3, 0)
    rows = [(1, T0, "spid5", "Error: 5, Severity: 16, State: 1.  "), (1, T0, "spid5", "Error: 5, Severity: 16, State: 1."),
            (1, T1, "spid6", "Error: 5, Severity: 16, State: 2."), (1, T1, "spid6", "disk full"),
            (1, t2, "spid7", "Error: 5, Severity: 16, State: 1."), (1, T1, "spid9", "Error: 9 alone"),
            (2, T1, "spid5", "Error: 5, Severity: 16, State: 1.")]
    got = {(r.server_id, r.day, r.error_number, r.severity): (r.occurrences, r.first_seen, r.last_seen)
           for r in errorlog.error_trend(spark.createDataFrame(rows, schema_of("error_log"))).collect()}
    assert got == {(1, T0.date(), 5, 16): (2, T0, T1), (1, t2.date(), 5, 16): (1, t2, t2),
                   (2, T1.date(), 5, 16): (1, T1, T1)}


def test_slow_job_runs_against_the_job_mean(spark):
    cols = [f.split(" ")[0] for f in schema_of("job_history").split(", ")]

    def run(iid, job, secs, step=0):
        v = {c: None for c in cols}
        v.update(instance_id=iid, server_id=1, job_id=job, job_name=job, step_id=step, step_name="s", run_status=1,
                 run_date=20260101, run_time=iid, run_duration=(secs // 60) * 100 + secs % 60)
        return tuple(v[c] for c in cols)

    # job a: five runs averaging 20 s, one of 60 s; job b: only four runs, not judged; step rows are not runs
    rows = [run(i, "a", s) for i, s in enumerate([5, 5, 10, 20, 60], 1)] + [run(10, "a", 500, step=1)]
    rows += [run(i, "b", s) for i, s in enumerate([1, 1, 1, 100], 20)]
    got = [(r.job_id, r.instance_id, r.duration_s, r.job_mean_s, r.job_runs, r.ratio)
           for r in jobs.slow_job_runs(spark.createDataFrame(rows, schema_of("job_history"))).collect()]
    assert got == [("a", 5, 60, 20.0, 5, 3.0)]


def test_backup_trend_days_and_changes(spark):
    d2 = dt.datetime(2026, 1, 2, 1, 0)

    def b(i, kind, start, size, compressed=None, secs=60):
        return (i, 1, i, "sales", kind, "FULL", False, start, start + dt.timedelta(seconds=secs), size, compressed,
                f"/bak/{i}.bak")

    rows = [b(1, "D", T0, 100), b(2, "D", T1, 300, 50), b(3, "D", d2, 400), b(4, "L", T1, 7), b(5, "F", T1, 1)]
    got = {(r.kind, r.day): (r.backups, r.total_bytes, r.largest_bytes, r.total_duration_s, r.bytes_change)
           for r in backups.backup_trend(spark.createDataFrame(rows, schema_of("backup_sets"))).collect()}
    assert got == {("D", T0.date()): (2, 150, 100, 120, None), ("D", d2.date()): (1, 400, 400, 60, 250),
                   ("L", T0.date()): (1, 7, 7, 60, None), ("other", T0.date()): (1, 1, 1, 60, None)}


def test_session_waits_per_type(spark):
    cols = [f.split(" ")[0] for f in schema_of("session_requests").split(", ")[:11]]

    def sess(sid, wait, ms, blocker=0, collector=False):
        v = dict(server_id=1, snapshot_ts=T0, session_id=sid, blocking_session_id=blocker, is_user_process=True,
                 is_collector=collector, database_id=5, status="suspended", command="SELECT", wait_type=wait,
                 wait_time_ms=ms)
        return tuple(v[c] for c in cols) + (None,) * 14

    rows = [sess(51, "LCK_M_X ", 300, blocker=52), sess(52, "LCK_M_X", 100), sess(53, "LCK_M_X", 50, collector=True),
            sess(54, None, None), sess(55, "PAGEIOLATCH_SH", 7), sess(55, "PAGEIOLATCH_SH", 7)]
    got = {r.wait_type: (r.sessions, r.blocked, r.total_wait_ms, r.max_wait_ms)
           for r in sessions.session_waits(spark.createDataFrame(rows, schema_of("session_requests"))).collect()}
    assert got == {"LCK_M_X": (2, 1, 400, 300), "PAGEIOLATCH_SH": (1, 0, 7, 7)}
