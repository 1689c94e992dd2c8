"""Reports on catalog and server records, on small made-up records of two servers that share ids."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import access, jobs, platform
from fleetlens.sources.schemas import RECORDS, schema_of

T = dt.datetime(2026, 1, 2, 12)


def make(spark, kind: str, *rows: dict):
    """Records of a kind, or rows of a table; fields that aren't given are NULL, ids default to server 1 and database 5."""
    known = {k: v for kinds in RECORDS.values() for k, v in kinds.items()}
    schema = f"server_id long, {'' if kind in RECORDS['server_export'] else 'database_id int, '}{known[kind]}" if kind in known else schema_of(kind)
    schema = schema.replace("server_id long, ", "server_id long, session_id int, ") if kind == "workers" else schema
    empty = spark.createDataFrame([], schema)
    return spark.createDataFrame([[{"server_id": 1, "database_id": 5, **r}.get(c) for c in empty.columns] for r in rows], empty.schema)


def objects(spark):
    named = [(10, "orders", "U", 0), (11, "orders_history", "U", 0), (20, "usp_boot", "P", 0), (21, "usp_x", "P", 0),
             (30, "trg_orders", "TR", 10), (31, "queue", "SQ", 0), (40, "PK_orders", "PK", 10), (50, "lines", "U", 0), (60, "FK_lines", "F", 50)]
    more = {10: {"temporal_type": 2, "history_table_id": 11}, 11: {"temporal_type": 1}, 20: {"is_startup": True}, 21: {"is_startup": False},
            30: {"trigger_events": ["INSERT", "UPDATE"]}}
    return make(spark, "catalog", *[{"object_id": i, "schema_name": "dbo", "name": n, "type": t, "parent_object_id": p, **more.get(i, {})}
                                    for i, n, t, p in named],
                {"server_id": 2, "object_id": 10, "schema_name": "app", "name": "v_orders", "type": "V", "parent_object_id": 0})


def columns(spark):
    rows = [(10, 1, "id", 0), (10, 2, "valid_from", 1), (10, 3, "valid_to", 2), (50, 1, "order_id", 0), (50, 2, "note", 0)]
    return make(spark, "catalog_columns", *[{"object_id": o, "column_id": c, "name": n, "type_name": "int", "is_nullable": c > 1,
                                             "generated_always_type": g} for o, c, n, g in rows])


def replica_report(spark):
    replicas = make(spark, "replicas", *[{"group_name": "g", "replica_server_name": r, "is_local": r == "n1", "primary_replica": "n2", "role_desc": role,
                                          "group_health": 1} for r, role in (("n1", "SECONDARY"), ("n2", None), ("n3", None))])
    states = make(spark, "replica_databases", *[
        {"snapshot_ts": T - dt.timedelta(hours=ago), "group_name": "g", "replica_server_name": r, "database_id": d, "synchronization_state": s,
         "synchronization_health": h} for ago, r, d, s, h in ((0, "n1", 5, 2, 2), (0, "n1", 5, 2, 2), (0, "n2", 5, 3, 1), (0, "n1", 6, 9, None), (5, "n3", 5, 0, 0))])
    listeners = make(spark, "replica_listeners", *[{"group_name": "g", "dns_name": "lsn", "port": 1433, "ip_address": ip, "state_desc": s, "is_dhcp": d}
                                                   for ip, s, d in (("10.0.0.1", "OFFLINE", False), ("10.0.0.2", "ONLINE", True))])
    return platform.replica_status(replicas, states, listeners)


def test_replicas_have_roles_addresses_and_a_worst_state(spark):
    report = replica_report(spark)
    assert {(r.replica_server_name, r.database_id): r.role for r in report.collect()} == {
        ("n1", 5): "SECONDARY", ("n1", 6): "SECONDARY", ("n2", 5): "PRIMARY", ("n3", None): "SECONDARY"}
    assert {r.listener_addresses for r in report.collect()} == {"ONLINE: 10.0.0.2;DHCP, OFFLINE: 10.0.0.1"}
    got = {r.database_id: (r.replica_server_name, r.synchronization_state, r.synchronization_health) for r in platform.worst_replica_health(report).collect()}
    assert got == {5: ("n1", "REVERTING", "PARTIALLY HEALTHY"), 6: ("n1", None, None)}
    summary = platform.replica_group_summary(report).collect()
    assert [(r.replicas, r.databases, r.group_health) for r in summary] == [(3, 2, "PARTIALLY HEALTHY")]


def test_workers_wait_and_press_on_their_cpu(spark):
    workers = make(spark, "workers", *[{"snapshot_ts": T, "session_id": s, "worker_id": i, "cpu_id": c, "state": "x", "ms_ticks": 1000, "wait_started_ms_ticks": a,
                                        "wait_resumed_ms_ticks": b} for i, (s, c, a, b) in enumerate([(7, 0, 995, 0), (7, 0, 0, 990), (None, 1, 990, 0), (8, 2, 1, 1)])])
    sessions = make(spark, "session_requests", {"snapshot_ts": T, "session_id": 7, "command": "SELECT"}, {"snapshot_ts": T, "session_id": 8})
    assert [(r.worker_id, r.suspended_ms, r.runnable_ms) for r in platform.worker_waits(sessions, workers).collect()] == [(1, 0, 10), (0, 5, 0)]
    assert {r.cpu_id: (r.suspended_ms, r.runnable_ms) for r in platform.cpu_pressure(workers).collect()} == {0: (5, 10), 2: (999, 999)}


def test_cached_pages_and_cpu_history(spark):
    pages = make(spark, "buffer_pages", *[{"database_id": d, "page_id": i, "is_modified": i == 0} for d, n in ((5, 2), (6, 3), (32767, 9)) for i in range(n)])
    assert [(r.database_id, r.pages, r.modified_pages) for r in platform.buffer_usage(pages).collect()] == [(6, 3, 1), (5, 2, 1)]
    text = ('<Record id="{}"><SchedulerMonitorEvent><SystemHealth><ProcessUtilization>{}</ProcessUtilization>'
            '<SystemIdle>{}</SystemIdle></SystemHealth></SchedulerMonitorEvent></Record>')
    records = make(spark, "ring_buffer", *[{"snapshot_ts": T, "ms_ticks": 10000, "record_ticks": t, "record": r} for t, r in (
        (9000, text.format(1, 10, 80)), (10000, text.format(2, 5, 90)), (9999, '<Record id="3"><Other/></Record>'))])
    got = sorted((r.record_id, r.other_pct, r.position, r.event_time) for r in platform.cpu_timeline(records).collect())
    assert got == [(1, 10, -1, T - dt.timedelta(seconds=1)), (2, 5, 0, T)]


def principals(spark):
    # made-up logins: 1 acts as user 7 in database 5, whose roles 20 and 21 contain each other
    def who(db, i, kind, sid=None, roles=(), grants=(), fixed=False):
        return {"database_id": db, "principal_id": i, "name": f"p{i}", "type": kind, "sid": sid, "is_fixed_role": fixed, "is_disabled": False,
                "role_principal_ids": list(roles), "permissions": [(g, 1) for g in grants]}

    return make(spark, "principals", who(0, 1, "S", "0x1", grants=["CONNECT"]), who(0, 2, "S"), who(0, 3, "R", grants=["NEVER"]),
                who(5, 7, "S", "0x1", [20, 99], ["SELECT", None]), who(5, 8, "S", None, [20]), who(5, 20, "R", None, [21], ["SELECT", "UPDATE"]),
                who(5, 21, "R", None, [20, 22], ["DELETE"]), who(5, 22, "R", None, [], ["ALTER"]), who(5, 23, "R", fixed=True), who(6, 20, "R", grants=["DROP"]))


def test_permissions_reach_a_login_through_roles_within_roles(spark):
    got = sorted((r.principal_id, r.database_id, r.permission_name, r.is_direct) for r in access.access_audit(principals(spark)).collect())
    assert got == [(1, 0, "CONNECT", True), (1, 5, "ALTER", False), (1, 5, "DELETE", False), (1, 5, "SELECT", True), (1, 5, "UPDATE", False)]


def test_roles_and_grants_are_listed(spark):
    got = {(r.database_id, r.principal_id): (r.roles, r.permissions) for r in access.principal_roles(principals(spark)).collect()}
    assert got[(0, 1)] == ("NO ROLE ASSIGNED", "CONNECT(p1)") and got[(0, 2)] == ("NO ROLE ASSIGNED", "N/A")
    assert got[(5, 7)] == ("p20", "SELECT()") and got[(5, 21)] == ("p20, p22", "DELETE()") and (5, 23) not in got and (0, 3) not in got


def history(spark):
    return make(spark, "job_history", {"instance_id": 1, "job_id": "a", "job_name": "old"}, {"instance_id": 2, "job_id": "a", "job_name": "backup"},
                {"instance_id": 3, "job_id": "b", "job_name": "never"})


def test_schedules_are_described(spark):
    def schedule(name, kind, interval, relative, unit, every, factor, date, time):
        return {"schedule_name": name, "job_id": "a", "freq_type": kind, "freq_interval": interval, "freq_relative_interval": relative, "freq_subday_type": unit,
                "freq_subday_interval": every, "freq_recurrence_factor": factor, "next_run_date": date, "next_run_time": time, "active_start_date": 20250101,
                "active_start_time": 0, "active_end_date": 99991231, "active_end_time": 235959}

    found = jobs.schedule_report(history(spark), make(spark, "job_schedules", schedule("weekly", 8, 42, 0, 1, 0, 2, 20260105, 233000),
                                                      schedule("relative", 32, 9, 16, 4, 15, 1, 0, 0)))
    got = {(r.job_name, r.schedule_name): r for r in found.collect()}
    w, r = got[("backup", "weekly")], got[("backup", "relative")]
    assert (w.frequency, w.days, w.subday, w.recurrence) == ("Weekly", "Monday, Wednesday, Friday", "at 00:00:00", "every 2 weeks")
    assert w.next_run == dt.datetime(2026, 1, 5, 23, 30)
    assert (r.days, r.subday, r.recurrence, r.next_run) == ("Last Weekday", "every 15 minute(s)", "every month", None)
    assert got[("never", None)].frequency is None


def test_alerts_and_mail(spark):
    alerts = make(spark, "alerts", {"name": "full", "message_id": 1, "job_id": "a", "last_occurrence_date": 20260102, "last_occurrence_time": 30405},
                  {"name": "quiet", "message_id": 0, "severity": 20, "last_occurrence_date": 0, "last_occurrence_time": 0})
    texts = make(spark, "alert_messages", {"message_id": 1, "language_id": 1033, "text": "disk full"}, {"message_id": 1, "language_id": 1036, "text": "disque plein"},
                 {"server_id": 2, "message_id": 1, "language_id": 1033, "text": "another server's text"})
    got = {r.alert_name: (r.last_occurrence, r.message, r.job_name) for r in jobs.alert_report(alerts, texts, history(spark)).collect()}
    assert got == {"full": (dt.datetime(2026, 1, 2, 3, 4, 5), "disk full", "backup"), "quiet": (None, None, None)}
    # made-up mail
    items = make(spark, "mail_items", {"mailitem_id": 1, "sent_status": 1}, {"mailitem_id": 2, "sent_status": 2})
    events = make(spark, "mail_events", *[{"event_id": i, "mailitem_id": m, "event_type": t, "description": d} for i, (m, t, d) in enumerate(
        [(1, "information", "sent ok"), (2, "error", "smtp down"), (2, None, "gave up")])])
    got = sorted((r.mailitem_id, r.sent_status, r.error_description) for r in jobs.mail_log(items, events).collect())
    assert got == [(1, "Sent", "N/A"), (2, "Failed", "gave up"), (2, "Failed", "smtp down")]
