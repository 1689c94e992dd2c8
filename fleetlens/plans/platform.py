"""Jobs on the state of servers: replicas, workers, cache, CPU history, principals, schedules, alerts and mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import access, jobs, platform
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_records, read_table


def run_replica_status(spark: SparkSession, tables_dir: str, group: str | None = None) -> DataFrame:
    return platform.replica_status(read_records(spark, tables_dir, "replicas"), read_table(spark, tables_dir, "replica_databases"),
                                   read_records(spark, tables_dir, "replica_listeners"), group)


def run_worst_replica_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform.worst_replica_health(run_replica_status(spark, tables_dir))


def run_replica_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform.replica_group_summary(run_replica_status(spark, tables_dir))


def run_worker_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform.worker_waits(read_table(spark, tables_dir, "session_requests"), read_records(spark, tables_dir, "workers"))


def run_cpu_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform.cpu_pressure(read_records(spark, tables_dir, "workers"))


def run_buffer_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform.buffer_usage(read_records(spark, tables_dir, "buffer_pages"))


def run_cpu_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform.cpu_timeline(read_records(spark, tables_dir, "ring_buffer"))


def run_principal_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.principal_roles(read_table(spark, tables_dir, "principals"))


def run_access_audit(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the audit as a table, by default in a new folder under the shared checkpoint folder, and read it back."""
    path = path or new_table_root(spark, "access_audit")
    found = access.access_audit(read_table(spark, tables_dir, "principals"))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def run_schedule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.schedule_report(read_table(spark, tables_dir, "job_history"), read_records(spark, tables_dir, "job_schedules"))


def run_alert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.alert_report(read_records(spark, tables_dir, "alerts"), read_records(spark, tables_dir, "alert_messages"),
                             read_table(spark, tables_dir, "job_history"))


def run_mail_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.mail_log(read_records(spark, tables_dir, "mail_items"), read_records(spark, tables_dir, "mail_events"))


_STATUS = """r AS (SELECT server_id, unnest(replicas) FROM server_export WHERE replicas IS NOT NULL),
l AS (SELECT server_id, group_name, min(dns_name) AS listener_dns_name, min(port) AS listener_port,
             string_agg(state_desc || ': ' || ip_address || CASE WHEN is_dhcp THEN ';DHCP' ELSE '' END, ', '
                        ORDER BY state_desc <> 'ONLINE', ip_address) AS listener_addresses
      FROM (SELECT server_id, unnest(replica_listeners) FROM server_export WHERE replica_listeners IS NOT NULL) GROUP BY ALL),
d AS (SELECT DISTINCT ON (server_id, group_name, replica_server_name, database_id) * FROM replica_databases
      WHERE (server_id, snapshot_ts) IN (SELECT (server_id, max(snapshot_ts)) FROM replica_databases GROUP BY server_id)),
s AS (SELECT r.*, d.* EXCLUDE (server_id, group_name, replica_server_name), l.* EXCLUDE (server_id, group_name),
             coalesce(role_desc, CASE WHEN replica_server_name = primary_replica THEN 'PRIMARY' ELSE 'SECONDARY' END) AS role
      FROM r LEFT JOIN d USING (server_id, group_name, replica_server_name) LEFT JOIN l USING (server_id, group_name))"""

REPLICA_STATUS_SQL = f"""
WITH {_STATUS}
SELECT * REPLACE (coalesce(['NOT HEALTHY', 'PARTIALLY HEALTHY', 'HEALTHY'][group_health + 1], group_health::VARCHAR) AS group_health),
       coalesce(['NOT SYNCHRONIZING', 'SYNCHRONIZING', 'SYNCHRONIZED', 'REVERTING', 'INITIALIZING'][synchronization_state + 1],
                synchronization_state::VARCHAR) AS synchronization_state_desc FROM s
"""

WORST_REPLICA_HEALTH_SQL = f"""
WITH {_STATUS},
w AS (SELECT server_id, database_id, min(CASE synchronization_state WHEN 3 THEN 0 WHEN 4 THEN 1 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN 4 END) AS v,
             min(CASE WHEN synchronization_health IN (0, 1, 2) THEN synchronization_health END) AS h FROM s GROUP BY ALL)
SELECT server_id, database_id, group_name, replica_server_name, role,
       ['REVERTING', 'INITIALIZING', 'NOT SYNCHRONIZING', 'SYNCHRONIZING', 'SYNCHRONIZED'][v + 1] AS synchronization_state,
       ['NOT HEALTHY', 'PARTIALLY HEALTHY', 'HEALTHY'][h + 1] AS synchronization_health
FROM s JOIN w USING (server_id, database_id) WHERE is_local
"""

REPLICA_GROUP_SUMMARY_SQL = f"""
WITH {_STATUS}
SELECT server_id, group_name, coalesce(['NOT HEALTHY', 'PARTIALLY HEALTHY', 'HEALTHY'][group_health + 1], group_health::VARCHAR) AS group_health,
       listener_dns_name, listener_port, listener_addresses, count(DISTINCT replica_server_name) AS replicas, count(DISTINCT database_id) AS databases
FROM s GROUP BY ALL
"""

_WORKERS = """w AS (SELECT *, CASE WHEN wait_started_ms_ticks = 0 THEN 0 ELSE ms_ticks - wait_started_ms_ticks END AS suspended_ms,
             CASE WHEN wait_resumed_ms_ticks = 0 THEN 0 ELSE ms_ticks - wait_resumed_ms_ticks END AS runnable_ms
      FROM (SELECT server_id, session_id, unnest(workers) FROM server_export WHERE workers IS NOT NULL))"""

WORKER_WAITS_SQL = f"""
WITH {_WORKERS},
r AS (SELECT DISTINCT ON (server_id, snapshot_ts, session_id) * FROM session_requests)
SELECT server_id, snapshot_ts, session_id, worker_id, status, command, state AS worker_state, suspended_ms, runnable_ms, wait_type, wait_time_ms,
       cpu_id, context_switch_count
FROM r JOIN w USING (server_id, snapshot_ts, session_id) WHERE command IS NOT NULL
"""

CPU_PRESSURE_SQL = f"""
WITH {_WORKERS}
SELECT server_id, snapshot_ts, cpu_id, sum(suspended_ms) AS suspended_ms, sum(runnable_ms) AS runnable_ms
FROM w GROUP BY ALL HAVING sum(suspended_ms) + sum(runnable_ms) > 10
"""

BUFFER_USAGE_SQL = """
SELECT server_id, database_id, count(*) AS pages, count(*) FILTER (buffer_pages.is_modified) AS modified_pages, count(*) / 131072 AS cached_gb
FROM database_export WHERE buffer_pages IS NOT NULL AND database_id <> 32767 GROUP BY server_id, database_id
"""

CPU_TIMELINE_SQL = """
WITH b AS (SELECT server_id, unnest(ring_buffer) FROM server_export WHERE ring_buffer IS NOT NULL),
v AS (SELECT *, regexp_extract(record, 'id="([0-9]+)"', 1)::BIGINT AS record_id,
             regexp_extract(record, '<SystemIdle>([0-9]+)', 1)::BIGINT AS idle_pct,
             regexp_extract(record, '<ProcessUtilization>([0-9]+)', 1)::BIGINT AS process_pct
      FROM b WHERE contains(record, '<SystemHealth>'))
SELECT server_id, snapshot_ts, record_id, snapshot_ts + to_milliseconds(record_ticks - ms_ticks) AS event_time, idle_pct, process_pct,
       100 - idle_pct - process_pct AS other_pct,
       1 - row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY record_id DESC) AS position FROM v
"""

PRINCIPAL_ROLES_SQL = """
WITH p AS (SELECT DISTINCT ON (server_id, database_id, principal_id) * FROM principals),
m AS (SELECT server_id, database_id, principal_id, unnest(role_principal_ids) AS role_id FROM p),
r AS (SELECT m.server_id, m.database_id, m.principal_id, string_agg(DISTINCT p.name, ', ' ORDER BY p.name) AS roles
      FROM m JOIN p ON p.server_id = m.server_id AND p.database_id = m.database_id AND p.principal_id = role_id AND p.type = 'R' GROUP BY ALL),
g AS (SELECT server_id, database_id, principal_id, unnest(permissions) AS g FROM p),
t AS (SELECT g.server_id, g.database_id, g.principal_id, g.g.permission_name || '(' || coalesce(p.name, '') || ')' AS text
      FROM g LEFT JOIN p ON p.server_id = g.server_id AND p.database_id = g.database_id AND p.principal_id = g.g.grantor_principal_id),
h AS (SELECT server_id, database_id, principal_id, string_agg(DISTINCT text, ', ' ORDER BY text) AS permissions FROM t GROUP BY ALL)
SELECT server_id, database_id, principal_id, CASE WHEN database_id = 0 THEN 'login' ELSE 'user' END AS kind, name, type, is_disabled,
       coalesce(r.roles, CASE WHEN database_id = 0 THEN 'NO ROLE ASSIGNED' ELSE 'N/A' END) AS roles, coalesce(h.permissions, 'N/A') AS permissions
FROM p LEFT JOIN r USING (server_id, database_id, principal_id) LEFT JOIN h USING (server_id, database_id, principal_id)
WHERE (database_id = 0 AND type IN ('S', 'U', 'G')) OR (database_id > 0 AND principal_id > 4 AND NOT is_fixed_role)
"""

ACCESS_AUDIT_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT ON (server_id, database_id, principal_id) * FROM principals),
l AS (SELECT * FROM p WHERE database_id = 0 AND type IN ('S', 'U', 'G')),
a AS (SELECT server_id, principal_id AS login_id, name AS login_name, database_id, principal_id AS acting FROM l
      UNION ALL SELECT l.server_id, l.principal_id, l.name, p.database_id, p.principal_id
      FROM l JOIN p ON p.server_id = l.server_id AND p.sid = l.sid AND p.database_id <> 0),
e AS (SELECT m.server_id, m.database_id, m.principal_id, m.role_id
      FROM (SELECT server_id, database_id, principal_id, unnest(role_principal_ids) AS role_id FROM p) m
      JOIN p ON p.server_id = m.server_id AND p.database_id = m.database_id AND p.principal_id = m.role_id AND p.type = 'R'),
c AS (SELECT server_id, database_id, principal_id, role_id FROM e
      UNION SELECT c.server_id, c.database_id, c.principal_id, e.role_id
      FROM c JOIN e ON e.server_id = c.server_id AND e.database_id = c.database_id AND e.principal_id = c.role_id),
s AS (SELECT *, acting AS source, true AS is_direct FROM a
      UNION ALL SELECT a.*, role_id, false FROM a JOIN c ON c.server_id = a.server_id AND c.database_id = a.database_id AND c.principal_id = acting),
g AS (SELECT server_id, database_id, principal_id, unnest(permissions).permission_name AS permission_name FROM p)
SELECT s.server_id, login_id AS principal_id, login_name, s.database_id, permission_name, bool_or(is_direct) AS is_direct
FROM s JOIN g ON g.server_id = s.server_id AND g.database_id = s.database_id AND g.principal_id = source
WHERE permission_name IS NOT NULL GROUP BY ALL
"""

_JOB_NAMES = "n AS (SELECT server_id, job_id, arg_max(job_name, instance_id) AS job_name FROM job_history GROUP BY ALL)"

ALERT_REPORT_SQL = f"""
WITH {_JOB_NAMES},
a AS (SELECT server_id, unnest(alerts) FROM server_export WHERE alerts IS NOT NULL),
m AS (SELECT server_id, unnest(alert_messages) FROM server_export WHERE alert_messages IS NOT NULL)
SELECT a.server_id, alert_id, a.name AS alert_name, enabled, severity, a.message_id, m.text AS message, occurrence_count,
       CASE WHEN last_occurrence_date <> 0 THEN strptime(last_occurrence_date || lpad(last_occurrence_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') END
       AS last_occurrence, job_name
FROM a LEFT JOIN m ON m.server_id = a.server_id AND m.message_id = a.message_id AND language_id = 1033
LEFT JOIN n ON n.server_id = a.server_id AND n.job_id = a.job_id
"""

MAIL_LOG_SQL = """
WITH i AS (SELECT server_id, unnest(mail_items) FROM server_export WHERE mail_items IS NOT NULL),
e AS (SELECT server_id, unnest(mail_events) FROM server_export WHERE mail_events IS NOT NULL)
SELECT i.* REPLACE (CASE sent_status WHEN 0 THEN 'Unsent' WHEN 1 THEN 'Sent' WHEN 3 THEN 'Retrying' ELSE 'Failed' END AS sent_status), event_id,
       coalesce(description, 'N/A') AS error_description
FROM i LEFT JOIN e ON e.server_id = i.server_id AND e.mailitem_id = i.mailitem_id AND event_type IS DISTINCT FROM 'information'
"""
