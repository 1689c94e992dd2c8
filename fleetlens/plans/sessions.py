"""Session, blocking, transaction and lock jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import rstrip_ws, unsigned_32
from fleetlens.operators import sessions as ops
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_table
from fleetlens.sources.store import upsert


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_requests")


def run_active_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.active_requests(_sessions(spark, tables_dir), read_table(spark, tables_dir, "sql_texts"))


def run_blocking_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.blocking_sessions(_sessions(spark, tables_dir))


def run_blocking_chains(spark: SparkSession, tables_dir: str, max_depth: int = 100) -> DataFrame:
    return ops.blocking_chains(_sessions(spark, tables_dir), max_depth=max_depth)


def run_blocking_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.blocking_incidents(_sessions(spark, tables_dir))


def run_session_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_waits(_sessions(spark, tables_dir))


def run_open_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.open_transactions(_sessions(spark, tables_dir))


def run_session_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_inventory(_sessions(spark, tables_dir))


def run_lock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lock_summary(_sessions(spark, tables_dir))


def run_filter_locks(spark: SparkSession, tables_dir: str, mode: str | None = None, kind: str | None = None,
                     any_id: int | None = None, client: str | None = None) -> DataFrame:
    return ops.filter_locks(_sessions(spark, tables_dir), mode=mode, kind=kind, any_id=any_id, client=client)


def run_locate_locks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.locate_locks(_sessions(spark, tables_dir))


def load_session_snapshots(spark: SparkSession, sessions: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store session snapshots and their flattened locks, keyed by server, sample and session.

    Both tables are partitioned by sample date and upserted on their keys, so
    reloading the same snapshots leaves them unchanged.  Returns both stored
    tables.
    """
    s = (ops.clean_sessions(sessions)
         .withColumn("host_name", rstrip_ws("host_name"))
         .withColumn("elapsed_ms", unsigned_32("total_elapsed_time_ms"))
         .withColumn("lock_count", F.coalesce(F.size("held_locks"), F.lit(0)).cast("int"))
         .withColumn("snapshot_date", F.to_date("snapshot_ts")))
    locks = (ops.lock_rows(sessions).select(*ops.SESSION_KEY, "position", *ops.LOCK_FIELDS)
             .withColumn("snapshot_date", F.to_date("snapshot_ts")))
    stored_sessions = upsert(spark, s.drop("held_locks"), f"{out_dir}/sessions", ops.SESSION_KEY, ["snapshot_date"])
    stored_locks = upsert(spark, locks, f"{out_dir}/locks", [*ops.SESSION_KEY, "position"], ["snapshot_date"])
    return stored_sessions, stored_locks


def run_load_session_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or new_table_root(spark, "session_snapshots")
    stored, _ = load_session_snapshots(spark, _sessions(spark, tables_dir), target)
    return stored.select(*ops.SESSION_KEY, "blocking_session_id", "host_name", "elapsed_ms", "lock_count")


_S = """
WITH s AS (SELECT DISTINCT ON (server_id, snapshot_ts, session_id) * FROM session_requests)
"""

_CHAINS = """
WITH RECURSIVE s AS (SELECT DISTINCT ON (server_id, snapshot_ts, session_id) server_id, snapshot_ts, session_id,
                                         blocking_session_id FROM session_requests),
walk AS (
  SELECT server_id, snapshot_ts, session_id AS start, blocking_session_id AS cur, 1 AS depth, [session_id] AS seen
  FROM s WHERE blocking_session_id > 0
  UNION ALL
  SELECT w.server_id, w.snapshot_ts, w.start, n.blocking_session_id, w.depth + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN s n ON n.server_id = w.server_id AND n.snapshot_ts = w.snapshot_ts AND n.session_id = w.cur
  WHERE n.blocking_session_id > 0 AND NOT list_contains(w.seen, w.cur) AND w.depth < 100),
last AS (SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts, start ORDER BY depth DESC) AS rn FROM walk),
f AS (SELECT l.*, list_contains(l.seen, l.cur) AS cyc,
             (n.session_id IS NULL OR coalesce(n.blocking_session_id, 0) <= 0) AS term
      FROM last l LEFT JOIN s n ON n.server_id = l.server_id AND n.snapshot_ts = l.snapshot_ts
                                AND n.session_id = l.cur
      WHERE rn = 1),
chains AS (SELECT server_id, snapshot_ts, start AS session_id,
                  CASE WHEN NOT cyc AND term THEN cur END::INT AS root_session_id,
                  CASE WHEN NOT cyc AND term THEN depth END::INT AS depth, cyc AS in_cycle FROM f)
"""

BLOCKING_CHAINS_SQL = _CHAINS + "SELECT * FROM chains"

BLOCKING_INCIDENTS_SQL = _CHAINS + """,
n AS (SELECT server_id, snapshot_ts, row_number() OVER (PARTITION BY server_id ORDER BY snapshot_ts) AS idx
      FROM (SELECT DISTINCT server_id, snapshot_ts FROM s)),
p AS (SELECT server_id, snapshot_ts, root_session_id, count(*) AS blocked FROM chains
      WHERE root_session_id IS NOT NULL GROUP BY 1, 2, 3),
i AS (SELECT p.*, idx - row_number() OVER (PARTITION BY server_id, root_session_id ORDER BY idx) AS island
      FROM p JOIN n USING (server_id, snapshot_ts))
SELECT server_id, root_session_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
       count(*) AS samples, max(blocked) AS max_blocked
FROM i GROUP BY server_id, root_session_id, island
"""

ACTIVE_REQUESTS_SQL = _S + """,
b AS (SELECT DISTINCT server_id, snapshot_ts, blocking_session_id AS session_id FROM s WHERE blocking_session_id > 0),
t AS (SELECT DISTINCT ON (server_id, sql_handle) server_id, sql_handle, text FROM sql_texts),
x AS (SELECT s.*, b.session_id IS NOT NULL AS is_blocker FROM s LEFT JOIN b USING (server_id, snapshot_ts, session_id))
SELECT server_id, snapshot_ts, session_id, blocking_session_id, is_blocker, command, wait_type, wait_time_ms,
       CASE WHEN total_elapsed_time_ms < 0 THEN total_elapsed_time_ms + 4294967296 ELSE total_elapsed_time_ms END
         AS elapsed_ms, granted_memory_kb,
       CASE WHEN t.text IS NULL THEN NULL WHEN statement_end_offset = -1
            THEN substring(t.text, statement_start_offset // 2 + 1)
            ELSE substring(t.text, statement_start_offset // 2 + 1,
                           greatest((statement_end_offset - statement_start_offset) // 2, 0)) END AS statement_text
FROM x LEFT JOIN t USING (server_id, sql_handle)
WHERE is_user_process AND NOT is_collector AND (command IS NOT NULL OR is_blocker)
"""

BLOCKING_SESSIONS_SQL = _S + """,
b AS (SELECT DISTINCT server_id, snapshot_ts, blocking_session_id AS session_id FROM s WHERE blocking_session_id > 0)
SELECT server_id, snapshot_ts, session_id, 'blocked' AS role, blocking_session_id, status, wait_type
FROM s WHERE blocking_session_id > 0
UNION ALL
SELECT server_id, snapshot_ts, session_id, 'blocker', blocking_session_id, status, wait_type
FROM s SEMI JOIN b USING (server_id, snapshot_ts, session_id)
"""

OPEN_TRANSACTIONS_SQL = _S + """
SELECT server_id, snapshot_ts, session_id, database_id, open_transaction_count,
       (epoch_us(snapshot_ts) - epoch_us(transaction_begin_ts)) // 1000000 AS age_s,
       CASE WHEN age_s >= 3600 THEN 'h' WHEN age_s >= 60 THEN 'min' ELSE 's' END AS age_unit,
       CASE WHEN age_s >= 3600 THEN age_s // 3600 WHEN age_s >= 60 THEN age_s // 60 ELSE age_s END AS age_value,
       (epoch_us(snapshot_ts) - epoch_us(least(last_read_ts, last_write_ts))) // 1000000 AS idle_s, login_name
FROM s WHERE open_transaction_count > 0 AND transaction_begin_ts IS NOT NULL
"""

SESSION_INVENTORY_SQL = _S + r"""
SELECT server_id, login_name, regexp_replace(host_name, '\s+$', '') AS host_name, program_name,
       client_net_address, count(*) AS sessions, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       count(command) AS commands
FROM s WHERE is_user_process GROUP BY 1, 2, 3, 4, 5
"""

_LOCKS = _S + """,
l AS (SELECT server_id, snapshot_ts, session_id, database_id, last_read_ts, last_write_ts,
             generate_subscripts(held_locks, 1) AS position, unnest(held_locks) AS k FROM s),
lk AS (SELECT * EXCLUDE (k), k.resource_type, rtrim(k.resource_description) AS resource_description,
              k.request_mode, k.request_status, k.object_id, k.index_id FROM l)
"""

LOCK_SUMMARY_SQL = _LOCKS + """
SELECT server_id, snapshot_ts, session_id, database_id, resource_type, request_mode, request_status, object_id,
       index_id, count(*) AS locks, max(last_read_ts) AS last_read_ts, max(last_write_ts) AS last_write_ts
FROM lk GROUP BY ALL
"""

FILTER_LOCKS_SQL = _LOCKS + """
SELECT server_id, snapshot_ts, session_id, position::INT AS position, database_id, resource_type,
       resource_description, request_mode, request_status, object_id, index_id
FROM lk
"""

LOCATE_LOCKS_SQL = _LOCKS + """,
d AS (SELECT *, rtrim(left(resource_description, 32)) AS d FROM lk)
SELECT server_id, snapshot_ts, session_id, position::INT AS position, resource_type,
       CASE WHEN resource_type IN ('PAGE', 'RID') AND d IS NOT NULL THEN split_part(d, ':', 1) ELSE '' END AS file_id,
       CASE WHEN resource_type IN ('PAGE', 'RID') AND d IS NOT NULL THEN split_part(d, ':', 2) ELSE '' END AS page_id,
       CASE WHEN resource_type = 'RID' AND d IS NOT NULL THEN split_part(d, ':', 3) ELSE '' END AS row_id
FROM d
"""

LOAD_SESSION_SNAPSHOTS_SQL = _S + r"""
SELECT server_id, snapshot_ts, session_id, blocking_session_id, regexp_replace(host_name, '\s+$', '') AS host_name,
       CASE WHEN total_elapsed_time_ms < 0 THEN total_elapsed_time_ms + 4294967296 ELSE total_elapsed_time_ms END
         AS elapsed_ms, coalesce(len(held_locks), 0)::INT AS lock_count
FROM s
"""

# What sessions wait on per sample, stated independently of the DataFrame code.
SESSION_WAITS_SQL = _S + r"""
SELECT server_id, snapshot_ts, regexp_replace(wait_type, '\s+$', '') AS wait_type, count(*) AS sessions,
       count(*) FILTER (WHERE blocking_session_id > 0) AS blocked, sum(wait_time_ms) AS total_wait_ms,
       max(wait_time_ms) AS max_wait_ms
FROM s WHERE wait_type IS NOT NULL AND NOT coalesce(is_collector, false)
GROUP BY 1, 2, 3
"""
