"""Wait and latch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import waits
from fleetlens.sources.readers import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "wait_samples"), read_table(spark, tables_dir, "wait_kinds")


def run_top_waits(spark: SparkSession, tables_dir: str, threshold: int = 95) -> DataFrame:
    return waits.top_waits(*_inputs(spark, tables_dir), threshold=threshold)


def run_wait_deltas(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return waits.wait_deltas(*_inputs(spark, tables_dir), k=k)


def run_latch_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.latch_deltas(read_table(spark, tables_dir, "wait_samples"))


def run_latch_share(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return waits.latch_share(read_table(spark, tables_dir, "wait_samples"), k=k)


def run_wait_class_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return waits.wait_class_trend(*_inputs(spark, tables_dir))


# Clean samples: trimmed type names, one row per server, sample and type.
_CLEAN_WAITS = r"""
WITH s AS (
  SELECT server_id, snapshot_ts, regexp_replace(wait_type, '\s+$', '') AS wait_type,
         any_value(kind) AS kind, any_value(waiting_tasks_count) AS waiting_tasks_count,
         any_value(wait_time_ms) AS wait_time_ms, any_value(max_wait_time_ms) AS max_wait_time_ms,
         any_value(signal_wait_time_ms) AS signal_wait_time_ms
  FROM wait_samples GROUP BY 1, 2, 3),
idle AS (SELECT regexp_replace(wait_type, '\s+$', '') AS wait_type FROM wait_kinds WHERE is_idle)
"""

TOP_WAITS_SQL = _CLEAN_WAITS + """,
f AS (SELECT * FROM s WHERE kind = 'WAIT' AND waiting_tasks_count > 0
      AND wait_type NOT IN (SELECT wait_type FROM idle)),
r AS (SELECT *,
        row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY wait_time_ms DESC, wait_type) AS rank,
        sum(wait_time_ms) OVER (PARTITION BY server_id, snapshot_ts) AS total,
        coalesce(sum(wait_time_ms) OVER (PARTITION BY server_id, snapshot_ts ORDER BY wait_time_ms DESC, wait_type
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM f)
SELECT server_id, snapshot_ts, wait_type, rank::INT AS rank,
       wait_time_ms / 1000 AS wait_s, signal_wait_time_ms / 1000 AS signal_s,
       wait_time_ms / 1000 - signal_wait_time_ms / 1000 AS resource_s,
       wait_time_ms / 1000 / waiting_tasks_count AS avg_wait_s,
       signal_wait_time_ms / 1000 / waiting_tasks_count AS avg_signal_s,
       (wait_time_ms / 1000 - signal_wait_time_ms / 1000) / waiting_tasks_count AS avg_resource_s,
       waiting_tasks_count, 100 * wait_time_ms / total AS pct
FROM r WHERE before * 100 < 95 * total
"""

# Consecutive-sample changes of every type, before any kind or idle filter: with each counter's own restart (d), and the server's (e).
_WAIT_CHANGES = _CLEAN_WAITS + """,
snaps AS (SELECT DISTINCT server_id, snapshot_ts FROM s),
pairs AS (SELECT server_id, snapshot_ts,
                 lag(snapshot_ts) OVER (PARTITION BY server_id ORDER BY snapshot_ts) AS prev_snapshot_ts FROM snaps),
j AS (SELECT c.*, p.prev_snapshot_ts, b.wait_type IS NOT NULL AS seen,
             coalesce(b.waiting_tasks_count, 0) AS p_tasks, coalesce(b.wait_time_ms, 0) AS p_wait,
             CASE WHEN b.wait_type IS NULL THEN 0 ELSE b.signal_wait_time_ms END AS p_signal
      FROM s c JOIN pairs p USING (server_id, snapshot_ts)
      LEFT JOIN s b ON b.server_id = c.server_id AND b.snapshot_ts = p.prev_snapshot_ts AND b.wait_type = c.wait_type
      WHERE p.prev_snapshot_ts IS NOT NULL),
ch AS (SELECT *, (waiting_tasks_count < p_tasks OR wait_time_ms < p_wait) AS was_reset FROM j),
d AS (SELECT server_id, snapshot_ts, prev_snapshot_ts, wait_type, kind, max_wait_time_ms, was_reset,
        waiting_tasks_count - CASE WHEN waiting_tasks_count < p_tasks THEN 0 ELSE p_tasks END AS delta_tasks,
        wait_time_ms - CASE WHEN wait_time_ms < p_wait THEN 0 ELSE p_wait END AS delta_wait_ms
      FROM ch),
e AS (SELECT server_id, snapshot_ts, prev_snapshot_ts, wait_type, kind, max_wait_time_ms, restarted AS was_reset,
        CASE WHEN restarted THEN waiting_tasks_count ELSE waiting_tasks_count - p_tasks END AS delta_tasks,
        CASE WHEN restarted THEN wait_time_ms ELSE wait_time_ms - p_wait END AS delta_wait_ms,
        CASE WHEN restarted THEN signal_wait_time_ms ELSE signal_wait_time_ms - p_signal END AS delta_signal_ms
      FROM (SELECT *, bool_or(was_reset) OVER (PARTITION BY server_id, snapshot_ts) AS restarted FROM ch))
"""

WAIT_DELTAS_SQL = _WAIT_CHANGES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY delta_wait_ms DESC, wait_type) AS rank
      FROM e WHERE kind = 'WAIT' AND wait_type NOT IN (SELECT wait_type FROM idle) AND delta_tasks + delta_wait_ms > 0)
SELECT server_id, snapshot_ts, prev_snapshot_ts, wait_type, rank::INT AS rank, delta_tasks, delta_wait_ms,
       delta_signal_ms, max_wait_time_ms, was_reset
FROM r WHERE rank <= 10
"""

LATCH_DELTAS_SQL = _WAIT_CHANGES + """
SELECT server_id, snapshot_ts, prev_snapshot_ts, wait_type AS latch_class, delta_wait_ms,
       delta_tasks AS delta_requests, was_reset
FROM d WHERE kind = 'LATCH' AND wait_type <> 'BUFFER' AND (delta_wait_ms > 0 OR delta_tasks > 0)
"""

WAIT_CLASS_TREND_SQL = _WAIT_CHANGES + """,
k AS (SELECT regexp_replace(wait_type, '\\s+$', '') AS wait_type, any_value(wait_class) AS wait_class
      FROM wait_kinds GROUP BY 1)
SELECT server_id, CAST(snapshot_ts AS DATE) AS day, coalesce(k.wait_class, 'OTHER') AS wait_class,
       sum(delta_wait_ms)::BIGINT AS delta_wait_ms, sum(delta_tasks)::BIGINT AS delta_tasks,
       count(*) FILTER (WHERE was_reset)::BIGINT AS resets
FROM d LEFT JOIN k USING (wait_type)
WHERE d.wait_type NOT IN (SELECT wait_type FROM idle)
GROUP BY 1, 2, 3
"""

LATCH_SHARE_SQL = _CLEAN_WAITS + """,
l AS (SELECT *, sum(wait_time_ms) OVER (PARTITION BY server_id, snapshot_ts) AS total
      FROM s WHERE kind = 'LATCH' AND wait_type <> 'BUFFER'),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts ORDER BY wait_time_ms DESC, wait_type) AS rank
      FROM l WHERE wait_time_ms > 0)
SELECT server_id, snapshot_ts, wait_type AS latch_class, rank::INT AS rank, wait_time_ms / 1000 AS wait_s,
       waiting_tasks_count,
       CASE WHEN waiting_tasks_count <> 0 THEN wait_time_ms / waiting_tasks_count END AS avg_wait_ms,
       CASE WHEN total = 0 THEN 0.0 ELSE 100 * wait_time_ms / total END AS pct
FROM r WHERE rank <= 5
"""
