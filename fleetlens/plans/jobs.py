"""Job history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import jobs as ops
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_table
from fleetlens.sources.store import merge_ranges


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_history")


def run_assign_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.assign_job_runs(_history(spark, tables_dir))


def run_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.job_status(_history(spark, tables_dir))


def run_job_property_sheet(spark: SparkSession, tables_dir: str, keep_nulls: bool = False) -> DataFrame:
    return ops.job_property_sheet(_history(spark, tables_dir), keep_nulls)


def run_job_step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.job_step_report(_history(spark, tables_dir))


def latest_run_day(history: DataFrame):
    """The calendar day of the latest outcome row, the default day of a timeline."""
    return ops.decode_history(history.filter(F.col("step_id") == 0)).agg(F.max(F.to_date("run_start"))).first()[0]


def run_job_timeline(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    history = _history(spark, tables_dir)
    return ops.job_timeline(history, day if day is not None else latest_run_day(history))


def run_split_job_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.split_job_messages(_history(spark, tables_dir))


def merge_job_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Upsert decoded job history into the stored table at ``path`` on ``instance_id``.

    The table is parted by ranges of the key, and a batch reads and writes only
    the ranges it touches.  A re-sent instance replaces its stored row.
    """
    batch = ops.decode_history(history.dropDuplicates(["instance_id"])).withColumn(
        "id_range", F.shiftright("instance_id", 20))
    return merge_ranges(spark, batch, path, ["instance_id"], ["id_range"])


def run_slow_job_runs(spark: SparkSession, tables_dir: str, factor: float = 2.0, min_runs: int = 5) -> DataFrame:
    return ops.slow_job_runs(_history(spark, tables_dir), factor=factor, min_runs=min_runs)


def run_merge_job_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    stored = merge_job_history(spark, _history(spark, tables_dir), path or new_table_root(spark, "job_history"))
    return stored.select("instance_id", "server_id", "job_id", "step_id", "run_start", "duration_s", "status_text")


_DECODED = """
WITH h AS (SELECT *,
  CASE WHEN run_date > 0 THEN TRY_CAST(make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                                                      run_time // 10000, run_time // 100 % 100, run_time % 100)
                                   AS TIMESTAMP) END AS run_start,
  (run_duration // 10000) * 3600 + (run_duration // 100 % 100) * 60 + run_duration % 100 AS duration_s,
  CASE run_status WHEN 0 THEN 'failed' WHEN 1 THEN 'succeeded' WHEN 2 THEN 'retry' WHEN 3 THEN 'canceled'
                  ELSE CAST(run_status AS VARCHAR) END AS status_text
  FROM job_history)
"""

ASSIGN_JOB_RUNS_SQL = """
SELECT a.instance_id, a.server_id, a.job_id, a.step_id, o.instance_id AS run_instance_id,
       o.operator_emailed AS notified
FROM job_history a
LEFT JOIN LATERAL (SELECT instance_id, operator_emailed FROM job_history b
                   WHERE b.server_id = a.server_id AND b.job_id = a.job_id AND b.step_id = 0
                     AND b.instance_id >= a.instance_id ORDER BY b.instance_id LIMIT 1) o ON true
"""

JOB_STATUS_SQL = _DECODED + """,
last AS (SELECT DISTINCT ON (server_id, job_id) server_id, job_id, run_start, status_text, message FROM h
         WHERE step_id = 0 ORDER BY server_id, job_id, instance_id DESC)
SELECT g.server_id, g.job_id, g.job_name, g.steps, g.runs, l.run_start AS last_run_start,
       l.status_text AS last_status, l.message AS last_message
FROM (SELECT server_id, job_id, arg_max(job_name, instance_id) AS job_name,
             count(DISTINCT step_id) FILTER (WHERE step_id > 0) AS steps,
             count(*) FILTER (WHERE step_id = 0) AS runs FROM h GROUP BY 1, 2) g
LEFT JOIN last l USING (server_id, job_id)
"""

JOB_STEP_REPORT_SQL = _DECODED + """
SELECT server_id, job_id, step_id, arg_max(step_name, instance_id) AS step_name,
       arg_max(run_start, instance_id) AS last_run_start, arg_max(duration_s, instance_id) AS last_duration_s,
       arg_max(status_text, instance_id) AS last_outcome, count(*) AS runs
FROM h WHERE step_id > 0 GROUP BY 1, 2, 3
"""

SPLIT_JOB_MESSAGES_SQL = r"""
WITH c AS (SELECT instance_id,
             replace(replace(replace(regexp_replace(message, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'),
                     '<', '＜'), '>', '＞'), '&', '＆') AS m FROM job_history WHERE message IS NOT NULL),
s AS (SELECT instance_id, string_split(replace(replace(replace(replace(m, '[SQLSTATE 01000]', chr(1)), ';', chr(1)),
                                                     '|', chr(1)), 'Command:', chr(1) || 'Command:'), chr(1)) AS parts
      FROM c),
u AS (SELECT instance_id, unnest(parts) AS p, generate_subscripts(parts, 1) AS i FROM s),
t AS (SELECT instance_id, i, regexp_replace(p, '^\s+|\s+$', '', 'g') AS part FROM u)
SELECT instance_id, row_number() OVER (PARTITION BY instance_id ORDER BY i)::INT AS part_no, part
FROM t WHERE length(part) > 0
"""

MERGE_JOB_HISTORY_SQL = _DECODED + """
SELECT instance_id, server_id, job_id, step_id, run_start, duration_s, status_text FROM h
"""

# Runs at least twice their job's mean duration (jobs with five or more timed runs), stated independently.
SLOW_JOB_RUNS_SQL = _DECODED + """,
r AS (SELECT * FROM h WHERE step_id = 0),
j AS (SELECT server_id, job_id, avg(duration_s) AS job_mean_s, count(duration_s) AS job_runs FROM r
      GROUP BY 1, 2 HAVING count(duration_s) >= 5 AND avg(duration_s) > 0)
SELECT r.server_id, r.job_id, r.job_name, r.instance_id, r.run_start, r.status_text, r.duration_s, j.job_mean_s,
       j.job_runs, r.duration_s / j.job_mean_s AS ratio
FROM r JOIN j USING (server_id, job_id) WHERE r.duration_s >= 2.0 * j.job_mean_s
"""
