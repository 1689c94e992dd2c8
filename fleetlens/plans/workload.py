"""Workload jobs over cached-statement statistics and batch texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import workload
from fleetlens.operators.common import latest_per
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_table
from fleetlens.sources.store import merge_ranges, read_ranges


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "query_stats")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sql_texts")


def run_cpu_share(spark: SparkSession, tables_dir: str, min_pct: float = 1) -> DataFrame:
    return workload.cpu_share(_stats(spark, tables_dir), min_pct=min_pct)


def run_adhoc_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.adhoc_share(_stats(spark, tables_dir))


def run_plan_parallelism(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.plan_parallelism(_stats(spark, tables_dir))


def run_top_queries(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return workload.top_queries(_stats(spark, tables_dir), _texts(spark, tables_dir), k=k)


def run_top_with_ties(spark: SparkSession, tables_dir: str, metric: str = "total_worker_time",
                      k: int = 5) -> DataFrame:
    return workload.statement_top_with_ties(_stats(spark, tables_dir), metric=metric, k=k)


def run_union_of_leaders(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return workload.union_of_leaders(_stats(spark, tables_dir), k=k).select(
        "server_id", "snapshot_ts", *workload.STATEMENT, "by_cpu", "by_io", "by_exec")


def run_heavy_queries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return workload.heavy_queries(_stats(spark, tables_dir), k=k)


def run_weighted_heavy_queries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return workload.weighted_heavy_queries(_stats(spark, tables_dir), k=k)


def run_search_queries(spark: SparkSession, tables_dir: str, pattern: str | None = "select",
                       handle: str | None = None, limit: int = 1000) -> DataFrame:
    return workload.search_queries(_stats(spark, tables_dir), _texts(spark, tables_dir), pattern=pattern,
                                   handle=handle, limit=limit)


def run_statement_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.statement_deltas(_stats(spark, tables_dir))


def run_query_regressions(spark: SparkSession, tables_dir: str, factor: float = 2.0,
                          min_executions: int = 1) -> DataFrame:
    return workload.query_regressions(_stats(spark, tables_dir), factor=factor, min_executions=min_executions)


def run_extract_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.extract_statements(_stats(spark, tables_dir), _texts(spark, tables_dir))


STATEMENT_STATE_KEY = ["server_id", "plan_handle", "statement_start_offset", "statement_end_offset"]
SERVER_GROUPS = 32  # parts of the stored table: files and folders of a merge must not grow with the fleet


def merge_query_stats(spark: SparkSession, samples: DataFrame, path: str) -> DataFrame:
    """Upsert cumulative statement samples into the current-state table at ``path``.

    Per statement the newest sample wins and ``first_seen_ts`` is the earliest
    sample ever merged, so merging samples in any order, or twice, gives the
    same table.  A batch is reduced to one row per statement before it is
    stored.  The table is partitioned by ``server_group``, the server's id modulo
    a fixed number.
    """
    batch = samples.withColumn("first_seen_ts", F.col("snapshot_ts")).withColumn(
        "server_group", F.pmod("server_id", F.lit(SERVER_GROUPS)).cast("int"))
    return merge_ranges(spark, _fold_statements(batch).select(*batch.columns), path, STATEMENT_STATE_KEY, ["server_group"],
                        combine=_fold_statements)


def _fold_statements(rows: DataFrame) -> DataFrame:
    """One row per statement: its newest sample and when it was first seen."""
    latest = F.max_by(F.struct(*[c for c in rows.columns if c != "first_seen_ts"]), "snapshot_ts").alias("_l")
    folded = rows.groupBy(*STATEMENT_STATE_KEY).agg(latest, F.min("first_seen_ts").alias("first_seen_ts"))
    return folded.select("_l.*", "first_seen_ts")


def read_stored_statements(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Statements of the table at ``path`` whose newest sample lies in ``[start, end)``.

    By default all that were no longer sampled on the latest sample's day.
    """
    current = read_ranges(spark, path)
    if end is None:
        end = current.agg(F.date_trunc("day", F.max("snapshot_ts"))).first()[0]
    ts = F.col("snapshot_ts")
    current = current.filter(ts < F.lit(end).cast("timestamp_ntz"))
    return current if start is None else current.filter(ts >= F.lit(start).cast("timestamp_ntz"))


def run_read_stored_statements(spark: SparkSession, tables_dir: str, start=None, end=None, path: str | None = None) -> DataFrame:
    """Merge one sample day after the other into a stored table, then read it back by time range."""
    path, stats = path or new_table_root(spark, "query_stats_state"), _stats(spark, tables_dir)
    day = F.to_date("snapshot_ts")
    days = [d for d, in stats.select(day.alias("day")).distinct().orderBy("day").collect()]  # one row a day
    for date in days:
        merge_query_stats(spark, stats.filter(day == F.lit(date)), path)
    return (read_stored_statements(spark, path, start, end) if days else stats).select(
        *STATEMENT_STATE_KEY, "snapshot_ts", "query_hash", "execution_count", "total_worker_time", "total_elapsed_time",
        "total_logical_reads")


def run_merge_query_stats(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    target = path or new_table_root(spark, "query_stats_state")
    stored = merge_query_stats(spark, _stats(spark, tables_dir), target)
    return stored.select(*STATEMENT_STATE_KEY, "snapshot_ts", "first_seen_ts", "query_hash", "execution_count",
                         "total_worker_time", "total_elapsed_time", "total_logical_reads")


def workload_report(spark: SparkSession, stats: DataFrame, texts: DataFrame, out_dir: str,
                    k_heavy: int = 5, k_top: int = 100) -> DataFrame:
    """Whole workload job on each server's latest sample.

    Writes the ad hoc share, the top statements by elapsed time and the heavy
    statements as Parquet tables under ``out_dir`` (which must not hold them
    yet; nothing is overwritten) and returns the heavy statements read back
    from storage.
    """
    latest = latest_per(workload.clean_stats(stats))
    workload.adhoc_share(latest).write.mode("errorifexists").parquet(f"{out_dir}/adhoc_share")
    workload.top_queries(latest, texts, k=k_top).write.mode("errorifexists").parquet(f"{out_dir}/top_queries")
    workload.heavy_queries(latest, k=k_heavy).write.mode("errorifexists").parquet(f"{out_dir}/heavy_queries")
    return spark.read.parquet(f"{out_dir}/heavy_queries")


def run_workload_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or new_table_root(spark, "workload_report")
    heavy = workload_report(spark, _stats(spark, tables_dir), _texts(spark, tables_dir), target)
    return heavy.select("server_id", "snapshot_ts", "plan_handle", "statement_start_offset", "rank", "score",
                        "cpu_s", "io_mb")


_STATS = """
WITH q AS (SELECT DISTINCT ON (server_id, snapshot_ts, plan_handle, statement_start_offset, statement_end_offset) *
           FROM query_stats),
t AS (SELECT DISTINCT ON (server_id, sql_handle) server_id, sql_handle, text FROM sql_texts)
"""

_CUT = """CASE WHEN t.text IS NULL THEN NULL WHEN statement_end_offset = -1
                THEN substring(t.text, statement_start_offset // 2 + 1)
                ELSE substring(t.text, statement_start_offset // 2 + 1,
                               greatest((statement_end_offset - statement_start_offset) // 2, 0)) END"""

CPU_SHARE_SQL = _STATS + """,
d AS (SELECT server_id, snapshot_ts, database_id, sum(total_worker_time)::BIGINT AS cpu_time FROM q GROUP BY 1, 2, 3),
p AS (SELECT *, 100 * cpu_time / sum(cpu_time) OVER (PARTITION BY server_id, snapshot_ts) AS pct FROM d)
SELECT * FROM p WHERE pct > 1
"""

ADHOC_SHARE_SQL = """
WITH g AS (SELECT DISTINCT server_id, snapshot_ts FROM query_stats),
p AS (SELECT DISTINCT ON (server_id, snapshot_ts, plan_handle) * FROM query_stats
      WHERE cacheobjtype = 'Compiled Plan' AND objtype = 'Adhoc'),
a AS (SELECT server_id, snapshot_ts, count(*) AS plans, count(*) FILTER (WHERE usecounts = 1) AS single_plans,
             sum(size_in_bytes) AS bytes, coalesce(sum(size_in_bytes) FILTER (WHERE usecounts = 1), 0) AS sbytes
      FROM p GROUP BY 1, 2)
SELECT g.server_id, g.snapshot_ts, coalesce(plans, 0)::BIGINT AS plans, coalesce(single_plans, 0)::BIGINT AS single_plans,
       coalesce(bytes, 0) / 2 ^ 30 AS total_gb, 100 * single_plans / plans AS pct_count, 100 * sbytes / bytes AS pct_bytes
FROM g LEFT JOIN a USING (server_id, snapshot_ts)
"""

PLAN_PARALLELISM_SQL = """
WITH p AS (SELECT DISTINCT ON (server_id, snapshot_ts, plan_handle) * FROM query_stats WHERE query_plan IS NOT NULL),
x AS (SELECT server_id, snapshot_ts, size_in_bytes, contains(query_plan, 'Parallel="1"') AS is_parallel,
             regexp_extract(query_plan, 'NonParallelPlanReason="([^"]*)"', 1) AS r,
             coalesce(TRY_CAST(regexp_extract(query_plan, 'DegreeOfParallelism="([^"]*)"', 1) AS INT), 0) AS dop
      FROM p)
SELECT server_id, snapshot_ts, is_parallel,
       CASE WHEN length(r) = 0 OR length(r) > 100 THEN 'other' ELSE r END AS reason, dop,
       count(*) AS plans, sum(size_in_bytes) / 1048576 AS mb
FROM x GROUP BY ALL
"""

TOP_QUERIES_SQL = _STATS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts
                                   ORDER BY total_elapsed_time DESC, plan_handle, statement_start_offset) AS rank
      FROM q)
SELECT server_id, snapshot_ts, plan_handle, statement_start_offset, statement_end_offset, rank::INT AS rank,
       """ + _CUT + """ AS statement_text, usecounts, execution_count,
       total_elapsed_time // 1000000 AS elapsed_s, total_worker_time // 1000000 AS cpu_s,
       size_in_bytes / 1048576 AS plan_mb, total_logical_reads, total_logical_writes, total_physical_reads
FROM r LEFT JOIN t USING (server_id, sql_handle) WHERE rank <= 100
"""

TOP_WITH_TIES_SQL = _STATS + """,
r AS (SELECT *, rank() OVER (PARTITION BY server_id, snapshot_ts ORDER BY total_worker_time DESC) AS rank
      FROM q WHERE total_worker_time IS NOT NULL)
SELECT server_id, snapshot_ts, plan_handle, statement_start_offset, statement_end_offset,
       total_worker_time AS metric, rank::INT AS rank
FROM r WHERE rank <= 5
"""

_LEADERS = _STATS + """,
r AS (SELECT *,
        rank() OVER (PARTITION BY server_id, snapshot_ts ORDER BY total_worker_time DESC) <= 5 AS by_cpu,
        rank() OVER (PARTITION BY server_id, snapshot_ts ORDER BY total_logical_reads + total_logical_writes DESC) <= 5
          AS by_io,
        rank() OVER (PARTITION BY server_id, snapshot_ts ORDER BY execution_count DESC) <= 5 AS by_exec
      FROM q),
lead AS (SELECT * FROM r WHERE by_cpu OR by_io OR by_exec)
"""

UNION_OF_LEADERS_SQL = _LEADERS + """
SELECT server_id, snapshot_ts, plan_handle, statement_start_offset, statement_end_offset, by_cpu, by_io, by_exec
FROM lead
"""

HEAVY_QUERIES_SQL = _LEADERS + """,
s AS (SELECT *,
        (row_number() OVER (PARTITION BY server_id, snapshot_ts
                            ORDER BY total_worker_time DESC, plan_handle, statement_start_offset)
       + row_number() OVER (PARTITION BY server_id, snapshot_ts
                            ORDER BY total_logical_reads + total_logical_writes DESC, plan_handle, statement_start_offset)
       + row_number() OVER (PARTITION BY server_id, snapshot_ts
                            ORDER BY execution_count DESC, plan_handle, statement_start_offset))::BIGINT AS score
      FROM lead),
k AS (SELECT *, row_number() OVER (PARTITION BY server_id, snapshot_ts
                                   ORDER BY score, plan_handle, statement_start_offset) AS rank FROM s)
SELECT server_id, snapshot_ts, plan_handle, statement_start_offset, rank::INT AS rank, score, execution_count,
       total_worker_time / 1e6 AS cpu_s, (total_logical_reads + total_logical_writes) * 8 / 1024 AS io_mb,
       total_worker_time / 1e6 / nullif(execution_count, 0) AS avg_cpu_s,
       (total_logical_reads + total_logical_writes) * 8 / 1024 / nullif(execution_count, 0) AS avg_io_mb,
       max_worker_time, 500 * ln(total_worker_time / 1e6 + 1) AS x,
       100 * ln((total_logical_reads + total_logical_writes) * 8 / 1024 + 1) AS y,
       5 * ln(execution_count + 10) AS size
FROM k WHERE rank <= 5
"""

EXTRACT_STATEMENTS_SQL = """
WITH t AS (SELECT DISTINCT ON (server_id, sql_handle) server_id, sql_handle, text FROM sql_texts),
k AS (SELECT DISTINCT server_id, sql_handle, statement_start_offset, statement_end_offset FROM query_stats)
SELECT server_id, sql_handle, statement_start_offset, statement_end_offset, """ + _CUT + """ AS statement_text
FROM k LEFT JOIN t USING (server_id, sql_handle)
"""

SEARCH_QUERIES_SQL = _STATS + """,
l AS (SELECT * FROM q WHERE (server_id, snapshot_ts) IN (SELECT (server_id, max(snapshot_ts)) FROM q GROUP BY server_id)),
m AS (SELECT l.*, t.text FROM l LEFT JOIN t USING (server_id, sql_handle)
      WHERE coalesce(contains(lower(t.text), 'select'), false)),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id
                                   ORDER BY total_elapsed_time DESC, plan_handle, statement_start_offset) AS rank
      FROM m)
SELECT server_id, snapshot_ts, plan_handle, statement_start_offset, statement_end_offset, rank::INT AS rank,
       query_hash, """ + _CUT.replace("t.text", "text") + """ AS statement_text, execution_count, total_elapsed_time
FROM r WHERE rank <= 1000
"""

MERGE_QUERY_STATS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY server_id, plan_handle, statement_start_offset,
                                                     statement_end_offset ORDER BY snapshot_ts DESC) AS rn,
                  min(snapshot_ts) OVER (PARTITION BY server_id, plan_handle, statement_start_offset,
                                                      statement_end_offset) AS first_seen_ts
           FROM query_stats)
SELECT server_id, plan_handle, statement_start_offset, statement_end_offset, snapshot_ts, first_seen_ts, query_hash,
       execution_count, total_worker_time, total_elapsed_time, total_logical_reads
FROM r WHERE rn = 1
"""


def run_reassemble_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the lines of every stored batch text (each batch is one chunk of its definition)."""
    texts = workload.batch_texts(_texts(spark, tables_dir)).withColumn("chunk", F.lit(1))
    return workload.reassemble_lines(texts, ["server_id", "sql_handle"], ["chunk"])


REASSEMBLE_LINES_SQL = """
WITH t AS (SELECT DISTINCT ON (server_id, sql_handle) server_id, sql_handle, text FROM sql_texts),
s AS (SELECT server_id, sql_handle, string_split(text, chr(10)) AS parts FROM t),
u AS (SELECT server_id, sql_handle, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM s)
SELECT server_id, sql_handle, line_no::INT AS line_no, replace(line, chr(13), '') AS line FROM u
"""

STATEMENT_DELTAS_SQL = _STATS + """,
pairs AS (SELECT server_id, snapshot_ts,
                 lag(snapshot_ts) OVER (PARTITION BY server_id ORDER BY snapshot_ts) AS prev_snapshot_ts
          FROM (SELECT DISTINCT server_id, snapshot_ts FROM query_stats)),
j AS (SELECT c.*, p.prev_snapshot_ts, b.plan_handle IS NOT NULL AS seen,
             b.creation_time AS p_created,
             coalesce(b.execution_count, 0) AS p_exec, coalesce(b.total_worker_time, 0) AS p_cpu,
             coalesce(b.total_elapsed_time, 0) AS p_el, coalesce(b.total_logical_reads, 0) AS p_lr,
             coalesce(b.total_logical_writes, 0) AS p_lw, coalesce(b.total_physical_reads, 0) AS p_pr
      FROM q c JOIN pairs p USING (server_id, snapshot_ts)
      LEFT JOIN q b ON b.server_id = c.server_id AND b.snapshot_ts = p.prev_snapshot_ts AND b.plan_handle = c.plan_handle
                    AND b.statement_start_offset = c.statement_start_offset
                    AND b.statement_end_offset = c.statement_end_offset
      WHERE p.prev_snapshot_ts IS NOT NULL),
r AS (SELECT *, (execution_count < p_exec OR total_worker_time < p_cpu OR total_elapsed_time < p_el
                 OR total_logical_reads < p_lr OR total_logical_writes < p_lw OR total_physical_reads < p_pr
                 OR (seen AND creation_time IS DISTINCT FROM p_created)) AS was_reset FROM j),
d AS (SELECT *, CASE WHEN was_reset THEN execution_count ELSE execution_count - p_exec END AS executions,
             CASE WHEN was_reset THEN total_worker_time ELSE total_worker_time - p_cpu END AS dcpu,
             CASE WHEN was_reset THEN total_elapsed_time ELSE total_elapsed_time - p_el END AS del,
             CASE WHEN was_reset THEN total_logical_reads ELSE total_logical_reads - p_lr END AS logical_reads,
             CASE WHEN was_reset THEN total_logical_writes ELSE total_logical_writes - p_lw END AS logical_writes,
             CASE WHEN was_reset THEN total_physical_reads ELSE total_physical_reads - p_pr END AS physical_reads
      FROM r)
SELECT server_id, snapshot_ts, prev_snapshot_ts, plan_handle, statement_start_offset, statement_end_offset, query_hash,
       database_id, executions, dcpu / 1e6 AS cpu_s, del / 1e6 AS elapsed_s, logical_reads, logical_writes,
       physical_reads, dcpu / 1e3 / executions AS avg_cpu_ms, del / 1e3 / executions AS avg_elapsed_ms, was_reset
FROM d WHERE executions > 0
"""

QUERY_REGRESSIONS_SQL = "WITH sd AS (" + STATEMENT_DELTAS_SQL + """),
b AS (SELECT *, sum(cpu_s) OVER w AS cpu_before, sum(executions) OVER w AS execs_before FROM sd
      WINDOW w AS (PARTITION BY server_id, plan_handle, statement_start_offset, statement_end_offset
                   ORDER BY snapshot_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, cpu_before * 1e3 / nullif(execs_before, 0) AS baseline_cpu_ms FROM b)
SELECT server_id, snapshot_ts, prev_snapshot_ts, plan_handle, statement_start_offset, statement_end_offset, query_hash,
       executions, avg_cpu_ms, baseline_cpu_ms, avg_cpu_ms / nullif(baseline_cpu_ms, 0) AS ratio, was_reset
FROM r WHERE executions >= 1 AND avg_cpu_ms / nullif(baseline_cpu_ms, 0) >= 2.0
"""

READ_STORED_STATEMENTS_SQL = """
WITH s AS (SELECT server_id, plan_handle, statement_start_offset, statement_end_offset, max(snapshot_ts) AS snapshot_ts
           FROM query_stats GROUP BY 1, 2, 3, 4)
SELECT DISTINCT server_id, plan_handle, statement_start_offset, statement_end_offset, snapshot_ts, query_hash, execution_count,
       total_worker_time, total_elapsed_time, total_logical_reads
FROM query_stats JOIN s USING (server_id, plan_handle, statement_start_offset, statement_end_offset, snapshot_ts)
WHERE snapshot_ts < (SELECT date_trunc('day', max(snapshot_ts)) FROM query_stats)
"""
