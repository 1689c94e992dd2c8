"""Streaming jobs run to completion over the files present (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_table, table_path
from fleetlens.streaming.io_deltas import IO_DELTA_SCHEMA, start_io_deltas
from fleetlens.streaming.replica_changes import CHANGE_SCHEMA, start_replica_changes
from fleetlens.streaming.wait_deltas import OUTPUT_SCHEMA, start_wait_deltas


def run_stream_wait_deltas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the exported wait samples through the delta job and return the sink table.

    The sink and the query checkpoint live under ``out_dir`` (by default a new
    folder under the shared checkpoint folder); rerunning with the same
    ``out_dir`` resumes from the checkpoint and adds only new changes.
    """
    root = out_dir or new_table_root(spark, "stream_wait_deltas")
    # a glob lets the file source watch a single exported file as well as a folder of files
    source = table_path(tables_dir, "wait_samples") + "*"
    query = start_wait_deltas(spark, source, read_table(spark, tables_dir, "wait_kinds"), f"{root}/sink",
                              f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{root}/sink")


def run_stream_io_deltas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the exported file I/O samples through the I/O change job and return the sink table.

    ``out_dir`` as in :func:`run_stream_wait_deltas`.
    """
    root = out_dir or new_table_root(spark, "stream_io_deltas")
    start_io_deltas(spark, table_path(tables_dir, "file_io_samples") + "*", f"{root}/sink",
                    f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(IO_DELTA_SCHEMA).parquet(f"{root}/sink")


def run_stream_replica_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the exported replica states through the state-change job and return the sink table.

    ``out_dir`` as in :func:`run_stream_wait_deltas`.
    """
    root = out_dir or new_table_root(spark, "stream_replica_changes")
    start_replica_changes(spark, table_path(tables_dir, "replica_databases") + "*", f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{root}/sink")


# The stream's final result stated as a batch query: per key in arrival order, a sample is kept when it is
# later than every sample that arrived before it, and each kept sample is compared with the kept one before it.
STREAM_WAIT_DELTAS_SQL = r"""
WITH w AS (SELECT * REPLACE (regexp_replace(wait_type, '\s+$', '') AS wait_type) FROM wait_samples
           WHERE regexp_replace(wait_type, '\s+$', '') NOT IN
                 (SELECT regexp_replace(wait_type, '\s+$', '') FROM wait_kinds WHERE is_idle)),
o AS (SELECT *, max(snapshot_ts) OVER (PARTITION BY server_id, wait_type ORDER BY received_ts, snapshot_ts
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM w),
k AS (SELECT *, lag(snapshot_ts) OVER p AS prev_ts, lag(waiting_tasks_count) OVER p AS p_tasks,
             lag(wait_time_ms) OVER p AS p_wait, lag(signal_wait_time_ms) OVER p AS p_signal,
             row_number() OVER p AS n
      FROM o WHERE seen IS NULL OR snapshot_ts > seen
      WINDOW p AS (PARTITION BY server_id, wait_type ORDER BY received_ts, snapshot_ts)),
r AS (SELECT *, waiting_tasks_count < p_tasks OR wait_time_ms < p_wait AS was_reset FROM k WHERE n > 1)
SELECT server_id, wait_type, snapshot_ts, prev_ts AS prev_snapshot_ts,
       CASE WHEN was_reset THEN waiting_tasks_count ELSE waiting_tasks_count - p_tasks END AS delta_tasks,
       CASE WHEN was_reset THEN wait_time_ms ELSE wait_time_ms - p_wait END AS delta_wait_ms,
       CASE WHEN was_reset THEN signal_wait_time_ms ELSE signal_wait_time_ms - p_signal END AS delta_signal_ms,
       was_reset
FROM r
"""

# The final result of the I/O stream as a batch query: one row per file and time, each against the one before it.
STREAM_IO_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT ON (server_id, database_id, file_id, snapshot_ts) * FROM file_io_samples),
p AS (SELECT *, lag(snapshot_ts) OVER w AS prev_ts, lag(num_of_reads) OVER w AS p1, lag(num_of_bytes_read) OVER w AS p2,
             lag(io_stall_read_ms) OVER w AS p3, lag(num_of_writes) OVER w AS p4,
             lag(num_of_bytes_written) OVER w AS p5, lag(io_stall_write_ms) OVER w AS p6
      FROM s WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY snapshot_ts)),
r AS (SELECT *, num_of_reads < p1 OR num_of_bytes_read < p2 OR io_stall_read_ms < p3 OR num_of_writes < p4
                OR num_of_bytes_written < p5 OR io_stall_write_ms < p6 AS was_reset
      FROM p WHERE prev_ts IS NOT NULL)
SELECT server_id, database_id, file_id, snapshot_ts, prev_ts AS prev_snapshot_ts,
       num_of_reads - CASE WHEN was_reset THEN 0 ELSE p1 END AS delta_reads,
       num_of_bytes_read - CASE WHEN was_reset THEN 0 ELSE p2 END AS delta_read_bytes,
       io_stall_read_ms - CASE WHEN was_reset THEN 0 ELSE p3 END AS delta_read_stall_ms,
       num_of_writes - CASE WHEN was_reset THEN 0 ELSE p4 END AS delta_writes,
       num_of_bytes_written - CASE WHEN was_reset THEN 0 ELSE p5 END AS delta_write_bytes,
       io_stall_write_ms - CASE WHEN was_reset THEN 0 ELSE p6 END AS delta_write_stall_ms, was_reset
FROM r
"""

# The final result of the replica stream as a batch query: every member in every sample from its first on, but the server's last.
STREAM_REPLICA_CHANGES_SQL = """
WITH d AS (SELECT server_id, group_name, replica_server_name, database_id, snapshot_ts, min(coalesce(
             ['NOT SYNCHRONIZING', 'SYNCHRONIZING', 'SYNCHRONIZED', 'REVERTING', 'INITIALIZING'][synchronization_state + 1], 'UNKNOWN')) AS state
           FROM replica_databases GROUP BY ALL),
m AS (SELECT server_id, group_name, replica_server_name, database_id, min(snapshot_ts) AS first_ts FROM d GROUP BY ALL),
s AS (SELECT DISTINCT server_id, snapshot_ts FROM d),
a AS (SELECT m.*, s.snapshot_ts, coalesce(state, 'SILENT') AS new_state
      FROM m JOIN s ON s.server_id = m.server_id AND s.snapshot_ts >= first_ts
      LEFT JOIN d ON d.server_id = m.server_id AND d.snapshot_ts = s.snapshot_ts AND d.group_name IS NOT DISTINCT FROM m.group_name
        AND d.replica_server_name IS NOT DISTINCT FROM m.replica_server_name AND d.database_id IS NOT DISTINCT FROM m.database_id),
c AS (SELECT *, lag(new_state) OVER (PARTITION BY server_id, group_name, replica_server_name, database_id ORDER BY snapshot_ts) AS old_state,
             snapshot_ts = max(snapshot_ts) OVER (PARTITION BY server_id) AS is_last FROM a)
SELECT * FROM c WHERE old_state <> new_state AND NOT is_last
"""
