"""Ingest jobs: raw exports into clean, date-partitioned tables that reruns cannot double.

Every loader reads with the declared schema, cleans keys, and upserts into a
Parquet table partitioned by day (see :mod:`fleetlens.sources.store`).  Rows
that cannot be trusted (NULL or negative counters) go to a quarantine table
with a reason instead of being dropped silently.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions import rstrip_ws
from fleetlens.operators.backups import decode_backups
from fleetlens.operators.common import latest_per
from fleetlens.operators.counters import COUNTER_KEY, normalize_counters
from fleetlens.operators.errorlog import LINE_KEY
from fleetlens.operators.files import FILE_KEY
from fleetlens.operators.waits import changes_since_baseline, clean_wait_samples
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_snapshots, read_table, table_path
from fleetlens.sources.store import merge_ranges, read_current, upsert

WAIT_KEY = ["server_id", "snapshot_ts", "wait_type"]


def _first_problem(checks: list[tuple[Column, str]]) -> Column:
    reason = None
    for bad, text in checks:
        reason = F.when(bad, F.lit(text)) if reason is None else reason.when(bad, F.lit(text))
    return reason


def _quarantine(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    bad = rows.filter(F.col("reason").isNotNull()).withColumn("snapshot_date", F.to_date("snapshot_ts"))
    upsert(spark, bad, path, [*key, "reason"], ["snapshot_date"])


def load_wait_samples(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Store wait samples once per ``(server_id, snapshot_ts, wait_type)``, partitioned by sample day.

    Type names lose trailing white space; exact copies and re-sent rows count
    once; late rows are kept.  Rows with a NULL or negative task, wait or max
    wait counter go to ``quarantine`` with a reason.  Returns the stored table.
    """
    checks = [(F.col(c).isNull() | (F.col(c) < 0), f"bad {c}")
              for c in ("waiting_tasks_count", "wait_time_ms", "max_wait_time_ms")]
    rows = raw.withColumn("wait_type", rstrip_ws("wait_type")).withColumn("reason", _first_problem(checks))
    _quarantine(spark, rows, f"{out_dir}/quarantine", WAIT_KEY)
    good = clean_wait_samples(rows.filter(F.col("reason").isNull()).drop("reason"))
    good = good.withColumn("snapshot_date", F.to_date("snapshot_ts"))
    return upsert(spark, good, f"{out_dir}/wait_samples", WAIT_KEY, ["snapshot_date"])


def run_load_wait_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    stored = load_wait_samples(spark, read_table(spark, tables_dir, "wait_samples"),
                               out_dir or new_table_root(spark, "wait_samples"))
    return stored.select("server_id", "snapshot_ts", "snapshot_date", "wait_type", "kind", "waiting_tasks_count",
                         "wait_time_ms", "max_wait_time_ms", "signal_wait_time_ms", "received_ts")


FILE_COUNTERS = ["num_of_reads", "num_of_bytes_read", "io_stall_read_ms", "num_of_writes", "num_of_bytes_written",
                 "io_stall_write_ms", "size_pages", "used_pages", "volume_total_bytes", "volume_available_bytes"]


def load_file_io_samples(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Store per-file I/O samples once per file and sample, with sizes in MB, partitioned by day.

    Rows with a negative counter or size go to ``quarantine``.
    """
    rows = raw.withColumn("reason", _first_problem([(F.col(c) < 0, f"negative {c}") for c in FILE_COUNTERS]))
    _quarantine(spark, rows, f"{out_dir}/quarantine", FILE_KEY)
    good = (rows.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(FILE_KEY)
            .withColumn("snapshot_date", F.to_date("snapshot_ts"))
            .withColumn("size_mb", F.col("size_pages") / 128.0)
            .withColumn("used_mb", F.col("used_pages") / 128.0))
    return upsert(spark, good, f"{out_dir}/file_io_samples", FILE_KEY, ["snapshot_date"])


def run_load_file_io_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    stored = load_file_io_samples(spark, read_table(spark, tables_dir, "file_io_samples"),
                                  out_dir or new_table_root(spark, "file_io_samples"))
    first = ["server_id", "snapshot_ts", "snapshot_date", "database_id", "file_id", "type_desc", "size_mb",
             "used_mb", "num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]
    return stored.select(*first, *[c for c in stored.columns if c not in first])


def load_perf_counters(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Store counter samples with normalized names once per counter key, partitioned by day.

    Object names lose padding and their instance prefix, counter and instance
    names lose padding, and a blank instance becomes NULL.  Normalizing twice
    changes nothing.
    """
    norm = normalize_counters(raw, blank_instance_as_null=True).withColumn(
        "snapshot_date", F.to_date("snapshot_ts"))
    return upsert(spark, norm, f"{out_dir}/perf_counters", COUNTER_KEY, ["snapshot_date"])


def run_load_perf_counters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    stored = load_perf_counters(spark, read_table(spark, tables_dir, "perf_counters"),
                                out_dir or new_table_root(spark, "perf_counters"))
    return stored.select("server_id", "snapshot_ts", "snapshot_date", "object_name", "counter_name",
                         "instance_name", "cntr_value", "cntr_type")


def load_error_log(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Store log lines without trailing white space, exact repeats folded into ``n_copies``.

    Lines already stored keep their stored row, so loading the same batch
    again, or an overlapping one, adds only new lines and never counts the
    same input twice.  Partitioned by log day.
    """
    folded = (raw.withColumn("text", rstrip_ws("text")).groupBy(*LINE_KEY)
              .agg(F.count(F.lit(1)).alias("n_copies")).withColumn("log_day", F.to_date("log_date")))
    return upsert(spark, folded, f"{out_dir}/error_log", LINE_KEY, ["log_day"], prefer_stored=True)


def run_load_error_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    stored = load_error_log(spark, read_table(spark, tables_dir, "error_log"),
                            out_dir or new_table_root(spark, "error_log"))
    return stored.select("server_id", "log_date", "log_day", "process_info", "text", "n_copies")


def merge_backup_sets(spark: SparkSession, backups: DataFrame, path: str) -> DataFrame:
    """Upsert decoded backup history on ``backup_set_id``; a later batch replaces a stored set.

    Partitioned by ranges of the key, so a set whose dates were corrected meets its stored row.
    """
    batch = decode_backups(backups.dropDuplicates(["backup_set_id"])).withColumn(
        "id_range", F.shiftright("backup_set_id", 20))
    return merge_ranges(spark, batch, path, ["backup_set_id"], ["id_range"])


def run_merge_backup_sets(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    stored = merge_backup_sets(spark, read_table(spark, tables_dir, "backup_sets"),
                               path or new_table_root(spark, "backup_sets"))
    return stored.select("backup_set_id", "server_id", "database_name", "type", "type_text", "size_bytes",
                         "duration_s")


def capture_snapshot(spark: SparkSession, samples: DataFrame, as_of, path: str, items: list[str],
                     values: list[str], scope: tuple[str, ...] = ("server_id",), ts: str = "snapshot_ts") -> DataFrame:
    """Store each scope's latest sample at or before ``as_of`` as a baseline for later deltas.

    One row per scope and item of that sample, with ``baseline_ts`` (the
    sample time) and ``captured_for`` (``as_of``).  The table is partitioned
    by the date of ``baseline_ts`` and keyed by scope, item and ``captured_for``,
    so capturing the same ``as_of`` twice adds nothing.  Returns this capture's rows.
    """
    when = F.lit(as_of).cast("timestamp_ntz")
    upto = samples.filter(F.col(ts) <= when)
    latest = upto.groupBy(*scope).agg(F.max(ts).alias(ts))
    rows = upto.join(latest, [*scope, ts], "left_semi").select(
        *scope, *items, F.col(ts).alias("baseline_ts"), when.alias("captured_for"), *values,
        F.to_date(ts).alias("baseline_date"))
    stored = upsert(spark, rows, path, [*scope, *items, "captured_for"], ["baseline_date"])
    return _captured(stored, when, scope)


def _captured(stored: DataFrame, when: Column, scope: Sequence[str]) -> DataFrame:
    """Rows captured for one time; if late samples were captured later for it, the newest baseline of each scope."""
    found = stored.filter((F.col("captured_for") == when) & (F.col("baseline_date") <= F.to_date(when)))
    return latest_per(found, scope, "baseline_ts")


def capture_wait_baseline(spark: SparkSession, samples: DataFrame, as_of, path: str) -> DataFrame:
    """Baseline of clean wait samples (trimmed types, copies once) per server and wait type."""
    return capture_snapshot(spark, clean_wait_samples(samples), as_of, path, ["wait_type"],
                            ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"])


def latest_snapshot_time(samples: DataFrame):
    """The greatest sample time in a table (one scalar aggregate)."""
    return samples.agg(F.max("snapshot_ts")).first()[0]


def run_capture_wait_baseline(spark: SparkSession, tables_dir: str, as_of=None,
                              path: str | None = None) -> DataFrame:
    samples = read_table(spark, tables_dir, "wait_samples")
    as_of = as_of if as_of is not None else latest_snapshot_time(samples)
    stored = capture_wait_baseline(spark, samples, as_of, path or new_table_root(spark, "wait_baseline"))
    return stored.select("server_id", "wait_type", "baseline_ts", "captured_for", "waiting_tasks_count",
                         "wait_time_ms", "signal_wait_time_ms")


def read_wait_baseline(spark: SparkSession, path: str, as_of) -> DataFrame:
    """The baseline captured for ``as_of``, from the table at ``path``."""
    when = F.lit(as_of).cast("timestamp_ntz")
    return _captured(read_current(spark, path, ["server_id", "wait_type", "captured_for"], ["baseline_date"]), when, ["server_id"])


def run_changes_since_baseline(spark: SparkSession, tables_dir: str, as_of=None, path: str | None = None) -> DataFrame:
    """Store a baseline, by default that of a day before the latest sample, and subtract it from the latest samples."""
    samples = read_table(spark, tables_dir, "wait_samples")
    if as_of is None:
        latest = latest_snapshot_time(samples)
        as_of = latest - dt.timedelta(days=1) if latest else dt.datetime(1970, 1, 1)
    path = path or new_table_root(spark, "wait_baseline")
    capture_wait_baseline(spark, samples, as_of, path)
    return changes_since_baseline(samples, read_table(spark, tables_dir, "wait_kinds"), read_wait_baseline(spark, path, as_of))


def run_read_snapshots(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Rows of ``wait_samples`` in ``[start, end)``; by default the first seven days of samples."""
    if start is None:
        first = read_table(spark, tables_dir, "wait_samples").agg(F.min("snapshot_ts")).first()[0]
        start = dt.datetime.combine(first.date(), dt.time())
    if end is None:
        end = start + dt.timedelta(days=7)
    return read_snapshots(spark, table_path(tables_dir, "wait_samples"), "wait_samples", start, end)


_WAITS = r"""
WITH w AS (SELECT * REPLACE (regexp_replace(wait_type, '\s+$', '') AS wait_type) FROM wait_samples),
ok AS (SELECT DISTINCT ON (server_id, snapshot_ts, wait_type) * FROM w
       WHERE waiting_tasks_count >= 0 AND wait_time_ms >= 0 AND max_wait_time_ms >= 0)
"""

LOAD_WAIT_SAMPLES_SQL = _WAITS + """
SELECT server_id, snapshot_ts, CAST(snapshot_ts AS DATE) AS snapshot_date, wait_type, kind, waiting_tasks_count,
       wait_time_ms, max_wait_time_ms, signal_wait_time_ms, received_ts
FROM ok
"""

LOAD_FILE_IO_SAMPLES_SQL = """
SELECT DISTINCT ON (server_id, snapshot_ts, database_id, file_id) server_id, snapshot_ts,
       CAST(snapshot_ts AS DATE) AS snapshot_date, database_id, file_id, type_desc, size_pages / 128 AS size_mb,
       used_pages / 128 AS used_mb, num_of_reads, num_of_writes, io_stall_read_ms, io_stall_write_ms,
       logical_name, physical_name, volume_mount_point, size_pages, used_pages, max_size_pages, growth,
       is_percent_growth, num_of_bytes_read, num_of_bytes_written, volume_total_bytes, volume_available_bytes
FROM file_io_samples
WHERE NOT (num_of_reads < 0 OR num_of_bytes_read < 0 OR io_stall_read_ms < 0 OR num_of_writes < 0
           OR num_of_bytes_written < 0 OR io_stall_write_ms < 0 OR size_pages < 0 OR coalesce(used_pages, 0) < 0
           OR volume_total_bytes < 0 OR volume_available_bytes < 0)
"""

LOAD_PERF_COUNTERS_SQL = """
SELECT DISTINCT ON (server_id, snapshot_ts, object_name, counter_name, instance_name) * FROM (
  SELECT server_id, snapshot_ts, CAST(snapshot_ts AS DATE) AS snapshot_date,
         regexp_replace(rtrim(object_name), '^[^:]*:', '') AS object_name, rtrim(counter_name) AS counter_name,
         nullif(rtrim(instance_name), '') AS instance_name, cntr_value, cntr_type
  FROM perf_counters)
"""

LOAD_ERROR_LOG_SQL = r"""
SELECT server_id, log_date, CAST(log_date AS DATE) AS log_day, process_info,
       regexp_replace(text, '\s+$', '') AS text, count(*) AS n_copies
FROM error_log GROUP BY ALL
"""

MERGE_BACKUP_SETS_SQL = """
SELECT DISTINCT ON (backup_set_id) backup_set_id, server_id, database_name, type,
       CASE type WHEN 'D' THEN 'Database' WHEN 'I' THEN 'Differential database' WHEN 'L' THEN 'Log'
                 WHEN 'F' THEN 'File or filegroup' WHEN 'G' THEN 'Differential file' WHEN 'P' THEN 'Partial'
                 WHEN 'Q' THEN 'Differential partial' ELSE type END AS type_text,
       CASE WHEN compressed_backup_size > 0 THEN compressed_backup_size ELSE backup_size END AS size_bytes,
       (epoch_us(backup_finish_date) - epoch_us(backup_start_date)) // 1000000 AS duration_s
FROM backup_sets
"""

CAPTURE_WAIT_BASELINE_SQL = r"""
WITH w AS (SELECT DISTINCT ON (server_id, snapshot_ts, wt) *, regexp_replace(wait_type, '\s+$', '') AS wt
           FROM wait_samples),
a AS (SELECT max(snapshot_ts) AS as_of FROM wait_samples),
b AS (SELECT server_id, max(snapshot_ts) AS ts FROM w, a WHERE snapshot_ts <= as_of GROUP BY 1)
SELECT w.server_id, wt AS wait_type, w.snapshot_ts AS baseline_ts, a.as_of AS captured_for, waiting_tasks_count,
       wait_time_ms, signal_wait_time_ms
FROM w JOIN b ON b.server_id = w.server_id AND b.ts = w.snapshot_ts, a
"""

READ_SNAPSHOTS_SQL = """
WITH s AS (SELECT date_trunc('day', min(snapshot_ts)) AS lo FROM wait_samples)
SELECT wait_samples.* FROM wait_samples, s WHERE snapshot_ts >= lo AND snapshot_ts < lo + INTERVAL 7 DAY
"""

CHANGES_SINCE_BASELINE_SQL = r"""
WITH w AS (SELECT DISTINCT ON (server_id, snapshot_ts, wait_type) *
           FROM (SELECT * REPLACE (regexp_replace(wait_type, '\s+$', '') AS wait_type) FROM wait_samples)),
t AS (SELECT server_id, max(snapshot_ts) AS snapshot_ts, max(snapshot_ts) FILTER (
        WHERE snapshot_ts <= (SELECT max(snapshot_ts) - INTERVAL 1 DAY FROM wait_samples)) AS baseline_ts FROM w GROUP BY 1),
j AS (SELECT n.*, t.baseline_ts, o.wait_type IS NULL AS is_new, o.waiting_tasks_count AS o_tasks, o.wait_time_ms AS o_wait,
             o.signal_wait_time_ms AS o_signal
      FROM w n JOIN t USING (server_id, snapshot_ts)
      LEFT JOIN w o ON o.server_id = n.server_id AND o.snapshot_ts = t.baseline_ts AND o.wait_type = n.wait_type
      WHERE t.baseline_ts < n.snapshot_ts),
r AS (SELECT *, coalesce(bool_or(waiting_tasks_count < o_tasks OR wait_time_ms < o_wait) OVER (PARTITION BY server_id), false)
             AS was_reset FROM j),
d AS (SELECT server_id, wait_type, kind, baseline_ts, snapshot_ts,
             waiting_tasks_count - CASE WHEN was_reset OR is_new THEN 0 ELSE o_tasks END AS delta_tasks,
             wait_time_ms - CASE WHEN was_reset OR is_new THEN 0 ELSE o_wait END AS delta_wait_ms,
             signal_wait_time_ms - CASE WHEN was_reset OR is_new THEN 0 ELSE o_signal END AS delta_signal_ms, was_reset FROM r)
SELECT * FROM d WHERE delta_tasks + delta_wait_ms > 0 AND NOT (kind = 'LATCH' AND wait_type = 'BUFFER')
  AND wait_type NOT IN (SELECT regexp_replace(wait_type, '\s+$', '') FROM wait_kinds WHERE is_idle)
"""
