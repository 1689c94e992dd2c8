"""Database configuration and backup jobs."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import backups, databases
from fleetlens.sources.readers import read_table


def run_filter_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return databases.filter_databases(read_table(spark, tables_dir, "databases"))


def run_backup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return databases.backup_status(read_table(spark, tables_dir, "databases"),
                                   read_table(spark, tables_dir, "backup_sets"))


def run_property_sheet(spark: SparkSession, tables_dir: str, keep_nulls: bool = False) -> DataFrame:
    return databases.property_sheet(read_table(spark, tables_dir, "databases").dropDuplicates(databases.DB_KEY),
                                    keep_nulls=keep_nulls)


def run_backup_history(spark: SparkSession, tables_dir: str, kind: str | None = None,
                       database: str | None = None) -> DataFrame:
    return backups.backup_history(read_table(spark, tables_dir, "backup_sets"), kind=kind, database=database)


def run_backup_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backups.backup_trend(read_table(spark, tables_dir, "backup_sets"))


def list_files(spark: SparkSession, folder: str, server_id: int) -> DataFrame:
    """``(server_id, file_name)`` of all files below a server's backup folder; only their names are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.lit(server_id).cast("long").alias("server_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"))


def run_backup_media_check(spark: SparkSession, tables_dir: str, folders: dict[int, str] | None = None, newest: int = 1000) -> DataFrame:
    """``folders`` gives the backup folder of each server; sets of other servers stay unchecked."""
    backups_ = read_table(spark, tables_dir, "backup_sets")
    if not folders:
        return backups.backup_media_check(backups_, newest=newest)
    listings = [list_files(spark, folder, server) for server, folder in folders.items()]
    listing = functools.reduce(DataFrame.unionByName, listings)
    base = F.element_at(F.split("physical_device_name", r"[/\\]"), -1)  # device names are paths on the server
    listed = backups.backup_media_check(backups_.filter(F.col("server_id").isin(*folders)).withColumn("physical_device_name", base), listing, newest)
    return listed.unionByName(backups.backup_media_check(backups_.filter(~F.col("server_id").isin(*folders)), newest=newest))


def run_restore_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backups.restore_plan(read_table(spark, tables_dir, "databases"), read_table(spark, tables_dir, "backup_sets"))


FILTER_DATABASES_SQL = """
WITH d AS (SELECT DISTINCT ON (server_id, database_id) * FROM databases),
m AS (SELECT server_id, compatibility_level AS m FROM d WHERE database_id = 1),
x AS (SELECT d.*, m.m FROM d LEFT JOIN m USING (server_id)),
r AS (
  SELECT server_id, database_id, 1 AS rule, name FROM x WHERE recovery_model = 'FULL'
  UNION ALL SELECT server_id, database_id, 2, name FROM x WHERE recovery_model = 'BULK_LOGGED'
  UNION ALL SELECT server_id, database_id, 3, name FROM x WHERE recovery_model = 'SIMPLE'
  UNION ALL SELECT server_id, database_id, 4, name FROM x WHERE state_desc <> 'ONLINE'
  UNION ALL SELECT server_id, database_id, 5, name FROM x WHERE m IS NOT NULL AND compatibility_level <> m
  UNION ALL SELECT server_id, database_id, 6, name FROM x WHERE user_access_desc <> 'MULTI_USER'
  UNION ALL SELECT server_id, database_id, 7, name FROM x WHERE is_read_only
  UNION ALL SELECT server_id, database_id, 8, name FROM x WHERE recovery_model = 'FULL'
                                                         AND last_log_backup_lsn IS NULL)
SELECT server_id, database_id, rule::INT AS rule, name FROM r
"""

BACKUP_STATUS_SQL = """
WITH d AS (SELECT DISTINCT ON (server_id, database_id) * FROM databases),
f AS (SELECT server_id, database_name, max(backup_finish_date) AS last_full_ts FROM backup_sets
      WHERE type = 'D' GROUP BY 1, 2)
SELECT d.server_id, d.database_id, d.name, f.last_full_ts,
       CASE WHEN d.database_id = 2 THEN 'N/A' WHEN f.last_full_ts IS NOT NULL THEN 'OK' ELSE 'Unknown' END
         AS full_status,
       CASE WHEN d.recovery_model = 'FULL' THEN CASE WHEN d.last_log_backup_lsn IS NULL THEN 'Broken' ELSE 'Good' END
            ELSE 'N/A' END AS chain
FROM d LEFT JOIN f ON f.server_id = d.server_id AND f.database_name = d.name
"""

BACKUP_HISTORY_SQL = """
WITH ff AS (SELECT server_id, database_name, min(backup_finish_date) AS first_full FROM backup_sets
            WHERE type = 'D' AND NOT is_copy_only GROUP BY 1, 2)
SELECT backup_set_id, b.server_id, b.database_name, type,
       CASE type WHEN 'D' THEN 'Database' WHEN 'I' THEN 'Differential database' WHEN 'L' THEN 'Log'
                 WHEN 'F' THEN 'File or filegroup' WHEN 'G' THEN 'Differential file' WHEN 'P' THEN 'Partial'
                 WHEN 'Q' THEN 'Differential partial' ELSE type END AS type_text,
       backup_start_date, backup_finish_date,
       CASE WHEN compressed_backup_size > 0 THEN compressed_backup_size ELSE backup_size END AS size_bytes,
       (epoch_us(backup_finish_date) - epoch_us(backup_start_date)) // 1000000 AS duration_s,
       (CAST(backup_finish_date AS DATE) - CAST(backup_start_date AS DATE))::INT AS midnights,
       CASE WHEN CAST(backup_finish_date AS DATE) > CAST(backup_start_date AS DATE)
            THEN '(+' || (CAST(backup_finish_date AS DATE) - CAST(backup_start_date AS DATE)) || ')' ELSE '' END
         AS marker,
       coalesce(type = 'L' AND (ff.first_full IS NULL OR ff.first_full > backup_start_date), false) AS no_base_full
FROM backup_sets b LEFT JOIN ff ON ff.server_id = b.server_id AND ff.database_name = b.database_name
"""

PROPERTY_SHEET_SQL = """
WITH d AS (SELECT DISTINCT ON (server_id, database_id) * FROM databases),
u AS (
  SELECT server_id, database_id, 'name' AS property, name AS value FROM d
  UNION ALL SELECT server_id, database_id, 'create_date', strftime(create_date, '%Y-%m-%d %H:%M:%S.%g') FROM d
  UNION ALL SELECT server_id, database_id, 'state_desc', state_desc FROM d
  UNION ALL SELECT server_id, database_id, 'recovery_model', recovery_model FROM d
  UNION ALL SELECT server_id, database_id, 'compatibility_level', CAST(compatibility_level AS VARCHAR) FROM d
  UNION ALL SELECT server_id, database_id, 'user_access_desc', user_access_desc FROM d
  UNION ALL SELECT server_id, database_id, 'is_read_only', CASE WHEN is_read_only THEN 'ON' ELSE 'OFF' END FROM d
  UNION ALL SELECT server_id, database_id, 'is_auto_shrink_on',
                   CASE WHEN is_auto_shrink_on THEN 'ON' ELSE 'OFF' END FROM d
  UNION ALL SELECT server_id, database_id, 'log_reuse_wait_desc', log_reuse_wait_desc FROM d
  UNION ALL SELECT server_id, database_id, 'last_log_backup_lsn', CAST(last_log_backup_lsn AS VARCHAR) FROM d)
SELECT * FROM u WHERE value IS NOT NULL
"""

# Daily backup volume per database and kind, stated independently of the DataFrame code.
BACKUP_TREND_SQL = """
WITH b AS (SELECT server_id, database_name, CASE WHEN type IN ('D', 'I', 'L') THEN type ELSE 'other' END AS kind,
                  CAST(backup_start_date AS DATE) AS day,
                  CASE WHEN compressed_backup_size > 0 THEN compressed_backup_size ELSE backup_size END AS size_bytes,
                  (epoch_us(backup_finish_date) - epoch_us(backup_start_date)) // 1000000 AS duration_s
           FROM backup_sets),
d AS (SELECT server_id, database_name, kind, day, count(*) AS backups, sum(size_bytes) AS total_bytes,
             max(size_bytes) AS largest_bytes, sum(duration_s) AS total_duration_s
      FROM b GROUP BY ALL)
SELECT *, total_bytes - lag(total_bytes) OVER (PARTITION BY server_id, database_name, kind ORDER BY day) AS bytes_change
FROM d
"""

RESTORE_PLAN_SQL = """
WITH d AS (SELECT DISTINCT ON (server_id, database_id) server_id, database_id, name FROM databases WHERE database_id <> 2),
s AS (SELECT DISTINCT ON (backup_set_id) * FROM backup_sets WHERE type IN ('D', 'I', 'L') AND is_copy_only IS NOT TRUE),
x AS (SELECT d.database_id, d.name, s.* FROM d JOIN s ON s.server_id = d.server_id AND s.database_name = d.name),
b AS (SELECT DISTINCT ON (server_id, database_id) * FROM x WHERE type = 'D' AND backup_finish_date IS NOT NULL
      ORDER BY server_id, database_id, backup_finish_date DESC, backup_set_id DESC),
i AS (SELECT DISTINCT ON (x.server_id, x.database_id) x.* FROM x JOIN b USING (server_id, database_id)
      WHERE x.type = 'I' AND x.backup_start_date >= b.backup_finish_date AND x.backup_finish_date IS NOT NULL
      ORDER BY x.server_id, x.database_id, x.backup_finish_date DESC, x.backup_set_id DESC),
l AS (SELECT x.* FROM x JOIN b USING (server_id, database_id) LEFT JOIN i USING (server_id, database_id)
      WHERE x.type = 'L' AND x.backup_start_date >= coalesce(i.backup_finish_date, b.backup_finish_date)),
u AS (SELECT 1 AS part, * FROM b UNION ALL SELECT 2, * FROM i UNION ALL SELECT 3, * FROM l)
SELECT server_id, database_id, d.name,
       CASE WHEN backup_set_id IS NULL THEN 0 ELSE row_number() OVER (
         PARTITION BY server_id, database_id ORDER BY part, backup_start_date, backup_set_id) END::INT AS step,
       backup_set_id, type, backup_start_date, backup_finish_date,
       CASE WHEN compressed_backup_size > 0 THEN compressed_backup_size ELSE backup_size END AS size_bytes,
       physical_device_name
FROM d LEFT JOIN u USING (server_id, database_id)
"""
