"""Composite reports joining several subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import counters, databases, files, jobs, platform, workload
from fleetlens.operators.common import latest_per
from fleetlens.operators.sessions import clean_sessions
from fleetlens.plans.databases import BACKUP_STATUS_SQL
from fleetlens.plans.jobs import JOB_STATUS_SQL
from fleetlens.plans.platform import WORST_REPLICA_HEALTH_SQL, run_replica_status
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_table



def _order(order_by: str) -> list:
    """Sort keys of the overview; every order ends in the unique file key."""
    tail = [F.col("server_id"), F.col("database_id"), F.col("file_id")]
    first = {
        "name": [F.col("database_name")],
        "created": [F.col("create_date")],
        "size": [F.col("size_mb").desc()],
        "usage": [F.col("used_mb").desc_nulls_last()],
        "wait": [(F.col("read_wait_ms") + F.col("write_wait_ms")).desc()],
    }[order_by]
    return first + tail


def database_overview(dbs: DataFrame, file_samples: DataFrame, stats: DataFrame, perf: DataFrame,
                      backups: DataFrame, order_by: str = "name", replicas: DataFrame | None = None) -> DataFrame:
    """One row per database file of each server's latest sample, with its database's context.

    Joins file space and wait (latest file sample), the database's share of
    worker time in the latest workload sample, its backup state, and log and
    transaction counters of the latest counter sample.  ``replica_health`` is
    the worst over the database's ``replicas`` (a replica status report), and
    NULL for databases without any.  ``order_by`` is
    ``name``, ``created``, or (descending) ``size``, ``usage`` or ``wait``.
    """
    d = dbs.dropDuplicates(databases.DB_KEY).select(
        "server_id", "database_id", F.col("name").alias("database_name"), "create_date", "state_desc",
        "recovery_model")
    space = files.file_space(file_samples).select(
        "server_id", "database_id", "file_id", "logical_name", "type_desc", "size_mb", "used_mb", "free_pct",
        "read_wait_ms", "write_wait_ms")
    cpu = workload.cpu_share(latest_per(stats), min_pct=-1.0).select("server_id", "database_id",
                                                                   F.col("pct").alias("cpu_pct"))
    backup = databases.backup_status(dbs, backups).select("server_id", "database_id", "last_full_ts",
                                                          "full_status", "chain")
    logs = counters.pivot_counters(latest_per(perf)).select(
        "server_id", "database_name", "log_used_pct", "active_transactions", "data_kb", "log_kb")
    out = (space.join(d, ["server_id", "database_id"], "left")
           .join(cpu, ["server_id", "database_id"], "left")
           .join(backup, ["server_id", "database_id"], "left")
           .join(logs, ["server_id", "database_name"], "left"))
    if replicas is None:
        out = out.withColumn("replica_health", F.lit(None).cast("string"))
    else:
        health = platform.worst_replica_health(replicas).groupBy("server_id", "database_id").agg(
            F.min("synchronization_health").alias("replica_health"))  # a database may be in several groups, with one health
        out = out.join(health, ["server_id", "database_id"], "left")
    return out.orderBy(*_order(order_by))


def run_database_overview(spark: SparkSession, tables_dir: str, order_by: str = "name") -> DataFrame:
    t = {n: read_table(spark, tables_dir, n) for n in
         ("databases", "file_io_samples", "query_stats", "perf_counters", "backup_sets")}
    return database_overview(t["databases"], t["file_io_samples"], t["query_stats"], t["perf_counters"],
                             t["backup_sets"], order_by, run_replica_status(spark, tables_dir))


def daily_check(dbs: DataFrame, backups: DataFrame, history: DataFrame, replicas: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per server, how much needs attention: databases, backups, jobs, replicated databases and blocked sessions.

    Each count is made where its rows are and joined as one row a server; 0
    where nothing applies.  ``replicas`` is a replica status report.
    """

    def count(rows: DataFrame, **found) -> DataFrame:
        return rows.groupBy("server_id").agg(*[F.count_if(c).alias(name) for name, c in found.items()])

    d = dbs.dropDuplicates(databases.DB_KEY)
    health = platform.worst_replica_health(replicas).select("server_id", "database_id", "synchronization_health").distinct()
    counts = [
        count(databases.backup_status(d, backups), no_full_backup=F.col("full_status") == "Unknown", broken_chains=F.col("chain") == "Broken"),
        count(jobs.job_status(history), failed_jobs=F.col("last_status") == "failed"),
        count(health, unhealthy_replicated=~F.col("synchronization_health").eqNullSafe("HEALTHY")),
        count(latest_per(clean_sessions(sessions)), blocked_sessions=F.col("blocking_session_id") > 0),
    ]
    out = count(d, databases=F.lit(True), not_online=F.col("state_desc") != "ONLINE")
    for one in counts:
        out = out.join(one, "server_id", "left")
    return out.na.fill(0)


def run_daily_check(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the check as a table, by default in a new folder under the shared checkpoint folder, and read it back."""
    path = path or new_table_root(spark, "daily_check")
    found = daily_check(*(read_table(spark, tables_dir, t) for t in ("databases", "backup_sets", "job_history")),
                        run_replica_status(spark, tables_dir), read_table(spark, tables_dir, "session_requests"))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def run_memory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counters.memory_summary(read_table(spark, tables_dir, "perf_counters"))


DAILY_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT ON (server_id, database_id) * FROM databases),
b AS ({BACKUP_STATUS_SQL}), j AS ({JOB_STATUS_SQL}), h AS ({WORST_REPLICA_HEALTH_SQL}),
q AS (SELECT DISTINCT ON (server_id, session_id) * FROM session_requests
      WHERE (server_id, snapshot_ts) IN (SELECT (server_id, max(snapshot_ts)) FROM session_requests GROUP BY server_id))
SELECT server_id, count(*) AS databases, count(*) FILTER (state_desc <> 'ONLINE') AS not_online,
       (SELECT count(*) FROM b WHERE b.server_id = d.server_id AND full_status = 'Unknown') AS no_full_backup,
       (SELECT count(*) FROM b WHERE b.server_id = d.server_id AND chain = 'Broken') AS broken_chains,
       (SELECT count(*) FROM j WHERE j.server_id = d.server_id AND last_status = 'failed') AS failed_jobs,
       (SELECT count(DISTINCT database_id) FROM h WHERE h.server_id = d.server_id AND synchronization_health IS DISTINCT FROM 'HEALTHY')
       AS unhealthy_replicated,
       (SELECT count(*) FROM q WHERE q.server_id = d.server_id AND blocking_session_id > 0) AS blocked_sessions
FROM d GROUP BY server_id
"""
