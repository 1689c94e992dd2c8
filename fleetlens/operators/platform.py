"""Server platform reports: replicas, scheduler workers, buffer cache and CPU history.

Replica states, workers and health records are sampled; their reports carry
``(server_id, snapshot_ts)`` or take each server's latest sample.  Replicas,
listeners and buffer pages hold the state at export time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import code_text
from fleetlens.operators.common import latest_per
from fleetlens.operators.sessions import clean_sessions

SAMPLE = ("server_id", "snapshot_ts")
GROUP = ["server_id", "group_name"]
REPLICA = [*GROUP, "replica_server_name"]
MEMBER = [*REPLICA, "database_id"]

# Synchronization states of a database replica, by code.
SYNC_STATE_TEXT = {0: "NOT SYNCHRONIZING", 1: "SYNCHRONIZING", 2: "SYNCHRONIZED", 3: "REVERTING", 4: "INITIALIZING"}
# The same codes from worst to best.
SYNC_WORST_FIRST = (3, 4, 0, 1, 2)
# Synchronization health of a replica or group, by code.
HEALTH_TEXT = {0: "NOT HEALTHY", 1: "PARTIALLY HEALTHY", 2: "HEALTHY"}

GB_PAGES = 131072  # 8 KiB pages per GiB
RESOURCE_DATABASE_ID = 32767


def replica_status(replicas: DataFrame, states: DataFrame, listeners: DataFrame, group: str | None = None) -> DataFrame:
    """One row per replica and database with queues, rates, log positions, role and listener addresses.

    States are those of each server's latest sample; a replica without any
    there keeps one row.  A replica with no reported role is PRIMARY when it is
    the group's primary, else SECONDARY.  A group's addresses form one list,
    online ones first.
    """
    r = replicas if group is None else replicas.filter(F.col("group_name") == group)
    address = F.concat("state_desc", F.lit(": "), "ip_address", F.when(F.col("is_dhcp"), ";DHCP").otherwise(""))
    addresses = listeners.groupBy(*GROUP).agg(
        F.min("dns_name").alias("listener_dns_name"), F.min("port").alias("listener_port"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
            (F.col("state_desc") != "ONLINE").alias("down"), F.col("ip_address").alias("ip"), address.alias("text")))),
            lambda a: a["text"]), ", ").alias("listener_addresses"))
    primary = F.col("replica_server_name") == F.col("primary_replica")
    latest = latest_per(states.dropDuplicates(["snapshot_ts", *MEMBER]))
    return r.join(latest, REPLICA, "left").join(addresses, GROUP, "left").select(
        *MEMBER, F.coalesce("role_desc", F.when(primary, "PRIMARY").otherwise("SECONDARY")).alias("role"), "is_local",
        "availability_mode_desc", "failover_mode_desc", "snapshot_ts", "synchronization_state",
        code_text("synchronization_state", SYNC_STATE_TEXT).alias("synchronization_state_desc"), "synchronization_health",
        code_text("group_health", HEALTH_TEXT).alias("group_health"), "is_suspended", "log_send_queue_kb", "log_send_rate",
        "redo_queue_kb", "redo_rate", "last_hardened_lsn", "last_commit_ts", "listener_dns_name", "listener_port", "listener_addresses")


def worst_replica_health(status: DataFrame) -> DataFrame:
    """Per database, the worst synchronization state and lowest health over its replicas, shown on the local one.

    Unknown codes count for nothing; a database with no known code has NULL.
    """
    severity = F.array_position(F.array(*map(F.lit, SYNC_WORST_FIRST)), F.col("synchronization_state"))
    health = F.when(F.col("synchronization_health").isin(*HEALTH_TEXT), F.col("synchronization_health"))
    worst = status.groupBy("server_id", "database_id").agg(
        F.min_by("synchronization_state", F.when(severity > 0, severity)).alias("_state"), F.min(health).alias("_health"))
    local = status.filter(F.col("is_local") & F.col("database_id").isNotNull()).select(*MEMBER, "role")
    return local.join(worst, ["server_id", "database_id"]).select(
        "server_id", "database_id", "group_name", "replica_server_name", "role",
        code_text("_state", SYNC_STATE_TEXT).alias("synchronization_state"), code_text("_health", HEALTH_TEXT).alias("synchronization_health"))


def replica_group_summary(status: DataFrame) -> DataFrame:
    """Per availability group: distinct replicas and databases, group health and listener."""
    return status.groupBy(*GROUP, "group_health", "listener_dns_name", "listener_port", "listener_addresses").agg(
        F.count_distinct("replica_server_name").alias("replicas"), F.count_distinct("database_id").alias("databases"))


def _since(started: str) -> Column:
    """Milliseconds that a worker has been in a state; 0 when it is not in it."""
    return F.when(F.col(started) == 0, F.lit(0)).otherwise(F.col("ms_ticks") - F.col(started))


def worker_waits(sessions: DataFrame, workers: DataFrame) -> DataFrame:
    """Per worker of a running request: the request's wait, the CPU, and milliseconds suspended or runnable.

    A parallel request has several workers; idle workers and requests without
    one give no row.  Longest runnable first within a sample.
    """
    requests = clean_sessions(sessions).filter(F.col("command").isNotNull()).select(
        *SAMPLE, "session_id", "status", "command", "wait_type", "wait_time_ms")
    joined = requests.join(workers, [*SAMPLE, "session_id"])
    return joined.select(*SAMPLE, "session_id", "worker_id", "status", "command", F.col("state").alias("worker_state"),
                         _since("wait_started_ms_ticks").alias("suspended_ms"), _since("wait_resumed_ms_ticks").alias("runnable_ms"),
                         "wait_type", "wait_time_ms", "cpu_id", "context_switch_count").orderBy(*SAMPLE, F.desc("runnable_ms"), "worker_id")


def cpu_pressure(workers: DataFrame, min_ms: int = 10) -> DataFrame:
    """Per sample and CPU: total milliseconds its workers spent suspended and runnable, kept above ``min_ms``."""
    per_cpu = workers.groupBy(*SAMPLE, "cpu_id").agg(F.sum(_since("wait_started_ms_ticks")).alias("suspended_ms"),
                                                     F.sum(_since("wait_resumed_ms_ticks")).alias("runnable_ms"))
    return per_cpu.filter(F.col("suspended_ms") + F.col("runnable_ms") > min_ms)


def buffer_usage(buffer_pages: DataFrame) -> DataFrame:
    """Cached pages and GB per database, largest first, without the internal resource database."""
    per_db = buffer_pages.filter(F.col("database_id") != RESOURCE_DATABASE_ID).groupBy("server_id", "database_id").agg(
        F.count("*").alias("pages"), F.count_if("is_modified").alias("modified_pages"))
    return per_db.withColumn("cached_gb", F.col("pages") / float(GB_PAGES)).orderBy("server_id", F.desc("pages"), "database_id")


# Fields read from a scheduler-monitor health record.
HEALTH_RECORD_SCHEMA = ("_id long, SchedulerMonitorEvent struct<SystemHealth: struct<SystemIdle: long, "
                        "ProcessUtilization: long>>")


def cpu_timeline(ring_buffer: DataFrame, scope: Sequence[str] = SAMPLE) -> DataFrame:
    """Per health record: idle, process and other CPU percent with its time and position.

    Only records containing ``<SystemHealth>`` are parsed (a cheap text test
    before the XML parse).  A record's time is the sample time less the ticks
    elapsed since it was written; position is 0 for a sample's newest record
    and negative before it.
    """
    health = ring_buffer.filter(F.col("record").contains("<SystemHealth>"))
    parsed = health.withColumn("_r", F.from_xml("record", HEALTH_RECORD_SCHEMA))
    rows = parsed.select(
        *scope, F.col("_r._id").alias("record_id"),
        F.col("_r.SchedulerMonitorEvent.SystemHealth.SystemIdle").alias("idle_pct"),
        F.col("_r.SchedulerMonitorEvent.SystemHealth.ProcessUtilization").alias("process_pct"),
        F.timestamp_add("MILLISECOND", F.col("record_ticks") - F.col("ms_ticks"), F.col("snapshot_ts"))
        .alias("event_time")).filter(F.col("record_id").isNotNull())
    newest_last = Window.partitionBy(*scope).orderBy(F.col("record_id").desc())
    return rows.select(*scope, "record_id", "event_time", "idle_pct", "process_pct",
                       (F.lit(100) - F.col("idle_pct") - F.col("process_pct")).alias("other_pct"),
                       (F.lit(1) - F.row_number().over(newest_last)).alias("position"))
