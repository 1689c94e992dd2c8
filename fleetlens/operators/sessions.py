"""Session, blocking, transaction and lock reports over session snapshots.

``session_requests`` holds one row per server, sample and session; held locks
are a list column.  Blocking links point from a session to the session that
blocks it (``blocking_session_id > 0``); chains and cycles occur.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import cut_statement, rstrip_spaces, rstrip_ws, unsigned_32
from fleetlens.operators.common import SAMPLE_SCOPE
from fleetlens.operators.workload import batch_texts
from fleetlens.session import checkpoint_dir

SESSION_KEY = ["server_id", "snapshot_ts", "session_id"]
LOCK_FIELDS = ["resource_type", "resource_description", "request_mode", "request_status", "object_id", "index_id"]


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """One row per server, sample and session."""
    return sessions.dropDuplicates(SESSION_KEY)


def blockers(sessions: DataFrame) -> DataFrame:
    """Distinct ``(server_id, snapshot_ts, session_id)`` that block some session of their sample."""
    return (sessions.filter(F.col("blocking_session_id") > 0)
            .select(*SAMPLE_SCOPE, F.col("blocking_session_id").alias("session_id")).distinct())


def active_requests(sessions: DataFrame, texts: DataFrame) -> DataFrame:
    """User sessions (not the collector's own) that run a request or block another session."""
    s = clean_sessions(sessions)
    flagged = s.join(blockers(s).withColumn("is_blocker", F.lit(True)), SESSION_KEY, "left").withColumn(
        "is_blocker", F.coalesce("is_blocker", F.lit(False)))
    rows = flagged.filter(F.col("is_user_process") & ~F.col("is_collector")
                          & (F.col("command").isNotNull() | F.col("is_blocker")))
    rows = rows.join(batch_texts(texts), ["server_id", "sql_handle"], "left")
    return rows.select(
        *SESSION_KEY, "blocking_session_id", "is_blocker", "command", "wait_type", "wait_time_ms",
        unsigned_32("total_elapsed_time_ms").alias("elapsed_ms"), "granted_memory_kb",
        cut_statement("text", "statement_start_offset", "statement_end_offset").alias("statement_text"))


def blocking_sessions(sessions: DataFrame) -> DataFrame:
    """Blocked sessions and the sessions blocking them, idle blockers included.

    A session both blocked and blocking appears once in each role.
    """
    s = clean_sessions(sessions)
    cols = [*SESSION_KEY, "blocking_session_id", "status", "wait_type"]
    blocked = s.filter(F.col("blocking_session_id") > 0).select(*cols).withColumn("role", F.lit("blocked"))
    blocking = s.join(blockers(s), SESSION_KEY, "left_semi").select(*cols).withColumn("role", F.lit("blocker"))
    return blocked.unionByName(blocking).select(*SESSION_KEY, "role", "blocking_session_id", "status", "wait_type")


def blocking_chains(sessions: DataFrame, max_depth: int = 100) -> DataFrame:
    """For every blocked session: its root blocker, chain depth and whether the chain runs into a cycle.

    Links are followed by pointer jumping: each round joins the link table
    with itself, doubling the number of links every entry covers.  A chain
    without a cycle has at most as many links as its sample has blocked
    sessions, so ``ceil(log2(n + 1))`` rounds, with ``n`` the largest number of
    blocked sessions in one sample (one scalar aggregate), resolve every
    chain; whatever still ends on a blocked session after that loops (a
    deadlock) and gets NULL root and depth.  Rounds touch blocked sessions
    only and each round is checkpointed to keep the plan small.  The root is
    the first session reached that is not blocked, or a blocker id with no row
    in the sample; chains longer than ``max_depth`` get NULL root and depth.
    """
    checkpoint_dir(sessions.sparkSession)
    s = clean_sessions(sessions).select(*SESSION_KEY, "blocking_session_id")
    links = s.filter(F.col("blocking_session_id") > 0).select(
        *SESSION_KEY, F.col("blocking_session_id").alias("anc"), F.lit(1).cast("long").alias("dist"))
    widest = links.groupBy(*SAMPLE_SCOPE).count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(widest + 1)))
    edges = links
    for _ in range(rounds):
        nxt = edges.select(*SAMPLE_SCOPE, F.col("session_id").alias("anc"), F.col("anc").alias("_anc2"),
                           F.col("dist").alias("_dist2"))
        edges = (edges.join(nxt, [*SAMPLE_SCOPE, "anc"], "left")
                 .select(*SESSION_KEY,
                         F.coalesce("_anc2", "anc").alias("anc"),
                         (F.col("dist") + F.coalesce("_dist2", F.lit(0))).alias("dist")))
        edges = edges.checkpoint(eager=True)
    # an ancestor that is itself blocked means no root was reached
    still_blocked = links.select(*SAMPLE_SCOPE, F.col("session_id").alias("anc"), F.lit(True).alias("_blocked"))
    resolved = edges.join(still_blocked, [*SAMPLE_SCOPE, "anc"], "left")
    has_root = F.col("_blocked").isNull()
    within = has_root & (F.col("dist") <= max_depth)
    return resolved.select(
        *SESSION_KEY,
        F.when(within, F.col("anc")).cast("int").alias("root_session_id"),
        F.when(within, F.col("dist")).cast("int").alias("depth"),
        (~has_root).alias("in_cycle"))


def blocking_incidents(sessions: DataFrame, max_depth: int = 100) -> DataFrame:
    """Runs of consecutive samples of a server in which the same root session blocks others.

    Samples are numbered per server; a run is a gap-free sequence of numbers
    for one root (gaps and islands), with its first and last sample and the
    peak number of sessions blocked by that root in one sample.
    """
    s = clean_sessions(sessions)
    numbered = (s.select("server_id", "snapshot_ts").distinct()
                .withColumn("_n", F.row_number().over(Window.partitionBy("server_id").orderBy("snapshot_ts"))))
    per_sample = (blocking_chains(s, max_depth).filter(F.col("root_session_id").isNotNull())
                  .groupBy(*SAMPLE_SCOPE, "root_session_id").agg(F.count(F.lit(1)).alias("blocked")))
    runs = per_sample.join(numbered, list(SAMPLE_SCOPE), "inner")
    island = F.col("_n") - F.row_number().over(Window.partitionBy("server_id", "root_session_id").orderBy("_n"))
    return (runs.withColumn("_island", island)
            .groupBy("server_id", "root_session_id", "_island")
            .agg(F.min("snapshot_ts").alias("first_ts"), F.max("snapshot_ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("samples"), F.max("blocked").alias("max_blocked"))
            .drop("_island"))


def open_transactions(sessions: DataFrame) -> DataFrame:
    """Sessions holding open transactions, with their age in a readable unit and idle time."""
    s = clean_sessions(sessions).filter((F.col("open_transaction_count") > 0)
                                        & F.col("transaction_begin_ts").isNotNull())
    age = F.timestamp_diff("SECOND", "transaction_begin_ts", "snapshot_ts")
    idle = F.timestamp_diff("SECOND", F.least("last_read_ts", "last_write_ts"), "snapshot_ts")
    out = s.withColumn("age_s", age)
    return out.select(
        *SESSION_KEY, "database_id", "open_transaction_count", "age_s",
        F.when(F.col("age_s") >= 3600, F.lit("h")).when(F.col("age_s") >= 60, F.lit("min")).otherwise(F.lit("s"))
        .alias("age_unit"),
        F.when(F.col("age_s") >= 3600, F.floor(F.col("age_s") / 3600))
        .when(F.col("age_s") >= 60, F.floor(F.col("age_s") / 60)).otherwise(F.col("age_s")).cast("long")
        .alias("age_value"),
        idle.alias("idle_s"), "login_name")


def session_inventory(sessions: DataFrame, session_id: int | None = None, address: str | None = None) -> DataFrame:
    """Distinct client connections of user sessions with first and last sight and counts."""
    s = clean_sessions(sessions).filter(F.col("is_user_process")).withColumn("host_name", rstrip_ws("host_name"))
    if session_id is not None:
        s = s.filter(F.col("session_id") == session_id)
    if address is not None:
        s = s.filter(F.col("client_net_address") == address)
    return s.groupBy("server_id", "login_name", "host_name", "program_name", "client_net_address").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"), F.count("command").alias("commands"))


def lock_rows(sessions: DataFrame) -> DataFrame:
    """One row per held lock with its position (from 1) and its session's columns."""
    s = clean_sessions(sessions)
    exploded = s.select("*", F.posexplode("held_locks").alias("_pos", "_lock")).drop("held_locks")
    return exploded.select(
        "*", (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col(f"_lock.{f}").alias(f) for f in LOCK_FIELDS]).drop("_pos", "_lock").withColumn(
        "resource_description", rstrip_spaces("resource_description"))


def lock_summary(sessions: DataFrame) -> DataFrame:
    """Held locks merged by session, database, resource, mode and status, with counts."""
    return lock_rows(sessions).groupBy(
        *SESSION_KEY, "database_id", "resource_type", "request_mode", "request_status", "object_id", "index_id"
    ).agg(F.count(F.lit(1)).alias("locks"), F.max("last_read_ts").alias("last_read_ts"),
          F.max("last_write_ts").alias("last_write_ts"))


def filter_locks(sessions: DataFrame, mode: str | None = None, kind: str | None = None,
                 any_id: int | None = None, client: str | None = None) -> DataFrame:
    """Held locks matching every given filter.

    ``any_id`` matches object, database or session id (NULL read as 0);
    ``client`` matches address, host, login or program name, ignoring case and
    trailing white space.
    """
    locks = lock_rows(sessions)
    if mode is not None:
        locks = locks.filter(F.col("request_mode") == mode)
    if kind is not None:
        locks = locks.filter(F.col("resource_type") == kind)
    if any_id is not None:
        locks = locks.filter(F.lit(any_id).isin(F.coalesce("object_id", F.lit(0)),
                                                F.coalesce("database_id", F.lit(0)),
                                                F.coalesce("session_id", F.lit(0))))
    if client is not None:
        wanted = client.rstrip().lower()
        locks = locks.filter(F.lit(wanted).isin(*[F.lower(rstrip_ws(c)) for c in
                                                  ("client_net_address", "host_name", "login_name",
                                                   "program_name")]))
    return locks.select(*SESSION_KEY, "position", "database_id", "resource_type", "resource_description",
                        "request_mode", "request_status", "object_id", "index_id")


def locate_locks(sessions: DataFrame) -> DataFrame:
    """For every held lock, the file, page and row it sits on, read from its resource description."""
    locks = lock_rows(sessions)
    d = F.rtrim(F.substring("resource_description", 1, 32))
    t = F.col("resource_type")
    placed = (t.isin("PAGE", "RID")) & d.isNotNull()

    def part(n: int):
        return F.when(placed, F.split_part(d, F.lit(":"), F.lit(n))).otherwise(F.lit(""))

    return locks.select(*SESSION_KEY, "position", "resource_type",
                        part(1).alias("file_id"), part(2).alias("page_id"),
                        F.when(placed & (t == "RID"), F.split_part(d, F.lit(":"), F.lit(3))).otherwise(F.lit(""))
                        .alias("row_id"))


def session_waits(sessions: DataFrame) -> DataFrame:
    """Per server sample and wait type: sessions waiting on it, how many of them are blocked by another
    session, and their total and longest current wait.

    The collector's own session is left out; type names lose trailing white
    space.  A partial aggregate per sample and type, so a type that nearly
    every session waits on is one row per task before the shuffle.
    """
    s = clean_sessions(sessions).filter(F.col("wait_type").isNotNull() & ~F.coalesce("is_collector", F.lit(False)))
    return s.groupBy(*SAMPLE_SCOPE, rstrip_ws("wait_type").alias("wait_type")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("blocking_session_id") > 0).alias("blocked"),
        F.sum("wait_time_ms").alias("total_wait_ms"), F.max("wait_time_ms").alias("max_wait_ms"))
