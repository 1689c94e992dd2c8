"""Wait and latch reports over cumulative wait samples.

Input rows are ``wait_samples``: one per server, sample and wait or latch type
with counters cumulative since the server's last restart.  Type names may
carry trailing white space and rows may be re-sent, so every report first
cleans them with :func:`clean_wait_samples`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import rstrip_ws
from fleetlens.operators.common import SAMPLE_SCOPE, consecutive_changes, latest_per, rank_top, snapshot_pairs

COUNTERS = ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"]
RESET_ON = COUNTERS[:2]


def clean_wait_samples(samples: DataFrame, kind: str | None = None, by_sample: bool = False, by_type: bool = False,
                       kinds: DataFrame | None = None) -> DataFrame:
    """Trim type names and keep one row per ``(server_id, snapshot_ts, wait_type)``.

    A ``kind`` filter is applied before de-duplication (copies are exact, so
    this changes nothing) so that it reaches the Parquet scan.  With
    ``by_sample`` the rows are first hash-partitioned by
    ``(server_id, snapshot_ts)``: de-duplication and any later per-sample
    window then share that one exchange instead of shuffling twice.  A
    sample holds at most one row per known type, so no partition key is hot.

    With ``by_type`` the rows of one type of a server are put in order of time,
    where copies are neighbours; a later look back at the row before shares that
    exchange and sort.  Rows without a time are then all kept.  ``kinds`` leaves
    out idle types before any exchange.
    """
    rows = samples if kind is None else samples.filter(F.col("kind") == kind)
    if by_sample:
        rows = rows.repartition(*SAMPLE_SCOPE)
    rows = rows.withColumn("wait_type", rstrip_ws("wait_type"))
    if kinds is not None:
        rows = drop_idle(rows, kinds)
    if not by_type:
        return rows.dropDuplicates(["server_id", "snapshot_ts", "wait_type"])
    earlier = F.lag("snapshot_ts").over(Window.partitionBy("server_id", "wait_type").orderBy("snapshot_ts"))
    is_copy = F.coalesce(F.col("_earlier_ts") == F.col("snapshot_ts"), F.lit(False))
    return rows.withColumn("_earlier_ts", earlier).filter(~is_copy).drop("_earlier_ts")


def idle_types(kinds: DataFrame) -> DataFrame:
    """Wait types marked idle.  ``wait_kinds`` is a fixed catalogue of known types, so it is broadcast."""
    return F.broadcast(kinds.filter(F.col("is_idle")).select(rstrip_ws("wait_type").alias("wait_type"))
                       .distinct())


def drop_idle(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """Rows whose type is not idle; types absent from the catalogue count as not idle."""
    return df.join(idle_types(kinds), "wait_type", "left_anti")


def top_waits(samples: DataFrame, kinds: DataFrame, threshold: int = 95) -> DataFrame:
    """Per server sample, the non-idle waits making up the first ``threshold`` % of wait time.

    Waits are ranked by wait time (ties by name).  A row is kept while the
    share of the rows ranked before it is under the threshold, so the row that
    crosses it stays.  The test is done on integers
    (``before * 100 < threshold * total``) so no rounding can move the cut.
    """
    waits = drop_idle(clean_wait_samples(samples.filter(F.col("waiting_tasks_count") > 0), "WAIT", by_sample=True), kinds)
    group = Window.partitionBy(*SAMPLE_SCOPE)
    ordered = group.orderBy(F.col("wait_time_ms").desc(), F.col("wait_type"))
    ranked = (waits
              .withColumn("rank", F.row_number().over(ordered))
              .withColumn("_total", F.sum("wait_time_ms").over(group))
              .withColumn("_before", F.coalesce(
                  F.sum("wait_time_ms").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    kept = ranked.filter(F.col("_before") * 100 < F.lit(threshold) * F.col("_total"))
    wait_s = F.col("wait_time_ms") / 1000.0
    signal_s = F.col("signal_wait_time_ms") / 1000.0
    tasks = F.col("waiting_tasks_count")
    return kept.select(
        "server_id", "snapshot_ts", "wait_type", F.col("rank").cast("int").alias("rank"),
        wait_s.alias("wait_s"), signal_s.alias("signal_s"), (wait_s - signal_s).alias("resource_s"),
        (wait_s / tasks).alias("avg_wait_s"), (signal_s / tasks).alias("avg_signal_s"),
        ((wait_s - signal_s) / tasks).alias("avg_resource_s"), tasks.alias("waiting_tasks_count"),
        (F.col("wait_time_ms") * 100.0 / F.col("_total")).alias("pct"))


def _changes(samples: DataFrame, kind: str | None, kinds: DataFrame | None = None, by_server: bool = False,
             each: bool = False, resets_only: bool = False) -> DataFrame:
    """Changes per type; after a restart those of the row, of ``each`` counter alone, or of the whole server start anew.

    With ``resets_only``, only rows that restarted, and no change of signal wait.
    """
    # pairs come from every sample of a server, whatever kinds it holds
    pairs = snapshot_pairs(samples.select("server_id", "snapshot_ts"))
    if by_server:
        pairs = pairs.join(restarts(samples).withColumn("restarted", F.lit(True)), list(SAMPLE_SCOPE), "left").withColumn(
            "restarted", F.coalesce("restarted", F.lit(False)))
    if not resets_only:
        # one row a sample against one a type: a task hashes its few pairs instead of sorting all its changes to merge them
        pairs = pairs.hint("shuffle_hash")
    # idle types leave first: a type's changes depend only on its own rows
    rows = clean_wait_samples(samples, kind, by_type=True, kinds=kinds)
    return consecutive_changes(rows, pairs, ["wait_type"], RESET_ON if resets_only else COUNTERS, by_item=True,
                               resets_only=resets_only, reset_on=RESET_ON,
                               keep=["kind", "max_wait_time_ms"], restarted="restarted" if by_server else None, each=each)


def wait_deltas(samples: DataFrame, kinds: DataFrame, k: int = 10) -> DataFrame:
    """Per pair of consecutive samples of a server, the ``k`` non-idle waits whose wait time grew most.

    A type missing from the earlier sample starts from 0.  When tasks or wait
    time of any type fell, idle types and latches included, the server
    restarted: all its changes are the new values and ``was_reset`` is set.
    """
    ch = _changes(samples, "WAIT", kinds, by_server=True)
    ch = ch.filter(F.col("delta_waiting_tasks_count") + F.col("delta_wait_time_ms") > 0)
    ranked = rank_top(ch, SAMPLE_SCOPE, [F.col("delta_wait_time_ms").desc(), F.col("wait_type")], k)
    return ranked.select(
        "server_id", "snapshot_ts", "prev_snapshot_ts", "wait_type", F.col("rank").cast("int"),
        F.col("delta_waiting_tasks_count").alias("delta_tasks"),
        F.col("delta_wait_time_ms").alias("delta_wait_ms"),
        F.col("delta_signal_wait_time_ms").alias("delta_signal_ms"),
        "max_wait_time_ms", "was_reset")


def latch_deltas(samples: DataFrame) -> DataFrame:
    """Per pair of consecutive samples, every latch class except BUFFER whose wait or requests grew.

    A counter that fell restarted: its change is its new value, and ``was_reset`` is set.
    """
    ch = _changes(samples, "LATCH", each=True).filter(F.col("wait_type") != "BUFFER")
    ch = ch.filter((F.col("delta_wait_time_ms") > 0) | (F.col("delta_waiting_tasks_count") > 0))
    return ch.select("server_id", "snapshot_ts", "prev_snapshot_ts", F.col("wait_type").alias("latch_class"),
                     F.col("delta_wait_time_ms").alias("delta_wait_ms"),
                     F.col("delta_waiting_tasks_count").alias("delta_requests"), "was_reset")


def latch_share(samples: DataFrame, k: int = 5) -> DataFrame:
    """Per server sample, the ``k`` latch classes other than BUFFER with the largest share of latch wait."""
    latches = clean_wait_samples(samples, "LATCH", by_sample=True).filter(F.col("wait_type") != "BUFFER")
    with_total = latches.withColumn("_total", F.sum("wait_time_ms").over(Window.partitionBy(*SAMPLE_SCOPE)))
    ranked = rank_top(with_total.filter(F.col("wait_time_ms") > 0), SAMPLE_SCOPE,
                      [F.col("wait_time_ms").desc(), F.col("wait_type")], k)
    tasks = F.col("waiting_tasks_count")
    return ranked.select(
        "server_id", "snapshot_ts", F.col("wait_type").alias("latch_class"), F.col("rank").cast("int"),
        (F.col("wait_time_ms") / 1000.0).alias("wait_s"), tasks.alias("waiting_tasks_count"),
        F.when(tasks != 0, F.col("wait_time_ms") / tasks).alias("avg_wait_ms"),
        F.when(F.col("_total") == 0, F.lit(0.0))
        .otherwise(F.col("wait_time_ms") * 100.0 / F.col("_total")).alias("pct"))


def wait_class_trend(samples: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per server, day and wait class: wait time and tasks accumulated from consecutive-sample changes.

    Latches count under their class; idle types are left out; types missing
    from the catalogue fall in class OTHER.  A change belongs to the day of
    its later sample.  A counter that fell restarted: its change is its new value.
    """
    ch = _changes(samples, None, kinds, each=True)
    classes = F.broadcast(kinds.select(rstrip_ws("wait_type").alias("wait_type"), "wait_class")
                          .dropDuplicates(["wait_type"]))
    ch = ch.join(classes, "wait_type", "left")
    return (ch.groupBy("server_id", F.to_date("snapshot_ts").alias("day"),
                       F.coalesce("wait_class", F.lit("OTHER")).alias("wait_class"))
            .agg(F.sum("delta_wait_time_ms").cast("long").alias("delta_wait_ms"),
                 F.sum("delta_waiting_tasks_count").cast("long").alias("delta_tasks"),
                 F.count_if("was_reset").cast("long").alias("resets")))


def changes_since_baseline(samples: DataFrame, kinds: DataFrame, baseline: DataFrame) -> DataFrame:
    """Growth of every non-idle wait and latch class (BUFFER aside) from a stored baseline to the latest sample.

    ``baseline`` holds one earlier sample per server, as ``capture_wait_baseline``
    stores it.  A type missing there starts from 0.  When tasks or wait time of
    any type fell, the server restarted: all its changes are the new values.
    Servers without an earlier baseline give no rows.
    """
    now = clean_wait_samples(latest_per(samples))
    since = baseline.groupBy("server_id").agg(F.max("baseline_ts").alias("baseline_ts"))
    old = baseline.select("server_id", "wait_type", F.struct(*COUNTERS).alias("_old"))
    rows = (now.join(since, "server_id").filter(F.col("baseline_ts") < F.col("snapshot_ts"))
            .join(old, ["server_id", "wait_type"], "left"))
    fell = F.coalesce((F.col("waiting_tasks_count") < F.col("_old.waiting_tasks_count"))
                      | (F.col("wait_time_ms") < F.col("_old.wait_time_ms")), F.lit(False))
    # one sample of a server holds at most one row per known type
    rows = rows.withColumn("was_reset", F.max(fell).over(Window.partitionBy("server_id")))
    fresh = F.col("was_reset") | F.col("_old").isNull()
    tasks, wait, signal = [F.when(fresh, F.col(c)).otherwise(F.col(c) - F.col(f"_old.{c}")) for c in COUNTERS]
    found = drop_idle(rows, kinds).filter(~((F.col("kind") == "LATCH") & (F.col("wait_type") == "BUFFER")))
    return found.select("server_id", "wait_type", "kind", "baseline_ts", "snapshot_ts", tasks.alias("delta_tasks"),
                        wait.alias("delta_wait_ms"), signal.alias("delta_signal_ms"), "was_reset").filter(
        F.col("delta_tasks") + F.col("delta_wait_ms") > 0)


def restarts(samples: DataFrame) -> DataFrame:
    """``(server_id, snapshot_ts)`` of every sample in which tasks or wait time of any type fell."""
    return _changes(samples, None, resets_only=True).select("server_id", "snapshot_ts").distinct()
