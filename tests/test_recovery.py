"""Reports for operators on call: restoring, space, redundant indexes, growth since a baseline, incidents."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import backups, jobs, waits
from fleetlens.plans import databases, incidents, ingest
T0 = dt.datetime(2026, 1, 1)


def hour(n: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def test_restore_starts_from_the_last_full_backup(spark):
    sets = [(1, "D", False, 0, 1), (2, "D", False, 2, 3), (3, "D", True, 8, 9), (4, "I", False, 4, 5), (5, "L", False, 4, 4),
            (6, "L", False, 7, 7), (7, "L", False, 5, 6), (8, "I", False, 1, 9)]
    rows = [(i, s, "a", t, c, hour(b), hour(e), 10, 0, "f") for s in (1, 2) for i, t, c, b, e in
            [(i + 100 * s, *r) for i, *r in sets] if s == 1 or t == "L"]
    done = spark.createDataFrame(rows, "backup_set_id long, server_id long, database_name string, type string, is_copy_only boolean, "
                                 "backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz, backup_size long, "
                                 "compressed_backup_size long, physical_device_name string")
    names = spark.createDataFrame([(1, 5, "a"), (1, 2, "a"), (2, 5, "a")], "server_id long, database_id int, name string")
    got = {(r.server_id, r.step): r.backup_set_id for r in backups.restore_plan(names, done).collect()}
    assert got == {(1, 1): 102, (1, 2): 104, (1, 3): 107, (1, 4): 106, (2, 0): None}


def test_media_are_unchecked_without_a_listing(spark):
    sets = spark.createDataFrame([(s, m, f"{m}.bak", hour(m)) for s in (1, 2) for m in (1, 2)],
                                 "server_id long, media_set_id long, physical_device_name string, backup_finish_date timestamp_ntz")
    listing = spark.createDataFrame([(1, "2.bak"), (2, "1.bak")], "server_id long, file_name string")
    status = lambda df: {(r.server_id, r.media_set_id): r.status for r in df.collect()}
    assert set(status(backups.backup_media_check(sets)).values()) == {"unchecked"}
    assert status(backups.backup_media_check(sets, listing)) == {(1, 1): "missing", (1, 2): "present", (2, 1): "present", (2, 2): "missing"}


def test_media_are_looked_up_in_backup_folders(spark, sf01, scratch_dir):
    sets = spark.read.parquet(f"{sf01}/backup_sets.parquet")
    server, device = sets.groupBy("server_id", "media_set_id").agg(F.max("physical_device_name").alias("d")).select("server_id", "d").first()
    sets.unionByName(sets.withColumn("server_id", F.lit(-1).cast("long"))).write.parquet(f"{scratch_dir}/tables/backup_sets.parquet")
    os.makedirs(f"{scratch_dir}/backups/old")
    with open(f"{scratch_dir}/backups/old/{device.replace(chr(92), '/').split('/')[-1]}", "w") as file:
        file.write("made up for the test")
    found = databases.run_backup_media_check(spark, f"{scratch_dir}/tables", {server: f"{scratch_dir}/backups"})
    status = {(r.server_id == server, r.status) for r in found.select("server_id", "status").distinct().collect()}
    assert status == {(True, "present"), (True, "missing"), (False, "unchecked")}


SAMPLE = ("server_id long, snapshot_ts timestamp_ntz, wait_type string, kind string, waiting_tasks_count long, wait_time_ms long, "
          "max_wait_time_ms long, signal_wait_time_ms long")


def test_growth_since_a_baseline_restarts_by_server(spark, scratch_dir):
    rows = [(1, hour(0), "A", 5, 50), (1, hour(0), "B", 5, 50), (1, hour(9), "A", 7, 80), (1, hour(9), "B", 1, 60), (1, hour(9), "C", 1, 1),
            (2, hour(0), "A", 5, 50), (2, hour(9), "A", 7, 80), (2, hour(9), "C ", 1, 2), (3, hour(9), "A", 1, 1)]
    samples = spark.createDataFrame([(s, t, w, "WAIT", n, ms, 0, None) for s, t, w, n, ms in rows], SAMPLE)
    kinds = spark.createDataFrame([("B", True)], "wait_type string, is_idle boolean")
    for _ in range(2):  # the second capture adds nothing
        ingest.capture_wait_baseline(spark, samples, hour(1), f"{scratch_dir}/b")
    stored = ingest.read_wait_baseline(spark, f"{scratch_dir}/b", hour(1))
    got = {(r.server_id, r.wait_type): (r.delta_tasks, r.delta_wait_ms, r.was_reset)
           for r in waits.changes_since_baseline(samples, kinds, stored).collect()}
    assert spark.read.parquet(f"{scratch_dir}/b").count() == 3
    assert got == {(1, "A"): (7, 80, True), (1, "C"): (1, 1, True), (2, "A"): (2, 30, False), (2, "C"): (1, 2, False)}


def test_when_one_counter_falls_the_whole_server_restarts(spark):
    rows = [(1, 0, "A", "WAIT", 9, 50), (1, 0, "L", "LATCH", 5, 5), (1, 1, "A", "WAIT", 10, 60), (1, 1, "L", "LATCH", 4, 9), (1, 2, "B", "WAIT", 1, 1),
            (1, 3, "A", "WAIT", 4, 70), (2, 0, "A", "WAIT", 9, 50), (2, 1, "A", "WAIT", 10, 60)]
    samples = spark.createDataFrame([(s, hour(h), w, k, n, ms, 0, n) for s, h, w, k, n, ms in rows], SAMPLE)
    kinds = spark.createDataFrame([("A", "WAIT", "c", False), ("L", "LATCH", "c", False)], "wait_type string, kind string, wait_class string, is_idle boolean")
    got = {(r.server_id, r.snapshot_ts, r.wait_type): (r.delta_tasks, r.delta_wait_ms, r.was_reset) for r in waits.wait_deltas(samples, kinds).collect()}
    # absent from the sample just before, A starts from 0 in the last one; the other server goes on
    assert got == {(1, hour(1), "A"): (10, 60, True), (1, hour(2), "B"): (1, 1, False), (1, hour(3), "A"): (4, 70, False), (2, hour(1), "A"): (1, 10, False)}
    # reports by latch and by class restart only the counter that fell
    assert [(r.delta_requests, r.delta_wait_ms, r.was_reset) for r in waits.latch_deltas(samples).collect()] == [(4, 4, True)]
    trend = {(r.server_id, r.wait_class): (r.delta_tasks, r.delta_wait_ms, r.resets) for r in waits.wait_class_trend(samples, kinds).collect()}
    assert trend == {(1, "c"): (1 + 4 + 4, 10 + 4 + 70, 1), (1, "OTHER"): (1, 1, 0), (2, "c"): (1, 10, 0)}


def test_job_sheet_takes_the_last_known_recipient(spark):
    rows = [(1, 1, "j", "old", 0, 1, 20260101, 13000, 5, "", "ann"), (2, 1, "j", "new", 1, 1, 20260102, 0, 5, "m", None)]
    history = spark.createDataFrame(rows, "instance_id long, server_id long, job_id string, job_name string, step_id int, run_status int, "
                                    "run_date int, run_time int, run_duration int, message string, operator_emailed string")
    got = {r.property: r.value for r in jobs.job_property_sheet(history).collect()}
    assert got == {"job_name": "new", "job_steps": "1", "runs": "1", "last_run_start": "2026-01-01 01:30:00", "last_status": "succeeded",
                   "last_message": "", "email_operator": "ann"}


def test_timeline_holds_every_kind_of_event(spark, sf01):
    read = lambda t: spark.read.parquet(f"{sf01}/{t}.parquet")
    fallen = spark.createDataFrame([(1, hour(i), w, "WAIT", n, n, 0, n) for i, n in enumerate([5, 2, 3]) for w in "AB"], SAMPLE)
    rows = incidents.incident_timeline(fallen, read("job_history"), read("error_log"), read("session_requests"))
    counts = {r.kind: r["count"] for r in rows.groupBy("kind").count().collect()}
    failed = read("job_history").filter("step_id = 0 AND run_status = 0").select("instance_id").distinct().count()
    assert set(counts) == {"restart", "job_failed", "error", "blocking"} and (counts["restart"], counts["job_failed"]) == (1, failed)
    assert rows.filter("end_ts < event_ts OR kind != 'restart' AND subject IS NULL").count() == 0
    assert incidents.run_incident_timeline(spark, sf01).filter("kind = 'job_failed'").count() == failed
