"""Ingest and merge jobs: idempotence under reruns and overlaps, and agreement with plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import ingest, jobs
from fleetlens.sources.readers import read_snapshots, read_table
from fleetlens.sources.schemas import schema_of
from fleetlens.sources.store import merge_ranges
from tests.oracle import assert_same_rows

CASES = ["load_wait_samples", "load_file_io_samples", "load_perf_counters", "load_error_log",
         "merge_backup_sets", "capture_wait_baseline", "read_snapshots"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name, scratch_dir):
    kwargs = {} if name == "read_snapshots" else (
        {"path": f"{scratch_dir}/t"} if name in ("merge_backup_sets", "capture_wait_baseline")
        else {"out_dir": scratch_dir})
    df = getattr(ingest, f"run_{name}")(spark, sf01, **kwargs)
    sql = getattr(ingest, f"{name.upper()}_SQL")
    cols = None
    if name == "load_file_io_samples":
        cols = ["server_id", "snapshot_ts", "snapshot_date", "database_id", "file_id", "type_desc", "size_mb",
                "used_mb", "num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]
    assert assert_same_rows(df, sf01, sql, cols) > 0


@pytest.mark.parametrize("name", CASES)
def test_odd_rows_match_sql(spark, odd, name, scratch_dir):
    kwargs = {} if name == "read_snapshots" else (
        {"path": f"{scratch_dir}/t"} if name in ("merge_backup_sets", "capture_wait_baseline")
        else {"out_dir": scratch_dir})
    df = getattr(ingest, f"run_{name}")(spark, odd, **kwargs)
    assert_same_rows(df, odd, getattr(ingest, f"{name.upper()}_SQL"))


def test_reload_and_overlap_add_nothing(spark, sf01, scratch_dir):
    raw = read_table(spark, sf01, "wait_samples")
    cut = dt.datetime(2026, 3, 9)
    ingest.load_wait_samples(spark, raw.filter(raw.snapshot_ts < cut), scratch_dir)
    ingest.load_wait_samples(spark, raw.filter(raw.snapshot_ts >= dt.datetime(2026, 3, 5)), scratch_dir)
    again = ingest.load_wait_samples(spark, raw, scratch_dir)
    once = ingest.load_wait_samples(spark, raw, f"{scratch_dir}/once")
    assert again.count() == once.count()
    assert again.select("server_id", "snapshot_ts", "wait_type").distinct().count() == once.count()


def test_error_log_reload_keeps_copy_counts(spark, sf01, scratch_dir):
    raw = read_table(spark, sf01, "error_log")
    first = {tuple(r[:4]): r.n_copies for r in ingest.load_error_log(spark, raw, scratch_dir).select(
        "server_id", "log_date", "process_info", "text", "n_copies").collect()}
    second = {tuple(r[:4]): r.n_copies for r in ingest.load_error_log(spark, raw, scratch_dir).select(
        "server_id", "log_date", "process_info", "text", "n_copies").collect()}
    assert first == second


def test_quarantine_gets_bad_counters(spark, scratch_dir):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, "A ", "WAIT", 1, 10, 10, None, t), (1, t, "B", "WAIT", -1, 10, 10, None, t),
            (1, t, "C", "WAIT", 1, None, 10, None, t), (1, t, "A", "WAIT", 1, 10, 10, None, t)]
    raw = spark.createDataFrame(rows, schema_of("wait_samples"))
    stored = ingest.load_wait_samples(spark, raw, scratch_dir)
    assert [r.wait_type for r in stored.collect()] == ["A"]
    bad = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert sorted((r.wait_type, r.reason) for r in bad.collect()) == [
        ("B", "bad waiting_tasks_count"), ("C", "bad wait_time_ms")]


def test_baseline_capture_is_idempotent(spark, sf01, scratch_dir):
    samples = read_table(spark, sf01, "wait_samples")
    as_of = dt.datetime(2026, 3, 8, 12)
    a = ingest.capture_wait_baseline(spark, samples, as_of, scratch_dir).count()
    b = ingest.capture_wait_baseline(spark, samples, as_of, scratch_dir).count()
    assert a == b > 0 and spark.read.parquet(scratch_dir).count() == a


def test_read_snapshots_missing_columns_read_as_null(spark, scratch_dir):
    t = dt.datetime(2026, 1, 1, 10)
    # an older server's export: no signal time and no arrival time
    old = spark.createDataFrame([(7, t, "LCK_M_S", "WAIT", 3, 30, 20)],
                                "server_id long, snapshot_ts timestamp_ntz, wait_type string, kind string, "
                                "waiting_tasks_count long, wait_time_ms long, max_wait_time_ms long")
    old.write.parquet(f"{scratch_dir}/pq")
    old.write.json(f"{scratch_dir}/js")
    for fmt, path in (("parquet", f"{scratch_dir}/pq"), ("json", f"{scratch_dir}/js")):
        rows = read_snapshots(spark, path, "wait_samples", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2),
                                     fmt=fmt).collect()
        assert len(rows) == 1 and rows[0].signal_wait_time_ms is None and rows[0].received_ts is None
        assert rows[0].wait_time_ms == 30
        assert not read_snapshots(spark, path, "wait_samples", t, t, fmt=fmt).collect()


def test_merge_replaces_and_reruns_append_nothing(spark, scratch_dir):
    import glob

    from fleetlens.sources.store import upsert
    schema = "k long, day date, v string"
    d = dt.date(2026, 1, 1)
    path = f"{scratch_dir}/t"

    def load(rows):
        return sorted(map(tuple, upsert(spark, spark.createDataFrame(rows, schema), path, ["k"], ["day"]).collect()))

    assert load([(1, d, "a"), (2, d, None)]) == [(1, d, "a"), (2, d, None)]
    files = len(glob.glob(f"{path}/**/*.parquet", recursive=True))
    assert load([(1, d, "a"), (2, d, None)]) == [(1, d, "a"), (2, d, None)]
    assert len(glob.glob(f"{path}/**/*.parquet", recursive=True)) == files
    assert load([(1, d, "b")]) == [(1, d, "b"), (2, d, None)]
    assert load([(1, d, "a")]) == [(1, d, "a"), (2, d, None)]


def test_an_older_version_of_a_backup_set_can_return(spark, sf01, scratch_dir):
    path = f"{scratch_dir}/sets"
    first = spark.read.parquet(f"{sf01}/backup_sets.parquet").orderBy("backup_set_id").limit(1)
    moved = first.withColumn("backup_start_date", F.expr("backup_start_date - interval 40 days"))
    for batch in (first, moved, first):
        stored = ingest.merge_backup_sets(spark, batch, path)
    assert [r.backup_start_date for r in stored.collect()] == [first.first().backup_start_date]
    plan = stored.filter("id_range = 0")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(id_range" in plan


def test_merged_ranges_hold_each_key_once(spark, scratch_dir):
    schema, path = "k long, part long, v string", f"{scratch_dir}/merged"

    def merge(*rows):
        return sorted(map(tuple, merge_ranges(spark, spark.createDataFrame(rows, schema), path, ["k"], ["part"]).collect()))

    def versions():
        return {(r.part, r._version) for r in spark.read.parquet(f"{path}/_log").collect()}

    assert merge((1, 0, "a"), (2, 0, None), (9, 1, "x")) == [(1, 0, "a"), (2, 0, None), (9, 1, "x")]
    first = versions()
    assert merge((2, 0, None), (9, 1, "x")) == [(1, 0, "a"), (2, 0, None), (9, 1, "x")] and versions() == first
    assert merge((2, 0, "b"), (3, 0, "c"), (9, 1, "x")) == [(1, 0, "a"), (2, 0, "b"), (3, 0, "c"), (9, 1, "x")]
    (part, version), = versions() - first
    newest = spark.read.parquet(f"{path}/_version={version}")
    assert part == 0 and sorted(r.k for r in newest.collect()) == [1, 2, 3]  # the changed range anew, the other one untouched
    spark.createDataFrame([(1, 0, "lost")], schema).write.partitionBy("part").parquet(f"{path}/_version={version + 1}")  # a merge that failed
    assert merge((9, 1, "x")) == [(1, 0, "a"), (2, 0, "b"), (3, 0, "c"), (9, 1, "x")]


def test_a_stored_run_is_replaced(spark, sf01, scratch_dir):
    history = read_table(spark, sf01, "job_history").orderBy("instance_id").limit(3)
    jobs.merge_job_history(spark, history, f"{scratch_dir}/jobs")
    stored = jobs.merge_job_history(spark, history.limit(1).withColumn("run_status", F.lit(7)), f"{scratch_dir}/jobs")
    got = [r.status_text for r in stored.orderBy("instance_id").collect()]
    assert len(got) == 3 and got[0] == "7"


def test_baselines_lie_under_the_day_of_their_sample(spark, scratch_dir):
    t = dt.datetime(2026, 1, 1, 23)
    rows = [(s, at, "A", "WAIT", 1, 10, 10, None, at) for s, at in ((1, t), (2, t + dt.timedelta(days=1)))]
    samples = spark.createDataFrame(rows, schema_of("wait_samples"))
    for batch in (samples.limit(0).unionByName(samples.filter("server_id = 1")), samples, samples):
        ingest.capture_wait_baseline(spark, batch, dt.datetime(2026, 1, 5), f"{scratch_dir}/b")
    stored = spark.read.parquet(f"{scratch_dir}/b")
    assert {(r.server_id, str(r.baseline_date)) for r in stored.collect()} == {(1, "2026-01-01"), (2, "2026-01-02")} and stored.count() == 2
