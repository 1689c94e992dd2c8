"""Streaming wait deltas against a brute-force replay, over several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pandas as pd

from fleetlens.plans import streams
from fleetlens.sources.readers import read_table
from fleetlens.sources.schemas import schema_of
from fleetlens.streaming.io_deltas import IO_DELTA_SCHEMA, start_io_deltas
from fleetlens.streaming.replica_changes import CHANGE_SCHEMA, start_replica_changes
from fleetlens.streaming.wait_deltas import OUTPUT_SCHEMA, start_wait_deltas
from tests.oracle import assert_same_rows


def brute_force(samples: pd.DataFrame, idle: set[str]) -> set[tuple]:
    """Replay every key's samples one by one in arrival order."""
    out = set()
    samples = samples.assign(wait_type=samples.wait_type.str.rstrip())
    samples = samples[~samples.wait_type.isin(idle)].sort_values(["received_ts", "snapshot_ts"], kind="stable")
    for (server, wt), rows in samples.groupby(["server_id", "wait_type"], sort=False):
        last = None
        for r in rows.itertuples():
            if last is not None and r.snapshot_ts <= last.snapshot_ts:
                continue
            if last is not None:
                reset = r.waiting_tasks_count < last.waiting_tasks_count or r.wait_time_ms < last.wait_time_ms
                sig = None
                if not pd.isna(r.signal_wait_time_ms) and (reset or not pd.isna(last.signal_wait_time_ms)):
                    sig = int(r.signal_wait_time_ms if reset else r.signal_wait_time_ms - last.signal_wait_time_ms)
                out.add((server, wt, r.snapshot_ts, last.snapshot_ts,
                         int(r.waiting_tasks_count if reset else r.waiting_tasks_count - last.waiting_tasks_count),
                         int(r.wait_time_ms if reset else r.wait_time_ms - last.wait_time_ms), sig, bool(reset)))
            last = r
    return out


def as_set(df) -> set[tuple]:
    pdf = df.toPandas()
    return {(int(r.server_id), r.wait_type, r.snapshot_ts, r.prev_snapshot_ts, int(r.delta_tasks),
             int(r.delta_wait_ms), None if pd.isna(r.delta_signal_ms) else int(r.delta_signal_ms),
             bool(r.was_reset)) for r in pdf.itertuples()}


def _expected(spark, tables):
    samples = read_table(spark, tables, "wait_samples").toPandas()
    idle = {w.rstrip() for w in read_table(spark, tables, "wait_kinds").filter("is_idle").toPandas().wait_type}
    return brute_force(samples, idle)


def test_stream_matches_replay(spark, sf01, scratch_dir):
    got = as_set(streams.run_stream_wait_deltas(spark, sf01, out_dir=scratch_dir))
    assert got and got == _expected(spark, sf01)


def test_odd_rows_match_replay(spark, odd, scratch_dir):
    assert as_set(streams.run_stream_wait_deltas(spark, odd, out_dir=scratch_dir)) == _expected(spark, odd)


def test_restart_and_batches_give_same_result(spark, sf01, scratch_dir):
    raw = read_table(spark, sf01, "wait_samples")
    pdf = raw.toPandas().sort_values("received_ts", kind="stable")
    parts = [pdf.iloc[i * len(pdf) // 3:(i + 1) * len(pdf) // 3] for i in range(3)]
    staged = []
    for i, part in enumerate(parts):
        folder = f"{scratch_dir}/stage{i}"
        spark.createDataFrame(part, raw.schema).coalesce(1).write.parquet(folder)
        staged.append(glob.glob(f"{folder}/*.parquet")[0])
    kinds = read_table(spark, sf01, "wait_kinds")
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    shutil.copy(staged[0], f"{source}/part0.parquet")
    start_wait_deltas(spark, source, kinds, f"{scratch_dir}/sink", f"{scratch_dir}/ckpt").awaitTermination()
    for i in (1, 2):
        shutil.copy(staged[i], f"{source}/part{i}.parquet")
    start_wait_deltas(spark, source, kinds, f"{scratch_dir}/sink", f"{scratch_dir}/ckpt").awaitTermination()
    restarted = as_set(spark.read.schema(OUTPUT_SCHEMA).parquet(f"{scratch_dir}/sink"))
    start_wait_deltas(spark, source, kinds, f"{scratch_dir}/sink1", f"{scratch_dir}/ckpt1",
                      max_files_per_trigger=1).awaitTermination()
    batched = as_set(spark.read.schema(OUTPUT_SCHEMA).parquet(f"{scratch_dir}/sink1"))
    expected = _expected(spark, sf01)
    assert restarted == expected and batched == expected
    assert spark.read.schema(OUTPUT_SCHEMA).parquet(f"{scratch_dir}/sink").count() == len(expected)


def test_a_backlog_of_many_files_may_be_in_any_order(spark, scratch_dir):
    # more files than one, the newest samples in the oldest files
    t0 = dt.datetime(2026, 1, 1)
    columns = [c.split(" ")[0] for c in schema_of("wait_samples").split(", ")]
    source = f"{scratch_dir}/source"
    for i in reversed(range(70)):
        at = t0 + dt.timedelta(minutes=5 * i)
        row = dict.fromkeys(columns, 0) | {"server_id": 1, "snapshot_ts": at, "received_ts": at, "wait_type": "LOCK", "kind": "WAIT",
                                           "waiting_tasks_count": i, "wait_time_ms": 10 * i}
        folder = f"{scratch_dir}/staged{i}"
        spark.createDataFrame([tuple(row[c] for c in columns)], schema_of("wait_samples")).coalesce(1).write.parquet(folder)
        os.makedirs(source, exist_ok=True)
        target = shutil.copy(glob.glob(f"{folder}/*.parquet")[0], f"{source}/{i}.parquet")
        os.utime(target, (1_700_000_000 - 60 * i,) * 2)
    kinds = spark.createDataFrame([("SLEEP", "WAIT", "Idle", True)], schema_of("wait_kinds"))
    start_wait_deltas(spark, source, kinds, f"{scratch_dir}/sink", f"{scratch_dir}/ckpt").awaitTermination()
    got = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{scratch_dir}/sink").collect()
    assert len(got) == 69 and {(r.delta_tasks, r.delta_wait_ms, r.was_reset) for r in got} == {(1, 10, False)}


def test_changes_sum_to_last_minus_first_without_resets(spark, sf01, scratch_dir):
    out = streams.run_stream_wait_deltas(spark, sf01, out_dir=scratch_dir).toPandas()
    raw = read_table(spark, sf01, "wait_samples").toPandas()
    raw["wait_type"] = raw.wait_type.str.rstrip()
    value = raw.drop_duplicates(["server_id", "wait_type", "snapshot_ts"]).set_index(
        ["server_id", "wait_type", "snapshot_ts"]).wait_time_ms
    checked = 0
    for (server, wt), g in out.groupby(["server_id", "wait_type"]):
        if g.was_reset.any():
            continue
        first, last = g.prev_snapshot_ts.min(), g.snapshot_ts.max()
        assert g.delta_wait_ms.sum() == value[(server, wt, last)] - value[(server, wt, first)]
        checked += 1
    assert checked > 0


def test_stream_matches_sql(spark, sf01, scratch_dir):
    df = streams.run_stream_wait_deltas(spark, sf01, out_dir=scratch_dir)
    assert assert_same_rows(df, sf01, streams.STREAM_WAIT_DELTAS_SQL) > 0


def test_generic_counter_stream_on_file_counters(spark, scratch_dir):
    from fleetlens.streaming.wait_deltas import counter_delta_stream
    schema = "server_id long, database_id int, file_id int, snapshot_ts timestamp_ntz, reads long, writes long"
    t = [dt.datetime(2026, 1, 1) + dt.timedelta(minutes=5 * i) for i in range(4)]
    batches = [[(1, 5, 1, t[0], 10, 1), (1, 5, 2, t[0], 3, 3)],
               [(1, 5, 1, t[1], 15, 1), (1, 5, 1, t[0], 10, 1)],      # a repeat of an older sample is dropped
               [(1, 5, 1, t[2], 4, 2), (1, 5, 2, t[2], 9, 3)]]         # restart of file 1
    source = f"{scratch_dir}/src"
    for i, rows in enumerate(batches):
        spark.createDataFrame([r for r in rows], schema).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    out = counter_delta_stream(stream, ["server_id", "database_id", "file_id"], ["reads", "writes"],
                               arrival="snapshot_ts")
    query = (out.writeStream.format("parquet").option("path", f"{scratch_dir}/sink")
             .option("checkpointLocation", f"{scratch_dir}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    got = sorted((r.file_id, r.snapshot_ts, r.delta_reads, r.delta_writes, r.was_reset)
                 for r in spark.read.parquet(f"{scratch_dir}/sink").collect())
    assert got == [(1, t[1], 5, 0, False), (1, t[2], 4, 2, True), (2, t[2], 6, 0, False)]


def test_watermark_drops_samples_behind_it(spark, scratch_dir):
    from fleetlens.streaming.wait_deltas import counter_delta_stream
    schema = "server_id long, file_id int, snapshot_ts timestamp_ntz, reads long"
    t = [dt.datetime(2026, 1, 1) + dt.timedelta(minutes=5 * i) for i in range(4)]
    # late rows are judged against the watermark as it stood one micro-batch earlier, so the late sample comes
    # two batches after the sample that moves the watermark to t[1]
    batches = [[(1, 1, t[0], 1), (1, 1, t[3], 7)],
               [(1, 1, t[3] + dt.timedelta(minutes=1), 8)],
               [(1, 2, t[0], 5)],                      # 15 minutes behind the newest sample: past a 10 minute bound
               [(1, 2, t[3], 9)]]
    got = {}
    for delay in (None, "10 minutes"):
        root = f"{scratch_dir}/{'late' if delay else 'all'}"
        for rows in batches:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/src")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/src")
        out = counter_delta_stream(stream, ["server_id", "file_id"], ["reads"], arrival="snapshot_ts", watermark=delay)
        query = (out.writeStream.format("parquet").option("path", f"{root}/sink")
                 .option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start())
        query.awaitTermination()
        got[delay] = sorted((r.file_id, r.delta_reads) for r in spark.read.parquet(f"{root}/sink").collect())
    assert got[None] == [(1, 1), (1, 6), (2, 4)]
    assert got["10 minutes"] == [(1, 1), (1, 6)]


def test_stream_matches_sql_on_odd_rows(spark, odd, scratch_dir):
    df = streams.run_stream_wait_deltas(spark, odd, out_dir=scratch_dir)
    assert_same_rows(df, odd, streams.STREAM_WAIT_DELTAS_SQL)


def test_file_stream_matches_sql(spark, sf01, odd, scratch_dir):
    for i, tables in enumerate([sf01, odd]):
        got = streams.run_stream_io_deltas(spark, tables, out_dir=f"{scratch_dir}/{i}")
        assert assert_same_rows(got, tables, streams.STREAM_IO_DELTAS_SQL) > 0


def test_file_stream_resumes_after_a_restart(spark, sf01, scratch_dir):
    samples = read_table(spark, sf01, "file_io_samples")
    middle = samples.selectExpr("percentile_approx(snapshot_ts, 0.5)").first()[0]
    source, sink, state = (f"{scratch_dir}/{name}" for name in ("source", "sink", "state"))
    for part in (samples.filter(samples.snapshot_ts <= middle), samples.filter(samples.snapshot_ts > middle)):
        part.coalesce(1).write.mode("append").parquet(source)
        start_io_deltas(spark, source, sink, state).awaitTermination()
    start_io_deltas(spark, source, sink, state).awaitTermination()  # nothing new: adds nothing
    assert_same_rows(spark.read.schema(IO_DELTA_SCHEMA).parquet(sink), sf01, streams.STREAM_IO_DELTAS_SQL)


def test_replica_changes_match_sql(spark, sf01, odd, scratch_dir):
    for name, tables in (("sf01", sf01), ("odd", odd)):
        found = streams.run_stream_replica_changes(spark, tables, f"{scratch_dir}/{name}")
        assert assert_same_rows(found, tables, streams.STREAM_REPLICA_CHANGES_SQL) > 0


def test_replica_changes_resume_in_the_middle_of_a_sample(spark, sf01, scratch_dir):
    rows = read_table(spark, sf01, "replica_databases").toPandas().sort_values("snapshot_ts", kind="stable")
    os.makedirs(f"{scratch_dir}/in")
    cuts = [0, len(rows) // 3 + 1, len(rows) // 2 + 1, len(rows)]  # samples lie across files, each read by a run of its own
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(rows[a:b].astype(object).where(rows[a:b].notna(), None), schema_of("replica_databases")).coalesce(1).write.parquet(
            f"{scratch_dir}/part{i}")
        for file in glob.glob(f"{scratch_dir}/part{i}/*.parquet"):
            shutil.copy(file, f"{scratch_dir}/in/{i}.parquet")
        start_replica_changes(spark, f"{scratch_dir}/in", f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint").awaitTermination()
    found = spark.read.schema(CHANGE_SCHEMA).parquet(f"{scratch_dir}/sink")
    assert assert_same_rows(found, sf01, streams.STREAM_REPLICA_CHANGES_SQL) > 0
