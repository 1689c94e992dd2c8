"""Wait and latch reports: hand-worked cases and agreement with plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import waits
from fleetlens.plans import waits as jobs
from tests.oracle import assert_same_rows

WS = ("server_id long, snapshot_ts timestamp_ntz, wait_type string, kind string, waiting_tasks_count long, "
      "wait_time_ms long, max_wait_time_ms long, signal_wait_time_ms long, received_ts timestamp_ntz")
KINDS = "wait_type string, kind string, wait_class string, is_idle boolean"
T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 1, 0, 5)
T2 = dt.datetime(2026, 1, 1, 0, 10)


def _kinds(spark):
    return spark.createDataFrame([("IDLE_X", "WAIT", "Idle", True), ("A", "WAIT", "Lock", False)], KINDS)


def _row(server, ts, wt, tasks, wait, signal=None, kind="WAIT"):
    return (server, ts, wt, kind, tasks, wait, wait, signal, ts)


def test_top_waits_cut_keeps_crossing_row(spark):
    rows = [_row(1, T0, w, 1, ms, 0) for w, ms in [("A", 700), ("B", 200), ("C", 60), ("D", 40)]]
    rows += [_row(2, T0, w, 1, ms, 0) for w, ms in [("A", 700), ("B", 250), ("C", 50)]]
    rows += [_row(1, T0, "A  ", 1, 700, 0), _row(1, T0, "IDLE_X", 5, 99999, 0), _row(1, T0, "Z", 0, 5000, 0)]
    out = waits.top_waits(spark.createDataFrame(rows, WS), _kinds(spark))
    got = sorted((r.server_id, r.wait_type, r.rank) for r in out.collect())
    assert got == [(1, "A", 1), (1, "B", 2), (1, "C", 3), (2, "A", 1), (2, "B", 2)]


def test_wait_deltas_missing_type_and_restart(spark):
    rows = [_row(1, T0, "A", 10, 100, 10), _row(1, T1, "A", 15, 180, 12), _row(1, T1, "B", 2, 30, 1),
            _row(1, T2, "A", 1, 5, 1), _row(1, T2, "IDLE_X", 9, 900, 0)]
    out = {r.wait_type + str(r.snapshot_ts.minute): r for r in
           waits.wait_deltas(spark.createDataFrame(rows, WS), _kinds(spark)).collect()}
    assert (out["A5"].delta_tasks, out["A5"].delta_wait_ms, out["A5"].was_reset) == (5, 80, False)
    assert (out["B5"].delta_tasks, out["B5"].delta_wait_ms, out["B5"].delta_signal_ms) == (2, 30, 1)
    assert (out["A10"].delta_wait_ms, out["A10"].was_reset) == (5, True)
    assert out["A5"].rank == 1 and out["B5"].rank == 2
    assert "IDLE_X10" not in out


def test_wait_changes_of_resent_and_incomplete_rows(spark):
    rows = [_row(1, T0, "A", 10, 100, 10), _row(1, T0, "A \t", 10, 100, 10), _row(1, T1, "A", 15, 180, None), _row(1, T1, "A ", 15, 180, None),
            _row(1, T2, "A", 16, 190, 13), _row(1, None, "A", 90, 900, 9), _row(1, None, "A", 90, 900, 9), _row(None, T0, "A", 1, 1, 1),
            _row(None, T1, "A", 2, 2, 2), _row(1, T0, None, 1, 10, 1), _row(1, T1, None, 2, 30, 2), _row(1, T1, None, 2, 30, 2),
            _row(2, T0, "A", None, 5, 1), _row(2, T1, "A", 7, 9, 1), _row(2, T2, "A", 8, 8, 1), _row(2, T2, "IDLE_X", 0, 0, 0)]
    samples = spark.createDataFrame(rows, WS)
    got = {(r.server_id, r.snapshot_ts, r.wait_type): (r.rank, r.delta_tasks, r.delta_wait_ms, r.delta_signal_ms, r.was_reset)
           for r in waits.wait_deltas(samples, _kinds(spark)).collect()}
    assert got == {(1, T1, "A"): (1, 5, 80, None, False), (1, T1, None): (2, 1, 20, 1, False), (1, T2, "A"): (1, 1, 10, None, False),
                   (2, T2, "A"): (1, 8, 8, 1, True)}
    assert waits.wait_deltas(samples, _kinds(spark)).count() == len(got)
    assert [tuple(r) for r in waits.restarts(samples).collect()] == [(2, T2)]
    assert waits.wait_deltas(samples.limit(0), _kinds(spark)).count() == 0


def test_restarts_count_from_the_sample_just_before(spark):
    rows = [_row(1, T0, "A", 9, 90), _row(1, T0, "B", 1, 1), _row(1, T1, "B", 1, 1), _row(1, T2, "A", 3, 30), _row(1, T2, "B", 1, 1),
            _row(2, T0, "A", 9, 90), _row(2, T1, "B", -1, 5), _row(2, T2, "B", 2, 4), _row(3, T0, "A", -5, 0), _row(3, T1, "A", None, 0),
            _row(3, T2, "A", -3, 0), _row(4, T0, "L", 5, 5, None, "LATCH"), _row(4, T1, "L ", 5, 4, None, "LATCH")]
    got = sorted(tuple(r) for r in waits.restarts(spark.createDataFrame(rows, WS)).collect())
    # absent from the second sample, A of server 1 did not fall in the third
    assert got == [(2, T1), (2, T2), (4, T1)]


def test_latch_share_zero_total(spark):
    rows = [_row(1, T0, "X", 0, 0, None, "LATCH"), _row(1, T0, "BUFFER", 5, 50, None, "LATCH"),
            _row(1, T1, "X", 4, 40, None, "LATCH"), _row(1, T1, "Y", 0, 10, None, "LATCH")]
    out = sorted(waits.latch_share(spark.createDataFrame(rows, WS)).collect(), key=lambda r: (r.snapshot_ts, r.rank))
    assert [(r.latch_class, r.pct, r.avg_wait_ms) for r in out] == [("X", 80.0, 10.0), ("Y", 20.0, None)]


@pytest.mark.parametrize("name", ["top_waits", "wait_deltas", "latch_deltas", "latch_share", "wait_class_trend"])
def test_matches_sql(spark, sf01, name):
    df = getattr(jobs, f"run_{name}")(spark, sf01)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    assert assert_same_rows(df, sf01, sql) > 0


@pytest.mark.parametrize("name", ["top_waits", "wait_deltas", "latch_deltas", "latch_share", "wait_class_trend"])
def test_odd_rows_match_sql(spark, odd, name):
    df = getattr(jobs, f"run_{name}")(spark, odd)
    assert_same_rows(df, odd, getattr(jobs, f"{name.upper()}_SQL"))
