"""Job history reports: hand-worked cases and agreement with plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.functions import packed_duration_seconds, packed_run_start
from fleetlens.operators import jobs as ops
from fleetlens.plans import jobs
from tests.oracle import assert_same_rows

CASES = ["assign_job_runs", "job_status", "job_step_report", "split_job_messages", "merge_job_history", "slow_job_runs"]
HIST = ("instance_id long, server_id long, job_id string, job_name string, step_id int, step_name string, "
        "run_status int, run_date int, run_time int, run_duration int, message string, operator_emailed string")


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name):
    df = getattr(jobs, f"run_{name}")(spark, sf01)
    assert assert_same_rows(df, sf01, getattr(jobs, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", CASES)
def test_odd_rows_match_sql(spark, odd, name):
    df = getattr(jobs, f"run_{name}")(spark, odd)
    assert_same_rows(df, odd, getattr(jobs, f"{name.upper()}_SQL"))


def _h(i, step, msg="m", mail=None, job="j"):
    return (i, 1, job, "J", step, "s", 1, 20260101, 10203, 13005, msg, mail)


def test_assign_runs_example_and_buckets(spark):
    rows = [_h(1, 1), _h(2, 2), _h(3, 0, mail="ops"), _h(4, 1), _h(7, 1, job="k"), _h(9, 0, job="k")]
    df = spark.createDataFrame(rows, HIST)
    for width in (1 << 20, 2):  # tiny buckets force the carry across buckets
        got = {r.instance_id: (r.run_instance_id, r.notified) for r in ops.assign_job_runs(df, width).collect()}
        assert got == {1: (3, "ops"), 2: (3, "ops"), 3: (3, "ops"), 4: (None, None), 7: (9, None), 9: (9, None)}


def test_packed_values(spark):
    df = spark.createDataFrame([(20260101, 10203, 13005), (0, 0, 1000000), (20260230, 0, 5)], "d int, t int, r int")
    got = df.select(packed_run_start("d", "t").alias("ts"), packed_duration_seconds("r").alias("s")).collect()
    assert got[0].ts == dt.datetime(2026, 1, 1, 1, 2, 3) and got[0].s == 5405
    assert got[1].ts is None and got[1].s == 360000
    assert got[2].ts is None and got[2].s == 5


def test_split_messages(spark):
    # made-up job output with markup and control characters
    msg = "Step 1; done | Executed as user: x.\x07 [SQLSTATE 01000] Command: a<b & c>d ;  ; "
    df = spark.createDataFrame([_h(1, 1, msg), _h(2, 1, None)], HIST)
    got = [(r.part_no, r.part) for r in ops.split_job_messages(df).orderBy("part_no").collect()]
    assert got == [(1, "Step 1"), (2, "done"), (3, "Executed as user: x."), (4, "Command: a＜b ＆ c＞d")]


def test_timeline_lanes(spark, sf01):
    out = jobs.run_job_timeline(spark, sf01)
    rows = out.collect()
    assert rows and all(r.lane >= 1 and 0 <= r.start_hour < 24 and r.length_h > 0 for r in rows)
