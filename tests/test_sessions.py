"""Session, blocking and lock reports: hand-worked cases and agreement with plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import sessions as ops
from fleetlens.plans import sessions as jobs
from tests.oracle import assert_same_rows

CASES = ["active_requests", "blocking_sessions", "blocking_chains", "blocking_incidents", "open_transactions",
         "session_inventory", "lock_summary", "filter_locks", "locate_locks", "load_session_snapshots",
         "session_waits"]

SCHEMA = "server_id long, snapshot_ts timestamp_ntz, session_id int, blocking_session_id int"


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name):
    df = getattr(jobs, f"run_{name}")(spark, sf01)
    assert assert_same_rows(df, sf01, getattr(jobs, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", CASES)
def test_odd_rows_match_sql(spark, odd, name):
    df = getattr(jobs, f"run_{name}")(spark, odd)
    assert_same_rows(df, odd, getattr(jobs, f"{name.upper()}_SQL"))


def test_chains_roots_depths_and_cycles(spark):
    t = dt.datetime(2026, 1, 1)
    # 3 -> 2 -> 1 (root), 5 -> 9 (9 has no row), 6 <-> 7 cycle, 8 -> 6 runs into it, 4 not blocked
    rows = [(1, t, 1, 0), (1, t, 2, 1), (1, t, 3, 2), (1, t, 4, None), (1, t, 5, 9), (1, t, 6, 7), (1, t, 7, 6),
            (1, t, 8, 6), (2, t, 3, 2)]
    got = {(r.server_id, r.session_id): (r.root_session_id, r.depth, r.in_cycle)
           for r in ops.blocking_chains(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 2): (1, 1, False), (1, 3): (1, 2, False), (1, 5): (9, 1, False),
                   (1, 6): (None, None, True), (1, 7): (None, None, True), (1, 8): (None, None, True),
                   (2, 3): (2, 1, False)}


def test_chain_longer_than_limit(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, i, i - 1) for i in range(1, 8)]
    got = {r.session_id: (r.root_session_id, r.depth, r.in_cycle)
           for r in ops.blocking_chains(spark.createDataFrame(rows, SCHEMA), max_depth=3).collect()}
    assert got[3] == (1, 2, False) and got[4] == (1, 3, False)
    assert got[5] == (None, None, False) and got[7] == (None, None, False)
