"""Workload reports: hand-worked cases and agreement with plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.functions import cut_statement
from fleetlens.operators import workload as ops
from fleetlens.plans import workload as jobs
from tests.oracle import assert_same_rows

CASES = ["cpu_share", "adhoc_share", "plan_parallelism", "top_queries", "top_with_ties", "union_of_leaders",
         "heavy_queries", "extract_statements", "statement_deltas", "query_regressions", "search_queries", "merge_query_stats"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name):
    df = getattr(jobs, f"run_{name}")(spark, sf01)
    assert assert_same_rows(df, sf01, getattr(jobs, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", CASES)
def test_odd_rows_match_sql(spark, odd, name):
    df = getattr(jobs, f"run_{name}")(spark, odd)
    assert_same_rows(df, odd, getattr(jobs, f"{name.upper()}_SQL"))


def test_cut_statement_examples(spark):
    df = spark.createDataFrame([("abcdefgh", 4, 10), ("abcdefgh", 4, -1), ("abc", 20, 30), (None, 0, -1)],
                               "t string, s int, e int")
    got = [r[0] for r in df.select(cut_statement("t", "s", "e")).collect()]
    assert got == ["cde", "cdefgh", "", None]


def test_top_with_ties_keeps_ties(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, f"p{i}", 0, -1, m) for i, m in enumerate([9, 8, 8, 7, None])]
    df = spark.createDataFrame(rows, "server_id long, snapshot_ts timestamp_ntz, plan_handle string, "
                                     "statement_start_offset int, statement_end_offset int, total_worker_time long")
    got = sorted((r.metric, r.rank) for r in ops.statement_top_with_ties(df, k=2).collect())
    assert got == [(8, 2), (8, 2), (9, 1)]


def test_stored_statements_take_few_files_however_many_servers(spark, scratch_dir):
    path, servers = f"{scratch_dir}/fleet", 100
    for day in ("2026-01-01", "2026-01-02", "2026-01-03"):
        samples = spark.range(servers).selectExpr("id AS server_id", "'p' AS plan_handle", "0 AS statement_start_offset", "-1 AS statement_end_offset",
                                                  f"timestamp_ntz'{day}' AS snapshot_ts")
        jobs.merge_query_stats(spark, samples, path)
    stored = jobs.read_stored_statements(spark, path, end="2026-01-04")
    assert dict(stored.dtypes)["server_id"] == "bigint" and stored.select("server_id", "snapshot_ts").distinct().count() == stored.count() == servers
    data = [f for f in stored.inputFiles() if "/_log/" not in f]
    # only the last merge is read, whose folders do not multiply with the servers
    assert len({f.split("/_version=")[1].split("/")[0] for f in data}) == 1 and len({f.rsplit("/", 1)[0] for f in data}) <= 32


def test_merge_query_stats_is_order_free_and_idempotent(spark, sf01, scratch_dir):
    stats = jobs._stats(spark, sf01)
    days = sorted({r[0] for r in stats.select("snapshot_ts").distinct().collect()})
    late, early = stats.filter(stats.snapshot_ts >= days[len(days) // 2]), stats.filter(
        stats.snapshot_ts < days[len(days) // 2])
    path = f"{scratch_dir}/state"
    jobs.merge_query_stats(spark, late, path)
    jobs.merge_query_stats(spark, early, path)
    stored = jobs.merge_query_stats(spark, early, path)
    once = jobs.merge_query_stats(spark, stats, f"{scratch_dir}/once")
    cols = [c for c in once.columns]
    assert sorted(map(tuple, stored.select(cols).collect())) == sorted(map(tuple, once.select(cols).collect()))
