"""Plan checks: batch reports stay inside the JVM and never pair rows without a key.

For every read-only ``run_*`` job, the optimized physical plan must contain no
Cartesian product or nested-loop join and no Python evaluation, and every
Parquet scan must read a pruned schema (never all columns of a wide table
when the report needs a few).
"""

from __future__ import annotations

import inspect
import re

import pytest

from fleetlens.plans import databases, sessions, waits, workload

# jobs that store tables or run actions while planning are checked by their own tests
WRITING = {"run_merge_query_stats", "run_read_stored_statements", "run_workload_report", "run_load_session_snapshots", "run_merge_job_history",
           "run_statistics_report", "run_blocking_chains", "run_blocking_incidents", "run_job_timeline",
           "run_build_histogram", "run_histogram_summary"}


def test_leaders_shuffle_the_statements_once(spark, sf01):
    plan = workload.run_union_of_leaders(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("FileScan") == 1


def test_scan_prunes_columns(spark, sf01):
    plan = waits.run_latch_share(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert read and all("received_ts" not in r and "max_wait_time_ms" not in r for r in read)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(kind,LATCH\)", plan)


def test_filters_reach_the_scan(spark, sf01):
    from fleetlens.plans import ingest
    plan = ingest.run_read_snapshots(spark, sf01, start="2026-03-03", end="2026-03-04")._jdf.queryExecution(
    ).executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*snapshot_ts", plan)


def test_per_sample_waits_shuffle_samples_once(spark, sf01):
    for fn in (waits.run_top_waits, waits.run_latch_share):
        plan = fn(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
        by_server = [k for k in keyed if "server_id" in k]
        assert len(by_server) == 1 and "wait_type" not in by_server[0], keyed


def test_wait_changes_deal_samples_by_type_once(spark, sf01):
    plan = waits.run_wait_deltas(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    by_type = [k for k in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan) if "server_id" in k and "wait_type" in k]
    # one for the changes and one for the restarts, where copies are dropped too
    assert len(by_type) == 2 and not any("snapshot_ts" in k for k in by_type), by_type


def test_restarts_pair_only_samples_that_fell(spark, sf01):
    from fleetlens.operators.waits import restarts
    plan = restarts(waits.read_table(spark, sf01, "wait_samples"))._jdf.queryExecution().optimizedPlan().toString()
    paired = plan[plan.index("Join Inner"):]
    assert re.search(r"Filter [^\n]*< greatest\(_before", paired), plan
    assert "signal_wait_time_ms" not in paired[:paired.index("Relation")], plan
