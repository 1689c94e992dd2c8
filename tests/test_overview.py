"""Composite reports, memory summary and line reassembly."""

from __future__ import annotations

from fleetlens.operators.workload import reassemble_lines
from fleetlens.plans import overview, workload
from fleetlens.sources.readers import read_table
from tests.oracle import assert_same_rows


def test_reassemble_matches_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        assert_same_rows(workload.run_reassemble_lines(spark, tables), tables, workload.REASSEMBLE_LINES_SQL)


def test_lines_span_chunks_and_keep_last_empty(spark):
    rows = [(1, 2, "b\r\nc", False), (1, 1, "line a\nli", False), (1, 3, "\n", False), (1, 4, "secret", True),
            (2, 1, "x", False)]
    df = spark.createDataFrame(rows, "obj int, colid int, text string, enc boolean")
    got = sorted((r.obj, r.line_no, r.line) for r in reassemble_lines(df, ["obj"], ["colid"], encrypted="enc")
                 .collect())
    assert got == [(1, 1, "line a"), (1, 2, "lib"), (1, 3, "c"), (1, 4, ""), (2, 1, "x")]


def test_database_overview_one_row_per_file(spark, sf01):
    df = overview.run_database_overview(spark, sf01, order_by="size")
    rows = df.collect()
    keys = [(r.server_id, r.database_id, r.file_id) for r in rows]
    assert rows and len(keys) == len(set(keys))
    assert [r.size_mb for r in rows] == sorted((r.size_mb for r in rows), reverse=True)


def test_overview_shows_the_worst_replica(spark, sf01):
    tables = [read_table(spark, sf01, t) for t in ("databases", "file_io_samples", "query_stats", "perf_counters", "backup_sets")]
    first, other = tables[1].select("server_id", "database_id").distinct().orderBy("server_id", "database_id").limit(2).collect()
    states = [(*first, True, 2, 2), (*first, False, 0, 0), (*other, True, 2, 2)]
    replicas = spark.createDataFrame([(*s, "g", "r", "PRIMARY") for s in states],
                                     "server_id long, database_id int, is_local boolean, synchronization_state int, "
                                     "synchronization_health int, group_name string, replica_server_name string, role string")
    rows = overview.database_overview(*tables, replicas=replicas).filter("replica_health IS NOT NULL").collect()
    assert {(r.server_id, r.database_id): r.replica_health for r in rows} == {tuple(first): "NOT HEALTHY", tuple(other): "HEALTHY"}


def test_memory_summary_rows(spark, sf01):
    rows = overview.run_memory_summary(spark, sf01).collect()
    assert rows and {r.position for r in rows} == set(range(1, 9))
    raw = {(r.snapshot_ts, r.counter_name.rstrip()): r.cntr_value
           for r in read_table(spark, sf01, "perf_counters").collect() if "hit ratio" in r.counter_name}
    checked = 0
    for r in rows:
        if r.name.startswith("Buffer cache") and r.value is not None:
            base = raw[(r.snapshot_ts, "Buffer cache hit ratio base")]
            assert abs(r.value - 100.0 * raw[(r.snapshot_ts, "Buffer cache hit ratio")] / base) < 1e-9
            checked += 1
    assert checked > 0
