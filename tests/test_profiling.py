"""Profiling: hand-worked histograms, invariants and agreement with plain SQL."""

from __future__ import annotations

import pytest

from fleetlens.operators import profiling as ops
from fleetlens.plans import profiling as jobs
from tests.oracle import assert_same_rows

CASES = ["build_histogram", "histogram_summary", "density_vector", "statistics_header",
         "range_partition_profile"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf01, name):
    df = getattr(jobs, f"run_{name}")(spark, sf01)
    assert assert_same_rows(df, sf01, getattr(jobs, f"{name.upper()}_SQL")) > 0


@pytest.mark.parametrize("name", CASES)
def test_odd_rows_match_sql(spark, odd, name):
    df = getattr(jobs, f"run_{name}")(spark, odd)
    assert_same_rows(df, odd, getattr(jobs, f"{name.upper()}_SQL"))


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x long")


def test_histogram_example(spark):
    df = _values(spark, [1, 1, 2, 3, 3, 3, 4, 5, None])
    got = sorted((r.step_id, r.range_hi_key, r.range_rows, r.eq_rows, r.distinct_range_rows, r.total_rows)
                 for r in ops.build_histogram(df, ["x"], steps=2).collect())
    assert got == [(0, None, 0, 1, 0, 9), (1, "2", 2, 1, 1, 9), (2, "5", 4, 1, 2, 9)]
    summary = ops.histogram_summary(ops.build_histogram(df, ["x"], steps=2)).first()
    assert (summary.distinct, summary.non_null_rows, summary.null_rows, summary.median_range_rows) == (5, 8, 1, 2)


def test_histogram_rows_sum_to_table_across_many_ranges(spark):
    values = [i % 97 for i in range(3000)] + [7] * 1000
    hist = ops.column_histogram(_values(spark, values), "x", steps=10, ranges=13)
    rows = hist.collect()
    assert sum(r.eq_rows + r.range_rows for r in rows) == 4000
    assert len(rows) <= 10
    keys = sorted(int(r.range_hi_key) for r in rows)
    assert keys[-1] == 96


def test_histogram_orders_by_native_type(spark):
    df = _values(spark, [9, 10, 100])
    keys = [r.range_hi_key for r in ops.build_histogram(df, ["x"], steps=3).orderBy("step_id").collect()]
    assert keys == ["9", "10", "100"]


def test_approx_density_within_five_percent(spark, sf01):
    exact = {r.prefix_len: r.distinct for r in jobs.run_density_vector(spark, sf01).collect()}
    approx = jobs.run_approx_density_vector(spark, sf01, columns=jobs.DENSITY_COLUMNS).collect()
    for r in approx:
        assert abs(r.distinct - exact[r.prefix_len]) <= 0.05 * exact[r.prefix_len]


def test_range_partition_sides(spark):
    df = _values(spark, [5, 10, 15, 20, 25, None])
    left = {r.partition_number: r.rows for r in ops.range_partition_profile(df, "x", [10, 20], "LEFT").collect()}
    right = {r.partition_number: r.rows for r in ops.range_partition_profile(df, "x", [10, 20], "RIGHT").collect()}
    assert left == {1: 3, 2: 2, 3: 1} and right == {1: 2, 2: 2, 3: 2}


def test_statistics_report_writes_tables(spark, sf01, scratch_dir):
    out = jobs.run_statistics_report(spark, sf01, out_dir=scratch_dir)
    rows = {r.column_name: r for r in out.collect()}
    assert len(rows) == 11 and rows["l_returnflag"].steps == 3
    header = {r.column_name: r for r in jobs.run_statistics_header(spark, sf01).collect()}
    assert all(rows[c].rows == header[c].rows for c in rows)


def test_file_layout_overlaps(spark, scratch_dir):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 10, 11, 12, 2, 20]], "k long")
    df.coalesce(1).limit(3).write.parquet(f"{scratch_dir}/t/a")
    spark.createDataFrame([(10,), (12,)], "k long").write.mode("append").parquet(f"{scratch_dir}/t/a")
    spark.createDataFrame([(2,), (20,)], "k long").write.mode("append").parquet(f"{scratch_dir}/t/a")
    stats = ops.file_layout_stats(spark.read.parquet(f"{scratch_dir}/t/a"), "k").collect()
    assert sum(r.rows for r in stats) == 7
    flags = [r.overlaps for r in sorted(stats, key=lambda r: (r.min_key, r.file_path))]
    assert flags[0] is False and True in flags


def test_columns_sharing_ranges_restart_their_counts(spark):
    rows = [(i % 37, (i * 7) % 11, f"s{i % 5}", None if i % 9 == 0 else float(i % 13)) for i in range(500)]
    df = spark.createDataFrame(rows, "a long, b long, c string, d double")
    together = ops.build_histogram(df, ["a", "b", "c", "d"], steps=6, ranges=3).collect()
    apart = [r for col in "abcd" for r in ops.build_histogram(df, [col], steps=6, ranges=50).collect()]
    assert sorted(map(tuple, together)) == sorted(map(tuple, apart))
    for col in "abcd":
        assert sum(r.eq_rows + r.range_rows for r in together if r.column_name == col) == 500
