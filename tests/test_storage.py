"""Compression estimates and recommendations."""

from __future__ import annotations

from fleetlens.operators import compression
from fleetlens.plans import storage


def test_estimates_cover_tables_and_codecs(spark, sf01, scratch_dir):
    est = storage.run_estimate_compression(spark, sf01, out_dir=scratch_dir).collect()
    assert {(r.table_name, r.codec) for r in est} == {(t, c) for t in ("lineitem", "orders")
                                                      for c in compression.DEFAULT_CODECS}
    by = {(r.table_name, r.codec): r for r in est}
    # an uncompressed copy is never smaller than a zstd copy of the same sample
    assert by[("lineitem", "none")].sample_bytes >= by[("lineitem", "zstd")].sample_bytes
    assert all(0 < r.sample_rows < r.rows and r.estimated_bytes > 0 for r in est)


def test_recommendation_rules(spark):
    rows = [("t1", 1, c, 100, 10, 0, 1000, e) for c, e in [("none", 1200), ("snappy", 800), ("zstd", 500)]]
    rows += [("t2", 1, c, 100, 10, 0, 1000, e) for c, e in [("none", 1200), ("snappy", 500), ("zstd", 500)]]
    rows += [("t3", 1, c, 100, 10, 0, 0, e) for c, e in [("none", 1), ("snappy", 1), ("zstd", 1)]]
    est = spark.createDataFrame(rows, "table_name string, partition_number int, codec string, rows long, "
                                      "sample_rows long, sample_bytes long, current_bytes long, "
                                      "estimated_bytes long")
    got = {r.table_name: r for r in compression.recommend_compression(est).collect()}
    assert got["t1"].winner == "zstd" and got["t1"].best_gain == 50.0 and got["t1"].action is not None
    assert got["t2"].winner == "UNDETERMINED" and got["t2"].action is None
    assert got["t3"].winner == "UNDETERMINED" and got["t3"].gain_zstd == 0.0


def test_every_table_is_sampled_by_the_given_share(spark, sf01, scratch_dir):
    table = spark.read.parquet(f"{sf01}/supplier.parquet")
    out = compression.estimate_compression(spark, {"supplier": table}, scratch_dir + "/out", codecs=("none",), fraction=0.5)
    assert [r.sample_fraction for r in out.collect()] == [0.5]
