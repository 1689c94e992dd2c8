"""Storage advice jobs: compression estimates and recommendations for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import compression
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_table

ADVISED_TABLES = ("lineitem", "orders")


def run_estimate_compression(spark: SparkSession, tables_dir: str, tables=ADVISED_TABLES,
                             out_dir: str | None = None, fraction: float = 0.1) -> DataFrame:
    frames = {t: read_table(spark, tables_dir, t) for t in tables}
    return compression.estimate_compression(spark, frames, out_dir or new_table_root(spark, "compression"),
                                            fraction=fraction)


def run_recommend_compression(spark: SparkSession, tables_dir: str, tables=ADVISED_TABLES,
                              out_dir: str | None = None) -> DataFrame:
    return compression.recommend_compression(run_estimate_compression(spark, tables_dir, tables, out_dir))
