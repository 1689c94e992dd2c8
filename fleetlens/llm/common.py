"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import new_table_root


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder, by any path that Spark's readers can open."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the stored rows, so a lost executor costs only the
    tasks that it was running.
    """
    spark = df.sparkSession
    path = new_table_root(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_grouped(rows: DataFrame, grouped: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table that was grouped by ``key``, so that a key with very many rows can be split.

    Spark would join inside the tasks that did the grouping, and adaptive
    execution splits a task only if both sides come straight from a shuffle.
    Joining on one bit of the key's hash as well changes no match, but gives the
    small, grouped side a shuffle of its own.
    """
    mark = F.xxhash64(key).bitwiseAND(1)
    return rows.withColumn("_mark", mark).join(grouped.withColumn("_mark", mark), [key, "_mark"], how).drop("_mark")
