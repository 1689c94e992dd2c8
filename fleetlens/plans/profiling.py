"""Table profiling jobs over the order-line table (or any table given by name)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import profiling as ops
from fleetlens.operators.join_keys import find_join_keys
from fleetlens.session import new_table_root
from fleetlens.sources.readers import read_table

HISTOGRAM_COLUMNS = ["l_quantity", "l_shipdate", "l_returnflag"]
DENSITY_COLUMNS = ["l_returnflag", "l_linestatus", "l_shipdate"]
# Yearly boundaries of ship dates, the default range partitioning of order lines.
SHIPDATE_BOUNDS = [dt.datetime(y, 1, 1) for y in range(1993, 1999)]

# The order tables, between which undeclared keys are looked for.
ORDER_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]


def run_find_join_keys(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    return find_join_keys({t: read_table(spark, tables_dir, t) for t in tables or ORDER_TABLES})


def run_build_histogram(spark: SparkSession, tables_dir: str, table: str = "lineitem",
                        columns: list[str] | None = None, steps: int = 200) -> DataFrame:
    return ops.build_histogram(read_table(spark, tables_dir, table), columns or HISTOGRAM_COLUMNS, steps)


def run_density_vector(spark: SparkSession, tables_dir: str, table: str = "lineitem",
                       columns: list[str] | None = None) -> DataFrame:
    return ops.density_vector(read_table(spark, tables_dir, table), columns or DENSITY_COLUMNS)


def run_approx_density_vector(spark: SparkSession, tables_dir: str, table: str = "lineitem",
                              columns: list[str] | None = None) -> DataFrame:
    return ops.approx_density_vector(read_table(spark, tables_dir, table), columns or DENSITY_COLUMNS)


def run_statistics_header(spark: SparkSession, tables_dir: str, table: str = "lineitem",
                          columns: list[str] | None = None, where: str | None = None) -> DataFrame:
    return ops.statistics_header(read_table(spark, tables_dir, table), columns, where)


def run_histogram_summary(spark: SparkSession, tables_dir: str, table: str = "lineitem",
                          columns: list[str] | None = None, steps: int = 200) -> DataFrame:
    return ops.histogram_summary(run_build_histogram(spark, tables_dir, table, columns, steps))


def statistics_report(spark: SparkSession, df: DataFrame, out_dir: str, columns: list[str] | None = None,
                      steps: int = 200) -> DataFrame:
    """Whole statistics job for one table.

    Writes the histogram (keyed by column and step), the header and the
    summary as Parquet tables under ``out_dir`` (which must not hold them
    yet; nothing is overwritten); returns one row per column
    joining header and summary, read back from storage.  A column holding
    only NULLs has 0 steps and 0 distinct values.
    """
    columns = columns or df.columns
    hist = ops.build_histogram(df, columns, steps)
    hist.write.mode("errorifexists").partitionBy("column_name").parquet(f"{out_dir}/histogram")
    stored_hist = spark.read.parquet(f"{out_dir}/histogram")
    ops.statistics_header(df, columns).write.mode("errorifexists").parquet(f"{out_dir}/header")
    ops.histogram_summary(stored_hist).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    header = spark.read.parquet(f"{out_dir}/header")
    summary = spark.read.parquet(f"{out_dir}/summary")
    joined = header.join(summary.select("column_name", "steps", "distinct", "median_range_rows"), "column_name",
                         "left")
    return joined.select("column_name", "rows", "null_rows", "max_length",
                         F.coalesce("steps", F.lit(0)).cast("long").alias("steps"),
                         F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), "median_range_rows")


def run_statistics_report(spark: SparkSession, tables_dir: str, table: str = "lineitem",
                          out_dir: str | None = None) -> DataFrame:
    return statistics_report(spark, read_table(spark, tables_dir, table),
                             out_dir or new_table_root(spark, f"statistics_{table}"))


def run_range_partition_profile(spark: SparkSession, tables_dir: str, table: str = "lineitem",
                                key: str = "l_shipdate", bounds: list | None = None,
                                side: str = "RIGHT") -> DataFrame:
    return ops.range_partition_profile(read_table(spark, tables_dir, table), key,
                                       SHIPDATE_BOUNDS if bounds is None else bounds, side)


def run_file_layout_stats(spark: SparkSession, tables_dir: str, table: str = "lineitem",
                          key: str = "l_orderkey") -> DataFrame:
    return ops.file_layout_stats(read_table(spark, tables_dir, table), key)


def _histogram_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, step_id, range_hi_key, eq_rows, range_rows, distinct_range_rows, avg_range_rows
FROM (
  WITH c AS (SELECT {column} AS v, count(*) AS n FROM lineitem WHERE {column} IS NOT NULL GROUP BY 1),
  r AS (SELECT *, sum(n) OVER (ORDER BY v) AS running, sum(n) OVER () AS total FROM c),
  s AS (SELECT *, ((running * 200 + total - 1) // total)::INT AS step_id FROM r),
  g AS (SELECT step_id, CAST(max(v) AS VARCHAR) AS range_hi_key, arg_max(n, v)::BIGINT AS eq_rows,
               (sum(n) - arg_max(n, v))::BIGINT AS range_rows, (count(*) - 1)::BIGINT AS distinct_range_rows
        FROM s GROUP BY 1)
  SELECT *, CASE WHEN distinct_range_rows = 0 THEN 0.0 ELSE range_rows / distinct_range_rows END AS avg_range_rows
  FROM g
  UNION ALL
  SELECT 0, NULL, count(*), 0, 0, 0.0 FROM lineitem WHERE {column} IS NULL HAVING count(*) > 0)"""


_HIST = "WITH h AS (" + " UNION ALL ".join(_histogram_sql(c) for c in HISTOGRAM_COLUMNS) + ")"

BUILD_HISTOGRAM_SQL = _HIST + """
SELECT h.*, (SELECT count(*) FROM lineitem) AS total_rows FROM h
"""

HISTOGRAM_SUMMARY_SQL = _HIST + f"""
SELECT column_name, count(*) FILTER (WHERE range_hi_key IS NOT NULL) AS steps,
  (sum(distinct_range_rows) FILTER (WHERE range_hi_key IS NOT NULL)
   + count(*) FILTER (WHERE range_hi_key IS NOT NULL))::BIGINT AS distinct,
  sum(range_rows + eq_rows) FILTER (WHERE range_hi_key IS NOT NULL)::BIGINT AS non_null_rows,
  coalesce(sum(eq_rows) FILTER (WHERE step_id = 0), 0)::BIGINT AS null_rows,
  max(length(range_hi_key))::INT AS max_key_length,
  100 * count(*) FILTER (WHERE regexp_matches(range_hi_key, '{ops.NUMERIC_PATTERN}'))
      / count(*) FILTER (WHERE range_hi_key IS NOT NULL) AS pct_numeric,
  100 * count(*) FILTER (WHERE regexp_matches(range_hi_key, '{ops.DATE_PATTERN}'))
      / count(*) FILTER (WHERE range_hi_key IS NOT NULL) AS pct_date,
  count(*) FILTER (WHERE range_hi_key IS NOT NULL AND range_rows > 0) AS nonempty_range,
  max(range_rows) FILTER (WHERE range_hi_key IS NOT NULL) AS max_range_rows,
  quantile_disc(range_rows, 0.5) FILTER (WHERE range_hi_key IS NOT NULL AND range_rows > 0) AS median_range_rows,
  count(*) FILTER (WHERE range_hi_key IS NOT NULL AND avg_range_rows > 0) AS nonempty_avg,
  max(avg_range_rows) FILTER (WHERE range_hi_key IS NOT NULL) AS max_avg_range_rows,
  quantile_disc(avg_range_rows, 0.5) FILTER (WHERE range_hi_key IS NOT NULL AND avg_range_rows > 0)
    AS median_avg_range_rows
FROM h GROUP BY 1
"""

DENSITY_VECTOR_SQL = """
SELECT 1 AS prefix_len, 'l_returnflag' AS columns, count(DISTINCT (l_returnflag,)) AS distinct,
       1 / count(DISTINCT (l_returnflag,)) AS density,
       avg(coalesce(length(CAST(l_returnflag AS VARCHAR)), 0)) AS avg_length FROM lineitem
UNION ALL
SELECT 2, 'l_returnflag, l_linestatus', count(DISTINCT (l_returnflag, l_linestatus)),
       1 / count(DISTINCT (l_returnflag, l_linestatus)),
       avg(coalesce(length(CAST(l_returnflag AS VARCHAR)), 0) + coalesce(length(CAST(l_linestatus AS VARCHAR)), 0))
FROM lineitem
UNION ALL
SELECT 3, 'l_returnflag, l_linestatus, l_shipdate', count(DISTINCT (l_returnflag, l_linestatus, l_shipdate)),
       1 / count(DISTINCT (l_returnflag, l_linestatus, l_shipdate)),
       avg(coalesce(length(CAST(l_returnflag AS VARCHAR)), 0) + coalesce(length(CAST(l_linestatus AS VARCHAR)), 0)
           + coalesce(length(CAST(l_shipdate AS VARCHAR)), 0))
FROM lineitem
"""

_LINEITEM_COLUMNS = ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                     "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate"]

STATISTICS_HEADER_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) AS unfiltered_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, max(length(CAST({c} AS VARCHAR)))::INT AS max_length "
    f"FROM lineitem" for c in _LINEITEM_COLUMNS)

RANGE_PARTITION_PROFILE_SQL = """
WITH b AS (SELECT * FROM (VALUES (1, NULL, '1993-01-01 00:00:00'), (2, '1993-01-01 00:00:00', '1994-01-01 00:00:00'),
             (3, '1994-01-01 00:00:00', '1995-01-01 00:00:00'), (4, '1995-01-01 00:00:00', '1996-01-01 00:00:00'),
             (5, '1996-01-01 00:00:00', '1997-01-01 00:00:00'), (6, '1997-01-01 00:00:00', '1998-01-01 00:00:00'),
             (7, '1998-01-01 00:00:00', NULL)) t(partition_number, lower_bound, upper_bound)),
p AS (SELECT CASE WHEN l_shipdate IS NULL THEN 1 ELSE 1 + (
        (l_shipdate >= TIMESTAMP '1993-01-01')::INT + (l_shipdate >= TIMESTAMP '1994-01-01')::INT
      + (l_shipdate >= TIMESTAMP '1995-01-01')::INT + (l_shipdate >= TIMESTAMP '1996-01-01')::INT
      + (l_shipdate >= TIMESTAMP '1997-01-01')::INT + (l_shipdate >= TIMESTAMP '1998-01-01')::INT) END AS pn
      FROM lineitem)
SELECT b.partition_number::INT AS partition_number, lower_bound, upper_bound, count(p.pn)::BIGINT AS rows
FROM b LEFT JOIN p ON p.pn = b.partition_number GROUP BY 1, 2, 3
"""
