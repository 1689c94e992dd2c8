"""Table profiling: histograms, density vectors and column statistics over any table.

These compute, with Spark over the user's own tables, the statistics a
database keeps for its optimizer.

Scale notes
-----------
* Histograms of all requested columns read the table's bytes once, in one
  scan per column type, counting values in their own type.  They
  start from per-value counts (a partial aggregate), so a value that holds a
  third of all rows is one row from then on.  The running count over the ordered
  values is a distributed prefix sum: values are range partitioned, each
  range sums locally, and a small table of per-range totals (one row per
  range and column, broadcast) gives every range its offset.  No task ever
  sees more than one range.
* Density vectors group the table once by all listed columns; every shorter
  prefix is grouped from that (much smaller) result.
* The approximate density vector is one pass of HyperLogLog sketches, with no
  shuffle of rows at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir

# A key reads as a number / as a date or timestamp when it matches these patterns.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
DATE_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*$"


def _text(c: Column) -> Column:
    return c.cast("string")


def running_counts(values: DataFrame, group: str, value: str, count: str, ranges: int) -> DataFrame:
    """Add ``running`` = sum of ``count`` over rows of the same ``group`` with a value ``<=`` this one,
    and ``total`` = the group's sum.

    ``values`` holds one row per distinct ``(group, value)``.  Rows are range
    partitioned on ``(group, value)``; each range sums locally, and a small
    table with one row per range and group gives every range its offset.  The
    ranges are frozen with a checkpoint so that the per-range totals and the
    local sums agree even if a task is recomputed.
    """
    checkpoint_dir(values.sparkSession)
    ranged = values.repartitionByRange(ranges, group, value).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn("_local", F.sum(count).over(
        Window.partitionBy("_range", group).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)))
    local = local.checkpoint(eager=True)
    totals = local.groupBy("_range", group).agg(F.sum(count).alias("_t"))
    # one row per range and group: a bounded table
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_t").over(
        Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("total", F.sum("_t").over(Window.partitionBy(group))).drop("_t"))
    return (local.join(F.broadcast(offsets), ["_range", group])
            .withColumn("running", F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset"))


def build_histogram(df: DataFrame, columns: Sequence[str], steps: int = 200, ranges: int | None = None
                    ) -> DataFrame:
    """Equi-depth histograms of several columns in one job, one row per ``(column_name, step_id)``.

    A value ``v`` falls in step ``ceil(R(v) * steps / N)``, where ``R(v)`` counts
    the column's rows with a value ``<= v`` in its own type's order and ``N``
    its non-NULL rows.  Per step: highest key (as text), rows equal to it,
    other rows, other distinct values and their ratio.  NULLs form step 0.
    ``total_rows`` is the table's row count.

    Columns are counted per distinct value in their own type, one scan per
    type (a Parquet scan reads only that type's columns, so all counts
    together read the table's bytes once, in as many scans as there are
    types): each row gives one ``(column, value)`` row per column of the
    type, counted with partial aggregation before the shuffle, so a hot
    value is one row per task.  Only the distinct values get the shared
    typed key, and running counts restart per column (see
    :func:`running_counts`).
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    types = dict(df.dtypes)
    fields = sorted({types[c] for c in columns})

    # One struct key per value with a field per column type, only the column's own field set: structs compare
    # field by field, so a column's keys order like its native values and all columns share one key column.
    def value_counts(i: int, t: str) -> DataFrame:
        same = [c for c in columns if types[c] == t]
        pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_v"))
                                              for c in same])).alias("e")).select("e.*")
        per_value = pairs.groupBy("column_name", "_v").agg(F.count(F.lit(1)).alias("n"))
        key = F.struct(*[(F.col("_v") if j == i else F.lit(None).cast(u)).alias(f"k{j}") for j, u in enumerate(fields)])
        return per_value.select("column_name", F.col("_v").isNull().alias("is_null"), key.alias("v"), "n")

    counts = reduce(DataFrame.unionByName, [value_counts(i, t) for i, t in enumerate(fields)])
    values = counts.filter(~F.col("is_null")).drop("is_null")
    nulls = counts.filter(F.col("is_null"))
    running = running_counts(values, "column_name", "v", "n", ranges)
    # ceil(running * steps / total) in exact integer arithmetic
    stepped = running.withColumn("step_id", F.expr(f"(running * {int(steps)} + total - 1) div total").cast("int"))
    hi = F.max_by(F.struct(F.col("v").alias("key"), F.col("n").alias("eq")), "v")
    per_step = stepped.groupBy("column_name", "step_id").agg(hi.alias("_hi"), F.sum("n").alias("_rows"),
                                                             F.count(F.lit(1)).alias("_values"))
    key_text = F.coalesce(*[F.col(f"_hi.key.k{i}").cast("string") for i in range(len(fields))])
    steps_df = per_step.select(
        "column_name", "step_id", key_text.alias("range_hi_key"), F.col("_hi.eq").cast("long").alias("eq_rows"),
        (F.col("_rows") - F.col("_hi.eq")).cast("long").alias("range_rows"),
        (F.col("_values") - 1).cast("long").alias("distinct_range_rows"))
    steps_df = steps_df.withColumn("avg_range_rows", F.when(F.col("distinct_range_rows") == 0, F.lit(0.0)).otherwise(
        F.col("range_rows") / F.col("distinct_range_rows")))
    null_step = nulls.select("column_name", F.lit(0).alias("step_id"), F.lit(None).cast("string").alias("range_hi_key"),
                             F.col("n").cast("long").alias("eq_rows"), F.lit(0).cast("long").alias("range_rows"),
                             F.lit(0).cast("long").alias("distinct_range_rows"), F.lit(0.0).alias("avg_range_rows"))
    hist = steps_df.unionByName(null_step)
    # every row of the table is in exactly one step of each column (NULLs in step 0)
    total = F.sum(F.col("eq_rows") + F.col("range_rows")).over(Window.partitionBy("column_name"))
    return hist.withColumn("total_rows", total).select(
        "column_name", F.col("step_id").cast("int"), "range_hi_key", "eq_rows", "range_rows",
        "distinct_range_rows", "avg_range_rows", F.col("total_rows").cast("long"))


def column_histogram(df: DataFrame, column: str, steps: int = 200, ranges: int | None = None) -> DataFrame:
    """Equi-depth histogram of one column (see :func:`build_histogram`)."""
    return build_histogram(df, [column], steps, ranges)


def _lengths(columns: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.length(_text(F.col(c))), F.lit(0)) for c in columns]


def density_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each prefix of ``columns``: 1 / number of distinct value combinations, and mean text length.

    NULL equals NULL.  The table is grouped once by all columns (keeping the
    row count and the summed text lengths of each prefix); every prefix is a
    further grouping of that result.
    """
    full = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    full = full.select("*", *[(F.col("_n") * pl).alias(f"_l{i + 1}")
                              for i, pl in enumerate(_prefix_lengths(columns))])
    rows = None
    for p in range(1, len(columns) + 1):
        level = full.groupBy(*columns[:p]).agg(F.sum("_n").alias("_n"), F.sum(f"_l{p}").alias("_l"))
        summary = level.agg(F.count(F.lit(1)).alias("distinct"), (F.sum("_l") / F.sum("_n")).alias("avg_length"))
        summary = summary.select(F.lit(p).cast("int").alias("prefix_len"),
                                 F.lit(", ".join(columns[:p])).alias("columns"),
                                 F.col("distinct").cast("long"), (F.lit(1.0) / F.col("distinct")).alias("density"),
                                 "avg_length")
        rows = summary if rows is None else rows.unionByName(summary)
    return rows


def _prefix_lengths(columns: Sequence[str]) -> list[Column]:
    out, acc = [], None
    for ln in _lengths(columns):
        acc = ln if acc is None else acc + ln
        out.append(acc)
    return out


def approx_density_vector(df: DataFrame, columns: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """Density vector from HyperLogLog distinct estimates, in one pass with no row shuffle.

    ``rsd`` is the sketch's relative standard deviation.  Estimates are kept
    between 1 and the row count; mean lengths are exact.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for p in range(1, len(columns) + 1):
        aggs.append(F.approx_count_distinct(F.struct(*columns[:p]), rsd).alias(f"_d{p}"))
    for p, pl in enumerate(_prefix_lengths(columns), start=1):
        aggs.append(F.avg(pl).alias(f"_a{p}"))
    one = df.agg(*aggs)
    per_prefix = F.array(*[F.struct(F.lit(p).alias("prefix_len"), F.lit(", ".join(columns[:p])).alias("columns"),
                                    F.col(f"_d{p}").alias("d"), F.col(f"_a{p}").alias("avg_length"))
                           for p in range(1, len(columns) + 1)])
    exploded = one.select("_rows", F.explode(per_prefix).alias("r")).select("_rows", "r.*")
    distinct = F.when(F.col("_rows") > 0, F.greatest(F.lit(1), F.least(F.col("d"), F.col("_rows"))))
    return exploded.select(F.col("prefix_len").cast("int"), "columns", distinct.cast("long").alias("distinct"),
                           (F.lit(1.0) / distinct).alias("density"), "avg_length")


def statistics_header(df: DataFrame, columns: Sequence[str] | None = None, where: Column | str | None = None
                      ) -> DataFrame:
    """Per column, in one scan: rows passing ``where``, all rows, NULL rows and greatest text length."""
    columns = list(columns or df.columns)
    keep = F.lit(True) if where is None else (F.expr(where) if isinstance(where, str) else where)
    keep = F.coalesce(keep, F.lit(False))
    aggs = [F.count_if(keep).alias("_rows"), F.count(F.lit(1)).alias("_all")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(keep & F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.max(F.when(keep, F.length(_text(F.col(c))))).alias(f"_m{i}"))
    one = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"),
                                 F.col(f"_m{i}").alias("max_length")) for i, c in enumerate(columns)])
    return one.select("_rows", "_all", F.explode(per_col).alias("r")).select(
        "r.column_name", F.col("_rows").cast("long").alias("rows"), F.col("_all").cast("long").alias("unfiltered_rows"),
        F.col("r.null_rows").cast("long").alias("null_rows"), F.col("r.max_length").cast("int").alias("max_length"))


def _lower_median(col: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col}) FILTER (WHERE {col} > 0)")


def histogram_summary(hist: DataFrame) -> DataFrame:
    """Summarize each column's histogram.

    Over steps with a key: step count, distinct values (steps plus distinct
    values inside ranges), non-NULL rows, longest key and the share of keys
    that read as numbers or dates.  For range rows and their mean: how many
    steps are non-empty, the maximum and the lower median of the positive
    values (the ``ceil(n / 2)``-th smallest).  NULL rows come from step 0.
    """
    keyed = hist.filter(F.col("range_hi_key").isNotNull())
    summary = keyed.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("steps"),
        (F.sum("distinct_range_rows") + F.count(F.lit(1))).alias("distinct"),
        F.sum(F.col("range_rows") + F.col("eq_rows")).alias("non_null_rows"),
        F.max(F.length("range_hi_key")).alias("max_key_length"),
        (F.count_if(F.col("range_hi_key").rlike(NUMERIC_PATTERN)) * 100.0 / F.count(F.lit(1))).alias("pct_numeric"),
        (F.count_if(F.col("range_hi_key").rlike(DATE_PATTERN)) * 100.0 / F.count(F.lit(1))).alias("pct_date"),
        F.count_if(F.col("range_rows") > 0).alias("nonempty_range"), F.max("range_rows").alias("max_range_rows"),
        _lower_median("range_rows").alias("median_range_rows"),
        F.count_if(F.col("avg_range_rows") > 0).alias("nonempty_avg"),
        F.max("avg_range_rows").alias("max_avg_range_rows"),
        _lower_median("avg_range_rows").alias("median_avg_range_rows"))
    nulls = hist.filter(F.col("step_id") == 0).groupBy("column_name").agg(F.sum("eq_rows").alias("null_rows"))
    out = summary.join(nulls, "column_name", "left")
    return out.select(
        "column_name", F.col("steps").cast("long"), F.col("distinct").cast("long"),
        F.col("non_null_rows").cast("long"), F.coalesce("null_rows", F.lit(0)).cast("long").alias("null_rows"),
        F.col("max_key_length").cast("int"), "pct_numeric", "pct_date", F.col("nonempty_range").cast("long"),
        F.col("max_range_rows").cast("long"), F.col("median_range_rows").cast("long"),
        F.col("nonempty_avg").cast("long"), F.col("max_avg_range_rows").cast("double"),
        F.col("median_avg_range_rows").cast("double"))


def range_partition_profile(df: DataFrame, key: str, bounds: Sequence, side: str = "RIGHT") -> DataFrame:
    """Rows per range partition of ``key`` for ascending ``bounds``, empty partitions included.

    A value equal to a boundary goes to the lower partition for ``LEFT`` and to
    the upper one for ``RIGHT``; NULL keys go to partition 1.  The boundary
    list is a literal array, so each row is placed with no join.
    """
    side = side.upper()
    key_type = dict(df.dtypes)[key]
    arr = F.array(*[F.lit(b).cast(key_type) for b in bounds])
    k = F.col(key)
    below = (lambda b: b < k) if side == "LEFT" else (lambda b: b <= k)
    placed = df.select(F.when(k.isNull(), F.lit(1)).otherwise(F.size(F.filter(arr, below)) + 1).alias("p"))
    counts = placed.groupBy("p").agg(F.count(F.lit(1)).alias("rows"))
    n = len(bounds)
    p = F.col("id")
    parts = df.sparkSession.range(1, n + 2).select(
        p.cast("int").alias("partition_number"),
        F.when(p > 1, F.element_at(arr, (p - 1).cast("int"))).cast("string").alias("lower_bound"),
        F.when(p <= n, F.element_at(arr, p.cast("int"))).cast("string").alias("upper_bound"))
    out = parts.join(F.broadcast(counts).withColumnRenamed("p", "partition_number"), "partition_number", "left")
    return out.select("partition_number", "lower_bound", "upper_bound",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def file_layout_stats(df: DataFrame, key: str) -> DataFrame:
    """Per data file of a stored table: rows, bytes on storage and key range, with range overlaps.

    Files come from the scan's hidden ``_metadata`` column.  Sorted by lowest
    key then path, a file overlaps when its lowest key is at or below the
    greatest key of the files before it.  The per-file table has one row per
    file, so its ordering window is small even for very large tables.
    """
    files = df.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("file_bytes"), F.col(key).alias("k")).groupBy(
        "file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_bytes").alias("file_bytes"),
                         F.min("k").cast("long").alias("min_key"), F.max("k").cast("long").alias("max_key"))
    order = Window.orderBy(F.col("min_key").asc_nulls_first(), "file_path")
    prev_max = F.max("max_key").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = files.withColumn("overlaps", F.coalesce(F.col("min_key") <= prev_max, F.lit(False)))
    share = F.avg(F.col("overlaps").cast("double")).over(Window.partitionBy(F.lit(0)))
    return flagged.withColumn("overlap_share", share).select(
        "file_path", F.col("rows").cast("long"), F.col("file_bytes").cast("long"), "min_key", "max_key",
        "overlaps", "overlap_share")
