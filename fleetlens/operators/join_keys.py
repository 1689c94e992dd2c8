"""Finding undeclared keys: columns whose values occur in a unique column of another table.

Scale notes
-----------
* Every table is read once per sort of value and counted per column and value
  before anything is shuffled, so a value that fills half a column is one row.
  The counts are stored, since both sides of the join start from them.
* Columns meet through an equi-join on the value.  A value has at most one row
  per column on either side, so the join's output is bounded by the number of
  columns, however often the value occurs.
* The join is dealt into tasks by the number of counted values, not by their
  compressed size, so a task's memory does not grow with the tables.  Columns
  go by number until the end, which keeps the counted rows narrow.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import new_table_root

# Sorts of columns that can refer to one another: the type to compare in, and the types that take part.
SORTS = {"long": ("int", "bigint"), "string": ("string",)}


VALUES_PER_TASK = 1 << 18  # counted values that one task of the join sorts


def sort_columns(tables: Mapping[str, DataFrame], value_type: str) -> list[tuple[str, str]]:
    """``(table, column)`` of all columns of one sort."""
    return [(table, c) for table, df in tables.items() for c, t in df.dtypes if t in SORTS[value_type]]


def value_counts(tables: Mapping[str, DataFrame], value_type: str) -> DataFrame:
    """``(column, value, n)``, NULL values included; ``column`` is the place in :func:`sort_columns`."""
    cells = {}
    for number, (table, column) in enumerate(sort_columns(tables, value_type)):
        cells.setdefault(table, []).append(
            F.struct(F.lit(number).alias("column"), F.col(f"`{column}`").cast(value_type).alias("value")))
    parts = [tables[table].select(F.inline(F.array(*found))) for table, found in cells.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("column", "value").agg(F.count("*").alias("n"))


def _references(found: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    path = new_table_root(found.sparkSession, "value_counts")
    found.write.parquet(path)
    counts = found.sparkSession.read.schema(found.schema).parquet(path)
    known = F.col("value").isNotNull()
    columns = counts.groupBy("column").agg(
        F.sum(F.when(known, F.col("n"))).alias("rows"), F.count("value").alias("values"),
        (F.bool_and(known) & (F.max("n") == 1)).alias("is_unique")).checkpoint()
    tasks = 1 + (columns.agg(F.sum("values")).first()[0] or 0) // VALUES_PER_TASK
    unique = columns.filter("is_unique").select(F.col("column").alias("target"), F.col("values").alias("target_values"))
    present = counts.filter(known)
    targets = present.filter("n = 1").select(F.col("column").alias("target"), "value").join(
        F.broadcast(unique.select("target")), "target", "left_semi")
    table, column = (F.array(*[F.lit(name[i]) for name in names]) for i in (0, 1))
    matched = (present.repartition(tasks, "value").join(targets.repartition(tasks, "value"), "value")
               .filter(table[F.col("column")] != table[F.col("target")])
               .groupBy("column", "target").agg(F.sum("n").alias("matched_rows"), F.count("*").alias("matched_values")))
    return matched.join(columns, "column").join(unique, "target").select(
        table[F.col("column")].alias("source_table"), column[F.col("column")].alias("source_column"),
        table[F.col("target")].alias("target_table"), column[F.col("target")].alias("target_column"),
        F.col("rows").alias("source_rows"), (F.col("rows") - F.col("matched_rows")).alias("orphan_rows"),
        F.col("values").alias("source_values"), "matched_values", "target_values")


def find_join_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Which columns refer to which unique column of another table, and how completely.

    All integer (32 and 64 bit) and text columns take part.  A target has at
    least one row, no NULL and no value twice.  Each of its sources, a column
    of the same sort in another table, shares at least one value with it.
    Integers are compared by value, texts exactly.  NULLs are never counted:
    ``orphan_rows`` are source rows whose value the target lacks.
    """
    found = [_references(value_counts(tables, sort), names) for sort in SORTS if (names := sort_columns(tables, sort))]
    if not found:
        raise ValueError("no table has an integer or text column")
    return reduce(DataFrame.unionByName, found)
