"""Idempotent, append-only stores for cleaned tables (Parquet folders partitioned by a date).

There are two kinds.  Loads (:func:`upsert`) suit tables that mostly gain rows.
Merges (:func:`merge_ranges`) suit tables whose rows are replaced: each range of
keys that a batch changes is written anew, and the table is the newest version
of every range, in which a key stands once.  Neither ever deletes.

A load appends, as a new version, only the batch
rows that differ from the key's current stored row, and readers resolve the
current row per key (the newest version, or a fold of all versions).  So
running the same batch twice, or an overlapping batch, appends nothing and
the resolved table holds exactly one row per key.

Only the stored partitions a batch touches are read (a semi join on the
partition column, which Spark turns into partition pruning).  The rows to
append are checkpointed to the shared checkpoint folder first, which cuts
their lineage from the files being appended to, so a retried task
recomputes from the checkpoint.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import checkpoint_dir

VERSION = "_version"


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """A stored folder of Parquet files, or None when nothing was stored at ``path`` yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the files now
        return df
    except AnalysisException:
        return None


def resolve(stored: DataFrame, keys: Sequence[str], newest: Sequence[Column] = (),
            combine: Callable[[DataFrame], DataFrame] | None = None, prefer_stored: bool = False,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """The current row per key of an append-only table.

    ``partition_by`` columns must follow from the key; as part of the window's
    keys they let a filter on them reach the scan and skip partitions.

    By default the row that sorts first by ``newest`` wins and, on a tie, the
    latest version (or the earliest, with ``prefer_stored``).  ``combine`` may
    instead fold all versions of a key into one row.
    """
    if combine is not None:
        return combine(stored.drop(VERSION))
    order = F.col(VERSION).asc() if prefer_stored else F.col(VERSION).desc()
    w = Window.partitionBy(*dict.fromkeys([*keys, *partition_by])).orderBy(*newest, order)
    return stored.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", VERSION)


def read_current(spark: SparkSession, path: str, keys: Sequence[str], partition_by: Sequence[str] = (), **choice) -> DataFrame:
    """The current rows of the table that :func:`upsert` keeps at ``path``; ``choice`` as in :func:`resolve`."""
    return resolve(spark.read.parquet(path), keys, partition_by=partition_by, **choice)


LOG = "_log"  # which ranges each merge wrote; data without an entry (of a merge that failed) is never read


def read_ranges(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table that :func:`merge_ranges` keeps at ``path``, or None when nothing was merged yet.

    Only the newest version of every range is read, and only folders of merges
    that wrote one are listed.
    """
    log = read_stored(spark, f"{path}/{LOG}")
    if log is None:
        return None
    ranges = [c for c in log.columns if c != VERSION]
    newest = log.groupBy(*ranges).agg(F.max(VERSION).alias(VERSION))
    reader = spark.read if schema is None else spark.read.schema(schema.add(VERSION, T.LongType()))
    folders = [f"{path}/{VERSION}={v}" for v, in newest.select(VERSION).distinct().collect()]  # at most one a merge
    return reader.option("basePath", path).parquet(*folders or [path]).join(
        F.broadcast(newest), [*ranges, VERSION], "left_semi").drop(VERSION)


def merge_ranges(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], ranges: Sequence[str],
                 combine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge ``batch`` (one row per key) into the table at ``path`` and return the table.

    ``ranges`` are columns that follow from the key and part the table.  Each of
    their values is a folder of every merge that changes it, so they should
    have few, however many rows there are.  A batch row replaces the stored row of its key, or ``combine`` folds both
    into one.  Ranges in which nothing changes are not written, so merging a
    batch again adds nothing.
    """
    checkpoint_dir(spark)
    cols, version = batch.columns, time.time_ns() // 1000

    def current() -> DataFrame | None:
        table = read_ranges(spark, path, T.StructType(list(batch.schema.fields)))
        return None if table is None else table.select(*cols)

    stored = current()
    if stored is None:
        merged = batch.withColumn("_changed", F.lit(True))
    else:
        old = stored.join(batch.select(*ranges).distinct(), list(ranges), "left_semi")
        both = old.withColumn("_old", F.lit(True)).unionByName(batch.withColumn("_old", F.lit(False)))
        before = both.groupBy(*keys).agg(F.max(F.when(F.col("_old"), F.struct(*cols))).alias("_before"),
                                         F.bool_and("_old").alias("_kept"))
        before = before.hint("merge")  # as wide as the table: never gathered to be broadcast
        rows = combine(both.drop("_old")).select(*cols) if combine else both.join(before.filter("NOT _kept"), list(keys), "left_anti").drop(
            "_old").unionByName(batch)
        merged = rows.join(before.drop("_kept"), list(keys)).withColumn(
            "_changed", ~F.struct(*cols).eqNullSafe(F.col("_before"))).drop("_before")
    merged = merged.checkpoint()
    written = merged.filter("_changed").select(*ranges).distinct().withColumn(VERSION, F.lit(version))
    rows = merged.drop("_changed").join(F.broadcast(written.select(*ranges)), list(ranges), "left_semi")
    rows.hint("rebalance", *ranges).write.partitionBy(*ranges).parquet(f"{path}/{VERSION}={version}")
    written.coalesce(1).write.mode("append").parquet(f"{path}/{LOG}")
    return current()


def upsert(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
           partition_by: Sequence[str], newest: Sequence[Column] = (),
           combine: Callable[[DataFrame], DataFrame] | None = None, prefer_stored: bool = False) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` on ``keys`` and return the resolved table.

    Rows equal to the key's current row are skipped; the rest are appended
    with a new version number (with ``prefer_stored``, only keys not yet
    stored are appended).  See :func:`resolve` for how a key's row is chosen.
    """
    checkpoint_dir(spark)
    schema = T.StructType([*batch.schema.fields, T.StructField(VERSION, T.LongType())])
    stored = read_stored(spark, path, schema)
    cols = batch.columns
    # versions order loads in time without scanning the stored table
    version = time.time_ns() // 1000
    if stored is None:
        fresh = batch
    else:
        touched = batch.select(*partition_by).distinct()
        old = stored.join(touched, list(partition_by), "left_semi")
        if prefer_stored:
            fresh = batch.join(old.select(*keys), list(keys), "left_anti")
        elif combine is not None:
            # every stored version takes part in the fold, so a row stored before adds nothing
            fresh = _not_current(batch, old, cols)
        else:
            fresh = _not_current(batch, resolve(old, keys, newest, partition_by=partition_by), cols)
    appended = fresh.select(*cols).withColumn(VERSION, F.lit(version).cast("long")).checkpoint(eager=True)
    appended.write.mode("append").partitionBy(*partition_by).parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    return resolve(stored, keys, newest, combine, prefer_stored, partition_by).select(*cols)


def _not_current(batch: DataFrame, current: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Batch rows that differ (NULL-safe, in any column) from every row of ``current``."""
    b, c = batch.alias("b"), current.select(*cols).alias("c")
    same = None
    for col in cols:
        cond = F.col(f"b.`{col}`").eqNullSafe(F.col(f"c.`{col}`"))
        same = cond if same is None else same & cond
    return b.join(c, same, "left_anti")
