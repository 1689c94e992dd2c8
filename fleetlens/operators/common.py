"""Shapes shared by many reports: clean keys, latest samples, sample pairs, ranks.

Scale notes
-----------
* Per-server aggregates (latest snapshot, the list of snapshots) are tiny next
  to the sample rows; they are computed with partial aggregation and joined
  back.  AQE turns such joins into broadcasts once their real size is known,
  so no size guess is hard-coded.
* Pairing consecutive samples goes through the small table of distinct
  ``(server, snapshot)`` values; the sample rows are then shuffled once, by
  server and item, and each looks back at the row before it.  A group holds
  one item of one server, so no key is hot.
* Top-k per group is a rank filter, which Spark plans as a WindowGroupLimit
  that trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_SCOPE = ("server_id", "snapshot_ts")


def latest_per(df: DataFrame, scope: Sequence[str] = ("server_id",), ts: str = "snapshot_ts") -> DataFrame:
    """Rows of each scope's greatest ``ts`` (each server's latest sample)."""
    latest = df.groupBy(*scope).agg(F.max(ts).alias(ts))
    return df.join(latest, [*scope, ts], "left_semi")


def snapshot_pairs(df: DataFrame, scope: Sequence[str] = ("server_id",), ts: str = "snapshot_ts",
                   prev: str = "prev_snapshot_ts") -> DataFrame:
    """``(scope, ts, prev)``: every snapshot after a scope's first, with the one just before it."""
    snaps = df.select(*scope, ts).distinct()
    w = Window.partitionBy(*scope).orderBy(ts)
    return snaps.withColumn(prev, F.lag(ts).over(w)).filter(F.col(prev).isNotNull())


def consecutive_changes(samples: DataFrame, pairs: DataFrame, item: Sequence[str],
                        counters: Sequence[str], reset_on: Sequence[str] | None = None,
                        missing_prev: str = "zero", keep: Sequence[str] = (),
                        scope: Sequence[str] = ("server_id",), ts: str = "snapshot_ts",
                        prev: str = "prev_snapshot_ts", identity: Sequence[str] = (), restarted: str | None = None,
                        each: bool = False, by_item: bool = False, resets_only: bool = False) -> DataFrame:
    """Changes of cumulative counters between consecutive snapshots, per item.

    ``samples`` holds one row per ``(scope, ts, item)``.  Every row of a paired
    snapshot is matched with the same item in the previous snapshot.  An item
    missing there starts from 0 (``missing_prev="zero"``) or gives no row
    (``"drop"``).  When any counter in ``reset_on`` fell, the server restarted:
    every change is the new value and ``was_reset`` is true.  The same holds
    when a column in ``identity`` differs between the two samples (the item
    was re-created, for example a plan compiled again).  With ``each``, a counter
    that fell restarts alone, and the others keep their difference.
    ``restarted`` names a boolean column of ``pairs`` that decides instead, for
    all items of a snapshot.  A change is NULL when either side is NULL.  ``by_item`` says that ``samples`` are already
    dealt by scope and item: rows then look back where they are and meet ``pairs`` afterwards, so the changes come dealt
    by snapshot.  ``resets_only``, not to be used with ``restarted``, gives just the rows with ``was_reset``; with
    ``by_item``, rows that fell below no earlier value leave before they meet ``pairs``.  Output: scope, ts, prev, item,
    ``keep`` columns, ``delta_<counter>`` for each counter, ``was_reset``.
    """
    reset_on = list(reset_on or counters)
    history = Window.partitionBy(*scope, *item).orderBy(ts)
    before = F.lag(F.struct(ts, *counters, *identity)).over(history)
    if by_item:
        rows = samples.withColumn("_before", before)
        if resets_only:
            # greatest skips NULLs, and an item absent from the snapshot just before starts from 0
            rows = rows.filter(reduce(or_, [F.col(c) < F.greatest(f"_before.{c}", F.lit(0)) for c in reset_on]
                                      + [~F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in identity]))
        joined = rows.join(pairs, [*scope, ts])
    else:
        rows = samples.join(pairs, [*scope, ts], "left")  # a first snapshot has no pair, but is looked back at
        joined = rows.withColumn("_before", before).filter(F.col(prev).isNotNull())
    # the item's earlier row counts only if it is from the snapshot just before
    joined = joined.withColumn("_before", F.when(F.col(f"_before.{ts}") == F.col(prev), F.col("_before")))
    seen = F.col("_before").isNotNull()
    if missing_prev == "drop":
        joined = joined.filter(seen)

    def prev_val(c: str) -> Column:
        # an item absent from the earlier snapshot had no activity yet
        return F.when(seen, F.col(f"_before.{c}")).otherwise(F.lit(0).cast("long"))

    def fell(c: str) -> Column:
        return F.coalesce(F.col(c) < prev_val(c), F.lit(False))

    reset = F.lit(False) if restarted is None else F.col(restarted)
    for c in reset_on if restarted is None else ():
        reset = reset | fell(c)
    for c in identity:
        reset = reset | (seen & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")))
    deltas = [F.when(fell(c) if each else F.col("was_reset"), F.col(c)).otherwise(F.col(c) - prev_val(c)).alias(f"delta_{c}")
              for c in counters]
    changes = joined.withColumn("was_reset", reset).select(*scope, ts, prev, *item, *keep, *deltas, "was_reset")
    return changes.filter("was_reset") if resets_only else changes


def rank_top(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int | None,
             name: str = "rank", method: str = "row_number") -> DataFrame:
    """Number rows per partition in ``order`` and keep those ranked ``<= k`` (all when k is None)."""
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    ranked = df.withColumn(name, fn().over(Window.partitionBy(*partition).orderBy(*order)))
    return ranked if k is None else ranked.filter(F.col(name) <= k)


def top_with_ties(df: DataFrame, metric: str | Column, k: int, partition: Sequence[str] = SAMPLE_SCOPE,
                  name: str = "rank") -> DataFrame:
    """Top ``k`` rows per partition by ``metric``, plus every row tying with the k-th.

    ``rank = 1 + rows with a strictly greater metric``; NULL metrics are never kept.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    kept = df.filter(m.isNotNull())
    return rank_top(kept, partition, [m.desc()], k, name=name, method="rank")


def next_marker(df: DataFrame, partition: Sequence[str], order: str, is_marker: Column, payload: Column,
                name: str = "next_marker", bucket_width: int = 1 << 20) -> DataFrame:
    """Attach to every row the ``payload`` of the first marker row at or after it, per partition.

    A forward as-of lookup: markers are rows where ``is_marker`` holds, rows are
    ordered by the integer column ``order``, and ``payload`` must be a struct
    whose first field is ``order`` (so ``min`` picks the earliest marker).
    NULL when no marker follows.

    One partition may hold a large share of all rows, so the scan runs in two
    levels: a running minimum inside buckets of ``bucket_width`` consecutive
    ``order`` values (bounded windows), then a carry of each bucket's first
    marker backwards across the much smaller table of buckets.
    """
    bucket = F.floor(F.col(order) / bucket_width).cast("long")
    marked = df.withColumn("_bucket", bucket).withColumn("_marker", F.when(is_marker, payload))
    inside = Window.partitionBy(*partition, "_bucket").orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = marked.withColumn("_local", F.min("_marker").over(inside))
    firsts = marked.groupBy(*partition, "_bucket").agg(F.min("_marker").alias("_first"))
    later = Window.partitionBy(*partition).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = firsts.withColumn("_carry", F.min("_first").over(later)).drop("_first")
    out = local.join(carry, [*partition, "_bucket"], "left")
    return out.withColumn(name, F.coalesce("_local", "_carry")).drop("_bucket", "_marker", "_local", "_carry")
