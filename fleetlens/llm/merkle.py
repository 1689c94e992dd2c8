"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs for single rows.

Rows are the leaves of one tree for each group, and the trees' tops are the
leaves of a last tree.  Trees grow in rounds over blocks of leaves, so no tree
has to fit one task.  Proofs are made by octopus multiproof: each partition of
leaves works out which nodes it can't derive from its own, fetches just those,
once, derives all others and expands the proof of every leaf.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import store

LEVELS = 12  # levels that one task adds to its block of 2 ** LEVELS nodes
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values: for each one, its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parents(nodes: list[str]) -> list[str]:
    """The level above: a digest of every two neighbours, or of the last node alone."""
    return [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """``(level, place)`` of the fewest nodes that, with the leaves at ``places``, give every node above them.

    ``size`` is the number of leaves of the whole tree; the top is at place 0.
    """
    missing, level = [], 0
    known = np.unique(places)
    while size > 1:
        beside = known ^ 1
        missing += [(level, int(p)) for p in beside[(beside < size) & ~np.isin(beside, known)]]
        known, size, level = np.unique(known >> 1), (size + 1) // 2, level + 1
    return missing


def expand_proofs(places: np.ndarray, leaves: list[str], size: int, fetched: dict[tuple[int, int], str],
                  above: list[dict]) -> pa.Array:
    """The proof of every leaf, ending in ``above``: what to put before and after it at each level, null for nothing."""
    pool, row = list(leaves), {}  # all digests, and where those of the present level are, by place
    for at, place in enumerate(places.tolist()):
        row[place] = at
    steps, level, own = [], 0, places
    while size > 1:
        for (fetched_level, place), value in fetched.items():
            if fetched_level == level:
                row[place] = len(pool)
                pool.append(value)
        beside = np.array([row.get(p, -1) for p in (own ^ 1).tolist()], np.int64)
        steps.append((np.where(own & 1 == 1, beside, -1), np.where(own & 1 == 0, beside, -1)))
        higher = {}
        for place in dict.fromkeys((own >> 1).tolist()):
            right = row.get(2 * place + 1)
            higher[place] = len(pool)
            pool.append(digest(pool[row[2 * place]], pool[right] if right is not None else ""))
        row, own, size, level = higher, own >> 1, (size + 1) // 2, level + 1
    for step in above:
        ends = []
        for side in ("before", "after"):
            ends.append(np.full(len(places), -1 if step[side] is None else len(pool)))
            pool.append(step[side] or "")
        steps.append(tuple(ends))
    digests, length = pa.array(pool, pa.string()), len(steps)
    sides = []
    for side in (0, 1):
        index = np.stack([s[side] for s in steps], 1).ravel() if steps else np.zeros(0, np.int64)
        sides.append(digests.take(pa.array(index, mask=index < 0)))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * length, pa.int32()),
                                    pa.StructArray.from_arrays(sides, ["before", "after"]))


@dataclass(frozen=True)
class Manifest:
    """``leaves``: tree, place, leaf and kept values of every row; ``nodes``: all digests by tree, level and place."""

    leaves: DataFrame
    nodes: DataFrame
    levels: int


def _placed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their ``place`` among the ``size`` leaves of their ``tree``, by ``key`` and leaf.

    Places are counted within sorted ranges and then across them, so a tree
    that holds most rows is spread like any other.
    """
    order = ["tree", "key", "leaf"]
    rows = store(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("line", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("range", F.shiftright("line", 33))  # the partition that wrote the line
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("tree", "range").agg(F.min("line").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"))
    return rows.join(ranges, ["tree", "range"]).select("tree", (F.col("line") + F.col("shift")).alias("place"), "size", "leaf", "key", "kept")


def _raise(block: pa.Table, count: int) -> pa.Table:
    """The nodes above a block: up to the tree's top, or ``count`` levels where there are other blocks."""
    block = block.sort_by("place")
    tree, size, level = (block.column(c)[0] for c in ("tree", "size", "level"))
    width = -(-size.as_py() >> level.as_py())  # of the block's level, over all blocks
    first, nodes = block.column("place")[0].as_py(), block.column("digest").to_pylist()
    levels, places, digests = [], [], []
    for step in range(1, count + 1):
        if width == 1:
            break
        nodes, width, first = parents(nodes), (width + 1) // 2, first >> 1
        levels += [level.as_py() + step] * len(nodes)
        places += range(first, first + len(nodes))
        digests += nodes
    return pa.table({"tree": pa.repeat(tree, len(levels)), "size": pa.repeat(size, len(levels)), "level": pa.array(levels, pa.int32()),
                     "place": pa.array(places, pa.int64()), "digest": pa.array(digests, pa.string())})


def _grow(leaves: DataFrame, levels: int, name: str) -> DataFrame:
    """All nodes of the trees over placed leaves, the leaves included; a task handles 2 ** levels nodes at once."""
    nodes = layer = leaves.select("tree", "size", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest"))
    width, level = leaves.agg(F.max("size")).first()[0] or 0, 0
    while width > 1:
        made = store(layer.filter(F.col("size") > 1 << level).groupBy("tree", F.shiftright("place", levels)).applyInArrow(
            lambda block: _raise(block, levels), "tree string, size long, level int, place long, digest string"), name)
        nodes, level = nodes.unionByName(made), level + levels
        layer, width = made.filter(F.col("level") == level), -(-width >> levels)
    return nodes


def _tops(nodes: DataFrame) -> DataFrame:
    """The ``top`` of every tree: the only node at the level that halving its size leads to."""
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    return nodes.filter(F.col("level") == height).select("tree", F.col("digest").alias("top"))


def build_manifest(rows: DataFrame, tree: Column, key: Column, leaf: Column, keep: Column | None = None,
                   levels: int = LEVELS) -> Manifest:
    """Digests over all ``rows``: one tree for every value of ``tree``, its leaves ascending by ``key``.

    Trees are ordered by their value in bytes, null first, and null keys come
    first too.  Rows of equal keys follow by leaf, so repeated rows are leaves
    side by side.  An empty table gives an empty manifest.  Columns may have
    any name; only ``keep`` is stored with the leaves, as ``kept``.
    """
    named = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    kept = F.lit(None).cast("string") if keep is None else keep
    leaves = _placed(rows.select(named.alias("tree"), key.alias("key"), leaf.alias("leaf"), kept.alias("kept")), "manifest_leaves")
    return Manifest(leaves, _grow(leaves, levels, "manifest_nodes"), levels)


def _want(part: pa.Table) -> pa.Table:
    """The coordinates that a partition of leaves has to fetch."""
    places = part.column("place").to_numpy()
    found = missing_nodes(places, part.column("size")[0].as_py())
    return pa.table({"tree": pa.repeat(part.column("tree")[0], len(found)), "part": pa.repeat(part.column("part")[0], len(found)),
                     "level": pa.array([c[0] for c in found], pa.int32()), "place": pa.array([c[1] for c in found], pa.int64())})


def _expand(leaves: pa.Table, known: pa.Table) -> pa.Table:
    """Leaves with their proofs, from what their partition fetched."""
    nodes, above, subroot, root = (known.column(c)[0] for c in ("fetched", "above", "subroot", "root"))
    fetched = {(n["level"], n["place"]): n["digest"] for n in nodes.as_py() or []}
    proofs = expand_proofs(leaves.column("place").to_numpy(), leaves.column("leaf").to_pylist(),
                           leaves.column("size")[0].as_py(), fetched, above.as_py())
    return (leaves.append_column("subroot", pa.repeat(subroot, len(leaves))).append_column("root", pa.repeat(root, len(leaves)))
            .append_column("proof", proofs))


def _prove(asked: DataFrame, nodes: DataFrame, ends: DataFrame, levels: int) -> DataFrame:
    """``asked`` leaves with their proofs; ``ends`` tells how each tree's proofs go on above its top."""
    parted = asked.withColumn("part", F.shiftright("place", levels))
    parts = parted.select("tree", "part", "place", "size")
    wanted = parts.groupBy("tree", "part").applyInArrow(_want, "tree string, part long, level int, place long")
    fetched = wanted.join(nodes, ["tree", "level", "place"]).groupBy("tree", "part").agg(
        F.collect_list(F.struct("level", "place", "digest")).alias("fetched"))  # a few nodes for every level
    known = parts.select("tree", "part").distinct().join(fetched, ["tree", "part"], "left").join(ends, "tree").select(
        F.col("tree").alias("of_tree"), F.col("part").alias("of_part"), "fetched", "above", "subroot", "root")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parted.schema)
    return parted.groupBy("tree", "part").cogroup(known.groupBy("of_tree", "of_part")).applyInArrow(
        _expand, f"{schema}, subroot string, root string, proof {PROOF}").drop("part")


def prove(manifest: Manifest, asked: DataFrame | None = None) -> DataFrame:
    """Leaves with the top of their tree (``subroot``), the dataset's ``root`` and the ``proof`` that leads there.

    ``asked`` are rows of ``manifest.leaves``, by default all.
    """
    tops = _tops(manifest.nodes).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("leaf"),
                                        F.lit(None).cast("string").alias("kept"))
    trees = _placed(tops, "manifest_trees")
    nodes = _grow(trees, manifest.levels, "manifest_top_nodes")
    ends = _tops(nodes).select("tree", F.expr(f"cast(array() as {PROOF})").alias("above"), F.lit(None).cast("string").alias("subroot"),
                               F.col("top").alias("root"))
    above = store(_prove(trees, nodes, ends, manifest.levels).select(F.col("key").alias("tree"), F.col("proof").alias("above"),
                                                    F.col("leaf").alias("subroot"), "root"), "manifest_tops")
    return _prove(manifest.leaves if asked is None else asked, manifest.nodes, above, manifest.levels)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(
        F.coalesce(step["before"], F.lit("")), node, F.coalesce(step["after"], F.lit(""))), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in order, from leaf to root."""
    return F.array_join(F.transform(proof, lambda step: F.coalesce(step["before"], step["after"], F.lit(""))), "")
