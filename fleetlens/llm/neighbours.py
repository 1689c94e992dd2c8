"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a
leaf.  A query visits leaves best bin first: a priority queue holds the nodes
seen so far by the inner product with their centre.  How many leaves it visits
is calibrated against exact results over all vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import read, store

BRANCHES, LEAF, PASSES = 8, 64, 8
BLOCK = 4096  # vectors or queries of one leaf that meet in one step
PRODUCTS = 1 << 18  # products of coordinates held at once, 2 MB, unless one query alone needs more


@dataclass
class Tree:
    """``children[i]`` are nodes, or empty for a leaf; ``leaf[i]`` numbers the leaves."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int] = field(default_factory=list)
    sizes: np.ndarray | None = None

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector: the nearest centre at each level."""
        out, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            centres = self.centres[self.children[node]]
            near = ((centres ** 2).sum(1) - 2 * vectors[rows] @ centres.T).argmin(1)
            todo += [(child, rows[near == i]) for i, child in enumerate(self.children[node]) if (near == i).any()]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first."""
        near = (self.centres @ query).tolist()
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaf[node]
            for child in self.children[node]:
                heapq.heappush(queue, (-near[child], child))


def fit_tree(sample: np.ndarray, seed: int = 0) -> Tree:
    rng = np.random.default_rng(seed)
    centres, children, leaf, todo, leaves = [sample.mean(0)], [[]], [-1], [(0, sample)], 0
    while todo:
        node, rows = todo.pop()
        distinct = np.unique(rows, axis=0) if len(rows) > LEAF else rows[:1]
        if len(distinct) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        middle = distinct[rng.permutation(len(distinct))[:BRANCHES]]
        for _ in range(PASSES):
            near = ((middle ** 2).sum(1) - 2 * rows @ middle.T).argmin(1)
            middle = np.stack([rows[near == i].mean(0) if (near == i).any() else m for i, m in enumerate(middle)])
        parts = [rows[near == i] for i in range(len(middle)) if (near == i).any()]
        if len(parts) < 2:
            leaf[node], leaves = leaves, leaves + 1
            continue
        for part in parts:
            children[node].append(len(centres))
            centres.append(part.mean(0))
            children.append([])
            leaf.append(-1)
            todo.append((len(centres) - 1, part))
    return Tree(np.stack(centres), children, leaf)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without null, zero or non-finite vectors, nor those of another length than most."""
    e = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), e.alias("embedding")).filter(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    size = rows.agg(F.mode(F.size("embedding"))).first()[0]
    return rows.filter(F.size("embedding") == F.lit(size))


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """For each query the k greatest inner products without the query's own row, ties to the smaller id."""
    found, step = [], max(1, PRODUCTS // vectors.size)
    for start in range(0, len(queries), step):
        asked = query_ids[start:start + step]
        # each product is summed on its own, so that equal vectors get equal scores wherever they lie
        scores = (vectors * queries[start:start + step, None]).sum(2)
        scores[asked[:, None] == ids] = -np.inf
        kept = np.isfinite(scores)
        if len(ids) > k:
            kept &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        query, row = np.nonzero(kept)
        near = scores[query, row]
        order = np.lexsort((ids[row], -near, query))
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]  # query ascends, so this is the place in each
        found.append((asked[query[order]], ids[row[order]], near[order]))
    query_id, vec_id, score = map(np.concatenate, zip(*found))
    return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})


def _calibrate(filed: DataFrame, queries: pd.DataFrame, tree: Tree, k: int, recall: float) -> int:
    """The fewest leaves that find ``recall`` of the exact neighbours of ``queries`` among all vectors."""
    if queries.empty:
        return 1
    asked, values = queries["vec_id"].to_numpy(), np.stack(queries["embedding"])

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, vectors, leaves = batch["vec_id"].to_numpy(), np.stack(batch["embedding"]), batch["leaf"].to_numpy()
            leaf_of = dict(zip(ids, leaves))
            near = _best(ids, vectors, asked, values, k)
            yield near.assign(leaf=[leaf_of[i] for i in near["vec_id"]])

    found = filed.mapInPandas(exact, "query_id long, vec_id long, score double, leaf long")
    truth = _ranked(found, k).select("query_id", "leaf").toPandas()  # k rows a query
    needed = []
    order = {i: {leaf: n for n, leaf in enumerate(tree.visit(query), 1)} for i, query in zip(asked, values)}
    for query_id, leaf in zip(truth["query_id"], truth["leaf"]):
        needed.append(order[query_id][leaf])
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97, sample: int = 20000,
                       calibration: int = 100) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for every row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  The tree is fitted on
    ``sample`` vectors and calibrated on ``calibration`` queries; all vectors
    are filed and all queries asked.  Nearness is the inner product in double
    precision, ties go to the smaller id, and a query's own row is no candidate.
    Rows whose vector is null, zero, not finite or of an unusual length take no
    part; an empty table gives no rows.
    """
    rows = store(usable_vectors(vectors), "vectors")
    spread = F.xxhash64("vec_id")
    some = rows.orderBy(spread, "vec_id").limit(sample).toPandas()
    if some.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(np.stack(some["embedding"]))
    shared = vectors.sparkSession.sparkContext.broadcast(tree)  # grows with the sample, not with the table

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=shared.value.file(np.stack(batch["embedding"])))

    filed = store(rows.mapInPandas(place, "vec_id long, embedding array<double>, leaf long"), "filed_vectors")
    counts = filed.groupBy("leaf").count().toPandas()  # one row a leaf
    tree.sizes = np.zeros(max(tree.leaf) + 1, np.int64)
    tree.sizes[counts["leaf"]] = counts["count"]
    queries = rows.filter(is_query)
    visits = _calibrate(filed, queries.orderBy(spread, "vec_id").limit(calibration).toPandas(), tree, k, recall)
    sized = vectors.sparkSession.sparkContext.broadcast(tree)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = sized.value
        for batch in batches:
            for query_id, query in zip(batch["vec_id"], batch["embedding"]):
                leaves, seen = [], 0
                for n, leaf in enumerate(tree.visit(np.asarray(query))):
                    if n >= visits and seen > k:
                        break
                    leaves.append(leaf)
                    seen += tree.sizes[leaf]
                yield pd.DataFrame({"query_id": [query_id], "query": [query], "leaves": [leaves]})

    asked = queries.mapInPandas(ask, "query_id long, query array<double>, leaves array<long>").select(
        "query_id", "query", F.explode("leaves").alias("leaf"))
    blocks = F.get(F.lit((tree.sizes // BLOCK + 1).tolist()), F.col("leaf").cast("int")).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    left = filed.select("*", F.pmod(spread, blocks).cast("int").alias("part")).select("*", every.alias("asked_part"))
    right = asked.select("*", F.pmod(F.xxhash64("query_id"), blocks).cast("int").alias("asked_part")).select("*", every.alias("part"))

    def meet(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]),
                     queries["query_id"].to_numpy(), np.stack(queries["query"]), k)

    key = ["leaf", "part", "asked_part"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(meet, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth ``vec_id``."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
