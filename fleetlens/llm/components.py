"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import join_grouped, store


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """``(u, v, m)``: each pair with the least of ``u`` and all its neighbours.

    The minimum is combined before its shuffle, and the join can be split at a
    node with very many neighbours, so no node has to fit one task.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return join_grouped(pairs, least, "u")


def connected_components(edges: DataFrame, src: str, dst: str, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its least node.

    Alternates the two star contractions of Kiveris et al. ("Connected
    Components in MapReduce and Beyond"): every node first hands its larger
    neighbours, then its smaller ones, to the least node that it knows.  The
    rounds grow with the logarithm of a component's diameter, and each is
    written to the shared folder.  Edges with a null end, repeated edges and
    loops change nothing; a node that only has a loop is left out.
    """
    a, b = F.col(src), F.col(dst)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links, before = store(links, name), None
    while True:
        size = links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not size[0] or size == before:
            break
        before = size
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        links = store(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(small.select("u", F.col("m").alias("v"))).filter("u != v").distinct(), name)
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
