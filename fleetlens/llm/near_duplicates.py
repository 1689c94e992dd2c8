"""Near-duplicate documents: weighted MinHash signatures by thrown darts, then exact comparison.

Darts fall on the plane of a document's weighted word shingles (one unit of
width for each time a shingle occurs) and rank.  Their places depend on the
shingle alone, so like documents catch the same ones.  The lowest dart of each
coordinate is the signature.  Documents that agree on all coordinates of any
band are joined into loose groups, inside which similarity is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.codepoints import chunks
from fleetlens.llm.common import join_grouped, read, store
from fleetlens.llm.components import connected_components
from fleetlens.llm.words import mix, shingles, word_spans

SHINGLE, SIMILAR = 5, 0.8
COORDINATES, BANDS, ROWS = 256, 64, 8
FIRST_STRIP = -6  # log2 of the first strip's height
BLOCK = 256  # documents compared in one step
READ_AT_ONCE = 1 << 18  # code points whose words are held together
LEAST_COST = 1024  # even a short text takes as many darts as this many code points
PIVOTS = 32  # documents that every block of a loose group shares
_CHOSEN = np.stack([np.random.default_rng(band).permutation(COORDINATES)[:ROWS] for band in range(BANDS)])


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(elements, text_of)``: a shingle that occurs n times in a text gives n different elements."""
    found, before = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    for part in chunks(texts, READ_AT_ONCE):
        elements, text_of = _shingles_of(part)
        found.append((elements, text_of + before))
        before += len(part)
    return tuple(np.concatenate(side) for side in zip(*found))


def _shingles_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, bounds = word_spans([t.lower() for t in texts])
    values, text_of = shingles(hashes, bounds, SHINGLE)
    order = np.lexsort((values, text_of))
    values, text_of = values[order], text_of[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text_of[1:] != text_of[:-1])
    at = np.arange(len(values))
    return mix(values + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)), text_of


def signatures(elements: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """The lowest dart of every coordinate, by text; strips of rank are filled until no coordinate is empty."""
    nothing = np.uint64(0xFFFFFFFFFFFFFFFF)
    best = np.full(texts * COORDINATES, nothing)
    low, strip = 0.0, FIRST_STRIP
    while len(elements):
        height = 2.0 ** strip - low
        chances = np.cumsum([exp(n * log(height) - height - lgamma(n + 1)) for n in range(int(height * 2) + 20)])
        drawn = mix(elements + np.uint64((strip + 64) * 0x632BE59BD9B4E019 & (2 ** 64 - 1)))
        darts = np.searchsorted(chances, (drawn >> np.uint64(11)) / 2.0 ** 53)
        thrown = np.repeat(np.arange(len(elements)), darts)
        nth = np.arange(len(thrown)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(drawn[thrown] + (nth + 1).astype(np.uint64))
        rank = low + height * ((dart >> np.uint64(32)) / 2.0 ** 32)
        packed = (rank * 2.0 ** 18).astype(np.uint64) << np.uint64(32) | mix(dart) >> np.uint64(32)
        np.minimum.at(best, text_of[thrown] * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64), packed)
        empty = (best.reshape(texts, COORDINATES) == nothing).any(1)
        kept = empty[text_of]
        elements, text_of = elements[kept], text_of[kept]
        low, strip = 2.0 ** strip, strip + 1
    return best.reshape(texts, COORDINATES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, _CHOSEN[:, row]])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*((value.as_py() for value in column) for column in batch.columns))
        for part in chunks(rows, READ_AT_ONCE, lambda r: len(r[2]) + LEAST_COST):
            elements, text_of = weighted_shingles([t for _, _, t in part])
            keys = band_keys(signatures(elements, text_of, len(part)))
            full = np.bincount(text_of, minlength=len(part)) > 0
            ends = np.concatenate([[0], np.cumsum(full * BANDS)])
            yield pa.RecordBatch.from_arrays([
                pa.array([d for d, _, _ in part], pa.int64()), pa.array([c for _, c, _ in part], pa.string()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys[full].ravel())], names=["doc_id", "copy_of", "bands"])


def similar_pairs(texts: list[str]) -> np.ndarray:
    """Which texts share at least ``SIMILAR`` of their weighted shingles: a symmetric matrix, exact."""
    elements, text_of = weighted_shingles(texts)
    n, sizes = len(texts), np.bincount(text_of, minlength=len(texts))
    _, column, counts = np.unique(elements, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    text_of, column = text_of[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    text_of, column = text_of[order], column[order]
    common, width = np.zeros((n, n)), 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, width), np.float32)
        part[text_of[a:b], column[a:b] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes - common
    return common >= SIMILAR * union - 1e-9


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Edges that connect what is similar in a block: one for each text and the first of its class."""
    group = group.drop_duplicates("node").sort_values("node")
    near, ids = similar_pairs(group["text"].tolist()), group["node"].to_numpy()
    label = np.arange(len(ids))
    while True:  # least label among neighbours, until nothing changes
        least = np.minimum(label, np.where(near, label, len(ids)).min(1, initial=len(ids)))
        least = least[least]
        if (least == label).all():
            break
        label = least
    found = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[found], "b": ids[label[found]]})


def _loose_groups(firsts: DataFrame) -> DataFrame:
    """``(node, component)`` of texts that any band connects.

    A text is linked to the least of its bands' least members, and those others
    to it as well: about one link for each text, not one for each band.
    """
    banded = firsts.select("node", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most"))
               .filter("least < most").select("band", "least"))
    met = join_grouped(banded, buckets, "band").groupBy("node").agg(F.min("least").alias("to"), F.collect_set("least").alias("others"))
    links = met.select("to", F.explode(F.array_append("others", F.col("node"))).alias("node"))
    return connected_components(links, "node", "to", "loose_groups")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs`` (``doc_id``, ``text``); a class is named by its least doc_id.

    Two texts are linked when the weighted Jaccard similarity of their
    five-word shingles, in lower case, is 0.8 or more; a class is what links
    connect.  Equal texts are always of one class, null counts as empty, and
    documents without any likeness form a class of their own.  Rows that share a
    doc_id are judged by their own texts, but classes with the same least
    doc_id share its name.  An empty table gives no rows; other columns are
    ignored.

    Large loose groups are compared in blocks that share ``PIVOTS`` documents.
    What those leave outside the group's largest class is then compared with
    every block, so no link is lost and no pair of a group is written out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "copy_of", F.sha2("text", 256))
    signed = store(texts.select("doc_id", "copy_of", "text").mapInArrow(
        _sign, "doc_id long, copy_of string, bands array<long>"), "signatures")
    firsts = store(signed.groupBy("copy_of").agg(F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands"))
                   .withColumn("node", F.monotonically_increasing_id()), "distinct_texts")
    loose = _loose_groups(firsts)
    sizes = loose.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    spread = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = join_grouped(loose, sizes, "component").withColumn("block", spread).join(firsts.select("node", "doc_id", "copy_of"), "node")
    members = store(placed.join(texts.hint("merge"), ["doc_id", "copy_of"])  # whole texts: alike at every size
                    .select("component", "node", "blocks", "block", "text"), "compared_texts")
    edge = "a long, b long"
    ranked = members.filter("blocks > 1").groupBy("component", "blocks").agg(
        F.slice(F.sort_array(F.collect_set(F.when(F.pmod(F.xxhash64("node", F.lit(1)), "blocks") == 0, F.col("node")))), 1, PIVOTS)
        .alias("pivots"))
    pivots = ranked.select(F.explode("pivots").alias("node")).join(members, "node").select(
        "component", "node", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    blocks = members.select("component", "node", "text", "block").unionByName(pivots)
    links = store(blocks.groupBy("component", "block").applyInPandas(_compare, edge), "near_links")
    classes = connected_components(links, "a", "b", "near_classes").select("node", F.col("component").alias("class"))
    large = members.filter("blocks > 1").withColumnRenamed("component", "group").join(classes, "node", "left").withColumn(
        "class", F.coalesce("class", "node"))
    main = large.groupBy("group", "class").count().groupBy("group").agg(F.max_by("class", F.struct("count", "class")).alias("main"))
    outside = join_grouped(large, main, "group").filter(F.col("class") != F.col("main")).select(
        "group", "node", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).alias("part"))
    parts = outside.select("group", "block", "part").distinct()
    again = large.select("group", "node", "text", "block").join(parts, ["group", "block"]).unionByName(outside)
    more = again.groupBy("group", "block", "part").applyInPandas(_compare, edge)
    classes = connected_components(links.unionByName(more), "a", "b", "near_classes")
    named = store(firsts.select("node", "copy_of", "doc_id").join(classes, "node", "left").select(
        "copy_of", "doc_id", F.coalesce("component", "node").alias("class")), "named_texts")
    least = named.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return signed.select("doc_id", "copy_of").join(join_grouped(named.drop("doc_id"), least, "class").select("copy_of", "class_id"), "copy_of").select(
        "doc_id", "class_id")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_classes(read(spark, tables_dir, "documents"))
