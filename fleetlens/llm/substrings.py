"""Removing passages that occur more than once in a corpus.

Every window of ``WINDOW`` words is filed under its anchor, the run of
``ANCHOR`` words in it that hashes lowest.  Equal windows have equal anchors,
so only text around repeated anchors is looked at again.  Neighbouring windows
with one anchor form a segment.  Distinct segments are dealt to shards by
anchor; each shard indexes its segments and matches them against the index.
Where the segments around one anchor would overfill a shard, their windows are
counted one by one instead, which no number of differing surroundings hinders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.codepoints import chunks
from fleetlens.llm.common import join_grouped, read, store
from fleetlens.llm.fm_index import FMIndex
from fleetlens.llm.words import BASE, mix, word_spans

WINDOW, ANCHOR = 35, 8
SHARD_WORDS = 1 << 18
READ_AT_ONCE = 1 << 18  # code points whose words are held together
BLANKS = str.maketrans("\t\n\v\f\r", "     ")


def _roll(hashes: np.ndarray, size: int) -> np.ndarray:
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled = rolled * BASE + hashes[i:i + len(rolled)]
    return mix(rolled)


def segments(texts: list[str]) -> tuple[np.ndarray, ...]:
    """``(text, start, windows, anchor, content)`` of every segment; ``start`` counts words of its text.

    ``content`` is a hash of all words that the segment's windows cover.
    """
    hashes, _, _, bounds = word_spans(texts)
    counts = np.diff(bounds)
    starts = np.concatenate([np.arange(a, b - WINDOW + 1) for a, b in zip(bounds[:-1], bounds[1:]) if b - a >= WINDOW] or [
        np.zeros(0, np.int64)])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    runs = _roll(hashes, ANCHOR)
    shift = np.uint64(max(24, len(runs).bit_length()))
    least = runs >> shift << shift | np.arange(len(runs), dtype=np.uint64)  # the leftmost of equal runs
    width, span = 1, WINDOW - ANCHOR + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(runs) - span + 1], least[span - width:span - width + len(runs) - span + 1])
    place = (least[starts] & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    text_of = np.repeat(np.arange(len(counts)), np.maximum(counts - WINDOW + 1, 0))
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text_of[1:] != text_of[:-1])))
    windows = np.diff(np.append(new, len(starts)))
    whole = _roll(hashes, WINDOW)[starts]
    content = np.add.reduceat(mix(whole + (np.arange(len(starts)) - np.repeat(new, windows)).astype(np.uint64)), new)
    return text_of[new], starts[new] - bounds[text_of[new]], windows, runs[place[new]].view(np.int64), content.view(np.int64)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(zip(*((v.as_py() for v in c) for c in batch.columns)), READ_AT_ONCE, lambda r: len(r[1])):
            text, start, windows, anchor, content = segments([t for _, t in part])
            ids = np.array([d for d, _ in part], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                anchor, content, ids[text], start.astype(np.int32), windows.astype(np.int32))],
                names=["anchor", "content", "doc_id", "start", "windows"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of chosen segments, or a hash of each window where the anchor is ``crowded``."""
    for batch in batches:
        for part in chunks(zip(*((v.as_py() for v in c) for c in batch.columns)), READ_AT_ONCE, lambda r: len(r[0])):
            hashes, _, _, bounds = word_spans([t for t, _ in part])
            rows = []
            for first, (_, chosen) in zip(bounds, part):
                for s in chosen:
                    words = hashes[first + s["start"]:first + s["start"] + s["windows"] + WINDOW - 1]
                    rows.append((s["anchor"], s["content"], s["copies"], *(
                        (None, _roll(words, WINDOW).view(np.int64)) if s["crowded"] else (words.tobytes(), None))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                names=["anchor", "content", "copies", "words", "hashes"])


def _match(shard: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated windows in each segment of a shard: ``first`` window and number of ``windows``."""
    words = [np.frombuffer(w, np.uint64) for w in shard["words"]]
    sizes = np.array([len(w) for w in words])
    begins = np.cumsum(sizes + 1) - sizes - 1
    _, codes = np.unique(np.concatenate(words), return_inverse=True)
    text = np.zeros(int((sizes + 1).sum()), np.int64)  # 0 parts segments
    text[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = codes + 1
    windows = sizes - WINDOW + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    found = (shard["copies"].to_numpy() > 1)[owner]
    asked = np.flatnonzero(~found)
    found[asked] = FMIndex(text, WINDOW).repeated(text, (begins[owner] + nth)[asked], WINDOW)
    at = np.flatnonzero(found)
    new = np.append(True, (np.diff(at) > 1) | (np.diff(owner[at]) > 0))[:len(at)]
    first = at[new]
    return pd.DataFrame({"anchor": shard["anchor"].to_numpy()[owner[first]], "content": shard["content"].to_numpy()[owner[first]],
                         "first": nth[first], "windows": np.diff(np.append(np.flatnonzero(new), len(at)))})


def _count_windows(crowded: DataFrame) -> DataFrame:
    """What ``_match`` finds, for segments given as ``hashes`` of their windows; no anchor or window has to fit one task."""
    each = crowded.select("anchor", "content", "copies", F.posexplode("hashes").alias("nth", "window"))
    repeated = each.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1").select("window")
    found = join_grouped(each, repeated.hint("merge"), "window", "left_semi").groupBy("anchor", "content").agg(
        F.sort_array(F.collect_set("nth")).alias("nth"))
    first = F.array_except("nth", F.transform("nth", lambda i: i + 1))
    last = F.array_except("nth", F.transform("nth", lambda i: i - 1))
    runs = found.select("anchor", "content", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("run"))
    return runs.select("anchor", "content", "run.first", (F.col("run.last") - F.col("run.first") + 1).alias("windows"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for documents with words in a window that occurs elsewhere, the same document included.

    ``spans`` lists half-open ranges of words (``first``, ``last``), which may
    overlap.  Words are parted by U+0020 and U+0009 to U+000D and compared
    unchanged, by 64-bit hashes.  ``doc_id`` must be unique; null and short
    texts have no windows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(_segments, "anchor long, content long, doc_id long, start int, windows int")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    places = store(join_grouped(found, repeated.hint("merge"), "anchor"), "repeated_anchors")
    distinct = places.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct(
        "doc_id", "start", "windows")).alias("at"))
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    chosen = store(join_grouped(distinct, mixed.hint("merge"), "anchor", "left_semi").select(
        "anchor", "content", "copies", "at.*"), "segments")
    crowded = chosen.groupBy("anchor").agg(F.sum(F.col("windows") + WINDOW).alias("n")).filter(F.col("n") > SHARD_WORDS).select(
        "anchor", F.lit(True).alias("crowded"))
    chosen = join_grouped(chosen, crowded, "anchor", "left")
    total = chosen.filter("crowded is null").agg(F.sum(F.col("windows") + WINDOW)).first()[0] or 0
    by_doc = chosen.groupBy("doc_id").agg(F.collect_list(F.struct(
        "anchor", "content", "copies", "start", "windows", "crowded")).alias("chosen"))
    words = store(texts.join(by_doc, "doc_id").select("text", "chosen").mapInArrow(
        _contents, "anchor long, content long, copies long, words binary, hashes array<long>"), "segment_words")
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_WORDS + 1))
    matched = words.filter("words is not null").select("anchor", "content", "copies", "words").groupBy(
        shard.alias("shard")).applyInPandas(_match, "anchor long, content long, first int, windows int")
    counted = _count_windows(words.filter("hashes is not null"))
    same = join_grouped(distinct.filter("copies > 1"), mixed.hint("merge"), "anchor", "left_anti").select(
        "anchor", "content", F.lit(0).alias("first"), F.col("at.windows").alias("windows"))
    runs = matched.unionByName(counted).unionByName(same).withColumnRenamed("windows", "length")
    spans = places.join(runs, ["anchor", "content"]).select(
        "doc_id", F.struct((F.col("start") + F.col("first")).alias("first"),
                           (F.col("start") + F.col("first") + F.col("length") + WINDOW - 1).alias("last")).alias("span"))
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part, rows = batch.slice(at, 1000), []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                words = [w for w in text.translate(BLANKS).split(" ") if w]
                keep = np.ones(len(words), bool)
                for span in spans or ():
                    keep[span["first"]:span["last"]] = False
                left = " ".join([words[i] for i in np.flatnonzero(keep)]) if spans else text
                rows.append((len(words), len(words) - int(keep.sum()), left))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.string()))), *part.columns[3:]],
                names=["doc_id", "n_words", "n_removed", "left", *part.schema.names[3:]])


def remove_repeats(docs: DataFrame, keep: Column | None = None) -> DataFrame:
    """For every row ``doc_id``, ``n_words``, ``n_removed`` and ``left``, what is left of the text.

    A text that loses words keeps the others, joined by one space.  All copies of a repeated passage go, the first one too.  Null and empty
    texts have no words; an empty table gives no rows; other columns are
    ignored.  Different texts may share a doc_id; a repeated row repeats all its
    passages.  ``keep`` is passed through as column ``kept``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        *([] if keep is None else [keep.alias("kept")]))
    key = F.xxhash64("doc_id", "text")
    spans = repeated_spans(texts.select(key.alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    rows = texts.withColumn("row_key", key).join(spans, "row_key", "left").select("doc_id", "text", "spans", *texts.columns[2:])
    found = T.StructType([rows.schema[0], *T.StructType.fromDDL("n_words long, n_removed long, left string").fields,
                          *rows.schema.fields[3:]])
    return rows.mapInArrow(_kept, found)


def run_repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of words, of those removed, and a digest of the others joined by one space."""
    joined = F.trim(F.regexp_replace("left", r"[ \t\n\x0B\f\r]+", " "))
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
