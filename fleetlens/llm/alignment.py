"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

The tokens of both lie as intervals on the bytes of a text.  Sorted by start,
a group of overlapping intervals ends where a start reaches the greatest end so
far; inside a group every token of one side is linked to every token of the
other.  No token of either vocabulary reaches over a single blank between two
words, so texts are taken apart there and every different word is worked out once.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.codepoints import chunks
from fleetlens.llm.common import join_grouped, read, store

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# A blank between two code points that no tokenizer takes for white space.
BLANK = re.compile("(?<=[!-~\xa1-\u167f]) (?=[!-~\xa1-\u167f])")
CACHED_WORDS = 1 << 19
FREQUENT = 1 << 20  # pairs whose counts every task holds; rarer ones are joined
READ_AT_ONCE = 1 << 18  # code points whose words are held together
ROWS_AT_ONCE = 1000  # documents whose links are held together
LOW = (1 << 32) - 1
B_BITS = 16  # a pair of ids as one number: a << B_BITS | b

SEPARATORS = ",|;"  # after an id: one of its side follows, the other side, or the next group
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_of_symbol() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, paths: tuple[str, str]):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self.a = Tokenizer.from_file(paths[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
        if max(self.a.get_vocab_size(), self.b.get_piece_size()) > 1 << B_BITS:
            raise ValueError(f"vocabularies may have {1 << B_BITS} tokens at most")
        symbols = byte_of_symbol()
        self.a_bytes = [bytes(symbols[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]

        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for texts that a blank precedes; the second tokenizer adds that blank by itself."""
        a = [e.ids for e in self.a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
        return a, self.b.encode(words, num_threads=1)

    def exact(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> np.ndarray:
        """Which words are, byte for byte, what the tokens of either side say."""
        texts = [f" {w}".encode("utf-8", "surrogatepass") for w in words]

        def same(i: int, j: int) -> bool:
            data = b"".join(texts[i:j])
            return all(b"".join([known[t] for ids in side[i:j] for t in ids]) == data
                       for known, side in ((self.a_bytes, a), (self.b_bytes, b)))

        found = np.ones(len(words), bool)
        for i in range(0, len(words), 64):  # words are looked at one by one only where 64 together differ
            if not same(i, i + 64):
                found[i:i + 64] = [same(j, j + 1) for j in range(i, min(i + 64, len(words)))]
        return found


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted different values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(range, place)``: all places of the ranges that begin at ``starts``, end to end."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    return of, np.arange(len(of)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def coalesce(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, given where they end; both cover the same bytes without gaps."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends, [0], b_ends])[np.arange(len(ends)) + (np.arange(len(ends)) >= len(a_ends))]
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    new = starts[order][1:] >= reach[:-1]
    group = np.zeros(len(ends), np.int64)
    group[order[1:]] = np.cumsum(new)
    return group[:len(a_ends)], group[len(a_ends):]


def link(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(group, pair, links)``: the different id pairs of every group and how often each is linked there."""
    left, n_left = np.unique(group_a << B_BITS | a, return_counts=True)
    right, n_right = np.unique(group_b << B_BITS | b, return_counts=True)
    low, high = (np.searchsorted(right >> B_BITS, left >> B_BITS, side) for side in ("left", "right"))
    at, to = spread(low, high - low)
    ids = (1 << B_BITS) - 1
    return left[at] >> B_BITS, (left[at] & ids) << B_BITS | right[to] & ids, n_left[at] * n_right[to]


@functools.cache
def _id_texts() -> pa.Array:
    """Every id followed by each separator, in the order of ``SEPARATORS``."""
    return pa.array([f"{i}{s}" for i in range(1 << B_BITS) for s in SEPARATORS])


def group_texts(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, ends: np.ndarray) -> list[str]:
    """Groups as text (``a1,a2|b1;a3|b2,b3``), cut where ``ends`` says, in tokens of both sides."""
    place = np.concatenate([group_a * 2, group_b * 2 + 1])  # a group's first side, then its second
    order = np.argsort(place, kind="stable")
    place, ids = place[order], np.concatenate([a, b])[order]
    step = np.append(place[1:], place[-1:] + 1) - place
    ids = ids * len(SEPARATORS) + np.where(step == 0, 0, 1 + (place & 1))
    texts = _id_texts().take(pa.array(ids))
    joined = texts.buffers()[2].to_pybytes().decode() if len(ids) else ""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[np.append(0, ends)].tolist() if len(ids) else [0] * (len(ends) + 1)
    return [joined[i:j - 1] if j > i else "" for i, j in zip(offsets, offsets[1:])]


class Words(dict):
    """Numbers of words, and under each number what the word's alignment gives."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.groups: list[str] = []  # a1,a2|b1;a3|b2,b3
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.exact = np.zeros(0, bool)  # both tokenizers keep the word's bytes
        self.pairs, self.links, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def align(self) -> None:
        """Work out all words that are new since the last call."""
        words, self.new = self.new, []
        if not words:
            return
        both = self.tokenizers.encode(words)
        exact = self.tokenizers.exact(words, *both)
        for i in np.flatnonzero(~exact).tolist():
            both[0][i] = both[1][i] = []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in both)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in zip(both, (n_a, n_b)))
        group_a, group_b = coalesce(np.cumsum(self.tokenizers.a_sizes[a]), np.cumsum(self.tokenizers.b_sizes[b]))
        word_of = np.zeros(int(group_a[-1]) + 1 if len(group_a) else 0, np.int64)
        word_of[group_a] = np.repeat(np.arange(len(words)), n_a)
        n_groups = np.bincount(word_of, minlength=len(words))
        self.groups += group_texts(group_a, a, group_b, b, np.cumsum(n_a + n_b))
        group, pair, links = link(group_a, a, group_b, b)
        owner = word_of[group]
        order = np.lexsort((pair, owner))
        owner, pair, links = owner[order], pair[order], links[order]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (pair[1:] != pair[:-1]))[:len(owner)])
        links = np.add.reduceat(links, first) if len(first) else links
        owner, pair = owner[first], pair[first]
        sums = np.zeros(len(words), np.int64)
        np.add.at(sums, owner, links)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, sums], 1)])
        self.exact = np.concatenate([self.exact, exact])
        self.pairs, self.links = np.concatenate([self.pairs, pair]), np.concatenate([self.links, links])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))])

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(words, bounds)``: numbers of the words of all texts; none for texts that are empty or not kept in bytes."""
        if len(self) > CACHED_WORDS:
            self.reset()
        found = [np.array([self[w] for w in BLANK.split(t)] if t else [], np.int64) for t in texts]
        self.align()
        found = [words if self.exact[words].all() else words[:0] for words in found]
        return np.concatenate([np.zeros(0, np.int64), *found]), np.cumsum([0, *map(len, found)])

    def pairs_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(index, entry)``: for each place in ``words``, the entries of ``pairs`` and ``links`` that belong to the word."""
        return spread(self.ends[words], self.ends[words + 1] - self.ends[words])


def default_paths() -> tuple[str, str]:
    """Files of both tokenizers in the folder ``TOKENIZER_DIR``."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES)


_words: dict[tuple[str, str], Words] = {}


def _words_for(paths: tuple[str, str] | None) -> Words:
    """The process's words, so that later tasks find those of earlier ones."""
    paths = paths or default_paths()
    if paths not in _words:
        _words.clear()
        _words[paths] = Words(Tokenizers(paths))
    return _words[paths]


def _packed_links(words: Words, found: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each text the links of its words: 64-bit numbers of an id pair (low half) and how often it is linked."""
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.sort(text_of << 32 | found)  # a word that a text repeats is listed once
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    times, place = np.diff(np.append(first, len(place))), place[first]
    index, entry = words.pairs_of(place & LOW)
    packed = words.links[entry] * times[index] << 32 | words.pairs[entry]
    ends = np.searchsorted((place >> 32)[index], np.arange(len(bounds))).tolist()
    return [packed[i:j].tobytes() for i, j in zip(ends, ends[1:])]


def align_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", paths: tuple[str, str] | None = None) -> DataFrame:
    """For every row its aligned ``groups`` (``a1,a2|b1;a3|b2,b3``) and the numbers of tokens, groups and links.

    ``links`` packs the linked id pairs for :func:`count_pairs` and
    :func:`add_support`, and ``row`` tells rows apart.  Null and empty texts,
    and those whose bytes a tokenizer changes, have no tokens.  Repeated rows
    are aligned again, an empty table gives no rows, and other columns are
    ignored whatever their names.
    """
    names = ["row", id_col, *COUNTS, "groups", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words_for(paths)
        for batch in batches:
            at = 0
            for part in chunks((t.as_py() or "" for t in batch.column(2)), READ_AT_ONCE):
                found, bounds = words.number(part)
                sums = np.concatenate([np.zeros((1, len(COUNTS)), np.int64), np.cumsum(words.counts[found], 0)])
                groups = [";".join([words.groups[w] for w in found[i:j].tolist()]) for i, j in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, len(part)) for c in batch.columns[:2]), *map(pa.array, np.diff(sums[bounds], axis=0).T),
                     pa.array(groups, pa.string()), pa.array(_packed_links(words, found, bounds), pa.binary())], names=names)
                at += len(part)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), id_col, text_col).mapInArrow(
        align, f"row long, `{id_col}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string, links binary")


def _unpacked(links: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, pair, times)`` of the packed links of several texts."""
    packed = [np.frombuffer(value.as_buffer(), np.int64) for value in links]
    every = np.concatenate([np.zeros(0, np.int64), *packed])
    return np.repeat(np.arange(len(packed)), [len(p) for p in packed]), every & LOW, every >> 32


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, the ``documents`` that link it, and whether that is the ``best`` count of its first id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                text, pair, _ = _unpacked(batch.column(0).slice(at, ROWS_AT_ONCE))
                found = np.unique(distinct(text << 32 | pair) & LOW, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["pair", "documents"])

    counts = store(aligned.select("links").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(
        F.sum("documents").alias("documents")), "pair_counts")
    a = F.shiftright("pair", B_BITS)
    highest = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("highest"))  # a row for each id of the vocabulary
    return store(counts.join(highest, a == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best")), "pair_support")


def add_support(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Stored rows of :func:`align_documents` with how well all of them together support each row's links.

    ``n_best`` counts links whose pair is the most frequent of its first id;
    ``count_sum`` adds up the documents that hold each link's pair.  Every task
    holds the counts of the ``frequent`` most common pairs; links of others are
    few, and are joined to the full table of counts.
    """
    counts = count_pairs(aligned)
    common = counts.orderBy(F.desc("documents"), "pair").limit(frequent).toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([common[c].to_numpy(np.int64) for c in ("pair", "documents", "best")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = shared.value
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                text, pair, times = _unpacked(part.column(1))
                at = np.searchsorted(pairs, pair)
                known = np.append(pairs, -1)[at] == pair
                ends = np.searchsorted(text, np.arange(len(part) + 1))
                sums = [np.diff(np.append(0, np.cumsum(times * np.where(known, np.append(value, 0)[at], 0)))[ends]) for value in (best, documents)]
                rare = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(times[~known])], ["pair", "times"])
                rare_ends = np.searchsorted(text[~known], np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), rare),
                                                  *part.columns[2:]], names=["row", "n_best", "count_sum", "rare", *part.schema.names[2:]])

    others = aligned.select("row", "links", F.struct(*[c for c in aligned.columns if c not in ("row", "links")]).alias("others"))
    schema = T.StructType([*T.StructType.fromDDL("row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>").fields,
                           others.schema["others"]])
    weighed = store(others.mapInArrow(weigh, schema), "weighed")
    more = join_grouped(weighed.select("row", F.inline("rare")), counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("documents")).alias("more_sum"))
    return weighed.join(more, "row", "left").select(
        "others.*", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))


def run_alignment(spark: SparkSession, tables_dir: str, paths: tuple[str, str] | None = None, frequent: int = FREQUENT) -> DataFrame:
    """How well the tokens of two vocabularies line up in every document, with a digest of the aligned groups."""
    aligned = align_documents(read(spark, tables_dir, "documents"), paths=paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return add_support(store(aligned.select(*[c for c in aligned.columns if c != "groups"], digest), "aligned"), frequent)
