"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pieces (contractions, words, numbers, symbols, white space)
by an automaton over code point classes.  A transition is a function from state
to state, and composing functions is associative, so blocks of text are scanned
side by side and then linked.  Each distinct piece is merged once and cached.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.codepoints import SPACE, chunks, class_table, codepoints
from fleetlens.llm.common import read

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the pieces, as a pattern
CACHED_PIECES = 1 << 19
BLOCK = 256
DECODED_ROWS = 500

# What a code point can be to the automaton.  APO1 and APO2 are apostrophes before 's 't 'm 'd and 're 've 'll.
# LAST_BLANK and LAST_SPACE end a run of white space that text follows; the first is U+0020, which joins that text.
SYMBOLS = LET, NUM, SYM, APO1, APO2, LAST_BLANK, LAST_SPACE, IN_SPACE = range(8)
# What the automaton is in; FRESH: the next code point starts a piece.  REST1 and REST2: a contraction's letters left.
STATES = FRESH, WORD, DIGITS, SYMS, BLANK, SPACES, REST1, REST2 = range(8)


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """``(next state, starts a piece)`` by symbol and state; symbols from 8 on are the first of a text."""
    move, cut = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for symbol, state, joined in ((LET, WORD, (WORD, BLANK)), (NUM, DIGITS, (DIGITS, BLANK)), (SYM, SYMS, (SYMS, BLANK)),
                                  (APO1, REST1, ()), (APO2, REST2, ()), (LAST_BLANK, BLANK, ()),
                                  (LAST_SPACE, FRESH, ()), (IN_SPACE, SPACES, (SPACES,))):
        move[[symbol, symbol + 8]] = state
        cut[symbol, list(joined)] = False
    for symbol in (APO1, APO2):  # after symbols or a blank, an apostrophe is a symbol like any other
        move[symbol, [SYMS, BLANK]], cut[symbol, [SYMS, BLANK]] = SYMS, False
    move[LET, [REST2, REST1]], cut[LET, [REST2, REST1]] = (REST1, FRESH), False
    return move, cut


def _symbols(cp: np.ndarray, first: np.ndarray) -> np.ndarray:
    kind = class_table()[cp]
    symbol = np.array([LET, NUM, SYM, IN_SPACE], np.uint8)[kind]
    last = np.append(first[1:], True)
    text_next = ~last & np.append(kind[1:] != SPACE, False)
    space = kind == SPACE
    symbol[space & text_next] = LAST_SPACE
    symbol[space & text_next & (cp == 32)] = LAST_BLANK
    at = np.flatnonzero((cp == 39) & ~last)
    one, two = cp[at + 1], np.append(cp, 0)[at + 2]
    two = np.where(last[at + 1], 0, two)
    symbol[at[np.isin(one, [ord(c) for c in "stmd"])]] = APO1
    pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
    symbol[at[np.isin(one.astype(np.int64) << 32 | two.astype(np.int64), pairs)]] = APO2
    return symbol + 8 * first.astype(np.uint8)


def piece_starts(cp: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions where pieces start; ``first`` marks the first code point of every text."""
    if not len(cp):
        return np.zeros(0, np.int64)
    move, cut = _automaton()
    blocks = -(-len(cp) // BLOCK)
    symbols = np.full(blocks * BLOCK, IN_SPACE, np.uint8)
    symbols[:len(cp)] = _symbols(cp, first)
    columns = np.ascontiguousarray(symbols.reshape(blocks, BLOCK).T)
    whole = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))  # each block's function, from all states at once
    for column in columns:
        whole = move[column[:, None], whole]
    step = 1
    while step < blocks:  # prefix composition over blocks
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step].astype(np.int64), 1)
        step *= 2
    state = np.append(np.uint8(FRESH), whole[:-1, FRESH])
    starts = np.empty((BLOCK, blocks), bool)
    for column, row in zip(columns, starts):
        row[:] = cut[column, state]
        state = move[column, state]
    return np.flatnonzero(starts.T.ravel()[:len(cp)])


class Merger(dict):
    """Ids of pieces, merged by rank when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids = self.merge(piece.encode("utf-8", "surrogatepass"))
        return ids

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Join the neighbours of lowest rank, leftmost first, until no pair has a rank."""
        ranks, n = self.ranks, len(data)
        if data in ranks:
            return (ranks[data],)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # the part at i is data[i:end[i]]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(data[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (left := before[i]) >= 0 and (r := ranks.get(data[left:stop])) is not None:
                heapq.heappush(heap, (r, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i:end[i]]])
            i = end[i]
        return tuple(ids)


def encode_texts(texts: list[str], merger: Merger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, offsets, ends)``: all token ids, where each token's piece starts in its text, and each text's last + 1."""
    cp, bounds = codepoints(texts)
    first = np.zeros(len(cp), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = piece_starts(cp, first)
    joined, at = "".join(texts), [*starts.tolist(), len(cp)]
    merged = [merger[joined[a:b]] for a, b in zip(at, at[1:])]
    counts = np.fromiter(map(len, merged), np.int64, len(merged))
    ids = np.fromiter(chain.from_iterable(merged), np.int32, int(counts.sum()))
    text_of = np.searchsorted(bounds, starts, "right") - 1
    offsets = np.repeat(starts - bounds[text_of], counts).astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds[1:])]
    return ids, offsets, ends


_mergers: dict[int, Merger] = {}


def _merger_for(ranks: dict[bytes, int]) -> Merger:
    """The process's merger for these ranks, so that later tasks find the pieces of earlier ones."""
    if id(ranks) not in _mergers:
        _mergers.clear()
        _mergers[id(ranks)] = Merger(ranks)
    return _mergers[id(ranks)]


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; by default the multilingual one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids`` and ``token_offsets`` for every row, texts whole and null as the empty text.

    ``token_offsets`` holds, for each token, the code point at which its piece
    starts.  Rows stay in place: nothing is shuffled, repeated rows are encoded
    again, an empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one fixed vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger_for(shared.value)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), (t or "" for t in batch.column(1).to_pylist()))
            for part in chunks(rows, length=lambda r: len(r[1])):
                ids, offsets, ends = encode_texts([t for _, t in part], merger)
                bounds = pa.array(np.concatenate([[0], ends]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in part], batch.schema.types[0]), pa.ListArray.from_arrays(bounds, ids),
                     pa.ListArray.from_arrays(bounds, offsets)], names=[id_col, "token_ids", "token_offsets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, token_ids array<int>, token_offsets array<int>")


_encodings: dict[int, tiktoken.Encoding] = {}


def library_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The public tokenizer for these ranks, one for each process; it gives ids without offsets."""
    if id(ranks) not in _encodings:
        _encodings.clear()
        _encodings[id(ranks)] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[id(ranks)]


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` with the number of ``tokens`` of each text in place of the text; null counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = library_encoding(shared.value)
        for batch in batches:
            counts = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())], names=[*batch.schema.names[1:], "tokens"])

    rows = docs.select(text_col, *[c for c in docs.columns if c != text_col])
    return rows.mapInArrow(count, T.StructType([*rows.schema.fields[1:], T.StructField("tokens", T.LongType())]))


def decode_documents(tokens: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", start: int = 0,
                     stop: int | None = None) -> DataFrame:
    """``id_col``, ``token_ids`` and ``decoded`` (UTF-8 bytes) of encoded rows.

    ``start`` and ``stop`` restrict decoding to the pieces that start at these
    code points of the text, by the stored offsets.
    """
    vocabulary = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        vocabulary[rank] = token
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    inside = F.expr(f"transform(token_offsets, o -> o >= {int(start)}" + (f" and o < {int(stop)})" if stop is not None else ")"))
    if start or stop is not None:
        kept = F.transform(F.filter(F.arrays_zip("token_ids", inside.alias("keep")), lambda x: x["keep"]),
                           lambda x: x["token_ids"])
        tokens = tokens.withColumn("token_ids", kept)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                lists = part.column(1).fill_null([]) if part.column(1).null_count else part.column(1)
                pieces = vocabulary.take(lists.flatten())  # their bytes lie end to end in one buffer
                ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                bounds = np.frombuffer(pieces.buffers()[1], np.int64)[ends]
                texts = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer(bounds.astype(np.int32)), pieces.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[id_col, "token_ids", "decoded"])

    kind = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, "token_ids").mapInArrow(
        decode, f"`{id_col}` {kind}, token_ids array<int>, decoded binary")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(1), batch.column(2)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), ids.value_lengths().cast(pa.int64()),
            pa.array([sha256(i.values.to_numpy().astype("<u4").tobytes()).hexdigest() for i in ids]),
            pa.array([sha256(t.as_buffer()).hexdigest() for t in texts])],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def run_token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return the token count and digests of ids and decoded bytes."""
    ranks = load_ranks(ranks_path)
    tokens = decode_documents(encode_documents(read(spark, tables_dir, "documents"), ranks), ranks)
    return tokens.mapInArrow(_digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
