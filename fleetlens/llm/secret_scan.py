"""Secrets in texts: known shapes, and random strings that a tokenizer can hardly compress.

A subword vocabulary covers ordinary text, code names and numbers with few
tokens.  Keys and passwords drawn at random contain nothing that it knows, so
they take a token for every one or two characters.  Digests and identifiers look
random too, but are public by design; they are set aside before the test.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.bpe import library_encoding, load_ranks
from fleetlens.llm.common import read

# Known shapes by kind, the group whose length counts, and its least length.
SHAPES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
RANDOM = "random"
KINDS = (*(kind for kind, *_ in SHAPES), RANDOM)

# Strings worth a test: no shorter, and with both letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
# Digests in hexadecimal (128 to 512 bits) and UUIDs.
PUBLIC = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
# Names and paths are made of short parts, such as release-2024_01/build7; random strings have a longer one.
PART = re.compile(r"[A-Za-z0-9]+")
LONGEST_NAME_PART = 10
CHARS_PER_TOKEN = 1.9  # random strings stay below

RANKS_FILE = "byte_bpe_50k.tiktoken"


def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """The vocabulary of a rank file; by default the English one in the folder ``TOKENIZER_DIR``."""
    return library_encoding(load_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def looks_random(text: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a string is neither digest nor identifier, and takes many tokens for its length."""
    if PUBLIC.fullmatch(text) or max(map(len, PART.findall(text)), default=0) <= LONGEST_NAME_PART:
        return False
    return len(text) < chars_per_token * len(encoding.encode_ordinary(text))


def secret_spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """``(start, place of the kind in KINDS, end)`` of all secrets in order; random strings only outside known shapes."""
    found = [(m.start(), place, m.end()) for place, (_, shape, group, least) in enumerate(SHAPES)
             for m in shape.finditer(text) if m.end(group) - m.start(group) >= least]
    known = sorted((start, end) for start, _, end in found)
    at, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= m.start() and looks_random(m[0], encoding, chars_per_token):
            found.append((m.start(), len(SHAPES), m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 chars_per_token: float = CHARS_PER_TOKEN) -> DataFrame:
    """``id_col`` and ``secrets`` (kind, start and end in code points, end exclusive) for every row, texts whole.

    Rows stay in place and are judged one by one: repeated rows give equal
    rows, null and empty texts have no secrets, an empty table gives no rows,
    and other columns are ignored whatever their names.  Executors read the
    rank file by the same path or ``TOKENIZER_DIR``.
    """
    kinds = pa.array(KINDS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            spans, ends = [], [0]
            for text in batch.column(1):
                spans += secret_spans(text.as_py() or "", encoding, chars_per_token)
                ends.append(len(spans))
            start, kind, end = (pa.array([s[i] for s in spans], pa.int32()) for i in range(3))
            secrets = pa.StructArray.from_arrays([kinds.take(kind), start, end], ["kind", "start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), secrets)], [id_col, "secrets"])

    fields = T.StructType([docs.schema[id_col], T.StructField("secrets", T._parse_datatype_string(
        "array<struct<kind: string, start: int, end: int>>"))])
    return docs.select(id_col, text_col).mapInArrow(scan, fields)


def _of_kind(kind: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"] == kind)


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: how many secrets of each known shape, a digest of their places, and the places of all secrets."""
    found = find_secrets(read(spark, tables_dir, "documents"), ranks_path)
    counts = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:-1]]
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
