"""Classes of Unicode code points and arrays over many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import tiktoken

LETTER, NUMBER, OTHER, SPACE = range(4)
CHUNK = 1 << 20  # code points handled at once


@functools.cache
def class_table() -> np.ndarray:
    """The class of every code point, from the Unicode properties L, N and White_Space as the public tokenizer knows them."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    for kind, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matches = tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        table[np.frombuffer(bytes(matches).decode().encode("utf-32-le"), "<u4")] = kind
    return table


def chunks(rows: Iterable, size: int = CHUNK, length=len) -> Iterator[list]:
    """Lists of rows that hold about ``size`` code points together; a longer row stays whole."""
    part, total = [], 0
    for row in rows:
        part.append(row)
        total += length(row)
        if total >= size:
            yield part
            part, total = [], 0
    if part:
        yield part


def codepoints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts end to end, and where each text starts (with the end last)."""
    values = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return values, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
