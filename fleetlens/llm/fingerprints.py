"""Document fingerprints that add up: a sum of vectors hashed from paragraphs.

The sum does not depend on the paragraphs' order, and the fingerprint of a
changed text follows from adding and subtracting the paragraphs that changed.
``LANES`` sums modulo 2^32 hashed from whole paragraphs decide equality.
``COUNTERS`` further sums count, for each bit of the hashes of every ``RUN``
consecutive words of a paragraph, how often it is set; read as signed sums they are a random
projection, whose inner products estimate how much two texts share.
Everything is built from SQL functions over one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 8
COUNTERS = 64
RUN = 4
PART = 127  # hashes whose bits are counted in bytes, eight counters to a signed long
_LOW = (1 << 32) - 1


def _each(values: Column, seeds: range, add) -> Column:
    """``[add(values, seed) for seed in seeds]``, with ``values`` bound to a variable so that it is computed once."""
    return F.transform(F.array(values), lambda v: F.transform(F.array(*map(F.lit, seeds)), lambda s: add(v, s)))[0]


def _runs(paragraph: Column) -> Column:
    """Hashes of every ``RUN`` consecutive words; a shorter paragraph has one, of all its words, and a blank one none."""
    def each(words: Column) -> Column:
        starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - RUN)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(
            *[F.get(words, i + k) for k in range(RUN)]))

    return F.transform(F.array(F.regexp_extract_all(paragraph, F.lit(r"\S+"), F.lit(0))), each)[0]


def fingerprint(text: Column) -> Column:
    """Struct ``(lanes, runs, counters)`` of a text; null counts as the empty text.

    Paragraphs are separated by line feeds.  Two counters of 32 bits share one
    long of ``counters``; ``runs`` is the number of runs that they saw.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.split(text, "\n", -1)
    hashes = F.flatten(F.transform(paragraphs, _runs))
    zero = F.lit(0).cast("long")

    def lane(items: Column, seed: Column) -> Column:
        return F.aggregate(items, zero, lambda a, p: (a + F.xxhash64(p, seed).bitwiseAND(_LOW)).bitwiseAND(_LOW))

    def byte_counts(part: Column) -> Column:
        """Eight longs; byte j of number i counts bit 8j + i."""
        ones = F.lit(0x0101010101010101)
        return F.transform(F.array(*map(F.lit, range(8))), lambda i: F.aggregate(
            part, zero, lambda a, h: a + F.call_function("shiftright", h, i).bitwiseAND(ones)))

    def counter(parts: Column, bit: Column) -> Column:
        pair = F.lit((0xFF << 32) + 0xFF)
        return F.aggregate(parts, zero, lambda a, p: a + F.call_function(
            "shiftright", F.get(p, bit % 8), F.floor(bit / 8).cast("int") * 8).bitwiseAND(pair))

    def counters(items: Column) -> Column:
        parts = F.sequence(F.lit(0), F.floor(F.size(items) / PART).cast("int"))
        return _each(F.transform(parts, lambda i: byte_counts(F.slice(items, i * PART + 1, PART))), range(COUNTERS // 2), counter)

    return F.transform(F.array(hashes), lambda h: F.struct(
        _each(paragraphs, range(LANES), lane).alias("lanes"), F.size(h).cast("long").alias("runs"),
        counters(h).alias("counters")))[0]


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint after adding (or, with ``sign=-1``, removing) the paragraphs of ``b``."""
    return F.struct(
        F.zip_with(a["lanes"], b["lanes"], lambda x, y: F.pmod(x + sign * y, F.lit(1 << 32))).alias("lanes"),
        (a["runs"] + sign * b["runs"]).alias("runs"),
        F.zip_with(a["counters"], b["counters"], lambda x, y: x + sign * y).alias("counters"))


def as_text(fp: Column) -> Column:
    """Equality key: the paragraph lanes in hexadecimal."""
    return F.array_join(F.transform(fp["lanes"], lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def _signed(fp: Column) -> Column:
    low = F.transform(fp["counters"], lambda c: 2 * c.bitwiseAND(_LOW) - fp["runs"])
    high = F.transform(fp["counters"], lambda c: 2 * F.shiftrightunsigned(c, 32) - fp["runs"])
    return F.transform(F.concat(low, high), lambda x: x.cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of text in common, 0 to 1: 1 for equal fingerprints, null if either is null."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = _signed(a), _signed(b)
    shared = F.try_divide(2 * dot(x, y), dot(x, x) + dot(y, y))
    return F.when(a["lanes"] == b["lanes"], 1.0).when(
        a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0)))))
