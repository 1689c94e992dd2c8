"""Mixing sources: how often each document is used, so that small sources gain weight.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is the least, hence the
most even, that keeps within a limit of repetitions and no more even than a
target entropy asks.  The largest source is used once and no document is lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.bpe import count_tokens, load_ranks
from fleetlens.llm.common import read, store

CUTS = 16  # parts that the exponent's interval is cut into at each step
STEPS = 5


@dataclass(frozen=True)
class Mixture:
    """``sources``: one row per source with its ``weight``, ``repeats`` and, for the last round, ``cut``."""

    exponent: float
    entropy: float
    sources: DataFrame


def _place(epoch: Column, seed: int) -> Column:
    """A document's place in a round's permutation, uniform in 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", epoch, F.lit(seed)), 11) / float(1 << 53)


def _search_exponent(shares: DataFrame, repetition_limit: float, target_entropy: float | None) -> tuple[float, float]:
    """Narrow the exponent by comparing a few at a time, each step one small aggregate over the sources."""
    low, high, entropy = 0.0, 1.0, 0.0
    top = shares.agg(F.max("share")).first()[0]
    for _ in range(STEPS):
        tried = [low + (high - low) * i / CUTS for i in range(CUTS + 1)]
        power = [F.pow("share", F.lit(a)) for a in tried]
        row = shares.agg(*[F.sum(p) for p in power], *[F.sum(p * F.log(p)) for p in power],
                         *[F.max(F.pow(F.lit(top) / F.col("share"), F.lit(1 - a))) for a in tried]).first()
        n = CUTS + 1
        found = []
        for i in range(n):
            total, weighted, most = row[i], row[n + i], row[2 * n + i]
            value = float(math.log(total) - weighted / total)
            found.append((most <= repetition_limit + 1e-9 and (target_entropy is None or value <= target_entropy + 1e-9), value))
        at = next((i for i, (ok, _) in enumerate(found) if ok), CUTS)
        low, high, entropy = tried[max(at - 1, 0)], tried[at], found[at][1]
        if at == 0:
            break
    return high, entropy


def plan_mixture(docs: DataFrame, repetition_limit: float = 2.0, target_entropy: float | None = None,
                 block_tokens: int = 1 << 20, seed: int = 0) -> Mixture:
    """Weights and repetitions of every ``source`` of ``docs`` (``doc_id``, ``source``, ``text``).

    A source with ``repeats`` 1.4 is used once in full and then up to 0.4 of its
    tokens, in the order of a permutation: whole blocks of about ``block_tokens``,
    then single documents of the next block.  ``cut`` is the place where that
    stops.  A null source is a source of its own; one without tokens is used once.
    """
    rows = store(count_tokens(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text"), load_ranks()),
                 "token_counts")
    totals = store(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source_tokens")
    whole = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.select("source", "tokens", (F.col("tokens") / float(max(whole, 1))).alias("share"))
    used = shares.filter("tokens > 0")
    if not whole:
        return Mixture(1.0, 0.0, totals.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"),
                                               F.lit(0.0).alias("cut")))
    exponent, entropy = _search_exponent(used, repetition_limit, target_entropy)
    top, norm = used.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    repeats = F.when(F.col("tokens") > 0, F.pow(F.lit(top) / F.col("share"), F.lit(1 - exponent))).otherwise(1.0)
    plan = shares.select("source", "tokens", (F.pow("share", F.lit(exponent)) / norm).alias("weight"), repeats.alias("repeats"))
    plan = plan.withColumn("budget", ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).cast("long"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("tokens") / block_tokens))
    sized = plan.select("source", "budget", F.floor("repeats").cast("int").alias("epoch"), blocks.alias("blocks"))
    placed = (rows.join(sized, "source").withColumn("place", _place(F.col("epoch"), seed))
              .withColumn("block", F.floor(F.col("place") * F.col("blocks"))))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    filled = (placed.groupBy("source", "block", "budget").agg(F.sum("tokens").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .filter("before <= budget and before + n > budget").select("source", "block", "before"))
    inside = Window.partitionBy("source", "block").orderBy("place", "doc_id")
    first_out = (placed.join(filled, ["source", "block"]).withColumn("upto", F.col("before") + F.sum("tokens").over(inside))
                 .filter("upto > budget").groupBy("source").agg(F.min("place").alias("cut")))
    plan = plan.join(first_out, "source", "left").select("source", "tokens", "weight", "repeats",
                                                         F.coalesce("cut", F.lit(0.0)).alias("cut"))
    return Mixture(exponent, entropy, store(plan, "mixture"))


def realise_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """``docs`` with one row for each use: ``epoch`` from 0, and ``position``, the place in the training order.

    Sorted by ``position`` (0 to 1), every stretch holds the sources by weight.
    Columns of ``docs`` with one of these two names give way to them.  Repeated
    rows are used alike; an empty table gives no rows.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("epoch", "position")])
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), others.alias("row")).join(
        mixture.sources.select("source", "repeats", "cut"), "source")
    rounds = F.floor("repeats").cast("int")
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), rounds))).withColumn("place", _place(F.col("epoch"), seed))
    rows = rows.filter((F.col("epoch") < rounds) | (F.col("place") < F.col("cut")))
    return rows.select("row.*", "epoch", F.least(F.lit(1.0), (F.col("epoch") + F.col("place")) / F.col("repeats")).alias("position"))


def run_source_mixture(spark: SparkSession, tables_dir: str, repetition_limit: float = 2.0) -> DataFrame:
    """The training order of all documents: one row for each use of a document."""
    docs = read(spark, tables_dir, "documents")
    mixture = plan_mixture(docs, repetition_limit)
    return realise_mixture(docs.select("doc_id", "source"), mixture)
