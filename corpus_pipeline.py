"""From raw documents to token ids: the corpus operators as stages of one job.

Every stage takes the documents that the one before it kept and decides on them
alone.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bpe import encode_documents, load_ranks
from fleetlens.llm.common import read, store
from fleetlens.llm.language import UNKNOWN, fit_languages, identify_languages
from fleetlens.llm.mixing import plan_mixture, realise_mixture
from fleetlens.llm.near_duplicates import near_duplicate_classes
from fleetlens.llm.substrings import remove_repeats


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; those without a single letter go."""
    judged = identify_languages(docs, fit_languages(docs), keep=F.struct(*docs.columns))
    return judged.filter(F.col("lang_pred") != UNKNOWN).select("kept.*")


def row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row_key``, which rows share only if both doc_id and text are equal."""
    return docs.withColumn("_row_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every class of near-duplicates, of the least doc_id; repeated rows count as near-duplicates too."""
    keyed = row_key(docs)
    classes = near_duplicate_classes(keyed.select(F.col("_row_key").alias("doc_id"), "text"))
    ids = keyed.select("_row_key", F.col("doc_id").alias("id")).distinct()
    first = (classes.distinct().join(ids, F.col("doc_id") == F.col("_row_key")).groupBy("class_id")
             .agg(F.min(F.struct("id", "_row_key")).alias("first")).select("first._row_key"))
    return keyed.join(first.hint("merge"), "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur more than once; texts that hold none stay as they are."""
    others = [c for c in docs.columns if c != "text"]
    keyed = row_key(docs).select(F.col("_row_key").alias("doc_id"), "text", F.struct(*others).alias("others"))
    rows = remove_repeats(keyed, keep=F.col("others"))
    values = {c: F.col(f"kept.`{c}`").alias(c) for c in others} | {"text": F.col("left").alias("text")}
    if "n_chars" in others:
        values["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("left")).otherwise(values["n_chars"]).alias("n_chars")
    return rows.select(*[values[c] for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("kept"))
    return realise_mixture(rows, plan_mixture(docs)).select("kept.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``token_offsets`` of every document."""
    return encode_documents(docs, load_ranks())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_class),
    ("repeated_passages", without_repeated_passages),
    ("mixture", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
