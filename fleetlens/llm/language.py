"""Language identification that allows for documents in several languages.

Each language is a distribution over hashed character trigrams.  A document is
a mixture: every word comes from one of the languages, in proportions that
expectation-maximisation estimates.  The set of languages is the one whose
likelihood, less a penalty for each further language, is greatest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.codepoints import LETTER, chunks, class_table, codepoints
from fleetlens.llm.common import read

BUCKETS = 1 << 16
JUDGED_AT_ONCE = 1 << 18  # code points whose word likelihoods are held together
UNKNOWN = "und"
ROUNDS = 12  # of expectation-maximisation
PRIOR = 0.5  # words that each language has before any is seen


def letter_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(buckets, word_starts, words_before)`` of the lower-cased texts.

    Every letter gives the trigram around it, with all that is no letter read
    as a space.  ``word_starts`` index ``buckets``; ``words_before`` counts the
    words before each text, with the total last.
    """
    cp, bounds = codepoints([t.lower() for t in texts])
    letter = class_table()[cp] == LETTER
    value = np.where(letter, cp, 0).astype(np.uint64)
    before, after = np.append(np.uint64(0), value[:-1]), np.append(value[1:], np.uint64(0))
    edges = bounds[:-1][np.diff(bounds) > 0]
    before[edges], after[edges[1:] - 1] = 0, 0
    at = np.flatnonzero(letter)
    code = (before[at] << np.uint64(42) | value[at] << np.uint64(21) | after[at]) * np.uint64(0x9E3779B97F4A7C15)
    word_starts = np.flatnonzero(before[at] == 0)
    return (code >> np.uint64(48)).astype(np.int64), word_starts, np.searchsorted(at[word_starts], bounds)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray  # by bucket and language


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of all labelled rows; rows with a null text or language take no part.

    What reaches the driver is one count for each language and bucket, at most
    ``BUCKETS`` a language, however many rows there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in chunks(zip(*(c.to_pylist() for c in batch.columns)), length=lambda r: len(r[1])):
                for lang in {r[0] for r in part}:
                    buckets, _, _ = letter_trigrams([t for k, t in part if k == lang])
                    totals[lang] = totals.get(lang, 0) + np.bincount(buckets, minlength=BUCKETS)
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                             names=["lang", "bucket", "n"])

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = (rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket")
              .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.1)
    table[counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"])] += counts["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def _mixture(likelihood: np.ndarray, text_of: np.ndarray, first: np.ndarray, start: np.ndarray,
             rounds: int, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Proportions by text, and each text's log-likelihood, from word likelihoods scaled to a maximum of 1."""
    share = start
    for _ in range(rounds + 1):
        joint = likelihood * share[text_of]
        total = np.maximum(joint.sum(1, keepdims=True), 1e-300)
        fit = np.add.reduceat(np.log(total[:, 0]), first)
        last, share = share, np.add.reduceat(joint / total, first) + prior * (start > 0)
        share /= share.sum(1, keepdims=True)
    return last, fit


def infer(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """``(shares, chosen)`` by text and language: estimated proportions, and the selected set.

    Both are 0 throughout for a text without a letter.
    """
    n, k = len(texts), len(model.languages)
    shares, chosen = np.zeros((n, k)), np.zeros((n, k), bool)
    buckets, word_starts, before = letter_trigrams(texts)
    if not len(buckets) or not k:
        return shares, chosen
    rows = np.flatnonzero(np.diff(before))
    logs = np.add.reduceat(model.log_likelihood[buckets], word_starts, axis=0).astype(np.float64)
    likelihood = np.exp(logs - logs.max(1, keepdims=True))
    first, words = before[:-1][rows], np.diff(before)[rows]
    text_of = np.repeat(np.arange(len(rows)), words)
    share, _ = _mixture(likelihood, text_of, first, np.full((len(rows), k), 1 / k), ROUNDS, PRIOR)
    rank = np.argsort(np.argsort(-share, 1, kind="stable"), 1)
    best, picked = np.full(len(rows), -np.inf), np.zeros((len(rows), k), bool)
    for size in range(1, k + 1):
        if ((size - 1) * (np.log(words) + 1) > -best).all():
            break  # a fit is 0 at most, so the penalty alone rules out sets of this size
        some = np.where(rank < size, share, 0)
        _, fit = _mixture(likelihood, text_of, first, some / some.sum(1, keepdims=True), 2 * (size > 1), 0.0)
        value = fit - (size - 1) * (np.log(words) + 1)
        picked = np.where((value > best)[:, None], rank < size, picked)
        best = np.maximum(best, value)
    shares[rows], chosen[rows] = share, picked
    return shares, chosen


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       keep: Column | None = None) -> DataFrame:
    """For every row ``id_col``, ``lang_pred``, ``score`` and ``languages`` (the selected set, largest share first).

    ``lang_pred`` has the largest share, which is the score; of equal shares
    the first name wins.  A null text or one without a letter gets ``und``, 0
    and an empty set.  Texts are read whole; repeated rows are judged alike; an
    empty table gives no rows; other columns are ignored.  ``keep`` is passed
    through as column ``kept``, so that no join has to fetch it later.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers a language

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            at = 0
            for part in chunks((t.as_py() or "" for t in batch.column(1)), JUDGED_AT_ONCE):
                shares, chosen = infer(part, model)
                best = [int(s.argmax()) if s.any() else -1 for s in shares]
                names = [[model.languages[i] for i in np.argsort(-s, kind="stable") if c[i]] for s, c in zip(shares, chosen)]
                same, at = batch.slice(at, len(part)), at + len(part)
                yield pa.RecordBatch.from_arrays([
                    same.column(0),
                    pa.array([model.languages[b] if b >= 0 else UNKNOWN for b in best], pa.string()),
                    pa.array([float(s[b]) if b >= 0 else 0.0 for s, b in zip(shares, best)], pa.float64()),
                    pa.array(names, pa.list_(pa.string())), *same.columns[2:]],
                    names=[id_col, "lang_pred", "score", "languages", *same.schema.names[2:]])

    rows = docs.select(id_col, text_col, *([] if keep is None else [keep.alias("kept")]))
    found = T.StructType([rows.schema[0], *T.StructType.fromDDL(
        "lang_pred string, score double, languages array<string>").fields, *rows.schema.fields[2:]])
    return rows.mapInArrow(judge, found)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
