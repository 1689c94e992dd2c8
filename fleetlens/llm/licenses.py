"""Finding licence notices: a paragraph classifier over word n-grams, confirmed by comparison with templates.

The classifier is a sparse logistic regression whose features are the word
pairs and triples of the templates below.  Scoring is a join: a paragraph's
n-grams meet the few that have weights, and their weights add up.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read, store

OTHER, UNKNOWN = "other", "unknown"
CONFIRMED = 0.5  # share of a template, or of a shorter line, that confirms a notice

# Opening words of public licence notices, by family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
        " Free Software Foundation",
    ],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "AGPL": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
             " alter it and redistribute it freely"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights"],
}
# Ordinary sentences that share words with notices.
ORDINARY = ["All rights reserved.", "She was licensed under the old rules to drive a bus.", "a copy of this book",
            "It was released under the bridge.", "under the terms of the contract", "The driving license is lost.",
            "you may not use this door", "version 2 of the software was released", "with or without sugar"]


def ngrams(text: Column) -> Column:
    """Hashes of the distinct word pairs and triples of a text, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")

    def runs(w: Column) -> Column:
        def run(i: Column) -> Column:
            pair = F.xxhash64(F.get(w, i), F.get(w, i + 1))
            return F.array(pair, F.when(i + 2 < F.size(w), F.xxhash64(pair, F.get(w, i + 2))))

        places = F.when(F.size(w) > 1, F.sequence(F.lit(0), F.size(w) - 2)).otherwise(F.array().cast("array<int>"))
        return F.array_distinct(F.array_compact(F.flatten(F.transform(places, run))))

    return F.transform(F.array(words), runs)[0]


@dataclass(frozen=True)
class LicenseModel:
    """``weights``: per n-gram, one weight for each of ``families`` and the templates that hold it."""

    families: list[str]
    bias: list[float]
    threshold: float
    weights: DataFrame


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, row, paragraph, grams)``: one row per line of every text; ``row`` tells rows of one doc_id apart."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("content"), F.monotonically_increasing_id().alias("number"))
    lines = rows.select("doc_id", F.struct("content", "number").alias("row"), F.posexplode(F.split("text", "\n", -1)).alias("paragraph", "line"))
    return lines.select("doc_id", "row", "paragraph", ngrams(F.col("line")).alias("grams"))


def fit_licenses(background: DataFrame, sample: int = 200) -> LicenseModel:
    """A model trained on a sample of ``background``, with the threshold that all of its lines ask for."""
    model = fit_weights(background, sample)
    return replace(model, threshold=notice_threshold(background, store(score_lines(background, model), "license_scores")))


def fit_weights(background: DataFrame, sample: int = 200) -> LicenseModel:
    """Train on templates, parts of them, ordinary sentences and lines of ``sample`` documents of ``background``.

    Background lines that a template confirms are left out, as they are notices;
    lines that merely resemble one are what the model must learn to tell apart.
    The threshold stays at one half.
    """
    spark = background.sparkSession
    rows = [(family, i, text) for family, texts in TEMPLATES.items() for i, text in enumerate(texts)]
    known = spark.createDataFrame([*rows, *((OTHER, i, text) for i, text in enumerate(ORDINARY))],
                                  "family string, template int, text string")
    words = F.split("text", " ")
    n = F.size(words)
    parts = F.array(F.col("text"), F.array_join(F.slice(words, 1, F.greatest(F.lit(3), n * 2 / 3).cast("int")), " "),
                    F.array_join(F.slice(words, F.greatest(F.lit(1), n / 3).cast("int"), n), " "))
    notices = known.select("family", F.explode(parts).alias("text")).select("family", ngrams(F.col("text")).alias("grams"))
    templates = known.filter(F.col("family") != OTHER).select("family", "template", ngrams(F.col("text")).alias("grams"))
    known_grams = [r.grams for r in templates.select("grams").collect()]  # of the constants above
    vocabulary = sorted(set().union(*known_grams))
    shares = [F.size(F.array_intersect("grams", F.lit(t).cast("array<bigint>"))) / F.greatest(F.lit(1), F.least(F.lit(len(t)), F.size("grams")))
              for t in known_grams]
    held = F.array_intersect("grams", F.lit(vocabulary).cast("array<bigint>"))
    some = background.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    others = paragraphs(some).filter(F.greatest(*shares) < CONFIRMED).select(F.lit(OTHER).alias("family"), "grams")
    families = [*TEMPLATES, OTHER]
    labelled = notices.unionByName(others).select(
        (F.array_position(F.lit(families), F.col("family")) - 1).cast("double").alias("label"), "family",
        F.transform(held, lambda g: g.cast("string")).alias("tokens")).coalesce(1).cache()  # a few thousand short rows
    counts = CountVectorizer(inputCol="tokens", outputCol="features", binary=True).fit(labelled)
    balance = F.when(F.col("family") == OTHER, 0.1).otherwise(1.0)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.1, maxIter=100,
                               weightCol="weight").fit(counts.transform(labelled).withColumn("weight", balance))
    labelled.unpersist()
    matrix = model.coefficientMatrix.toArray()
    weights = spark.createDataFrame([(int(g), matrix[:, i].tolist()) for i, g in enumerate(counts.vocabulary)],
                                    "gram long, weights array<double>")
    owners = templates.select(F.explode("grams").alias("gram"), F.struct("family", "template", F.size("grams").alias("size"))
                              .alias("t")).groupBy("gram").agg(F.collect_list("t").alias("templates"))
    return LicenseModel(families, model.interceptVector.toArray().tolist(), 0.5,
                        weights.join(owners, "gram"))


def notice_threshold(docs: DataFrame, scored: DataFrame) -> float:
    """The probability that at most one of 1,000 lines exceeds of all that no template confirms; never under one half.

    Lines missing from ``scored`` are under one half, so they only count.
    """
    lines = docs.agg(F.sum(F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)))).first()[0] or 0
    confirmed = F.col("template_share") >= CONFIRMED
    sure, doubtful = scored.agg(F.count_if(confirmed), F.count_if(~confirmed)).first()
    allowed = (lines - sure) / 1000
    if doubtful <= allowed:
        return 0.5
    found = scored.filter(~confirmed).agg(F.percentile_approx("probability", 1 - allowed / doubtful, 100000)).first()[0]
    return max(0.5, found)


def score_lines(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """The lines that read like a notice: likeliest family (``guess``), its ``probability`` and the ``template_share``."""
    grams = paragraphs(docs).withColumn("size", F.size("grams")).select(
        "doc_id", "row", "paragraph", "size", F.explode("grams").alias("gram"))
    hits = grams.join(F.broadcast(model.weights), "gram")  # as many rows as the templates have n-grams
    sums = [F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(model.families))]
    found = hits.groupBy("doc_id", "row", "paragraph").agg(F.max("size").alias("size"), *sums,
                                                    F.flatten(F.collect_list("templates")).alias("templates"))
    raised = F.array(*[F.exp(F.col(f"s{i}") + b) for i, b in enumerate(model.bias)])
    total = F.aggregate("raised", F.lit(0.0), lambda a, x: a + x)
    names = F.lit(model.families[:-1])
    found = found.withColumn("raised", raised).withColumn("chances", F.transform("raised", lambda x: x / total))
    found = (found.filter(F.element_at("chances", -1) < 0.5).withColumn("likely", F.slice("chances", 1, len(model.families) - 1))
             .withColumn("probability", F.array_max("likely"))
             .withColumn("guess", F.get(names, (F.array_position("likely", F.col("probability")) - 1).cast("int"))))
    own = F.filter("templates", lambda t: t["family"] == F.col("guess"))
    share = F.array_max(F.transform(F.array_distinct(own), lambda t: F.size(F.filter(own, lambda o: o == t)) / F.least(
        t["size"], F.col("size"))))
    found = found.withColumn("template_share", F.coalesce(share, F.lit(0.0)))
    found = found.withColumn("content", F.col("row.content")).dropDuplicates(["doc_id", "content", "paragraph"])
    return found.select("doc_id", "paragraph", "guess", "probability", "template_share")


def judge_lines(scored: DataFrame, threshold: float) -> DataFrame:
    sure = (F.col("probability") > threshold) & (F.col("template_share") >= CONFIRMED)
    return scored.select("doc_id", "paragraph", F.when(sure, F.col("guess")).otherwise(UNKNOWN).alias("family"),
                        "probability", "template_share")


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row for every paragraph of ``docs`` (``doc_id``, ``text``) that reads like a licence notice.

    ``family`` is the predicted one when its ``probability`` exceeds the model's
    threshold and at least half of the shorter of paragraph and template is in
    the other (``template_share``); else it is ``unknown``.  ``paragraph``
    counts lines from 0.  Null and empty texts give no rows, nor does an empty
    table.  Repeated rows count as one; different texts with one ``doc_id`` are
    judged each by itself.
    """
    return judge_lines(score_lines(docs, model), model.threshold)


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    scored = store(score_lines(docs, fit_weights(docs)), "license_scores")  # once for the threshold and the result
    return judge_lines(scored, notice_threshold(docs, scored))
