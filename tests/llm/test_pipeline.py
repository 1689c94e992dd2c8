"""The corpus job on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_repeated_rows_keep_one_text(spark):
    rng = random.Random(2)
    text = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60))
    one, two, other = text(), text(), text()
    # row 1 is repeated, 4 is nearly the same, and two different texts go by the id 2
    rows = [(1, one), (1, one), (4, one + " end"), (2, two), (2, other), (3, None), (3, None)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.one_of_each_class(spark, docs, "")
    left = corpus_pipeline.without_repeated_passages(spark, kept, "")
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted([(1, one), (2, two), (2, other), (3, "")])


def test_the_whole_job_encodes_a_repeated_row_once(spark, scratch_dir):
    rows = [(i, " ".join(f"{chr(97 + i)}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(60)), "en", "web") for i in (0, 1, 1, 2)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2] and all(r.token_ids for r in found)


def test_columns_named_like_those_of_the_stages_pass_through(spark):
    docs = spark.createDataFrame([(1, "one two three", "web", 7, 8, 9), (2, None, None, 7, 8, 9)],
                                 "doc_id long, text string, source string, epoch int, position int, row_key int")
    for stage in (corpus_pipeline.one_of_each_class, corpus_pipeline.mixed_sources):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == sorted(map(tuple, docs.collect()))
        assert stage(spark, docs.limit(0), "").columns == docs.columns
