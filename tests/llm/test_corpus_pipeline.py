"""Stages of the corpus pipeline on rows with repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_row_of_each_group_stays(spark, tmp_path):
    r = random.Random(8)
    words = ["".join(r.choices("abcdefghij", k=6)) for _ in range(2000)]
    a, b, c, d = (" ".join(r.choices(words, k=80)) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, None), (1, b, "x"), (2, b, "x"), (None, a, "x"),
            (None, c, "x"), (None, c, "x"), (None, d, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((x.doc_id or 0, x.text) for x in kept) == sorted([(1, a), (1, b), (0, c), (0, d)])

    spark.createDataFrame([(1, c)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert len(clean) == 7 and c not in {x.text for x in clean}
