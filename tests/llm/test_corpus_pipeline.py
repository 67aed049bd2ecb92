"""The corpus pipeline over the smallest test tables."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_takes_effect(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        rows.append(docs.count())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == first.dtypes
    good, distinct, cut, clean = rows[1:5]
    assert rows[0] > good > distinct == cut > clean > rows[0] // 2
    assert docs.where("bin IS NULL").count() == 0
    assert docs.select("doc_id").distinct().count() == clean
