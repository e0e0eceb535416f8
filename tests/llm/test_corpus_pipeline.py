"""The whole pipeline over a small table: columns, decisions and odd rows."""

from __future__ import annotations

import os

import corpus_pipeline

from ..conftest import data_root


def test_stages(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    before = documents.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, documents, folder)
        assert after.columns == documents.columns
        after.write.parquet(f"{tmp_path}/{number}")
        documents = spark.read.parquet(f"{tmp_path}/{number}")
        if number < 2:
            assert 0.5 * before < documents.count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, documents, folder)
    assert packed.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()


def test_run(spark):
    assert corpus_pipeline.run(spark, os.path.join(data_root(), "sf0.001")).count() > 0
