"""Targets and quotas of the source mix against a plain seat-by-seat count."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeops.llm import mixing

from ..conftest import data_root


def seat_by_seat(weights: list[int], blocks: int) -> list[int]:
    quotas = [0] * len(weights)
    for _ in range(blocks):
        best = max(range(len(weights)), key=lambda i: (weights[i] / (2 * quotas[i] + 1), -i))
        quotas[best] += 1
    return quotas


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=12), st.integers(0, 300))
def test_apportionment(weights, blocks):
    assert mixing.apportion(np.array(weights, float), blocks).tolist() == seat_by_seat(weights, blocks)


def test_targets_respect_the_limit():
    targets = mixing.target_words(np.array([10.0, 1000.0, 500.0]), np.array([1.0, 2.0, 3.0]))
    assert targets[0] == 30 and targets.sum() == pytest.approx(1510)
    assert targets[2] / targets[1] == pytest.approx(1.5)
    assert mixing.target_words(np.array([0.0, 0.0]), np.array([1.0, 2.0])).tolist() == [0, 0]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_taken_words_meet_the_targets(spark, tables):
    folder = os.path.join(data_root(), tables)
    mix = mixing.document_mix(spark, folder)
    rows = mix.collect()
    assert sorted(rows) == sorted(mixing.document_mix(spark, folder).collect())
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    by_source = mix.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    for r in by_source:
        assert r.size == r.source_size
        assert abs(r.taken - r.target) <= max(0.01 * r.target, 2 * mixing.SHARDS * mixing.BLOCK_WORDS / 2), r
    assert sum(r.target for r in by_source) == pytest.approx(sum(r.size for r in rows))


def test_mixed_rows(spark):
    rows = [(i, "w " * (i % 7) + "é\\tend", None if i % 5 == 0 else f"s{i % 3}", i) for i in range(60)]
    rows += [(100, None, "s1", 1), (101, "", None, 1), (7, rows[7][1], rows[7][2], 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixed = mixing.mixed_documents(spark, documents, "")
    assert mixed.columns == documents.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert abs(words - sum(len((r[1] or "").split()) for r in rows)) <= mixing.SHARDS * mixing.BLOCK_WORDS
    assert {r.doc_id for r in mixed.collect()} <= {r[0] for r in rows[:60]}
    assert mixing.mixed_documents(spark, documents.limit(0), "").count() == 0


def test_mixed_documents_stay_whole(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(50 + i)), f"s{i % 3}") for i in range(90)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [tuple(r) for r in mixing.mixed_documents(spark, documents, "").collect()]
    assert set(mixed) <= set(rows)
    size = {r[0]: len(r[1].split()) for r in rows}
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(documents.select(
        "doc_id", "source", F.size(F.split("text", " ")).cast("long").alias("size"))).collect()}
    for doc_id, words in taken.items():
        assert abs(sum(r[0] == doc_id for r in mixed) * size[doc_id] - words) <= size[doc_id] / 2
