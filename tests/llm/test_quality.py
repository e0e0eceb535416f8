"""Counts of the quality rules against plain Python, and the verdicts on labelled documents."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeops.llm import quality

from ..conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "x x x x x", "one two\none two\n\n \n#$ one two",
         "é b c d " * 30, "a b c d " * 20000, "\n".join(["same line here"] * 400), "p q r s t p q r u p q r",
         # The hashes of these two windows share their upper 36 bits.
         "w121799 of it 1 w347081 of it 2 w121799 of it 3 w347081 of it"]


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def compare(spark, folder: str) -> None:
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = quality.document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_made_up_texts(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    compare(spark, str(tmp_path))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents(spark, tables):
    compare(spark, os.path.join(data_root(), tables))


def test_good_documents_stay_and_bad_ones_go(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "good")
    judged = quality.document_quality(spark, folder).where("not base_failed").join(labels, "doc_id")
    shares = {r.good: r.kept for r in judged.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.05


def test_stop_words_count_only_in_listed_languages(spark):
    russian = " ".join(f"слово{chr(0x430 + i % 32)}{chr(0x430 + i // 32)}" for i in range(80))
    rows = [(i, russian, lang) for i, lang in enumerate(["ru", None, "est", "en", "EN-gb", "fr"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good_documents(spark, documents, "").collect()) == [0, 1, 2]


def test_filter_keeps_columns_and_rows(spark):
    good = "The cat sat on the mat and looked at a bird in one of many trees near our old house. " * 1
    text = good + " ".join(f"word{i} of" for i in range(40))
    rows = [(1, text, "a"), (1, text, "a"), (2, None, "b"), (3, "short", None), (4, "$$ ## " * 60, "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    kept = quality.keep_good_documents(spark, documents, "")
    assert kept.columns == documents.columns and sorted(map(tuple, kept.collect())) == rows[:2]
    assert quality.keep_good_documents(spark, documents.limit(0), "").count() == 0
