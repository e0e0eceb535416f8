"""Packing: every id in exactly one place, and little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeops.llm import packing
from lakeops.llm.tokens import tokenizer_path

from ..conftest import data_root


@pytest.mark.parametrize("seed", range(4))
def test_patterns_place_every_item(seed):
    random = np.random.default_rng(seed)
    sizes = np.sort(random.choice(np.arange(1, 257), 120, replace=False))
    demand = random.integers(1, [3, 50, 1000, 100000][seed], 120)
    plan = packing.cutting_patterns(sizes, demand, 256)
    assert (sum(pattern * times for pattern, times in plan) == demand).all()
    assert all(pattern @ sizes <= 256 for pattern, _ in plan)
    bins, large = sum(times for _, times in plan), demand[sizes > 128].sum()
    assert bins <= max(large, sizes @ demand / 256) * 1.05 + 3


def check(rows, texts: dict[int, str | None]) -> float:
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= packing.CAPACITY
    return 1 - sum(r.length for r in rows) / (packing.CAPACITY * len(sequences))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents(spark, tables):
    folder = os.path.join(data_root(), tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert check(packing.packed_documents(spark, folder).collect(), texts) < 0.03


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a"), (4, "word " * 5000), (5, "same"), (5, "same")]
    packed = packing.pack_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    assert sum(r.doc_id == 5 for r in packed) == 2
    assert packing.pack_documents(spark, spark.createDataFrame([], "doc_id long, text string"), "").count() == 0
