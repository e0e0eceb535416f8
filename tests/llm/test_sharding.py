"""Shards and slots: the jump law against a plain loop, and what changes when a shard is added."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from lakeops.llm import sharding

from ..conftest import data_root


def jump(key: int, shards: int) -> int:
    shard, target = -1, 0
    while target < shards:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        target = int((shard + 1) * (2.0 ** 31 / ((key >> 33) + 1)))
    return shard


def test_jumps_match_a_plain_loop():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 500)
    for shards in (1, 2, 16, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [jump(int(k) % 2 ** 64, shards) for k in keys]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents(spark, tables):
    folder = os.path.join(data_root(), tables)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = sharding.document_shards(spark, folder).collect()
    assert len(rows) == len(texts)
    slots = defaultdict(list)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    rows = [(None, "a"), (1, "b"), (1, "b"), (2, None)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, slot string"), 3)
    assert placed.columns == ["doc_id", "shard", "slot"] and placed.count() == 4
    assert placed.dropDuplicates(["shard", "slot"]).count() == 4
    assert sharding.shard_documents(placed.limit(0), 3).count() == 0
