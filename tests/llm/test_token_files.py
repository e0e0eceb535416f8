"""Token files: an exact round trip through the files, single reads and damage."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from lakeops.llm import token_files
from lakeops.llm.tokens import tokenizer_path

from ..conftest import data_root


def check(rows, texts: dict[int, str | None]) -> None:
    tokenizer, at = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_documents(spark, tables):
    folder = os.path.join(data_root(), tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check(token_files.document_token_files(spark, folder).orderBy("doc_id").collect(), texts)


def test_small_files_and_odd_texts(spark, tmp_path):
    texts = {1: None, 2: "", 5: "one", 9: "word é " * 30000, 12: "x\x8f\n\r"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    token_files.write_token_files(documents, f"{tmp_path}/a", tokenizer_path("word_bpe_49k.json"), file_bytes=10)
    check(token_files.read_token_files(spark, f"{tmp_path}/a").orderBy("doc_id").collect(), texts)
    token_files.write_token_files(documents.limit(0), f"{tmp_path}/b", tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_single_reads_and_damage():
    file, ids = token_files.TokenFile(), {k: np.arange(k, dtype="<u4").tobytes() for k in (3, 10, 500)}
    for doc_id, data in ids.items():
        file.add(doc_id, data)
    data = file.finish()
    assert dict(token_files.read_documents(data)) == ids
    broken = bytearray(data)
    broken[len(zstandard.ZstdCompressor(level=3).compress(ids[3])) + 12] ^= 0xFF
    assert dict(token_files.read_documents(bytes(broken), [3, 500])) == {3: ids[3], 500: ids[500]}
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.read_documents(bytes(broken), [10]))
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert whole == b"".join(ids.values())
