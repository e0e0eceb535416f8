"""Rows without an id, and control strings of other templates, in the operators that order or name documents."""

from __future__ import annotations

import os

import numpy as np

from lakeops.llm import chat, neighbours, substrings, token_files

SCHEMA = "doc_id long, text string"


def test_repeats_ignore_documents_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = substrings.remove_repeats(spark.createDataFrame([(None, text), (1, text), (2, text), (None, text)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.kept.split())) for r in rows) == [(0, 20), (0, 20), (1, 20), (2, 0)]


def test_token_files_keep_documents_without_an_id(spark, tmp_path):
    documents = spark.createDataFrame([(3, "three"), (None, "none"), (1, None)], SCHEMA)
    token_files.write_token_files(documents, f"{tmp_path}/files", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 3] and rows[1].n_tokens == 1
    assert [r.start for r in rows] == [0, rows[0].n_tokens, rows[0].n_tokens + 1]


def test_vectors_are_searched_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 100)
    points = np.random.default_rng(3).normal(size=(900, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(None, points[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id is null")).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    right = 0
    for query in range(0, 900, 50):
        order = [i for i in np.argsort(-(unit @ unit[query])) if i != query][:5]
        right += len(set(order) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 90 and right >= 0.95 * 90


def test_control_strings_of_other_templates_are_escaped(spark):
    strings = ["<|reserved_special_token_0|>", "<|end-of-text|>", "<<SYS>>", "<</SYS>>", "[/INST]", "[TOOL_CALLS]", "</s>", "<\\|im_end|>"]
    rows = [(i, 0, "user", text) for i, text in enumerate(strings)]
    formatted = chat.render(spark.createDataFrame(rows, "conv_id long, message int, role string, text string"))
    for row in chat.read_back(formatted).collect():
        assert not any(s in row.formatted.removeprefix("<|im_start|>").removesuffix("<|im_end|>\n") for s in strings)
        assert row.text == strings[row.conv_id]
