"""Components of similar documents against comparing all pairs that share a shingle."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from lakeops.llm import components, similarity

from ..conftest import data_root


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        k = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    holders = defaultdict(list)
    for doc_id, found in sets.items():
        for shingle in found:
            holders[shingle].append(doc_id)
    parent = {d: d for d in texts}

    def root(d: int) -> int:
        while parent[d] != d:
            d = parent[d]
        return d

    common: dict[tuple[int, int], int] = defaultdict(int)
    for docs in holders.values():
        for i, a in enumerate(docs):
            for b in docs[i + 1:]:
                common[a, b] += 1
    for (a, b), n in common.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {d: (len(sets[d]), root(d)) for d in texts}


def check(spark, documents) -> int:
    texts = {r.doc_id: r.text for r in documents.collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(documents).collect()}
    wanted = expected(texts)
    assert found == wanted, [(d, found.get(d), w) for d, w in wanted.items() if found.get(d) != w][:5]
    return sum(d != c for d, (_, c) in wanted.items())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents(spark, tables):
    assert check(spark, spark.read.parquet(os.path.join(data_root(), tables, "documents.parquet"))) > 50


def test_clusters_near_the_limit(spark):
    draw = random.Random(5)
    texts: list[str | None] = [None, "", " ", "One", "one", "two words", "Two  Words", "a b c d", "a b c d e", "a b c d e f"]
    for size in (6, 9, 15, 40, 100, 300):
        for _ in range(3):
            base = [f"w{draw.randint(0, 10 ** 6)}" for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(12):
                words = list(base)
                for _ in range(draw.randint(0, max(1, size // 40))):
                    words[draw.randrange(size)] = f"x{draw.randint(0, 10 ** 6)}"
                texts.append(" ".join(words[draw.randint(0, size // 12):]))
    draw.shuffle(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert check(spark, documents) > 100
    kept = similarity.keep_one_of_similar(spark, documents, "")
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, c) in expected(dict(enumerate(texts))).items() if d == c}


def test_large_family_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 2_000)
    draw = random.Random(11)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for number in range(250):  # every fifth copy is edited so heavily that few or none of the others are similar
        words = list(base)
        for _ in range(3 if number % 5 == 0 else 1):
            words[draw.randrange(80)] = f"x{draw.randint(0, 10 ** 6)}"
        texts.append(" ".join(words))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert 100 < check(spark, documents)


def test_all_pairs(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:60 - i]) for i in range(20)] + [" ".join(base).upper()] * 3 + ["", None, "one", "One", "two"]
    rows = [*enumerate(texts), (20, texts[20]), (None, "two")]
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in ((t or "").lower().split() for _, t in rows)]
    wanted = [(rows[i][0], rows[j][0]) for i in range(len(rows)) for j in range(i + 1, len(rows))
              if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    wanted = [tuple(sorted(pair, key=lambda d: (d is None, d or 0))) for pair in wanted]
    found = similarity.similar_pairs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_null_and_repeated_ids(spark):
    def text(name: str) -> str:
        return " ".join(f"{name}{i}" for i in range(40))

    rows = [(None, text("a"), "x"), (None, text("b"), "x"), (None, text("b") + " end", "x"), (None, None, "x"), (None, "", "x"),
            (1, text("c"), "x"), (1, text("d"), "x"), (1, text("d"), "x"), (1, None, "x"), (1, None, "y"), (1, None, "y"),
            (2, text("d") + " end", "x"), (3, text("e"), None), (None, text("e"), "x"), (None, text("e") + " end", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in similarity.keep_one_of_similar(spark, documents, "").collect()]
    either = [r for r in kept if r in rows[1:3]]
    assert len(either) == 1
    assert sorted((r for r in kept if r not in either), key=str) == sorted(
        [rows[i] for i in (0, 3, 4, 5, 6, 8, 9, 12)], key=str)
    found = [tuple(r) for r in similarity.similar_documents(documents).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 36, None), (None, 36, None), (None, 37, None), (None, 0, None), (None, 0, None), (1, 36, 1), (1, 36, 1),
         (1, 36, 1), (1, 0, 1), (1, 0, 1), (1, 0, 1), (2, 37, 1), (3, 36, 3), (None, 36, 3), (None, 37, 3)], key=str)


def test_long_chain_and_empty_table(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(links).collect()} == {
        *((i, 0) for i in range(61)), (99, 99), (100, 99)}
    assert similarity.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
