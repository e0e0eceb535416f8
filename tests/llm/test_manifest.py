"""The manifest against a plain recursive tree, and proofs of chosen leaves."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from lakeops.llm import manifest as m

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The top hash, and for each leaf all hashes beside its path."""
    beside = [[] for _ in leaves]
    nodes, members = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for i in members[node]:
                    beside[i] += [nodes[j] for j in run if j != node]
        members = [[i for node in run for i in members[node]] for run in runs]
        nodes = [sha("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], beside


def invented_rows() -> list[tuple]:
    random.seed(5)
    rows = [(i, f"Text {i} é", "en", "big", i) for i in range(600)]
    rows += [(i * 3, f"Text {i}", None, None, None) for i in range(17)]
    rows += [(i, "", "de", f"site{i}", 0) for i in range(40)]
    rows += [(None, None, "fr", "big", 1), (7, "Text 7 é", "en", "big", 7), (1, "only", "en", "é", 4)]
    random.shuffle(rows)
    return [(*row, "x") for row in rows]


def expected(rows: list[tuple]) -> dict[str, tuple]:
    """By leaf: the top of its source's tree, the root, and the hashes beside its path."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        of = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees.append(([leaf(*r) for r in of], *plain_tree([leaf(*r) for r in of])))
    root, above = plain_tree([top for _, top, _ in trees])
    return {h: (top, root, sha("".join(own + upper)))
            for (hashes, top, beside), upper in zip(trees, above) for h, own in zip(hashes, beside)}


def test_manifest_equals_a_plain_tree(spark):
    rows = invented_rows()
    built = m.build_manifest(spark.createDataFrame(rows, SCHEMA))
    found = m.prove(built).select("leaf", "subroot", "root", m.proof_hash(F.col("proof")).alias("proof"),
                                  m.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    for row in found:
        assert (row.subroot, row.root) == want[row.leaf][:2] and row.folded == row.root
        assert row.leaf == leaf(7, "Text 7 é", "en", "big", 7) or row.proof == want[row.leaf][2]  # that one stands twice


def test_chosen_leaves_are_proved_alone_and_a_changed_one_fails(spark):
    rows = invented_rows()
    built = m.build_manifest(spark.createDataFrame(rows, SCHEMA))
    chosen = m.prove(built, built.leaves.where("doc_id % 97 = 5")).select(
        "leaf", "root", m.folded(F.col("leaf"), F.col("proof")).alias("folded"),
        m.folded(F.sha2("leaf", 256), F.col("proof")).alias("wrong")).collect()
    want = expected(rows)
    assert len(chosen) == sum(r[0] is not None and r[0] % 97 == 5 for r in rows)
    assert all(row.folded == row.root == want[row.leaf][1] != row.wrong for row in chosen)


def test_one_document_is_its_own_root_and_none_have_no_root(spark):
    one = m.prove(m.build_manifest(spark.createDataFrame([(1, "a", "en", "s", 1, "x")], SCHEMA))).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert m.prove(m.build_manifest(spark.createDataFrame([], SCHEMA))).count() == 0
