"""Remove passages that an earlier document already has.

Every run of ``WINDOW`` words gets a rolling (Rabin-Karp) hash. Spark brings equal hashes together, where all
but those of the smallest doc_id are marked; marked windows merge into maximal intervals of words to remove.

A row per window would cost more in overhead than in content, so the hashes travel in blocks: each task sends
one block to each hash range. A window that several documents of a task share is sent once, so a passage that
a large part of the corpus repeats does not gather in one range. Seven bytes of a hash travel, as its range tells the
rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.words import mix, window_hashes, word_bounds, word_hashes
from lakeops.tables import read_table

WINDOW = 13
RANGE_WINDOWS = 2_000_000
_BLOCK_WINDOWS = 1_000_000
_BLOCK = "part int, docs binary, hashes binary"
SPANS = "array<struct<start: long, end: long>>"


def _windows(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    return window_hashes(word_hashes(data, *word_bounds(data)), WINDOW)


def _packed(hashes: np.ndarray) -> np.ndarray:
    """The upper seven bytes of each hash."""
    return (hashes >> np.uint64(8)).view(np.uint8).reshape(-1, 8)[:, :7]


def _unpacked(blocks: list[bytes]) -> np.ndarray:
    upper = np.frombuffer(b"".join(blocks), np.uint8).reshape(-1, 7)
    out = np.zeros((len(upper), 8), np.uint8)
    out[:, :7] = upper
    return out.view(np.uint64).ravel()


def _blocks(parts: np.ndarray, docs: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(parts, kind="stable")
    parts, docs, hashes = parts[order], docs[order], hashes[order]
    cuts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(parts) else np.zeros(0, int)
    ends = np.r_[cuts[1:], len(parts)]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[cuts].astype(np.int32)), pa.array([docs[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
         pa.array([_packed(hashes[a:b]).tobytes() for a, b in zip(cuts, ends)], pa.binary())], ["part", "docs", "hashes"])


def _later(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same hash, for entries sorted by hash."""
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    first = np.minimum.reduceat(docs, starts)
    return docs > np.repeat(first, np.diff(np.r_[starts, len(docs)]))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """One row for each document with repeats: the hashes of its windows that a smaller doc_id has too."""
    documents = documents.where("doc_id is not null")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + int(size / 6 / RANGE_WINDOWS)

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, hashes, held = [], [], 0

        def block() -> pa.RecordBatch:
            doc, value = np.concatenate(docs), np.concatenate(hashes)
            part = (mix(value) % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(value)
            by_hash, owner = value[order], doc[order]
            later = _later(owner, by_hash)
            part[order[later]] = -1 - owner[later] % ranges  # already decided
            sent = np.zeros(len(doc), bool)  # the blocks stay in the order of the documents, which compresses well
            sent[order] = later | np.r_[True, (by_hash[1:] != by_hash[:-1]) | (owner[1:] != owner[:-1])]
            return _blocks(part[sent], doc[sent], value[sent])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = _windows(text.as_buffer().to_pybytes()) if text.is_valid else np.zeros(0, np.uint64)
                if len(found):
                    docs.append(np.full(len(found), doc_id, np.int64))
                    hashes.append(found)
                    held += len(found)
                if held >= _BLOCK_WINDOWS:
                    yield block()
                    docs, hashes, held = [], [], 0
        if held:
            yield block()

    def compare(table: pa.Table) -> pa.Table:
        doc = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
        value = _unpacked(table["hashes"].to_pylist())
        if table["part"][0].as_py() >= 0:
            order = np.argsort(value)
            doc, value = doc[order], value[order]
            later = _later(doc, value)
            doc, value = doc[later], value[later]
        return pa.Table.from_batches([_blocks((doc % ranges).astype(np.int32), doc, value << np.uint64(8))])

    def gather(table: pa.Table) -> pa.Table:
        doc = np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64)
        value = _unpacked(table["hashes"].to_pylist())
        order = np.argsort(doc, kind="stable")
        doc, value = doc[order], value[order]
        cuts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        return pa.table({"doc_id": pa.array(doc[cuts]), "repeated": pa.array(
            [_packed(value[a:b] << np.uint64(8)).tobytes() for a, b in zip(cuts, np.r_[cuts[1:], len(doc)])], pa.binary())})

    marked = documents.select("doc_id", "text").mapInArrow(hash_all, _BLOCK).groupBy("part").applyInArrow(compare, _BLOCK)
    return marked.groupBy("part").applyInArrow(gather, "doc_id long, repeated binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, the removed spans of words, and the kept words joined by one space.

    Spans are maximal and in order; their end is exclusive. All windows are judged on the given texts, so the result
    does not depend on the order of removal. A NULL text has no words. Rows that repeat a doc_id are judged alike. Rows without
    a doc_id have no order: they keep all their words, and nothing is removed elsewhere because of them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, kept = [], [], []
            for text, marks in zip(batch["text"], batch["repeated"]):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                words = text.split()
                counts.append(len(words))
                edges = np.zeros(0, int)
                if marks.is_valid:
                    hit = np.isin(_windows(text) >> np.uint64(8), _unpacked([marks.as_py()]))
                    change = np.zeros(len(words) + 1, np.int64)
                    change[:len(hit)] += hit
                    change[WINDOW:WINDOW + len(hit)] -= hit
                    inside = np.r_[False, np.cumsum(change) > 0]
                    edges = np.flatnonzero(inside[1:] != inside[:-1])
                    words = [w for w, gone in zip(words, inside[1:]) if not gone]
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "removed", "kept"])

    joined = documents.select("doc_id", "text").join(repeated_windows(documents), "doc_id", "left")
    return joined.mapInArrow(cut, f"doc_id long, n_words long, removed {SPANS}, kept string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many of them are removed, and the digest of the kept ones."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
