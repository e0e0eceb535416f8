"""Fingerprints of documents that can be updated: a multiset hash of a text's paragraphs.

Every line of a text is a paragraph. It is hashed into a wide vector, and the vectors of all paragraphs are summed,
each lane modulo 2**32. Sums do not depend on order, so texts with the same paragraphs have equal fingerprints, and a
paragraph is inserted or deleted by adding or subtracting its vector, without reading the rest.

A vector has two parts. The first lanes come from a cryptographic hash of the paragraph's bytes and tell texts apart.
The others count its runs of three words, each with a random sign in a random lane. The angle between two such counts
estimates how much the texts share, with an error of about 1 / sqrt(256).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.words import mix, word_bounds, word_hashes
from lakeops.tables import read_table

EXACT_LANES = 16
COUNT_LANES = 256
RUN = 3
PART_BYTES = 64_000_000
_LANE = np.dtype("<u4")
_LINE_END = 0x0A


def fingerprint(text: str) -> np.ndarray:
    """The summed vectors of all paragraphs. An empty text is one empty paragraph."""
    raw = text.encode()
    exact = b"".join(hashlib.shake_128(paragraph).digest(EXACT_LANES * _LANE.itemsize) for paragraph in raw.split(b"\n"))
    total = np.frombuffer(exact, _LANE).reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64)
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_bounds(data)
    words = word_hashes(data, starts, ends)
    paragraph = np.searchsorted(np.flatnonzero(data == _LINE_END), starts)
    runs = words.copy()  # one run from every word on, shorter at the paragraph's end
    for k in range(1, RUN):
        inside = paragraph[k:] == paragraph[:-k]
        runs[:-k][inside] = mix(runs[:-k][inside]) + words[k:][inside]
    runs = mix(runs)
    signs = 1.0 - 2.0 * ((runs >> np.uint64(40)) & np.uint64(1)).astype(float)
    counts = np.bincount((runs % np.uint64(COUNT_LANES)).astype(np.int64), signs, COUNT_LANES).astype(np.int64)
    return np.r_[total.astype(np.uint32), counts.astype(np.uint32)]


def to_text(lanes: np.ndarray) -> str:
    return base64.b64encode(lanes.astype(_LANE).tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), _LANE).astype(np.uint32)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the runs of words that two texts have in common, from 0 to 1."""
    if np.array_equal(one, other):
        return 1.0
    a, b = (lanes[EXACT_LANES:].astype(np.int32).astype(float) for lanes in (one, other))
    lengths = float(np.sqrt((a @ a) * (b @ b)))
    return min(max(float(a @ b) / lengths, 0.0), 1.0) if lengths else 0.0


def half_replaced(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _in_parts(documents: DataFrame) -> DataFrame:
    """doc_id and text sorted by both in parts of consecutive ids, each led by what precedes it (``guest``).

    The first part is led by the documents with the greatest doc_id. Only doc_ids are read to find the parts, and every
    text is shuffled once.
    """
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(tasks, int(size / PART_BYTES))
    cuts = texts.select(F.col("doc_id").cast("double").alias("id")).approxQuantile(
        "id", [i / parts for i in range(1, parts)], 0.1 / parts)
    cut = Bucketizer(splits=[-np.inf, *sorted({0.0, *cuts}), np.inf], inputCol="id", outputCol="cut")
    placed = cut.transform(texts.withColumn("id", F.coalesce(F.col("doc_id").cast("double"), F.lit(-np.inf)))).select(
        "doc_id", "text", F.col("cut").cast("int").alias("part"))
    # One row for each part, so a few megabytes for 100 TB.
    last = [(row.part, row.doc_id) for row in placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()]
    led = [(last[(i + 1) % len(last)][0], doc_id) for i, (_, doc_id) in enumerate(last)]
    leads = documents.sparkSession.createDataFrame(led, "part int, last long")
    guests = texts.join(F.broadcast(leads), F.col("doc_id").eqNullSafe(F.col("last"))).select(
        "doc_id", "text", "part", F.lit(True).alias("guest"))
    return placed.withColumn("guest", F.lit(False)).unionByName(guests).repartition(parts, "part").sortWithinPartitions(
        "part", F.desc("guest"), "doc_id", "text")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text after half of it was replaced by the start of the next document.

    Next is the document with the next smaller doc_id, and after the smallest the greatest one. NULL counts as the
    smallest doc_id, and documents that share one are ordered by text. A NULL text counts as empty. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, one row for each document.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following, after = "", fingerprint("")
        for batch in batches:
            rows = []
            for doc_id, value, guest in zip(batch["doc_id"].to_pylist(), batch["text"], batch["guest"].to_pylist()):
                text = value.as_py() or ""
                lanes = fingerprint(text)
                if not guest:
                    edited = half_replaced(text, following)
                    changed = fingerprint(edited)
                    rows.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), to_text(lanes),
                                 to_text(changed), likeness(lanes, changed), likeness(lanes, after)))
                following, after = text, lanes
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [()] * 7, kinds)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return _in_parts(documents).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprints of the document table."""
    return edited_fingerprints(read_table(spark, root, "documents"))
