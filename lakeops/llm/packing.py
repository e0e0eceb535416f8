"""Pack token sequences of a fixed length by solving a cutting-stock problem over the lengths.

Documents are cut into full sequences and one remainder. The remainders' length histogram, which has a
fixed number of classes whatever the corpus size, goes to a linear program whose columns are patterns of
lengths; a knapsack search prices new patterns. Rounded patterns are then filled with the ranked pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.llm.numbering import running_total
from lakeops.llm.tokens import TextEncoder, tokenizer_path
from lakeops.session import checkpoint_root
from lakeops.tables import read_table

CAPACITY = 1024
CLASSES = 256
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the counts of each size that fit the room and are worth most."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        fit = np.searchsorted(sizes, used, "right")
        best[used] = best[used - 1]
        if fit:
            values = best[used - sizes[:fit]] + worth[:fit]
            k = int(values.argmax())
            if values[k] > best[used]:
                best[used], choice[used] = values[k], k
    counts, used = np.zeros(len(sizes), np.int64), room
    while used > 0:
        if choice[used] < 0:
            used -= 1
        else:
            counts[choice[used]] += 1
            used -= sizes[choice[used]]
    return float(best[room]), counts


def _largest_first(sizes: np.ndarray, most: np.ndarray, room: int) -> np.ndarray:
    """Fill one bin with the largest sizes that fit, at most ``most`` of each."""
    pattern = np.zeros(len(sizes), np.int64)
    for k in np.flatnonzero(most)[::-1]:
        pattern[k] = min(most[k], room // sizes[k])
        room -= pattern[k] * sizes[k]
    return pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 3e-3,
                     searches: int = 400) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every item is placed once.

    ``sizes`` ascend. Column generation starts from a largest-first packing and ends within ``gap`` of the linear
    program's bound, or after ``searches`` new patterns; every stage is a whole packing. Rounding leaves at most one
    pattern's items for each size; they fill further bins largest first.
    """
    basis, use, left = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes)), demand.astype(float)
    for _ in range(len(sizes)):
        pattern = _largest_first(sizes, np.where(left > 0, room, 0), room)
        some = np.flatnonzero(pattern)
        ends = some[np.argmin(left[some] / pattern[some])]  # each step uses up one size, so the basis is triangular
        use[ends], basis[:, ends] = left[ends] / pattern[ends], pattern
        left = np.maximum(left - use[ends] * pattern, 0)
        left[ends] = 0
        if not left.any():
            break
    for k in np.flatnonzero(~basis.any(axis=0)):
        basis[k, k] = room // sizes[k]
    for _ in range(searches if len(sizes) else 0):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(sizes, worth, room)
        if value <= 1 + 1e-9 or use.sum() * (1 - gap) <= worth @ demand / value:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        ratios = np.divide(use, change, out=np.full(len(use), np.inf), where=change > 1e-9)
        leaves = int(ratios.argmin())
        use = np.maximum(use - ratios[leaves] * change, 0)
        use[leaves], basis[:, leaves] = ratios[leaves], pattern
    plan, left = [], demand.astype(np.int64).copy()
    for k in np.argsort(-(use % 1)):
        pattern = np.rint(basis[:, k]).astype(np.int64)
        some = pattern > 0
        times = int(min(np.ceil(use[k] - 1e-6), (left[some] // pattern[some]).min()))
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern = _largest_first(sizes, left, room)
        some = pattern > 0
        times = int((left[some] // pattern[some]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, classes: int = CLASSES) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``capacity`` tokens.

    ``pieces`` has doc_id, start and length and is read three times; repeated rows are packed separately.
    Pieces of a sequence follow each other without gaps. Lengths are planned in ``classes`` steps, so a
    piece wastes less than one step.
    """
    step = capacity // classes
    rows = pieces.withColumn("size", F.ceil(F.col("length") / step).cast("int"))
    histogram = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}  # at most ``classes`` rows
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[s] for s in sizes], np.int64)
    # For each size: the first rank that goes to a run of equal sequences, how many each takes, and the run's start.
    runs: dict[int, list[tuple[int, int, int]]] = {int(s): [] for s in sizes}
    placed, sequence = np.zeros(len(sizes), np.int64), 0
    for pattern, times in cutting_patterns(sizes, demand, classes):
        for k in np.flatnonzero(pattern):
            runs[int(sizes[k])].append((int(placed[k]), int(pattern[k]), sequence))
        placed += pattern * times
        sequence += times
    table = {size: np.array(found, np.int64).T for size, found in runs.items()}

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(size), np.int64)
        sizes_here, ranks = size.to_numpy(), rank.to_numpy()
        for s in np.unique(sizes_here):
            at = sizes_here == s
            first, each, start = table[int(s)]
            run = np.searchsorted(first, ranks[at], "right") - 1
            out[at] = start[run] + (ranks[at] - first[run]) // each[run]
        return pd.Series(out)

    keyed = rows.withColumn("piece", F.struct("doc_id", "start"))
    ranked = running_total(keyed, ["size"], "piece", F.lit(1), "rank")
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return ranked.withColumn("sequence_id", sequence_of("size", "rank")).withColumn(
        "offset", F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(*pieces.columns, "sequence_id", "offset")


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode whole texts, end each document with id 0 and cut it into pieces of at most ``capacity`` ids.

    A NULL text counts as empty. A piece has its place in the document and its ids' checksum.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + bytes(4)
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(spark: SparkSession, documents: DataFrame, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    The pieces' places are checkpointed, so texts are encoded once.
    """
    checkpoint_root(spark)
    pieces = cut_documents(documents, vocabulary or tokenizer_path("byte_bpe_50k.tiktoken"))
    return pack_pieces(pieces.checkpoint())


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The packing of the whole document table."""
    return pack_documents(spark, read_table(spark, root, "documents"), root)
