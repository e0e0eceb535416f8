"""Approximate nearest neighbours by cosine, over pruned search graphs.

The vectors are dealt over shards of a bounded size. Each shard is a directed graph: a greedy search proposes
neighbours for a vector, and a proposal is dropped when a kept neighbour is clearly closer to it than the vector is.
That leaves long edges among the short ones, so a beam search from one entry point reaches any region in few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.session import checkpoint_root
from lakeops.tables import read_table

SHARD_VECTORS = 20_000
QUERY_BLOCK = 1_000
DEGREE = 32
BEAM = 64
RELAX = 1.2


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest points found for each query and their squared distances, closest first; -1 fills up.

    ``points`` and ``queries`` have length 1; the search starts at point 0. All queries take each step together.
    """
    n = len(queries)
    rows = np.arange(n)
    found, far = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    opened, seen = np.ones((n, beam), bool), np.zeros((n, len(points) + 1), bool)  # the last column stands for -1
    found[:, 0], far[:, 0], opened[:, 0], seen[:, 0] = 0, 2 - 2 * queries @ points[0], False, True
    while len(rows):
        next_ = np.where(opened[rows], np.inf, far[rows]).argmin(axis=1)
        rows = rows[~opened[rows, next_]]
        if not len(rows):
            break
        next_ = np.where(opened[rows], np.inf, far[rows]).argmin(axis=1)
        opened[rows, next_] = True
        near = edges[found[rows, next_]]
        new = (near >= 0) & ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        distance = 2 - 2 * np.einsum("qnd,qd->qn", points[near], queries[rows])
        distance = np.where(new, distance, np.inf).astype(np.float32)
        all_far = np.concatenate([far[rows], distance], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far[rows] = np.take_along_axis(all_far, best, 1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], near], axis=1), best, 1)
        done = np.concatenate([opened[rows], np.isinf(distance)], axis=1)
        opened[rows] = np.take_along_axis(done, best, 1)
    order = np.argsort(far, axis=1, kind="stable")
    found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
    return np.where(np.isinf(far), -1, found), far


def prune(points: np.ndarray, at: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Keep up to ``degree`` diverse neighbours of each point ``at`` among the proposals ``near`` (-1: none)."""
    out = np.full((len(at), degree), -1)
    for lo in range(0, len(at), 1000):
        here, options = at[lo:lo + 1000], near[lo:lo + 1000]
        vectors = points[options]
        own = 2 - 2 * np.einsum("qnd,qd->qn", vectors, points[here])
        own = np.where((options < 0) | (options == here[:, None]), np.inf, own)
        rows = np.arange(len(here))
        for k in range(degree):
            pick = own.argmin(axis=1)
            alive = np.isfinite(own[rows, pick])
            if not alive.any():
                break
            out[lo + rows[alive], k] = options[rows[alive], pick[alive]]
            between = 2 - 2 * np.einsum("qnd,qd->qn", vectors, vectors[rows, pick])
            own = np.where(RELAX * between <= own, np.inf, own)
            own[rows, pick] = np.inf
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Neighbours of each point (-1: none). ``points`` have length 1 and stand in random order."""
    edges = np.full((len(points), 2 * degree), -1)
    used = np.zeros(len(points), np.int64)
    lo = 1
    while lo < len(points):
        hi = min(len(points), 2 * lo, lo + 1000)
        at = np.arange(lo, hi)
        near, _ = beam_search(points, edges, points[at], beam)
        edges[at, :degree] = prune(points, at, near, degree)
        used[at] = (edges[at] >= 0).sum(axis=1)
        to, source = edges[at, :degree].ravel(), np.repeat(at, degree)
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        to, source = to[to >= 0], source[to >= 0]
        while len(to):  # edges back; full points are pruned and then have room again
            starts = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            place = used[to] + np.arange(len(to)) - np.repeat(starts, np.diff(np.r_[starts, len(to)]))
            fits = place < 2 * degree
            edges[to[fits], place[fits]] = source[fits]
            np.add.at(used, to[fits], 1)
            to, source = to[~fits], source[~fits]
            full = np.unique(to)
            if len(full):
                kept = prune(points, full, edges[full], degree)
                edges[full] = -1
                edges[full, :degree] = kept
                used[full] = (kept >= 0).sum(axis=1)
        lo = hi
    return edges


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has a direction: no NULL or non-finite component, and not all zero."""
    size = F.transform("embedding", lambda x: F.abs(x.cast("double")))
    return vectors.where(F.forall(size, lambda x: F.coalesce(x < float("inf"), F.lit(False)))
                         & F.exists(size, lambda x: x > 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank from 1, vec_id and score.

    Both tables have vec_id and embedding; a query never finds its own vec_id. The graphs propose, and the score is
    the cosine of the original vectors in double precision; ties go to the smaller vec_id. Vectors without a
    direction or a vec_id take no part. Equal vectors share one point of the graph and at most ``k + 1`` of their smallest ids,
    as no query can need more. Vectors are compared with those of the same length only.
    """
    checkpoint_root(vectors.sparkSession)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = usable(vectors.select("vec_id", "embedding").where("vec_id is not null")).withColumn(
        "copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).groupBy("embedding").agg(
        F.array_sort(F.collect_list("vec_id")).alias("ids"))
    shards = 1 + vectors.count() // SHARD_VECTORS
    dealt = distinct.withColumn("size", F.size("embedding")).withColumn(
        "shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def index(table: pa.Table) -> pa.Table:
        raw = _matrix(table["embedding"])
        order = np.random.default_rng(0).permutation(len(raw))
        ids = table["ids"].to_pylist()
        points = _unit(raw[order])
        middle = int((points @ points.mean(axis=0)).argmax())
        order[[0, middle]], points[[0, middle]] = order[[middle, 0]], points[[middle, 0]]
        owner = np.array([(i, v) for i, at in enumerate(order) for v in ids[at]], np.int64)
        return pa.table({"size": table["size"][:1], "shard": table["shard"][:1], "vectors": [raw[order].tobytes()],
                         "edges": [build_graph(points).astype(np.int32).tobytes()], "owners": [owner.tobytes()]})

    graphs = dealt.groupBy("size", "shard").applyInArrow(
        index, "size int, shard int, vectors binary, edges binary, owners binary").checkpoint()

    blocks = 1 + queries.count() // QUERY_BLOCK
    asked = usable(queries.select("vec_id", "embedding").where("vec_id is not null")).withColumn("size", F.size("embedding")).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def gather(table: pa.Table) -> pa.Table:
        return pa.table({"size": table["size"][:1], "ids": [table["vec_id"].to_numpy().astype(np.int64).tobytes()],
                         "asked": [_matrix(table["embedding"]).tobytes()]})

    asked = asked.groupBy("size", "block").applyInArrow(gather, "size int, ids binary, asked binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
                edges = np.frombuffer(row["edges"], np.int32).reshape(len(raw), -1)
                owner = np.frombuffer(row["owners"], np.int64).reshape(-1, 2)
                first = np.searchsorted(owner[:, 0], np.arange(len(raw) + 1))
                ids, wanted = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["asked"]).reshape(-1, row["size"])
                near, _ = beam_search(_unit(raw), edges, _unit(wanted), BEAM)
                out = []
                for query, vector, points in zip(ids, wanted, near):
                    points = np.unique(points[:4 * k][points[:4 * k] >= 0])
                    some = raw[points]
                    scores = some @ vector / (np.linalg.norm(some, axis=1) * np.linalg.norm(vector))
                    pairs = [(-s, v) for s, p in zip(scores, points) for v in owner[first[p]:first[p + 1], 1] if v != query]
                    out += [(query, v, -s) for s, v in sorted(pairs)[:k]]
                columns = list(zip(*out)) if out else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                                 ["query_id", "vec_id", "score"])

    # Every shard gets its own copy of the small query blocks, so as many tasks search as there are shards. The copies grow
    # with shards times queries, so they meet the graphs in a merge join and are never collected for a broadcast.
    copied = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pairs = copied.repartition(shards, "size", "shard").hint("merge").join(
        graphs, ["size", "shard"]).select("size", "vectors", "edges", "owners", "ids", "asked")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five nearest vectors of each vector whose id is divisible by ``every``."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
