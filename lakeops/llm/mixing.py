"""Mix sources to target weights with whole blocks of words.

Every source gets a target share of the words. Within each shard, Sainte-Laguë apportionment hands
out equal blocks to the sources by highest quotient; a source then fills its blocks with its
documents in a seeded order, going round again where its quota exceeds what it has.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.numbering import running_total
from lakeops.llm.words import word_count
from lakeops.tables import read_table

MOST_REPEATS = 3
BLOCK_WORDS = 8
SHARDS = 8


def target_words(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_REPEATS) -> np.ndarray:
    """Words to take from each source: its share of all words by weight, at most ``most`` times its own.

    What a full source can't take is shared among the others by weight, until none is above its limit.
    """
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    rest = float(sizes.sum())
    while open_.any():
        share = rest * weights / weights[open_].sum()
        full = open_ & (share > most * sizes)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = most * sizes[full]
        rest -= targets[full].sum()
        open_ &= ~full
    return targets


def apportion(weights: np.ndarray, blocks: int) -> np.ndarray:
    """Sainte-Laguë: each block goes to the source with the highest weight / (2 * blocks so far + 1)."""
    quotas = np.zeros(len(weights), np.int64)
    total = float(weights.sum())
    if not blocks or total <= 0:
        return quotas
    # No source ends below this number, so only the last few blocks are handed out one by one.
    quotas = np.maximum(0, np.floor(weights / total * (blocks - len(weights) / 2) - 0.5)).astype(np.int64)
    queue = [(-w / (2 * q + 1), i) for i, (w, q) in enumerate(zip(weights, quotas)) if w > 0]
    heapq.heapify(queue)
    for _ in range(blocks - int(quotas.sum())):
        _, i = queue[0]
        quotas[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix_sources(documents: DataFrame, weights: list[float] | None = None, seed: int = 0) -> DataFrame:
    """Words that the mix takes from each document.

    ``documents`` has doc_id, source and size. Sources are ordered by code point, NULL last, and take the
    weights in turn (1, 2, 3 unless given). Adds source_size, target and taken. A document may be taken up
    to ``MOST_REPEATS`` times; at the end of a source's quota it may be taken in part. Only one total for
    each source and shard reaches the driver. Repeated rows count as separate documents.
    """
    cycle = [1.0, 2.0, 3.0] if weights is None else weights
    spark = documents.sparkSession
    sources = documents.groupBy("source").agg(F.sum("size").alias("size")).toPandas()
    sources["missing"] = sources["source"].isna()
    sources["order"] = [b"" if m else s.encode() for s, m in zip(sources["source"], sources["missing"])]
    sources = sources.sort_values(["missing", "order"], ignore_index=True)
    sizes = sources["size"].to_numpy(np.float64)
    targets = target_words(sizes, np.resize(np.asarray(cycle, float), len(sources)))

    placed = documents.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(SHARDS)).cast("int"))
    parts = placed.groupBy("source", "shard").agg(F.sum("size").alias("part")).toPandas()
    number = {None if m else s: i for i, (s, m) in enumerate(zip(sources["source"], sources["missing"]))}
    plan = []
    for shard, rows in parts.groupby("shard"):
        at = np.array([number[s if isinstance(s, str) else None] for s in rows["source"]])
        rows, at = rows.iloc[np.argsort(at)], np.sort(at)
        own = rows["part"].to_numpy(np.float64)
        wanted = targets[at] * own / np.maximum(sizes[at], 1)
        quotas = apportion(wanted, round(wanted.sum() / BLOCK_WORDS)) * BLOCK_WORDS
        plan += [(None if sources["missing"][i] else sources["source"][i], int(shard), int(sizes[i]), float(targets[i]),
                  int(part), int(min(quota, MOST_REPEATS * part))) for i, part, quota in zip(at, own, quotas)]
    quotas = spark.createDataFrame(
        plan, "of string, within int, source_size long, target double, part long, quota long")

    ordered = running_total(placed, ["source", "shard"], "doc_id", F.col("size"), "before", seed)
    joined = ordered.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("within")))
    part = F.greatest("part", F.lit(1))
    last_round = F.least(F.greatest(F.col("quota") % part - F.col("before"), F.lit(0)), F.col("size"))
    rounds = F.floor(F.col("quota") / part)
    return joined.select(*documents.columns, "source_size", "target",
                         (rounds * F.col("size") + last_round).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The mixed corpus: each document, always whole, as often as the mix takes it.

    The document at the end of a quota is taken once more or not, whichever is nearer to the quota. Documents without
    words have nothing to take and go. A NULL text counts as empty.
    """
    row = documents.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.greatest("size", F.lit(1)))).cast("int")
    return mix_sources(row).select(F.explode(F.array_repeat("document", copies)).alias("document")).select("document.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in words, its source's size and target, and the words that the mix takes."""
    documents = read_table(spark, root, "documents")
    return mix_sources(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))).drop("source")
