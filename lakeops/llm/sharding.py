"""Assign rows to shards by jump consistent hashing.

The shard of a row depends only on its key and the number of shards. No ring table is kept,
and when shards are appended a row either stays or moves to one of the new shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.numbering import running_total
from lakeops.tables import read_table


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every 64-bit key: follow its jumps until one would leave the range."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        shard[moving] = target[inside]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key of any type. A NULL key has a shard too."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def shard_documents(documents: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Columns of these names are replaced. Repeated rows keep separate slots; an empty table gives
    an empty result.
    """
    placed = documents.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), shards))
    return running_total(placed, ["shard"], key, F.lit(1), "slot")


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, its size and checksum, and its shard if one more is added.

    ``size`` is the text's UTF-8 bytes plus one; a NULL text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    described = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_documents(described, shards).withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1))
