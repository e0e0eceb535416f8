"""Compare how the sources of each language use words, to find sources that differ from the rest.

Terms are runs of letters, with A-Z made small; each language keeps those that enough of its documents hold. A group is
a (language, source) pair, and each term has a smoothed share of the group's words: its price, in parts of a billion.

The price depends only on the group and on how often the term occurs there: its level. Groups are therefore compared by
tables of how many terms have one level in one group and another level in the other. The indicator columns of all
(group, level) pairs, multiplied by their transpose block by block, give these tables for all pairs of groups at once.
All numbers are whole and small enough to be exact.

NULL texts, languages and sources count as ''. Every group takes part, also one without terms; repeated rows count each
time. An empty table has no groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.session import checkpoint_root
from lakeops.tables import read_table

MIN_DOCUMENTS = 30
MOST_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5
CELLS = 200_000
_HELD_TERMS = 500_000
_TILE_TERMS, _TILE_GROUPS = 128, 16
_SPACED = bytes(c if c >= 0x80 else c | 0x20 if chr(c).isalpha() else 0x20 for c in range(256))  # letters only, made small


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, count and docs, the number of documents with the term. A NULL term counts the documents alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        total = 0

        def rows() -> pa.RecordBatch:
            columns = [[], [], [], [], []]
            for (lang, source), (counts, docs) in held.items():
                columns[0] += [lang] * len(counts)
                columns[1] += [source] * len(counts)
                columns[2] += [None if term is None else term.decode() for term in counts]
                columns[3] += counts.values()
                columns[4] += map(docs.__getitem__, counts)
            kinds = [pa.string()] * 3 + [pa.int64()] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                counts, docs = held.setdefault((lang, source), (Counter(), Counter()))
                before = len(counts)
                terms = Counter(text.as_buffer().to_pybytes().translate(_SPACED).split())
                terms[None] = 0
                counts.update(terms)
                docs.update(terms.keys())
                total += len(counts) - before
                if total >= _HELD_TERMS:
                    yield rows()
                    held, total = {}, 0
        if held:
            yield rows()

    names = ["lang", "source", "term", "count", "docs"]
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(count, "lang string, source string, term string, count long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _price(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), in decimals, so that nothing overflows."""
    share = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", share, F.nullif(whole, F.lit(0).cast("decimal(20,0)"))) + 1)


def _tile(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator columns of the levels of some groups (rows of ``prices``), each level's price and each group's first column."""
    columns, levels, firsts = [], [], []
    for row in prices:
        level, at = np.unique(row, return_inverse=True)
        firsts.append(sum(map(len, levels)))
        levels.append(level)
        columns.append(np.eye(len(level), dtype=np.float32)[at])
    return np.concatenate(columns, axis=1), np.concatenate(levels), np.array(firsts)


def summed_differences(prices: np.ndarray) -> np.ndarray:
    """For every two groups (rows), the sum over all terms (columns) of how far their prices are apart.

    Terms of like price come together first, which keeps the levels of each block few.
    """
    groups, terms = prices.shape
    prices = prices[:, np.argsort(prices.sum(axis=0), kind="stable")]
    out = np.zeros((groups, groups), np.int64)
    for first in range(0, terms, _TILE_TERMS):
        block = prices[:, first:first + _TILE_TERMS]
        tiles = [(g, *_tile(block[g:g + _TILE_GROUPS])) for g in range(0, groups, _TILE_GROUPS)]
        for i, (a, columns_a, levels_a, firsts_a) in enumerate(tiles):
            for b, columns_b, levels_b, firsts_b in tiles[i:]:
                joint = (columns_a.T @ columns_b).astype(np.int64)  # terms by their levels in both groups
                priced = joint * np.abs(levels_a[:, None] - levels_b[None, :])
                sums = np.add.reduceat(np.add.reduceat(priced, firsts_a, axis=0), firsts_b, axis=1)
                out[a:a + len(firsts_a), b:b + len(firsts_b)] += sums
                if a != b:
                    out[b:b + len(firsts_b), a:a + len(firsts_a)] += sums.T
    return out


def _pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value for every two sources of a language. ``cells`` has the price of each term and group."""
    def compare(priced: pa.Table, known: pa.Table) -> pa.Table:
        absent = dict(zip(known["group"].to_pylist(), known["absent"].to_pylist()))
        sources = sorted(absent)
        place = {source: i for i, source in enumerate(sources)}
        terms = priced["term"].combine_chunks().dictionary_encode()
        values = np.zeros((len(sources), len(terms.dictionary)), np.int64)
        values += np.array([absent[s] or 0 for s in sources])[:, None]
        values[[place[s] for s in priced["source"].to_pylist()], terms.indices.to_numpy(zero_copy_only=False)] = priced["price"]
        sums = summed_differences(values)
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        names = pa.array(sources, pa.string())
        return pa.table({"lang": pa.array([known["of"][0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)),
                         "item": names.take(pa.array(other)), "value": pa.array(sums[one, other])})

    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    known = groups.select(F.col("lang").alias("of"), blocks.alias("at"), F.col("source").alias("group"), "absent")
    return cells.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "source", "term", "price").groupBy(
        "lang", "block").cogroup(known.groupBy("of", "at")).applyInArrow(
        compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and the terms that it uses more than the language does.

    Part ``pair``: every other source with the summed difference of all terms' prices. Part ``term``: the terms priced
    higher in the source than in the whole language, up to ``most_terms``. Both are ranked by value, the greatest first.
    """
    checkpoint_root(documents.sparkSession)
    counts = term_counts(documents).checkpoint()
    kept = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("count").alias("everywhere"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents)
    cells = counts.where("term is not null").select("lang", "source", "term", "count").join(
        kept.select("lang", "term", "everywhere"), ["lang", "term"]).checkpoint()
    langs = cells.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"),
                                      F.count(F.lit(1)).alias("cells"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = F.lit(0).cast("long")
    groups = counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(
        totals, ["lang", "source"], "left").fillna(0).withColumn(
        "absent", _price(zero, F.col("total"), F.col("terms"))).withColumn(
        "blocks", 1 + F.floor(F.col("cells") / CELLS)).checkpoint()
    priced = cells.join(groups, ["lang", "source"]).withColumn("price", _price(F.col("count"), F.col("total"), F.col("terms")))
    usual = _price(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    terms = priced.select("lang", "source", F.col("term").alias("item"), (F.col("price") - usual).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return _pairs(priced, groups).withColumn("part", F.lit("pair")).select(*columns[:-1], ranked).unionByName(
        terms.withColumn("part", F.lit("term")).select(*columns[:-1], ranked).where(F.col("rank") <= most_terms))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The divergence of the document table's sources."""
    return source_divergence(read_table(spark, root, "documents"))
