"""A Merkle manifest of a dataset: one root hash for all documents, and proofs that single ones belong to it.

Every document is a leaf. The leaves of a source, in doc_id order, form a tree in which up to sixteen neighbours are
hashed into their parent; the tops of these trees form one more tree, whose top is the root. Proofs are made for many
leaves at once (an octopus multiproof): each block of leaves works out the least set of nodes that it cannot derive
itself, fetches these with one join, hashes the shared nodes once, and only then writes the proof of each leaf.

NULLs count as values of their own, repeated documents as leaves of their own, in the order of doc_id (NULL first) and
then of their hash. An empty table has neither leaves nor a root. Other columns take no part.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.session import checkpoint_root
from lakeops.tables import read_table

WIDTH = 16
BLOCK_LEAVES = 4096
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_TOP = -1
_PROOF = "array<struct<left: string, right: string>>"

Node = tuple[int, int, int]  # tree, level above its leaves, place in the level


@dataclass
class Manifest:
    """``leaves``: doc_id, source, leaf, number, tree, place, size; ``nodes``: tree, level, place, hash; the number of trees."""

    leaves: DataFrame
    nodes: DataFrame
    trees: int


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes; ``-`` stands for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _in_order(leaves: DataFrame) -> DataFrame:
    """Number the leaves by source, doc_id and hash; ``tree`` numbers the sources, ``place`` the leaves of one.

    The rows are range partitioned, so that a source of any size is spread over many tasks. Only the counts of each
    partition are ever summed in one place.
    """
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf")]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    runs = ranged.groupBy("part", "source").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    homes = runs.groupBy("source").agg(F.min("part").alias("part"), F.sum("rows").alias("size"))
    parts = runs.groupBy("part").agg(F.sum("rows").alias("rows"), F.min("first").alias("part_first")).join(
        homes.groupBy("part").agg(F.count(F.lit(1)).alias("new")), "part", "left").select(
        "part", "part_first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("new").over(before), F.lit(0)).alias("trees_before")).checkpoint()
    trees = homes.join(parts, "part").select("source", "size", (
        F.col("trees_before") + F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_first("source"))) - 1)
        .alias("tree"))
    number = F.col("first") - F.col("part_first") + F.col("rows_before")
    placed = runs.join(parts, "part").select("part", "source", (number - F.col("first")).alias("shift"), number.alias("number"))
    starts = placed.groupBy("source").agg(F.min("number").alias("start"))
    same = [F.col(f"{side}.source").eqNullSafe(F.col("runs.source")) for side in ("trees", "starts")]
    known = placed.alias("runs").join(trees.alias("trees"), same[0]).join(starts.alias("starts"), same[1]).select(
        "runs.part", F.col("runs.source").alias("of"), "shift", "start", "tree", "size")
    return ranged.join(known, (ranged["part"] == known["part"]) & F.col("source").eqNullSafe(F.col("of"))).select(
        *leaves.columns, (F.col("at") + F.col("shift")).alias("number"), "tree",
        (F.col("at") + F.col("shift") - F.col("start")).alias("place"), "size")


def _grown(leaves: DataFrame, largest: int) -> DataFrame:
    """All nodes of trees given by their leaves: tree, level, place, hash, and the nodes left in the level."""
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "hash", F.col("size").alias("left"))
    nodes = level
    while largest > 1:
        children = F.array_sort(F.collect_list(F.struct("place", "hash")))  # sixteen at most
        level = level.where("left > 1").groupBy("tree", "level", F.floor(F.col("place") / WIDTH).alias("above")).agg(
            F.sha2(F.array_join(F.transform(children, lambda child: child["hash"]), ""), 256).alias("hash"),
            F.first("left").alias("left")).select(
            "tree", (F.col("level") + 1).alias("level"), F.col("above").alias("place"), "hash",
            F.ceil(F.col("left") / WIDTH).alias("left")).checkpoint()
        nodes = nodes.union(level)
        largest = -(-largest // WIDTH)
    return nodes


def build_manifest(documents: DataFrame, keep: dict[str, Column] | None = None) -> Manifest:
    """Hash all documents into trees. ``keep`` names more columns to hold for each leaf."""
    checkpoint_root(documents.sparkSession)
    # Texts are read once, here; everything later works on hashes.
    hashed = documents.select("doc_id", "source", leaf_hash(*map(F.col, FIELDS)).alias("leaf"),
                              *(value.alias(name) for name, value in (keep or {}).items())).checkpoint()
    leaves = _in_order(hashed).checkpoint()
    largest, trees = leaves.agg(F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.max("tree") + 1, F.lit(0))).first()
    nodes = _grown(leaves.withColumn("hash", F.col("leaf")), largest)
    tops = nodes.where("left = 1").select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "hash",
                                          F.lit(trees).alias("size"))
    return Manifest(leaves, nodes.union(_grown(tops, trees)).select("tree", "level", "place", "hash"), trees)


class _Paths:
    """Where nodes stand in trees of known sizes."""

    def __init__(self, sizes: dict[int, int], trees: int) -> None:
        self._sizes = {**sizes, _TOP: trees}

    def _left(self, tree: int, level: int) -> int:
        left = self._sizes[tree]
        for _ in range(level):
            left = -(-left // WIDTH)
        return left

    def family(self, node: Node) -> tuple[Node | None, list[Node]]:
        """A node's parent, and the parent's children in order. The top of a source's tree is a leaf of the last tree."""
        tree, level, place = node
        left = self._left(tree, level)
        if left == 1:
            return (None, []) if tree == _TOP else ((_TOP, 0, tree), [node])
        first = place - place % WIDTH
        return (tree, level + 1, place // WIDTH), [(tree, level, i) for i in range(first, min(first + WIDTH, left))]

    def derived(self, leaves: list[Node]) -> dict[Node, list[Node]]:
        """Every node above the leaves, lowest first, with its children."""
        found: dict[Node, list[Node]] = {}
        level = set(leaves)
        while level:
            above = set()
            for node in level:
                parent, children = self.family(node)
                if parent is not None and parent not in found:
                    above.add(parent)
                    found[parent] = children
            level = above
        return found


def _hash(texts: list[str]) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The leaves (some rows of the manifest's, or all) with ``subroot``, ``root`` and ``proof``.

    A proof has one entry for each level: the hashes to the left of the node, and those to its right, joined.
    """
    leaves = (manifest.leaves if leaves is None else leaves).withColumn("block", F.floor(F.col("number") / BLOCK_LEAVES))
    trees = manifest.trees

    def paths(table: pa.Table) -> tuple[_Paths, list[Node]]:
        tree = table["tree"].to_pylist()
        return _Paths(dict(zip(tree, table["size"].to_pylist())), trees), [
            (t, 0, p) for t, p in zip(tree, table["place"].to_pylist())]

    def missing(table: pa.Table) -> pa.Table:
        where, own = paths(table)
        derived = where.derived(own)
        known = derived.keys() | set(own)
        wanted = [node for children in derived.values() for node in children if node not in known]
        block = table["block"][0].as_py()
        columns = list(zip(*wanted)) if wanted else [(), (), ()]
        return pa.table([pa.array([block] * len(wanted), pa.int64()), *(pa.array(c, pa.int64()) for c in columns)],
                        ["block", "tree", "level", "place"])

    def expand(table: pa.Table, fetched: pa.Table) -> pa.Table:
        where, own = paths(table)
        hashes = dict(zip(zip(*(fetched[c].to_pylist() for c in ("tree", "level", "place"))), fetched["hash"].to_pylist()))
        hashes.update(zip(own, table["leaf"].to_pylist()))
        derived = where.derived(own)

        def value(node: Node) -> str:
            if node not in hashes:
                children = derived[node]
                hashes[node] = value(children[0]) if node[:2] == (_TOP, 0) else _hash([value(c) for c in children])
            return hashes[node]

        above: dict[Node, tuple[list[dict], str, str]] = {}

        def proof(node: Node) -> tuple[list[dict], str, str]:
            """The entries from a node upwards, the top of its source's tree, and the root."""
            parent, children = where.family(node)
            if parent is None:
                return [], "", value(node)
            if parent not in above:
                above[parent] = proof(parent)
            entries, subroot, root = above[parent]
            if parent[:2] == (_TOP, 0):
                return entries, value(node), root
            at = children.index(node)
            return [{"left": "".join(map(value, children[:at])), "right": "".join(map(value, children[at + 1:]))},
                    *entries], subroot, root

        entries, subroots, roots = zip(*map(proof, own))
        proofs = pa.array(entries, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return table.drop_columns("block").append_column("subroot", pa.array(subroots)).append_column(
            "root", pa.array(roots)).append_column("proof", proofs)

    wanted = leaves.select("block", "tree", "place", "size").groupBy("block").applyInArrow(
        missing, "block long, tree long, level long, place long")
    fetched = wanted.join(manifest.nodes, ["tree", "level", "place"])
    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in leaves.drop("block").schema)
    return leaves.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(
        expand, f"{kept}, subroot string, root string, proof {_PROOF}")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda at, level: F.sha2(F.concat(level["left"], at, level["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes in a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document of the table, after tampering with the texts of about a fifth of them.

    The tampered texts have their capital letters made small, so only those that had some must fail.
    """
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf_hash(*map(F.col, FIELDS[:-1]), small))
    proofs = prove(build_manifest(read_table(spark, root, "documents"), {"altered": altered}))
    found = folded(F.coalesce("altered", "leaf"), F.col("proof"))
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"),
                         found.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
