"""Reachability over a dependency graph held as an arc table.

A node is a (process, module) pair held in two string columns. Graphs of up to ``walks.MOST_ARCS`` arcs are numbered
and walked inside tasks; larger ones take iterative DataFrame joins. Loops are searched in a graph that joins have
made smaller (``looped``). In large graphs, paths are computed by
semi-naive *path doubling*: each round joins only the pairs that changed in the previous
round with the pairs known so far, on both sides, so a path of length L is found after
about log2(L) rounds instead of L. Every round is checkpointed to the session's reliable
checkpoint folder, which cuts the lineage (the plan does not grow with the rounds) and
lets a lost executor be recovered from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import walks

NODE = ["np", "nm"]
ANC = ["ap", "am"]
_BUCKET_BITS = 32_768


def arcs_from_edges(edges: DataFrame, src: tuple[str, str] = ("predecessor_process", "predecessor_module"),
                    dst: tuple[str, str] = ("process", "module")) -> DataFrame:
    """Distinct arcs ``(np, nm) <- (ap, am)``: node and its direct predecessor."""
    return edges.select(F.col(dst[0]).alias("np"), F.col(dst[1]).alias("nm"),
                        F.col(src[0]).alias("ap"), F.col(src[1]).alias("am")).distinct()


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(arcs: DataFrame, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Numbers from 0 for the nodes of ``arcs`` and ``others``: ``np, nm, side, number``, the arcs as ``source, target``, the count.

    A node without a process or module equals no other, so nothing follows it: as a predecessor it has a number of its own (side 1).
    """
    def ends(df: DataFrame, names: list[str], side: int) -> DataFrame:
        missing = F.col(names[0]).isNull() | F.col(names[1]).isNull()
        return df.select(F.col(names[0]).alias("np"), F.col(names[1]).alias("nm"), F.when(missing, side).otherwise(0).alias("side"))

    nodes = ends(arcs, NODE, 0).union(ends(arcs, ANC, 1))
    nodes = (nodes if others is None else nodes.union(ends(others, NODE, 0))).distinct().withColumn(
        "bucket", F.pmod(F.xxhash64(*NODE), F.lit(256)))
    nodes = _checkpoint(nodes)
    sizes = nodes.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*NODE, "side"))
    nodes = _checkpoint(nodes.join(base, "bucket").select(*NODE, "side", (F.col("base") + place - 1).cast("int").alias("number")))

    def number(df: DataFrame, names: list[str], side: int, name: str) -> DataFrame:
        own = nodes.filter((F.col("side") == side) | (F.col("np").isNotNull() & F.col("nm").isNotNull()))
        own = own.select(F.col("np").alias("_p"), F.col("nm").alias("_m"), F.col("number").alias(name))
        return df.join(own, F.col(names[0]).eqNullSafe(F.col("_p")) & F.col(names[1]).eqNullSafe(F.col("_m"))).drop("_p", "_m")

    pairs = number(number(arcs, ANC, 1, "source"), NODE, 0, "target").select("source", "target")
    return nodes, _checkpoint(pairs), nodes.count()


def _compose(left: DataFrame, right: DataFrame) -> DataFrame:
    """Paths node <- mid in ``left`` followed by mid <- anc in ``right``: node <- anc."""
    lhs = left.select(*NODE, F.col("ap").alias("mp"), F.col("am").alias("mm"), F.col("hops").alias("h1"))
    rhs = right.select(F.col("np").alias("mp"), F.col("nm").alias("mm"), *ANC, F.col("hops").alias("h2"))
    return lhs.join(rhs, ["mp", "mm"], "inner").select(*NODE, *ANC, (F.col("h1") + F.col("h2")).alias("hops"))


def path_lengths(arcs: DataFrame, max_rounds: int = 64, most_arcs: int = walks.MOST_ARCS) -> DataFrame:
    """For every pair (node, ancestor) joined by a directed path of one or more arcs, the
    shortest length.

    Columns ``np, nm, ap, am, hops``. A node on a loop is its own ancestor.

    Up to ``most_arcs`` arcs, tasks walk backwards from their share of the nodes. Above that,
    each round composes the pairs that changed with all known pairs on both sides, and
    merges the candidates into the known pairs with one aggregation over their union (one
    shuffle; the candidates are pre-aggregated in each task before it).
    """
    arcs = _checkpoint(arcs.select(*NODE, *ANC).distinct())
    if arcs.count() <= most_arcs:
        nodes, pairs, count = numbered(arcs)
        found = walks.all_hops(pairs.select(F.col("target").alias("source"), F.col("source").alias("target")), count)
        below = nodes.select(*NODE, F.col("number").alias("start"))
        above = nodes.select(F.col("np").alias("ap"), F.col("nm").alias("am"), F.col("number").alias("node"))
        return found.join(below, "start").join(above, "node").select(*NODE, *ANC, "hops")
    known = arcs.withColumn("hops", F.lit(1))
    delta = known
    settled = None
    for _ in range(max_rounds):
        # A new path has a changed pair on its near side, or only on its far side: the
        # second term uses the settled pairs alone, so changed-with-changed compositions
        # are generated once.
        cand = _compose(delta, known)
        if settled is not None:
            cand = cand.unionByName(_compose(settled, delta))
        both = known.select(*NODE, *ANC, "hops", F.lit(None).cast("int").alias("new_hops")).unionByName(
            cand.select(*NODE, *ANC, F.lit(None).cast("int").alias("hops"), F.col("hops").alias("new_hops")))
        merged = both.groupBy(*NODE, *ANC).agg(F.min("hops").alias("hops"), F.min("new_hops").alias("new_hops"))
        improved = F.col("new_hops").isNotNull() & (F.col("hops").isNull() | (F.col("new_hops") < F.col("hops")))
        merged = _checkpoint(merged.select(
            *NODE, *ANC, F.when(improved, F.col("new_hops")).otherwise(F.col("hops")).alias("hops"),
            improved.alias("improved")))
        delta = merged.filter("improved").drop("improved")
        settled = merged.filter(~F.col("improved")).drop("improved")
        known = merged.drop("improved")
        if delta.isEmpty():
            return known
    raise RuntimeError(f"path lengths did not converge in {max_rounds} rounds")


def peel_layers(arcs: DataFrame, nodes: DataFrame, max_rounds: int = 100_000, fold_every: int = 32) -> DataFrame:
    """Layer of every node by repeatedly removing the nodes with no remaining predecessor
    (Kahn's order, one DataFrame round per layer).

    ``nodes`` has columns ``np, nm`` (every node, also those without arcs). Returns ``np,
    nm, layer``: 0 for a node without predecessors, else one more than the greatest layer
    of its predecessors; NULL for a node on a loop or reachable from one, since such a node
    never loses all its predecessors.

    Work per round is bounded by the arcs leaving the newest layer plus the nodes still
    waiting for a predecessor: each arc is fired exactly once, when its predecessor gets
    its layer, and a waiting node keeps one running count of fired arcs. The number of
    rounds is the depth of the graph's acyclic part.
    """
    arcs = _checkpoint(arcs)
    need = _checkpoint(arcs.groupBy(*NODE).agg(F.count(F.lit(1)).alias("need")))
    all_nodes = nodes.select(*NODE).unionByName(arcs.select(*NODE)).unionByName(
        arcs.select(F.col("ap").alias("np"), F.col("am").alias("nm"))).distinct()
    frontier = _checkpoint(all_nodes.join(need, NODE, "left_anti").withColumn("layer", F.lit(0)))
    layers = [frontier]
    waiting = None
    for layer in range(1, max_rounds + 1):
        fired = arcs.join(frontier.select(F.col("np").alias("ap"), F.col("nm").alias("am")), ANC, "left_semi")
        fired = fired.groupBy(*NODE).agg(F.count(F.lit(1)).alias("got"))
        if waiting is not None:
            fired = waiting.unionByName(fired).groupBy(*NODE).agg(F.sum("got").alias("got"))
        counted = _checkpoint(fired.join(need, NODE).withColumn("ready", F.col("got") == F.col("need")))
        frontier = counted.filter("ready").select(*NODE, F.lit(layer).alias("layer"))
        waiting = counted.filter(~F.col("ready")).select(*NODE, "got")
        if frontier.isEmpty():
            break
        layers.append(frontier)
        if len(layers) >= fold_every:
            # Keep the plan of the placed nodes short however deep the graph is.
            layers = [_checkpoint(_union_all(layers))]
    else:
        raise RuntimeError(f"layers did not finish in {max_rounds} rounds")
    return all_nodes.join(_union_all(layers), NODE, "left")


def chain_totals(arcs: DataFrame, nodes: DataFrame, max_rounds: int = 100_000, fold_every: int = 32) -> DataFrame:
    """Greatest total weight of a chain of predecessors that leads to each node.

    ``nodes`` has columns ``np, nm, weight`` (every node once), ``arcs`` distinct arcs between them. Returns ``np, nm,
    weight, before``: 0 without predecessors, else the greatest ``before + weight`` among them. Nodes on a loop, or
    reachable from one, are left out. Each arc is used once, in the round after its predecessor is settled.
    """
    arcs, nodes = _checkpoint(arcs), _checkpoint(nodes)
    need = _checkpoint(arcs.groupBy(*NODE).agg(F.count(F.lit(1)).alias("need")).join(nodes, NODE))
    frontier = _checkpoint(nodes.join(need, NODE, "left_anti").withColumn("before", F.lit(0.0)))
    settled, waiting = [frontier], None
    for _ in range(max_rounds):
        done = frontier.select(F.col("np").alias("ap"), F.col("nm").alias("am"),
                               (F.col("before") + F.col("weight")).alias("before"))
        fired = arcs.join(done, ANC).select(*NODE, F.lit(1).cast("long").alias("got"), "before")
        fired = (fired if waiting is None else waiting.unionByName(fired)).groupBy(*NODE).agg(
            F.sum("got").alias("got"), F.max("before").alias("before"))
        counted = _checkpoint(fired.join(need, NODE))
        frontier = counted.filter("got = need").select(*NODE, "weight", "before")
        waiting = counted.filter("got < need").select(*NODE, "got", "before")
        if frontier.isEmpty():
            return _union_all(settled)
        settled.append(frontier)
        if len(settled) >= fold_every:
            settled = [_checkpoint(_union_all(settled))]
    raise RuntimeError(f"chains did not end in {max_rounds} rounds")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def descendants(arcs: DataFrame, rounds_per_check: int = 6, max_checks: int = 100_000) -> DataFrame:
    """All nodes that each node leads to by one or more arcs, as bitmaps: ``np, nm, bucket, bits, place``.

    Every node has a number, whose bit stands in one bucket; ``place`` is that number's bit if the row's bucket holds
    it, else NULL. A node has a row for each bucket in which it leads to something. A bit takes the place of a pair, and
    each round sends the bitmaps one arc upwards, so no pairs of nodes are ever made.
    """
    arcs = _checkpoint(arcs.distinct())
    nodes = arcs.select(*NODE).unionByName(arcs.select(F.col("ap").alias("np"), F.col("am").alias("nm"))).distinct()
    nodes = _checkpoint(nodes)
    # As many partitions as buckets, since the numbers of one partition follow each other.
    numbered = nodes.repartition(1 + nodes.count() // _BUCKET_BITS).withColumn("number", F.monotonically_increasing_id() + 1)
    own = _checkpoint(numbered.groupBy(*NODE, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"), F.first("number").alias("number")))
    itself = own.select(*NODE, "bucket", "bits")

    def gathered(reached: DataFrame) -> DataFrame:
        """What the direct followers of each node hold."""
        return arcs.join(reached, NODE).select(F.col("ap").alias("np"), F.col("am").alias("nm"), "bucket", "bits")

    reached, size = itself, 0
    for _ in range(max_checks):
        for _ in range(rounds_per_check):
            reached = gathered(reached).unionByName(itself).groupBy(*NODE, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        reached = _checkpoint(reached)
        before, size = size, reached.agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0
        if size == before:
            break
    else:
        raise RuntimeError(f"reachability did not settle in {max_checks * rounds_per_check} rounds")
    places = own.select(*NODE, "bucket", F.bitmap_bit_position("number").alias("place"))
    return gathered(reached).groupBy(*NODE, "bucket").agg(F.bitmap_or_agg("bits").alias("bits")).join(
        places, [*NODE, "bucket"], "left")


def has_place(bits: Column, place: Column) -> Column:
    """Whether a bitmap holds the bit at ``place``; false for a NULL place."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def reach(arcs: DataFrame, most_arcs: int = walks.MOST_ARCS, compare: bool = True) -> DataFrame:
    """How many other nodes each node leads to by one or more arcs: ``np, nm, total, looped, leads_to``.

    ``looped`` tells whether the node leads to itself. Nodes on loops lead to the same nodes exactly if ``leads_to`` is
    equal; without ``compare`` it may be NULL. Up to ``most_arcs`` arcs, each task walks to its share of the nodes; above
    that, ``descendants`` sends bitmaps along.
    """
    arcs = _checkpoint(arcs.dropna().distinct())
    if arcs.count() <= most_arcs:
        nodes, pairs, count = numbered(arcs)
        return walks.all_reach(pairs, count, compare).join(nodes.withColumnRenamed("number", "start"), "start").select(
            *NODE, "total", "looped", "leads_to")
    own = has_place(F.col("bits"), F.col("place"))
    return descendants(arcs).groupBy(*NODE).agg(
        F.sum(F.bitmap_count("bits") - own.cast("int")).alias("total"), F.max(own).alias("looped"),
        F.array_sort(F.collect_list(F.struct("bucket", F.sha2("bits", 256)))).alias("leads_to"))


def _marked(arcs: DataFrame, turn: int) -> DataFrame:
    """Arcs between nodes that have both predecessors and followers: ``source, target, source_goes, target_goes``.

    The nodes that go can be bridged with no more arcs than they have, and no two of them are neighbours.
    """
    ends = arcs.select(F.col("source").alias("node"), F.lit(0).alias("before"), F.lit(1).alias("after")).unionByName(
        arcs.select(F.col("target").alias("node"), F.lit(1).alias("before"), F.lit(0).alias("after")))
    counts = ends.groupBy("node").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    # Of neighbours that could both go, the higher draw does. Each turn draws anew.
    draw = F.when(F.expr("before * after <= before + after"), F.xxhash64("node", F.lit(turn))).otherwise(F.lit(-2**63))
    draws = counts.filter("before > 0 and after > 0").select("node", draw.alias("draw"))
    for end in ("source", "target"):
        arcs = arcs.join(draws.select(F.col("node").alias(end), F.col("draw").alias(f"{end}_draw")), end)
    going = arcs.select(F.col("source").alias("node"), F.expr("source_draw > target_draw").alias("goes")).unionByName(
        arcs.select(F.col("target").alias("node"), F.expr("target_draw > source_draw").alias("goes")))
    going = going.groupBy("node").agg(F.min("goes").alias("goes")).filter("goes")
    for end in ("source", "target"):
        arcs = arcs.join(going.select(F.col("node").alias(end), F.col("goes").alias(f"{end}_goes")), end, "left")
    return arcs.select("source", "target", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("source_goes", "target_goes")))


def looped(arcs: DataFrame, most_arcs: int = walks.MOST_ARCS, few_arcs: int = 4096) -> DataFrame:
    """Nodes on loops: ``np, nm, looped, leads_to``; ``leads_to`` is equal exactly for nodes that lead to each other.

    The graph is made smaller first. Each turn drops nodes without predecessors or followers, which are on no loop, and
    replaces others by arcs from their predecessors to their followers, which keeps all loops of the rest. It ends at
    ``few_arcs`` arcs, or when less than a tenth of the arcs went. One task searches what is left; if that is more than
    ``most_arcs`` arcs, ``descendants`` does. Then the turns are taken back: a replaced node is on a loop exactly if one of
    its predecessors and one of its followers are the same node or in the same group.
    """
    nodes, pairs, _ = numbered(_checkpoint(arcs.dropna().distinct()))
    left, turns = pairs.filter("source <> target"), []
    size = left.count()
    while size:
        marked = _checkpoint(_marked(left, len(turns)))
        turns.append(marked)
        into = marked.filter("target_goes").select(F.col("target").alias("node"), "source")
        out = marked.filter("source_goes").select(F.col("source").alias("node"), "target")
        bridges = into.join(out, "node").select("source", "target").filter("source <> target")
        left = _checkpoint(marked.filter("not source_goes and not target_goes").select("source", "target").union(bridges).distinct())
        before, size = size, left.count()
        if size <= few_arcs or size > 0.9 * before:
            break
    if size <= most_arcs:
        found = walks.all_loops(left)
    else:
        rest = left.select(F.col("target").alias("np"), F.lit(0).alias("nm"), F.col("source").alias("ap"), F.lit(0).alias("am"))
        found = loop_groups(reach(rest, most_arcs=0)).select(F.col("np").alias("node"), F.col("cp").alias("member"))
    found = _checkpoint(found)
    for marked in reversed(turns):
        ways = marked.filter("target_goes").select(F.col("target").alias("node"), F.col("source").alias("other"), F.lit(1).alias("way"))
        ways = ways.union(marked.filter("source_goes").select("source", "target", F.lit(2)))
        known = found.select(F.col("node").alias("other"), "member")
        ways = ways.join(known, "other", "left").select("node", F.coalesce("member", "other").alias("member"), "way")
        back = ways.groupBy("node", "member").agg(F.bit_or("way").alias("way")).filter("way = 3")
        found = _checkpoint(found.union(back.select("node", "member")))
    found = found.union(found.select("member", "member")).distinct()
    alone = pairs.filter("source = target").select(F.col("source").alias("node")).join(found, "node", "left_anti")
    return found.union(alone.select("node", "node")).join(nodes.withColumnRenamed("number", "node"), "node").select(
        *NODE, F.lit(True).alias("looped"), F.col("member").alias("leads_to"))


def loop_groups(reached: DataFrame) -> DataFrame:
    """Nodes on loops with their group, from ``looped`` or ``reach``: ``np, nm, cp, cm, size``, the smallest member and the number.

    Nodes on loops lead to the same nodes exactly if they lead to each other.
    """
    sets = reached.filter("looped").select(*NODE, "leads_to")
    groups = sets.groupBy("leads_to").agg(F.min(F.struct("np", "nm")).alias("first"), F.count(F.lit(1)).alias("size"))
    return sets.join(groups, "leads_to").select(*NODE, F.col("first.np").alias("cp"), F.col("first.nm").alias("cm"), "size")


def dominators(arcs: DataFrame, rounds_per_check: int = 4, max_checks: int = 100_000) -> DataFrame:
    """The nodes that every path from a node without predecessors to each node passes.

    Returns ``np, nm, gp, gm``: a node and one that all its paths pass, itself included. Nodes that no such path reaches
    are left out. ``arcs`` are distinct arcs without loops of a single node.

    In each round a node keeps what all its reached predecessors have in common. Paths of one more arc count each time,
    so what a node keeps can only shrink once it was reached, and the search ends when nothing changed.
    """
    arcs = _checkpoint(arcs)
    gate = ["gp", "gm"]
    starts = arcs.select(F.col("ap").alias("np"), F.col("am").alias("nm")).distinct().join(arcs, NODE, "left_anti")
    found = starts = _checkpoint(starts.select(*NODE, F.col("np").alias("gp"), F.col("nm").alias("gm")))
    size = (found.count(), 0)
    for _ in range(max_checks):
        for _ in range(rounds_per_check):
            before = found.select(F.col("np").alias("ap"), F.col("nm").alias("am"), *gate)
            # A reached predecessor is in its own set exactly once, so these rows count the predecessors.
            shared = arcs.join(before, ANC).groupBy(*NODE, *gate).agg(
                F.count(F.lit(1)).alias("times"), F.count_if((F.col("gp") == F.col("ap")) & (F.col("gm") == F.col("am"))).alias("own"))
            shared = shared.withColumn("reached", F.sum("own").over(Window.partitionBy(*NODE)))
            kept = shared.filter("times = reached and (gp != np or gm != nm)").select(*NODE, *gate)
            selves = shared.select(*NODE, F.col("np").alias("gp"), F.col("nm").alias("gm")).distinct()
            found = starts.unionByName(kept).unionByName(selves)
        found = _checkpoint(found)
        reached, total = found.agg(F.count_if((F.col("gp") == F.col("np")) & (F.col("gm") == F.col("nm"))), F.count(F.lit(1))).first()
        if (reached, total) == size:
            return found
        size = (reached, total)
    raise RuntimeError(f"dominators did not settle in {max_checks * rounds_per_check} rounds")
