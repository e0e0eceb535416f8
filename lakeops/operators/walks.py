"""Walks over a graph of bounded size inside tasks: hops, reachability and waves.

A dependency graph is often thousands of steps deep, so a join for each step takes as many jobs. The graphs here have
numbers for nodes and at most ``MOST_ARCS`` arcs, which take some megabytes. Every task gets a copy and walks
from its own share of the nodes or dates. ``operators.graph`` has joins for graphs above that size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ARCS = 4_000_000
MOST_SHARES = 96
_CELLS = 1 << 26


class Arcs:
    """Arcs between the nodes 0 to ``nodes`` - 1, found by the node they leave."""

    def __init__(self, nodes: int, source: np.ndarray, target: np.ndarray):
        order = np.argsort(source, kind="stable")
        self.nodes, self.source, self.target = nodes, source[order], target[order]
        self.first = np.searchsorted(self.source, np.arange(nodes + 1))

    def leaving(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every arc that leaves one of the nodes ``at``: the place in ``at``, and the node it leads to."""
        counts = self.first[at + 1] - self.first[at]
        place = np.repeat(np.arange(len(at)), counts)
        step = np.arange(len(place)) - np.repeat(np.cumsum(counts) - counts, counts)
        return place, self.target[self.first[at][place] + step]


def hops(arcs: Arcs, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Places in ``starts`` and the nodes first reached from there, for each number of arcs from 1."""
    seen = np.zeros(len(starts) * arcs.nodes, bool)
    origin, at, far = np.arange(len(starts)), starts, 0
    while len(at):
        place, to = arcs.leaving(at)
        pair = origin[place] * arcs.nodes + to
        pair = np.unique(pair[~seen[pair]])
        seen[pair] = True
        origin, at = np.divmod(pair, arcs.nodes)
        far += 1
        if len(at):
            yield origin, at, far


def waves(arcs: Arcs, planned: np.ndarray) -> np.ndarray:
    """Wave of each planned node: 1 + the greatest among its planned predecessors; 0 on a loop, behind one, or unplanned."""
    inside = planned[arcs.source] & planned[arcs.target]
    waiting = np.bincount(arcs.target[inside], minlength=arcs.nodes)
    wave = np.zeros(arcs.nodes, np.int32)
    ready, number = np.flatnonzero(planned & (waiting == 0)), 0
    while len(ready):
        number += 1
        wave[ready] = number
        _, to = arcs.leaving(ready)
        to = to[planned[to]]
        np.subtract.at(waiting, to, 1)
        ready = np.unique(to[waiting[to] == 0])
    return wave


def followers_first(arcs: Arcs) -> list[np.ndarray]:
    """All nodes in steps, each after the nodes that its arcs lead to, as far as loops allow."""
    back = Arcs(arcs.nodes, arcs.target, arcs.source)
    waiting, left = np.diff(arcs.first), np.ones(arcs.nodes, bool)
    ready, steps, oldest = np.flatnonzero(waiting == 0), [], 0
    while True:
        if not len(ready):
            while oldest < arcs.nodes and not left[oldest]:
                oldest += 1
            if oldest == arcs.nodes:
                return steps
            node, passed = oldest, set()
            while node not in passed:  # every node left has an arc to another one left, so this ends on a loop
                passed.add(node)
                ahead = arcs.target[arcs.first[node]:arcs.first[node + 1]]
                node = int(ahead[left[ahead]][0])
            ready = np.array([node])
        steps.append(ready)
        left[ready] = False
        _, to = back.leaving(ready)
        np.subtract.at(waiting, to, 1)
        ready = np.unique(to[(waiting[to] == 0) & left[to]])


def leads_to(arcs: Arcs, steps: list[np.ndarray], low: int, high: int) -> np.ndarray:
    """For every node, bits of those from ``low`` to ``high`` - 1 that it leads to by one or more arcs, 64 in a column."""
    bits = np.zeros((arcs.nodes, -(-(high - low) // 64)), np.uint64)
    own = np.arange(high - low)
    ways = []
    for step in steps:
        place, to = arcs.leaving(step)
        if len(place):
            begins = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            ways.append((step[place[begins]], to, begins))
    changed = True
    while changed:  # one pass more for each loop on the way
        changed = False
        for at, to, begins in ways:
            ahead = bits[to]
            hit = np.flatnonzero((to >= low) & (to < high))
            ahead[hit, own[to[hit] - low] // 64] |= np.uint64(1) << (own[to[hit] - low] % 64).astype(np.uint64)
            now = np.bitwise_or.reduceat(ahead, begins, axis=0)
            changed = changed or not np.array_equal(now, bits[at])
            bits[at] = now
    return bits


def loops(arcs: Arcs) -> np.ndarray:
    """For every node the smallest one among itself and those that it leads to and that lead back to it.

    This is Tarjan's search: it follows every arc once, and a node without a way back to an earlier open one closes a group.
    """
    ahead, end, target = arcs.first[:-1].tolist(), arcs.first[1:].tolist(), arcs.target.tolist()
    entered, earliest, closed = [0] * arcs.nodes, [0] * arcs.nodes, bytearray(arcs.nodes)
    group, opened, clock = np.arange(arcs.nodes), [], 0
    for start in range(arcs.nodes):
        path = [] if entered[start] else [start]
        while path:
            node = path[-1]
            if not entered[node]:
                clock += 1
                entered[node] = earliest[node] = clock
                opened.append(node)
            if ahead[node] < end[node]:
                to = target[ahead[node]]
                if not entered[to]:
                    path.append(to)  # the arc is looked at again on the way back
                    continue
                if not closed[to]:
                    earliest[node] = min(earliest[node], earliest[to])
                ahead[node] += 1
                continue
            path.pop()
            if earliest[node] == entered[node]:
                members = [opened.pop()]
                while members[-1] != node:
                    members.append(opened.pop())
                group[members] = min(members)
                for member in members:
                    closed[member] = 1
    return group


def _shares(nodes: int) -> int:
    return min(MOST_SHARES, 1 + nodes // 64)


def _dealt(arcs: DataFrame, shares: int) -> DataFrame:
    """A copy of the arcs ``source, target`` for every share from 0."""
    every = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    return arcs.select(every.alias("share"), F.col("source").cast("int"), F.col("target").cast("int"))


def _arcs(nodes: int, table: pa.Table) -> Arcs:
    return Arcs(nodes, *(table[c].to_numpy().astype(np.int64) for c in ("source", "target")))


def all_hops(arcs: DataFrame, nodes: int) -> DataFrame:
    """Every pair ``start, node`` joined by a path of one or more arcs, with the fewest ``hops``."""
    shares = _shares(nodes)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        graph, starts = _arcs(nodes, table), np.arange(table["share"][0].as_py(), nodes, shares)
        at_once = max(1, _CELLS // nodes)
        for low in range(0, len(starts), at_once):
            some = starts[low:low + at_once]
            for origin, node, far in hops(graph, some):
                columns = some[origin], node, np.full(len(node), far)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)) for c in columns], ["start", "node", "hops"])

    return _dealt(arcs, shares).groupBy("share").applyInArrow(walk, "start int, node int, hops int")


def all_loops(arcs: DataFrame) -> DataFrame:
    """Nodes on loops of two or more nodes, with the smallest ``member`` of their group: ``node, member``.

    One task walks over all of ``arcs``, so these should be what is left of a graph that was made smaller before.
    """
    def walk(table: pa.Table) -> pa.Table:
        ends = np.concatenate([table[c].to_numpy() for c in ("source", "target")])
        nodes, ends = np.unique(ends, return_inverse=True)
        group = loops(Arcs(len(nodes), *np.split(ends, 2)))
        some = np.flatnonzero(np.bincount(group)[group] > 1)
        return pa.table({"node": nodes[some].astype(np.int32), "member": nodes[group[some]].astype(np.int32)})

    return arcs.select(F.lit(0).alias("share"), "source", "target").groupBy("share").applyInArrow(walk, "node int, member int")


def all_reach(arcs: DataFrame, nodes: int, compare: bool = True) -> DataFrame:
    """How many others each node leads to: ``start, total, looped, leads_to``.

    ``looped`` tells whether it leads to itself. ``leads_to`` is equal for nodes on loops that lead to the same nodes; it is
    NULL without ``compare``, which saves a digest for each node and share.
    """
    shares = _shares(nodes)
    width = max(64, min(4096, -(-nodes // shares // 64) * 64))

    def walk(table: pa.Table) -> pa.Table:
        share, graph = table["share"][0].as_py(), _arcs(nodes, table)
        everything, alone = np.ones(nodes, bool), graph.source == graph.target
        plain = Arcs(nodes, graph.source[~alone], graph.target[~alone])  # a node's arc to itself holds up no order
        turned, steps = Arcs(nodes, plain.target, plain.source), followers_first(plain)
        digests = {}
        if compare:
            # Nodes on longer loops, or between two of them, have no wave from either side.
            looping = (waves(plain, everything) + waves(turned, everything)) == 0
            looping[graph.source[alone]] = True
            digests = {v: hashlib.sha256() for v in np.flatnonzero(looping)}
        total, looped = np.zeros(nodes, np.int64), np.zeros(nodes, bool)
        for low in range(share * width, nodes, shares * width):
            own = np.arange(low, min(nodes, low + width))
            bits = leads_to(graph, steps, low, low + width)
            looped[own] = bits[own, (own - low) // 64] >> ((own - low) % 64).astype(np.uint64) & np.uint64(1)
            total += np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            for v, digest in digests.items():
                digest.update(bits[v].tobytes())
        some = np.flatnonzero(total)
        return pa.table({"start": some.astype(np.int32), "share": np.full(len(some), share, np.int32), "total": (total - looped)[some],
                         "looped": looped[some], "digest": pa.array([digests[v].digest() if v in digests else None for v in some], pa.binary())})

    found = _dealt(arcs, shares).groupBy("share").applyInArrow(walk, "start int, share int, total long, looped boolean, digest binary")
    parts = F.array_sort(F.collect_list(F.when(F.col("digest").isNotNull(), F.struct("share", "digest"))))
    return found.groupBy("start").agg(F.sum("total").alias("total"), F.max("looped").alias("looped"),
                                      (parts if compare else F.lit(None)).alias("leads_to"))


def all_waves(arcs: DataFrame, nodes: int, begun: DataFrame) -> DataFrame:
    """For each ``day`` (a number), the nodes begun on it and all they lead to: ``day, node, wave``.

    ``begun`` has columns ``day, node``. Nodes on a loop or behind one have NULL as their wave.
    """
    shares = _shares(nodes)

    def walk(table: pa.Table, wanted: pa.Table) -> pa.Table:
        graph, out = _arcs(nodes, table), []
        days, begins = (wanted[c].to_numpy() for c in ("day", "node"))
        for day in np.unique(days):
            planned, at = np.zeros(nodes, bool), begins[days == day]
            while len(at):
                planned[at] = True
                _, to = graph.leaving(at)
                at = np.unique(to[~planned[to]])
            node, wave = np.flatnonzero(planned), waves(graph, planned)[planned]
            out.append(pa.table({"day": np.full(len(node), day, np.int32), "node": node.astype(np.int32),
                                 "wave": pa.array(wave, mask=wave == 0)}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int32()) for c in ("day", "node", "wave")})

    wanted = begun.select(F.pmod("day", F.lit(shares)).cast("int").alias("share"), F.col("day").cast("int"), F.col("node").cast("int"))
    return _dealt(arcs, shares).groupBy("share").cogroup(wanted.groupBy("share")).applyInArrow(walk, "day int, node int, wave int")
