"""Payload rendering, predecessor lists, and the graph operators against brute force on
small made-up graphs with loops, repeated arcs and dangling nodes."""

from __future__ import annotations

import collections
import json
import random

from lakeops.plans import dependencies, payloads

CAT = "process string, module string, sequence int, scheduler_job string, job_name string, launcher_job string, project string"
PAR = "process string, module string, sequence int, name string, value string"
EDGE = "process string, module string, sequence int, predecessor_process string, predecessor_module string"


def test_job_payload_forms(spark):
    params = spark.createDataFrame([("P ", "M", 1, "PRM_A", "1"), ("P", "M ", 1, "PRM_D", "#RUN_DATE#"),
                                    ("P", "M", 1, "PRMX1", 'q"\\é'), ("P", "M", 1, "OTHER", "x"),
                                    ("P", "M", 1, "PRM_ENABLE_COEXISTENCE", "1"), ("P", "M", 1, "PRM_A", "0"),
                                    ("P", "M", 1, "PRM_N", None)], PAR)
    packaged = spark.createDataFrame([("P", "M", 1, None, "J", None, "pkg.main")], CAT)
    row = payloads.job_payloads(packaged, params, "2024-01-05").collect()[0]
    assert row.payload == ('["P","M","1","pkg.main","PRMX1=q\\"\\\\é%PRM_A=0%PRM_A=1%PRM_D=2024-01-05%PRM_N="]')
    notebook = spark.createDataFrame([("P", "M", 1, None, "J", None, " notebook ")], CAT)
    row = payloads.job_payloads(notebook, params, "2024-01-05").collect()[0]
    assert json.loads(row.payload) == {"PRMX1": 'q"\\é', "PRM_A": "1", "PRM_D": "2024-01-05", "PRM_N": None}
    assert row.payload.startswith('{"PRMX1":') and " " not in row.payload


def test_payloads_do_not_depend_on_partitioning(spark, sf_small):
    from lakeops.tables import read_table
    cat = read_table(spark, sf_small, "catalog_target")
    par = read_table(spark, sf_small, "process_parameters")
    one = sorted(payloads.job_payloads(cat.coalesce(1), par.coalesce(1)).collect())
    many = sorted(payloads.job_payloads(cat.repartition(7), par.repartition(5, "name")).collect())
    assert one == many
    for r in one:
        json.loads(r.payload)


def test_orchestrator_payload_and_requests(spark):
    params = spark.createDataFrame([("P", "M", 1, "PRMX1", "a"), ("P", "M", 1, "OTHER", "b"),
                                    ("Q", "M", 1, "PRM_ENABLE_ASYNC_FLAGS", "1")], PAR)
    requests = spark.createDataFrame([("P", "M", 1), ("Z", "M", 9)], "process string, module string, sequence int")
    got = {r.process: r.payload for r in payloads.orchestrator_payloads(params, "2024-01-05", requests).collect()}
    assert got == {"P": '{"OTHER":"b","PRMX1":"a"}', "Z": None}
    alone = {r.process: r.payload for r in payloads.orchestrator_payloads(params).collect()}
    assert alone["Q"] is None


def test_predecessor_lists_keep_duplicates(spark):
    cat = spark.createDataFrame([("A", "M", 1, None, None, None, None), ("A", "M", 2, None, None, None, None)], CAT)
    edges = spark.createDataFrame([("A", "M", 1, "U", "M"), ("A", "M", 2, "U", "M"), ("A", "M", 2, "B", "X")], EDGE)
    assert [tuple(r) for r in payloads.predecessor_lists(cat, edges).collect()] == [("A", "M", "B_X;U_M;U_M")]
    assert payloads.predecessor_lists(cat, edges, async_flag=0).count() == 0


def _random_edges(seed: int, nodes: int = 12, arcs: int = 22):
    rng = random.Random(seed)
    names = [(f"P{i}", "M" if i % 3 else "N") for i in range(nodes)]
    rows = []
    for _ in range(arcs):
        a, b = rng.choice(names), rng.choice(names)
        rows.append((b[0], b[1], rng.randint(1, 2), a[0], a[1]))
    rows.append(rows[0])
    return rows


def _bfs_closure(rows):
    succ = collections.defaultdict(set)
    for p, m, _, pp, pm in rows:
        succ[(pp, pm)].add((p, m))
    out = {}
    for start in list(succ):
        frontier, dist = [start], {}
        d = 0
        while frontier:
            d += 1
            nxt = []
            for x in frontier:
                for y in succ[x]:
                    if y not in dist:
                        dist[y] = d
                        nxt.append(y)
            frontier = nxt
        for node, hops in dist.items():
            out[(node[0], node[1], start[0], start[1])] = hops
    return out, succ


def test_closure_impact_and_cycles_match_brute_force(spark):
    for seed in (1, 2, 3):
        rows = _random_edges(seed)
        edges = spark.createDataFrame(rows, EDGE)
        expected, succ = _bfs_closure(rows)
        got = {(r.process, r.module, r.ancestor_process, r.ancestor_module): r.hops
               for r in dependencies.upstream_closure(edges).collect()}
        assert got == expected
        impact = {(r.process, r.module): (r.direct, r.total) for r in dependencies.downstream_impact(edges).collect()}
        starts = {node: targets for node, targets in succ.items() if targets}
        assert set(impact) == set(starts)
        for node, targets in starts.items():
            reach = {(n[0], n[1]) for (n0, n1, a0, a1), _ in expected.items() for n in [(n0, n1)]
                     if (a0, a1) == node and n != node}
            assert impact[node] == (len(targets), len(reach))
        on_loop = {(k[0], k[1]) for k in expected if (k[0], k[1]) == (k[2], k[3])}
        cycles = {(r.process, r.module): (r.cycle_id, r.size) for r in dependencies.dependency_cycles(edges).collect()}
        assert set(cycles) == on_loop
        for node in on_loop:
            members = {m for m in on_loop if (node[0], node[1], m[0], m[1]) in expected
                       and (m[0], m[1], node[0], node[1]) in expected}
            first = min(members)
            assert cycles[node] == (f"{first[0]}_{first[1]}", len(members))


def test_launch_waves_match_brute_force(spark):
    for seed in (4, 5):
        rows = _random_edges(seed, nodes=14, arcs=16)
        edges = spark.createDataFrame(rows, EDGE)
        cat = spark.createDataFrame([("LONE", "M", 1, None, None, None, None)], CAT)
        closure, succ = _bfs_closure(rows)
        preds = collections.defaultdict(set)
        for p, m, _, pp, pm in rows:
            preds[(p, m)].add((pp, pm))
        nodes = {("LONE", "M")} | set(preds) | {a for s in preds.values() for a in s}
        loops = {(k[0], k[1]) for k in closure if (k[0], k[1]) == (k[2], k[3])}
        tainted = loops | {(k[0], k[1]) for k in closure if (k[2], k[3]) in loops}
        wave = {}

        def w(n):
            if n in tainted:
                return None
            if n not in wave:
                wave[n] = 0 if not preds[n] else 1 + max(w(p) for p in preds[n])
            return wave[n]
        expected = {n: w(n) for n in nodes}
        got = {(r.process, r.module): r.wave for r in dependencies.launch_waves(edges, cat).collect()}
        assert got == expected


def test_dangling_predecessors_counts_copies(spark):
    cat = spark.createDataFrame([("A", "M", 1, None, None, None, None)], CAT)
    edges = spark.createDataFrame([("A", "M", 1, "OLD_1", "LOAD"), ("A", "M", 1, "OLD_1", "LOAD"),
                                   ("A", "M", 1, "A", "M"), ("A", "M", 1, "a", "M")], EDGE)
    got = sorted(tuple(r) for r in dependencies.dangling_predecessors(edges, cat).collect())
    assert got == [("A", "M", 1, "OLD_1", "LOAD", 2), ("A", "M", 1, "a", "M", 1)]


def test_launch_waves_on_a_long_chain(spark):
    from lakeops.operators import graph
    # Made-up chain N0 <- N1 <- ... <- N10 plus a side loop hanging off N5.
    rows = [(f"N{i}", "M", 1, f"N{i - 1}", "M") for i in range(1, 11)]
    rows += [("L1", "M", 1, "N5", "M"), ("L2", "M", 1, "L1", "M"), ("L1", "M", 1, "L2", "M"), ("L3", "M", 1, "L2", "M")]
    edges = spark.createDataFrame(rows, EDGE)
    arcs = graph.arcs_from_edges(edges)
    nodes = arcs.select(*graph.NODE)
    got = {(r.np, r.nm): r.layer for r in graph.peel_layers(arcs, nodes, fold_every=3).collect()}
    assert {k: v for k, v in got.items() if k[0].startswith("N")} == {(f"N{i}", "M"): i for i in range(11)}
    assert got[("L1", "M")] is None and got[("L2", "M")] is None and got[("L3", "M")] is None
