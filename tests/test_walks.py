"""Walks over graphs inside tasks: deep chains, loops, missing names, and agreement with the joins for large graphs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from lakeops.operators import graph, walks
from lakeops.plans import dependencies, operations

ARC = "np string, nm string, ap string, am string"
# Made-up arcs: two loops that meet, a node on its own loop, a tail behind them, and nodes without a module.
PAIRS = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "E"), ("E", "D"), ("F", "F"), ("F", "A"), ("E", "G"), ("H", "I"), ("D", "H")]
TANGLE = [(n, "M", a, "M") for n, a in PAIRS] + [("K", None, "A", "M"), ("L", "M", "K", None), ("K", None, "K", None)]


def test_deep_chain_needs_no_rounds(spark):
    arcs = spark.createDataFrame([(f"N{i + 1}", "M", f"N{i}", "M") for i in range(300)], ARC)
    found = graph.path_lengths(arcs, max_rounds=1)
    assert {(r.np, r.ap): r.hops for r in found.collect()} == {(f"N{i}", f"N{j}"): i - j for i in range(301) for j in range(i)}


def test_walked_hops_equal_joined_hops(spark):
    arcs = spark.createDataFrame(TANGLE, ARC)
    assert set(graph.path_lengths(arcs).collect()) == set(graph.path_lengths(arcs, most_arcs=0).collect())


def test_reach_makes_no_bitmap_rows_and_equals_them(spark, monkeypatch):
    arcs = spark.createDataFrame(TANGLE, ARC)
    joined = graph.reach(arcs, most_arcs=0)
    want = {(r.np, r.nm, r.total, r.looped) for r in joined.collect()}, set(graph.loop_groups(joined).collect())
    monkeypatch.delattr(graph, "descendants")
    walked = graph.reach(arcs)
    assert ({(r.np, r.nm, r.total, r.looped) for r in walked.collect()}, set(graph.loop_groups(walked).collect())) == want


def test_loops_are_found_without_bitmap_rows(spark, monkeypatch):
    monkeypatch.delattr(graph, "descendants")
    edges = spark.createDataFrame(TANGLE, "process string, module string, predecessor_process string, predecessor_module string")
    assert {r.process: r.size for r in dependencies.dependency_cycles(edges).collect()} == {"A": 3, "B": 3, "C": 3, "D": 2, "E": 2, "F": 1}


def test_loops_are_found_without_a_copy_of_the_graph_for_each_share(spark, monkeypatch):
    monkeypatch.delattr(walks, "_dealt")
    edges = spark.createDataFrame(TANGLE, "process string, module string, predecessor_process string, predecessor_module string")
    assert {(r.process, r.cycle_id) for r in dependencies.dependency_cycles(edges).collect()} == {
        ("A", "A_M"), ("B", "A_M"), ("C", "A_M"), ("D", "D_M"), ("E", "D_M"), ("F", "F_M")}


def test_a_smaller_graph_keeps_all_loops(spark):
    # Made-up graphs: one of long loops with side arcs, and a denser tangle that cannot shrink to nothing.
    for seed, nodes, arcs, most_arcs in ((1, 60, 75, walks.MOST_ARCS), (3, 30, 90, walks.MOST_ARCS), (3, 30, 90, 0)):
        draw = random.Random(seed)
        rows = {(f"N{draw.randrange(nodes):02}", "M", f"N{draw.randrange(nodes):02}", "M") for _ in range(arcs)}
        tangle = spark.createDataFrame(sorted(rows), ARC)
        want = set(graph.loop_groups(graph.reach(tangle)).collect())
        assert len(want) > 2
        assert set(graph.loop_groups(graph.looped(tangle, most_arcs, few_arcs=0)).collect()) == want


def test_search_for_loops_equals_reachability():
    draw = random.Random(7)
    for nodes in (1, 5, 12, 30):
        for _ in range(20):
            ends = np.array([[draw.randrange(nodes) for _ in range(int(nodes * 1.3))] for _ in range(2)], np.int64)
            leads = np.eye(nodes, dtype=bool)
            leads[ends[0], ends[1]] = True
            for _ in range(5):  # paths of up to 32 arcs
                leads = leads @ leads
            assert walks.loops(walks.Arcs(nodes, *ends)).tolist() == (leads & leads.T).argmax(axis=1).tolist()


def test_recovery_plan_needs_no_rounds_and_equals_them(spark, monkeypatch):
    days = [(dt.date(2024, 1, d), p, m, s) for d, p, m, s in (
        (1, "F", "M", "FAILED"), (2, "I", "M", "ABORTED"), (2, "H", "M", "SUCCESS"), (3, "K", None, "FAILED"), (4, "ALONE", "M", "FAILED"))]
    runs = spark.createDataFrame(days, "run_date date, process string, module string, status string")
    edges = spark.createDataFrame(TANGLE, "process string, module string, predecessor_process string, predecessor_module string")
    want = set(operations.recovery_plan(runs, edges, most_arcs=0).collect())
    monkeypatch.delattr(operations, "_plans_by_rounds")
    assert set(operations.recovery_plan(runs, edges).collect()) == want and len(want) > 5
