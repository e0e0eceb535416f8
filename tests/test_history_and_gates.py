"""Time joins, gates, influence, renamed names and step patterns against plain Python readings of the same rules."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from lakeops.operators.names import near_names
from lakeops.plans import ingest, operations, sales, step_patterns
from lakeops.plans.logs import run_log_records, run_step_durations
from lakeops.streaming import run_reports
from lakeops.tables import SCHEMAS, read_table

from .helpers import assert_same_rows

DAY = dt.datetime(2024, 1, 1)


def moments(dice: random.Random, n: int) -> list:
    return [DAY + dt.timedelta(minutes=dice.choice([dice.randrange(200), dice.randrange(300_000)])) for _ in range(n)]


def edge_table(spark, arcs):
    return spark.createDataFrame([(n, "M ", i, p, "M") for i, (p, n) in enumerate(arcs)], SCHEMAS["process_edges"])


def test_gates_match_removing_each_node(spark):
    dice = random.Random(4)
    arcs = [(f"n{a:02}", f"n{b:02}") for a, b in ((dice.randrange(40), dice.randrange(3, 40)) for _ in range(55))]
    arcs += [("n01", "n50"), ("n50", "n51"), ("n51", "n52"), ("n52", "n51"), ("l1", "l2"), ("l2", "l1"), ("l2", "l3"), ("s", "s")]
    after = defaultdict(set)
    for a, b in arcs:
        if a != b:
            after[a].add(b)
    nodes = {n for arc in arcs for n in arc}
    starts = nodes - {b for of in after.values() for b in of}

    def reach(without=None):
        seen, todo = set(), [s for s in starts if s != without]
        while todo:
            node = todo.pop()
            if node not in seen:
                seen.add(node)
                todo += [b for b in after[node] if b != without]
        return seen

    gates = {g: reach() - reach(g) - {g} for g in nodes if g in reach()}
    want = []
    for n in nodes:
        above = [g for g in gates if n in gates[g]]
        nearest = next((g for g in above if all(g in gates[o] for o in above if o != g)), None)
        want.append((n, "M", nearest, nearest and "M", len(gates.get(n, ()))))
    assert any(w[4] > 3 for w in want)
    assert_same_rows(operations.single_points_of_failure(edge_table(spark, arcs)).collect(), want)


def test_influence_solves_its_equations(spark, sf_small):
    rows = operations.failure_influence_job(spark, sf_small).collect()
    nodes = {(r.process, r.module): r for r in rows}
    before = defaultdict(set)
    for e in read_table(spark, sf_small, "process_edges").collect():
        node, ahead = (e.process.strip(" "), e.module.strip(" ")), (e.predecessor_process.strip(" "), e.predecessor_module.strip(" "))
        assert node in nodes and ahead in nodes
        if node != ahead:
            before[node].add(ahead)
    for node, row in nodes.items():
        arriving = [(nodes[p].failure_rate + nodes[p].influence) / 2 for p in before[node]]
        assert abs(row.influence - (sum(arriving) / len(arriving) if arriving else 0)) < 1e-9
    assert len(nodes) == len(rows) and max(r.influence for r in rows) > 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_names_match_all_comparisons(spark):
    names = ["".join(p) for n in range(5) for p in itertools.product("aé", repeat=n)] + ["FIN_RATES", "FIN_RATS_", "IFN_RATES", "N_RATES"]
    table = spark.createDataFrame([(n, g) for n in names for g in (1, 2)], "name string, g int")
    found = near_names(table, table.where("g = 1"), "name", ["g"], 2).collect()
    want = [(1, a, b, edits(a, b)) for a in names for b in names if edits(a, b) <= 2]
    assert Counter(tuple(r) for r in found) == Counter(want)


def test_step_patterns_match_all_subsequences(spark, sf_small):
    logs = read_table(spark, sf_small, "launcher_logs")
    steps = defaultdict(list)
    for row in run_step_durations(logs).orderBy("position").collect():
        steps[row.file_name].append(row.step)
    codes = {r.file_name: r.exit_code for r in run_log_records(logs).collect()}
    counts, failed = Counter(), Counter()
    for name, order in steps.items():
        for pattern in {p for n in range(1, len(order) + 1) for p in itertools.combinations(order, n)}:
            counts[pattern] += 1
            failed[pattern] += codes[name] != 0
    frequent = {p: n for p, n in counts.items() if 10 * n >= len(steps)}
    covered = {(p[:i] + p[i + 1:], n) for p, n in frequent.items() for i in range(len(p))}
    want = [(">".join(p), n, failed[p]) for p, n in frequent.items() if len(p) > 1 and (p, n) not in covered]
    assert want
    assert_same_rows(step_patterns.step_patterns(logs).collect(), want)
    assert step_patterns.step_patterns(logs.where(F.lit(False))).collect() == []


def test_recovery_plan_matches_a_walk_over_each_date(spark, sf_small):
    runs, edges = (read_table(spark, sf_small, t) for t in ("runs_target", "process_edges"))
    statuses = defaultdict(set)
    for r in runs.select("run_date", "process", "module", "status").distinct().collect():
        statuses[r.run_date, r.process.strip(" "), r.module.strip(" ")].add((r.status or "").strip(" ").upper())
    after, before = defaultdict(set), defaultdict(set)
    for e in edges.collect():
        node, ahead = (e.process.strip(" "), e.module.strip(" ")), (e.predecessor_process.strip(" "), e.predecessor_module.strip(" "))
        if node != ahead:
            after[ahead].add(node)
            before[node].add(ahead)
    want = []
    for date in {d for d, _, _ in statuses}:
        failed = {(p, m) for (d, p, m), s in statuses.items() if d == date and s & {"FAILED", "ABORTED"} and "SUCCESS" not in s}
        plan, todo = set(), list(failed)
        while todo:
            node = todo.pop()
            if node not in plan:
                plan.add(node)
                todo += after[node]
        wave, number = {}, 1
        while ready := [n for n in plan if n not in wave and all(b in wave for b in before[n] & plan)]:
            wave.update(dict.fromkeys(ready, number))
            number += 1
        want += [(date, *n, "failed" if n in failed else "repeat" if (date, *n) in statuses else "blocked", wave.get(n)) for n in plan]
    assert_same_rows(operations.recovery_plan(runs, edges).collect(), want)


def test_retention_counts_customers_once_a_month(spark):
    day = dt.date
    # Invented for the test: a month without orders, repeated lines, amounts that are all missing.
    lines = [("a", day(2024, 1, 5), 10.0), ("a", day(2024, 1, 5), 10.0), ("b", day(2024, 1, 31), None), ("a", day(2024, 3, 1), 5.0),
             ("b", day(2025, 1, 1), None), ("c", day(2024, 3, 9), 2.0), (None, day(2024, 3, 9), 2.0), ("d", None, 1.0)]
    found = sales.customer_retention(spark.createDataFrame(lines, "customer_id string, order_date date, net_amount double"))
    assert found.schema.simpleString() == ("struct<cohort_month:date,order_month:date,months_later:int,cohort_customers:bigint,"
                                           "customers:bigint,retention:double,net_sales:double>")
    assert_same_rows(found.collect(), [
        (day(2024, 1, 1), day(2024, 1, 1), 0, 2, 2, 1.0, 20.0), (day(2024, 1, 1), day(2024, 3, 1), 2, 2, 1, 0.5, 5.0),
        (day(2024, 1, 1), day(2025, 1, 1), 12, 2, 1, 0.5, 0.0), (day(2024, 3, 1), day(2024, 3, 1), 0, 1, 1, 1.0, 2.0)])


def test_a_changed_catalog_moves_runs_between_the_tables(spark, sf_tiny, tmp_path):
    runs, catalog = read_table(spark, sf_tiny, "runs_target"), read_table(spark, sf_tiny, "catalog_target")
    clean, quarantine = f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    rows = [ingest.ingest_runs(runs, known, clean, quarantine) or (spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count())
            for known in (catalog, catalog.where("module = 'LOAD'"), catalog)]
    assert rows[0] == rows[2] and rows[1][0] < rows[0][0] and rows[1][1] > rows[0][1]


def test_reports_without_a_time_still_close_a_run(spark, tmp_path):
    rows = [(1, 1, 7, "START", "p", "m", 1, None, None), (2, 1, 7, "END", "p", "m", 1, DAY, "SUCCESS")]
    spark.createDataFrame(rows, SCHEMAS["run_reports"]).write.parquet(f"{tmp_path}/run_reports.parquet")
    assert run_reports.run_report_pairing_job(spark, str(tmp_path)).first().state == "closed"
