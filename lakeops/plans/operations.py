"""Running the batch: the plan of the batch window, what can be launched now, and what caused each failure.

A node is a (process, module) pair, trimmed of spaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import FAILED_STATUSES, FINISHED_STATUSES, elapsed_seconds, normalised_status
from ..operators import graph, walks
from ..session import checkpoint_root
from ..tables import read_table

READINESS_DAY = dt.date(2024, 3, 15)


def _node(process: str = "process", module: str = "module", names: tuple[str, str] = ("np", "nm")) -> list:
    return [F.trim(process).alias(names[0]), F.trim(module).alias(names[1])]


def _arcs(edges: DataFrame) -> DataFrame:
    """Distinct arcs between trimmed nodes: ``np, nm`` and its direct predecessor ``ap, am``."""
    return edges.select(*_node(), *_node("predecessor_process", "predecessor_module", ("ap", "am"))).distinct()


def batch_critical_path(edges: DataFrame, catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Earliest start and finish of every node by its usual run time, and the longest chain through it.

    The times are NULL for nodes on a loop or behind one, which can never start in order.
    """
    arcs = _arcs(edges)
    nodes = catalog.select(*_node()).union(arcs.select("np", "nm")).union(arcs.select("ap", "am")).distinct()
    usual = runs.filter("ended_at >= started_at").groupBy(*_node()).agg(F.avg(elapsed_seconds()).alias("mean_s"))
    checkpoint_root(edges.sparkSession)
    nodes = nodes.join(usual, graph.NODE, "left").select(
        "np", "nm", F.coalesce("mean_s", F.lit(0.0)).alias("weight")).checkpoint()
    starts = graph.chain_totals(arcs, nodes).checkpoint()
    # The same walk over the turned arcs gives the longest chain behind each node.
    turned = arcs.join(starts.select("np", "nm"), graph.NODE, "left_semi").select(
        F.col("ap").alias("np"), F.col("am").alias("nm"), F.col("np").alias("ap"), F.col("nm").alias("am"))
    behind = graph.chain_totals(turned, starts.select("np", "nm", "weight")).select(
        "np", "nm", F.col("before").alias("after"))
    times = starts.join(behind, graph.NODE).select("np", "nm", "before", "after")
    finish = F.col("before") + F.col("weight")
    return nodes.join(times, graph.NODE, "left").select(
        F.col("np").alias("process"), F.col("nm").alias("module"), F.col("weight").alias("duration_s"),
        F.col("before").alias("earliest_start_s"), finish.alias("earliest_finish_s"),
        (finish + F.col("after")).alias("chain_s"))


def launch_readiness(catalog: DataFrame, edges: DataFrame, runs: DataFrame, day: dt.date) -> DataFrame:
    """State of every catalogued node on one business date: done, started, ready or blocked, and by what."""
    ran = runs.filter(F.col("run_date") == F.lit(day)).groupBy(*_node()).agg(
        F.coalesce(F.max(normalised_status() == "SUCCESS"), F.lit(False)).alias("done"))
    done = ran.filter("done").select(F.col("np").alias("ap"), F.col("nm").alias("am"), "done")
    text = F.when(F.col("done").isNull(), F.concat_ws("_", "ap", "am"))
    waits = _arcs(edges).join(done, graph.ANC, "left").groupBy(*graph.NODE).agg(
        F.count(F.lit(1)).alias("predecessors"), F.array_sort(F.collect_list(text)).alias("missing"))
    nodes = catalog.select(*_node()).distinct().join(ran, graph.NODE, "left").join(waits, graph.NODE, "left")
    state = (F.when(F.col("done"), "done").when(F.col("done").isNotNull(), "started")
             .when(F.coalesce(F.size("missing"), F.lit(0)) <= 0, "ready").otherwise("blocked"))
    return nodes.withColumn("state", state).select(
        F.col("np").alias("process"), F.col("nm").alias("module"), "state",
        F.coalesce("predecessors", F.lit(0)).alias("predecessors"),
        F.when(F.col("state") == "blocked", F.array_join("missing", ";")).alias("waiting_for"))


def failure_root_causes(runs: DataFrame, edges: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """Every failed node of every business date with the failures upstream that started it, and the fewest hops.

    Roots spread along the arcs between failed nodes, one hop a round; a pair found before is not followed again.
    A failed node with only loops upstream has NULL as its root.
    """
    checkpoint_root(runs.sparkSession)
    status = normalised_status()
    node = ["run_date", *graph.NODE]
    failed = runs.groupBy("run_date", *_node()).agg(
        F.max(status.isin(*FAILED_STATUSES)).alias("failed"), F.max(status == "SUCCESS").alias("succeeded")).filter(
        "failed and not succeeded").select(*node).checkpoint()
    arcs = _arcs(edges).filter("np != ap or nm != am").join(failed, graph.NODE).join(
        failed.toDF("run_date", "ap", "am"), ["run_date", *graph.ANC]).select(*node, *graph.ANC).checkpoint()
    found = failed.join(arcs, node, "left_anti").select(
        *node, F.col("np").alias("root_process"), F.col("nm").alias("root_module"), F.lit(0).alias("hops")).checkpoint()
    pair = [*node, "root_process", "root_module"]
    newest = found
    for hops in range(1, max_rounds):
        reached = newest.select("run_date", F.col("np").alias("ap"), F.col("nm").alias("am"), "root_process", "root_module")
        newest = arcs.join(reached, ["run_date", *graph.ANC]).select(*pair).distinct().join(
            found, pair, "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
        if newest.isEmpty():
            break
        found = found.union(newest)
        if hops % 16 == 0:
            found = found.checkpoint()
    else:
        raise RuntimeError(f"causes did not settle in {max_rounds} rounds")
    return failed.join(found, node, "left").select(
        "run_date", F.col("np").alias("process"), F.col("nm").alias("module"), "root_process", "root_module", "hops")


def recovery_plan(runs: DataFrame, edges: DataFrame, rounds_per_check: int = 8, most_arcs: int = walks.MOST_ARCS) -> DataFrame:
    """For every business date its failed nodes and all that depend on them, in waves to launch one after the other.

    Up to ``most_arcs`` arcs, each task plans its share of the dates. For larger graphs all dates are planned in rounds of joins.
    """
    checkpoint_root(runs.sparkSession)
    status = normalised_status()
    ran = runs.groupBy("run_date", *_node()).agg(
        F.max(status.isin(*FAILED_STATUSES)).alias("failed"), F.max(status == "SUCCESS").alias("succeeded")).select(
        "run_date", *graph.NODE, F.expr("failed is true and succeeded is not true").alias("failed")).checkpoint()
    arcs = _arcs(edges).filter("np != ap or nm != am").checkpoint()
    failed = ran.filter("failed and run_date is not null")
    if arcs.count() <= most_arcs:
        nodes, pairs, count = graph.numbered(arcs, failed)
        own = nodes.filter("side = 0").select(F.col("np").alias("_p"), F.col("nm").alias("_m"), F.col("number").alias("node"))
        begun = failed.join(own, F.col("np").eqNullSafe(F.col("_p")) & F.col("nm").eqNullSafe(F.col("_m"))).select(
            F.unix_date("run_date").alias("day"), "node")
        plans = walks.all_waves(pairs, count, begun).join(nodes.withColumnRenamed("number", "node"), "node").select(
            F.date_from_unix_date("day").alias("run_date"), *graph.NODE, "wave")
    else:
        plans = _plans_by_rounds(failed, arcs, rounds_per_check)
    reason = F.when(F.col("failed"), "failed").when(F.col("failed").isNotNull(), "repeat").otherwise("blocked")
    return plans.join(ran, ["run_date", *graph.NODE], "left").select(
        "run_date", F.col("np").alias("process"), F.col("nm").alias("module"), reason.alias("reason"), "wave")


def _plans_by_rounds(failed: DataFrame, arcs: DataFrame, rounds_per_check: int) -> DataFrame:
    """The nodes of every date's plan with their waves: ``run_date, np, nm, wave``.

    Sixty-four dates stand in the bits of one number, so all dates are planned at once and a node has a row for each
    two months. First the failures spread along the arcs. Then each round keeps waiting, of a node's planned dates, those
    on which a predecessor still waited; the wave counts these rounds, and what waits for ever hangs on a loop.
    """
    slot = [*graph.NODE, "block"]
    day = F.unix_date("run_date")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64)))
    failed = failed.groupBy(*graph.NODE, F.floor(day / 64).alias("block")).agg(F.bit_or(bit).alias("dates")).checkpoint()

    def passed_on(state: DataFrame, dates: Column) -> DataFrame:
        ahead = state.select(F.col("np").alias("ap"), F.col("nm").alias("am"), "block", dates.alias("dates")).filter("dates != 0")
        return arcs.join(ahead, graph.ANC).select(*slot, "dates")

    planned, size, before = failed, 0, -1
    while size != before:
        for _ in range(rounds_per_check):
            planned = passed_on(planned, F.col("dates")).union(failed).groupBy(*slot).agg(F.bit_or("dates").alias("dates"))
        planned = planned.checkpoint()
        before, size = size, planned.agg(F.sum(F.bit_count("dates"))).first()[0]

    waits = planned.select(*slot, F.array("dates").alias("waits"))
    last = F.element_at("waits", -1)
    size, before = 0, -1
    while size != before:
        # Each round reads the last one twice, so it is stored every time.
        waits = passed_on(waits, last).unionByName(waits, allowMissingColumns=True).groupBy(*slot).agg(
            F.max("waits").alias("waits"), F.coalesce(F.bit_or("dates"), F.lit(0)).alias("held")).filter("waits is not null").select(
            *slot, F.concat("waits", F.array(F.get("waits", F.lit(0)).bitwiseAND(F.col("held")))).alias("waits")).checkpoint()
        before, size = size, waits.agg(F.sum(F.bit_count(last))).first()[0]

    place = F.col("place")
    rounds = F.size(F.filter("waits", lambda dates: F.getbit(dates, place) == 1))
    rows = waits.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63)))).filter(F.getbit(F.get("waits", F.lit(0)), place) == 1)
    return rows.select(F.date_from_unix_date((F.col("block") * 64 + place).cast("int")).alias("run_date"), *graph.NODE,
                       F.when(F.getbit(last, place) == 0, rounds).alias("wave"))


def single_points_of_failure(edges: DataFrame) -> DataFrame:
    """For every node, how many others can only be reached through it, and the nearest node that it depends on so itself."""
    arcs = _arcs(edges).filter("np != ap or nm != am")
    passed = graph.dominators(arcs)
    nodes = _arcs(edges).select("np", "nm").union(_arcs(edges).select("ap", "am")).distinct()
    others = passed.filter("np != gp or nm != gm")
    gated = others.groupBy(F.col("gp").alias("np"), F.col("gm").alias("nm")).agg(F.count(F.lit(1)).alias("gated"))
    # Of the nodes that gate one, the nearest is gated by all the others.
    depth = passed.groupBy(F.col("np").alias("gp"), F.col("nm").alias("gm")).agg(F.count(F.lit(1)).alias("depth"))
    nearest = others.join(depth, ["gp", "gm"]).groupBy(*graph.NODE).agg(F.max_by(F.struct("gp", "gm"), "depth").alias("gate"))
    return nodes.join(nearest, graph.NODE, "left").join(gated, graph.NODE, "left").select(
        F.col("np").alias("process"), F.col("nm").alias("module"), F.col("gate.gp").alias("gate_process"),
        F.col("gate.gm").alias("gate_module"), F.coalesce("gated", F.lit(0)).alias("gated"))


def failure_influence(edges: DataFrame, runs: DataFrame, tolerance: float = 1e-10, rounds_per_check: int = 5) -> DataFrame:
    """Share of failed runs of every node, and how much failure reaches it through its predecessors.

    A node passes on half of its own failure rate and influence. The influences are found by repetition: what is still
    missing halves in each round, and never exceeds the last round's change.
    """
    checkpoint_root(edges.sparkSession)
    arcs = _arcs(edges).filter("np != ap or nm != am").checkpoint()
    status = normalised_status()
    rates = runs.filter(status.isin(*FINISHED_STATUSES)).groupBy(*_node()).agg(
        F.avg(status.isin(*FAILED_STATUSES).cast("int")).alias("failure_rate"))
    nodes = _arcs(edges).select("np", "nm").union(_arcs(edges).select("ap", "am")).distinct().join(
        rates, graph.NODE, "left").fillna(0.0, ["failure_rate"])
    reached = nodes.withColumn("influence", F.lit(0.0)).withColumn("change", F.lit(1.0)).checkpoint()
    while (reached.agg(F.max("change")).first()[0] or 0.0) > tolerance:
        for _ in range(rounds_per_check):
            passed = reached.select(F.col("np").alias("ap"), F.col("nm").alias("am"),
                                    ((F.col("failure_rate") + F.col("influence")) / 2).alias("passed"))
            arriving = arcs.join(passed, graph.ANC).groupBy(*graph.NODE).agg(F.avg("passed").alias("arriving"))
            now = F.coalesce("arriving", F.lit(0.0))
            reached = reached.join(arriving, graph.NODE, "left").select(
                *graph.NODE, "failure_rate", now.alias("influence"), F.abs(now - F.col("influence")).alias("change"))
        reached = reached.checkpoint()
    return reached.select(F.col("np").alias("process"), F.col("nm").alias("module"), "failure_rate", "influence")


# Jobs over a folder of tables ------------------------------------------------------------

def batch_critical_path_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_critical_path(*(read_table(spark, root, t) for t in ("process_edges", "catalog_target", "runs_target")))


def launch_readiness_job(spark: SparkSession, root: str, day: dt.date = READINESS_DAY) -> DataFrame:
    return launch_readiness(*(read_table(spark, root, t) for t in ("catalog_target", "process_edges", "runs_target")), day)


def failure_root_causes_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_root_causes(*(read_table(spark, root, t) for t in ("runs_target", "process_edges")))


def single_points_of_failure_job(spark: SparkSession, root: str) -> DataFrame:
    return single_points_of_failure(read_table(spark, root, "process_edges"))


def failure_influence_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_influence(read_table(spark, root, "process_edges"), read_table(spark, root, "runs_target"))


def recovery_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return recovery_plan(read_table(spark, root, "runs_target"), read_table(spark, root, "process_edges"))
