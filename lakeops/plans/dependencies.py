"""Dependency analysis of the process graph: dangling predecessors, ancestors, blast
radius, launch waves and loops.

Nodes are exact (process, module) pairs; the sequence is not part of a node. The path
computations are in ``operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..tables import read_table


def dangling_predecessors(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct edge rows whose predecessor matches no (process, module) of the catalog,
    with the number of times each occurs."""
    defined = catalog.select(F.col("process").alias("predecessor_process"),
                             F.col("module").alias("predecessor_module")).distinct()
    cols = ["process", "module", "sequence", "predecessor_process", "predecessor_module"]
    counted = edges.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.join(defined, ["predecessor_process", "predecessor_module"], "left_anti").select(*cols, "copies")


def upstream_closure(edges: DataFrame) -> DataFrame:
    """Every (node, ancestor) pair with the shortest number of hops."""
    closure = graph.path_lengths(graph.arcs_from_edges(edges))
    return closure.select(F.col("np").alias("process"), F.col("nm").alias("module"),
                          F.col("ap").alias("ancestor_process"), F.col("am").alias("ancestor_module"),
                          F.col("hops").cast("int"))


def downstream_impact(edges: DataFrame) -> DataFrame:
    """For every node that starts an arc: distinct direct successors and all distinct nodes
    reachable from it, itself excluded."""
    arcs = graph.arcs_from_edges(edges)
    direct = arcs.groupBy(F.col("ap").alias("np"), F.col("am").alias("nm")).agg(F.count(F.lit(1)).alias("direct"))
    total = graph.reach(arcs, compare=False).select(*graph.NODE, "total")
    return direct.join(total, graph.NODE).select(F.col("np").alias("process"), F.col("nm").alias("module"), "direct", "total")


def dependency_cycles(edges: DataFrame) -> DataFrame:
    """Nodes in a loop group with the group's id (smallest member ``process_module``) and size."""
    groups = graph.loop_groups(graph.looped(graph.arcs_from_edges(edges)))
    return groups.select(F.col("np").alias("process"), F.col("nm").alias("module"),
                         F.concat(F.col("cp"), F.lit("_"), F.col("cm")).alias("cycle_id"), "size")


def launch_waves(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Earliest launch wave of every node: 0 without predecessors, else one more than its
    latest predecessor; NULL on a loop or downstream of one.

    Nodes are the catalog's (process, module) pairs and both ends of every arc. The waves
    come from peeling the graph layer by layer (``graph.peel_layers``): a node gets its
    wave in the round its last predecessor got one, and the nodes never placed are exactly
    those on a loop or reachable from one. No path closure is built.
    """
    arcs = graph.arcs_from_edges(edges)
    nodes = catalog.select(F.col("process").alias("np"), F.col("module").alias("nm"))
    layered = graph.peel_layers(arcs, nodes)
    return layered.select(F.col("np").alias("process"), F.col("nm").alias("module"),
                          F.col("layer").cast("int").alias("wave"))


# Jobs over a folder of tables ------------------------------------------------------------

def dangling_predecessors_job(spark: SparkSession, root: str) -> DataFrame:
    return dangling_predecessors(read_table(spark, root, "process_edges"), read_table(spark, root, "catalog_target"))


def upstream_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return upstream_closure(read_table(spark, root, "process_edges"))


def downstream_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return downstream_impact(read_table(spark, root, "process_edges"))


def dependency_cycles_job(spark: SparkSession, root: str) -> DataFrame:
    return dependency_cycles(read_table(spark, root, "process_edges"))


def launch_waves_job(spark: SparkSession, root: str) -> DataFrame:
    return launch_waves(read_table(spark, root, "process_edges"), read_table(spark, root, "catalog_target"))


# DuckDB statements of the same results, over views named after the tables -----------------

DANGLING_PREDECESSORS_SQL = """
SELECT process, module, sequence, predecessor_process, predecessor_module, count(*) AS copies
FROM process_edges e
WHERE NOT EXISTS (SELECT 1 FROM catalog_target c
                  WHERE c.process = e.predecessor_process AND c.module = e.predecessor_module)
GROUP BY 1, 2, 3, 4, 5
"""

# Shortest hops between every (node, ancestor) pair, by breadth-first recursion.
_CLOSURE_CTE = """
WITH RECURSIVE arcs AS (
  SELECT DISTINCT process AS np, module AS nm, predecessor_process AS ap, predecessor_module AS am
  FROM process_edges
), paths(np, nm, ap, am, hops) USING KEY (np, nm, ap, am) AS (
  SELECT np, nm, ap, am, 1 FROM arcs
  UNION
  SELECT p.np, p.nm, a.ap, a.am, p.hops + 1
  FROM paths p JOIN arcs a ON a.np = p.ap AND a.nm = p.am
  LEFT JOIN recurring.paths old ON old.np = p.np AND old.nm = p.nm AND old.ap = a.ap AND old.am = a.am
  WHERE old.hops IS NULL
), closure AS (
  SELECT np, nm, ap, am, min(hops) AS hops FROM paths GROUP BY 1, 2, 3, 4
)
"""

UPSTREAM_CLOSURE_SQL = _CLOSURE_CTE + """
SELECT np AS process, nm AS module, ap AS ancestor_process, am AS ancestor_module, CAST(hops AS INTEGER) AS hops
FROM closure
"""

DOWNSTREAM_IMPACT_SQL = _CLOSURE_CTE + """
, direct AS (SELECT ap, am, count(*) AS direct FROM arcs GROUP BY 1, 2)
SELECT d.ap AS process, d.am AS module, d.direct,
       count(c.np) FILTER (WHERE NOT (c.np = d.ap AND c.nm = d.am)) AS total
FROM direct d LEFT JOIN closure c ON c.ap = d.ap AND c.am = d.am
GROUP BY 1, 2, 3
"""

DEPENDENCY_CYCLES_SQL = _CLOSURE_CTE + """
, loops AS (SELECT np, nm FROM closure WHERE np = ap AND nm = am),
members AS (
  SELECT c.np, c.nm, c.ap, c.am
  FROM closure c
  JOIN loops l ON l.np = c.np AND l.nm = c.nm
  JOIN closure back ON back.np = c.ap AND back.nm = c.am AND back.ap = c.np AND back.am = c.nm
), ranked AS (
  SELECT np, nm, ap, am, row_number() OVER (PARTITION BY np, nm ORDER BY ap, am) AS r,
         count(*) OVER (PARTITION BY np, nm) AS size
  FROM members
)
SELECT np AS process, nm AS module, ap || '_' || am AS cycle_id, size
FROM ranked WHERE r = 1
"""

# Layer peeling by recursion: a node is placed once every one of its predecessors is.
LAUNCH_WAVES_SQL = """
WITH RECURSIVE arcs AS (
  SELECT DISTINCT process AS np, module AS nm, predecessor_process AS ap, predecessor_module AS am FROM process_edges
), nodes AS (
  SELECT process AS np, module AS nm FROM catalog_target
  UNION SELECT np, nm FROM arcs
  UNION SELECT ap, am FROM arcs
), need AS (
  SELECT np, nm, count(*) AS need FROM arcs GROUP BY 1, 2
), placed(np, nm, wave) USING KEY (np, nm) AS (
  SELECT n.np, n.nm, 0 FROM nodes n
  WHERE NOT EXISTS (SELECT 1 FROM need WHERE need.np = n.np AND need.nm = n.nm)
  UNION
  SELECT a.np, a.nm, max(p.wave) + 1
  FROM arcs a
  JOIN recurring.placed p ON p.np = a.ap AND p.nm = a.am
  JOIN need d ON d.np = a.np AND d.nm = a.nm
  WHERE NOT EXISTS (SELECT 1 FROM recurring.placed q WHERE q.np = a.np AND q.nm = a.nm)
  GROUP BY a.np, a.nm, d.need
  HAVING count(*) = d.need
)
SELECT n.np AS process, n.nm AS module, CAST(p.wave AS INTEGER) AS wave
FROM nodes n LEFT JOIN placed p ON p.np = n.np AND p.nm = n.nm
"""
