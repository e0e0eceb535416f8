"""Launch payloads and predecessor lists for every catalogued job, computed in one job
for all processes instead of one query per process.

A payload is built from a process's eligible parameters: a JSON array for packaged jobs
(project with a dot), a JSON object for the others. Parameter lists are sorted inside
each group before they are rendered, so the bytes do not depend on partitioning.
Groups are per process key and bounded by its parameter count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from ..sinks import writers
from ..tables import read_table

RUN_DATE_TOKEN = "#RUN_DATE#"
DEFAULT_RUN_DATE = "2024-01-05"
# Names that switch launcher behaviour and are never passed to a job.
RESERVED_JOB_PARAMETERS = ("PRM_TARGET_FLAG_TIMEOUT", "PRM_ENABLE_COEXISTENCE", "PRM_ENABLE_ASYNC_FLAGS")
RESERVED_PIPELINE_PARAMETERS = ("PRM_ENABLE_COEXISTENCE", "PRM_ENABLE_ASYNC_FLAGS")
# Job parameter names: 'PRM' then any one character then anything ('_' is a wildcard).
JOB_PARAMETER_PATTERN = "PRM_%"

KEY = ["process", "module", "sequence"]


def _trimmed(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(F.trim("process").alias("tp"), F.trim("module").alias("tm"), F.col("sequence").alias("ts"),
                     *extra)


def _json_object(entries: Column) -> Column:
    """Compact JSON object of an array of (name, value) structs already sorted and unique by name."""
    return F.to_json(F.map_from_entries(entries))


def _fill_run_date(payload: Column, run_date: str) -> Column:
    return F.replace(payload, F.lit(RUN_DATE_TOKEN), F.lit(run_date))


def job_payloads(catalog: DataFrame, params: DataFrame, run_date: str = DEFAULT_RUN_DATE,
                 requests: DataFrame | None = None) -> DataFrame:
    """Payload of every catalog (process, module, sequence, project) with at least one
    eligible parameter; optionally only for the ``requests`` keys (trimmed match)."""
    eligible = params.filter(F.col("name").like(JOB_PARAMETER_PATTERN) & ~F.col("name").isin(*RESERVED_JOB_PARAMETERS))
    cat = catalog.select(*KEY, "project", F.trim("process").alias("tp"), F.trim("module").alias("tm"),
                         F.col("sequence").alias("ts"))
    if requests is not None:
        cat = cat.join(_trimmed(requests).distinct(), ["tp", "tm", "ts"], "left_semi")
    matches = cat.join(_trimmed(eligible, "name", "value"), ["tp", "tm", "ts"], "inner")
    # One row per name: every value (NULL as empty) for the array form, the greatest for the object form.
    per_name = matches.groupBy(*KEY, "project", "name").agg(
        F.array_sort(F.collect_list(F.coalesce("value", F.lit("")))).alias("values"),
        F.max("value").alias("top"))
    grouped = per_name.groupBy(*KEY, "project").agg(
        F.array_sort(F.collect_list(F.struct("name", "values", "top"))).alias("names"))
    entries = F.array_join(F.flatten(F.transform(
        "names", lambda n: F.transform(n["values"], lambda v: F.concat(n["name"], F.lit("="), v)))), "%")
    as_array = F.to_json(F.array(F.trim("process"), F.trim("module"), F.col("sequence").cast("string"),
                                 F.trim("project"), entries))
    as_object = _json_object(F.transform("names", lambda n: F.struct(n["name"].alias("k"), n["top"].alias("v"))))
    packaged = F.coalesce(F.trim("project").contains("."), F.lit(False))
    payload = F.when(packaged, as_array).otherwise(as_object)
    return grouped.select(*KEY, "project", _fill_run_date(payload, run_date).alias("payload"))


def orchestrator_payloads(params: DataFrame, run_date: str = DEFAULT_RUN_DATE,
                          requests: DataFrame | None = None) -> DataFrame:
    """JSON parameter object per trimmed process key of the parameter table; NULL when the
    key has no eligible parameter. With ``requests`` one row per requested key, an unknown
    key keeping a NULL payload."""
    rows = _trimmed(params, "name", "value")
    per_name = rows.groupBy("tp", "tm", "ts", "name").agg(F.max("value").alias("top"))
    grouped = per_name.groupBy("tp", "tm", "ts").agg(
        F.array_sort(F.collect_list(F.struct("name", "top"))).alias("names"))
    reserved = F.array(*[F.lit(n) for n in RESERVED_PIPELINE_PARAMETERS])
    kept = F.filter("names", lambda n: ~F.array_contains(reserved, n["name"]))
    payload = F.when(F.size(kept) > 0, _json_object(
        F.transform(kept, lambda n: F.struct(n["name"].alias("k"), n["top"].alias("v")))))
    out = grouped.select(F.col("tp").alias("process"), F.col("tm").alias("module"), F.col("ts").alias("sequence"),
                         _fill_run_date(payload, run_date).alias("payload"))
    if requests is not None:
        req = _trimmed(requests).distinct().select(F.col("tp").alias("process"), F.col("tm").alias("module"),
                                                   F.col("ts").alias("sequence"))
        out = req.join(out, KEY, "left")
    return out


def predecessor_lists(catalog: DataFrame, edges: DataFrame, async_flag: int = 1) -> DataFrame:
    """Direct predecessors of every catalog (process, module) joined with ';' in ascending
    order, duplicates kept. Built only when ``async_flag`` is 1, as the launcher needs the
    list only for asynchronous launches; otherwise the result is empty."""
    matches = catalog.select(*KEY).join(edges, KEY, "inner")
    item = F.concat(F.col("predecessor_process"), F.lit("_"), F.col("predecessor_module"))
    lists = matches.groupBy("process", "module").agg(
        F.array_join(F.array_sort(F.collect_list(item)), ";").alias("predecessors"))
    if async_flag != 1:
        lists = lists.filter(F.lit(False))
    return lists


def payload_export(catalog: DataFrame, params: DataFrame, edges: DataFrame,
                   run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One row per job payload with the job name and the predecessor list, keyed for the
    launcher."""
    payloads = job_payloads(catalog, params, run_date)
    names = catalog.groupBy(F.trim("process").alias("tp"), F.trim("module").alias("tm"),
                            F.col("sequence").alias("ts")).agg(F.max(F.trim("job_name")).alias("job_name"))
    keyed = payloads.select("*", F.trim("process").alias("tp"), F.trim("module").alias("tm"),
                            F.col("sequence").alias("ts"))
    with_names = keyed.join(names, ["tp", "tm", "ts"], "left")
    preds = predecessor_lists(catalog, edges, 1)
    out = with_names.join(preds, ["process", "module"], "left")
    return out.select(*KEY, "job_name", "payload", "predecessors")


def write_payload_export(export: DataFrame, path: str) -> None:
    """JSON Lines partitioned by module; NULL fields are left out of the records."""
    writers.json_write(export, path, mode="errorifexists", partition_by=["module"])


# Jobs over a folder of tables ------------------------------------------------------------

def job_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return job_payloads(read_table(spark, root, "catalog_target"), read_table(spark, root, "process_parameters"))


def orchestrator_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return orchestrator_payloads(read_table(spark, root, "process_parameters"))


def predecessor_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return predecessor_lists(read_table(spark, root, "catalog_target"), read_table(spark, root, "process_edges"))


def payload_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Compute the export once (checkpointed), write it for the launcher, return it."""
    export = payload_export(read_table(spark, root, "catalog_target"), read_table(spark, root, "process_parameters"),
                            read_table(spark, root, "process_edges"))
    out_dir = fresh_work_dir(spark, "payload_export")
    export = export.checkpoint(eager=True)
    write_payload_export(export, f"{out_dir}/payloads")
    return export


# DuckDB statements of the same results, over views named after the tables -----------------

PREDECESSOR_LISTS_SQL = """
SELECT c.process, c.module,
       string_agg(e.predecessor_process || '_' || e.predecessor_module, ';'
                  ORDER BY e.predecessor_process || '_' || e.predecessor_module) AS predecessors
FROM catalog_target c
JOIN process_edges e ON c.process = e.process AND c.module = e.module AND c.sequence = e.sequence
GROUP BY 1, 2
"""

ORCHESTRATOR_PAYLOADS_SQL = """
WITH per_name AS (
  SELECT trim(process) AS process, trim(module) AS module, sequence, name, max(value) AS top
  FROM process_parameters GROUP BY 1, 2, 3, 4
), keyed AS (
  SELECT process, module, sequence,
         list(struct_pack(k := name, v := top) ORDER BY name)
           FILTER (WHERE name NOT IN ('PRM_ENABLE_COEXISTENCE', 'PRM_ENABLE_ASYNC_FLAGS')) AS entries
  FROM per_name GROUP BY 1, 2, 3
)
SELECT process, module, sequence,
       CASE WHEN len(coalesce(entries, [])) > 0
            THEN replace(CAST(to_json(map_from_entries(entries)) AS VARCHAR), '#RUN_DATE#', '2024-01-05') END AS payload
FROM keyed
"""

JOB_PAYLOADS_SQL = """
WITH matches AS (
  SELECT c.process, c.module, c.sequence, c.project, p.name, p.value
  FROM catalog_target c
  JOIN process_parameters p
    ON trim(p.process) = trim(c.process) AND trim(p.module) = trim(c.module) AND p.sequence = c.sequence
  WHERE p.name LIKE 'PRM_%'
    AND p.name NOT IN ('PRM_TARGET_FLAG_TIMEOUT', 'PRM_ENABLE_COEXISTENCE', 'PRM_ENABLE_ASYNC_FLAGS')
), per_name AS (
  SELECT process, module, sequence, project, name, max(value) AS top
  FROM matches GROUP BY 1, 2, 3, 4, 5
), objects AS (
  SELECT process, module, sequence, project,
         CAST(to_json(map_from_entries(list(struct_pack(k := name, v := top) ORDER BY name))) AS VARCHAR) AS obj
  FROM per_name GROUP BY 1, 2, 3, 4
), arrays AS (
  SELECT process, module, sequence, project,
         CAST(to_json([trim(process), trim(module), CAST(sequence AS VARCHAR), trim(project),
                       string_agg(name || '=' || coalesce(value, ''), '%' ORDER BY name, coalesce(value, ''))])
              AS VARCHAR) AS arr
  FROM matches GROUP BY 1, 2, 3, 4
)
SELECT o.process, o.module, o.sequence, o.project,
       replace(CASE WHEN coalesce(contains(trim(o.project), '.'), false) THEN a.arr ELSE o.obj END,
               '#RUN_DATE#', '2024-01-05') AS payload
FROM objects o
JOIN arrays a ON a.process = o.process AND a.module = o.module AND a.sequence = o.sequence
             AND a.project IS NOT DISTINCT FROM o.project
"""

PAYLOAD_EXPORT_SQL = f"""
SELECT j.process, j.module, j.sequence, n.job_name, j.payload, pl.predecessors
FROM ({JOB_PAYLOADS_SQL}) j
LEFT JOIN (SELECT trim(process) AS tp, trim(module) AS tm, sequence AS ts, max(trim(job_name)) AS job_name
           FROM catalog_target GROUP BY 1, 2, 3) n
  ON n.tp = trim(j.process) AND n.tm = trim(j.module) AND n.ts = j.sequence
LEFT JOIN ({PREDECESSOR_LISTS_SQL}) pl ON pl.process = j.process AND pl.module = j.module
"""
