"""Catalog audits for a platform migration: sizes, duplicate definitions up to letter
case, definition changes between platforms, job-name lookup and parameter appends.

The catalogs are small next to the run history; their joins run as ordinary equi-joins
that adaptive execution turns into broadcasts at run time when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from ..sinks import writers
from ..functions.keys import simple_upper
from ..operators.names import near_names
from ..tables import read_table

KEY = ["process", "module", "sequence"]
LEGACY_ORIGIN = "catalog_legacy"
TARGET_ORIGIN = "catalog_target"
ALL_COLUMNS = ["process", "module", "sequence", "scheduler_job", "job_name", "launcher_job", "project"]

# Switch parameters appended for every requested process: (name, value).
SWITCH_PARAMETERS = (("PRM_ENABLE_COEXISTENCE", "0"), ("PRM_ENABLE_ASYNC_FLAGS", "1"))


def _upper_key(df: DataFrame) -> DataFrame:
    return df.select(simple_upper(F.col("process")).alias("process_upper"), simple_upper(F.col("module")).alias("module_upper"), "sequence")


def duplicate_keys(catalog: DataFrame, origin: str) -> DataFrame:
    """Keys defined more than once ignoring letter case (untrimmed), with the number of rows."""
    groups = _upper_key(catalog).groupBy("process_upper", "module_upper", "sequence").agg(
        F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1).select(F.lit(origin).alias("origin"), "*")


def duplicate_definitions(catalog: DataFrame, origin: str) -> DataFrame:
    """Every row of a process that has a duplicate key up to letter case, including that
    process's rows that are not duplicates themselves."""
    dup_processes = duplicate_keys(catalog, origin).select("process_upper").distinct()
    rows = catalog.join(dup_processes, simple_upper(catalog["process"]) == dup_processes["process_upper"], "left_semi")
    cols = [F.col(c) if c in catalog.columns else F.lit(None).cast("string").alias(c) for c in ALL_COLUMNS]
    return rows.select(F.lit(origin).alias("origin"), *cols)


def catalog_row_counts(legacy: DataFrame, target: DataFrame) -> DataFrame:
    def counts(df: DataFrame, origin: str) -> DataFrame:
        return df.agg(F.lit(origin).alias("origin"), F.count(F.lit(1)).alias("rows"),
                      F.count_distinct(*[F.col(k) for k in KEY]).alias("distinct_keys"))
    return counts(legacy, LEGACY_ORIGIN).unionByName(counts(target, TARGET_ORIGIN))


def catalog_migration_diff(legacy: DataFrame, target: DataFrame) -> DataFrame:
    """Every pairing of a legacy and a target row of the same exact key where the scheduler
    code or the job name differs (NULL equal to NULL)."""
    lg = legacy.select(*KEY, F.col("scheduler_job").alias("legacy_scheduler_job"),
                       F.col("job_name").alias("legacy_job_name"))
    tg = target.select(*KEY, F.col("scheduler_job").alias("target_scheduler_job"),
                       F.col("job_name").alias("target_job_name"))
    pairs = lg.join(tg, KEY, "inner")
    sched = ~F.col("legacy_scheduler_job").eqNullSafe(F.col("target_scheduler_job"))
    job = ~F.col("legacy_job_name").eqNullSafe(F.col("target_job_name"))
    return pairs.select(*KEY, "legacy_scheduler_job", "target_scheduler_job", "legacy_job_name", "target_job_name",
                        sched.alias("scheduler_job_differs"), job.alias("job_name_differs")).filter(
        F.col("scheduler_job_differs") | F.col("job_name_differs"))


def job_name_lookup(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Trimmed job name of every requested (trimmed process, trimmed module, sequence);
    one output row per matching catalog row, none for an unknown request."""
    req = requests.select(F.trim("process").alias("process"), F.trim("module").alias("module"), "sequence").distinct()
    cat = catalog.select(F.trim("process").alias("process"), F.trim("module").alias("module"), "sequence",
                         F.trim("job_name").alias("job_name"))
    return cat.join(req, KEY, "left_semi").select(*KEY, "job_name")


def job_name_lookup_from_runs(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Job names of every key that ran. The distinct run keys are found with a partial
    aggregation first, so the run history is reduced before any shuffle."""
    requests = runs.select(F.trim("process").alias("process"), F.trim("module").alias("module"), "sequence").distinct()
    return job_name_lookup(catalog, requests)


def switch_parameter_rows(requests: DataFrame) -> DataFrame:
    """Two switch rows per distinct requested key, both produced by one DataFrame."""
    keys = requests.select(*KEY).distinct()
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(v).alias("value")) for n, v in SWITCH_PARAMETERS])
    return keys.select(*KEY, F.inline(pairs))


def append_switch_parameters(parameters_path: str, requests: DataFrame) -> None:
    """Append the switch rows for ``requests`` to the parameter dataset at ``parameters_path``
    in one write: the job commits all new files together or none, with no duplicate check."""
    writers.append_write(switch_parameter_rows(requests), parameters_path)


def renamed_processes(legacy: DataFrame, target: DataFrame, most_edits: int = 2) -> DataFrame:
    """Keys on one platform only whose process names are at most ``most_edits`` edits apart, with equal module and sequence."""
    def keys(catalog: DataFrame) -> DataFrame:
        return catalog.select(*(simple_upper(F.trim(c)).alias(c) for c in ("process", "module")), "sequence").distinct()

    old, new = keys(legacy), keys(target)
    key = ["process", "module", "sequence"]
    return near_names(old.join(new, key, "left_anti"), new.join(old, key, "left_anti"), "process", ["module", "sequence"],
                      most_edits).select("module", "sequence", F.col("process").alias("legacy_process"),
                                         F.col("other").alias("target_process"), "edits")


# Jobs over a folder of tables ------------------------------------------------------------

def duplicate_definitions_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_definitions(read_table(spark, root, "catalog_legacy"), LEGACY_ORIGIN).unionByName(
        duplicate_definitions(read_table(spark, root, "catalog_target"), TARGET_ORIGIN))


def catalog_duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(read_table(spark, root, "catalog_legacy"), LEGACY_ORIGIN).unionByName(
        duplicate_keys(read_table(spark, root, "catalog_target"), TARGET_ORIGIN))


def catalog_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_row_counts(read_table(spark, root, "catalog_legacy"), read_table(spark, root, "catalog_target"))


def catalog_migration_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_migration_diff(read_table(spark, root, "catalog_legacy"), read_table(spark, root, "catalog_target"))


def job_name_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return job_name_lookup_from_runs(read_table(spark, root, "catalog_target"), read_table(spark, root, "runs_target"))


def switch_parameters_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the parameter table to a fresh dataset, append the switches for every target
    catalog key in one write, and read the whole table back."""
    path = f"{fresh_work_dir(spark, 'parameters')}/process_parameters"
    writers.parquet_write(read_table(spark, root, "process_parameters"), path)
    append_switch_parameters(path, read_table(spark, root, "catalog_target"))
    return spark.read.schema("process string, module string, sequence int, name string, value string").parquet(path)


def renamed_processes_job(spark: SparkSession, root: str) -> DataFrame:
    return renamed_processes(read_table(spark, root, "catalog_legacy"), read_table(spark, root, "catalog_target"))


# DuckDB statements of the same results, over views named after the tables -----------------

CATALOG_DUPLICATE_KEYS_SQL = """
SELECT 'catalog_legacy' AS origin, upper(process) AS process_upper, upper(module) AS module_upper, sequence,
       count(*) AS copies
FROM catalog_legacy GROUP BY 2, 3, 4 HAVING count(*) > 1
UNION ALL
SELECT 'catalog_target', upper(process), upper(module), sequence, count(*)
FROM catalog_target GROUP BY 2, 3, 4 HAVING count(*) > 1
"""

DUPLICATE_DEFINITIONS_SQL = """
WITH definitions AS (
  FROM catalog_legacy SELECT 'catalog_legacy' AS origin, *, NULL::VARCHAR AS launcher_job, NULL::VARCHAR AS project
  UNION ALL BY NAME
  FROM catalog_target SELECT 'catalog_target' AS origin, *
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY origin, upper(process), upper(module), sequence) AS copies
  FROM definitions
)
SELECT origin, process, module, sequence, scheduler_job, job_name, launcher_job, project
FROM counted
QUALIFY max(copies) OVER (PARTITION BY origin, upper(process)) > 1
"""

CATALOG_ROW_COUNTS_SQL = """
SELECT 'catalog_legacy' AS origin, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT process, module, sequence FROM catalog_legacy)) AS distinct_keys
FROM catalog_legacy
UNION ALL
SELECT 'catalog_target', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT process, module, sequence FROM catalog_target))
FROM catalog_target
"""

CATALOG_MIGRATION_DIFF_SQL = """
SELECT l.process, l.module, l.sequence, l.scheduler_job AS legacy_scheduler_job,
       t.scheduler_job AS target_scheduler_job, l.job_name AS legacy_job_name, t.job_name AS target_job_name,
       l.scheduler_job IS DISTINCT FROM t.scheduler_job AS scheduler_job_differs,
       l.job_name IS DISTINCT FROM t.job_name AS job_name_differs
FROM catalog_legacy l JOIN catalog_target t
  ON l.process = t.process AND l.module = t.module AND l.sequence = t.sequence
WHERE l.scheduler_job IS DISTINCT FROM t.scheduler_job OR l.job_name IS DISTINCT FROM t.job_name
"""

JOB_NAME_LOOKUP_SQL = """
WITH req AS (SELECT DISTINCT trim(process) AS process, trim(module) AS module, sequence FROM runs_target)
SELECT r.process, r.module, r.sequence, trim(c.job_name) AS job_name
FROM req r JOIN catalog_target c
  ON trim(c.process) = r.process AND trim(c.module) = r.module AND c.sequence = r.sequence
"""

SWITCH_PARAMETERS_APPEND_SQL = """
SELECT process, module, sequence, name, value FROM process_parameters
UNION ALL
SELECT process, module, sequence, s.name, s.value
FROM (SELECT DISTINCT process, module, sequence FROM catalog_target) k,
     (VALUES ('PRM_ENABLE_COEXISTENCE', '0'), ('PRM_ENABLE_ASYNC_FLAGS', '1')) s(name, value)
"""

RENAMED_PROCESSES_SQL = """
WITH old AS (SELECT DISTINCT upper(trim(process)) AS process, upper(trim(module)) AS module, sequence FROM catalog_legacy),
new AS (SELECT DISTINCT upper(trim(process)) AS process, upper(trim(module)) AS module, sequence FROM catalog_target)
SELECT o.module, o.sequence, o.process AS legacy_process, n.process AS target_process,
       CAST(levenshtein(o.process, n.process) AS INTEGER) AS edits
FROM (SELECT * FROM old EXCEPT SELECT * FROM new) o
JOIN (SELECT * FROM new EXCEPT SELECT * FROM old) n ON n.module = o.module AND n.sequence = o.sequence
WHERE levenshtein(o.process, n.process) <= 2
"""
