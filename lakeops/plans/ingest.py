"""Restartable load of the raw target run history into a clean table.

Rows that break an integrity rule go to a quarantine table with their reason; valid rows
get a normalised status, lose exact repeats and are written partitioned by business
date. Each load replaces both tables whole, so a stop-and-restart ends with the same tables,
and a run that a changed catalog makes valid, or invalid, stands in one of them only.

Before each write the rows are rebalanced by the partition column (a ``REBALANCE`` hint):
every task then writes the files of a few business dates instead of one file per date,
and adaptive execution splits a date that holds a large share of the rows into several
tasks of the advisory size while merging small dates. The exact-repeat removal runs
before the rebalance, so a split date can never hold a repeat in two tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import normalised_status
from ..session import fresh_work_dir
from ..tables import SCHEMAS, read_table
from .runs import RUN_HISTORY_VALIDATE_SQL, validate_runs

RUN_COLUMNS = ["process", "module", "sequence", "started_at", "ended_at", "status", "run_date"]


def clean_runs(validated: DataFrame) -> DataFrame:
    """Valid rows with the normalised status, exact repeats kept once."""
    valid = validated.filter(F.col("reason").isNull())
    return valid.select(*[normalised_status().alias("status") if c == "status" else F.col(c) for c in RUN_COLUMNS]
                        ).dropDuplicates(RUN_COLUMNS)


def ingest_runs(runs: DataFrame, catalog: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Validate, quarantine, clean and write. Safe to run again after a stop."""
    validated = validate_runs(runs, catalog)
    quarantine = validated.filter(F.col("reason").isNotNull()).hint("rebalance", "reason")
    quarantine.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("reason").parquet(quarantine_path)
    clean = clean_runs(validated).hint("rebalance", "run_date")
    clean.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run_date").parquet(clean_path)


def run_history_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_work_dir(spark, "run_history")
    ingest_runs(read_table(spark, root, "runs_target"), read_table(spark, root, "catalog_target"),
                f"{out}/clean", f"{out}/quarantine")
    return spark.read.schema(SCHEMAS["runs_target"]).parquet(f"{out}/clean").select(*RUN_COLUMNS)


# DuckDB statement of the clean table, over views named after the tables -------------------

RUN_HISTORY_INGEST_SQL = f"""
SELECT DISTINCT process, module, sequence, started_at, ended_at, upper(trim(status)) AS status, run_date
FROM ({RUN_HISTORY_VALIDATE_SQL})
WHERE reason IS NULL
"""
