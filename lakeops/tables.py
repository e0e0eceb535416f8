"""Declared schemas of the control tables and a reader for the named Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEY = "process string, module string, sequence int"

SCHEMAS = {
    "catalog_legacy": f"{KEY}, scheduler_job string, job_name string",
    "catalog_target": f"{KEY}, scheduler_job string, job_name string, launcher_job string, project string",
    "runs_target": f"{KEY}, started_at timestamp_ntz, ended_at timestamp_ntz, status string, run_date date",
    "runs_legacy": f"{KEY}, started_at timestamp_ntz, ended_at timestamp_ntz",
    "process_parameters": f"{KEY}, name string, value string",
    "process_edges": f"{KEY}, predecessor_process string, predecessor_module string",
    "launcher_logs": "file_name string, content string",
    "http_logs": "file_name string, content string",
    "landing_lines": "file_name string, line_no long, line binary",
    "run_reports": (f"report_id long, delivery int, run_id long, kind string, {KEY}, event_at timestamp_ntz, "
                    "status string"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one declared table as a stream of its files, be it a single file or a folder of parts.

    A pattern that matches only the table's own path makes Spark's file source take either form.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_path(root, name)[:-1] + "[t]")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema when it has one (no inference, no footer merge)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
