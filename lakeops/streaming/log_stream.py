"""Continuous ingestion of launcher log files into the run-record table.

The file source remembers which files it has taken and the Parquet file sink records
which batches it has committed, both in the checkpoint folder; together they give
exactly-once appends: a query stopped and started again takes each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.logs import RUN_LOG_RECORDS_SQL, run_log_records
from ..session import fresh_work_dir
from ..tables import SCHEMAS, stream_table

RECORD_SCHEMA = ("file_name string, process string, module string, sequence int, job_name string, run_date date, "
                 "started_at timestamp_ntz, ended_at timestamp_ntz, status string, status_code int, run_type string, "
                 "return_codes map<string,int>, exit_code int")


def ingest_log_files(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                     file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Take every log file that has arrived in ``folder`` and append its record; returns
    when all arrived files are in the table."""
    reader = (spark.readStream.schema(SCHEMAS["launcher_logs"]).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    append_records(reader.parquet(folder), table_path, checkpoint)


def append_records(logs: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append the record of every log in the stream that is not in the table yet."""
    query = (run_log_records(logs).writeStream.outputMode("append").format("parquet")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_records(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path)


def log_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_work_dir(spark, "log_stream")
    append_records(stream_table(spark, root, "launcher_logs"), f"{out}/records", f"{out}/checkpoint")
    return read_records(spark, f"{out}/records")


# DuckDB statement of the final table, over views named after the tables: every file's
# run record, once.
LOG_STREAM_INGEST_SQL = RUN_LOG_RECORDS_SQL
