"""A table of runs kept from start and end reports that arrive apart, late, twice or out of order.

Each batch adds one partial row for each run it reports on, in a folder of its own; reading the table merges the
partial rows. Least start, greatest end and the last end's status do not depend on the order of merging or on
repeats, so a batch that runs again after a stop replaces its folder and changes nothing, and no state is held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import normalised_status
from ..session import fresh_work_dir
from ..tables import stream_table

RUN = ["run_id", "process", "module", "sequence"]
PARTIAL_SCHEMA = ("run_id long, process string, module string, sequence int, started_at timestamp_ntz, "
                  "last_end struct<event_at: timestamp_ntz, status: string>, started boolean, batch long")


def partial_runs(reports: DataFrame) -> DataFrame:
    """What a set of reports says of each run: its least start, and its last end with the status."""
    ended = F.struct("event_at", normalised_status().alias("status"))
    return reports.filter(F.col("kind").isin("START", "END")).groupBy(*RUN).agg(
        F.min(F.when(F.col("kind") == "START", F.col("event_at"))).alias("started_at"),
        F.max(F.when(F.col("kind") == "END", ended)).alias("last_end"), F.max(F.col("kind") == "START").alias("started"))


def pair_reports(reports: DataFrame, table_path: str, checkpoint: str) -> None:
    """Take every report in the stream that is not in the table yet; returns when all have been taken."""
    def add(batch: DataFrame, number: int) -> None:
        partial_runs(batch).write.mode("overwrite").parquet(f"{table_path}/batch={number}")

    reports.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def read_runs(spark: SparkSession, table_path: str) -> DataFrame:
    """The runs reported so far: closed, open (no end yet) or lost_start (an end only)."""
    runs = spark.read.schema(PARTIAL_SCHEMA).parquet(table_path).groupBy(*RUN).agg(
        F.min("started_at").alias("started_at"), F.max("last_end").alias("last_end"), F.max("started").alias("started"))
    state = F.when(F.col("last_end").isNull(), "open").when(F.col("started"), "closed").otherwise("lost_start")
    return runs.select(*RUN, "started_at", F.col("last_end.event_at").alias("ended_at"),
                       F.col("last_end.status").alias("status"), state.alias("state"))


def run_report_pairing_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_work_dir(spark, "run_reports")
    pair_reports(stream_table(spark, root, "run_reports"), f"{out}/runs", f"{out}/checkpoint")
    return read_runs(spark, f"{out}/runs")
