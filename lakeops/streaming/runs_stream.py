"""Streaming views of the run history: daily status counts that late rows keep updating,
and hourly start counts closed by a watermark.

Both read the run history as a stream of arriving Parquet files from a folder and keep
their progress and aggregation state in a checkpoint folder, so a restarted query
resumes from the last committed batch without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import normalised_status, utc_clock, utc_instant, whole_hour
from ..session import fresh_work_dir
from ..tables import SCHEMAS, read_table, stream_table


def run_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The target run history arriving as Parquet files in ``folder``."""
    reader = (spark.readStream.schema(SCHEMAS["runs_target"]).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def daily_status_counts(runs: DataFrame) -> DataFrame:
    """Runs per business date and normalised status (NULL status is its own group)."""
    return runs.groupBy("run_date", normalised_status().alias("status")).agg(F.count(F.lit(1)).alias("runs"))


def maintain_daily_status(runs: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep ``table_path`` equal to the counts over every row seen so far.

    Complete mode with the state in ``checkpoint``: each batch rewrites the small result
    table (one row per date and status), so replaying a batch after a restart writes the
    same table again.
    """
    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (daily_status_counts(runs).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint).foreachBatch(publish)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def hourly_starts(runs: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Runs per start hour, emitted once the watermark (latest start seen minus
    ``lateness``) passes the hour's end; rows older than the watermark are dropped.

    A watermark needs instants, so the clock times are taken as UTC and turned back afterwards.
    """
    timed = runs.withColumn("event_time", utc_instant("started_at"))
    windows = timed.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("runs"))
    return windows.select(utc_clock(F.col("window.start")).alias("hour_start"),
                          utc_clock(F.col("window.end")).alias("hour_end"), "runs")


def late_rows_report(counted: DataFrame, runs: DataFrame) -> DataFrame:
    """Closed hours with the rows the stream counted, all rows of that hour in the
    history, and how many arrived too late to be counted. An hour whose rows were all late
    has none counted; hours after the last closed one are still open and left out."""
    total = runs.groupBy(whole_hour("started_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("runs_total"))
    last_closed = counted.agg(F.max("hour_start").cast("string")).first()[0]
    closed = total.filter(F.col("hour_start") <= F.lit(last_closed).cast("timestamp_ntz"))
    runs_counted = F.coalesce("runs", F.lit(0).cast("bigint"))
    return closed.join(counted.drop("hour_end"), "hour_start", "left").select(
        "hour_start", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
        runs_counted.alias("runs_counted"), "runs_total", (F.col("runs_total") - runs_counted).alias("late_rows"))


# Jobs over a folder of tables ------------------------------------------------------------

def runs_stream_daily_status_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_work_dir(spark, "runs_daily_status")
    maintain_daily_status(stream_table(spark, root, "runs_target"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def late_run_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_work_dir(spark, "late_runs")
    query = (hourly_starts(stream_table(spark, root, "runs_target")).writeStream.outputMode("append")
             .format("parquet").option("path", f"{out}/hours").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    counted = spark.read.schema("hour_start timestamp_ntz, hour_end timestamp_ntz, runs bigint").parquet(f"{out}/hours")
    return late_rows_report(counted, read_table(spark, root, "runs_target"))


# DuckDB statement of the final table, over views named after the tables --------------------

RUNS_STREAM_DAILY_STATUS_SQL = """
SELECT run_date, upper(trim(status)) AS status, count(*) AS runs
FROM runs_target
GROUP BY 1, 2
"""
