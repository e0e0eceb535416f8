"""Alerts for runs that were reported as started but not as ended within a time limit, from reports read as a stream.

Time is told by the reports: after each delivery the clock shows the latest event so far. Each batch writes its alerts
and what it leaves behind into folders of its own: ``open`` holds the runs that still wait for their end, ``settled``
the names of those that ended or were reported, and ``clock`` the time. A batch reads only earlier batches' folders and
replaces its own, so one that runs again after a stop neither loses nor repeats an alert. Only the runs still open are
carried from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from ..tables import stream_table

LIMIT_HOURS = 24
RUN = ["run_id", "process", "module", "sequence"]
_RUN_SCHEMA = "run_id long, process string, module string, sequence int"
_OPEN_SCHEMA = f"{_RUN_SCHEMA}, first struct<delivery: int, started_at: timestamp_ntz>, ended int"
ALERT_SCHEMA = f"{_RUN_SCHEMA}, started_at timestamp_ntz, delivery int"


def _reported(reports: DataFrame) -> DataFrame:
    """Per run: its start in the lowest delivery, and the lowest delivery with an end."""
    return reports.groupBy(*RUN).agg(
        F.min(F.when(F.col("kind") == "START", F.struct("delivery", F.col("event_at").alias("started_at")))).alias("first"),
        F.min(F.when(F.col("kind") == "END", F.col("delivery"))).alias("ended"))


def _judged(runs: DataFrame, clocks: DataFrame, limit_hours: int) -> DataFrame:
    """Add ``alert``: the first delivery at or after the start's by which the limit had passed, unless an end came by then.

    ``clocks`` has one row for each delivery of a batch. They go to every task as one array.
    """
    due = F.col("first.started_at") + F.make_dt_interval(hours=F.lit(limit_hours))
    ticks = clocks.agg(F.array_sort(F.collect_list(F.struct("delivery", "clock")))).scalar()
    passed = F.get(F.filter("ticks", lambda tick: (tick["delivery"] >= F.col("first.delivery")) & (tick["clock"] >= due)), 0)["delivery"]
    return runs.withColumn("ticks", ticks).withColumn("alert", F.when(F.col("ended").isNull() | (passed < F.col("ended")), passed)).drop("ticks")


def raise_alerts(reports: DataFrame, path: str, checkpoint: str, limit_hours: int = LIMIT_HOURS) -> None:
    """Take every report of the stream that was not taken yet; returns when all have been taken."""
    def take(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("kind").isin("START", "END"))
        clocks = rows.groupBy("delivery").agg(F.max("event_at").alias("clock"))
        runs = _reported(rows)
        if number:
            earlier = f"batch={number - 1}"
            clocks = clocks.unionByName(spark.read.schema("delivery int, clock timestamp_ntz").parquet(f"{path}/clock/{earlier}"))
            settled = spark.read.schema(f"{_RUN_SCHEMA}, batch long").parquet(f"{path}/settled").where(F.col("batch") < number)
            runs = runs.join(settled, RUN, "left_anti").unionByName(
                spark.read.schema(_OPEN_SCHEMA).parquet(f"{path}/open/{earlier}")).groupBy(*RUN).agg(
                F.min("first").alias("first"), F.min("ended").alias("ended"))
        so_far = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)  # one row for each delivery
        clocks = clocks.withColumn("clock", F.max("clock").over(so_far))
        clocks.orderBy(F.desc("delivery")).limit(1).write.mode("overwrite").parquet(f"{path}/clock/batch={number}")
        judged = _judged(runs, clocks, limit_hours).persist()
        done = F.col("alert").isNotNull() | F.col("ended").isNotNull()
        judged.where("alert is not null").select(*RUN, "first.started_at", F.col("alert").alias("delivery")).write.mode(
            "overwrite").parquet(f"{path}/alerts/batch={number}")
        judged.where(done).select(*RUN).write.mode("overwrite").parquet(f"{path}/settled/batch={number}")
        judged.where(~done).select(*RUN, "first", "ended").write.mode("overwrite").parquet(f"{path}/open/batch={number}")
        judged.unpersist()

    reports.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts raised so far, each with the delivery that raised it."""
    return spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(f"{path}/alerts").drop("batch")


def unfinished_run_alerts_job(spark: SparkSession, root: str, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    out = fresh_work_dir(spark, "run_alerts")
    raise_alerts(stream_table(spark, root, "run_reports"), f"{out}/runs", f"{out}/checkpoint", limit_hours)
    return read_alerts(spark, f"{out}/runs")
