"""Orders of steps that many launcher logs share, by mining the step sequences level by level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources import logs as parse
from ..tables import read_table

SEPARATOR = ">"


def step_sequences(logs: DataFrame) -> DataFrame:
    """Each distinct order of steps, with the number of logs that have it and of those that failed."""
    steps = F.transform(parse.step_lines(F.col("content")), lambda line: line["step"])
    runs = logs.select(steps.alias("rest"), *parse.launcher_record(F.col("content"))).select("rest", "exit_code")
    return runs.where(F.size("rest") > 0).groupBy("rest").agg(
        F.count(F.lit(1)).alias("logs"), F.count_if(F.coalesce(F.col("exit_code") != 0, F.lit(True))).alias("failed_logs"))


def _longer(found: DataFrame) -> DataFrame:
    """Every pattern with each step that follows its first match added, and what is left behind that step."""
    following = found.withColumn("step", F.explode(F.array_distinct("rest")))
    place = F.array_position("rest", F.col("step")).cast("int")
    return following.select(F.concat(F.col("pattern"), F.array("step")).alias("pattern"), "logs", "failed_logs",
                            F.slice("rest", place + 1, F.size("rest")).alias("rest"))


def step_patterns(logs: DataFrame, share: int = 10) -> DataFrame:
    """Patterns of two or more steps that at least one in ``share`` logs with steps contain, in order but with gaps.

    A pattern is left out if a longer one with its steps is in as many logs. A rare pattern is never made longer, as
    nothing that contains it can be more frequent.
    """
    checkpoint_root(logs.sparkSession)
    rows = step_sequences(logs).checkpoint()
    total = rows.agg(F.sum("logs")).first()[0] or 0
    found = rows.withColumn("pattern", F.array().cast("array<string>"))
    frequent = None
    while True:
        found = _longer(found)
        counted = found.groupBy("pattern").agg(F.sum("logs").alias("logs"), F.sum("failed_logs").alias("failed_logs")).where(
            F.col("logs") * share >= total).checkpoint()
        if counted.isEmpty():
            break
        frequent = counted if frequent is None else frequent.union(counted)
        found = found.join(counted.select("pattern"), "pattern").checkpoint()
    if frequent is None:
        return rows.select(F.lit("").alias("steps"), "logs", "failed_logs").limit(0)

    def without(pattern: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(pattern) - 1), lambda i: F.filter(pattern, lambda _, at: at != i))

    covered = frequent.select(F.explode(without(F.col("pattern"))).alias("pattern"), "logs").distinct()
    return frequent.where(F.size("pattern") > 1).join(covered, ["pattern", "logs"], "left_anti").select(
        F.array_join("pattern", SEPARATOR).alias("steps"), "logs", "failed_logs")


def step_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    return step_patterns(read_table(spark, root, "launcher_logs"))
