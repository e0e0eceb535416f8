"""Learned planning aids from the run history: a run-time forecast and a failure-risk score.

Both learn per process key from the history before a cut-off date and score the runs on
or after it. Features are limited to the key and the start, as a launcher knows them
before a run begins.

* Forecast: the key's median training run time, the value that minimises the absolute
  error on the training runs; keys never seen fall back to the median of all training
  runs. Medians are exact and computed without collecting any group whole.
* Risk: the key's share of failed or aborted finished runs in training; keys never seen
  fall back to the overall share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import FAILED_STATUSES, FINISHED_STATUSES, elapsed_seconds, normalised_status, trimmed_key_columns
from ..operators.joins import join_with_small
from ..operators.quantiles import exact_median
from ..tables import read_table

KEY = ["process", "module", "sequence"]
DEFAULT_CUTOFF = "2024-06-01"


def _split(rows: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    day = F.lit(cutoff).cast("date")
    return rows.filter(F.col("run_date") < day), rows.filter(F.col("run_date") >= day)


def run_duration_forecast(runs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    labelled = runs.filter(F.col("ended_at") >= F.col("started_at")).select(
        *trimmed_key_columns(), "started_at", "run_date", elapsed_seconds().alias("elapsed_s"))
    train, test = _split(labelled, cutoff)
    per_key = exact_median(train, KEY, "elapsed_s")
    overall = exact_median(train, [], "elapsed_s").select(F.col("median").alias("_all")).scalar()
    scored = join_with_small(test, per_key, KEY, "left", materialize=True)
    return scored.select(*KEY, "started_at", F.coalesce(F.col("median"), overall).alias("predicted_s"))


def run_failure_risk(runs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    status = normalised_status()
    labelled = runs.filter(status.isin(*FINISHED_STATUSES)).select(
        *trimmed_key_columns(), "started_at", "run_date",
        F.when(status.isin(*FAILED_STATUSES), 1.0).otherwise(0.0).alias("label"))
    train, test = _split(labelled, cutoff)
    per_key = train.groupBy(*KEY).agg(F.avg("label").alias("share"))
    overall = train.agg(F.avg("label")).scalar()
    scored = join_with_small(test, per_key, KEY, "left", materialize=True)
    return scored.select(*KEY, "started_at", F.coalesce(F.col("share"), overall, F.lit(0.0)).alias("risk"))


# Jobs over a folder of tables ------------------------------------------------------------

def run_duration_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return run_duration_forecast(read_table(spark, root, "runs_target"))


def run_failure_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return run_failure_risk(read_table(spark, root, "runs_target"))
