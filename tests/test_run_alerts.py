"""Alerts for unfinished runs: all reports at once, one delivery at a time, and after a batch that was cut off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeops.streaming import run_alerts
from lakeops.tables import SCHEMAS, read_table, stream_table

from .helpers import assert_same_rows


def plain(reports, hours: int = 24) -> list[tuple]:
    """Go through the deliveries one after the other, as an operator would."""
    started, ended, alerts, clock = {}, set(), {}, dt.datetime.min
    for delivery in sorted({r.delivery for r in reports}):
        arrived = [r for r in reports if r.delivery == delivery and r.kind in ("START", "END")]
        clock = max([clock, *(r.event_at for r in arrived)])
        ended |= {(r.run_id, r.process, r.module, r.sequence) for r in arrived if r.kind == "END"}
        first = {}
        for r in arrived:
            if r.kind == "START":
                run = (r.run_id, r.process, r.module, r.sequence)
                first[run] = min(first.get(run, r.event_at), r.event_at)
        started = {**first, **started}
        for run, at in started.items():
            if run not in ended and run not in alerts and clock >= at + dt.timedelta(hours=hours):
                alerts[run] = (at, delivery)
    return [(*run, *alert) for run, alert in alerts.items()]


def test_one_batch_equals_going_through_the_deliveries(spark, sf_small):
    want = plain(read_table(spark, sf_small, "run_reports").collect())
    assert want
    assert_same_rows(run_alerts.unfinished_run_alerts_job(spark, sf_small).collect(), want)


def test_deliveries_that_arrive_apart_with_a_repeated_batch(spark, sf_tiny, tmp_path):
    reports = read_table(spark, sf_tiny, "run_reports").where("delivery <= 8").cache()
    out = f"{tmp_path}/alerts"
    for delivery in range(1, 9):
        reports.where(F.col("delivery") == delivery).coalesce(1).write.mode("append").parquet(f"{tmp_path}/run_reports.parquet")
        run_alerts.raise_alerts(stream_table(spark, str(tmp_path), "run_reports"), out, f"{tmp_path}/checkpoint", 12)
        if delivery == 5:  # as after a stop before the batch was noted as done
            (tmp_path / "checkpoint/commits/4").unlink()
            (tmp_path / "checkpoint/commits/.4.crc").unlink(missing_ok=True)
    want = plain(reports.collect(), 12)
    assert want
    assert_same_rows(run_alerts.read_alerts(spark, out).collect(), want)


def test_no_reports_raise_no_alerts(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["run_reports"]).write.parquet(f"{tmp_path}/run_reports.parquet")
    assert run_alerts.unfinished_run_alerts_job(spark, str(tmp_path)).collect() == []
