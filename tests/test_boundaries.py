"""Inputs at the edge of what the jobs promise: tables in parts, late hours, cut-off logs, long lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeops.functions.keys import elapsed_seconds, mean_micros, simple_upper
from lakeops.plans import catalog
from lakeops.sources.landing import split_fields
from lakeops.sources.logs import launcher_record
from lakeops.streaming import log_stream, runs_stream
from lakeops.tables import SCHEMAS, read_table


def test_streams_read_a_folder_of_parts(spark, sf_tiny, tmp_path):
    for name in ("runs_target", "launcher_logs"):
        read_table(spark, sf_tiny, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (runs_stream.runs_stream_daily_status_job, log_stream.log_stream_ingest_job):
        parts, one = job(spark, str(tmp_path)), job(spark, sf_tiny)
        assert parts.count() == one.count() > 0


def test_hours_with_only_late_rows_are_reported(spark):
    hour = dt.datetime(2024, 3, 1, 12)
    counted = spark.createDataFrame([(hour, hour + dt.timedelta(hours=1), 2)],
                                    "hour_start timestamp_ntz, hour_end timestamp_ntz, runs bigint")
    starts = [hour, hour, hour - dt.timedelta(minutes=30), hour + dt.timedelta(hours=2)]
    runs = spark.createDataFrame([("p", "m", 1, s, None, None, None) for s in starts], SCHEMAS["runs_target"])
    rows = runs_stream.late_rows_report(counted, runs).orderBy("hour_start").collect()
    assert [(r.runs_counted, r.runs_total, r.late_rows) for r in rows] == [(0, 1, 1), (2, 2, 0)]


def test_means_round_down(spark):
    whole = spark.range(5_000_000).select(F.when(F.col("id") == 0, 10).otherwise(11).alias("x"))
    assert whole.agg(mean_micros(F.col("x"))).first()[0] == 10
    below = spark.createDataFrame([(-1,), (0,), (None,)], "x long")
    assert below.agg(mean_micros(F.col("x"))).first()[0] == -1
    assert below.where("x > 5").agg(mean_micros(F.col("x"))).first()[0] is None


def test_elapsed_time_ignores_the_session_zone(spark):
    run = spark.sql("SELECT timestamp_ntz'2024-03-10 01:45:00' AS started_at, timestamp_ntz'2024-03-10 03:15:00.25' AS ended_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run.select(elapsed_seconds()).first()[0] == 5400.25
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_fields_of_odd_lines(spark):
    lines = ['a,"b,c",d', '1,5" pipe,x,y', '"",,x', ",".join(['"f,g"'] * 50_000), ""]
    rows = spark.createDataFrame([(x,) for x in lines], "t string").select(split_fields(F.col("t"), ",")).collect()
    found = [r[0] for r in rows]
    assert found[:3] == [["a", "b,c", "d"], ["1", "5 pipe,x,y"], [None, None, "x"]]
    assert found[3] == ["f,g"] * 50_000 and found[4] == [None]


def test_cut_off_reports_give_whole_values_or_none(spark):
    # A log made up for the test, cut at every character.
    log = "-> FECHA_RUTINA : 2024-01-15\n-> INICIO EJECUCION : 2024-01-15 02:13:44"
    cuts = spark.createDataFrame([(log[:i],) for i in range(len(log) + 1)], "content string")
    rows = cuts.select(*launcher_record(F.col("content"))).collect()
    assert {r.run_date for r in rows} == {None, dt.date(2024, 1, 15)}
    assert {r.started_at for r in rows} == {None, dt.datetime(2024, 1, 15, 2, 13, 44)}


def test_upper_case_letter_for_letter(spark):
    words = spark.createDataFrame([("straße é",), ("abc",), (None,)], "w string")
    assert [r[0] for r in words.select(simple_upper(F.col("w"))).collect()] == ["STRAßE É", "ABC", None]
    one = spark.createDataFrame([("maß", "m", 1, None, None), ("MASS", "m", 1, None, None)], SCHEMAS["catalog_legacy"])
    assert catalog.duplicate_definitions(one, "x").count() == 0
