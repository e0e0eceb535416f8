"""Hand-worked cases for the business rules, the clock-of-day arithmetic and the profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeops.functions import keys, rules
from lakeops.plans import people


def test_annual_salary_and_bands(spark):
    df = spark.createDataFrame([(1000.0,), (None,), (3000.0,), (3000.01,), (5000.0,), (5000.01,)], "salary double")
    out = df.select(rules.annual_salary(F.col("salary")).alias("a"), rules.salary_band(F.col("salary")).alias("b"))
    assert out.collect() == [(12000.0, "low"), (None, None), (36000.0, "low"), (36000.12, "medium"),
                             (60000.0, "medium"), (60000.12, "high")]


def test_client_category_dataframe_and_sql_agree(spark):
    rows = [("a", "MASCULINO", 29), ("b", "MASCULINO", 30), ("c", "MASCULINO", 49), ("d", "MASCULINO", 50),
            ("e", "FEMENINO", 24), ("f", "masculino", 25), ("g", None, 39), ("h", "FEMENINO", 40),
            ("i", "MASCULINO", None)]
    clients = spark.createDataFrame(rows, "client_id string, sex string, age int").withColumn("phone", F.lit("1"))
    expected = ["REGULAR", "TOP", "TOP", "PREMIUM", "REGULAR", "TOP", "TOP", "PREMIUM", None]
    native = people.client_category(clients).orderBy("client_id").collect()
    via_sql = people.client_category_sql(spark, clients).orderBy("client_id").collect()
    assert [r.category for r in native] == expected
    assert native == via_sql


def test_age_profile_thresholds_are_strict(spark):
    rows = [("1", "a", "2001-01-01", 35, 30000.0), ("2", "b", "2002-01-01", 36, 20000.0),
            ("3", "c", "2003-01-01", 37, 15000.0), ("4", "d", "2000-05-01", 37, 6000.0),
            ("5", "e", None, None, 100.0)]
    df = spark.createDataFrame(rows, "id string, name string, hire_date string, age int, salary double")
    assert [tuple(r) for r in people.age_salary_profile(df).collect()] == [(37, 2, "2000-05-01", 21000.0, 15000.0)]
    unfiltered = {r.age: r for r in people.age_salary_profile_unfiltered(df).collect()}
    assert unfiltered[None].people == 0 and unfiltered[None].total_salary == 100.0


def test_clock_seconds_count_hour_zero_as_24(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 30),), (dt.datetime(2024, 1, 1, 1, 0),),
                                (dt.datetime(2024, 1, 1, 23, 59, 59, 500000),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(keys.clock_micros("ts")).collect()]
    assert got == [88_200_000_000, 3_600_000_000, 86_399_500_000]


def test_format_clock_absolute_modulo_day(spark):
    df = spark.createDataFrame([(0,), (-79_200_000_000,), (90_000_000_001,), (None,)], "m long")
    got = [r[0] for r in df.select(keys.format_clock(F.col("m"))).collect()]
    assert got == ["00:00:00.000000", "22:00:00.000000", "01:00:00.000001", None]


def test_scalar_helpers(spark):
    import datetime as dt

    from lakeops.functions import scalars
    df = spark.createDataFrame([
        (" 05/01/2024 ", 7, 2, "key PRC_0001 and PRC_0002", 90.5),
        ("05/01/24", 7, 0, "no key here", -3.25),
        ("05-JAN-24", None, 3, None, None),
        ("2024-01-05", 9, None, "PRC_9", 0.0),
        ("32/01/2024", 1, 1, "", 86400.0),
    ], "d string, a int, b int, t string, s double")
    rows = df.select(
        scalars.parse_business_date("d").alias("day"),
        scalars.divide_or_default("a", "b").alias("q"),
        scalars.first_match("t", r"PRC_[0-9]+").alias("m"),
        scalars.seconds_to_interval("s").alias("i"),
    ).collect()
    jan5 = dt.date(2024, 1, 5)
    assert [r.day for r in rows] == [jan5, jan5, jan5, jan5, None]
    assert [r.q for r in rows] == [3, 1, None, None, 1]
    assert [r.m for r in rows] == ["PRC_0001", None, None, "PRC_9", None]
    assert [r.i for r in rows] == [dt.timedelta(seconds=90.5), dt.timedelta(seconds=-3.25), None,
                                   dt.timedelta(0), dt.timedelta(days=1)]
