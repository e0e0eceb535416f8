"""Log parsing on made-up log text, round trips through storage, and restarts of the
streaming and ingest jobs.

All log text, names and numbers below are made up for the test.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pytest

from lakeops.plans import ingest, logs
from lakeops.streaming import log_stream, runs_stream
from lakeops.tables import read_table

LAUNCHER = "\r\n".join([
    "*****",
    "  PROCESO DEMO_PROC / MODULO LOAD (requested)",
    "1.- ( 2024-01-02 22:00:00 ) -> Validating input arguments.",
    "3.1.- ( 2024-01-02 22:00:05 ) -> Resetting execution flags.",
    "   still running, poll 1",
    "4.- ( 2024-01-02 22:01:05 ) -> Launching job.",
    "5.- ( 2024-01-02 22:02:05 ) -> Chec",
    "   -> PROCESO               : DEMO_PROC",
    "   -> MODULO                : LOAD",
    "   -> SECUENCIA             : 2",
    "   -> JOB                   : JOB_DEMO",
    "   -> FECHA_RUTINA          : 2024-01-02",
    "   -> INICIO EJECUCION      : 2024-01-02 22:00:30",
    "   -> FIN EJECUCION         : 2024-01-02 22:01:00",
    "   -> ESTADO EJECUCION      : 1 (FAILED)",
    "   -> TIPO EJECUCION        : MANUAL",
    "   FLG_ARGS -> 0",
    "   FLG_LAUNCH -> 3",
    "   EXIT CODE -> 3",
    "",
])
CUT_OFF = "\r\n".join(["1.- ( 2024-01-03 01:00:00 ) -> Validating input arguments.", "   -> PROCESO : X", ""])

HTTP = "\n".join([
    "client.auth - INFO - Token acquired",
    "client.runs - WARNING - before any request",
    "http.policy - INFO - Request URL: 'https://example.invalid/a'",
    "Request method: 'POST'",
    "Request headers:",
    "    'Content-Length': '12'",
    "http.policy - INFO - Response status: 200",
    "Response headers:",
    "    'Content-Length': '100'",
    "    'x-ratelimit-remaining-reads': '9'",
    "    'Date': 'Tue, 02 Jan 2024 10:00:00 GMT'",
    "client.runs - WARNING - Run x has no end time",
    "client.runs - WARNING - Run y has no end time",
    "http.policy - INFO - Request URL: 'https://example.invalid/b'",
    "Request method: 'GET'",
    "http.policy - INFO - Response status: 429",
    "Response headers:",
    "    'Content-Length': '5'",
    "    'Date': 'Tue, 02 Jan 2024 10:00:07 GMT'",
    "http.policy - INFO - Request URL: 'https://example.invalid/c'",
    "Request method: 'GET'",
])


def test_launcher_record_and_steps(spark):
    df = spark.createDataFrame([("a.log", LAUNCHER), ("b.log", CUT_OFF)], "file_name string, content string")
    recs = {r.file_name: r for r in logs.run_log_records(df).collect()}
    a = recs["a.log"]
    assert (a.process, a.module, a.sequence, a.job_name, a.status, a.status_code, a.run_type, a.exit_code) == (
        "DEMO_PROC", "LOAD", 2, "JOB_DEMO", "FAILED", 1, "MANUAL", 3)
    assert a.started_at == dt.datetime(2024, 1, 2, 22, 0, 30) and str(a.run_date) == "2024-01-02"
    assert a.return_codes == {"FLG_ARGS": 0, "FLG_LAUNCH": 3}
    b = recs["b.log"]
    assert (b.process, b.module, b.return_codes, b.exit_code, b.started_at) == ("X", None, None, None, None)
    steps = [tuple(r) for r in logs.run_step_durations(df).orderBy("file_name", "position").collect()]
    assert steps == [
        ("a.log", 1, "1", "Validating input arguments", dt.datetime(2024, 1, 2, 22, 0, 0), 5),
        ("a.log", 2, "3.1", "Resetting execution flags", dt.datetime(2024, 1, 2, 22, 0, 5), 60),
        ("a.log", 3, "4", "Launching job", dt.datetime(2024, 1, 2, 22, 1, 5), None),
        ("b.log", 1, "1", "Validating input arguments", dt.datetime(2024, 1, 3, 1, 0, 0), None),
    ]


def test_http_calls_and_summary(spark):
    df = spark.createDataFrame([("h.log", HTTP), ("empty.log", "client.auth - INFO - nothing")],
                               "file_name string, content string")
    calls = [tuple(r) for r in logs.http_log_calls(df).orderBy("position").collect()]
    assert calls == [
        ("h.log", 1, "POST", "https://example.invalid/a", 200, dt.datetime(2024, 1, 2, 10, 0, 0), 100, 9, 2),
        ("h.log", 2, "GET", "https://example.invalid/b", 429, dt.datetime(2024, 1, 2, 10, 0, 7), 5, None, 0),
        ("h.log", 3, "GET", "https://example.invalid/c", None, None, None, None, 0),
    ]
    summary = {r.file_name: tuple(r)[1:] for r in logs.http_log_summary(df).collect()}
    assert summary["h.log"] == (3, 2, 1, 105, dt.datetime(2024, 1, 2, 10, 0), dt.datetime(2024, 1, 2, 10, 0, 7), 7, 3)
    assert summary["empty.log"] == (0, 0, 0, None, None, None, None, 0)


def test_history_reconcile_and_idempotent_merge(spark):
    d = dt.datetime
    runs = spark.createDataFrame([
        ("DEMO_PROC ", "LOAD", 2, d(2024, 1, 2, 22, 0, 30, 400000), None, "RUNNING", dt.date(2024, 1, 1)),
        ("DEMO_PROC", "LOAD", 2, d(2024, 1, 2, 22, 0, 30, 900000), None, "RUNNING", dt.date(2024, 1, 1)),
        ("OTHER", "LOAD", 1, d(2024, 1, 2, 5, 0), d(2024, 1, 2, 6, 0), "SUCCESS", dt.date(2024, 1, 2)),
    ], "process string, module string, sequence int, started_at timestamp_ntz, ended_at timestamp_ntz, "
       "status string, run_date date")
    records = logs.run_log_records(spark.createDataFrame([("a.log", LAUNCHER), ("b.log", CUT_OFF)],
                                                         "file_name string, content string"))
    rec = logs.log_history_reconcile(records, runs).collect()
    assert [(r.file_name, r.history_rows, r.found) for r in rec] == [("a.log", 2, True)]
    merged = logs.run_log_history_merge(records, runs)
    rows = sorted(merged.collect(), key=lambda r: (r.process, r.started_at))
    assert [(r.status, r.ended_at, str(r.run_date)) for r in rows[:2]] == [
        ("FAILED", d(2024, 1, 2, 22, 1), "2024-01-02")] * 2
    assert merged.count() == 3
    assert sorted(logs.run_log_history_merge(records, merged).collect()) == sorted(merged.collect())
    fresh = runs.filter("process = 'OTHER'")
    inserted = logs.run_log_history_merge(records, fresh).collect()
    assert len(inserted) == 2 and {r.process for r in inserted} == {"DEMO_PROC", "OTHER"}


def test_ingest_restart_gives_the_same_table(spark, sf_small):
    out = tempfile.mkdtemp(prefix="lakeops-ingest-")
    runs = read_table(spark, sf_small, "runs_target")
    catalog = read_table(spark, sf_small, "catalog_target")
    ingest.ingest_runs(runs, catalog, f"{out}/clean", f"{out}/q")
    first = sorted(spark.read.parquet(f"{out}/clean").collect())
    ingest.ingest_runs(runs, catalog, f"{out}/clean", f"{out}/q")
    assert sorted(spark.read.parquet(f"{out}/clean").collect()) == first
    assert len(first) == len(set(first))
    quarantined = spark.read.parquet(f"{out}/q")
    assert quarantined.filter("reason IS NULL").count() == 0 and quarantined.count() > 0


def test_log_stream_resumes_without_repeats(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="lakeops-arrivals-")
    table, chk = f"{folder}/out/records", f"{folder}/out/checkpoint"
    src = read_table(spark, sf_small, "launcher_logs")
    # Logs arrive as two files; the stream is stopped after the first and started again.
    first, second = src.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(f"{folder}/in/part1")
    log_stream.ingest_log_files(spark, f"{folder}/in", table, chk, file_glob="*.parquet")
    second.coalesce(1).write.parquet(f"{folder}/in/part2")
    log_stream.ingest_log_files(spark, f"{folder}/in", table, chk, file_glob="*.parquet")
    log_stream.ingest_log_files(spark, f"{folder}/in", table, chk, file_glob="*.parquet")
    got = log_stream.read_records(spark, table)
    assert got.count() == src.count()
    assert got.select("file_name").distinct().count() == src.count()


def test_daily_status_stream_restarts(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="lakeops-runs-")
    src = read_table(spark, sf_small, "runs_target")
    late, early = src.randomSplit([0.3, 0.7], seed=5)
    early.write.parquet(f"{folder}/in/a")
    runs_stream.maintain_daily_status(runs_stream.run_stream(spark, f"{folder}/in"), f"{folder}/t", f"{folder}/c")
    late.write.parquet(f"{folder}/in/b")
    runs_stream.maintain_daily_status(runs_stream.run_stream(spark, f"{folder}/in"), f"{folder}/t", f"{folder}/c")
    got = sorted(spark.read.parquet(f"{folder}/t").collect(), key=str)
    expected = sorted(runs_stream.daily_status_counts(src).collect(), key=str)
    assert got == expected
    assert os.path.isdir(f"{folder}/c/state")


def test_merge_matches_pandas_on_whole_history(spark, sf_small):
    import pandas as pd

    history = read_table(spark, sf_small, "runs_target")
    hist = history.toPandas()
    sample = hist.sample(n=300, random_state=5).reset_index(drop=True)
    # Made-up launcher reports: some restate sampled runs (padded names, a later second
    # fraction, changed status), some compete for one key, some are unknown runs.
    rows = []
    for i, r in sample.iterrows():
        status = None if i % 7 == 0 else ["SUCCESS", "FAILED", "ABORTED"][i % 3]
        ended = None if i % 5 == 0 else r.started_at + pd.Timedelta(seconds=60 + i)
        started = r.started_at.floor("s") + pd.Timedelta(microseconds=(i * 7919) % 1_000_000)
        name = f"log_{i:04d}.log"
        rows.append((name, r.process + (" " if i % 4 == 0 else ""), r.module, r.sequence, started, ended, status,
                     None if i % 6 == 0 else r.run_date))
        if i % 10 == 0:
            rows.append((f"zz_{name}", r.process, r.module, r.sequence, r.started_at, None, "ABORTED", r.run_date))
    for i in range(20):
        rows.append((f"new_{i}.log", f"NEW_PROC_{i}", "LOAD", i, pd.Timestamp("2024-07-01 01:00:00") + pd.Timedelta(minutes=i),
                     None, "SUCCESS", None if i % 2 else pd.Timestamp("2024-06-30").date()))
    rows.append(("null_seq.log", "X", "LOAD", None, pd.Timestamp("2024-07-02"), None, "SUCCESS", None))
    cols = ["file_name", "process", "module", "sequence", "started_at", "ended_at", "status", "run_date"]
    records = spark.createDataFrame(
        [tuple(None if pd.isna(v) else (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v) for v in r)
         for r in rows],
        "file_name string, process string, module string, sequence int, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, status string, run_date date")
    rep = pd.DataFrame(rows, columns=cols)
    rep = rep[rep.process.notna() & rep.module.notna() & rep.sequence.notna() & rep.started_at.notna()].copy()

    def key(df):
        return list(zip(df.process.str.strip(), df.module.str.strip(), df.sequence.astype("Int64"),
                        pd.to_datetime(df.started_at).dt.floor("s")))

    rep["k"] = key(rep)
    latest = {r.k: r for r in rep.sort_values("file_name").itertuples(index=False)}

    def pick(a, b):
        return b if a is None or pd.isna(a) else a

    hist["k"] = key(hist)
    out = []
    for r in hist.itertuples(index=False):
        log = latest.get(r.k)
        if log is None:
            out.append((r.process, r.module, r.sequence, r.started_at, r.ended_at, r.status, r.run_date))
        else:
            out.append((r.process, r.module, r.sequence, r.started_at, pick(log.ended_at, r.ended_at),
                        pick(log.status, r.status), pick(log.run_date, r.run_date)))
    present = set(hist.k)
    inserted = [k for k in latest if k not in present]
    for k in inserted:
        log = latest[k]
        out.append((k[0], k[1], k[2], log.started_at, log.ended_at, log.status, log.run_date))
    assert sum(1 for k in hist.k if k in latest) >= 250 and len(inserted) >= 20

    def norm(row):
        return tuple(None if (v is None or (not isinstance(v, str) and pd.isna(v))) else
                     (pd.Timestamp(v).to_pydatetime() if isinstance(v, (pd.Timestamp, dt.datetime)) else
                      (int(v) if isinstance(v, (int,)) or hasattr(v, "__index__") else v)) for v in row)

    got = sorted((norm(tuple(r)) for r in logs.run_log_history_merge(records, history).collect()), key=repr)
    assert got == sorted((norm(r) for r in out), key=repr)

    copies = collections.Counter(hist.k)
    reconciled = {r.file_name: (r.history_rows, r.found) for r in logs.log_history_reconcile(records, history).collect()}
    assert reconciled == {f: (copies[k], copies[k] > 0) for f, k in zip(rep.file_name, rep.k)}
