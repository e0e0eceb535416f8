"""The log parsers against a plain line-by-line Python reading of the same files, over
every log file of the small tables (and the odd-row copy when present)."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from lakeops.plans import logs

LABELS = {
    "PROCESO": "process", "MODULO": "module", "SECUENCIA": "sequence", "JOB": "job_name",
    "FECHA_RUTINA": "run_date", "INICIO EJECUCION": "started_at", "FIN EJECUCION": "ended_at",
    "ESTADO EJECUCION": "status_text", "TIPO EJECUCION": "run_type",
}
RECORD = re.compile(r"^(\S+) - ([A-Z]+) - (.*)$")


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, d) for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(base, d))]


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) else None


def _stamp(text, fmt="%Y-%m-%d %H:%M:%S"):
    try:
        return dt.datetime.strptime(text, fmt) if text else None
    except ValueError:
        return None


def _date(text):
    try:
        return dt.date.fromisoformat(text) if text else None
    except ValueError:
        return None


def _lines(content):
    return [line[:-1] if line.endswith("\r") else line for line in content.split("\n")]


def launcher_record(file_name, content):
    report, codes, exit_code = {}, {}, None
    for line in _lines(content):
        s = line.strip()
        if s.startswith("->"):
            label, sep, value = s[2:].partition(":")
            if sep and label.strip() in LABELS and label.strip() not in report:
                report[label.strip()] = value.strip() or None
            continue
        name, sep, value = s.rpartition("->")
        name, value = name.strip(), value.strip()
        if sep and name and re.fullmatch(r"-?[0-9]+", value):
            if name == "EXIT CODE":
                exit_code = int(value) if exit_code is None else exit_code
            else:
                codes.setdefault(name, int(value))
    get = {col: report.get(label) for label, col in LABELS.items()}
    status = re.fullmatch(r"(-?[0-9]+)\s*\((.*)\)", get["status_text"] or "")
    return (file_name, get["process"], get["module"], _int(get["sequence"]), get["job_name"],
            _date(get["run_date"]), _stamp(get["started_at"]), _stamp(get["ended_at"]),
            (status.group(2) or None) if status else None, int(status.group(1)) if status else None,
            get["run_type"], tuple(sorted(codes.items())) if codes else None, exit_code)


def step_rows(file_name, content):
    steps = []
    for line in _lines(content):
        m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)*)\.-\s*\(\s*([0-9-]{10} [0-9:]{8})\s*\)\s*->\s*(.*)", line)
        if m:
            title = m.group(3).rstrip()
            steps.append((m.group(1), title[:-1] if title.endswith(".") else title, _stamp(m.group(2))))
    out = []
    for i, (step, title, start) in enumerate(steps):
        nxt = steps[i + 1][2] if i + 1 < len(steps) else None
        gap = int((nxt - start).total_seconds()) if nxt is not None and start is not None else None
        out.append((file_name, i + 1, step, title, start, gap))
    return out


def http_rows(file_name, content):
    records = []
    for line in content.split("\n"):
        m = RECORD.match(line)
        if m:
            records.append({"level": m.group(2), "message": m.group(3), "body": []})
        elif records:
            records[-1]["body"].append(line)
    calls = []
    for rec in records:
        text = "\n".join([rec["message"], *rec["body"]])
        if rec["message"].startswith("Request URL: "):
            method = re.search(r"Request method: '([^']*)'", text)
            calls.append({"url": re.search(r"Request URL: '([^']*)'", text).group(1),
                          "method": method.group(1) if method else None, "resp": None, "warnings": 0})
        elif calls and rec["message"].startswith("Response status: ") and calls[-1]["resp"] is None:
            headers = dict(re.findall(r"^\s*'([^']*)': '([^']*)'", text, re.M))
            date = headers.get("Date")
            calls[-1]["resp"] = (int(rec["message"].split(": ", 1)[1].strip()),
                                 _stamp(date[5:-4], "%d %b %Y %H:%M:%S") if date else None,
                                 _int(headers.get("Content-Length")), _int(headers.get("x-ratelimit-remaining-reads")))
        elif calls and rec["level"] == "WARNING":
            calls[-1]["warnings"] += 1
    out = []
    for i, c in enumerate(calls):
        status, at, length, remaining = c["resp"] or (None, None, None, None)
        out.append((file_name, i + 1, c["method"], c["url"], status, at, length, remaining, c["warnings"]))
    warnings = sum(1 for r in records if r["level"] == "WARNING")
    return out, warnings


def _norm_record(row):
    codes = row[11]
    return tuple(row[:11]) + (tuple(sorted(codes.items())) if codes is not None else None, row[12])


@pytest.mark.parametrize("folder", _folders())
def test_launcher_records_and_steps_match_line_reading(spark, folder):
    path = os.path.join(folder, "launcher_logs.parquet")
    frame = pd.read_parquet(path)
    df = spark.read.parquet(path)
    expected = sorted((launcher_record(f, c) for f, c in zip(frame.file_name, frame.content)), key=repr)
    got = sorted((_norm_record(tuple(r)) for r in logs.run_log_records(df).collect()), key=repr)
    assert got == expected
    expected_steps = sorted((r for f, c in zip(frame.file_name, frame.content) for r in step_rows(f, c)), key=repr)
    got_steps = sorted((tuple(r) for r in logs.run_step_durations(df).collect()), key=repr)
    assert got_steps == expected_steps


@pytest.mark.parametrize("folder", _folders())
def test_http_calls_and_summary_match_line_reading(spark, folder):
    path = os.path.join(folder, "http_logs.parquet")
    frame = pd.read_parquet(path)
    df = spark.read.parquet(path)
    parsed = {f: http_rows(f, c) for f, c in zip(frame.file_name, frame.content)}
    expected = sorted((r for rows, _ in parsed.values() for r in rows), key=repr)
    got = sorted((tuple(r) for r in logs.http_log_calls(df).collect()), key=repr)
    assert got == expected
    summary = {r.file_name: tuple(r)[1:] for r in logs.http_log_summary(df).collect()}
    assert set(summary) == set(parsed)
    for name, (rows, warnings) in parsed.items():
        answered = [r for r in rows if r[4] is not None]
        stamps = [r[5] for r in answered if r[5] is not None]
        lengths = [r[6] for r in answered if r[6] is not None]
        first, last = (min(stamps), max(stamps)) if stamps else (None, None)
        span = int((last - first).total_seconds()) if stamps else None
        assert summary[name] == (len(rows), len(answered), sum(1 for r in answered if r[4] != 200),
                                 sum(lengths) if lengths else None, first, last, span, warnings)
