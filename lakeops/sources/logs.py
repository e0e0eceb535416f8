"""Parsers that turn whole log files into rows.

Each log file is one row (``file_name, content``). Everything is parsed inside the row
with regular expressions and array functions, so the work is a narrow map over files: no
shuffle, no per-file window, and the row order of the log table does not matter. A file
is bounded by what one process writes in one run.

Launcher logs use CR LF line ends; Java's multiline ``$`` stops before either ending.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.keys import MICROS_PER_SECOND, elapsed_micros, utc_clock

# Report labels of a launcher log, mapped to output columns.
REPORT_LABELS = {
    "PROCESO": "process",
    "MODULO": "module",
    "SECUENCIA": "sequence",
    "JOB": "job_name",
    "FECHA_RUTINA": "run_date",
    "INICIO EJECUCION": "started_at",
    "FIN EJECUCION": "ended_at",
    "ESTADO EJECUCION": "status_text",
    "TIPO EJECUCION": "run_type",
}
EXIT_CODE_NAME = "EXIT CODE"

_STEP_LINE = (r"(?m)^[ \t]*([0-9]+(?:\.[0-9]+)*)\.-[ \t]*\([ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
              r"[ \t]*\)[ \t]*->[ \t]*([^\r\n]*?)\.[ \t]*$")
_CODE_LINE = r"(?m)^[ \t]*([A-Za-z][A-Za-z0-9_ ]*?)[ \t]*->[ \t]*(-?[0-9]+)[ \t]*$"
_RECORD_START = r"^\S+ - [A-Z]+ - "


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = f"{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"


def _whole(text: Column, pattern: str) -> Column:
    """The text if all of it has the pattern; a cut-off log ends in part of a date or time."""
    return F.when(text.rlike(f"^{pattern}$"), text)


def report_value(content: Column, label: str) -> Column:
    """Value of the first ``-> LABEL : value`` line, trimmed; NULL when absent or empty."""
    pattern = rf"(?m)^[ \t]*->[ \t]*{re.escape(label)}[ \t]*:[ \t]*([^\r\n]*?)[ \t]*$"
    return _blank_to_null(F.regexp_extract(content, pattern, 1))


def launcher_record(content: Column) -> list[Column]:
    """Columns of one run record from a launcher log's report and return-code lines."""
    v = {col: report_value(content, label) for label, col in REPORT_LABELS.items()}
    status_match = r"^(-?[0-9]+)[ \t]*\((.*)\)$"
    names = F.regexp_extract_all(content, F.lit(_CODE_LINE), 1)
    values = F.regexp_extract_all(content, F.lit(_CODE_LINE), 2)
    pairs = F.arrays_zip(names.alias("name"), values.alias("value"))
    codes = F.filter(pairs, lambda p: p["name"] != EXIT_CODE_NAME)
    code_names = F.transform(codes, lambda p: p["name"])
    # Keep the first line of a repeated name.
    first = F.filter(codes, lambda p, i: F.array_position(code_names, p["name"]) == i + 1)
    return_codes = F.when(F.size(first) > 0, F.map_from_entries(
        F.transform(first, lambda p: F.struct(p["name"].alias("k"), p["value"].try_cast("int").alias("v")))))
    exit_code = F.get(F.filter(pairs, lambda p: p["name"] == EXIT_CODE_NAME), 0)["value"].try_cast("int")
    return [
        v["process"].alias("process"),
        v["module"].alias("module"),
        v["sequence"].try_cast("int").alias("sequence"),
        v["job_name"].alias("job_name"),
        _whole(v["run_date"], _DATE).try_cast("date").alias("run_date"),
        _whole(v["started_at"], _TIME).try_cast("timestamp_ntz").alias("started_at"),
        _whole(v["ended_at"], _TIME).try_cast("timestamp_ntz").alias("ended_at"),
        _blank_to_null(F.regexp_extract(v["status_text"], status_match, 2)).alias("status"),
        _blank_to_null(F.regexp_extract(v["status_text"], status_match, 1)).try_cast("int").alias("status_code"),
        v["run_type"].alias("run_type"),
        return_codes.alias("return_codes"),
        exit_code.alias("exit_code"),
    ]


def step_lines(content: Column) -> Column:
    """Array of ``(step, title, started_at, seconds_to_next)`` structs for the step lines of a
    launcher log, in file order; the last step has NULL seconds."""
    steps = F.regexp_extract_all(content, F.lit(_STEP_LINE), 1)
    stamps = F.transform(F.regexp_extract_all(content, F.lit(_STEP_LINE), 2), lambda s: s.try_cast("timestamp_ntz"))
    titles = F.regexp_extract_all(content, F.lit(_STEP_LINE), 3)
    return F.transform(steps, lambda s, i: F.struct(
        s.alias("step"),
        F.get(titles, i).alias("title"),
        F.get(stamps, i).alias("started_at"),
        (elapsed_micros(F.get(stamps, i), F.get(stamps, i + 1)) / MICROS_PER_SECOND).cast("bigint").alias("seconds_to_next"),
    ))


def http_calls(content: Column) -> Column:
    """Array of one struct per request record of an HTTP client log, in file order.

    The text is cut before every request record, so each piece holds one request, its
    response (the first response record before the next request) and the records between.
    """
    pieces = F.split(content, rf"(?m)(?={_RECORD_START}Request URL: )", -1)
    requests = F.filter(pieces, lambda p: p.rlike(rf"^\S+ - [A-Z]+ - Request URL: "))

    def call(piece: Column) -> Column:
        response = F.regexp_extract(piece, rf"(?ms){_RECORD_START}Response status: [^\n]*\n(.*?)(?=^\S+ - [A-Z]+ - |\z)", 1)
        status = _blank_to_null(F.regexp_extract(piece, rf"(?m){_RECORD_START}Response status: ([0-9]+)", 1))
        has_response = status.isNotNull()
        date_text = F.regexp_extract(response, r"'Date': '[A-Za-z]+, ([^']*?) GMT'", 1)
        # Read as an instant of UTC and turned back into its clock time, whatever the session's zone.
        instant = F.try_to_timestamp(F.concat(_blank_to_null(date_text), F.lit(" +0000")), F.lit("d MMM yyyy HH:mm:ss Z"))
        responded = utc_clock(instant)
        length = _blank_to_null(F.regexp_extract(response, r"'Content-Length': '([0-9]+)'", 1))
        remaining = _blank_to_null(F.regexp_extract(response, r"'x-ratelimit-remaining-reads': '(-?[0-9]+)'", 1))
        warnings = F.size(F.regexp_extract_all(piece, F.lit(r"(?m)^\S+ - WARNING - "), 0))
        return F.struct(
            _blank_to_null(F.regexp_extract(piece, r"Request method: '([^']*)'", 1)).alias("method"),
            F.regexp_extract(piece, r"Request URL: '([^']*)'", 1).alias("url"),
            status.try_cast("int").alias("status"),
            F.when(has_response, responded).alias("responded_at"),
            F.when(has_response, length.try_cast("bigint")).alias("content_length"),
            F.when(has_response, remaining.try_cast("int")).alias("remaining_reads"),
            warnings.cast("int").alias("warnings_after"),
        )

    return F.transform(requests, call)


def warning_count(content: Column) -> Column:
    return F.size(F.regexp_extract_all(content, F.lit(r"(?m)^\S+ - WARNING - "), 0))
