"""Log-derived tables: launcher run records and step timings, HTTP call listings, and the
reconciliation and merge of launcher-reported runs with the run history.

The run history is the large table here. Both history jobs first cut it down with a semi
join against the small, size-checked set of log keys (one row per log file), and only
then aggregate or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import MICROS_PER_SECOND, elapsed_micros, whole_second
from ..operators.joins import join_with_small
from ..session import checkpoint_root, fresh_work_dir
from ..sinks import writers
from ..sources import logs as parse
from ..tables import read_table

RUN_COLUMNS = ["process", "module", "sequence", "started_at", "ended_at", "status", "run_date"]
MERGE_KEY = ["_p", "_m", "sequence", "_s"]


def run_log_records(logs: DataFrame) -> DataFrame:
    """One run record per launcher log file."""
    return logs.select("file_name", *parse.launcher_record(F.col("content")))


def run_step_durations(logs: DataFrame) -> DataFrame:
    """One row per step line with its start and the whole seconds until the next step."""
    steps = logs.select("file_name", F.posexplode(parse.step_lines(F.col("content"))).alias("pos", "s"))
    return steps.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "s.step", "s.title",
                        "s.started_at", F.col("s.seconds_to_next").cast("bigint").alias("seconds_to_next"))


def http_log_calls(logs: DataFrame) -> DataFrame:
    """One row per request of every HTTP client log, with its response fields."""
    calls = logs.select("file_name", F.posexplode(parse.http_calls(F.col("content"))).alias("pos", "c"))
    return calls.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "c.method", "c.url",
                        "c.status", "c.responded_at", "c.content_length", "c.remaining_reads", "c.warnings_after")


def http_log_summary(logs: DataFrame) -> DataFrame:
    """One row per HTTP log file: calls, responses, failures, bytes, first and last response,
    their span in seconds and the number of warnings. Computed from the parsed call array
    inside each row, so it needs no aggregation shuffle."""
    parsed = logs.select("file_name", parse.http_calls(F.col("content")).alias("c"),
                         parse.warning_count(F.col("content")).alias("warnings"))
    answered = F.filter("c", lambda x: x["status"].isNotNull())
    lengths = F.filter(F.transform(answered, lambda x: x["content_length"]), lambda v: v.isNotNull())
    stamps = F.transform(answered, lambda x: x["responded_at"])
    first = F.array_min(stamps)
    last = F.array_max(stamps)
    return parsed.select(
        "file_name",
        F.size("c").cast("bigint").alias("calls"),
        F.size(answered).cast("bigint").alias("responses"),
        F.size(F.filter(answered, lambda x: x["status"] != 200)).cast("bigint").alias("failed"),
        F.when(F.size(lengths) > 0, F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, v: a + v)).alias("bytes"),
        first.alias("first_response"),
        last.alias("last_response"),
        (elapsed_micros(first, last) / MICROS_PER_SECOND).cast("bigint").alias("span_seconds"),
        F.col("warnings").cast("bigint").alias("warnings"),
    )


def _with_merge_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_p", F.trim("process")).withColumn("_m", F.trim("module")).withColumn(
        "_s", whole_second("started_at"))


def _reported_runs(records: DataFrame) -> DataFrame:
    cond = (F.col("process").isNotNull() & F.col("module").isNotNull() & F.col("sequence").isNotNull()
            & F.col("started_at").isNotNull())
    return _with_merge_key(records.filter(cond))


def log_history_reconcile(records: DataFrame, runs: DataFrame) -> DataFrame:
    """For every reported run, how many history rows share its trimmed key and its start
    to the second."""
    reported = _reported_runs(records)
    keys = reported.select(*MERGE_KEY).distinct()
    history = _with_merge_key(runs.select("process", "module", "sequence", "started_at"))
    matched = join_with_small(history, keys, MERGE_KEY, "left_semi", materialize=True)
    counts = matched.groupBy(*MERGE_KEY).agg(F.count(F.lit(1)).alias("history_rows"))
    out = reported.join(counts, MERGE_KEY, "left")
    rows = F.coalesce("history_rows", F.lit(0)).cast("bigint")
    return out.select("file_name", "process", "module", "sequence", "started_at", rows.alias("history_rows"),
                      (rows > 0).alias("found"))


def run_log_history_merge(records: DataFrame, runs: DataFrame) -> DataFrame:
    """The run table after upserting the launcher-reported runs.

    A history row whose trimmed key and start-to-the-second match a report takes the
    report's end, status and business date where those are present; a report with no such
    row is inserted. Among reports of one key the greatest file name wins. Applying the
    same merge to its own result changes nothing.
    """
    reported = _reported_runs(records)
    latest = reported.groupBy(*MERGE_KEY).agg(F.max_by(F.struct(
        F.col("_p").alias("process"), F.col("_m").alias("module"), "started_at", "ended_at", "status", "run_date"),
        F.col("file_name")).alias("r"))
    checkpoint_root(records.sparkSession)
    latest = latest.checkpoint(eager=True)
    history = _with_merge_key(runs)
    updated = join_with_small(history, latest, MERGE_KEY, "left")
    merged = updated.select(
        "process", "module", "sequence", "started_at",
        F.coalesce("r.ended_at", "ended_at").alias("ended_at"),
        F.coalesce("r.status", "status").alias("status"),
        F.coalesce("r.run_date", "run_date").alias("run_date"))
    present = join_with_small(history.select(*MERGE_KEY), latest.select(*MERGE_KEY), MERGE_KEY, "left_semi").distinct()
    inserted = latest.join(present, MERGE_KEY, "left_anti").select(
        "r.process", "r.module", "sequence", "r.started_at", "r.ended_at", "r.status", "r.run_date")
    return merged.unionByName(inserted)


# Jobs over a folder of tables ------------------------------------------------------------

def run_log_records_job(spark: SparkSession, root: str) -> DataFrame:
    return run_log_records(read_table(spark, root, "launcher_logs"))


def run_step_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return run_step_durations(read_table(spark, root, "launcher_logs"))


def http_log_calls_job(spark: SparkSession, root: str) -> DataFrame:
    return http_log_calls(read_table(spark, root, "http_logs"))


def http_log_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return http_log_summary(read_table(spark, root, "http_logs"))


def log_history_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return log_history_reconcile(run_log_records(read_table(spark, root, "launcher_logs")),
                                 read_table(spark, root, "runs_target"))


def run_log_history_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the reported runs, write the merged run table, and return it as written."""
    merged = run_log_history_merge(run_log_records(read_table(spark, root, "launcher_logs")),
                                   read_table(spark, root, "runs_target"))
    path = f"{fresh_work_dir(spark, 'run_history_merge')}/runs_target"
    writers.parquet_write(merged, path)
    return spark.read.schema(", ".join([
        "process string", "module string", "sequence int", "started_at timestamp_ntz", "ended_at timestamp_ntz",
        "status string", "run_date date"])).parquet(path)


# DuckDB statement of the same result, over views named after the tables -----------------

# A step line, for RE2: its multiline '$' stops only at a line feed, so the carriage return
# of a CR LF line is matched explicitly.
_STEP_LINE_RE2 = (r"(?m)^[ \t]*([0-9]+(?:\.[0-9]+)*)\.-[ \t]*\([ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
                  r"[ \t]*\)[ \t]*->[ \t]*([^\r\n]*?)\.?[ \t]*\r?$")

RUN_STEP_DURATIONS_SQL = """
WITH parts AS (
  SELECT file_name,
         regexp_extract_all(content, '@STEP@', 1) AS steps,
         regexp_extract_all(content, '@STEP@', 2) AS stamps,
         regexp_extract_all(content, '@STEP@', 3) AS titles
  FROM launcher_logs
), rows AS (
  SELECT file_name, CAST(i AS INTEGER) AS position, steps[i] AS step, titles[i] AS title,
         CAST(stamps[i] AS TIMESTAMP) AS started_at
  FROM parts, generate_series(1, len(steps)) AS g(i)
)
SELECT file_name, position, step, title, started_at,
       CAST(date_diff('second', started_at, lead(started_at) OVER (PARTITION BY file_name ORDER BY position)) AS BIGINT)
         AS seconds_to_next
FROM rows
""".replace("@STEP@", _STEP_LINE_RE2)


# A return-code line ``NAME -> integer`` and a report line ``-> LABEL : value``, for RE2.
_CODE_LINE_RE2 = r"(?m)^[ \t]*([A-Za-z][A-Za-z0-9_ ]*?)[ \t]*->[ \t]*(-?[0-9]+)[ \t]*\r?$"


def _report_value_sql(label: str) -> str:
    return rf"nullif(regexp_extract(content, '(?m)^[ \t]*->[ \t]*{label}[ \t]*:[ \t]*([^\r\n]*?)[ \t]*\r?$', 1), '')"


_REPORT_COLUMNS_SQL = ",\n         ".join(f"{_report_value_sql(label)} AS {col}"
                                        for label, col in parse.REPORT_LABELS.items())

RUN_LOG_RECORDS_SQL = f"""
WITH report AS (
  SELECT file_name,
         {_REPORT_COLUMNS_SQL},
         regexp_extract_all(content, '{_CODE_LINE_RE2}', 1) AS names,
         regexp_extract_all(content, '{_CODE_LINE_RE2}', 2) AS vals
  FROM launcher_logs
), code_lines AS (
  SELECT file_name, i, names[i] AS name, TRY_CAST(vals[i] AS INTEGER) AS v
  FROM report, generate_series(1, len(names)) AS g(i)
), firsts AS (
  SELECT file_name, name, arg_min(v, i) AS v, min(i) AS i FROM code_lines GROUP BY 1, 2
), codes AS (
  SELECT file_name,
         map_from_entries(list(struct_pack(k := name, v := v) ORDER BY i) FILTER (WHERE name <> 'EXIT CODE')) AS rc,
         max(v) FILTER (WHERE name = 'EXIT CODE') AS exit_code
  FROM firsts GROUP BY 1
)
SELECT r.file_name, r.process, r.module, TRY_CAST(r.sequence AS INTEGER) AS sequence, r.job_name,
       TRY_CAST(r.run_date AS DATE) AS run_date, TRY_CAST(r.started_at AS TIMESTAMP) AS started_at,
       TRY_CAST(r.ended_at AS TIMESTAMP) AS ended_at,
       nullif(regexp_extract(r.status_text, '^(-?[0-9]+)[ \t]*\\((.*)\\)$', 2), '') AS status,
       TRY_CAST(nullif(regexp_extract(r.status_text, '^(-?[0-9]+)[ \t]*\\((.*)\\)$', 1), '') AS INTEGER) AS status_code,
       r.run_type,
       CASE WHEN cardinality(c.rc) > 0 THEN c.rc END AS return_codes,
       c.exit_code
FROM report r LEFT JOIN codes c ON c.file_name = r.file_name
"""

LOG_HISTORY_RECONCILE_SQL = f"""
SELECT l.file_name, l.process, l.module, l.sequence, l.started_at,
       coalesce(c.n, 0) AS history_rows, coalesce(c.n, 0) > 0 AS found
FROM ({RUN_LOG_RECORDS_SQL}) l
LEFT JOIN (SELECT trim(process) AS p, trim(module) AS m, sequence AS s, date_trunc('second', started_at) AS t,
                  count(*) AS n
           FROM runs_target GROUP BY 1, 2, 3, 4) c
  ON c.p = trim(l.process) AND c.m = trim(l.module) AND c.s = l.sequence
 AND c.t = date_trunc('second', l.started_at)
WHERE l.process IS NOT NULL AND l.module IS NOT NULL AND l.sequence IS NOT NULL AND l.started_at IS NOT NULL
"""

RUN_LOG_HISTORY_MERGE_SQL = f"""
WITH reported AS (
  SELECT *, trim(process) AS kp, trim(module) AS km, date_trunc('second', started_at) AS ks,
         row_number() OVER (PARTITION BY trim(process), trim(module), sequence, date_trunc('second', started_at)
                            ORDER BY file_name DESC) AS rn
  FROM ({RUN_LOG_RECORDS_SQL}) rec
  WHERE process IS NOT NULL AND module IS NOT NULL AND sequence IS NOT NULL AND started_at IS NOT NULL
), latest AS (SELECT * FROM reported WHERE rn = 1)
SELECT h.process, h.module, h.sequence, h.started_at,
       coalesce(l.ended_at, h.ended_at) AS ended_at, coalesce(l.status, h.status) AS status,
       coalesce(l.run_date, h.run_date) AS run_date
FROM runs_target h
LEFT JOIN latest l ON l.kp = trim(h.process) AND l.km = trim(h.module) AND l.sequence = h.sequence
                  AND l.ks = date_trunc('second', h.started_at)
UNION ALL
SELECT l.kp, l.km, l.sequence, l.started_at, l.ended_at, l.status, l.run_date
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM runs_target h
                  WHERE trim(h.process) = l.kp AND trim(h.module) = l.km AND h.sequence = l.sequence
                    AND date_trunc('second', h.started_at) = l.ks)
"""
