"""People, client, character and transaction reports over the landing area.

Every report is a narrow chain of scans, projections, filters and at most one
aggregation or equi-join; filters sit below joins so Catalyst pushes them to the
scan, and aggregations run partial-then-final so a hot key never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..session import checkpoint_root, fresh_work_dir
from ..sinks import writers
from ..sources import people as src
from ..tables import read_table
from . import views

# The person extract as one statement with bound thresholds.
PERSON_EXTRACT_STATEMENT = """
SELECT id, name, email, age, salary
FROM {people}
WHERE age > :min_age AND salary > :min_salary
"""

PERSON_EXTRACT_SCHEMA = "id string, name string, email string, age int, salary double"
ENRICHED_TRANSACTIONS_SCHEMA = ("person_id string, person_name string, person_age int, company_id string, "
                                "amount double, txn_date string")


def _money_sum(col: str) -> F.Column:
    """Sum of money values as double, which takes values of any size."""
    return F.sum(F.col(col).cast("double"))


def age_salary_profile_unfiltered(people: DataFrame) -> DataFrame:
    """Head count (non-NULL ages), earliest hire date text and salary totals per age."""
    return people.groupBy("age").agg(
        F.count("age").alias("people"),
        F.min("hire_date").alias("earliest_hire_date"),
        _money_sum("salary").alias("total_salary"),
        F.max("salary").alias("max_salary"),
    )


def age_salary_profile(people: DataFrame, min_age: int = 35, min_total: float = 20000,
                       min_max: float = 1000) -> DataFrame:
    """Ages above ``min_age`` whose payroll exceeds ``min_total`` and top salary ``min_max``.

    The age bound is on the grouping key, so Catalyst applies it before the aggregation.
    """
    profile = age_salary_profile_unfiltered(people)
    return profile.filter(
        (F.col("age") > min_age) & (F.col("total_salary") > min_total) & (F.col("max_salary") > min_max)
    )


def enriched_transactions(txns: DataFrame, people: DataFrame, min_age: int = 25,
                          initial: str = "A") -> DataFrame:
    """Transactions of people older than ``min_age`` whose name starts with ``initial``."""
    chosen = people.filter((F.col("age") > min_age) & (F.substring("name", 1, 1) == F.lit(initial)))
    chosen = chosen.select(F.col("id"), F.col("name").alias("person_name"), F.col("age").alias("person_age"))
    joined = txns.join(chosen, txns["person_id"] == chosen["id"], "inner")
    return joined.select("person_id", "person_name", "person_age", txns["company_id"], "amount", "txn_date")


def person_extract(people: DataFrame, min_age: int = 25, min_salary: float = 5000) -> DataFrame:
    return people.filter((F.col("age") > min_age) & (F.col("salary") > min_salary)).select(
        "id", "name", "email", "age", "salary")


def person_extract_sql(people: DataFrame, min_age: int = 25, min_salary: float = 5000) -> DataFrame:
    """The person extract as SQL with the thresholds bound as parameters."""
    return views.sql_query(people.sparkSession, PERSON_EXTRACT_STATEMENT,
                           {"min_age": int(min_age), "min_salary": float(min_salary)}, people=people)


def write_delimited_and_read_back(df: DataFrame, path: str, schema: str, sep: str = "|") -> DataFrame:
    """Write a report as delimited text with a header, replacing earlier output, and
    continue from the written files."""
    writers.csv_write(df, path, sep=sep, mode="overwrite")
    return writers.csv_read(df.sparkSession, path, schema, sep=sep)


def annual_salary(people: DataFrame) -> DataFrame:
    return people.select("id", "name", "salary", rules.annual_salary(F.col("salary")).alias("annual_salary"))


def salary_band(people: DataFrame) -> DataFrame:
    return people.select("id", "salary", rules.salary_band(F.col("salary")).alias("band"))


def client_category(clients: DataFrame) -> DataFrame:
    return clients.select("client_id", "phone", rules.client_category(F.col("sex"), F.col("age")).alias("category"))


def client_category_sql(spark: SparkSession, clients: DataFrame) -> DataFrame:
    """The same rule called from SQL through the registered temporary function."""
    rules.register_sql_rules(spark)
    return spark.sql("SELECT client_id, phone, client_category(sex, age) AS category FROM {clients}",
                     clients=clients)


def people_age_extremes(people: DataFrame, young: int = 20, old: int = 60) -> DataFrame:
    return people.filter((F.col("age") > old) | (F.col("age") < young)).select("id", "name", "age")


def people_first_rows(people_text: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` people by id (byte order), ties broken by the other columns.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps ``n`` rows).
    """
    order = [F.col(c).asc_nulls_first() for c in people_text.columns]
    top = people_text.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id", "name")


def people_sample(people_text: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    The draw is a hash of the seed and the row's ``file_name`` and ``line_no``, so the sample stays the same
    however the rows are laid out in files and partitions.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "file_name", "line_no"), F.lit(1_000_000))
    return people_text.where(draw < int(fraction * 1_000_000)).select("id", "name")


def company_txn_summary(txns: DataFrame) -> DataFrame:
    return txns.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.min("amount").alias("min_amount"),
        _money_sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def transactions_with_people(txns: DataFrame, people: DataFrame) -> DataFrame:
    p = people.select("id", "name", "age", "salary")
    return txns.join(p, txns["person_id"] == p["id"], "inner").select("name", "age", "salary", "amount", "txn_date")


def characters_age_stats(chars: DataFrame, bound_text: str = "13") -> DataFrame:
    """Greatest and total age, and how many are older than the bound given as text."""
    bound = F.lit(bound_text).cast("bigint")
    return chars.agg(
        F.max("age").alias("max_age"),
        F.sum("age").alias("total_age"),
        F.count(F.when(F.col("age") > bound, 1)).alias("older_than_13"),
    )


def characters_sentences(chars: DataFrame) -> DataFrame:
    """One sentence per character; NULL name or age gives NULL."""
    sentence = F.when(
        F.col("name").isNotNull() & F.col("age").isNotNull(),
        F.format_string("El personaje %s tiene %d años", F.col("name"), F.col("age")),
    )
    return chars.select(sentence.alias("sentence"))


# Jobs over a folder of tables ------------------------------------------------------------

def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def write_profile_formats(profile: DataFrame, out_dir: str) -> None:
    """Write a report as pipe-delimited text with a header, as Parquet and as Avro, each
    replacing earlier output at its path."""
    writers.csv_write(profile, f"{out_dir}/csv", sep="|", mode="overwrite")
    writers.parquet_write(profile, f"{out_dir}/parquet")
    writers.avro_write(profile, f"{out_dir}/avro")


def age_salary_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """The age profile, written in three formats from one materialised result; returns the
    Parquet copy."""
    profile = age_salary_profile(src.people(_landing(spark, root)))
    checkpoint_root(spark)
    profile = profile.checkpoint(eager=True)
    out_dir = fresh_work_dir(spark, "age_salary_profile")
    write_profile_formats(profile, out_dir)
    return spark.read.parquet(f"{out_dir}/parquet")


def age_salary_profile_unfiltered_job(spark: SparkSession, root: str) -> DataFrame:
    return age_salary_profile_unfiltered(src.people(_landing(spark, root)))


def enriched_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched transactions written as pipe-delimited text with a header; returns the
    written rows."""
    landing = _landing(spark, root)
    result = enriched_transactions(src.transactions(landing, with_file=False), src.people(landing))
    path = f"{fresh_work_dir(spark, 'enriched_transactions')}/enriched"
    return write_delimited_and_read_back(result, path, ENRICHED_TRANSACTIONS_SCHEMA)


def person_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """The person extract written as pipe-delimited text with a header and read back."""
    extract = person_extract_sql(src.people(_landing(spark, root)))
    path = f"{fresh_work_dir(spark, 'person_extract')}/extract"
    return write_delimited_and_read_back(extract, path, PERSON_EXTRACT_SCHEMA)


def annual_salary_job(spark: SparkSession, root: str) -> DataFrame:
    return annual_salary(src.people(_landing(spark, root)))


def salary_band_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_band(src.people(_landing(spark, root)))


def client_category_job(spark: SparkSession, root: str) -> DataFrame:
    """The categories through the rule's SQL form, which stays registered for the session's own statements."""
    return client_category_sql(spark, src.clients(_landing(spark, root)))


def people_age_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    return people_age_extremes(src.people(_landing(spark, root)))


def people_untyped_read_job(spark: SparkSession, root: str) -> DataFrame:
    return src.people_text(_landing(spark, root))


def people_first_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return people_first_rows(src.people_text(_landing(spark, root)))


def people_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return people_sample(src.people_text(_landing(spark, root), keep=("file_name", "line_no")))


def transactions_directory_read_job(spark: SparkSession, root: str) -> DataFrame:
    return src.transactions(_landing(spark, root))


def company_txn_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return company_txn_summary(src.transactions(_landing(spark, root)))


def transactions_with_people_job(spark: SparkSession, root: str) -> DataFrame:
    landing = _landing(spark, root)
    return transactions_with_people(src.transactions(landing), src.people(landing))


def characters_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed character records, materialised once (a reliable checkpoint) for the several
    reports that use them."""
    chars = src.characters(_landing(spark, root))
    checkpoint_root(spark)
    return chars.checkpoint(eager=True)


def characters_age_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return characters_age_stats(src.characters(_landing(spark, root)))


def characters_sentences_job(spark: SparkSession, root: str) -> DataFrame:
    return characters_sentences(src.characters(_landing(spark, root)))


# DuckDB statements of the same results, over views named after the tables -----------------

def fields_sql(folder: str, sep: str) -> str:
    """Data lines of one UTF-8 landing folder split on an unquoted delimiter."""
    return (f"(SELECT file_name, line_no, string_split(decode(line), '{sep}') AS f FROM "
            f"(SELECT * FROM landing_lines WHERE starts_with(file_name, 'landing/{folder}/') AND line_no > 1))")


def int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({expr}) AS INTEGER) END"


def double_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


PEOPLE_SQL = f"""
SELECT nullif(f[1], '') AS id, nullif(f[2], '') AS name, nullif(f[3], '') AS phone, nullif(f[4], '') AS email,
       nullif(f[5], '') AS hire_date, {int_sql("nullif(f[6], '')")} AS age,
       {double_sql("nullif(f[7], '')")} AS salary, nullif(f[8], '') AS company_id
FROM {fields_sql("people", "|")}
"""

PEOPLE_UNTYPED_READ_SQL = f"""
SELECT nullif(f[1], '') AS id, nullif(f[2], '') AS name, nullif(f[3], '') AS phone, nullif(f[4], '') AS email,
       nullif(f[5], '') AS hire_date, nullif(f[6], '') AS age, nullif(f[7], '') AS salary,
       nullif(f[8], '') AS company_id
FROM {fields_sql("people", "|")}
"""

PEOPLE_FIRST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, phone NULLS FIRST, email NULLS FIRST,
                                        hire_date NULLS FIRST, age NULLS FIRST, salary NULLS FIRST,
                                        company_id NULLS FIRST) AS INTEGER) AS rank, id, name
FROM ({PEOPLE_UNTYPED_READ_SQL})
QUALIFY rank <= 5
"""

TRANSACTIONS_SQL = f"""
SELECT file_name, nullif(f[1], '') AS person_id, nullif(f[2], '') AS company_id,
       {double_sql("nullif(f[3], '')")} AS amount, nullif(f[4], '') AS txn_date
FROM {fields_sql("transactions", ",")}
"""

AGE_SALARY_PROFILE_UNFILTERED_SQL = f"""
SELECT age, count(age) AS people, min(hire_date) AS earliest_hire_date,
       CAST(sum(CAST(salary AS DECIMAL(38, 8))) AS DOUBLE) AS total_salary, max(salary) AS max_salary
FROM ({PEOPLE_SQL}) GROUP BY age
"""

AGE_SALARY_PROFILE_SQL = f"""
SELECT * FROM ({AGE_SALARY_PROFILE_UNFILTERED_SQL})
WHERE age > 35 AND total_salary > 20000 AND max_salary > 1000
"""

PERSON_EXTRACT_SQL = f"SELECT id, name, email, age, salary FROM ({PEOPLE_SQL}) WHERE age > 25 AND salary > 5000"

ANNUAL_SALARY_SQL = f"SELECT id, name, salary, salary * 12 AS annual_salary FROM ({PEOPLE_SQL})"

SALARY_BAND_SQL = f"""
SELECT id, salary, CASE WHEN salary IS NULL THEN NULL WHEN salary > 5000 THEN 'high'
                        WHEN salary > 3000 THEN 'medium' ELSE 'low' END AS band
FROM ({PEOPLE_SQL})
"""

PEOPLE_AGE_EXTREMES_SQL = f"SELECT id, name, age FROM ({PEOPLE_SQL}) WHERE age > 60 OR age < 20"

ENRICHED_TRANSACTIONS_SQL = f"""
SELECT t.person_id, p.name AS person_name, p.age AS person_age, t.company_id, t.amount, t.txn_date
FROM ({TRANSACTIONS_SQL}) t JOIN ({PEOPLE_SQL}) p ON t.person_id = p.id
WHERE p.age > 25 AND substring(p.name, 1, 1) = 'A'
"""

TRANSACTIONS_WITH_PEOPLE_SQL = f"""
SELECT p.name, p.age, p.salary, t.amount, t.txn_date
FROM ({TRANSACTIONS_SQL}) t JOIN ({PEOPLE_SQL}) p ON t.person_id = p.id
"""

COMPANY_TXN_SUMMARY_SQL = f"""
SELECT company_id, count(*) AS txns, min(amount) AS min_amount,
       CAST(sum(CAST(amount AS DECIMAL(38, 8))) AS DOUBLE) AS total_amount, max(amount) AS max_amount
FROM ({TRANSACTIONS_SQL}) GROUP BY company_id
"""

CLIENT_CATEGORY_SQL = f"""
SELECT nullif(f[1], '') AS client_id, nullif(f[6], '') AS phone,
       CASE WHEN age IS NULL THEN NULL
            WHEN f[2] = 'MASCULINO' THEN CASE WHEN age >= 50 THEN 'PREMIUM' WHEN age >= 30 THEN 'TOP' ELSE 'REGULAR' END
            ELSE CASE WHEN age >= 40 THEN 'PREMIUM' WHEN age >= 25 THEN 'TOP' ELSE 'REGULAR' END END AS category
FROM (SELECT f, {int_sql("nullif(f[3], '')")} AS age FROM {fields_sql("clients", ",")})
"""

CHARACTERS_SQL = """
SELECT f[1] AS name,
       CASE WHEN regexp_matches(trim(f[2], ' \t'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[2], ' \t') AS BIGINT) END AS age,
       f[3] AS sex
FROM (SELECT string_split(decode(line), ',') AS f FROM landing_lines WHERE starts_with(file_name, 'landing/characters/'))
"""

CHARACTERS_AGE_STATS_SQL = f"""
SELECT max(age) AS max_age, sum(age)::BIGINT AS total_age, count(*) FILTER (WHERE age > 13) AS older_than_13
FROM ({CHARACTERS_SQL})
"""

CHARACTERS_SENTENCES_SQL = f"""
SELECT CASE WHEN name IS NOT NULL AND age IS NOT NULL
            THEN 'El personaje ' || name || ' tiene ' || CAST(age AS VARCHAR) || ' años' END AS sentence
FROM ({CHARACTERS_SQL})
"""
