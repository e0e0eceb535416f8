"""Readers for the people, transaction, client and character landing folders.

Each returns a typed DataFrame built from the line-per-row landing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .landing import FolderSpec, bind_by_position, delimited_rows, folder_lines

PEOPLE = FolderSpec("people", sep="|")
TRANSACTIONS = FolderSpec("transactions")
CLIENTS = FolderSpec("clients")
CHARACTERS = FolderSpec("characters", header=False, quoted=False)

PEOPLE_TEXT_SCHEMA = ("id string, name string, phone string, email string, hire_date string, age string, "
                      "salary string, company_id string")
PEOPLE_SCHEMA = ("id string, name string, phone string, email string, hire_date string, age int, "
                 "salary double, company_id string")
TRANSACTION_SCHEMA = "person_id string, company_id string, amount double, txn_date string"
CLIENT_SCHEMA = "client_id string, sex string, age int, height double, marital_status string, phone string"


def people_text(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """People with every column as text, bound by position, untrimmed."""
    return bind_by_position(delimited_rows(landing, PEOPLE), PEOPLE_TEXT_SCHEMA, keep=keep)


def people(landing: DataFrame) -> DataFrame:
    """People with ``age`` as int and ``salary`` as double (trimmed; non-numbers are NULL)."""
    return bind_by_position(delimited_rows(landing, PEOPLE), PEOPLE_SCHEMA)


def transactions(landing: DataFrame, with_file: bool = True) -> DataFrame:
    """Every transaction file of the folder as one typed table, with its source file name."""
    keep = ("file_name",) if with_file else ()
    return bind_by_position(delimited_rows(landing, TRANSACTIONS), TRANSACTION_SCHEMA, keep=keep)


def clients(landing: DataFrame) -> DataFrame:
    return bind_by_position(delimited_rows(landing, CLIENTS), CLIENT_SCHEMA)


def characters(landing: DataFrame) -> DataFrame:
    """Character lines: ``name, age, sex`` split on every comma with no quoting; age is
    trimmed of spaces and tabs and NULL unless it is an integer. Empty text stays empty."""
    lines = folder_lines(landing, CHARACTERS)
    fields = F.split(F.col("text"), ",", -1)
    age_text = F.btrim(F.get(fields, 1), F.lit(" \t"))
    return lines.select(
        F.get(fields, 0).alias("name"),
        F.when(age_text.rlike(r"^[+-]?[0-9]+$"), age_text.try_cast("bigint")).alias("age"),
        F.get(fields, 2).alias("sex"),
    )
