"""Delimited landing-area files held as one row per line.

The landing table keeps every line of every raw file as bytes together with the file
name and the line number. These readers decode the bytes with each folder's charset,
split fields on the delimiter outside double quotes, and bind fields to a declared
schema either by position (as a plain ``.schema(...)`` CSV read does) or by the header
names of each file. All of it is column expressions on the scan, so it runs inside
whole-stage code generation with no Python in the hot path; the only shuffle is the
by-name join of data lines to their file's header row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_with_small

# Charset per landing folder; every other folder is UTF-8.
FOLDER_CHARSET = {"orders": "ISO-8859-1"}

# A run of whitespace-free integer digits, optionally signed.
_INT_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number with an optional exponent (no NaN or Infinity words).
_DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class FolderSpec:
    """How the files of one landing folder are laid out."""

    folder: str
    sep: str = ","
    header: bool = True
    quoted: bool = True

    @property
    def prefix(self) -> str:
        return f"landing/{self.folder}/"

    @property
    def charset(self) -> str:
        return FOLDER_CHARSET.get(self.folder, "UTF-8")


def folder_lines(landing: DataFrame, spec: FolderSpec) -> DataFrame:
    """Decoded text lines of one folder: ``file_name, line_no, text``.

    The prefix test on ``file_name`` is pushed into the Parquet scan. UTF-8 bytes are
    taken as text by a cast, which never fails: common-subexpression elimination may
    evaluate the decoding before the prefix test, on lines of other folders too.
    """
    line = F.col("line")
    text = line.cast("string") if spec.charset == "UTF-8" else F.decode(line, spec.charset)
    return landing.filter(F.col("file_name").startswith(spec.prefix)).select(
        "file_name", "line_no", text.alias("text"))


def split_fields(text: Column, sep: str, quoted: bool = True) -> Column:
    """Split a line into fields.

    With ``quoted`` the delimiter only splits outside double quotes; an unclosed quote lasts to
    the end of the line. Quotes are removed, and an empty field is NULL. The line is read once.
    """
    sep_re = re.escape(sep)
    if not quoted:
        return F.transform(F.split(text, sep_re, -1), lambda f: F.when(f != "", f))
    field = f'{sep_re}((?:[^"{sep_re}]++|"[^"]*+(?:"|$))*+)'
    parts = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(field), 1)
    return F.transform(parts, lambda f: F.nullif(F.replace(f, F.lit('"'), F.lit("")), F.lit("")))


def delimited_rows(landing: DataFrame, spec: FolderSpec) -> DataFrame:
    """Data lines of a folder as ``file_name, line_no, fields`` (header lines dropped)."""
    lines = folder_lines(landing, spec)
    if spec.header:
        lines = lines.filter(F.col("line_no") > 1)
    return lines.select("file_name", "line_no", split_fields(F.col("text"), spec.sep, spec.quoted).alias("fields"))


def header_names(landing: DataFrame, spec: FolderSpec) -> DataFrame:
    """One row per file with its header names: ``file_name, header``."""
    lines = folder_lines(landing, spec).filter(F.col("line_no") == 1)
    return lines.select(
        "file_name",
        F.transform(split_fields(F.col("text"), spec.sep, spec.quoted), lambda h: F.trim(h)).alias("header"),
    )


def typed(raw: Column, type_name: str) -> Column:
    """Convert one text field to a declared type; text that is not a value of the type is NULL.

    Numbers and dates are trimmed of spaces first; strings are kept as they are.
    """
    t = type_name.lower()
    if t in ("string", "str"):
        return raw
    val = F.trim(raw)
    if t in ("int", "integer", "bigint", "long", "smallint"):
        target = "int" if t in ("int", "integer") else ("smallint" if t == "smallint" else "bigint")
        return _try_cast_checked(val, _INT_PATTERN, target)
    if t in ("double", "float"):
        return _try_cast_checked(val, _DECIMAL_PATTERN, "double")
    if t == "date":
        return _try_cast_checked(val, _ISO_DATE_PATTERN, "date")
    raise ValueError(f"unsupported field type {type_name}")


def _try_cast_checked(val: Column, pattern: str, target: str) -> Column:
    return F.when(val.rlike(pattern), val.try_cast(target)).otherwise(F.lit(None).cast(target))


def parse_schema(schema: str) -> list[tuple[str, str]]:
    """``"a int, b string"`` as ``[("a", "int"), ("b", "string")]``."""
    out = []
    for part in schema.split(","):
        name, type_name = part.strip().split()
        out.append((name, type_name))
    return out


def bind_by_position(rows: DataFrame, schema: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind ``fields`` to a declared schema by position; surplus fields are dropped and
    missing ones are NULL, as a plain declared-schema CSV read does."""
    cols = [F.col(k) for k in keep]
    for i, (name, type_name) in enumerate(parse_schema(schema)):
        cols.append(typed(F.get(F.col("fields"), i), type_name).alias(name))
    return rows.select(*cols)


def bind_by_name(rows: DataFrame, headers: DataFrame, schema: str, keep: tuple[str, ...] = (),
                 max_broadcast_files: int = 1_000_000) -> DataFrame:
    """Bind ``fields`` to a declared schema through each file's own header names.

    A column absent from a file's header is NULL. The header table has one small row per
    file, so it is broadcast when its row count is under ``max_broadcast_files`` and joined
    by a shuffle otherwise.
    """
    joined = join_with_small(rows, headers, on="file_name", how="inner", max_rows=max_broadcast_files)
    cols = [F.col(k) for k in keep]
    for name, type_name in parse_schema(schema):
        pos = F.array_position(F.col("header"), name)
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        cols.append(typed(raw, type_name).alias(name))
    return joined.select(*cols)


def read_delimited(landing: DataFrame, spec: FolderSpec, schema: str, by_name: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one landing folder."""
    rows = delimited_rows(landing, spec)
    if by_name:
        return bind_by_name(rows, header_names(landing, spec), schema, keep)
    return bind_by_position(rows, schema, keep)
