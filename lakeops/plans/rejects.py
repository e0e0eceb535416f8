"""Defects of the landing files against their declared layouts, and the quarantine of defective lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from ..sources.landing import FolderSpec, delimited_rows, header_names, parse_schema, typed
from ..tables import read_table
from .landing import RETAIL_SCHEMAS

# Layouts with a header line; columns that are not named here hold any text.
LAYOUTS = [(FolderSpec(name), schema) for name, schema in RETAIL_SCHEMAS.items()] + [
    (FolderSpec("people", sep="|"), "age int, salary double"),
    (FolderSpec("transactions"), "amount double"),
    (FolderSpec("clients"), "age int, height double"),
]


def folder_defects(landing: DataFrame, spec: FolderSpec, schema: str) -> DataFrame:
    """One row per defect of a folder's data lines: a wrong number of fields, or a value not of its column's type."""
    def defect(kind: str, column=None, value=None):
        return F.struct(F.lit(kind).alias("defect"), F.lit(column).cast("string").alias("column_name"),
                        (F.lit(None).cast("string") if value is None else value).alias("value"))

    given, expected = F.size("fields"), F.size("header")
    found = [F.when(given > expected, defect("surplus_fields")).when(given < expected, defect("missing_fields"))]
    for name, type_name in parse_schema(schema):
        if type_name != "string":
            place = F.array_position("header", name).cast("int")
            value = F.when(place > 0, F.try_element_at("fields", place))
            found.append(F.when(value.isNotNull() & typed(value, type_name).isNull(), defect("bad_value", name, value)))
    rows = delimited_rows(landing, spec).join(header_names(landing, spec), "file_name")
    defects = rows.select("file_name", "line_no", F.explode(F.array_compact(F.array(*found))).alias("found"))
    return defects.select("file_name", "line_no", "found.*")


def landing_rejects(landing: DataFrame) -> DataFrame:
    """Every defect of every landing file with a declared layout; a line stored twice is reported once."""
    return reduce(DataFrame.unionByName, [folder_defects(landing, *layout) for layout in LAYOUTS]).distinct()


def quarantine(landing: DataFrame, out_dir: str) -> DataFrame:
    """Write the defects to ``out_dir/defects`` and each defective line once, as read, to ``out_dir/lines``."""
    landing_rejects(landing).write.mode("overwrite").parquet(f"{out_dir}/defects")
    defects = landing.sparkSession.read.parquet(f"{out_dir}/defects")
    lines = landing.join(defects, ["file_name", "line_no"], "left_semi").dropDuplicates(["file_name", "line_no"])
    lines.write.mode("overwrite").parquet(f"{out_dir}/lines")
    return defects


def landing_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(read_table(spark, root, "landing_lines"), fresh_work_dir(spark, "rejects"))
