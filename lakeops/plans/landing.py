"""Retail landing-area loads: typed tables from the raw delimited files, and their checks.

Binding by header name is the safe default (a declared schema bound by position puts
fields in the wrong columns when a file has more columns than the schema); the
positional reader is kept for parity with loads that depend on it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks import writers
from ..sources.landing import FolderSpec, bind_by_position, delimited_rows, read_delimited
from ..session import fresh_work_dir
from ..tables import read_table
from .people import double_sql, fields_sql, int_sql

# Declared column types of the six retail tables, bound by header name.
RETAIL_SCHEMAS = {
    "categories": "category_id int, category_name string, description string",
    "products": ("product_id int, product_name string, supplier_id int, category_id int, "
                 "quantity_per_unit string, unit_price double, units_in_stock int"),
    "order_details": "order_id int, product_id int, unit_price double, quantity double, discount double",
    "orders": ("order_id int, customer_id string, employee_id string, order_date date, required_date date, "
               "shipped_date date, ship_via int, freight double, ship_name string, ship_address string, "
               "ship_city string, ship_region string, ship_postal_code string, ship_country string"),
    "customers": ("customer_id string, company_name string, contact_name string, contact_title string, "
                  "address string, city string, region string, postal_code string, country string, "
                  "phone string, fax string"),
    "employees": ("employee_id string, last_name string, first_name string, title string, "
                  "title_of_courtesy string, birth_date string, hire_date string, address string, city string, "
                  "region string, postal_code string, country string, home_phone string"),
}

# The seven-column order schema of the original load script, bound by position.
ORDERS_POSITIONAL_SCHEMA = ("order_id int, customer_id int, employee_id string, order_date string, "
                            "required_date string, shipped_date string, ship_country string")

ORDER_DETAILS_POSITIONAL_SCHEMA = "order_id int, product_id int, unit_price double, quantity double, discount double"

# The declared Avro record for categories: four nullable strings that default to NULL.
CATEGORIES_AVRO_SCHEMA = """{
  "type": "record",
  "name": "categories",
  "fields": [
    {"name": "category_id", "type": ["null", "string"], "default": null},
    {"name": "category_name", "type": ["null", "string"], "default": null},
    {"name": "description", "type": ["null", "string"], "default": null},
    {"name": "picture", "type": ["null", "string"], "default": null}
  ]
}"""


def order_quantity_profile(details: DataFrame, min_lines: int = 5, min_quantity: float = 12) -> DataFrame:
    """Orders with more than ``min_lines`` detail lines whose smallest quantity exceeds
    ``min_quantity``, with their quantity statistics."""
    profile = details.groupBy("order_id").agg(
        F.count("order_id").alias("line_count"),
        F.min("quantity").alias("min_quantity"),
        F.sum(F.col("quantity").cast("double")).alias("total_quantity"),
        F.max("quantity").alias("max_quantity"),
    )
    return profile.filter((F.col("line_count") > min_lines) & (F.col("min_quantity") > min_quantity))


def retail_table(landing: DataFrame, name: str) -> DataFrame:
    """One retail table, typed and bound by header name; ``file_name`` is kept."""
    return read_delimited(landing, FolderSpec(name), RETAIL_SCHEMAS[name], by_name=True, keep=("file_name",))


def retail_tables(landing: DataFrame) -> dict[str, DataFrame]:
    """The six retail tables, typed and bound by header name; ``file_name`` is kept."""
    return {name: retail_table(landing, name) for name in RETAIL_SCHEMAS}


def landing_load(landing: DataFrame, out_dir: str | None = None, parallel_writes: int = 6) -> DataFrame:
    """Load the six retail tables and report each one's file count, data rows and rows with
    a NULL first column.

    With ``out_dir`` each table is written as Parquet (keeping ``file_name`` as lineage)
    and the report is computed from the written tables, so the raw lines are parsed once.
    The six tables are independent, so their writes are submitted as concurrent Spark jobs
    from up to ``parallel_writes`` threads; the scheduler then fills the cluster with the
    tasks of all six instead of running six small jobs one after another.
    """
    if out_dir is None:
        tables = retail_tables(landing)
    else:
        spark = landing.sparkSession

        def load(name: str) -> tuple[str, DataFrame]:
            writers.parquet_write(retail_table(landing, name), f"{out_dir}/{name}")
            return name, spark.read.parquet(f"{out_dir}/{name}")

        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            tables = dict(pool.map(load, RETAIL_SCHEMAS))
    stats = []
    for name, df in tables.items():
        first_col = RETAIL_SCHEMAS[name].split()[0]
        stats.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(first_col).isNull(), 1)).alias("null_keys"),
        ))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    # Files are counted from their first lines, so a file with a header and no data counts too.
    folder = F.regexp_extract("file_name", r"^landing/([^/]+)/", 1)
    files = (landing.filter((F.col("line_no") == 1) & F.col("file_name").startswith("landing/"))
             .select(folder.alias("table_name"), "file_name")
             .groupBy("table_name").agg(F.count_distinct("file_name").alias("files")))
    out = out.join(files, "table_name", "left")
    return out.select("table_name", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), "rows", "null_keys")


def orders_positional(landing: DataFrame) -> DataFrame:
    return bind_by_position(delimited_rows(landing, FolderSpec("orders")), ORDERS_POSITIONAL_SCHEMA)


def orders_by_name(landing: DataFrame) -> DataFrame:
    return read_delimited(landing, FolderSpec("orders"), RETAIL_SCHEMAS["orders"], by_name=True)


def order_details_positional(landing: DataFrame) -> DataFrame:
    return bind_by_position(delimited_rows(landing, FolderSpec("order_details")), ORDER_DETAILS_POSITIONAL_SCHEMA)


def landing_file_manifest(landing: DataFrame) -> DataFrame:
    """One row per landing file: line count, bytes of the line values, greatest line number."""
    return landing.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
        F.max("line_no").alias("max_line_no"),
    )


def categories_declared(landing: DataFrame) -> DataFrame:
    """Category rows in the declared four-string record, bound by position."""
    rows = delimited_rows(landing, FolderSpec("categories"))
    return bind_by_position(rows, "category_id string, category_name string, description string").withColumn(
        "picture", F.lit(None).cast("string"))


# Jobs over a folder of tables ------------------------------------------------------------

def order_quantity_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return order_quantity_profile(order_details_positional(read_table(spark, root, "landing_lines")))


def landing_load_job(spark: SparkSession, root: str) -> DataFrame:
    out_dir = fresh_work_dir(spark, "landing_load")
    landing_load(read_table(spark, root, "landing_lines"), out_dir).write.parquet(f"{out_dir}/_load_report")
    return spark.read.parquet(f"{out_dir}/_load_report")


def landing_orders_positional_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_positional(read_table(spark, root, "landing_lines"))


def landing_orders_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_name(read_table(spark, root, "landing_lines"))


def landing_file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return landing_file_manifest(read_table(spark, root, "landing_lines"))


def categories_avro_declared_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the categories as Avro under the declared schema and read them back."""
    path = f"{fresh_work_dir(spark, 'categories_avro')}/categories"
    cats = categories_declared(read_table(spark, root, "landing_lines"))
    writers.avro_write(cats, path, schema=CATEGORIES_AVRO_SCHEMA)
    return writers.avro_read(spark, path, schema=CATEGORIES_AVRO_SCHEMA)


# DuckDB statements of the same results, over views named after the tables -----------------

LANDING_FILE_MANIFEST_SQL = """
SELECT file_name, count(*) AS lines, sum(octet_length(line)) AS bytes, max(line_no) AS max_line_no
FROM landing_lines
GROUP BY 1
"""

ORDER_QUANTITY_PROFILE_SQL = f"""
SELECT order_id, count(order_id) AS line_count, min(quantity) AS min_quantity,
       CAST(sum(CAST(quantity AS DECIMAL(38, 8))) AS DOUBLE) AS total_quantity, max(quantity) AS max_quantity
FROM (SELECT {int_sql("nullif(f[1], '')")} AS order_id, {double_sql("nullif(f[4], '')")} AS quantity
      FROM {fields_sql("order_details", ",")})
GROUP BY order_id
HAVING count(order_id) > 5 AND min(quantity) > 12
"""

CATEGORIES_AVRO_DECLARED_SQL = f"""
SELECT nullif(f[1], '') AS category_id, nullif(f[2], '') AS category_name, nullif(f[3], '') AS description,
       CAST(NULL AS VARCHAR) AS picture
FROM {fields_sql("categories", ",")}
"""
