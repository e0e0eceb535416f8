"""Control tables held in a relational database, read and appended over JDBC.

The catalog, parameter and dependency tables of a scheduling platform usually live in the
platform's own database. Reading them with one connection funnels the whole table through
one task; here the read is split into ``slices`` parallel range queries on a numeric
column, each task fetching its slice in batches. Rows outside the bounds are still read
(the first and last slices are open-ended), so the bounds only shape the split and never
drop rows. NULL values and trailing spaces come back as the database holds them.

Nothing in this module starts or embeds a database: it needs a reachable one and its JDBC
driver on the class path, and is used by pointing ``url`` at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import SCHEMAS


def slice_bounds(spark: SparkSession, url: str, table: str, slice_column: str,
                 properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Least and greatest value of the slice column, asked of the database in one query."""
    query = f"(SELECT MIN({slice_column}) AS lo, MAX({slice_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    lo = int(row[0]) if row is not None and row[0] is not None else 0
    hi = int(row[1]) if row is not None and row[1] is not None else lo
    return lo, max(hi, lo)


def read_control_table(spark: SparkSession, url: str, table: str, slice_column: str = "sequence",
                       lower: int | None = None, upper: int | None = None, slices: int = 8,
                       properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on ``slice_column``.

    Without ``lower`` and ``upper`` the bounds are the column's least and greatest value.
    When the table name is a known control table, the result is cast to its declared
    schema, so the types do not depend on the database's own column types.
    """
    if lower is None or upper is None:
        lo, hi = slice_bounds(spark, url, table, slice_column, properties)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    df = spark.read.jdbc(url, table, column=slice_column, lowerBound=lower, upperBound=max(upper, lower + 1),
                         numPartitions=max(1, slices), properties=props)
    declared = SCHEMAS.get(table.split(".")[-1].lower())
    if declared is None:
        return df
    fields = [part.strip().split() for part in declared.split(",")]
    return df.select(*[F.col(name).cast(type_name).alias(name) for name, type_name in fields])


def append_control_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                        batch_size: int = 1_000) -> None:
    """Insert rows into a database table by column name, without a duplicate check; each
    task writes its partition in batches inside its own transaction."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    rows.write.jdbc(url, table, mode="append", properties=props)
