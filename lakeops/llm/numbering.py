"""Gapless numbers and running totals within groups of any size.

A window over a whole group would put the group into one task. Here each group is cut into
hash buckets: the buckets' totals are small and are summed in order, and only the rows of
one bucket of one group are ever ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], key: str, value: Column, name: str, seed: int = 0,
                  buckets: int = 256) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by a seeded hash of ``key``, so reruns agree and the order is as good as
    random. NULLs in ``group`` form a group of their own; rows with equal keys stand together in
    the order of their values. With ``value`` 1 the total is a gapless number from 0. ``df`` is
    read twice: the first reading needs only the columns of the group, the key and the value.
    """
    order, bucket, size = f"{name}__order", f"{name}__bucket", f"{name}__size"
    rows = df.withColumn(order, F.xxhash64(F.lit(seed), F.col(key))).withColumn(size, value.cast("long"))
    rows = rows.withColumn(bucket, F.pmod(F.col(order), F.lit(buckets)).cast("int"))
    by_bucket = rows.groupBy(*group, bucket).agg(F.sum(size).alias(size))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    base = by_bucket.select(*(F.col(c).alias(f"{name}__{i}") for i, c in enumerate(group)),
                            F.col(bucket).alias(f"{name}__at"),
                            F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(f"{name}__base"))
    same = [F.col(c).eqNullSafe(F.col(f"{name}__{i}")) for i, c in enumerate(group)]
    joined = rows.join(base, [*same, F.col(bucket) == F.col(f"{name}__at")])
    within = Window.partitionBy(*group, bucket).orderBy(order, key, size).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(*df.columns, (F.col(f"{name}__base") + F.coalesce(F.sum(size).over(within), F.lit(0)))
                         .alias(name))
