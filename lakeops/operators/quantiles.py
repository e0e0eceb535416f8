"""Exact per-group medians without collecting a whole group.

A median needs the middle values of each group, and a plain exact percentile holds every
value of a group in one task, which a hot group cannot afford. This works in passes that
each scan the values once with partial aggregation:

1. a bounded quantile sketch per group gives a bracket ``[lo, hi]`` around the middle
   ranks, and a second pass counts the values below and inside it;
2. while a group's bracket holds more than ``max_collect`` values, a histogram pass cuts
   the bracket into ``bins`` bins (count, least and greatest value per bin, pre-aggregated
   in every task) and keeps the bin that holds the middle ranks. When the two middle ranks
   fall in different bins they are the greatest value of the first bin and the least of
   the next non-empty one, and a bin holding a single value gives it directly;
3. the groups still open collect only their bracket, at most ``max_collect`` values,
   from which the middle ranks are read exactly.

Bins are monotone in the value, so a bin's values are exactly those between its least
and greatest value, and the counts stay exact across passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .joins import join_with_small


GLOBAL = ["_g"]


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _with_group(left: DataFrame, right: DataFrame, group: list[str], how: str = "inner") -> DataFrame:
    """``left`` joined with the per-group rows of ``right``. Without grouping keys ``right``
    has at most one row, whose values are attached as literals (a join on a constant key
    would be planned as a cross join)."""
    if group != GLOBAL:
        if how == "inner":
            return join_with_small(left, right, group, "inner")
        return left.join(right, group, how)
    row = right.first()
    extra = [f for f in right.schema.fields if f.name not in group]
    if row is None:
        if how == "inner":
            return left.limit(0).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
        return left.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return left.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in extra])


def exact_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000,
                 max_collect: int = 1_000_000, bins: int = 1024, max_passes: int = 64) -> DataFrame:
    """One row per group of ``keys`` with ``n`` and ``median`` of the non-NULL ``value``:
    the middle value, or the mean of the two middle values for an even count."""
    group = list(keys) or GLOBAL
    values = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
    if not keys:
        values = values.withColumn("_g", F.lit(0))
    values = values.filter(F.col("_v").isNotNull())

    width = 2.0 / accuracy
    sketch = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - width), min(1.0, 0.5 + width)], accuracy).alias("_b"))
    bounds = _checkpoint(sketch.select(*group, "n", F.col("_b")[0].alias("lo"), F.col("_b")[1].alias("hi")))
    counted = _with_group(values, bounds, group).groupBy(*group, "n", "lo", "hi").agg(
        F.count(F.when(F.col("_v") < F.col("lo"), 1)).alias("below"),
        F.count(F.when((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")), 1)).alias("inside"))
    state = _checkpoint(counted.select(*group, "n", "lo", "hi", "below", "inside",
                                       F.lit(None).cast("double").alias("m1"), F.lit(None).cast("double").alias("m2")))

    r1 = ((F.col("n") + 1) / 2).cast("bigint")
    r2 = (F.col("n") / 2 + 1).cast("bigint")
    for _ in range(max_passes):
        wide = F.col("m1").isNull() & (F.col("inside") > max_collect)
        big = state.filter(wide)
        if big.isEmpty():
            break
        state = _checkpoint(state.filter(~wide).unionByName(_narrow(values, big, group, bins, r1, r2)))

    open_groups = state.filter(F.col("m1").isNull())
    joined = _with_group(values, open_groups.select(*group, "lo", "hi"), group)
    inside = (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))
    picked = joined.filter(inside).groupBy(*group).agg(F.array_sort(F.collect_list("_v")).alias("_mid"))
    if group == GLOBAL:
        # The one open group's numbers go to the collected bracket, not the other way round.
        paired = _with_group(picked, open_groups.drop("m1", "m2"), group)
    else:
        paired = open_groups.join(picked, group, "left")
    read = paired.select(
        *group, "n",
        F.get(F.col("_mid"), (r1 - F.col("below") - 1).cast("int")).alias("m1"),
        F.get(F.col("_mid"), (r2 - F.col("below") - 1).cast("int")).alias("m2"))
    done = state.filter(F.col("m1").isNotNull()).select(*group, "n", "m1", "m2")
    out = done.unionByName(read).select(*group, "n", ((F.col("m1") + F.col("m2")) / 2).alias("median"))
    return out.select(*keys, "n", "median")


def _narrow(values: DataFrame, big: DataFrame, group: list[str], bins: int, r1, r2) -> DataFrame:
    """One histogram pass over the brackets of ``big``: each group gets a narrower bracket
    or its two middle values."""
    spread = F.col("hi") - F.col("lo")
    scaled = F.floor((F.col("_v") - F.col("lo")) / spread * F.lit(bins)).cast("int")
    bin_of = F.when(spread > 0, F.least(scaled, F.lit(bins - 1))).otherwise(F.lit(0))
    within = _with_group(values, big.select(*group, "lo", "hi"), group).filter(
        (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    hist = within.groupBy(*group, bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("c"), F.min("_v").alias("vmin"), F.max("_v").alias("vmax"))
    order = Window.partitionBy(*group).orderBy("bin")
    hist = _with_group(hist, big.select(*group, "n", "below", "inside"), group).withColumn(
        "upto", F.col("below") + F.sum("c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first = (F.col("upto") - F.col("c") < r1) & (r1 <= F.col("upto"))
    second = (F.col("upto") - F.col("c") < r2) & (r2 <= F.col("upto"))
    pick = hist.groupBy(*group, "n").agg(
        F.min_by(F.struct("vmin", "vmax", "c", (F.col("upto") - F.col("c")).alias("before")),
                 F.when(first, F.col("bin"))).alias("b1"),
        F.max(F.when(first, F.col("bin"))).alias("bin1"),
        F.max(F.when(second, F.col("bin"))).alias("bin2"),
        F.min(F.when(second, F.col("vmin"))).alias("min2"))
    split = F.col("bin1") != F.col("bin2")
    single = F.col("b1.vmin") == F.col("b1.vmax")
    return pick.select(
        *group, "n",
        F.col("b1.vmin").alias("lo"), F.col("b1.vmax").alias("hi"),
        F.col("b1.before").alias("below"), F.col("b1.c").alias("inside"),
        F.when(split, F.col("b1.vmax")).when(single, F.col("b1.vmin")).alias("m1"),
        F.when(split, F.col("min2")).when(single, F.col("b1.vmin")).alias("m2"),
    )
