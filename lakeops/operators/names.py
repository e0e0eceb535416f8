"""Join names that are nearly equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(name: Column, most: int) -> Column:
    """The name and all its forms with up to ``most`` characters left out."""
    def cut(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(text))
        return F.when(F.length(text) > 0, F.transform(places, lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))).otherwise(F.array(text))

    forms = F.array(name)
    for _ in range(most):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, cut))))
    return forms


def near_names(left: DataFrame, right: DataFrame, name: str, on: list[str], most_edits: int) -> DataFrame:
    """Pairs of rows with equal ``on`` columns whose names are at most ``most_edits`` inserted, deleted or replaced
    characters apart: ``on``, the left name, the right one as ``other``, and ``edits``.

    Such names become equal when at most as many characters are left out of each, so only names that share a shortened
    form are compared. A name of n characters has about n ** most_edits / 2 forms: names, not texts.
    """
    def forms(df: DataFrame, called: str) -> DataFrame:
        return df.select(*on, F.col(name).alias(called), F.explode(F.transform(
            shortened(F.col(name), most_edits), lambda form: F.xxhash64(form))).alias("_form")).distinct()

    pairs = forms(left, name).join(forms(right, "other"), [*on, "_form"]).select(*on, name, "other").distinct()
    return pairs.withColumn("edits", F.levenshtein(name, "other")).where(F.col("edits") <= most_edits)
