"""A user's own row function applied to every row, as an Arrow-batched pandas UDF.

Built-in expressions are preferred everywhere in this package; this is the one path for
logic that only exists as Python. The function receives pandas Series (one per input
column, a batch of rows at a time) and returns a Series of the same length.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vectorised(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a function of pandas Series as a column function.

    Functions defined in this package are shipped to the Python workers by value, so the
    workers need not have the package installed.
    """
    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__.startswith("lakeops."):
        cloudpickle.register_pickle_by_value(module)
    return F.pandas_udf(fn, returnType=return_type)


def apply_udf(df: DataFrame, fn: Callable[..., pd.Series], cols: list[str], return_type: str,
              name: str = "result", keep: list[str] | None = None) -> DataFrame:
    """Add ``name`` = ``fn(*cols)`` to every row (keeping ``keep`` or all columns)."""
    udf = vectorised(fn, return_type)
    base = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*base, udf(*[F.col(c) for c in cols]).alias(name))


def initials(name: pd.Series) -> pd.Series:
    """Upper-case initials of each word of a name ("Ana Peña" -> "AP"); NULL stays NULL."""
    return name.map(lambda n: None if n is None else "".join(w[0] for w in str(n).split() if w).upper())


def salary_per_year_of_age(salary: pd.Series, age: pd.Series) -> pd.Series:
    """Monthly salary divided by age in years; NULL when either is missing or age is 0."""
    out = salary.astype("float64") / age.astype("float64").where(age != 0)
    return out.where(out.notna(), None)
