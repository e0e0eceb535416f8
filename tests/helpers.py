"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if abs(value) < 1e12 else float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    a = normalise(actual, digits)
    e = normalise(expected, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")


def shuffled_rows(df) -> int:
    """Rows that went through the shuffles of a query whose result has been collected."""
    def written(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return written(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(written(plan.children().apply(i)) for i in range(plan.children().size()))

    return written(df._jdf.queryExecution().executedPlan())
