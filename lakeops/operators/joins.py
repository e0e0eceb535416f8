"""Join helpers: broadcast only behind a row-count check, shuffle otherwise.

A broadcast side is shipped whole to every executor, so it must have a proven bound. The
check counts at most ``max_rows + 1`` rows of the small side. Beyond the bound the join
is left to a shuffle join, where adaptive execution splits a skewed hot key into several
tasks (``spark.sql.adaptive.skewJoin.enabled``) and can still switch to a broadcast
at run time when the measured size turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when its row count is within ``max_rows``."""
    return F.broadcast(small) if has_at_most(small, max_rows) else small


def join_with_small(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner",
                    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, materialize: bool = False) -> DataFrame:
    """Join a large table to a side expected to be small, broadcasting it only when its size
    is checked to be within ``max_rows``.

    With ``materialize`` the small side is first written as a reliable checkpoint (in the
    session's checkpoint folder), so that an expensive derived side is computed once for
    both the size check and the join, and survives the loss of an executor.
    """
    if materialize:
        checkpoint_root(small.sparkSession)
        small = small.checkpoint(eager=True)
    return big.join(checked_broadcast(small, max_rows), on=on, how=how)
