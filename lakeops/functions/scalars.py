"""Column functions whose meaning goes beyond one built-in: lenient business-date parsing,
guarded division, first regex match and seconds as an interval.

Everything stays a native expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a business date met in control tables and hand-typed requests, tried in
# this order: ISO, day-first with four- or two-digit year, and day-month-name-year.
BUSINESS_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd/MM/yy", "dd-MM-yyyy", "dd-MMM-yy", "dd-MMM-yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_business_date(text: Column | str, formats: tuple[str, ...] = BUSINESS_DATE_FORMATS) -> Column:
    """The first format that reads the trimmed text as a whole date; NULL when none does.

    Parse text dates once, where they enter the lake, and keep them as ``date`` after that.
    """
    value = F.trim(_col(text))
    return F.coalesce(*[F.try_to_date(value, fmt) for fmt in formats])


def divide_or_default(numerator: Column | str, divisor: Column | str, default: int = 1) -> Column:
    """Integer division that gives ``default`` instead of failing on a zero divisor; NULL
    stays NULL."""
    d = _col(divisor)
    return F.when(d == 0, F.lit(default).cast("bigint")).otherwise(F.try_divide(_col(numerator), d).cast("bigint"))


def first_match(text: Column | str, pattern: str) -> Column:
    """The first substring matching ``pattern``, or NULL when nothing matches (where
    ``regexp_extract`` would give an empty string)."""
    return F.regexp_substr(_col(text), F.lit(pattern))


def seconds_to_interval(seconds: Column | str) -> Column:
    """A day-time interval of the given seconds (fraction kept to the microsecond)."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(seconds).cast("decimal(18,6)"))
