"""Business rules as native column expressions, plus SQL registration of the same rules.

Keeping rules as Catalyst expressions (instead of Python UDFs) keeps them inside
whole-stage code generation; ``register_sql_rules`` exposes the identical logic to SQL
through SQL-bodied temporary functions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The sex value that selects the higher age thresholds; compared exactly, case-sensitive.
MALE = "MASCULINO"
# Client category thresholds: (TOP from, PREMIUM from) for MALE and for everyone else.
MALE_BOUNDS = (30, 50)
OTHER_BOUNDS = (25, 40)


def annual_salary(salary: Column) -> Column:
    """Monthly salary times twelve; NULL stays NULL."""
    return salary * F.lit(12)


def salary_band(salary: Column, high: float = 5000, medium: float = 3000) -> Column:
    """'high' above ``high``, 'medium' above ``medium``, otherwise 'low'; NULL salary gives NULL."""
    return (F.when(salary.isNull(), F.lit(None).cast("string"))
            .when(salary > high, "high")
            .when(salary > medium, "medium")
            .otherwise("low"))


def client_category(sex: Column, age: Column) -> Column:
    """REGULAR, TOP or PREMIUM from sex and age; NULL age gives NULL."""
    male = sex.eqNullSafe(F.lit(MALE))
    top = F.when(male, MALE_BOUNDS[0]).otherwise(OTHER_BOUNDS[0])
    premium = F.when(male, MALE_BOUNDS[1]).otherwise(OTHER_BOUNDS[1])
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age >= premium, "PREMIUM")
            .when(age >= top, "TOP")
            .otherwise("REGULAR"))


CLIENT_CATEGORY_SQL_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION client_category(sex STRING, age INT)
RETURNS STRING
RETURN CASE
  WHEN age IS NULL THEN NULL
  WHEN sex <=> '{MALE}' THEN CASE WHEN age >= {MALE_BOUNDS[1]} THEN 'PREMIUM'
                                 WHEN age >= {MALE_BOUNDS[0]} THEN 'TOP' ELSE 'REGULAR' END
  ELSE CASE WHEN age >= {OTHER_BOUNDS[1]} THEN 'PREMIUM'
            WHEN age >= {OTHER_BOUNDS[0]} THEN 'TOP' ELSE 'REGULAR' END
END
"""

SALARY_BAND_SQL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION salary_band(salary DOUBLE)
RETURNS STRING
RETURN CASE WHEN salary IS NULL THEN NULL WHEN salary > 5000 THEN 'high'
            WHEN salary > 3000 THEN 'medium' ELSE 'low' END
"""

ANNUAL_SALARY_SQL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION annual_salary(salary DOUBLE)
RETURNS DOUBLE
RETURN salary * 12
"""


def register_sql_rules(spark: SparkSession) -> None:
    """Make the rules callable from SQL in this session."""
    for statement in (CLIENT_CATEGORY_SQL_FUNCTION, SALARY_BAND_SQL_FUNCTION, ANNUAL_SALARY_SQL_FUNCTION):
        spark.sql(statement)
