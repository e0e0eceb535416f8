"""lakeops: batch analytics for data-lake ETL and for the control tables of the jobs that load a lake.

Every job is a composition of built-in Spark DataFrame operators. The caller owns the
SparkSession; functions take and return DataFrames, and the ``*_job(spark, root)``
entry points read the named Parquet tables below a root folder.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
