"""Retail sales built from the landing files: the order-line table, monthly category sales and basket affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, fresh_work_dir
from ..sources.landing import FolderSpec, read_delimited
from ..tables import read_table
from . import views
from .landing import RETAIL_SCHEMAS, retail_table

# What each customer spent by month, then each customer's first month, then the customers of one first month together.
# All of them bought in that month, so its count is the size of the group.
RETENTION_STEPS = [
    """SELECT customer_id, trunc(order_date, 'month') AS order_month, sum(net_amount) AS spent
       FROM {sales} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    "SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM {previous}",
    """SELECT cohort_month, order_month, count(*) AS customers, coalesce(sum(spent), 0.0D) AS net_sales
       FROM {previous} GROUP BY ALL""",
    """SELECT cohort_month, order_month, CAST(months_between(order_month, cohort_month) AS INT) AS months_later,
              first_value(customers) OVER cohort AS cohort_customers, customers,
              customers / first_value(customers) OVER cohort AS retention, net_sales
       FROM {previous} WINDOW cohort AS (PARTITION BY cohort_month ORDER BY order_month)""",
]


def _lookup(landing: DataFrame, name: str, key: str, *values: str) -> DataFrame:
    """``values`` of each key of a retail table; of repeated keys the row read first counts."""
    rows = read_delimited(landing, FolderSpec(name), RETAIL_SCHEMAS[name], by_name=True, keep=("file_name", "line_no"))
    first = F.min_by(F.struct(*values), F.struct("file_name", "line_no")).alias("first")
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(first).select(key, "first.*")


def sales_fact(landing: DataFrame) -> DataFrame:
    """Every order line with its order, product, category, customer country and net amount.

    The lookups are joined with each other first, so the order lines, the largest table, take part in two joins
    only. A line whose ids are NULL or unknown stays, with NULL in the columns they lead to.
    """
    customers = _lookup(landing, "customers", "customer_id", "country").withColumnRenamed("country", "customer_country")
    orders = _lookup(landing, "orders", "order_id", "order_date", "customer_id").join(customers, "customer_id", "left")
    categories = _lookup(landing, "categories", "category_id", "category_name")
    products = _lookup(landing, "products", "product_id", "product_name", "category_id").join(
        categories, "category_id", "left")
    net = F.col("unit_price") * F.col("quantity") * (1 - F.coalesce("discount", F.lit(0.0)))
    return (retail_table(landing, "order_details").join(products, "product_id", "left").join(orders, "order_id", "left")
            .select("order_id", "order_date", "customer_id", "customer_country", "product_id", "product_name",
                    "category_name", "quantity", net.alias("net_amount")))


def load_sales_fact(landing: DataFrame, path: str) -> DataFrame:
    """Write the sales table to ``path``, replacing earlier output, and return it as written."""
    sales_fact(landing).write.mode("overwrite").parquet(path)
    return landing.sparkSession.read.parquet(path)


def category_sales_monthly(sales: DataFrame) -> DataFrame:
    """Net sales per month and category, with the share of the month and the growth over the calendar month before.

    The windows run over the aggregated rows, at most one per month and category.
    """
    monthly = sales.groupBy(F.trunc("order_date", "month").alias("month"), "category_name").agg(
        F.count(F.lit(1)).alias("order_lines"), F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("net_sales"))
    by_category = Window.partitionBy("category_name").orderBy("month")
    month_total = F.sum("net_sales").over(Window.partitionBy("month"))
    follows = F.lag("month").over(by_category) == F.add_months("month", -1)
    previous = F.when(follows, F.lag("net_sales").over(by_category)).otherwise(0.0)
    rows = monthly.select("*", month_total.alias("total"),
                          F.when(F.col("month").isNotNull(), previous).alias("previous_net_sales"))
    before = F.nullif("previous_net_sales", F.lit(0.0))
    return rows.select("month", "category_name", "order_lines", "net_sales",
                       (F.col("net_sales") / F.nullif("total", F.lit(0.0))).alias("month_share"), "previous_net_sales",
                       ((F.col("net_sales") - F.col("previous_net_sales")) / before).alias("growth"))


def product_affinity(details: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than chance they do (lift).

    A basket holds each product once, so its pairs are bounded by the product range, not by its lines.
    """
    checkpoint_root(details.sparkSession)
    items = details.select("order_id", "product_id").dropna().distinct().checkpoint()
    baskets = items.select("order_id").distinct().count()
    sizes = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    one = items.withColumnRenamed("product_id", "product_a")
    other = items.withColumnRenamed("product_id", "product_b")
    pairs = one.join(other, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("together"))
    lift = F.col("together") * F.lit(float(baskets)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (pairs.join(sizes.toDF("product_a", "baskets_a"), "product_a")
            .join(sizes.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "together", "baskets_a", "baskets_b", lift.alias("lift")))


def customer_retention(sales: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many of them buy in each month, and what they spend."""
    return views.sql_chain(sales.sparkSession, RETENTION_STEPS, sales=sales)


# Jobs over a folder of tables ------------------------------------------------------------

def sales_fact_load_job(spark: SparkSession, root: str) -> DataFrame:
    return load_sales_fact(read_table(spark, root, "landing_lines"), f"{fresh_work_dir(spark, 'sales')}/sales_fact")


def category_sales_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return category_sales_monthly(sales_fact(read_table(spark, root, "landing_lines")))


def product_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    return product_affinity(retail_table(read_table(spark, root, "landing_lines"), "order_details"))


def customer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(sales_fact(read_table(spark, root, "landing_lines")))
