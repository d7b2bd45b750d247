"""Sales tables for dashboards and analysts, made from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.current_lines import latest_lines
from quarry.runtime import materialize
from quarry.sources import staging

MART_KEYS = ("order_date", "region", "segment", "category", "subcategory")


def exact_sum(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,4)")


def sales_mart(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Daily lines, orders, customers and amounts by region, segment and product group, with the sales of returned orders."""
    returned = returns.select("order_id").distinct().withColumn("is_returned", F.lit(True))
    return lines.join(returned, "order_id", "left").groupBy(*MART_KEYS).agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("quantity"),
        exact_sum("sales").alias("sales"),
        exact_sum("profit").alias("profit"),
        F.coalesce(F.sum(F.when(F.col("is_returned"), F.col("sales"))), F.lit(0)).cast("decimal(38,4)").alias("returned_sales"),
    )


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart over current lines, stored in order of date, so that a range of dates reads few files."""
    lines = latest_lines(staging.order_lines(spark, folder))
    return materialize(sales_mart(lines, staging.order_returns(spark, folder)), "sales-mart", cluster_by=MART_KEYS)


def join_runs(rows: DataFrame, within: list[str]) -> DataFrame:
    """Neighbouring rows of equal segment as one, in order of ``first`` and numbered by ``version``."""
    ordered = Window.partitionBy(*within).orderBy("first")
    before = F.lag(F.struct("segment")).over(ordered)
    starts = (before.isNull() | ~before["segment"].eqNullSafe(F.col("segment"))).cast("long")
    numbered = rows.withColumn("starts", starts).withColumn("version", F.sum("starts").over(ordered))
    return numbered.groupBy(*within, "version", "segment").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines")
    )


def customer_history(lines: DataFrame) -> DataFrame:
    """One row for each time that a customer's lines keep one segment, in order of date and row id.

    Runs are joined within each day first, so a customer with a large part of
    all lines is spread over many tasks, and one row per run remains of a day.
    """
    place = F.struct("order_date", "row_id")
    rows = lines.where(F.col("order_date").isNotNull()).select(
        "customer_id", "order_date", "segment", place.alias("first"),
        F.struct("order_date", "row_id", "customer_name").alias("last"), F.lit(1).cast("long").alias("lines"),
    )
    daily = join_runs(rows, ["customer_id", "order_date"]).drop("version", "order_date")
    versions = join_runs(daily, ["customer_id"])
    following = F.lead("first.order_date").over(Window.partitionBy("customer_id").orderBy("version"))
    return versions.select(
        "customer_id", "version", "segment", F.col("last.customer_name").alias("customer_name"),
        F.col("first.order_date").alias("valid_from"), following.alias("valid_to"), "lines",
    )


def build_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of each customer's segment over current lines."""
    return customer_history(latest_lines(staging.order_lines(spark, folder)))


def product_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often they do than by chance."""
    held = materialize(lines.select("order_id", "product_id").distinct(), "order-products")
    counts = held.groupBy("product_id").agg(F.count("*").alias("n"))
    n_orders = held.select("order_id").distinct().count()
    first = held.withColumnRenamed("product_id", "product_a")
    second = held.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    return (
        pairs.join(counts.toDF("product_a", "orders_a"), "product_a")
        .join(counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders") * F.lit(float(n_orders)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs over all landed lines; re-sent lines count once, since an order holds a product or doesn't."""
    return product_pairs(staging.order_lines(spark, folder))
