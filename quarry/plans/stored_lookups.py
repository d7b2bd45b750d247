"""Stored order lines that answer lookups by code without a shuffle or a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.modeling import lookup
from quarry.plans import dm
from quarry.plans.current_lines import latest_lines
from quarry.runtime import buckets_for, materialize, scratch_path
from quarry.sources import staging
from quarry.sources.tables import write_bucketed, write_searchable

#: Codes that people look lines up by, and how many different ones a row group of a million lines may hold.
LOOKUP_CODES = {"order_id": 1_000_000, "customer_id": 500_000, "product_id": 500_000}


def store_by_order(lines: DataFrame, root: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """The lines and the order table of the dimension layer, both stored in buckets of the order code."""
    stored = dm.stored_lines(lines).select("order_id", "product_id", *dm.MEASURES)
    orders = dm.orders(lines)
    return write_bucketed(stored, f"{root}/lines", "order_id", buckets), write_bucketed(orders, f"{root}/orders", "order_cd", buckets)


def colocated_fact(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """The fact with its order codes, from lines and orders as :func:`store_by_order` gives them.

    Each line meets its order rows, and repeats are removed, within the bucket
    that both are stored in. Only the product lookup may move rows, those that remain.
    """
    own = lines.select("order_id", "product_id", *dm.MEASURES)
    found = lookup(own, orders, {"order_id": "order_cd"}, {"id": "order_key", "order_date": "order_date", "ship_date": "ship_date"})
    facts = lookup(found.distinct(), product, {"product_id": "product_cd"}, {"id": "product_key"})
    return facts.select(
        F.col("order_key").alias("order_id"), F.col("order_id").alias("order_cd"), "order_date", "ship_date",
        F.col("product_key").alias("product_id"), F.col("product_id").alias("product_cd"), *dm.MEASURES,
    )


def dm_fact_colocated(spark: SparkSession, folder: str) -> DataFrame:
    """Store lines and orders by order code, and build the dimension-layer fact from them without moving the lines."""
    lines = staging.order_lines(spark, folder)
    dm.require_loads(lines, ["orders", "product"])
    stored, orders = store_by_order(lines, scratch_path(spark, "by-order"), buckets_for(lines))
    return colocated_fact(stored, orders, materialize(dm.product(lines), "fact-products"))


def publish_searchable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the current lines so that those of one order, customer or product are found quickly, and read them back."""
    path = scratch_path(spark, "searchable-lines")
    write_searchable(latest_lines(staging.order_lines(spark, folder)), path, LOOKUP_CODES)
    return spark.read.schema(staging.ORDER_LINES).parquet(path)
