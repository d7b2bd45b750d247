"""Values of orders under one column that keeps the type of each.

A property table with a column per type leaves all but one of them null, and
needs a new column for each new type. Here any value goes into one variant
column, and comes back as the type it was stored with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import scratch_path
from quarry.sources import staging

#: Attributes that an order may have several values of, as its lines may disagree.
ATTRIBUTES = ("postal_code", "order_date", "ship_date")
#: Columns that the values are read back into, their types, and the stored types that belong there.
TYPED = {
    "value_text": ("string", "STRING"),
    "value_date": ("date", "DATE"),
    "value_int": ("bigint", "BIGINT"),
    "value_numeric": ("decimal(38,4)", "DECIMAL"),
}


def order_values(lines: DataFrame) -> DataFrame:
    """(order_num, property_name, value) for every attribute value of each order, null ones too, and for its totals."""

    def rows(values: DataFrame, column: str) -> DataFrame:
        return values.select(F.col("order_id").alias("order_num"), F.lit(column).alias("property_name"), F.col(column).cast("variant").alias("value"))

    # a variant has no order, so repeats are removed while the values still have their own type
    parts = [rows(lines.select("order_id", c).distinct(), c) for c in ATTRIBUTES]
    totals = lines.groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    return reduce(DataFrame.unionByName, [*parts, rows(totals, "lines"), rows(totals, "sales")])


def read_as(value: str, column: str) -> Column:
    """``value`` if it was stored as the type of ``column``, else null; nothing is converted."""
    type_, stored = TYPED[column]
    return F.when(F.schema_of_variant(value).startswith(stored), F.try_variant_get(value, "$", type_)).alias(column)


def load_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Store the values known of each order in one column, and read each back into the column of its type."""
    path = scratch_path(spark, "order-values")
    order_values(staging.order_lines(spark, folder)).write.parquet(path)
    stored = spark.read.schema("order_num string, property_name string, value variant").parquet(path)
    return stored.select("order_num", "property_name", *[read_as("value", c) for c in TYPED])
