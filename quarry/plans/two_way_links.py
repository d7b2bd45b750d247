"""The tables that are looked up by both of their ids, laid out for either way.

Which products were on an order, and which orders had a product; where an order
went, and which orders went to a place. One copy of each table serves both
questions, since its files are narrow in both ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import dm
from quarry.runtime import in_parallel, materialize, scratch_path
from quarry.sources import staging
from quarry.sources.tables import write_along_curve

#: Table -> its other id, and the dimension and column that name it.
MEMBERS = {
    "link_orders_products": ("product_id", "product", "product_cd"),
    "link_order_country": ("country_id", "country", "country"),
    "link_order_city": ("city_id", "city", "city"),
    "link_order_postal_cd": ("postal_cd_id", "postal_codes", "postal_code"),
}


def publish_both_ways(lines: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build the tables of MEMBERS and write them below ``root``; the tables read back, and the dimensions behind them."""
    spark = lines.sparkSession
    dm.require_loads(lines, ["orders", *[dimension for _, dimension, _ in MEMBERS.values()]])
    named = ["orders", *[dimension for _, dimension, _ in MEMBERS.values()]]
    built = in_parallel({name: (lambda name=name: materialize(dm.build_table(lines, name, {}), f"two-way-{name}")) for name in named})

    def write(table: str) -> DataFrame:
        rows = dm.build_table(lines, table, dict(built))
        write_along_curve(rows, f"{root}/{table}", ["order_id", MEMBERS[table][0]])
        return spark.read.schema(dm.SPECS[table].schema).parquet(f"{root}/{table}")

    return built | in_parallel({table: (lambda table=table: write(table)) for table in MEMBERS})


def with_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row of the tables of MEMBERS with codes in place of ids: table_name, order_cd, its dates and member."""
    orders = tables["orders"].withColumnRenamed("id", "order_id")

    def named(table: str) -> DataFrame:
        column, dimension, name = MEMBERS[table]
        members = tables[dimension].select(F.col("id").alias(column), F.col(name).alias("member"))
        rows = tables[table].select("order_id", column).join(members, column).join(orders, "order_id")
        return rows.select(F.lit(table).alias("table_name"), "order_cd", "order_date", "ship_date", "member")

    return reduce(DataFrame.unionByName, [named(table) for table in MEMBERS])


def publish_dm_links_both_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact and the place links of the dimension layer for lookups by either id, and read them back by code."""
    return with_codes(publish_both_ways(staging.order_lines(spark, folder), scratch_path(spark, "two-way-links")))
