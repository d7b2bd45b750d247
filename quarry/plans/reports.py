"""Reports that read the built models back: totals, reconciliations, wide views.

Facts are aggregated by their order key before they are joined to the order
table, so each join sees one row per order instead of one per line. No report
reads the facts' own keys, so their rows aren't numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import dds, dm
from quarry.sources import staging

TOTAL = "decimal(38,4)"
EMPLOYEE = dds.PROPERTY_ID["order_employee"]


def dds_order_totals_from(orders_: DataFrame, fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("sales").cast(TOTAL).alias("sales")
    )
    return orders_.join(per_order, "order_id", "left").select(
        "order_num",
        F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"),
        F.col("sales").cast(TOTAL).alias("sales"),
    )


def dm_order_totals_from(orders_: DataFrame, fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy(F.col("order_id").alias("id")).agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("sales").alias("__sales")
    )
    return (
        orders_.select("id", "order_cd")
        .join(per_order, "id", "left")
        .groupBy("order_cd")
        .agg(
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("fact_rows"),
            F.sum("__sales").cast(TOTAL).alias("sales"),
        )
    )


def sales_differences(dds_totals: DataFrame, dm_totals: DataFrame) -> DataFrame:
    left = dds_totals.select(F.col("order_num").alias("__dds_code"), F.col("sales").alias("dds_sales"))
    right = dm_totals.select(F.col("order_cd").alias("__dm_code"), F.col("sales").alias("dm_sales"))
    both = left.join(right, F.col("__dds_code") == F.col("__dm_code"), "full_outer")
    return both.where(~F.col("dds_sales").eqNullSafe(F.col("dm_sales"))).select(
        F.coalesce("__dds_code", "__dm_code").alias("order_code"), "dds_sales", "dm_sales"
    )


ROUNDTRIP_KEY = ["order_id", "product_id", "sales", "quantity", "profit"]


def fact_roundtrip(lines: DataFrame, orders_: DataFrame, products_: DataFrame, fact: DataFrame) -> DataFrame:
    """Tuples whose count among staging lines differs from their count in the fact."""
    staged = lines.groupBy(*ROUNDTRIP_KEY).agg(F.count(F.lit(1)).alias("staging_rows"))
    back = (
        fact.groupBy("order_id", "product_id", "sales", "quantity", "profit")
        .agg(F.count(F.lit(1)).alias("__n"))
        .join(orders_.select(F.col("order_id"), F.col("order_num")), "order_id", "left")
        .join(products_.select("product_id", "product_src_id"), "product_id", "left")
        .groupBy(
            F.col("order_num").alias("order_id"),
            F.col("product_src_id").alias("product_id"),
            "sales",
            "quantity",
            "profit",
        )
        .agg(F.sum("__n").alias("fact_rows"))
    )
    back = back.select(*[F.col(c).alias(f"__b_{c}") for c in ROUNDTRIP_KEY], "fact_rows")
    cond = [F.col(c).eqNullSafe(F.col(f"__b_{c}")) for c in ROUNDTRIP_KEY]
    joined = staged.join(back, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"__b_{c}")).alias(c) for c in ROUNDTRIP_KEY],
        F.coalesce("staging_rows", F.lit(0)).cast("long").alias("staging_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
    ).where(F.col("staging_rows") != F.col("fact_rows"))


def order_properties_wide(orders_: DataFrame, properties: DataFrame, employee: DataFrame) -> DataFrame:
    """One row per order with the sorted distinct values of each property."""
    pid = F.col("property_id")
    # Only employee rows are looked up; the other properties hold no value_int.
    people = employee.select(F.col("employee_id").alias("value_int"), "employee_name")
    named = properties.where(pid == EMPLOYEE).join(people, "value_int", "left")
    per_order = named.unionByName(properties.where(pid != EMPLOYEE), allowMissingColumns=True).groupBy("order_id").agg(
        F.array_sort(F.collect_set(F.when(pid == 3, F.col("value_date")))).alias("order_dates"),
        F.array_sort(F.collect_set(F.when(pid == 4, F.col("value_date")))).alias("ship_dates"),
        F.array_sort(F.collect_set(F.when(pid == 1, F.col("value_text")))).alias("postal_codes"),
        F.collect_set(
            F.when((pid == EMPLOYEE) & F.col("value_int").isNotNull(), F.struct("value_int", "employee_name"))
        ).alias("__employees"),
    )
    empty_dates = F.array().cast("array<date>")
    empty_text = F.array().cast("array<string>")
    return orders_.join(per_order, "order_id", "left").select(
        "order_num",
        F.coalesce("order_dates", empty_dates).alias("order_dates"),
        F.coalesce("ship_dates", empty_dates).alias("ship_dates"),
        F.coalesce("postal_codes", empty_text).alias("postal_codes"),
        F.coalesce(
            F.array_sort(F.filter(F.transform("__employees", lambda e: e["employee_name"]), lambda n: n.isNotNull())),
            empty_text,
        ).alias("employees"),
    )


def sales_by_region_month(fact: DataFrame, orders_: DataFrame, region_link: DataFrame, region: DataFrame) -> DataFrame:
    per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("__rows"), F.sum("sales").alias("__sales"))
    dated = per_order.join(orders_.select(F.col("id").alias("order_id"), "order_date"), "order_id")
    regions = region_link.select("order_id", "region_id").join(
        region.select(F.col("id").alias("region_id"), "region"), "region_id"
    )
    return (
        dated.join(regions, "order_id")
        .groupBy("region", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("__rows").cast("long").alias("fact_rows"), F.sum("__sales").cast(TOTAL).alias("sales"))
    )


def sales_by_category(fact: DataFrame, products_: DataFrame, sub_category: DataFrame, category: DataFrame) -> DataFrame:
    """Detail-store fact lines and sales per (category, subcategory) through the product hierarchy."""
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("__rows"), F.sum("sales").alias("__sales"))
    named = (
        per_product.join(products_.select("product_id", "product_sub_category_id"), "product_id", "left")
        .join(sub_category, "product_sub_category_id", "left")
        .join(category, "product_category_id", "left")
    )
    return named.groupBy(
        F.col("product_category_name").alias("category"), F.col("product_sub_category_name").alias("subcategory")
    ).agg(F.sum("__rows").cast("long").alias("fact_lines"), F.sum("__sales").cast(TOTAL).alias("sales"))


# ---------------------------------------------------------------- queries

DDS_FACT = "link_order_product"
DM_FACT = "link_orders_products"


def _dds(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    """Detail-store tables by name; the fact and the order properties come without keys of their own."""
    lines = staging.order_lines(spark, folder)
    people = staging.region_managers(spark, folder)
    built: dict[str, DataFrame] = {}

    def need(table: str) -> DataFrame:
        if table not in built:
            built[table] = dds.build_table(spark, lines, people, table, built)
        return built[table]

    for table in tables:
        if table == DDS_FACT:
            built[table] = dds.fact_members(lines, need("orders"), need("products"))
        elif table == "order_properties":
            grain = dds.order_grain(lines, need("orders"))
            built[table] = dds.property_members(grain, people, need("employee")).distinct()
        else:
            need(table)
    dds.require_loads(lines, built)
    return built


def _dm(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    """Dimension-layer tables by name; the fact and the links come without keys of their own."""
    lines = staging.order_lines(spark, folder)
    built: dict[str, DataFrame] = {}

    def need(table: str) -> DataFrame:
        if table not in built:
            built[table] = dm.build_table(lines, table, built)
        return built[table]

    for table in tables:
        if table == DM_FACT:
            built[table] = dm.fact_members(lines, need("orders"), need("product")).distinct()
        elif table in dm.ORDER_LINKS:
            grain = dm.order_grain(lines, need("orders"))
            built[table] = dm.link_members(grain, need(dm.ORDER_LINKS[table][0]), table).distinct()
        else:
            need(table)
    dm.require_loads(lines, built, built)
    return built


def dds_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per detail-store order: fact lines and their sales total."""
    t = _dds(spark, folder, "orders", DDS_FACT)
    return dds_order_totals_from(t["orders"], t[DDS_FACT])


def dm_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension-layer order code: fact rows over all its date rows, and their sales."""
    t = _dm(spark, folder, "orders", DM_FACT)
    return dm_order_totals_from(t["orders"], t[DM_FACT])


def fact_sales_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose sales total differs between the two models' facts."""
    return sales_differences(dds_order_totals(spark, folder), dm_order_totals(spark, folder))


def dds_fact_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Detail-store fact joined back to its codes, reconciled against staging lines."""
    t = _dds(spark, folder, "orders", "products", DDS_FACT)
    lines = staging.order_lines(spark, folder)
    return fact_roundtrip(lines, t["orders"], t["products"], t[DDS_FACT])


def dds_order_properties_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The order property table read back as one row per order."""
    t = _dds(spark, folder, "orders", "employee", "order_properties")
    return order_properties_wide(t["orders"], t["order_properties"], t["employee"])


def dm_sales_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and sales by region and order month, through the region link."""
    t = _dm(spark, folder, "orders", DM_FACT, "region", "link_order_region")
    return sales_by_region_month(t[DM_FACT], t["orders"], t["link_order_region"], t["region"])


def dds_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Detail-store fact lines and sales per product category and subcategory."""
    t = _dds(spark, folder, "products", "dict_product_sub_category", "dict_product_category", DDS_FACT)
    return sales_by_category(
        t[DDS_FACT], t["products"], t["dict_product_sub_category"], t["dict_product_category"]
    )
