"""Keep the dimension-layer model current as order lines arrive on a stream.

Each micro-batch is checked against the model's text rules, then appended
table by table: new dimension members and order rows first (new keys
continue from each table's stored maximum; order keys rise with order date
among the new rows), then new link pairs and fact rows, looked up against
the stored tables. Every append adds only rows the table lacks, so a batch
that is replayed after a stop adds nothing twice. An order that gets another
pair of dates has one more order row, to which its stored links and facts are
copied. A greater spelling of a product's name is stored as one more row under
the same id, and readers take the greatest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import too_long
from quarry.operators.checks import ConstraintViolation
from quarry.operators.merge import append_members
from quarry.plans import audits, dm
from quarry.runtime import in_parallel, materialize, materialize_at, remove_folder, scratch_path
from quarry.sources.blocks import read_or_empty
from quarry.sources.staging import table_glob
from quarry.streaming.landing import order_line_stream


def model_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the stored model."""
    stored = read_or_empty(spark, f"{root}/{table}", dm.SPECS[table].schema)
    if table == "product":
        return stored.groupBy("id", "product_cd").agg(F.max("product_name").alias("product_name"))
    return stored


def append_products(names: DataFrame, root: str) -> None:
    """Store new product codes, and greater names of known ones."""
    spark, path = names.sparkSession, f"{root}/product"
    known = model_table(spark, root, "product").withColumnRenamed("product_name", "known_name")
    greater = names.join(known, "product_cd").where("product_name > known_name").select("id", "product_cd", "product_name")
    materialize(greater, "greater-names").write.mode("append").parquet(path)
    append_members(names.join(known, "product_cd", "left_anti"), path, dm.SPECS["product"].schema, "id")


def order_siblings(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, sibling_id) for order rows of one code, among the codes on ``lines``."""
    codes = lines.select(F.col("order_id").alias("order_cd")).distinct()
    rows = orders.join(codes, "order_cd").select("order_cd", F.col("id").alias("order_id"))
    return rows.join(rows.withColumnRenamed("order_id", "sibling_id"), "order_cd").where("order_id <> sibling_id").drop("order_cd")


def with_copies(rows: DataFrame, stored: DataFrame, siblings: DataFrame) -> DataFrame:
    """``rows``, and what ``stored`` holds for each order row under its siblings' ids."""
    copies = stored.join(siblings, "order_id").withColumn("order_id", F.col("sibling_id"))
    return rows.unionByName(copies.select(*rows.columns))


def _check(lines: DataFrame) -> None:
    """Fail the batch if a value breaks a required-column or length rule."""
    required = [c for c in audits.REQUIRED_COLUMNS if c in audits.LENGTH_LIMITS and c != "order_id"]
    counts = lines.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in required],
        *[F.count_if(too_long(c, n)).alias(f"length:{c}") for c, n in audits.LENGTH_LIMITS.items()],
    ).first()
    bad = [("staging", name.split(":")[0], name.split(":")[1], n) for name, n in counts.asDict().items() if n]
    if bad:
        raise ConstraintViolation(bad)


def apply_batch(lines: DataFrame, root: str) -> None:
    """Append everything new in ``lines`` to the model stored under ``root``.

    Tables that do not depend on each other are appended as concurrent jobs:
    first the dimensions, products and order rows, then the links and the fact.
    The batch is stored for the time of the run, so each of them reads only its columns.
    """
    spark = lines.sparkSession
    batch = scratch_path(spark, "dm-batch")
    try:
        lines = materialize_at(dm.stored_lines(lines).drop("row_id", "loaded_at"), f"{batch}/lines")
        _check(lines)
        first = {}
        for table, (source, stored, _) in dm.SINGLE.items():
            values = lines.select(F.col(source).alias(stored))
            if table == "postal_codes":
                values = values.where(F.col(stored).isNotNull())
            first[table] = (lambda t=table, v=values: append_members(v, f"{root}/{t}", dm.SPECS[t].schema, "id"))
        customers = dm.customer_members(lines)
        first["customers"] = lambda: append_members(customers, f"{root}/customers", dm.SPECS["customers"].schema, "id")
        names = dm.product_members(lines)
        first["product"] = lambda: append_products(names, root)
        triples = dm.order_members(lines)
        first["orders"] = lambda: append_members(
            triples, f"{root}/orders", dm.SPECS["orders"].schema, "id", [F.col("order_date").asc_nulls_last()]
        )
        in_parallel(first)

        stored = {t: model_table(spark, root, t) for t in list(dm.SINGLE) + ["orders", "product"]}
        second = {}
        link = "link_product_category_product_subcategory"
        pairs = dm.category_subcategory_link(lines, stored["product_category"], stored["product_subcategory"]).drop("id")
        second[link] = lambda: append_members(pairs, f"{root}/{link}", dm.SPECS[link].schema, "id")
        siblings = order_siblings(lines, stored["orders"]).persist()
        grain = materialize_at(dm.order_grain(lines, stored["orders"]), f"{batch}/grain")
        members = {name: dm.link_members(grain, stored[dim], name) for name, (dim, _) in dm.ORDER_LINKS.items()}
        members["link_orders_products"] = dm.fact_members(lines, stored["orders"], stored["product"])
        for name, rows in members.items():
            every = with_copies(rows, model_table(spark, root, name), siblings)
            second[name] = (lambda n=name, r=every: append_members(r, f"{root}/{n}", dm.SPECS[n].schema, "id", in_place=True))
        try:
            in_parallel(second)
        finally:
            siblings.unpersist()
    finally:
        remove_folder(spark, batch)


def refresh_dm_model(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Run the model refresh over every order line available now, then stop."""
    query = (
        order_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _batch_id: apply_batch(df, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def model_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of every table of the stored model."""
    parts = [
        model_table(spark, root, t).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in dm.TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def stream_dm_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines in ``folder`` into a new dimension-layer model; its table sizes."""
    work = scratch_path(spark, "dm-stream")
    refresh_dm_model(spark, table_glob(folder, "order_lines"), f"{work}/model", f"{work}/checkpoint")
    return model_sizes(spark, f"{work}/model")
