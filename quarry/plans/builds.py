"""Whole-model builds: stage, check, then publish to a new location.

A build first checks the staging rules of every column it loads (one scan).
Each table is then built and staged under the session's checkpoint folder,
which cuts the lineage: later tables read stored dimensions instead of
re-running their plans, and a lost executor costs a re-read, not a rebuild.
Shared work is done once for the whole model: every single-column dimension
comes out of one scan and one shuffle, and the distinct order attributes
("order grain") are joined to the order table once for all order links and
properties. When every table is staged, all declared constraints are
checked; only if none is violated are the tables published to
``<root>/<run id>/<table>``. Large tables are numbered, laid out by
``order_id`` and staged in one shuffle each, and published by renaming their folder, small ones by writing
them. A failed check writes nothing under ``root``; every rebuild goes to a
new run folder, so a rerun after a stop starts clean.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.checks import ConstraintViolation, enforce, model_report
from quarry.operators.keys import assign_clustered_keys
from quarry.plans import dds, dm
from quarry.runtime import in_parallel, materialize, materialize_at, move_folder, remove_folder, scratch_path
from quarry.sources import staging
from quarry.sources.tables import TableSpec, write_table

DM_AUDITS = ("audit_product_duplicates", "audit_order_duplicates")

SIZES = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def new_run_folder(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


class Stage:
    """Tables of one build, staged under the checkpoint folder before they are published."""

    def __init__(self, label: str):
        self.label = label
        self.tables: dict[str, DataFrame] = {}
        self.paths: dict[str, str] = {}

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` as table ``name``."""
        path = scratch_path(df.sparkSession, f"{self.label}-{name}")
        stored = materialize_at(df, path)
        self.tables[name] = stored
        self.paths[name] = path
        return stored

    def discard(self) -> None:
        """Remove the tables that this build has staged."""
        spark = next(iter(self.tables.values())).sparkSession
        for path in self.paths.values():
            remove_folder(spark, path)
        self.paths.clear()

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """A table read out of a larger staged table; published by writing it."""
        self.tables[name] = df
        return df

    def publish(self, run: str, names, specs: dict[str, TableSpec]) -> None:
        """Publish each table under ``run``: large clustered tables by renaming their
        staged folder, the others by writing them with their declared types."""
        spark = next(iter(self.tables.values())).sparkSession
        for name in names:
            target = f"{run}/{name}"
            spec = specs.get(name)
            layout = spec.cluster_by if spec else ()
            source = self.paths.get(name)
            if source and layout and move_folder(spark, source, target):
                continue
            df = spec.conform(self.tables[name]) if spec else self.tables[name]
            write_table(df, target, layout)


def _sizes(spark: SparkSession, counts: dict[str, int], names) -> DataFrame:
    return spark.createDataFrame([(n, int(counts[n])) for n in names], SIZES)


def _row_counts(tables: dict[str, DataFrame], names) -> dict[str, int]:
    counted = reduce(
        DataFrame.unionByName,
        [tables[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "n") for n in names],
    )
    return {r.t: r.n for r in counted.collect()}


def stage_dm(lines: DataFrame) -> Stage:
    """Build and stage every dimension-layer table and both audits.

    Tables that do not depend on each other are built as concurrent Spark
    jobs, level by level.
    """
    stage = Stage("dm")
    first = in_parallel(
        {
            "dictionaries": lambda: materialize(dm.dictionaries(lines), "dm-dictionaries"),
            "customers": lambda: stage.put("customers", dm.customers(lines)),
            "product": lambda: stage.put("product", dm.product(lines)),
            "orders": lambda: stage.put("orders", dm.orders(lines)),
        }
    )
    for table in dm.SINGLE:
        stage.view(table, dm.dimension_from(first["dictionaries"], table))
    product, orders = first["product"], first["orders"]
    known_orders = orders.count()
    link = "link_product_category_product_subcategory"
    second = in_parallel(
        {
            link: lambda: stage.put(
                link, dm.category_subcategory_link(lines, stage.tables["product_category"], stage.tables["product_subcategory"])
            ),
            "grain": lambda: materialize(dm.order_grain(lines, orders), "dm-order-grain"),
            "fact": lambda: stage.put(
                "link_orders_products",
                assign_clustered_keys(dm.fact_members(lines, orders, product), "id", "order_id", known_orders, distinct=True),
            ),
            "audit_product": lambda: stage.put("audit_product_duplicates", dm.audit_product_duplicates(product)),
            "audit_order": lambda: stage.put("audit_order_duplicates", dm.audit_order_duplicates(orders)),
        }
    )
    grain = second["grain"]

    def put_link(name: str, dim: str) -> DataFrame:
        pairs = dm.link_members(grain, stage.tables[dim], name)
        return stage.put(name, assign_clustered_keys(pairs, "id", "order_id", known_orders, distinct=True))

    in_parallel({name: (lambda name=name, dim=dim: put_link(name, dim)) for name, (dim, _) in dm.ORDER_LINKS.items()})
    return stage


def build_dm(spark: SparkSession, lines: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Build, check and publish the dimension-layer model; returns (run folder, sizes)."""
    # Dimensions hold the distinct staging values of their columns, so the
    # staging rules are exactly the dimensions' required-column and length
    # rules; link and fact ids come from inner lookups and fresh keys.
    dm.require_loads(lines, dm.TABLES)
    stage = stage_dm(lines)
    counts = _row_counts(stage.tables, list(dm.TABLES) + list(DM_AUDITS))
    run = new_run_folder(root)
    stage.publish(run, list(dm.TABLES) + list(DM_AUDITS), dm.SPECS)
    return run, _sizes(spark, counts, list(dm.TABLES) + list(DM_AUDITS))


def stage_dds(spark: SparkSession, lines: DataFrame, people: DataFrame) -> Stage:
    """Build and stage every detail-store table, independent tables as concurrent jobs."""
    stage = Stage("dds")
    first = in_parallel(
        {
            "dictionaries": lambda: materialize(dds.dictionaries(lines), "dds-dictionaries"),
            "orders": lambda: stage.put("orders", dds.orders(lines)),
            "customers": lambda: stage.put("customers", dds.customers(lines)),
        }
    )
    for table in dds.SINGLE:
        stage.view(table, dds.dictionary_from(first["dictionaries"], table))
    stage.view("dict_property", dds.dict_property(spark))
    orders, customers = first["orders"], first["customers"]
    known_orders = orders.count()
    second = in_parallel(
        {
            "sub": lambda: stage.put(
                "dict_product_sub_category", dds.dict_product_sub_category(lines, stage.tables["dict_product_category"])
            ),
            "employee": lambda: stage.put("employee", dds.employee(lines, people, stage.tables["dict_region"])),
            "city": lambda: stage.put(
                "dict_city", dds.dict_city(lines, stage.tables["dict_country"], stage.tables["dict_state"])
            ),
            "grain": lambda: materialize(dds.order_grain(lines, orders), "dds-order-grain"),
        }
    )
    grain = second["grain"]
    products = stage.put("products", dds.products(lines, second["sub"]))
    members = dds.link_members(grain, stage.tables["dict_ship_modes"], customers)
    members["order_properties"] = dds.property_members(grain, people, second["employee"])
    members["link_order_product"] = dds.fact_members(lines, orders, products)

    def put_rows(name: str, rows: DataFrame) -> DataFrame:
        # the fact keeps every staging line, repeats included
        distinct = name != "link_order_product"
        return stage.put(name, assign_clustered_keys(rows, "link_id", "order_id", known_orders, distinct=distinct))

    in_parallel({name: (lambda name=name, rows=rows: put_rows(name, rows)) for name, rows in members.items()})
    return stage


def build_dds(spark: SparkSession, lines: DataFrame, people: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Build, check and publish the detail-store model; returns (run folder, sizes)."""
    dds.require_loads(lines, dds.TABLES)
    stage = stage_dds(spark, lines, people)
    try:
        counts = enforce(model_report(stage.tables, dds.SPECS))
    except ConstraintViolation:
        stage.discard()
        raise
    run = new_run_folder(root)
    stage.publish(run, list(dds.TABLES), dds.SPECS)
    return run, _sizes(spark, counts, list(dds.TABLES))


# ---------------------------------------------------------------- queries


def build_dm_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension-layer model from ``folder`` into a new run folder; table sizes."""
    lines = staging.order_lines(spark, folder)
    _, sizes = build_dm(spark, lines, scratch_path(spark, "dm-model"))
    return sizes


def build_dds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the detail-store model from ``folder`` into a new run folder; table sizes."""
    lines = staging.order_lines(spark, folder)
    people = staging.region_managers(spark, folder)
    _, sizes = build_dds(spark, lines, people, scratch_path(spark, "dds-model"))
    return sizes


def dds_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Primary keys, required columns and foreign keys of every detail-store table, checked."""
    lines = staging.order_lines(spark, folder)
    people = staging.region_managers(spark, folder)
    stage = stage_dds(spark, lines, people)
    return model_report(stage.tables, dds.SPECS).unionByName(dds.discount_report(lines))


def dm_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns and text limits of every dimension-layer table, checked."""
    lines = staging.order_lines(spark, folder)
    stage = stage_dm(lines)
    return model_report(stage.tables, dm.SPECS)
