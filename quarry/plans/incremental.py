"""Incremental jobs: current-lines merge, appends to dimension-layer tables, clustered publish."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.merge import append_members, current_rows, merge_latest
from quarry.plans import dm
from quarry.runtime import scratch_path
from quarry.sources import staging
from quarry.sources.tables import write_table

# Rows per file of the clustered fact (about 100 MB of Parquet).
FACT_FILE_ROWS = 4_000_000

# Landing time that splits staging into a first load and a later batch (UTC).
CUTOFF = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def _cutoff() -> F.Column:
    return F.timestamp_seconds(F.lit(int(CUTOFF.timestamp())))


def landing_batches(lines: DataFrame) -> list[DataFrame]:
    """Staging split into the lines landed before the cutoff and those landed after it.

    Each batch is a filter on landing time, pushed down to the scan.
    """
    return [lines.where(F.col("loaded_at") < _cutoff()), lines.where(F.col("loaded_at") >= _cutoff())]


def upsert_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staging, batch by batch, into a current-lines table; one row per row id, latest wins."""
    lines = staging.order_lines(spark, folder)
    path = scratch_path(spark, "current-lines")
    for batch in landing_batches(lines):
        merge_latest(batch, path, "row_id", "loaded_at")
    return current_rows(spark, path).select(*staging.ORDER_LINE_COLUMNS)


def append_new_customers_dm(spark: SparkSession, folder: str) -> DataFrame:
    """Customers built from lines landed before the cutoff, then later customers appended."""
    lines = staging.order_lines(spark, folder)
    path = scratch_path(spark, "dm-customers")
    first = lines.where(F.col("loaded_at") < _cutoff())
    later = lines.where(F.col("loaded_at") >= _cutoff())
    dm.require_loads(lines, ["customers"])
    dm.customers(first).write.parquet(path)
    schema = dm.SPECS["customers"].schema
    append_members(dm.customer_members(later), path, schema, "id")
    return spark.read.schema(schema).parquet(path)


def append_new_orders_dm(spark: SparkSession, folder: str) -> DataFrame:
    """Orders built from lines landed before the cutoff, then later order rows appended by date."""
    lines = staging.order_lines(spark, folder)
    path = scratch_path(spark, "dm-orders")
    first = lines.where(F.col("loaded_at") < _cutoff())
    later = lines.where(F.col("loaded_at") >= _cutoff())
    dm.require_loads(lines, ["orders"])
    dm.orders(first).write.parquet(path)
    schema = dm.SPECS["orders"].schema
    append_members(dm.order_members(later), path, schema, "id", [F.col("order_date").asc_nulls_last()])
    return spark.read.schema(schema).parquet(path)


def publish_dm_fact_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension-layer fact written range-clustered by order id, read back whole."""
    lines = staging.order_lines(spark, folder)
    built: dict[str, DataFrame] = {}
    fact = dm.build_table(lines, "link_orders_products", built)
    dm.require_loads(lines, ["link_orders_products", *built], built)
    path = scratch_path(spark, "dm-fact")
    write_table(fact, path, ("order_id",), FACT_FILE_ROWS)
    return spark.read.parquet(path)
