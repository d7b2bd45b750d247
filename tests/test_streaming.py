"""Streaming jobs: every distinct line landed once across batches, stops and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from made_up import DAY, made_up_lines
from quarry.plans import builds
from quarry.sources import staging
from quarry.streaming.dm_refresh import apply_batch, model_sizes, model_table, refresh_dm_model
from quarry.streaming.landing import land_order_lines, landed_lines


def split_by_year(spark, folder, target):
    """Write the staging lines as one file per landing year, plus one file of repeats."""
    lines = staging.order_lines(spark, folder)
    years = sorted(r[0] for r in lines.select(F.year("loaded_at")).distinct().collect())
    for i, year in enumerate(years):
        lines.where(F.year("loaded_at") == year).coalesce(1).write.parquet(f"{target}/part-{i:02d}")
    return lines, years


def test_landing_survives_restarts(spark, odd, workdir):
    source = f"{workdir}/source"
    lines, years = split_by_year(spark, odd, source)
    sink, checkpoint = f"{workdir}/staging", f"{workdir}/checkpoint"
    glob = f"{source}/part-*"
    land_order_lines(spark, glob, sink, checkpoint, max_files_per_trigger=2)
    # A second run after the stop finds nothing new; a late file of repeats adds nothing either.
    land_order_lines(spark, glob, sink, checkpoint, max_files_per_trigger=2)
    lines.limit(500).coalesce(1).write.parquet(f"{source}/part-99")
    land_order_lines(spark, glob, sink, checkpoint, max_files_per_trigger=1)
    landed = landed_lines(spark, sink)
    assert landed.count() == lines.distinct().count()
    assert landed.exceptAll(lines.distinct()).count() == 0


def test_model_refresh_matches_whole_build(spark, small, workdir):
    source = f"{workdir}/source"
    lines, _ = split_by_year(spark, small, source)
    refresh_dm_model(spark, f"{source}/part-*", f"{workdir}/model", f"{workdir}/checkpoint", max_files_per_trigger=1)
    streamed = {r.table_name: r.row_count for r in model_sizes(spark, f"{workdir}/model").collect()}
    stage = builds.stage_dm(lines)
    for table in ("customers", "orders", "link_orders_products", "link_order_city", "postal_codes", "product"):
        assert streamed[table] == stage.tables[table].count(), table


def test_later_dates_and_names_reach_the_stored_model(spark, workdir):
    """The second batch gives an order another date, and its product a greater name."""
    first = made_up_lines(spark, [
        {"row_id": 1, "order_id": "o", "product_id": "p", "product_name": "plain", "city": "a"},
        {"row_id": 2, "order_id": "o", "product_id": "q", "sales": Decimal(5)},
    ])
    second = made_up_lines(spark, [
        {"row_id": 3, "order_id": "o", "order_date": DAY + dt.timedelta(days=1), "product_id": "p", "product_name": "quite plain"}
    ])
    for batch in (first, second, second):
        apply_batch(batch, workdir)
    whole = builds.stage_dm(first.unionByName(second)).tables

    def contents(table):
        facts = table("link_orders_products").withColumnRenamed("id", "fact_id")
        cities = table("link_order_city").withColumnRenamed("id", "link_id")
        orders, products = table("orders"), table("product").withColumnRenamed("id", "product_id")
        return (
            sorted(facts.join(orders, facts.order_id == orders.id).join(products, "product_id")
                   .select("order_date", "product_cd", "product_name", "sales").collect()),
            sorted(cities.join(orders, cities.order_id == orders.id).join(table("city").toDF("city_id", "name"), "city_id")
                   .select("order_date", "name").collect()),
        )

    assert contents(lambda name: model_table(spark, workdir, name)) == contents(whole.get)
