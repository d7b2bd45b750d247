"""Results don't depend on cut spaces, session settings or line breaks in exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_date, parse_decimal, parse_integer
from quarry.operators.checks import ConstraintViolation
from quarry.plans import audits, dds, dm, incremental
from quarry.sources import staging
from quarry.streaming.landing import land_batch


@pytest.fixture()
def padded(spark, small):
    """Ten real lines, each also as an invented copy whose codes and city end in spaces beyond their limits."""
    lines = staging.order_lines(spark, small).where("order_date is not null").orderBy("row_id", "loaded_at").limit(10)
    copies = lines.withColumns(
        {c: F.rpad(c, 80, " ") for c in ("city", "order_id", "product_id")}
        | {"sales": F.col("sales") + 1, "row_id": F.col("row_id") + 10_000_000}
    )
    # a trailing space within the limit counts, so both spellings are padded
    originals = lines.withColumns({"city": F.rpad("city", 32, " "), "order_id": F.rpad("order_id", 64, " "), "product_id": F.rpad("product_id", 32, " ")})
    return originals.unionByName(copies).cache()


def test_cut_text_keeps_links_and_facts(padded):
    dm.require_loads(padded, dm.TABLES)
    built = {}
    fact = dm.build_table(padded, "link_orders_products", built)
    orders = built["orders"].groupBy("order_cd").count().withColumnRenamed("count", "rows")
    measured = padded.select(F.rpad(F.rtrim("order_id"), 64, " ").alias("order_cd"), F.rtrim("product_id").alias("p"), *dm.MEASURES).distinct()
    assert fact.count() == measured.join(orders, "order_cd").agg(F.sum("rows")).first()[0]
    assert dm.dimension(padded, "city").count() == padded.select(F.rtrim("city")).distinct().count()
    links = dm.build_table(padded, "link_order_city", built)
    assert links.select("order_id").distinct().count() == built["orders"].count()


def test_appends_equal_a_full_build(spark, padded, workdir):
    later = F.when(F.col("row_id") > 10_000_000, F.lit("2024-05-01")).otherwise("2023-05-01").cast("timestamp")
    padded.withColumn("loaded_at", later).write.parquet(f"{workdir}/order_lines.parquet")
    lines = staging.order_lines(spark, workdir)
    assert incremental.append_new_orders_dm(spark, workdir).count() == dm.orders(lines).count()
    assert incremental.append_new_customers_dm(spark, workdir).count() == dm.customers(lines).count()


def test_only_the_stored_product_name_has_a_limit(padded):
    row = padded.limit(1)
    names = [row.withColumn("product_name", F.lit(n)) for n in ("A" * 300, "B")]
    dm.require_loads(names[0].unionByName(names[1]), ["product"])
    with pytest.raises(ConstraintViolation):
        dm.require_loads(names[0], ["product"])


def test_replays_in_another_time_zone_add_nothing(spark, small, workdir):
    lines = staging.order_lines(spark, small).dropDuplicates(["row_id", "loaded_at"]).where("day(loaded_at) in (1, 31)")
    try:
        for zone in ("UTC", "Pacific/Auckland", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            land_batch(lines, f"{workdir}/landed") if zone == "UTC" else land_batch(spark.read.schema(staging.ORDER_LINES).parquet(f"{workdir}/copy"), f"{workdir}/landed")
            if zone == "UTC":
                lines.write.parquet(f"{workdir}/copy")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert spark.read.parquet(f"{workdir}/landed").count() == spark.read.parquet(f"{workdir}/copy").count() > 0


def test_a_final_line_break_is_no_number_or_date(spark):
    row = spark.createDataFrame([("12\n", "1.5\n", "1/2/2024\n", "2024-01-02\n")], "a string, b string, c string, d string")
    assert list(row.select(parse_integer("a"), parse_decimal("b"), parse_date("c"), parse_date("d")).first()) == [None] * 4


def test_estimates_count_empty_strings(spark):
    lines = spark.createDataFrame([("",), ("a",), ("b",)], "city string")
    assert audits.approx_staging_cardinality(lines).first()["distinct_estimate"] == 3


def test_orders_of_a_region_without_manager_have_a_null_employee(spark, small, workdir):
    staging.order_lines(spark, small).where("region = 'East'").write.parquet(f"{workdir}/order_lines.parquet")
    staging.region_managers(spark, small).where("region <> 'East'").write.parquet(f"{workdir}/region_managers.parquet")
    rows = dds.dds_prop_employee(spark, workdir)
    orders = staging.order_lines(spark, workdir).select("order_id").distinct().count()
    assert rows.where("value_int is null").count() == rows.count() == orders
