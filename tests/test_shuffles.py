"""Large tables: what is shuffled, and how far one task's share can grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry import runtime
from quarry.functions.text import too_long
from quarry.plans import audits, dds, dm
from quarry.sources import staging
from quarry.streaming import landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_row_ids_are_found_without_shuffling_whole_lines(spark, small):
    found = plan(audits.order_line_row_id_repeats(staging.order_lines(spark, small)))
    assert "Join" not in found and found.count("Exchange") == 1


def test_changed_lines_differ_also_where_only_a_missing_value_moves(spark):
    line = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in staging.ORDER_LINES.fields)
    empty = spark.sql(f"SELECT {line}").withColumn("row_id", F.lit(1).cast("long"))
    city, state = empty.withColumn("city", F.lit("x")), empty.withColumn("state", F.lit("x"))
    assert audits.order_line_row_id_repeats(city.union(state)).first().changed
    assert not audits.order_line_row_id_repeats(city.union(city)).first().changed


def test_landing_shuffles_a_batch_once(spark, small, workdir, monkeypatch):
    seen = []
    chosen = landing.latest_per_key

    def record(*args):
        seen.append(plan(chosen(*args)))
        return chosen(*args)

    monkeypatch.setattr(landing, "latest_per_key", record)
    lines = staging.order_lines(spark, small)
    for _ in range(2):
        landing.land_batch(lines, f"{workdir}/landed")
    assert [p.count("Exchange") for p in seen] == [1, 1]
    assert landing.landed_lines(spark, f"{workdir}/landed").count() == lines.select(*landing.IDENTITY).distinct().count()


def test_spellings_are_reduced_before_they_are_sorted(spark, small):
    found = plan(dm.product_members(staging.order_lines(spark, small)))
    assert found.rindex("HashAggregate") > found.rindex("SortAggregate")


def test_link_and_property_rows_are_not_shuffled_before_they_are_numbered(spark, small):
    lines, people = staging.order_lines(spark, small), staging.region_managers(spark, small)
    orders, places = runtime.materialize(dm.orders(lines), "orders"), runtime.materialize(dm.dimension(lines, "city"), "city")
    grain = runtime.materialize(dm.order_grain(lines, orders), "grain")
    assert "Aggregate" not in plan(dm.link_members(grain, places, "link_order_city"))
    orders, employee = runtime.materialize(dds.orders(lines), "orders"), runtime.materialize(dds.build_table(spark, lines, people, "employee", {}), "employee")
    grain = runtime.materialize(dds.order_grain(lines, orders), "grain")
    assert "Aggregate" not in plan(dds.property_members(grain, people, employee))


def test_characters_are_only_counted_in_texts_with_more_bytes(spark):
    texts = {"éé": False, "ééé": False, "éééé": True, "abc   ": False, "abcd": True, "": False, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", too_long("t", 3).alias("long"))
    assert {r.t: r.long for r in found.collect()} == texts
    assert "octet_length" in plan(rows.where(too_long("t", 3)))
