"""Physical plans: no Cartesian products, no Python in the model, pruned and pushed-down scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import dds, dm, incremental
from quarry.sources import staging


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_have_no_cartesian_product_or_python(spark, small):
    lines = staging.order_lines(spark, small)
    people = staging.region_managers(spark, small)
    for df in (
        dm.build_table(lines, "link_orders_products", {}),
        dds.build_table(spark, lines, people, "link_order_product", {}),
        dds.build_table(spark, lines, people, "order_properties", {}),
    ):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "PythonEval" not in text and "BatchEvalPython" not in text


def test_scans_read_only_needed_columns(spark, small):
    lines = staging.order_lines(spark, small)
    text = plan_text(dm.dimension(lines, "city"))
    assert "ReadSchema: struct<city:string>" in text


def test_landing_time_filter_reaches_the_scan(spark, small):
    lines = staging.order_lines(spark, small)
    first = lines.where(F.col("loaded_at") < incremental._cutoff())
    text = plan_text(dm.customers(first))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThan(loaded_at" in text


def test_key_assignment_computes_its_input_once(spark, small):
    from quarry.operators.keys import assign_keys

    lines = staging.order_lines(spark, small)
    for distinct in (False, True):
        keyed = assign_keys(lines.select("order_id", "product_id", "sales"), "k", distinct=distinct)
        keyed.collect()
        final = plan_text(keyed).split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
