"""Lookups on stored lines: no shuffle by order code, no scan of row groups without a code."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck
from quarry.plans import dm, stored_lookups
from quarry.plans.sql import duckdb_sql
from quarry.runtime import materialize
from quarry.sources import staging
from quarry.sources.tables import write_searchable


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_colocated_fact_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    found = stored_lookups.dm_fact_colocated(spark, folder)
    assert found.where("order_id IS NULL OR product_id IS NULL").isEmpty()
    assert_same_rows(found.drop("order_id", "product_id").collect(), duck(folder, duckdb_sql("dm_fact_colocated")))


def test_order_lookup_moves_no_lines(spark, small, workdir):
    lines = staging.order_lines(spark, small)
    stored, orders = stored_lookups.store_by_order(lines, workdir, 5)
    products = materialize(dm.product(lines), "products")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = stored.join(orders, stored["order_id"] == orders["order_cd"]).select(stored["*"], "id", "order_date").distinct()
        fact = plan_of(stored_lookups.colocated_fact(stored, orders, products))
        assert "Exchange" not in plan_of(found) and "SortMergeJoin" in plan_of(found)
        # the lines move once, for their products
        assert fact.count("Exchange hashpartitioning(product_id") == 1 and "Exchange hashpartitioning(order" not in fact
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def rows_scanned(df) -> int:
    """Rows that the scan of a collected frame has read."""
    def scans(node):
        if "FileSourceScan" in node.getClass().getSimpleName():
            yield node.metrics().apply("numOutputRows").value()
        if "Adaptive" in node.getClass().getSimpleName():
            yield from scans(node.executedPlan())
        children = node.children()
        for i in range(children.size()):
            yield from scans(children.apply(i))

    return sum(scans(df._jdf.queryExecution().executedPlan()))


def test_lookup_of_one_code_skips_row_groups(spark, workdir):
    codes = spark.range(200_000).selectExpr("concat('code ', hash(id)) AS code", "repeat('x', 20) AS other").repartition(4)
    write_searchable(codes, workdir + "/codes", {"code": 5000}, row_group_bytes=100_000)
    wanted = codes.first().code
    found = spark.read.parquet(workdir + "/codes").where(f"code = '{wanted}'")
    assert found._jdf.collectToPython() is not None
    assert 0 < rows_scanned(found) < 100_000
    assert {r.code for r in found.collect()} == {wanted}


def test_searchable_lines_are_the_current_ones(spark, odd):
    assert_same_rows(stored_lookups.publish_searchable_lines(spark, odd).collect(), duck(odd, duckdb_sql("upsert_order_lines")))
