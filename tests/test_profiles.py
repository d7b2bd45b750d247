"""Cardinality estimates against exact distinct counts."""

from __future__ import annotations

import pytest

from quarry.plans import audits
from quarry.sources import staging


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_estimates_are_close_and_exact_when_small(spark, request, which):
    lines = staging.order_lines(spark, request.getfixturevalue(which))
    exact = {r.column_name: r.distinct_count for r in audits.staging_column_profile(lines).collect()}
    estimate = {r.column_name: r.distinct_estimate for r in audits.approx_staging_cardinality(lines).collect()}
    assert set(exact) == set(estimate) and len(exact) == 22
    for column, count in exact.items():
        if count < 100:
            assert estimate[column] == count, column
        else:
            assert abs(estimate[column] - count) <= 0.05 * count, column


def test_schema_catalog_lists_every_declared_column(spark, odd):
    from oracle import duck

    from quarry.plans import catalog, dds, dm

    rows = catalog.schema_catalog(spark, staging.order_lines(spark, odd)).collect()
    declared = sum(len(s.columns) for s in dds.SPECS.values()) + sum(len(s.columns) for s in dm.SPECS.values())
    assert len(rows) == declared
    widths = {r.source_column: r.staging_max_length for r in rows if r.source_column and r.staging_max_length is not None}
    expected = duck(odd, "SELECT max(length(rtrim(city))), max(length(rtrim(product_name))) FROM order_lines")[0]
    assert (widths["city"], widths["product_name"]) == expected
    keys = {(r.model, r.table_name) for r in rows if r.primary_key}
    assert ("dds", "orders") in keys and not any(model == "dm" for model, _ in keys)
