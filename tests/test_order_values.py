"""Values of any type come back exactly as they were stored."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quarry.plans.order_values import TYPED, read_as


def test_types_are_kept(spark, workdir):
    values = {
        "cast('2024-01-05' AS string)": "2024-01-05", "cast('007' AS string)": "007", "cast('' AS string)": "", "date'2024-01-05'": dt.date(2024, 1, 5),
        "cast(7 AS bigint)": 7, "cast(7 AS decimal(18,4))": Decimal(7), "cast(-0.0001 AS decimal(18,4))": Decimal("-0.0001"),
        "cast(99999999999999999999999999999999.9999 AS decimal(38,4))": Decimal("99999999999999999999999999999999.9999"),
        "cast(NULL AS date)": None,
    }
    for i, value in enumerate(values):
        spark.sql(f"SELECT {i} AS i, cast({value} AS variant) AS value").write.mode("append").parquet(f"{workdir}/values")
    stored = spark.read.schema("i int, value variant").parquet(f"{workdir}/values")
    for row in stored.select("i", *[read_as("value", c) for c in TYPED]).collect():
        found = [v for v in row[1:] if v is not None]
        expected = list(values.values())[row.i]
        assert found == ([] if expected is None else [expected]) and all(type(v) is type(expected) for v in found)
