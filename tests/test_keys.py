"""Dense surrogate keys without a global window."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.keys import assign_clustered_keys, assign_keys, assign_ordered_keys
from quarry.runtime import materialize


def keyed_rows(df, key="k"):
    return sorted((r[key], tuple(r[c] for c in df.columns if c != key)) for r in df.collect())


def test_keys_are_dense_and_ignore_input_layout(spark):
    base = spark.range(0, 5000).select((F.col("id") % 997).alias("a"), (F.col("id") % 13).cast("string").alias("b")).distinct()
    one = assign_keys(base.repartition(1), "k")
    many = assign_keys(base.repartition(17), "k")
    rows = keyed_rows(one)
    assert [k for k, _ in rows] == list(range(1, base.count() + 1))
    assert rows == keyed_rows(many)


def test_keys_continue_from_start(spark):
    df = spark.createDataFrame([("x",), ("y",), ("z",)], "v string")
    assert sorted(r.k for r in assign_keys(df, "k", start=41).collect()) == [41, 42, 43]


def test_group_keys_restart_per_group(spark):
    df = spark.createDataFrame([("a", i) for i in range(30)] + [("b", i) for i in range(5)], "g string, v int")
    keyed = assign_keys(df, "k", group="g").collect()
    for group, size in (("a", 30), ("b", 5)):
        assert sorted(r.k for r in keyed if r.g == group) == list(range(1, size + 1))


def test_ordered_keys_rise_with_a_hot_value(spark):
    hot = dt.date(2024, 1, 1)
    rows = [(f"o{i}", hot) for i in range(3000)] + [(f"p{i}", dt.date(2023, 1, 1 + i % 28)) for i in range(200)]
    rows += [("late", None)]
    df = spark.createDataFrame(rows, "code string, d date")
    keyed = assign_ordered_keys(df, "k", [F.col("d").asc_nulls_last()]).orderBy("k").collect()
    assert [r.k for r in keyed] == list(range(1, len(rows) + 1))
    dates = [r.d for r in keyed]
    assert dates[-1] is None and dates[:-1] == sorted(dates[:-1])


def test_clustered_keys_number_and_lay_out_rows_in_one_shuffle(spark):
    ids = F.when(F.col("id") % 1000 > 0, F.col("id") % 50_000 + 1).alias("o")
    rows = materialize(spark.range(150_000).select(ids, (F.col("id") % 3).cast("string").alias("s")), "clustered-keys-test")
    for distinct in (True, False):
        keyed = assign_clustered_keys(rows, "k", "o", 50_000, distinct=distinct)
        keyed.collect()
        plan = keyed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan parquet") == 1 and "rangepartitioning" not in plan
        found = materialize(keyed, "clustered-keys-test").orderBy("k").collect()
        expected = rows.distinct() if distinct else rows
        assert [r.k for r in found] == list(range(1, expected.count() + 1))
        assert [r.o or 0 for r in found] == sorted(r.o or 0 for r in found)
        assert sorted(((r.o or 0, r.s) for r in found)) == sorted((r.o or 0, r.s) for r in expected.collect())


values = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from(["", "a", "A", "a "]))),
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_distinct_keys_cover_each_distinct_row_once(spark, rows):
    df = spark.createDataFrame(rows, "x int, s string")
    keyed = assign_keys(df, "k", distinct=True, buckets=3).collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(set(rows)) + 1))
    assert sorted(((r.x, r.s) for r in keyed), key=repr) == sorted(set(rows), key=repr)
