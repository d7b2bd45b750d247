"""Generic modelling operators on small frames made up for the test."""

from __future__ import annotations

import random

from quarry.operators.checks import model_report
from quarry.operators.modeling import (
    build_child_dimension,
    build_fact,
    lookup_constant,
    merge_variants,
    pick_survivor,
    seed_values,
)
from quarry.sources.tables import ForeignKey, TableSpec, col


def test_seed_and_constant_lookup(spark):
    names = seed_values(spark, ["first", "second"], "pid", "pname")
    assert [tuple(r) for r in names.orderBy("pid").collect()] == [(1, "first"), (2, "second")]
    rows = spark.createDataFrame([("a",), ("b",)], "v string")
    tagged = lookup_constant(rows, names, "pname", "second", {"pid": "property_id"}).collect()
    assert sorted((r.v, r.property_id) for r in tagged) == [("a", 2), ("b", 2)]
    missing = lookup_constant(rows, names, "pname", "absent", {"pid": "property_id"}).collect()
    assert sorted((r.v, r.property_id) for r in missing) == [("a", None), ("b", None)]


def test_child_dimension_and_fact(spark):
    lines = spark.createDataFrame(
        [("c1", "s1", "n1", 1.0), ("c1", "s1", "n1", 1.0), ("c2", "s1", "n2", 2.0), ("c2", "s9", None, 3.0)],
        "city string, state string, country string, amount double",
    )
    states = spark.createDataFrame([(10, "s1")], "state_id long, state_name string")
    child = build_child_dimension(lines, {"city": "city_name"}, [(states, {"state": "state_name"}, {"state_id": "state_id"})], "city_id")
    assert sorted(((r.city_name, r.state_id) for r in child.collect()), key=repr) == [("c1", 10), ("c2", 10), ("c2", None)]
    assert sorted(r.city_id for r in child.collect()) == [1, 2, 3]
    fact = build_fact(lines, [(states, {"state": "state_name"}, {"state_id": "state_id"})], ["amount"], "fact_id")
    assert fact.count() == 4
    deduped = build_fact(lines, [(states, {"state": "state_name"}, {"state_id": "state_id"})], ["amount"], "fact_id", dedupe=True)
    assert sorted(r.fact_id for r in deduped.collect()) == [1, 2, 3]


def test_variants_and_survivor(spark):
    df = spark.createDataFrame([("p", "b"), ("p", "B"), ("p", None), ("q", None)], "k string, name string")
    merged = {r.k: r.name for r in merge_variants(df, ["k"], "name", " // ").collect()}
    assert merged == {"p": "B // b", "q": ""}
    best = {r.k: r.name for r in pick_survivor(df, ["k"], "name").collect()}
    assert best == {"p": "b", "q": None}


def test_every_row_with_an_unknown_foreign_key_counts(spark):
    specs = {
        "parent": TableSpec("parent", (col("pid", "bigint"),), primary_key=("pid",)),
        "child": TableSpec("child", (col("pid", "bigint"),), foreign_keys=(ForeignKey("pid", "parent", "pid"),)),
    }
    tables = {
        "parent": spark.createDataFrame([(1,), (2,)], "pid bigint"),
        "child": spark.createDataFrame([(1,), (1,), (7,), (7,), (7,), (8,), (None,)], "pid bigint"),
    }
    report = {(r.table_name, r.check_name): r.violations for r in model_report(tables, specs).collect()}
    assert report["child", "foreign_key:parent.pid"] == 4
    assert report["parent", "primary_key"] == 0


def test_key_counts_equal_counting_by_hand(spark):
    rng = random.Random(4)
    spread = [*range(1, 40), *range(32_760, 32_780), 10**12, 0, -1, -40_000]
    parents = {"good": spread, "repeated": [*spread, 5, 5, 32_768], "with null": [*spread, None, None]}
    children = {name: [rng.choice([*spread[:-2], 77, None]) for _ in range(300)] for name in parents}
    specs = {name: TableSpec(name, (col("pid", "bigint"),), primary_key=("pid",)) for name in parents}
    specs |= {f"child of {n}": TableSpec(f"child of {n}", (col("ref", "bigint"),), foreign_keys=(ForeignKey("ref", n, "pid"),)) for n in parents}
    tables = {n: spark.createDataFrame([(i,) for i in ids], "pid bigint") for n, ids in parents.items()}
    tables |= {f"child of {n}": spark.createDataFrame([(i,) for i in ids], "ref bigint") for n, ids in children.items()}
    report = {(r.table_name, r.check_name): r.violations for r in model_report(tables, specs).collect()}
    for name, ids in parents.items():
        assert report[name, "primary_key"] == sum(i is None or ids.count(i) > 1 for i in ids)
        assert report[f"child of {name}", f"foreign_key:{name}.pid"] == sum(i is not None and i not in ids for i in children[name]) > 0
    clean = {"good": tables["good"], "child of good": tables["child of good"].where("ref <> 77")}
    assert not [r for r in model_report(clean, specs).collect() if r.check_name != "rows" and r.violations]


def test_fact_without_a_key(spark):
    lines = spark.createDataFrame([("s1", 1.0), ("s1", 1.0), ("s9", 2.0)], "state string, amount double")
    states = spark.createDataFrame([(5, "s1")], "state_id bigint, state_name string")
    lookups = [(states, {"state": "state_name"}, {"state_id": "state_id"})]
    rows = sorted(tuple(r) for r in build_fact(lines, lookups, ["amount"], how="inner").collect())
    assert rows == [(5, 1.0), (5, 1.0)]
    assert [tuple(r) for r in build_fact(lines, lookups, ["amount"], how="inner", dedupe=True).collect()] == [(5, 1.0)]
