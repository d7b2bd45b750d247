"""A six-line hand fixture and single-change mutations of it, through the registered queries.

All names, codes and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators.checks import ConstraintViolation
from quarry.plans import dds, dm
from quarry.sources import staging

D = Decimal
LOADED = dt.datetime(2024, 2, 1, 12, 0, 0)

# order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
# postal_code, region, product_id, category, subcategory, product_name, sales, quantity, discount, profit
LINES = [
    ("O-3", "2024-01-02", "2024-01-05", "Ground", "C-1", "Customer One", "Retail", "Freedonia", "Springfield", "Alpha",
     "01001", "East", "P-1", "Office", "Paper", "Copy paper", "10.5000", 2, "0.0000", "3.1000"),
    ("O-3", "2024-01-02", "2024-01-05", "Ground", "C-1", "Customer One", "Retail", "Freedonia", "Springfield", "Alpha",
     "01001", "East", "P-1", "Office", "Paper", "Copy paper", "10.5000", 2, "0.0000", "3.1000"),
    ("O-3", "2024-01-02", "2024-01-05", "Ground", "C-1", "Customer One", "Retail", "Freedonia", "Springfield", "Alpha",
     "01001", "East", "P-2", "Furniture", "Chairs", "Desk chair", "199.9900", 1, "0.2000", "-12.3456"),
    ("O-1", "2024-01-03", "2024-01-04", "Air", "C-2", "Customer Two", "Business", "Freedonia", "Springfield", "Beta",
     "62701", "West", "P-1", "Office", "Paper", "a4 paper", "5.2500", 1, "0.1250", "1.0000"),
    ("O-1", "2024-01-03", "2024-01-04", "Air", "C-2", "Customer Two", "Business", "Freedonia", "Springfield", "Beta",
     "62701", "West", "P-1", "Office", "Paper", "a4 paper", "15.7500", 3, "0.0000", "4.6500"),
    ("O-2", "2024-01-03", "2024-01-09", "Ground", "C-1", "Customer One", "Retail", "Freedonia", "Lakeside", "Alpha",
     None, "East", "P-3", "Office", "Pens", "Gel pen", "2.0000", 4, "0.0000", "0.8000"),
]
PEOPLE = [("Manager E", "East"), ("Manager W", "West"), ("Manager N", "North")]


def _date(text):
    return dt.date.fromisoformat(text) if text else None


def write_fixture(spark, folder, lines=LINES, people=PEOPLE):
    rows = []
    for i, r in enumerate(lines, start=1):
        rows.append(
            (i, r[0], _date(r[1]), _date(r[2]), *r[3:16], D(r[16]), r[17], D(r[18]), D(r[19]), LOADED)
        )
    spark.createDataFrame(rows, staging.ORDER_LINES).coalesce(1).write.parquet(staging.table_path(folder, "order_lines"))
    spark.createDataFrame(people, staging.REGION_MANAGERS).coalesce(1).write.parquet(
        staging.table_path(folder, "region_managers")
    )
    return folder


def mutate(index, **changes):
    names = ["order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "country",
             "city", "state", "postal_code", "region", "product_id", "category", "subcategory", "product_name",
             "sales", "quantity", "discount", "profit"]
    lines = [list(r) for r in LINES]
    for name, value in changes.items():
        lines[index - 1][names.index(name)] = value
    return [tuple(r) for r in lines]


@pytest.fixture(scope="module")
def hand(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("hand")))


def total(df, column="sales"):
    return df.agg(F.sum(column)).first()[0]


def test_facts_differ_on_repeats(spark, hand):
    dds_fact = dds.dds_link_order_product(spark, hand)
    dm_fact = dm.dm_link_orders_products(spark, hand)
    assert dds_fact.count() == 6 and total(dds_fact) == D("243.99")
    assert dm_fact.count() == 5 and total(dm_fact) == D("233.49")


def test_product_names_per_model(spark, hand):
    dds_names = {r.product_src_id: r.product_name for r in dds.dds_products(spark, hand).collect()}
    dm_names = {r.product_cd: r.product_name for r in dm.dm_product(spark, hand).collect()}
    assert dds_names["P-1"] == "Copy paper // a4 paper"
    assert dm_names["P-1"] == "a4 paper"


def test_cities_postal_codes_and_discounts(spark, hand):
    assert dds.dds_dict_city(spark, hand).count() == 3
    assert dm.dm_city(spark, hand).count() == 2
    postal = dds.dds_prop_postal_code(spark, hand).collect()
    assert sorted((r.value_text or "") for r in postal) == ["", "01001", "62701"]
    assert dm.dm_postal_codes(spark, hand).count() == 2
    assert dm.dm_link_order_postal_cd(spark, hand).count() == 2
    dds_discounts = {r.discount for r in dds.dds_link_order_product(spark, hand).collect()}
    dm_discounts = {r.discount for r in dm.dm_link_orders_products(spark, hand).collect()}
    assert D("0.13") in dds_discounts and D("0.1250") in dm_discounts


def test_order_keys_follow_dates(spark, hand):
    ids = {r.order_cd: r.id for r in dm.dm_orders(spark, hand).collect()}
    assert ids["O-3"] == 1 and {ids["O-1"], ids["O-2"]} == {2, 3}


def test_region_without_orders_has_no_employee(spark, hand):
    names = sorted(r.employee_name for r in dds.dds_employee(spark, hand).collect())
    assert names == ["Manager E", "Manager W"]


def test_date_disagreement_multiplies_dm_rows(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), mutate(5, ship_date="2024-01-06"))
    assert dm.dm_orders(spark, folder).count() == 4
    assert [tuple(r) for r in dm.dm_audit_order_duplicates(spark, folder).collect()] == [("O-1", 2)]
    assert dm.dm_link_orders_products(spark, folder).count() == 7


def test_second_customer_spelling_multiplies_links(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), mutate(6, customer_name="Customer Uno"))
    assert dds.dds_customers(spark, folder).count() == 3
    assert dds.dds_link_order_customer(spark, folder).count() == 5


def test_subcategory_under_two_categories_multiplies_products(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), mutate(3, subcategory="Paper"))
    assert dds.dds_products(spark, folder).count() == 5
    assert dds.dds_link_order_product(spark, folder).count() == 11


def test_person_in_two_regions_multiplies_employee_rows(spark, tmp_path):
    people = [("Manager E", "East"), ("Manager E", "West"), ("Manager N", "North")]
    folder = write_fixture(spark, str(tmp_path), LINES, people)
    assert dds.dds_prop_employee(spark, folder).count() == 6


def test_region_without_person_fails_employee_load(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), LINES, [("Manager E", "East"), ("Manager N", "North")])
    with pytest.raises(ConstraintViolation) as failure:
        dds.dds_employee(spark, folder)
    assert failure.value.violations[0][1:] == ("not_null", "employee_name", 1)


def test_long_city_fails_dimension_layer_only(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), mutate(6, city="L" * 33))
    with pytest.raises(ConstraintViolation):
        dm.dm_city(spark, folder)
    assert dds.dds_dict_city(spark, folder).count() == 3


def test_overflowing_discount_fails_detail_store_only(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), mutate(6, discount="9.9950"))
    with pytest.raises(ConstraintViolation):
        dds.dds_link_order_product(spark, folder)
    assert dm.dm_link_orders_products(spark, folder).count() == 5


def test_product_name_null_only_fails_when_every_spelling_is_null(spark, tmp_path):
    some = mutate(5, product_name=None)
    folder = write_fixture(spark, str(tmp_path / "some"), some)
    assert {r.product_cd: r.product_name for r in dm.dm_product(spark, folder).collect()}["P-1"] == "a4 paper"
    every = mutate(6, product_name=None)
    folder = write_fixture(spark, str(tmp_path / "every"), every)
    with pytest.raises(ConstraintViolation):
        dm.dm_product(spark, folder)


def test_failed_builds_publish_nothing(spark, tmp_path):
    from quarry.plans import builds

    folder = write_fixture(spark, str(tmp_path / "long"), mutate(6, city="L" * 33))
    root = tmp_path / "dm"
    with pytest.raises(ConstraintViolation):
        builds.build_dm(spark, staging.order_lines(spark, folder), str(root))
    assert not root.exists() or not any(root.iterdir())
    folder = write_fixture(spark, str(tmp_path / "unmanaged"), LINES, [("Manager E", "East")])
    root = tmp_path / "dds"
    with pytest.raises(ConstraintViolation):
        builds.build_dds(
            spark, staging.order_lines(spark, folder), staging.region_managers(spark, folder), str(root)
        )
    assert not root.exists() or not any(root.iterdir())


def test_successful_build_publishes_every_table(spark, hand, tmp_path):
    from quarry.plans import builds

    run, sizes = builds.build_dm(spark, staging.order_lines(spark, hand), str(tmp_path / "dm"))
    counts = {r.table_name: r.row_count for r in sizes.collect()}
    assert counts["link_orders_products"] == 5 and counts["orders"] == 3
    for name, n in counts.items():
        assert spark.read.parquet(f"{run}/{name}").count() == n


def test_constraint_reports_count_violations(spark, tmp_path):
    from quarry.plans import builds

    folder = write_fixture(spark, str(tmp_path / "long"), mutate(6, city="L" * 33))
    report = {(r.table_name, r.check_name, r.columns): r.violations for r in builds.dm_constraint_report(spark, folder).collect()}
    assert report[("city", "max_length_32", "city")] == 1
    assert sum(n for (t, check, _), n in report.items() if check != "rows") == 1
    folder = write_fixture(spark, str(tmp_path / "unmanaged"), LINES, [("Manager E", "East")])
    report = {(r.table_name, r.check_name, r.columns): r.violations for r in builds.dds_constraint_report(spark, folder).collect()}
    assert report[("employee", "not_null", "employee_name")] == 1
    assert report[("employee", "primary_key", "employee_id")] == 0
    assert report[("link_order_product", "foreign_key:products.product_id", "product_id")] == 0
