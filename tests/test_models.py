"""Tables with surrogate keys: dense keys 1..n, and content checked through the keys.

Key values are open, so each table is compared with DuckDB after every key
is resolved back to the natural values it stands for, using the dimensions
of the same build.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from quarry.plans import dds, dm, builds
from quarry.sources import staging


def assert_dense(df: DataFrame, key: str) -> None:
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("d"), F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if stats.n:
        assert (stats.d, stats.lo, stats.hi) == (stats.n, 1, stats.n)


def resolve(df: DataFrame, key: str, dim: DataFrame, dim_key: str, columns: list[str]) -> DataFrame:
    """Replace ``key`` with the natural ``columns`` of the dimension row it names."""
    names = {c: f"{key}__{c}" for c in columns}
    right = dim.select(F.col(dim_key).alias("__k"), *[F.col(c).alias(n) for c, n in names.items()])
    return df.join(right, F.col(key).eqNullSafe(F.col("__k")), "left").drop(key, "__k")


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=["per_table", "whole_model"])
def dm_built(spark, folder, request):
    """The model built table by table, or staged by the whole-model build."""
    lines = staging.order_lines(spark, folder)
    if request.param == "whole_model":
        return builds.stage_dm(lines).tables
    built: dict[str, DataFrame] = {}
    for table in dm.TABLES:
        if table not in built:
            built[table] = dm.build_table(lines, table, built)
    return built


@pytest.fixture(scope="module", params=["per_table", "whole_model"])
def dds_built(spark, folder, request):
    lines = staging.order_lines(spark, folder)
    people = staging.region_managers(spark, folder)
    if request.param == "whole_model":
        return builds.stage_dds(spark, lines, people).tables
    built: dict[str, DataFrame] = {}
    for table in dds.TABLES:
        if table not in built:
            built[table] = dds.build_table(spark, lines, people, table, built)
    return built


DM_SINGLE_SQL = {
    t: f"SELECT DISTINCT {src} FROM order_lines" + (" WHERE postal_code IS NOT NULL" if t == "postal_codes" else "")
    for t, (src, _, _) in dm.SINGLE.items()
}


@pytest.mark.parametrize("table", sorted(dm.SINGLE))
def test_dm_single_dimensions(dm_built, folder, table):
    df = dm_built[table]
    assert_dense(df, "id")
    assert_same_rows(df.drop("id").collect(), duck(folder, DM_SINGLE_SQL[table]))


def test_dm_customers_product_orders(dm_built, folder):
    for table in ("customers", "product", "orders"):
        assert_dense(dm_built[table], "id")
    assert_same_rows(
        dm_built["customers"].drop("id").collect(),
        duck(folder, "SELECT DISTINCT customer_id, customer_name FROM order_lines"),
    )
    assert_same_rows(
        dm_built["product"].drop("id").collect(),
        duck(folder, "SELECT product_id, max(product_name) FROM order_lines GROUP BY product_id"),
    )
    assert_same_rows(
        dm_built["orders"].drop("id").collect(),
        duck(folder, "SELECT DISTINCT order_id, order_date, ship_date FROM order_lines"),
    )


def test_dm_order_ids_rise_with_order_date(dm_built):
    rows = dm_built["orders"].orderBy("id").select("order_date").collect()
    dates = [r.order_date for r in rows]
    known = [d for d in dates if d is not None]
    assert known == sorted(known)
    first_null = next((i for i, d in enumerate(dates) if d is None), len(dates))
    assert all(d is None for d in dates[first_null:])


def test_dm_order_links(dm_built, folder):
    orders = dm_built["orders"]
    for link, (dim_table, column) in dm.ORDER_LINKS.items():
        source, stored, _ = dm.SINGLE[dim_table]
        df = dm_built[link]
        assert_dense(df, "id")
        got = resolve(resolve(df.drop("id"), "order_id", orders, "id", ["order_cd", "order_date", "ship_date"]),
                      column, dm_built[dim_table], "id", [stored])
        expected = duck(
            folder,
            f"""SELECT DISTINCT o.order_id, o.order_date, o.ship_date, l.{source}
                FROM order_lines l
                JOIN (SELECT DISTINCT order_id, order_date, ship_date FROM order_lines) o ON o.order_id = l.order_id
                WHERE l.{source} IS NOT NULL""",
        )
        assert_same_rows(got.collect(), expected)


def test_dm_fact_and_category_link(dm_built, folder):
    fact = dm_built["link_orders_products"]
    assert_dense(fact, "id")
    got = resolve(fact.drop("id"), "order_id", dm_built["orders"], "id", ["order_cd", "order_date", "ship_date"])
    got = resolve(got, "product_id", dm_built["product"], "id", ["product_cd"])
    expected = duck(
        folder,
        """SELECT DISTINCT l.sales, l.quantity, l.discount, l.profit, o.order_id, o.order_date, o.ship_date, l.product_id
           FROM order_lines l
           JOIN (SELECT DISTINCT order_id, order_date, ship_date FROM order_lines) o ON o.order_id = l.order_id""",
    )
    assert_same_rows(got.collect(), expected)
    link = dm_built["link_product_category_product_subcategory"]
    assert_dense(link, "id")
    pairs = resolve(link.drop("id"), "product_category_id", dm_built["product_category"], "id", ["category"])
    pairs = resolve(pairs, "product_subcategory_id", dm_built["product_subcategory"], "id", ["subcategory"])
    assert_same_rows(pairs.collect(), duck(folder, "SELECT DISTINCT category, subcategory FROM order_lines"))


def test_dds_dictionaries(dds_built, folder):
    for table, (source, key, _) in dds.SINGLE.items():
        assert_dense(dds_built[table], key)
        assert_same_rows(dds_built[table].drop(key).collect(), duck(folder, f"SELECT DISTINCT {source} FROM order_lines"))
    sub = dds_built["dict_product_sub_category"]
    assert_dense(sub, "product_sub_category_id")
    got = resolve(sub.drop("product_sub_category_id"), "product_category_id",
                  dds_built["dict_product_category"], "product_category_id", ["product_category_name"])
    assert_same_rows(got.collect(), duck(folder, "SELECT DISTINCT subcategory, category FROM order_lines"))
    city = dds_built["dict_city"]
    assert_dense(city, "city_id")
    got = resolve(city.drop("city_id"), "country_id", dds_built["dict_country"], "country_id", ["country_name"])
    got = resolve(got, "state_id", dds_built["dict_state"], "state_id", ["state_name"])
    assert_same_rows(got.collect(), duck(folder, "SELECT DISTINCT city, country, state FROM order_lines"))


def test_dds_orders_customers_employee(dds_built, folder):
    assert_dense(dds_built["orders"], "order_id")
    assert_same_rows(dds_built["orders"].drop("order_id").collect(), duck(folder, "SELECT DISTINCT order_id FROM order_lines"))
    assert_dense(dds_built["customers"], "customer_id")
    assert_same_rows(
        dds_built["customers"].drop("customer_id").collect(),
        duck(folder, "SELECT DISTINCT customer_id, customer_name FROM order_lines"),
    )
    employee = dds_built["employee"]
    assert_dense(employee, "employee_id")
    got = resolve(employee.drop("employee_id"), "region_id", dds_built["dict_region"], "region_id", ["region_name"])
    expected = duck(
        folder,
        """SELECT DISTINCT p.person, r.region FROM (SELECT DISTINCT region FROM order_lines) r
           LEFT JOIN region_managers p ON p.region = r.region""",
    )
    assert_same_rows(got.collect(), expected)


def test_dds_products(dds_built, folder):
    products = dds_built["products"]
    assert_dense(products, "product_id")
    got = resolve(products.drop("product_id"), "product_sub_category_id", dds_built["dict_product_sub_category"],
                  "product_sub_category_id", ["product_sub_category_name", "product_category_id"])
    got = resolve(got, "product_sub_category_id__product_category_id", dds_built["dict_product_category"],
                  "product_category_id", ["product_category_name"])
    expected = duck(
        folder,
        """WITH sub AS (SELECT DISTINCT subcategory, category FROM order_lines),
           named AS (SELECT DISTINCT o.product_id, o.product_name, s.subcategory, s.category
                     FROM order_lines o LEFT JOIN sub s ON o.subcategory = s.subcategory)
           SELECT product_id, array_to_string(list_sort(list(DISTINCT product_name)), ' // '), subcategory, category
           FROM named GROUP BY product_id, subcategory, category""",
    )
    assert_same_rows(got.collect(), expected)


def test_dds_links_and_fact(dds_built, folder):
    orders = dds_built["orders"]
    modes = dds_built["link_order_ship_mode"]
    assert_dense(modes, "link_id")
    got = resolve(modes.drop("link_id"), "order_id", orders, "order_id", ["order_num"])
    got = resolve(got, "ship_mode_id", dds_built["dict_ship_modes"], "ship_mode_id", ["ship_mode_name"])
    assert_same_rows(got.collect(), duck(folder, "SELECT DISTINCT order_id, ship_mode FROM order_lines"))

    buyers = dds_built["link_order_customer"]
    assert_dense(buyers, "link_id")
    got = resolve(buyers.drop("link_id"), "order_id", orders, "order_id", ["order_num"])
    got = resolve(got, "customer_id", dds_built["customers"], "customer_id", ["customer_src_id", "customer_name"])
    expected = duck(
        folder,
        """SELECT DISTINCT o.order_id, c.customer_id, c.customer_name FROM order_lines o
           LEFT JOIN (SELECT DISTINCT customer_id, customer_name FROM order_lines) c ON o.customer_id = c.customer_id""",
    )
    assert_same_rows(got.collect(), expected)

    fact = dds_built["link_order_product"]
    assert_dense(fact, "link_id")
    got = resolve(fact.drop("link_id"), "order_id", orders, "order_id", ["order_num"])
    got = resolve(got, "product_id", dds_built["products"], "product_id", ["product_src_id", "product_sub_category_id"])
    got = got.drop("product_id__product_sub_category_id")
    expected = duck(
        folder,
        """WITH sub AS (SELECT DISTINCT subcategory, category FROM order_lines),
           rows_ AS (SELECT DISTINCT o.product_id, s.subcategory, s.category FROM order_lines o
                     LEFT JOIN sub s ON o.subcategory = s.subcategory)
           SELECT l.sales, l.quantity, CAST(round(l.discount, 2) AS DECIMAL(3,2)), l.profit, l.order_id, l.product_id
           FROM order_lines l JOIN rows_ r ON l.product_id = r.product_id""",
    )
    assert_same_rows(got.collect(), expected)


def test_dds_order_properties(dds_built, folder):
    props = dds_built["order_properties"]
    assert_dense(props, "link_id")
    expected = duck(
        folder,
        """WITH employees AS (
               SELECT DISTINCT p.person, r.region FROM (SELECT DISTINCT region FROM order_lines) r
               LEFT JOIN region_managers p ON p.region = r.region)
           SELECT DISTINCT 1::BIGINT, NULL::DECIMAL(18,4), NULL::DATE, postal_code, order_id, NULL FROM order_lines
           UNION ALL SELECT DISTINCT 3::BIGINT, NULL, order_date, NULL, order_id, NULL FROM order_lines
           UNION ALL SELECT DISTINCT 4::BIGINT, NULL, ship_date, NULL, order_id, NULL FROM order_lines
           UNION ALL SELECT DISTINCT 5::BIGINT, NULL, NULL, NULL, o.order_id, e.person || '|' || e.region
           FROM order_lines o LEFT JOIN region_managers p ON p.region = o.region
           LEFT JOIN employees e ON e.person = p.person""",
    )
    employee_region = resolve(dds_built["employee"], "region_id", dds_built["dict_region"], "region_id", ["region_name"])
    named = resolve(props.drop("link_id"), "order_id", dds_built["orders"], "order_id", ["order_num"])
    named = named.join(
        employee_region.select(
            F.col("employee_id").alias("value_int"),
            F.concat_ws("|", "employee_name", "region_id__region_name").alias("employee"),
        ),
        "value_int",
        "left",
    )
    columns = ["property_id", "value_numeric", "value_date", "value_text", "order_id__order_num", "employee"]
    assert_same_rows(named.select(*columns).collect(), expected)


def test_dds_return_flags(spark, folder):
    lines = staging.order_lines(spark, folder)
    orders = dds.orders(lines)
    flags = dds.return_flags(staging.order_returns(spark, folder), orders)
    assert_dense(flags, "link_id")
    assert {r.property_id for r in flags.collect()} == {2}
    got = resolve(flags.select("order_id", "value_text"), "order_id", orders, "order_id", ["order_num"])
    expected = duck(
        folder,
        """SELECT DISTINCT r.returned, o.order_id
           FROM order_returns r
           LEFT JOIN (SELECT DISTINCT order_id FROM order_lines) o ON o.order_id = r.order_id""",
    )
    assert_same_rows(got.collect(), expected)
