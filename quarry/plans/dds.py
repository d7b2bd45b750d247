"""Detail-store model: snowflaked dictionaries, links, a fact and an order property table.

Hierarchies nest through foreign keys (subcategory -> category, city ->
country and state, employee -> region). Lookups are left joins, so a value
without a match keeps a null key. Lookups use only part of a dimension's
grain, as the model declares them: a product code typed under two
subcategories, or a customer code with two name spellings, matches several
rows, and the rows that use it repeat once per match. The fact keeps every
staging line, repeats included, and stores the discount as ``decimal(3,2)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import to_decimal
from quarry.operators.checks import ConstraintViolation, check_decimal, checked, require_line_rules
from quarry.operators.keys import assign_keys
from quarry.operators.modeling import (
    build_child_dimension,
    build_fact,
    build_link,
    lookup,
    merge_variants,
    property_rows,
    seed_values,
)
from quarry.sources import staging
from quarry.sources.tables import ForeignKey, TableSpec, col

# Single-column dictionaries: table -> (staging column, key column, name column).
SINGLE = {
    "dict_country": ("country", "country_id", "country_name"),
    "dict_customer_segments": ("segment", "customer_segment_id", "customer_segment_name"),
    "dict_product_category": ("category", "product_category_id", "product_category_name"),
    "dict_region": ("region", "region_id", "region_name"),
    "dict_ship_modes": ("ship_mode", "ship_mode_id", "ship_mode_name"),
    "dict_state": ("state", "state_id", "state_name"),
}

# Order property names, seeded in this order with ids 1, 2, 3, ...; the first
# four are the model's own names and the fifth names the employee property.
PROPERTY_NAMES = (
    "order_postal_code",
    "order_return_flag",
    "order_date",
    "order_ship_date",
    "order_employee",
)
PROPERTY_ID = {name: i + 1 for i, name in enumerate(PROPERTY_NAMES)}

# Value columns of the property table and their types.
VALUE_COLUMNS = {
    "value_int": "bigint",
    "value_numeric": "decimal(18,4)",
    "value_date": "date",
    "value_text": "string",
}

# Property loads stored in the order property table, in load order.
PROPERTY_LOADS = ("prop_postal_code", "prop_order_date", "prop_ship_date", "prop_employee")


def _fk(column: str, table: str, ref: str | None = None) -> ForeignKey:
    return ForeignKey(column, table, ref or column)


SPECS: dict[str, TableSpec] = {}
for _table, (_src, _key, _name) in SINGLE.items():
    SPECS[_table] = TableSpec(
        _table, (col(_key, "bigint", True), col(_name, "string", True)), primary_key=(_key,)
    )
SPECS["dict_product_sub_category"] = TableSpec(
    "dict_product_sub_category",
    (
        col("product_sub_category_id", "bigint", True),
        col("product_sub_category_name", "string", True),
        col("product_category_id", "bigint", True),
    ),
    primary_key=("product_sub_category_id",),
    foreign_keys=(_fk("product_category_id", "dict_product_category"),),
)
SPECS["dict_property"] = TableSpec(
    "dict_property",
    (col("property_id", "bigint", True), col("property_name", "string", True)),
    primary_key=("property_id",),
)
SPECS["employee"] = TableSpec(
    "employee",
    (col("employee_id", "bigint", True), col("employee_name", "string", True), col("region_id", "bigint")),
    primary_key=("employee_id",),
    foreign_keys=(_fk("region_id", "dict_region"),),
)
SPECS["orders"] = TableSpec(
    "orders", (col("order_id", "bigint", True), col("order_num", "string", True)), primary_key=("order_id",)
)
SPECS["products"] = TableSpec(
    "products",
    (
        col("product_id", "bigint", True),
        col("product_src_id", "string", True),
        col("product_name", "string", True),
        col("product_sub_category_id", "bigint"),
    ),
    primary_key=("product_id",),
    foreign_keys=(_fk("product_sub_category_id", "dict_product_sub_category"),),
)
SPECS["dict_city"] = TableSpec(
    "dict_city",
    (
        col("city_id", "bigint", True),
        col("city_name", "string", True),
        col("country_id", "bigint"),
        col("state_id", "bigint"),
    ),
    primary_key=("city_id",),
    foreign_keys=(_fk("country_id", "dict_country"), _fk("state_id", "dict_state")),
)
SPECS["customers"] = TableSpec(
    "customers",
    (col("customer_id", "bigint", True), col("customer_src_id", "string", True), col("customer_name", "string", True)),
    primary_key=("customer_id",),
)
SPECS["order_properties"] = TableSpec(
    "order_properties",
    (
        col("link_id", "bigint", True),
        col("order_id", "bigint"),
        col("property_id", "bigint"),
        *[col(name, type_) for name, type_ in VALUE_COLUMNS.items()],
    ),
    primary_key=("link_id",),
    foreign_keys=(_fk("order_id", "orders"), _fk("property_id", "dict_property")),
    cluster_by=("order_id",),
)
SPECS["link_order_ship_mode"] = TableSpec(
    "link_order_ship_mode",
    (col("link_id", "bigint", True), col("order_id", "bigint"), col("ship_mode_id", "bigint")),
    primary_key=("link_id",),
    foreign_keys=(_fk("order_id", "orders"), _fk("ship_mode_id", "dict_ship_modes")),
    cluster_by=("order_id",),
)
SPECS["link_order_customer"] = TableSpec(
    "link_order_customer",
    (col("link_id", "bigint", True), col("order_id", "bigint"), col("customer_id", "bigint")),
    primary_key=("link_id",),
    foreign_keys=(_fk("order_id", "orders"), _fk("customer_id", "customers")),
    cluster_by=("order_id",),
)
SPECS["link_order_product"] = TableSpec(
    "link_order_product",
    (
        col("link_id", "bigint", True),
        col("order_id", "bigint"),
        col("product_id", "bigint"),
        col("sales", "decimal(18,4)", True),
        col("quantity", "int", True),
        col("discount", "decimal(3,2)", True),
        col("profit", "decimal(18,4)", True),
    ),
    primary_key=("link_id",),
    foreign_keys=(_fk("order_id", "orders"), _fk("product_id", "products")),
    cluster_by=("order_id",),
)
PROPERTY_SPEC = SPECS["order_properties"]

# The seventeen tables in load order; every table's inputs come before it.
TABLES = (
    "dict_country", "dict_customer_segments", "dict_product_category", "dict_product_sub_category",
    "dict_property", "dict_region", "dict_ship_modes", "dict_state", "employee", "orders",
    "products", "dict_city", "customers", "order_properties", "link_order_ship_mode",
    "link_order_customer", "link_order_product",
)


# ---------------------------------------------------------------- builders


def single_dictionary(lines: DataFrame, table: str) -> DataFrame:
    source, key, name = SINGLE[table]
    return assign_keys(lines.select(F.col(source).alias(name)).distinct(), key)


def dict_property(spark: SparkSession) -> DataFrame:
    """The seeded property names, keyed in list order."""
    return seed_values(spark, PROPERTY_NAMES, "property_id", "property_name")


def dict_product_sub_category(lines: DataFrame, category: DataFrame) -> DataFrame:
    return build_child_dimension(
        lines,
        {"subcategory": "product_sub_category_name"},
        [(category, {"category": "product_category_name"}, {"product_category_id": "product_category_id"})],
        "product_sub_category_id",
    )


def employee(lines: DataFrame, people: DataFrame, region: DataFrame) -> DataFrame:
    """People responsible for regions that occur on lines; null names are kept for the check."""
    regions = lines.select("region").distinct()
    found = lookup(regions, people, {"region": "region"}, {"person": "employee_name"}, "left")
    found = lookup(found, region, {"region": "region_name"}, {"region_id": "region_id"}, "left")
    return assign_keys(found.select("employee_name", "region_id").distinct(), "employee_id")


def orders(lines: DataFrame) -> DataFrame:
    return assign_keys(lines.select(F.col("order_id").alias("order_num")).distinct(), "order_id")


def products(lines: DataFrame, sub_category: DataFrame) -> DataFrame:
    named = lines.select("product_id", "subcategory", "product_name").distinct()
    named = lookup(
        named,
        sub_category,
        {"subcategory": "product_sub_category_name"},
        {"product_sub_category_id": "product_sub_category_id"},
        "left",
    )
    merged = merge_variants(named, ["product_id", "product_sub_category_id"], "product_name", " // ")
    return assign_keys(
        merged.select(F.col("product_id").alias("product_src_id"), "product_name", "product_sub_category_id"),
        "product_id",
    )


def dict_city(lines: DataFrame, country: DataFrame, state: DataFrame) -> DataFrame:
    return build_child_dimension(
        lines,
        {"city": "city_name"},
        [
            (country, {"country": "country_name"}, {"country_id": "country_id"}),
            (state, {"state": "state_name"}, {"state_id": "state_id"}),
        ],
        "city_id",
    )


def customers(lines: DataFrame) -> DataFrame:
    pairs = lines.select(F.col("customer_id").alias("customer_src_id"), "customer_name").distinct()
    return assign_keys(pairs, "customer_id")


def _order_key(df: DataFrame, orders_: DataFrame) -> DataFrame:
    """Swap the staging order code for the order key (left lookup)."""
    return lookup(df, orders_, {"order_id": "order_num"}, {"order_id": "__order_key"}, "left").drop("order_id")


def property_load(
    lines: DataFrame, load: str, orders_: DataFrame, people: DataFrame | None = None, employee_: DataFrame | None = None
) -> DataFrame:
    """Distinct (order key, property id, typed value) rows of one property load, without keys."""
    if load == "prop_employee":
        pairs = lines.select("order_id", "region").distinct()
        pairs = lookup(pairs, people, {"region": "region"}, {"person": "__person"}, "left")
        pairs = lookup(pairs, employee_, {"__person": "employee_name"}, {"employee_id": "__value"}, "left")
        return property_rows(
            _order_key(pairs, orders_), "__order_key", PROPERTY_ID["order_employee"], F.col("__value"), "value_int", VALUE_COLUMNS
        ).distinct()
    source, property_name, value_column = {
        "prop_postal_code": ("postal_code", "order_postal_code", "value_text"),
        "prop_order_date": ("order_date", "order_date", "value_date"),
        "prop_ship_date": ("ship_date", "order_ship_date", "value_date"),
    }[load]
    pairs = _order_key(lines.select("order_id", source).distinct(), orders_)
    return property_rows(pairs, "__order_key", PROPERTY_ID[property_name], F.col(source), value_column, VALUE_COLUMNS).distinct()


def order_properties(parts: list[DataFrame]) -> DataFrame:
    """The property loads together, with one link key 1..n over all of them."""
    return assign_keys(reduce(DataFrame.unionByName, parts), "link_id")


def return_flag_rows(returns: DataFrame, orders_: DataFrame) -> DataFrame:
    """Return flag rows of returned orders, without keys: unknown codes keep a null order key."""
    pairs = _order_key(returns.select("order_id", "returned").distinct(), orders_)
    return property_rows(
        pairs, "__order_key", PROPERTY_ID["order_return_flag"], F.col("returned"), "value_text", VALUE_COLUMNS
    ).distinct()


def return_flags(returns: DataFrame, orders_: DataFrame) -> DataFrame:
    """:func:`return_flag_rows` with keys 1..n."""
    return assign_keys(return_flag_rows(returns, orders_), "link_id")


def link_order_ship_mode(lines: DataFrame, orders_: DataFrame, ship_modes: DataFrame) -> DataFrame:
    pairs = _order_key(lines.select("order_id", "ship_mode").distinct(), orders_)
    pairs = lookup(pairs, ship_modes, {"ship_mode": "ship_mode_name"}, {"ship_mode_id": "ship_mode_id"}, "left")
    return build_link(pairs.select(F.col("__order_key").alias("order_id"), "ship_mode_id"), "link_id", ["order_id", "ship_mode_id"])


def link_order_customer(lines: DataFrame, orders_: DataFrame, customers_: DataFrame) -> DataFrame:
    pairs = _order_key(lines.select("order_id", "customer_id").distinct(), orders_)
    pairs = lookup(pairs, customers_, {"customer_id": "customer_src_id"}, {"customer_id": "__customer_key"}, "left")
    return build_link(
        pairs.select(F.col("__order_key").alias("order_id"), F.col("__customer_key").alias("customer_id")),
        "link_id",
        ["order_id", "customer_id"],
    )


def fact_members(lines: DataFrame, orders_: DataFrame, products_: DataFrame) -> DataFrame:
    """Every staging line with its order and product ids, without a key of its own; repeats kept."""
    fact = build_fact(
        lines.select("order_id", "product_id", "sales", "quantity", "discount", "profit"),
        [
            (orders_, {"order_id": "order_num"}, {"order_id": "__order_key"}),
            (products_, {"product_id": "product_src_id"}, {"product_id": "__product_key"}),
        ],
        ["sales", "quantity", to_decimal("discount", 3, 2).alias("discount"), "profit"],
    )
    return fact.withColumnsRenamed({"__order_key": "order_id", "__product_key": "product_id"})


def link_order_product(lines: DataFrame, orders_: DataFrame, products_: DataFrame) -> DataFrame:
    """The fact: :func:`fact_members` with keys 1..n."""
    return assign_keys(fact_members(lines, orders_, products_), "link_id")


def dictionaries(lines: DataFrame) -> DataFrame:
    """Every single-column dictionary at once: (dictionary, value, id), ids 1..n per dictionary."""
    stacked = F.array(
        *[F.struct(F.lit(t).alias("dictionary"), F.col(src).alias("value")) for t, (src, _, _) in SINGLE.items()]
    )
    values = lines.select(F.inline(stacked)).distinct()
    return assign_keys(values, "id", group="dictionary")


def dictionary_from(stack: DataFrame, table: str) -> DataFrame:
    """One dictionary out of :func:`dictionaries`, with its own column names."""
    _, key, name = SINGLE[table]
    return stack.where(F.col("dictionary") == table).select(F.col("id").alias(key), F.col("value").alias(name))


GRAIN_COLUMNS = ("ship_mode", "customer_id", "postal_code", "order_date", "ship_date", "region")


def order_grain(lines: DataFrame, orders_: DataFrame) -> DataFrame:
    """Distinct order attributes with the order key: one join with the order table for all
    order-level links and properties."""
    return _order_key(lines.select("order_id", *GRAIN_COLUMNS).distinct(), orders_)


def property_members(grain: DataFrame, people: DataFrame, employee_: DataFrame) -> DataFrame:
    """The four property loads from :func:`order_grain` together, without keys; rows may repeat."""
    simple = [
        ("postal_code", "order_postal_code", "value_text"),
        ("order_date", "order_date", "value_date"),
        ("ship_date", "order_ship_date", "value_date"),
    ]
    parts = [
        property_rows(grain, "__order_key", PROPERTY_ID[name], F.col(source), value_column, VALUE_COLUMNS)
        for source, name, value_column in simple
    ]
    regions = grain.select("__order_key", "region")
    regions = lookup(regions, people, {"region": "region"}, {"person": "__person"}, "left")
    regions = lookup(regions, employee_, {"__person": "employee_name"}, {"employee_id": "__value"}, "left")
    parts.append(
        property_rows(regions, "__order_key", PROPERTY_ID["order_employee"], F.col("__value"), "value_int", VALUE_COLUMNS)
    )
    return reduce(DataFrame.unionByName, parts)


def properties_from_grain(grain: DataFrame, people: DataFrame, employee_: DataFrame) -> DataFrame:
    """Distinct :func:`property_members` with keys 1..n."""
    return assign_keys(property_members(grain, people, employee_), "link_id", distinct=True)


def link_members(grain: DataFrame, ship_modes: DataFrame, customers_: DataFrame) -> dict[str, DataFrame]:
    """The order-ship mode and order-customer links from :func:`order_grain`, without keys; pairs may repeat."""
    modes = grain.select("__order_key", "ship_mode")
    modes = lookup(modes, ship_modes, {"ship_mode": "ship_mode_name"}, {"ship_mode_id": "ship_mode_id"}, "left")
    buyers = grain.select("__order_key", "customer_id")
    buyers = lookup(buyers, customers_, {"customer_id": "customer_src_id"}, {"customer_id": "__customer_key"}, "left")
    return {
        "link_order_ship_mode": modes.select(F.col("__order_key").alias("order_id"), "ship_mode_id"),
        "link_order_customer": buyers.select(F.col("__order_key").alias("order_id"), F.col("__customer_key").alias("customer_id")),
    }


def discount_report(lines: DataFrame) -> DataFrame:
    """Staging discounts that the fact's ``decimal(3,2)`` column cannot hold, as a report row."""
    return check_decimal(lines.select("discount"), "discount", 3, 2).agg(
        F.lit("link_order_product").alias("table_name"),
        F.lit("decimal_3_2").alias("check_name"),
        F.lit("discount").alias("columns"),
        F.count(F.lit(1)).cast("long").alias("violations"),
    )


def require_discounts_fit(lines: DataFrame) -> None:
    """Fail before the fact load if a discount does not fit ``decimal(3,2)``."""
    n = discount_report(lines).first()["violations"]
    if n:
        raise ConstraintViolation([("link_order_product", "decimal_3_2", "discount", n)])


def build_table(
    spark: SparkSession, lines: DataFrame, people: DataFrame, table: str, built: dict[str, DataFrame]
) -> DataFrame:
    """Build ``table`` (or a property load) from staging and the tables in ``built``."""

    def need(name: str) -> DataFrame:
        if name not in built:
            built[name] = build_table(spark, lines, people, name, built)
        return built[name]

    if table in SINGLE:
        return single_dictionary(lines, table)
    if table == "dict_property":
        return dict_property(spark)
    if table == "dict_product_sub_category":
        return dict_product_sub_category(lines, need("dict_product_category"))
    if table == "employee":
        return employee(lines, people, need("dict_region"))
    if table == "orders":
        return orders(lines)
    if table == "products":
        return products(lines, need("dict_product_sub_category"))
    if table == "dict_city":
        return dict_city(lines, need("dict_country"), need("dict_state"))
    if table == "customers":
        return customers(lines)
    if table in PROPERTY_LOADS:
        if table == "prop_employee":
            return property_load(lines, table, need("orders"), people, need("employee"))
        return property_load(lines, table, need("orders"))
    if table == "order_properties":
        return properties_from_grain(order_grain(lines, need("orders")), people, need("employee"))
    if table == "link_order_ship_mode":
        return link_order_ship_mode(lines, need("orders"), need("dict_ship_modes"))
    if table == "link_order_customer":
        return link_order_customer(lines, need("orders"), need("customers"))
    if table == "link_order_product":
        return link_order_product(lines, need("orders"), need("products"))
    raise KeyError(table)


# ---------------------------------------------------------------- queries

# Required staging columns each table loads directly.
LOADS: dict[str, tuple[str, ...]] = {t: (source,) for t, (source, _, _) in SINGLE.items()}
LOADS["dict_product_sub_category"] = ("subcategory",)
LOADS["orders"] = ("order_id",)
LOADS["products"] = ("product_id",)
LOADS["dict_city"] = ("city",)
LOADS["customers"] = ("customer_id", "customer_name")
LOADS["link_order_product"] = ("sales", "quantity", "discount", "profit")


def require_loads(lines: DataFrame, tables) -> None:
    """Fail if a staging value breaks a rule of a column that ``tables`` load."""
    required = sorted({c for t in tables for c in LOADS.get(t, ())})
    decimals = {"discount": (3, 2)} if "link_order_product" in tables else {}
    require_line_rules(lines, required, decimals=decimals, table="detail store")


def _query(table: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        lines = staging.order_lines(spark, folder)
        people = staging.region_managers(spark, folder)
        built: dict[str, DataFrame] = {}
        result = build_table(spark, lines, people, table, built)
        require_loads(lines, [table, *built])
        # A region on the lines without a manager has no employee row to load;
        # the property rows of its orders hold a null instead.
        if table == "employee":
            checked(result, SPECS["employee"])
        if table in PROPERTY_LOADS:
            return assign_keys(result, "link_id")
        return result

    run.__name__ = f"dds_{table}"
    run.__doc__ = f"Detail-store ``{table}`` built from the staging tables in ``folder``."
    return run


dds_dict_country = _query("dict_country")
dds_dict_customer_segments = _query("dict_customer_segments")
dds_dict_product_category = _query("dict_product_category")
dds_dict_product_sub_category = _query("dict_product_sub_category")
dds_dict_property = _query("dict_property")
dds_dict_region = _query("dict_region")
dds_dict_ship_modes = _query("dict_ship_modes")
dds_dict_state = _query("dict_state")
dds_employee = _query("employee")
dds_orders = _query("orders")
dds_products = _query("products")
dds_dict_city = _query("dict_city")
dds_customers = _query("customers")
dds_prop_order_date = _query("prop_order_date")
dds_prop_ship_date = _query("prop_ship_date")
dds_prop_postal_code = _query("prop_postal_code")
dds_prop_employee = _query("prop_employee")
dds_link_order_ship_mode = _query("link_order_ship_mode")
dds_link_order_customer = _query("link_order_customer")
dds_link_order_product = _query("link_order_product")


def dds_prop_return_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return flags of returned orders as order property rows under property 2."""
    lines = staging.order_lines(spark, folder)
    return return_flags(staging.order_returns(spark, folder), orders(lines))
