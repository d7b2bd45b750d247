"""Dimension-layer model: flat dimensions, every relationship in a link table.

Twelve dimensions are built straight from staging order lines; each of the
eight link tables and the fact needs exactly two of them. Orders are matched
on the order code alone, so an order whose lines disagree on a date has
several order rows and its links and facts repeat once per row. Text columns
are ``varchar(n)``: a value longer than ``n`` after dropping trailing spaces,
or a null in a required column, fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import fit_varchar, too_long
from quarry.operators.checks import checked, require_line_rules
from quarry.operators.keys import assign_keys, assign_ordered_keys
from quarry.operators.modeling import build_fact, build_link, find_duplicates, lookup, pick_survivor
from quarry.sources import staging
from quarry.sources.tables import TableSpec, col

# Single-column dimensions: table -> (staging column, stored column, varchar limit).
SINGLE = {
    "ship_modes": ("ship_mode", "ship_mode_nm", 64),
    "segment": ("segment", "segment_nm", 32),
    "country": ("country", "country", 32),
    "city": ("city", "city", 32),
    "state": ("state", "state", 32),
    "region": ("region", "region", 32),
    "product_category": ("category", "category", 64),
    "product_subcategory": ("subcategory", "subcategory", 64),
    "postal_codes": ("postal_code", "postal_code", 64),
}

# Order links: link table -> (dimension table, link column).
ORDER_LINKS = {
    "link_order_ship_mode": ("ship_modes", "ship_mode_id"),
    "link_order_segment": ("segment", "segment_id"),
    "link_order_country": ("country", "country_id"),
    "link_order_city": ("city", "city_id"),
    "link_order_state": ("state", "state_id"),
    "link_order_postal_cd": ("postal_codes", "postal_cd_id"),
    "link_order_region": ("region", "region_id"),
}

MEASURES = ("sales", "quantity", "discount", "profit")

# Text limits of the staging columns that lines are matched by.
STORED_LIMITS = {source: limit for source, _, limit in SINGLE.values()} | {
    "customer_id": 16, "customer_name": 64, "product_id": 32, "order_id": 64,
}
NAME_LIMIT = 256


def _single_spec(table: str) -> TableSpec:
    _, stored, limit = SINGLE[table]
    return TableSpec(
        table,
        (col("id", "bigint", True), col(stored, "string", table != "postal_codes", limit)),
    )


SPECS: dict[str, TableSpec] = {t: _single_spec(t) for t in SINGLE}
SPECS["customers"] = TableSpec(
    "customers",
    (col("id", "bigint", True), col("customer_cd", "string", True, 16), col("customer_name", "string", True, 64)),
)
SPECS["product"] = TableSpec(
    "product",
    (col("id", "bigint", True), col("product_cd", "string", True, 32), col("product_name", "string", True, 256)),
)
SPECS["orders"] = TableSpec(
    "orders",
    (col("id", "bigint", True), col("order_cd", "string", False, 64), col("order_date", "date"), col("ship_date", "date")),
)
SPECS["link_product_category_product_subcategory"] = TableSpec(
    "link_product_category_product_subcategory",
    (col("id", "bigint", True), col("product_category_id", "bigint", True), col("product_subcategory_id", "bigint", True)),
)
SPECS["link_orders_products"] = TableSpec(
    "link_orders_products",
    (
        col("id", "bigint", True),
        col("order_id", "bigint", True),
        col("product_id", "bigint", True),
        col("sales", "decimal(18,4)"),
        col("quantity", "int"),
        col("discount", "decimal(18,4)"),
        col("profit", "decimal(18,4)"),
    ),
    cluster_by=("order_id",),
)
for _link, (_dim, _column) in ORDER_LINKS.items():
    SPECS[_link] = TableSpec(
        _link,
        (col("id", "bigint", True), col("order_id", "bigint", True), col(_column, "bigint", True)),
        cluster_by=("order_id",),
    )

# Tables in load order; every table's inputs come before it.
TABLES = (
    "ship_modes", "customers", "segment", "country", "city", "state", "region",
    "product_category", "product_subcategory", "link_product_category_product_subcategory",
    "product", "orders", "link_orders_products", "postal_codes",
    "link_order_ship_mode", "link_order_segment", "link_order_country", "link_order_city",
    "link_order_state", "link_order_postal_cd", "link_order_region",
)


# ---------------------------------------------------------------- builders


def stored_lines(lines: DataFrame) -> DataFrame:
    """The lines with every limited text column as the model stores it.

    All tables are built from these, so values that differ only in spaces
    beyond the limit are one member, and each line finds its member. Product
    names are fitted later: only the greatest spelling is stored.
    """
    return lines.withColumns({c: fit_varchar(c, n) for c, n in STORED_LIMITS.items() if c in lines.columns})


def dimension(lines: DataFrame, table: str) -> DataFrame:
    """A single-column dimension: distinct staging values with an ``id``."""
    source, stored, _ = SINGLE[table]
    values = stored_lines(lines).select(F.col(source).alias(stored)).distinct()
    if table == "postal_codes":
        values = values.where(F.col(stored).isNotNull())
    return assign_keys(values, "id")


def customer_members(lines: DataFrame) -> DataFrame:
    """Customer code and name of every line, as stored."""
    return stored_lines(lines).select(F.col("customer_id").alias("customer_cd"), "customer_name")


def order_members(lines: DataFrame) -> DataFrame:
    """Order code and dates of every line, as stored."""
    return stored_lines(lines).select(F.col("order_id").alias("order_cd"), "order_date", "ship_date")


def customers(lines: DataFrame) -> DataFrame:
    """Distinct (customer code, name spelling) pairs with an ``id``."""
    return assign_keys(customer_members(lines).distinct(), "id")


def product_members(lines: DataFrame) -> DataFrame:
    """Each product code with its greatest name spelling, as stored."""
    # Spark sorts rows to find the greatest text of each code, so it gets each
    # spelling once; without the repartitioning it would leave out the distinct
    spellings = stored_lines(lines).select(F.col("product_id").alias("product_cd"), "product_name").distinct()
    names = pick_survivor(spellings.repartition("product_cd"), ["product_cd"], "product_name")
    return names.select("product_cd", fit_varchar("product_name", NAME_LIMIT).alias("product_name"))


def product(lines: DataFrame) -> DataFrame:
    """One row per product code with its greatest name spelling."""
    return assign_keys(product_members(lines), "id")


def orders(lines: DataFrame) -> DataFrame:
    """Distinct (order code, order date, ship date); ids rise with order date, nulls last."""
    return assign_ordered_keys(order_members(lines).distinct(), "id", [F.col("order_date").asc_nulls_last()])


def category_subcategory_link(lines: DataFrame, category: DataFrame, subcategory: DataFrame) -> DataFrame:
    pairs = stored_lines(lines).select("category", "subcategory").distinct()
    pairs = lookup(pairs, category, {"category": "category"}, {"id": "product_category_id"})
    pairs = lookup(pairs, subcategory, {"subcategory": "subcategory"}, {"id": "product_subcategory_id"})
    return build_link(pairs, "id", ["product_category_id", "product_subcategory_id"])


def order_link(lines: DataFrame, orders_: DataFrame, dim: DataFrame, table: str) -> DataFrame:
    """Distinct (order row id, dimension id) pairs that occur together on a line."""
    dim_table, link_column = ORDER_LINKS[table]
    source, stored, _ = SINGLE[dim_table]
    pairs = stored_lines(lines).select("order_id", source).where(F.col(source).isNotNull()).distinct()
    pairs = lookup(pairs, orders_, {"order_id": "order_cd"}, {"id": "__order_key"})
    pairs = lookup(pairs, dim, {source: stored}, {"id": link_column})
    return build_link(
        pairs.select(F.col("__order_key").alias("order_id"), link_column), "id", ["order_id", link_column]
    )


def fact_members(lines: DataFrame, orders_: DataFrame, product_: DataFrame) -> DataFrame:
    """Order and product ids with the measures of every line, without keys; exact repeats are kept."""
    rows = build_fact(
        stored_lines(lines).select("order_id", "product_id", *MEASURES),
        [
            (orders_, {"order_id": "order_cd"}, {"id": "__order_key"}),
            (product_, {"product_id": "product_cd"}, {"id": "__product_key"}),
        ],
        list(MEASURES),
        how="inner",
    )
    return rows.withColumnsRenamed({"__order_key": "order_id", "__product_key": "product_id"})


def fact(lines: DataFrame, orders_: DataFrame, product_: DataFrame) -> DataFrame:
    """:func:`fact_members` with exact repeats removed, and an ``id``."""
    return assign_keys(fact_members(lines, orders_, product_), "id", distinct=True)


def dictionary_members(lines: DataFrame) -> DataFrame:
    """Distinct (dimension, value) of every single-column dimension, in one pass over the lines."""
    stacked = F.array(
        *[F.struct(F.lit(t).alias("dimension"), F.col(src).alias("value")) for t, (src, _, _) in SINGLE.items()]
    )
    values = stored_lines(lines).select(F.inline(stacked)).distinct()
    return values.where(~((F.col("dimension") == "postal_codes") & F.col("value").isNull()))


def dictionaries(lines: DataFrame) -> DataFrame:
    """Every single-column dimension at once: (dimension, value, id), ids 1..n per dimension.

    One scan and one shuffle (with a map-side combine) for all of them,
    instead of one per dimension; select one with :func:`dimension_from`.
    """
    return assign_keys(dictionary_members(lines), "id", group="dimension")


def dimension_from(stack: DataFrame, table: str) -> DataFrame:
    """One dimension out of :func:`dictionaries`, with its own column name."""
    _, stored, _ = SINGLE[table]
    return stack.where(F.col("dimension") == table).select("id", F.col("value").alias(stored))


# Staging columns that order links read, in link order.
GRAIN_COLUMNS = tuple(dict.fromkeys(SINGLE[d][0] for d, _ in ORDER_LINKS.values()))


def order_grain(lines: DataFrame, orders_: DataFrame) -> DataFrame:
    """Distinct order attributes, each row with the key of every order row of its code.

    Lines are reduced to distinct (order, attributes) combinations first, so
    the join with the order table, the one lookup that grows with the data,
    happens once for all order links instead of once per link.
    """
    grain = stored_lines(lines).select("order_id", *GRAIN_COLUMNS).distinct()
    return lookup(grain, orders_, {"order_id": "order_cd"}, {"id": "__order_key"}).drop("order_id")


def link_members(grain: DataFrame, dim: DataFrame, table: str) -> DataFrame:
    """(order row id, dimension id) pairs of an order link from :func:`order_grain`, without keys; pairs may repeat."""
    dim_table, link_column = ORDER_LINKS[table]
    source, stored, _ = SINGLE[dim_table]
    pairs = grain.select("__order_key", source).where(F.col(source).isNotNull())
    pairs = lookup(pairs, dim, {source: stored}, {"id": link_column})
    return pairs.select(F.col("__order_key").alias("order_id"), link_column)


def audit_product_duplicates(product_: DataFrame) -> DataFrame:
    return find_duplicates(product_.select("product_cd"), ["product_cd"])


def audit_order_duplicates(orders_: DataFrame) -> DataFrame:
    return find_duplicates(orders_.select("order_cd"), ["order_cd"])


def build_table(lines: DataFrame, table: str, built: dict[str, DataFrame]) -> DataFrame:
    """Build ``table`` from staging lines and the tables in ``built`` (built on demand)."""

    def need(name: str) -> DataFrame:
        if name not in built:
            built[name] = build_table(lines, name, built)
        return built[name]

    if table in SINGLE:
        return dimension(lines, table)
    if table == "customers":
        return customers(lines)
    if table == "product":
        return product(lines)
    if table == "orders":
        return orders(lines)
    if table == "link_product_category_product_subcategory":
        return category_subcategory_link(lines, need("product_category"), need("product_subcategory"))
    if table == "link_orders_products":
        return fact(lines, need("orders"), need("product"))
    if table in ORDER_LINKS:
        return order_link(lines, need("orders"), need(ORDER_LINKS[table][0]), table)
    raise KeyError(table)


# ---------------------------------------------------------------- queries


# Staging columns each table loads directly: column -> (required, varchar limit).
LOADS: dict[str, dict[str, tuple[bool, int]]] = {
    t: {source: (t != "postal_codes", limit)} for t, (source, _, limit) in SINGLE.items()
}
LOADS["customers"] = {"customer_id": (True, 16), "customer_name": (True, 64)}
LOADS["product"] = {"product_id": (True, 32)}
LOADS["orders"] = {"order_id": (False, 64)}


def require_loads(lines: DataFrame, tables, built: dict[str, DataFrame] | None = None) -> None:
    """Fail if staging values break a rule of a column that ``tables`` load.

    A product's name is the greatest of its spellings, so names on lines that
    are null or too long only trigger a check of the product table itself
    (from ``built``, or built here).
    """
    required: set[str] = set()
    limits: dict[str, int] = {}
    for table in tables:
        for column, (needed, limit) in LOADS.get(table, {}).items():
            limits[column] = limit
            if needed:
                required.add(column)
    name = F.col("product_name")
    counted = {"product_name": name.isNull() | too_long(name, NAME_LIMIT)} if "product" in tables else {}
    found = require_line_rules(lines, sorted(required), limits, table="dimension layer", counted=counted)
    if found.get("product_name"):
        stored = (built or {}).get("product")
        checked(stored if stored is not None else product(lines), SPECS["product"])


def _query(table: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        lines = staging.order_lines(spark, folder)
        built: dict[str, DataFrame] = {}
        result = build_table(lines, table, built)
        require_loads(lines, [table, *built], {**built, table: result})
        return result

    run.__name__ = f"dm_{table}"
    run.__doc__ = f"Dimension-layer table ``{table}`` built from the staging order lines in ``folder``."
    return run


dm_ship_modes = _query("ship_modes")
dm_customers = _query("customers")
dm_segment = _query("segment")
dm_country = _query("country")
dm_city = _query("city")
dm_state = _query("state")
dm_region = _query("region")
dm_product_category = _query("product_category")
dm_product_subcategory = _query("product_subcategory")
dm_link_product_category_product_subcategory = _query("link_product_category_product_subcategory")
dm_product = _query("product")
dm_orders = _query("orders")
dm_link_orders_products = _query("link_orders_products")
dm_postal_codes = _query("postal_codes")
dm_link_order_ship_mode = _query("link_order_ship_mode")
dm_link_order_segment = _query("link_order_segment")
dm_link_order_country = _query("link_order_country")
dm_link_order_city = _query("link_order_city")
dm_link_order_state = _query("link_order_state")
dm_link_order_postal_cd = _query("link_order_postal_cd")
dm_link_order_region = _query("link_order_region")


def dm_audit_product_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes stored more than once in the product table as built."""
    return audit_product_duplicates(dm_product(spark, folder))


def dm_audit_order_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Order codes with more than one order row: lines that disagree on a date."""
    return audit_order_duplicates(dm_orders(spark, folder))
