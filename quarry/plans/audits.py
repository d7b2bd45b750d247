"""Audits and profiles of staging data, run before modelling.

Each audit explains a way in which the models multiply or reject rows:
conflicting spellings of one code, values that break column rules, repeated
deliveries and references to unknown keys. All are grouped aggregates with a
map-side combine; none collects a group into one task, so a code holding a
large share of all lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import overflows_decimal
from quarry.functions.text import normal_form, too_long
from quarry.operators.modeling import find_duplicates
from quarry.sources import staging

# Columns that a warehouse table requires, in report order.
REQUIRED_COLUMNS = (
    "order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state",
    "region", "product_id", "category", "subcategory", "product_name", "sales", "quantity", "discount",
    "profit",
)

# Text limits of the dimension-layer columns each staging column is loaded into.
LENGTH_LIMITS = {
    "customer_id": 16,
    "segment": 32,
    "country": 32,
    "city": 32,
    "state": 32,
    "region": 32,
    "product_id": 32,
    "customer_name": 64,
    "order_id": 64,
    "ship_mode": 64,
    "postal_code": 64,
    "category": 64,
    "subcategory": 64,
    "product_name": 256,
}

# Staging columns whose values become dimension members.
DICTIONARY_COLUMNS = (
    "ship_mode", "customer_name", "segment", "country", "city", "state", "region", "category",
    "subcategory", "product_name",
)


def values_per_key(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Distinct value combinations per key, with the lines holding each.

    The first aggregation combines map-side, so a hot key is reduced to its
    few distinct values before anything is shuffled by the key alone.
    """
    return df.groupBy(key, *value_cols).agg(F.count(F.lit(1)).alias("__lines"))


def customer_name_conflicts(lines: DataFrame) -> DataFrame:
    per = values_per_key(lines, "customer_id", ["customer_name"])
    return (
        per.groupBy("customer_id")
        .agg(F.count("customer_name").alias("n_names"), F.sum("__lines").cast("long").alias("lines"))
        .where(F.col("n_names") > 1)
    )


def customer_segment_conflicts(lines: DataFrame) -> DataFrame:
    per = values_per_key(lines, "customer_id", ["segment"]).where(F.col("segment").isNotNull())
    return (
        per.groupBy("customer_id")
        .agg(F.count("segment").alias("n_segments"), F.array_sort(F.collect_list("segment")).alias("segments"))
        .where(F.col("n_segments") > 1)
    )


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    per = values_per_key(lines, "product_id", ["product_name"]).where(F.col("product_name").isNotNull())
    return (
        per.groupBy("product_id")
        .agg(
            F.count("product_name").alias("n_names"),
            F.min("product_name").alias("least_name"),
            F.max("product_name").alias("greatest_name"),
        )
        .where(F.col("n_names") > 1)
    )


def product_subcategory_conflicts(lines: DataFrame) -> DataFrame:
    per = values_per_key(lines, "product_id", ["category", "subcategory"])
    return (
        per.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("__lines").cast("long").alias("lines"))
        .where(F.col("n_pairs") > 1)
    )


def subcategory_category_conflicts(lines: DataFrame) -> DataFrame:
    per = values_per_key(lines, "subcategory", ["category"]).where(F.col("category").isNotNull())
    return (
        per.groupBy("subcategory")
        .agg(F.count("category").alias("n_categories"), F.array_sort(F.collect_list("category")).alias("categories"))
        .where(F.col("n_categories") > 1)
    )


def city_in_many_states(lines: DataFrame) -> DataFrame:
    per = values_per_key(lines, "city", ["country", "state"])
    return (
        per.groupBy("city").agg(F.count(F.lit(1)).alias("n_places")).where(F.col("n_places") > 1)
    )


def region_manager_conflicts(people: DataFrame) -> DataFrame:
    per = people.select("region", "person").where(F.col("person").isNotNull()).distinct()
    return (
        per.groupBy("region")
        .agg(F.count("person").alias("n_persons"), F.array_sort(F.collect_list("person")).alias("persons"))
        .where(F.col("n_persons") > 1)
    )


def _stack(df: DataFrame, columns: list[str], value: str = "value") -> DataFrame:
    """One (column_name, value) row per input row and column, values as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value)) for c in columns])
    return df.select(F.inline(pairs))


def dictionary_spelling_variants(lines: DataFrame) -> DataFrame:
    """Values of one column that differ only in case, spacing or Unicode form.

    The normal form runs in Python, so it is applied to the distinct values
    of each column (a dictionary, small next to the lines), not to each line.
    """
    values = (
        _stack(lines, list(DICTIONARY_COLUMNS))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("__lines"))
    )
    return (
        values.withColumn("normal_form", normal_form("value"))
        .groupBy("column_name", "normal_form")
        .agg(F.count("value").alias("n_variants"), F.sum("__lines").cast("long").alias("lines"))
        .where(F.col("n_variants") > 1)
    )


def _one_row_per_column(counts: DataFrame, names: list[str], value: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Turn a one-row aggregate with one column per name into one row per name."""
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[v(name).alias(k) for k, v in (extra or {}).items()],
            F.col(f"`{name}`").cast("long").alias(value),
        )
        for name in names
    ]
    return counts.select(F.inline(F.array(*rows)))


def staging_not_null_violations(lines: DataFrame) -> DataFrame:
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS])
    return _one_row_per_column(counts, list(REQUIRED_COLUMNS), "null_lines")


def staging_length_violations(lines: DataFrame) -> DataFrame:
    counts = lines.agg(*[F.count_if(too_long(c, n)).alias(c) for c, n in LENGTH_LIMITS.items()])
    return _one_row_per_column(
        counts,
        list(LENGTH_LIMITS),
        "violating_lines",
        {"max_length": lambda name: F.lit(LENGTH_LIMITS[name]).cast("int")},
    )


def discount_overflow_lines(lines: DataFrame) -> DataFrame:
    return lines.where(overflows_decimal("discount", 3, 2)).select("row_id", "loaded_at", "discount")


def order_line_row_id_repeats(lines: DataFrame) -> DataFrame:
    """Row ids delivered more than once: how often, in how many landings, and whether they changed.

    Lines are compared by a SHA-256 digest of their other columns, so only the
    id, the landing time and the digest are shuffled, once.
    """
    content = F.struct(*[c for c in staging.ORDER_LINE_COLUMNS if c not in ("row_id", "loaded_at")])
    digest = F.unhex(F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256))
    landings = (
        lines.select("row_id", "loaded_at", digest.alias("digest")).repartition("row_id")
        .groupBy("row_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    )
    return (
        landings.groupBy("row_id")
        .agg(F.sum("n").alias("n"), F.count("loaded_at").alias("versions"), (F.min("low") != F.max("high")).alias("changed"))
        .where("n > 1")
    )


def returns_unknown_orders(returns: DataFrame, lines: DataFrame) -> DataFrame:
    known = lines.select(F.col("order_id").alias("__known")).distinct()
    counted = returns.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(known, F.col("order_id") == F.col("__known"), "left_anti")


def regions_without_manager(lines: DataFrame, people: DataFrame) -> DataFrame:
    counted = lines.groupBy("region").agg(F.count(F.lit(1)).alias("lines")).where(F.col("region").isNotNull())
    managed = people.select(F.col("region").alias("__managed")).distinct()
    return counted.join(managed, F.col("region") == F.col("__managed"), "left_anti")


def _canonical_text(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Every column as text that is equal exactly when the typed values are equal."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        type_name = field.dataType.typeName()
        if type_name == "timestamp":
            c = F.unix_micros(c)
        cols.append(c.cast("string").alias(field.name))
    return df.select(*cols), [f.name for f in df.schema.fields]


def staging_column_profile(lines: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct values of every staging column.

    Distinct values of all columns are counted in one shuffle: each line is
    unpivoted into (column, value) pairs, reduced map-side, then counted.
    """
    text, names = _canonical_text(lines)
    totals = lines.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in names]
    )
    nulls = _one_row_per_column(totals, names, "null_count", {"total_rows": lambda _: F.col("__rows").cast("long")})
    distinct = (
        _stack(text, names)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return (
        nulls.join(distinct, "column_name", "left")
        .select("column_name", "total_rows", "null_count", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))
    )


def approx_staging_cardinality(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, from HLL sketches in one pass.

    With ``lg_config_k=14`` the relative standard error is under 1%. Small
    cardinalities are counted exactly, since the sketch keeps a list of
    hashed values until it fills.
    """
    fields = lines.schema.fields
    sketchable = []
    for field in fields:
        c = F.col(field.name)
        type_name = field.dataType.typeName()
        if type_name == "timestamp":
            c = F.unix_micros(c)
        elif type_name == "date":
            c = F.unix_date(c)
        elif type_name == "decimal":
            c = c.cast("string")
        elif type_name == "string":
            c = F.concat(F.lit("="), c)  # the sketch skips empty strings
        sketchable.append(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias(field.name))
    counts = lines.agg(*sketchable)
    names = [f.name for f in fields]
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("distinct_estimate")) for n in names]
    return counts.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- queries


def customer_name_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes typed with more than one name spelling."""
    return customer_name_conflicts(staging.order_lines(spark, folder))


def customer_segment_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes that appear under more than one segment."""
    return customer_segment_conflicts(staging.order_lines(spark, folder))


def product_name_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes typed with more than one name spelling."""
    return product_name_conflicts(staging.order_lines(spark, folder))


def product_subcategory_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes typed under more than one category and subcategory pair."""
    return product_subcategory_conflicts(staging.order_lines(spark, folder))


def subcategory_category_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Subcategory names that occur under more than one category."""
    return subcategory_category_conflicts(staging.order_lines(spark, folder))


def city_in_many_states_query(spark: SparkSession, folder: str) -> DataFrame:
    """City names used in more than one (country, state) place."""
    return city_in_many_states(staging.order_lines(spark, folder))


def dictionary_spelling_variants_query(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary values that differ only in case, spacing or Unicode form."""
    return dictionary_spelling_variants(staging.order_lines(spark, folder))


def staging_not_null_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines missing a value that a warehouse table requires, per column."""
    return staging_not_null_violations(staging.order_lines(spark, folder))


def staging_length_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines too long for their dimension-layer column, per column."""
    return staging_length_violations(staging.order_lines(spark, folder))


def discount_overflow_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose discount does not fit the detail-store fact's decimal(3,2)."""
    return discount_overflow_lines(staging.order_lines(spark, folder))


def order_line_row_id_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids delivered more than once, telling repeats from changed re-sends."""
    return order_line_row_id_repeats(staging.order_lines(spark, folder))


def staging_column_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every staging column."""
    return staging_column_profile(staging.order_lines(spark, folder))


def approx_staging_cardinality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every staging column, in one pass."""
    return approx_staging_cardinality(staging.order_lines(spark, folder))


def region_manager_conflicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Regions with more than one responsible person."""
    return region_manager_conflicts(staging.region_managers(spark, folder))


def returns_unknown_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    """Returned order codes that match no staging order."""
    return returns_unknown_orders(staging.order_returns(spark, folder), staging.order_lines(spark, folder))


def regions_without_manager_query(spark: SparkSession, folder: str) -> DataFrame:
    """Staging regions that no person is responsible for."""
    return regions_without_manager(staging.order_lines(spark, folder), staging.region_managers(spark, folder))


LATE_DAYS = 30


def late_landing_lines(lines: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Per landing month: lines landed, lines landed ``days`` or more after their order
    date, and the largest delay in days, to size the window that incremental loads
    must reopen for late data."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    return lines.groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay >= days).alias("late_lines"),
        F.max(delay).alias("max_days_late"),
    )


def late_landing_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines landed long after their order date, per landing month."""
    return late_landing_lines(staging.order_lines(spark, folder))
