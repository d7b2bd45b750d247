"""The declared tables of both models, ready to load staging order lines.

The catalog lists every column of every table with its type, nullability,
text limit, key role and the staging column it is loaded from, next to the
longest value that staging holds for that column today (one aggregation over
the staging lines), so a reader sees at once which limits the data comes
close to. :func:`declare_models` also creates every table as an empty typed
Parquet folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import significant_length
from quarry.plans import dds, dm
from quarry.runtime import scratch_path
from quarry.sources import staging
from quarry.sources.tables import TableSpec, declare_tables

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
        T.StructField("max_length", T.IntegerType(), True),
        T.StructField("primary_key", T.BooleanType(), False),
        T.StructField("references", T.StringType(), True),
        T.StructField("source_column", T.StringType(), True),
    ]
)

# Staging column each stored text or measure column is loaded from, where it
# is not the column of the same name.
_SOURCES = {
    ("dm", "ship_modes", "ship_mode_nm"): "ship_mode",
    ("dm", "segment", "segment_nm"): "segment",
    ("dm", "customers", "customer_cd"): "customer_id",
    ("dm", "product", "product_cd"): "product_id",
    ("dm", "orders", "order_cd"): "order_id",
    ("dds", "orders", "order_num"): "order_id",
    ("dds", "products", "product_src_id"): "product_id",
    ("dds", "customers", "customer_src_id"): "customer_id",
    ("dds", "dict_city", "city_name"): "city",
}


def _source(model: str, spec: TableSpec, column: str) -> str | None:
    if (model, spec.name, column) in _SOURCES:
        return _SOURCES[(model, spec.name, column)]
    if model == "dds" and spec.name in dds.SINGLE and column == dds.SINGLE[spec.name][2]:
        return dds.SINGLE[spec.name][0]
    if model == "dds" and spec.name == "dict_product_sub_category" and column == "product_sub_category_name":
        return "subcategory"
    if model == "dm" and spec.name in dm.SINGLE and column == dm.SINGLE[spec.name][1]:
        return dm.SINGLE[spec.name][0]
    is_line_column = column in staging.ORDER_LINE_COLUMNS and not column.endswith("_id")
    return column if is_line_column else None


def catalog_rows(models: dict[str, dict[str, TableSpec]]) -> list[tuple]:
    rows = []
    for model, specs in models.items():
        for spec in specs.values():
            refs = {fk.column: f"{fk.table}.{fk.ref_column}" for fk in spec.foreign_keys}
            for i, column in enumerate(spec.columns, start=1):
                rows.append(
                    (
                        model,
                        spec.name,
                        i,
                        column.name,
                        column.type,
                        column.nullable,
                        column.max_length,
                        column.name in spec.primary_key,
                        refs.get(column.name),
                        _source(model, spec, column.name),
                    )
                )
    return rows


def schema_catalog(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every declared column of both models, with the longest staging value it receives."""
    catalog = spark.createDataFrame(catalog_rows({"dds": dds.SPECS, "dm": dm.SPECS}), CATALOG_SCHEMA)
    text = [f.name for f in lines.schema.fields if isinstance(f.dataType, T.StringType)]
    widest = lines.agg(*[F.max(significant_length(c)).alias(c) for c in text])
    widths = widest.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).cast("int").alias("staging_max_length")) for c in text])
        )
    )
    return catalog.join(F.broadcast(widths), "source_column", "left").select(
        *[f.name for f in CATALOG_SCHEMA.fields], "staging_max_length"
    )


def declare_models(spark: SparkSession, root: str) -> None:
    """Create both models' tables, empty and typed, under ``root``/<model>/<table>."""
    declare_tables(spark, list(dds.SPECS.values()), f"{root}/dds")
    declare_tables(spark, list(dm.SPECS.values()), f"{root}/dm")


def model_schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Declare both models' empty tables and list their columns against the staging lines."""
    declare_models(spark, scratch_path(spark, "declared-models"))
    return schema_catalog(spark, staging.order_lines(spark, folder))
