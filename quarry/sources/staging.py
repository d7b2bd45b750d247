"""Staging tables: typed order lines, region managers and returns.

Every reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet`` with an explicit schema, so column pruning and
filter pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# Columns of a typed staging order line, in stored order.
ORDER_LINE_FIELDS = [
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", MONEY),
    T.StructField("profit", MONEY),
]
ORDER_LINES = T.StructType(ORDER_LINE_FIELDS + [T.StructField("loaded_at", T.TimestampType())])
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]

REGION_MANAGERS = T.StructType(
    [T.StructField("person", T.StringType()), T.StructField("region", T.StringType())]
)

ORDER_RETURNS = T.StructType(
    [T.StructField("order_id", T.StringType()), T.StructField("returned", T.StringType())]
)

ORDER_LINES_EXPORT = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f.name, T.StringType()) for f in ORDER_LINE_FIELDS]
)

# Deliveries of new, corrected and deleted lines.
ORDER_LINE_CHANGES = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("line_no", T.LongType()), T.StructField("change", T.StringType())]
    + ORDER_LINES.fields
)

# When each exported file was landed.
EXPORT_FILES = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob matching the stored table, for file-stream sources, which need a folder or a glob."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def scan_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table; with a schema, columns are read as declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "order_lines", ORDER_LINES)


def region_managers(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "region_managers", REGION_MANAGERS)


def order_returns(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "order_returns", ORDER_RETURNS)


def order_lines_export(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "order_lines_export", ORDER_LINES_EXPORT)


def order_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "order_line_changes", ORDER_LINE_CHANGES)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, folder, "export_files", EXPORT_FILES)
