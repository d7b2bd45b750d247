"""Declared warehouse tables: column types, limits, keys and layout.

Parquet tables accept ``NOT NULL`` without enforcing it and reject key
constraints, so a :class:`TableSpec` carries the declarations and
:mod:`quarry.operators.checks` enforces them before anything is written.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.runtime import materialize

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def parse_type(name: str) -> T.DataType:
    """Spark type for the SQL type names the models use."""
    found = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if found:
        return T.DecimalType(int(found.group(1)), int(found.group(2)))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None

    @property
    def data_type(self) -> T.DataType:
        return parse_type(self.type)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    table: str
    ref_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    cluster_by: tuple[str, ...] = ()
    source_columns: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, c.nullable) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order, cast to the declared types."""
        return df.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in self.columns])


def col(name: str, type_: str = "string", required: bool = False, length: int | None = None) -> ColumnSpec:
    return ColumnSpec(name, type_, not required, length)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def write_table(
    df: DataFrame,
    path: str,
    cluster_by: tuple[str, ...] | list[str] = (),
    max_records_per_file: int | None = None,
) -> None:
    """Write a new table folder; fails if the folder exists.

    With ``cluster_by`` the rows are range-partitioned and sorted on those
    columns, so each file covers a narrow key range and Parquet min/max
    statistics let readers skip files when filtering on them. A sorted
    partition split by ``max_records_per_file`` keeps its files disjoint.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


#: Rows per file of a table laid out along a curve, and its least number of files.
CURVE_FILE_ROWS = 4_000_000
CURVE_FILES = 64


def curve_position(df: DataFrame, columns: Sequence[str], bands: int) -> Column:
    """A row's place on a curve through two columns of whole numbers, which winds through ``bands`` of the first.

    It runs up the second column in one band and down in the next, so that
    a stretch of it that reaches into another band stays narrow in both.
    """
    ends = df.agg(*[f(c).cast("long").alias(f"{f.__name__}_{i}") for i, c in enumerate(columns) for f in (F.min, F.max)]).first()

    def scaled(i: int, steps: int) -> Column:
        low, high = ends[f"min_{i}"] or 0, ends[f"max_{i}"] or 0
        return F.floor((F.col(columns[i]) - low) * F.lit(float(steps) / (high - low + 1)))

    band, along = scaled(0, bands), scaled(1, 1 << 31)
    return F.shiftleft(band, 32) + F.when(band % 2 == 0, along).otherwise((1 << 31) - along)


def write_along_curve(df: DataFrame, path: str, columns: Sequence[str], file_rows: int = CURVE_FILE_ROWS) -> None:
    """Write a new table folder that serves lookups by each of two ``columns`` alike.

    Each file covers a narrow range of both columns, so its statistics let
    readers skip most files whichever column they filter on; of n files, a
    value that few rows hold is in about the square root of n.
    """
    df = materialize(df, "curve-rows")
    files = max(CURVE_FILES, -(-df.count() // file_rows))
    # the first column again, so that a value of the second that many rows hold fills several files
    place = ["__place", columns[0]]
    (
        df.withColumn("__place", curve_position(df, columns, round(files**0.5))).repartitionByRange(files, *place)
        .sortWithinPartitions(*place).drop("__place").write.mode("errorifexists").parquet(path)
    )


def write_bucketed(df: DataFrame, path: str, column: str, buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` in buckets of ``column``, one sorted file each, and read it back as such.

    Tables with equally many buckets join on that column without moving a row.
    Spark knows a table's buckets only by its name in the catalog, so it gets one.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def write_searchable(df: DataFrame, path: str, codes: Mapping[str, int], row_group_bytes: int | None = None) -> None:
    """Write a new table folder in which a lookup of one code skips the row groups that lack it.

    ``codes`` names text columns with the number of different values expected
    in a row group. Codes are spread over all files, so minimum and maximum are
    no help; a Bloom filter per row group and column is.
    """
    writer = df.write.mode("errorifexists")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    for column, values in codes.items():
        # with a dictionary, Parquet would leave the filter out wherever all values fit into it
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.expected.ndv#{column}", values)
    writer.parquet(path)


def declare_tables(spark: SparkSession, specs: list[TableSpec], root: str) -> None:
    """Create every table of a model as an empty typed Parquet folder."""
    for spec in specs:
        empty_table(spark, spec).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{spec.name}")
