"""Landing a raw spreadsheet export of order lines as typed staging.

The export holds every value as text, exactly as exported, with the file
name and line number of each row. Landing parses each column with built-in
expressions (no Python per row), records every column that breaks a rule, and
splits the rows into accepted typed staging lines and a quarantine that
names the failed columns. Both are plain projections and filters of one scan,
so the work spreads over the export's files and row groups.

Rules: an empty string or null is missing; every column but ``ship_date`` and
``postal_code`` is required. Dates and numbers are read after trimming
surrounding spaces; text is kept exactly. Dates are ``M/D/YYYY`` or
``YYYY-MM-DD`` naming a real day; ``row_id`` and ``quantity`` are integers;
money has at most four decimals. Text must fit its dimension-layer column
(trailing spaces aside), and the discount, rounded to two decimals, must stay
below 10 in magnitude.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.functions.numbers import overflows_decimal, parse_date, parse_decimal, parse_integer
from quarry.functions.text import too_long
from quarry.runtime import materialize
from quarry.sources import staging

# Text limits in characters, as the dimension-layer columns declare them.
TEXT_LIMITS = {
    "order_id": 64,
    "ship_mode": 64,
    "customer_id": 16,
    "customer_name": 64,
    "segment": 32,
    "country": 32,
    "city": 32,
    "state": 32,
    "postal_code": 64,
    "region": 32,
    "product_id": 32,
    "category": 64,
    "subcategory": 64,
    "product_name": 256,
}
OPTIONAL = ("ship_date", "postal_code")
LINE_COLUMNS = [f.name for f in staging.ORDER_LINE_FIELDS]


def read_export(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read an export with the explicit all-text schema; nothing is inferred."""
    reader = spark.read.format(fmt).schema(staging.ORDER_LINES_EXPORT)
    if fmt == "csv":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.options(**options).load(path)


def require_visible_files(spark: SparkSession, files: str) -> None:
    """Fail if the folder holds files that Spark would pass over in silence."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(files)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = sorted(status.getPath().getName() for status in listed if status.isFile())
    hidden = [n for n in names if n[0] in "_." and n != "_SUCCESS" and not n.endswith(".crc")]
    if hidden:
        raise ValueError(f"Spark reads no files whose names start with '_' or '.'; rename {', '.join(hidden)} in {files}")


def csv_records(spark: SparkSession, files: str) -> DataFrame:
    """The records of CSV files as text (``file``, ``text``), headers left out, each file read by many tasks.

    A line break ends a record unless it stands in quotes, that is, after an odd
    number of quotes. So the quotes of each split of a file are counted first,
    which tells whether the next split starts inside a quoted text. Each split
    then puts its own lines together, and only records that cross a border
    between splits are shuffled.
    """
    lines = spark.read.option("lineSep", "\n").text(files).select(
        "value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).withColumn("before", F.sum("quotes").over(before))
    # one entry for each split that starts inside a quoted text
    inside = {(r.file, r.start) for r in splits.where("before % 2 = 1").select("file", "start").collect()}

    made_as = T.StructType.fromDDL("file string, start long, part string, text string")
    schema = to_arrow_schema(made_as)

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, odd, open_lines, part, header = None, 0, [], None, False

        def record(texts, part) -> pa.RecordBatch:
            n = len(texts)
            columns = [[split[0]] * n, [split[1]] * n, [part] * n, texts]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        def rest() -> Iterator[pa.RecordBatch]:
            """What is still open at the end of a split goes on in the next one."""
            if open_lines:
                yield record(["\n".join(open_lines)], "middle" if part == "end" else "start")

        for batch in batches:
            names, starts = batch.column("file"), batch.column("start").to_numpy(zero_copy_only=False)
            new = np.flatnonzero((np.diff(starts) != 0) | pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)) + 1
            for a, b in zip([0, *new], [*new, batch.num_rows]):
                if a == b:
                    continue
                if split != (names[a].as_py(), int(starts[a])):
                    yield from rest()
                    split = (names[a].as_py(), int(starts[a]))
                    odd, open_lines, header = int(split in inside), [], split[1] == 0
                    part = "end" if odd else None
                values = batch.column("value").slice(a, b - a)
                after = odd + np.cumsum(pc.count_substring(values, '"').to_numpy(zero_copy_only=False))
                is_open = np.concatenate([[odd], after]) % 2 == 1
                odd = int(after[-1] % 2)
                whole = ~is_open[1:] & ~is_open[:-1]
                broken = np.flatnonzero(~whole)
                if header and whole[0]:
                    whole[0] = header = False
                yield record(values.filter(pa.array(whole)), None)
                for i in broken.tolist():
                    open_lines.append(values[i].as_py())
                    if not is_open[i + 1]:
                        if header:
                            header = False
                        else:
                            yield record(["\n".join(open_lines)], part)
                        open_lines, part = [], None
        if split:
            yield from rest()

    made = materialize(lines.mapInArrow(join_lines, made_as), "csv-records")
    in_order = Window.partitionBy("file").orderBy("start", F.col("part") == "start")
    crossing = made.where("part IS NOT NULL").withColumn("number", F.count_if(F.col("part") == "start").over(in_order)).groupBy("file", "number").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "text")))["text"], "\n").alias("text")
    )
    return made.where("part IS NULL").select("file", "text").unionByName(crossing.select("file", "text"))


def read_csv_exports(spark: SparkSession, files: str) -> DataFrame:
    """Every CSV export in the folder ``files``, with the name of its file as ``source_file``.

    Text is kept exactly, also outer spaces and line breaks in quotes. Quotes
    stand around values only, and are doubled inside them. Names that Spark
    would skip make the load fail.
    """
    require_visible_files(spark, files)
    columns = T.StructType(staging.ORDER_LINES_EXPORT.fields[1:])
    # the name comes as in a URL, but with a plain "+"
    name = F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))
    options = {
        "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "", "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.fields)
    records = csv_records(spark, files).withColumn("text", F.regexp_replace("text", r"\r\z", "")).where("text != ''")
    return records.select(name.alias("source_file"), F.from_csv("text", schema, options).alias("r")).select("source_file", "r.*")


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _parsed(name: str, raw: Column) -> Column:
    if name == "row_id":
        return parse_integer(raw, "bigint")
    if name == "quantity":
        return parse_integer(raw, "int")
    if name in ("order_date", "ship_date"):
        return parse_date(raw)
    if name in ("sales", "discount", "profit"):
        return parse_decimal(raw)
    return F.when(~_missing(raw), raw)


def _breaks(name: str, raw: Column, value: Column) -> Column:
    """True where the column breaks a landing rule."""
    missing = _missing(raw)
    rule = missing if name not in OPTIONAL else F.lit(False)
    rule = rule | (~missing & value.isNull())
    if name in TEXT_LIMITS:
        rule = rule | (~missing & too_long(raw, TEXT_LIMITS[name]))
    if name == "discount":
        rule = rule | (value.isNotNull() & overflows_decimal(value, 3, 2))
    return rule


def parse_export(raw: DataFrame) -> DataFrame:
    """Typed columns plus ``failed``: the sorted names of the columns that break a rule."""
    typed = [_parsed(c, F.col(c)).alias(c) for c in LINE_COLUMNS]
    flags = [F.when(_breaks(c, F.col(c), _parsed(c, F.col(c))), F.lit(c)) for c in LINE_COLUMNS]
    return raw.select(
        "source_file",
        "line_no",
        *typed,
        F.array_sort(F.array_compact(F.array(*flags))).alias("failed"),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("failed") == 0).drop("failed")


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("failed") > 0).select("source_file", "line_no", "failed")


def land_export(raw: DataFrame, staging_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows as typed staging and rejected rows to a quarantine.

    Both folders have to be new. Returns the two tables read back.
    """
    spark = raw.sparkSession
    parsed = parse_export(raw)
    accepted_rows(parsed).write.parquet(staging_path)
    quarantined_rows(parsed).write.parquet(quarantine_path)
    return spark.read.parquet(staging_path), spark.read.parquet(quarantine_path)
