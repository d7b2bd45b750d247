"""Constraint checks that return violations as DataFrames.

Each check is a distributed aggregate or anti-join. :func:`table_report`
combines every declared constraint of one table into one small DataFrame
(one row per check and column), computed with one scan for the column rules,
one aggregation for the primary key and one anti-join per foreign key.
:func:`enforce` collects such a report (its size is the number of declared
checks) and raises before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numbers import overflows_decimal
from quarry.functions.text import too_long
from quarry.runtime import in_parallel, materialize
from quarry.sources.tables import ForeignKey, TableSpec

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("columns", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
    ]
)


class ConstraintViolation(RuntimeError):
    """A load would break a declared constraint; nothing was written."""

    def __init__(self, violations: list[tuple[str, str, str, int]]):
        self.violations = violations
        lines = [f"{t}: {c} on {cols} ({n} rows)" for t, c, cols, n in violations]
        super().__init__("constraint violations:\n" + "\n".join(lines))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a null in any of ``cols``."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def check_length(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Rows of ``df`` holding text longer than its limit, trailing spaces aside."""
    return df.where(reduce(lambda a, b: a | b, [too_long(c, n) for c, n in limits.items()]))


def check_decimal(df: DataFrame, column: str, precision: int, scale: int) -> DataFrame:
    """Rows whose value, rounded to ``scale``, overflows ``decimal(precision, scale)``."""
    return df.where(overflows_decimal(column, precision, scale))


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, or with a null part; with counts ``n``."""
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | has_null)
    )


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, ref_column: str) -> DataFrame:
    """Child rows with a non-null key that no parent row holds. Null keys pass."""
    keys = parent.select(F.col(ref_column).alias("__parent_key"))
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def _row(table: str, check: str, columns: str, count: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(columns).alias("columns"),
        count.cast("long").alias("violations"),
    ]


def table_report(
    df: DataFrame,
    spec: TableSpec,
    parents: Mapping[str, DataFrame] | None = None,
    decimals: Mapping[str, tuple[int, int]] | None = None,
    keys: bool = True,
) -> DataFrame:
    """One row per declared constraint of ``spec`` with its violation count.

    ``parents`` maps referenced table names to their DataFrames; foreign keys
    to tables not given are skipped. ``decimals`` maps a column to the
    ``(precision, scale)`` its values must fit after rounding. The first row
    is the table's row count under check ``rows``. With ``keys=False`` only
    the column rules are checked (see :func:`model_report` for keys).
    """
    column_checks: list[tuple[str, str, Column]] = [("rows", "*", F.count(F.lit(1)))]
    column_checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in spec.required]
    column_checks += [
        (f"max_length_{n}", c, F.count_if(too_long(c, n))) for c, n in spec.limits.items()
    ]
    column_checks += [
        (f"decimal_{p}_{s}", c, F.count_if(overflows_decimal(c, p, s)))
        for c, (p, s) in (decimals or {}).items()
    ]
    counts = df.agg(*[agg.alias(f"__c{i}") for i, (_, _, agg) in enumerate(column_checks)])
    rows = [F.struct(*_row(spec.name, check, cols, F.col(f"__c{i}"))) for i, (check, cols, _) in enumerate(column_checks)]
    parts = [counts.select(F.inline(F.array(*rows)))]
    if keys and spec.primary_key:
        dupes = check_primary_key(df.select(*spec.primary_key), spec.primary_key)
        parts.append(
            dupes.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("__n")).select(
                *_row(spec.name, "primary_key", ",".join(spec.primary_key), F.col("__n"))
            )
        )
    for fk in spec.foreign_keys if keys else ():
        if parents is None or fk.table not in parents:
            continue
        orphans = check_foreign_key(
            df.select(fk.column), fk.column, parents[fk.table], fk.ref_column
        )
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("__n")).select(
                *_row(spec.name, f"foreign_key:{fk.table}.{fk.ref_column}", fk.column, F.col("__n"))
            )
        )
    return reduce(DataFrame.unionByName, parts)


def enforce(report: DataFrame) -> dict[str, int]:
    """Raise :class:`ConstraintViolation` if the report holds any violation.

    Returns the ``rows`` count of each table in the report.
    """
    rows = report.collect()
    bad = [
        (r.table_name, r.check_name, r.columns, r.violations)
        for r in rows
        if r.check_name != "rows" and r.violations
    ]
    if bad:
        raise ConstraintViolation(bad)
    return {r.table_name: r.violations for r in rows if r.check_name == "rows"}


def checked(df: DataFrame, spec: TableSpec, **kwargs) -> DataFrame:
    """Run the table's checks now and return ``df`` if it passes."""
    enforce(table_report(df, spec, **kwargs))
    return df


def require_line_rules(
    lines: DataFrame,
    required: Sequence[str] = (),
    limits: Mapping[str, int] | None = None,
    decimals: Mapping[str, tuple[int, int]] | None = None,
    table: str = "staging",
    counted: Mapping[str, Column] | None = None,
) -> dict[str, int]:
    """Fail before a load if staging values break the rules of the columns they feed.

    A dimension holds the distinct values of its staging columns, so a null
    or too-long value on any line is exactly a null or too-long member. One
    scan with one aggregate checks every rule at once, without building the
    tables first. Lines that meet a condition in ``counted`` are counted in the
    same scan and returned by name instead of failing, for rules that depend
    on more than one line.
    """
    checks: list[tuple[str, str, Column]] = []
    checks += [("counted", name, F.count_if(condition)) for name, condition in (counted or {}).items()]
    checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in required]
    checks += [(f"max_length_{n}", c, F.count_if(too_long(c, n))) for c, n in (limits or {}).items()]
    checks += [
        (f"decimal_{p}_{s}", c, F.count_if(overflows_decimal(c, p, s))) for c, (p, s) in (decimals or {}).items()
    ]
    if not checks:
        return {}
    row = lines.agg(*[agg.alias(f"__c{i}") for i, (_, _, agg) in enumerate(checks)]).first()
    bad = [
        (table, check, column, row[f"__c{i}"])
        for i, (check, column, _) in enumerate(checks)
        if row[f"__c{i}"] and check != "counted"
    ]
    if bad:
        raise ConstraintViolation(bad)
    return {column: row[f"__c{i}"] for i, (check, column, _) in enumerate(checks) if check == "counted"}


def model_report(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Every declared constraint of every table of a model, with its violation count.

    Column rules take one aggregate per table. Keys are first compared as
    bitmaps (:func:`broken_keys`), which moves a bit per id instead of the ids;
    only the rows of keys that turn out to be broken are counted by value. The
    parts run as concurrent jobs; the report (one row per declared check) is small.
    """
    names = [t for t in specs if t in tables]
    primary = [t for t in names if len(specs[t].primary_key) == 1]
    foreign = [(t, fk) for t in names for fk in specs[t].foreign_keys if fk.table in tables]
    spark = next(iter(tables.values())).sparkSession
    tasks = {t: table_report(tables[t], specs[t], keys=False).collect for t in names}
    if primary or foreign:
        tasks["keys"] = lambda: _key_rows(tables, specs, primary, foreign)
    rows = [tuple(row) for part in in_parallel(tasks).values() for row in part]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _key_rows(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], primary: list[str], foreign: list[tuple[str, ForeignKey]]) -> list:
    repeated, orphaned = broken_keys(tables, {t: specs[t].primary_key[0] for t in primary}, foreign)
    counts = {}
    if repeated:
        counts |= repeated_key_rows(tables, {t: specs[t].primary_key[0] for t in repeated})
    if orphaned:
        counts |= orphaned_rows(tables, orphaned)
    keys = [(t, "primary_key", specs[t].primary_key[0]) for t in primary]
    keys += [(t, f"foreign_key:{fk.table}.{fk.ref_column}", fk.column) for t, fk in foreign]
    return [(*key, counts.get(key, 0)) for key in keys]


def broken_keys(
    tables: Mapping[str, DataFrame], primary: Mapping[str, str], foreign: Sequence[tuple[str, ForeignKey]]
) -> tuple[list[str], list[tuple[str, ForeignKey]]]:
    """The tables whose key column has repeated or null ids, and the foreign keys with ids that no parent has.

    The ids of each key column become bitmaps, one for every range of ids, built
    within the tasks that read them. A column without repeats has as many bits
    as rows, and children without orphans add no bit to those of their parent.
    Ids that were given out in sequence make bitmaps that are few and full.
    """
    columns = sorted({*primary.items(), *((t, fk.column) for t, fk in foreign), *((fk.table, fk.ref_column) for _, fk in foreign)})
    ids = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(f"{t}.{c}").alias("name"), F.col(c).cast("long").alias("id")) for t, c in columns
    ])
    # Spark sorts the ids by these two, which is quick by range first, as most are stored in order
    bitmaps = materialize(
        ids.groupBy(F.bitmap_bucket_number("id").alias("range"), "name")
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bits"), F.count(F.lit(1)).alias("n")),
        "key-bitmaps",
    )
    bits = F.bitmap_count("bits")
    repeated = {r.name for r in bitmaps.groupBy("name").agg(F.sum("n").alias("n"), F.sum(bits).alias("ids")).where("n > ids").collect()}
    if not foreign:
        return [t for t, c in primary.items() if f"{t}.{c}" in repeated], []
    roles = [(f"{t}.{fk.column}", i, False) for i, (t, fk) in enumerate(foreign)]
    roles += [(f"{fk.table}.{fk.ref_column}", i, True) for i, (_, fk) in enumerate(foreign)]
    # one row for each end of a declared key
    ends = F.broadcast(bitmaps.sparkSession.createDataFrame(roles, "name string, key int, parent boolean"))
    compared = bitmaps.where("range IS NOT NULL").join(ends, "name").groupBy("key", "range").agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("either"), F.coalesce(F.max(F.when(F.col("parent"), bits)), F.lit(0)).alias("held")
    )
    orphaned = {r.key for r in compared.where("either > held").select("key").distinct().collect()}
    return [t for t, c in primary.items() if f"{t}.{c}" in repeated], [f for i, f in enumerate(foreign) if i in orphaned]


def repeated_key_rows(tables: Mapping[str, DataFrame], columns: Mapping[str, str]) -> dict[tuple[str, str, str], int]:
    """Per table, the rows whose key is null or held by several rows; all tables in one aggregation."""
    stacked = reduce(DataFrame.unionByName, [tables[t].select(F.lit(t).alias("t"), F.col(c).alias("key")) for t, c in columns.items()])
    repeats = stacked.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | F.col("key").isNull())
    return {(r.t, "primary_key", columns[r.t]): r.n for r in repeats.groupBy("t").agg(F.sum("n").alias("n")).collect()}


def orphaned_rows(tables: Mapping[str, DataFrame], foreign: Sequence[tuple[str, ForeignKey]]) -> dict[tuple[str, str, str], int]:
    """Per foreign key, the rows with an id that its parent table lacks.

    Rows are counted per id before the shuffle, so an id that most rows hold
    meets its parent as one row.
    """
    counts = {}
    for t, fk in foreign:
        ids = tables[t].groupBy(fk.column).agg(F.count(F.lit(1)).alias("n"))
        orphans = check_foreign_key(ids, fk.column, tables[fk.table], fk.ref_column)
        counts[t, f"foreign_key:{fk.table}.{fk.ref_column}", fk.column] = orphans.agg(F.sum("n")).first()[0] or 0
    return counts
