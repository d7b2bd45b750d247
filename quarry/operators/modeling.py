"""Warehouse-modelling operators: dimensions, lookups, links, facts, properties.

All are compositions of DataFrame operations. Natural values are reduced to
distinct rows before any lookup (Catalyst does not push ``distinct`` below a
join), so the joins see one row per value instead of one per line. Joins are
plain equi-joins: adaptive execution turns them into broadcast joins when a
side is measured small at runtime and splits skewed partitions otherwise;
nothing that grows with the data is forced into a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import join_array
from quarry.operators.keys import assign_keys


def distinct_rows(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (a list, or source -> new name)."""
    if isinstance(columns, Mapping):
        df = df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    else:
        df = df.select(*columns)
    return df.distinct()


def build_dimension(
    df: DataFrame,
    columns: Mapping[str, str] | Sequence[str],
    key: str,
    *,
    drop_nulls: bool = False,
) -> DataFrame:
    """Distinct values with a dense surrogate key in front."""
    values = distinct_rows(df, columns)
    if drop_nulls:
        values = values.dropna()
    return assign_keys(values, key)


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join ``dim`` on ``df[k] == dim[v]`` for each ``k: v`` in ``on``.

    Adds the dimension columns in ``take`` (dimension name -> new name). An
    inner lookup drops unmatched rows, a left one keeps them with nulls; both
    repeat a row once per matching dimension row. Nulls never match.
    """
    probe = {dim_col: f"__lookup_{i}" for i, dim_col in enumerate(on.values())}
    right = dim.select(
        *[F.col(c).alias(alias) for c, alias in probe.items()],
        *[F.col(c).alias(alias) for c, alias in take.items()],
    )
    condition = reduce(
        lambda a, b: a & b, [F.col(left) == F.col(probe[right_col]) for left, right_col in on.items()]
    )
    return df.join(right, condition, how).drop(*probe.values())


def build_link(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of foreign keys, with their own surrogate key."""
    return assign_keys(df.select(*columns).distinct(), key)


def merge_variants(df: DataFrame, keys: Sequence[str], column: str, sep: str, alias: str | None = None) -> DataFrame:
    """Per key, the distinct values of ``column`` sorted by code point and joined by ``sep``.

    Nulls are skipped; a group with only nulls gives an empty string.
    """
    return df.groupBy(*keys).agg(
        join_array(F.array_sort(F.collect_set(column)), sep).alias(alias or column)
    )


def pick_survivor(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Per key, the greatest value of ``column`` (binary order), pre-aggregated map-side."""
    return df.groupBy(*keys).agg(F.max(column).alias(alias or column))


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def property_rows(
    df: DataFrame,
    entity: str,
    property_id: int,
    value: Column,
    value_column: str,
    value_columns: Mapping[str, str],
) -> DataFrame:
    """(entity, property, typed value) rows, one for each row of ``df``; the unused value columns are typed nulls.

    ``value_columns`` maps every value column of the property table to its
    type; ``value`` goes into ``value_column`` and nulls are kept as values.
    """
    cols = [F.col(entity).alias("order_id"), F.lit(property_id).cast("long").alias("property_id")]
    for name, type_ in value_columns.items():
        cols.append((value if name == value_column else F.lit(None)).cast(type_).alias(name))
    return df.select(*cols)


def seed_values(spark, names: Sequence[str], key: str, column: str) -> DataFrame:
    """A dictionary from literal values, keyed 1..n in list order."""
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(names)], f"{key} bigint, {column} string"
    )


def lookup_constant(df: DataFrame, dim: DataFrame, column: str, value, take: Mapping[str, str]) -> DataFrame:
    """Tag every row with the dimension row whose ``column`` equals ``value``.

    A left join whose condition names only the dimension: rows keep nulls
    when no dimension row has that value, and repeat when several do. The
    filtered dimension (the rows holding one value) is what is broadcast.
    """
    matches = dim.where(F.col(column) == F.lit(value)).select(*[F.col(c).alias(a) for c, a in take.items()])
    return df.join(F.broadcast(matches), how="left")


Lookup = tuple[DataFrame, Mapping[str, str], Mapping[str, str]]


def build_child_dimension(
    df: DataFrame,
    columns: Mapping[str, str],
    parents: Sequence[Lookup],
    key: str,
) -> DataFrame:
    """A dimension whose rows carry the keys of their parents (a snowflake level).

    ``columns`` maps staging columns to the dimension's own columns; each
    parent is ``(dimension, on, take)`` as for :func:`lookup` (left join, so a
    value without a parent keeps a null key). Distinct values are taken
    before the lookups and again after them.
    """
    natural = list(dict.fromkeys([*columns, *[c for _, on, _ in parents for c in on]]))
    rows = df.select(*natural).distinct()
    for dim, on, take in parents:
        rows = lookup(rows, dim, on, take, "left")
    own = [F.col(src).alias(dst) for src, dst in columns.items()]
    taken = [name for _, _, take in parents for name in take.values()]
    return assign_keys(rows.select(*own, *taken).distinct(), key)


def build_fact(
    df: DataFrame,
    lookups: Sequence[Lookup],
    measures: Sequence[str | Column],
    key: str | None = None,
    how: str = "left",
    dedupe: bool = False,
) -> DataFrame:
    """Surrogate keys of every lookup plus the measures, one row per input row.

    Measures are copied, never summed. With ``dedupe`` exact repeats are
    removed (inside the key buckets, without another shuffle). Without
    ``key`` the rows get no key of their own, which saves numbering them.
    """
    rows = df
    for dim, on, take in lookups:
        rows = lookup(rows, dim, on, take, how)
    keys = [name for _, _, take in lookups for name in take.values()]
    facts = rows.select(*keys, *measures)
    if key is None:
        return facts.distinct() if dedupe else facts
    return assign_keys(facts, key, distinct=dedupe)
