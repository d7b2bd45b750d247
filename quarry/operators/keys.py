"""Dense surrogate keys (1..n) without a global window.

A global ``row_number()`` moves every row into one task. Instead, rows are
spread over hash buckets computed from their own values, numbered inside each
bucket, and shifted by the number of rows in all earlier buckets. The offset
table has one row per bucket, so broadcasting it is bounded by the bucket
count, never by the data. Because the bucket is a column value (not a physical
partition id) the two passes that count and number the rows always agree,
whatever adaptive execution does to partitions, and keys are repeatable for a
fixed bucket count.

Ordered keys (ids that must rise with a column, such as order date) use a
range layout instead, which needs one stored copy, since sampled range bounds
may differ between two evaluations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.runtime import ROWS_PER_TASK, default_buckets, materialize

_BUCKET = "__key_bucket"
_ROW = "__key_row"
_SIZE = "__key_size"
_OFFSET = "__key_offset"
_POS = "__key_pos"
_PART = "__key_part"


def _offsets(sizes: DataFrame, by: str, start: int | Column, groups: Sequence[str] = ()) -> DataFrame:
    """Running row count before each bucket; ``sizes`` has one row per (group and) bucket."""
    running = Window.partitionBy(*groups).orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sizes.select(
        *groups, by, (F.sum(_SIZE).over(running) - F.col(_SIZE) + start - 1).alias(_OFFSET)
    )


#: Buckets are hashed to partitions; several for each keep the partitions even.
BUCKETS_PER_PARTITION = 8


def _count_by_value(rows: DataFrame, by: Sequence[str], cols: Sequence[str], distinct: bool) -> DataFrame:
    """Rows for each combination of ``by``, counted without leaving out a column of ``rows``."""
    if distinct:  # no row comes twice, which Spark had to look at every column for
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias(_SIZE))
    values = rows.groupBy(*dict.fromkeys([*by, *cols])).agg(F.count(F.lit(1)).alias(_SIZE))
    return values.groupBy(*by).agg(F.sum(_SIZE).alias(_SIZE))


def assign_keys(
    df: DataFrame,
    key: str,
    *,
    distinct: bool = False,
    buckets: int | None = None,
    start: int | Column = 1,
    group: str | None = None,
) -> DataFrame:
    """Prepend ``key``: consecutive longs from ``start`` over the rows of ``df``.

    With ``distinct=True`` exact duplicate rows are removed first, inside the
    buckets (one shuffle in total), which suits inputs with few repeats. For
    inputs that shrink a lot, deduplicate before calling, so that the
    map-side combine runs first. Identical rows may tie; they get different
    keys, and which copy gets which key does not matter.
    ``start`` may be a column holding a one-row scalar, such as
    ``max(id) + 1`` of a stored table. With ``group``, numbering restarts
    for each value of that column, so several small tables stacked in one
    DataFrame are keyed in one pass; the offset table then has one row per
    group and bucket.
    """
    cols = df.columns
    n = buckets or BUCKETS_PER_PARTITION * default_buckets(df.sparkSession)
    groups = [group] if group else []
    # Repartitioning by the bucket column without a fixed partition count
    # lets adaptive execution merge small partitions (a 25-row dictionary
    # does not become thousands of tasks); the keys depend on the bucket
    # values only, never on the physical partitions.
    bucketed = df.withColumn(
        _BUCKET, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n))
    ).repartition(_BUCKET)
    if distinct:
        bucketed = bucketed.dropDuplicates()
    numbered = bucketed.withColumn(
        _ROW,
        F.row_number().over(
            Window.partitionBy(*groups, _BUCKET).orderBy(*[F.col(c).asc_nulls_last() for c in cols])
        ),
    )
    # Rows are counted by value, so both branches read the same shuffle output
    # and the input is computed once; counting the bucketed rows directly would
    # let column pruning change that shuffle and run the input twice.
    sizes = _count_by_value(bucketed, [*groups, _BUCKET], cols, distinct)
    offsets = _offsets(sizes, _BUCKET, start, groups)
    # Every bucket has an offset, so a left join keeps the same rows as an
    # inner one; it also keeps the optimizer from adding a not-null filter
    # below this branch's shuffle only, which would stop the reuse above.
    return numbered.join(F.broadcast(offsets), [*groups, _BUCKET], "left").select(
        (F.col(_OFFSET) + F.col(_ROW)).cast("long").alias(key), *cols
    )


#: Ids in one partition of rows laid out by id, at least; small tables then make few files.
IDS_PER_PARTITION = 20_000


def assign_clustered_keys(df: DataFrame, key: str, by: str, top: int, *, distinct: bool = False) -> DataFrame:
    """Prepend ``key``: consecutive longs from 1, with the rows laid out and sorted by the id column ``by``.

    The ids in ``by`` were given out in sequence from 1 to ``top``, so a row's
    partition follows from its id. One shuffle thus serves the removal of exact
    repeats (with ``distinct=True``), the numbering and the layout, and no
    sample is taken, for which Spark would compute the rows twice. Rows without
    an id come first. The keys are only good for storing the rows at once:
    rows of one id may be numbered otherwise when they are computed again.
    """
    cols = df.columns
    most = max(default_buckets(df.sparkSession), -(-top // ROWS_PER_TASK))
    parts = max(1, min(most, -(-top // IDS_PER_PARTITION)))
    part = F.floor((F.coalesce(F.col(by), F.lit(1)) - 1) * F.lit(parts) / F.lit(max(1, top))).cast("int")
    placed = df.withColumn(_PART, part).repartitionById(parts, F.col(_PART))
    rows = placed.dropDuplicates() if distinct else placed
    sizes = _count_by_value(rows, [_PART], cols, distinct)
    # a partition holds one value of _PART, so the place in the partition is the row's number in it
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = rows.sortWithinPartitions(by).withColumn(_ROW, local)
    return numbered.join(F.broadcast(_offsets(sizes, _PART, 1)), _PART, "left").select(
        (F.col(_OFFSET) + F.col(_ROW) + 1).cast("long").alias(key), *cols
    )


def assign_ordered_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    *,
    partitions: int | None = None,
    start: int | Column = 1,
) -> DataFrame:
    """Prepend ``key`` so that keys rise along ``order_by``.

    Rows are range-partitioned on ``order_by`` followed by every column as a
    tie-breaker, so that one hot value of the ordering column still spreads
    over many tasks. Each row's position (partition index and row number
    within the partition) is stored with it under the session's checkpoint
    folder before the per-partition counts are taken, so both passes read
    the same positions, computed once.
    """
    cols = df.columns
    order = list(order_by) + [F.col(c).asc_nulls_last() for c in cols]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    staged = materialize(
        ranged
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id()),
        "ordered-keys",
    )
    return _numbered(staged, start).select(F.col(_ROW).alias(key), *cols)


def _numbered(staged: DataFrame, start: int | Column) -> DataFrame:
    """Rows stored with their positions, and their numbers from ``start``."""
    part = F.shiftright(F.col(_POS), 33)
    sizes = staged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_SIZE))
    offsets = _offsets(sizes, _PART, start)
    local = F.col(_POS).bitwiseAND(F.lit((1 << 33) - 1))
    return staged.withColumn(_PART, part).join(F.broadcast(offsets), _PART).withColumn(_ROW, (F.col(_OFFSET) + local + 1).cast("long"))


def fill_keys(df: DataFrame, key: str, start: int | Column = 1) -> DataFrame:
    """``df`` with new keys from ``start`` where ``key`` is null; rows that have a key keep it and leave a gap.

    Rows are stored once and numbered where they lie, without a shuffle, so the
    new keys follow the partitions of this run.
    """
    staged = materialize(df.withColumn(_POS, F.monotonically_increasing_id()), "filled-keys")
    return _numbered(staged, start).withColumn(key, F.coalesce(key, _ROW)).select(*df.columns)


def with_positions(df: DataFrame) -> DataFrame:
    """``df`` with each row's position; once stored, :func:`number_positions` turns it into a key."""
    return df.withColumn(_POS, F.monotonically_increasing_id())


def number_positions(staged: DataFrame, key: str, start: int | Column = 1) -> DataFrame:
    """Rows stored :func:`with_positions`, with keys from ``start`` in place of them; no row is moved."""
    return _numbered(staged, start).select(F.col(_ROW).alias(key), *[c for c in staged.columns if c != _POS])


def next_key(stored: DataFrame, key: str) -> Column:
    """Scalar column: one more than the greatest stored key (1 when empty).

    Used as ``start`` when appending to a table, so new keys continue the
    stored numbering.
    """
    top = stored.agg(F.coalesce(F.max(key), F.lit(0)).alias("__top")).first()["__top"]
    return F.lit(int(top) + 1).cast("long")
