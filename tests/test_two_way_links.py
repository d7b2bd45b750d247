"""Tables laid out along a curve: lookups by either id skip most files."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq

from quarry.plans import two_way_links
from quarry.sources import staging
from quarry.sources.tables import write_along_curve


def file_ranges(path: str, column: str) -> list[tuple[int, int]]:
    ranges = []
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        stats = [meta.row_group(i).column(meta.schema.names.index(column)).statistics for i in range(meta.num_row_groups)]
        if stats:
            ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    return ranges


def share_read(path: str, column: str, values: list[int]) -> float:
    """The share of files whose range holds a value, on average over ``values``."""
    ranges = file_ranges(path, column)
    assert len(ranges) > 30
    return sum(low <= v <= high for v in values for low, high in ranges) / len(ranges) / len(values)


def test_lookups_by_either_id_skip_most_files(spark, medium, workdir):
    tables = two_way_links.publish_both_ways(staging.order_lines(spark, medium), workdir)
    for table in ("link_orders_products", "link_order_city"):
        column = two_way_links.MEMBERS[table][0]
        held = tables[table].groupBy(column).count().orderBy("count").select(column).limit(50).collect()
        orders = tables[table].select("order_id").distinct().limit(200).collect()
        assert share_read(f"{workdir}/{table}", "order_id", [r[0] for r in orders]) < 0.25
        assert share_read(f"{workdir}/{table}", column, [r[0] for r in held]) < 0.25


def test_odd_tables_are_written_whole(spark, workdir):
    rng = random.Random(2)
    for name, rows in {"empty": [], "one": [(5, 7)], "equal": [(3, 3)] * 10, "wide": [(rng.randrange(-9, 10**12), rng.randrange(9)) for _ in range(500)]}.items():
        write_along_curve(spark.createDataFrame(rows, "a long, b long"), f"{workdir}/{name}", ["a", "b"])
        assert sorted(tuple(r) for r in spark.read.schema("a long, b long").parquet(f"{workdir}/{name}").collect()) == sorted(rows)
