"""Merges and appends: latest version wins, reruns change nothing, keys continue."""

from __future__ import annotations

import datetime as dt
from quarry.plans import dm
from quarry.sources import staging

# Made-up versions of two row ids: (row_id, value, landed)
EARLY = dt.datetime(2024, 1, 1, 8, 0, 0)
LATE = dt.datetime(2024, 3, 1, 8, 0, 0)


def versions(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, value string, loaded_at timestamp")


def test_clustered_fact_files_cover_narrow_order_ranges(spark, medium, workdir):
    import glob

    import pyarrow.parquet as pq

    from quarry.sources.tables import write_table

    lines = staging.order_lines(spark, medium)
    fact = dm.build_table(lines, "link_orders_products", {})
    path = f"{workdir}/fact"
    write_table(fact, path, ("order_id",), max_records_per_file=2000)
    ranges = []
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        column = meta.schema.names.index("order_id")
        stats = [meta.row_group(i).column(column).statistics for i in range(meta.num_row_groups)]
        if stats:
            ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    ranges.sort()
    assert len(ranges) > 1
    assert all(earlier[1] <= later[0] for earlier, later in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == fact.count()
