"""Conflicting dates on a stream: each order reported once, across batches, stops and late lines."""

from __future__ import annotations

import datetime as dt

import pytest

from made_up import DAY, LANDED, made_up_lines
from oracle import assert_same_rows, duck
from quarry.plans.sql import duckdb_sql
from quarry.sources import staging
from quarry.streaming import date_conflicts

OTHER = DAY + dt.timedelta(days=1)


def landed(days: int) -> dt.datetime:
    return LANDED + dt.timedelta(days=days)


class Stream:
    """Order lines that arrive file by file, each followed by a run that stops."""

    def __init__(self, spark, folder, keep_days=None):
        self.spark, self.folder, self.keep_days, self.files = spark, folder, keep_days, 0

    def arrive(self, *rows) -> list[tuple]:
        self.files += 1
        made_up_lines(self.spark, [{"row_id": i} | row for i, row in enumerate(rows)]).coalesce(1).write.parquet(f"{self.folder}/source/part-{self.files}")
        date_conflicts.report_date_conflicts(
            self.spark, f"{self.folder}/source/part-*", self.folder, f"{self.folder}/checkpoint", keep_days=self.keep_days
        )
        return sorted(tuple(r) for r in date_conflicts.date_conflicts(self.spark, self.folder).collect())


def test_reports_are_corrected_across_restarts(spark, workdir):
    stream = Stream(spark, workdir)
    assert stream.arrive({"order_id": "a", "loaded_at": landed(5)}, {"order_id": "b"}, {"order_id": "b"}) == []
    assert stream.arrive({"order_id": "a", "ship_date": None, "loaded_at": landed(9)}) == [("a", 2, landed(9))]
    assert stream.arrive({"order_id": "a", "ship_date": None, "loaded_at": landed(7)}) == [("a", 2, landed(7))]
    assert stream.arrive({"order_id": "a", "loaded_at": landed(400)}) == [("a", 2, landed(7))]
    assert stream.arrive({"order_id": "a", "order_date": OTHER, "loaded_at": landed(6)}, {"order_id": "b", "order_date": OTHER}) == [
        ("a", 3, landed(6)), ("b", 2, LANDED),
    ]


def test_replayed_batch_reports_nothing_twice(spark, workdir):
    reports = spark.createDataFrame([("a", 2, 5_000_000)], "order_cd string, n bigint, landed bigint")
    for _ in range(2):
        date_conflicts.store_reports(reports, workdir, 3)
    assert date_conflicts.read_blocks(spark, workdir, date_conflicts.REPORTS, date_conflicts.REPORT).count() == 1


def test_orders_are_forgotten_after_a_while(spark, workdir):
    stream = Stream(spark, workdir, keep_days=10)
    stream.arrive({"order_id": "a"}, {"order_id": "b"})
    assert stream.arrive({"order_id": "a", "order_date": OTHER, "loaded_at": landed(8)}) == [("a", 2, landed(8))]
    stream.arrive({"order_id": "c", "loaded_at": landed(60)})
    assert stream.arrive({"order_id": "b", "order_date": OTHER, "loaded_at": landed(61)}) == [("a", 2, landed(8))]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_matches_sql(spark, request, workdir, which):
    folder = request.getfixturevalue(which)
    staging.order_lines(spark, folder).repartition(3).write.parquet(f"{workdir}/source")
    for _ in range(2):
        date_conflicts.report_date_conflicts(spark, f"{workdir}/source", workdir, f"{workdir}/checkpoint", max_files_per_trigger=1)
    assert_same_rows(date_conflicts.date_conflicts(spark, workdir).collect(), duck(folder, duckdb_sql("stream_order_date_conflicts")))


def test_many_orders_share_few_states(spark, small, workdir):
    date_conflicts.report_date_conflicts(spark, staging.table_glob(small, "order_lines"), workdir, f"{workdir}/checkpoint")
    state = spark.read.format("statestore").load(f"{workdir}/checkpoint")
    assert 0 < state.count() < staging.order_lines(spark, small).select("order_id").distinct().count()
