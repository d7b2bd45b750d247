"""Report orders whose lines disagree on a date while order lines arrive on a stream.

The stream keeps, for each order, the pairs of order date and ship date seen so
far with the time each first landed. As soon as a second pair shows up the order
is reported, and again only if later lines change that report. Each batch stores
its reports under its own number, so a batch that is replayed after a stop
replaces what it had stored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.runtime import scratch_path
from quarry.sources.blocks import BLOCK, new_run, publish_blocks, read_blocks, write_blocks
from quarry.sources.staging import table_glob
from quarry.streaming.landing import order_line_stream

REPORTS = "conflicts"
REPORT = T.StructType(
    [T.StructField("order_cd", T.StringType()), T.StructField("n", T.LongType()), T.StructField("conflict_at", T.TimestampType())]
)
#: Orders are remembered in so many groups; one state for each order would cost more time than its lines.
GROUPS = 1 << 15
#: Each pair of each order of a group, when it first landed, and until when (in milliseconds) its order is kept.
STATE = "orders array<string>, pairs array<string>, landed array<bigint>, until array<bigint>"


def follow_orders(lines: DataFrame, keep_days: int | None = None) -> DataFrame:
    """A stream of reports (order_cd, n pairs, and when the second one landed in microseconds) from a stream of lines.

    All orders are remembered, unless ``keep_days`` is given: then an order is
    forgotten when no line of it has landed for so many days of landing time,
    and lines that late are passed over.
    """

    def report(known: dict[str, int]) -> tuple[int, int] | None:
        times = sorted(known.values())
        return (len(times), times[1]) if len(times) > 1 else None

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders, until, before = defaultdict(dict), {}, {}
        if state.exists:
            for order, pair, landed, end in zip(*state.get):
                orders[order][pair] = landed
                until[order] = end
        for frame in [] if state.hasTimedOut else frames:
            for order, pair, landed in zip(frame["order_id"], frame["pair"], frame["landed"]):
                known = orders[order]
                if order not in before:
                    before[order] = report(known)
                known[pair] = min(landed, known.get(pair, landed))
        if keep_days:
            now = state.getCurrentWatermarkMs()
            for order in before:
                until[order] = max(max(orders[order].values()) // 1000, now) + keep_days * 86_400_000
        kept = [(o, p, t, until.get(o, 0)) for o, known in orders.items() if not keep_days or until[o] > now for p, t in known.items()]
        if kept:
            state.update(tuple(map(list, zip(*kept))))
            if keep_days:
                state.setTimeoutTimestamp(min(end for *_, end in kept))
        else:
            state.remove()
        found = [(order, *report(orders[order])) for order in before if report(orders[order]) not in (None, before[order])]
        if found:
            yield pd.DataFrame(found, columns=["order_cd", "n", "landed"])

    if keep_days:
        lines = lines.withWatermark("loaded_at", f"{keep_days} days")
    pair = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("order_date", "ship_date")])
    timeout = GroupStateTimeout.EventTimeTimeout if keep_days else GroupStateTimeout.NoTimeout
    columns = ["order_id", pair.alias("pair"), F.unix_micros("loaded_at").alias("landed"), *(["loaded_at"] if keep_days else [])]
    group = F.pmod(F.xxhash64("order_id"), F.lit(GROUPS)).alias("group")
    return lines.select(group, *columns).groupBy("group").applyInPandasWithState(
        follow, "order_cd string, n bigint, landed bigint", STATE, "update", timeout
    )


def store_reports(reports: DataFrame, root: str, batch: int) -> None:
    run = new_run()
    rows = reports.select("order_cd", "n", F.timestamp_micros("landed").alias("conflict_at"), F.lit(batch).cast("long").alias(BLOCK))
    write_blocks(rows, root, REPORTS, run)
    publish_blocks(reports.sparkSession, root, run, {REPORTS: [batch]})


def report_date_conflicts(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None, keep_days: int | None = None
) -> None:
    """Report the conflicts in every line available now under ``source`` (a folder or a glob), then stop."""
    query = (
        follow_orders(order_line_stream(spark, source, max_files_per_trigger), keep_days)
        .writeStream.foreachBatch(lambda reports, batch: store_reports(reports, root, batch))
        .outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def date_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Each reported order once, as last reported."""
    last = F.max(F.struct("n", BLOCK, "conflict_at")).alias("last")
    return read_blocks(spark, root, REPORTS, REPORT).groupBy("order_cd").agg(last).select("order_cd", "last.n", "last.conflict_at")


def stream_order_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines in ``folder``, and return the orders whose lines disagree on a date."""
    root = scratch_path(spark, "date-conflicts")
    report_date_conflicts(spark, table_glob(folder, "order_lines"), root, f"{root}/checkpoint")
    return date_conflicts(spark, root)
