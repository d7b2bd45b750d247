"""Keep daily sales per region current while changes of order lines arrive on a stream.

Current lines are stored by row id. A batch changes the totals by what its lines
come to after it less what they came to before, so corrections replace, deletions
take away, and moved lines leave their old total. Each batch writes the totals
as a new version, small as they are, and only then merges its lines. A batch that
is replayed after a stop finds its version there and just merges again, which
changes nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.merge import latest_per_key, merge_latest, touched_rows
from quarry.plans.current_lines import CHANGE_VERSION, changed_versions, landed_versions
from quarry.runtime import move_folder, scratch_path
from quarry.sources import staging
from quarry.sources.blocks import read_or_empty

DAY = ["order_date", "region"]
AMOUNTS = {"lines": "bigint", "quantity": "bigint", "sales": "decimal(38,4)", "profit": "decimal(38,4)"}
TOTALS = "order_date date, region string, " + ", ".join(f"{c} {t}" for c, t in AMOUNTS.items())
#: What the stored lines keep of each line.
KEPT = ["row_id", *CHANGE_VERSION, "deleted", *DAY, "quantity", "sales", "profit"]


def amounts(versions: DataFrame, sign: int) -> DataFrame:
    """What each line adds to the totals, or takes from them with ``sign`` -1; nulls count as 0."""
    measures = [F.coalesce(F.col(c), F.lit(0)).cast(AMOUNTS[c]) for c in ("quantity", "sales", "profit")]
    signed = [(F.lit(sign) * m).cast(t).alias(c) for (c, t), m in zip(AMOUNTS.items(), [F.lit(1), *measures])]
    return versions.where(~F.col("deleted")).select(*DAY, *signed)


def added_up(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(t).alias(c) for c, t in AMOUNTS.items()]
    return rows.groupBy(*DAY).agg(*sums).where(F.col("lines") != 0)


def totals_path(root: str, version: int) -> str:
    return f"{root}/totals/version-{version:09d}"


def is_stored(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def apply_changes(batch: DataFrame, root: str, version: int) -> None:
    """Merge ``batch`` into the stored lines, and write version ``version`` of the totals from the one before it."""
    spark, lines = batch.sparkSession, f"{root}/lines"
    batch = latest_per_key(batch.select(*KEPT), "row_id", CHANGE_VERSION).persist()
    try:
        if not is_stored(spark, totals_path(root, version)):
            before = touched_rows(batch, lines, "row_id").select(*KEPT).join(batch.select("row_id"), "row_id", "left_semi")
            after = latest_per_key(before.unionByName(batch), "row_id", CHANGE_VERSION)
            last = read_or_empty(spark, totals_path(root, version - 1), TOTALS)
            new = added_up(last.unionByName(amounts(after, 1)).unionByName(amounts(before, -1)))
            staged = f"{root}/staged/{uuid.uuid4().hex}"
            new.write.parquet(staged)
            if not move_folder(spark, staged, totals_path(root, version)):
                raise OSError(f"could not publish {staged}")
        merge_latest(batch, lines, "row_id", CHANGE_VERSION)
    finally:
        batch.unpersist()


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the totals."""
    version = 0
    while is_stored(spark, totals_path(root, version + 1)):
        version += 1
    return read_or_empty(spark, totals_path(root, version), TOTALS)


def keep_daily_sales(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Apply every change available now under ``source`` (a folder or a glob), then stop."""
    reader = spark.readStream.schema(staging.ORDER_LINE_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        # version 0 holds the lines that were there before the stream
        .writeStream.foreachBatch(lambda df, batch_id: apply_changes(changed_versions(df), root, batch_id + 1))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per region over the landed lines and a stream of their changes."""
    root = scratch_path(spark, "daily-sales")
    apply_changes(landed_versions(staging.order_lines(spark, folder)), root, 0)
    keep_daily_sales(spark, staging.table_glob(folder, "order_line_changes"), root, f"{root}/checkpoint")
    return daily_totals(spark, root)
