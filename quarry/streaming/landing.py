"""Land order lines from a stream into a staging folder, each distinct row once.

The staging folder is partitioned by landing month. Each micro-batch drops
its own repeats, then drops rows already landed, reading only the landing
months that the batch holds; the repeat-detection state is the staging folder
itself, keyed by landing time, so it stays bounded per batch and survives
restarts. Progress is recorded in the query's checkpoint folder; a batch that
is replayed after a stop finds its rows already landed and adds nothing, so
rows are neither lost nor repeated, whatever order they arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.merge import latest_per_key
from quarry.runtime import buckets_for, scratch_path
from quarry.sources import staging
from quarry.sources.blocks import read_or_empty

LANDING_MONTH = "landing_month"
IDENTITY = ["row_id", "loaded_at"]
#: Files at most that a batch adds to a month.
FILES_PER_MONTH = 8


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(staging.ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _landed_schema() -> T.StructType:
    return T.StructType(staging.ORDER_LINES.fields + [T.StructField(LANDING_MONTH, T.DateType())])


def landing_month(loaded_at: str) -> Column:
    """First day of the UTC month, whatever the session's time zone."""
    days = F.floor(F.unix_micros(loaded_at) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def land_batch(batch: DataFrame, sink: str) -> None:
    """Append the batch's rows that are not yet in ``sink``; copies collapse to one.

    Of the landed rows only the identities are read. They meet the batch in the
    one shuffle that also lays out the new files.
    """
    spark = batch.sparkSession
    rows = batch.withColumn(LANDING_MONTH, landing_month("loaded_at"))
    # few values; as literals they prune the landed folders before the scan
    months = [row[0] for row in rows.select(LANDING_MONTH).distinct().collect()]
    landed = read_or_empty(spark, sink, _landed_schema()).where(F.col(LANDING_MONTH).isin(months))
    known = landed.select(LANDING_MONTH, *IDENTITY, F.lit(True).alias("__landed"))
    both = rows.withColumn("__landed", F.lit(False)).unionByName(known, allowMissingColumns=True)
    placed = both.withColumn("__file", F.pmod(F.xxhash64(*IDENTITY), F.lit(FILES_PER_MONTH))).repartition(
        buckets_for(batch), LANDING_MONTH, "__file"
    )
    new = latest_per_key(placed, [LANDING_MONTH, "__file", *IDENTITY], "__landed").where("NOT __landed")
    new.drop("__landed", "__file").write.mode("append").partitionBy(LANDING_MONTH).parquet(sink)


def land_order_lines(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the landing stream over everything available now, then stop."""
    query = (
        order_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _batch_id: land_batch(df, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The landed staging lines, in the staging column order."""
    return read_or_empty(spark, sink, _landed_schema()).select(*staging.ORDER_LINE_COLUMNS)


def stream_order_line_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order lines in ``folder`` into a new staging folder; the landed rows."""
    work = scratch_path(spark, "line-landing")
    land_order_lines(spark, staging.table_glob(folder, "order_lines"), f"{work}/staging", f"{work}/checkpoint")
    return landed_lines(spark, f"{work}/staging")
