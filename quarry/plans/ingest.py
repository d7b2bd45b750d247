"""Landing queries over the raw spreadsheet export of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.runtime import scratch_path
from quarry.sources import staging
from quarry.sources.export import land_export, parse_export, quarantined_rows


def ingest_order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Land the export in ``folder`` as typed staging; the accepted rows, read back."""
    root = scratch_path(spark, "export-landing")
    accepted, _ = land_export(
        staging.order_lines_export(spark, folder), f"{root}/order_lines", f"{root}/quarantine"
    )
    return accepted


def export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the export in ``folder`` that landing rejects, with the columns that failed."""
    return quarantined_rows(parse_export(staging.order_lines_export(spark, folder)))
