"""Apply Python to a DataFrame in small Arrow slices, so that memory stays bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows that one Python call sees; a slice of long texts then stays at a few megabytes.
SLICE_ROWS = 256

Columns = dict[str, Sequence[Any]]


def map_slices(frame: DataFrame, schema: str | StructType, compute: Callable[..., Columns], rows: int = SLICE_ROWS) -> DataFrame:
    """Rows that ``compute`` makes of each slice of ``frame``.

    ``compute`` takes one list per column of ``frame``, in order, and returns
    the columns named in ``schema``, all of one length. It is
    called for slices of at most ``rows`` rows, within the task that holds
    them; nothing is shuffled.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                made = compute(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[field.name], type=field.type) for field in arrow_schema], schema=arrow_schema
                )

    return frame.mapInArrow(run, declared)
