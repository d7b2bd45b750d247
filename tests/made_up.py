"""Order lines made up for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quarry.sources import staging

DAY = dt.date(2024, 1, 1)
LANDED = dt.datetime(2024, 2, 1)


def made_up_lines(spark, rows):
    """Order lines from dictionaries; columns left out get a plain value."""
    plain = {f.name: "x" for f in staging.ORDER_LINES.fields} | {
        "order_date": DAY, "ship_date": DAY, "sales": Decimal(10), "discount": Decimal(0), "profit": Decimal(1),
        "quantity": 1, "loaded_at": LANDED,
    }
    return spark.createDataFrame([tuple((plain | row)[c] for c in staging.ORDER_LINE_COLUMNS) for row in rows], staging.ORDER_LINES)
