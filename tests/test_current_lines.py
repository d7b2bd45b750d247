"""Changes, CSV exports, histories and running totals on small invented order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from made_up import DAY, made_up_lines
from quarry.plans import order_properties, sales
from quarry.sources import staging
from quarry.sources.export import read_csv_exports

def made_up_changes(spark, rows):
    lines = made_up_lines(spark, [{"row_id": row["row_id"]} | row.get("line", {}) for row in rows])
    keys = spark.createDataFrame(
        [(row["row_id"], row["delivery"], 1, row.get("change", "upsert")) for row in rows],
        "row_id long, delivery_id long, line_no long, change string",
    )
    return keys.join(lines, "row_id").select(*staging.ORDER_LINE_CHANGES.fieldNames())


def test_csv_text_is_read_exactly(spark, workdir):
    texts = [' outer "quoted", spaces ', "two\nlines", "re\r\nturn", "é ü 漢", "back\\slash", ""]
    header = ["line_no", *staging.ORDER_LINES_EXPORT.fieldNames()[2:]]
    records = [[str(i), *[text] * (len(header) - 1)] for i, text in enumerate(texts)]
    with open(f"{workdir}/made up.csv", "w", encoding="utf-8", newline="") as file:
        for record in [header, *records]:
            file.write(",".join('"' + value.replace('"', '""') + '"' for value in record) + "\n")
    rows = read_csv_exports(spark, workdir).orderBy("line_no").collect()
    assert [(r.source_file, r.line_no, r.city or "", r.profit or "") for r in rows] == [
        ("made up.csv", i, text, text) for i, text in enumerate(texts)
    ]


def test_history_starts_a_version_when_a_segment_comes_back(spark):
    days = [DAY + dt.timedelta(days=n) for n in (0, 0, 0, 3, 5, 5)]
    segments = ["a", "b", "b", "b", "a", "a"]
    lines = made_up_lines(spark, [
        {"row_id": i, "order_date": day, "segment": segment, "customer_name": f"name {i}"}
        for i, (day, segment) in enumerate(zip(days, segments))
    ] + [{"row_id": 99, "order_date": None, "segment": "c"}])
    found = sales.customer_history(lines).orderBy("version").collect()
    assert [(r.version, r.segment, r.customer_name, r.valid_from, r.valid_to, r.lines) for r in found] == [
        (1, "a", "name 0", days[0], days[0], 1), (2, "b", "name 3", days[0], days[4], 3), (3, "a", "name 5", days[4], None, 2),
    ]


def test_order_properties_are_loaded_under_the_ids_of_their_names(spark, small):
    loaded = order_properties.load_order_properties(spark, small).cache()
    n = loaded.count()
    assert loaded.agg(F.min("link_id"), F.max("link_id"), F.count_distinct("link_id")).first() == (1, n, n)
    lines = staging.order_lines(spark, small)
    for number, column, value in ((1, "postal_code", "value_text"), (3, "order_date", "value_date"), (4, "ship_date", "value_date")):
        expected = lines.select("order_id", column).distinct()
        found = loaded.where(F.col("property_id") == number).select("order_num", value)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    people = staging.region_managers(spark, small)
    expected = lines.select("order_id", "region").distinct().join(people, "region", "left").select("order_id", "person").distinct()
    found = loaded.where("property_id = 5").select("order_num", "employee_name").distinct()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
