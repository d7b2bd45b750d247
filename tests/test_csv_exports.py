"""CSV exports read in parallel, against Python's csv module."""

from __future__ import annotations

import csv
import random

import pytest

from quarry.sources import staging
from quarry.sources.export import csv_records, read_csv_exports

COLUMNS = staging.ORDER_LINES_EXPORT.fieldNames()[1:]


def write_made_up_file(path: str, records: int, line_end: str, seed: int) -> None:
    rng = random.Random(seed)
    texts = ["", " x ", 'a "quoted" word', "two\nlines", '"\n"', "re\r\nturn", "é,ü;漢", "back\\slash", "\n\n", "plain"]
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        writer.writerow(COLUMNS)
        for i in range(records):
            long = "line\n" * 400 if i % 97 == 5 else rng.choice(texts)  # longer than a split
            writer.writerow([i, long, *rng.choices(texts, k=len(COLUMNS) - 2)])


def test_split_files_equal_the_csv_module(spark, workdir):
    for i, (name, records) in enumerate({"made up.csv": 600, "a+b%20.csv": 1, "header only.csv": 0, "c.csv": 300}.items()):
        write_made_up_file(f"{workdir}/{name}", records, "\r\n" if i % 2 else "\n", i)
    settings = {"spark.sql.files.maxPartitionBytes": "1500b", "spark.sql.files.openCostInBytes": "1b"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        lines = spark.read.text(f"{workdir}/made up.csv")
        assert lines.selectExpr("spark_partition_id() AS p").distinct().count() > 20
        found = read_csv_exports(spark, workdir).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    expected = []
    for name in ("made up.csv", "a+b%20.csv", "c.csv"):
        with open(f"{workdir}/{name}", encoding="utf-8", newline="") as file:
            expected += [(name, int(line_no), *values) for line_no, *values in list(csv.reader(file))[1:]]
    assert sorted((r.source_file, r.line_no, *(v or "" for v in r[2:])) for r in found) == sorted(expected)


def test_hidden_names_fail(spark, workdir):
    for name in ("shown.csv", "_hidden.csv"):
        write_made_up_file(f"{workdir}/{name}", 1, "\n", 1)
    with pytest.raises(ValueError, match="_hidden.csv"):
        read_csv_exports(spark, workdir)
    assert csv_records(spark, f"{workdir}/shown.csv").count() == 1
