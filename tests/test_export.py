"""Landing rules for raw export rows.

Every row below is made up for the test, including the deliberately broken values.
"""

from __future__ import annotations

from quarry.sources import staging
from quarry.sources.export import accepted_rows, parse_export, quarantined_rows

GOOD = {
    "row_id": "7", "order_id": "AB-2024-1", "order_date": "1/2/2024", "ship_date": "2024-01-05",
    "ship_mode": "Standard Class", "customer_id": "AB-1", "customer_name": "Made Up", "segment": "Consumer",
    "country": "Nowhere", "city": "Town", "state": "Shire", "postal_code": "01234", "region": "East",
    "product_id": "P-1", "category": "Paper", "subcategory": "Sheets", "product_name": "Sheet pack",
    "sales": "12.5000", "quantity": "3", "discount": "0.125", "profit": "-1.5",
}


def rows_of(spark, variants):
    names = [f.name for f in staging.ORDER_LINES_EXPORT.fields]
    data = []
    for i, changes in enumerate(variants, start=1):
        row = {**GOOD, **changes}
        data.append(tuple(["export.csv", i] + [row[n] for n in names[2:]]))
    return spark.createDataFrame(data, staging.ORDER_LINES_EXPORT)


def failures(spark, variants):
    parsed = parse_export(rows_of(spark, variants))
    return {r.line_no: r.failed for r in quarantined_rows(parsed).collect()}


def test_good_row_is_typed(spark):
    parsed = parse_export(rows_of(spark, [{}, {"order_date": " 2024-02-29 ", "sales": " 3 "}]))
    rows = sorted(accepted_rows(parsed).collect(), key=lambda r: r.line_no)
    assert len(rows) == 2
    assert str(rows[0].order_date) == "2024-01-02" and str(rows[0].ship_date) == "2024-01-05"
    assert str(rows[0].discount) == "0.1250" and rows[0].quantity == 3 and rows[0].postal_code == "01234"
    assert str(rows[1].order_date) == "2024-02-29" and str(rows[1].sales) == "3.0000"


def test_each_rule(spark):
    variants = [
        {"order_date": "2023-02-30"},
        {"order_date": "25/12/2023"},
        {"order_date": "TBD"},
        {"ship_date": "not shipped"},
        {"ship_date": "", "postal_code": ""},
        {"sales": "#VALUE!"},
        {"sales": "52,90"},
        {"profit": "1.23456"},
        {"quantity": "two"},
        {"quantity": "3.5"},
        {"discount": "12.5"},
        {"discount": "9.994"},
        {"city": "C" * 33},
        {"city": "C" * 32 + "   "},
        {"customer_id": ""},
        {"product_name": "N" * 257},
    ]
    got = failures(spark, variants)
    assert got == {
        1: ["order_date"], 2: ["order_date"], 3: ["order_date"], 4: ["ship_date"],
        6: ["sales"], 7: ["sales"], 8: ["profit"], 9: ["quantity"], 10: ["quantity"],
        11: ["discount"], 13: ["city"], 15: ["customer_id"], 16: ["product_name"],
    }


def test_header_and_blank_lines(spark):
    header = {name: name for name in GOOD}
    blank = {name: "" for name in GOOD}
    got = failures(spark, [header, blank])
    assert {"row_id", "order_date", "sales", "quantity", "discount", "profit"} <= set(got[1])
    required = set(GOOD) - {"ship_date", "postal_code"}
    assert set(got[2]) == required and got[2] == sorted(got[2])


def _python_date(text):
    """The landing date rule, written out in plain Python as a check."""
    import datetime as dt
    import re

    t = text.strip(" ")
    iso = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", t)
    us = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
    try:
        if iso:
            return dt.date(int(iso[1]), int(iso[2]), int(iso[3]))
        if us:
            return dt.date(int(us[3]), int(us[1]), int(us[2]))
    except ValueError:
        return None
    return None


def test_date_rule_matches_plain_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from quarry.functions.numbers import parse_date

    parts = st.integers(0, 40).map(str) | st.integers(0, 40).map(lambda n: f"{n:02d}")
    years = st.sampled_from(["2023", "2024", "1900", "0000", "20244"])
    texts = st.one_of(
        st.tuples(parts, parts, years).map(lambda p: f"{p[0]}/{p[1]}/{p[2]}"),
        st.tuples(years, parts, parts).map(lambda p: f"{p[0]}-{p[1]}-{p[2]}"),
        st.tuples(st.sampled_from(["", " ", "  "]), st.sampled_from(["2/29/2024", "2024-02-30", "TBD"])).map(
            lambda p: p[0] + p[1] + p[0]
        ),
    )

    @settings(max_examples=5, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=60))
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
        assert got == [_python_date(t) for t in batch]

    check()
