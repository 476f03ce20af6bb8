"""Header conforming, missing-value tokens, rounding, number text and day serials."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmold.functions.conform import (
    conform_header,
    conform_header_col,
    conform_names,
    null_tokens,
    serial_to_date,
    shortest_decimal_text,
    text_date,
    text_number,
    to_int32,
)


@pytest.mark.parametrize("header,expected", [
    ("Operating Proft", "operating_profit"),
    ("Operating Profit", "operating_profit"),
    (" Units Sold ", "units_sold"),
    ("Promo  Code", "promo__code"),
    (" Operating Proft", "operating_proft"),
    ("Retailer Id", "retailer_id"),
])
def test_conform_header(spark, header, expected):
    assert conform_header(header) == expected
    got = spark.createDataFrame([(header,)], "h string").select(conform_header_col(F.col("h"))).first()[0]
    assert got == expected


def test_colliding_headers_fail():
    with pytest.raises(ValueError, match="units_sold"):
        conform_names(["Units Sold", " Units Sold "])


def test_tokens_rounding_and_text(spark):
    df = spark.createDataFrame(
        [("NA", 2.5), ("n/a", -2.5), ("", 0.5), ("x", 3e9), (None, 12345678.9), ("ok", 1.5e-5)],
        "t string, x double")
    rows = df.select(null_tokens(F.col("t")).alias("t"), to_int32(F.col("x")).alias("i"),
                     shortest_decimal_text(F.col("x")).alias("s")).collect()
    assert [r.t for r in rows] == [None, None, None, "x", None, "ok"]
    assert [r.i for r in rows] == [3, -3, 1, None, 12345679, 0]
    assert [r.s for r in rows] == ["2.5", "-2.5", "0.5", "3000000000", "12345678.9", "0.000015"]


def test_number_and_date_text(spark):
    df = spark.createDataFrame([("12",), (" 1.5 ",), ("$40.00",), ("37%",), ("2020-08-23",), ("2020-13-01",)],
                               "t string")
    rows = df.select(text_number(F.col("t")).alias("n"), text_date(F.col("t")).alias("d")).collect()
    assert [r.n for r in rows] == [12.0, 1.5, None, None, None, None]
    assert [r.d for r in rows] == [None, None, None, None, dt.date(2020, 8, 23), None]


def test_serials_in_both_date_systems(spark):
    df = spark.createDataFrame([(43985.0, False), (43985.75, False), (0.0, True)], "n double, b boolean")
    got = [r[0] for r in df.select(serial_to_date(F.col("n"), F.col("b"))).collect()]
    assert got == [dt.date(2020, 6, 3), dt.date(2020, 6, 3), dt.date(1904, 1, 1)]
