"""Cleaning rules on hand-written edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import cleaning as c


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text", ["2022/09/01", "2022/9/1", "2022-09-1", "2022-Sep-01", "2022-sep-1",
                                  " 2022-09-01 ", "\t2022-9-01\n", "2022-SEP-1"])
def test_dates_that_parse(spark, text):
    assert _one(spark, c.clean_date, text) == dt.date(2022, 9, 1)


@pytest.mark.parametrize("text", ["2022-02-30", "01.09.2022", "2022-September-01", "2022-09-01 10:00:00",
                                  "2022", "", None, "22-09-01", "2022/09-01", "2022-09-001", "02022-09-01"])
def test_dates_that_do_not(spark, text):
    assert _one(spark, c.clean_date, text) is None


@pytest.mark.parametrize("text,expected", [("520$", 520), ("$520", 520), ("520 USD", 520), ("1,200", 1200),
                                           ("12.50", 1250), ("-7", 7), ("USD", None), ("1 200", None),
                                           ("", None), ("9" * 20, None), ("9" * 23, None), (" 42 ", 42)])
def test_prices(spark, text, expected):
    assert _one(spark, c.clean_price, text) == expected


@pytest.mark.parametrize("text,expected", [("100001", 100001), (" 0042 ", 42), ("00", 0), ("12a", None),
                                           ("-5", None), ("+5", None), ("", None), ("1 2", None),
                                           ("9223372036854775807", 9223372036854775807),
                                           ("9223372036854775808", None)])
def test_client_ids(spark, text, expected):
    assert _one(spark, c.clean_long, text) == expected


@pytest.mark.parametrize("birth,on,age", [
    ("2000-09-05", "2020-09-04", 19), ("2000-09-05", "2020-09-05", 20),
    ("1990-09-02", "2021-09-01", 30), ("1990-09-02", "2021-09-02", 31),
    ("2000-02-29", "2021-02-28", 20), ("2000-02-29", "2021-03-01", 21),
    ("2000-02-29", "2024-02-29", 24)])
def test_age_in_completed_years(spark, birth, on, age):
    df = spark.createDataFrame([(dt.date.fromisoformat(birth), dt.date.fromisoformat(on))], "b date, d date")
    assert df.select(c.age_in_years("b", "d")).first()[0] == age


def test_age_band_and_days_of_month(spark):
    df = spark.createDataFrame([(27, dt.date(2022, 8, 31)), (30, dt.date(2022, 9, 1)),
                                (9, dt.date(2022, 9, 10)), (None, dt.date(2022, 9, 11))], "a int, d date")
    rows = df.select(c.age_band("a"), c.in_days_of_month("d", 9, 1, 10)).collect()
    assert [tuple(r) for r in rows] == [(20, False), (30, True), (0, True), (None, False)]


def test_name_tokens_and_fill(spark):
    df = spark.createDataFrame([("Jo Ann Lake", None), ("Sol", "  "), (None, "Kit")], "n string, v string")
    rows = df.select(c.name_token("n", 0), c.name_token("n", 1), c.fill_missing("v", F.lit("x"))).collect()
    assert [tuple(r) for r in rows] == [("Jo", "Ann", "x"), ("Sol", None, "x"), (None, None, "Kit")]


def test_utc_calendar_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 2, 1, 3, 30),)], "ts timestamp")
        utc = df.select(F.to_utc_timestamp("ts", "America/Los_Angeles").alias("ts"))
        row = utc.select(c.utc_month("ts"), c.utc_hour_start("ts")).first()
        assert row[0] == dt.date(2023, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_require_fails_on_null(spark):
    df = spark.createDataFrame([("a",), (None,)], "v string")
    with pytest.raises(Exception, match="v is required"):
        df.select(c.require("v", "v is required")).collect()


def test_strict_prices_fail_on_junk(spark):
    df = spark.createDataFrame([("$5",), ("USD",)], "v string")
    with pytest.raises(Exception, match="price is not a number"):
        df.select(c.clean_price("v", strict=True)).collect()
    ok = spark.createDataFrame([("$5",)], "v string")
    assert ok.select(c.clean_price("v", strict=True)).first()[0] == 5
