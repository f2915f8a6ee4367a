"""Column functions: calendar, age groups, currency rules and token rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillwise.functions import customers, dates, text


def test_month_third_boundaries(spark):
    days = [dt.date(2018, 12, d) for d in (1, 10, 11, 20, 21, 31)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(dates.month_third(F.col("d"))).collect()]
    assert got == [1, 1, 2, 2, 3, 3, None]


def test_period_bounds_cross_year():
    b = dates.period_bounds("2019-01-15", 2)
    assert b == {"date_start": dt.date(2019, 1, 1), "date_end": dt.date(2019, 1, 31),
                 "prev_date_start": dt.date(2018, 11, 1), "prev_date_end": dt.date(2018, 12, 31)}
    assert dates.months_back("2018-11-30", 2) == [dt.date(2018, 9, 30), dt.date(2018, 10, 31),
                                                  dt.date(2018, 11, 30)]


def test_age_group(spark):
    df = spark.createDataFrame([(a,) for a in (0, 22, 23, 59, 60, 112, None)], "age int")
    got = [r[0] for r in df.select(customers.age_group(F.col("age"))).collect()]
    assert got == ["S", "S", "A", "A", "R", "R", "R"]
    got = [r[0] for r in df.select(customers.age_group(F.col("age"), "S")).collect()]
    assert got[-1] == "S"


# (currency, rate text, map rule, JSON-path rule) for a price of 10 and target BYN.
RATE_CASES = [
    ("USD", '{"byn":2.5}', "25", 25.0),
    ("USD", "{'byn': 2.5}", "25", 25.0),
    ("USD", '{"byn":2.555}', "25.6", 25.55),
    ("USD", '{"eur":0.9}', "10", 10.0),
    ("BYN", '{"byn":2}', "10", 20.0),
    (None, '{"byn":2.5}', "10", 25.0),
    ("USD", None, "10", 10.0),
    ("USD", "bad", "10", 10.0),
    ("USD", '{"byn":"2.5"}', "25", 25.0),
    ("USD", '{"byn": 2.5, "eur": null}', "10", 10.0),
    ("USD", '{"byn": 2.5, "eur": 12345.6}', "10", 25.0),
    ("USD", "{}", "10", 10.0),
]


# Token rules on made-up lines.
TOKEN_CASES = [
    ("Hello, WORLD...hello_again", ["hello", "world", "hello", "again"]),
    ("?!", []),
    ("'Tis rock-n-roll don't U.S.A.", ["tis", "rock-n-roll", "don't", "u.s.a"]),
    ("café", ["caf"]),
    ("$5  R&B a..b", ["5", "r&b", "a", "b"]),
    ("", []),
    ("\ttabs\tand `ticks`", ["tabs", "and", "ticks"]),
]


@pytest.mark.parametrize("line,expected", TOKEN_CASES)
def test_tokens(spark, line, expected):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(text.tokens(F.col("v"))).first()[0] == expected


def test_adjacent_pairs_and_raw_pieces(spark):
    df = spark.createDataFrame([(["a", "b", "c"], "$5  R&B a..b")], "t array<string>, v string")
    row = df.select(text.adjacent_pairs(F.col("t")), text.raw_pieces(F.col("v"))).first()
    assert row[0] == ["a b", "b c"]
    assert row[1] == ["$5", "", "R&B", "a..b"]
