"""Small hand-built tables with the edge cases the marts must tell apart.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from tillwise import schemas

D = dt.date


def _price(x):
    return None if x is None else Decimal(str(x))


# (t_dat, customer_id, article_id, price)
MART_ROWS = [
    (D(2018, 10, 5), "c1", 1, 0.10),     # first month of the dataset
    (D(2018, 11, 30), "c1", 1, 0.10),    # last day of the look-back
    (D(2018, 12, 10), "c1", 3, 0.30),    # price tie won on date; tie between thirds
    (D(2018, 12, 11), "c1", 2, 0.30),    # day 10/11 boundary
    (D(2018, 12, 31), "c1", 1, 0.05),    # last day of the month
    (D(2018, 12, 31), "c1", 1, 0.05),    # identical row, which counts
    (D(2019, 1, 1), "c1", 1, 0.10),      # year boundary
    (D(2019, 3, 1), "c1", 1, 0.10),      # follows a month with no data
    (D(2018, 11, 1), "c2", 2, 0.20),     # one earlier month
    (D(2018, 12, 20), "c2", 2, 0.20),    # day 20/21 boundary; tie between groups
    (D(2018, 12, 21), "c2", 1, None),    # NULL ordering
    (D(2018, 10, 31), "c3", 99, 0.10),   # active only through an unknown article
    (D(2018, 11, 15), "c3", 1, 0.10),    # second earlier month
    (D(2018, 12, 1), "c3", 4, 0.10),     # NULL product group
    (D(2018, 12, 25), "c3", 99, 0.90),   # unknown article has the top price
    (D(2018, 12, 15), "c4", 1, None),    # every price NULL
    (D(2018, 12, 5), "c5", 2, 0.50),     # NULL age
    (D(2018, 12, 5), "c9", 1, 0.40),     # unknown customer: never in the output
    (None, "c1", 1, 9.99),               # undated row: in no month
]

ARTICLE_ROWS = [(1, "Tops"), (2, "Shoes"), (3, "Tops"), (4, None)]

SHOPPER_ROWS = [
    ("c1", 22, "ACTIVE", "Regularly"),
    ("c2", 23, "ACTIVE", "NONE"),
    ("c3", 59, "INACTIVE", "Regularly"),
    ("c4", 60, "ACTIVE", "Regularly"),
    ("c5", None, None, None),
]


def purchases(spark, rows=MART_ROWS, currency="BYN", rates="{}"):
    data = [(i + 1, t, c, a, _price(p), 1, currency, rates) for i, (t, c, a, p) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.PURCHASES)


def articles(spark, rows=ARTICLE_ROWS):
    full = [tuple([a, a * 10, f"name{a}", 1, "t", g] + [1, "x"] * 4 + [1, "d", "A", "i", 1, "g", 1, "s", 1, "gg", None])
            for a, g in rows]
    return spark.createDataFrame(full, schemas.ARTICLES)


def shoppers(spark, rows=SHOPPER_ROWS):
    return spark.createDataFrame([(c, None, None, st, fr, age, "p" + c) for c, age, st, fr in rows],
                                 schemas.SHOPPERS)
