"""Product-group rankings and currency shares on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tillwise import schemas
from tillwise.plans import customer_mix


@pytest.fixture()
def folder(spark, workdir):
    def write(name, rows):
        schema = schemas.TABLE_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(f"{workdir}/{name}.parquet")

    may, june = dt.date(2020, 5, 4), dt.date(2020, 6, 1)
    buy = lambda who, what, day=may, price="1.5", currency="USD": {
        "t_dat": day, "customer_id": who, "article_id": what, "price": price and Decimal(price), "currency": currency}
    write("purchases", [buy("young", 1), buy("young", 1), buy("young", 2, currency="EUR", price="3"), buy("old", 2), buy("old", 1), buy("old", 3),
                        buy("old", 3, june), buy("old", 9), buy("stranger", 1, price=None), buy("young", 1, None, currency=None, price="0")])
    write("shoppers", [{"customer_id": "young", "age": 20}, {"customer_id": "young", "age": 21}, {"customer_id": "old"}])
    write("articles", [{"article_id": 1, "product_group_name": "Shoes"}, {"article_id": 1, "product_group_name": "Shoes"},
                       {"article_id": 2, "product_group_name": "Bags"}, {"article_id": 3}])
    return workdir


MAY, JUNE = dt.date(2020, 5, 31), dt.date(2020, 6, 30)


def test_customer_product_group_counts(spark, folder):
    rows = {tuple(r) for r in customer_mix.customer_product_group_counts(spark, folder).collect()}
    assert rows == {(MAY, "young", "Shoes", 2), (MAY, "young", "Bags", 1), (MAY, "old", "Bags", 1), (MAY, "old", "Shoes", 1)}


def test_favourite_group_breaks_ties_by_name_and_counts_rows_without_group(spark, folder):
    rows = {tuple(r) for r in customer_mix.favourite_group_by_age_group_month(spark, folder).collect()}
    assert rows == {(MAY, "S", "Shoes", 2 / 3), (MAY, "R", "Bags", 1 / 3), (JUNE, "R", None, 0.0)}


def test_currency_mix(spark, folder):
    rows = {tuple(r) for r in customer_mix.currency_mix_by_customer(spark, folder).collect()}
    assert rows == {("young", "USD", 2, Decimal(3), 0.5, 0.5), ("young", "EUR", 1, Decimal(3), 0.25, 0.5), ("young", None, 1, Decimal(0), 0.25, 0.0),
                    ("old", "USD", 5, Decimal("7.5"), 1.0, 1.0), ("stranger", "USD", 1, Decimal(0), 1.0, None)}
