"""Smaller building blocks: row tagging, column-subset and delimited reads, staged views."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tests import fixtures as fx
from tillwise.functions import dates
from tillwise.operators import month_features
from tillwise.plans import marts
from tillwise.sources import catalog, files


def test_tag_top_article_puts_the_winner_on_every_row(spark):
    rows = marts.dated_rows(fx.purchases(spark), marts.month_range("2018-12-31"))
    tagged = month_features.tag_top_article(rows).collect()
    winners = {r["customer_id"]: r["most_exp_article_id"] for r in tagged}
    assert winners["c1"] == 3 and winners["c2"] == 2 and winners["c3"] == 99
    assert len(tagged) == rows.count()
    assert {r["most_exp_article_id"] for r in tagged if r["customer_id"] == "c1"} == {3}


def test_month_start(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),)], "d date")
    assert df.select(dates.month_start(F.col("d"))).first()[0] == dt.date(2020, 2, 1)


def test_read_csv_columns_and_delimited(spark, workdir):
    # Made-up rows.
    path = os.path.join(workdir, "c")
    os.makedirs(path)
    with open(os.path.join(path, "p.csv"), "w") as fh:
        fh.write('a,b,price\n1,"x,y",0.5\n2,z,bad\n')
    got = files.read_csv_columns(spark, path, {"a": "int", "price": "decimal(10,2)"}).collect()
    assert [tuple(r) for r in got] == [(1, Decimal("0.50")), (2, None)]
    with pytest.raises(AnalysisException):
        files.read_csv_columns(spark, path, {"missing": "int"})
    raw = os.path.join(workdir, "d")
    os.makedirs(raw)
    with open(os.path.join(raw, "t.txt"), "w") as fh:
        fh.write('1,"quoted\n2, plain,surplus\n,\n4\n')
    schema = StructType([StructField("n", IntegerType()), StructField("s", StringType())])
    got = files.read_delimited(spark, raw, schema).collect()
    assert [tuple(r) for r in got] == [(1, '"quoted'), (2, " plain"), (None, ""), (4, None)]


def test_staged_view_is_dropped_afterwards(spark):
    df = spark.range(5)
    with catalog.staged_view(df, "tillwise_tmp_view", materialize=True) as staged:
        assert spark.sql("SELECT count(*) FROM tillwise_tmp_view").first()[0] == 5
        assert staged.is_cached
    assert not spark.catalog.tableExists("tillwise_tmp_view")
