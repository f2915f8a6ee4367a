"""Stored aggregates of customer-months that can be merged.

A state covers the purchases of a customer in a month and product group: the sum of prices,
the number of rows and the article that ranks first. A mart row is made from the states of
its customer-month. States of separate deliveries of purchases merge into the state of all of
them, so new purchases are added without reading the earlier ones again.

A store is a folder with a subfolder for each delivery. A delivery holds states only for the
customer-months it touches. Storing it again replaces it, so a run that was stopped can be
repeated. Reading a store merges its deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.month_features import ordered_sum

KEYS = ("part_date", "customer_id")
GROUP = "product_group_name"
DELIVERY = "delivery"
EXACT, CONVERTED = "decimal(38,16)", "double"  # types of prices: as recorded, or converted


def _rank(price: str) -> str:
    """Type of the article ranks: the first by price (NULL last), then date, then id (NULL last) is least."""
    return f"struct<unpriced:boolean,price:{price},t_dat:date,unnamed:boolean,article_id:bigint>"


def _total(amount: Column, price: str) -> Column:
    return ordered_sum(amount) if price == CONVERTED else F.sum(amount).cast(price)


def states(rows: DataFrame, price: str = EXACT) -> DataFrame:
    """One state for each customer-month and product group of kept purchase rows."""
    p, a = F.col("price"), F.col("article_id")
    rank = F.struct(p.isNull().alias("unpriced"), (-p).alias("price"), F.col("t_dat"), a.isNull().alias("unnamed"), a)
    return rows.groupBy(*KEYS, GROUP).agg(
        _total(p, price).alias("amount"), F.count(F.lit(1)).alias("rows"), F.min(rank.cast(_rank(price))).alias("top"))


def features(stored: DataFrame, price: str = EXACT) -> DataFrame:
    """The mart's columns for each customer-month of a store, over all deliveries.

    A customer-month has at most one state per group and delivery, so its states are
    brought together first and both aggregations then run where they are.
    """
    return _merged(stored.repartition(*KEYS), F.lit(True), price)


def before_and_after(stored: DataFrame, delivery: str, price: str = EXACT) -> tuple[DataFrame, DataFrame]:
    """``features`` of a store's rows without one delivery, and with it.

    For rows that a join has brought together by customer or customer-month. Both results
    choose the delivery's states only while they merge, so Spark moves the rows once for both.
    """
    return tuple(_merged(stored, F.col(DELIVERY) != left_out, price) for left_out in (delivery, ""))


def _merged(stored: DataFrame, counted: Column, price: str) -> DataFrame:
    """The mart's columns for each customer-month that has ``counted`` states."""
    of = lambda name: F.when(counted, F.col(name))
    groups = stored.groupBy(*KEYS, GROUP).agg(
        _total(of("amount"), price).alias("amount"), F.sum(of("rows")).alias("rows"), F.min(of("top")).alias("top")).where("rows IS NOT NULL")
    favourite = F.when(F.col(GROUP).isNotNull(), F.struct(-F.col("rows"), F.col(GROUP)))
    return groups.groupBy(*KEYS).agg(
        _total(F.col("amount"), price).alias("transaction_amount"), F.min("top")["article_id"].alias("most_exp_article_id"),
        F.sum("rows").alias("number_of_articles"), F.count(GROUP).alias("number_of_product_groups"),
        F.min_by(GROUP, favourite).alias("most_freq_product_group_name"))


def store_delivery(state: DataFrame, path: str, delivery: str) -> None:
    """Store the states of one delivery, in place of an earlier attempt at it."""
    state.write.mode("overwrite").parquet(f"{path}/{DELIVERY}={delivery}")


def read_store(spark: SparkSession, path: str, price: str = EXACT) -> DataFrame:
    """All stored states with the ``delivery`` they came with."""
    columns = f"part_date date, customer_id string, {GROUP} string, amount {price}, rows bigint, top {_rank(price)}, {DELIVERY} string"
    return spark.read.schema(columns).parquet(path)
