"""Dimension tables reduced to one row per key.

Shopper and article exports repeat keys. Each key is resolved once, by a grouped
aggregation on the key, before any fact row meets it; facts then join on unique keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The order that picks one row for a repeated shopper id, greatest first.
SHOPPER_ORDER = ("age", "club_member_status", "fashion_news_frequency")


def shopper_profiles(shoppers: DataFrame, extra=()) -> DataFrame:
    """One row per exact ``customer_id`` with age, status, news frequency and ``extra``.

    A repeated id keeps its row with the greatest age (NULL lowest), then the greatest
    club_member_status, then the greatest fashion_news_frequency (NULLs lowest too).
    Only the named columns are carried, so the scan reads no other shopper column.
    """
    cols = list(SHOPPER_ORDER) + [c for c in extra if c not in SHOPPER_ORDER]
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("best")
    return (shoppers.groupBy("customer_id").agg(best)
            .select("customer_id", *[F.col(f"best.{c}").alias(c) for c in cols]))


def article_groups(articles: DataFrame) -> DataFrame:
    """One row per ``article_id`` with its lowest non-NULL product_group_name.

    The key leaves as a computed value, so a join has to shuffle this small table again.
    Spark splits a frequent article's purchases only where both sides of a join come
    straight from a shuffle; the aggregation alone would take the place of one.
    """
    return (articles.groupBy("article_id").agg(F.min("product_group_name").alias("product_group_name"))
            .select(F.bitwise_not(F.bitwise_not("article_id")).alias("article_id"), "product_group_name"))


def known_customer_ids(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("customer_id").distinct()


def known_article_ids(articles: DataFrame) -> DataFrame:
    return articles.select("article_id").where(F.col("article_id").isNotNull()).distinct()
