"""What customers buy and in which currencies: product-group rankings and currency shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.customers import age_group
from tillwise.operators.dimensions import article_groups, shopper_profiles
from tillwise.plans.marts import dated_rows
from tillwise.sources import tables


def group_rows(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Purchase rows of catalogue articles (``n``) per month, customer and product group.

    Purchases are counted per article before they meet the catalogue. Rows of articles
    without a group have a NULL group.
    """
    per_article = dated_rows(purchases, columns=("t_dat", "customer_id", "article_id")).groupBy(
        "part_date", "customer_id", "article_id").agg(F.count(F.lit(1)).alias("n"))
    return per_article.join(article_groups(articles), "article_id").groupBy(
        "part_date", "customer_id", "product_group_name").agg(F.sum("n").alias("n"))


def product_group_rows(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame) -> DataFrame:
    """``group_rows`` of known customers, with their age."""
    return group_rows(purchases, articles).join(shopper_profiles(shoppers), "customer_id")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return product_group_rows(tables.purchases(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder))


def customer_product_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's purchases per month and product group: the ranking behind the favourite group."""
    return _rows(spark, folder).where(F.col("product_group_name").isNotNull()).select(
        "part_date", "customer_id", "product_group_name", F.col("n").alias("product_group_name_count"))


def favourite_group_by_age_group_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each age group's most frequent product group per month and its share of the group's rows.

    Ties go to the lowest name. Rows without a product group count in the total only; where
    no row has one, the name is NULL and the share 0.
    """
    ages = ["part_date", "customer_group_by_age"]
    counts = _rows(spark, folder).withColumn("customer_group_by_age", age_group(F.col("age"))).groupBy(
        *ages, "product_group_name").agg(F.sum("n").alias("n"))
    named = F.when(F.col("product_group_name").isNotNull(), F.struct((-F.col("n")).alias("less"), F.col("product_group_name").alias("name")))
    return counts.groupBy(*ages).agg(F.min(named).alias("best"), F.sum("n").alias("total")).select(
        *ages, F.col("best.name").alias("most_freq_product_group_name"),
        F.coalesce(-F.col("best.less") / F.col("total"), F.lit(0.0)).alias("share"))


def currency_mix_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each customer's purchase rows and recorded spend in each currency.

    All rows count, prices as recorded and NULL as 0. A customer without spend has NULL
    spend shares.
    """
    mix = tables.purchases(spark, folder).groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("number_of_articles"),
        F.sum(F.coalesce("price", F.lit(0).cast("decimal(22,16)"))).cast("decimal(38,16)").alias("transaction_amount"))
    everything = Window.partitionBy("customer_id")  # a row for each of the customer's currencies
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.sum(c).over(everything).cast("double"))
    return mix.select("customer_id", "currency", "number_of_articles", "transaction_amount",
                      share("number_of_articles").alias("row_share"), share("transaction_amount").alias("spend_share"))


def product_groups_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """In how many customer-months two product groups are bought together, and each of them at all.

    Equal sets of groups are counted first, so pairs are made once for each different set.
    """
    rows = group_rows(tables.purchases(spark, folder), tables.articles(spark, folder))
    sets = (rows.groupBy("part_date", "customer_id").agg(F.array_sort(F.collect_set("product_group_name")).alias("groups"))
            .groupBy("groups").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("groups", "n", F.explode("groups").alias("group_a"))
             .select("group_a", "n", F.explode("groups").alias("group_b")).where("group_a <= group_b")
             .groupBy("group_a", "group_b").agg(F.sum("n").alias("both")))
    alone = pairs.where("group_a = group_b")  # a group with itself: all its customer-months
    return (pairs.where("group_a < group_b")
            .join(alone.select("group_a", F.col("both").alias("months_a")), "group_a")
            .join(alone.select("group_b", F.col("both").alias("months_b")), "group_b")
            .select("group_a", "group_b", "both", "months_a", "months_b"))


# ---------------------------------------------------------------- reference SQL

PRODUCT_GROUPS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT last_day(t_dat) AS part_date, customer_id, product_group_name AS g
  FROM purchases JOIN articles USING (article_id) WHERE t_dat IS NOT NULL AND product_group_name IS NOT NULL),
months AS (SELECT g, count(*) AS n FROM held GROUP BY g)
SELECT a.g AS group_a, b.g AS group_b, count(*) AS both, any_value(ma.n) AS months_a, any_value(mb.n) AS months_b
FROM held a JOIN held b ON a.part_date = b.part_date AND a.customer_id = b.customer_id AND a.g < b.g
JOIN months ma ON ma.g = a.g JOIN months mb ON mb.g = b.g GROUP BY 1, 2"""
