"""Row-level views behind the marts: enriched purchases and where two marts disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.functions.customers import age_group
from tillwise.operators.dimensions import shopper_profiles
from tillwise.operators.month_features import tag_top_article
from tillwise.plans import marts, mart_jobs
from tillwise.sources import tables

KEYS = ["part_date", "customer_id"]


def enriched_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Every mart purchase with its product group, the buyer's age group and top article of the month."""
    rows = marts.kept_rows(tables.purchases(spark, folder), tables.articles(spark, folder), extra=["id"])
    buyers = shopper_profiles(tables.shoppers(spark, folder)).select("customer_id", age_group(F.col("age")).alias("customer_group_by_age"))
    return tag_top_article(rows, buyers=buyers).select(
        "id", *KEYS, "article_id", "price", "product_group_name", "customer_group_by_age", "most_exp_article_id")


def mart_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row for each column in which two marts differ, or 'missing' where ``right`` has no row.

    Both marts have the same columns, and ``left`` a row for every row of ``right``. They meet
    by customer, as the loyalty of a mart has already brought each customer's months together.
    """
    values = [c for c in left.columns if c not in KEYS]
    months = lambda mart, name: mart.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("part_date", F.struct(*values)))).alias(name))
    both = months(left, "ls").join(months(right, "rs"), "customer_id", "left").select(
        "customer_id", "rs", F.explode("ls").alias("part_date", "l")).withColumn("r", F.try_element_at("rs", F.col("part_date")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in values]))
    return both.select(*KEYS, F.explode(F.when(F.col("r").isNull(), F.array(F.lit("missing"))).otherwise(differing)).alias("difference"))


def mart_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the history mart and the observed mart disagree, over all months, and in what."""
    inputs = tables.purchases(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder)
    return mart_differences(*marts.history_and_observed(*inputs))


# ---------------------------------------------------------------- reference SQL

ENRICHED_PURCHASES_SQL = f"""
WITH {mart_jobs.SHOPPER_ROW_SQL}, {mart_jobs.ARTICLE_GROUP_SQL}
SELECT p.id, last_day(p.t_dat) AS part_date, p.customer_id, p.article_id, p.price, a.product_group_name,
  CASE WHEN s.age < 23 THEN 'S' WHEN s.age <= 59 THEN 'A' ELSE 'R' END AS customer_group_by_age,
  first_value(p.article_id) OVER (PARTITION BY p.customer_id, last_day(p.t_dat)
    ORDER BY p.price DESC NULLS LAST, p.t_dat, p.article_id) AS most_exp_article_id
FROM purchases p JOIN shopper s USING (customer_id) JOIN article a ON a.article_id = p.article_id
WHERE p.t_dat IS NOT NULL"""

MART_RULE_DIFFERENCES_SQL = "\nUNION ALL\n".join(
    [f"SELECT part_date, customer_id, 'missing' AS difference FROM ({mart_jobs.MART_HISTORY_ALL_MONTHS_SQL}) h "
     f"ANTI JOIN ({mart_jobs.MART_OBSERVED_ALL_MONTHS_SQL}) o USING (part_date, customer_id)"]
    + [f"SELECT part_date, customer_id, '{c}' FROM ({mart_jobs.MART_HISTORY_ALL_MONTHS_SQL}) h "
       f"JOIN ({mart_jobs.MART_OBSERVED_ALL_MONTHS_SQL}) o USING (part_date, customer_id) "
       f"WHERE h.{c} IS DISTINCT FROM o.{c}" for c in schemas.MART_THIRDS.fieldNames() if c not in KEYS])
