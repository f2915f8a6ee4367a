"""The whole load in one job: staging tables, named intermediate results, the stored mart.

The intermediate results are views for SQL users that exist while the load runs. Three of
them are columns of one aggregation, which reads the staged purchases once.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import scratch_path, small_join_tasks
from tillwise.functions.dates import month_end
from tillwise.operators.month_features import thirds_features
from tillwise.plans.marts import history_from_features, marked_rows
from tillwise.sources import catalog, tables

KEYS = ("part_date", "customer_id")
FEATURES = {
    "mv_aggregated_transactions_by_month": ("transaction_amount", "number_of_articles", "number_of_product_groups"),
    "mv_most_expensive_articles": ("most_exp_article_id",),
    "mv_most_active_month_decades": ("most_active_decade",),
}


def run_full_load(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame, database: str) -> DataFrame:
    """Replace all tables of a load in ``database``; returns each relation's number of rows.

    Purchases without a date form a month of their own in the intermediate results and
    are not in the mart. The mart replaces the stored one only once it is complete.
    """
    spark = purchases.sparkSession
    staged = {name: catalog.stage_table(df, schema, f"{database}.{name}") for name, df, schema in (
        ("stg_transactions", purchases, schemas.PURCHASES), ("stg_customers", shoppers, schemas.SHOPPERS), ("stg_articles", articles, schemas.ARTICLES))}
    with ExitStack() as views:
        named = lambda df, name: views.enter_context(catalog.staged_view(df, name))
        dated = named(staged["stg_transactions"].withColumn("part_date", month_end(F.col("t_dat"))), "v_transactions_part_date_full")
        rows = marked_rows(dated.select(*KEYS, "t_dat", "article_id", "price"), staged["stg_articles"])
        # In buckets by customer, the features meet each other, the shoppers and their own earlier months without a shuffle.
        table = f"{database}.features__{uuid.uuid4().hex[:12]}"
        views.callback(spark.sql, f"DROP TABLE IF EXISTS {table}")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with small_join_tasks(spark):
            features = catalog.create_table_as(thirds_features(rows, null_prices="first"), table, buckets=("customer_id", buckets))
        for name, columns in FEATURES.items():
            held = features.where(F.col("known_rows") > 0) if name.startswith("mv_aggregated") else features
            named(held.select(*KEYS, *columns), name)
        joined = reduce(lambda left, right: left.join(right, list(KEYS)), map(spark.table, FEATURES))
        mart = history_from_features(joined, staged["stg_customers"], stored=True)
        with catalog.joins_within_buckets(spark):
            staged["dm_transactions_by_month"] = catalog.create_table_as(mart, f"{database}.dm_transactions_by_month", ["part_date"])
        relations = staged | {name: spark.table(name) for name in ("v_transactions_part_date_full", *FEATURES)}
        counts = [(name, df.count()) for name, df in relations.items()]
    return spark.createDataFrame(counts, "relation string, rows bigint")


def full_load(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load a folder of tables into ``database`` (a scratch one if not given) and count every relation."""
    if database is None:
        path = scratch_path(spark, "load")
        database = catalog.ensure_database(spark, path.rsplit("/", 1)[1].replace("-", "_"), path)
    return run_full_load(*(spark.read.parquet(tables.table_path(folder, t)) for t in ("purchases", "shoppers", "articles")), database)


FULL_LOAD_SQL = """
WITH months AS (SELECT last_day(t_dat) AS part_date, customer_id, bool_or(article_id IN (SELECT article_id FROM articles)) AS known
                FROM purchases GROUP BY ALL)
SELECT 'stg_transactions' AS relation, count(*) AS rows FROM purchases
UNION ALL SELECT 'v_transactions_part_date_full', count(*) FROM purchases
UNION ALL SELECT 'stg_customers', count(*) FROM shoppers
UNION ALL SELECT 'stg_articles', count(*) FROM articles
UNION ALL SELECT 'mv_most_expensive_articles', count(*) FROM months
UNION ALL SELECT 'mv_most_active_month_decades', count(*) FROM months
UNION ALL SELECT 'mv_aggregated_transactions_by_month', count(*) FROM months WHERE known
UNION ALL SELECT 'dm_transactions_by_month', count(*) FROM months
  WHERE known AND part_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shoppers)"""
