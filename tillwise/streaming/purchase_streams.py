"""Purchases arriving as files: typed ingest with a quarantine, monthly spend, offer recipients.

Rows may arrive weeks after their purchase date. No row is dropped for lateness, so no
watermark is set; the state holds a row for each customer-month or customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import scratch_path
from tillwise.operators.dimensions import shopper_profiles
from tillwise.sources import tables
from tillwise.streaming.batches import latest_rows, process_available, store_batch, stored_batches


def read_purchases_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    source, glob = tables.stream_source(source)
    reader = spark.readStream.schema(schemas.PURCHASES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream_purchase_ingest(spark: SparkSession, source: str, checkpoint: str, table: str,
                               quarantine: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving purchases to a table partitioned by part_date; undated rows to a quarantine.

    Each output is its own file-sink query with its own checkpoint; the file sink's
    commit log makes every row land exactly once, also after a stop and restart.
    """
    rows = read_purchases_stream(spark, source, max_files_per_trigger)
    good = rows.where(F.col("t_dat").isNotNull()).withColumn("part_date", F.last_day("t_dat"))
    bad = rows.where(F.col("t_dat").isNull())
    queries = [
        good.writeStream.format("parquet").partitionBy("part_date")
        .option("checkpointLocation", f"{checkpoint}/good").trigger(availableNow=True).start(table),
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/bad").trigger(availableNow=True).start(quarantine),
    ]
    for q in queries:
        q.awaitTermination()
    cols = schemas.PURCHASES.fieldNames() + ["part_date"]
    return spark.read.parquet(table).select(*cols)


SPEND = "part_date date, customer_id string, number_of_articles long, transaction_amount decimal(38,16)"


def run_stream_monthly_customer_spend(spark: SparkSession, source: str, checkpoint: str, output: str,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (part_date, customer_id): rows and non-NULL price sum, kept current as rows arrive.

    A micro-batch stores the new totals of the customer-months it changed. They come from
    the state store, so a replayed batch stores the same values again.
    """
    rows = read_purchases_stream(spark, source, max_files_per_trigger).where(F.col("t_dat").isNotNull())
    spend = rows.groupBy(F.last_day("t_dat").alias("part_date"), "customer_id").agg(
        F.count(F.lit(1)).alias("number_of_articles"),
        F.sum("price").cast(schemas.AMOUNT).alias("transaction_amount"))
    process_available(spend, lambda changed, n: store_batch(changed, n, output), checkpoint, "update")
    return latest_rows(stored_batches(spark, output, SPEND), ["part_date", "customer_id"])


def run_stream_offer_recipients(spark: SparkSession, source: str, shoppers: DataFrame, articles: DataFrame,
                                checkpoint: str, output: str, level: int = 3,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Who receives the loyalty offer in which month, kept current as purchases arrive.

    A recipient bought catalogue articles in each of the ``level`` months that end with the
    month, is an active club member and gets the news regularly. The state holds each
    customer's months; when a late row adds one, the customer's list is made anew, following
    months included. A purchase never ends an offer, so the lists of all batches add up.
    """
    rows = (read_purchases_stream(spark, source, max_files_per_trigger).where(F.col("t_dat").isNotNull())
            .join(articles.select("article_id"), "article_id", "left_semi"))
    months = rows.groupBy("customer_id").agg(F.collect_set(F.last_day("t_dat")).alias("months"))
    members = shopper_profiles(shoppers, ["postal_code"]).where(
        (F.col("club_member_status") == "ACTIVE") & (F.col("fashion_news_frequency") == "Regularly"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        bought = changed.select("customer_id", "months", F.explode("months").alias("part_date"))
        for back in range(1, level):
            bought = bought.where(F.array_contains("months", F.last_day(F.add_months("part_date", -back))))
        store_batch(bought.join(members, "customer_id").select("part_date", "customer_id", "postal_code"), batch_id, output)

    process_available(months, publish, checkpoint, "update")
    return latest_rows(stored_batches(spark, output, "part_date date, customer_id string, postal_code string"),
                       ["part_date", "customer_id"])


def stream_purchase_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the purchases table read as a stream into a month-partitioned table."""
    root = scratch_path(spark, "stream_purchase_ingest")
    return run_stream_purchase_ingest(spark, tables.table_path(folder, "purchases"), f"{root}/checkpoint",
                                      f"{root}/purchases", f"{root}/quarantine")


def stream_monthly_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend per customer over the purchases table read as a stream."""
    root = scratch_path(spark, "stream_monthly_spend")
    return run_stream_monthly_customer_spend(spark, tables.table_path(folder, "purchases"), f"{root}/checkpoint",
                                             f"{root}/spend")


def stream_offer_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty offer recipients of every month over the purchases table read as a stream."""
    root = scratch_path(spark, "stream_offer_recipients")
    return run_stream_offer_recipients(spark, tables.table_path(folder, "purchases"), tables.shoppers(spark, folder),
                                       tables.articles(spark, folder), f"{root}/checkpoint", f"{root}/recipients")


# ---------------------------------------------------------------- reference SQL
# The final state once every row has arrived, over views named after the tables.

MONTHLY_CUSTOMER_SPEND_SQL = """
SELECT last_day(t_dat) AS part_date, customer_id, count(*) AS number_of_articles,
       CAST(sum(price) AS DECIMAL(38,16)) AS transaction_amount
FROM purchases WHERE t_dat IS NOT NULL GROUP BY ALL"""

PURCHASE_INGEST_SQL = "SELECT *, last_day(t_dat) AS part_date FROM purchases WHERE t_dat IS NOT NULL"

OFFER_RECIPIENTS_SQL = """
WITH profiles AS (
  SELECT customer_id, club_member_status, fashion_news_frequency, postal_code FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY age DESC NULLS LAST,
    club_member_status DESC NULLS LAST, fashion_news_frequency DESC NULLS LAST, postal_code DESC NULLS LAST) = 1),
bought AS (
  SELECT DISTINCT last_day(t_dat) AS part_date, customer_id FROM purchases
  WHERE t_dat IS NOT NULL AND article_id IN (SELECT article_id FROM articles))
SELECT b.part_date, b.customer_id, p.postal_code
FROM bought b JOIN profiles p USING (customer_id)
JOIN bought b1 ON b1.customer_id = b.customer_id AND b1.part_date = last_day(b.part_date - INTERVAL 1 MONTH)
JOIN bought b2 ON b2.customer_id = b.customer_id AND b2.part_date = last_day(b.part_date - INTERVAL 2 MONTH)
WHERE club_member_status = 'ACTIVE' AND fashion_news_frequency = 'Regularly'"""
