"""A month of the mart beside what is stored of the same customers' earlier months.

The history mart is stored in buckets of customers. A customer's rows of all months lie in
the buckets of one number, so a month meets its history where both are read: neither side
is shuffled, however long the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date
from tillwise.plans import marts
from tillwise.plans.mart_jobs import DEFAULT_PART_DATE, MART_HISTORY_ALL_MONTHS_SQL, _inputs
from tillwise.plans.text_jobs import _scratch_table
from tillwise.sources import catalog


def store_by_customer(mart: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Store a mart of many months as a table with a partition per month, in buckets of customers.

    Each month has one file per bucket. Without ``buckets`` there are as many as the session
    has shuffle partitions.
    """
    count = buckets or int(mart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return catalog.create_table_as(mart, table, ["part_date"], buckets=("customer_id", count))


def against_history(stored: DataFrame, part_date) -> DataFrame:
    """A month's customers with their spend and what they did in earlier stored months.

    ``earlier_months`` counts their earlier mart rows (0 if none), ``earlier_amount`` sums
    the amounts of these and ``last_part_date`` is the latest of them (both NULL if none).
    """
    end = F.lit(as_date(part_date))
    month = stored.where(F.col("part_date") == end).select("part_date", "customer_id", "transaction_amount")
    earlier = stored.where(F.col("part_date") < end).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("transaction_amount").cast("decimal(38,16)").alias("earlier_amount"),
        F.max("part_date").alias("last_part_date"))
    return month.join(earlier, "customer_id", "left").select(
        "part_date", "customer_id", "transaction_amount", F.coalesce("months", F.lit(0)).alias("earlier_months"),
        "earlier_amount", "last_part_date")


def spend_against_history(spark: SparkSession, folder: str, part_date=DEFAULT_PART_DATE, table: str | None = None) -> DataFrame:
    """Store the history mart in buckets of customers, then set a month against the earlier ones."""
    mart = marts.mart_history(*_inputs(spark, folder))
    return against_history(store_by_customer(mart, table or _scratch_table(spark, "mart_by_customer")), part_date)


SPEND_AGAINST_HISTORY_SQL = f"""
WITH mart AS ({MART_HISTORY_ALL_MONTHS_SQL})
SELECT m.part_date, m.customer_id, m.transaction_amount, count(e.part_date) AS earlier_months,
       sum(e.transaction_amount) AS earlier_amount, max(e.part_date) AS last_part_date
FROM mart m LEFT JOIN mart e ON e.customer_id = m.customer_id AND e.part_date < m.part_date
WHERE m.part_date = DATE '2018-12-31' GROUP BY ALL"""
