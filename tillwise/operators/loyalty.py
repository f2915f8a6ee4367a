"""Loyalty: how many of the preceding calendar months a customer was active in.

Activity tables hold one row per (customer_id, part_date). Counting is a RANGE frame
over the month index, partitioned by customer, so gaps and year ends count right and
each window partition holds one customer's months only (at most one row per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_index


def prior_active_months(activity: DataFrame, lookback: int, name: str = "prior_months") -> DataFrame:
    """Add ``name``: in how many of the ``lookback`` preceding months the customer was active."""
    if lookback <= 0:
        return activity.withColumn(name, F.lit(0).cast("long"))
    w = (Window.partitionBy("customer_id").orderBy(month_index(F.col("part_date")))
         .rangeBetween(-lookback, -1))
    return activity.withColumn(name, F.count(F.lit(1)).over(w))


def attach_prior_months(mart: DataFrame, activity: DataFrame | None, lookback: int,
                        name: str = "prior_months") -> DataFrame:
    """Add the prior-month count of each mart row (0 if none).

    With an ``activity`` table the count comes from it by a left join on
    (customer_id, part_date). Without one, the mart's own rows are the activity and
    the count is a window over the mart, with no join.
    """
    if activity is None:
        return prior_active_months(mart, lookback, name)
    counted = prior_active_months(activity.select("customer_id", "part_date").distinct(), lookback, name)
    return (mart.join(counted, ["customer_id", "part_date"], "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")))


def consecutive_loyalty(df: DataFrame, prior: str, part_date: str, first_month,
                        name: str = "customer_loyalty") -> DataFrame:
    """Add ``name``: 1 when active in both previous months, with a warm-up for the
    dataset's first two months (first month: loyal; second month: one active month).

    ``first_month`` is the last day of the earliest month counted (a Column, typically a
    scalar subquery); it is evaluated once, as a month offset column.
    """
    since = month_index(F.col(part_date)) - month_index(first_month)
    tagged = df.withColumn("_months_since_first", since)
    p, k = F.col(prior), F.col("_months_since_first")
    loyal = (p == 2) | (k == 0) | ((k == 1) & (p == 1))
    return (tagged.withColumn(name, F.when(loyal, F.lit(1)).otherwise(F.lit(0)).cast("int"))
            .drop("_months_since_first"))


def data_months(rows: DataFrame) -> DataFrame:
    """The months holding any row: one row per part_date (bounded by the calendar span)."""
    return rows.select("part_date").distinct()


def months_with_data_before(months: DataFrame, lookback: int) -> DataFrame:
    """For each month m, how many of the ``lookback`` months before m hold any data.

    Built from the small table of data months by equality joins: every data month d
    is fanned out to the months it precedes, then counted per target month.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("k")
    targets = months.select("part_date", ahead).select(
        F.last_day(F.add_months("part_date", F.col("k"))).alias("part_date"))
    return targets.groupBy("part_date").agg(F.count(F.lit(1)).alias("months_present"))
