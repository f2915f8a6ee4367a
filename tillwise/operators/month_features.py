"""Per (part_date, customer_id) features, each computed inside one grouped aggregation.

All features of a customer-month fit in a single ``groupBy(...).agg(...)``, so the
fact table is shuffled once, after map-side partial aggregation. A customer holding a
large share of all rows therefore never meets one task un-aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_end, month_third


def with_part_date(rows: DataFrame) -> DataFrame:
    """Rows with a date, tagged with the last day of their month."""
    return rows.where(F.col("t_dat").isNotNull()).withColumn("part_date", month_end(F.col("t_dat")))


def top_article(price: Column, t_dat: Column, article_id: Column, null_prices: str = "last") -> Column:
    """Aggregate: the article of the highest price, then earliest date, then lowest id.

    ``null_prices`` places NULL prices ``last`` or ``first``, or ``skip``s them.
    A NULL article id loses ties. The ranking key is a struct, so Spark runs the
    aggregation sort-based; it still aggregates partially in every task before the
    shuffle, and spills instead of failing when a task's groups outgrow memory.
    """
    tail = [-price, t_dat, article_id.isNull(), article_id]
    if null_prices == "last":
        key = F.struct(price.isNull(), *tail)
    elif null_prices == "first":
        key = F.struct(price.isNotNull(), *tail)
    elif null_prices == "skip":
        key = F.when(price.isNotNull(), F.struct(*tail))
    else:
        raise ValueError(f"null_prices must be last, first or skip, not {null_prices!r}")
    return F.min_by(article_id, key)


def third_spend(t_dat: Column, price: Column, third: int) -> Column:
    """Aggregate: spend in one third of the month, NULL price as 0; NULL if no rows there."""
    return F.sum(F.when(month_third(t_dat) == third, F.coalesce(price, F.lit(0))))


def busiest_third(s1: Column, s2: Column, s3: Column) -> Column:
    """The third with the greatest spend; the earlier third wins ties."""
    top = F.greatest(s1, s2, s3)
    return (F.when(s1 == top, F.lit(1)).when(s2 == top, F.lit(2))
            .when(s3 == top, F.lit(3)).cast("int"))


def distinct_groups(group: Column) -> Column:
    """Aggregate: how many different product groups occur, exactly.

    Each task keeps the set of a customer-month's groups and sets are merged after the
    shuffle. There are few groups, and unlike ``count_distinct`` this needs no shuffle of
    its own for every (customer-month, group).
    """
    return F.size(F.collect_set(group)).cast("long")


def ordered_sum(value: Column) -> Column:
    """Aggregate: the sum of doubles, the same in whatever order their rows arrive.

    Doubles add up to slightly different sums in different orders. Amounts are summed as
    decimals instead, where they fit.
    """
    return F.when(F.max(F.abs(value)) < 1e12, F.sum(value.try_cast("decimal(38,18)")).cast("double")).otherwise(F.sum(value))


def basic_features(rows: DataFrame, price: str = "price", extra_keys=()) -> DataFrame:
    """Core mart features over kept rows (known customer and article).

    ``rows`` carries part_date, customer_id, t_dat, article_id, product_group_name and
    the price column. Amount sums non-NULL prices (NULL if all are NULL); the top
    article ranks NULL prices last; counts include repeated rows. ``extra_keys`` adds
    grouping columns (such as a target currency) in front of the customer-month.
    """
    p = F.col(price)
    return rows.groupBy(*extra_keys, "part_date", "customer_id").agg(
        F.sum(p).alias("transaction_amount"),
        top_article(p, F.col("t_dat"), F.col("article_id"), "last").alias("most_exp_article_id"),
        F.count(F.lit(1)).alias("number_of_articles"),
        distinct_groups(F.col("product_group_name")).alias("number_of_product_groups"),
    )


def thirds_features(rows: DataFrame, null_prices: str, top_priced: bool = False) -> DataFrame:
    """Features of the thirds marts over all month rows of known customers.

    ``rows`` carries ``known`` (the article is in the catalogue). Amount, row count and
    group count use known-article rows only; top article and busiest third use every
    month row. ``known_rows`` and ``priced_rows`` say which customer-months qualify.
    ``top_priced`` adds ``top_priced_article_id``, the top article of the rows with a price.
    """
    p, t, a, known = F.col("price"), F.col("t_dat"), F.col("article_id"), F.col("known")
    feats = rows.groupBy("part_date", "customer_id").agg(
        F.sum(F.when(known, F.coalesce(p, F.lit(0)))).alias("transaction_amount"),
        top_article(p, t, a, null_prices).alias("most_exp_article_id"),
        F.count_if(known).alias("number_of_articles"),
        distinct_groups(F.when(known, F.col("product_group_name"))).alias("number_of_product_groups"),
        third_spend(t, p, 1).alias("s1"), third_spend(t, p, 2).alias("s2"),
        third_spend(t, p, 3).alias("s3"),
        F.count_if(p.isNotNull()).alias("priced_rows"),
        *([top_article(p, t, a, "skip").alias("top_priced_article_id")] if top_priced else []),
    )
    return (feats.withColumn("most_active_decade", busiest_third(F.col("s1"), F.col("s2"), F.col("s3")))
            .withColumnRenamed("number_of_articles", "known_rows")
            .withColumn("number_of_articles", F.col("known_rows"))
            .drop("s1", "s2", "s3"))


def offers_features(rows: DataFrame) -> DataFrame:
    """Core features on converted double prices plus the favourite product group."""
    p = F.col("price")
    return rows.groupBy("part_date", "customer_id").agg(
        ordered_sum(p).alias("transaction_amount"),
        top_article(p, F.col("t_dat"), F.col("article_id"), "last").alias("most_exp_article_id"),
        F.count(F.lit(1)).alias("number_of_articles"),
        distinct_groups(F.col("product_group_name")).alias("number_of_product_groups"),
        F.mode("product_group_name", True).alias("most_freq_product_group_name"),
    )


def customer_months(rows: DataFrame) -> DataFrame:
    """Distinct (customer_id, part_date) pairs: the months in which a customer was active."""
    return rows.select("customer_id", "part_date").distinct()


def tag_top_article(rows: DataFrame, null_prices: str = "last", buyers: DataFrame | None = None) -> DataFrame:
    """Every row with its customer-month's top article as ``most_exp_article_id``.

    The top article comes from one grouped aggregation and is joined back on the
    (part_date, customer_id) key, so a customer with many rows is never ranked in one task.
    With ``buyers`` (one row per customer) rows get its columns too, and those of others go.
    """
    keys = ["part_date", "customer_id"]
    top = rows.groupBy(*keys).agg(
        top_article(F.col("price"), F.col("t_dat"), F.col("article_id"), null_prices).alias("most_exp_article_id"))
    if buyers is not None:
        top = top.join(buyers, "customer_id")
    # The month is computed anew so that this side is shuffled for the join, where Spark can
    # then split the rows of a customer who buys very much.
    top = top.withColumn("part_date", month_end(F.col("part_date")))
    return rows.join(top, keys, "left" if buyers is None else "inner")
