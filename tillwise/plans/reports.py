"""Monthly sales reports, customer summaries, data-quality checks and conversions.

Every report reads whole tables. Facts are aggregated to the report's grain before
they meet a dimension, so a customer or article holding a large share of the rows is
reduced by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.config import scratch_path
from tillwise.functions.currency import convert_price_json, convert_price_map, rate_problem
from tillwise.functions.dates import month_third
from tillwise.operators.dimensions import (article_groups, known_article_ids, known_customer_ids,
                                           shopper_profiles)
from tillwise.operators.month_features import with_part_date
from tillwise.operators.ordering import running_total
from tillwise.plans import marts
from tillwise.plans.mart_jobs import (ARTICLE_GROUP_SQL, DEFAULT_LEVEL, DEFAULT_PART_DATE,
                                      DEFAULT_TARGET, JSON_PRICE_BYN_SQL, MAP_PRICE_BYN_SQL,
                                      MAP_RATES_VALID_SQL, MART_BASIC_ALL_MONTHS_SQL,
                                      MART_HISTORY_ALL_MONTHS_SQL, SHOPPER_ROW_SQL)
from tillwise.sources import catalog, tables


def _p(spark, folder):
    return tables.purchases(spark, folder)


def top_per_group(df: DataFrame, group: str, order, k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k as ``rank``.

    The rank filter lets Spark keep only ``k`` rows per group in each task before the
    shuffle (window group limit), so a large group never reaches one task whole.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ---------------------------------------------------------------- sales by month

def channel_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, spend and distinct buyers per month and sales channel."""
    rows = with_part_date(_p(spark, folder).select("t_dat", "sales_channel_id", "price", "customer_id"))
    return rows.groupBy("part_date", "sales_channel_id").agg(
        F.count(F.lit(1)).alias("number_of_articles"),
        F.sum("price").cast(schemas.AMOUNT).alias("transaction_amount"),
        F.count_distinct("customer_id").alias("customers"))


def currency_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, unconverted amount and rows without rate text per month and recorded currency."""
    rows = with_part_date(_p(spark, folder).select("t_dat", "currency", "price", "current_exchange_rate"))
    return rows.groupBy("part_date", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("price").cast(schemas.AMOUNT).alias("amount"),
        F.count_if(F.col("current_exchange_rate").isNull()).alias("unrated"))


def product_group_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, spend and distinct buyers per month and product group (catalogue articles)."""
    rows = with_part_date(_p(spark, folder).select("t_dat", "article_id", "price", "customer_id"))
    rows = rows.join(article_groups(tables.articles(spark, folder)), "article_id", "inner")
    return rows.groupBy("part_date", "product_group_name").agg(
        F.count(F.lit(1)).alias("number_of_articles"),
        F.sum("price").cast(schemas.AMOUNT).alias("transaction_amount"),
        F.count_distinct("customer_id").alias("customers"))


def month_third_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend (NULL price as 0) and rows per customer, month and third of the month."""
    rows = with_part_date(_p(spark, folder).select("t_dat", "customer_id", "price"))
    return (rows.withColumn("decade", month_third(F.col("t_dat")))
            .groupBy("part_date", "customer_id", "decade").agg(
                F.sum(F.coalesce("price", F.lit(0))).cast(schemas.AMOUNT).alias("spend"),
                F.count(F.lit(1)).alias("rows")))


def top_articles_by_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` articles with most rows sold in each month, ties to the lowest id."""
    rows = with_part_date(_p(spark, folder).select("t_dat", "article_id")).where(F.col("article_id").isNotNull())
    counts = rows.groupBy("part_date", "article_id").agg(F.count(F.lit(1)).alias("count"))
    top = top_per_group(counts, "part_date", [F.col("count").desc(), F.col("article_id")], k)
    return top.select("part_date", F.col("rank").cast("int"), "article_id", "count")


def approx_distinct_customers_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month."""
    rows = with_part_date(_p(spark, folder).select("t_dat", "customer_id"))
    return rows.groupBy("part_date").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def approx_price_quartiles_by_month(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of price per month; each is an actual price of the month."""
    rows = with_part_date(_p(spark, folder).select("t_dat", "price")).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("part_date").agg(q.alias("q"))
            .select("part_date", *[F.col("q")[i].cast(schemas.PRICE).alias(n)
                                   for i, n in enumerate(["q25", "q50", "q75"])]))


# ---------------------------------------------------------------- marts rolled up

def spend_by_age_group_month(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, spend and rows per month and age group, from the basic all-months mart."""
    p, s, a = _p(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder)
    mart = marts.mart_basic(p, s, a)
    return mart.groupBy("part_date", "customer_group_by_age").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("transaction_amount").cast(schemas.AMOUNT).alias("transaction_amount"),
        F.sum("number_of_articles").alias("number_of_articles"))


def top_customers_by_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` biggest-spending known customers of each month in the basic mart."""
    p, s, a = _p(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder)
    mart = marts.mart_basic(p, s, a)
    top = top_per_group(mart, "part_date",
                        [F.col("transaction_amount").desc_nulls_last(), F.col("customer_id")], k)
    return top.select("part_date", F.col("rank").cast("int"), "customer_id", "transaction_amount")


def loyal_customer_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mart customers and loyal ones per month under the two-month rule."""
    p, s, a = _p(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder)
    mart = marts.mart_history(p, s, a)
    return mart.groupBy("part_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("customer_loyalty") == 1).alias("loyal_customers"))


def loyalty_transitions(mart: DataFrame) -> DataFrame:
    """Per month of a loyalty mart: customers, and how many became, stayed or stopped being loyal.

    ``mart`` has one row per (part_date, customer_id) with ``customer_loyalty``. The
    previous and next calendar month of a customer come from RANGE frames over the month
    index, partitioned by customer. A customer stops being loyal in month m when loyal in
    the month before and, in m, not loyal or without a row; only months with rows count.
    """
    from tillwise.functions.dates import month_index
    w = Window.partitionBy("customer_id").orderBy(month_index(F.col("part_date")))
    tagged = (mart.select("part_date", "customer_id", "customer_loyalty")
              .withColumn("prev", F.max("customer_loyalty").over(w.rangeBetween(-1, -1)))
              .withColumn("next", F.max("customer_loyalty").over(w.rangeBetween(1, 1))))
    now = tagged.groupBy("part_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if((F.col("customer_loyalty") == 1) & (F.coalesce("prev", F.lit(0)) == 0)).alias("became_loyal"),
        F.count_if((F.col("customer_loyalty") == 1) & (F.col("prev") == 1)).alias("stayed_loyal"))
    lost = (tagged.where((F.col("customer_loyalty") == 1) & (F.coalesce("next", F.lit(0)) == 0))
            .groupBy(F.last_day(F.add_months("part_date", 1)).alias("part_date"))
            .agg(F.count(F.lit(1)).alias("lost_loyalty")))
    return (now.join(lost, "part_date", "left")
            .select("part_date", "customers", "became_loyal", "stayed_loyal",
                    F.coalesce("lost_loyalty", F.lit(0)).cast("long").alias("lost_loyalty")))


def loyalty_transitions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty gained, kept and lost per month under the two-month rule of the thirds mart."""
    p, s, a = _p(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder)
    return loyalty_transitions(marts.mart_history(p, s, a))


def offer_recipients_month(spark: SparkSession, folder: str, part_date=DEFAULT_PART_DATE,
                           level: int = DEFAULT_LEVEL) -> DataFrame:
    """Customers receiving the loyalty offer in a month, with their postal code.

    Qualifying: kept rows in each of the ``level`` months ending with this one, and an
    ACTIVE club status with Regularly news frequency on the resolved shopper row.
    """
    p, s, a = _p(spark, folder), tables.shoppers(spark, folder), tables.articles(spark, folder)
    months = marts.month_range(part_date)
    rows = marts.kept_rows(p, a, marts.extend_back(months, max(level - 1, 0)))
    active = rows.groupBy("customer_id").agg(
        F.count_distinct("part_date").alias("months"),
        F.max("part_date").alias("latest"))
    profiles = shopper_profiles(s, extra=("postal_code",))
    ok = ((F.col("months") >= level) & (F.col("latest") == F.lit(months[1]))
          & (F.col("club_member_status") == "ACTIVE") & (F.col("fashion_news_frequency") == "Regularly"))
    return active.join(profiles, "customer_id", "inner").where(ok).select("customer_id", "postal_code")


# ---------------------------------------------------------------- customers

def _customer_months(spark, folder) -> DataFrame:
    return with_part_date(_p(spark, folder).select("t_dat", "customer_id")).select(
        "customer_id", "part_date").distinct()


def customer_active_months(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active months per customer id, with the first and last of them."""
    return _customer_months(spark, folder).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.min("part_date").alias("first_month"), F.max("part_date").alias("last_month"))


def first_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: customers buying for the first time, and returning customers."""
    cm = _customer_months(spark, folder)
    first = F.min("part_date").over(Window.partitionBy("customer_id"))
    tagged = cm.withColumn("is_new", F.col("part_date") == first)
    return tagged.groupBy("part_date").agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All-time rows, spend and first/last purchase day per known customer."""
    totals = _p(spark, folder).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("price").cast(schemas.AMOUNT).alias("total_amount"),
        F.min("t_dat").alias("first_purchase"), F.max("t_dat").alias("last_purchase"))
    return totals.join(known_customer_ids(tables.shoppers(spark, folder)), "customer_id", "left_semi")


CUSTOMER_COUNTS_SCHEMA = "customer_id string, age int, transactions_count int"


def customer_transaction_counts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """All-time purchase count per known customer and age, replacing a declared table."""
    from pyspark.sql.types import _parse_datatype_string
    counts = _p(spark, folder).groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions_count"))
    result = (counts.join(shopper_profiles(tables.shoppers(spark, folder)), "customer_id", "inner")
              .select("customer_id", "age", F.col("transactions_count").cast("int")))
    if table is None:
        from tillwise.plans.text_jobs import _scratch_table
        table = _scratch_table(spark, "customer_transaction_counts")
    catalog.declare_table(spark, table, _parse_datatype_string(CUSTOMER_COUNTS_SCHEMA))
    return catalog.insert_overwrite(result, table)


# ---------------------------------------------------------------- quality

def purchase_quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: rows, unknown customers, unknown articles, NULL prices, repeated ids.

    Each check aggregates to (month, key) before meeting its dimension, so the hot
    customer or article arrives as one row per month.
    """
    p = _p(spark, folder).select("id", "t_dat", "customer_id", "article_id", "price").withColumn(
        "part_date", F.last_day("t_dat"))
    base = p.groupBy("part_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_distinct("id").alias("ids"))
    by_customer = p.groupBy("part_date", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    unknown_c = (by_customer.join(known_customer_ids(tables.shoppers(spark, folder)), "customer_id", "left_anti")
                 .groupBy("part_date").agg(F.sum("n").alias("unknown_customer")))
    by_article = p.groupBy("part_date", "article_id").agg(F.count(F.lit(1)).alias("n"))
    unknown_a = (by_article.join(known_article_ids(tables.articles(spark, folder)), "article_id", "left_anti")
                 .groupBy("part_date").agg(F.sum("n").alias("unknown_article")))
    uc = unknown_c.withColumnRenamed("part_date", "_uc_month")
    ua = unknown_a.withColumnRenamed("part_date", "_ua_month")
    out = (base.join(uc, F.col("part_date").eqNullSafe(F.col("_uc_month")), "left")
           .join(ua, F.col("part_date").eqNullSafe(F.col("_ua_month")), "left"))
    return out.select(
        "part_date", "rows",
        F.coalesce("unknown_customer", F.lit(0)).cast("long").alias("unknown_customer"),
        F.coalesce("unknown_article", F.lit(0)).cast("long").alias("unknown_article"),
        "null_price", (F.col("rows") - F.col("ids")).alias("repeated_id"))


def month_coverage(spark: SparkSession, folder: str, first=None, last=None) -> DataFrame:
    """Every calendar month from ``first`` to ``last`` with its purchase rows and a missing flag.

    Without bounds, the months of the earliest and latest purchase dates are used.
    """
    rows = with_part_date(_p(spark, folder).select("t_dat"))
    counts = rows.groupBy("part_date").agg(F.count(F.lit(1)).alias("transactions"))
    lo = F.lit(marts.as_date(first)) if first is not None else F.min("t_dat")
    hi = F.lit(marts.as_date(last)) if last is not None else F.max("t_dat")
    span = rows.agg(F.trunc(lo, "month").alias("lo"), F.trunc(hi, "month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        F.last_day("m").alias("part_date"))
    return (months.join(counts, "part_date", "left")
            .select("part_date", F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"))
            .withColumn("missing", F.when(F.col("transactions") == 0, 1).otherwise(0).cast("int")))


def price_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal price rank of each purchase within its customer and month (NULL price: NULL).

    Order: price descending, then date, article id (NULL last) and id. The rank is a
    running count in that order computed bucket by bucket, so one customer's month may
    span many tasks.
    """
    rows = with_part_date(_p(spark, folder).select("id", "t_dat", "customer_id", "article_id", "price"))
    priced = rows.where(F.col("price").isNotNull()).select(
        "id", "part_date", "customer_id", (-F.col("price")).alias("_neg_price"), "t_dat",
        F.col("article_id").isNull().alias("_no_article"), "article_id", F.lit(1).alias("_one"))
    ranked = running_total(priced, ["part_date", "customer_id"],
                           ["_neg_price", "t_dat", "_no_article", "article_id", "id"], "_one",
                           name="price_rank")
    unranked = rows.where(F.col("price").isNull()).select(
        "id", "part_date", "customer_id", F.lit(None).cast("int").alias("price_rank"))
    return ranked.select("id", "part_date", "customer_id", F.col("price_rank").cast("int")).unionByName(unranked)


def mart_currency_rate_quarantine(spark: SparkSession, folder: str, target: str = DEFAULT_TARGET,
                                  output_path: str | None = None) -> DataFrame:
    """Foreign-currency purchases the map rule could not convert, with the reason."""
    p = _p(spark, folder)
    reason = rate_problem(F.col("currency"), F.col("current_exchange_rate"), target)
    flagged = (p.select("id", "currency", "current_exchange_rate", reason.alias("reason"))
               .where(F.col("reason").isNotNull()))
    out = output_path or scratch_path(spark, "rate_quarantine")
    flagged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def purchases_in_currency(spark: SparkSession, folder: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Every purchase's price converted to ``target`` by the map rule."""
    p = _p(spark, folder)
    price = convert_price_map(F.col("price"), F.col("currency"), F.col("current_exchange_rate"), target)
    return p.select("id", price.cast(schemas.PRICE).alias("converted_price"))


def purchases_in_currency_json(spark: SparkSession, folder: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Every purchase's price converted to ``target`` by the JSON-path rule, as a double."""
    p = _p(spark, folder)
    return p.select("id", convert_price_json(F.col("price"), F.col("current_exchange_rate"), target)
                    .alias("converted_price"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named purchases, shoppers and articles.

CHANNEL_MONTHLY_SALES_SQL = """
SELECT last_day(t_dat) AS part_date, sales_channel_id, count(*) AS number_of_articles,
       CAST(sum(price) AS DECIMAL(38,16)) AS transaction_amount, count(DISTINCT customer_id) AS customers
FROM purchases WHERE t_dat IS NOT NULL GROUP BY ALL"""

CURRENCY_TOTALS_BY_MONTH_SQL = """
SELECT last_day(t_dat) AS part_date, currency, count(*) AS rows,
       CAST(sum(price) AS DECIMAL(38,16)) AS amount, count(*) FILTER (WHERE current_exchange_rate IS NULL) AS unrated
FROM purchases WHERE t_dat IS NOT NULL GROUP BY ALL"""

PRODUCT_GROUP_MONTHLY_SALES_SQL = f"""
WITH {ARTICLE_GROUP_SQL}
SELECT last_day(p.t_dat) AS part_date, a.product_group_name, count(*) AS number_of_articles,
       CAST(sum(p.price) AS DECIMAL(38,16)) AS transaction_amount, count(DISTINCT p.customer_id) AS customers
FROM purchases p JOIN article a ON a.article_id = p.article_id WHERE p.t_dat IS NOT NULL GROUP BY ALL"""

MONTH_THIRD_SPEND_SQL = """
SELECT last_day(t_dat) AS part_date, customer_id,
       CAST(CASE WHEN day(t_dat) <= 10 THEN 1 WHEN day(t_dat) <= 20 THEN 2 ELSE 3 END AS INTEGER) AS decade,
       CAST(sum(coalesce(price, 0)) AS DECIMAL(38,16)) AS spend, count(*) AS rows
FROM purchases WHERE t_dat IS NOT NULL GROUP BY ALL"""

TOP_ARTICLES_BY_MONTH_SQL = """
SELECT part_date, CAST(rank AS INTEGER) AS rank, article_id, count FROM (
  SELECT *, row_number() OVER (PARTITION BY part_date ORDER BY count DESC, article_id) AS rank
  FROM (SELECT last_day(t_dat) AS part_date, article_id, count(*) AS count FROM purchases
        WHERE t_dat IS NOT NULL AND article_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""

SPEND_BY_AGE_GROUP_MONTH_SQL = f"""
SELECT part_date, customer_group_by_age, count(*) AS customers,
       CAST(sum(transaction_amount) AS DECIMAL(38,16)) AS transaction_amount,
       CAST(sum(number_of_articles) AS BIGINT) AS number_of_articles
FROM ({MART_BASIC_ALL_MONTHS_SQL}) GROUP BY ALL"""

TOP_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT part_date, CAST(rank AS INTEGER) AS rank, customer_id, transaction_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY part_date ORDER BY transaction_amount DESC NULLS LAST,
                                                          customer_id) AS rank
  FROM ({MART_BASIC_ALL_MONTHS_SQL})) WHERE rank <= 10"""

LOYAL_CUSTOMER_COUNTS_BY_MONTH_SQL = f"""
SELECT part_date, count(*) AS customers, count(*) FILTER (WHERE customer_loyalty = 1) AS loyal_customers
FROM ({MART_HISTORY_ALL_MONTHS_SQL}) GROUP BY ALL"""

OFFER_RECIPIENTS_MONTH_SQL = f"""
WITH {SHOPPER_ROW_SQL}, {ARTICLE_GROUP_SQL},
kept AS (SELECT DISTINCT p.customer_id, last_day(p.t_dat) AS part_date FROM purchases p
         JOIN article a ON a.article_id = p.article_id
         WHERE p.t_dat BETWEEN DATE '2018-10-01' AND DATE '2018-12-31')
SELECT s.customer_id, s.postal_code FROM shopper s
WHERE s.club_member_status = 'ACTIVE' AND s.fashion_news_frequency = 'Regularly'
  AND (SELECT count(*) FROM kept k WHERE k.customer_id = s.customer_id) = 3"""

CUSTOMER_ACTIVE_MONTHS_SQL = """
SELECT customer_id, count(DISTINCT last_day(t_dat)) AS active_months,
       min(last_day(t_dat)) AS first_month, max(last_day(t_dat)) AS last_month
FROM purchases WHERE t_dat IS NOT NULL GROUP BY customer_id"""

FIRST_PURCHASE_COHORTS_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, last_day(t_dat) AS part_date FROM purchases WHERE t_dat IS NOT NULL),
f AS (SELECT customer_id, min(part_date) AS first FROM cm GROUP BY customer_id)
SELECT cm.part_date, count(*) FILTER (WHERE cm.part_date = f.first) AS new_customers,
       count(*) FILTER (WHERE cm.part_date <> f.first) AS returning_customers
FROM cm JOIN f USING (customer_id) GROUP BY cm.part_date"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
SELECT customer_id, count(*) AS transactions, CAST(sum(price) AS DECIMAL(38,16)) AS total_amount,
       min(t_dat) AS first_purchase, max(t_dat) AS last_purchase
FROM purchases WHERE customer_id IN (SELECT customer_id FROM shoppers) GROUP BY customer_id"""

CUSTOMER_TRANSACTION_COUNTS_SQL = f"""
WITH {SHOPPER_ROW_SQL}
SELECT p.customer_id, s.age, CAST(count(*) AS INTEGER) AS transactions_count
FROM purchases p JOIN shopper s ON s.customer_id = p.customer_id GROUP BY p.customer_id, s.age"""

PURCHASE_QUALITY_BY_MONTH_SQL = """
SELECT last_day(t_dat) AS part_date, count(*) AS rows,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)) AS unknown_customer,
       count(*) FILTER (WHERE article_id IS NULL
                        OR article_id NOT IN (SELECT article_id FROM articles WHERE article_id IS NOT NULL))
         AS unknown_article,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) - count(DISTINCT id) AS repeated_id
FROM purchases GROUP BY ALL"""

MONTH_COVERAGE_SQL = """
WITH m AS (SELECT unnest(generate_series(date_trunc('month', min(t_dat)), date_trunc('month', max(t_dat)),
                                         INTERVAL 1 MONTH)) AS m FROM purchases),
c AS (SELECT last_day(t_dat) AS part_date, count(*) AS n FROM purchases WHERE t_dat IS NOT NULL GROUP BY ALL)
SELECT CAST(last_day(m.m) AS DATE) AS part_date, CAST(coalesce(c.n, 0) AS BIGINT) AS transactions,
       CAST(CASE WHEN c.n IS NULL THEN 1 ELSE 0 END AS INTEGER) AS missing
FROM m LEFT JOIN c ON c.part_date = last_day(m.m)"""

PRICE_RANK_SQL = """
SELECT id, last_day(t_dat) AS part_date, customer_id,
       CAST(CASE WHEN price IS NOT NULL THEN row_number() OVER (
         PARTITION BY last_day(t_dat), customer_id, price IS NULL
         ORDER BY price DESC, t_dat, article_id NULLS LAST, id) END AS INTEGER) AS price_rank
FROM purchases WHERE t_dat IS NOT NULL"""

MART_CURRENCY_RATE_QUARANTINE_SQL = f"""
SELECT id, currency, current_exchange_rate,
       CASE WHEN current_exchange_rate IS NULL OR NOT {MAP_RATES_VALID_SQL} THEN 'no_rates'
            ELSE 'no_target' END AS reason
FROM purchases
WHERE currency IS NOT NULL AND currency <> 'BYN'
  AND (current_exchange_rate IS NULL OR NOT {MAP_RATES_VALID_SQL}
       OR CASE WHEN {MAP_RATES_VALID_SQL} THEN json_extract_string(
            replace(upper(current_exchange_rate), '''', '"'), '$.BYN') END IS NULL)"""

PURCHASES_IN_CURRENCY_SQL = f"""
SELECT id, CAST({MAP_PRICE_BYN_SQL} AS DECIMAL(22,16)) AS converted_price FROM purchases"""

PURCHASES_IN_CURRENCY_JSON_SQL = f"SELECT id, {JSON_PRICE_BYN_SQL} AS converted_price FROM purchases"

LOYALTY_TRANSITIONS_BY_MONTH_SQL = f"""
WITH m AS ({MART_HISTORY_ALL_MONTHS_SQL}),
x AS (
  SELECT a.part_date, a.customer_loyalty AS l, p.customer_loyalty AS prev
  FROM m a LEFT JOIN m p ON p.customer_id = a.customer_id
   AND p.part_date = last_day(a.part_date - INTERVAL 1 MONTH)),
lost AS (
  SELECT last_day(a.part_date + INTERVAL 1 MONTH) AS part_date, count(*) AS n
  FROM m a LEFT JOIN m nx ON nx.customer_id = a.customer_id
   AND nx.part_date = last_day(a.part_date + INTERVAL 1 MONTH)
  WHERE a.customer_loyalty = 1 AND coalesce(nx.customer_loyalty, 0) = 0 GROUP BY 1)
SELECT x.part_date, count(*) AS customers,
       count(*) FILTER (WHERE l = 1 AND coalesce(prev, 0) = 0) AS became_loyal,
       count(*) FILTER (WHERE l = 1 AND prev = 1) AS stayed_loyal,
       CAST(coalesce(max(lost.n), 0) AS BIGINT) AS lost_loyalty
FROM x LEFT JOIN lost ON lost.part_date = x.part_date GROUP BY x.part_date"""
